"""Mix sources to target weights by repeating or leaving out documents.

The words of the mix are shared out like water poured into vessels: each
source gets its weight's share until it is full at the greatest number of
repetitions, and what flows over goes to the others by weight.  A source's
documents are then repeated whole as often as the target allows; the rest is
filled with one more repetition of documents in a seeded random order, of
which the last is taken in part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerofeed.llm.store import saved

_BITS = 60      # of the random order
_STEP = 12      # bits that each pass over the sizes settles


def water_level(sources: DataFrame, total: float, most: float) -> float:
    """The words per unit of weight at which the targets sum to ``total``.

    ``sources`` has ``source_size`` and ``weight``; a target is weight times
    level, but not above ``most`` times the size.
    """
    level = 0.0
    while True:
        full = F.col("weight") * F.lit(level) >= F.col("source_size") * F.lit(most)
        at = sources.agg(F.sum(F.when(full, F.col("source_size") * F.lit(most)).otherwise(0.0)).alias("full"),
                         F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("open")).first()
        if not at.open:
            return level if level else 0.0
        higher = (total - at.full) / at.open
        if higher <= level * (1 + 1e-12):
            return level
        level = higher


def mix_sources(documents: DataFrame, weights: DataFrame, share: float, most: float, seed: int = 0) -> DataFrame:
    """``documents`` with source_size, target and taken.

    ``documents`` has ``source`` (null is a source of its own), a
    non-negative ``size`` and ``_order``, a hash that sets the random order;
    ``weights`` has a positive weight for each source.  The mix holds
    ``share`` times all words, or ``most`` times all if that is less.
    ``taken`` counts the words that the mix takes of a document, repetitions
    included: a source's sum to its target, rounded, and no document gives
    more than ``most`` times its size, rounded up to whole repetitions.  Equal
    rows share what falls on them.  The same input gives the same result.
    """
    columns = [c for c in documents.columns if c != "_order"]
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("_source")
    order = F.xxhash64(F.lit(seed), "_order").bitwiseAND(F.lit((1 << _BITS) - 1))
    sized = saved(documents.select(*columns, key, order.alias("_order")), "sizes")
    sources = sized.groupBy("_source").agg(F.sum("size").alias("source_size"))
    sources = saved(sources.join(weights.select(key, "weight"), "_source"), "sources")
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level = water_level(sources, total, most)
    target = F.least(F.col("weight") * F.lit(level), F.col("source_size") * F.lit(most))
    # The target in words, as whole repetitions and a rest below one.
    words = F.round(target).cast("long")
    whole = F.when(F.col("source_size") > 0, F.call_function("div", words, F.col("source_size"))).otherwise(0)
    plan = sources.select("*", target.alias("target"), whole.alias("whole"),
                          (words - whole * F.col("source_size")).alias("rest"))
    edge = plan.select("_source", F.lit(0).cast("long").alias("at"), "rest", F.lit(0).cast("long").alias("tied"))
    # Each pass narrows every source's edge, the place in the random order up
    # to which documents are repeated once more, by the next bits of the order.
    for shift in range(_BITS - _STEP, -1, -_STEP):
        near = sized.join(edge.select("_source", "at", "rest"), "_source") \
            .where(F.shiftright("_order", shift + _STEP) == F.col("at"))
        sums = near.groupBy("_source", F.shiftright("_order", shift).alias("at")) \
            .agg(F.sum("size").alias("tied"), F.max("rest").alias("rest"), F.count(F.lit(1)).alias("rows"))
        before = F.sum("tied").over(Window.partitionBy("_source").orderBy("at")) - F.col("tied")
        inside = (F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("tied"))
        edge = saved(sums.withColumn("before", before).where(inside)
                     .select("_source", "at", (F.col("rest") - F.col("before")).alias("rest"), "tied", "rows"), "edge")
        if not edge.where("rows > 1").head(1):
            break
    place = F.shiftright("_order", shift)
    more = (F.when(place < F.col("at"), F.col("size"))
            .when(place == F.col("at"), F.round(F.col("size") * F.col("rest") / F.col("tied")).cast("long"))
            .otherwise(0))
    return (sized.join(plan, "_source")
            .join(edge.select("_source", "at", F.col("rest").alias("_rest"), "tied"), "_source", "left")
            .drop("rest").withColumnRenamed("_rest", "rest")
            .select(*columns, "source_size", "target", (F.col("whole") * F.col("size") + more).alias("taken")))


def repeat_documents(taken: DataFrame, text: str = "text") -> DataFrame:
    """The mix itself: each document as often as ``taken`` over ``size`` says.

    A last repetition in part holds the first words, joined by a space.
    Documents that the mix takes no words of are left out.
    """
    words = F.filter(F.split(F.col(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    times = F.sequence(F.lit(0).cast("long"), F.ceil(F.col("taken") / F.col("size")) - 1)
    part = F.least(F.col("size"), F.col("taken") - F.col("_time") * F.col("size"))
    whole = F.when(part == F.col("size"), F.col(text)) \
        .otherwise(F.array_join(F.slice(words, F.lit(1), part.cast("int")), " "))
    return taken.where(F.col("taken") > 0).withColumn("_time", F.explode(times)).withColumn(text, whole).drop("_time")
