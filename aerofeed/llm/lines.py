"""Delete repeated runs of lines, keeping the first copy of each.

A run counts if it has enough lines, or enough words whatever its lines are:
a shared passage may sit in a single long line.

Every document is a sequence of line ids, and the suffixes of all sequences
are sorted by prefix doubling: the rank of a suffix by its first 2d lines
comes from its own rank by d lines and that of the suffix d lines on.
Suffixes of equal rank are an interval of the suffix array whose common
prefix has at least that many lines, so each is a copy of one repeated run.
A suffix alone in its interval has no longer repeated run and leaves the
sort, which ends when none is left.

The first place of an interval keeps its lines.  At every other place the
longest such prefix is a later copy, and copies that overlap make up the
maximal run that goes.  Besides the powers of two, the sort stops at every
depth up to the least number of lines, where shorter runs begin to count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerofeed.llm.store import discard, saved

MIN_LINES = 3
MIN_WORDS = 50    # of a run with fewer lines
PLACE = ("key", "version", "line")
WORD = r"[^\x20\x09-\x0D]+"


def worded_lines(text: Column) -> Column:
    """The lines that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def _ranked(suffixes: DataFrame, by: list[str], label: str) -> DataFrame:
    """Suffixes that share their values of ``by`` with another one, with a
    ``rank`` in the order of these values and the ``first`` place of each rank.

    The repeated values are written before the join, so that Spark knows their
    size and can split a very common one over several tasks.
    """
    order = suffixes.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.min(F.struct(*PLACE)).alias("first"))
    # After a sort, increasing ids follow its order over all partitions.
    order = saved(order.where(F.col("_n") > 1).drop("_n").orderBy(*by).withColumn("_rank", F.monotonically_increasing_id()), "order")
    return saved(suffixes.join(order, by).select(*PLACE, F.col("_rank").alias("rank"), "first", "words"), label)


def _lengthened(ranks: DataFrame, further: DataFrame, depth: int) -> DataFrame:
    """Suffixes known by ``depth`` lines, with the rank that ``further`` gives
    to the suffix as many lines on."""
    ahead = further.select(F.col("key").alias("_key"), F.col("version").alias("_version"), (F.col("line") - depth).alias("_line"),
                           F.col("rank").alias("next"), F.col("words").alias("_words"))
    same_place = (F.col("version") == F.col("_version")) & (F.col("line") == F.col("_line")) & F.col("key").eqNullSafe(F.col("_key"))
    return ranks.join(ahead, same_place).select(*PLACE, "rank", "next", (F.col("words") + F.col("_words")).alias("words"))


def suffix_intervals(lines: DataFrame, min_lines: int) -> Iterator[tuple[int, DataFrame]]:
    """For growing depths, the suffixes whose first lines, as many as the
    depth, also begin another suffix: (key, version, line, rank, first, words).
    Equal beginnings have equal ranks, ``first`` is where the beginning occurs
    first, and ``words`` are the words in it.

    ``lines`` has key, version, line (a number from 0), ``id``, equal for equal
    lines, and its number of ``words``.
    """
    known = {1: _ranked(lines.dropDuplicates([*PLACE]), ["id"], "ranks")}
    yield 1, known[1]
    depth = 1
    while known[depth].head(1):
        for longer in (*range(depth + 1, min(2 * depth, min_lines + 1)), 2 * depth):
            pairs = saved(_lengthened(known[depth], known[longer - depth], depth), "pairs")
            known[longer] = _ranked(pairs, ["rank", "next"], "ranks")
            discard(pairs)
            yield longer, known[longer]
        depth *= 2


def repeated_runs(lines: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """(key, version, line, end): the maximal runs of lines, up to before
    ``end``, that consist of later copies."""
    copies = []
    for depth, suffixes in suffix_intervals(lines, min_lines):
        counts = F.lit(True) if depth >= min_lines else F.col("words") >= min_words
        copies.append(suffixes.where(counts & (F.struct(*PLACE) > F.col("first"))).select(*PLACE, (F.col("line") + depth).alias("end")))
    longest = reduce(DataFrame.unionByName, copies).groupBy(*PLACE).agg(F.max("end").alias("end"))
    document = Window.partitionBy("key", "version").orderBy("line")
    before = F.max("end").over(document.rowsBetween(Window.unboundedPreceding, -1))
    apart = longest.withColumn("_apart", F.coalesce(F.col("line") > before, F.lit(True)).cast("int"))
    return apart.withColumn("_run", F.sum("_apart").over(document)).groupBy("key", "version", "_run") \
        .agg(F.min("line").alias("line"), F.max("end").alias("end")).drop("_run")


def without_repeated_lines(documents: DataFrame, key: str = "doc_id", text: str = "text",
                           min_lines: int = MIN_LINES, min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` without later copies of runs of ``min_lines`` lines or
    more, or of fewer lines that hold ``min_words`` words or more.

    Copies are ordered by key, null first, and by place in the text; rows
    with equal key and text count as one document.  Lines without a word are
    not part of runs; a text that loses lines loses these too, and one that
    loses all is empty.  Other texts, null ones included, stay as they are.
    ``lines_removed`` is added, in place of a column of that name; columns of
    any other name are carried along.
    """
    columns = [c for c in documents.columns if c != "lines_removed"]
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("_document"), F.col(key).alias("key"),
                            F.xxhash64(F.col(text)).alias("version"), F.col(text).alias("text"))
    lines = rows.select("key", "version", F.posexplode(F.transform(
        worded_lines(F.col("text")),
        lambda line: F.struct(F.xxhash64(line).alias("id"), F.regexp_count(line, F.lit(WORD)).alias("words")))).alias("line", "_line"))
    lines = saved(lines.select("key", "version", "line", "_line.*"), "lines")
    gone = F.flatten(F.collect_list(F.sequence(F.col("line"), F.col("end") - 1))).alias("_gone")
    gone = saved(repeated_runs(lines, min_lines, min_words).groupBy("key", "version").agg(gone), "repeated-lines", release=True)
    discard(lines)
    # The texts are joined in one way at every size: hashed, without a sort.
    gone = gone.select(F.col("key").alias("_key"), F.col("version").alias("_version"), "_gone").hint("shuffle_hash")
    joined = rows.join(gone, (F.col("version") == F.col("_version")) & F.col("key").eqNullSafe(F.col("_key")), "left")

    def rest(all_lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("_gone"))
        return F.array_join(F.transform(left, lambda i: F.get(all_lines, i)), "\n")

    # The one-element array lets the lines be split off once, not once per line.
    kept = F.when(F.col("_gone").isNull(), F.col("text")) \
        .otherwise(F.get(F.transform(F.array(worded_lines(F.col("text"))), rest), F.lit(0)))
    return joined.select(*[kept.alias(c) if c == text else F.col(f"_document.`{c}`").alias(c) for c in columns],
                         F.coalesce(F.size("_gone"), F.lit(0)).alias("lines_removed"))
