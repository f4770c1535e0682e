"""URL filtering: domain and path rules first, then a character model.

The longest rule that fits a URL decides.  URLs that no rule covers are judged by two variable-order Markov models over characters,
one learned from the URLs that the rules allow and one from those that they
block: the difference of their log-likelihoods per character, minus a
threshold calibrated on URLs that neither model has seen.

What a byte adds to the difference depends only on the byte and the few before
it, together a gram.  The exact counts of all grams, and what each adds, are
Spark tables that grow with the URLs.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerofeed.llm.store import saved

GRAM = 6            # a byte after contexts of 0 to 5 bytes
SMOOTHING = 2.0
UNIT = 1 << 24      # sums of whole units do not depend on their order
COMMON = 1 << 16    # grams that make up more than this part of all are not joined, but sent to the tasks
GRID = 400          # calibration thresholds, evenly from -4 to 4
ALLOW, BLOCK = "allow", "block"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z in lower case) and the path of a URL.

    The host starts after the first ``://`` and ends at ``/``, ``?`` or
    ``#``; the path follows and ends at ``?`` or ``#``.  Both are empty for a
    null URL or one without ``://``.
    """
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(url, pattern, 1)
    return (F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
            F.regexp_extract(url, pattern, 2))


def fitting_rule(rules: Mapping[str, str], host: Column, path: Column) -> Column:
    """The longest rule that fits, or null.

    A rule is a host and the start of a path, such as ``example.com/en/``; it
    fits that host and its subdomains.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        own, slash, start = rule.partition("/")
        fits = ((host == own) | host.endswith("." + own)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _grams(urls: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The gram that ends at each byte of every URL, and its URL.

    The last byte is the lowest of the number; zeros stand before a URL.
    """
    raw = [(u or "").encode() for u in urls.to_pylist()]
    text = np.frombuffer(b"".join(b"\0" * (GRAM - 1) + r for r in raw), np.uint8).astype(np.int64)
    of = np.repeat(np.arange(len(raw)), [len(r) + GRAM - 1 for r in raw])
    at = np.flatnonzero(text)
    grams = np.zeros(len(at), np.int64)
    for back in reversed(range(GRAM)):
        grams = grams << 8 | text[at - back]
    return grams, of[at]


def gram_counts(urls: DataFrame) -> DataFrame:
    """(gram, n, blocked, allowed): how often each gram occurs in all URLs, and
    in those that the models learn from.

    ``urls`` has ``address`` and ``lesson``: the verdict to learn, or null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, of = _grams(batch.column(0))
            lesson = np.array(batch.column(1).to_pylist(), object)[of]
            distinct, place = np.unique(grams, return_inverse=True)
            columns = [place, place[lesson == BLOCK], place[lesson == ALLOW]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(distinct), *[pa.array(np.bincount(c, minlength=len(distinct))) for c in columns]],
                names=["gram", "n", "blocked", "allowed"])

    return urls.select("address", "lesson").mapInArrow(run, "gram long, n long, blocked long, allowed long") \
        .groupBy("gram").agg(*[F.sum(c).alias(c) for c in ("n", "blocked", "allowed")])


def gram_ratios(counts: DataFrame) -> DataFrame:
    """(gram, n, ratio): the log-likelihood of each gram's last byte as part of
    an allowed URL minus that as part of a blocked one, in whole units.

    The estimate for a context is smoothed with that for the next shorter
    one, down to equally likely bytes.
    """
    kinds = ("blocked", "allowed")
    shorter = None
    for size in range(1, GRAM + 1):
        end = F.col("gram").bitwiseAND(F.lit((1 << 8 * size) - 1)).alias("gram")
        found = counts if size == GRAM else counts.groupBy(end).agg(*[F.sum(c).alias(c) for c in kinds])
        # A context has at most 256 continuations.
        context = Window.partitionBy(F.shiftright("gram", 8))
        found = found.select("*", *[F.sum(c).over(context).alias(f"{c}_context") for c in kinds])
        if shorter is None:
            found = found.select("*", *[F.lit(1 / 256).alias(f"{c}_shorter") for c in kinds])
        else:
            shorter = shorter.select(F.col("gram").alias("_end"), *[F.col(f"{c}_p").alias(f"{c}_shorter") for c in kinds])
            found = found.join(shorter, F.col("gram").bitwiseAND(F.lit((1 << 8 * (size - 1)) - 1)) == F.col("_end"))
        shorter = found.select("gram", *(["n"] if size == GRAM else []), *[
            ((F.col(c) + SMOOTHING * F.col(f"{c}_shorter")) / (F.col(f"{c}_context") + SMOOTHING)).alias(f"{c}_p")
            for c in kinds])
    ratio = F.round((F.log("allowed_p") - F.log("blocked_p")) * UNIT).cast("long")
    return shorter.select("gram", "n", ratio.alias("ratio"))


def scored(urls: DataFrame, ratios: DataFrame) -> DataFrame:
    """``urls`` with ``score``, the mean ratio of the grams of ``address``; 0
    for an empty one.  ``row`` tells the rows apart.

    Grams that many URLs share are few, and looked up where the URLs are; only
    the others are joined, so no join key has a large part of the rows.
    """
    total = ratios.agg(F.sum("n")).first()[0] or 0
    common = ratios.where(F.col("n") * COMMON > total).select("gram", "ratio").orderBy("gram").toPandas()
    known = np.append(common["gram"].to_numpy(np.int64), np.iinfo(np.int64).max)
    worth = np.append(common["ratio"].to_numpy(np.int64), 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, of = _grams(batch.column("address"))
            place = np.searchsorted(known, grams)
            rare = known[place] != grams
            here = np.bincount(of[~rare], worth[place[~rare]], batch.num_rows).astype(np.int64)
            ends = np.cumsum(np.bincount(of[rare], minlength=batch.num_rows))
            others = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(grams[rare]))
            length = np.bincount(of, minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(here), pa.array(length), others],
                                             names=[*batch.schema.names, "_here", "_length", "_others"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in urls.schema)
    parts = saved(urls.mapInArrow(run, f"{columns}, _here long, _length long, _others array<long>"), "url-parts")
    joined = parts.select("row", F.explode("_others").alias("gram")).join(ratios, "gram") \
        .groupBy("row").agg(F.sum("ratio").alias("_joined"))
    ratio = F.col("_here") + F.coalesce("_joined", F.lit(0))
    return parts.join(joined, "row", "left").select(
        *urls.columns, (ratio / F.greatest("_length", F.lit(1)) / UNIT).alias("score"))


def calibrated(urls: DataFrame) -> float:
    """The threshold on ``score`` that best tells allowed from blocked URLs, both weighing
    the same; 0 unless there are URLs of both kinds."""
    step = F.greatest(F.lit(0), F.least(F.lit(GRID), F.ceil((F.col("score") + 4) / 8 * GRID)))
    sums = urls.groupBy("verdict", step.alias("step")).count().collect()
    seen = np.zeros((2, GRID + 1))
    for row in sums:
        seen[int(row.verdict == ALLOW), int(row.step)] += row["count"]
    if not seen.sum(1).all():
        return 0.0
    blocked, allowed = np.cumsum(seen, 1) / seen.sum(1, keepdims=True)
    gain = blocked - allowed              # threshold at the upper end of each step
    best = np.flatnonzero(gain == gain.max())
    return float(best[len(best) // 2] / GRID * 8 - 4)


def filter_urls(pages: DataFrame, rules: Mapping[str, str], key: str = "page_id", url: str = "url") -> DataFrame:
    """The key, host, path, rule, verdict ('allow' or 'block') and score of every page.

    ``rules`` maps each rule to its verdict.  The score is the calibrated
    ratio that decides where no rule does: 0 or more allows.  A URL without
    host and path says nothing for itself and is blocked, unless a rule fits.
    """
    host, path = host_and_path(F.col(url))
    judged = pages.select(key, host.alias("host"), path.alias("path"))
    rule = fitting_rule(rules, F.col("host"), F.col("path"))
    verdict = F.lit(None).cast("string")
    for name, what in rules.items():
        verdict = F.when(F.col("rule") == name, F.lit(what)).otherwise(verdict)
    judged = judged.withColumn("rule", rule).withColumn("verdict", verdict) \
        .withColumn("address", F.concat("host", "path"))
    unseen = F.pmod(F.xxhash64("address"), F.lit(8)) == 0
    judged = saved(judged.withColumn("lesson", F.when(~unseen, F.col("verdict")))
                   .withColumn("row", F.monotonically_increasing_id()), "urls")
    ratios = saved(gram_ratios(saved(gram_counts(judged), "gram-counts")), "gram-ratios")
    judged = saved(scored(judged, ratios), "scored-urls")
    threshold = calibrated(judged.where(F.col("rule").isNotNull() & unseen))
    score = F.col("score") - threshold
    by_model = F.when((F.col("address") != "") & (score >= 0), F.lit(ALLOW)).otherwise(F.lit(BLOCK))
    return judged.select(
        key, "host", "path", "rule", F.coalesce("verdict", by_model).alias("verdict"), score.alias("score"))
