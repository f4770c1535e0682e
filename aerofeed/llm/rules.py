"""Quality rules as a ledger of failure bits.

Each rule is evaluated once per document.  The ledger keeps the
measurements and one bit per failed rule, so that applying a policy,
comparing two versions of it, or asking what a rule contributes reads the
small ledger and never the texts again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerofeed.llm.measures import measured


@dataclass(frozen=True)
class Rule:
    name: str
    fails: str   # SQL condition over the measurements


# The bit of a rule is its place here: append new rules, never reorder them.
RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "10 * n_dup_lines > 4 * n_lines"),
    Rule("capitals", "10 * n_upper > 3 * word_chars"),
    Rule("shouting", "10 * n_marks > 3 * n_words"),
    Rule("digits", "10 * n_digits > 3 * word_chars"),
    Rule("short_words", "word_chars < 2 * n_words"),
    Rule("long_words", "word_chars > 15 * n_words"),
    Rule("few_distinct_words", "n_words >= 50 AND n_words < 1000 AND 10 * n_distinct_words < 2 * n_words"),
    # Vocabulary grows about with the square root of the length: from 1,000 words on that is the lower bound.
    Rule("small_vocabulary", "n_words >= 50 AND 10 * n_distinct_words < 2 * n_words"
                             " AND n_distinct_words * n_distinct_words < 40 * n_words"),
)

# Versions of what rejects a document; published versions stay as they are.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "web-1": tuple(r.name for r in RULES[:10]),
    "web-2": tuple(r.name for r in RULES if r.name != "few_distinct_words"),
}


def mask(policy: str) -> int:
    """The bits of the rules that a policy enforces."""
    return sum(1 << i for i, r in enumerate(RULES) if r.name in POLICIES[policy])


def ledger(documents: DataFrame, *carry: str) -> DataFrame:
    """The ``carry`` columns (doc_id if none), the measurements, and ``failures`` with bit i set if rule i fails.

    One row per document row; a null text is measured as an empty one.
    """
    bits = [F.when(F.expr(r.fails), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
            for i, r in enumerate(RULES)]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured(documents, *carry).withColumn("failures", failures)


def passes(policy: str):
    """Condition on a ledger: the policy finds nothing to reject."""
    return F.col("failures").bitwiseAND(F.lit(mask(policy)).cast("long")) == 0


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """For each rule of the policy: how many documents fail it, and how many
    only it rejects, so would return without it.

    The ledger is first summed by its masked failure bits, of which there
    are few, whatever the number of documents.
    """
    bits = F.col("failures").bitwiseAND(F.lit(mask(policy)).cast("long"))
    sums = entries.groupBy(bits.alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    own = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
                    for i, r in enumerate(RULES) if r.name in POLICIES[policy]])
    return (sums.select("bits", "n", F.inline(own))
            .groupBy("rule").agg(
                F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
                F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_only")))
