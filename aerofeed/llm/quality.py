"""Quality scores of whole texts, learned from labelled documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerofeed.llm.additive import fit
from aerofeed.llm.measures import MEASURES, measured
from aerofeed.llm.store import saved

SAMPLE_ROWS = 50_000


def held_out(key: str = "doc_id") -> Column:
    """One of four folds by the key's CRC-32, which no model learns from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def features(measures: pd.DataFrame) -> np.ndarray:
    """Length and ratios of the measures, finite for empty texts too."""
    m = {c: measures[c].to_numpy(np.float64) for c in MEASURES}
    words, chars, lines = (np.maximum(m[c], 1) for c in ("n_words", "word_chars", "n_lines"))
    return np.column_stack([
        np.log1p(m["n_words"]), m["word_chars"] / words, m["n_symbols"] / words, m["n_dup_lines"] / lines,
        m["n_repeat_words"] / words, m["n_distinct_words"] / words, m["n_upper"] / chars,
        m["n_digits"] / chars, m["n_marks"] / words])


def quality_scores(documents: DataFrame, labels: DataFrame, threshold: float = 0.7,
                   sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (score >= threshold).

    Learns from at most ``sample_rows`` labelled documents outside the
    held-out fold, chosen by hash; labels other than 0 and 1 and null keys
    teach nothing.  Every document row gets a score, an empty text too.
    """
    entries = saved(measured(documents), "measures")
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out()).select("doc_id", "quality")
    labelled = saved(entries.join(known, "doc_id").select("doc_id", *MEASURES, "quality"), "labelled")
    # Rows come to the driver in the order of their hashes; of more than the
    # sample takes, the bound first leaves out all but a tenth too many.
    bound = 1.1 * sample_rows / max(labelled.count(), 1) + 1e-4
    place = F.xxhash64("doc_id")
    near = labelled.where(place < int((bound - 0.5) * 2 ** 64)) if bound < 1 else labelled
    sample = near.orderBy(place, "doc_id").limit(sample_rows).select(*MEASURES, "quality").toPandas()
    model = fit(features(sample), sample["quality"].to_numpy(np.float64))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame[["doc_id", "held_out"]].assign(score=model.score(features(frame)))

    kind = documents.schema["doc_id"].dataType.simpleString()
    scored = entries.withColumn("held_out", held_out()) \
        .mapInPandas(run, f"doc_id {kind}, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
