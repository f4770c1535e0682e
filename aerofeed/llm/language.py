"""Language identification with hyperdimensional profiles.

Every letter has a long random vector of +1 and -1.  Three letters in a row
are bound into one vector: the first two are rotated by their distance to
the third, then all are multiplied.  A text's profile is the sum of its
trigram vectors, a language's prototype the sum over its texts, and a text
has the language whose prototype has the largest cosine to its profile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerofeed.llm.quality import held_out

DIMENSIONS = 1024
UNKNOWN = "und"
_CHUNK_CHARS = 1 << 20
_CHUNK_GRAMS = 4096


class Letters:
    """Numbers letters as they are met; 0 is any gap between words."""

    def __init__(self, dimensions: int, seed: int):
        self.seed, self.dimensions = seed, dimensions
        self.number = np.full(0x110000, -1, np.int32)
        self.vectors = [self._vector(0)]

    def _vector(self, code: int) -> np.ndarray:
        """The same vector for a letter in every task."""
        return np.random.default_rng([self.seed, code]).integers(0, 2, self.dimensions, np.int8) * 2 - 1

    def numbers(self, codes: np.ndarray) -> np.ndarray:
        out = self.number[codes]
        if (fresh := out < 0).any():
            for code in np.unique(codes[fresh]).tolist():
                self.number[code] = len(self.vectors) if chr(code).isalpha() else 0
                if self.number[code]:
                    self.vectors.append(self._vector(code))
            out = self.number[codes]
        return out

    def grams(self, codes: np.ndarray) -> np.ndarray:
        """Bound vectors of trigrams given as three rows of letter numbers."""
        table = np.array(self.vectors, np.int8)
        first, second, third = codes
        return (np.roll(table, 2, 1)[first] * np.roll(table, 1, 1)[second] * table[third]).astype(np.float32)


def _number_grams(gram: np.ndarray, possible: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct trigrams, and the place of each one's among them."""
    if possible > 1 << 24:
        return np.unique(gram, return_inverse=True)
    seen = np.zeros(possible, bool)
    seen[gram] = True
    return np.flatnonzero(seen), (np.cumsum(seen, dtype=np.int32) - 1)[gram]


def profiles(texts: list[str | None], letters: Letters,
             groups: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each text's summed trigram vectors, and whether it has a letter.

    With ``groups``, a number from 0 for each text, the sums are per group.
    """
    joined = "".join("\0" + (t or "").replace("\0", " ") + " " for t in texts).lower()
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    number = letters.numbers(codes)
    begins = codes == 0
    keep = number > 0
    keep[1:] |= number[:-1] > 0          # one gap after each word
    keep |= begins                       # and one before the first
    number, of = number[keep].astype(np.int64), (np.cumsum(begins, dtype=np.int32) - 1)[keep]
    has_letter = np.bincount(of, number > 0, len(texts)) > 0
    inside = of[2:] == of[:-2]
    n = len(letters.vectors)
    distinct, which = _number_grams(((number[:-2] * n + number[1:-1]) * n + number[2:])[inside], n ** 3)
    of = of[2:][inside] if groups is None else groups[of[2:][inside]]
    rows = len(texts) if groups is None else int(groups.max()) + 1
    out = np.zeros((rows, letters.dimensions), np.float32)
    for at in range(0, len(distinct), _CHUNK_GRAMS):
        part = distinct[at:at + _CHUNK_GRAMS]
        own = slice(None) if len(distinct) <= _CHUNK_GRAMS else (which >= at) & (which < at + len(part))
        counts = np.bincount(of[own] * len(part) + (which[own] - at), minlength=rows * len(part))
        out += counts.reshape(rows, -1).astype(np.float32) \
            @ letters.grams(np.stack([part // (n * n), part // n % n, part % n]))
    return out, has_letter


def _parts(column: pa.Array) -> Iterator[tuple[int, list[str | None]]]:
    """Row numbers and texts, about a million characters at a time."""
    first, size, texts = 0, 0, []
    for i, text in enumerate(column):
        texts.append(text.as_py())
        size += len(texts[-1] or "") + 1
        if size >= _CHUNK_CHARS or len(texts) >= 512:
            yield first, texts
            first, size, texts = i + 1, 0, []
    if texts:
        yield first, texts


def prototypes(documents: DataFrame, dimensions: int = DIMENSIONS, seed: int = 0) -> dict[str, np.ndarray]:
    """The summed profile of all documents of each language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, sums = Letters(dimensions, seed), {}
        for batch in batches:
            for first, texts in _parts(batch.column(1)):
                own = batch.column(0).slice(first, len(texts)).dictionary_encode()
                found, _ = profiles(texts, letters, own.indices.to_numpy())
                for language, vector in zip(own.dictionary.to_pylist(), found, strict=True):
                    sums[language] = sums.get(language, 0) + vector.astype(np.float64)
        for language, vector in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": [language] * dimensions, "at": np.arange(dimensions),
                                              "value": vector})

    sums = (documents.where(F.col("lang").isNotNull()).select("lang", "text")
            .mapInArrow(run, "lang string, at long, value double")
            .groupBy("lang", "at").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("v")))
    return {r.lang: np.array([x.value for x in r.v]) for r in sums.orderBy("lang").collect()}


def languages(documents: DataFrame, learned: dict[str, np.ndarray], dimensions: int = DIMENSIONS,
              seed: int = 0) -> DataFrame:
    """doc_id, held_out, lang_pred and score, the cosine to that language.

    A text that is null or has no letter is 'und' with score 0, as is any
    text when no language was learned.
    """
    names = np.array([*learned, UNKNOWN], object)
    table = np.array([v / max(np.linalg.norm(v), 1e-12) for v in learned.values()]).reshape(-1, dimensions)
    kind = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = Letters(dimensions, seed)
        for batch in batches:
            for first, texts in _parts(batch.column(2)):
                found, has_letter = profiles(texts, letters)
                norm = np.maximum(np.linalg.norm(found, axis=1), 1e-12)
                cosine = np.column_stack([found @ table.T / norm[:, None], np.full(len(texts), -2.0)])
                best = np.where(has_letter, cosine.argmax(1), len(table))
                score = np.where(best < len(table), cosine[np.arange(len(texts)), best], 0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), batch.column(1).slice(first, len(texts)),
                     pa.array(names[best], pa.string()), pa.array(np.clip(score, 0, 1))],
                    names=["doc_id", "held_out", "lang_pred", "score"])

    return documents.select("doc_id", held_out().alias("held_out"), "text") \
        .mapInArrow(run, f"doc_id {kind}, held_out boolean, lang_pred string, score double")
