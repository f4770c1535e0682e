"""Phrases, token counts and whitening against plain versions, on made-up rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from aerofeed.llm import phrases
from aerofeed.llm.counts import token_counts
from aerofeed.llm.phrases import collocations
from aerofeed.llm.whitening import principal_components, whiten


def _spoken() -> list[tuple[str | None, str | None]]:
    chance = random.Random(11)
    words = ["the", "Old", "mill", "né", "ox", "$", "x\x00y", "of"]
    weights = [9, 7, 5, 3, 3, 1, 1, 8]
    ends = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "!", "\r\n"]
    rows = [(None, None), ("en", ""), (None, "Old mill. old MILL " * 12), ("fr", "a b " * 40), ("xx", "one two")]
    for i in range(60):
        text = "".join(w + chance.choice(ends) for w in chance.choices(words, weights, k=40))
        rows.append((["en", "fr", None, "und"][i % 4], text))
    return rows + rows[-3:]


def _best(rows, longest, least, covered, top):
    """All phrases counted and scored one by one."""
    count, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            count.update((lang, tuple(words[i:i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    candidates = {p: a for p, a in count.items() if len(p[1]) > 1 and a >= least}
    out = {}
    for (lang, words), a in candidates.items():
        inside = lambda other: any(other[i:i + len(words)] == words for i in range(len(other) - len(words) + 1))
        if any(o[0] == lang and len(o[1]) > len(words) and inside(o[1]) and 100 * b >= covered * a for o, b in candidates.items()):
            continue
        cuts = [(1_000_000 * a * a // (count[lang, words[:k]] * count[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), count[lang, words[:k]], count[lang, words[k:]]))
    return {(lang, i): (p.decode(), -a, l, r, total[lang], -s)
            for lang, found in out.items() for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)}


@pytest.mark.parametrize("longest,top", [(2, 2000), (3, 2000), (4, 7)])
def test_phrases_equal_a_plain_count(spark, longest, top):
    rows = _spoken()
    table = spark.createDataFrame([(t, lang, 1, 2) for lang, t in rows], "text string, lang string, block int, id int").repartition(5)
    got = {(r.lang, r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in collocations(table, longest, top=top).collect()}
    assert got == _best(rows, longest, 10, 50, top)
    assert len(got) > 20


def test_phrases_over_several_blocks_and_in_no_text(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK_TEXT", 300)
    rows = _spoken()
    table = spark.createDataFrame([(t, lang) for lang, t in rows], "text string, lang string").coalesce(1)
    got = {(r.lang, r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in collocations(table).collect()}
    assert got == _best(rows, 3, 10, 50, 2000)
    assert collocations(table.where("false")).count() == 0
    assert collocations(table.where("text = ''")).count() == 0


def test_frequent_phrases_of_a_block_are_never_gathered_in_one_row(spark):
    relation = spark.createDataFrame([(1, [0, 1, 0, 1, -1], [5, 9]), (2, [0, -1], [5])], phrases._RELATION)
    frequent = spark.createDataFrame([(1, 5, 9, 77)], "block long, left long, right long, id long")
    words = spark.createDataFrame([(1, 1, 70), (2, 0, 60)], "block long, slot int, id long")
    longer, kept = phrases._frequent_phrases(relation, frequent), phrases._frequent_words(relation, words)
    assert [tuple(r) for r in longer.collect()] == [(1, [0, -1, 0, -1, -1], [77])]
    assert sorted(tuple(r) for r in kept.collect()) == [(1, [-1, 0, -1, 0, -1], [70]), (2, [0, -1], [60])]
    for table in (longer, kept):
        assert "collect_list" not in table._jdf.queryExecution().optimizedPlan().toString()


def test_scores_are_exact_beyond_64_bits(spark):
    a, l, r = 3_000_000_007, 5_000_000_029, 4_000_000_007
    counts = spark.createDataFrame([(a, [l, a], [r, a])], "f long, heads array<long>, tails array<long>")
    assert counts.select(phrases._weakest_cut(2, 1_000_000).alias("x")).first().x.score == 1_000_000 * a * a // (l * r)


def test_token_counts_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    chance = random.Random(2)
    texts = [None, "", " ", "a", "  a  b ", "x  <|endoftext|>  y<|endoftext|>", "a" * 3000, " " * 500 + "b", "It's we'll 12³ é　ü\x85\n\n b"]
    texts += ["".join(chance.choices([" ", "  ", "\n", "\t", "'s", "the", " of", "ing", "é", "中", "9", "!?", "<|", "endoftext|>"], k=chance.randrange(80)))
              for _ in range(500)]
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, "a b", 0)] * 2, "doc_id long, text string, n_tokens int")
    tokenizer = Tokenizer.from_file(path)
    got = token_counts(rows, path, 50).collect()
    for row in got:
        text = "a b" if row.doc_id is None else texts[row.doc_id] or ""
        n = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n, n > 50)
    assert len(got) == len(texts) + 2
    assert token_counts(rows.where("false"), path, 50).count() == 0


def test_components_equal_those_of_an_eigensolver():
    chance = np.random.default_rng(3)
    for width, rank in ((1, 1), (5, 5), (8, 3), (33, 33)):
        base = chance.normal(size=(width, rank)) * 10.0 ** -np.arange(rank).clip(0, 4)
        matrix = base @ base.T
        values, vectors = principal_components(matrix)
        expected = np.linalg.eigvalsh(matrix)[::-1][:rank]
        assert len(values) == rank and np.allclose(values, expected, rtol=1e-6)
        assert np.allclose(matrix @ vectors, vectors * values, atol=1e-9 * values[0])
        assert np.allclose(vectors.T @ vectors, np.eye(rank), atol=1e-9)


def test_whitening(spark):
    chance = np.random.default_rng(4)
    vectors = (chance.normal(size=(300, 6)) @ chance.normal(size=(6, 6))).astype(np.float32).astype(float).tolist()
    odd = [None, [], [float("nan")] * 6, [None, *vectors[0][1:]], [float("inf"), *vectors[0][1:]], vectors[0][:5]]
    rows = [*enumerate(vectors + vectors[:40]), *((1000 + i, v) for i, v in enumerate(odd)), (None, vectors[3])]
    table = spark.createDataFrame([(i, v, "clash") for i, v in rows], "vec_id long, embedding array<double>, x string")
    got = whiten(table).toPandas()
    x = np.floor(256 * np.array(vectors)).astype(int)
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(0)
    values, directions = np.linalg.eigh(np.cov(fitted.T, bias=True))
    assert len(got) == 341 * 4 and set(got.component) == {1, 2, 3, 4} and (got.n == n).all()
    assert (got.identity_error < 1e-9).all()
    for k in range(1, 5):
        own = got[(got.component == k) & got.vec_id.notna()].sort_values("vec_id")
        expected = (x - sums / n) @ directions[:, -k] / np.sqrt(values[-k])
        sign = np.sign(expected[0] * own.whitened.iloc[0])
        assert np.allclose(own.whitened[:300], sign * expected, atol=1e-8)
        assert np.allclose(own.explained, values[-k] / values.sum())
        assert own.deviation[:300].tolist() == [sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, sums)) for v in x]
    assert whiten(table.where("vec_id = 1 or vec_id >= 1000")).count() == 0
    line = spark.createDataFrame([(1, [0.0, 1.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<double>")
    assert [(r.vec_id, r.component, abs(r.whitened)) for r in whiten(line).orderBy("vec_id").collect()] == [(1, 1, 1.0), (2, 1, 1.0)]
