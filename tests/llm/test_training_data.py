"""Training-data operators against brute-force versions, on made-up texts."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aerofeed.llm.embeddings import similar_vectors
from aerofeed.llm.language import languages, prototypes
from aerofeed.llm.lines import without_repeated_lines
from aerofeed.llm.measures import measured
from aerofeed.llm.mixing import mix_sources
from aerofeed.llm.packing import best_fit, evolve, pack
from aerofeed.llm.quality import quality_scores
from aerofeed.llm.rules import ablation, ledger
from aerofeed.llm.similar import similar_groups
from aerofeed.llm.spans import without_repeats
from aerofeed.llm.store import saved
from aerofeed.llm.tokens import WordTokens, token_pieces
from aerofeed.llm.urls import filter_urls
from aerofeed.llm.words import blocks
from corpus_pipeline import STAGES, near_duplicates, quality_rules, run


def _texts() -> list[tuple[int, str | None]]:
    """Null, empty and blank texts, short ones, copies, near copies, shared passages."""
    chance = random.Random(7)
    words = [f"{a}{b}" for a in ("ka", "lo", "Mi", "né", "ü") for b in ("ra", "to", "s.", "x", "")]
    make = lambda n: [chance.choice(words) + str(chance.randrange(40)) for _ in range(n)]
    base, passage = make(300), make(70)
    texts = [None, "", " \n\t ", "a", "a b", "A B", " ".join(base), " ".join(base)]
    for i in range(12):
        near = list(base)
        near[20 * i % 300] = "other"
        texts.append(" ".join(near))
    texts += [" ".join(make(60) + passage + make(30)) for _ in range(6)]
    lines = [" ".join(make(4)) for _ in range(6)]
    texts += ["\n".join([lines[i % 6], *lines[:4], "", " ".join(make(3))]) for i in range(5)]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, 1.5) for i, t in _texts()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, length double")


@pytest.fixture(scope="module")
def staged(spark):
    """What every stage makes of small made-up documents with columns of many names."""
    chance = random.Random(21)
    words = ["".join(chance.choices("abcdefghijklmnop", k=chance.randrange(2, 9))) for _ in range(3000)]
    lines = lambda n: [" ".join(chance.choices(words, k=12)) for _ in range(n)]
    shared = lines(5)
    clean = [lines(12) for _ in range(12)]
    texts = {i: text for i, text in enumerate(clean)}
    texts |= {20: [*lines(12), *shared], 21: [*lines(12), *shared], 22: ["buy now"] * 3}
    near = [" ".join(line.split()[::-1]) for line in lines(12)]
    texts |= {23: near, 24: [" ".join(near)[:-1] + "x"]}
    names = ["_version", "_gone", "lines_removed", "_row", "_order", "size", "taken", "n_words", "a.b"]
    rows = [(i, "\n".join(t), f"s{i % 2}", *range(len(names))) for i, t in texts.items()] + [(None, None, None, *range(len(names)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"`{n}` int" for n in names))
    kept = [docs]
    for _, stage in STAGES:
        kept.append(saved(stage(spark, kept[-1], ""), "stage"))
    return texts, kept


def test_stages_keep_the_columns_and_the_clean_documents(staged):
    texts, (docs, ruled, lined, apart, mixed, packed) = staged
    for stage in (ruled, lined, apart, mixed):
        assert stage.columns == docs.columns
        assert {(r._version, r._gone, r.lines_removed, r._row, r["a.b"]) for r in stage.collect()} == {(0, 1, 2, 3, 8)}
    ids = lambda table: {r.doc_id for r in table.collect()}
    assert ids(ruled) == set(texts) - {22}
    text = {r.doc_id: r.text for r in lined.collect()}
    assert text == {i: "\n".join(t[:12] if i == 21 else t) for i, t in texts.items() if i != 22}
    assert ids(apart) == set(texts) - {22, 24}
    assert ids(mixed) <= ids(apart) and {r.source for r in mixed.select("source").collect()} == {"s0", "s1"}
    assert packed.groupBy("sequence_id").sum("length").agg({"sum(length)": "max"}).first()[0] <= 4096
    assert ids(packed) == ids(mixed)


def test_run_starts_from_the_stored_documents(spark, tmp_path):
    rows = [(1, None, "a", None, 0), (2, "too short", None, None, 9)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    assert run(spark, str(tmp_path)).count() == 0


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_measures(documents):
    for row in measured(documents).collect():
        words = _words(_texts()[row.doc_id][1])
        grams = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if grams[tuple(words[i:i + 3])] > 1 for k in range(3)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))


def test_rules_and_ablation(documents):
    entries = ledger(documents)
    failed = {r.rule: r.n_failed for r in ablation(entries, "base").collect()}
    assert failed["few_words"] == sum(len(_words(t)) < 50 for _, t in _texts())


def test_small_vocabulary_is_rejected_at_every_length(spark):
    chance = random.Random(5)
    sizes = [(100, 999), (100, 1000), (100, 5000), (2000, 5000), (60, 100)]
    words = ["".join(chance.choices("abcdefgh", k=6)) for _ in range(2000)]
    texts = [" ".join(chance.choices(words[:most], k=n)) for most, n in sizes]
    rows = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id int, text string, source string")
    assert {r.doc_id for r in quality_rules(spark, rows, "").collect()} == {3, 4}


def test_passages_of_earlier_documents_go(documents):
    first, size = {}, 50
    for i, text in _texts():
        words = _words(text)
        for k in range(len(words) - size + 1):
            first.setdefault(tuple(words[k:k + size]), i)
    got = {r.doc_id: r for r in without_repeats(documents).collect()}
    for i, text in _texts():
        words = _words(text)
        keep = [True] * len(words)
        for k in range(len(words) - size + 1):
            if first[tuple(words[k:k + size])] < i:
                keep[k:k + size] = [False] * size
        assert got[i].text == " ".join(w for w, k in zip(words, keep) if k)


def test_near_copies_are_grouped(documents):
    def shingles(text):
        words = _words((text or "").lower())
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(re.sub("[^A-Za-z0-9 ]", lambda m: m[0], t or "")) for i, t in _texts()}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(documents).collect()} \
        == {i: (len(sets[i]), root[i]) for i in sets}


def test_different_documents_with_one_id_stay(spark):
    text = lambda name, last="": " ".join(f"{name}{i}" for i in range(100)) + last
    rows = [(1, text("a")), (2, text("b")), (2, text("a", " more")), (2, text("c")), (2, text("c")),
            (None, text("d")), (None, text("e")), (3, text("e", " more")), (None, text("d"))]
    kept = near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string").withColumn("source", F.lit("s")), "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) \
        == [(0, text("d")), (0, text("e")), (1, text("a")), (2, text("b")), (2, text("c"))]


def test_repeated_lines_go(documents):
    split = {i: [x for x in (t or "").split("\n") if _words(x)] for i, t in _texts()}
    first = {}

    def runs(lines):
        for n in (1, 2, 3):
            for k in range(len(lines) - n + 1):
                if n == 3 or len(_words("\n".join(lines[k:k + n]))) >= 50:
                    yield k, n

    for i, lines in split.items():
        for k, n in runs(lines):
            first.setdefault(tuple(lines[k:k + n]), (i, k))
    for row in without_repeated_lines(documents).collect():
        lines = split[row.doc_id]
        gone = {k + j for k, n in runs(lines) if first[tuple(lines[k:k + n])] < (row.doc_id, k) for j in range(n)}
        assert row.lines_removed == len(gone)
        if gone:
            assert row.text == "\n".join(x for k, x in enumerate(lines) if k not in gone)


@pytest.mark.parametrize("min_lines,min_words", [(3, 50), (6, 9), (1, 50)])
def test_repeated_runs_of_any_length_go(spark, min_lines, min_words):
    """Runs of 1 to 40 lines, overlapping ones included, and other columns."""
    chance = random.Random(12)
    lines = [f"l{i}" + " w" * (i % 5) + " v" * (60 * (i % 17 == 0)) for i in range(70)]
    texts = []
    for i in range(40):
        own = [f"own {i} {k}" for k in range(3)]
        starts = [(chance.randrange(70), n) for n in (i + 1, chance.randrange(1, 6), chance.randrange(1, 6))]
        texts.append([x for (a, n), o in zip(starts, own) for x in [*lines[a:a + n], o]])
    texts += [["same", "again"] * 9, texts[5], texts[5]]
    first = {}

    def runs(text):
        for k in range(len(text)):
            for n in range(1, len(text) - k + 1):
                if n >= min_lines or len(" ".join(text[k:k + n]).split()) >= min_words:
                    yield k, n

    for i, text in enumerate(texts):
        for k, n in runs(text):
            first.setdefault(tuple(text[k:k + n]), (i, k))
    names = ["_version", "_gone", "version", "key", "line", "_document", "lines_removed", "a.b"]
    rows = spark.createDataFrame([(i, "\n".join(t), *range(len(names))) for i, t in enumerate(texts)], ["doc_id", "text", *names])
    got = without_repeated_lines(rows, min_lines=min_lines, min_words=min_words)
    assert set(got.columns) == {"doc_id", "text", *names}
    for row in got.collect():
        text = texts[row.doc_id]
        gone = {k + j for k, n in runs(text) if first[tuple(text[k:k + n])] < (row.doc_id, k) for j in range(n)}
        assert row.lines_removed == len(gone) and row.text == "\n".join(x for k, x in enumerate(text) if k not in gone)
        assert (row._version, row["a.b"]) == (0, 7)


def test_long_passages_in_one_or_two_lines_go(spark):
    line = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    long, half, rest, short = line("a", 50), line("b", 30), line("c", 20), line("d", 49)
    texts = [[long, "x", half, rest, "y", short], ["p", long, "q"], ["r", half, rest, "s"], ["t", short, "u", half, "v"]]
    rows = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id int, text string")
    got = {r.doc_id: r.text.split("\n") for r in without_repeated_lines(rows).collect()}
    assert got == {0: texts[0], 1: ["p", "q"], 2: ["r", "s"], 3: texts[3]}


def test_pieces_round_trip_and_fill_sequences(documents):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = pack(token_pieces(documents, path, 256), 256, shard_pieces=20).toPandas()
    tokenizer = Tokenizer.from_file(path)
    for i, text in _texts():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = rows[rows.doc_id == i]
        assert own.length.sum() == len(ids)
        assert all(zlib.crc32(ids[r.start:r.start + r.length]) == r.ids_crc32 for r in own.itertuples())
    rows = rows.sort_values(["sequence_id", "offset"])
    before = rows.groupby("sequence_id").length.cumsum() - rows.length
    assert (before == rows.offset).all() and rows.groupby("sequence_id").length.sum().max() <= 256


def test_special_tokens_inside_texts(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["a<|endoftext|>b c", "<|startoftext|> x", "x <|endoftext|>", "a < b <| c |> <|endoftext |>", "<|endoftext|><|endoftext|>"]
    rows = token_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), path, 64, with_ids=True)
    tokenizer = Tokenizer.from_file(path)
    assert {r.doc_id: r.ids for r in rows.collect()} \
        == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}


def test_known_words_are_not_tokenized_again(monkeypatch):
    tokens = WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # Made-up words, enough for some to share a slot, and letters that normalization joins or takes apart.
    text = " ".join([*(f"word{i}," for i in range(20000)), "e\u0301a", "\u0301", "\u0130", "\u1100\u1161", "a\u00a0b", "\u00a0", "x"])
    block, = blocks(pa.array([text]))
    ids = tokens.of(block)[0].tolist()
    assert ids == tokens.tokenizer.encode(text, add_special_tokens=False).ids
    monkeypatch.setattr(tokens, "encode", None)
    assert tokens.of(block)[0].tolist() == ids


def test_evolution_saves_sequences():
    """Lengths that fill 800 sequences exactly in threes, which plain best fit does not find."""
    chance = np.random.default_rng(6)
    a, b = chance.integers(1100, 1500, 800), chance.integers(900, 1300, 800)
    lengths = np.concatenate([a, b, 4096 - a - b])
    plain = np.full(len(lengths), -1, np.int64)
    best_fit(lengths, np.argsort(-lengths, kind="stable"), plain, np.zeros(0, np.int64), 4096)
    evolved = evolve(lengths, [], 4096, seed=0)[0]
    assert np.bincount(evolved, weights=lengths).max() <= 4096
    assert plain.max() + 1 > 860 and evolved.max() + 1 <= 0.95 * (plain.max() + 1)


def test_mix_meets_its_targets(spark):
    rows = [(i, f"s{i % 4}" if i % 4 else None, i % 50, i) for i in range(400)] + [(7, "s3", 7, 7)] * 3
    sizes = spark.createDataFrame(rows, "doc_id int, source string, size long, _order int")
    weights = spark.createDataFrame([(None, 1.0), ("s1", 5.0), ("s2", 2.0), ("s3", 1.0)], "source string, weight double")
    got = mix_sources(sizes, weights, 1.5, 2.0).toPandas()
    assert (got.taken <= 2 * got["size"]).all()
    sums = got.groupby(got.source.fillna("-")).agg({"taken": "sum", "target": "first", "source_size": "first"})
    assert (sums.taken - sums.target).abs().max() <= 3
    assert (sums.target <= 2 * sums.source_size).all()


def test_small_sources_meet_their_targets(spark):
    """A target just below a whole repetition is taken, like every other."""
    chance = random.Random(8)
    mixes = [{"a": (3000, 5.0), "b": (1332, 2.0), "c": (1000, 1.0)}]
    mixes += [{s: (chance.randrange(1, 400), chance.choice([1.0, 2.0, 5.0])) for s in "abcdefg"[:chance.randrange(1, 7)]}
              for _ in range(5)]
    for sources in mixes:
        total = 1.5 * sum(n for n, _ in sources.values())
        targets, full = {}, set()
        while len(full) < len(sources):
            rest = total - sum(2.0 * sources[s][0] for s in full)
            weight = sum(w for s, (_, w) in sources.items() if s not in full)
            targets = {s: 2.0 * n if s in full else rest * w / weight for s, (n, w) in sources.items()}
            over = {s for s in sources if s not in full and targets[s] >= 2 * sources[s][0]}
            if not over:
                break
            full |= over
        targets |= {s: 2.0 * sources[s][0] for s in full}
        rows = [(i, s, 1, f"{s}{i}") for s, (n, _) in sources.items() for i in range(n)]
        sizes = spark.createDataFrame(rows, "doc_id int, source string, size long, _order string")
        weights = spark.createDataFrame([(s, w) for s, (_, w) in sources.items()], "source string, weight double")
        got = mix_sources(sizes, weights, 1.5, 2.0).toPandas()
        assert got["taken"].max() <= 2
        sums = got.groupby("source").agg({"taken": "sum", "target": "first"})
        for s, target in targets.items():
            assert abs(sums.target[s] - target) < 1e-6 and abs(sums.taken[s] - target) <= 1


def test_url_rules(spark):
    urls = ["http://www.Example.com/en/x?y", "https://example.com/en/1", "https://a.b.net/es/#t", "no url", None, "x://h"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}
    got = {r.page_id: (r.host, r.path, r.rule) for r in filter_urls(pages, rules).collect()}
    assert got == {0: ("www.example.com", "/en/x", "www.example.com/en/"), 1: ("example.com", "/en/1", "example.com/en/"),
                   2: ("a.b.net", "/es/", "net/es/"), 3: ("", "", None), 4: ("", "", None), 5: ("h", "", None)}


def test_url_scores_rest_on_exact_counts(spark):
    chance = random.Random(3)
    hosts = ["a.com", "b.net", "c.org"]
    urls = [chance.choice(hosts) + "/" + "".join(chance.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=30))
            for _ in range(2500)]
    pages = spark.createDataFrame([(i, "http://" + u) for i, u in enumerate(urls)], "page_id int, url string")
    got = {r.page_id: r.score for r in filter_urls(pages, {"a.com/": "allow", "b.net/": "block"}).collect()}
    held = {r.page_id for r in pages.where("pmod(xxhash64(substring(url, 8)), 8) = 0").collect()}
    counts = {"a": Counter(), "b": Counter()}
    grams = lambda url: [("\0" * 5 + url)[i:i + 6] for i in range(len(url))]
    for i, url in enumerate(urls):
        if i not in held and url[0] in counts:
            for gram in grams(url):
                for size in range(6):
                    counts[url[0]].update([(gram[5 - size:5], None), (gram[5 - size:5], gram[5])])

    def chance_of(gram, kind):
        p = 1 / 256
        for size in range(6):
            context = gram[5 - size:5]
            p = (counts[kind][context, gram[5]] + 2 * p) / (counts[kind][context, None] + 2)
        return p

    score = [np.mean([np.log(chance_of(g, "a") / chance_of(g, "b")) for g in grams(url)]) for url in urls]
    threshold = score[0] - got[0]
    assert np.allclose([got[i] + threshold for i in range(len(urls))], score, atol=1e-6)


def test_equal_and_unusable_vectors(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [1.0, 0.1], 1), (3, [1.0, 0.0], 2), (4, [0.0, 0.0], 1),
            (5, None, 1), (6, [float("nan"), 1.0], 1), (7, [1.0, None], 1), (8, [1.0, 0.0], None), (9, [0.0, 1.0], 1)]
    got = similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), 0.93)
    assert {r.vec_id: (r.n_links, r.component_id) for r in got.collect()} \
        == {**{i: (0, i) for i in range(10)}, 0: (2, 0), 1: (2, 0), 2: (2, 0)}


def test_close_vectors_over_many_blocks(spark):
    """Clusters of two labels, repeated vectors and lone ones, against all pairs."""
    chance = np.random.default_rng(3)
    centres = chance.normal(size=(12, 8))
    vectors = np.concatenate([centres[chance.integers(0, 12, 500)] + chance.normal(size=(500, 8)) * 0.25, chance.normal(size=(60, 8))]).astype(np.float32)
    vectors[100:140] = vectors[7]
    labels = chance.integers(0, 2, len(vectors))
    rows = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(vectors, labels, strict=True))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    unit = vectors.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels) & ~np.eye(len(unit), dtype=bool)
    component = np.arange(len(unit))
    for _ in component:
        component = np.minimum(component, np.where(linked, component, len(unit)).min(1))
    got = similar_vectors(table, 0.93, block=32, pivots=4).orderBy("vec_id").toPandas()
    assert got.n_links.tolist() == linked.sum(1).tolist() and linked.any()
    assert got.component_id.tolist() == component.tolist()
    assert got.kept.tolist() == (component == np.arange(len(unit))).tolist()


def test_languages_and_quality_on_held_out_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    table = spark.read.parquet(f"{folder}/documents.parquet")
    learned = prototypes(table.where("crc32(cast(doc_id AS string)) % 4 != 2"))
    got = languages(table, learned).join(table.select("doc_id", "lang"), "doc_id").where("held_out").toPandas()
    assert (got.lang == got.lang_pred).mean() > 0.95
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = quality_scores(table, labels).join(labels, "doc_id").where("held_out").toPandas()
    assert (scored.quality == scored.predicted).mean() > 0.9


def test_empty_table(documents):
    none = documents.where("doc_id < 0")
    for made in (ledger(none), without_repeats(none), similar_groups(none), without_repeated_lines(none)):
        assert made.count() == 0
