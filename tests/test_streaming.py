"""Streaming jobs: live counts, insert-once loads, restarts and replays."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile
from collections import defaultdict

import feed_model as model
import pytest
from conftest import table_rows
from pyspark.sql import functions as F

from aerofeed.functions.columns import access_label
from aerofeed.operators.feed import coded_items
from aerofeed.operators.load import insert_if_absent
from aerofeed.plans import feed_reports as fr
from aerofeed.sources.table import Target, table_append, table_scan
from aerofeed.streaming import live
from aerofeed.sources.topic import file_topic_stream
from aerofeed.streaming.load import load_batch, load_topic_folder, rebuild_airport_table

ACCESS = {True: "Est privé", False: "Est public", None: "Inconnu"}


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="aerofeed-stream-")


@pytest.fixture(scope="module")
def feed(spark, sf001):
    messages = table_rows(spark, sf001, "feed_messages")
    return {"path": f"{sf001}/feed_messages.parquet", "items": model.feed_items(messages),
            "messages": messages}


def test_live_counts_match_model(spark, feed):
    first = model.first_coded(feed["items"])
    access = defaultdict(int)
    country = defaultdict(int)
    days = defaultdict(int)
    for k, r in first.items():
        access[ACCESS[r["is_private"]]] += 1
        country[r["country"]] += k is not None
        if k is not None:
            days[model.utc_date(r["timestamp"])] += 1
    got = {r.access: r.total for r in live.live_counts_once(spark, feed["path"], "access").collect()}
    assert got == dict(access)
    got = {r.country: r.airports for r in live.live_counts_once(spark, feed["path"], "country").collect()}
    assert got == dict(country)
    got = live.live_counts_once(spark, feed["path"], "total").first().airports
    assert got == sum(1 for k in first if k is not None)
    got = {r.day: r.new_airports for r in live.live_counts_once(spark, feed["path"], "new_per_day").collect()}
    assert got == dict(days)


def test_approximate_stream_count(spark, sf001, feed):
    exact = sum(1 for k in model.first_coded(feed["items"]) if k is not None)
    est = live.approx_distinct_airports_stream_job(spark, sf001).first().airports
    assert abs(est - exact) <= 0.05 * exact


def test_throughput_windows(spark, sf001, feed):
    want = defaultdict(lambda: [0, 0, 0])
    for m in feed["messages"]:
        hour = m["timestamp"].replace(minute=0, second=0, microsecond=0)
        w = want[hour]
        w[0] += 1
        w[1] += len(m["value"]) if m["value"] is not None else 0
        w[2] += len(model.page_items(m["value"]))
    got = {r.window_start: [r.messages, r.value_bytes, r.items]
           for r in live.feed_throughput_by_window_job(spark, sf001).collect()}
    assert got == dict(want)


def _split_topic(spark, path, folder):
    """Land the topic as two files: first and second half by offset."""
    topic = spark.read.parquet(path)
    cut = topic.select(F.percentile_approx("offset", 0.5)).first()[0]
    topic.where(F.col("offset") <= cut).coalesce(1).write.parquet(folder)
    return topic.where(F.col("offset") > cut).coalesce(1), cut


def _sequential_model(store, items, cut):
    """The table after loading the first half, then the second, insert-once."""
    table = [tuple(r[c] for c in model.COLUMNS) for r in store]
    known = {r["airport_id"] for r in store}
    for half in (lambda r: r["offset"] <= cut, lambda r: r["offset"] > cut):
        first = model.first_coded([r for r in items if half(r)])
        for k, r in first.items():
            if k not in known:
                table.append(model.flat(r))
                known.add(k)
    return table


def _bag(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_restart_resumes_without_reinserting(spark, sf001):
    root = _scratch()
    topic_dir = f"{root}/topic"
    second, cut = _split_topic(spark, f"{sf001}/feed_messages.parquet", topic_dir)
    store = table_rows(spark, sf001, "airport_store")
    target = Target.parquet(f"{root}/table")
    table_append(spark.read.parquet(f"{sf001}/airport_store.parquet"), target)
    checkpoint = f"{root}/checkpoint"
    first_run = load_topic_folder(spark, topic_dir, target, checkpoint)
    assert len(first_run) == 1
    second.write.mode("append").parquet(topic_dir)
    second_run = load_topic_folder(spark, topic_dir, target, checkpoint)
    assert len(second_run) == 1 and second_run[0][0] == 1
    items = model.feed_items(table_rows(spark, sf001, "feed_messages"))
    want = _sequential_model(store, items, cut)
    assert _bag(table_scan(spark, target).collect()) == _bag(want)
    # A third run finds nothing new.
    assert load_topic_folder(spark, topic_dir, target, checkpoint) == []


def test_replayed_batch_adds_nothing(spark, sf001):
    target = Target.parquet(f"{_scratch()}/table")
    batch = spark.read.parquet(f"{sf001}/feed_messages.parquet")
    handle = load_batch(target)
    handle(batch, 0)
    n = table_scan(spark, target).count()
    handle(batch, 0)
    assert table_scan(spark, target).count() == n
    coded = coded_items(batch, keep=("partition", "offset"))
    metrics = insert_if_absent(coded, target)
    assert metrics.n_new == 0 and metrics.n_existing == n
    assert metrics.n_received == coded.count()


def test_unreadable_target_fails_the_batch(spark, sf001):
    folder = f"{_scratch()}/table"
    os.makedirs(folder)
    with open(f"{folder}/part-0.parquet", "w") as f:
        f.write("not parquet")  # made up for the test: a corrupted table file
    coded = coded_items(spark.read.parquet(f"{sf001}/feed_messages.parquet"),
                        keep=("partition", "offset"))
    with pytest.raises(Exception):
        insert_if_absent(coded, Target.parquet(folder))


def test_rebuild_matches_batch_rebuild(spark, sf001):
    target = Target.parquet(f"{_scratch()}/rebuilt")
    got = rebuild_airport_table(file_topic_stream(spark, f"{sf001}/feed_messages.parquet"), target).collect()
    want = fr.rebuilt_table(spark.read.parquet(f"{sf001}/feed_messages.parquet")).collect()
    assert _bag(got) == _bag(want)
    ids = [r.airport_id for r in got]
    assert len(ids) == len(set(ids))


def test_stream_load_is_store_plus_inserts(spark, sf001):
    root = _scratch()
    target = Target.parquet(f"{root}/table")
    store = spark.read.parquet(f"{sf001}/airport_store.parquet")
    table_append(store, target)
    metrics = load_topic_folder(spark, f"{sf001}/feed_messages.parquet", target, f"{root}/ck")
    expected = store.unionByName(fr.airports_to_insert(
        spark.read.parquet(f"{sf001}/feed_messages.parquet"), store))
    assert _bag(table_scan(spark, target).collect()) == _bag(expected.collect())
    (_, m), = metrics
    assert m.n_existing == store.count() and m.n_new == expected.count() - store.count()


def test_access_counts_helper(spark):
    rows = [(True,), (False,), (None,), (True,)]
    df = spark.createDataFrame(rows, "is_private boolean")
    got = {r[0]: r[1] for r in df.groupBy(access_label("is_private")).count().collect()}
    assert got == {"Est privé": 2, "Est public": 1, "Inconnu": 1}
    assert dt.date(2026, 1, 5) == model.utc_date(dt.datetime(2026, 1, 5, 3))


# Six made-up messages loaded in three batches: offsets 0-3, 4 and 5.  The
# third is truncated on purpose; the last is an item without an envelope.
SIX = [
    '{"page":1,"items":[{"_id":"a1","name":"Alpha","icaoCode":"XAAA","country":"FR","type":2,'
    '"private":false,"geometry":{"coordinates":[2.5,48.75]},"elevation":{"value":120},'
    '"runways":[{"other":1},{}]},{"_id":"a1","name":"Alpha twin","icaoCode":"XAAA"},'
    '{"_id":"a2","name":"No code"}]}',
    '{"page":2,"items":[{"_id":"a3","name":"Short","icaoCode":"","type":0,'
    '"geometry":{"coordinates":[7.0]}},{"name":"No id","icaoCode":"XNUL","runways":[]},null]}',
    '{"page":3,"items":[{"_id":"a9"',
    '{"page":4,"items":[]}',
    '{"page":1,"items":[{"_id":"a1","name":"Alpha renamed","icaoCode":"XAAA"},'
    '{"_id":"a2","name":"Now coded","icaoCode":"XBBB","type":"two","private":true},'
    '{"name":"No id again","icaoCode":"XNUL"}]}',
    '{"_id":"a4","icaoCode":"XCCC"}',
]


def test_six_messages_in_three_batches(spark):
    from aerofeed.schemas import MESSAGE_SCHEMA
    t0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    rows = [(None, bytearray(v.encode()), "airports", 0, i, t0, 0) for i, v in enumerate(SIX)]
    messages = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    target = Target.parquet(f"{_scratch()}/table")
    seen = []
    handle = load_batch(target, lambda e, m: seen.append(m))
    for epoch, (lo, hi) in enumerate([(0, 3), (4, 4), (5, 5)]):
        handle(messages.where(F.col("offset").between(lo, hi)), epoch)
    assert [(m.n_received, m.n_unique, m.n_new) for m in seen] == [(4, 3, 3), (3, 3, 1), (0, 0, 0)]
    got = {r.airport_id: (r.name, r.longitude, r.latitude, r.airport_type, r.is_private,
                          r.runway_count)
           for r in table_scan(spark, target).collect()}
    assert got == {
        "a1": ("Alpha", 2.5, 48.75, 2, False, 2),
        "a3": ("Short", 7.0, None, 0, None, -1),
        None: ("No id", None, None, None, None, 0),
        "a2": ("Now coded", None, None, None, True, -1),
    }


def test_quarantine_then_load(spark, sf001):
    root = _scratch()
    topic = spark.read.parquet(f"{sf001}/feed_messages.parquet")
    quarantined = fr.quarantine_and_load(topic, Target.parquet(f"{root}/q"),
                                         Target.parquet(f"{root}/t"))
    assert _bag(quarantined.collect()) == _bag(fr.quarantine_bad_messages(topic).collect())
    loaded = table_scan(spark, Target.parquet(f"{root}/t")).collect()
    assert _bag(loaded) == _bag(fr.rebuilt_table(topic).collect())


def test_stream_load_sets_bad_messages_aside(spark, sf001):
    root = _scratch()
    topic = spark.read.parquet(f"{sf001}/feed_messages.parquet")
    handle = load_batch(Target.parquet(f"{root}/t"), quarantine=Target.parquet(f"{root}/q"))
    handle(topic, 0)
    got = spark.read.parquet(f"{root}/q").collect()
    assert _bag(got) == _bag(fr.quarantine_bad_messages(topic).collect())


def test_live_counts_resume_from_checkpoint(spark, sf001):
    root = _scratch()
    topic_dir = f"{root}/topic"
    second, _ = _split_topic(spark, f"{sf001}/feed_messages.parquet", topic_dir)
    folder, checkpoint = f"{root}/out", f"{root}/ck"
    from aerofeed.sources.topic import file_topic_stream
    from aerofeed.streaming.sink import read_latest, run_to_completion
    run_to_completion(live.start_live_counts(file_topic_stream(spark, topic_dir), "category",
                                             folder, checkpoint))
    second.write.mode("append").parquet(topic_dir)
    run_to_completion(live.start_live_counts(file_topic_stream(spark, topic_dir), "category",
                                             folder, checkpoint))
    whole = live.live_counts_once(spark, f"{sf001}/feed_messages.parquet", "category")
    assert _bag(read_latest(spark, folder).collect()) == _bag(whole.collect())


def test_snapshot_after_each_load(spark, sf001):
    from aerofeed.plans import dashboard
    from aerofeed.streaming.sink import read_latest
    root = _scratch()
    target = Target.parquet(f"{root}/t")
    handle = load_batch(target, snapshot=f"{root}/snap")
    handle(spark.read.parquet(f"{sf001}/feed_messages.parquet"), 0)
    got = read_latest(spark, f"{root}/snap").collect()
    want = dashboard.dashboard_snapshot(table_scan(spark, target)).collect()
    assert _bag(got) == _bag(want)


def test_live_state_keeps_earliest_version_across_batches(spark):
    from aerofeed.schemas import MESSAGE_SCHEMA
    from aerofeed.sources.topic import file_topic_stream
    from aerofeed.streaming.sink import read_latest, run_to_completion
    root = _scratch()
    topic_dir, folder, checkpoint = f"{root}/topic", f"{root}/out", f"{root}/ck"
    t0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)

    def land(partition, private, mode):
        # Made-up page carrying one version of airport X.
        page = ('{"items":[{"_id":"X","icaoCode":"XXXX","private":%s}]}'
                % ("true" if private else "false"))
        row = [(None, bytearray(page.encode()), "airports", partition, 0, t0, 0)]
        spark.createDataFrame(row, MESSAGE_SCHEMA).coalesce(1).write.mode(mode).parquet(topic_dir)

    def run():
        run_to_completion(live.start_live_counts(file_topic_stream(spark, topic_dir), "access",
                                                 folder, checkpoint))
        return {r.access: r.total for r in read_latest(spark, folder).collect()}

    land(1, True, "errorifexists")
    assert run() == {"Est privé": 1}
    # A version from partition 0 comes earlier in arrival order, though it
    # is delivered later: it becomes the counted one.
    land(0, False, "append")
    assert run() == {"Est public": 1}


def test_resent_messages_give_no_changes(spark, sf001):
    """What the live counts handle per trigger follows the new airports, not all counted ones."""
    from aerofeed.streaming.sink import run_to_completion
    root = _scratch()
    second, first = _split_topic(spark, f"{sf001}/feed_messages.parquet", f"{root}/topic")
    seen, start_counts = [], live.counted
    live.counted = lambda changes, *rest: seen.append(changes.count()) or start_counts(changes, *rest)
    try:
        run = lambda: run_to_completion(live.start_live_counts(file_topic_stream(spark, f"{root}/topic"), "access", f"{root}/out", f"{root}/ck"))
        run()
        ids = {r.airport_id for r in coded_items(spark.read.parquet(f"{root}/topic")).select("airport_id").collect()}
        spark.read.parquet(f"{root}/topic").limit(3).write.parquet(f"{root}/again")
        spark.read.parquet(f"{root}/again").write.mode("append").parquet(f"{root}/topic")
        run()
    finally:
        live.counted = start_counts
    assert seen[0] == len(ids) and set(seen[1:]) == {0}


def test_load_reads_only_the_shares_of_its_ids(spark, sf001):
    from aerofeed.sources.table import id_share, stored_ids
    root = _scratch()
    plain, shared = Target.parquet(f"{root}/plain"), Target.parquet(f"{root}/shared", shares=32)
    store = spark.read.parquet(f"{sf001}/airport_store.parquet")
    messages = spark.read.parquet(f"{sf001}/feed_messages.parquet")
    for target in (plain, shared):
        table_append(store, target)
        load_batch(target)(messages, 0)
        load_batch(target)(messages, 1)
    assert _bag(table_scan(spark, shared).collect()) == _bag(table_scan(spark, plain).collect())
    few = store.where("airport_id IS NOT NULL").limit(2)
    # The scan itself leaves out the folders of all other shares.
    plan = stored_ids(spark, shared, few)._jdf.queryExecution().executedPlan().toString()
    numbers = {r[0] for r in few.select(id_share(shared)).collect()}
    found = re.search(r"PartitionFilters: \[.*?id_share#\d+ (?:IN \(([\d,]+)\)|= (\d+))", plan)
    assert found and {int(n) for n in (found[1] or found[2]).split(",")} == numbers
