"""From the fetch log to the stored table, run once, again, and over a longer log."""

from __future__ import annotations

import uuid

import feed_model as model
import pytest

from aerofeed.runtime import new_location
from aerofeed.sources.table import Target, read_table, table_append, table_reset, table_scan
from aerofeed.sources.topic import file_topic_stream
from aerofeed.streaming.chain import PUBLISHED_SCHEMA, REJECTED_SCHEMA, collect_and_load
from aerofeed.streaming.load import rebuild_airport_table


def _bag(rows):
    return sorted(repr(tuple(r)) for r in rows)


def _pages(log):
    """The log's kept fetches as messages in the order of their requests."""
    kept = [r for r in log if r.http_status == 200 and isinstance((model.load_object(r.body) or {}).get("items"), list)]
    kept.sort(key=lambda r: (r.requested_at, r.request_id))
    return [{"partition": 0, "offset": i, "timestamp": r.requested_at, "value": r.body, "request_id": r.request_id} for i, r in enumerate(kept)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_chain(spark, request, folder):
    folder = request.getfixturevalue(folder)
    log, store = (read_table(spark, folder, name) for name in ("api_responses", "airport_store"))
    topic = new_location(spark, "topic")
    target, rejects = (Target.parquet(new_location(spark, name)) for name in ("target", "rejects"))
    table_append(store, target)
    run = lambda fetches: collect_and_load(fetches, topic, rejects, target, checkpoint).collect()
    checkpoint = new_location(spark, "checkpoint")
    rows = sorted(log.collect(), key=lambda r: (r.requested_at, r.request_id))
    early = log.where(log.requested_at <= rows[len(rows) // 2].requested_at)
    run(early)
    got = run(log)
    pages = _pages(rows)
    first = model.first_coded(model.feed_items(pages))
    stored = {r.airport_id for r in store.collect()}
    fresh = [model.flat(r) for i, r in first.items() if i not in stored]
    assert _bag(got) == _bag([*store.collect(), *fresh])
    published = table_scan(spark, Target.parquet(topic), schema=PUBLISHED_SCHEMA).orderBy("offset").collect()
    assert [(r.request_id, bytes(r.value).decode()) for r in published] == [(p["request_id"], p["value"]) for p in pages]
    assert len({r.offset for r in published}) == len(pages)
    kept = {p["request_id"] for p in pages}
    aside = table_scan(spark, rejects, schema=REJECTED_SCHEMA).collect()
    assert sorted((r.request_id, r.http_status or 0) for r in aside) == sorted((r.request_id, r.http_status or 0) for r in rows if r.request_id not in kept)
    assert _bag(run(log)) == _bag(got)
    assert table_scan(spark, Target.parquet(topic)).count() == len(pages)


def test_rebuild_drops_what_the_table_held(spark, tiny):
    database = f"rebuilt_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{new_location(spark, database)}'")
    target = Target.table(f"{database}.airports")
    table_reset(spark, target)
    table_append(read_table(spark, tiny, "airport_store"), target)
    assert table_scan(spark, target).count() > 0
    got = rebuild_airport_table(file_topic_stream(spark, f"{tiny}/feed_messages.parquet"), target).collect()
    messages = [r.asDict() for r in read_table(spark, tiny, "feed_messages").collect()]
    assert _bag(got) == _bag(model.flat(r) for r in model.first_coded(model.feed_items(messages)).values())
