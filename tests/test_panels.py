"""Figures kept current by every load batch against a recount of the whole table."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from aerofeed.runtime import new_location
from aerofeed.schemas import ACCESS_LABELS, CATEGORY_LABELS, CATEGORY_OTHER
from aerofeed.sources.table import Target, read_table, table_append, table_scan
from aerofeed.sources.topic import file_topic_stream
from aerofeed.streaming.load import load_topic_folder
from aerofeed.streaming.panels import load_and_count, maintain_panels, stored_panels
from aerofeed.streaming.sink import run_to_completion


def _recount(rows):
    out = Counter()
    category = {code: label for codes, label in CATEGORY_LABELS for code in codes}
    for r in rows:
        if r.airport_id is not None:
            out.update([("total", None), ("country", r.country)])
        out.update([("access", ACCESS_LABELS[r.is_private]), ("category", category.get(r.airport_type, CATEGORY_OTHER))])
        if r.elevation_meters is not None and math.isfinite(r.elevation_meters):
            out["elevation", str(math.floor(r.elevation_meters / 500) * 500)] += 1
    out["countries", None] = len({r.country for r in rows} - {None})
    return {k: n for k, n in out.items() if n}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_figures_follow_the_table(spark, request, folder):
    folder = request.getfixturevalue(folder)
    topic, panels = new_location(spark, "topic"), new_location(spark, "panels")
    target, plain = (Target.parquet(new_location(spark, name)) for name in ("counted", "plain"))
    for t in (target, plain):
        table_append(read_table(spark, folder, "airport_store"), t)
    messages = read_table(spark, folder, "feed_messages")
    shown = lambda: {(r.panel, r.label): r.value for r in stored_panels(spark, panels).collect()}
    table = lambda t: sorted(map(repr, table_scan(spark, t).collect()))
    run = lambda: run_to_completion(maintain_panels(file_topic_stream(spark, topic), target, panels, {"availableNow": True}))
    for odd_pages in (0, 1):
        messages.where(f"offset % 2 = {odd_pages}").coalesce(1).write.mode("append").parquet(topic)
        run()
        assert shown() == _recount(table_scan(spark, target).collect())
    load_topic_folder(spark, topic, plain, new_location(spark, "checkpoint"), max_files_per_trigger=1)
    assert table(target) == table(plain)
    before = shown(), table(target)
    run()
    load_and_count(target, panels)(messages.where("offset % 2 = 1"), 1)
    assert (shown(), table(target)) == before


def test_a_batch_that_failed_half_way_is_completed(spark, tiny):
    target, panels = Target.parquet(new_location(spark, "target")), new_location(spark, "panels")
    store, messages = read_table(spark, tiny, "airport_store").limit(5), read_table(spark, tiny, "feed_messages")
    table_append(store, target)
    maintain_panels(file_topic_stream(spark, f"{tiny}/feed_messages.parquet").where("false"), target, panels, {"availableNow": True}).awaitTermination()
    handle = load_and_count(target, panels)

    class Down(Exception):
        pass

    import aerofeed.streaming.panels as module
    real = module.panel_counts
    module.panel_counts = lambda rows: (_ for _ in ()).throw(Down())
    try:
        with pytest.raises(Down):       # after the rows were appended, before their figures
            handle(messages, 7)
    finally:
        module.panel_counts = real
    handle(messages, 7)
    rows = table_scan(spark, target).collect()
    assert len(rows) > 5 and {(r.panel, r.label): r.value for r in stored_panels(spark, panels).collect()} == _recount(rows)
