"""Missing and removed airports, changes between crawls, the topic archive and
the analysis table against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import re
import tempfile
from collections import defaultdict

import feed_model as model
import pytest
from conftest import table_rows

from aerofeed.plans import analysis_table, load_reports, source_changes
from aerofeed.runtime import new_database, new_location
from aerofeed.schemas import AIRPORT_COLUMNS
from aerofeed.sources.table import Target, read_table, table_append, table_scan
from aerofeed.sources.topic import file_topic_stream
from aerofeed.streaming import archive
from aerofeed.streaming.sink import run_to_completion

FOLDERS = pytest.mark.parametrize("folder", ["tiny", "odd", "sf001"])


def _sorted(rows):
    return sorted(repr(tuple(r)) for r in rows)


def _missing(fetches, messages, log, store):
    stored = {r["airport_id"] for r in store}
    items = [r for r in model.feed_items(messages) if r["airport_id"] is not None]
    fetched = [model.text(model.get(i, "_id")) for f in fetches if f["http_status"] == 200 for _, i in model.page_items(f["body"])]
    out = []
    for i in ({r["airport_id"] for r in items} | set(fetched)) - stored - {None}:
        sent = [r for r in items if r["airport_id"] == i]
        coded = sorted({(r["partition"], r["offset"]) for r in sent if r["icao"] is not None})
        loads = [g["status"] for g in log for p, o in coded if g["partition"] == p and g["first_offset"] <= o <= g["last_offset"]]
        reason = ("not_published" if not sent else "no_code" if not coded else "not_loaded" if not loads
                  else "lost" if "written" in loads else "write_failed")
        out.append((i, reason, *(coded[0] if coded else (None, None))))
    return out


@FOLDERS
def test_missing_airports(spark, request, folder):
    folder = request.getfixturevalue(folder)
    want = _missing(*[table_rows(spark, folder, t) for t in ("api_responses", "feed_messages", "load_log", "airport_store")])
    assert _sorted(load_reports.explain_missing_airports_job(spark, folder).collect()) == _sorted(want)


def _page(*items):
    """A made-up API page."""
    import json
    return json.dumps({"items": [{"_id": i, "icaoCode": code, "name": name} for i, code, name in items]})


def _messages(spark, rows):
    """Made-up messages of (partition, offset, day, page)."""
    start = dt.datetime(2026, 1, 1)
    return spark.createDataFrame([(bytearray(v.encode()), p, o, start + dt.timedelta(days=d)) for p, o, d, v in rows],
                                 "value binary, partition int, offset long, timestamp timestamp")


def test_every_reason(spark):
    messages = _messages(spark, [(0, 0, 0, _page(("c", None, "n"), ("s", "S", "n"))), (0, 1, 0, _page(("w", "W", "n"), ("l", "", "n"))),
                                 (0, 5, 0, _page(("l", "L", "n"))), (1, 0, 0, _page(("u", "U", "n"), ("l", "L", "n")))])
    fetches = spark.createDataFrame([(200, _page(("p", "P", "n"), ("s", "S", "n"))), (502, _page(("x", "X", "n")))], "http_status int, body string")
    log = spark.createDataFrame([(0, 0, 2, "failed"), (0, 0, 1, None), (0, 4, 9, "written")], "partition int, first_offset long, last_offset long, status string")
    got = load_reports.explain_missing_airports(fetches, messages, log, spark.createDataFrame([("s",)], "airport_id string"))
    assert {tuple(r) for r in got.collect()} == {("p", "not_published", None, None), ("c", "no_code", None, None), ("u", "not_loaded", 1, 0),
                                                 ("w", "write_failed", 0, 1), ("l", "lost", 0, 1)}


def _changes(messages):
    starts, before = [], None
    for at in sorted(m["timestamp"] for m in messages):
        if before is None or at - before > dt.timedelta(hours=24):
            starts.append(at)
        before = at
    listed = defaultdict(dict)
    for r in sorted(model.feed_items(messages), key=model.order_key):
        if r["airport_id"] is not None:
            listed[r["airport_id"]][sum(s <= r["timestamp"] for s in starts) - 1] = r
    out = []
    for i, crawls in listed.items():
        numbers = sorted(crawls)
        if numbers[0] > 0:
            out.append((starts[numbers[0]], i, "added", None))
        for a, b in zip(numbers, numbers[1:]):
            names = [c for c in model.COLUMNS if crawls[a][c] != crawls[b][c]]
            if names:
                out.append((starts[b], i, "changed", ",".join(names)))
        if len(starts) - 1 - numbers[-1] >= 3:
            out.append((starts[numbers[-1] + 1], i, "removed", None))
    return out


@FOLDERS
def test_crawl_changes(spark, request, folder):
    folder = request.getfixturevalue(folder)
    want = _changes(table_rows(spark, folder, "feed_messages"))
    assert _sorted(source_changes.crawl_changes_job(spark, folder).collect()) == _sorted(want)


def test_an_airport_that_pauses_is_not_removed(spark):
    pages = {0: [("a", "A", "one"), ("b", None, "b"), ("z", "Z", "z")], 10: [("b", None, "b")], 20: [("b", None, "b"), ("n", "N", "n")],
             30: [("a", "A", "two"), ("b", "B", "b")], 40: [("b", "B", "b")]}
    messages = _messages(spark, [(0, d, d, _page(*items)) for d, items in pages.items()])
    got = {(r.crawl_start.day, *tuple(r)[1:]) for r in source_changes.crawl_changes(messages).collect()}
    assert got == {(31, "a", "changed", "name"), (31, "b", "changed", "icao"), (21, "n", "added", None), (11, "z", "removed", None)}
    assert source_changes.crawl_changes(messages.where("false")).count() == 0


def _retired(store, messages):
    seen = {}
    for r in model.feed_items(messages):
        seen[r["airport_id"]] = max(seen.get(r["airport_id"], r["timestamp"]), r["timestamp"])
    limit = max(m["timestamp"] for m in messages) - dt.timedelta(days=35)
    return [(*[r[c] for c in AIRPORT_COLUMNS], seen.get(r["airport_id"])) for r in store
            if r["airport_id"] is not None and not (r["airport_id"] in seen and seen[r["airport_id"]] >= limit)]


@FOLDERS
def test_removed_airports_move_to_the_archive(spark, request, folder):
    folder = request.getfixturevalue(folder)
    messages = read_table(spark, folder, "feed_messages")
    store = Target.table(f"{new_database(spark, 'retire')}.airports")
    table_append(read_table(spark, folder, "airport_store"), store)
    gone = Target.parquet(new_location(spark, "retired"))
    before = table_scan(spark, store).collect()
    want = _retired([r.asDict() for r in before], table_rows(spark, folder, "feed_messages"))
    archived = lambda: _sorted(table_scan(spark, gone, schema=source_changes.ARCHIVE_SCHEMA).collect())
    assert source_changes.retire_removed_airports(messages.where("false"), store, gone) == 0
    assert source_changes.retire_removed_airports(messages, store, gone) == len(want)
    assert archived() == _sorted(want)
    left = table_scan(spark, store).collect()
    assert _sorted([*left, *[w[:-1] for w in want]]) == _sorted(before)
    assert source_changes.retire_removed_airports(messages, store, gone) == 0
    # As after a failure between the two writes: the rows are archived and still stored.
    table_append(spark.createDataFrame([w[:-1] for w in want], table_scan(spark, store).schema), store)
    assert source_changes.retire_removed_airports(messages, store, gone) == len(want)
    assert archived() == _sorted(want) and _sorted(table_scan(spark, store).collect()) == _sorted(left)


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_archive_holds_every_message_once(spark, request, folder):
    folder = request.getfixturevalue(folder)
    messages = {(m["partition"], m["offset"]): m for m in table_rows(spark, folder, "feed_messages")}
    got = archive.archive_topic_job(spark, folder).collect()
    assert _sorted(got) == _sorted((*m.values(), m["timestamp"].date()) for m in messages.values())


def test_archive_goes_on_after_a_restart(spark, tiny):
    topic, folder, checkpoint = (tempfile.mkdtemp(prefix="aerofeed-archive-") + end for end in ("/topic", "/archive", "/checkpoint"))
    messages = read_table(spark, tiny, "feed_messages")
    rows = lambda: archive.archived_messages(spark, folder).select("partition", "offset").collect()

    def run(place):
        run_to_completion(archive.archive_topic(file_topic_stream(spark, topic), folder, place, {"availableNow": True}))

    messages.where("offset % 2 = 0").write.parquet(topic)
    run(checkpoint)
    assert len(rows()) == messages.where("offset % 2 = 0").count()
    messages.where("offset % 2 = 1").write.mode("append").parquet(topic)
    run(checkpoint)
    run(checkpoint)
    run(checkpoint + "-lost")        # read anew from the start
    assert _sorted(rows()) == _sorted(messages.select("partition", "offset").collect())


def _clean(r):
    out = dict(r)
    for c, v in r.items():
        if isinstance(v, str) and c != "airport_id":
            v = v.strip() or None
        if v is not None and c in ("icao", "iata", "country"):
            v = v.upper()
        if c == "country" and v is not None and not re.fullmatch("[A-Z]{2}", v):
            v = None
        if c in ("created_at", "updated_at") and v is not None:
            try:
                v = dt.datetime.strptime(v, "%Y-%m-%dT%H:%M:%S.%fZ") if re.fullmatch(r"[0-9T:-]{19}\.[0-9]{3}Z", v) else None
            except ValueError:
                v = None
        if isinstance(v, float) and math.isnan(v) or c == "runway_count" and v == -1:
            v = None
        out[c] = v
    if not model.valid_point(r["longitude"], r["latitude"]):
        out["longitude"] = out["latitude"] = None
    return out


def _merged(store):
    by_id = defaultdict(list)
    for r in map(_clean, store):
        if r["airport_id"] is not None:
            by_id[r["airport_id"]].append(r)
    at = lambda r: r["updated_at"] or dt.datetime.min
    out = []
    for rows in by_id.values():
        pick = lambda *names: max(((at(r), *[r[n] for n in names]) for r in rows if r[names[0]] is not None), default=(None,) * 3)[1:]
        point = dict(zip(("longitude", "latitude"), pick("longitude", "latitude")))
        out.append(tuple(point[c] if c in point else pick(c)[0] for c in AIRPORT_COLUMNS))
    return out


@FOLDERS
def test_clean_airports(spark, request, folder):
    folder = request.getfixturevalue(folder)
    got = analysis_table.clean_airport_table_job(spark, folder)
    assert got.columns == list(AIRPORT_COLUMNS)
    assert _sorted(got.collect()) == _sorted(_merged(table_rows(spark, folder, "airport_store")))


def test_clean_values_of_odd_rows(spark, tiny):
    """Made-up rows: newest value wins column by column, invalid ones never do."""
    schema = read_table(spark, tiny, "airport_store").schema
    empty = dict.fromkeys(schema.names)
    rows = [{**empty, "airport_id": " a", "name": " old ", "icao": " lf ", "country": "fra", "longitude": 200.0, "latitude": 5.0,
             "runway_count": 2, "hae": float("nan"), "updated_at": "2026-01-05T00:00:00.000Z", "created_at": "2026-02-30T00:00:00.000Z"},
            {**empty, "airport_id": " a", "name": " ", "country": "fr", "longitude": 1.0, "latitude": 2.0, "runway_count": -1,
             "updated_at": "2026-03-05T00:00:00.000Z", "created_at": "2026-03-05"},
            {**empty, "airport_id": " a", "name": "undated", "icao": "ZZ", "longitude": 9.0, "latitude": 9.0, "updated_at": "yesterday"},
            {**empty, "name": "nobody"}]
    store = spark.createDataFrame([tuple(r.values()) for r in rows], schema)
    target, aside = (Target.parquet(new_location(spark, name)) for name in ("clean", "aside"))
    analysis_table.write_clean_airports(store, target, aside)
    r = table_scan(spark, target, schema=analysis_table.CLEAN_SCHEMA).collect()
    assert len(r) == 1 and (r[0].airport_id, r[0].name, r[0].icao, r[0].country, r[0].longitude, r[0].latitude, r[0].runway_count, r[0].hae, r[0].created_at) \
        == (" a", "old", "LF", "FR", 1.0, 2.0, 2, None, None)
    assert r[0].updated_at == dt.datetime(2026, 3, 5)
    assert [x.name for x in table_scan(spark, aside).collect()] == ["nobody"]
