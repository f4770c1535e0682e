"""The version history, the load lag and the nearest aerodromes against plain versions."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import duckdb
import pytest
from conftest import table_rows

from aerofeed.operators.geo import nearest_places
from aerofeed.plans import geo_reports, load_reports


def _metres(a, b):
    (x1, y1), (x2, y2) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * 6_371_008.8 * math.asin(math.sqrt(min(1.0, h)))


def _closest(searched, places):
    """{id: smallest distance to a place of another id}, by trying all."""
    out = {}
    for i, p in searched:
        far = [_metres(p, q) for j, q in places if j != i]
        out[i] = min([x for x in (out.get(i), min(far, default=None)) if x is not None], default=None)
    return out


def _same(rows, want, places):
    assert {r[0] for r in rows} == set(want) and len(rows) == len(want)
    points = defaultdict(list)
    for i, p in places:
        points[i].append(p)
    for r in rows:
        if want[r[0]] is None:
            assert r.nearest_id is None and r.distance_m is None
        else:
            assert r.distance_m == pytest.approx(want[r[0]], rel=1e-9, abs=1e-3) and r.nearest_id in points and r.nearest_id != r[0]


def _valid(r):
    x, y = r["longitude"], r["latitude"]
    return None not in (r["airport_id"], x, y) and -180 <= x <= 180 and -90 <= y <= 90 and (x, y) != (0, 0)


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_nearest_aerodromes(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows = [r for r in table_rows(spark, folder, "airport_store") if _valid(r)]
    point = lambda r: (r["airport_id"], (r["longitude"], r["latitude"]))
    places = [point(r) for r in rows if r["airport_type"] in (1, 2, 3, 5, 6)]
    _same(geo_reports.nearest_aerodromes_job(spark, folder).collect(), _closest(map(point, rows), places), places)


def test_nearest_places_everywhere_on_the_globe(spark):
    """Crowds, one point with many ids, poles, the 180th meridian and lonely places."""
    chance = random.Random(4)
    places = [(f"c{i}", (10 + chance.random() / 100, 50 + chance.random() / 100)) for i in range(120)]
    places += [(f"s{i}", (20.0, 20.0)) for i in range(40)] + [("p", (0.0, 90.0)), ("q", (77.0, 89.9)), ("e", (179.99, -10.0)), ("w", (-179.99, -10.0))]
    searched = places + [(f"x{i}", (chance.uniform(-180, 180), chance.uniform(-90, 90))) for i in range(150)] + [("x0", (5.0, 5.0))]
    table = lambda rows: spark.createDataFrame([(i, *p) for i, p in rows], "airport_id string, longitude double, latitude double")
    _same(nearest_places(table(searched), table(places)).collect(), _closest(searched, places), places)
    one = table([("a", (1.0, 1.0)), ("a", (2.0, 2.0))])
    assert [tuple(r) for r in nearest_places(one, one).collect()] == [("a", None, None)]
    assert nearest_places(one, one.where("false")).first().nearest_id is None
    assert nearest_places(one.where("false"), one).count() == 0


def _lag(messages, log):
    out = {}
    for m in messages:
        loaded = any(g["partition"] == m["partition"] and g["status"] == "written"
                     and g["first_offset"] <= m["offset"] <= g["last_offset"] for g in log)
        out.setdefault(m["partition"], []).append((m["offset"], m["timestamp"], loaded))
    top = lambda rows, k: max((r[k] for r in rows), default=None)
    return {p: (*(top([r for r in rows if r[2]], k) for k in (0, 1)), top(rows, 0), top(rows, 1), sum(not r[2] for r in rows))
            for p, rows in out.items()}


@pytest.mark.parametrize("folder", ["tiny", "odd", "sf001"])
def test_topic_load_lag(spark, request, folder):
    folder = request.getfixturevalue(folder)
    got = {r.partition: tuple(r)[1:] for r in load_reports.topic_load_lag_job(spark, folder).collect()}
    assert got == _lag(table_rows(spark, folder, "feed_messages"), table_rows(spark, folder, "load_log"))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_topic_load_lag_matches_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("feed_messages", "load_log"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    want = [tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") else v for v in r) for r in con.execute(load_reports.TOPIC_LOAD_LAG_SQL).fetchall()]
    assert sorted(map(tuple, load_reports.topic_load_lag_job(spark, folder).collect())) == sorted(want)


def test_overlapping_loads_count_once(spark):
    """Ranges that touch, nest, repeat or end before they start, over several chunks."""
    chance = random.Random(5)
    log = [(chance.randrange(3), a := chance.randrange(300), a + chance.randrange(-5, 40), chance.choice(["written", "failed", None]))
           for _ in range(40)]
    log = spark.createDataFrame(log, "partition int, first_offset long, last_offset long, status string")
    messages = spark.range(1200).selectExpr("int(id % 4) AS partition", "id div 4 AS offset", "timestamp_seconds(id * 37 % 1000) AS timestamp")
    got = {r.partition: tuple(r)[1:] for r in load_reports.topic_load_lag(messages, log, chunk=7).collect()}
    assert got == _lag([r.asDict() for r in messages.collect()], [r.asDict() for r in log.collect()])
    assert got[3][0] is None
    ranges = sorted(map(tuple, load_reports.loaded_ranges(log).collect()))
    assert all(a[0] < b[0] or a[2] < b[1] for a, b in zip(ranges, ranges[1:]))
