"""Spatial pairs and clusters against brute force, the API side, and plan shapes."""

from __future__ import annotations

import itertools
import json
import os
import tempfile

import feed_model as model
import pytest
from conftest import table_rows

from aerofeed.functions.columns import normalise_code
from aerofeed.plans import api_reports, dashboard, feed_reports, geo_reports, store_audits
from aerofeed.sources.table import Target, table_append, table_scan
from aerofeed.operators.load import new_rows


def _pairs_brute_force(store, max_m=1000.0):
    pts = {}
    for r in store:
        if r["airport_id"] is not None and model.valid_point(r["longitude"], r["latitude"]):
            pts.setdefault(r["airport_id"], set()).add((r["longitude"], r["latitude"]))
    best = {}
    for a, b in itertools.combinations(sorted(pts), 2):
        d = min(model.haversine_m(*p, *q) for p in pts[a] for q in pts[b])
        if d <= max_m:
            best[(a, b)] = d
    return best


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_nearby_pairs(spark, request, folder):
    path = request.getfixturevalue(folder)
    store = table_rows(spark, path, "airport_store")
    want = _pairs_brute_force(store)
    got = {(r.id_a, r.id_b): r.distance_m for r in
           geo_reports.nearby_airport_pairs(spark.read.parquet(f"{path}/airport_store.parquet")).collect()}
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k] - want[k]) < 1e-6


def test_nearby_pairs_at_poles_and_antimeridian(spark):
    # Made-up positions around the places where longitude cells break down.
    rows = [("a", 179.9995, 10.0), ("b", -179.9995, 10.0), ("c", 0.0, 89.9999),
            ("d", 180.0, 89.9999), ("e", 10.0, 10.0), ("f", 10.0, 10.0091),
            ("g", 0.0, 0.0), ("h", 0.0, 0.000001), ("a", 179.9995, 10.0)]
    df = spark.createDataFrame(rows, "airport_id string, longitude double, latitude double")
    got = {(r.id_a, r.id_b) for r in geo_reports.nearby_airport_pairs(df).collect()}
    store = [dict(zip(("airport_id", "longitude", "latitude"), r)) for r in rows]
    assert got == set(_pairs_brute_force(store)) == {("a", "b"), ("c", "d")}


def _clusters_brute_force(store):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for r in store:
        if r["airport_id"] is not None:
            parent.setdefault(r["airport_id"], r["airport_id"])
    by_code = {}
    for r in store:
        code = (r["icao"] or "").strip().upper()
        if r["airport_id"] is not None and code:
            by_code.setdefault(code, []).append(r["airport_id"])
    for ids in by_code.values():
        for x in ids[1:]:
            union(ids[0], x)
    for a, b in _pairs_brute_force(store):
        union(a, b)
    groups = {}
    for x in parent:
        groups.setdefault(find(x), []).append(x)
    return {x: (min(g), len(g)) for g in groups.values() if len(g) > 1 for x in g}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_identity_clusters(spark, request, folder):
    path = request.getfixturevalue(folder)
    store = table_rows(spark, path, "airport_store")
    got = {r.airport_id: (r.cluster_id, r.cluster_size) for r in
           geo_reports.airport_identity_clusters(spark.read.parquet(f"{path}/airport_store.parquet")).collect()}
    assert got == _clusters_brute_force(store)


def test_long_chain_converges(spark):
    # Made-up positions 900 m apart along a meridian, in reverse id order, so
    # the smallest id sits at one end of a chain of 40, plus one shared code.
    rows = [(f"id{39 - i:03d}", None, 20.0, 10.0 + i * 0.0081) for i in range(40)]
    rows += [("zz1", "LINK", None, None), ("id020", "LINK", None, None)]
    df = spark.createDataFrame(rows, "airport_id string, icao string, longitude double, latitude double")
    got = {(r.cluster_id, r.cluster_size) for r in geo_reports.airport_identity_clusters(df).collect()}
    assert got == {("id000", 41)}


@pytest.mark.parametrize("length", [60, 1000])
def test_shuffled_chain_is_one_component(spark, length):
    import random
    from aerofeed.operators.components import connected_components
    ids = list(range(length))
    random.Random(1).shuffle(ids)
    edges = spark.createDataFrame(list(zip(ids[:-1], ids[1:], strict=True)), "src long, dst long")
    got = connected_components(edges).collect()
    assert len(got) == length and {r.label for r in got} == {0}


def test_ids_at_one_point_are_one_cluster(spark):
    rows = [(f"id{i:04d}", None, 20.0, 10.0) for i in range(1500)]
    df = spark.createDataFrame(rows, "airport_id string, icao string, longitude double, latitude double")
    got = geo_reports.airport_identity_clusters(df).groupBy("cluster_id", "cluster_size").count().collect()
    assert [tuple(r) for r in got] == [("id0000", 1500, 1500)]


def test_normalised_codes(spark):
    df = spark.createDataFrame([(" lszh ",), ("",), ("  ",), (None,), ("EGLL",)], "c string")
    assert [r[0] for r in df.select(normalise_code("c")).collect()] == ["LSZH", None, None, None, "EGLL"]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_api_log_queries(spark, request, folder):
    path = request.getfixturevalue(folder)
    log = spark.read.parquet(f"{path}/api_responses.parquet")
    rows = table_rows(spark, path, "api_responses")
    fields = {r.request_id: tuple(r)[1:] for r in api_reports.extract_page_fields(log).collect()}
    kept, repacked = {}, []
    for r in rows:
        page = model.load_object(r["body"])
        if page is None:
            assert fields[r["request_id"]] == (None,) * 6
            continue
        items = page.get("items")
        first = items[0] if isinstance(items, list) and items else None
        want = (*model.counters(r["body"]), model.text(model.get(first, "_id")),
                len(items) if isinstance(items, list) else None)
        assert fields[r["request_id"]] == want
        if r["http_status"] == 200 and isinstance(items, list):
            kept[r["request_id"]] = (model.int32(page.get("page")), r["body"])
            for pos, it in enumerate(items):
                if it is not None:
                    repacked.append((r["request_id"], pos, dict(zip(model.COLUMNS, model.flat_row(it)))))
    got = {r.request_id: (r.page, r.value) for r in api_reports.collect_api_pages(log).collect()}
    assert got == kept
    out = api_reports.repack_api_items(log).collect()
    assert len(out) == len(repacked)
    by_key = {(r.request_id, r.position): r for r in out}
    for rid, pos, want in repacked:
        r = by_key[(rid, pos)]
        assert r.airport_id == want["airport_id"]
        parsed = json.loads(r.value)
        assert set(parsed) == set(model.COLUMNS)
        for c in model.COLUMNS:
            v = parsed[c]
            if c in ("elevation_meters", "mag_declination", "geoid_height", "hae"):
                v = model.float32(v)
            assert v == want[c], c


@pytest.mark.parametrize("job, rows", [(api_reports.collect_api_pages_job, api_reports.collect_api_pages),
                                       (api_reports.repack_api_items_job, api_reports.repack_api_items)])
def test_jobs_return_what_they_published(spark, odd, job, rows):
    want = rows(spark.read.parquet(f"{odd}/api_responses.parquet"))
    got = job(spark, odd)
    assert got.dtypes == want.dtypes
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_published_records_round_trip(spark, odd):
    store = spark.read.parquet(f"{odd}/airport_store.parquet")
    out = api_reports.publish_airport_records(store).collect()
    rows = store.collect()
    assert len(out) == len(rows)
    got = sorted((r.key is None, r.key or "", r.value) for r in out)
    for r in out:
        parsed = json.loads(r.value)
        assert set(parsed) == set(store.columns) and parsed["airport_id"] == r.key
    back = sorted(repr(tuple(model.float32(v) if isinstance(v, float) and c in
                             ("elevation_meters", "mag_declination", "geoid_height", "hae") else v
                             for c, v in json.loads(r.value).items())) for r in out)
    want = sorted(repr(tuple(r)) for r in rows)
    assert len(got) == len(want) and back == want


def test_api_data_source_fetches_in_parallel(spark):
    folder = tempfile.mkdtemp(prefix="aerofeed-api-")
    for page in (1, 2, 4):
        with open(os.path.join(folder, f"page-{page}.json"), "w") as f:
            # Made-up API pages served from files.
            json.dump({"limit": 1, "totalCount": 4, "totalPages": 4, "page": page,
                       "items": [{"_id": f"p{page}", "icaoCode": "XX"}]}, f)
    landing = os.path.join(tempfile.mkdtemp(prefix="aerofeed-land-"), "responses")
    got = api_reports.fetch_api_pages(spark, f"file://{folder}/page-{{page}}.json",
                                      landing=landing, pages_per_partition=1, backoff="0")
    rows = got.collect()
    ok = sorted(r.page for r in rows if r.http_status == 200)
    assert ok == [1, 2, 4]
    missing = [r for r in rows if r.page == 3]
    assert [r.attempt for r in missing] == [1, 2, 3] and all(r.body is None for r in missing)
    discovered = api_reports.fetch_api_pages(spark, f"file://{folder}/page-{{page}}.json",
                                             maxAttempts="1", backoff="0")
    assert discovered.count() == 4


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_avoid_cross_joins(spark, sf001):
    topic = spark.read.parquet(f"{sf001}/feed_messages.parquet")
    store = spark.read.parquet(f"{sf001}/airport_store.parquet")
    frames = [dashboard.kpi_status(store), dashboard.elevation_scale(store),
              store_audits.stored_table_profile(store), feed_reports.airports_to_insert(topic, store),
              feed_reports.batch_load_metrics(topic, store), feed_reports.upsert_airport_store(topic, store),
              geo_reports.nearby_airport_pairs(store), feed_reports.late_feed_messages(topic),
              dashboard.dashboard_snapshot(store)]
    for df in frames:
        plan = _plan(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                    "BroadcastNestedLoopJoin"):
            assert bad not in plan, (bad, plan)


def test_flattening_parses_each_page_once(spark, sf001):
    topic = spark.read.parquet(f"{sf001}/feed_messages.parquet")
    plan = _plan(feed_reports.flatten_feed_items(topic))
    assert plan.count("from_json") == 1
    for df in (feed_reports.page_envelope_checks(topic), feed_reports.quarantine_bad_messages(topic),
               feed_reports.item_type_violations(topic)):
        plan = _plan(df)
        assert plan.count("parseJson") + plan.count("from_json") == 1, plan


def test_a_load_parses_each_page_once(spark, sf001):
    topic = spark.read.parquet(f"{sf001}/feed_messages.parquet")
    store = spark.read.parquet(f"{sf001}/airport_store.parquet")
    for load in (feed_reports.airports_to_insert, feed_reports.batch_load_metrics):
        df = load(topic, store)
        df.collect()
        # The outer plan as it ran: an exchange that is used again is not computed again.
        ran = _plan(df).split("\n+- == Initial Plan ==")[0]
        assert ran.count("from_json") == 1, load.__name__


def test_key_scan_reads_only_the_key(spark, sf001):
    folder = os.path.join(tempfile.mkdtemp(prefix="aerofeed-keys-"), "table")
    target = Target.parquet(folder)
    table_append(spark.read.parquet(f"{sf001}/airport_store.parquet"), target)
    keys = table_scan(spark, target, columns=["airport_id"])
    plan = _plan(new_rows(keys, keys))
    assert "ReadSchema: struct<airport_id:string>" in plan


def test_normalised_codes_trim_unicode_spaces(spark):
    df = spark.createDataFrame([(" egll　",), ("\tk jfk \n",)], "c string")
    assert [r[0] for r in df.select(normalise_code("c")).collect()] == ["EGLL", "K JFK"]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_api_page_coverage(spark, request, folder):
    from urllib.parse import parse_qs, urlsplit
    path = request.getfixturevalue(folder)
    rows = table_rows(spark, path, "api_responses")
    per = {}
    for r in rows:
        q = parse_qs(urlsplit(r["url"]).query).get("page", [None])[0]
        page = int(q) if q is not None and q.isdigit() else None
        page_obj = model.load_object(r["body"])
        ok = (r["http_status"] == 200 and page_obj is not None
              and isinstance(page_obj.get("items"), list))
        p = per.setdefault(page, {"n": 0, "ok": 0, "last": None})
        p["n"] += 1
        p["ok"] += ok
        key = (r["requested_at"], r["request_id"])
        if p["last"] is None or key > p["last"][0]:
            p["last"] = (key, r["http_status"])
    want = {k: (v["n"], v["ok"], v["last"][1], v["ok"] == 0) for k, v in per.items()}
    log = spark.read.parquet(f"{path}/api_responses.parquet")
    got = {r.page: tuple(r)[1:] for r in api_reports.api_page_coverage(log).collect()}
    assert got == want


@pytest.mark.parametrize("panel", ["kpi_status", "dashboard_snapshot"])
def test_panels_scan_the_table_once(spark, sf001, panel):
    store = spark.read.parquet(f"{sf001}/airport_store.parquet")
    df = getattr(dashboard, panel)(store)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    final = final.split("+- == Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1, final
