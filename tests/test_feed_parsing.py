"""Parsing and flattening of hand-built pages with every kind of defect.

The messages below are made up for the test; several are deliberately
broken (truncated, not an object, wrongly typed fields).
"""

from __future__ import annotations

import datetime as dt
import json

import feed_model as model
import pytest

from aerofeed.operators.feed import (explode_items, explode_page_items, feed_items,
                                     page_documents)
from aerofeed.plans import feed_reports
from aerofeed.schemas import AIRPORT_COLUMNS, MESSAGE_SCHEMA

T0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)

PAGES = [
    # 0: a normal page with a duplicate id and an item without a code
    '{"limit":100,"totalCount":3,"totalPages":1,"page":1,"items":['
    '{"_id":"a1","name":"Alpha","icaoCode":"XAAA","country":"FR","type":2,"private":false,'
    '"geometry":{"type":"Point","coordinates":[2.5,48.75]},"elevation":{"value":120},'
    '"runways":[{"designator":"09"},{}]},'
    '{"_id":"a1","name":"Alpha twin","icaoCode":"XAAA"},{"_id":"a2","name":"No code"}]}',
    # 1: empty code, short coordinates, null id, null element
    '{"page":2,"items":[{"_id":"a3","name":"Short","icaoCode":"","type":0,'
    '"geometry":{"coordinates":[7.0]}},{"name":"No id","icaoCode":"XNUL","runways":[]},null]}',
    # 2: truncated
    '{"page":3,"items":[{"_id":"a9"',
    # 3: empty page
    '{"page":4,"items":[]}',
    # 4: wrongly typed fields; the siblings must survive
    '{"page":1.5,"limit":"20","items":[{"_id":"a2","name":"Now coded","icaoCode":"XBBB",'
    '"type":"two","private":true,"elevation":{"value":"279","unit":0},'
    '"magneticDeclination":3,"country":{"code":"DE"},"iataCode":12,'
    '"geometry":{"coordinates":[1,"x"]},"trafficType":[1,2.5],"runways":"none"}]}',
    # 5: a bare item with no envelope
    '{"_id":"a4","icaoCode":"XCCC"}',
    # 6: a top-level array of pages
    '[{"page":1,"items":[{"_id":"x1","icaoCode":"XX"}]}]',
    # 7: items sent as text
    '{"page":2,"items":"abc"}',
    # 8: HTML error text
    '<html><body>502 Bad Gateway</body></html>',
    # 9: an element that is not an object, raw and escaped unicode, big ints
    '{"page":5,"totalCount":1,"totalPages":1,"limit":1,"items":[5,{"_id":"a5",'
    '"name":"Z\\u00fcrich 東京 \\"quoted\\" back\\\\slash","icaoCode":" lszh ",'
    '"type":99999999999,"__v":3.0,"elevationGeoid":{"geoidHeight":1e2,"hae":-0.5},'
    '"ppr":"true","winchOnly":null,"runways":[{"designator":"14"},null]}]}',
    # 10: a null value is handled separately
    None,
]


@pytest.fixture(scope="module")
def messages(spark):
    rows = []
    for i, text in enumerate(PAGES):
        value = None if text is None else bytearray(text.encode("utf-8"))
        rows.append((None, value, "airports", i % 2, i, T0 + dt.timedelta(hours=i), 0))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def _model_messages(messages):
    return [r.asDict() for r in messages.collect()]


def test_flat_rows_match_model(messages):
    got = sorted(tuple(r) for r in feed_items(messages, keep=("partition", "offset"))
                 .select("partition", "offset", "position", *AIRPORT_COLUMNS).collect())
    want = sorted((r["partition"], r["offset"], r["position"], *model.flat(r))
                  for r in model.feed_items(_model_messages(messages)))
    assert got == want


def test_defects(messages):
    rows = {(r.offset, r.position): r for r in feed_items(messages, keep=("offset",)).collect()}
    assert set(rows) == {(0, 0), (0, 1), (0, 2), (1, 0), (1, 1), (4, 0), (9, 0), (9, 1)}
    alpha = rows[(0, 0)]
    assert (alpha.longitude, alpha.latitude, alpha.runway_count) == (2.5, 48.75, 2)
    short = rows[(1, 0)]
    assert (short.icao, short.latitude, short.runway_count) == ("", None, -1)
    typed = rows[(4, 0)]
    assert typed.airport_type is None and typed.elevation_meters is None
    assert typed.country is None and typed.iata is None and typed.longitude is None
    assert typed.is_private is True and typed.mag_declination == 3.0 and typed.runway_count == -1
    assert rows[(9, 0)].airport_id is None and rows[(9, 0)].runway_count == -1
    zurich = rows[(9, 1)]
    assert zurich.name == 'Zürich 東京 "quoted" back\\slash'
    assert zurich.airport_type is None and zurich.ppr is None
    assert (zurich.geoid_height, zurich.hae, zurich.runway_count) == (100.0, -0.5, 2)


def test_fast_and_strict_explode_agree(messages):
    fast = explode_page_items(messages.select("offset", "value")).select("offset", "position")
    strict = explode_items(page_documents(messages.select("offset", "value"))) \
        .select("offset", "position")
    assert sorted(fast.collect()) == sorted(strict.collect())


def test_envelope_status(messages):
    got = {r.offset: tuple(r)[2:] for r in feed_reports.parse_feed_envelopes(messages).collect()}
    for m in _model_messages(messages):
        st = model.status(m["value"])
        count = len(model.page_items(m["value"])) if st in ("ok", "empty") else None
        assert got[m["offset"]] == (st, *model.counters(m["value"]), count), m["offset"]


def test_quarantine(messages):
    got = {(r.offset, r.reason) for r in feed_reports.quarantine_bad_messages(messages).collect()}
    assert got == {(2, "unparsable"), (5, "no_items"), (6, "unparsable"), (7, "no_items"),
                   (8, "unparsable"), (10, "null_value")}


def test_type_violations(messages):
    got = {(r.offset, r.position, r.field, r.found_type)
           for r in feed_reports.item_type_violations(messages).collect()}
    from aerofeed.schemas import DECLARED_JSON_TYPES
    want = set()
    for m in _model_messages(messages):
        for pos, item in model.page_items(m["value"]):
            for p, declared in DECLARED_JSON_TYPES:
                present, v = model.lookup(item, p)
                if present and v is not None and not model.declared_ok(v, declared):
                    want.add((m["offset"], pos, p, model.found_type(v)))
    assert got == want
    assert (4, 0, "type", "string") in got and (9, 1, "__v", "number") in got


def test_page_checks(messages):
    got = {r.offset: tuple(r)[2:] for r in feed_reports.page_envelope_checks(messages).collect()}
    assert set(got) == {0, 1, 3, 4, 9}
    assert got[0] == (True, True, True, True)
    assert got[9] == (True, False, False, True)
    assert got[4] == (None, None, None, None)


def test_repacked_json_round_trips(spark, messages):
    from aerofeed.functions.json import fields_to_json
    flat = feed_items(messages, keep=())
    for r in flat.select(fields_to_json(AIRPORT_COLUMNS).alias("v"), *AIRPORT_COLUMNS).collect():
        parsed = json.loads(r.v)
        assert list(parsed) == list(AIRPORT_COLUMNS)
        for c in AIRPORT_COLUMNS:
            want = r[c]
            if isinstance(want, float) and c in ("elevation_meters", "mag_declination",
                                                 "geoid_height", "hae"):
                assert model.float32(parsed[c]) == want
            else:
                assert parsed[c] == want


def test_parse_envelope_types_the_whole_page(messages):
    from aerofeed.operators.feed import parse_envelope
    rows = {r.offset: r.data for r in parse_envelope(messages).collect()}
    assert rows[0].limit == 100 and rows[0].items[0]._id == "a1"
    assert rows[0].items[0].geometry.coordinates == [2.5, 48.75]
    assert rows[2] is None and rows[6] is None and rows[8] is None
    assert rows[7].page == 2 and rows[7].items is None
    assert rows[4].page is None and rows[4].items[0].type is None
    assert rows[4].items[0].private is True and rows[4].items[0].trafficType is None
    assert rows[9].items[0]._id is None and rows[9].items[1].runways[1] is None


def test_batch_metrics(spark, messages):
    from aerofeed.operators.load import batch_metrics
    from aerofeed.schemas import AIRPORT_SCHEMA
    coded = feed_items(messages, keep=("partition", "offset")).where("icao IS NOT NULL")
    empty = spark.createDataFrame([], AIRPORT_SCHEMA)
    row = batch_metrics(coded, empty).first()
    assert tuple(row) == (coded.count(), 5, 0, 5)


def test_extract_json_fields_and_column_helpers(spark):
    from pyspark.sql import types as T

    from aerofeed.functions.columns import runway_count, split_coordinates
    from aerofeed.functions.json import extract_json_fields
    # Made-up bodies: a page, a page with wrong types, and text that is not JSON.
    bodies = ['{"page":3,"items":[{"_id":"x"}],"meta":{"next":"p4"}}',
              '{"page":"3","items":"none","meta":[1]}', "<html>", None]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    cols = extract_json_fields("body", {"page": ("page", T.IntegerType()),
                                        "next": ("meta.next", T.StringType()),
                                        "first": ("items", T.ArrayType(T.StringType()))})
    got = [tuple(r) for r in df.select(*cols).collect()]
    assert got == [(3, "p4", None), (None, None, None), (None, None, None), (None, None, None)]
    arrays = spark.createDataFrame([([1.0, 2.0],), ([5.0],), (None,)], "c array<double>")
    lon, lat = split_coordinates("c")
    assert [tuple(r) for r in arrays.select(lon, lat).collect()] == [(1.0, 2.0), (5.0, None),
                                                                     (None, None)]
    assert [r[0] for r in arrays.select(runway_count("c")).collect()] == [2, 1, -1]
    assert [r[0] for r in arrays.select(runway_count("c", missing=None)).collect()] == [2, 1, None]


def test_text_after_the_page_is_refused_by_both_readers(spark):
    # Made-up pages: complete, with text after them, and two in one message.
    from aerofeed.operators.feed import explode_page_items, page_documents, page_status
    page = '{"page": 1, "items": [{"_id": "a"}]}'
    texts = [page, f" {page}\n", f"{page} trailing", f"{page}</html>", page + page, f"{page}] x", f"{page}}} x", f"{page},{page}"]
    df = spark.createDataFrame([(i, bytearray(t.encode())) for i, t in enumerate(texts)], "id int, value binary")
    status = [r[0] for r in page_documents(df).orderBy("id").select(page_status()).collect()]
    assert status == ["ok"] * 2 + ["unparsable"] * 6
    assert sorted(r.id for r in explode_page_items(df).collect()) == [0, 1]


def test_repeated_keys_keep_their_page_and_trailing_text_loses_it(spark):
    """Made-up pages; of a repeated key the last value counts, as in the model."""
    pages = [
        '{"page":8,"page":9,"items":[{"_id":"old"}],"items":[{"_id":"a6","_id":"a7","icaoCode":"XDDD",'
        '"elevation":{"value":1,"value":2}},{"_id":"a8","icaoCode":"XEEE"}]}',
        '{"page":1,"items":[{"_id":"x2","icaoCode":"XX"}]} trailing',
        '{"page":1,"items":[{"_id":"x3","icaoCode":"XX"}]}{"page":2,"items":[]}',
    ]
    odd_pages = spark.createDataFrame(
        [(None, bytearray(p.encode()), "airports", 0, i, T0, 0) for i, p in enumerate(pages)], MESSAGE_SCHEMA)
    test_flat_rows_match_model(odd_pages)
    test_fast_and_strict_explode_agree(odd_pages)
    test_envelope_status(odd_pages)
    assert [r.airport_id for r in feed_items(odd_pages, keep=("offset",)).orderBy("position").collect()] == ["a7", "a8"]
