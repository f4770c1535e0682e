"""Random pages, made up for the test: Spark's flattening against the model.

Every item field gets a value of a random JSON type, so each typing rule
(text only from strings, integers without fraction, numbers, booleans,
objects, lists whose elements all fit) is exercised against the plain-Python
reading of the same text.
"""

from __future__ import annotations

import datetime as dt
import json

import feed_model as model
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from aerofeed.operators.feed import feed_items
from aerofeed.schemas import AIRPORT_COLUMNS, MESSAGE_SCHEMA

scalars = st.one_of(
    st.none(), st.booleans(),
    st.integers(min_value=-(2 ** 40), max_value=2 ** 40),
    st.sampled_from([0, -1, 7, 2 ** 31 - 1, 2 ** 31, -(2 ** 31), 3]),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.sampled_from([0.0, -0.0, 1.5, 3.0, 1e3, 1e-7, 123456.789]),
    st.text(max_size=6),
    st.sampled_from(["", " x ", "Zürich", "東京", 'q"uote', "back\\slash", "3", "true"]),
)
values = st.recursive(scalars, lambda inner: st.one_of(
    st.lists(inner, max_size=3), st.dictionaries(st.sampled_from(["a", "value", "x"]), inner,
                                                 max_size=2)), max_leaves=4)


def numbers_list():
    return st.lists(st.one_of(st.none(), st.integers(-200, 200),
                              st.floats(-180, 180, allow_nan=False, width=32)), max_size=3)


item = st.fixed_dictionaries({}, optional={
    "_id": values, "name": values, "icaoCode": values, "iataCode": values,
    "country": values, "type": values, "magneticDeclination": values,
    "ppr": values, "private": values, "skydiveActivity": values, "winchOnly": values,
    "createdAt": values, "updatedAt": values, "createdBy": values, "updatedBy": values,
    "__v": values, "trafficType": st.one_of(values, st.lists(st.integers(0, 3), max_size=3)),
    "runways": st.one_of(values, st.lists(st.one_of(st.none(), st.fixed_dictionaries(
        {"designator": values})), max_size=3)),
    "geometry": st.one_of(values, st.fixed_dictionaries({}, optional={
        "type": values, "coordinates": st.one_of(values, numbers_list())})),
    "elevation": st.one_of(values, st.fixed_dictionaries({}, optional={
        "value": values, "unit": values, "referenceDatum": values})),
    "elevationGeoid": st.one_of(values, st.fixed_dictionaries({}, optional={
        "geoidHeight": values, "hae": values})),
})

page = st.fixed_dictionaries({"items": st.lists(st.one_of(item, st.none(), scalars), max_size=4)},
                             optional={"page": values, "limit": values})


def _norm(v):
    return repr(v)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pages=st.lists(st.tuples(page, st.booleans()), min_size=1, max_size=6))
def test_flattening_matches_model(spark, pages):
    t0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    rows = []
    for i, (p, ascii_only) in enumerate(pages):
        text = json.dumps(p, ensure_ascii=ascii_only)
        rows.append((None, bytearray(text.encode("utf-8")), "airports", 0, i, t0, 0))
    messages = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    got = sorted(_norm(tuple(r)) for r in feed_items(messages, keep=("offset",))
                 .select("offset", "position", *AIRPORT_COLUMNS).collect())
    want = sorted(_norm((r["offset"], r["position"], *model.flat(r)))
                  for r in model.feed_items([{"value": v, "partition": 0, "offset": o,
                                              "timestamp": t0}
                                             for _, v, _, _, o, _, _ in rows]))
    assert got == want
