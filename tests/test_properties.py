"""Invariants of the panels on generated tables with odd rows.

The stored rows are generated for the test: nulls anywhere, repeated rows,
repeated ids, NaN and out-of-range positions, padded and lower-case codes.
"""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from aerofeed.plans import dashboard, store_audits
from aerofeed.schemas import AIRPORT_SCHEMA



def maybe(strategy):
    return st.one_of(st.none(), strategy)


text = maybe(st.sampled_from(["", " ab ", "AB", "ab", "US", "us", "X", "Zürich"]))
floats = maybe(st.sampled_from([0.0, -0.0, 1.5, -499.5, 499.5, 2500.25, math.nan]))
coords = maybe(st.sampled_from([0.0, 10.0, -180.0, 180.0, 95.0, -91.0, math.nan, 0.001]))
flag = maybe(st.booleans())

row = st.tuples(
    maybe(st.sampled_from(["a", "b", "c", "A", ""])), text, text, text, text,
    coords, coords, maybe(st.integers(-1, 25)), floats, floats, flag, flag, flag, flag,
    maybe(st.integers(-1, 4)), text, text, text, text, floats, floats)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=0, max_size=30))
def test_breakdowns_add_up(spark, rows):
    rows = rows + rows[:3]  # repeated rows
    store = spark.createDataFrame(rows, AIRPORT_SCHEMA)
    n = len(rows)
    assert sum(r.total for r in dashboard.access_breakdown(store).collect()) == n
    assert sum(r.total for r in dashboard.category_breakdown(store).collect()) == n
    assert sum(r.total for r in store_audits.type_code_counts(store).collect()) == n
    assert sum(r.total for r in store_audits.runway_count_distribution(store).collect()) == n
    assert sum(r.total for r in store_audits.country_category_matrix(store).collect()) == n
    for f in store_audits.feature_flag_summary(store).collect():
        assert f.true_rows + f.false_rows + f.null_rows == n
    with_elevation = sum(1 for r in rows if r[8] is not None)
    assert sum(r.total for r in dashboard.elevation_histogram(store).collect()) == with_elevation
    if n:
        share = dashboard.category_share(store).collect()
        assert abs(sum(r.percent for r in share) - 100.0) < 1e-9
    ids = sum(1 for r in rows if r[0] is not None)
    assert dashboard.total_airports(store).first().total_airports == ids
    top = dashboard.top_countries(store).collect()
    assert len(top) <= 10
    assert [r.total_airports for r in top] == sorted((r.total_airports for r in top), reverse=True)
    for r in store_audits.invalid_coordinates(store).collect():
        assert r.problem in ("missing", "out_of_range", "zero")
