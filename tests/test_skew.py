"""Joins whose keys are unevenly filled give the plain join's rows, in even shares."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from aerofeed.operators.geo import nearby_pairs
from aerofeed.operators.skew import _dealt, heavy_keys, key_sizes, spread_join


def _rows(df):
    return sorted(map(repr, df.collect()))


def _sides(spark):
    """One key with a third of the left rows, one heavy on the right, nulls and lone keys."""
    left = spark.range(900).selectExpr("IF(id % 3 = 0, 'hot', IF(id % 50 = 1, NULL, concat('k', id % 40))) AS k", "id AS a")
    right = spark.range(400).selectExpr("CASE WHEN id % 4 = 0 THEN 'hot' WHEN id % 4 = 1 THEN 'k7' WHEN id % 20 = 2 THEN NULL ELSE concat('k', id % 60) END AS k", "id AS b")
    return left, right


def test_spread_join_is_the_plain_join(spark):
    left, right = _sides(spark)
    heavy = heavy_keys(key_sizes(left, ["k"]), key_sizes(right, ["k"]), ["k"], 30)
    assert {r.k: (r._left, r._right) for r in heavy.collect() if r.k} == {"hot": (10, 4), "k7": (1, 4)}
    got = spread_join(left, right, ["k"], heavy)
    assert got.columns == ["k", "a", "b"]
    assert _rows(got) == _rows(left.join(right, "k"))
    assert _rows(spread_join(left, right, ["k"], heavy.where("false"))) == _rows(left.join(right, "k"))
    assert spread_join(left.where("false"), right, ["k"], heavy).count() == 0


def test_no_share_holds_a_hot_key(spark):
    left, right = _sides(spark)
    heavy = heavy_keys(key_sizes(left, ["k"]), key_sizes(right, ["k"]), ["k"], 30)
    for side, own, other in ((left, "_left", "_right"), (right, "_right", "_left")):
        shares = _dealt(side, ["k"], heavy, own, other).groupBy("k", "_left_share", "_right_share").count()
        assert shares.where("k IS NOT NULL").agg(F.max("count")).first()[0] <= 60


def test_a_crowded_cell_gives_the_same_pairs(spark):
    chance = random.Random(7)
    near = [(f"c{i}", 10 + chance.random() / 50, 50 + chance.random() / 50) for i in range(300)]
    far = [(f"f{i}", chance.uniform(-180, 180), chance.uniform(-90, 90)) for i in range(50)]
    points = spark.createDataFrame(near + far, "airport_id string, longitude double, latitude double")
    split = nearby_pairs(points, share_rows=10)
    assert "_left_share" in split._jdf.queryExecution().executedPlan().toString()
    assert _rows(split) == _rows(nearby_pairs(points)) and split.count() > 100
