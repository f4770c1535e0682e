"""Spatial matching of airports: pairs within a distance, and nearest places.

Positions become points on the unit sphere and fall into a 3-D grid whose
cell edge is the straight-line length of the search distance.  Two points
within that distance lie in the same or a neighbouring cell, so each point
probes its own cell and the 13 neighbours that follow it with an equi-join
on the cell key (every neighbouring pair of cells meets once), and only
those candidates get the exact great-circle test.  The grid
has no trouble at the poles or the antimeridian, where longitude and
latitude cells would.
"""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerofeed.functions.columns import (chord_for_distance, great_circle_m,
                                        unit_vector, valid_point)
from aerofeed.operators.skew import ROWS, SHARE_ROWS, heavy_keys, key_sizes, spread_join
from aerofeed.runtime import written
from aerofeed.schemas import EARTH_RADIUS_M

# The cell itself and the 13 neighbours that come after it in (dx, dy, dz)
# order: probing these from every point meets each neighbouring pair of
# cells exactly once.
FORWARD_OFFSETS = [o for o in itertools.product((-1, 0, 1), repeat=3) if o >= (0, 0, 0)]


def distinct_points(df: DataFrame, id_col: str = "airport_id",
                    lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Distinct (id, longitude, latitude) of rows with an id and a valid point."""
    return (df.where(F.col(id_col).isNotNull() & valid_point(lon, lat))
            .select(F.col(id_col).alias("id"), F.col(lon).alias("lon"), F.col(lat).alias("lat"))
            .distinct())


def _with_cells(points: DataFrame, cell: float) -> DataFrame:
    x, y, z = unit_vector("lon", "lat")
    return points.select("id", "lon", "lat",
                         F.floor(x / cell).alias("cx"), F.floor(y / cell).alias("cy"),
                         F.floor(z / cell).alias("cz"))


def _crowded_cells(home: DataFrame, offsets: Column, share_rows: int) -> DataFrame:
    """The cells whose points or probes are too many for one task.

    A cell is probed from itself and 13 neighbours, so it can be crowded only
    if one of them has a fourteenth of a share; the others are not looked at.
    """
    cell = ["cx", "cy", "cz"]
    points = written(key_sizes(home, cell).where(F.col(ROWS) * len(FORWARD_OFFSETS) > share_rows), "full-cells")
    probes = points.withColumn("o", F.explode(offsets)).select(
        *[(F.col(c) + F.col(f"o.d{c[1]}")).alias(c) for c in cell], ROWS).groupBy(*cell).agg(F.sum(ROWS).alias(ROWS))
    return heavy_keys(probes, points, cell, share_rows)


def nearby_pairs(df: DataFrame, max_distance_m: float = 1000.0, id_col: str = "airport_id",
                 lon: str = "longitude", lat: str = "latitude", share_rows: int = SHARE_ROWS) -> DataFrame:
    """Pairs of distinct ids (id_a < id_b) with points within the distance.

    ``distance_m`` is the smallest distance over the two ids' points.  Rows
    repeating an id's point add nothing.  The points of a crowded cell are
    compared in shares of about ``share_rows``, each in its own task.
    """
    # A hair larger than the chord, so rounding never splits a close pair
    # across cells that are not neighbours.
    cell = chord_for_distance(max_distance_m) * (1.0 + 1e-9)
    home = written(_with_cells(distinct_points(df, id_col, lon, lat), cell), "points")
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"),
                                 F.lit(dz).alias("dz")) for dx, dy, dz in FORWARD_OFFSETS])
    probe = (home.select(F.col("id").alias("id_p"), F.col("lon").alias("lon_p"),
                         F.col("lat").alias("lat_p"), "cx", "cy", "cz",
                         F.explode(offsets).alias("o"))
             .select("id_p", "lon_p", "lat_p",
                     ((F.col("o.dx") == 0) & (F.col("o.dy") == 0) & (F.col("o.dz") == 0))
                     .alias("same_cell"),
                     (F.col("cx") + F.col("o.dx")).alias("cx"),
                     (F.col("cy") + F.col("o.dy")).alias("cy"),
                     (F.col("cz") + F.col("o.dz")).alias("cz")))
    target = home.select(F.col("id").alias("id_q"), F.col("lon").alias("lon_q"),
                         F.col("lat").alias("lat_q"), "cx", "cy", "cz")
    # Within one cell both orders meet, so keep one; across cells each pair
    # meets once, in either order.
    crowded = _crowded_cells(home, offsets, share_rows)
    candidates = spread_join(probe, target, ["cx", "cy", "cz"], crowded).where(
        F.when(F.col("same_cell"), F.col("id_p") < F.col("id_q"))
        .otherwise(F.col("id_p") != F.col("id_q")))
    dist = great_circle_m("lon_p", "lat_p", "lon_q", "lat_q")
    close = candidates.select(F.least("id_p", "id_q").alias("id_a"),
                              F.greatest("id_p", "id_q").alias("id_b"),
                              dist.alias("distance_m")) \
        .where(F.col("distance_m") <= max_distance_m)
    return close.groupBy("id_a", "id_b").agg(F.min("distance_m").alias("distance_m"))


# Edges of the search grids, coarsest first.  In the first one every cell
# borders on every other, as no two points of the unit sphere are further
# apart than 2; the last has cells of about 70 metres.
SEARCH_GRIDS = [2.0 / 3 ** k for k in range(12)]
CROWD = 32


def _places(points: DataFrame) -> DataFrame:
    """Each distinct point once, with its smallest and its largest id: one of
    them is another id than any given one, if there is another."""
    ends = points.groupBy("lon", "lat").agg(F.min("id").alias("low"), F.max("id").alias("high"))
    return ends.select("lon", "lat", F.explode(F.array_distinct(F.array("low", "high"))).alias("id"))


def _first_grid(places: DataFrame) -> int:
    """The coarsest grid that has no crowded cell, or else the finest one."""
    x, y, z = unit_vector("lon", "lat")
    grid = places.select(x.alias("x"), y.alias("y"), z.alias("z"), F.posexplode(F.array(*map(F.lit, SEARCH_GRIDS))).alias("grid", "edge"))
    cells = grid.groupBy("grid", *[F.floor(F.col(c) / F.col("edge")).alias(c) for c in "xyz"]).agg(F.count(F.lit(1)).alias("n"))
    fullest = cells.groupBy("grid").agg(F.max("n").alias("n"))
    return fullest.where(F.col("n") <= CROWD).agg(F.coalesce(F.min("grid"), F.lit(len(SEARCH_GRIDS) - 1))).first()[0]


def nearest_places(searched: DataFrame, places: DataFrame, id_col: str = "airport_id",
                   lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """(id, nearest_id, distance_m): for every id in ``searched`` with a valid
    point, the closest of ``places`` that has another id, however far.

    The search runs in rings.  In a grid of cells, all places within one edge
    of a point lie in its own and the neighbouring cells, so the nearest one
    found there is the nearest of all if it is no further than an edge.  Only
    points without such a proof go on to the next grid, three times coarser.
    The first grid is as fine as the most crowded place asks for, and points
    in a crowd end there, so few candidates are ever compared.
    """
    places = written(_places(distinct_points(places, id_col, lon, lat)), "places")
    left = distinct_points(searched, id_col, lon, lat)
    around = F.explode(F.array(*[F.struct(*map(F.lit, o)) for o in itertools.product((-1, 0, 1), repeat=3)]))
    cell = ["cx", "cy", "cz"]
    found = []
    for grid in range(_first_grid(places), -1, -1):
        edge = SEARCH_GRIDS[grid]
        targets = _with_cells(places, edge).select(*cell, F.col("id").alias("nearest_id"), F.col("lon").alias("_lon"), F.col("lat").alias("_lat"))
        probes = _with_cells(left, edge).withColumn("_o", around).select(
            "id", "lon", "lat", *[(F.col(c) + F.col(f"_o.col{i}")).alias(c) for i, c in enumerate(cell, 1)])
        near = probes.join(targets, cell).where(F.col("id") != F.col("nearest_id")) \
            .groupBy("id", "lon", "lat").agg(F.min(F.struct(great_circle_m("lon", "lat", "_lon", "_lat").alias("distance_m"), "nearest_id")).alias("_best"))
        # A hair less than an edge, so rounding never hides a closer place two cells on.
        proven = 2 * EARTH_RADIUS_M * F.asin(F.lit(min(edge / 2, 1.0))) * (1 - 1e-9) if grid else F.lit(float("inf"))
        ring = written(left.join(near, ["id", "lon", "lat"], "left").withColumn("_proven", F.coalesce(
            F.col("_best.distance_m") <= proven, F.lit(grid == 0))), "nearest")
        found.append(ring.where("_proven").select("id", "_best"))
        left = ring.where("NOT _proven").select("id", "lon", "lat")
        if not left.head(1):
            break
    best = reduce(DataFrame.unionByName, found).groupBy("id").agg(F.min("_best").alias("_best"))
    return best.select("id", "_best.nearest_id", "_best.distance_m")
