"""Where stored airports lie to each other: nearby pairs, identity clusters, alternates to land at."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofeed.functions.columns import normalise_code
from aerofeed.operators.components import connected_components
from aerofeed.operators.geo import distinct_points, nearby_pairs, nearest_places
from aerofeed.sources.table import read_table

STORE = "airport_store"


def nearby_airport_pairs(store: DataFrame, max_distance_m: float = 1000.0) -> DataFrame:
    """Pairs of distinct stored ids within ``max_distance_m`` of each other."""
    return nearby_pairs(store, max_distance_m)


def nearby_airport_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return nearby_airport_pairs(read_table(spark, data_dir, STORE))


def shared_code_edges(store: DataFrame) -> DataFrame:
    """Links every id to the smallest id sharing one of its normalised codes.

    A star per code keeps the ids connected exactly as all pairs would, with
    one edge per id instead of a quadratic number.
    """
    coded = (store.select(F.col("airport_id").alias("id"), normalise_code("icao").alias("code"))
             .where(F.col("id").isNotNull() & F.col("code").isNotNull()).distinct())
    centre = coded.groupBy("code").agg(F.min("id").alias("centre"))
    return (coded.join(centre, "code").where(F.col("id") != F.col("centre"))
            .select(F.col("id").alias("src"), F.col("centre").alias("dst")))


def airport_identity_clusters(store: DataFrame, max_distance_m: float = 1000.0) -> DataFrame:
    """Ids linked by a shared code or a position within the distance,
    transitively; one row per id in a cluster of two or more."""
    # Ids at one point are tied to the smallest of them, which alone looks for
    # neighbours: a point shared by many ids makes no pairs among them.
    points = distinct_points(store)
    centres = points.groupBy("lon", "lat").agg(F.min("id").alias("centre"))
    same_point = points.join(centres, ["lon", "lat"]).where(F.col("id") != F.col("centre")) \
        .select(F.col("id").alias("src"), F.col("centre").alias("dst"))
    near = nearby_pairs(centres, max_distance_m, "centre", "lon", "lat").select(
        F.col("id_a").alias("src"), F.col("id_b").alias("dst"))
    edges = shared_code_edges(store).unionByName(same_point).unionByName(near)
    labels = connected_components(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, "label")
            .select(F.col("node").alias("airport_id"), F.col("label").alias("cluster_id"),
                    "cluster_size"))


def airport_identity_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return airport_identity_clusters(read_table(spark, data_dir, STORE))


# Type codes of places where aeroplanes land.
AERODROME_TYPES = (1, 2, 3, 5, 6)


def nearest_aerodromes(store: DataFrame) -> DataFrame:
    """For every stored airport id with a valid point, the nearest other
    aerodrome and its distance; null when there is no other one.

    An id stored at several points counts from the closest of them.  Rows
    without an id or a valid point are left out.
    """
    aerodromes = store.where(F.col("airport_type").isin(*AERODROME_TYPES))
    return nearest_places(store, aerodromes).withColumnRenamed("id", "airport_id")


def nearest_aerodromes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return nearest_aerodromes(read_table(spark, data_dir, STORE))
