"""Checks and profiles of the stored airport table.

Validation (positions, codes, countries), duplicate audits, breakdowns for
extra panels, and the in-place repair that keeps one row per airport id.
Every query is a scan plus partially aggregated group-bys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerofeed.functions.columns import category_label, normalise_code, trimmed_upper, valid_point
from aerofeed.runtime import ensure_checkpoint_dir
from aerofeed.schemas import AIRPORT_COLUMNS, KNOWN_TYPE_RANGE
from aerofeed.sources.table import Target, read_table, table_replace, table_scan

STORE = "airport_store"


def _store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STORE)


# --- breakdowns -----------------------------------------------------------

TYPE_CODE_COUNTS_SQL = """
SELECT airport_type, count(*) AS total,
       CASE WHEN airport_type IS NULL THEN NULL ELSE airport_type BETWEEN 1 AND 20 END AS known
FROM airport_store GROUP BY airport_type
"""


def type_code_counts(store: DataFrame) -> DataFrame:
    """Rows per raw type code, flagging codes that have a label of their own."""
    lo, hi = KNOWN_TYPE_RANGE
    t = F.col("airport_type")
    return (store.groupBy("airport_type").agg(F.count(F.lit(1)).alias("total"))
            .withColumn("known", F.when(t.isNotNull(), t.between(lo, hi))))


def type_code_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_code_counts(_store(spark, data_dir))


RUNWAY_COUNT_DISTRIBUTION_SQL = """
SELECT runway_count, count(*) AS total FROM airport_store GROUP BY runway_count
"""


def runway_count_distribution(store: DataFrame) -> DataFrame:
    """Rows per runway count; -1 means the runway list was absent."""
    return store.groupBy("runway_count").agg(F.count(F.lit(1)).alias("total"))


def runway_count_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return runway_count_distribution(_store(spark, data_dir))


COUNTRY_CATEGORY_MATRIX_SQL = """
SELECT country,
       CASE WHEN airport_type IN (1, 2, 3, 5, 6) THEN 'Aérodrome / Terrain'
            WHEN airport_type IN (7, 8, 9) THEN 'Héliport'
            WHEN airport_type = 4 THEN 'Terrain de Vol à Voile'
            WHEN airport_type IN (10, 11, 19) THEN 'Point de Navigation'
            WHEN airport_type BETWEEN 12 AND 18 THEN 'Station de Navigation (Radio)'
            WHEN airport_type = 20 THEN 'Phare'
            ELSE 'Inconnu' END AS category,
       count(*) AS total
FROM airport_store GROUP BY 1, 2
"""


def country_category_matrix(store: DataFrame) -> DataFrame:
    """Rows per (country, category) for a cross-tab panel."""
    return (store.groupBy("country", category_label("airport_type").alias("category"))
            .agg(F.count(F.lit(1)).alias("total")))


def country_category_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return country_category_matrix(_store(spark, data_dir))


ELEVATION_STATS_BY_COUNTRY_SQL = """
SELECT country, count(airport_id) AS airports, count(elevation_meters) AS with_elevation,
       min(elevation_meters)::DOUBLE AS min_elevation, max(elevation_meters)::DOUBLE AS max_elevation,
       avg(elevation_meters::DOUBLE) AS avg_elevation
FROM airport_store GROUP BY country
"""


def elevation_stats_by_country(store: DataFrame) -> DataFrame:
    """Per country: ids, rows with an elevation, and its min, max and mean."""
    e = F.col("elevation_meters").cast("double")
    return store.groupBy("country").agg(
        F.count("airport_id").alias("airports"),
        F.count("elevation_meters").alias("with_elevation"),
        F.min(e).alias("min_elevation"), F.max(e).alias("max_elevation"),
        F.avg(e).alias("avg_elevation"))


def elevation_stats_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return elevation_stats_by_country(_store(spark, data_dir))


MAP_DENSITY_GRID_SQL = """
SELECT CAST(floor(longitude) AS INTEGER) AS cell_lon, CAST(floor(latitude) AS INTEGER) AS cell_lat,
       count(*) AS total
FROM airport_store
WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(longitude) AND NOT isnan(latitude)
  AND longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90
  AND NOT (longitude = 0 AND latitude = 0)
GROUP BY 1, 2
"""


def map_density_grid(store: DataFrame) -> DataFrame:
    """Rows with a valid point counted per one-degree cell."""
    return (store.where(valid_point())
            .groupBy(F.floor("longitude").cast("int").alias("cell_lon"),
                     F.floor("latitude").cast("int").alias("cell_lat"))
            .agg(F.count(F.lit(1)).alias("total")))


def map_density_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return map_density_grid(_store(spark, data_dir))


FLAGS = ("ppr", "is_private", "skydive_activity", "winch_only")

FEATURE_FLAG_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS flag, count(*) FILTER (WHERE {c}) AS true_rows, "
    f"count(*) FILTER (WHERE NOT {c}) AS false_rows, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM airport_store" for c in FLAGS)


def feature_flag_summary(store: DataFrame) -> DataFrame:
    """True, false and null row counts of each flag, from one scan."""
    aggs = []
    for c in FLAGS:
        aggs += [F.count_if(F.col(c)).alias(f"{c}__true"),
                 F.count_if(~F.col(c)).alias(f"{c}__false"),
                 F.count_if(F.col(c).isNull()).alias(f"{c}__null")]
    wide = store.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("flag"),
                              F.col(f"{c}__true").alias("true_rows"),
                              F.col(f"{c}__false").alias("false_rows"),
                              F.col(f"{c}__null").alias("null_rows")) for c in FLAGS])
    return wide.select(F.inline(rows))


def feature_flag_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_flag_summary(_store(spark, data_dir))


def stored_table_profile(store: DataFrame) -> DataFrame:
    """Null count and distinct non-null value count of every column.

    One aggregation: Spark plans the distinct counts together (one expanded
    pass with partial aggregation), and numbers group by value, so 0.0 and
    -0.0 are one value.
    """
    cols = list(store.columns)
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.count_if(F.col(c).isNull()).alias(f"n{i}"),
                 F.count_distinct(F.col(c)).alias(f"d{i}")]
    wide = store.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"),
                              F.col(f"n{i}").alias("null_rows"),
                              F.col(f"d{i}").alias("distinct_values"))
                     for i, c in enumerate(cols)])
    return wide.select(F.inline(rows))


def stored_table_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_table_profile(_store(spark, data_dir))


# --- validation -----------------------------------------------------------

INVALID_COORDINATES_SQL = """
SELECT airport_id, longitude, latitude, problem FROM (
  SELECT *, CASE
    WHEN longitude IS NULL OR latitude IS NULL THEN 'missing'
    WHEN isnan(longitude) OR isnan(latitude) OR longitude NOT BETWEEN -180 AND 180
         OR latitude NOT BETWEEN -90 AND 90 THEN 'out_of_range'
    WHEN longitude = 0 AND latitude = 0 THEN 'zero' END AS problem
  FROM airport_store) WHERE problem IS NOT NULL
"""


def invalid_coordinates(store: DataFrame) -> DataFrame:
    """Rows whose point is missing, out of range (or NaN), or (0, 0)."""
    x, y = F.col("longitude"), F.col("latitude")
    problem = (F.when(x.isNull() | y.isNull(), "missing")
               .when(F.isnan(x) | F.isnan(y) | ~x.between(-180.0, 180.0)
                     | ~y.between(-90.0, 90.0), "out_of_range")
               .when((x == 0.0) & (y == 0.0), "zero"))
    return (store.select("airport_id", "longitude", "latitude", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def invalid_coordinates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return invalid_coordinates(_store(spark, data_dir))


CODE_CONFLICTS_SQL = """
SELECT icao_code, count(DISTINCT airport_id) AS airports FROM (
  SELECT upper(regexp_replace(icao, '^\\s+|\\s+$', '', 'g')) AS icao_code, airport_id
  FROM airport_store) WHERE icao_code <> '' AND airport_id IS NOT NULL
GROUP BY icao_code HAVING count(DISTINCT airport_id) >= 2
"""


def code_conflicts(store: DataFrame) -> DataFrame:
    """Normalised ICAO codes claimed by two or more distinct ids."""
    return (store.select(normalise_code("icao").alias("icao_code"), "airport_id")
            .where(F.col("icao_code").isNotNull() & F.col("airport_id").isNotNull())
            .groupBy("icao_code").agg(F.count_distinct("airport_id").alias("airports"))
            .where(F.col("airports") >= 2))


def code_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return code_conflicts(_store(spark, data_dir))


BAD_COUNTRY_CODES_SQL = """
SELECT country, count(*) AS rows FROM airport_store
WHERE country IS NOT NULL AND NOT regexp_full_match(country, '[A-Z][A-Z]')
GROUP BY country
"""


def good_country(c: str = "country"):
    """Exactly two upper-case ASCII letters."""
    return (F.length(c) == 2) & F.col(c).rlike("^[A-Z][A-Z]")


def bad_country_codes(store: DataFrame) -> DataFrame:
    """Distinct non-null country values that are not two upper-case letters."""
    return (store.where(F.col("country").isNotNull() & ~good_country())
            .groupBy("country").agg(F.count(F.lit(1)).alias("rows")))


def bad_country_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bad_country_codes(_store(spark, data_dir))


def country_code_repairs(store: DataFrame) -> DataFrame:
    """Stored rows whose country is not in trimmed upper case, with the value
    that is.  A country of white space only becomes empty text."""
    repaired = store.select("airport_id", "country", trimmed_upper("country").alias("repaired_country"))
    return repaired.where(F.col("country") != F.col("repaired_country"))


def country_code_repairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return country_code_repairs(_store(spark, data_dir))


# --- duplicates -----------------------------------------------------------

STORE_DUPLICATE_IDS_SQL = f"""
SELECT airport_id, count(*) AS copies,
       count(DISTINCT ({", ".join(AIRPORT_COLUMNS)})) AS versions
FROM airport_store WHERE airport_id IS NOT NULL
GROUP BY airport_id HAVING count(*) >= 2
"""


def store_duplicate_ids(store: DataFrame) -> DataFrame:
    """Ids stored more than once, with their number of distinct versions."""
    whole_row = F.struct(*[F.col(c) for c in AIRPORT_COLUMNS])
    # Most ids are stored once: find the others by id alone, then compare their rows.
    often = store.where(F.col("airport_id").isNotNull()).groupBy("airport_id").count() \
        .where(F.col("count") >= 2).select("airport_id")
    return (store.join(often, "airport_id", "left_semi")
            .groupBy("airport_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct(whole_row).alias("versions"))
            .where(F.col("copies") >= 2))


def store_duplicate_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_duplicate_ids(_store(spark, data_dir))


def deduplicate_store(store: DataFrame) -> DataFrame:
    """One row per non-null id: the newest ``updated_at`` (null lowest),
    then the smallest ``updated_by`` (null last).

    ``row_number() == 1`` lets Spark keep only the best row per id in each
    map task before the shuffle, so a heavily repeated id stays cheap.
    """
    order = Window.partitionBy("airport_id").orderBy(
        F.col("updated_at").desc_nulls_last(), F.col("updated_by").asc_nulls_last())
    return (store.where(F.col("airport_id").isNotNull())
            .withColumn("_rank", F.row_number().over(order))
            .where(F.col("_rank") == 1).drop("_rank"))


def deduplicate_table(spark: SparkSession, target: Target) -> DataFrame:
    """Repair a catalog or JDBC table in place: one row per airport id.

    The repaired rows are checkpointed to shared storage first, so the
    rewrite no longer reads the table it replaces and survives lost
    executors.
    """
    ensure_checkpoint_dir(spark)
    repaired = deduplicate_store(table_scan(spark, target)).checkpoint()
    table_replace(repaired, target)
    return table_scan(spark, target)
