"""Dashboard panels computed from the stored airport table.

Each panel is a function from the stored table to a small result.  All are
one scan with partial (map-side) aggregation, so the shuffle carries at most
one row per group and map task; no panel sends the table to one task.
The ``*_SQL`` constants state each result in plain SQL over a view named
``airport_store``; tests run them on DuckDB against the Spark result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerofeed.functions.columns import access_label, category_label, valid_point
from aerofeed.schemas import ACCESS_LABELS
from aerofeed.sources.table import read_table

STORE = "airport_store"


def _store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STORE)


# --- total airports -------------------------------------------------------

TOTAL_AIRPORTS_SQL = "SELECT count(airport_id) AS total_airports FROM airport_store"


def total_airports(store: DataFrame) -> DataFrame:
    """Rows with a non-null id; repeated ids count each time."""
    return store.agg(F.count("airport_id").alias("total_airports"))


def total_airports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return total_airports(_store(spark, data_dir))


# --- countries covered ----------------------------------------------------

COUNTRIES_COVERED_SQL = "SELECT count(DISTINCT country) AS countries FROM airport_store"


def countries_covered(store: DataFrame) -> DataFrame:
    """Exact number of distinct non-null countries (case and spaces matter)."""
    return store.agg(F.count_distinct("country").alias("countries"))


def countries_covered_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return countries_covered(_store(spark, data_dir))


# --- access breakdown -----------------------------------------------------

ACCESS_BREAKDOWN_SQL = """
SELECT CASE WHEN is_private THEN 'Est privé'
            WHEN NOT is_private THEN 'Est public'
            ELSE 'Inconnu' END AS access,
       count(*) AS total
FROM airport_store GROUP BY 1
"""


def access_breakdown(store: DataFrame) -> DataFrame:
    """Every row counted under its private / public / unknown label."""
    return (store.groupBy(access_label("is_private").alias("access"))
            .agg(F.count(F.lit(1)).alias("total")))


def access_breakdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return access_breakdown(_store(spark, data_dir))


# --- top countries --------------------------------------------------------

TOP_COUNTRIES_SQL = """
SELECT country, count(airport_id) AS total_airports
FROM airport_store GROUP BY country
ORDER BY total_airports DESC, country ASC NULLS LAST LIMIT 10
"""


def top_countries(store: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` countries with the most ids; ties by country, null last.

    Null country is a group of its own.
    """
    counts = store.groupBy("country").agg(F.count("airport_id").alias("total_airports"))
    return counts.orderBy(F.desc("total_airports"), F.asc_nulls_last("country")).limit(k)


def top_countries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_countries(_store(spark, data_dir))


# --- elevation histogram --------------------------------------------------

ELEVATION_VALUES_SQL = "SELECT elevation_meters FROM airport_store"


def elevation_values(store: DataFrame) -> DataFrame:
    """The histogram input: every row's elevation, nulls and repeats kept."""
    return store.select("elevation_meters")


def elevation_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return elevation_values(_store(spark, data_dir))


ELEVATION_HISTOGRAM_SQL = """
SELECT floor(CAST(elevation_meters AS DOUBLE) / 500) * 500.0 AS bucket_start,
       floor(CAST(elevation_meters AS DOUBLE) / 500) * 500.0 + 500.0 AS bucket_end,
       count(*) AS total
FROM airport_store WHERE elevation_meters IS NOT NULL GROUP BY 1, 2
"""


def bin_start(x, width: float):
    """``floor(x / width) * width`` in double precision.

    NaN and infinite values keep their own bin (Spark's ``floor`` returns a
    long, which would put NaN into bin 0); quotients too large for a long
    are whole numbers already.
    """
    q = x / F.lit(float(width))
    whole = F.when(F.abs(q) < F.lit(4.0e15), F.floor(q).cast("double")).otherwise(q)
    return whole * F.lit(float(width))


def elevation_histogram(store: DataFrame, width: float = 500.0) -> DataFrame:
    """Non-null elevations counted in bins [start, start + width) aligned to 0.

    Empty bins are absent.
    """
    x = F.col("elevation_meters").cast("double")
    start = bin_start(x, width)
    return (store.where(F.col("elevation_meters").isNotNull())
            .groupBy(start.alias("bucket_start"))
            .agg(F.count(F.lit(1)).alias("total"))
            .select("bucket_start", (F.col("bucket_start") + F.lit(float(width))).alias("bucket_end"),
                    "total"))


def elevation_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return elevation_histogram(_store(spark, data_dir))


# --- categories -----------------------------------------------------------

_CATEGORY_CASE = """CASE WHEN airport_type IN (1, 2, 3, 5, 6) THEN 'Aérodrome / Terrain'
            WHEN airport_type IN (7, 8, 9) THEN 'Héliport'
            WHEN airport_type = 4 THEN 'Terrain de Vol à Voile'
            WHEN airport_type IN (10, 11, 19) THEN 'Point de Navigation'
            WHEN airport_type BETWEEN 12 AND 18 THEN 'Station de Navigation (Radio)'
            WHEN airport_type = 20 THEN 'Phare'
            ELSE 'Inconnu' END"""

CATEGORY_BREAKDOWN_SQL = f"""
SELECT {_CATEGORY_CASE} AS category, count(*) AS total
FROM airport_store GROUP BY 1 ORDER BY total DESC, category ASC
"""


def category_breakdown(store: DataFrame) -> DataFrame:
    """Every row counted under its category label, largest first."""
    return (store.groupBy(category_label("airport_type").alias("category"))
            .agg(F.count(F.lit(1)).alias("total"))
            .orderBy(F.desc("total"), F.asc("category")))


def category_breakdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_breakdown(_store(spark, data_dir))


CATEGORY_SHARE_SQL = f"""
SELECT category, total, 100.0 * total / sum(total) OVER () AS percent FROM (
  SELECT {_CATEGORY_CASE} AS category, count(*) AS total
  FROM airport_store GROUP BY 1)
ORDER BY total DESC, category ASC
"""


def category_share(store: DataFrame) -> DataFrame:
    """Each category's percentage of all rows, largest first.

    The share is taken over the aggregated labels (seven rows at most), so
    the global window never sees the table itself.
    """
    counts = store.groupBy(category_label("airport_type").alias("category")) \
        .agg(F.count(F.lit(1)).alias("total"))
    everything = F.sum("total").over(Window.partitionBy())
    return (counts.select("category", "total",
                          (F.lit(100.0) * F.col("total") / everything).alias("percent"))
            .orderBy(F.desc("total"), F.asc("category")))


def category_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_share(_store(spark, data_dir))


# --- map ------------------------------------------------------------------

MAP_POINTS_SQL = "SELECT name, longitude, latitude FROM airport_store"
MAP_MARKERS_SQL = "SELECT name, icao, elevation_meters, longitude, latitude FROM airport_store"


def map_points(store: DataFrame) -> DataFrame:
    """Map query A: name and position of every row, unfiltered."""
    return store.select("name", "longitude", "latitude")


def map_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return map_points(_store(spark, data_dir))


def map_markers(store: DataFrame) -> DataFrame:
    """Map query B: what the marker layer draws, unfiltered."""
    return store.select("name", "icao", "elevation_meters", "longitude", "latitude")


def map_markers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return map_markers(_store(spark, data_dir))


ELEVATION_SCALE_SQL = """
WITH r AS (SELECT min(elevation_meters)::DOUBLE AS lo, max(elevation_meters)::DOUBLE AS hi
           FROM airport_store)
SELECT name, icao, elevation_meters, longitude, latitude,
       CASE WHEN hi > lo THEN (elevation_meters::DOUBLE - lo) / (hi - lo) END AS scale
FROM airport_store, r
"""


def elevation_scale(store: DataFrame) -> DataFrame:
    """Each marker's elevation on a 0-to-1 scale between the extremes.

    The extremes come from a scalar subquery (one aggregate job whose two
    values are handed to every task), not from a join.  Null when the
    elevation is null or all elevations are equal.
    """
    bounds = store.select(F.struct(
        F.min("elevation_meters").cast("double").alias("lo"),
        F.max("elevation_meters").cast("double").alias("hi"))).scalar()
    lo, hi = bounds.getField("lo"), bounds.getField("hi")
    x = F.col("elevation_meters").cast("double")
    return map_markers(store).withColumn(
        "scale", F.when(hi > lo, F.try_divide(x - lo, hi - lo)))


def elevation_scale_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return elevation_scale(_store(spark, data_dir))


# --- thresholds -----------------------------------------------------------

KPI_STATUS_SQL = """
WITH v AS (
  SELECT 'total_airports' AS metric, count(airport_id) AS value FROM airport_store
  UNION ALL SELECT 'countries_covered', count(DISTINCT country) FROM airport_store
  UNION ALL SELECT CASE WHEN is_private THEN 'Est privé' WHEN NOT is_private THEN 'Est public'
                        ELSE 'Inconnu' END, count(*) FROM airport_store GROUP BY 1)
SELECT metric, value, CASE WHEN value >= 80 THEN 'red' ELSE 'green' END AS status FROM v
"""


def kpi_status(store: DataFrame, threshold: int = 80) -> DataFrame:
    """The stat and access counts, red from ``threshold`` and green below.

    One aggregation computes every value; access labels without rows are
    left out.
    """
    private = F.col("is_private")
    labels = {True: private, False: ~private, None: private.isNull()}
    values = store.agg(
        F.count("airport_id").alias("total_airports"),
        F.count_distinct("country").alias("countries_covered"),
        *[F.count_if(cond).alias(f"access_{i}") for i, cond in enumerate(labels.values())])
    rows = [F.struct(F.lit("total_airports").alias("metric"),
                     F.col("total_airports").alias("value"), F.lit(True).alias("keep")),
            F.struct(F.lit("countries_covered").alias("metric"),
                     F.col("countries_covered").alias("value"), F.lit(True).alias("keep"))]
    rows += [F.struct(F.lit(ACCESS_LABELS[flag]).alias("metric"),
                      F.col(f"access_{i}").alias("value"),
                      (F.col(f"access_{i}") > 0).alias("keep"))
             for i, flag in enumerate(labels)]
    return (values.select(F.inline(F.array(*rows))).where(F.col("keep"))
            .select("metric", "value",
                    F.when(F.col("value") >= threshold, "red").otherwise("green").alias("status")))


def kpi_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi_status(_store(spark, data_dir))


# --- approximate panels for very large tables -----------------------------

def approx_countries_covered(store: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct countries estimated with HyperLogLog++ (relative error ``rsd``)."""
    return store.agg(F.approx_count_distinct("country", rsd).alias("countries"))


def approx_countries_covered_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_countries_covered(_store(spark, data_dir))


QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def approx_elevation_quantiles(store: DataFrame, quantiles=QUANTILES,
                               accuracy: int = 10_000) -> DataFrame:
    """Elevation quantiles from a mergeable sketch; each value is a stored
    elevation whose rank is within n / ``accuracy`` of the exact one."""
    values = F.percentile_approx(F.col("elevation_meters").cast("double"),
                                 list(quantiles), accuracy)
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return (store.agg(values.alias("v"))
            .select(F.inline(F.arrays_zip(qs.alias("quantile"), F.col("v").alias("elevation"))))
            .where(F.col("elevation").isNotNull()))


def approx_elevation_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_elevation_quantiles(_store(spark, data_dir))


# --- all panels at once ---------------------------------------------------

def dashboard_snapshot(store: DataFrame, top_k: int = 10, width: float = 500.0) -> DataFrame:
    """Every panel's numbers in one long table: (panel, label, value).

    One grouping-sets aggregation counts the access, category, country,
    elevation-bin and map-cell groups in a single scan.  The map panel has
    rows per one-degree cell, labelled "longitude,latitude" of its lower
    corner, so that it stays small for any table.  Everything else (category
    shares, the ``top_k`` countries with ties by country and null last, the
    two stats) comes from that small result through windows partitioned by
    panel, so the table is read once and the aggregate is not recomputed.
    """
    x = F.col("elevation_meters").cast("double")
    keyed = store.select(
        access_label("is_private").alias("access"),
        category_label("airport_type").alias("category"),
        F.col("country"),
        bin_start(x, width).alias("bin"),
        F.when(valid_point(), F.concat_ws(",", F.floor("longitude"), F.floor("latitude"))).alias("cell"),
        F.col("airport_id"))
    grouped = keyed.groupingSets(
        [["access"], ["category"], ["country"], ["bin"], ["cell"]], "access", "category", "country", "bin", "cell"
    ).agg(F.count(F.lit(1)).alias("rows"), F.count("airport_id").alias("ids"),
          F.grouping_id().alias("gid"))
    # grouping_id bits follow the grouping columns: access, category, country, bin, cell.
    gid = F.col("gid")
    panel = (F.when(gid == 0b01111, "access").when(gid == 0b10111, "category")
             .when(gid == 0b11011, "country").when(gid == 0b11101, "bin").otherwise("cell"))
    label = (F.when(gid == 0b01111, F.col("access")).when(gid == 0b10111, F.col("category"))
             .when(gid == 0b11011, F.col("country")).when(gid == 0b11101, F.col("bin").cast("string"))
             .otherwise(F.col("cell")))
    groups = grouped.select(panel.alias("panel"), label.alias("label"), "rows", "ids")
    by_panel = Window.partitionBy("panel")
    ranked = Window.partitionBy("panel").orderBy(F.desc("ids"), F.asc_nulls_last("label"))
    groups = groups.select(
        "*", F.sum("rows").over(by_panel).alias("panel_rows"),
        F.sum("ids").over(by_panel).alias("panel_ids"),
        F.count("label").over(by_panel).alias("panel_labels"),
        F.row_number().over(ranked).alias("rank"))

    def out(name, lbl, value, keep):
        return F.struct(F.lit(name).alias("panel"), lbl.alias("label"),
                        value.cast("double").alias("value"), keep.alias("keep"))

    p, lbl, rows = F.col("panel"), F.col("label"), F.col("rows")
    first = F.col("rank") == 1
    entries = F.array(
        out("stats", F.lit("total_airports"), F.col("panel_ids"), (p == "access") & first),
        out("stats", F.lit("countries_covered"), F.col("panel_labels"), (p == "country") & first),
        out("access", lbl, rows, p == "access"),
        out("category", lbl, rows, p == "category"),
        out("share", lbl, F.lit(100.0) * rows / F.col("panel_rows"), p == "category"),
        out("top_countries", lbl, F.col("ids"), (p == "country") & (F.col("rank") <= top_k)),
        out("elevation_histogram", lbl, rows, (p == "bin") & lbl.isNotNull()),
        out("map", lbl, rows, (p == "cell") & lbl.isNotNull()))
    return (groups.select(F.inline(entries)).where(F.col("keep"))
            .select("panel", "label", "value"))


def dashboard_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard_snapshot(_store(spark, data_dir))
