"""The stored table turned into one for analysis: one clean row per airport."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerofeed.functions.columns import normalise_code, trimmed, valid_point
from aerofeed.runtime import new_location
from aerofeed.schemas import AIRPORT_COLUMNS, AIRPORT_SCHEMA
from aerofeed.sources.table import Target, read_table, table_append, table_scan

CODES = ("icao", "iata", "country")
TIMES = ("created_at", "updated_at")
POINT = ("longitude", "latitude")
UTC_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z$"
CLEAN_SCHEMA = T.StructType([T.StructField(f.name, T.TimestampType() if f.name in TIMES else f.dataType) for f in AIRPORT_SCHEMA])


def _cleaned(field: T.StructField) -> Column:
    """A stored value in its clean form, null when it says nothing."""
    value = F.col(field.name)
    if field.name == "airport_id":
        return value
    if field.name in TIMES:
        text = trimmed(value)
        return F.when(text.rlike(UTC_TIME), text.try_cast("timestamp"))
    if field.name in CODES:
        code = normalise_code(value)
        return F.when(code.rlike("^[A-Z]{2}$"), code) if field.name == "country" else code
    if field.name in POINT:
        return F.when(valid_point(), value)
    if field.name == "runway_count":
        return F.when(value != -1, value)
    if isinstance(field.dataType, T.StringType):
        return F.nullif(trimmed(value), F.lit(""))
    return F.when(~F.isnan(value), value) if isinstance(field.dataType, T.FloatType) else value


def clean_rows(store: DataFrame) -> DataFrame:
    """Every stored row with clean values: text without surrounding white
    space, codes in upper case, countries of two letters, positions on the
    map, timestamps as such, and null for whatever is empty or not valid."""
    return store.select(*[_cleaned(f).alias(f.name) for f in AIRPORT_SCHEMA])


def clean_airports(store: DataFrame) -> DataFrame:
    """One row per airport id with the newest known value of every column.

    A column comes from the id's row with the latest ``updated_at`` that has
    a value there; rows without a time come last, and of equal times the
    greatest value counts.  Longitude and latitude are taken together.  Each
    id is reduced on the map side, however often it is stored.
    """
    newest = lambda value, known: F.max(F.when(known, F.struct(F.col("updated_at").alias("at"), value.alias("value"))))["value"]
    alone = [c for c in AIRPORT_COLUMNS if c not in ("airport_id", *POINT)]
    best = clean_rows(store).where(F.col("airport_id").isNotNull()).groupBy("airport_id").agg(
        newest(F.struct(*POINT), F.col("longitude").isNotNull()).alias("_point"),
        *[newest(F.col(c), F.col(c).isNotNull()).alias(c) for c in alone])
    return best.select(*[F.col(f"_point.{c}").alias(c) if c in POINT else F.col(c) for c in AIRPORT_COLUMNS])


def write_clean_airports(store: DataFrame, target: Target, without_id: Target) -> None:
    """Write the analysis table, and set stored rows without an id aside as they are."""
    table_append(clean_airports(store), target)
    table_append(store.where(F.col("airport_id").isNull()).select(*AIRPORT_COLUMNS), without_id)


def clean_airport_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the analysis table of the stored rows to a new folder and return it."""
    target = Target.parquet(new_location(spark, "clean-airports"))
    write_clean_airports(read_table(spark, data_dir, "airport_store"), target, Target.parquet(new_location(spark, "rows-without-id")))
    return table_scan(spark, target, schema=CLEAN_SCHEMA)
