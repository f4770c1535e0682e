"""What the source changed between crawls, and airports that it no longer lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerofeed.operators.dedup import latest_per_key
from aerofeed.operators.feed import explode_page_items, feed_items, item_field
from aerofeed.runtime import written
from aerofeed.schemas import AIRPORT_COLUMNS, AIRPORT_SCHEMA, ARRIVAL_ORDER
from aerofeed.sources.table import Target, read_table, table_append, table_replace, table_scan

HOUR_S = 3600
CRAWL_GAP_S = 24 * HOUR_S
# An id is gone once this many crawls in a row lack it: single pages may be damaged.
MISSED_CRAWLS = 3
RETIRE_AFTER_DAYS = 35
ARCHIVE_SCHEMA = T.StructType([*AIRPORT_SCHEMA, T.StructField("last_seen", T.TimestampType())])


def _hour(timestamp: str = "timestamp"):
    return F.floor(F.unix_seconds(timestamp) / HOUR_S)


def crawl_hours(messages: DataFrame) -> DataFrame:
    """(hour, crawl, crawl_start): the crawl, numbered from 1, that the
    messages of each hour belong to.

    A message more than a day after the one before starts a new crawl.  Such
    a gap never lies within an hour, so it is enough to order one row per
    hour: the single task that does so sees the hours, not the messages.
    """
    hours = messages.groupBy(_hour().alias("hour")).agg(F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"))
    in_order = Window.orderBy("hour")
    gap = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(in_order))
    starts = hours.withColumn("_new", F.coalesce(gap > CRAWL_GAP_S * 1_000_000, F.lit(True)).cast("int"))
    numbered = starts.withColumn("crawl", F.sum("_new").over(in_order).cast("int"))
    return numbered.select("hour", "crawl", F.min("_first").over(Window.partitionBy("crawl")).alias("crawl_start"))


def crawl_changes(messages: DataFrame) -> DataFrame:
    """One row per airport and change from crawl to crawl.

    ``added``: first listed after the first crawl.  ``changed``: a column
    differs from the previous listing; ``changed_columns`` names them.
    ``removed``, in the crawl after the last listing: the last three crawls,
    or more, lack the id.  Airports count with or without an ICAO code; of
    several items in a crawl the last one delivered holds.

    Items are shuffled once, by id; picking each crawl's item and comparing
    it with the one before both work on that.
    """
    hours = written(crawl_hours(messages), "crawls")
    last = hours.select(F.max("crawl")).scalar()
    items = feed_items(messages).where(F.col("airport_id").isNotNull()).withColumn("hour", _hour()) \
        .join(hours.select("hour", "crawl"), "hour").select("crawl", *ARRIVAL_ORDER, *AIRPORT_COLUMNS).repartition("airport_id")
    listed = latest_per_key(items, ("airport_id", "crawl"), ARRIVAL_ORDER)
    by_crawl = Window.partitionBy("airport_id").orderBy("crawl")
    values = [c for c in AIRPORT_COLUMNS if c != "airport_id"]
    compared = listed.select("airport_id", "crawl", F.struct(*values).alias("_now")).select(
        "*", F.lag("_now").over(by_crawl).alias("_before"), F.lead("crawl").over(by_crawl).alias("_next"))
    differing = F.concat_ws(",", *[F.when(~F.col(f"_now.{c}").eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in values])
    here = F.when(F.col("_before").isNull(), F.when(F.col("crawl") > 1, F.lit("added"))).when(F.col("_differing") != "", F.lit("changed"))
    gone = F.when(F.col("_next").isNull() & (F.col("crawl") <= last - MISSED_CRAWLS), F.lit("removed"))
    changes = compared.withColumn("_differing", differing).select("airport_id", F.inline(F.array(
        F.struct(F.col("crawl").alias("crawl"), here.alias("change"),
                 F.when(F.col("_before").isNotNull(), F.col("_differing")).alias("changed_columns")),
        F.struct((F.col("crawl") + 1).alias("crawl"), gone.alias("change"), F.lit(None).cast("string").alias("changed_columns")))))
    starts = hours.select("crawl", "crawl_start").distinct()
    return changes.where(F.col("change").isNotNull()).join(starts, "crawl").select("crawl_start", "airport_id", "change", "changed_columns")


def crawl_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl_changes(read_table(spark, data_dir, "feed_messages"))


def removed_airports(store: DataFrame, messages: DataFrame, days: int = RETIRE_AFTER_DAYS) -> DataFrame:
    """Stored rows whose id the topic has not listed in its last ``days``, with
    ``last_seen``, when it last did (null: never).

    Rows without an id are not judged, and an empty topic says nothing about
    any airport.
    """
    seen = explode_page_items(messages.select("timestamp", "value")).select(item_field("_id").alias("airport_id"), "timestamp") \
        .where(F.col("airport_id").isNotNull()).groupBy("airport_id").agg(F.max("timestamp").alias("last_seen"))
    limit = messages.select(F.max("timestamp") - F.expr(f"INTERVAL {days} DAYS")).scalar()
    rows = store.where(F.col("airport_id").isNotNull()).join(seen, "airport_id", "left")
    return rows.where(limit.isNotNull() & (F.col("last_seen").isNull() | (F.col("last_seen") < limit))).select(*AIRPORT_COLUMNS, "last_seen")


def retire_removed_airports(messages: DataFrame, target: Target, archive: Target, days: int = RETIRE_AFTER_DAYS) -> int:
    """Move the rows of removed airports from the stored table, a catalog or
    database table, to the archive; returns how many rows moved.

    The archive is written first.  A run that fails before the stored table
    is replaced is repeated safely: rows that the archive has are not added
    to it again.
    """
    spark = messages.sparkSession
    store = table_scan(spark, target)
    retired = written(removed_airports(store, messages, days), "retired")
    moved = retired.count()
    if moved:
        ids = retired.select("airport_id").distinct()
        archived = table_scan(spark, archive, schema=ARCHIVE_SCHEMA).join(ids, "airport_id", "left_semi").select(*ARCHIVE_SCHEMA.names)
        table_append(written(retired.exceptAll(archived), "to-archive"), archive)
        table_replace(written(store.join(ids, "airport_id", "left_anti").select(*AIRPORT_COLUMNS), "remaining"), target)
    return moved
