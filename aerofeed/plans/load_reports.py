"""What reached the stored table and what did not, from the loader's own log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerofeed.operators.feed import explode_page_items, item_field
from aerofeed.operators.load import stored_keys
from aerofeed.sources.table import read_table

CHUNK = 4096


def read_ranges(loads: DataFrame) -> DataFrame:
    """(partition, first_offset, last_offset): the offsets that the batches
    read, as ranges that do not overlap.

    Batches read again and overlapping ones are merged.  One task sees the
    log rows of one topic partition, a row per load batch.
    """
    reads = loads.where(F.col("first_offset") <= F.col("last_offset"))
    in_order = Window.partitionBy("partition").orderBy("first_offset", "last_offset")
    so_far = F.max("last_offset").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = reads.select("partition", "first_offset", "last_offset",
                          F.coalesce(F.col("first_offset") > so_far, F.lit(True)).cast("int").alias("_starts"))
    return (starts.withColumn("_range", F.sum("_starts").over(in_order)).groupBy("partition", "_range")
            .agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset")).drop("_range"))


def loaded_ranges(load_log: DataFrame) -> DataFrame:
    """The ranges of offsets that written batches read."""
    return read_ranges(load_log.where(F.col("status") == "written"))


def with_coverage(rows: DataFrame, ranges: DataFrame, name: str, chunk: int = CHUNK) -> DataFrame:
    """Add ``name``: whether a row's partition and offset lie in one of the
    ranges, which must not overlap.

    Ranges are cut at multiples of ``chunk``, and a row looks only at the
    ranges of its own chunk: an equality join, without comparing every row
    with every range.
    """
    chunk_of = lambda offset: F.floor(F.col(offset) / F.lit(chunk))
    pieces = ranges.select(F.col("partition").alias("_partition"), F.col("first_offset").alias("_first"), F.col("last_offset").alias("_last"),
                           F.explode(F.sequence(chunk_of("first_offset"), chunk_of("last_offset"))).alias("_chunk"))
    inside = (F.col("partition") == F.col("_partition")) & (chunk_of("offset") == F.col("_chunk")) \
        & F.col("offset").between(F.col("_first"), F.col("_last"))
    return rows.join(pieces, inside, "left").select(*rows.columns, F.col("_first").isNotNull().alias(name))


def topic_load_lag(messages: DataFrame, load_log: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Per topic partition, the latest offset and message time loaded and
    available, and how many messages are not loaded, skipped ones included.

    A partition of which nothing is loaded has nulls.
    """
    tagged = with_coverage(messages.select("partition", "offset", "timestamp"), loaded_ranges(load_log), "_loaded", chunk)
    loaded = lambda column: F.max(F.when(F.col("_loaded"), F.col(column)))
    return tagged.groupBy("partition").agg(
        loaded("offset").alias("loaded_offset"), loaded("timestamp").alias("loaded_time"),
        F.max("offset").alias("latest_offset"), F.max("timestamp").alias("latest_time"),
        F.count_if(~F.col("_loaded")).alias("messages_behind"))


# The same figures by comparing every message with the whole log.
TOPIC_LOAD_LAG_SQL = """
WITH m AS (
  SELECT partition, "offset" AS o, "timestamp" AS t, EXISTS (
    SELECT 1 FROM load_log l WHERE l.partition = f.partition AND l.status = 'written'
      AND f."offset" BETWEEN l.first_offset AND l.last_offset) AS loaded
  FROM feed_messages f)
SELECT partition, max(o) FILTER (WHERE loaded) AS loaded_offset, max(t) FILTER (WHERE loaded) AS loaded_time,
       max(o) AS latest_offset, max(t) AS latest_time, count(*) FILTER (WHERE NOT loaded) AS messages_behind
FROM m GROUP BY partition
"""


def topic_load_lag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic_load_lag(read_table(spark, data_dir, "feed_messages"), read_table(spark, data_dir, "load_log"))


def explain_missing_airports(fetches: DataFrame, messages: DataFrame, load_log: DataFrame, store: DataFrame) -> DataFrame:
    """Every delivered airport id that the stored table lacks, the step at
    which it was lost, and the message to load again to get it.

    The reasons, in the order of the chain: ``not_published`` (fetched, but
    on no topic message), ``no_code`` (never sent with an ICAO code),
    ``not_loaded`` (no batch read a message that has it with a code),
    ``write_failed`` (batches did, but none was written), ``lost`` (a batch
    was written and the row is gone all the same).

    Stored ids are dropped before anything is looked up in the load log, so
    the rest of the work follows the missing airports.
    """
    text_id = item_field("_id").alias("airport_id")
    sent = explode_page_items(messages.select("partition", "offset", "value")).select(
        text_id, item_field("icaoCode").isNotNull().alias("_coded"), "partition", "offset")
    fetched = explode_page_items(fetches.where(F.col("http_status") == 200).select("body"), "body", text=True).select(
        text_id, F.lit(False).alias("_coded"), F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset"))
    missing = sent.unionByName(fetched).where(F.col("airport_id").isNotNull()).distinct() \
        .join(stored_keys(store), "airport_id", "left_anti")
    known = with_coverage(with_coverage(missing, read_ranges(load_log), "_read"), loaded_ranges(load_log), "_written")
    ever = lambda condition: F.coalesce(F.bool_or(condition), F.lit(False))
    steps = known.groupBy("airport_id").agg(
        ever(F.col("partition").isNotNull()).alias("_sent"), ever("_coded").alias("_coded"),
        ever(F.col("_coded") & F.col("_read")).alias("_read"), ever(F.col("_coded") & F.col("_written")).alias("_written"),
        F.min(F.when(F.col("_coded"), F.struct("partition", "offset"))).alias("_at"))
    reason = (F.when(~F.col("_sent"), "not_published").when(~F.col("_coded"), "no_code").when(~F.col("_read"), "not_loaded")
              .when(~F.col("_written"), "write_failed").otherwise("lost"))
    return steps.select("airport_id", reason.alias("reason"), "_at.partition", "_at.offset")


def explain_missing_airports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return explain_missing_airports(*[read_table(spark, data_dir, name) for name in ("api_responses", "feed_messages", "load_log", "airport_store")])
