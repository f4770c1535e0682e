"""From the API fetch log to the stored table: publish pages, then load them.

The first job lands the successful pages as topic messages, the second one
reads these as a stream and inserts each airport once.  Both remember what
they have done, the first by the fetches it finds published, the second by
its checkpoint, so a run after a failure, or over a longer log, goes on from
there and a run without new fetches adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerofeed.operators.feed import DOC, counter
from aerofeed.plans.api_reports import split_fetches
from aerofeed.schemas import MESSAGE_SCHEMA
from aerofeed.sources.table import Target, table_append, table_scan
from aerofeed.sources.topic import file_topic_stream
from aerofeed.streaming.load import stream_load
from aerofeed.streaming.sink import run_to_completion

TOPIC = "airports"
PUBLISHED_SCHEMA = T.StructType([*MESSAGE_SCHEMA, T.StructField("request_id", T.LongType())])
REJECTED_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("requested_at", T.TimestampType()), T.StructField("url", T.StringType()),
    T.StructField("attempt", T.IntegerType()), T.StructField("http_status", T.IntegerType()), T.StructField("duration_ms", T.IntegerType())])


def land_new_pages(log: DataFrame, topic: Target, rejects: Target) -> None:
    """Append the pages of new successful fetches to a landed topic, in the
    order of the requests, and new rejected fetches, with their status, to a
    table of their own.

    Each message carries its fetch's ``request_id``.  Offsets follow those
    that the topic has; the log's earlier fetches come first.
    """
    spark = log.sparkSession
    kept, rejected = split_fetches(log)
    published = table_scan(spark, topic, schema=PUBLISHED_SCHEMA)
    following = published.agg(F.coalesce(F.max("offset") + 1, F.lit(0)).cast("long")).first()[0]
    pages = kept.select("request_id", "requested_at", counter(DOC, "page").cast("string").cast("binary").alias("key"),
                        F.col("body").cast("binary").alias("value"))
    new = pages.join(published.select("request_id"), "request_id", "left_anti").orderBy("requested_at", "request_id")
    # After a sort, increasing ids follow its order over all partitions.
    table_append(new.select(
        "key", "value", F.lit(TOPIC).alias("topic"), F.lit(0).alias("partition"),
        (F.monotonically_increasing_id() + following).alias("offset"), F.col("requested_at").alias("timestamp"),
        F.lit(0).alias("timestampType"), "request_id"), topic)
    aside = table_scan(spark, rejects, schema=REJECTED_SCHEMA).select("request_id")
    table_append(rejected.join(aside, "request_id", "left_anti").select(*REJECTED_SCHEMA.names), rejects)


def collect_and_load(log: DataFrame, topic_path: str, rejects: Target, target: Target, checkpoint: str) -> DataFrame:
    """Publish the new pages of the fetch log to the topic folder, load what
    the stream has not read yet into ``target``, and return the stored table."""
    spark = log.sparkSession
    land_new_pages(log, Target.parquet(topic_path), rejects)
    run_to_completion(stream_load(file_topic_stream(spark, topic_path), target, checkpoint, {"availableNow": True}))
    return table_scan(spark, target)
