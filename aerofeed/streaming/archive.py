"""Every topic message kept for good, so that the stored table can be rebuilt
after the topic has dropped its old messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from aerofeed.functions.columns import utc_date
from aerofeed.runtime import new_location
from aerofeed.schemas import MESSAGE_SCHEMA
from aerofeed.sources.table import Target, table_scan
from aerofeed.sources.topic import file_topic_stream
from aerofeed.streaming.sink import run_to_completion

ARCHIVE_SCHEMA = T.StructType([*MESSAGE_SCHEMA, T.StructField("day", T.DateType())])
MESSAGE_ID = ("partition", "offset")


def archived_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The archive's messages, with the UTC day of their timestamp."""
    return table_scan(spark, Target.parquet(folder), schema=ARCHIVE_SCHEMA)


def archive_batch(batch: DataFrame, folder: str) -> None:
    """Add the messages of a batch that the archive does not have.

    A message keeps its timestamp however often it is read, so only the days
    of the batch are searched for it, and of these only the message numbers
    are read.
    """
    messages = batch.withColumn("day", utc_date("timestamp"))
    days = [r.day for r in messages.select("day").distinct().collect()]
    if not days:
        return
    known = archived_messages(batch.sparkSession, folder).where(F.col("day").isin(days)).select(*MESSAGE_ID)
    new = messages.dropDuplicates(list(MESSAGE_ID)).join(known, list(MESSAGE_ID), "left_anti")
    # Rebalancing gives a small day one file and deals a large one over several.
    new.select(*ARCHIVE_SCHEMA.names).hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(folder)


def archive_topic(messages: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start adding a message stream to the archive in ``folder``, divided by day.

    Nothing is filtered: unreadable values, late messages and messages sent
    again at another offset all stay, byte for byte.  The checkpoint resumes
    the stream, and a batch that runs again, or a stream read anew from its
    start, adds nothing.
    """
    return (messages.writeStream.foreachBatch(lambda batch, _: archive_batch(batch, folder))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "5 minutes"})).start())


def archive_topic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all messages landed in ``data_dir`` in a new folder and return the archive."""
    folder = new_location(spark, "topic-archive")
    messages = file_topic_stream(spark, f"{data_dir.rstrip('/')}/feed_messages.parquet")
    run_to_completion(archive_topic(messages, folder, new_location(spark, "archive-checkpoint"), {"availableNow": True}))
    return archived_messages(spark, folder)
