"""The message topic: subscribe, read in batch, publish.

A topic is Kafka in production.  Offline, a folder of Parquet files with the
Kafka source's columns (key, value, topic, partition, offset, timestamp,
timestampType) stands in for it, read by Spark's file stream source.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofeed.schemas import MESSAGE_SCHEMA


def kafka_options(servers: str, topic: str, starting_offsets: str = "earliest",
                  max_offsets_per_trigger: int | None = None,
                  extra: Mapping[str, str] | None = None) -> dict[str, str]:
    """Options of a Kafka subscription to one topic."""
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic,
            "startingOffsets": starting_offsets}
    if max_offsets_per_trigger is not None:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    opts.update(extra or {})
    return opts


def kafka_topic_stream(spark: SparkSession, servers: str, topic: str,
                       starting_offsets: str = "earliest",
                       max_offsets_per_trigger: int | None = None,
                       extra: Mapping[str, str] | None = None) -> DataFrame:
    """Subscribe to a Kafka topic from its earliest offset by default."""
    return (spark.readStream.format("kafka")
            .options(**kafka_options(servers, topic, starting_offsets,
                                     max_offsets_per_trigger, extra))
            .load())


def stream_path(path: str) -> str:
    """A path the file stream source accepts, local or remote.

    The file source refuses a single file as its path but takes a glob, and
    a glob that matches a folder lists the files inside it.  So the last
    path component becomes a glob that matches exactly itself, which works
    for a landed file and for a folder of files alike.
    """
    stripped = path.rstrip("/")
    if any(ch in stripped for ch in "*?[{"):
        return path
    head, slash, tail = stripped.rpartition("/")
    return f"{head}{slash}{tail[:-1]}[{tail[-1]}]"


def file_topic_stream(spark: SparkSession, path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages landed as Parquet files, read as a stream in file order."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(path))


def topic_source(spark: SparkSession, servers: str | None = None, topic: str | None = None,
                 start: str = "earliest", path: str | None = None,
                 max_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to the topic: Kafka when ``servers`` is given, otherwise the
    Parquet files landed at ``path``.  ``max_per_trigger`` caps a batch in
    offsets (Kafka) or files."""
    if servers is not None:
        if topic is None:
            raise ValueError("a Kafka source needs a topic")
        return kafka_topic_stream(spark, servers, topic, start, max_per_trigger)
    if path is None:
        raise ValueError("give Kafka servers or a landed topic path")
    return file_topic_stream(spark, path, max_per_trigger)


def file_topic_batch(spark: SparkSession, path: str) -> DataFrame:
    """Every message landed as Parquet, read as a bounded table."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def kafka_topic_batch(spark: SparkSession, servers: str, topic: str,
                      extra: Mapping[str, str] | None = None) -> DataFrame:
    """Every message currently on a Kafka topic, as a bounded table."""
    opts = kafka_options(servers, topic, "earliest", None, extra)
    opts["endingOffsets"] = "latest"
    return spark.read.format("kafka").options(**opts).load()


def as_messages(df: DataFrame, key: str | None, value: str) -> DataFrame:
    """Project rows to the (key, value) text columns a topic message has."""
    k = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return df.select(k.alias("key"), F.col(value).cast("string").alias("value"))


def topic_publish(df: DataFrame, servers: str, topic: str,
                  extra: Mapping[str, str] | None = None) -> None:
    """Publish (key, value) rows to a Kafka topic."""
    (df.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic)
     .options(**(extra or {})).save())


def folder_publish(df: DataFrame, path: str, keep: Sequence[str] = ()) -> None:
    """Offline stand-in for a topic: append (key, value) rows as Parquet,
    with the columns ``keep`` beside them."""
    df.select("key", "value", *keep).write.mode("append").parquet(path)
