"""Live dashboard counts over the message topic.

An airport is counted under the label of its first coded version in arrival
order.  Spark's state store holds that version for each id, and the stream
gives only changes: one for an id that is new, two when a version that comes
earlier arrives later and moves the airport to another label.  Each trigger
adds its changes to the counts of the trigger before, so its work follows
what arrived and not what was ever counted.  No watermark is set: an id is
counted however late it arrives.  The approximate distinct count keeps a
HyperLogLog++ sketch instead, whose state does not grow with the number of ids.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerofeed.functions.columns import access_label, category_label, utc_date
from aerofeed.functions.json import is_json_null
from aerofeed.operators.feed import (DOC, coded_items, page_documents,
                                     page_items)
from aerofeed.runtime import new_location
from aerofeed.schemas import ARRIVAL_ORDER
from aerofeed.sources.topic import file_topic_stream
from aerofeed.streaming.first_versions import FirstVersions
from aerofeed.streaming.sink import (read_before, read_latest, run_to_completion, start_result_stream,
                                     write_epoch)

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class LiveCount:
    """A result that is kept current: airports per ``label``, or all of them.

    Items without an id count as one airport, unless ``ids_only``.
    ``shown`` names a column for the airports of any kind, which keeps a label
    that only items without an id have.
    """

    label: str | None
    value: Callable[[], Column]
    count: str
    ids_only: bool = False
    shown: str | None = None
    kind: str = "string"


LIVE_RESULTS = {
    "access": LiveCount("access", lambda: access_label("is_private"), "total"),
    "category": LiveCount("category", lambda: category_label("airport_type"), "total"),
    "country": LiveCount("country", lambda: F.col("country"), "airports", ids_only=True, shown="_any"),
    "new_per_day": LiveCount("day", lambda: utc_date("timestamp"), "new_airports", ids_only=True, kind="date"),
    "total": LiveCount(None, lambda: F.lit(None), "airports", ids_only=True),
}


def label_changes(messages: DataFrame, live: LiveCount) -> DataFrame:
    """(has_id, label, change): airports that a message stream adds to a
    label (1) or takes from it (-1)."""
    coded = coded_items(messages, keep=("partition", "offset", "timestamp"))
    return (coded.select("airport_id", *ARRIVAL_ORDER, live.value().cast("string").alias("label")).groupBy("airport_id")
            .transformWithState(FirstVersions(), "has_id boolean, label string, change int", "Update", "None"))


def counted(changes: DataFrame, live: LiveCount, before: DataFrame | None) -> DataFrame:
    """The counts ``before`` with the changes added; labels left without an airport go."""
    airports = F.when(F.col("has_id"), F.col("change")).otherwise(0) if live.ids_only else F.col("change")
    columns = {live.count: airports} | ({live.shown: F.col("change")} if live.shown else {})
    labels = {live.label: F.col("label").cast(live.kind)} if live.label else {}
    rows = changes.select(*[c.cast("long" if n in columns else live.kind).alias(n) for n, c in {**labels, **columns}.items()])
    if before is not None:
        rows = rows.unionByName(before)
    sums = rows.groupBy(*labels).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in columns])
    return sums.where(F.col(live.shown or live.count) > 0) if labels else sums


def approx_distinct_ids(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct coded ids with a bounded sketch as state."""
    coded = coded_items(messages, keep=())
    return coded.agg(F.approx_count_distinct("airport_id", rsd).alias("airports"))


def throughput_by_hour(messages: DataFrame) -> DataFrame:
    """Messages, value bytes and feed items per one-hour window of message
    time; no watermark, so no message is dropped for lateness."""
    pages = page_documents(messages.select("timestamp", "value"))
    items = page_items(F.col(DOC))
    n_items = F.when(items.isNotNull(), F.size(F.filter(
        items, lambda e: ~is_json_null(e)))).otherwise(F.lit(0))
    return (pages.groupBy(F.window("timestamp", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.sum(F.coalesce(F.length("value"), F.lit(0))).cast("long").alias("value_bytes"),
                 F.sum(n_items).cast("long").alias("items"))
            .select(F.col("w.start").alias("window_start"), "messages", "value_bytes", "items"))


def start_live_counts(messages: DataFrame, kind: str, folder: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Keep one of the ``LIVE_RESULTS`` current in ``folder``."""
    live = LIVE_RESULTS[kind]

    def add(changes: DataFrame, epoch_id: int) -> None:
        write_epoch(counted(changes, live, read_before(changes.sparkSession, folder, epoch_id)), folder, epoch_id)

    writer = (label_changes(messages, live).writeStream.outputMode("update").foreachBatch(add)
              .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})))
    # The query takes its state store from the session when it starts.
    conf = messages.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        conf.set(STATE_STORE, before)


def _run(spark: SparkSession, topic_path: str, label: str,
         build: Callable[[DataFrame, str, str], StreamingQuery]) -> DataFrame:
    folder, checkpoint = new_location(spark, label), new_location(spark, f"{label}-checkpoint")
    run_to_completion(build(file_topic_stream(spark, topic_path), folder, checkpoint))
    return read_latest(spark, folder)


def live_counts_once(spark: SparkSession, topic_path: str, kind: str) -> DataFrame:
    """Run a live count over the topic folder until it is caught up."""
    live = LIVE_RESULTS[kind]
    counts = _run(spark, topic_path, f"live-{kind}", lambda s, f, c: start_live_counts(s, kind, f, c))
    return counts.select(*filter(None, (live.label, live.count)))


def topic_file(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/feed_messages.parquet"


def live_access_breakdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return live_counts_once(spark, topic_file(data_dir), "access")


def live_category_breakdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return live_counts_once(spark, topic_file(data_dir), "category")


def live_country_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return live_counts_once(spark, topic_file(data_dir), "country")


def live_total_airports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return live_counts_once(spark, topic_file(data_dir), "total")


def new_airports_per_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return live_counts_once(spark, topic_file(data_dir), "new_per_day")


def approx_distinct_airports_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, topic_file(data_dir), "approx-distinct",
                lambda s, f, c: start_result_stream(approx_distinct_ids(s), f, c))


def feed_throughput_by_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, topic_file(data_dir), "throughput",
                lambda s, f, c: start_result_stream(throughput_by_hour(s), f, c))
