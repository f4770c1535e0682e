"""Continuous insert-once load of the topic into the stored table.

Every micro-batch is flattened, filtered to coded items, reduced to the
first version of each id and anti-joined with the ids the target already
holds; only new rows are appended.  The stream's checkpoint makes a restart
resume where it stopped, and a replayed batch appends nothing because its
ids are stored by then.  Read or write errors fail the batch, and with it
the query, instead of being swallowed.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aerofeed.operators.feed import coded_items
from aerofeed.operators.load import BatchMetrics, insert_if_absent
from aerofeed.plans.dashboard import dashboard_snapshot
from aerofeed.plans.feed_reports import quarantine_bad_messages
from aerofeed.runtime import new_location
from aerofeed.sources.table import Target, table_append, table_reset, table_scan
from aerofeed.sources.topic import file_topic_stream
from aerofeed.streaming.sink import run_to_completion, write_epoch

log = logging.getLogger("aerofeed.stream")


def load_batch(target: Target, on_metrics: Callable[[int, BatchMetrics], None] | None = None,
               quarantine: Target | None = None,
               snapshot: str | None = None) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function that loads one batch of messages.

    With a ``quarantine`` table, messages that cannot be read as a page are
    appended there first, with the reason.  With a ``snapshot`` folder, every
    dashboard panel is recomputed from the target after the batch that
    inserted rows and stored as that batch's epoch.
    """
    def handle(batch: DataFrame, epoch_id: int) -> None:
        if quarantine is not None:
            table_append(quarantine_bad_messages(batch), quarantine)
        coded = coded_items(batch, keep=("partition", "offset"))
        metrics = insert_if_absent(coded, target, batch_id=epoch_id)
        if snapshot is not None and metrics.n_new > 0:
            write_epoch(dashboard_snapshot(table_scan(batch.sparkSession, target)),
                        snapshot, epoch_id)
        if on_metrics is not None:
            on_metrics(epoch_id, metrics)
    return handle


def stream_load(messages: DataFrame, target: Target, checkpoint: str,
                trigger: dict | None = None,
                on_metrics: Callable[[int, BatchMetrics], None] | None = None,
                quarantine: Target | None = None, snapshot: str | None = None) -> StreamingQuery:
    """Start loading a message stream into ``target``.

    ``trigger`` defaults to a 30-second processing-time trigger; pass
    ``{"availableNow": True}`` for a bounded catch-up run.
    """
    return (messages.writeStream.foreachBatch(load_batch(target, on_metrics, quarantine, snapshot))
            .outputMode("append").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "30 seconds"})).start())


def load_topic_folder(spark: SparkSession, topic_path: str, target: Target, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> list[tuple[int, BatchMetrics]]:
    """Load everything landed in a topic folder, then stop; returns the
    metrics of every batch."""
    seen: list[tuple[int, BatchMetrics]] = []
    query = stream_load(file_topic_stream(spark, topic_path, max_files_per_trigger), target,
                        checkpoint, {"availableNow": True}, lambda e, m: seen.append((e, m)))
    run_to_completion(query)
    return seen


def rebuild_airport_table(messages: DataFrame, target: Target, checkpoint: str | None = None) -> DataFrame:
    """Drop and recreate the target, then load everything that the message
    stream holds by now into it.

    ``messages`` is any topic stream, Kafka or landed files, that starts at
    the earliest message.  The load starts from a new checkpoint, so nothing
    of an earlier run is skipped.
    """
    spark = messages.sparkSession
    table_reset(spark, target)
    run_to_completion(stream_load(messages, target, checkpoint or new_location(spark, "rebuild-checkpoint"),
                                  {"availableNow": True}))
    return table_scan(spark, target)
