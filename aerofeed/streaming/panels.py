"""Dashboard figures that every load batch brings up to date.

The figures are stored counts.  A batch counts only the airports that it adds
and sums them up with the figures of the batch before, so the stored table is
read once, when its figures are first made.

A batch first stores the rows it is going to add, then appends those that the
table lacks, then writes its figures.  When it is repeated after a failure at
any point it finds its own rows and does the missing steps with the same
result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerofeed.functions.columns import access_label, category_label
from aerofeed.operators.feed import coded_items
from aerofeed.operators.load import first_versions, new_rows
from aerofeed.schemas import KEY_COLUMN
from aerofeed.sources.table import Target, table_append, table_scan
from aerofeed.streaming.sink import read_before, read_epoch, read_latest, write_epoch

BIN_METRES = 500
_COVERED = "_covered"       # rows per country, with or without an id


def panel_counts(rows: DataFrame) -> DataFrame:
    """(panel, label, value): how many of the airport rows fall under each
    label of each panel."""
    elevation = F.col("elevation_meters").cast("double")
    finite = elevation.isNotNull() & ~F.isnan(elevation) & (F.abs(elevation) != float("inf"))
    has_id = F.col(KEY_COLUMN).isNotNull()
    labels = {
        "total": (has_id, F.lit(None)), "country": (has_id, F.col("country")), _COVERED: (F.col("country").isNotNull(), F.col("country")),
        "access": (F.lit(True), access_label("is_private")), "category": (F.lit(True), category_label("airport_type")),
        "elevation": (finite, F.floor(F.when(finite, elevation) / BIN_METRES) * BIN_METRES)}
    entries = F.array(*[F.when(applies, F.struct(F.lit(panel).alias("panel"), label.cast("string").alias("label")))
                        for panel, (applies, label) in labels.items()])
    return rows.select(F.inline(F.array_compact(entries))).groupBy("panel", "label").agg(F.count(F.lit(1)).alias("value"))


def current_panels(figures: DataFrame) -> DataFrame:
    """The panels to show from the stored counts: (panel, label, value)."""
    covered = figures.where(F.col("panel") == _COVERED).agg(F.count(F.lit(1)).alias("value")).where("value > 0") \
        .select(F.lit("countries").alias("panel"), F.lit(None).cast("string").alias("label"), "value")
    return figures.where(F.col("panel") != _COVERED).unionByName(covered)


def load_and_count(target: Target, folder: str) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function that loads one batch of messages into
    ``target`` and keeps the figures in ``folder`` current."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        added = read_epoch(spark, f"{folder}/added", epoch_id)
        if added is None:
            first = first_versions(coded_items(batch, keep=("partition", "offset")))
            write_epoch(new_rows(first, table_scan(spark, target, columns=[KEY_COLUMN])), f"{folder}/added", epoch_id)
            added = read_epoch(spark, f"{folder}/added", epoch_id)
        if added is None:
            return      # nothing new
        table_append(new_rows(added, table_scan(spark, target, columns=[KEY_COLUMN])), target)
        figures = panel_counts(added).unionByName(read_before(spark, f"{folder}/figures", epoch_id))
        write_epoch(figures.groupBy("panel", "label").agg(F.sum("value").alias("value")), f"{folder}/figures", epoch_id)

    return handle


def maintain_panels(messages: DataFrame, target: Target, folder: str, trigger: dict | None = None) -> StreamingQuery:
    """Start loading a message stream into ``target`` with current figures.

    ``folder`` holds the figures, the rows that batches added, and the
    stream's checkpoint; a later start with the same folder goes on from there.
    """
    spark = messages.sparkSession
    if read_before(spark, f"{folder}/figures", 0) is None:
        write_epoch(panel_counts(table_scan(spark, target)), f"{folder}/figures", -1)
    return (messages.writeStream.foreachBatch(load_and_count(target, folder)).option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(**(trigger or {"processingTime": "30 seconds"})).start())


def stored_panels(spark: SparkSession, folder: str) -> DataFrame:
    """The panels as of the latest batch."""
    return current_panels(read_latest(spark, f"{folder}/figures"))
