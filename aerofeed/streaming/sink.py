"""Result tables that a streaming query keeps current.

A complete-mode result is written by ``foreachBatch`` into an ``epoch=N``
partition of a Parquet folder, replacing only that partition when Spark
replays the batch, so a restart never mixes two versions.  Readers take the
newest epoch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

EPOCH = "epoch"


def write_epoch(result: DataFrame, folder: str, epoch_id: int) -> None:
    """Store one batch's complete result as partition ``epoch=epoch_id``."""
    (result.withColumn(EPOCH, F.lit(epoch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(EPOCH).parquet(folder))


def read_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The newest complete result stored by ``write_epoch``."""
    df = spark.read.parquet(folder)
    newest = df.select(F.max(EPOCH)).scalar()
    return df.where(F.col(EPOCH) == newest).drop(EPOCH)


def _stored(spark: SparkSession, folder: str) -> DataFrame | None:
    try:
        return spark.read.parquet(folder)
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def read_epoch(spark: SparkSession, folder: str, epoch_id: int) -> DataFrame | None:
    """What one batch stored; None if it stored no row."""
    stored = _stored(spark, folder)
    if stored is None:
        return None
    own = stored.where(F.col(EPOCH) == epoch_id).drop(EPOCH)
    return own if own.head(1) else None


def read_before(spark: SparkSession, folder: str, epoch_id: int) -> DataFrame | None:
    """The result stored before a batch, also when that batch is replayed;
    None if there is none."""
    stored = _stored(spark, folder)
    newest = None if stored is None else stored.where(F.col(EPOCH) < epoch_id).select(F.max(EPOCH)).first()[0]
    return None if newest is None else stored.where(F.col(EPOCH) == newest).drop(EPOCH)


def start_result_stream(stream: DataFrame, folder: str, checkpoint: str,
                        summarise: Callable[[DataFrame], DataFrame] | None = None,
                        output_mode: str = "complete", trigger: dict | None = None,
                        name: str | None = None) -> StreamingQuery:
    """Keep ``folder`` equal to the stream's current result.

    ``summarise`` turns each emitted result into the stored one (for
    results that need a second grouping over a per-key state).  ``trigger``
    is passed to ``DataStreamWriter.trigger``; by default the query runs
    until the available input is processed.
    """
    def handle(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(summarise(batch) if summarise else batch, folder, epoch_id)

    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handle)
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"availableNow": True})))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an available-now query and raise its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
