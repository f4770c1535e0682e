"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame

from aerofeed.runtime import new_location


def saved(df: DataFrame, label: str, release: bool = False, file_rows: int = 0) -> DataFrame:
    """``df`` written once as Parquet under ``spark.checkpoint.dir`` and read
    back: later steps start from files that any executor can read, and plan
    with the table's true size.

    The shuffle files behind ``df`` are then of no more use.  Spark removes
    them when its driver collects garbage; ``release`` asks for that, so that
    a job of many large steps needs the disk of one step and not of all.
    ``file_rows`` limits the rows of a file, for rows of megabytes.
    """
    spark = df.sparkSession
    path = new_location(spark, label)
    (df.write.option("maxRecordsPerFile", file_rows) if file_rows else df.write).parquet(path)
    if release:
        gc.collect()
        spark.sparkContext._jvm.System.gc()
    table = spark.read.schema(df.schema).parquet(path)
    table._folder = path
    return table


def discard(table: DataFrame) -> None:
    """Delete the files of a table that ``saved`` returned and nothing needs any more."""
    context = table.sparkSession.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(table._folder)
    path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
