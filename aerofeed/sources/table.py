"""The stored airport table: read, reset, append and replace.

A ``Target`` is a Parquet folder, a table in the Spark catalog, or a JDBC
table.  Only a missing target reads as empty; any other read or write error
is raised so that a load batch fails instead of inserting duplicates or
losing rows.

Parquet folders are append-only here: resetting or replacing one would mean
deleting files under a path the caller passed in, so those operations need a
catalog or JDBC table, where the catalog or the database drops the data.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerofeed.schemas import AIRPORT_SCHEMA, KEY_COLUMN

PARQUET, CATALOG, JDBC = "parquet", "table", "jdbc"


@dataclass(frozen=True)
class Target:
    """Where a table lives: ``kind`` is 'parquet', 'table' or 'jdbc'.

    ``location`` is a folder path, a catalog table name, or a JDBC table
    name; ``options`` go to the reader and writer (for JDBC: url, user,
    password, driver).  A JDBC table is read over one connection for each of
    the ``predicates``, which together must match every row once; see
    ``hash_predicates``.

    A Parquet folder with ``shares`` keeps its rows in that many folders by a
    hash of the airport id, and a load reads only those that its own ids
    belong to.  The number stays the same for the life of the table; a load
    writes one file to each share that gets new rows.
    """

    kind: str
    location: str
    options: Mapping[str, str] = field(default_factory=dict)
    predicates: Sequence[str] = ()
    shares: int = 0

    @classmethod
    def parquet(cls, path: str, shares: int = 0) -> Target:
        return cls(PARQUET, path, shares=shares)

    @classmethod
    def table(cls, name: str) -> Target:
        return cls(CATALOG, name)

    @classmethod
    def jdbc(cls, url: str, table: str, predicates: Sequence[str] = (), **options: str) -> Target:
        return cls(JDBC, table, {"url": url, **options}, tuple(predicates))


def hash_predicates(hashed: str, parts: int) -> list[str]:
    """Conditions that split a database table into ``parts`` even shares.

    ``hashed`` is the database's own integer hash of the key, such as
    ``hashtext(airport_id)`` in PostgreSQL, so that text keys can be read in
    parallel.  Negative hashes are covered; rows without a key are in the
    first share.
    """
    shares = [f"MOD({hashed}, {parts}) IN ({i}, {i - parts})" for i in range(parts)]
    shares[0] = f"MOD({hashed}, {parts}) = 0 OR ({hashed}) IS NULL"
    return shares


SHARE = "id_share"


def id_share(target: Target, key: str = KEY_COLUMN) -> Column:
    """The share of the target that a row belongs to; 0 without an id."""
    return F.coalesce(F.pmod(F.xxhash64(key), F.lit(target.shares)), F.lit(0)).cast("int").alias(SHARE)


def stored_ids(spark: SparkSession, target: Target, incoming: DataFrame, key: str = KEY_COLUMN) -> DataFrame:
    """The stored ids of the shares that ``incoming`` rows belong to.

    The driver learns the shares' numbers, at most as many as the target has.
    """
    shares = [r[0] for r in incoming.select(id_share(target, key)).distinct().collect()]
    schema = T.StructType([*AIRPORT_SCHEMA, T.StructField(SHARE, T.IntegerType())])
    return table_scan(spark, target, schema=schema).where(F.col(SHARE).isin(shares)).select(key)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table ``name`` stored in ``data_dir`` as ``name.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


# How databases word a missing table; a missing column, role or database is
# another matter and fails the read.
_NO_TABLE = re.compile(r"""(relation|table|view)\s+["'`\w.]+\s+(does not|doesn't) exist|Table not found""", re.IGNORECASE)


def _is_missing(err: Exception) -> bool:
    text = str(err)
    return any(s in text for s in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND")) or bool(_NO_TABLE.search(text))


def _jdbc_rows(spark: SparkSession, target: Target) -> DataFrame:
    if not target.predicates:
        return spark.read.format("jdbc").options(dbtable=target.location, **target.options).load()
    rest = {k: v for k, v in target.options.items() if k != "url"}
    return spark.read.jdbc(target.options["url"], target.location, predicates=list(target.predicates), properties=rest)


def table_scan(spark: SparkSession, target: Target, columns: Sequence[str] | None = None,
               schema: T.StructType = AIRPORT_SCHEMA) -> DataFrame:
    """The stored rows, whole or by column.

    A target that does not exist yet reads as an empty table of ``schema``;
    any other failure is raised.  Selecting columns prunes the scan (the
    Parquet reader and the JDBC query both read only those columns).
    """
    try:
        if target.kind == PARQUET:
            # A folder with shares has a column more than the table.
            df = spark.read.schema(schema).parquet(target.location).select(*schema.names)
        elif target.kind == CATALOG:
            if not spark.catalog.tableExists(target.location):
                raise AnalysisException(f"TABLE_OR_VIEW_NOT_FOUND {target.location}")
            df = spark.table(target.location)
        elif target.kind == JDBC:
            df = _jdbc_rows(spark, target)
        else:
            raise ValueError(f"unknown target kind {target.kind!r}")
    except Exception as err:
        if not _is_missing(err):
            raise
        df = spark.createDataFrame([], schema)
    return df.select(*columns) if columns else df


def target_exists(spark: SparkSession, target: Target) -> bool:
    """Whether the target table exists."""
    if target.kind == CATALOG:
        return spark.catalog.tableExists(target.location)
    try:
        if target.kind == PARQUET:
            spark.read.parquet(target.location)
        else:
            _jdbc_rows(spark, target)
        return True
    except Exception as err:
        if _is_missing(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return False
        raise


def table_reset(spark: SparkSession, target: Target,
                schema: T.StructType = AIRPORT_SCHEMA, bucket_by: str | None = None,
                buckets: int = 64) -> None:
    """Drop the table and recreate it empty with ``schema``.

    A catalog table can be bucketed by ``bucket_by`` (the airport id): loads
    then anti-join against its keys without shuffling the stored side.  For
    a Parquet folder, the folder must not hold a table yet.
    """
    empty = spark.createDataFrame([], schema)
    if target.kind == CATALOG:
        spark.sql(f"DROP TABLE IF EXISTS {target.location}")
        writer = empty.write.format("parquet")
        if bucket_by is not None:
            writer = writer.bucketBy(buckets, bucket_by).sortBy(bucket_by)
        writer.saveAsTable(target.location)
    elif target.kind == JDBC:
        empty.write.format("jdbc").options(dbtable=target.location, **target.options) \
            .mode("overwrite").save()
    elif target.kind == PARQUET:
        empty.write.mode("errorifexists").parquet(target.location)
    else:
        raise ValueError(f"unknown target kind {target.kind!r}")


def spark_table_exists(df: DataFrame, target: Target) -> bool:
    return df.sparkSession.catalog.tableExists(target.location)


def table_append(df: DataFrame, target: Target) -> None:
    """Append rows to the target, creating it when it does not exist."""
    if target.kind == CATALOG:
        if spark_table_exists(df, target):
            # insertInto matches columns by position: use the table's order.
            columns = df.sparkSession.table(target.location).columns
            df.select(*columns).write.insertInto(target.location)
        else:
            df.write.format("parquet").mode("append").saveAsTable(target.location)
    elif target.kind == JDBC:
        df.write.format("jdbc").options(dbtable=target.location, **target.options) \
            .mode("append").save()
    elif target.kind == PARQUET and target.shares:
        df.withColumn(SHARE, id_share(target)).repartition(SHARE).write.mode("append").partitionBy(SHARE).parquet(target.location)
    elif target.kind == PARQUET:
        df.write.mode("append").parquet(target.location)
    else:
        raise ValueError(f"unknown target kind {target.kind!r}")


def table_replace(df: DataFrame, target: Target) -> None:
    """Make ``df`` the whole content of a catalog or JDBC table.

    ``df`` must not read the target itself: materialise it first (for
    example with ``DataFrame.checkpoint``).
    """
    if target.kind == CATALOG:
        # Overwriting through insertInto keeps the table's definition,
        # bucketing included.
        columns = df.sparkSession.table(target.location).columns
        df.select(*columns).write.insertInto(target.location, overwrite=True)
    elif target.kind == JDBC:
        df.write.format("jdbc").options(dbtable=target.location, **target.options) \
            .mode("overwrite").save()
    else:
        raise ValueError("only catalog and JDBC tables can be replaced in place")


def replace_partitions(df: DataFrame, table: str) -> None:
    """Replace those partitions of a catalog table that ``df`` has rows for.

    For tables known to the catalog Spark takes the overwrite mode from the
    session alone, so it is set there for the time of the write.
    """
    conf, mode = df.sparkSession.conf, "spark.sql.sources.partitionOverwriteMode"
    before = conf.get(mode)
    conf.set(mode, "dynamic")
    try:
        df.select(*df.sparkSession.table(table).columns).write.insertInto(table, overwrite=True)
    finally:
        conf.set(mode, before)
