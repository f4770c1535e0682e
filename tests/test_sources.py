"""Sources and sinks: topic options and paths, and the stored-table targets."""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from aerofeed.schemas import AIRPORT_SCHEMA
from aerofeed.sources.table import (Target, hash_predicates, table_append, table_replace, table_reset,
                                    table_scan, target_exists)
from aerofeed.sources.topic import as_messages, folder_publish, kafka_options, stream_path


def test_kafka_options():
    opts = kafka_options("broker:9092", "airports", max_offsets_per_trigger=1000,
                         extra={"kafka.security.protocol": "SSL"})
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "airports",
                    "startingOffsets": "earliest", "maxOffsetsPerTrigger": "1000",
                    "kafka.security.protocol": "SSL"}


def test_stream_path_globs_the_last_component():
    assert stream_path("/data/feed_messages.parquet") == "/data/feed_messages.parque[t]"
    assert stream_path("s3a://bucket/topic/") == "s3a://bucket/topi[c]"
    assert stream_path("/data/part-*.parquet") == "/data/part-*.parquet"
    assert stream_path("topic") == "topi[c]"


def test_missing_target_reads_empty_but_broken_target_fails(spark):
    root = tempfile.mkdtemp(prefix="aerofeed-src-")
    missing = table_scan(spark, Target.parquet(f"{root}/nothing"))
    assert missing.count() == 0 and missing.schema == AIRPORT_SCHEMA
    assert not target_exists(spark, Target.parquet(f"{root}/nothing"))
    os.makedirs(f"{root}/broken")
    with open(f"{root}/broken/part-0.parquet", "w") as f:
        f.write("not parquet")  # made up for the test: a corrupted table file
    with pytest.raises(Exception):
        table_scan(spark, Target.parquet(f"{root}/broken")).collect()


def test_parquet_reset_refuses_existing_data(spark, odd):
    root = tempfile.mkdtemp(prefix="aerofeed-src-")
    target = Target.parquet(f"{root}/t")
    table_reset(spark, target)
    assert target_exists(spark, target) and table_scan(spark, target).count() == 0
    table_append(spark.read.parquet(f"{odd}/airport_store.parquet"), target)
    with pytest.raises(Exception):
        table_reset(spark, target)
    with pytest.raises(ValueError):
        table_replace(table_scan(spark, target), target)


def test_catalog_reset_append_replace(spark, odd):
    db = f"t_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tempfile.mkdtemp(prefix='aerofeed-db-')}/{db}'")
    target = Target.table(f"{db}.airports")
    assert table_scan(spark, target).count() == 0
    store = spark.read.parquet(f"{odd}/airport_store.parquet")
    table_append(store, target)
    assert table_scan(spark, target).count() == store.count()
    table_reset(spark, target)
    assert table_scan(spark, target).count() == 0
    table_append(store, target)
    kept = table_scan(spark, target).where(F.col("airport_id").isNotNull()).checkpoint()
    table_replace(kept, target)
    assert table_scan(spark, target).count() == store.where("airport_id IS NOT NULL").count()


def test_published_folder_holds_key_and_value(spark, odd):
    folder = f"{tempfile.mkdtemp(prefix='aerofeed-pub-')}/topic"
    store = spark.read.parquet(f"{odd}/airport_store.parquet")
    folder_publish(as_messages(store, "airport_id", "name"), folder)
    back = spark.read.parquet(folder)
    assert back.columns == ["key", "value"] and back.count() == store.count()


def test_only_a_missing_table_reads_as_empty():
    from aerofeed.sources.table import _is_missing
    assert _is_missing(Exception('ERROR: relation "airports" does not exist'))
    assert _is_missing(Exception("[PATH_NOT_FOUND] Path does not exist"))
    for other in ('column "airport_id" does not exist', 'role "loader" does not exist', 'database "feed" does not exist'):
        assert not _is_missing(Exception(other))


def test_cut_off_and_failing_responses_are_attempts(monkeypatch):
    import http.client
    from aerofeed.sources import api
    answers = iter([http.client.IncompleteRead(b"{"), (503, 1, "busy"), (200, 1, '{"totalPages": 3}')])

    def opened(url, timeout):
        answer = next(answers)
        if isinstance(answer, Exception):
            raise answer
        return _Response(*answer)

    monkeypatch.setattr(api.urllib.request, "urlopen", opened)
    reader = api.ApiPagesReader({"url": "http://api.example/{page}", "backoff": "0"})
    assert [(p.first, p.last) for p in reader.partitions()] == [(1, 3)]


class _Response:
    def __init__(self, status, _, body):
        self.status, self.body = status, body.encode()

    def read(self):
        return self.body

    def __enter__(self):
        return self

    def __exit__(self, *error):
        return False


def test_bucketed_store_is_not_shuffled_for_loads(spark, sf001):
    from aerofeed.operators.feed import coded_items
    from aerofeed.operators.load import first_versions, insert_if_absent, new_rows
    db = f"b_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tempfile.mkdtemp(prefix='aerofeed-db-')}/{db}'")
    target = Target.table(f"{db}.airports")
    table_reset(spark, target, bucket_by="airport_id", buckets=8)
    store = spark.read.parquet(f"{sf001}/airport_store.parquet")
    table_append(store.select(*AIRPORT_SCHEMA.names), target)
    assert table_scan(spark, target).count() == store.count()
    topic = spark.read.parquet(f"{sf001}/feed_messages.parquet")
    keep = ("partition", "offset")
    first = first_versions(coded_items(topic, keep))
    stored = table_scan(spark, target, columns=["airport_id"])
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = new_rows(first, stored)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    lines = plan.splitlines()
    scan = next(i for i, line in enumerate(lines) if "Bucketed: true" in line)
    # Walk the bucketed scan's ancestors up to the join: the stored keys reach
    # the sort-merge join through the distinct with no shuffle.
    def depth(line):
        return next(i for i, ch in enumerate(line) if ch.isalpha())
    ancestors, level = [], depth(lines[scan])
    for line in reversed(lines[:scan]):
        if depth(line) < level:
            ancestors.append(line.strip())
            level = depth(line)
            if "Join" in line:
                break
    assert "SortMergeJoin" in ancestors[-1], plan
    assert not any("Exchange" in a for a in ancestors), ancestors
    metrics = insert_if_absent(coded_items(topic, keep), target)
    assert metrics.n_existing == store.count()
    assert table_scan(spark, target).count() == store.count() + metrics.n_new


def test_replace_keeps_bucketing_and_column_order(spark, odd):
    db = f"r_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tempfile.mkdtemp(prefix='aerofeed-db-')}/{db}'")
    target = Target.table(f"{db}.airports")
    table_reset(spark, target, bucket_by="airport_id", buckets=4)
    store = spark.read.parquet(f"{odd}/airport_store.parquet")
    reversed_cols = list(reversed(store.columns))
    table_append(store.select(*reversed_cols), target)
    assert sorted(map(repr, table_scan(spark, target).collect())) == \
        sorted(map(repr, store.collect()))
    table_replace(table_scan(spark, target).where("airport_id IS NOT NULL").checkpoint(), target)
    described = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE EXTENDED {db}.airports").collect()}
    assert "airport_id" in described.get("Bucket Columns", "")
    assert table_scan(spark, target).count() == store.where("airport_id IS NOT NULL").count()


def test_hash_predicates_match_every_row_once(spark):
    rows = spark.range(500).selectExpr("if(id % 50 = 0, null, cast(id AS string)) AS id")
    # Databases hash null to null, Spark to a number.
    shares = [rows.where(p).count() for p in hash_predicates("if(id IS NULL, NULL, hash(id))", 7)]
    assert sum(shares) == 500 and all(shares)
