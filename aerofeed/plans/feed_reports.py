"""Queries over the message topic: parsing, validation, versions and loads.

Every query reads the topic once, parses each page once, and reduces with
partially aggregated group-bys keyed by airport id, country or message.
The topic is read as a bounded table here; ``aerofeed.streaming`` runs the
continuous versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerofeed.functions.columns import utc_date
from aerofeed.functions.json import (ARRAY_OF, INTEGER, NUMBER, OBJECT,
                                     elements, kind_of_schema, path)
from aerofeed.operators.dedup import earliest_per_key, latest_per_key
from aerofeed.operators.feed import (BAD_STATUSES, DOC, ITEM, STATUS_EMPTY,
                                     STATUS_OK, coded_items, computed_once, counter,
                                     explode_page_items, feed_items,
                                     non_null_item_count, page_documents,
                                     page_status)
from aerofeed.operators.load import first_versions, insert_if_absent, new_rows
from aerofeed.plans.dashboard import top_countries
from aerofeed.runtime import new_location
from aerofeed.schemas import AIRPORT_COLUMNS, ARRIVAL_ORDER, DECLARED_JSON_TYPES
from aerofeed.sources.table import (Target, read_table, table_append,
                                    table_scan)

TOPIC = "feed_messages"
STORE = "airport_store"


def _topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TOPIC)


def _store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STORE)


# --- parsing --------------------------------------------------------------

def flatten_feed_items(messages: DataFrame) -> DataFrame:
    """Every page item as a flat airport row, with partition, offset and
    position; items without id or code are kept."""
    return feed_items(messages, keep=("partition", "offset")).select(
        "partition", "offset", "position", *AIRPORT_COLUMNS)


def flatten_feed_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_feed_items(_topic(spark, data_dir))


def parse_feed_envelopes(messages: DataFrame) -> DataFrame:
    """Parse status, paging counters and item count of every message."""
    pages = page_documents(messages.select("partition", "offset", "value"))
    status = page_status("value", DOC)
    return pages.select(
        "partition", "offset", status.alias("status"),
        counter(DOC, "page").alias("page"),
        counter(DOC, "totalCount").alias("total_count"),
        counter(DOC, "totalPages").alias("total_pages"),
        counter(DOC, "limit").alias("page_limit"),
        F.when(status.isin(STATUS_OK, STATUS_EMPTY), non_null_item_count(DOC))
        .cast("int").alias("item_count"))


def parse_feed_envelopes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_feed_envelopes(_topic(spark, data_dir))


def split_bad_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(readable messages, bad messages with a ``reason``).

    Bad means a null value, text that is not one JSON object, or an object
    without an items array; an empty items array is not bad.
    """
    pages = page_documents(messages)
    tagged = computed_once(pages, messages.columns, {"reason": page_status("value", DOC)})
    good = tagged.where(~F.col("reason").isin(*BAD_STATUSES)).drop("reason")
    bad = tagged.where(F.col("reason").isin(*BAD_STATUSES))
    return good, bad


QUARANTINE_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()), T.StructField("reason", T.StringType()),
    T.StructField("value", T.StringType())])


def quarantine_bad_messages(messages: DataFrame) -> DataFrame:
    """Messages set aside, with the reason and the value as text."""
    _, bad = split_bad_messages(messages.select("partition", "offset", "timestamp", "value"))
    return bad.select("partition", "offset", "timestamp", "reason",
                      F.col("value").cast("string").alias("value"))


def quarantine_and_load(messages: DataFrame, quarantine: Target, target: Target) -> DataFrame:
    """Append the bad messages to ``quarantine`` and load the readable ones
    insert-once into ``target``; returns the quarantined rows.

    Each write reads the messages from their source; no page is held in
    memory or shuffled.
    """
    pages = page_documents(messages.select("partition", "offset", "timestamp", "value"))
    tagged = computed_once(pages, ["partition", "offset", "timestamp", "value"],
                           {"reason": page_status("value", DOC)})
    bad = tagged.where(F.col("reason").isin(*BAD_STATUSES))
    table_append(bad.select("partition", "offset", "timestamp", "reason",
                            F.col("value").cast("string").alias("value")), quarantine)
    insert_if_absent(coded_items(messages, keep=("partition", "offset")), target)
    return table_scan(messages.sparkSession, quarantine, schema=QUARANTINE_SCHEMA)


def quarantine_bad_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the topic's bad messages in a new table and load the rest
    into a new stored table."""
    return quarantine_and_load(_topic(spark, data_dir),
                               Target.parquet(new_location(spark, "quarantine")),
                               Target.parquet(new_location(spark, "loaded-airports")))


def page_envelope_checks(messages: DataFrame) -> DataFrame:
    """Consistency checks of the paging counters of every readable page."""
    pages = page_documents(messages.select("partition", "offset", "value"))
    items = elements(path(F.col(DOC), "items"))
    checked = computed_once(pages, ["partition", "offset"], {
        "status": page_status("value", DOC),
        "lim": counter(DOC, "limit"), "tc": counter(DOC, "totalCount"),
        "tp": counter(DOC, "totalPages"), "pg": counter(DOC, "page"),
        "n": F.size(items)})
    readable = checked.where(F.col("status").isin(STATUS_OK, STATUS_EMPTY))
    lim, tc, tp, pg = (F.col(c).cast("long") for c in ("lim", "tc", "tp", "pg"))
    expected_pages = (F.when(tc == 0, F.lit(0).cast("long"))
                      .when(lim != 0, F.ceil(tc.cast("double") / lim.cast("double"))))
    pages_ok = F.when(tc.isNotNull() & lim.isNotNull() & tp.isNotNull(),
                      F.coalesce(tp == expected_pages, F.lit(False)))
    return readable.select(
        "partition", "offset", pages_ok.alias("pages_ok"),
        pg.between(F.lit(1), tp).alias("page_ok"),
        (F.col("n") <= lim).alias("size_ok"),
        (tc >= 0).alias("total_ok"))


def page_envelope_checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_envelope_checks(_topic(spark, data_dir))


def _declared_ok(declared: Column, schema: Column) -> Column:
    """Whether a value with this ``schema_of_variant`` string has the
    declared JSON type (one expression for every declared type)."""
    kind = kind_of_schema(schema)
    return (F.when(declared == "text", kind == "string")
            .when(declared == "integer", kind == INTEGER)
            .when(declared == "number", kind.isin(INTEGER, NUMBER))
            .when(declared == "boolean", kind == "boolean")
            .when(declared == "object", kind == OBJECT)
            .when(declared == "list of numbers", schema.rlike(ARRAY_OF[NUMBER]))
            .when(declared == "list of integers", schema.rlike(ARRAY_OF[INTEGER]))
            .when(declared == "list of objects", schema.rlike(ARRAY_OF[OBJECT])))


def item_type_violations(messages: DataFrame) -> DataFrame:
    """One row per item field sent with a JSON type other than declared.

    Each declared path's schema string is computed once per item; the
    (field, declared type, schema) triples then become rows, so one small
    classification expression serves every field.
    """
    items = explode_page_items(messages.select("partition", "offset", "value"))
    it = F.col(ITEM)
    triples = F.array(*[
        F.struct(F.lit(p).alias("field"), F.lit(declared).alias("declared"),
                 F.schema_of_variant(path(it, p)).alias("schema"))
        for p, declared in DECLARED_JSON_TYPES])
    fields = items.select("partition", "offset", "position", F.inline(triples))
    present = fields.where(F.col("schema").isNotNull() & (F.col("schema") != "VOID"))
    kind = kind_of_schema(F.col("schema"))
    return (present.where(~_declared_ok(F.col("declared"), F.col("schema")))
            .select("partition", "offset", "position", "field",
                    F.when(kind == INTEGER, F.lit(NUMBER)).otherwise(kind).alias("found_type")))


def item_type_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_type_violations(_topic(spark, data_dir))


# --- loads ----------------------------------------------------------------

def first_coded_versions(messages: DataFrame) -> DataFrame:
    """One coded item per airport id (null ids one group): the earliest in
    arrival order.  This is the table a load from empty produces."""
    return first_versions(coded_items(messages, keep=("partition", "offset")))


def rebuilt_table(messages: DataFrame) -> DataFrame:
    """The stored table rebuilt from the whole topic, one row per id."""
    return first_coded_versions(messages)


def feed_top_countries(messages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` countries with most airports after loading the whole topic.

    Only the country of each id's first coded version is carried through the
    shuffle (Spark cannot prune fields inside the ``min_by`` struct).
    """
    coded = coded_items(messages, keep=("partition", "offset"))
    first = earliest_per_key(coded, ["airport_id"], ARRIVAL_ORDER, columns=["country"])
    return top_countries(first, k)


def feed_top_countries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_top_countries(_topic(spark, data_dir))


def airports_to_insert(messages: DataFrame, store: DataFrame) -> DataFrame:
    """Rows one load of the whole topic would add to the stored table."""
    return new_rows(first_coded_versions(messages), store)


def airports_to_insert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return airports_to_insert(_topic(spark, data_dir), _store(spark, data_dir))


def batch_load_metrics(messages: DataFrame, store: DataFrame) -> DataFrame:
    """Load counts when the topic is applied in daily batches (UTC dates).

    Set-based, without running the batches one by one: an id is inserted on
    the first day it arrives coded, unless the store holds it already.  The
    running target size is a cumulative sum over the per-day rows (one row
    per calendar day, so the global window is small).
    """
    coded = coded_items(messages, keep=("timestamp",)).select(
        utc_date("timestamp").alias("batch_day"), "airport_id")
    days = messages.select(utc_date("timestamp").alias("batch_day")).distinct()
    # Each id's days are few, so a window finds its first one in the same pass
    # that counts the days, and the topic is parsed once.
    first = F.min("batch_day").over(Window.partitionBy("airport_id"))
    id_days = coded.groupBy("airport_id", "batch_day").agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("_starts", F.col("batch_day") == first)
    stored = store.select(F.col("airport_id").alias("_stored_id"), F.lit(True).alias("_stored")).distinct()
    per_day = (id_days.join(stored, F.col("airport_id").eqNullSafe(F.col("_stored_id")), "left")
               .groupBy("batch_day").agg(F.sum("n").alias("n_received"), F.count(F.lit(1)).alias("n_unique"),
                                         F.count_if(F.col("_starts") & F.col("_stored").isNull()).alias("n_new")))
    n_stored = store.select(F.count(F.lit(1))).scalar()
    daily = (days.join(per_day, "batch_day", "left")
             .select("batch_day",
                     F.coalesce("n_received", F.lit(0)).alias("n_received"),
                     F.coalesce("n_unique", F.lit(0)).alias("n_unique"),
                     F.coalesce("n_new", F.lit(0)).alias("n_new")))
    before = Window.orderBy("batch_day").rowsBetween(Window.unboundedPreceding, -1)
    return daily.select("batch_day", "n_received", "n_unique",
                        (n_stored + F.coalesce(F.sum("n_new").over(before), F.lit(0)))
                        .alias("n_existing"), "n_new")


def batch_load_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_load_metrics(_topic(spark, data_dir), _store(spark, data_dir))


# --- versions -------------------------------------------------------------

def latest_airport_versions(messages: DataFrame) -> DataFrame:
    """Newest delivered coded version of each id, for an upsert.

    Newest is the greatest ``updatedAt`` as text (null lowest), then the
    latest message time, then the largest arrival position.
    """
    coded = coded_items(messages, keep=("partition", "offset", "timestamp"))
    named = coded.where(F.col("airport_id").isNotNull())
    rest = [c for c in AIRPORT_COLUMNS if c != "airport_id"]
    return latest_per_key(named, ["airport_id"],
                          ["updated_at", "timestamp", *ARRIVAL_ORDER], columns=rest) \
        .select(*AIRPORT_COLUMNS)


def latest_airport_versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_airport_versions(_topic(spark, data_dir))


def upsert_airport_store(messages: DataFrame, store: DataFrame) -> DataFrame:
    """The stored table after merging in the newest version of each id.

    A newest version replaces all stored rows of its id when its
    ``updated_at`` is at least every stored one (text, null lowest); unstored
    ids are inserted; all other stored rows stay.  Merging again changes
    nothing.
    """
    latest = latest_airport_versions(messages)
    stored_max = (store.where(F.col("airport_id").isNotNull()).groupBy("airport_id")
                  .agg(F.max("updated_at").alias("_stored_max"), F.lit(True).alias("_stored")))
    candidates = latest.join(stored_max, "airport_id", "left")
    newer = (F.col("_stored").isNull() | F.col("_stored_max").isNull()
             | (F.col("updated_at").isNotNull() & (F.col("updated_at") >= F.col("_stored_max"))))
    accepted = candidates.where(newer).select(*AIRPORT_COLUMNS)
    kept = store.join(accepted.select("airport_id"), "airport_id", "left_anti")
    return kept.select(*AIRPORT_COLUMNS).unionByName(accepted)


def feed_store_reconcile(messages: DataFrame, store: DataFrame) -> DataFrame:
    """Ids found among coded items, in the stored table, or both."""
    feed = (coded_items(messages, keep=()).where(F.col("airport_id").isNotNull())
            .groupBy("airport_id").agg(F.count(F.lit(1)).alias("feed_items")))
    stored = (store.where(F.col("airport_id").isNotNull()).groupBy("airport_id")
              .agg(F.count(F.lit(1)).alias("store_rows")))
    both = stored.join(feed, "airport_id", "full")
    status = (F.when(F.col("store_rows").isNotNull() & F.col("feed_items").isNotNull(), "both")
              .when(F.col("store_rows").isNotNull(), "store_only").otherwise("feed_only"))
    return both.select("airport_id", F.coalesce("store_rows", F.lit(0)).alias("store_rows"),
                       F.coalesce("feed_items", F.lit(0)).alias("feed_items"),
                       status.alias("status"))


def feed_store_reconcile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_store_reconcile(_topic(spark, data_dir), _store(spark, data_dir))


def airport_version_history(messages: DataFrame) -> DataFrame:
    """Per id: deliveries, coded deliveries, first and last message time,
    distinct versions (updatedAt) and distinct names."""
    items = feed_items(messages, keep=("timestamp",)).where(F.col("airport_id").isNotNull())
    return items.groupBy("airport_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count("icao").alias("coded_deliveries"),
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
        F.count_distinct("updated_at").alias("versions"),
        F.count_distinct("name").alias("names"))


def airport_version_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return airport_version_history(_topic(spark, data_dir))


def late_coded_airports(messages: DataFrame) -> DataFrame:
    """Ids whose first delivery had no code but a later one did."""
    items = feed_items(messages, keep=("partition", "offset", "timestamp")) \
        .where(F.col("airport_id").isNotNull())
    order = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    coded = F.col("icao").isNotNull()
    firsts = items.groupBy("airport_id").agg(
        F.min_by(F.struct(coded.alias("coded"), F.col("timestamp").alias("ts")), order)
        .alias("first"),
        F.min_by(F.col("timestamp"), F.when(coded, order)).alias("first_coded_seen"))
    return (firsts.where(~F.col("first.coded") & F.col("first_coded_seen").isNotNull())
            .select("airport_id", F.col("first.ts").alias("first_seen"), "first_coded_seen"))


def late_coded_airports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_coded_airports(_topic(spark, data_dir))


def editor_activity(messages: DataFrame) -> DataFrame:
    """Distinct edits (id, updatedAt) and airports per editing account."""
    items = feed_items(messages, keep=()).where(
        F.col("airport_id").isNotNull() & F.col("updated_by").isNotNull()
        & F.col("updated_at").isNotNull())
    edits = items.select("updated_by", "airport_id", "updated_at").distinct()
    return edits.groupBy("updated_by").agg(
        F.count(F.lit(1)).alias("edits"), F.count_distinct("airport_id").alias("airports"))


def editor_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return editor_activity(_topic(spark, data_dir))


def traffic_type_breakdown(messages: DataFrame) -> DataFrame:
    """Loaded airports per traffic type code (a field the table drops)."""
    coded = coded_items(messages, keep=("partition", "offset"),
                        extra={"traffic_type": "trafficType"})
    first = earliest_per_key(coded, ["airport_id"], ARRIVAL_ORDER, columns=["traffic_type"])
    codes = F.array_distinct(F.filter("traffic_type", lambda x: x.isNotNull()))
    return (first.where(F.col("airport_id").isNotNull())
            .select(F.explode(codes).alias("traffic_type"))
            .groupBy("traffic_type").agg(F.count(F.lit(1)).alias("airports")))


def traffic_type_breakdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic_type_breakdown(_topic(spark, data_dir))


def store_staleness(messages: DataFrame, store: DataFrame) -> DataFrame:
    """How far stored rows lag the newest coded version on the topic."""
    feed = (coded_items(messages, keep=()).where(F.col("airport_id").isNotNull())
            .groupBy("airport_id").agg(F.max("updated_at").alias("feed_updated_at")))
    stored = (store.where(F.col("airport_id").isNotNull()).groupBy("airport_id")
              .agg(F.max("updated_at").alias("stored_updated_at")))
    joined = stored.join(feed, "airport_id", "inner")
    return joined.select("airport_id", "stored_updated_at", "feed_updated_at",
                         (F.col("feed_updated_at") > F.col("stored_updated_at")).alias("stale"))


def store_staleness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_staleness(_topic(spark, data_dir), _store(spark, data_dir))


# --- message audits -------------------------------------------------------

def late_feed_messages(messages: DataFrame, chunk: int = 1 << 20) -> DataFrame:
    """Messages older than some earlier message of their partition.

    The running maximum of earlier timestamps is computed in offset chunks
    of ``chunk`` offsets: the maximum of all earlier chunks comes from a
    small per-chunk table, and only the rows of one chunk share a window.
    A partition holding most of the topic therefore never lands in one task.
    """
    m = messages.select("partition", "offset", "timestamp",
                        F.floor(F.col("offset") / chunk).alias("_chunk"))
    chunk_max = m.groupBy("partition", "_chunk").agg(F.max("timestamp").alias("_cmax"))
    earlier_chunks = Window.partitionBy("partition").orderBy("_chunk") \
        .rowsBetween(Window.unboundedPreceding, -1)
    prior = chunk_max.select("partition", "_chunk",
                             F.max("_cmax").over(earlier_chunks).alias("_prior"))
    within = Window.partitionBy("partition", "_chunk").orderBy("offset") \
        .rangeBetween(Window.unboundedPreceding, -1)
    runs = m.join(prior, ["partition", "_chunk"]).select(
        "partition", "offset", "timestamp",
        F.greatest(F.max("timestamp").over(within), F.col("_prior")).alias("_p"))
    lag = F.floor((F.unix_micros("_p") - F.unix_micros("timestamp")) / F.lit(1_000_000))
    return (runs.where(F.col("timestamp") < F.col("_p"))
            .select("partition", "offset", "timestamp", lag.cast("long").alias("lag_seconds")))


def late_feed_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    # No page is parsed here, so the topic is read as it lies.
    return late_feed_messages(read_table(spark, data_dir, TOPIC))


def duplicate_feed_messages(messages: DataFrame) -> DataFrame:
    """Values sent more than once: first (partition, offset) and copies.

    Messages are grouped by the SHA-256 digest and byte length of their
    value, so the shuffle carries 40 bytes per message instead of whole
    pages.
    """
    m = messages.where(F.col("value").isNotNull()).select(
        F.sha2(F.col("value"), 256).alias("_digest"), F.length("value").alias("_len"),
        "partition", "offset")
    groups = m.groupBy("_digest", "_len").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("partition", "offset")).alias("_first"))
    return groups.where(F.col("copies") >= 2).select(
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"), "copies")


def duplicate_feed_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    # No page is parsed here, so the topic is read as it lies.
    return duplicate_feed_messages(read_table(spark, data_dir, TOPIC))



def upsert_airport_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the merged table to a new location and return it."""
    out = new_location(spark, "upserted-airports")
    upsert_airport_store(_topic(spark, data_dir), _store(spark, data_dir)) \
        .write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
