"""The collection side: the API fetch log, page publishing and record repacking.

Successful fetches are pages in the item format of the topic.  They are
published to the topic one page per message, or repacked into one flat JSON
record per airport; the fetch log also feeds a status monitor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerofeed.functions.json import (elements, field, fields_to_json,
                                     is_object, keep_last_of_repeated_keys,
                                     page_items, parse_document, path,
                                     typed)
from aerofeed.operators.feed import (DOC, computed_once, counter, explode_items,
                                     flatten_airports)
from aerofeed.runtime import new_location
from aerofeed.schemas import AIRPORT_COLUMNS
from aerofeed.sources.api import api_pages
from aerofeed.sources.table import read_table
from aerofeed.sources.topic import folder_publish

API_LOG = "api_responses"
STORE = "airport_store"


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, API_LOG)


API_FETCH_STATUS_SQL = """
SELECT http_status, count(*) AS responses, count(*) FILTER (WHERE attempt > 1) AS retries,
       avg(duration_ms::DOUBLE) AS avg_duration_ms
FROM api_responses GROUP BY http_status
"""


def api_fetch_status(log: DataFrame) -> DataFrame:
    """Responses, retries and mean duration per HTTP status (null: timeout)."""
    return log.groupBy("http_status").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("attempt") > 1).alias("retries"),
        F.avg(F.col("duration_ms").cast("double")).alias("avg_duration_ms"))


def api_fetch_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return api_fetch_status(_log(spark, data_dir))


def requested_page(url: str = "url") -> F.Column:
    """The ``page`` query parameter of a request URL as an integer."""
    return F.try_parse_url(F.col(url), F.lit("QUERY"), F.lit("page")).try_cast("int")


def api_page_coverage(log: DataFrame) -> DataFrame:
    """Per requested page: attempts, successful page fetches, the last
    status, and whether the page still needs fetching.

    A fetch succeeds when its status is 200 and its body is one JSON object
    with an items array; the last status is that of the latest request.
    """
    kept, _ = split_fetches(log)
    ok = kept.select("request_id", F.lit(True).alias("_ok"))
    fetches = log.join(ok, "request_id", "left").select(
        requested_page().alias("page"), "request_id", "requested_at", "http_status",
        F.coalesce("_ok", F.lit(False)).alias("_ok"))
    per_page = fetches.groupBy("page").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if("_ok").alias("successes"),
        F.max_by("http_status", F.struct("requested_at", "request_id")).alias("last_status"))
    return per_page.withColumn("missing", F.col("successes") == 0)


def api_page_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return api_page_coverage(_log(spark, data_dir))


def extract_page_fields(log: DataFrame) -> DataFrame:
    """Chosen JSON paths of each fetched body as typed columns."""
    keep_last_of_repeated_keys(log)
    doc = parse_document("body")
    items = elements(field(doc, "items"))
    obj = is_object(doc)
    return log.select(
        "request_id",
        *[F.when(obj, counter(doc, k)).alias(name) for k, name in
          (("page", "page"), ("totalCount", "total_count"),
           ("totalPages", "total_pages"), ("limit", "page_limit"))],
        F.when(obj, typed(path(F.get(items, 0), "_id"), T.StringType())).alias("first_item_id"),
        F.when(obj & items.isNotNull(), F.size(items)).cast("int").alias("item_count"))


def extract_page_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_page_fields(_log(spark, data_dir))


def split_fetches(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(successful page fetches with the parsed body, rejected fetches).

    A fetch is kept when its status is 200 and its body is one JSON object
    with an items array (an empty array counts).
    """
    keep_last_of_repeated_keys(log)
    doc = parse_document("body")
    tagged = computed_once(log, log.columns, {DOC: doc})
    keep = F.coalesce((F.col("http_status") == 200) & is_object(F.col(DOC))
                      & page_items(F.col(DOC)).isNotNull(), F.lit(False))
    flagged = computed_once(tagged, tagged.columns, {"_keep": keep})
    return (flagged.where(F.col("_keep")).drop("_keep"),
            flagged.where(~F.col("_keep")).drop("_keep", DOC))


def collect_api_pages(log: DataFrame) -> DataFrame:
    """Kept fetches as topic messages: the body unchanged, with its page."""
    kept, _ = split_fetches(log)
    return kept.select("request_id", "requested_at", counter(DOC, "page").alias("page"),
                       F.col("body").alias("value"))


def publish_api_pages(log: DataFrame, pages_out: str, rejects_out: str) -> None:
    """Publish kept pages to a topic folder and set rejected fetches aside.

    Beside key and value the folder has each page's fetch and number.
    """
    kept, rejected = split_fetches(log)
    page = counter(DOC, "page")
    folder_publish(kept.select(page.cast("string").alias("key"), F.col("body").alias("value"),
                               "request_id", "requested_at", page.alias("page")),
                   pages_out, keep=("request_id", "requested_at", "page"))
    rejected.select("request_id", "requested_at", "url", "attempt", "http_status",
                    "duration_ms").write.mode("errorifexists").parquet(rejects_out)


def repack_api_items(log: DataFrame) -> DataFrame:
    """One flat JSON record per airport of the kept pages.

    The record's fields are exactly the stored table's columns, with nulls
    written as JSON null.
    """
    kept, _ = split_fetches(log)
    items = explode_items(kept.select("request_id", DOC))
    flat = flatten_airports(items, keep=("request_id", "position"))
    return flat.select("request_id", F.col("position").cast("int").alias("position"),
                       "airport_id", fields_to_json(AIRPORT_COLUMNS).alias("value"))


def publish_airport_records(store: DataFrame) -> DataFrame:
    """Stored rows as keyed JSON messages (key: the id)."""
    return store.select(F.col("airport_id").alias("key"),
                        fields_to_json(AIRPORT_COLUMNS).alias("value"))


def fetch_api_pages(spark: SparkSession, url_template: str, pages: int | None = None,
                    landing: str | None = None, pages_per_partition: int = 10,
                    **options: str) -> DataFrame:
    """Fetch every page in parallel; land the responses as Parquet when a
    ``landing`` folder is given, and return them.  ``options`` go to the
    data source (timeout, maxAttempts, backoff)."""
    responses = api_pages(spark, url_template, pages, pages_per_partition, **options)
    if landing is None:
        return responses
    responses.write.mode("errorifexists").parquet(landing)
    return spark.read.parquet(landing)


def collect_api_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the kept pages of the fetch log to a new topic folder, set the
    rejected fetches aside, and return the published pages."""
    log = _log(spark, data_dir)
    pages = new_location(spark, "api-pages")
    publish_api_pages(log, pages, new_location(spark, "api-rejects"))
    return spark.read.parquet(pages).select("request_id", "requested_at", "page", "value")


def repack_api_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repack the fetched airports and publish them to a new topic folder."""
    records = repack_api_items(_log(spark, data_dir))
    out = new_location(spark, "airport-records")
    folder_publish(records.withColumn("key", F.col("airport_id")), out, keep=records.drop("value").columns)
    return spark.read.parquet(out).select(*records.columns)


def publish_airport_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored rows to a new topic folder and return the messages."""
    records = publish_airport_records(read_table(spark, data_dir, STORE))
    out = new_location(spark, "store-records")
    folder_publish(records, out)
    return spark.read.parquet(out)
