"""From topic messages to flat airport rows.

Each message value is one API page.  ``page_documents`` parses it once;
``explode_items`` gives one row per non-null element of its ``items`` array
with the element's 0-based position; ``flatten_airports`` types the fields
of each item against the fixed item schema and names them as the stored
table does.  The same functions serve batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerofeed.functions.columns import runway_count
from aerofeed.functions.json import (END_MARK, OBJECT, array_of, decode_value, elements,
                                     field, is_json_null, is_object,
                                     keep_last_of_repeated_keys, page_items,
                                     parse_document, path, typed)
from aerofeed.schemas import AIRPORT_SCHEMA, ENVELOPE_SCHEMA, ITEM_PATHS, ITEM_SCHEMA

DOC = "_doc"
ITEM = "_item"

# Parse status of a message, in the order the checks apply.
STATUS_NULL, STATUS_UNPARSABLE, STATUS_NO_ITEMS, STATUS_EMPTY, STATUS_OK = (
    "null_value", "unparsable", "no_items", "empty", "ok")
BAD_STATUSES = (STATUS_NULL, STATUS_UNPARSABLE, STATUS_NO_ITEMS)


def _item_type(path_: str) -> T.DataType:
    """The declared Spark type of an item field path such as ``elevation.value``."""
    fields = ITEM_SCHEMA
    parts = path_.split(".")
    for part in parts[:-1]:
        fields = fields[part].dataType
    return fields[parts[-1]].dataType


def page_documents(messages: DataFrame, value: str = "value", text: bool = False) -> DataFrame:
    """Add ``_doc``, the page parsed as a VARIANT (null when not JSON).

    ``value`` holds UTF-8 bytes, or text when ``text`` is true.
    """
    keep_last_of_repeated_keys(messages)
    src = F.col(value) if text else decode_value(value)
    return messages.withColumn(DOC, parse_document(src))


def page_status(value: Column | str = "value", doc: Column | str = DOC) -> Column:
    """Why a message can or cannot be read as an API page.

    'null_value', 'unparsable' (not one JSON object), 'no_items' (no items
    array), 'empty' (no non-null element) or 'ok'.
    """
    v = F.col(value) if isinstance(value, str) else value
    d = F.col(doc) if isinstance(doc, str) else doc
    items = page_items(d)
    has_item = F.exists(items, lambda e: ~is_json_null(e))
    return (F.when(v.isNull(), F.lit(STATUS_NULL))
            .when(~is_object(d), F.lit(STATUS_UNPARSABLE))
            .when(items.isNull(), F.lit(STATUS_NO_ITEMS))
            .when(~has_item, F.lit(STATUS_EMPTY))
            .otherwise(F.lit(STATUS_OK)))


def non_null_item_count(doc: Column | str = DOC) -> Column:
    """Number of non-null elements of the page's items array."""
    d = F.col(doc) if isinstance(doc, str) else doc
    return F.size(F.filter(page_items(d), lambda e: ~is_json_null(e)))


def parse_envelope(messages: DataFrame, schema: T.StructType = ENVELOPE_SCHEMA,
                   value: str = "value") -> DataFrame:
    """Each message's page as a ``data`` struct typed against ``schema``.

    Text that is not one JSON object gives a null ``data``; inside a page,
    a wrongly typed field is null and its siblings survive.  Items that are
    not objects stay as null-field structs in place, so positions hold.
    """
    keep_last_of_repeated_keys(messages)
    doc = parse_document(decode_value(value))
    item_schema = schema["items"].dataType.elementType

    def item(e: Column) -> Column:
        fields = F.struct(*[typed(field(e, f.name), f.dataType).alias(f.name)
                            for f in item_schema.fields])
        return F.when(~is_json_null(e), fields)

    counters = [typed(field(doc, f.name), f.dataType).alias(f.name)
                for f in schema.fields if f.name != "items"]
    items = F.transform(page_items(doc), item).alias("items")
    return messages.withColumn("data", F.when(is_object(doc), F.struct(*counters, items)))


def counter(doc: Column | str, name: str) -> Column:
    """A paging counter of the page when it is a JSON integer, else null."""
    d = F.col(doc) if isinstance(doc, str) else doc
    return typed(field(d, name), T.IntegerType())


def explode_items(pages: DataFrame, doc: str = DOC) -> DataFrame:
    """One row per non-null element of each page's items array.

    Adds ``position`` (0-based index in the array, null elements counted)
    and ``_item`` (the element as a VARIANT) and drops ``doc``.  Pages that
    are not objects with an items array give no rows.
    """
    rows = pages.select(*[c for c in pages.columns if c != doc],
                        F.posexplode_outer(page_items(F.col(doc))).alias("position", ITEM))
    return rows.where(F.col("position").isNotNull() & ~is_json_null(F.col(ITEM)))


# The page envelope with every member kept as VARIANT, for item extraction.
# Only a page that is one well-formed JSON object with an items array gets
# through without a corrupt record; the strict options stop the JSON reader
# from accepting what a strict parser refuses.
_ENVELOPE = "page STRUCT<items: ARRAY<VARIANT>>, end STRING, _corrupt STRING"
_STRICT_JSON = {"columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false",
                "allowNonNumericNumbers": "false", "allowUnquotedControlChars": "false",
                "mode": "PERMISSIVE"}


def explode_page_items(messages: DataFrame, value: str = "value", text: bool = False) -> DataFrame:
    """One row per non-null page item, straight from the message text.

    Same rows as ``explode_items(page_documents(...))``, but the JSON reader
    builds each item's VARIANT directly instead of the whole page's first,
    which is about three times faster.  Messages whose value is not one
    complete object with an items array give no rows.

    The checks sit inside the generator's input and the filters read only
    generator output, so Catalyst cannot copy the parse into a pushed-down
    filter: each page is parsed exactly once.
    """
    keep_last_of_repeated_keys(messages)
    src = F.col(value) if text else decode_value(value)
    whole = F.concat(F.lit('{"page":'), src, F.lit(f',"end":"{END_MARK}"}}'))
    env = F.from_json(whole, _ENVELOPE, _STRICT_JSON)
    rest = [c for c in messages.columns if c != value]
    pages = messages.select(*rest, env.alias("_env"))
    usable = F.when(F.col("_env._corrupt").isNull() & (F.col("_env.end") == END_MARK), F.col("_env.page.items"))
    rows = pages.select(*rest, F.posexplode_outer(usable).alias("position", ITEM))
    return rows.where(F.col("position").isNotNull() & ~is_json_null(F.col(ITEM)))


def computed_once(df: DataFrame, keep: Sequence[str], columns: Mapping[str, Column]) -> DataFrame:
    """Add ``columns`` so that later filters on them cannot re-evaluate them.

    Spark pushes a filter below the projection that defines its columns by
    copying their expressions, which would parse a page again for every
    filter.  Produced by a one-row generator, the columns are generator
    output, which a filter cannot be pushed below.
    """
    packed = F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))
    return df.select(*keep, F.inline(packed))


def item_field(name: str, item: str = ITEM) -> Column:
    """A declared item field, typed; ``name`` may be a dotted path."""
    return typed(path(F.col(item), name), _item_type(name))


def _runway_count(item: Column) -> Column:
    runways = path(item, "runways")
    return runway_count(F.when(array_of(runways, OBJECT), elements(runways)))


# Built column expressions per (Spark context, item column).  Building the
# typed expressions takes a few hundred py4j calls; the expressions are
# immutable and unresolved, so one set serves every query of a session.
_BUILT: dict[tuple[object, str], list[Column]] = {}


def airport_columns(item: str = ITEM) -> list[Column]:
    """The 21 stored columns of an item, in table order."""
    key = (SparkContext._active_spark_context, item)
    if key not in _BUILT:
        _BUILT[key] = _airport_columns(item)
    return list(_BUILT[key])


def _airport_columns(item: str) -> list[Column]:
    it = F.col(item)
    coords = item_field("geometry.coordinates", item)
    derived = {
        "longitude": F.get(coords, 0),
        "latitude": F.get(coords, 1),
        "runway_count": _runway_count(it),
    }
    out = []
    for f in AIRPORT_SCHEMA.fields:
        expr = derived.get(f.name)
        if expr is None:
            expr = item_field(ITEM_PATHS[f.name], item)
        out.append(expr.cast(f.dataType).alias(f.name))
    return out


def flatten_airports(items: DataFrame, keep: Sequence[str] = (),
                     extra: Mapping[str, str] | None = None, item: str = ITEM) -> DataFrame:
    """Flat airport rows from exploded items.

    ``keep`` names columns carried through (such as partition and offset);
    ``extra`` maps further output columns to item field paths, typed as the
    item schema declares them (for fields the stored table drops).
    """
    cols = [F.col(c) for c in keep] + airport_columns(item)
    for name, p in (extra or {}).items():
        cols.append(item_field(p, item).alias(name))
    return items.select(*cols)


def require_icao(df: DataFrame, column: str = "icao") -> DataFrame:
    """Rows whose code is present; empty text passes."""
    return df.where(F.col(column).isNotNull())


def feed_items(messages: DataFrame, keep: Sequence[str] = ("partition", "offset", "timestamp"),
               extra: Mapping[str, str] | None = None) -> DataFrame:
    """Every page item of the messages as a flat airport row.

    Carries the ``keep`` message columns and the item's ``position``.
    """
    items = explode_page_items(messages.select(*keep, "value"))
    return flatten_airports(items, keep=(*keep, "position"), extra=extra)


def coded_items(messages: DataFrame, keep: Sequence[str] = ("partition", "offset", "timestamp"),
                extra: Mapping[str, str] | None = None) -> DataFrame:
    """Feed items that carry an ICAO code (empty text passes)."""
    return require_icao(feed_items(messages, keep=keep, extra=extra))
