"""Strict JSON reading with Spark's built-in VARIANT functions.

Pages are parsed once into a VARIANT with ``try_parse_json`` and then typed
field by field against a fixed Spark schema.  A field whose JSON type does
not match its declared type becomes null while its siblings survive; text
fields accept JSON strings only (``from_json`` would turn a number or an
object into text).  Everything stays inside the JVM and whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# JSON kinds reported by json_kind().
NULL, STRING, INTEGER, NUMBER, BOOLEAN, OBJECT, ARRAY = (
    "null", "string", "integer", "number", "boolean", "object", "array")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_value(value: Column | str = "value") -> Column:
    """Message bytes read as UTF-8 text (null stays null)."""
    return _col(value).cast("string")


# Closes the text that is parsed, so that a reader which stops after the first
# complete value is noticed: it never gets here.
END_MARK = "end-of-document-5f1c0a7e"


def keep_last_of_repeated_keys(df: DataFrame) -> None:
    """Let the session of ``df`` read JSON objects that repeat a key, with the
    key's last value, as JSON parsers commonly do.

    Spark's VARIANT parser refuses such objects unless this session setting
    is on, which would lose a whole page for one odd item.  Every function
    here that parses the pages of a DataFrame turns it on.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_document(text: Column | str) -> Column:
    """Parse JSON text into a VARIANT; null unless the text is one JSON value.

    Text after the value makes it null.  The lambda keeps the parsed value,
    so it is parsed once for both the check and the result.
    """
    whole = F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(f',"{END_MARK}"]')))
    complete = F.transform(F.array(whole), lambda v: F.when(
        F.try_variant_get(v, "$[1]", "string") == END_MARK, F.variant_get(v, "$[0]", "variant")))
    return F.get(complete, F.lit(0))


def json_kind(v: Column) -> Column:
    """The JSON type of a VARIANT value.

    One of 'null' (JSON null), 'string', 'integer' (a number written without
    fraction or exponent), 'number' (any other number), 'boolean', 'object'
    or 'array'; SQL NULL when the value is absent.  This reads the value's
    schema, which walks the whole value: prefer the cheaper ``is_object``
    and ``is_json_null`` for objects and null checks.
    """
    return kind_of_schema(F.schema_of_variant(v))


def kind_of_schema(s: Column) -> Column:
    """``json_kind`` from an already computed ``schema_of_variant`` string."""
    return (
        F.when(s == "STRING", F.lit(STRING))
        # An integer beyond 64 bits is a decimal; a shorter decimal without
        # fraction digits was written with one, as in 1.0.
        .when((s == "BIGINT") | s.rlike(r"^DECIMAL\((19|[23]\d),0\)$"), F.lit(INTEGER))
        .when(s == "BOOLEAN", F.lit(BOOLEAN))
        .when(s == "VOID", F.lit(NULL))
        .when(s.startswith("OBJECT"), F.lit(OBJECT))
        .when(s.startswith("ARRAY"), F.lit(ARRAY))
        .when(s.startswith("DECIMAL") | s.isin("DOUBLE", "FLOAT"), F.lit(NUMBER))
    )


def is_json_null(v: Column) -> Column:
    """True for a JSON null and for an absent (SQL NULL) value."""
    return F.coalesce(F.is_variant_null(v), F.lit(True))


def is_object(v: Column) -> Column:
    """True when the value is a JSON object, without walking its members."""
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def field(v: Column, name: str) -> Column:
    """Member ``name`` of a JSON object as a VARIANT; null when absent."""
    return F.variant_get(v, f"$['{name}']", "variant")


def path(v: Column, dotted: str) -> Column:
    """Nested member by a dotted path such as ``elevation.value``.

    One lookup with the whole path, so no intermediate object is copied out.
    """
    steps = "".join(f"['{part}']" for part in dotted.split("."))
    return F.variant_get(v, f"${steps}", "variant")


def elements(v: Column) -> Column:
    """Elements of a JSON array as ARRAY<VARIANT>; null when not an array."""
    return F.try_variant_get(v, "$", "array<variant>")


# Schema strings of arrays whose elements are all null or of one JSON type.
_NUMBER = r"BIGINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\)"
ARRAY_OF = {
    INTEGER: r"^ARRAY<(BIGINT|VOID)>$",
    NUMBER: rf"^ARRAY<({_NUMBER}|VOID)>$",
    STRING: r"^ARRAY<(STRING|VOID)>$",
    BOOLEAN: r"^ARRAY<(BOOLEAN|VOID)>$",
    OBJECT: r"^ARRAY<(OBJECT<.*>|VOID)>$",
    ARRAY: r"^ARRAY<(ARRAY<.*>|VOID)>$",
}


def _scalar_ok(s: Column, dtype: T.DataType) -> Column:
    """Whether a value with schema string ``s`` is of a scalar Spark type."""
    if isinstance(dtype, T.StringType):
        return s == "STRING"
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return s == "BIGINT"
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return s.rlike(f"^({_NUMBER})$")
    if isinstance(dtype, T.BooleanType):
        return s == "BOOLEAN"
    raise TypeError(f"unsupported declared type {dtype!r}")


def _element_kind(dtype: T.DataType) -> str:
    if isinstance(dtype, T.StringType):
        return STRING
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return INTEGER
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return NUMBER
    if isinstance(dtype, T.BooleanType):
        return BOOLEAN
    if isinstance(dtype, T.StructType):
        return OBJECT
    if isinstance(dtype, T.ArrayType):
        return ARRAY
    raise TypeError(f"unsupported declared type {dtype!r}")


def array_of(v: Column, kind: str) -> Column:
    """True when ``v`` is an array whose elements are null or of ``kind``."""
    return F.coalesce(F.schema_of_variant(v).rlike(ARRAY_OF[kind]), F.lit(False))


def typed(v: Column, dtype: T.DataType) -> Column:
    """Read a VARIANT as ``dtype``, null when its JSON type does not match.

    Structs keep the fields they declare, each typed on its own.  An array is
    kept only when every element is null or of the element type; its struct
    elements are then typed field by field.
    """
    if isinstance(dtype, T.StructType):
        value = F.struct(*[typed(field(v, f.name), f.dataType).alias(f.name)
                           for f in dtype.fields])
        return F.when(is_object(v), value)
    if isinstance(dtype, T.ArrayType):
        elem = dtype.elementType
        ok = array_of(v, _element_kind(elem))
        if isinstance(elem, (T.StructType, T.ArrayType)):
            value = F.transform(elements(v), lambda e: typed(e, elem))
        else:
            value = F.try_variant_get(v, "$", f"array<{elem.simpleString()}>")
        return F.when(ok, value)
    ok = _scalar_ok(F.schema_of_variant(v), dtype)
    if isinstance(dtype, (T.StringType, T.BooleanType)):
        value = F.variant_get(v, "$", dtype.simpleString())
    else:
        value = F.try_variant_get(v, "$", dtype.simpleString())
    return F.when(ok, value)


def page_items(doc: Column) -> Column:
    """The ``items`` array of a page object as ARRAY<VARIANT>.

    Null when the document is not an object or ``items`` is not an array.
    """
    return elements(field(doc, "items"))


def extract_json_fields(text: Column | str, paths: Mapping[str, tuple[str, T.DataType]]) -> list[Column]:
    """Pull typed values out of JSON text, one column per named path.

    ``paths`` maps an output column to ``(dotted path, Spark type)``.  A path
    that is absent or holds another JSON type gives null, as does text that
    is not a JSON object.
    """
    doc = parse_document(text)
    obj = is_object(doc)
    return [F.when(obj, typed(path(doc, p), t)).alias(name)
            for name, (p, t) in paths.items()]


def fields_to_json(columns: Iterable[str]) -> Column:
    """Pack columns into one JSON object per row, nulls written as JSON null."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]),
                     {"ignoreNullFields": "false"})
