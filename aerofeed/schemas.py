"""Fixed schemas, column lineage and label mappings of the airport feed.

A topic message carries one page of the airport API as UTF-8 JSON.  The page
and item schemas below are the wire format; the flat airport row is the
stored table's layout.  Everything is nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Geometry, elevation and geoid sub-documents of an airport item.
GEOMETRY_SCHEMA = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("coordinates", T.ArrayType(T.DoubleType())),
])

ELEVATION_SCHEMA = T.StructType([
    T.StructField("value", T.FloatType()),
    T.StructField("unit", T.IntegerType()),
    T.StructField("referenceDatum", T.IntegerType()),
])

ELEVATION_GEOID_SCHEMA = T.StructType([
    T.StructField("geoidHeight", T.FloatType()),
    T.StructField("hae", T.FloatType()),
])

# Runways are only counted.  An empty struct cannot be stored in Parquet, so
# the element type keeps the two fields the API sends.
RUNWAY_SCHEMA = T.StructType([
    T.StructField("designator", T.StringType()),
    T.StructField("mainRunway", T.BooleanType()),
])

ITEM_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("type", T.IntegerType()),
    T.StructField("trafficType", T.ArrayType(T.IntegerType())),
    T.StructField("magneticDeclination", T.FloatType()),
    T.StructField("country", T.StringType()),
    T.StructField("geometry", GEOMETRY_SCHEMA),
    T.StructField("elevation", ELEVATION_SCHEMA),
    T.StructField("ppr", T.BooleanType()),
    T.StructField("private", T.BooleanType()),
    T.StructField("skydiveActivity", T.BooleanType()),
    T.StructField("winchOnly", T.BooleanType()),
    T.StructField("runways", T.ArrayType(RUNWAY_SCHEMA)),
    T.StructField("createdAt", T.StringType()),
    T.StructField("updatedAt", T.StringType()),
    T.StructField("createdBy", T.StringType()),
    T.StructField("updatedBy", T.StringType()),
    T.StructField("elevationGeoid", ELEVATION_GEOID_SCHEMA),
    T.StructField("__v", T.IntegerType()),
    T.StructField("icaoCode", T.StringType()),
    T.StructField("iataCode", T.StringType()),
])

# Paging counters of one API page.
ENVELOPE_COUNTERS = ("limit", "totalCount", "totalPages", "page")

# One API page: the four counters and the items.
ENVELOPE_SCHEMA = T.StructType(
    [T.StructField(c, T.IntegerType()) for c in ENVELOPE_COUNTERS]
    + [T.StructField("items", T.ArrayType(ITEM_SCHEMA))])

# Columns of a message as a topic source hands it over.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# The stored airport table, in column order.
AIRPORT_SCHEMA = T.StructType([
    T.StructField("airport_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("icao", T.StringType()),
    T.StructField("iata", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("airport_type", T.IntegerType()),
    T.StructField("elevation_meters", T.FloatType()),
    T.StructField("mag_declination", T.FloatType()),
    T.StructField("ppr", T.BooleanType()),
    T.StructField("is_private", T.BooleanType()),
    T.StructField("skydive_activity", T.BooleanType()),
    T.StructField("winch_only", T.BooleanType()),
    T.StructField("runway_count", T.IntegerType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("updated_at", T.StringType()),
    T.StructField("created_by", T.StringType()),
    T.StructField("updated_by", T.StringType()),
    T.StructField("geoid_height", T.FloatType()),
    T.StructField("hae", T.FloatType()),
])

AIRPORT_COLUMNS = tuple(f.name for f in AIRPORT_SCHEMA.fields)

# Stored column -> path inside an item.  Longitude, latitude and the runway
# count are derived (coordinates elements 0 and 1, length of runways).
ITEM_PATHS = {
    "airport_id": "_id",
    "name": "name",
    "icao": "icaoCode",
    "iata": "iataCode",
    "country": "country",
    "airport_type": "type",
    "elevation_meters": "elevation.value",
    "mag_declination": "magneticDeclination",
    "ppr": "ppr",
    "is_private": "private",
    "skydive_activity": "skydiveActivity",
    "winch_only": "winchOnly",
    "created_at": "createdAt",
    "updated_at": "updatedAt",
    "created_by": "createdBy",
    "updated_by": "updatedBy",
    "geoid_height": "elevationGeoid.geoidHeight",
    "hae": "elevationGeoid.hae",
}

KEY_COLUMN = "airport_id"

# Where a feed item came from: the message's partition and offset and the
# item's 0-based position in the page.  This is also the arrival order.
ARRIVAL_ORDER = ("partition", "offset", "position")

# Dashboard labels of the is_private flag: true, false, null.
ACCESS_LABELS = {True: "Est privé", False: "Est public", None: "Inconnu"}

# Dashboard category of each airport type code; any other code, and null,
# is CATEGORY_OTHER.
CATEGORY_LABELS = (
    ((1, 2, 3, 5, 6), "Aérodrome / Terrain"),
    ((7, 8, 9), "Héliport"),
    ((4,), "Terrain de Vol à Voile"),
    ((10, 11, 19), "Point de Navigation"),
    ((12, 13, 14, 15, 16, 17, 18), "Station de Navigation (Radio)"),
    ((20,), "Phare"),
)
CATEGORY_OTHER = "Inconnu"

# Lowest and highest airport type code that has a label of its own.
KNOWN_TYPE_RANGE = (1, 20)

# Declared JSON type of every item field path, for validation.
DECLARED_JSON_TYPES = (
    ("_id", "text"), ("name", "text"), ("country", "text"),
    ("icaoCode", "text"), ("iataCode", "text"), ("createdAt", "text"),
    ("updatedAt", "text"), ("createdBy", "text"), ("updatedBy", "text"),
    ("geometry.type", "text"),
    ("type", "integer"), ("__v", "integer"), ("elevation.unit", "integer"),
    ("elevation.referenceDatum", "integer"),
    ("magneticDeclination", "number"), ("elevation.value", "number"),
    ("elevationGeoid.geoidHeight", "number"), ("elevationGeoid.hae", "number"),
    ("ppr", "boolean"), ("private", "boolean"), ("skydiveActivity", "boolean"),
    ("winchOnly", "boolean"),
    ("geometry", "object"), ("elevation", "object"), ("elevationGeoid", "object"),
    ("geometry.coordinates", "list of numbers"),
    ("trafficType", "list of integers"),
    ("runways", "list of objects"),
)

# Mean Earth radius used for great-circle distances, in metres.
EARTH_RADIUS_M = 6_371_008.8
