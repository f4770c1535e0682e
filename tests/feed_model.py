"""A plain-Python model of the feed rules, used as a brute-force check.

It reads every message with the standard ``json`` module and applies the
rules one item at a time, with no Spark involved, so the Spark jobs can be
compared with an independent computation on small tables.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import defaultdict

import numpy as np

INT32 = (-(2 ** 31), 2 ** 31 - 1)


def _reject(token):
    raise ValueError(token)


def load_object(text):
    """The JSON object in ``text``, or None when it is not one."""
    if text is None:
        return None
    try:
        value = json.loads(text, parse_constant=_reject)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def decode(value):
    if value is None:
        return None
    return bytes(value).decode("utf-8", errors="replace") if not isinstance(value, str) else value


def is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def is_num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def text(v):
    return v if isinstance(v, str) else None


def int32(v):
    return v if is_int(v) and INT32[0] <= v <= INT32[1] else None


def float32(v):
    return float(np.float32(v)) if is_num(v) else None


def boolean(v):
    return v if isinstance(v, bool) else None


def obj(v):
    return v if isinstance(v, dict) else {}


def list_of(v, pred):
    if isinstance(v, list) and all(e is None or pred(e) for e in v):
        return v
    return None


def get(d, key):
    return d.get(key) if isinstance(d, dict) else None


def flat_row(item):
    """The 21 stored columns of one item, as the loader types them."""
    geometry = obj(get(item, "geometry"))
    coords = list_of(geometry.get("coordinates"), is_num)
    lon = float(coords[0]) if coords and len(coords) > 0 and coords[0] is not None else None
    lat = float(coords[1]) if coords and len(coords) > 1 and coords[1] is not None else None
    elevation = obj(get(item, "elevation"))
    geoid = obj(get(item, "elevationGeoid"))
    runways = list_of(get(item, "runways"), lambda e: isinstance(e, dict))
    return (
        text(get(item, "_id")), text(get(item, "name")), text(get(item, "icaoCode")),
        text(get(item, "iataCode")), text(get(item, "country")), lon, lat,
        int32(get(item, "type")), float32(elevation.get("value")),
        float32(get(item, "magneticDeclination")), boolean(get(item, "ppr")),
        boolean(get(item, "private")), boolean(get(item, "skydiveActivity")),
        boolean(get(item, "winchOnly")), len(runways) if runways is not None else -1,
        text(get(item, "createdAt")), text(get(item, "updatedAt")),
        text(get(item, "createdBy")), text(get(item, "updatedBy")),
        float32(geoid.get("geoidHeight")), float32(geoid.get("hae")),
    )


COLUMNS = ("airport_id", "name", "icao", "iata", "country", "longitude", "latitude",
           "airport_type", "elevation_meters", "mag_declination", "ppr", "is_private",
           "skydive_activity", "winch_only", "runway_count", "created_at", "updated_at",
           "created_by", "updated_by", "geoid_height", "hae")


def page_items(message_value):
    """(position, item) of every non-null element of a page's items array."""
    page = load_object(decode(message_value))
    if page is None or not isinstance(page.get("items"), list):
        return []
    return [(i, it) for i, it in enumerate(page["items"]) if it is not None]


def feed_items(messages):
    """Dicts with partition, offset, timestamp, position, item and the flat row."""
    out = []
    for m in messages:
        for pos, item in page_items(m["value"]):
            row = dict(zip(COLUMNS, flat_row(item)))
            row.update(partition=m["partition"], offset=m["offset"],
                       timestamp=m["timestamp"], position=pos, item=item)
            out.append(row)
    return out


def order_key(r):
    return (r["partition"], r["offset"], r["position"])


def first_coded(items):
    """Earliest coded item per id (null ids one group)."""
    best = {}
    for r in items:
        if r["icao"] is None:
            continue
        k = r["airport_id"]
        if k not in best or order_key(r) < order_key(best[k]):
            best[k] = r
    return best


def flat(r):
    return tuple(r[c] for c in COLUMNS)


def top_k(counts, k=10):
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))
    return ranked[:k]


def status(value):
    if value is None:
        return "null_value"
    page = load_object(decode(value))
    if page is None:
        return "unparsable"
    if not isinstance(page.get("items"), list):
        return "no_items"
    if not any(e is not None for e in page["items"]):
        return "empty"
    return "ok"


def counters(value):
    page = load_object(decode(value)) or {}
    return tuple(int32(page.get(k)) for k in ("page", "totalCount", "totalPages", "limit"))


JSON_TYPE = {str: "string", bool: "boolean", dict: "object", list: "array"}


def found_type(v):
    if isinstance(v, bool):
        return "boolean"
    if is_num(v):
        return "number"
    return JSON_TYPE[type(v)]


def declared_ok(v, declared):
    return {
        "text": isinstance(v, str),
        "integer": is_int(v),
        "number": is_num(v),
        "boolean": isinstance(v, bool),
        "object": isinstance(v, dict),
        "list of numbers": list_of(v, is_num) is not None,
        "list of integers": list_of(v, is_int) is not None,
        "list of objects": list_of(v, lambda e: isinstance(e, dict)) is not None,
    }[declared]


def lookup(item, dotted):
    """(present, value) of a dotted path."""
    cur = item
    for part in dotted.split("."):
        if not isinstance(cur, dict) or part not in cur:
            return False, None
        cur = cur[part]
    return True, cur


def utc_date(ts):
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return ts.date()


def group_count(rows, key):
    out = defaultdict(int)
    for r in rows:
        out[key(r)] += 1
    return dict(out)


def haversine_m(lon1, lat1, lon2, lat2, radius=6_371_008.8):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp, dl = p2 - p1, math.radians(lon2) - math.radians(lon1)
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * radius * math.asin(math.sqrt(min(1.0, h)))


def valid_point(lon, lat):
    return (lon is not None and lat is not None and not math.isnan(lon) and not math.isnan(lat)
            and -180 <= lon <= 180 and -90 <= lat <= 90 and not (lon == 0 and lat == 0))
