"""Scalar column functions: labels, coordinates, runway counts, positions."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerofeed.schemas import (ACCESS_LABELS, CATEGORY_LABELS, CATEGORY_OTHER,
                              EARTH_RADIUS_M)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_coordinates(coords: Column | str) -> tuple[Column, Column]:
    """Longitude and latitude: elements 0 and 1, null when missing."""
    c = _col(coords)
    return F.get(c, 0), F.get(c, 1)


def runway_count(runways: Column | str, missing: int | None = -1) -> Column:
    """Length of the runway list; ``missing`` when the list is absent."""
    size = F.array_size(_col(runways))
    return size if missing is None else F.coalesce(size, F.lit(missing))


def access_label(is_private: Column | str,
                 labels: Mapping[bool | None, str] = ACCESS_LABELS) -> Column:
    """Three-way access label of the private flag (true, false, null)."""
    c = _col(is_private)
    return (F.when(c, F.lit(labels[True]))
            .when(~c, F.lit(labels[False]))
            .otherwise(F.lit(labels[None])))


def category_label(airport_type: Column | str,
                   labels: Sequence[tuple[Sequence[int], str]] = CATEGORY_LABELS,
                   other: str = CATEGORY_OTHER) -> Column:
    """Dashboard category of a type code; ``other`` for anything else or null."""
    c = _col(airport_type)
    out = None
    for codes, label in labels:
        cond = c.isin(*codes)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(other))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def trimmed(text: Column | str) -> Column:
    """Text without surrounding white space (any Unicode space)."""
    return F.regexp_replace(_col(text), r"(?U)^\s+|\s+$", "")


def trimmed_upper(text: Column | str) -> Column:
    """Text without surrounding white space (any Unicode space), in upper case."""
    return F.upper(trimmed(text))


def normalise_code(code: Column | str) -> Column:
    """A code without surrounding white space, in upper case; null when nothing is left."""
    c = trimmed_upper(code)
    return F.when(c != "", c)


def valid_point(lon: Column | str = "longitude", lat: Column | str = "latitude") -> Column:
    """True when a position can be placed on the map.

    Both coordinates present and not NaN, longitude in [-180, 180], latitude
    in [-90, 90], and not the (0, 0) placeholder.
    """
    x, y = _col(lon), _col(lat)
    ok = (x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y)
          & x.between(-180.0, 180.0) & y.between(-90.0, 90.0)
          & ~((x == 0.0) & (y == 0.0)))
    return F.coalesce(ok, F.lit(False))


def unit_vector(lon: Column | str, lat: Column | str) -> tuple[Column, Column, Column]:
    """Cartesian coordinates of a position on the unit sphere."""
    lam, phi = F.radians(_col(lon)), F.radians(_col(lat))
    return F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)


def great_circle_m(lon1: Column | str, lat1: Column | str,
                   lon2: Column | str, lat2: Column | str,
                   radius_m: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres (haversine formula)."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dp = p2 - p1
    dl = F.radians(_col(lon2)) - F.radians(_col(lon1))
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * radius_m * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def chord_for_distance(distance_m: float, radius_m: float = EARTH_RADIUS_M) -> float:
    """Straight-line distance on the unit sphere between two points that are
    ``distance_m`` apart along the surface."""
    return 2.0 * math.sin(distance_m / (2.0 * radius_m))
