"""Geographic boxes and distances as Spark column expressions."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres, used for great-circle distances.
EARTH_RADIUS_M = 6371008.8


def _coord_ok(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def _lower(c: Column, bound: float, closed: bool) -> Column:
    return c >= F.lit(bound) if closed else c > F.lit(bound)


def _upper(c: Column, bound: float, closed: bool) -> Column:
    return c <= F.lit(bound) if closed else c < F.lit(bound)


@dataclass(frozen=True)
class Box:
    """A latitude/longitude box; each edge is either inside the box (closed) or not.

    When ``lon_min > lon_max`` the box crosses the 180th meridian and covers longitudes on the
    ``lon_min`` side or on the ``lon_max`` side. A position needs both coordinates, and NaN is
    never inside.
    """

    name: str
    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float
    lat_min_closed: bool = True
    lat_max_closed: bool = True
    lon_min_closed: bool = True
    lon_max_closed: bool = True

    def contains(self, lat: Column, lon: Column) -> Column:
        lat_in = _lower(lat, self.lat_min, self.lat_min_closed) & _upper(
            lat, self.lat_max, self.lat_max_closed
        )
        west = _lower(lon, self.lon_min, self.lon_min_closed)
        east = _upper(lon, self.lon_max, self.lon_max_closed)
        lon_in = (west | east) if self.lon_min > self.lon_max else (west & east)
        return _coord_ok(lat) & _coord_ok(lon) & lat_in & lon_in


@dataclass(frozen=True)
class StoredBox:
    """A box whose limits are the fields of a struct column, by the same rules as ``Box``."""

    row: Column

    def contains(self, lat: Column, lon: Column) -> Column:
        def above(c: Column, edge: str) -> Column:
            return (c > self.row[edge]) | ((c == self.row[edge]) & self.row[f"{edge}_closed"])

        def below(c: Column, edge: str) -> Column:
            return (c < self.row[edge]) | ((c == self.row[edge]) & self.row[f"{edge}_closed"])

        west, east = above(lon, "lon_min"), below(lon, "lon_max")
        lon_in = F.when(self.row["lon_min"] > self.row["lon_max"], west | east).otherwise(west & east)
        return _coord_ok(lat) & _coord_ok(lon) & above(lat, "lat_min") & below(lat, "lat_max") & lon_in


# The analysis box over mainland France: latitude 42.859..51.019025 (both edges in),
# longitude -4.6203 (edge out) .. 6.124652 (edge in).
FRANCE = Box("FRANCE", 42.859, 51.019025, -4.6203, 6.124652, lon_min_closed=False)

# The request box around Paris: latitude 48.051967..49.514905, longitude 1.204102..4.302246,
# all edges in.
PARIS = Box("PARIS", 48.051967, 49.514905, 1.204102, 4.302246)


def positioned(lat: Column, lon: Column) -> Column:
    """Both coordinates present and not NaN."""
    return _coord_ok(lat) & _coord_ok(lon)


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres on a sphere of radius ``EARTH_RADIUS_M``."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def unit_xyz(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Position on the sphere as metres in Earth-centred coordinates.

    Straight-line (chord) distance never exceeds great-circle distance, so a grid over these
    coordinates finds every pair closer than a great-circle limit without special cases at the
    poles or the 180th meridian.
    """
    p, l = F.radians(lat), F.radians(lon)
    r = F.lit(EARTH_RADIUS_M)
    return r * F.cos(p) * F.cos(l), r * F.cos(p) * F.sin(l), r * F.sin(p)
