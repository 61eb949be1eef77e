"""Column-level building blocks."""

from airspace.functions.checks import finite, utc_day, utc_hour_start, valid_velocity
from airspace.functions.geo import FRANCE, PARIS, Box, haversine_m, positioned
from airspace.functions.text import normalise_callsign, normalise_country, strip_ws

__all__ = [
    "Box",
    "FRANCE",
    "PARIS",
    "finite",
    "haversine_m",
    "normalise_callsign",
    "normalise_country",
    "positioned",
    "strip_ws",
    "utc_day",
    "utc_hour_start",
    "valid_velocity",
]
