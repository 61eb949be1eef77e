"""Text normalisation used across jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OUTER_SPACE = r"^\s+|\s+$"


def strip_ws(c: Column) -> Column:
    """Remove white space (spaces, tabs, line breaks) at both ends."""
    return F.regexp_replace(c, _OUTER_SPACE, "")


def normalise_callsign(c: Column) -> Column:
    """Trimmed at both ends and upper-cased; empty or null gives null."""
    t = F.upper(strip_ws(c))
    return F.when(F.length(t) > 0, t)


def normalise_country(c: Column) -> Column:
    """Trimmed at both ends and lower-cased, accents kept."""
    return F.lower(strip_ws(c))
