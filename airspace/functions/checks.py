"""Validity predicates on state-vector columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def valid_velocity(v: Column) -> Column:
    """A usable ground speed: present, not NaN and above 0 (NaN compares high in Spark)."""
    return v.isNotNull() & ~F.isnan(v) & (v > 0)


def finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def utc_day(epoch_seconds: Column) -> Column:
    """UTC calendar date of an epoch-seconds column, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_seconds / 86400).cast("int"))


def utc_hour_start(epoch_seconds: Column) -> Column:
    """Start of the UTC hour holding an epoch-seconds instant, as a TIMESTAMP."""
    return F.timestamp_seconds(F.floor(epoch_seconds / 3600) * 3600)
