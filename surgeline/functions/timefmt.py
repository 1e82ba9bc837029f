"""Instants as epoch milliseconds, ISO-8601 text and display text, all in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def millis_to_time(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp."""
    return F.timestamp_millis(ms)


def epoch_millis(ts: Column) -> Column:
    return F.unix_millis(ts)


def iso_text(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS.mmmZ``."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def display_text(ts: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS UTC``."""
    return F.concat(F.date_format(ts, "yyyy-MM-dd HH:mm:ss"), F.lit(" UTC"))
