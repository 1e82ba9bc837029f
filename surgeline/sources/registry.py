"""The registry of announced pumps and the download ranges planned from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXCHANGE = "binance"
DAY_MS = 86_400_000


def registry_event_time():
    """The registry's date (``yyyy-MM-dd``) and hour (``H:mm``) as a UTC minute, NULL if either fails."""
    return F.try_to_timestamp(F.concat_ws(" ", F.col("date"), F.col("hour")), F.lit("yyyy-MM-dd H:mm"))


def pending_fetch_ranges(ranges: DataFrame, stored_names: DataFrame) -> DataFrame:
    """Planned ranges whose file is not stored, plain or gzip.

    Planned names end in ``.csv``, so a stored name matches when it equals the plan, or the plan
    plus ``.gz``; stripping one trailing ``.gz`` turns that into an equi-join.
    """
    stored = stored_names.select(F.regexp_replace("file_name", r"\.gz$", "").alias("file_name")).distinct()
    return ranges.join(stored, "file_name", "left_anti").select("symbol", "event_time", "start_ms", "end_ms", "file_name")
