"""Paging trade history from an exchange for many download ranges in parallel.

Each range ``(symbol, start_ms, end_ms, file_name)`` is paged by a caller-supplied
``fetch_page(pair, since_ms, limit)`` returning trades with ``timestamp >= since_ms`` in time
order (a list of dicts or a pandas frame with the raw trade columns). The cursor moves to the
last timestamp of a page, so the boundary millisecond is read again and its trades are
dropped by trade id; an empty page moves the cursor on by ten minutes. A millisecond with more
trades than a page is asked for again with a larger limit, and fails if the exchange has none. Rows are clipped to ``[start, end)``. A failing call is retried once after
a pause. Ranges are cut into days and spread over tasks with ``mapInPandas``; only the page calls run
in Python.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgeline.schemas import TRADES

PAGE_LIMIT = 1000
EMPTY_STEP_MS = 10 * 60 * 1000
RETRY_PAUSE_SECONDS = 5.0
DAY_MS = 24 * 60 * 60 * 1000
COLUMNS = TRADES.fieldNames()


def _call(fetch_page, pair: str, since: int, limit: int, pause: float) -> pd.DataFrame:
    try:
        page = fetch_page(pair, since, limit)
    except Exception:
        time.sleep(pause)
        page = fetch_page(pair, since, limit)
    return page if isinstance(page, pd.DataFrame) else pd.DataFrame(list(page))


def page_range(fetch_page, pair: str, start: int, end: int, limit: int = PAGE_LIMIT,
               pause: float = RETRY_PAUSE_SECONDS) -> Iterator[pd.DataFrame]:
    """All trades of ``pair`` with ``start <= timestamp < end``, each trade id once, page by page."""
    cursor, size, seen = start, limit, set()
    while cursor < end:
        page = _call(fetch_page, pair, cursor, size, pause)
        if page.empty:
            cursor += EMPTY_STEP_MS
            continue
        last = int(page["timestamp"].max())
        if last == cursor and len(page) >= limit:
            # the page ends amid this millisecond: ask for more of it rather than step past the rest
            if len(page) == size:
                size *= 2
                continue
            if len(_call(fetch_page, pair, cursor + 1, 1, pause)):
                # there is more to come, so the exchange cut this page short
                raise RuntimeError(f"{pair}: more trades at {cursor} ms than the {len(page)} of the largest page")
        fresh = page[(page["timestamp"] >= start) & (page["timestamp"] < end) & ~page["trade_id"].isin(seen)]
        if len(fresh):
            yield fresh
        # only the last millisecond is read again
        seen = set(page.loc[page["timestamp"] == last, "trade_id"])
        cursor, size = (last if last > cursor else cursor + 1), limit


def by_day(ranges: DataFrame) -> DataFrame:
    """``ranges`` cut into pieces of a day, so that one long or busy range is fetched by many tasks."""
    start, end = F.col("start_ms"), F.col("end_ms")
    starts = F.explode(F.sequence(start, end - 1, F.lit(DAY_MS))).alias("_from")
    pieces = ranges.where(start < end).select("symbol", "file_name", "end_ms", starts)
    return pieces.select("symbol", F.col("_from").alias("start_ms"), F.least(end, F.col("_from") + DAY_MS).alias("end_ms"), "file_name")


def backfill(ranges: DataFrame, fetch_page: Callable, quote: str = "/BTC", limit: int = PAGE_LIMIT,
             pause: float = RETRY_PAUSE_SECONDS) -> DataFrame:
    """Raw trade rows for every range, tagged with the range's file name."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ranges_pdf in batches:
            for r in ranges_pdf.itertuples(index=False):
                for rows in page_range(fetch_page, f"{r.symbol}{quote}", int(r.start_ms), int(r.end_ms), limit, pause):
                    rows = rows.assign(file_name=r.file_name)
                    for c in COLUMNS:
                        if c not in rows.columns:
                            rows[c] = None
                    yield rows[COLUMNS].astype({"trade_id": "int64", "timestamp": "int64"})

    # with a fixed number of partitions the few rows aren't put together in one task
    tasks = int(ranges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = by_day(ranges).repartition(tasks, "file_name", "start_ms")
    return spread.mapInPandas(run, TRADES)
