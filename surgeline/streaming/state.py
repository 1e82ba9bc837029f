"""What a live stream keeps of each symbol, in Spark's keyed state on executors' disks.

A symbol's trades lie in blocks of ten minutes, or of an hour where features are made of them. A micro-batch
reads and rewrites only those that its trades fall into, and the hours that features look back on, so its cost doesn't
depend on how long the stream has run. A trade that comes late finds its block however old it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from surgeline.operators.profiles import FeatureProfile
from surgeline.schemas import MARKET_FEATURES

TRADE = np.dtype([("trade_id", "<i8"), ("ms", "<i8"), ("buy", "?"), ("price", "<f8"), ("amount", "<f8")])
TRADE_COLUMNS = ["symbol", "trade_id", "ms", "side", "price", "amount"]
BLOCK_MS = 600_000
HOUR_MS = 3_600_000
DAY_HOURS = 24
#: Frames that are spread out in memory at a time.
FRAMES_AT_ONCE = 1024
#: The columns of an hour's bars.
BUYS, RUSH, VOLUME, MEAN_PRICE, MAX_PRICE = range(5)


class TradeBlocks:
    """A symbol's trades in keyed state, each once, by the block of time that they fall into."""

    def __init__(self, handle: StatefulProcessorHandle, block_ms: int = BLOCK_MS):
        self.width = block_ms
        self.blocks = handle.getMapState("trades", "block long", "trades binary")

    def read(self, block: int) -> np.ndarray:
        held = self.blocks.getValue((block,))
        return np.frombuffer(held[0], TRADE) if held else np.empty(0, TRADE)

    def add(self, rows: pd.DataFrame) -> Iterator[tuple[int, np.ndarray]]:
        """Stores ``rows`` (``trade_id``, ``ms``, ``side``, ``price``, ``amount``); gives each block that they change, and its new trades."""
        new = np.empty(len(rows), TRADE)
        new["trade_id"] = rows["trade_id"].fillna(-1)
        for name in ("ms", "price", "amount"):
            new[name] = rows[name]
        new["buy"] = rows["side"] == "buy"
        new = new[np.unique(new["trade_id"], return_index=True)[1]]
        numbers = new["ms"] // self.width
        for number in np.unique(numbers):
            block, held = int(number), self.read(int(number))
            fresh = new[numbers == number]
            fresh = fresh[~np.isin(fresh["trade_id"], held["trade_id"])]
            if len(fresh):
                self.blocks.updateValue((block,), (np.concatenate([held, fresh]).tobytes(),))
                yield block, fresh

    def drop_before(self, ms: int) -> None:
        for (block,) in list(self.blocks.keys()):
            if (block + 1) * self.width <= ms:
                self.blocks.removeKey((block,))


def _trade_rows(symbol: str, parts: Iterator[np.ndarray]) -> Iterator[pd.DataFrame]:
    """The trades of ``parts`` as rows, many small parts at a time."""
    for some in batched(parts, 64):
        rows = pd.DataFrame(np.concatenate(some))
        rows.insert(0, "symbol", symbol)
        rows["side"] = np.where(rows.pop("buy"), "buy", "sell")
        yield rows[TRADE_COLUMNS]


class WindowTrades(StatefulProcessor):
    """All trades so far of every window of ``seconds`` that new trades fall into."""

    def __init__(self, seconds: int):
        self.width = seconds * 1000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.trades = TradeBlocks(handle)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        windows: dict[int, set[int]] = {}
        for batch in rows:
            for block, fresh in self.trades.add(batch):
                windows.setdefault(block, set()).update((fresh["ms"] // self.width).tolist())
        held = ((self.trades.read(block), touched) for block, touched in windows.items())
        yield from _trade_rows(key[0], (trades[np.isin(trades["ms"] // self.width, list(touched))] for trades, touched in held))

    def close(self) -> None:
        pass


def block_bars(trades: np.ndarray, start_ms: int, width_ms: int, n: int) -> np.ndarray:
    """Buy bars of ``n`` buckets from ``start_ms`` on: buys, rush milliseconds, quote volume, mean and highest price."""
    bars = np.zeros((n, 5))
    bars[:, MEAN_PRICE:] = np.nan
    buys = np.sort(trades[trades["buy"]], order=["ms", "trade_id"])
    if not len(buys):
        return bars
    bucket = (buys["ms"] - start_ms) // width_ms
    bars[:, BUYS] = np.bincount(bucket, minlength=n)
    moments, times = np.unique(buys["ms"], return_counts=True)
    bars[:, RUSH] = np.bincount((moments[times > 1] - start_ms) // width_ms, minlength=n)
    bars[:, VOLUME] = np.bincount(bucket, buys["price"] * buys["amount"], minlength=n)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    bars[bucket[first], MEAN_PRICE] = np.add.reduceat(buys["price"], first) / bars[bucket[first], BUYS]
    bars[bucket[first], MAX_PRICE] = np.maximum.reduceat(buys["price"], first)
    return bars


def _frame_sums(x: np.ndarray, frame: int, rows: int) -> np.ndarray:
    """Sums over the last ``frame`` values at each of the last ``rows`` positions; exactly 0 over zeros."""
    total = np.concatenate([[0.0], np.cumsum(x)])
    return total[-rows:] - total[-rows - frame : len(total) - frame]


def _count_deviation(x: np.ndarray, frame: int, rows: int) -> np.ndarray:
    """Sample deviations of whole numbers like :func:`_frame_sums`, whose sums are exact."""
    return np.sqrt((frame * _frame_sums(x * x, frame, rows) - _frame_sums(x, frame, rows) ** 2) / (frame * (frame - 1)))


def _mean_and_deviation(x: np.ndarray, frame: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Means and sample deviations like :func:`_frame_sums`, the latter exactly 0 where all values of a frame are equal.

    A frame that gains the value that it loses keeps those of the frame before it.
    """
    moved = x[-rows:] != x[-rows - frame : len(x) - frame]
    moved[0] = True
    frames, at = sliding_window_view(x, frame)[-rows:], np.flatnonzero(moved)
    mean, deviation = np.empty(len(at)), np.empty(len(at))
    for i in range(0, len(at), FRAMES_AT_ONCE):
        part = slice(i, i + FRAMES_AT_ONCE)
        values = frames[at[part]]
        mean[part] = values.mean(axis=1)
        deviation[part] = np.where((values == values[:, :1]).all(axis=1), 0.0, values.std(axis=1, ddof=1))
    latest = np.cumsum(moved) - 1
    return mean[latest], deviation[latest]


def statistics(bars: np.ndarray, age: np.ndarray, profile: FeatureProfile) -> np.ndarray:
    """The eight statistics behind the live features at the last ``len(age)`` of dense ``bars``, NaN where a frame isn't full.

    ``age`` counts the series' bars up to each of them.
    """
    n, short, rows = profile.n, profile.price_n, len(age)
    full = np.where(age >= n, 1.0, np.nan)
    there = ~np.isnan(bars[:, MEAN_PRICE])
    prices = np.where(there[:, None], bars[:, MEAN_PRICE:], 0.0)
    deviation = np.full(rows, np.nan)
    unbroken = _frame_sums(there, n, rows) == n
    if unbroken.any():
        deviation[unbroken] = _mean_and_deviation(prices[:, 0], n, rows)[1][unbroken]
    recent = np.where(_frame_sums(there, short, rows) == short, 1.0, np.nan)
    means = sliding_window_view(prices, short, axis=0)[-rows:].mean(axis=2) * recent[:, None]
    volume, volume_deviation = _mean_and_deviation(bars[:, VOLUME], n, rows)
    return np.column_stack([
        _count_deviation(bars[:, RUSH], n, rows) * full,
        _frame_sums(bars[:, RUSH], n, rows) / n * full,
        _count_deviation(bars[:, BUYS], n, rows) * full,
        volume_deviation * full,
        volume * full,
        deviation,
        means,
    ])


def relative_changes(filled: np.ndarray) -> np.ndarray:
    """Each row against the one before: 0 where either is missing or both are 0, inf after a 0."""
    before, now = filled[:-1], filled[1:]
    with np.errstate(divide="ignore", invalid="ignore"):
        change = np.where(before == 0, np.where(now > 0, np.inf, 0.0), now / before - 1)
    return np.where(np.isnan(before) | np.isnan(now), 0.0, change)


class LiveFeatures(StatefulProcessor):
    """Live-profile features of every five-second bucket that a symbol's new trades add or change.

    Most buckets of a quiet coin change nothing, so all their features are 0. With ``runs``, such buckets have no row of
    their own: the row before them counts them in ``buckets``, itself included. A run ends with its hour.
    """

    def __init__(self, profile: FeatureProfile, runs: bool = False):
        self.profile, self.runs = profile, runs
        self.width = profile.seconds * 1000
        self.rows = HOUR_MS // self.width
        #: Whole hours that the longest frame looks back on.
        self.back = -(-profile.n // self.rows)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.trades = TradeBlocks(handle, HOUR_MS)
        self.ends = handle.getMapState("ends", "day long", "statistics binary")
        self.span = handle.getValueState("span", "first long, last long")

    def _bars(self, hour: int) -> np.ndarray:
        return block_bars(self.trades.read(hour), hour * HOUR_MS, self.width, self.rows)

    def _ends(self, day: int) -> np.ndarray:
        """The statistics at the end of each hour of ``day``, NaN where there are none yet."""
        held = self.ends.getValue((day,))
        return np.frombuffer(held[0]).reshape(DAY_HOURS, -1).copy() if held else np.full((DAY_HOURS, len(MARKET_FEATURES)), np.nan)

    def _take_in(self, batches: Iterator[pd.DataFrame]) -> tuple[dict[int, int], int]:
        """Stores new trades; returns the first changed bucket of each changed hour, and the last changed one of all."""
        changed: dict[int, int] = {}
        last = -1
        for rows in batches:
            for hour, fresh in self.trades.add(rows):
                bought = fresh["ms"][fresh["buy"]] // self.width
                if len(bought):
                    changed[hour] = min(changed.get(hour, (hour + 1) * self.rows), int(bought.min()))
                    last = max(last, int(bought.max()))
        return changed, last

    def _extend(self, changed: dict[int, int], last: int) -> tuple[int, int, int]:
        """The series' first and last bucket with the new trades, and its last one without them.

        Empty buckets after the latter are changes too.
        """
        first, sent = min(changed.values()), -1
        if self.span.exists():
            old_first, sent = self.span.get()
            if last > sent:
                changed[(sent + 1) // self.rows] = min(changed.get((sent + 1) // self.rows, last), sent + 1)
            first, last = min(first, old_first), max(last, sent)
        self.span.update((first, last))
        return first, last, sent

    def _rows(self, symbol: str, buckets: np.ndarray, changes: np.ndarray) -> pd.DataFrame:
        if self.runs:
            starts = (changes != 0).any(axis=1) | (buckets % self.rows == 0)
            starts[:1] = True
            at = np.flatnonzero(starts)
            lengths = np.diff(at, append=len(buckets))
            buckets, changes = buckets[at], changes[at]
        out = pd.DataFrame(changes, columns=MARKET_FEATURES)
        out.insert(0, "symbol", symbol)
        out.insert(1, "date", pd.to_datetime(buckets * self.width, unit="ms"))
        return out.assign(buckets=lengths) if self.runs else out

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        changed, last = self._take_in(rows)
        if not changed:
            return
        first, last, sent = self._extend(changed, last)
        hour, settled = min(changed), 0
        emitted_from = changed[hour]
        while hour * self.rows <= last:
            # hours of a day that are sure to differ from what was sent before are worked out together
            day, end = hour // DAY_HOURS, hour
            while end == hour or end in changed or end <= settled or end * self.rows > sent:
                if end in changed:
                    settled = end + self.back
                end += 1
                if end % DAY_HOURS == 0 or end * self.rows > last:
                    break
            buckets = np.arange(max(hour * self.rows, first), min(end * self.rows, last + 1))
            history = np.concatenate([self._bars(h) for h in range(hour - self.back, end)])
            history = history[: len(history) - (end * self.rows - 1 - buckets[-1])]
            ends = self._ends(day)
            before = ends[hour % DAY_HOURS - 1] if hour % DAY_HOURS else self._ends(day - 1)[-1]
            filled = pd.DataFrame(np.vstack([before, statistics(history, buckets - first + 1, self.profile)])).ffill().to_numpy()
            new = buckets >= emitted_from
            yield self._rows(key[0], buckets[new], relative_changes(filled)[new])

            known = ends[(end - 1) % DAY_HOURS].copy()
            last_of_hour = np.minimum(np.arange(hour + 1, end + 1) * self.rows - 1, last) - buckets[0] + 1
            ends[hour % DAY_HOURS : (end - 1) % DAY_HOURS + 1] = filled[last_of_hour]
            self.ends.updateValue((day,), (ends.tobytes(),))
            hour, emitted_from = end, 0
            if end - 1 > settled and np.array_equal(known, filled[-1], equal_nan=True):
                # from here on nothing differs from what was sent before
                hour = min((h for h in changed if h >= end), default=None)
                if hour is None:
                    return
                emitted_from = changed[hour]

    def close(self) -> None:
        pass


class RecentTrades(StatefulProcessor):
    """All trades of the last ``minutes`` before a symbol's latest one, whenever new ones come; older ones are forgotten."""

    def __init__(self, minutes: float):
        self.horizon = int(minutes * 60_000)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.trades = TradeBlocks(handle)
        self.latest = handle.getValueState("latest", "ms long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        latest = self.latest.get()[0] if self.latest.exists() else None
        for batch in rows:
            newest = int(batch["ms"].max())
            latest = newest if latest is None else max(latest, newest)
            for _ in self.trades.add(batch[batch["ms"] > latest - self.horizon]):
                pass
        self.latest.update((latest,))
        self.trades.drop_before(latest - self.horizon)
        held = (self.trades.read(block) for (block,) in sorted(self.trades.blocks.keys()))
        yield from _trade_rows(key[0], (trades[trades["ms"] > latest - self.horizon] for trades in held))

    def close(self) -> None:
        pass
