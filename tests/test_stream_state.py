"""The keyed state of the live stream, on plain dictionaries that count what is read and written."""

import numpy as np
import pandas as pd
from surgeline.streaming.state import BLOCK_MS, RecentTrades


class Memory:
    """Stands in for the state store."""

    def __init__(self):
        self.maps, self.moved = [], 0

    def getMapState(self, name, key, value):
        self.maps.append(Map(self))
        return self.maps[-1]

    def getValueState(self, name, schema):
        return Value()


class Map(dict):
    def __init__(self, memory):
        self.memory = memory

    def getValue(self, key):
        self.memory.moved += len(self.get(key, [b""])[0])
        return self.get(key)

    def updateValue(self, key, value):
        self.memory.moved += len(value[0])
        self[key] = value

    removeKey = dict.pop


class Value:
    held = None

    def exists(self):
        return self.held is not None

    def get(self):
        return self.held

    def update(self, value):
        self.held = value


def polls(n, seconds=5, start=1_600_000_000_000):
    """Invented trades, a few for each poll."""
    rnd = np.random.default_rng(0)
    for i in range(n):
        ms = start + i * seconds * 1000 + np.sort(rnd.integers(0, seconds * 1000, 4))
        yield pd.DataFrame({"trade_id": i * 4 + np.arange(4), "ms": ms, "side": ["buy", "buy", rnd.choice(["buy", "sell"]), "sell"],
                            "price": rnd.uniform(1, 2, 4), "amount": rnd.uniform(0, 9, 4)})


def test_recent_trades_forget_old_ones():
    memory, recent = Memory(), RecentTrades(minutes=70)
    recent.init(memory)
    seen = []
    for poll in polls(200, seconds=60):
        seen.append(poll)
        out = pd.concat(recent.handleInputRows(("A",), iter([poll]), None))
    every = pd.concat(seen)
    assert sorted(out["trade_id"]) == sorted(every[every["ms"] > every["ms"].max() - 70 * 60_000]["trade_id"])
    assert len(memory.maps[0]) <= 70 * 60_000 // BLOCK_MS + 1
    (old,) = recent.handleInputRows(("A",), iter([seen[0].assign(trade_id=-5)]), None)
    assert -5 not in set(old["trade_id"])
