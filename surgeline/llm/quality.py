"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages and only the bag has a label. Every passage is encoded from its
byte frequencies and its repeated words; a gated attention layer learns which passages speak
for the label, and the document's score is a logistic function of the weighted passage
representation. One spoilt passage can so mark a long document that is otherwise sound.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgeline.llm.rows import keyed

PASSAGE_BYTES = 512
FEATURES = 256 + 4


def encode(text: bytes) -> np.ndarray:
    """One row of features for each passage of ``text``; an empty text is one empty passage."""
    count = max(1, -(-len(text) // PASSAGE_BYTES))
    out = np.empty((count, FEATURES), dtype=np.float32)
    data = np.frombuffer(text, dtype=np.uint8)
    for at in range(0, count, 4096):
        part = data[at * PASSAGE_BYTES : (at + 4096) * PASSAGE_BYTES]
        n = min(4096, count - at)
        cells = part + 256 * (np.arange(len(part)) // PASSAGE_BYTES)
        sizes = np.maximum(1, np.minimum(PASSAGE_BYTES, len(part) - PASSAGE_BYTES * np.arange(n)))
        counts = np.bincount(cells, minlength=256 * n).reshape(n, 256)
        out[at : at + n, :256] = np.sqrt(counts / sizes[:, None])
    for i in range(count):
        words = text[i * PASSAGE_BYTES : (i + 1) * PASSAGE_BYTES].split()
        n = max(1, len(words))
        out[i, 256] = len(set(words)) / n
        out[i, 257] = sum(map(bytes.__eq__, words, words[1:])) / n
        out[i, 258] = 5 * n / PASSAGE_BYTES
        out[i, 259] = len(text) < 64
    return out


@dataclass
class QualityModel:
    """Weights of the encoder layer, the gated attention and the document classifier."""

    weights: dict[str, np.ndarray]

    def _forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        value, gate = np.tanh(h @ w["value"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        energy = np.clip((value * gate) @ w["attend"], -30, 30)
        e = np.exp(energy)
        bag = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(x))))
        a = e / np.add.reduceat(e, first)[bag]
        z = np.add.reduceat(a[:, None] * h, first)
        p = 1 / (1 + np.exp(-np.clip(z @ w["classify"] + w["classify_bias"], -30, 30)))
        return {"h": h, "value": value, "gate": gate, "a": a, "bag": bag, "z": z, "p": p}

    def score(self, bags: list[np.ndarray]) -> np.ndarray:
        """Probability of good quality for each document, given as its passages' features."""
        first = np.cumsum([0, *map(len, bags)])[:-1]
        return self._forward(np.concatenate(bags), first)["p"]

    def gradients(self, x: np.ndarray, first: np.ndarray, y: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self._forward(x, first)
        h, value, gate, a, bag = (f[k] for k in ("h", "value", "gate", "a", "bag"))
        out = (f["p"] - y) * weight / len(y)
        dz = out[:, None] * w["classify"]
        along = (dz[bag] * h).sum(1)
        denergy = a * (along - np.add.reduceat(a * along, first)[bag])
        dvalue = denergy[:, None] * w["attend"] * gate * (1 - value**2)
        dgate = denergy[:, None] * w["attend"] * value * gate * (1 - gate)
        dh = (a[:, None] * dz[bag] + dvalue @ w["value"].T + dgate @ w["gate"].T) * (1 - h**2)
        return {
            "encode": x.T @ dh, "encode_bias": dh.sum(0), "value": h.T @ dvalue, "gate": h.T @ dgate,
            "attend": (value * gate).T @ denergy, "classify": f["z"].T @ out, "classify_bias": out.sum(keepdims=True),
        }


def fit(bags: list[np.ndarray], y: np.ndarray, weight: np.ndarray, epochs: int = 25, seed: int = 7) -> QualityModel:
    """Fit by Adam on mini-batches of documents. ``weight`` restores the share of each class."""
    rng = np.random.default_rng(seed)
    hidden, attention = 24, 12
    draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    share = float(np.clip((y * weight).sum() / weight.sum(), 0.01, 0.99))
    model = QualityModel({
        "encode": draw(FEATURES, hidden), "encode_bias": np.zeros(hidden, np.float32),
        "value": draw(hidden, attention), "gate": draw(hidden, attention), "attend": draw(attention),
        "classify": np.zeros(hidden, np.float32), "classify_bias": np.array([np.log(share / (1 - share))], np.float32),
    })
    mean = {k: np.zeros_like(v) for k, v in model.weights.items()}
    square = {k: np.zeros_like(v) for k, v in model.weights.items()}
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(bags))
        for at in range(0, len(order), 128):
            chosen = order[at : at + 128]
            part = [bags[i] for i in chosen]
            first = np.cumsum([0, *map(len, part)])[:-1]
            step += 1
            for k, g in model.gradients(np.concatenate(part), first, y[chosen], weight[chosen]).items():
                g = g + 1e-5 * model.weights[k]
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g * g - square[k])
                rate = 0.01 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                model.weights[k] = (model.weights[k] - rate * mean[k] / (np.sqrt(square[k]) + 1e-8)).astype(np.float32)
    return model


def train(docs: DataFrame, labels: DataFrame, documents_per_class: int = 2000, passages: int = 32) -> QualityModel | None:
    """A model fitted on a bounded sample of labelled rows.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; other values are left out). The sample is
    the ``documents_per_class`` documents of each class that come first in hash order, each
    with at most ``passages`` passages spread over its text. None if a class has no document.
    """
    marked = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "quality")
    sizes = {r["quality"]: r["count"] for r in marked.groupBy("quality").count().collect()}
    chosen = None
    for q in (0, 1):
        part = marked.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents_per_class)
        chosen = part if chosen is None else chosen.unionByName(part)

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            features = []
            for text in batch["bytes"]:
                x = encode(text)
                if len(x) > passages:
                    x = x[np.linspace(0, len(x) - 1, passages).astype(int)]
                features.append(x.tobytes())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"], "features": features})

    # the sample has a bound of a few thousand ids, so it is small enough to send everywhere
    rows = keyed(docs).join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "bytes")
    found = rows.mapInPandas(sample, "doc_id long, quality int, features binary").collect()
    found.sort(key=lambda r: (r["doc_id"], r["features"]))
    y = np.array([r["quality"] for r in found], dtype=np.float32)
    if len(set(y.tolist())) < 2:
        return None
    used = np.array([(y == 0).sum(), (y == 1).sum()])
    weight = np.array([sizes[int(q)] / used[int(q)] for q in y])
    bags = [np.frombuffer(r["features"], dtype=np.float32).reshape(-1, FEATURES) for r in found]
    return fit(bags, y, (weight / weight.mean()).astype(np.float32))


def quality_score(model: QualityModel | None, text: Column) -> Column:
    """The score of each text from 0 to 1, higher for better quality, over all of its passages.

    Null and empty texts are scored as an empty document. Without a model (no labels, or of
    one class only) every score is 0.5.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        out = []
        for at in range(0, len(texts), 64):
            part = [encode(t) for t in texts.iloc[at : at + 64]]
            out.append(model.score(part))
        return pd.Series(np.concatenate(out) if out else [], dtype="float64")

    if model is None:
        return F.lit(0.5)
    return score(F.coalesce(text, F.lit("")).cast("binary"))
