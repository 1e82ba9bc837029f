"""Log probabilities of texts under a log-bilinear neural language model.

The model predicts a word from the one before it. Frequent words are *units* of their own; rare
words share a unit with others of the same ending. Every unit has an embedding, a matrix turns
the embedding of the last unit into a prediction, and its product with each unit's embedding
gives that unit's score. Within a shared unit, words have their smoothed share of the unit's
count, so the probabilities of all words still add up to one.

Word counts and counts of neighbouring units come from the whole corpus. The pair counts have a
fixed size however large the corpus is, and noise-contrastive estimation on them is the same as
on all of its tokens. One batched matrix product then gives the normalised table that texts are
scored with.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surgeline.llm.rows import stored

#: Stands for the end of a text among the words; no word holds white space.
END = b"\n"
SMOOTHING = 0.1
#: Words whose counts every task holds; those of other words are joined.
KNOWN_WORDS = 1 << 18
WORD_UNITS, ENDING_UNITS = 640, 383


def _text(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("bytes"))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"]
        )

    counts: Counter = Counter()
    for batch in batches:
        for text in batch.column("bytes"):
            counts.update(text.as_py().lower().split())
            counts[END] += 1
            if len(counts) > 500_000:
                yield rows(counts)
                counts = Counter()
    yield rows(counts)


@dataclass
class Vocabulary:
    """What every task needs to know of the words: a bounded list, and the units of all others by ending."""

    words: list[bytes]
    log_count: np.ndarray
    unit: np.ndarray
    endings: dict[bytes, int]
    other: int
    #: log10 of the smoothed count of each unit that words share, 0 for words of their own.
    log_total: np.ndarray

    def lookup(self) -> dict[bytes, int]:
        return {w: i for i, w in enumerate(self.words)}

    def units_of(self, words: list[bytes], index: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place in ``words`` (-1: not listed) and unit of each word, and where the unlisted ones stand."""
        at = np.fromiter(map(index.get, words, repeat(-1)), dtype=np.int64, count=len(words))
        unit = self.unit[at]
        rare = np.flatnonzero(at < 0)
        unit[rare] = [self.endings.get(words[i][-2:], self.other) for i in rare]
        return at, unit, rare


def _vocabulary(counts: DataFrame) -> Vocabulary:
    """Reads lists of bounded length from the counts: the most frequent words, and totals for each ending of two bytes."""
    # the lowest count that few enough words reach: sorting all words for it would bring them to one task
    above = Window.orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = counts.groupBy("n").count().withColumn("words", F.sum("count").over(above))
    least = reached.where(F.col("words") <= KNOWN_WORDS).agg(F.min("n")).first()[0] or 0
    chosen = (F.col("n") >= least) & (F.lit(least) > 0) | (F.col("word") == F.lit(END))  # the end is never joined
    listed = sorted(counts.where(chosen).collect(), key=lambda r: (-r["n"], r["word"]))
    words, n = [bytes(r["word"]) for r in listed], np.array([r["n"] for r in listed], dtype=np.int64)
    own = [w for w in words if w != END][:WORD_UNITS]
    frequent = counts.sparkSession.createDataFrame([(w,) for w in [END, *own]], "word binary")
    ending = F.substring("word", -2, 2).alias("ending")
    shared = counts.join(F.broadcast(frequent), "word", "left_anti").groupBy(ending)  # a few hundred words
    totals = shared.agg(F.sum("n").alias("n"), F.count("*").alias("types")).collect()
    totals.sort(key=lambda r: (-r["n"], r["ending"]))
    other = 1 + len(own) + min(ENDING_UNITS, len(totals))
    endings = {bytes(r["ending"]): 1 + len(own) + i for i, r in enumerate(totals[:ENDING_UNITS])}
    mass = np.zeros(other + 1)
    mass[1 + len(own) :] = SMOOTHING  # one unseen word in each shared unit
    for r in totals:
        mass[endings.get(bytes(r["ending"]), other)] += r["n"] + SMOOTHING * r["types"]
    own_unit = {END: 0} | {w: i + 1 for i, w in enumerate(own)}
    unit = np.array([own_unit.get(w, endings.get(w[-2:], other)) for w in words] + [other])
    log_total = np.where(mass > 0, np.log10(np.maximum(mass, 1e-9)), 0.0)
    return Vocabulary(words, np.append(np.log10(n + SMOOTHING), 0.0), unit, endings, other, log_total)


def _count_pairs(vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabulary.value
        index, size = v.lookup(), v.other + 1
        pairs = np.zeros(size * size, dtype=np.int64)
        for batch in batches:
            for text in batch.column("bytes"):
                unit = v.units_of(text.as_py().lower().split(), index)[1]
                np.add.at(pairs, np.append(0, unit) * size + np.append(unit, 0), 1)
        seen = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(pairs[seen])], ["pair", "n"])

    return run


def train_units(pairs: np.ndarray, dimensions: int = 32, noise: int = 10, steps: int = 250, seed: int = 5) -> np.ndarray:
    """log10 of the probability of each unit (column) after each unit (row), from counts of neighbours.

    Noise-contrastive estimation: the model learns to tell the counted pairs from ``noise`` times
    as many whose second unit is drawn by frequency. The expected noise takes the place of drawn
    noise, so that training has no randomness but its start.
    """
    rng = np.random.default_rng(seed)
    size, total = len(pairs), max(1, pairs.sum())
    after = (pairs.sum(0) + SMOOTHING) / (pairs.sum() + SMOOTHING * size)
    data = (pairs / total).astype(np.float32)
    drawn = (noise * pairs.sum(1, keepdims=True) / total * after).astype(np.float32)
    w = {
        "embed": rng.normal(0, 0.1, (size, dimensions)), "predict": rng.normal(0, 0.1, (dimensions, dimensions)),
        "target": rng.normal(0, 0.1, (size, dimensions)), "bias": np.log(after),
    }
    w = {k: x.astype(np.float32) for k, x in w.items()}
    mean, square = ({k: np.zeros_like(x) for k, x in w.items()} for _ in range(2))
    offset = np.log(noise * after).astype(np.float32)
    for step in range(1, steps + 1):
        predicted = w["embed"] @ w["predict"]
        true = 1 / (1 + np.exp(np.clip(offset - predicted @ w["target"].T - w["bias"], -60, 60)))
        slope = (data + drawn) * true - data
        back = slope @ w["target"]
        gradient = {
            "embed": back @ w["predict"].T, "predict": w["embed"].T @ back, "target": slope.T @ predicted, "bias": slope.sum(0),
        }
        for k, g in gradient.items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            w[k] -= 0.05 * (1 - step / (steps + 1)) * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-10)
    scores = (w["embed"] @ w["predict"] @ w["target"].T + w["bias"]).astype(np.float64)
    scores -= scores.max(1, keepdims=True)
    return (scores - np.log(np.exp(scores).sum(1, keepdims=True))) / np.log(10)


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v, table = model.value
        index = v.lookup()
        end = index.get(END, -1)
        for batch in batches:
            rows = []
            for text in batch.column("bytes"):
                words = text.as_py().lower().split()
                at, unit, rare = v.units_of(words, index)
                counted = v.log_count[at].sum() + (v.log_count[end] if end >= 0 else np.log10(SMOOTHING))
                shared = v.log_total[unit]
                inside = v.log_count[at][shared != 0].sum() - shared.sum()
                model_score = table[np.append(0, unit), np.append(unit, 0)].sum() + inside
                known = len(words) - len(rare) + (end >= 0)
                rows.append((len(words) + 1, known, float(counted), float(model_score), [words[i] for i in rare]))
            columns = zip(*rows) if rows else ([], [], [], [], [])
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["doc_id", "n_tokens", "n_known", "counted", "score", "rare"],
            )

    return run


def score_texts(docs: DataFrame, learn_from: DataFrame) -> DataFrame:
    """Model and unigram scores of every text of ``docs``, learned from the texts of ``learn_from``.

    One row per row of ``docs``: ``doc_id``; ``n_tokens``, the words and one end; ``n_known``, those
    seen in training; ``train_tokens``; ``base_score``, the log10 probability under smoothed word
    counts; and ``score``, that under the model. Null texts count as empty, which leaves the end.
    Letters A-Z are lower-cased. With nothing to learn from, all words are equally unseen.
    """
    context = docs.sparkSession.sparkContext
    partial = _text(learn_from).mapInArrow(_count_words, "word binary, n long")
    counts = stored(partial.groupBy("word").agg(F.sum("n").alias("n")).where("n > 0"), "word_counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    vocabulary = _vocabulary(counts)
    size = vocabulary.other + 1
    pairs = np.zeros(size * size, dtype=np.int64)
    # one row for each pair of units at most
    found = _text(learn_from).mapInArrow(_count_pairs(context.broadcast(vocabulary)), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs[found.column("pair").to_numpy()] = found.column("n").to_numpy()
    model = context.broadcast((vocabulary, train_units(pairs.reshape(size, size)).astype(np.float32)))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("bytes")).mapInArrow(
        _score(model), f"doc_id {id_type}, n_tokens long, n_known long, counted double, score double, rare array<binary>"
    )
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "partly_scored")
    rare = rows.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
    rare = rare.groupBy("row").agg(
        F.count("n").alias("more_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("more")
    )
    per_token = float(np.log10(total + SMOOTHING * (distinct + 1)))
    more = F.coalesce("more", F.lit(0.0))
    return rows.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("counted") + more - F.col("n_tokens") * per_token).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )
