"""Training documents that hold passages of benchmark items, also edited or paraphrased ones.

1. Every short word n-gram of the items is a possible seed. A Bloom filter of fixed size finds
   the training passages that hold one, without moving any other text.
2. How many passages hold an n-gram tells how rare it is. An n-gram that is not far more frequent
   than the item's others links a passage to the item by itself.
3. Copies of an edited item make the n-grams that they keep frequent, like phrases that everybody
   writes. But a copy keeps many of them, so a passage is also linked by several n-grams of the
   item together, however frequent each is.
4. A Smith-Waterman alignment of their words scores each linked pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surgeline.llm.hashing import mix, prefix_sums, substring_hash
from surgeline.llm.rows import ROW_KEY, keyed, stored

FILTER_BITS = 24
FILTER_PROBES = 3
#: Bytes of a text that are looked at together; bounds the memory that a very long text takes.
SLICE = 1 << 20
#: What parts words: anything in ASCII but letters and digits. Letters are lower-cased.
_WORD_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_LOWER = bytes(range(256)).lower()

#: One part in so many of an item's n-grams links a passage to it, whatever their frequency; as
#: many, the most frequent ones, don't count for that. A copy that keeps a fifth of the n-grams is
#: always linked, also if it lies across two passages.
LINKING_PART = 20

MATCH, MISMATCH, GAP = 2, -1, -1


def words_of(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of each word."""
    data = np.frombuffer(text.translate(_LOWER), dtype=np.uint8)
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = _WORD_BYTES[data]
    edge = np.diff(inside)
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    return substring_hash(prefix_sums(data), start, end), start, end


def ngrams_of(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words that start at each word; of all words if there are fewer."""
    n = min(n, len(words))
    if not n:
        return words
    out = np.zeros(len(words) - n + 1, dtype=np.uint64)
    for i in range(n):
        out = mix(out * np.uint64(31) + words[i : len(words) - n + 1 + i])
    return out


def _probes(ngrams: np.ndarray) -> list[np.ndarray]:
    low = np.uint64((1 << FILTER_BITS) - 1)
    return [((ngrams >> np.uint64(20 * i)) & low).astype(np.int64) for i in range(FILTER_PROBES)]


def _item_ngrams(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column("bytes")):
                words = words_of(text.as_py())[0]
                grams = np.unique(ngrams_of(words, n))
                if len(grams):
                    ids = batch.select(["item_id", "item_key"]).take(pa.array([i] * len(grams)))
                    size = pa.array([min(n, len(words))] * len(grams), pa.int32())
                    yield pa.RecordBatch.from_arrays(
                        [*ids.columns, size, pa.array(grams.view(np.int64))], ["item_id", "item_key", "words", "ngram"]
                    )

    return run


def _filter_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grams = batch.column("ngram").to_numpy().view(np.uint64)
        yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate(_probes(grams))))], ["bit"])


def _passages(bits, sizes: list[int], stride: int):
    """Passages of three strides, one stride apart, that hold an n-gram of the filter in their middle stride."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(np.frombuffer(bits.value, dtype=np.uint8)).view(bool)
        for batch in batches:
            for i, text in enumerate(batch.column("bytes")):
                text = text.as_py()
                at, found = 0, {}
                while at < len(text):
                    words, start, end = words_of(text[at : at + SLICE])
                    for size in sizes:
                        if len(words) < size:
                            continue
                        grams = ngrams_of(words, size)
                        hit = np.logical_and.reduce([known[p] for p in _probes(grams)])
                        for where, gram in zip(((start[: len(grams)][hit] + at) // stride).tolist(), grams[hit].view(np.int64).tolist()):
                            found.setdefault(where, set()).add(gram)
                    if at + SLICE >= len(text):
                        break
                    # go on from before the last words, so that no n-gram is cut
                    back = max(sizes) + 1
                    at += max(int(start[-back]), 1) if len(start) >= back else SLICE
                if found:
                    wheres = sorted(found)
                    ids = batch.select(ROW_KEY).take(pa.array([i] * len(wheres)))
                    parts = [text[max(0, (w - 1) * stride) : (w + 2) * stride] for w in wheres]
                    yield pa.RecordBatch.from_arrays(
                        [*ids.columns, pa.array(wheres, pa.int64()), pa.array(parts, pa.binary()), pa.array([list(found[w]) for w in wheres], pa.list_(pa.int64()))],
                        [*ROW_KEY, "part", "passage", "ngrams"],
                    )

    return run


def align(items: list[np.ndarray], passages: list[np.ndarray]) -> np.ndarray:
    """Best local alignment score of each item with its passage, as a share of a perfect match.

    All pairs go through the Smith-Waterman recurrence together, one item word at a time. Runs
    of gaps along the passage come from a running maximum.
    """
    rows, columns = max(map(len, items)), max(map(len, passages))
    item = np.zeros((len(items), rows), dtype=np.uint64)
    passage = np.ones((len(items), columns), dtype=np.uint64)
    for i, (a, b) in enumerate(zip(items, passages)):
        item[i, : len(a)], passage[i, : len(b)] = a, b
    slope = -GAP * np.arange(columns + 1, dtype=np.int32)
    above = np.zeros((len(items), columns + 1), dtype=np.int32)
    best = np.zeros(len(items), dtype=np.int32)
    for r in range(rows):
        here = np.zeros_like(above)
        step = np.where(passage == item[:, r : r + 1], MATCH, MISMATCH)
        np.maximum(above[:, :-1] + step, above[:, 1:] + GAP, out=here[:, 1:])
        np.maximum(here, 0, out=here)
        here = np.maximum.accumulate(here + slope, axis=1) - slope
        best = np.maximum(best, here.max(1))
        above = here
    return best / (MATCH * np.array([max(1, len(a)) for a in items]))


def _score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        items = [words_of(t.as_py())[0] for t in batch.column("item")]
        passages = [words_of(t.as_py())[0] for t in batch.column("passage")]
        score = np.zeros(len(items))
        order = np.argsort([len(a) * 100_000 + len(b) for a, b in zip(items, passages)], kind="stable")
        for at in range(0, len(order), 128):
            chosen = order[at : at + 128]
            score[chosen] = align([items[i] for i in chosen], [passages[i] for i in chosen])
        yield pa.RecordBatch.from_arrays(
            [*batch.select([*ROW_KEY, "item_id", "passage"]).columns, pa.array(score)], [*ROW_KEY, "item_id", "passage", "score"]
        )


def item_pieces(benchmark: DataFrame, size: int) -> DataFrame:
    """``item_id``, ``item_key`` and ``item`` (UTF-8) of every item, those of over ``size`` characters in pieces.

    Pieces overlap by half, so that a passage of half a piece is whole in one of them.
    """
    length = F.char_length("text")
    starts = F.when(length > size, F.sequence(F.lit(1), length - size // 2, F.lit(size // 2))).otherwise(F.array(F.lit(1)))
    items = benchmark.select("item_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    pieces = items.select("item_id", "text", F.explode(starts).alias("start")).select("item_id", F.substring("text", F.col("start"), F.lit(size)).alias("piece"))
    return pieces.select("item_id", F.xxhash64("piece").alias("item_key"), F.col("piece").cast("binary").alias("item")).distinct()


def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, least_score: float = 0.5, seed_words: int = 3, common: int = 8, piece_chars: int = 8000
) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds: ``doc_id``, ``text_key``, ``item_id``, ``score``, ``passage``.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``; other
    columns are ignored. ``score`` is the best alignment score as a share of a perfect match, at
    least ``least_score``; ``passage`` is the text around it. An n-gram of ``seed_words`` words is
    a seed unless it stands in over ``common`` times as many passages as the item's median
    n-gram; several n-grams together are a seed however common they are. Items of over ``piece_chars``
    characters are cut into overlapping pieces and score as their best piece. Items shorter than that have one seed, all of their words; null items and items
    without words match nothing. Case and punctuation don't count. Copies of a row share one result.
    """
    spark = docs.sparkSession
    items = item_pieces(benchmark, piece_chars)
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    id_type = docs.schema["doc_id"].dataType.simpleString()
    grams = stored(
        items.withColumnRenamed("item", "bytes").mapInArrow(
            _item_ngrams(seed_words), f"item_id {item_type}, item_key long, words int, ngram long"
        ),
        "item_ngrams",
    )
    sizes = [r["words"] for r in grams.select("words").distinct().collect()]
    longest = items.agg(F.max(F.length("item"))).first()[0] or 0
    # at most one row for each bit of the filter, whatever the size of the benchmark
    known = np.zeros(1 << FILTER_BITS, dtype=bool)
    known[grams.mapInArrow(_filter_bits, "bit long").distinct().toArrow().column("bit").to_numpy()] = True
    bits = spark.sparkContext.broadcast(np.packbits(known).tobytes())

    passages = stored(
        keyed(docs).mapInArrow(
            _passages(bits, sizes, stride=max(64, longest * 5 // 4)),
            f"doc_id {id_type}, text_key long, part long, passage binary, ngrams array<long>",
        ),
        "passages",
    ).withColumn("passage_key", F.xxhash64(*ROW_KEY, "part"))
    hits = passages.select("passage_key", F.explode("ngrams").alias("ngram"))
    spread = grams.select("item_key", "ngram").distinct().join(hits.groupBy("ngram").count(), "ngram", "left").fillna(0, "count")
    usual = spread.groupBy("item_key").agg((common * F.median("count") + common).alias("usual"))
    item = Window.partitionBy("item_key")
    part = F.count("*").over(item) / LINKING_PART
    seeds = (
        spread.withColumn("enough", F.greatest(F.ceil(part), F.lit(2)))
        .withColumn("counts", F.row_number().over(item.orderBy(F.desc("count"), "ngram")) > F.floor(part))
        .join(usual, "item_key")
        .select("item_key", "ngram", "enough", "counts", (F.col("count") <= F.col("usual")).alias("rare"))
        .where("rare or counts")
    )
    pairs = (
        hits.join(seeds, "ngram")
        .groupBy("passage_key", "item_key")
        .agg(F.max("rare").alias("rare"), F.count_if("counts").alias("shared"), F.max("enough").alias("enough"))
        .where("rare or shared >= enough")
        .select("passage_key", "item_key")
    )
    scored = (
        pairs.join(passages.drop("ngrams"), "passage_key")
        .join(items, "item_key")
        .select(*ROW_KEY, "item_id", "item", "passage")
        .mapInArrow(_score, f"doc_id {id_type}, text_key long, item_id {item_type}, passage binary, score double")
        .where(F.col("score") >= least_score)
    )
    best = F.max(F.struct("score", "passage")).alias("best")
    return scored.groupBy(*ROW_KEY, "item_id").agg(best).select(
        *ROW_KEY, "item_id", "best.score", F.make_valid_utf8(F.col("best.passage").cast("string")).alias("passage")
    )
