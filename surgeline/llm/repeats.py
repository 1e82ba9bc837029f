"""Repeated passages, found with enhanced suffix arrays and their common-prefix interval trees.

Sorting every suffix of a corpus would move each byte hundreds of times. Instead each window of
``min_bytes`` bytes chooses one *anchor* inside it, the start of its lowest-hashing ``ANCHOR``
bytes. Equal windows choose the same anchor, so only suffixes that start at anchors are sorted,
and only those whose anchor occurs twice. The windows of one anchor form a *stretch* of text.

1. Every document lists its stretches; anchors are counted over the whole corpus.
2. Stretches that are equal as a whole are repeated throughout, and one of them stands for all.
3. The different stretches around one anchor form an enhanced suffix array: the text from the
   anchor on, in order, with the common prefix of each pair of neighbours. A stack scan yields
   its interval tree. Each interval is a group of occurrences that share a number of bytes to
   the right; comparing what stands to the left of them tells how far the repeat extends that
   way, for every occurrence and not just for neighbours.
4. Anchors with very many different stretches are not sorted in one task: their windows are
   counted by hash instead, which finds the same repeats.

Passages can also be measured in words. Each word then becomes a hash of ``WORD_CODE`` bytes, and
the same search runs over the hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

from surgeline.llm.hashing import prefix_sums, substring_hash
from surgeline.llm.rows import ROW_KEY, keyed, same_row, stored
from surgeline.llm.runs import sorted_runs

#: Bytes that choose an anchor.
ANCHOR = 50
#: Window starts that are looked at together; bounds the memory that a very long text takes.
SLICE = 1 << 20
#: Bytes that stand for a word where passages are measured in words.
WORD_CODE = 4
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def stretches(text: bytes, min_bytes: int) -> Iterator[tuple[int, int, int]]:
    """``(first, last, anchor)`` for each stretch: the windows that start from ``first`` to ``last`` share ``anchor``."""
    anchor_bytes = min(ANCHOR, min_bytes)
    span = min_bytes - anchor_bytes + 1
    for at in range(0, len(text) - min_bytes + 1, SLICE):
        data = np.frombuffer(text[at : at + SLICE + min_bytes - 1], dtype=np.uint8)
        starts = np.arange(len(data) - anchor_bytes + 1)
        low = np.uint64((1 << 21) - 1)
        rank = (substring_hash(prefix_sums(data), starts, starts + anchor_bytes) & ~low) | starts.astype(np.uint64)
        # the minimum of each `span` neighbours, from minima that run both ways within blocks
        blocks = np.full(-(-len(rank) // span) * span, np.iinfo(np.uint64).max, dtype=np.uint64)
        blocks[: len(rank)] = rank
        ahead = np.minimum.accumulate(blocks.reshape(-1, span), axis=1).ravel()
        back = np.minimum.accumulate(blocks.reshape(-1, span)[:, ::-1], axis=1)[:, ::-1].ravel()
        windows = len(rank) - span + 1
        chosen = (np.minimum(back[:windows], ahead[span - 1 : span - 1 + windows]) & low).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(chosen[1:] != chosen[:-1]) + 1])
        last = np.append(first[1:], windows) - 1
        yield from zip((first + at).tolist(), (last + at).tolist(), (chosen[first] + at).tolist())


def _signed(h: int) -> int:
    return h - (1 << 64) if h >> 63 else h


def _list_stretches(min_bytes: int):
    """One row for each different stretch of a text, with its number of ``copies`` there.

    Copies within a text repeat by themselves. Their bytes are listed in rows without a key, joined
    where they touch: periodic text, which has a stretch in every period, so gives a few rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for i, text in enumerate(batch.column("bytes")):
                text, places = text.as_py(), {}
                for s, e, a in stretches(text, min_bytes):
                    key = _signed(xxh64_intdigest(text[a : a + ANCHOR])), _signed(xxh64_intdigest(text[s : e + min_bytes], a - s))
                    places.setdefault(key, []).append((s, e, a))
                rows += [(i, *at[0], *key, len(at)) for key, at in places.items()]
                again = sorted((s, e) for at in places.values() if len(at) > 1 for s, e, _ in at)
                while again:
                    first, last = again[0]
                    n = next((n for n, (s, e) in enumerate(again) if n and s > again[n - 1][1] + min_bytes), len(again))
                    last = again[n - 1][1]
                    rows.append((i, first, last, None, None, None, n))
                    again = again[n:]
            if rows:
                row, *columns = zip(*rows)
                ids = batch.select(ROW_KEY).take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [*ids.columns, *[pa.array(c, pa.int64()) for c in columns]],
                    [*ROW_KEY, "first", "last", "anchor", "key", "whole", "copies"],
                )

    return run


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (differ.bit_length() + 7) // 8


class _RangeMinimum:
    """The minimum of any range of an array in constant time."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while len(self.levels[-1]) > (step := 1 << (len(self.levels) - 1)):
            top = self.levels[-1]
            self.levels.append(np.minimum(top[:-step], top[step:]))

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Minima of ``values[start:end]`` for arrays of non-empty ranges."""
        level = np.frexp((end - start).astype(float))[1] - 1
        out = np.empty(len(start), dtype=np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.levels[k][start[at]], self.levels[k][end[at] - (1 << int(k))])
        return out


def intervals(lcp: list[int]) -> Iterator[tuple[int, int, int]]:
    """The interval tree of an enhanced suffix array, deepest intervals first.

    ``lcp[i]`` is the common prefix of suffixes ``i`` and ``i + 1``. Yields ``(length, first,
    last)``: suffixes ``first`` to ``last`` share ``length`` bytes, and no suffix beside them does.
    """
    stack: list[tuple[int, int]] = []
    for i, length in enumerate([*lcp, -1]):
        first = i
        while stack and stack[-1][0] > length:
            shared, first = stack.pop()
            yield shared, first, i
        if not stack or stack[-1][0] < length:
            stack.append((length, first))


def reach(lefts: list[bytes], rights: list[bytes], min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """How many bytes to the left and right of each anchor belong to repeats of ``min_bytes`` or more.

    ``lefts`` holds the text before each anchor, reversed, and ``rights`` the text from it on.
    Both are 0 where nothing repeats.
    """
    n = len(rights)
    left, right = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
    order = sorted(range(n), key=rights.__getitem__)
    lcp = [_common(rights[a], rights[b]) for a, b in zip(order, order[1:])]
    if n == 2:
        shared = _common(lefts[0], lefts[1])
        if shared + lcp[0] >= min_bytes:
            left[:], right[:] = shared, lcp[0]
        return left, right
    by_left = sorted(range(n), key=lefts.__getitem__)
    rank = np.empty(n, dtype=np.int64)
    rank[by_left] = np.arange(n)
    shared_left = _RangeMinimum(np.array([_common(lefts[a], lefts[b]) for a, b in zip(by_left, by_left[1:])]))
    order, by_left = np.array(order), np.array(by_left)
    for length, first, last in intervals(lcp):
        ranks = np.sort(rank[order[first : last + 1]])
        shared = shared_left(ranks[:-1], ranks[1:])
        extension = np.maximum(np.append(shared, -1), np.append(-1, shared))
        found = extension + length >= min_bytes
        members = by_left[ranks[found]]
        left[members] = np.maximum(left[members], extension[found])
        right[members] = np.maximum(right[members], length)
    return left, right


def word_edges(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word; ASCII white space parts words."""
    inside = np.zeros(len(text) + 2, dtype=np.int8)
    inside[1:-1] = ~_SPACE[np.frombuffer(text, dtype=np.uint8)]
    edge = np.diff(inside)
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def word_codes(text: bytes) -> bytes:
    """``WORD_CODE`` bytes for each word, the same for equal words."""
    data, (start, end) = np.frombuffer(text, dtype=np.uint8), word_edges(text)
    codes, at = np.empty(len(start), dtype=f"<u{WORD_CODE}"), 0
    while at < len(start):
        first = start[at]
        to = max(at + 1, int(np.searchsorted(end, first + SLICE, side="right")))
        codes[at:to] = substring_hash(prefix_sums(data[first : end[to - 1]]), start[at:to] - first, end[at:to] - first)
        at = to
    return codes.tobytes()


def _to_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = pa.array([word_codes(text.as_py()) for text in batch.column("bytes")], pa.binary())
        yield pa.RecordBatch.from_arrays([*batch.select(ROW_KEY).columns, codes], [*ROW_KEY, "bytes"])


def has_long_words(text: bytes, min_bytes: int, min_words: int) -> bool:
    """Whether any ``min_bytes`` bytes of ``text`` hold fewer than ``min_words`` words between white space."""
    start, end = word_edges(text)
    if len(start) < min_words:
        return len(text) >= min_bytes
    start, end = np.append(0, start), np.append(end, len(text))
    return bool((end[min_words - 1 :] - start[: len(start) - min_words + 1] >= min_bytes).any())


def _with_long_words(min_bytes: int, min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([has_long_words(t.as_py(), min_bytes, min_words) for t in batch.column("bytes")], pa.bool_()))

    return run


def _cut(min_bytes: int):
    """Text to the left (reversed) and right of the anchors of chosen stretches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, chosen in zip(batch.column("bytes"), batch.column("chosen")):
                text = text.as_py()
                for c in chosen.as_py():
                    a = c["anchor"]
                    rows.append((c["key"], c["whole"], text[c["first"] : a][::-1], text[a : c["last"] + min_bytes]))
                    if len(rows) == 4096:
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["key", "whole", "before", "after"])
                        rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["key", "whole", "before", "after"])

    return run


def _sorted_reach(min_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, wholes, lefts, rights = [], [], [], []
        for group in sorted_runs(batches, "key", least=2):
            left, right = reach(group.column("before").to_pylist(), group.column("after").to_pylist(), min_bytes)
            for i in np.flatnonzero(right):
                keys.append(group.column("key")[0].as_py())
                wholes.append(group.column("whole")[int(i)].as_py())
                lefts.append(int(left[i]))
                rights.append(int(right[i]))
            if len(keys) >= 4096:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (keys, wholes, lefts, rights)], ["key", "whole", "left", "right"])
                keys, wholes, lefts, rights = [], [], [], []
        if keys:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (keys, wholes, lefts, rights)], ["key", "whole", "left", "right"])

    return run


def _windows(min_bytes: int):
    """A hash of every window of a stretch, with its distance to the left of the anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, whole, before, after in zip(*(batch.column(c).to_pylist() for c in ("key", "whole", "before", "after"))):
                text = before[::-1] + after
                n = len(text) - min_bytes + 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([key] * n), pa.array([whole] * n), pa.array(len(before) - np.arange(n)),
                        pa.array([xxh3_128_digest(text[i : i + min_bytes]) for i in range(n)]),
                    ],
                    ["key", "whole", "left", "window"],
                )

    return run


def _reach_by_windows(texts: DataFrame, min_bytes: int) -> DataFrame:
    windows = texts.mapInArrow(_windows(min_bytes), "key long, whole long, left long, window binary")
    repeated = windows.groupBy("window").count().where("count > 1").select("window")
    return (
        windows.join(repeated, "window")
        .groupBy("key", "whole")
        .agg(F.max("left").alias("left"), (min_bytes - F.min("left")).alias("right"))
    )


def repeated_spans(docs: DataFrame, min_bytes: int = 400, sorted_limit: int = 50_000) -> DataFrame:
    """Parts of each text that repeat: ``doc_id``, ``text_key`` and ``spans``, an array of byte ranges.

    A byte belongs to a span if any string of ``min_bytes`` bytes over it also starts anywhere
    else, in the same text or another. Ranges may overlap; texts without repeats have no row.
    Anchors with over ``sorted_limit`` different stretches are searched by window hashes.
    """
    return _spans(keyed(docs), min_bytes, sorted_limit)


def _spans(rows: DataFrame, min_bytes: int, sorted_limit: int = 50_000) -> DataFrame:
    """:func:`repeated_spans` of rows that have a row key and ``bytes``."""
    id_type = rows.schema["doc_id"].dataType.simpleString()
    found = stored(
        rows.mapInArrow(
            _list_stretches(min_bytes),
            f"doc_id {id_type}, text_key long, first long, last long, anchor long, key long, whole long, copies long",
        ),
        "stretches",
    )
    counts = found.where("key is not null").groupBy("key").agg(
        F.sum("copies").alias("n"), F.min("whole").alias("least"), F.max("whole").alias("most")
    )
    # stored, so that the join below reads both sides from shuffles and splits anchors that are everywhere
    counts = stored(counts.where("n > 1"), "shared_anchors")
    shared = stored(
        found.join(counts, "key").withColumn("varied", F.expr("least < most")).drop("n", "least", "most"),
        "shared_stretches",
    )
    whole = F.struct(F.col("first").alias("start"), (F.col("last") + min_bytes).alias("end")).alias("span")
    varied = (
        shared.where("varied")
        .groupBy("key", "whole")
        .agg(F.sum("copies").alias("copies"), F.min(F.struct(*ROW_KEY, "first", "last", "anchor")).alias("at"))
    )
    chosen = varied.groupBy(F.col("at.doc_id").alias("doc_id"), F.col("at.text_key").alias("text_key")).agg(
        F.collect_list(F.struct("key", "whole", "at.first", "at.last", "at.anchor")).alias("chosen")
    )
    texts = stored(
        rows.join(chosen, same_row(rows, chosen))
        .select("bytes", "chosen")
        .mapInArrow(_cut(min_bytes), "key long, whole long, before binary, after binary"),
        "stretch_texts",
    )
    crowded = texts.groupBy("key").count().where(F.col("count") > sorted_limit).select("key")
    extents = (
        texts.join(crowded, "key", "left_anti")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(_sorted_reach(min_bytes), "key long, whole long, left long, right long")
        .unionByName(_reach_by_windows(texts.join(crowded, "key", "left_semi"), min_bytes))
    )
    parts = (
        shared.where("varied")
        .join(extents, ["key", "whole"])
        .select(*ROW_KEY, F.expr("struct(anchor - left as start, anchor + right as end)").alias("span"))
    )
    copies = shared.where("varied").join(varied.where("copies > 1").select("key", "whole"), ["key", "whole"])
    spans = found.where("key is null").select(*ROW_KEY, whole)
    for more in (shared.where("not varied").select(*ROW_KEY, whole), copies.select(*ROW_KEY, whole), parts):
        spans = spans.unionByName(more)
    return spans.groupBy(*ROW_KEY).agg(F.collect_set("span").alias("spans"))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed, runs = [], [], []
        for text, spans, in_codes in zip(*(batch.column(c) for c in ("bytes", "spans", "code_spans"))):
            text, merged = text.as_py(), []
            found = [(s["start"], s["end"]) for s in spans.as_py() or []]
            if in_codes := in_codes.as_py():
                start, end = word_edges(text)
                # a code next to a repeat may share some of its bytes by chance: only whole ones count
                found += [(int(start[-(-s["start"] // WORD_CODE)]), int(end[s["end"] // WORD_CODE - 1])) for s in in_codes]
            for span in sorted(found):
                if merged and span[0] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], span[1])
                else:
                    merged.append([*span])
            edges = [0, *(x for run in merged for x in run), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            removed.append([{"start": a, "end": b} for a, b in merged])
            runs.append(hashlib.sha256(kept[-1]).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [
                *batch.select(ROW_KEY).columns,
                pa.array([len(t.as_py()) for t in batch.column("bytes")], pa.int64()),
                pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                pa.array(kept, pa.binary()),
                pa.array(runs, pa.string()),
            ],
            [*ROW_KEY, "n_bytes", "removed", "kept", "kept_sha256"],
        )


def remove_repeats(docs: DataFrame, min_bytes: int = 400, min_words: int | None = None) -> DataFrame:
    """Every text without its repeated passages.

    One row per row of ``docs``: ``doc_id``, ``text_key``, ``n_bytes``, ``removed`` (the maximal
    removed runs as byte ranges), ``kept`` (the other bytes) and ``kept_sha256``. All occurrences
    of a repeated passage go. Null texts count as empty; texts shorter than ``min_bytes`` stay
    as they are; copies of a row lose whatever is long enough; other columns are ignored. With
    ``min_words``, passages of so many words go too, however few bytes they have.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = keyed(docs)
    if min_words is None:
        spans = repeated_spans(docs, min_bytes).withColumn("code_spans", F.lit(None).cast("array<struct<start: long, end: long>>"))
    else:
        columns = f"doc_id {id_type}, text_key long, bytes binary"
        in_words = _spans(rows.mapInArrow(_to_codes, columns), WORD_CODE * min_words).withColumnRenamed("spans", "code_spans")
        # where all words are short, a repeat of min_bytes holds one of min_words
        in_bytes = _spans(rows.mapInArrow(_with_long_words(min_bytes, min_words), columns), min_bytes)
        spans = in_bytes.unionByName(in_words, allowMissingColumns=True).groupBy(*ROW_KEY).agg(
            F.first("spans", ignorenulls=True).alias("spans"), F.first("code_spans", ignorenulls=True).alias("code_spans")
        )
    return (
        rows.join(spans, same_row(rows, spans), "left")
        .select(*[rows[c] for c in ROW_KEY], "bytes", "spans", "code_spans")
        .mapInArrow(
            _remove,
            f"doc_id {id_type}, text_key long, n_bytes long, removed array<struct<start: long, end: long>>,"
            " kept binary, kept_sha256 string",
        )
    )


def whole_characters(kept: Column) -> Column:
    """Bytes that are left of a text as text, without what is left of characters that were cut."""
    return F.regexp_replace(F.make_valid_utf8(kept.cast("string")), "\ufffd+", "")


def without_repeats(docs: DataFrame, min_bytes: int = 400, min_words: int | None = None) -> DataFrame:
    """``docs`` with all of its columns, each text cut as in :func:`remove_repeats`.

    A character of which only a part was repeated goes as a whole. Null texts stay null, and
    ``n_chars``, where there is such a column, is counted anew for texts that were cut.
    """
    cut = remove_repeats(docs, min_bytes, min_words).where(F.size("removed") > 0)
    cut = cut.select(
        F.col("doc_id").alias("_row_id"), F.col("text_key").alias("_row_text"),
        whole_characters(F.col("kept")).alias("_kept"),
    ).dropDuplicates(["_row_id", "_row_text"])
    text_key = F.xxhash64(F.coalesce(F.col("text"), F.lit("")))
    joined = docs.join(cut, docs["doc_id"].eqNullSafe(cut["_row_id"]) & (text_key == cut["_row_text"]), "left")
    new = {"text": F.coalesce("_kept", "text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("_kept").isNotNull(), F.length("_kept")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return joined.select(*[new[c].alias(c) if c in new else docs[c] for c in docs.columns])
