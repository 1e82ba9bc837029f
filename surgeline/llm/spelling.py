"""Spelling variants: words one letter apart, found by sorting the rotations of all words.

A word gets an end mark and is written in every rotation, as in a permuterm index. For a letter in
the middle, the rotation that starts behind it reads: what follows the letter, the end mark, what
precedes it, and last the letter itself. Words that agree on all but that last letter differ by one
replaced letter; a word whose whole rotation is the part before it lacks the letter. So near words
stand next to each other once rotations are sorted, and one scan finds them.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64

from surgeline.llm.rows import stored

LETTERS = "A-Za-zÀ-ÿ"
END = "$"
#: Longer rotations are compared by 128 bits of hash, so that a word of a million letters stays small.
LONGEST_SPELLED_OUT = 64
#: What a row of the rotation table is: a whole word, a word without one letter, or the same where the next
#: letter is equal. Leaving out either of two equal letters gives the same word; only the last one counts.
WHOLE, SKIPPED, SKIPPED_REPEAT = 0, 1, 2
_ROWS = 1 << 17


def word_counts(docs: DataFrame, min_chars: int = 7, min_count: int = 2) -> DataFrame:
    """``word`` and ``n``: runs of letters in all texts, A-Z in lower case, and how often they occur.

    Runs shorter than ``min_chars`` and words that occur less than ``min_count`` times are left out.
    Null texts hold no words.
    """
    run = re.compile(f"[{LETTERS}]{{{min_chars},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()

        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

        for text in (text for batch in batches for text in batch.column(0)):
            # bytes.lower() changes A-Z only
            seen.update(run.findall(text.as_py().lower().decode("utf-8", "replace")))
            if len(seen) >= _ROWS:
                yield table()
                seen.clear()
        yield table()

    texts = docs.select(F.col("text").cast("binary").alias("text")).where("text is not null")
    counted = texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= min_count)


def _rotations(word: str) -> Iterator[tuple[str, int]]:
    """What identifies each rotation of ``word``, and each rotation without the letter at its end."""
    n = len(word)
    if n >= LONGEST_SPELLED_OUT:
        before, after = [xxh3_64(END).intdigest()], [xxh3_64(END).intdigest()]
        for letters, digests in ((word, before), (reversed(word), after)):
            running = xxh3_64(END)
            for letter in letters:
                running.update(letter)
                digests.append(running.intdigest())

    def key(start: int, end: int) -> str:
        if n - start + 1 + end > LONGEST_SPELLED_OUT:
            return f"{after[n - start]:016x}{before[end]:016x}"
        return word[start:] + END + word[:end]

    for i in range(n):
        yield key(i, i), WHOLE
        yield key(i + 1, i), SKIPPED_REPEAT if word[i : i + 1] == word[i + 1 : i + 2] else SKIPPED
    yield key(n, n), WHOLE


def _rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys, ids, kinds = [], [], []

    def table() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(ids, pa.int64()), pa.array(kinds, pa.int8())], ["key", "id", "kind"])

    for batch in batches:
        for id, word in zip(batch.column("id").to_pylist(), batch.column("word").to_pylist()):
            for key, kind in _rotations(word):
                keys.append(key)
                ids.append(id)
                kinds.append(kind)
                if len(keys) == _ROWS:
                    yield table()
                    keys, ids, kinds = [], [], []
    if keys:
        yield table()


def _neighbours(rows: pa.Table, first: np.ndarray) -> pa.RecordBatch:
    """How many near words each word has within its group, and the smallest id among them.

    ``first`` holds where groups start; a group has at most one whole word and one repeat, and these
    two are no neighbours by this letter.
    """
    ids, kinds = rows["id"].to_numpy(), rows["kind"].to_numpy()
    sizes = np.diff(first, append=len(ids))
    group = np.repeat(np.arange(len(first)), sizes)
    apart = {}
    for kind in (WHOLE, SKIPPED_REPEAT):
        apart[kind] = np.full(len(first), -1)
        apart[kind][group[kinds == kind]] = ids[kinds == kind]
    other = np.where(kinds == WHOLE, apart[SKIPPED_REPEAT][group], np.where(kinds == SKIPPED_REPEAT, apart[WHOLE][group], -1))
    n = sizes[group] - 1 - (other >= 0)
    best = ids[first][group]
    for step in (1, 2):
        following = ids[np.minimum(first + step, len(ids) - 1)][group]
        best = np.where((best == ids) | (best == other), following, best)
    near = n > 0
    return pa.RecordBatch.from_arrays([pa.array(ids[near]), pa.array(n[near]), pa.array(best[near])], ["id", "n_near", "best"])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbours out of rotations sorted by key and id. Only the group at a batch's end is kept for the next."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, rows]).combine_chunks() if held else rows
        if not rows.num_rows:
            continue
        keys = rows["key"]
        first = np.flatnonzero(np.append(True, pc.not_equal(keys[1:], keys[:-1]).to_numpy()))
        held = rows.slice(first[-1])
        if len(first) > 1:
            yield _neighbours(rows.slice(0, first[-1]), first[:-1])
    if held:
        yield _neighbours(held, np.array([0]))


def near_words(words: DataFrame) -> DataFrame:
    """``id``, ``n_near`` and ``best`` for each of ``words`` (``id``, ``word``) that has near words.

    ``n_near`` counts the words that one inserted, deleted or replaced letter away; ``best`` is the
    smallest id among them.
    """
    rotations = words.select("id", "word").mapInArrow(_rotate, "key string, id long, kind byte")
    sorted_keys = rotations.repartition("key").sortWithinPartitions("key", "id")
    found = sorted_keys.mapInArrow(_scan, "id long, n_near long, best long")
    return found.groupBy("id").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def _roots(forms: DataFrame, hops: float) -> DataFrame:
    """``id`` and ``root``, where the chain of forms that starts at ``id`` ends; chains have at most ``hops`` links."""
    links = forms.select("id", F.col("best").alias("root"))
    for _ in range(math.ceil(math.log2(max(hops, 1))) + 1):
        ahead = links.select(F.col("id").alias("root"), F.col("root").alias("further"))
        links = links.join(ahead, "root", "left").select("id", F.coalesce("further", "root").alias("root"))
    return links


def spelling_variants(docs: DataFrame, min_chars: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Every word of the texts with its near words and the more frequent word that it is a variant of.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for the words of :func:`word_counts`. ``form`` is
    the most frequent near word (the first in code-point order, if several are), if it occurs at least ``ratio``
    times as often as the word, else null. ``root`` is where following forms ends.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1, or forms could lead in a circle")
    counted = word_counts(docs, min_chars, min_count).orderBy(F.desc("n"), "word")
    # the smaller of two ids belongs to the more frequent word, then to the first in order
    words = stored(counted.select(F.monotonically_increasing_id().alias("id"), "word", "n"), "words")
    near = stored(near_words(words), "near_words")
    most = words.agg(F.max("n")).first()[0] or 1
    named = words.select(F.col("id").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    forms = stored(
        near.join(words.select("id", "n"), "id").join(named, "best").where(F.col("form_n") >= ratio * F.col("n"))
        .select("id", "best", "form", "form_n"),
        "forms",
    )
    ends = _roots(forms, math.log(most, ratio)).join(words.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root")
    found = words.join(near.select("id", "n_near"), "id", "left").join(forms.drop("best"), "id", "left").join(ends.drop("root"), "id", "left")
    return found.select(
        "word", "form", F.coalesce("root_word", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"
    )
