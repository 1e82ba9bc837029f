"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees.

A fingerprint takes 64 majority votes over the hashes of a text's word shingles, so texts that
differ in little have fingerprints that differ in few bits. Two fingerprints within the radius
agree in at least two of ``radius + 2`` bit blocks; each pair of blocks names a shard, and every
fingerprint goes to the shard of each pair. In a shard, a BK-tree keeps children by their
Hamming distance to the parent, and a search follows only the edges within the radius. A
crowded shard is cut into parts of bounded size, and each part's tree is sent to all other
parts of that shard and to no one else.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from surgeline.llm.components import connected_components
from surgeline.llm.rows import ROW_KEY, keyed, stored
from surgeline.llm.runs import sorted_runs


def fingerprint(text: bytes, shingle: int) -> int:
    """The fingerprint of one text: zero without words, of the whole word sequence if it is shorter than a shingle."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    hashes = np.array(
        [xxh64_intdigest(joined[s : e - 1], 42) for s, e in zip(starts, ends[size - 1 :])], dtype="<u8"
    )
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        votes += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes)).view("<i8")[0])


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([fingerprint(t.as_py(), shingle) for t in batch.column("bytes")], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), found], ["doc_id", "text_key", "bits"]
            )

    return run


def bk_links(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the index of the first one it is linked to, directly or through others.

    Builds the BK-tree of ``prints`` and sends all searches down it together: a node sees only
    the searches whose distance to its parent is within ``radius`` of its own edge.
    """
    root = np.arange(len(prints))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    everyone = np.arange(len(prints))
    stack = [(everyone, everyone)]
    while stack:
        members, searches = stack.pop()
        node, members = members[0], members[1:]
        distance = np.bitwise_count(prints[searches] ^ prints[node]).astype(np.int64)
        for i in searches[distance <= radius]:
            a, b = find(node), find(i)
            root[max(a, b)] = min(a, b)
        if len(members):
            edge = np.bitwise_count(prints[members] ^ prints[node])
            for k in np.unique(edge):
                near = searches[np.abs(distance - int(k)) <= radius]
                if len(near):
                    stack.append((members[edge == k], near))
    return np.array([find(i) for i in range(len(prints))])


def _shard_links(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_runs(batches, "shard", least=2):
            prints = np.unique(group.column("bits").to_numpy())
            root = bk_links(prints.view(np.uint64), radius)
            linked = root != np.arange(len(prints))
            if linked.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(prints[linked]), pa.array(prints[root[linked]])], ["a", "b"]
                )

    return run


def _shards(prints: DataFrame, radius: int, tree_size: int) -> DataFrame:
    """``bits`` once for each shard it belongs to, and in a crowded shard once for each pair of parts."""
    edges = np.linspace(0, 64, radius + 3).astype(int)
    masks = [((1 << int(hi)) - (1 << int(lo))) for lo, hi in zip(edges, edges[1:])]
    signed = [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(masks, 2))]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])
    members = prints.select("bits", F.explode(keys).alias("key"))
    crowded = members.groupBy("key").count().where(F.col("count") > tree_size)
    parts = F.coalesce(F.ceil(F.col("count") / tree_size), F.lit(1))
    own = F.pmod(F.xxhash64("bits"), F.col("parts"))
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.xxhash64("key", F.least(other, own), F.greatest(other, own)),
    )
    return members.join(crowded, "key", "left").withColumn("parts", parts).select("bits", F.explode(pairs).alias("shard"))


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3, tree_size: int = 20_000) -> DataFrame:
    """The near-duplicate group of every row: ``doc_id``, ``text_key``, ``bits``, ``root`` and ``component_id``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Fingerprints link at
    ``radius`` or fewer differing bits; ``root`` is the smallest fingerprint reachable over
    links and ``component_id`` the smallest ``doc_id``. Texts without words, null ones included, share the fingerprint zero and so form
    one group. Rows without an id belong to groups like any other but never name one, unless a
    group has nothing else: then its ``component_id`` is null. An empty table gives no rows.
    """
    rows = stored(
        keyed(docs).mapInArrow(_fingerprints(shingle), docs.select("doc_id").schema.add("text_key", "long").add("bits", "long")),
        "fingerprints",
    )
    prints = rows.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    edges = (
        _shards(prints, radius, tree_size)
        .repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(_shard_links(radius), "a long, b long")
    )
    roots = connected_components(edges)
    grouped = prints.join(roots, prints["bits"] == roots["node"], "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("root")
    )
    names = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(names, "root").select("bits", "root", "component_id")
    return rows.join(named, "bits").select(*ROW_KEY, "bits", "root", "component_id")


def one_per_group(groups: DataFrame) -> DataFrame:
    """The row key that stays of each group of :func:`near_duplicates`: its smallest ``doc_id``, then text hash."""
    order = F.struct(F.col("doc_id").isNull().alias("last"), *ROW_KEY)
    return groups.groupBy("root").agg(F.min(order).alias("kept")).select(*[f"kept.{c}" for c in ROW_KEY])
