"""Text operators against brute force, on small tables with odd rows: nulls, empty, long and repeated texts."""

import hashlib
import random
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from surgeline.llm import contamination, language_model, mixing, quality, repeats, simhash
from surgeline.llm.components import connected_components

SCHEMA = "doc_id long, text string, source string, score string, bits string, kept string, words string, n_chars long"
LEXICON = [a + b for a in "ba ko ri tu né".split() for b in "lan mes tor vi xu sta".split()]


def prose(rnd, n):
    return " ".join(rnd.choice(LEXICON) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(3)
    out = [prose(rnd, n) for n in (1, 2, 30, 60, 90, 120, 200, 200, 400)]
    edited = out[6].split()
    edited[50] = "other"
    out += [out[6], " ".join(edited), out[5] + "\n" + out[4], "é" * 300, "ab" * 400, "", " \t\n", None, None, prose(rnd, 30_000)]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, "x", "x", "x", "x", 0) for i, t in enumerate(texts)]
    rows += [rows[8], (None, texts[8], None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_fingerprint(text, size):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    if not words:
        return 0
    n = min(size, len(words))
    hashes = [xxh64_intdigest(" ".join(words[i : i + n]), 42) for i in range(len(words) - n + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints, ids, radius):
    group = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= radius:
                    group[i] = group[j] = min(group[i], group[j])
    return [min((ids[j] for j in range(len(ids)) if group[j] == g and ids[j] is not None), default=None) for g in group]


def test_near_duplicates_match_all_pairs(docs):
    rows = docs.select("doc_id", "text").collect()
    prints = [plain_fingerprint(r.text, 3) for r in rows]
    want = Counter(zip([r.doc_id for r in rows], prints, smallest_reachable(prints, [r.doc_id for r in rows], 3)))
    for tree_size in (20_000, 2):
        found = simhash.near_duplicates(docs, tree_size=tree_size).collect()
        assert Counter((r.doc_id, r.bits % (1 << 64), r.component_id) for r in found) == want


def test_bk_links_match_all_pairs():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (400, 2), dtype=np.uint64)
    prints = np.unique(base[rng.integers(0, 40, 400)] ^ flips[:, 0] ^ flips[:, 1])
    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    root = simhash.bk_links(prints, 3)
    assert all(root[i] == root[j] for i, j in np.argwhere(near))
    # and no link between groups that are further apart
    assert all(near[root == r].any(0)[root != r].sum() == 0 for r in np.unique(root))


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 101)], "a long, b long")
    found = {r.node: r.root for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100}


@pytest.mark.parametrize("min_bytes", [60, 400])
def test_repeats_match_a_count_of_all_windows(docs, min_bytes):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.select("doc_id", "text").collect()]
    count = Counter(t[i : i + min_bytes] for _, t in rows for i in range(len(t) - min_bytes + 1))
    want = Counter()
    for doc_id, text in rows:
        gone = bytearray(len(text))
        for i in range(len(text) - min_bytes + 1):
            if count[text[i : i + min_bytes]] > 1:
                gone[i : i + min_bytes] = b"\1" * min_bytes
        kept = bytes(b for b, g in zip(text, gone) if not g)
        want[doc_id, len(text), len([r for r in bytes(gone).split(b"\0") if r]), hashlib.sha256(kept).hexdigest()] += 1
    found = repeats.remove_repeats(docs, min_bytes).collect()
    assert Counter((r.doc_id, r.n_bytes, len(r.removed), r.kept_sha256) for r in found) == want


def test_repeats_of_many_short_words_are_cut(spark):
    rnd = random.Random(8)
    word = lambda: "".join(rnd.choices("abcdefgh", k=5))
    own = lambda n: [word() for _ in range(n)]
    short, long, wide = own(50), own(51), ["x" * 90 + w for w in own(5)]
    assert len(" ".join(long)) < 400 < len(" ".join(wide))
    texts = [own(30) + passage + own(30) for passage in (short, short, long, long, wide, wide)] + [long]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    left = {r.doc_id: r.text.split() for r in repeats.without_repeats(docs, min_bytes=400, min_words=51).collect()}
    assert left[0] == texts[0] and left[1] == texts[1] and left[6] == []
    assert left[2] == texts[2][:30] + texts[2][-30:] and left[3] == texts[3][:30] + texts[3][-30:]
    assert not any(w in left[i] for i in (4, 5) for w in wide)


def test_common_anchors_give_the_same_repeats(docs):
    def covered(spans):
        return {(r.doc_id, r.text_key): {x for s in r.spans for x in range(s.start, s.end)} for r in spans.collect()}

    assert covered(repeats.repeated_spans(docs, 100, sorted_limit=1)) == covered(repeats.repeated_spans(docs, 100))


def test_leaks_are_found_also_when_edited(spark):
    rnd = random.Random(5)
    items = [prose(rnd, 40) for _ in range(5)]
    edited = [w if i % 7 else "changed" for i, w in enumerate(items[1].split())]
    texts = [
        prose(rnd, 300) + " " + items[0].upper() + " " + prose(rnd, 9000), prose(rnd, 80) + " " + " ".join(edited), prose(rnd, 500), None, "",
        " ".join(items[2].split()[:3]),
    ]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, *[items[3]] * 40])], "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(items), (7, None), (8, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contamination.benchmark_leaks(docs, bench).collect()}
    assert found == {(0, 0), (1, 1), *((i, 3) for i in range(6, 46))}
    assert contamination.benchmark_leaks(docs, bench.limit(0)).count() == 0


def test_many_copies_of_an_edited_item_are_found(spark):
    rnd = random.Random(9)
    items = [prose(rnd, 40) for _ in range(3)]
    edited = " ".join(w if i % 5 else "changed" for i, w in enumerate(items[0].split()))
    texts = [edited] * 40 + [f"{prose(rnd, 60)} {edited} {prose(rnd, 60)}" for _ in range(40)] + [prose(rnd, 200)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = contamination.benchmark_leaks(docs, spark.createDataFrame([*enumerate(items)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, 0) for i in range(80)}


def test_an_item_of_a_million_characters_is_found_by_its_parts(spark):
    rnd = random.Random(11)
    item, other = (" ".join("".join(rnd.choices("abcdefghij", k=7)) for _ in range(125_000)) for _ in range(2))
    texts = [item[500_000:512_000], f"{other[:5000]} {item[-8000:]}", other[:20_000], item, "a short item of its own"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(0, item), (1, texts[4])], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in contamination.benchmark_leaks(docs, bench).collect()}
    assert set(found) == {(0, 0), (1, 0), (3, 0), (4, 1)} and found[0, 0] > 0.99


def test_alignment_matches_the_plain_recurrence():
    rng = np.random.default_rng(2)
    pairs = [(rng.integers(2, 6, rng.integers(1, 12)), rng.integers(2, 6, rng.integers(1, 20))) for _ in range(30)]
    want = []
    for a, b in pairs:
        h = np.zeros((len(a) + 1, len(b) + 1), dtype=int)
        for i, x in enumerate(a, 1):
            for j, y in enumerate(b, 1):
                h[i, j] = max(0, h[i - 1, j - 1] + (2 if x == y else -1), h[i - 1, j] - 1, h[i, j - 1] - 1)
        want.append(h.max() / (2 * len(a)))
    as_words = [[x.astype(np.uint64) for x in side] for side in zip(*pairs)]
    assert np.allclose(contamination.align(*as_words), want)


def test_mix_meets_targets(docs):
    rows = mixing.mixed_words(docs, block_words=16).collect()
    assert len(rows) == docs.count() and all(0 <= r.taken <= 2 * r["size"] for r in rows)
    sources = {r.source: (r.source_size, r.target) for r in rows}
    assert sum(t for _, t in sources.values()) == pytest.approx(1.5 * sum(s for s, _ in sources.values()))
    for source, (_, target) in sources.items():
        assert abs(sum(r.taken for r in rows if r.source == source) - target) <= 2 * 16
    pieces = mixing.mixed_texts(docs, block_words=16)
    assert pieces.select(F.sum(F.regexp_count("text", F.lit(mixing.WORD)))).first()[0] == sum(r.taken for r in rows)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mixed_words(docs, block_words=16).collect()))


def test_permutation_takes_every_block_once(spark):
    for n in (1, 2, 7, 1000):
        found = spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n), F.lit(9)).alias("to")).collect()
        assert sorted(r.to for r in found) == list(range(n))


def test_quality_finds_spoilt_documents(spark):
    rnd = random.Random(7)
    good = [prose(rnd, rnd.randint(20, 400)) for _ in range(150)]
    # made up for the test: sound documents with one shouted passage
    bad = [t + " " + prose(rnd, 80).upper().replace(" ", "!! ") for t in good[:75]]
    rows = [(i, t, int(i < 150)) for i, t in enumerate(good + bad)]
    docs = spark.createDataFrame([*rows, (900, None, 1), (901, "", 0)], "doc_id long, text string, quality int")
    learn = docs.where("doc_id % 4 != 0 or doc_id >= 900")
    model = quality.train(docs, learn.select("doc_id", "quality"))
    scored = docs.where("doc_id % 4 = 0").select("quality", quality.quality_score(model, F.col("text")).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == r.quality for r in scored if r.score is not None]) > 0.95
    assert all(0 <= r.score <= 1 for r in scored)
    assert quality.train(docs, learn.where("quality = 1")) is None


def test_model_gradients(spark):
    rng = np.random.default_rng(0)
    bags = [rng.random((n, quality.FEATURES), dtype=np.float32) for n in (1, 3, 2)]
    y, weight = np.array([1.0, 0.0, 1.0]), np.ones(3)
    model = quality.fit(bags, y.astype(np.float32), weight.astype(np.float32), epochs=3)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    loss = lambda: -np.mean(np.log(np.where(y == 1, p := model.score(bags), 1 - p)))
    slopes = model.gradients(np.concatenate(bags).astype(np.float64), np.array([0, 1, 4]), y, weight)
    for name, at in (("attend", 2), ("value", (3, 4)), ("gate", (1, 1)), ("encode", (5, 6)), ("classify", 0)):
        before = model.weights[name][at]
        model.weights[name][at] = before + 1e-5
        up = loss()
        model.weights[name][at] = before - 1e-5
        assert slopes[name][at] == pytest.approx((up - loss()) / 2e-5, rel=1e-3, abs=1e-8)
        model.weights[name][at] = before


def test_language_model_scores(docs, nothing):
    rows = docs.select("doc_id", "text").collect()
    tokens = [[*(r.text or "").encode().lower().split(), b"\n"] for r in rows]
    count = Counter(w for t in tokens for w in t)
    total = sum(count.values())
    base = lambda t: sum(log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in t)
    found = language_model.score_texts(docs, docs).collect()
    assert sorted((r.n_tokens, r.n_known, round(r.base_score, 6)) for r in found) == sorted((len(t), len(t), round(base(t), 6)) for t in tokens)
    assert all(r.train_tokens == total and r.score < 0 for r in found)
    unlearned = language_model.score_texts(docs, nothing).collect()
    assert len(unlearned) == len(rows) and all(r.n_known == 0 for r in unlearned)


def test_the_end_is_known_among_many_frequent_words(spark, monkeypatch):
    monkeypatch.setattr(language_model, "KNOWN_WORDS", 2)
    found = language_model.score_texts(*[spark.createDataFrame([(1, "a b c " * 3)], "doc_id long, text string")] * 2).first()
    assert (found.n_tokens, found.n_known) == (10, 10)
    assert found.base_score == pytest.approx(9 * log10(3.1 / 10.5) + log10(1.1 / 10.5))


def test_unit_probabilities_add_up_and_learn():
    rng = np.random.default_rng(4)
    pairs = rng.integers(0, 50, (20, 20)) * (np.arange(20)[:, None] % 2 == np.arange(20) % 2)
    table = language_model.train_units(pairs)
    assert np.allclose((10**table).sum(1), 1)
    single = np.log10(pairs.sum(0) / pairs.sum())
    assert (pairs * table).sum() > (pairs * single).sum() + 0.2 * pairs.sum()


def test_empty_tables(nothing):
    assert simhash.near_duplicates(nothing).count() == 0
    assert repeats.remove_repeats(nothing).count() == 0
    assert repeats.without_repeats(nothing).count() == 0
    assert mixing.mixed_words(nothing).count() == 0
    assert mixing.mixed_texts(nothing).count() == 0
    assert contamination.benchmark_leaks(nothing, nothing.select(F.col("doc_id").alias("item_id"), "text")).count() == 0
