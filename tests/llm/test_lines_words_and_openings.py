"""Shared lines, spelling variants and conversation openings against brute force, on small invented tables."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from surgeline.llm import prefix_tree as openings
from surgeline.llm.lines import drop_shared_lines
from surgeline.llm.prefix_tree import prefix_tree
from surgeline.llm.spelling import spelling_variants

DOCS = "doc_id long, text string, line string, key string, n long, lines string, dropped string"
TURNS = "conv_id long, turn long, role string, text string, depth string, h1 string, chars string"


def table(spark, rows, schema):
    """``rows`` with nulls in the columns that no operator asked for."""
    return spark.createDataFrame([tuple(r) + (None,) * (schema.count(",") + 1 - len(r)) for r in rows], schema)


def without_shared_lines(rows, min_chars, min_docs):
    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\f\r"))

    def rank(doc_id):
        return (doc_id is None, doc_id or 0)

    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(rank(doc_id))
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [s for s in lines if len(key(s)) < min_chars or len(holders[key(s)]) < min_docs or min(holders[key(s)]) == rank(doc_id)]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


@pytest.mark.parametrize("min_docs", [2, 4])
def test_shared_lines(spark, min_docs):
    rnd = random.Random(5)
    stock = [f"line number {i} of the stock" for i in range(12)] + ["short", "", " ", "Ünïcode É line", "ünïcode É line"]
    rows = [(i, "\n".join(rnd.choice(stock) for _ in range(rnd.randrange(9)))) for i in range(40)]
    rows += [(i, "In every document\nonly here %d" % i) for i in range(40, 90)]
    rows += [
        (90, None), (91, ""), (92, "\n\n"), (93, "  IN EVERY document\r"), (93, "  IN EVERY document\r"), (93, "other text of one id"),
        (None, "in every document\nonly without an id"), (None, "only without an id"), (94, "\n".join(f"{i} bottles on the wall" for i in range(20_000))),
        (95, "7 bottles on the wall\n7 BOTTLES on the wall\x0b\nlast"),
    ]
    found = drop_shared_lines(table(spark, rows, DOCS), min_chars=10, min_docs=min_docs).collect()
    assert Counter(map(tuple, found)) == Counter(without_shared_lines(rows, 10, min_docs))
    assert drop_shared_lines(table(spark, [], DOCS)).collect() == []


def one_letter_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a != b and (a[i:] == b[i + 1 :] or (len(a) == len(b) and a[i + 1 :] == b[i + 1 :]))


def plain_variants(counts, ratio):
    forms, near = {}, {}
    for word, n in counts.items():
        found = [v for v in counts if one_letter_apart(word, v)]
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        forms[word], near[word] = best if best and counts[best] >= ratio * n else None, len(found)
    out = set()
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        out.add((word, forms[word], root, n, near[word], counts.get(forms[word])))
    return out


def test_spelling_variants(spark):
    rnd = random.Random(2)
    words = {"".join(rnd.choice("abé") for _ in range(rnd.randint(3, 6))) for _ in range(150)}
    counts = {w: rnd.choice([2, 2, 3, 9, 40, 200]) for w in words} | {"once": 1, "ab": 50}
    long = "x" * 30 + "yz" * 17  # rotations of 64 letters are spelled out, longer ones hashed
    counts |= {long[:63]: 2, long[:64]: 30, long: 2, long[:40] + long[41:]: 20, long[:40] + "é" + long[41:]: 20, long + "z": 400}
    spelled = [w.replace("a", "A") if i % 2 else w for w, n in counts.items() for i in range(n)]
    rnd.shuffle(spelled)
    texts = [" ".join(spelled[i : i + 50]) for i in range(0, len(spelled), 50)] + [None, "", "12 3-4"]
    found = spelling_variants(table(spark, enumerate(texts), DOCS), min_chars=3, min_count=2, ratio=4).collect()
    expected = plain_variants({w: n for w, n in counts.items() if len(w) >= 3 and n >= 2}, ratio=4)
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
    assert any(form != root for _, form, root, *_ in expected if form)
    assert spelling_variants(table(spark, [], DOCS)).collect() == []


def test_very_long_words(spark):
    long = "ab" * 50_000
    found = spelling_variants(table(spark, [(0, f"{long} {long}"), (1, f"{long}é " * 30)], DOCS)).collect()
    assert {(len(r["word"]), len(r["root"]), r["n"], r["n_near"]) for r in found} == {(100_000, 100_001, 2, 1), (100_001, 100_001, 30, 1)}


def plain_tree(conversations):
    """``conversations``: id -> list of (role, text)."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        ends[tuple(turns)].append(conv)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    leaves, saved, out = Counter(), Counter(), set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        if node:
            children[node[:-1]].append(node)
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
        ids = ",".join(map(str, sorted(ends[node])))
        parent = min(members[node[:-1]]) if node else None
        out.add((min(members[node]), len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node],
                 hashlib.sha256(ids.encode()).hexdigest()))
    return out


def test_prefix_tree(spark, monkeypatch):
    monkeypatch.setattr(openings, "_BLOCK", 16)
    rnd = random.Random(4)
    said = [("user", "hello"), ("user", "héllo you"), ("assistant", "yes"), ("assistant", "")]  # invented turns
    conversations = {c: [rnd.choice(said) for _ in range(rnd.randrange(1, 6))] for c in range(-3, 300)}
    conversations |= {c: said[:2] for c in range(5000, 5400)}
    conversations |= {1 << 40: said * 30, (1 << 40) + 1: said * 30 + said[:1], 7000: said[:1] * 65}
    rows = [(c, i if i else None, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    rows = [(c, i, r, t or None) for c, i, r, t in rows] + [(None, 0, "user", "in no conversation")]
    rnd.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in [*conversations, 8000, 8001, 8001, None]], "conv_id long")
    found = prefix_tree(table(spark, rows, TURNS), conversations=ids).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == plain_tree(conversations | {8000: [], 8001: []})


def test_repeated_and_missing_turns(spark):
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (2, 0, "user", "a"), (3, None, None, None)]
    found = prefix_tree(table(spark, rows, TURNS)).collect()
    assert set(map(tuple, found)) == plain_tree({1: [("user", "a")] * 2, 2: [("user", "a")], 3: [("", "")]})
    assert prefix_tree(table(spark, [], TURNS)).collect() == []
