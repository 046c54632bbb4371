"""Near-duplicate texts against all pairs, compared by a plain alignment of their words."""

from __future__ import annotations

import collections
import difflib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm import order_minhash
from tests.conftest import data_dir


def plain_common(a, b):
    """Length of the longest common subsequence, by the textbook table."""
    row = [0] * (len(b) + 1)
    for x in a:
        above, row = row, [0]
        for j, y in enumerate(b):
            row.append(above[j] + 1 if x == y else max(row[j], above[j + 1]))
    return row[-1]


def similar(a, b):
    common = plain_common(a, b)
    return common >= 0.8 * (len(a) + len(b) - common) - 1e-6


def words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(0, 6), max_size=40), st.lists(st.tuples(st.integers(0, 39), st.integers(0, 3), st.integers(0, 6)), max_size=8))
def test_alignment_is_exact(a, edits):
    b = list(a)
    for at, kind, word in edits:
        b[at:at + (kind > 0)] = [word] * (kind < 3)
    got = order_minhash.aligned(np.array(a, np.uint32), np.array(b, np.uint32), 0.8)
    assert got == similar(a, b)


def versions(draw, n, edits, length=120, vocabulary=5000):
    base = [f"w{draw.randrange(vocabulary)}" for _ in range(length)]
    for _ in range(n):
        text = list(base)
        for _ in range(draw.randrange(edits + 1)):
            at = draw.randrange(len(text))
            text[at:at + draw.randrange(2)] = [f"e{draw.randrange(10**6)}"] * draw.randrange(2)
        yield " ".join(text)


def classes_of_all_pairs(texts):
    root = list(range(len(texts)))
    for i, a in enumerate(texts):
        for j in range(i):
            if root[i] != root[j] and ((a or "") == (texts[j] or "") or words(a) and similar(words(a), words(texts[j]))):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    return root


@pytest.mark.parametrize("group", [2000, 7])
def test_classes_match_all_pairs(spark, monkeypatch, group):
    monkeypatch.setattr(order_minhash, "_GROUP", group)  # small groups are dealt into blocks like very large ones
    draw = random.Random(2)
    texts = [None, "", "...", "one two", "One, two!", *(t for _ in range(4) for t in versions(draw, 14, 12))]
    root = classes_of_all_pairs(texts)
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, copy string, doc string").repartition(3)
    got = {r.doc_id: r for r in order_minhash.near_duplicates(docs).collect()}
    assert [got[i].class_id for i in range(len(texts))] == [root.index(r) for r in root]
    assert {i for i in got if got[i].kept} == {root.index(r) for r in root}
    kept = order_minhash.keep_one(docs)
    assert kept.columns == docs.columns and {(r["copy"], r.doc) for r in kept.collect()} == {("x", "y")}
    assert {(texts[r.doc_id] or "") for r in kept.collect()} == {(texts[root.index(r)] or "") for r in root}
    assert kept.count() == len(set(root)) and order_minhash.keep_one(docs.limit(0)).count() == 0


def test_one_row_stays_whatever_the_ids(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(None, text), (None, text + " more"), (None, text), (7, "other"), (7, "other"), (7, "other"), (9, "Other"), (None, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = order_minhash.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert collections.Counter(r.class_id for r in found if r.kept) == {None: 2, 7: 1}
    assert order_minhash.keep_one(docs).count() == 3


def test_near_copies_of_real_documents_are_found(spark):
    """Of the document pairs with nine in ten words alike in order, found by an independent matcher, at least 90% share a class."""
    docs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet")).select("doc_id", "text")
    texts = {r.doc_id: words(r.text) for r in docs.collect()}
    holders = collections.defaultdict(set)
    for i, w in texts.items():
        for at in range(len(w) - 3):
            holders[tuple(w[at:at + 4])].add(i)
    met = collections.Counter((a, b) for ids in holders.values() if len(ids) < 60 for a in ids for b in ids if a < b)
    found = {r.doc_id: r.class_id for r in order_minhash.near_duplicates(docs).collect()}
    near = [(a, b) for (a, b), n in met.items() if n > 0.1 * max(len(texts[a]), len(texts[b])) and len(texts[a]) < 3000 and
            sum(m.size for m in difflib.SequenceMatcher(None, texts[a], texts[b], False).get_matching_blocks()) >= 0.9 * max(len(texts[a]), len(texts[b]))]
    hits = sum(found[a] == found[b] for a, b in near)
    assert len(near) > 20 and hits >= 0.95 * len(near)
    size = collections.Counter(found.values())
    alone = [i for i in texts if not any(i in pair for pair in met)]
    assert all(size[found[i]] == 1 for i in alone if len(texts[i]) > 10)
