"""The manifest and its proofs against a plain version of the tree, on rows made up for the test."""

from __future__ import annotations

import itertools
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import merkle

SIZES = {None: 1, "": 2, "B": 17, "a": 300, "é": 16, **{f"s{i}": 1 for i in range(20)}}


def h(text):
    return sha256(text.encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain_tree(leaves):
    """The root, and for each leaf the other digests of its runs from the bottom up."""
    proofs, under, level = [""] * len(leaves), [[i] for i in range(len(leaves))], leaves
    while len(level) > 1:
        runs = [range(i, min(i + 16, len(level))) for i in range(0, len(level), 16)]
        for run, node in ((run, node) for run in runs for node in run):
            for leaf in under[node]:
                proofs[leaf] += "".join(level[other] for other in run if other != node)
        level, under = [h("".join(level[i] for i in run)) for run in runs], [sum((under[i] for i in run), []) for run in runs]
    return level[0], proofs


def plain(rows):
    groups = {s: sorted((r for r in rows if r[1] == s), key=lambda r: r[0]) for s in SIZES}
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([h("".join(map(field, r[:5]))) for r in groups[s]]) for s in order}
    root, tops = plain_tree([trees[s][0] for s in order])
    return {r[0]: (h("".join(map(field, r[:5]))), trees[s][0], root, proof + top)
            for s, top in zip(order, tops) for r, proof in zip(groups[s], trees[s][1])}


@pytest.fixture(scope="module")
def rows():
    ids = itertools.count(10)
    return [(next(ids) * 7919 % 10007, s, "en" if i % 3 else None, i, ["Text", "", None, "ÄB"][i % 4], "x") for s, n in SIZES.items() for i in range(n)]


@pytest.mark.parametrize("block, wanted", [(1024, None), (32, None), (5, None), (64, "doc_id % 7 = 0")])
def test_equals_the_plain_tree(spark, rows, block, wanted):
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string, tree string").repartition(7)
    docs = docs.withColumn("copy", F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text")))
    found = merkle.prove(merkle.build(docs, received={"text": "copy"}), wanted, block).collect()
    want = plain(rows)
    assert sorted(r.doc_id for r in found) == sorted(i for i in want if wanted is None or i % 7 == 0)
    texts = {r[0]: r[4] for r in rows}
    for r in found:
        assert (r.leaf, r.subroot, r.root, r.proof) == want[r.doc_id]
        same = r.doc_id % 2 or (texts[r.doc_id] or "") == (texts[r.doc_id] or "").lower()
        assert r.verified == bool(same) == (r.folded_root == r.root)


def test_odd_tables(spark):
    schema = "doc_id long, source string, lang string, n_chars int, text string"
    assert merkle.prove(merkle.build(spark.createDataFrame([], schema))).count() == 0
    one = merkle.prove(merkle.build(spark.createDataFrame([(1, "a", None, None, None)], schema))).first()
    assert one.leaf == one.subroot == one.root == one.folded_root == h("1:11:a---") and one.proof == "" and one.verified
    twice = spark.createDataFrame([(None, None, None, 1, "t")] * 3 + [(4, None, None, 1, "t" * 100_000)], schema)
    found = merkle.prove(merkle.build(twice)).collect()
    assert len(found) == 4 and all(r.verified for r in found) and len({r.root for r in found}) == 1


def test_a_whole_run_needs_nothing_from_its_own_level():
    below, above = merkle.missing(np.arange(16, 32), 40)
    assert below.tolist() == [] and above.tolist() == [0, 2]
    assert [m.tolist() for m in merkle.missing(np.array([0, 39]), 40)] == [[*range(1, 16), *range(32, 39)], [1]]
