"""Importance resampling against a plain version of its definition, on rows made up for the test."""

from __future__ import annotations

import collections
import hashlib
import math
import re
import zlib

import pyarrow as pa
import pytest

from tessera.llm import target_resampling as dsir

TARGET = ["The harbour opens at dawn", None, "the Harbour closes, the dawn ends"]
TEXTS = [None, "", "...", "the harbour at dawn", "THE  Harbour_at é中 dawn", "x" * 50_000, "invoice 12 total 12 " * 9000,
         *(f"the harbour word{i % 7} closes at dawn {'pay now ' * (i % 5)}" for i in range(60)), "same text here", "same text here"]


def plain_features(text, longest):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return [" ".join(found[i:i + n]) for n in range(1, longest + 1) for i in range(len(found) - n + 1)], len(found)


def plain(rows, target, percent, longest, buckets, least, seed):
    place = lambda f: zlib.crc32(f.encode()) % buckets
    raw = collections.Counter(place(f) for _, t in rows for f in plain_features(t, longest)[0])
    good = collections.Counter(place(f) for t in target for f in plain_features(t, longest)[0])
    s, t = sum(raw.values()) + buckets, sum(good.values()) + buckets
    gain = [math.floor(1000 * math.log((good[b] + 1) * s / ((raw[b] + 1) * t))) for b in range(buckets)]
    out, fit = {}, []
    for i, text in rows:
        found, n_words = plain_features(text, longest)
        weight = sum(gain[place(f)] for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[i] = [len(found), weight, score, None]
        if n_words >= least:
            fit.append((-score, i))
    for rank, (_, i) in enumerate(sorted(fit)[:percent * len(fit) // 100], 1):
        out[i][3] = rank
    return out


@pytest.mark.parametrize("longest, percent, least", [(1, 10, 5), (3, 50, 1), (2, 100, 0), (1, 1, 20)])
def test_equals_the_definition(spark, longest, percent, least):
    rows = list(enumerate(TEXTS))
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in rows], "doc_id long, text string, score string, n_words int").repartition(5)
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    found = dsir.resample(docs, target, percent, longest, 97, least, seed=5).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in found} == plain(rows, TARGET, percent, longest, 97, least, 5)


def test_no_rows_and_rows_without_an_id(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, "a b")], "doc_id long, text string")
    found = dsir.resample(docs, docs.limit(0), percent=70, least_words=0).collect()
    assert sorted(r["rank"] or 0 for r in found) == [0, 1, 2]
    assert dsir.resample(docs.limit(0), docs).count() == 0


def test_large_batches_are_cut_between_texts(monkeypatch):
    monkeypatch.setattr(dsir, "_PART_BYTES", 10)
    texts = pa.array(["aaaa", None, "b" * 30, "", "cc", "dd"])
    assert [p.to_pylist() for p in dsir._parts(texts)] == [["aaaa", None], ["b" * 30], ["", "cc", "dd"]]
