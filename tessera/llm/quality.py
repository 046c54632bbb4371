"""Choosing good documents by importance resampling.

Two generative models of hashed words and word pairs, one of the whole collection and one of documents
known to be good, give every document an importance weight: the ratio of its probabilities under
the two.  Adding Gumbel noise to the log weights and taking the k largest draws k documents
without replacement, in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.arrays import chunks, words
from tessera.operators.keys import materialize

_BITS = 13


def grams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and word pairs of whole texts, and how many each text has.

    A word that follows itself gives the same pair whatever the word is, so that repetition shows.
    """
    word, counts = words(texts, signs=True)
    shift = np.uint64(64 - _BITS)
    pair = word[:-1] * np.uint64(0x9E3779B97F4A7C15) + word[1:]
    pair = np.where(word[:-1] == word[1:], np.uint64(1), pair) * np.uint64(0xD6E8FEB86659FD93)
    owner = np.repeat(np.arange(len(texts)), counts)
    inside = owner[:-1] == owner[1:]
    places = np.concatenate([word >> shift, pair[inside] >> shift]).astype(np.int64)
    return places, np.concatenate([owner, owner[:-1][inside]])


class Model:
    """Log ratio of the two models for every hashed word and pair."""

    def __init__(self, raw: np.ndarray, target: np.ndarray):
        """Counts in the whole collection and in good documents; half a count is added to each."""
        self.ratio = np.log((target + 0.5) / (target + 0.5).sum()) - np.log((raw + 0.5) / (raw + 0.5).sum())

    def log_weights(self, texts: Sequence[str]) -> np.ndarray:
        places, owner = grams(texts)
        return np.bincount(owner, self.ratio[places], minlength=len(texts))


def train(docs: DataFrame, labels: DataFrame, max_good: int = 20_000) -> Model | None:
    """Count words and pairs in all documents, and in at most ``max_good`` documents that ``labels`` calls good.

    ``labels`` has ``doc_id`` and ``good`` (boolean; null rows are left out).  Beyond the limit, the rows with
    the smallest hashes are taken; their ids are the only ones that are broadcast.  None if no document is good.
    """
    good = labels.where("good").select("doc_id").where("doc_id is not null").distinct().orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(max_good).withColumn("good", F.lit(True))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 << _BITS), np.int64)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            marked = np.array([bool(g) for g in batch.column("good").to_pylist()])
            for a, b in chunks(texts):
                places, owner = grams(texts[a:b])
                total[0] += np.bincount(places, minlength=1 << _BITS)
                total[1] += np.bincount(places[marked[a:b][owner]], minlength=1 << _BITS)
        some = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[0][some]), pa.array(total[1][some])],
                                         names=["place", "raw", "target"])

    counts = docs.select("doc_id", "text").join(F.broadcast(good), "doc_id", "left").select("text", "good").mapInArrow(
        run, "place long, raw long, target long").groupBy("place").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
    total = np.zeros((2, 1 << _BITS))
    for place, raw, target in counts.collect():  # one row for each place of the hash
        total[:, place] = raw, target
    return Model(*total) if total[1].any() else None


def weigh(docs: DataFrame, model: Model | None, keep_text: bool = True) -> DataFrame:
    """Add ``log_weight`` to every row: 0 for a null or wordless text, or without a model.

    A column of the input with that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c != "log_weight" and (keep_text or c != "text")]
    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField("log_weight", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            weights = np.concatenate([np.zeros(0), *(
                model.log_weights(texts[a:b]) if model else np.zeros(b - a) for a, b in chunks(texts))])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(weights)],
                                             names=[*kept, "log_weight"])

    return docs.mapInArrow(run, schema)


def count_good(weighed: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> int:
    """How many rows weigh as much as good documents do.

    The line is drawn where it best parts good from bad among at most ``max_rows`` labelled documents
    (half way between the two next to it); without bad ones every row counts.
    """
    known = labels.where("good is not null and doc_id is not null").groupBy("doc_id").agg(F.max("good").alias("good")).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = weighed.join(F.broadcast(known), "doc_id").orderBy(F.xxhash64("doc_id")).limit(max_rows).select("log_weight", "good").collect()
    if all(r["good"] for r in rows):
        return weighed.count()
    weight = np.array([r["log_weight"] for r in rows])
    good = np.array([r["good"] for r in rows])
    order = np.argsort(weight, kind="stable")
    weight, good = np.r_[-np.inf, weight[order], np.inf], good[order]
    # Errors of a line before each row in order: good ones below it and bad ones above it.
    errors = np.r_[0, np.cumsum(good)] + (~good).sum() - np.r_[0, np.cumsum(~good)]
    at = int(errors.argmin())
    low, high = weight[at], weight[at + 1]
    line = high if np.isinf(low) else low if np.isinf(high) else (low + high) / 2
    return weighed.where(F.col("log_weight") >= F.lit(float(line))).count()


def draw_key(seed: int = 0) -> Column:
    """Log weight plus Gumbel noise; the noise follows from row and seed, so a repeated task draws the same."""
    uniform = (F.pmod(F.xxhash64("doc_id", "log_weight", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return F.col("log_weight") - F.log(-F.log(uniform))


def draw_line(weighed: DataFrame, k: int, seed: int = 0) -> float:
    """The lowest key of the ``k`` drawn rows.  Only rows with equal keys, which are repeated rows, are drawn together."""
    n = weighed.count()
    if k >= n:
        return -float("inf")
    if k <= 0:
        return float("inf")
    keys = weighed.select(draw_key(seed).alias("key"))
    # Quantiles good to one row in 100,000 enclose the line; the few keys between them are looked at one by one.
    edge = 3e-5
    low, high = keys.agg(F.percentile_approx("key", [max(0.0, 1 - k / n - edge), min(1.0, 1 - k / n + edge)], 100_000)).first()[0]
    above = keys.where(F.col("key") > high).count()
    return keys.where((F.col("key") >= low) & (F.col("key") <= high)).orderBy(F.desc("key")).limit(k - above).agg(F.min("key")).first()[0]


def select_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``log_weight``, ``draw`` (the key) and ``selected`` to all rows of ``docs`` (``doc_id``, ``text`` and more).

    As many rows are drawn as weigh like good documents, so nearly all good documents stay.
    Empty tables give no rows; without good labels every row is selected.
    """
    model = train(docs, labels)
    weights = materialize(weigh(docs.select("doc_id", "text"), model, keep_text=False), "weights")
    line = draw_line(weights, count_good(weights, labels))
    kept = [c for c in docs.columns if c not in ("log_weight", "draw", "selected")]
    return weigh(docs.select(*kept), model).withColumn("draw", draw_key()).withColumn("selected", F.col("draw") >= line)
