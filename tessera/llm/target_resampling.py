"""Drawing documents that read like a target collection, by importance resampling over hashed n-grams.

Every feature of a text (a run of consecutive words) falls into one of a fixed number of buckets.  A bucket's
gain says how much more often the target texts use it than the documents do.  A document weighs the mean gain
of its features; Gumbel noise on top makes the highest scores a draw by weight.

Words come from Arrow's kernels: texts are lower-cased, split, flattened and dictionary-encoded.  An n-gram is
a pair of a shorter n-gram and a word, both known by their dictionary index, so only distinct pairs are hashed.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.keys import dense_ids, materialize

BUCKETS = 10_000
#: What parts words: every ASCII sign that is neither a digit nor a lower-case letter.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_PART_BYTES = 4_000_000  # text that is split into words at once; a longer one stands alone


def _parts(texts: pa.Array) -> Iterator[pa.Array]:
    """Slices of an array of texts that hold about the same number of bytes."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + _PART_BYTES, side="right")))
        yield texts.slice(start, end - start)
        start = end


def words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The lower-cased words of all texts in order, and the index of each word's text.  A null text has none."""
    split = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), _BETWEEN)
    flat, owner = pc.list_flatten(split), pc.list_parent_indices(split)
    some = pc.greater(pc.binary_length(flat), 0)  # signs at either end of a text leave an empty word
    return pc.filter(flat, some), pc.filter(owner, some).to_numpy().astype(np.int64)


def features(texts: pa.Array, longest: int = 1, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all runs of 1 to ``longest`` words, the text of each in order, and the number of words of each text.

    A bucket is the CRC-32 of the run's UTF-8 bytes, its words joined by a space, modulo ``buckets``.
    """
    flat, owner = words(texts)
    coded = flat.dictionary_encode()
    word = gram = coded.indices.to_numpy().astype(np.int64)
    spelled = coded.dictionary.cast(pa.binary()).to_pylist()
    crc = np.fromiter(map(zlib.crc32, spelled), np.int64, len(spelled))
    start = np.arange(len(word))
    found, owners = [crc[gram] % buckets], [owner]
    for more in range(1, longest):
        inside = start + more < len(word)
        inside[inside] = owner[start[inside] + more] == owner[start[inside]]
        start = start[inside]
        pairs = pa.array(gram[inside] * len(spelled) + word[start + more]).dictionary_encode()
        gram = pairs.indices.to_numpy().astype(np.int64)
        shorter, last = np.divmod(pairs.dictionary.to_numpy(), max(len(spelled), 1))
        crc = np.fromiter((zlib.crc32(b" " + spelled[w], c) for c, w in zip(crc[shorter].tolist(), last.tolist())),
                          np.int64, len(shorter))
        found.append(crc[gram] % buckets)
        owners.append(owner[start])
    bucket, text = np.concatenate(found), np.concatenate(owners)
    order = np.argsort(text, kind="stable") if longest > 1 else slice(None)
    return bucket[order], text[order], np.bincount(owner, minlength=len(texts))


def count_buckets(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts (column ``text``) fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in _parts(batch.column("text")):
                total += np.bincount(features(part, longest, buckets)[0], minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for bucket, n in texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n  # one row for each bucket
    return counts


def gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A bucket's gain: 1000 times the log ratio of its smoothed shares in the target and raw counts, rounded down."""
    all_raw, all_target = int(raw.sum()) + len(raw), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * all_raw / ((s + 1) * all_target)))
                     for s, t in zip(raw.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gain: np.ndarray, longest: int = 1) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every row: the mean gain, rounded down, 0 without words."""
    shared = docs.sparkSession.sparkContext.broadcast(gain)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = pa.array(shared.value)
        for batch in batches:
            at = 0
            for part in _parts(batch.column("text")):
                bucket, text, n_words = features(part, longest, len(gain))
                number = np.bincount(text, minlength=len(part))
                some = np.flatnonzero(number)
                weight = np.zeros(len(part), np.int64)
                if len(some):
                    won = pc.take(gain, pa.array(bucket)).to_numpy()
                    weight[some] = np.add.reduceat(won, (np.cumsum(number) - number)[some]) // number[some]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(part)), pa.array(n_words), pa.array(number), pa.array(weight)],
                    names=["doc_id", "n_words", "n_features", "weight"])
                at += len(part)

    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(c, T.LongType()) for c in ("n_words", "n_features", "weight"))])
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def noise(seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down.  It follows from ``doc_id`` (null: empty) and ``seed`` alone."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = BUCKETS,
             least_words: int = 20, seed: int = 0) -> DataFrame:
    """Draw ``percent`` of the documents that have ``least_words`` or more, by likeness to the texts of ``target``.

    Returns one row for each row of ``docs`` (``doc_id``, ``text`` and more): ``doc_id``, ``n_features``, ``weight``, ``score``, and
    ``rank`` from 1 for the drawn ones, highest score first, equal scores by ``doc_id``; null for the rest.  The number drawn is
    exact, rounded down.  Null and empty texts weigh 0 and are never drawn unless ``least_words`` is 0.  Without target
    texts all documents are compared with an even spread over the buckets.
    """
    gain = gains(count_buckets(docs, longest, buckets), count_buckets(target, longest, buckets))
    scored = materialize(weigh(docs, gain, longest).withColumn("score", F.col("weight") + noise(seed)), "scores")
    fits = F.col("n_words") >= least_words
    # Scores are whole thousandths within a few tens of thousands, so counting them finds the last one drawn.
    counts = scored.where(fits).groupBy("score").agg(F.count(F.lit(1)).alias("n")).select(
        "score", F.sum("n").over(Window.orderBy(F.desc("score"))).alias("so_far"), F.sum("n").over(Window.partitionBy()).alias("all"))
    drawn = F.floor(F.col("all") * percent / 100)
    line = counts.where(F.col("so_far") >= drawn).agg(F.max("score").alias("score"), F.max(drawn).alias("drawn")).first()
    k = line["drawn"] or 0
    above = fits & (F.col("score") >= F.lit(line["score"])) if k else F.lit(False)
    columns = ["doc_id", "n_features", "weight", "score"]
    ranked = dense_ids(scored.where(above).select(*columns), [F.desc("score"), "doc_id", "n_features"], "rank")
    rest = scored.where(~above).select(*columns, F.lit(None).cast("long").alias("rank"))
    return ranked.withColumn("rank", F.when(F.col("rank") <= k, F.col("rank"))).unionByName(rest)
