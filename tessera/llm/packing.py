"""Packing documents into training sequences along a space-filling curve.

Each document's tokens are projected to a few dimensions; the Hilbert key of that
point orders the documents, so that similar documents lie next to each other.  The ids of all
documents, in that order, form one long row that is cut every ``sequence_length``
ids.  Only the very last sequence has padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.arrays import chunks
from tessera.llm.bpe import Encoder, read_vocabulary
from tessera.operators.keys import materialize

_DIMS, _BITS, _TIE_BITS = 4, 6, 28  # the whole key has 52 bits, so a double holds it exactly
_RUN_TOKENS = 4_000_000  # ids in one sorted run, about 16 MB


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of integer points with ``bits`` bits in each dimension."""
    x = points.T.astype(np.int64).copy()
    dims = len(x)
    for b in range(bits - 1, 0, -1):  # undo the rotations and reflections of each level
        low = (1 << b) - 1
        for i in range(dims):
            flip = (x[i] >> b) & 1 == 1
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(flip, low, swap)
            x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    carry = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        carry ^= np.where((x[-1] >> b) & 1 == 1, (1 << b) - 1, 0)
    x ^= carry
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(dims):
            key = key << 1 | (x[i] >> b) & 1
    return key


def _tokenize(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """The ids of each document as bytes, and its place on the curve."""
    vocabulary = read_vocabulary(tokenizer_path)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    width = "<u2" if max(len(vocabulary.token_bytes) - 1, end_id) < 1 << 16 else "<u4"
    rows = max(len(vocabulary.token_bytes), end_id + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        projection = np.random.default_rng(1).standard_normal((rows, _DIMS)).astype(np.float32)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for a, b in chunks(texts):
                ids, counts = encoder.encode(texts[a:b])
                ends = np.cumsum(counts)
                ids, counts = np.insert(ids, ends, end_id), counts + 1
                ends = np.cumsum(counts)
                centre = np.add.reduceat(projection[ids], ends - counts) / counts[:, None]
                cell = np.clip((np.tanh(2 * centre) + 1) / 2 * (1 << _BITS), 0, (1 << _BITS) - 1)
                data = ids.astype(width)
                offsets = pa.array(np.r_[0, ends] * data.itemsize, pa.int32())
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("tie"), pa.array(hilbert_keys(cell, _BITS)),
                     pa.array(counts), pa.Array.from_buffers(pa.binary(), b - a, [
                         None, offsets.buffers()[1], pa.py_buffer(data.tobytes())])],
                    names=["doc_id", "tie", "curve", "n", "ids"])

    tie = F.xxhash64("doc_id", F.crc32(F.coalesce("text", F.lit("")))).bitwiseAND((1 << _TIE_BITS) - 1)
    kind = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select("doc_id", "text", tie.alias("tie")).mapInArrow(
        run, f"doc_id {kind}, tie long, curve long, n long, ids binary")
    return keyed.select("doc_id", "n", "ids", F.lit(width).alias("width"),
                        (F.col("curve") * (1 << _TIE_BITS) + F.col("tie")).cast("double").alias("key"))


def _runs(tokenized: DataFrame) -> tuple[DataFrame, int]:
    """Number the sorted runs that tasks cut on their own, and give each run's first position.

    Run bounds are quantiles of the keys, so equal texts, whose keys differ by their tie bits, spread over runs.
    """
    total = tokenized.agg(F.sum("n")).first()[0] or 0
    runs = max(1, -(-total // _RUN_TOKENS))
    # Each key counts once for every thousand ids, so that runs hold about as many ids, not documents.
    weighted = tokenized.select("key", F.explode(F.sequence(F.lit(0), F.floor(F.col("n") / 1000).cast("int"))))
    bounds = weighted.agg(F.percentile_approx("key", [i / runs for i in range(1, runs)], 20 * runs)
                          ).first()[0] if runs > 1 else []
    splits = [-float("inf"), *sorted(set(bounds or [])), float("inf")]
    numbered = (Bucketizer(splits=splits, inputCol="key", outputCol="run").transform(tokenized)
                if len(splits) > 2 else tokenized.withColumn("run", F.lit(0.0)))
    before = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    firsts = numbered.groupBy("run").agg(F.sum("n").alias("n")).select(
        "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    # One row for each run of millions of ids: small beside any executor.
    return numbered.join(F.broadcast(firsts), "run"), runs


def pack(docs: DataFrame, tokenizer_path: str, sequence_length: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut all documents into pieces that fill sequences of ``sequence_length`` ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not used.  A null text counts
    as empty; every document ends with ``end_id``, so an empty one has that id alone.
    Repeated rows are packed as often as they occur.  An empty table gives no pieces.

    One row per piece: ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``token_ids`` (little-endian unsigned 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (the piece's place in its sequence).
    """
    tokenized = materialize(_tokenize(docs, tokenizer_path, end_id), "tokens")
    numbered, runs = _runs(tokenized)
    parts = max(runs, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, at = None, 0
        for batch in batches:
            out = []
            for doc, n, ids, width, this, first in zip(
                    *(batch.column(c).to_pylist() for c in ("doc_id", "n", "ids", "width", "run", "first"))):
                if this != run:
                    run, at = this, first
                data, start = np.frombuffer(ids, width).astype("<u4").tobytes(), 0
                while start < n:
                    length = min(n - start, sequence_length - at % sequence_length)
                    out.append((doc, start, length, data[4 * start:4 * (start + length)], n,
                                at // sequence_length, at % sequence_length))
                    start, at = start + length, at + length
            columns = list(zip(*out)) or [()] * 7
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [batch.schema.field("doc_id").type, pa.int64(), pa.int64(),
                                                          pa.binary(), pa.int64(), pa.int64(), pa.int64()])],
                names=["doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (numbered.repartition(parts, "run").sortWithinPartitions("run", "key", "doc_id")
            .mapInArrow(cut, f"doc_id {kind}, start long, length long, token_ids binary, doc_tokens long, "
                             "sequence_id long, offset long"))
