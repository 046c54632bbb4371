"""Byte-level BPE with the tiktoken library and a local file of token ranks.

The library splits a text by a pattern and merges the bytes of every match.  A long text is cut first, only
where no match can reach across, so that no call holds more than a part of it and the ids stay
those of the whole text.  Ids decode to raw bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Endings of contractions, then letters, digits or other signs with a space before them, then white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PART_CHARS = 100_000  # a longer text is encoded in parts of about this size
_BLANKS = 10_000  # the library's pattern search overflows on white space a hundred times as long

# A match never goes on from a visible sign to white space, nor from a letter or digit to another kind of sign.
_SAFE = regex.compile(r"(?<=\P{White_Space})(?=\p{White_Space})|(?<=\p{L})(?=[\p{N}\p{P}])|(?<=\p{N})(?=[\p{L}\p{P}])")
_LONG_BLANK = regex.compile(r"\p{White_Space}{%d,}" % _BLANKS)


@lru_cache(maxsize=4)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content: lines of a token in base64 and its rank."""
    pairs = (line.split() for line in ranks.splitlines() if line.strip())
    return tiktoken.Encoding("local", pat_str=PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def _stretches(text: str) -> Iterator[tuple[int, int, bool]]:
    """The text as stretches ``(start, end, blank)``; long white space stands alone, up to where its match ends."""
    start = 0
    for run in _LONG_BLANK.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1  # the last one goes with what follows
        if start < run.start():
            yield start, run.start(), False
        yield run.start(), end, True
        start = end
    if start < len(text):
        yield start, len(text), False


def encode(coder: tiktoken.Encoding, text: str, part_chars: int = PART_CHARS) -> list[int]:
    """Token ids of a whole text.  Strings that look like special tokens are ordinary text."""
    if len(text) <= min(part_chars, _BLANKS):
        return coder.encode_ordinary(text)
    ids: list[int] = []
    for start, end, blank in _stretches(text):
        if blank:
            ids += coder._encode_single_piece(text[start:end])
            continue
        while start < end:
            cut = _SAFE.search(text, start + part_chars, end) if end - start > part_chars else None
            stop = cut.start() if cut else end
            ids += coder.encode_ordinary(text[start:stop])
            start = stop
    return ids


def encode_and_decode(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (array of int) and ``decoded`` (their bytes) to every row.

    A null text counts as empty and has no ids; bytes that are not UTF-8 are read as U+FFFD.  The text column is
    left out, as ``decoded`` repeats it.  Input columns named ``token_ids`` or ``decoded`` are replaced.  The rank
    file is read once, here, and sent to the tasks; it has the size of the vocabulary, about 1 MB.
    """
    with open(ranks_path, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    kept = [c for c in docs.columns if c not in (text, "token_ids", "decoded")]
    schema = T.StructType([*(docs.schema[c] for c in kept),
                           T.StructField("token_ids", T.ArrayType(T.IntegerType())),
                           T.StructField("decoded", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoding(shared.value)
        for batch in batches:
            raw = batch.column(text)
            start = size = 0
            ids: list[np.ndarray] = []
            decoded: list[bytes] = []

            def done(end: int) -> pa.RecordBatch:
                offsets = np.r_[0, np.cumsum([len(i) for i in ids], dtype=np.int64)]
                flat = np.concatenate(ids) if ids else np.empty(0, np.int32)
                return pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(start, end - start) for c in kept),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, pa.int32())),
                     pa.array(decoded, pa.binary())], names=[*kept, "token_ids", "decoded"])

            for i, value in enumerate(raw):
                tokens = encode(coder, (value.as_py() or b"").decode("utf-8", "replace"))
                ids.append(np.array(tokens, np.int32))
                decoded.append(coder.decode_bytes(tokens))
                size += len(tokens)
                if size > 1_000_000:  # hand on what long texts have gathered
                    yield done(i + 1)
                    start, size, ids, decoded = i + 1, 0, [], []
            if ids:
                yield done(batch.num_rows)

    return docs.select(*kept, F.col(text).cast("binary").alias(text)).mapInArrow(run, schema)
