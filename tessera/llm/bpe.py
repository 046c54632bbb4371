"""Byte-pair encoding and decoding of whole texts.

Words are encoded by speculation.  Greedy longest match proposes tokens for
all new words of a batch at once.  A proposal is the true encoding exactly when
every adjacent pair of tokens is compatible, that is, when no merge would ever
reach across their boundary; array operations test all pairs.  Only words with an
incompatible pair are merged step by step.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tessera.llm.arrays import SPACE, IntTable, character_classes, chunks, codes, spans, word_hashes

_NEVER = np.iinfo(np.int64).max
_PAIR = 1 << 24  # a pair of tokens a, b has the key a * _PAIR + b
_KEPT_WORDS = 400_000  # words whose tokens a task keeps at hand


def _byte_alphabet() -> dict[str, int]:
    """Characters that stand for bytes in the vocabulary: printable ones for themselves, the rest from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Tokens and merges of a byte-level BPE tokenizer, as arrays.

    ``text`` is the content of a ``tokenizer.json``.  Each token of more than one
    byte is known by the merge that makes it.
    """

    def __init__(self, text: str):
        spec = json.loads(text)
        alphabet, vocab = _byte_alphabet(), spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        size = 1 + max([*vocab.values(), *self.special.values()])
        self.token_bytes = [b""] * size
        for token, i in vocab.items():
            self.token_bytes[i] = (token.encode() if token in self.special
                                   else bytes(alphabet[c] for c in token))
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        self.of_byte = np.zeros(256, np.int64)
        for char, b in alphabet.items():
            self.of_byte[b] = vocab[char]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        left = np.array([vocab[a] for a, _ in merges], np.int64)
        right = np.array([vocab[b] for _, b in merges], np.int64)
        made = np.array([vocab[a + b] for a, b in merges], np.int64)
        order = np.arange(len(merges), dtype=np.int64)
        #: The merge that makes a token: its place in the list (-1 for single bytes) and its two parts.
        self.rank, self.left, self.right = (np.full(size, -1, np.int64) for _ in range(3))
        self.rank[made[::-1]], self.left[made[::-1]], self.right[made[::-1]] = order[::-1], left[::-1], right[::-1]
        self.merge_rank = IntTable(left * _PAIR + right, order)
        self.merged = made
        self._trie(vocab.values())

    def _trie(self, ids) -> None:
        edges: dict[int, int] = {}
        ends = [-1]
        for i in ids:
            token = self.token_bytes[i]
            if token in self.special_bytes:
                continue
            node = 0
            for depth in range(1, len(token) + 1):
                key = node * 256 + token[depth - 1]
                if key not in edges:
                    edges[key] = len(ends)
                    ends.append(-1)
                node = edges[key]
            ends[node] = i
        self.edges = IntTable(np.fromiter(edges, np.int64, len(edges)),
                              np.fromiter(edges.values(), np.int64, len(edges)))
        self.token_at = np.array(ends, np.int64)

    @property
    def special_bytes(self) -> set[bytes]:
        return {t.encode() for t in self.special}

    def longest_match(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        """Greedy tokens of many words; returns the tokens and each token's word, in order."""
        at, end = starts.copy(), starts + lengths
        word = np.arange(len(starts))
        tokens, owners, places = [], [], []
        while len(word):
            node = np.zeros(len(word), np.int64)
            best, size = np.full(len(word), -1, np.int64), np.zeros(len(word), np.int64)
            live, depth = np.arange(len(word)), 0
            while len(live):
                live = live[at[live] + depth < end[live]]
                step = self.edges.get(node[live] * 256 + data[at[live] + depth])
                live, step = live[step >= 0], step[step >= 0]
                node[live] = step
                depth += 1
                token = self.token_at[step]
                hit = live[token >= 0]
                best[hit], size[hit] = token[token >= 0], depth
            tokens.append(best)
            owners.append(word)
            places.append(at.copy())
            at = at + size
            left = at < end
            at, end, word = at[left], end[left], word[left]
        if not tokens:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        order = np.argsort(np.concatenate(places), kind="stable")
        return np.concatenate(tokens)[order], np.concatenate(owners)[order]

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether tokens ``a[i]``, ``b[i]`` stay apart when their joined bytes are merged.

        While a token is built up, its edge at the boundary is first a byte, then
        ever larger parts.  Going back from the whole tokens, the part made last is
        undone first; the tokens are incompatible if two parts that exist at the same time
        merge before either of them grows.
        """
        x, y = a.copy(), b.copy()
        x_until, y_until = np.full(len(a), _NEVER), np.full(len(a), _NEVER)
        good, live = np.ones(len(a), bool), np.arange(len(a))
        while len(live):
            p, q = x[live], y[live]
            merge = self.merge_rank.get(p * _PAIR + q)
            # At equal rank the leftmost pair merges first.
            joins = (merge >= 0) & (merge < x_until[live]) & (merge <= y_until[live])
            good[live[joins]] = False
            live, p, q = live[~joins], p[~joins], q[~joins]
            rp, rq = self.rank[p], self.rank[q]
            go_on = (rp >= 0) | (rq >= 0)
            live, p, q, rp, rq = live[go_on], p[go_on], q[go_on], rp[go_on], rq[go_on]
            undo_x = rp > rq
            i, j = live[undo_x], live[~undo_x]
            x_until[i], x[i] = rp[undo_x], self.right[p[undo_x]]
            y_until[j], y[j] = rq[~undo_x], self.left[q[~undo_x]]
        return good

    def merge_words(self, tokens: np.ndarray, words: np.ndarray):
        """Exact merging of many words: each round applies the earliest merge of every word."""
        done_tokens, done_words, done_places = [], [], []
        place = np.arange(len(tokens))
        while len(tokens):
            joined = words[:-1] == words[1:]
            rank = np.full(len(tokens), _NEVER)
            at = np.flatnonzero(joined)
            found = self.merge_rank.get(tokens[at] * _PAIR + tokens[at + 1])
            rank[at] = np.where(found >= 0, found, _NEVER)
            starts = np.flatnonzero(np.r_[True, ~joined])
            least = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(tokens)]))
            over = least == _NEVER
            done_tokens.append(tokens[over])
            done_words.append(words[over])
            done_places.append(place[over])
            hit = (rank == least) & ~over
            # In a row of overlapping hits (as in "aaa"), every second one merges, from the left.
            index = np.arange(len(hit))
            row_start = np.maximum.accumulate(np.where(hit & ~np.r_[False, hit[:-1]], index, 0))
            hit &= (index - row_start) % 2 == 0
            tokens = tokens.copy()
            tokens[hit] = self.merged[rank[hit]]
            stay = ~over & ~np.r_[False, hit[:-1]]
            tokens, words, place = tokens[stay], words[stay], place[stay]
        if not done_tokens:
            return tokens, words
        order = np.argsort(np.concatenate(done_places), kind="stable")
        return np.concatenate(done_tokens)[order], np.concatenate(done_words)[order]

    def encode_words(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of the words one after the other, and the number of tokens of each word."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        starts = np.cumsum(lengths) - lengths
        tokens, owner = self.longest_match(data, starts, lengths)
        pairs = np.flatnonzero(owner[:-1] == owner[1:])
        keys, back = np.unique(tokens[pairs] * _PAIR + tokens[pairs + 1], return_inverse=True)
        bad = np.zeros(len(words), bool)
        bad[owner[pairs[~self.compatible(keys // _PAIR, keys % _PAIR)[back]]]] = True
        if bad.any():
            failing = np.flatnonzero(bad)
            single = self.of_byte[data[spans(starts[failing], lengths[failing])]]
            fixed, fixed_owner = self.merge_words(single, np.repeat(failing, lengths[failing]))
            good = ~bad[owner]
            owner = np.concatenate([owner[good], fixed_owner])
            order = np.argsort(owner, kind="stable")
            tokens, owner = np.concatenate([tokens[good], fixed])[order], owner[order]
        return tokens, np.bincount(owner, minlength=len(words))

    def decode(self, ids: Sequence[int]) -> str:
        """Text of a row of ids, special tokens included; broken UTF-8 becomes U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


class Encoder:
    """Encodes batches of texts; a task makes one and uses it for all its batches.

    Words are runs of letters, of digits or of other signs, each with one blank
    before it if there is one, the English endings 's 't 're 've 'm 'll 'd, and
    runs of white space.  Texts are never cut: a word may be as long as its text.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._forget()

    def _forget(self) -> None:
        """Start with the special tokens alone; words are known by a 64-bit hash."""
        special = self.vocabulary.special
        self.known = {int(word_hashes(codes(t), np.array([0, len(t)]))[0]): i for i, t in enumerate(special)}
        ids = np.array(list(special.values()), np.int64)
        self.ids, self.counts = ids.astype(np.int32), np.ones(len(ids), np.int64)
        self.starts = np.arange(len(ids), dtype=np.int64)

    def _special_spans(self, text: str, firsts: set[int]) -> list[tuple[int, int]]:
        found = []
        for token in self.vocabulary.special:
            at = text.find(token)
            while at >= 0:
                whole = not any(i in firsts for i in range(at + 1, at + len(token)))
                if whole:
                    found.append((at, at + len(token)))
                at = text.find(token, at + (len(token) if whole else 1))
        return found

    def _word_starts(self, text: str, code: np.ndarray, doc_starts: np.ndarray) -> np.ndarray:
        kind = character_classes()[code]
        edge = np.zeros(len(code) + 1, bool)  # where a text, or a special token in it, starts or ends
        edge[doc_starts] = edge[-1] = True
        special = self._special_spans(text, set(doc_starts.tolist())) if any(
            t in text for t in self.vocabulary.special) else []
        for a, b in special:
            edge[[a, b]] = True
        start = edge.copy()
        start[1:-1] |= kind[1:] != kind[:-1]
        last_blank = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~edge[1:-1])
        start[last_blank] = True
        start[last_blank[code[last_blank] == 0x20] + 1] = False
        for i in np.flatnonzero((code == 0x27) & start[:-1]).tolist():
            ending = text[i + 1:i + 3]
            size = 3 if ending in ("re", "ve", "ll") else 2 if ending[:1] in tuple("stmd") else 0
            if size and not edge[i + 1:i + size].any():
                start[i + 1:i + size] = False
                start[i + size] = True
        for a, b in special:
            start[a + 1:b] = False
        return np.flatnonzero(start)

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the texts one after the other, and the number of ids of each text."""
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        text = "".join(texts)
        if not text:
            return np.empty(0, np.int32), np.zeros(len(texts), np.int64)
        doc_starts = np.cumsum(lengths) - lengths
        code = codes(text)
        cuts = self._word_starts(text, code, doc_starts)
        if len(self.known) > _KEPT_WORDS:
            self._forget()
        hashes, first, back = np.unique(word_hashes(code, cuts), return_index=True, return_inverse=True)
        hashes = hashes.tolist()
        rows = np.array([self.known.get(h, -1) for h in hashes], np.int64)
        new = np.flatnonzero(rows < 0)
        if len(new):
            words = [text[a:b].encode("utf-8", "surrogatepass")
                     for a, b in zip(cuts[first[new]].tolist(), cuts[first[new] + 1].tolist())]
            ids, counts = self.vocabulary.encode_words(words)
            rows[new] = np.arange(len(self.known), len(self.known) + len(new))
            self.known.update(zip([hashes[i] for i in new.tolist()], rows[new].tolist()))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
            self.counts = np.concatenate([self.counts, counts])
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        row = rows[back]
        counts = self.counts[row]
        out = self.ids[spans(self.starts[row], counts)]
        before = np.r_[0, np.cumsum(counts)]
        first_word = np.searchsorted(cuts, doc_starts)
        end_word = np.searchsorted(cuts, doc_starts + lengths)
        return out, before[end_word] - before[first_word]


def read_vocabulary(path: str) -> Vocabulary:
    """Load a byte-level BPE ``tokenizer.json``; its size is that of the vocabulary, a few MB."""
    with open(path, encoding="utf-8") as f:
        return Vocabulary(f.read())


def encode_and_decode(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (array of int) and ``decoded`` (their text) to every row.

    A null text counts as empty and has no ids.  The text column itself is left out, as ``decoded`` repeats it.
    Columns of the input with those names are replaced.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(read_vocabulary(tokenizer_path))
    kept = [c for c in docs.columns if c not in (text, "token_ids", "decoded")]
    schema = T.StructType([*(docs.schema[c] for c in kept),
                           T.StructField("token_ids", T.ArrayType(T.IntegerType())),
                           T.StructField("decoded", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        encoder = Encoder(vocabulary)
        for batch in batches:
            texts = [t or "" for t in batch.column(text).to_pylist()]
            for a, b in chunks(texts):
                ids, counts = encoder.encode(texts[a:b])
                offsets = np.r_[0, np.cumsum(counts)]
                decoded = [vocabulary.decode(ids[i:j].tolist()) for i, j in zip(offsets, offsets[1:])]
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())),
                     pa.array(decoded, pa.string())],
                    names=[*kept, "token_ids", "decoded"])

    return docs.mapInArrow(run, schema)
