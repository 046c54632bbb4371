"""Language identification with string kernels.

Two texts are alike by the character n-grams (one to three signs, blended) that occur in
both.  The Nyström method represents this kernel by its values against landmark texts;
one ridge regression for each language, that language against the rest, scores them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.arrays import LETTER, character_classes, chunks, lower_codes

UNKNOWN = "und"
_BITS = 13  # n-grams are hashed into 2 ** _BITS places
_BEGINNINGS = (8, 30, 120, 500)  # signs; short texts fit less well, and these show how well
_ENOUGH = 30  # held-out texts that show how well the texts of a language fit


def presence(texts: Sequence[str]) -> np.ndarray:
    """Which hashed n-grams of letters occur in each whole text, as a 0/1 matrix; other signs count as blanks."""
    out = np.zeros((len(texts), 1 << _BITS), np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    code = lower_codes("\n".join([*texts, ""]))
    letter = character_classes()[code] == LETTER
    sign = np.where(letter, code, 0).astype(np.uint64) + np.uint64(1)
    row = np.repeat(np.arange(len(texts)), lengths + 1)
    gram = np.zeros(len(code), np.uint64)
    for n in (1, 2, 3):
        gram = gram[:len(code) - n + 1] * np.uint64(0x2545F491) + sign[n - 1:]
        place = gram * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _BITS)
        # A gram begins with a letter, or with the blank before one, and ends within its text.
        good = letter[:len(gram)] | (letter[1:len(gram) + 1] if n > 1 else False)
        good = good & (row[:len(gram)] == row[n - 1:])
        out[row[:len(gram)][good], place[good].astype(np.int64)] = 1
    return out


class Model:
    """Languages and, for every hashed n-gram, its weight for each language."""

    def __init__(self, marks: np.ndarray, languages: Sequence[str], landmarks: int = 400, ridge: float = 1e-2):
        """Fit to presence rows and their languages; the first ``landmarks`` rows of the shuffled sample are landmarks."""
        self.languages = sorted(set(languages))
        order = np.random.default_rng(0).permutation(len(marks))
        unit = self._unit(marks[order])
        target = np.array([[1.0 if language == x else -1.0 for x in self.languages] for language in np.array(languages)[order]])
        base = unit[:landmarks]
        values, vectors = np.linalg.eigh(base @ base.T)
        good = values > 1e-6 * max(1.0, values.max(initial=0))
        nystrom = vectors[:, good] / np.sqrt(values[good])
        features = unit @ base.T @ nystrom
        self.offset = target.mean(axis=0)
        solved = np.linalg.solve(features.T @ features + ridge * len(marks) * np.eye(features.shape[1]) / 10,
                                 features.T @ (target - self.offset))
        # The kernel is linear in the presence rows, so landmarks and weights fold into one matrix.
        self.weights = (base.T @ nystrom @ solved).astype(np.float32)
        #: The least evidence of a text that fits, by the bit length of its number of n-grams.
        self.floor = np.full(_BITS + 2, -np.inf)
        #: Languages with too few texts to tell how well theirs fit.
        self.unsure: list[str] = []

    @staticmethod
    def _unit(marks: np.ndarray) -> np.ndarray:
        marks = marks.astype(np.float32)
        return marks / np.maximum(np.sqrt(marks.sum(axis=1, keepdims=True)), 1)

    def _values(self, marks: np.ndarray) -> np.ndarray:
        return self._unit(marks) @ self.weights + self.offset

    def _evidence(self, values: np.ndarray) -> np.ndarray:
        """How far the n-grams of each row lift a language: 0 for texts that share none with the sample, about 1 for clear ones."""
        room = 1 - self.offset
        return ((values - self.offset) / np.where(room > 0, room, 1)).max(axis=1) if len(self.languages) > 1 else np.ones(len(values))

    @staticmethod
    def _size(marks: np.ndarray) -> np.ndarray:
        return np.frexp(marks.sum(axis=1, dtype=np.int64))[1]

    def lowest(self, marks: np.ndarray, languages: np.ndarray) -> np.ndarray:
        """The least evidence of a text that fits, by size, from texts that were not learned from.

        It lies below that of 99 in 100 texts of every language.  It is never above a third, so texts in two languages fit.
        """
        best, size = self._evidence(self._values(marks)), self._size(marks)
        floor = np.full(_BITS + 2, -np.inf)
        for at in range(1, len(floor)):
            groups = [best[(size == at) & (languages == x)] for x in np.unique(languages)]
            found = [np.quantile(g, 0.01) - 0.05 for g in groups if len(g) >= _ENOUGH]
            floor[at] = min([1 / 3, *found]) if found else floor[at - 1]  # larger texts fit better than smaller ones
        return floor

    def predict(self, marks: np.ndarray) -> tuple[list[str], np.ndarray]:
        """The language with the highest value for each row, and its share of all (softmax).

        A text with less evidence than the floor for its size is in none of the languages.
        """
        known = marks.any(axis=1)
        value = self._values(marks)
        share = np.exp(4 * (value - value.max(axis=1, keepdims=True)))
        share /= share.sum(axis=1, keepdims=True)
        best = value.argmax(axis=1)
        fits = known & (self._evidence(value) >= self.floor[self._size(marks)])
        names = [self.languages[i] if k else UNKNOWN for i, k in zip(best.tolist(), fits.tolist())]
        return names, np.where(known, share[np.arange(len(best)), best], 0.0).astype(float)


def train(docs: DataFrame, per_language: int = 800, reject: bool = False) -> Model | None:
    """Fit a model to ``text`` and ``lang`` of about ``per_language`` different texts of each language.

    Texts are taken by their hash, and copies of one count once, however many there are.  Rows without a language or
    without letters are left out; returns None if none remain.  Only their n-gram marks (1 KB each) reach the driver.

    With ``reject``, the model gives ``und`` to texts that fit no language.  How well a text must fit is measured on a fifth
    of the sample, and on the beginnings of its texts, with a model of the other four fifths.  If all texts are in one
    language there is nothing to tell it from, and every text with letters fits.
    """
    docs = docs.where("lang is not null and text is not null").select(
        "text", F.col("lang").cast("string").alias("lang"), F.xxhash64("text").alias("hash"))
    counts = {r["lang"]: r["n"] for r in docs.groupBy("lang").agg(F.approx_count_distinct("hash").alias("n")).collect()}
    if not counts:
        return None
    share = F.element_at(F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_language / n)))),
                         F.col("lang"))
    sample = docs.where(F.pmod("hash", F.lit(1 << 20)) < share * (1 << 20)).dropDuplicates(["lang", "hash"])
    held = F.lit(reject) & (F.pmod(F.shiftright("hash", 20), F.lit(5)) == 0)
    beginnings = F.array_except(F.array(*(F.substring("text", 1, n) for n in _BEGINNINGS)), F.array("text"))
    texts = F.concat(F.array("text"), F.when(held, beginnings).otherwise(F.array().cast("array<string>")))
    sample = sample.select("lang", held.alias("held"), F.posexplode(texts).alias("piece", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in chunks(texts):
                marks = np.packbits(presence(texts[a:b]), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array([m.tobytes() for m in marks], pa.binary()),
                                                  *(batch.column(c).slice(a, b - a) for c in names[1:])], names=names)

    names = ["marks", "lang", "held", "piece"]
    most = (4 if reject else 2) * per_language * len(counts)
    rows = [r for r in sample.mapInArrow(run, "marks binary, lang string, held boolean, piece int").limit(most).collect()
            if any(r["marks"])]
    rows.sort(key=lambda r: (r["piece"] > 0, r["lang"], bytes(r["marks"])))  # the same sample gives the same model
    whole = sum(r["piece"] == 0 for r in rows)
    if not whole:
        return None
    marks = np.unpackbits(np.frombuffer(b"".join(bytes(r["marks"]) for r in rows), np.uint8).reshape(len(rows), -1), axis=1)
    languages, held = np.array([r["lang"] for r in rows]), np.array([r["held"] for r in rows])
    model = Model(marks[:whole], languages[:whole].tolist())
    if reject:
        learned = np.flatnonzero(~held)
        tested = held & np.isin(languages, languages[learned])
        if len(learned) and tested.any():
            model.floor = Model(marks[learned], languages[learned].tolist()).lowest(marks[tested], languages[tested])
        held_whole = languages[:whole][held[:whole]]
        model.unsure = [x for x in model.languages if (held_whole == x).sum() < _ENOUGH]
    return model


def identify(docs: DataFrame, model: Model | None, keep_text: bool = True) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row.

    A text that is null or has no letters, and every text if there is no model, gets ``und`` and 0.
    A text that fits no language of a model that rejects gets ``und`` and the share of the nearest one.
    Only ``text`` is looked at.  Columns of the input with the new names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in ("lang_pred", "score") and (keep_text or c != "text")]
    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            for a, b in chunks(texts) if model else ():
                for i in range(a, b, 500):
                    j = min(b, i + 500)
                    names[i:j], scores[i:j] = model.predict(presence(texts[i:j]))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(names, pa.string()),
                                              pa.array(scores, pa.float64())], names=[*kept, "lang_pred", "score"])

    return docs.mapInArrow(run, schema)
