"""Near-duplicate documents by order min-hash.

A text is its row of words.  Each run of three words gets its occurrence number.  One sample takes the three
of them with the smallest hashes and keeps them in text order; texts that agree in one of several samples are candidates.  A
banded alignment of the words then decides: of all words of both texts, the share that stands in both in the same order
must be 0.8 or more.  So one word in ten may be replaced.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.arrays import chunks, mix, spans, words
from tessera.llm.graph import components
from tessera.operators.joins import dimension_join
from tessera.operators.keys import materialize

WIDTH, SIMILARITY = 3, 0.8
_SAMPLES, _TAKEN = 20, 3  # long texts with one word in ten replaced agree in no sample with a chance of 1 in 60
_LONG = 5000  # words beyond which an alignment is first looked for by whole runs
_GROUP = 2000  # texts of one sample that one task compares with each other


def labelled_runs(word: np.ndarray, counts: np.ndarray, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Labelled hashes of all runs of ``width`` words, and their number in each text.

    ``word`` holds the hashed words of all texts, ``counts`` how many each has.  A text of fewer words than ``width``
    is one run; one without words has none.
    """
    starts = np.cumsum(counts) - counts
    number = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    first = spans(starts, number)
    owner = np.repeat(np.arange(len(counts)), number)
    end = (starts + counts)[owner]
    hashes = np.zeros(len(first), np.uint64)
    for i in range(width):
        inside = first + i < end
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15)
        hashes[inside] += word[first[inside] + i].astype(np.uint64)
    hashes = mix(hashes)
    # Label repeated runs of a text with 1, 2, ... in text order.
    own = mix(hashes + owner.astype(np.uint64) * np.uint64(0xA0761D6478BD642F))
    order = np.argsort(own, kind="stable")
    same = np.zeros(len(order), bool)
    same[1:] = own[order[1:]] == own[order[:-1]]
    index = np.arange(len(order))
    occurrence = index - np.maximum.accumulate(np.where(same, 0, index))
    again = order[same]
    hashes[again] = mix(hashes[again] + occurrence[same].astype(np.uint64))
    return hashes, number


def sketches(hashes: np.ndarray, number: np.ndarray) -> np.ndarray:
    """One key for each text and sample, from the order-keeping smallest runs of words; all texts need a word."""
    texts = len(number)
    owner = np.repeat(np.arange(texts), number)
    out = np.empty((texts, _SAMPLES), np.uint64)
    # The smallest of a long text are nearly always among its lowest 30 or so; a text with too few of these is looked at whole.
    limit = np.where(number <= 64, 2.0**64, 2.0**64 * 30 / np.maximum(number, 1))
    limit = np.minimum(limit, 2.0**64 - 2048).astype(np.uint64)[owner]
    for sample in range(_SAMPLES):
        value = hashes * np.uint64(2 * int(mix(np.array([sample + 1], np.uint64))[0] >> np.uint64(1)) + 1 & (1 << 64) - 1)
        low = value <= limit
        short = np.bincount(owner[low], minlength=texts) < np.minimum(number, _TAKEN)
        if short.any():
            low |= short[owner]
        at = np.flatnonzero(low)
        at = at[np.lexsort((value[at], owner[at]))]
        own = owner[at]
        place = np.arange(len(at)) - np.searchsorted(own, own)
        at = np.sort(at[place < _TAKEN])  # text order
        starts = np.searchsorted(owner[at], np.arange(texts))
        place = np.arange(len(at)) - starts[owner[at]]
        value = mix(hashes[at] + place.astype(np.uint64) * np.uint64(0x2545F4914F6CDD1D))
        out[:, sample] = mix(np.add.reduceat(value, starts) + np.uint64(sample))
    return out


def least_aligned(a: int, b: int, similarity: float) -> float:
    """How many words texts of ``a`` and ``b`` words must have in common, in order."""
    return similarity / (1 + similarity) * (a + b) - 1e-9


def aligned(a: np.ndarray, b: np.ndarray, similarity: float) -> bool:
    """Whether enough words of two texts align in order within a band.

    Similarity is the aligned number over that of all words of both.  The band is as wide as the number of gaps that the
    threshold allows, so no alignment that is good enough leaves it.
    """
    least = least_aligned(len(a), len(b), similarity)
    if min(len(a), len(b)) < least:
        return False
    short = min(len(a), len(b))
    differ = np.flatnonzero(a[:short] != b[:short])
    start = int(differ[0]) if len(differ) else short
    short -= start
    differ = np.flatnonzero(a[len(a) - short:][::-1] != b[len(b) - short:][::-1])
    end = int(differ[0]) if len(differ) else short
    same = start + end  # words that agree at either end are part of a best alignment
    if same >= least:
        return True
    a, b, band = a[start:len(a) - end], b[start:len(b) - end], int(len(a) + len(b) - 2 * least) + 1
    if len(a) > _LONG and same + _anchored(a, b) >= least:
        return True
    return same + _common(a.tolist(), b.tolist(), band, least - same) >= least


def _anchored(a: np.ndarray, b: np.ndarray) -> int:
    """Words that align because whole runs around them do: fewer than there are, but quickly found in long texts."""
    runs, number = labelled_runs(np.concatenate([a, b]), np.array([len(a), len(b)]))
    _, i, j = np.intersect1d(runs[:number[0]], runs[number[0]:], assume_unique=True, return_indices=True)
    tails: list[int] = []  # the longest rising row of places
    for x in j[np.argsort(i)].tolist():
        at = bisect_left(tails, x)
        tails[at:at + 1] = [x]
    return len(tails)


def _common(a: list[int], b: list[int], band: int, least: float) -> int:
    """Length of the longest common subsequence of words at most ``band`` places apart; 0 once it cannot reach ``least``.

    A number holds one bit for each word of ``a`` and tells where the length grows.  Adding the places of the next word of ``b``
    moves the bits of the whole band at once.
    """
    places: dict[int, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    if sum(word in places for word in b) < least:
        return 0
    grown = full = (1 << len(a)) - 1
    for j, word in enumerate(b):
        if near := places.get(word, 0):
            low = max(j - band, 0)
            hit = grown & near >> low << low & (1 << j + band + 1) - 1
            grown = (grown + hit | grown - hit) & full
        if j % 64 == 63 and len(a) - grown.bit_count() + len(b) - j - 1 < least:
            return 0
    return len(a) - grown.bit_count()


def link_group(rows: Sequence[np.ndarray], side: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Links that join all similar texts of a group, each a row of hashed words: at most one link for each text.

    ``side`` is 0 or 1.  If both occur, only texts of different sides are compared.  Texts already joined are
    not compared again, so large groups of copies cost little.
    """
    if len(rows) == 2:
        return [(0, 1)] if aligned(rows[0], rows[1], similarity) else []
    size = np.array([len(r) for r in rows])
    flat, number = labelled_runs(np.concatenate(rows), size)
    owner = np.repeat(np.arange(len(rows)), number)
    order = np.argsort(flat, kind="stable")
    new = np.r_[True, flat[order[1:]] != flat[order[:-1]]]
    group = np.cumsum(new) - 1
    begin, count = np.flatnonzero(new), np.bincount(group)
    holder = owner[order]  # the texts of each run, in order
    code = np.empty(len(flat), np.int64)
    code[order] = group
    offset = np.r_[0, np.cumsum(number)]
    two = side.any() and not side.all()
    label, links = np.arange(len(rows)), []
    marked = np.zeros(len(begin), bool)
    word = np.unique(labelled_runs(np.concatenate(rows), size, 1)[0], return_inverse=True)[1]
    word_offset = np.r_[0, np.cumsum(size)]
    has_word = np.zeros(len(word), bool)

    def join(x: int, near: np.ndarray, shared: np.ndarray) -> None:
        """Link text ``x`` with those of the texts ``near`` that are like it; ``shared`` is how many runs they have in common."""
        # A word of x without a partner spoils up to WIDTH runs of x, and one of the other text, put in between, one less.
        least = least_aligned(size[near], size[x], similarity)
        enough = shared >= number[x] - WIDTH * (size[x] - least) - (WIDTH - 1) * (size[near] - least)
        enough &= np.minimum(size[near], size[x]) >= least
        near, least = near[enough], least[enough]
        # Texts that only have a long passage in common lack too many of each other's words.
        if len(near):
            first, own = near[0], word[word_offset[x]:word_offset[x + 1]]
            has_word[own] = True
            common = np.add.reduceat(has_word[word[word_offset[first]:word_offset[x]]], word_offset[first:x] - word_offset[first], dtype=np.int64)
            has_word[own] = False
            near = near[common[near - first] >= least]
        while len(near):
            y = int(near[-1])
            near = near[:-1]
            if aligned(rows[x], rows[y], similarity):
                links.append((x, y))
                old, kept = label[x], label[y]
                label[label == old] = kept
                near = near[label[near] != kept]

    def apart(x: int) -> np.ndarray:
        """The texts before ``x`` that it has to be compared with."""
        return np.flatnonzero((label[:x] != label[x]) & (side[:x] != side[x] if two else True))

    for x in range(1, len(rows)):
        own = code[offset[x]:offset[x + 1]]
        own = own[count[own] > 1]
        marked[own] = True
        # In a large group of versions of one text, the last text is nearly always like this one, and few others are not joined with it.
        for few in (1, 50):
            near = apart(x)
            if len(near) and (few == 1 or len(near) <= few):
                near = near[-few:]
                join(x, near, np.array([marked[code[offset[y]:offset[y + 1]]].sum() for y in near.tolist()]))
        near = apart(x)
        if len(near) > 50:
            join(x, near, np.bincount(holder[spans(begin[own], count[own])], minlength=len(rows))[near])
        marked[own] = False
    return links


def _sketch(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for a, b in chunks(texts):
                word, counts = words(texts[a:b])
                some = counts > 0
                keys = np.zeros((b - a, _SAMPLES), np.uint64)
                if some.any():
                    hashes, number = labelled_runs(word, counts)
                    keys[some] = sketches(hashes, number[some])
                short, ends = (word >> np.uint64(32)).astype("<u4"), np.cumsum(counts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(a, b - a), batch.column("copy").slice(a, b - a),
                     pa.array([short[e - n:e].tobytes() for n, e in zip(counts, ends)], pa.binary()),
                     pa.array([k.tolist() if s else [] for k, s in zip(keys.view(np.int64), some)], pa.list_(pa.int64()))],
                    names=["doc_id", "copy", "words", "keys"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", text_digest().alias("copy")).mapInArrow(
        run, f"doc_id {kind}, copy string, words binary, keys array<long>")


def text_digest() -> Column:
    """What equal texts share; a null text counts as empty."""
    return F.md5(F.coalesce("text", F.lit("")).cast("binary"))


def _compared(members: DataFrame, rows: DataFrame, similarity: float) -> DataFrame:
    """Links ``a``, ``b`` within each group of ``members`` (``key``, ``block``, ``row``, ``side``), and the group's ``key``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, names, texts, sides = None, [], [], []

        def done() -> pa.RecordBatch:
            links = link_group(texts, np.array(sides), similarity) if len(texts) > 1 else []
            return pa.RecordBatch.from_arrays(
                [pa.array([group[0] if group else 0] * len(links), pa.int64()), pa.array([names[x] for x, _ in links], pa.int64()),
                 pa.array([names[y] for _, y in links], pa.int64())], names=["key", "a", "b"])

        for batch in batches:
            for key, block, row, side, data in zip(*(batch.column(c).to_pylist() for c in ("key", "block", "row", "side", "words"))):
                if (key, block) != group:
                    if len(texts) > 1:
                        yield done()
                    group, names, texts, sides = (key, block), [], [], []
                names.append(row)
                texts.append(np.frombuffer(data, "<u4"))
                sides.append(side)
        yield done()

    # Most texts are in no group; while the groups' members are few enough to be sent around, the words of the others stay where they are.
    groups = dimension_join(rows.select("row", "words"), members, ["row"]).select("key", "block", "row", "side", "words")
    parts = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return groups.repartition(4 * parts, "key", "block").sortWithinPartitions("key", "block", "side", "row").mapInArrow(
        run, "key long, a long, b long")


def _large_groups(members: DataFrame, rows: DataFrame, similarity: float) -> DataFrame:
    """Links within groups that are too large for one task; ``members`` has ``key``, ``row`` and ``blocks``.

    A large group is mostly one text in many versions.  So all its texts first meet one of them, block by block.  Those that are
    like it are joined with that; only texts that are left over then meet all others of the group.
    """
    members = members.withColumn("own", F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int"))
    first = members.groupBy("key", "blocks").agg(F.min("row").alias("row")).select(
        "key", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "row", F.lit(0).alias("side"))
    others = members.select("key", F.col("own").alias("block"), "row", F.lit(1).alias("side"))
    joined = materialize(_compared(first.unionByName(others), rows, similarity), "links")
    met = joined.select("key", F.col("a").alias("row")).union(joined.select("key", F.col("b").alias("row"))).distinct()
    left = materialize(members.join(met, ["key", "row"], "left_anti"), "left-over")
    many = left.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / _GROUP).cast("int").alias("parts"))
    # Every block of the group meets every part of what is left over.
    with_parts = members.join(many, "key").select(
        "key", "own", "row", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(0).alias("side"))
    dealt = left.join(many, "key").select(
        "key", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("own"), "row",
        F.pmod(F.xxhash64("row", F.lit(1)), F.col("parts")).cast("int").alias("part"), F.lit(1).alias("side"))
    every = with_parts.unionByName(dealt).withColumn("block", F.col("own") * 100_000 + F.col("part"))
    return joined.unionByName(_compared(every, rows, similarity))


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Classes of equal and similar texts, one row for each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``copy`` (digest of the text), ``class_id`` (the smallest ``doc_id`` of the class) and ``kept``, which is true for exactly one row
    of each class: one with that ``doc_id``.  A class without any ``doc_id`` has a null ``class_id`` and keeps one row too.
    Two texts are in one class if a chain of similar texts joins them.  Null and empty texts are equal; texts without words are
    similar only to equal ones.
    """
    rows = materialize(_sketch(docs).withColumn("row", F.monotonically_increasing_id()), "sketches")
    # One row stands for each text; doc_id cannot name it, as it may be null or repeated.
    best = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    copies = materialize(rows.groupBy("copy").agg(best.alias("best"), F.first("keys").alias("keys")), "copies")
    keyed = materialize(copies.select("best.row", F.explode("keys").alias("key")), "keys")
    # Samples that hold the same texts would repeat the same comparisons: one of them is enough.
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("row").cast("decimal(38,0)")).alias("texts")).where(
        "n > 1").groupBy("n", "texts").agg(F.min("key").alias("key")).select("key", F.ceil(F.col("n") / _GROUP).cast("int").alias("blocks"))
    members = materialize(keyed.join(shared, "key"), "members")
    links = _compared(members.where("blocks = 1").select("key", F.lit(0).alias("block"), "row", F.lit(0).alias("side")), rows, similarity)
    large = members.where("blocks > 1")
    if not large.isEmpty():
        links = links.unionByName(_large_groups(large, rows, similarity))
    named = copies.select("copy", "best").join(components(links.select("a", "b")), F.col("best.row") == F.col("node"), "left").select(
        "copy", "best", F.coalesce("component", "best.row").alias("class"))
    classes = named.groupBy("class").agg(F.min("best").alias("best"))
    named = materialize(named.select("copy", "class").join(classes, "class").select("copy", "best"), "classes")
    return dimension_join(rows.select("doc_id", "copy", "row"), named, ["copy"], salt_by=["row"]).select(
        "doc_id", "copy", F.col("best.doc_id").alias("class_id"), (F.col("row") == F.col("best.row")).alias("kept"))


def keep_one(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` without near duplicates: one row of each class stays, with all its columns.

    It has the text of the class's row with the smallest ``doc_id``.  Among rows with that text any may stay.
    """
    kept = near_duplicates(docs, similarity).where("kept").select("copy")
    # Copies of a text are thinned out in every task before they meet, however many there are.
    one = docs.select(text_digest().alias("copy"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")).dropDuplicates(["copy"])
    return one.join(kept, "copy", "left_semi").select("doc.*")
