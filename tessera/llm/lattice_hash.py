"""Near-duplicate vectors by lattice hashing.

Random projections take a vector to eight dimensions, where the nearest point of the E8 lattice, the densest
packing there is, names its cell.  Several tables use several projections.  A vector also visits the cell next
to its own in every table.  Cosines in double precision decide between vectors that met.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.arrays import mix
from tessera.llm.graph import components
from tessera.operators.keys import materialize

TABLES, SCALE = 16, 6.0  # vectors of cosine 0.93 meet in one table with a chance of 0.3, in none with 2 in 1000
_GROUP = 2000  # vectors of one cell that one task compares with each other


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest whole-number points with an even sum."""
    near = np.rint(x)
    gap = x - near
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(gap[odd]).argmax(axis=1)
    near[odd, worst] += np.where(gap[odd, worst] < 0, -1, 1)
    return near


def lattice_cells(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest E8 point of each row, and a neighbouring one, both doubled to whole numbers.

    E8 is the even points and the same points moved by one half; the nearest point of the other kind is the neighbour.
    """
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    closer = ((x - half) ** 2).sum(axis=1) < ((x - whole) ** 2).sum(axis=1)
    home = np.where(closer[:, None], half, whole)
    return (2 * home).astype(np.int64), (2 * np.where(closer[:, None], whole, half)).astype(np.int64)


def _key(points: np.ndarray, table: int) -> np.ndarray:
    key = np.full(len(points), table + 1, np.uint64)
    for column in points.T:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + column.astype(np.uint64))
    return key.view(np.int64)


def cells(units: np.ndarray, tables: int = TABLES, scale: float = SCALE) -> tuple[np.ndarray, np.ndarray]:
    """Home cell and neighbouring cell of unit vectors in each table."""
    home, near = np.empty((2, len(units), tables), np.int64)
    for table in range(tables):
        normal = np.random.default_rng([units.shape[1], table]).standard_normal((units.shape[1], 8))
        a, b = lattice_cells(units @ (normal * (scale / np.sqrt(units.shape[1]))))
        home[:, table], near[:, table] = _key(a, table), _key(b, table)
    return home, near


def usable(vector: str) -> F.Column:
    """Whether a vector has a direction: no null or non-finite component, and one that is not zero."""
    def fine(x):
        return F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))

    return F.coalesce(F.forall(vector, fine) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _in_cells(vectors: DataFrame, tables: int, scale: float) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("embedding").to_pylist()
            homes, nears, units = ([None] * len(values) for _ in range(3))
            for size in {len(v) for v in values}:
                rows = [i for i, v in enumerate(values) if len(v) == size]
                x = np.array([values[i] for i in rows], float)
                x /= np.abs(x).max(axis=1, keepdims=True)  # else squares of large or tiny values leave the range
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                for i, unit, home, near in zip(rows, x, *cells(x, tables, scale)):
                    units[i], homes[i], nears[i] = unit.tobytes(), home, near
            yield pa.RecordBatch.from_arrays(
                [batch.column("vector"), batch.column("label"), batch.column("copies"), pa.array(units, pa.binary()),
                 pa.array(homes, pa.list_(pa.int64())), pa.array(nears, pa.list_(pa.int64()))],
                names=["vector", "label", "copies", "unit", "home", "near"])

    return vectors.mapInArrow(run, "vector string, label string, copies long, unit binary, home array<long>, near array<long>")


def _links(unit: np.ndarray, home: np.ndarray, near: np.ndarray, copies: np.ndarray, side: np.ndarray, key: int,
           cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Linked copies that each vector of a cell meets here first, and the first vector that it is joined to.

    Two vectors may meet in many cells.  They count in the first table where they meet, and there in the smaller cell.
    """
    n, table = len(unit), int(np.flatnonzero((home[0] == key) | (near[0] == key))[0])
    number, joined = np.zeros(n, np.int64), np.arange(n)
    two, linked = side.any() and not side.all(), []
    for a in range(0, n, 500):
        part = slice(a, min(n, a + 500))
        link = unit[part] @ unit.T >= cosine
        link[np.arange(link.shape[0]), np.arange(part.start, part.stop)] = False
        if two:
            link &= side[part, None] != side
        i, j = np.nonzero(link)
        i = i + a
        linked.append((i, j))
        other = np.where(home[:, table] == key, near[:, table], home[:, table])
        first = (other[i] != other[j]) | (other[i] >= key)
        for t in range(table):
            first &= ((home[i, t] != home[j, t]) & (home[i, t] != near[j, t]) & (near[i, t] != home[j, t])
                      & (near[i, t] != near[j, t]))
        number += np.bincount(i[first], copies[j[first]], minlength=n).astype(np.int64)
    i, j = (np.concatenate(x) for x in zip(*linked))
    while len(i):  # hand the smallest place on until all joined vectors have it
        least = joined.copy()
        np.minimum.at(least, i, joined[j])
        least = least[least]
        if (least == joined).all():
            break
        joined = least
    return number, joined


def _met(groups: DataFrame, cosine: float) -> DataFrame:
    names = ["key", "block", "vector", "side", "copies", "unit", "home", "near"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows = None, []

        def done() -> pa.RecordBatch:
            found = []
            if len(rows) > 1:
                vector, side, copies, unit, home, near = zip(*rows)
                number, joined = _links(np.frombuffer(b"".join(unit)).reshape(len(rows), -1), np.array(home), np.array(near),
                                        np.array(copies), np.array(side), key[0], cosine)
                found = [(vector[i], vector[joined[i]], number[i])
                         for i in np.flatnonzero((number > 0) | (joined != np.arange(len(rows)))).tolist()]
            a, b, n = zip(*found) if found else ((), (), ())
            return pa.RecordBatch.from_arrays([pa.array(a, pa.string()), pa.array(b, pa.string()), pa.array(n, pa.int64())],
                                              names=["a", "b", "n"])

        for batch in batches:
            for this, block, *row in zip(*(batch.column(c).to_pylist() for c in names)):
                if (this, block) != key:
                    if len(rows) > 1:
                        yield done()
                    key, rows = (this, block), []
                rows.append(row)
        yield done()

    return groups.select(names).mapInArrow(run, "a string, b string, n long")


def near_duplicates(table: DataFrame, cosine: float = 0.93, tables: int = TABLES, scale: float = SCALE) -> DataFrame:
    """Link vectors of one label whose cosine is ``cosine`` or more.

    ``table`` has ``vec_id``, ``embedding`` and ``label``.  One row per row: ``vec_id``, ``n_links`` (other
    vectors linked directly), ``component_id`` (smallest ``vec_id`` reachable) and ``kept`` (whether that is its own).
    Rows without a label, and vectors that are null, zero or hold a null or non-finite component, link with nothing; so do vectors of
    different lengths.  Equal vectors are compared once and counted as often as they occur.
    """
    digest = F.md5(F.concat_ws(" ", F.col("label").cast("string"), F.col("embedding").cast("array<string>")).cast("binary"))
    rows = table.select("vec_id", "embedding", F.col("label").cast("string").alias("label"),
                        F.when(usable("embedding") & F.col("label").isNotNull(), digest).alias("vector"))
    different = rows.where("vector is not null").groupBy("vector").agg(
        F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.count(F.lit(1)).alias("copies"))
    placed = materialize(_in_cells(different, tables, scale), "cells")
    # Cells of different labels, or of vectors of different lengths, have nothing to do with each other.
    apart = F.struct("label", F.length("unit").alias("size"))
    keyed = placed.select("vector", apart.alias("apart"), F.explode(F.array_distinct(F.concat("home", "near"))).alias("key"))
    blocks = F.ceil(F.count(F.lit(1)) / _GROUP).cast("int")
    shared = keyed.groupBy("apart", "key").agg(blocks.alias("blocks"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    own = F.pmod(F.xxhash64("vector"), F.col("blocks")).cast("int")
    members = keyed.join(shared, ["apart", "key"]).withColumn("own", own).select(
        "apart", "key", "vector", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "key", "vector", F.struct("apart", F.least("own", "other"), F.greatest("own", "other")).alias("block"),
        (F.col("own") > F.col("other")).cast("int").alias("side"))
    groups = members.join(placed.drop("label"), "vector").withColumn("block", F.xxhash64("block"))
    parts = 4 * int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = materialize(_met(groups.repartition(parts, "key", "block").sortWithinPartitions("key", "block"), cosine), "met")
    linked = met.groupBy("a").agg(F.sum("n").alias("n")).withColumnRenamed("a", "vector")
    joined = components(met.select("a", "b")).withColumnRenamed("node", "vector")
    classes = different.select("vector", "copies").join(linked, "vector", "left").join(joined, "vector", "left").select(
        "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vector").alias("component"))
    known = rows.select("vec_id", "vector").join(classes, "vector", "left")
    first = known.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("first"))
    return known.join(first, "component", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("first", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
