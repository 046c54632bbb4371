"""A Merkle manifest of a data set, and proofs that single documents belong to it.

Documents are the leaves of one tree for each group (their source), in the order of their ids; the roots of the groups
are the leaves of one more tree.  Every node is the SHA-256 of up to ``FANOUT`` digests below it, written as hex.  A proof lists
the other digests of every run on the way from a leaf to the root.

Neighbouring leaves share most of their proofs.  So a block of leaves is proved at once, like an octopus that holds
many leaves: it works out the fewest nodes that its leaves cannot supply, fetches these in one join,
derives all nodes between them itself, and then writes out each leaf's proof.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.joins import dimension_join
from tessera.operators.keys import dense_ids, materialize

FANOUT = 16
BLOCK = 1024  # leaves that one group of rows proves together: whole runs of the two lowest levels
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_NODE = ["tree", "level", "position"]


def digest(columns: Sequence[str]) -> Column:
    """SHA-256 of a row's values: ``-`` for a null, else the number of UTF-8 bytes, a colon and the value."""
    values = [F.col(f"`{c}`").cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256)


@dataclass(frozen=True)
class Manifest:
    """The trees of a data set.

    ``levels[0]`` holds the leaves: ``tree`` (1, 2, ... in the order of the groups), ``position`` in it from 0, ``size`` (leaves of the tree),
    ``digest``, ``doc_id`` and ``received``.  Every other level has the same first four columns.  ``top`` holds all
    levels of tree 0, whose leaves are the roots of the ``groups`` other trees.
    """

    levels: list[DataFrame]
    top: list[DataFrame]
    groups: int


def _grow(leaves: DataFrame, size: int) -> list[DataFrame]:
    """All levels of the trees over ``leaves``, of which the largest has ``size``."""
    levels = [leaves]
    while size > 1:
        run = F.transform(F.array_sort(F.collect_list(F.struct("position", "digest"))), lambda child: child["digest"])
        above = levels[-1].where("size > 1").groupBy(
            "tree", F.expr(f"position div {FANOUT}").alias("position"), F.expr(f"(size + {FANOUT - 1}) div {FANOUT}").alias("size"))
        levels.append(materialize(above.agg(F.sha2(F.array_join(run, ""), 256).alias("digest")), "merkle-level"))
        size = -(-size // FANOUT)
    return levels


def build(docs: DataFrame, columns: Sequence[str] = COLUMNS, group: str = "source", received: Mapping[str, str] | None = None) -> Manifest:
    """The manifest of all rows of ``docs``; a leaf is the digest of its ``columns``.

    Groups come in the order of their UTF-8 bytes, null first; their leaves by ``doc_id``, null first, then by digest.
    ``received`` names, for some of the columns, another column with the value as a copy of the data has it; the leaf of that copy is kept
    as ``received``.
    """
    copied = [(received or {}).get(c, c) for c in columns]
    # A null group would be lost in joins, so groups go by a text that is never null and keeps their order.
    key = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    rows = materialize(docs.select("doc_id", key.alias("key"), digest(columns).alias("digest"), digest(copied).alias("received")), "leaves")
    groups = materialize(dense_ids(rows.groupBy("key").agg(F.count(F.lit(1)).alias("size")), ["key"], "tree"), "groups")
    placed = dense_ids(rows, ["doc_id", "digest", "received"], "position", group_by=["key"])
    leaves = dimension_join(placed, groups, ["key"], salt_by=["position"]).select(
        "tree", (F.col("position") - 1).alias("position"), "size", "digest", "doc_id", "received")
    n, largest = groups.agg(F.count(F.lit(1)), F.max("size")).first()
    levels = _grow(materialize(leaves, "leaves"), largest or 0)
    roots = reduce(DataFrame.unionByName, [level.where("size = 1").select("tree", "digest") for level in levels])
    roots = roots.select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("position"), F.lit(n).cast("long").alias("size"), "digest")
    return Manifest(levels, _grow(materialize(roots, "roots"), n), n)


def missing(positions: np.ndarray, size: int) -> list[np.ndarray]:
    """For each level of a tree of ``size`` leaves: the nodes that proofs of the leaves at ``positions`` need but cannot derive."""
    out = []
    while size > 1:
        runs = np.unique(positions // FANOUT)
        needed = (runs[:, None] * FANOUT + np.arange(FANOUT)).ravel()
        out.append(np.setdiff1d(needed[needed < size], positions))
        positions, size = runs, -(-size // FANOUT)
    return out


def _requests(leaves: DataFrame, groups: int) -> DataFrame:
    """The nodes that each block of leaves has to fetch: of its own tree, and of tree 0 above it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, block, size, positions in zip(*(batch.column(c).to_pylist() for c in ("tree", "block", "size", "positions"))):
                for of, wanted in ((tree, missing(np.array(positions), size)), (0, missing(np.array([tree - 1]), groups))):
                    for level, found in enumerate(wanted):
                        yield pa.RecordBatch.from_arrays(
                            [*(pa.array(np.full(len(found), x, np.int64)) for x in (tree, block, of, level)), pa.array(found)],
                            names=["for_tree", "block", *_NODE])

    blocks = leaves.groupBy("tree", "block", "size").agg(F.collect_list("position").alias("positions"))
    return blocks.mapInArrow(run, "for_tree long, block long, tree long, level long, position long")


def _hash(text: bytes) -> bytes:
    return sha256(text).hexdigest().encode()


def climb(own: dict[int, bytes], size: int, fetched: Mapping[int, dict[int, bytes]]) -> tuple[list[dict[int, tuple[bytes, bytes]]], bytes]:
    """For each level, what stands before and after each node that is ``own`` or above one; and the root."""
    sides = []
    while size > 1:
        every = own | fetched.get(len(sides), {})
        level, above = {}, {}
        for run in {p // FANOUT for p in own}:
            family = range(run * FANOUT, min((run + 1) * FANOUT, size))
            text = b"".join(every[p] for p in family)
            above[run] = _hash(text)
            for i, p in enumerate(family):
                if p in own:
                    level[p] = text[:64 * i], text[64 * (i + 1):]
        sides.append(level)
        own, size = above, -(-size // FANOUT)
    return sides, next(iter(own.values()))


def _path(sides: list[dict[int, tuple[bytes, bytes]]], position: int) -> list[tuple[bytes, bytes]]:
    return [level[position // FANOUT**i] for i, level in enumerate(sides)]


def fold(leaf: bytes, path: Sequence[tuple[bytes, bytes]]) -> bytes:
    """The root that a leaf leads to by the digests before and after it on every level."""
    for before, after in path:
        leaf = _hash(before + leaf + after)
    return leaf


def prove(manifest: Manifest, wanted: Column | str | None = None, block: int = BLOCK) -> DataFrame:
    """Prove every leaf (or those that ``wanted`` picks, by ``doc_id`` for one) and check what was received for it.

    Returns ``doc_id``, ``leaf``, ``subroot`` (of its group), ``root``, ``proof`` (the other digests of every run, from the leaf up and left to
    right, as one text), ``folded_root`` (where the received leaf leads) and ``verified`` (whether that is the root).
    """
    leaves = manifest.levels[0]
    leaves = (leaves if wanted is None else leaves.where(wanted)).withColumn("block", F.expr(f"position div {block}"))
    groups, doc_id = manifest.groups, leaves.schema["doc_id"]
    requests = materialize(_requests(leaves, groups), "requests")
    # Whole blocks never ask for nodes of the lowest levels, which hold nearly all of them.
    lowest = requests.where("tree > 0").agg(F.min("level")).first()[0]
    levels = list(enumerate(manifest.top)) + (list(enumerate(manifest.levels))[lowest:] if lowest is not None else [])
    nodes = reduce(DataFrame.unionByName, [
        df.select("tree", F.lit(level).cast("long").alias("level"), "position", "digest") for level, df in levels])
    fetched = dimension_join(requests, nodes, _NODE, salt_by=["for_tree", "block"]).withColumnRenamed("tree", "of").withColumnRenamed("for_tree", "tree")

    def run(key: tuple[pa.Scalar, ...], own: pa.Table, given: pa.Table) -> pa.Table:
        tree = key[0].as_py()
        found: dict[bool, dict[int, dict[int, bytes]]] = {True: {}, False: {}}
        for of, level, position, node in zip(*(given.column(c).to_pylist() for c in ("of", "level", "position", "digest"))):
            found[of == 0].setdefault(level, {})[position] = node.encode()
        positions = own.column("position").to_pylist()
        digests = [d.encode() for d in own.column("digest").to_pylist()]
        sides, subroot = climb(dict(zip(positions, digests)), own.column("size")[0].as_py(), found[False])
        top, root = climb({tree - 1: subroot}, groups, found[True])
        last = _path(top, tree - 1)
        above: dict[int, tuple[list[tuple[bytes, bytes]], bytes]] = {}  # what the leaves of one run share
        proofs, folded = [], []
        for position, received in zip(positions, own.column("received").to_pylist()):
            if position // FANOUT not in above:
                path = _path(sides, position)[1:] + last
                above[position // FANOUT] = path, b"".join(b + a for b, a in path)
            path, rest = above[position // FANOUT]
            first = [sides[0][position]] if sides else []
            proofs.append(b"".join(b + a for b, a in first) + rest)
            folded.append(fold(received.encode(), first + path))
        n = len(positions)
        text = lambda values: pa.array(values, pa.binary()).cast(pa.string())
        return pa.table([own.column("doc_id"), own.column("digest"), text([subroot] * n), text([root] * n), text(proofs), text(folded),
                         pa.array([f == root for f in folded])],
                        names=["doc_id", "leaf", "subroot", "root", "proof", "folded_root", "verified"])

    schema = T.StructType([doc_id, *(T.StructField(c, T.StringType()) for c in ("leaf", "subroot", "root", "proof", "folded_root")),
                           T.StructField("verified", T.BooleanType())])
    return leaves.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInArrow(run, schema)
