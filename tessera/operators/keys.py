"""Surrogate keys, ordered scans and duplicate rules.

Order-dependent work (dense ids, previous rows, running sums) never routes
all rows of one key, or all rows, through one task.  Rows are
range-partitioned and sorted once, each row gets its partition number and
its position inside that partition, and per-partition totals (one row per
partition, or per partition and key) carry the rest.  The sorted rows are
written to the session's checkpoint folder because range bounds are
sampled: re-running the sort could draw other bounds and shift positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import scratch_path

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits
_LARGE_SHARE = 0.001  # of the rows, from which a key counts as large


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet into a fresh folder under the checkpoint folder and read it back.

    This cuts the lineage: later jobs read the written rows instead of
    recomputing them, and a lost executor costs a re-read, not a re-sort.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def sorted_partitions(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Sort ``df`` globally and add ``_part`` (partition number) and ``_idx`` (position in it).

    Partitions are numbered in sort order, so ``(_part, _idx)`` is the rank
    of a row.  The numbered rows are materialised.  Callers sort on columns
    that make rows unique (key, then position), so the sampled range bounds
    can cut through a key that holds many rows and no partition is larger
    than its share.
    """
    seq = F.monotonically_increasing_id()
    numbered = df.orderBy(*order_by).select(
        *df.columns,
        F.shiftright(seq, _ROW_BITS).alias("_part"),
        seq.bitwiseAND(F.lit((1 << _ROW_BITS) - 1)).alias("_idx"),
    )
    return materialize(numbered, "sorted")


def _with_position(numbered: DataFrame) -> DataFrame:
    """Turn ``(_part, _idx)`` into a global 1-based position ``_pos``."""
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # One row per partition: bounded by the partition count, so broadcast.
    return numbered.join(F.broadcast(offsets), "_part").withColumn(
        "_pos", F.col("_off") + F.col("_idx") + F.lit(1)
    ).drop("_off")


def dense_ids(
    df: DataFrame,
    order_by: Sequence[str | Column],
    id_col: str,
    group_by: Sequence[str] = (),
    id_type: str = "bigint",
    offset: Column | None = None,
) -> DataFrame:
    """Add ``id_col`` numbering rows 1..n in ``order_by`` order, restarting per ``group_by``.

    ``order_by`` should make rows unique (within a group) for ids to be
    reproducible.  ``offset`` (a column, e.g. a stored maximum) is added to
    every id, so new rows can be numbered after existing ones.
    """
    numbered = _with_position(sorted_partitions(df, [*group_by, *order_by]))
    if group_by:
        from tessera.operators.joins import dimension_join

        starts = numbered.groupBy(*group_by).agg(F.min("_pos").alias("_start"))
        numbered = dimension_join(numbered, starts, list(group_by), "inner",
                                  salt_by=["_part", "_idx"]).withColumn(
            "_pos", F.col("_pos") - F.col("_start") + F.lit(1)
        )
    new_id = F.col("_pos") if offset is None else F.col("_pos") + offset
    return numbered.withColumn(id_col, new_id.cast(id_type)).drop(
        "_part", "_idx", "_pos", "_start"
    )


def neighbour_rows(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    prefix: str,
    step: int = 1,
) -> DataFrame:
    """Add the ``columns`` of the previous (``step=1``) or next (``step=-1``) row of the same key.

    Rows are sorted once by ``key`` then ``order_by``.  A neighbour lies in the same partition of the
    sorted rows, or is the edge row of the partition beside it; those edges (one row per partition) are
    broadcast.  A key holding a large share of the rows is thus spread evenly over tasks.  The first (or
    last) row of a key gets NULLs.  Output columns are ``prefix + column``.
    """
    shift, edge = (F.lag, F.max_by) if step == 1 else (F.lead, F.min_by)
    parts = sorted_partitions(df, [*key, *order_by])
    row = F.struct(*[F.col(k).alias(f"k{i}") for i, k in enumerate(key)], *[F.col(c).alias(f"v{i}") for i, c in enumerate(columns)])
    edges = parts.groupBy("_part").agg(edge(row, F.col("_idx")).alias("_edge")).select(
        "_part", shift("_edge").over(Window.orderBy("_part")).alias("_edge"))
    near = F.coalesce(shift(row).over(Window.partitionBy("_part").orderBy("_idx")), F.col("_edge"))
    joined = parts.join(F.broadcast(edges), "_part").withColumn("_near", near)
    same = F.lit(True)
    for i, k in enumerate(key):
        same = same & F.col(f"_near.k{i}").eqNullSafe(F.col(k))
    return joined.select(*df.columns, *[F.when(same, F.col(f"_near.v{i}")).alias(prefix + c) for i, c in enumerate(columns)])


def running_sum(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same key up to this one.

    Each partition of the sorted rows sums its own part of a key; the parts
    before it (at most one row per partition and key) are added as a carry.
    """
    parts = sorted_partitions(df, [*key, *order_by])
    local = Window.partitionBy("_part", *key).orderBy("_idx").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_local = parts.withColumn("_local", F.sum(value).over(local))
    totals = parts.groupBy("_part", *key).agg(F.sum(value).alias("_pt"))
    # At most one row per partition and key, so each window here is small.
    earlier = (Window.partitionBy(*key) if key else Window).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = totals.select("_part", *key, F.sum("_pt").over(earlier).alias("_carry"))
    joined = with_local.join(carry, ["_part", *key])
    return joined.withColumn(
        out, F.col("_local") + F.coalesce(F.col("_carry"), F.lit(0).cast(joined.schema["_local"].dataType))
    ).drop("_part", "_idx", "_local", "_carry")


def is_large_key(df: DataFrame, key: Sequence[str]) -> Column:
    """True for every row of ``df`` whose ``key`` holds a large share of the rows, and perhaps for a few other keys."""
    found = df.select(F.xxhash64(*key).alias("key")).stat.freqItems(["key"], _LARGE_SHARE).first()[0]
    return F.xxhash64(*key).isin(list(found or []))  # at most 1 / _LARGE_SHARE numbers


def aggregate_rare_keys(df: DataFrame, key: Sequence[str], *aggregates: Column) -> DataFrame:
    """``df.groupBy(*key).agg(*aggregates)`` for keys that hardly ever repeat.

    Spark reduces rows before it shuffles them, which for such keys only sorts, and on large inputs spills, every row.  So
    rows are shuffled first, by ranges of the key, and the result keeps neighbouring keys together.  Only rows of keys that hold
    a large share are reduced before.  ``df`` is read more than once and should be a written table.
    """
    large = is_large_key(df, key)
    rare = df.where(~large).repartitionByRange(*key).groupBy(*key).agg(*aggregates)
    return rare.unionByName(df.where(large).groupBy(*key).agg(*aggregates))


def first_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str | Column],
    values: Sequence[str],
) -> DataFrame:
    """One row per key: the values of the row that comes first in ``order_by``.

    Ties in ``order_by`` are broken by the values themselves, so the result
    is reproducible.  Runs as a partial (map-side) aggregate, so a hot key is
    reduced on every executor before the shuffle.
    """
    return _extreme_per_key(df, key, order_by, values, F.min)


def last_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str | Column],
    values: Sequence[str],
) -> DataFrame:
    """One row per key: the values of the row that comes last in ``order_by``."""
    return _extreme_per_key(df, key, order_by, values, F.max)


def _extreme_per_key(df, key, order_by, values, agg):
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    packed = F.struct(
        *[c.alias(f"_o{i}") for i, c in enumerate(order_cols)],
        *[F.col(v).alias(v) for v in values],
    )
    return df.groupBy(*key).agg(agg(packed).alias("_w")).select(
        *key, *[F.col("_w")[v].alias(v) for v in values]
    )
