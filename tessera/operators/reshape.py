"""Reshaping of position-aligned lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores when the source yields fewer splits than that.

    A large input arrives in many splits and is left alone (no shuffle); a
    source stored as one or two big row groups would otherwise be parsed by
    one or two tasks.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def zip_explode(df: DataFrame, lists: dict[str, Column], pos_col: str = "item") -> DataFrame:
    """One row per item of several position-aligned lists, stopping at the shortest.

    ``lists`` maps output column names to array columns.  ``pos_col`` is the
    item position, counted from 0.  A NULL list yields no rows.
    """
    names = list(lists)
    zipped = F.arrays_zip(*[lists[n].alias(n) for n in names])
    shortest = F.least(*[F.size(lists[n]) for n in names])
    items = F.slice(zipped, 1, shortest)
    keep = [c for c in df.columns]
    return df.select(*keep, F.posexplode(items).alias(pos_col, "_it")).select(
        *keep, pos_col, *[F.col("_it")[n].alias(n) for n in names]
    )
