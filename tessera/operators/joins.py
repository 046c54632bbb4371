"""Joins of a large fact table to a dimension.

A dimension is broadcast only after its size in bytes has been checked against
a limit.  Beyond the limit the join shuffles; when the caller names columns
to salt by, the facts of a key that holds a large share of them are spread over
``buckets`` sub-partitions, and only such a key's dimension rows are copied to all of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.keys import is_large_key, materialize

BROADCAST_BYTES_CONF = "tessera.broadcast.maxBytes"
DEFAULT_BROADCAST_BYTES = 100_000_000
SALT_BUCKETS_CONF = "tessera.join.saltBuckets"
DEFAULT_SALT_BUCKETS = 32


def broadcast_limit(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES)))


def measured_bytes(df: DataFrame) -> int:
    """Bytes of all rows in memory: 16 a row and 8 a column, and what each text holds."""
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    row = F.lit(16 + 8 * len(df.columns))
    for name in texts:
        row = row + F.coalesce(F.octet_length(F.col(f"`{name}`")), F.lit(0))
    return df.agg(F.sum(row.cast("long")).alias("bytes")).first()["bytes"] or 0


def dimension_join(
    fact: DataFrame,
    dim: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    salt_by: Sequence[str] | None = None,
) -> DataFrame:
    """Join ``fact`` to ``dim`` on equal columns ``on`` (``how`` is inner, left, left_semi or left_anti).

    ``dim`` should be materialised (a written table or a checkpoint): its
    measured size decides the strategy.
    """
    on = list(on)
    if measured_bytes(dim) <= broadcast_limit(fact):
        return fact.join(F.broadcast(dim), on, how)
    if not salt_by:
        return fact.join(dim, on, how)
    salted_fact, salted_dim = _salted(fact, dim, on, salt_by)
    return salted_fact.join(salted_dim, [*on, "_salt"], how).drop("_salt")


def _salted(fact: DataFrame, dim: DataFrame, on: list[str], salt_by: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Both sides with ``_salt``: 0, except for keys with a large share of the facts."""
    buckets = int(fact.sparkSession.conf.get(SALT_BUCKETS_CONF, str(DEFAULT_SALT_BUCKETS)))
    spread = is_large_key(fact, on)
    return (fact.withColumn("_salt", F.when(spread, F.pmod(F.xxhash64(*salt_by), F.lit(buckets)).cast("int")).otherwise(0)),
            dim.withColumn("_salt", F.explode(F.when(spread, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0))))))


def mark_known(fact: DataFrame, known: DataFrame, on: Sequence[str], flag: str, salt_by: Sequence[str]) -> DataFrame:
    """Add ``flag``: whether ``known`` has the row's values of ``on`` (false if one is NULL).

    Most facts name something known.  So the keys that are not known are found first, among the different keys of the facts, and only
    these are joined to the facts; where they are few, the facts are not shuffled, however many keys are known.
    """
    on = list(on)
    keys = fact.select(*on).dropna().distinct()
    unknown = materialize(keys.join(known.select(*on), on, "left_anti"), "unknown-keys").withColumn(flag, F.lit(False))
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in on])
    return dimension_join(fact, unknown, on, "left", salt_by).withColumn(flag, F.coalesce(flag, complete))
