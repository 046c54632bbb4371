"""Integrity checks that return violation counts as rows.

Parquet tables do not enforce keys, so the loads run these checks before
writing.  Each check is a small DataFrame ``(table_name, check_name,
violations)``; a report is their union and runs as one action.  Not-null
and key checks of a table share one aggregation by key (partial
aggregation keeps it cheap however skewed the key is); a reference check
is an anti-join against the parent's keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _any_null(columns: Sequence[str]):
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def key_checks(df: DataFrame, table: str, required: Sequence[str], key: Sequence[str],
               key_check: str = "primary_key") -> DataFrame:
    """Two rows: rows with a NULL in a required column, and rows whose key repeats."""
    per_key = df.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(_any_null(required)).alias("nulls"))
    totals = per_key.agg(
        F.sum("nulls").alias("not_null"),
        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias(key_check),
    )
    return totals.select(
        F.lit(table).alias("table_name"),
        F.explode(F.array(
            F.struct(F.lit("not_null").alias("check_name"), F.col("not_null").alias("v")),
            F.struct(F.lit(key_check).alias("check_name"), F.col(key_check).alias("v")),
        )).alias("c"),
    ).select("table_name", "c.check_name",
             F.coalesce(F.col("c.v"), F.lit(0)).cast("bigint").alias("violations"))


def may_violate_keys(df: DataFrame, required: Sequence[str], key: Sequence[str]) -> bool:
    """False only if ``key_checks`` would find no violation.

    Keys are compared by a hash, which takes far less to shuffle than long keys.  Different hashes prove different keys; a hash
    that repeats proves nothing, so the answer may then be True without a violation.
    """
    per_hash = df.groupBy(F.xxhash64(*key).alias("hash")).agg(F.count(F.lit(1)).alias("n"))
    return bool(df.where(_any_null(required)).limit(1).count() or per_hash.where("n > 1").limit(1).count())


def not_null(df: DataFrame, table: str, columns: Sequence[str], check: str = "not_null") -> DataFrame:
    """Rows with a NULL in any of ``columns``."""
    return df.agg(F.count_if(_any_null(columns)).alias("v")).select(
        F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
        F.col("v").cast("bigint").alias("violations"))


def unique(df: DataFrame, table: str, key: Sequence[str], check: str = "primary_key") -> DataFrame:
    """Rows whose key occurs more than once."""
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("v")).select(
        F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
        F.coalesce(F.col("v"), F.lit(0)).cast("bigint").alias("violations"))


def foreign_key(
    child: DataFrame,
    table: str,
    columns: Sequence[str],
    parent: DataFrame,
    parent_columns: Sequence[str],
    check: str,
) -> DataFrame:
    """Child rows whose non-NULL reference has no parent row.

    The child is counted by key before it meets the parent, so a key with many rows is one row in the join.
    """
    renamed = parent.select(*[F.col(p).alias(c) for p, c in zip(parent_columns, columns)])
    keys = child.dropna(subset=list(columns)).groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    orphans = keys.join(renamed, list(columns), "left_anti")
    return orphans.agg(F.sum("n").alias("v")).select(
        F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
        F.coalesce(F.col("v"), F.lit(0)).cast("bigint").alias("violations"))


def report(checks: Iterable[DataFrame]) -> DataFrame:
    """Union of check rows."""
    return reduce(DataFrame.unionByName, list(checks))


class IntegrityError(ValueError):
    """Raised when a table about to be written breaks a declared constraint."""


def require_clean(checks: DataFrame, what: str) -> None:
    """Run a check report and raise if any violation count is above zero."""
    bad = checks.where(F.col("violations") > 0).collect()
    if bad:
        detail = ", ".join(f"{r.table_name}.{r.check_name}={r.violations}" for r in bad)
        raise IntegrityError(f"{what}: constraint violations: {detail}")
