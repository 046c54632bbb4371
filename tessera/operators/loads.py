"""Table writes: full refresh and insert-if-absent, on Parquet folders."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.operators.joins import dimension_join
from tessera.operators.keys import materialize


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types."""
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a warehouse table; a missing table reads as empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def replace_table(df: DataFrame, path: str, schema: T.StructType) -> int:
    """Full refresh: the folder is rewritten with exactly these rows; returns their count."""
    conform(df, schema).write.mode("overwrite").parquet(path)
    # The count comes from the written files' footers.
    return df.sparkSession.read.schema(schema).parquet(path).count()


def insert_if_absent(
    incoming: DataFrame, stored: DataFrame, key: Sequence[str], schema: T.StructType
) -> DataFrame:
    """Rows of ``incoming`` whose key is not in ``stored`` yet.

    ``incoming`` must already hold one row per key.  Stored rows always win;
    running the same insert again finds nothing new, which makes a retried
    or resumed load safe.
    """
    return conform(incoming, schema).join(stored.select(*key), list(key), "left_anti").select(
        *[f.name for f in schema.fields]
    )


def stored_beside(incoming: DataFrame, stored: DataFrame, group: Sequence[str], key: Sequence[str]) -> DataFrame:
    """The keys of ``stored`` whose ``group`` (some of the key's columns) also occurs in ``incoming``.

    No other stored key can equal an incoming one.  New rows mostly belong to new groups, so few keys are left to compare with,
    however many are stored.
    """
    shared = materialize(incoming.select(*group).distinct().join(stored.select(*group).distinct(), list(group), "left_semi"), "shared-groups")
    return materialize(dimension_join(stored.select(*key), shared, group, "left_semi", salt_by=key), "stored-keys")


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df``; others stay."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def run_together(writes: dict[str, Callable[[], int]]) -> dict[str, int]:
    """Submit independent writes at once and wait for all; returns their row counts.

    Spark runs jobs from several threads side by side, so small writes
    overlap their fixed per-job latency instead of queueing.
    """
    if not writes:
        return {}
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        futures = {name: pool.submit(fn) for name, fn in writes.items()}
        return {name: f.result() for name, f in futures.items()}
