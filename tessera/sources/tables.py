"""Reading the input tables (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


class MissingColumnsError(ValueError):
    """An input table lacks declared columns."""


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``folder`` with its declared schema; a missing column fails by name."""
    path, schema = table_path(folder, name), schemas.INPUTS[name]
    missing = sorted(set(schema.fieldNames()) - set(spark.read.parquet(path).columns))
    if missing:
        raise MissingColumnsError(f"{name} lacks columns: {', '.join(missing)}")
    return spark.read.schema(schema).parquet(path)


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short digest of the files behind ``paths`` (names, sizes, modification times).

    Only file metadata is listed; no row is read.  A rewritten input gives
    another digest, so derived tables keyed by it are rebuilt.
    """
    file = F.xxhash64("path", "length", F.col("modificationTime").cast("string"))
    total = spark.read.format("binaryFile").load(paths).select("path", "length", "modificationTime").agg(
        F.count(F.lit(1)).alias("n"), F.sum(file.cast("decimal(38,0)")).alias("h")).select(
        F.md5(F.concat_ws("|", "n", "h").cast("binary")).alias("digest")).first()
    return total["digest"][:16]
