"""Staging raw files as input tables.

Raw drops arrive as tab-separated files; these functions read them with
the matching reader and write each input table as Parquet into a folder
that every job accepts as its ``source_dir``.  Each table is replaced in
full (the staging step of a full refresh) and its row count is reported.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import schemas
from tessera.operators.loads import replace_table
from tessera.sources.tables import table_path
from tessera.sources.tsv import NamedFiles, scan_positional_tsv, stage_tsv, staged_columns, typed


def stage_extract(spark: SparkSession, paths: str | Sequence[str], source_dir: str) -> int:
    """Read sales extract files and write them as ``order_extract``; returns the line count."""
    rows = scan_positional_tsv(spark, paths)
    return replace_table(rows, table_path(source_dir, "order_extract"), schemas.ORDER_EXTRACT)


def stage_clinical(spark: SparkSession, drops: dict[str, str | Sequence[str]],
                   source_dir: str) -> DataFrame:
    """Read clinical drop files per staging table and write them; returns row counts.

    ``drops`` maps a staging table name (``stage_patients``,
    ``stage_admissions``, ``stage_diagnoses``, ``stage_labs``) to its files.
    Every file set is read and checked for its columns before any table is
    written, so a file missing a column stops the step with nothing replaced.
    """
    frames = {table: stage_tsv(spark, paths, table) for table, paths in drops.items()}
    counts = [(table, replace_table(df, table_path(source_dir, table), schemas.INPUTS[table]))
              for table, df in frames.items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def stage_complete_files(spark: SparkSession, drops: Mapping[str, str | Sequence[str]], source_dir: str) -> DataFrame:
    """Stage the clinical drop files that have all their columns, and report on every file.

    ``drops`` is as for ``stage_clinical``.  A file that lacks a column is rejected before any of its rows is staged and does not
    stop the others.  Returns ``stage_table``, ``src_file``, ``missing_columns`` (in code-point order), ``n_rows`` (staged,
    repeats included) and ``n_patients`` (different ones among them).
    """
    reports = []
    for table, paths in drops.items():
        read, target = NamedFiles.read(spark, paths, staged_columns(table)), table_path(source_dir, table)
        replace_table(typed(read.rows, table), target, schemas.INPUTS[table])
        staged = spark.read.schema(schemas.INPUTS[table]).parquet(target).groupBy("src_file").agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_distinct("PatientID").alias("n_patients"))
        reports.append(read.files.join(staged, "src_file", "left").select(
            F.lit(table).alias("stage_table"), "src_file", "missing_columns",
            F.coalesce("n_rows", F.lit(0)).alias("n_rows"), F.coalesce("n_patients", F.lit(0)).alias("n_patients")))
    return reduce(DataFrame.unionByName, reports)
