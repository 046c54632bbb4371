"""Streaming jobs on a folder of input tables: each takes ``(spark, source_dir)``.

Each runs its stream over the files present (``availableNow``), with sink
and checkpoint folders kept under the warehouse root, then returns the sink's
table.  The setting ``tessera.streams.name`` names a feed whose checkpoint and results stay as
new files arrive; without it, each state of the input has its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans.clinical.warehouse import clinical_warehouse
from tessera.session import warehouse_root
from tessera.sources.tables import fingerprint, table_path
from tessera.streaming.extract_validation import start_extract_validation
from tessera.streaming.labs import (read_hourly_lab_counts, read_lab_results, start_hourly_lab_counts,
                                    start_lab_results)
from tessera.streaming.sources import stream_table

NAME_CONF = "tessera.streams.name"


def _home(spark: SparkSession, source_dir: str, table: str, job: str) -> str:
    feed = spark.conf.get(NAME_CONF, None) or fingerprint(spark, [table_path(source_dir, table)])
    return f"{warehouse_root(spark)}/streams-{feed}/{job}"


def stream_extract_validate(spark: SparkSession, source_dir: str) -> DataFrame:
    home = _home(spark, source_dir, "order_extract", "extract_validation")
    query = start_extract_validation(stream_table(spark, source_dir, "order_extract"),
                                     f"{home}/quarantine", f"{home}/_checkpoint",
                                     available_now=True)
    query.awaitTermination()
    return spark.read.parquet(f"{home}/quarantine").select("src_file", "line_no", "reason")


def clinical_labs_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    t = clinical_warehouse(spark, source_dir)
    home = _home(spark, source_dir, "stage_labs", "lab_results_by_patient")
    query = start_lab_results(stream_table(spark, source_dir, "stage_labs"), t["lab_tests"],
                              t["admissions"], f"{home}/results", f"{home}/quarantine",
                              f"{home}/_checkpoint", available_now=True)
    query.awaitTermination()
    return read_lab_results(spark, f"{home}/results")


def stream_hourly_lab_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    home = _home(spark, source_dir, "stage_labs", "hourly_lab_state")
    query = start_hourly_lab_counts(stream_table(spark, source_dir, "stage_labs"), f"{home}/_checkpoint", available_now=True)
    query.awaitTermination()
    return read_hourly_lab_counts(spark, f"{home}/_checkpoint")
