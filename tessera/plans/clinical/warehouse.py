"""Locating (and loading when needed) the clinical warehouse built from a staging folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.publish import published
from tessera.plans.clinical.load import load_clinical, read_clinical, table_growth
from tessera.plans.clinical.staging import drop_date
from tessera.session import warehouse_root
from tessera.sources.tables import fingerprint, read_input, table_path

STAGE_TABLES = ["stage_patients", "stage_admissions", "stage_diagnoses", "stage_labs"]
LOAD_VERSION = 3  # in the folder's name: tables written by older rules are not read
NAME_CONF = "tessera.clinical.warehouse"


def read_staging(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The four staging tables of ``source_dir``, read with their declared schemas."""
    return {name: read_input(spark, source_dir, name) for name in STAGE_TABLES}


def clinical_target(spark: SparkSession, source_dir: str) -> str:
    """Warehouse folder for the staging tables of ``source_dir``.

    The setting ``tessera.clinical.warehouse`` names a warehouse that every load adds to.  Without it, each
    state of the staging files has a warehouse of its own.
    """
    name = spark.conf.get(NAME_CONF, None)
    if name:
        return f"{warehouse_root(spark)}/clinical-{name}"
    digest = fingerprint(spark, [table_path(source_dir, n) for n in STAGE_TABLES])
    return f"{warehouse_root(spark)}/clinical-{LOAD_VERSION}-{digest}"


def run_clinical_load(spark: SparkSession, source_dir: str) -> tuple[str, DataFrame]:
    """Load ``source_dir``'s staging tables into their warehouse (insert-if-absent)."""
    target = clinical_target(spark, source_dir)
    return target, load_clinical(read_staging(spark, source_dir), target)


def run_incremental_load(spark: SparkSession, source_dir: str, first_new: str) -> DataFrame:
    """Load the drops dated ``first_new`` (``YYYYMMDD``) or later into a warehouse that holds the earlier ones.

    The earlier drops are loaded only if that has not been done.  Returns the rows of each table before and after; a rerun
    inserts nothing and returns the same.
    """
    target = f"{clinical_target(spark, source_dir)}-from-{first_new}"
    staging, date = read_staging(spark, source_dir), drop_date("src_file")
    if not published(spark, target)[1]:
        load_clinical({name: df.where(date < first_new) for name, df in staging.items()}, target)
    load_clinical({name: df.where(date >= first_new) for name, df in staging.items()}, target)
    return table_growth(spark, target, loads=1)


def clinical_warehouse(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The eleven clinical tables for ``source_dir``, loading them first if nothing is published yet."""
    target = clinical_target(spark, source_dir)
    if not published(spark, target)[1]:
        run_clinical_load(spark, source_dir)
    return read_clinical(spark, target)
