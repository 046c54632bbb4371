"""Clinical jobs on a folder of staging tables: each takes ``(spark, source_dir)``.

Table and analytics jobs read the clinical warehouse built from
``source_dir``'s four staging tables, loading it first when needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tessera.plans.clinical import analytics, readmission
from tessera.plans.clinical.load import integrity_checks, stage_validation
from tessera.plans.clinical.replay import replayed_lookup_ids
from tessera.plans.clinical.warehouse import clinical_warehouse, read_staging, run_clinical_load, run_incremental_load
from tessera.sources.tables import read_input


def _tables(spark: SparkSession, source_dir: str):
    return clinical_warehouse(spark, source_dir)


def clinical_stage_validate(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_validation(read_staging(spark, source_dir))


def clinical_load(spark: SparkSession, source_dir: str) -> DataFrame:
    _, counts = run_clinical_load(spark, source_dir)
    return counts


def clinical_incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the drops of 2024 and later into the warehouse of the earlier ones."""
    return run_incremental_load(spark, source_dir, "20240101")


def clinical_genders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tables(spark, source_dir)["genders"]


def clinical_races(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tables(spark, source_dir)["races"]


def clinical_marital_statuses(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tables(spark, source_dir)["marital_statuses"]


def clinical_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tables(spark, source_dir)["languages"]


def clinical_lab_units(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tables(spark, source_dir)["lab_units"]


def clinical_lab_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tables(spark, source_dir)["lab_tests"]


def clinical_diagnosis_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tables(spark, source_dir)["diagnosis_codes"]


def clinical_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tables(spark, source_dir)["patients"]


def clinical_admissions(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tables(spark, source_dir)["admissions"]


def clinical_primary_diagnoses(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tables(spark, source_dir)["admission_primary_diagnoses"]


def clinical_lab_results(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tables(spark, source_dir)["admission_lab_results"]


def clinical_integrity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return integrity_checks(_tables(spark, source_dir))


def clinical_batch_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    return replayed_lookup_ids(read_staging(spark, source_dir))


def patient_age(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.patient_age(_tables(spark, source_dir))


def length_of_stay(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.length_of_stay(_tables(spark, source_dir))


def age_at_admission(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.age_at_admission(_tables(spark, source_dir))


def readmissions_30d(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.readmissions_30d(_tables(spark, source_dir))


def patient_admission_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.patient_admission_summary(_tables(spark, source_dir))


def length_of_stay_by_diagnosis(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.length_of_stay_by_diagnosis(_tables(spark, source_dir))


def diagnosis_yearly_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.diagnosis_yearly_counts(_tables(spark, source_dir))


def lab_test_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.lab_test_stats(_tables(spark, source_dir))


def latest_lab_per_admission(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.latest_lab_per_admission(_tables(spark, source_dir))


def demographic_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.demographic_counts(_tables(spark, source_dir))


def lab_results_outside_admission(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.lab_results_outside_admission(_tables(spark, source_dir))


def overlapping_admissions(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.overlapping_admissions(_tables(spark, source_dir))


def daily_census(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.daily_census(_tables(spark, source_dir))


def lab_result_deltas(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.lab_result_deltas(_tables(spark, source_dir))


def approx_lab_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_lab_value_quantiles(_tables(spark, source_dir))


def approx_distinct_patients_per_test(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_distinct_patients_per_test(_tables(spark, source_dir))


def lab_unit_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.lab_unit_conflicts(read_input(spark, source_dir, "stage_labs"))


def lab_results_by_unit(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.lab_results_by_unit(read_input(spark, source_dir, "stage_labs"), _tables(spark, source_dir))


def lab_value_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.lab_value_corrections(read_input(spark, source_dir, "stage_labs"), _tables(spark, source_dir))


def patient_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.patient_history(read_input(spark, source_dir, "stage_patients"))


def readmission_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Risk of a return within 30 days for every discharge from 2023 on, learned from earlier ones."""
    return readmission.readmission_risk(_tables(spark, source_dir), dt.datetime(2023, 1, 1))
