"""Staging-row rules of the clinical load.

Blank means NULL or ``''``; white space and ``Unknown`` are ordinary
values and case matters.  Each staging row either loads, is dropped by a
rule of the warehouse (a blank label, a lab test never seen with a unit),
or is rejected with the first reason that would break the load:

``stage_patients``    ``bad_poverty`` (poverty share neither blank nor a
                      number), ``missing_birth`` (no birth time)
``stage_admissions``  ``bad_admission_id`` (not integer text),
                      ``unknown_patient`` (no loadable patient row),
                      ``missing_start`` (no start time)
``stage_diagnoses``   ``unknown_admission`` for a row with a code whose
                      admission does not load
``stage_labs``        for a row of a known test: ``unknown_admission``,
                      then ``bad_lab_value``, then ``missing_time``

A row that is rejected only because its patient, admission or test is unknown waits: a later load tries it
again once that one is known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.numbers import is_blank_or_number, is_integer_text, to_int
from tessera.functions.text import non_blank
from tessera.operators.joins import dimension_join, mark_known

DROP_ORDER = ["src_file"]

ADMISSION_KEY = ["PatientID", "admission_id"]


def drop_date(src_file) -> F.Column:
    """The ``YYYYMMDD`` date a drop file name carries, as text."""
    return F.regexp_extract(src_file, r"([0-9]{8})", 1)


def patient_rows(stage_patients: DataFrame) -> DataFrame:
    """stage_patients with ``reason`` (NULL when the row loads)."""
    poverty = F.col("PatientPopulationPercentageBelowPoverty")
    reason = F.when(~is_blank_or_number(poverty), "bad_poverty").when(
        F.col("PatientDateOfBirth").isNull(), "missing_birth"
    )
    return stage_patients.withColumn("reason", reason)


def admission_rows(stage_admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """stage_admissions with ``admission_id`` (int) and ``reason``.

    ``patients`` holds the ids of patients that load (one row per id).
    """
    ok_id = is_integer_text(F.col("AdmissionID"))
    rows = stage_admissions.withColumn(
        "admission_id", F.when(ok_id, to_int(F.col("AdmissionID")))
    )
    joined = mark_known(rows, patients, ["PatientID"], "_known", salt_by=["AdmissionID", "src_file"])
    reason = (
        F.when(~ok_id, "bad_admission_id")
        .when(~F.col("_known"), "unknown_patient")
        .when(F.col("AdmissionStartDate").isNull(), "missing_start")
    )
    return joined.withColumn("reason", reason).drop("_known")


def _with_admission(rows: DataFrame, admissions: DataFrame, salt_by: list[str]) -> DataFrame:
    """Add ``admission_id`` and ``_adm`` (true when that admission loads)."""
    ok_id = is_integer_text(F.col("AdmissionID"))
    rows = rows.withColumn("admission_id", F.when(ok_id, to_int(F.col("AdmissionID"))))
    keys = admissions.select(F.col("patient_id").alias("PatientID"), "admission_id")
    return mark_known(rows, keys, ADMISSION_KEY, "_adm", salt_by=salt_by)


def diagnosis_rows(stage_diagnoses: DataFrame, admissions: DataFrame) -> DataFrame:
    """stage_diagnoses rows with a code, with ``admission_id`` and ``reason``.

    Rows with a blank code are dropped by the load and are not returned.
    ``admissions`` is the admission table (``patient_id``, ``admission_id``).
    """
    coded = stage_diagnoses.where(non_blank("PrimaryDiagnosisCode"))
    rows = _with_admission(coded, admissions,
                           ["PatientID", "AdmissionID", "PrimaryDiagnosisCode", "src_file"])
    return rows.withColumn(
        "reason", F.when(~F.col("_adm"), "unknown_admission")
    ).drop("_adm")


def lab_rows(stage_labs: DataFrame, lab_tests: DataFrame, admissions: DataFrame,
             keep_unknown: bool = False) -> DataFrame:
    """stage_labs rows of known tests, with ``lab_test_id``, ``admission_id`` and ``reason``.

    Rows whose name is blank or not a test are dropped by the load and are
    not returned.  With ``keep_unknown``, those that name something which is no test yet are returned with
    the reason ``unknown_test``.  Tests are matched by exact name only.
    """
    tests = lab_tests.select(F.col("lab_name").alias("LabName"), "lab_test_id")
    known = dimension_join(stage_labs.where(non_blank("LabName")), tests, ["LabName"], "left" if keep_unknown else "inner")
    rows = _with_admission(
        known, admissions, ["PatientID", "AdmissionID", "LabName", "LabDateTime", "src_file"]
    )
    reason = (
        F.when(F.col("lab_test_id").isNull(), "unknown_test")
        .when(~F.col("_adm"), "unknown_admission")
        .when(~is_blank_or_number(F.col("LabValue")), "bad_lab_value")
        .when(F.col("LabDateTime").isNull(), "missing_time")
    )
    return rows.withColumn("reason", reason).drop("_adm")
