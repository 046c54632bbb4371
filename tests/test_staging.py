"""From raw tab-separated drops to warehouse tables."""

from __future__ import annotations

import os

import pytest

from tessera.jobs import clinical, sales
from tessera.sources.staging import stage_clinical, stage_complete_files, stage_extract
from tessera.sources.tsv import MissingColumnsError, stage_tsv

# Made-up drop files: a header, CRLF line ends and a byte-order mark.
PATIENTS = ("\ufeffPatientID\tPatientGender\tPatientDateOfBirth\tPatientRace\t"
            "PatientMaritalStatus\tPatientLanguage\tPatientPopulationPercentageBelowPoverty\r\n"
            "P1\tFemale\t1950-02-28 10:00:00.000\tWhite\tMarried\tEnglish\t7\r\n"
            "P2\tMale\t1960-01-01 00:00:00.000\tAsian\tSingle\tSpanish\t\r\n")
ADMISSIONS = ("PatientID\tAdmissionID\tAdmissionStartDate\tAdmissionEndDate\r\n"
              "P1\t1\t2020-01-01 08:00:00\t2020-01-04 08:00:00\r\n"
              "P2\t1\t2020-02-01 08:00:00\t\r\n")
DIAGNOSES = ("PatientID\tAdmissionID\tPrimaryDiagnosisCode\tPrimaryDiagnosisDescription\r\n"
             "P1\t1\tA01\tFirst\r\n")
LABS = ("PatientID\tAdmissionID\tLabName\tLabValue\tLabUnits\tLabDateTime\r\n"
        "P1\t1\tCHEM: A\t1.5\tmg\t2020-01-01 09:00:00\r\n"
        "P2\t1\tCHEM: A\t\tmg\t2020-02-01 09:00:00\r\n")
EXTRACT = ("name\taddress\tcity\tcountry\tregion\tproducts\tcategories\tdescriptions\tprices"
           "\tquantities\tdates\n"
           "Al Roy\t2 Oak\tLyon\tFrance\tSouth\tTea\tDrinks\tIced\t2.00\t3\t20200401\n")


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


def test_raw_drops_to_warehouse(spark, scratch_dir):
    raw = os.path.join(scratch_dir, "raw")
    os.makedirs(raw)
    source = os.path.join(scratch_dir, "in")
    drops = {
        "stage_patients": _write(raw, "patients_20200101.tsv", PATIENTS),
        "stage_admissions": _write(raw, "admissions_20200102.tsv", ADMISSIONS),
        "stage_diagnoses": _write(raw, "diagnoses_20200102.tsv", DIAGNOSES),
        "stage_labs": _write(raw, "labs_20200102.tsv", LABS),
    }
    counts = {r.table_name: r.row_count for r in stage_clinical(spark, drops, source).collect()}
    assert counts == {"stage_patients": 2, "stage_admissions": 2, "stage_diagnoses": 1,
                      "stage_labs": 2}
    assert stage_extract(spark, _write(raw, "orders_000001.tsv", EXTRACT), source) == 1
    loaded = {r.table_name: r.row_count for r in clinical.clinical_load(spark, source).collect()}
    assert loaded["patients"] == 2 and loaded["admission_lab_results"] == 2
    assert [tuple(r) for r in sales.region_totals(spark, source).collect()] == [("South", 6.0)]


def test_each_file_is_read_by_its_own_header(spark, scratch_dir):
    # Made-up drop files with columns in different order; one value holds a tab, a quote and a line break.
    first = _write(scratch_dir, "diagnoses_20200101.tsv",
                   "PatientID\tAdmissionID\tPrimaryDiagnosisCode\tPrimaryDiagnosisDescription\nP1\t1\tA01\t\"a\tb \"\"c\"\"\nd\"\n")
    second = _write(scratch_dir, "diagnoses_20200102.tsv",
                    "Note\tPrimaryDiagnosisDescription\tPrimaryDiagnosisCode\tAdmissionID\tPatientID\nx\t Second \tB02\t2\tP2\n")
    got = sorted(tuple(r) for r in stage_tsv(spark, [first, second], "stage_diagnoses").collect())
    assert got == [("P1", "1", "A01", 'a\tb "c"\nd', "diagnoses_20200101.tsv"),
                   ("P2", "2", "B02", " Second ", "diagnoses_20200102.tsv")]
    # Made-up third file without two of the columns: it is named, and nothing is read.
    third = _write(scratch_dir, "diagnoses_20200103.tsv", "PatientID\tPrimaryDiagnosisCode\nP3\tC03\n")
    with pytest.raises(MissingColumnsError, match="20200103.tsv is missing columns: AdmissionID, PrimaryDiagnosisDescription"):
        stage_tsv(spark, [first, second, third], "stage_diagnoses")


def test_incomplete_files_do_not_stop_the_others(spark, scratch_dir):
    raw, source = os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "in")
    os.makedirs(raw)
    _write(raw, "admissions_20200102.tsv", ADMISSIONS)
    # Made-up second file without two of the columns, and a third without rows.
    _write(raw, "admissions_20200103.tsv", "PatientID\tAdmissionStartDate\nP3\t2020-01-01 08:00:00\n")
    _write(raw, "admissions_20200104.tsv", ADMISSIONS.split("\r\n")[0])
    got = {tuple(r[1:2]): tuple(r[2:]) for r in stage_complete_files(spark, {"stage_admissions": raw}, source).collect()}
    assert got == {("admissions_20200102.tsv",): ([], 2, 2), ("admissions_20200103.tsv",): (["AdmissionEndDate", "AdmissionID"], 0, 0),
                   ("admissions_20200104.tsv",): ([], 0, 0)}
    staged = spark.read.parquet(f"{source}/stage_admissions.parquet")
    assert {r.PatientID for r in staged.collect()} == {"P1", "P2"} and dict(staged.dtypes)["AdmissionStartDate"] == "timestamp_ntz"
