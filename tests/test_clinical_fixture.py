"""Hand-worked clinical cases: staging rows with known lookups, entities, facts and rejects."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tessera import schemas
from tessera.operators.publish import published
from tessera.plans.clinical.load import build_clinical, load_clinical, read_clinical, read_quarantine, stage_validation
from tessera.sources.tsv import MissingColumnsError, stage_tsv

T0 = dt.datetime(2020, 1, 1, 8, 0, 0)

# Made-up patients, admissions, diagnoses and lab results.
PATIENTS = [
    ("P1", "Female", dt.datetime(1950, 2, 28, 10, 0), "White", "Married", "English", "7",
     "patients_20200101.tsv"),
    ("P2", "", dt.datetime(1960, 1, 1), "Unknown", "Single", "Spanish", "", "patients_20200101.tsv"),
    ("P3", "Male", dt.datetime(1970, 1, 1), "Asian", "Single", "English", "n/a",
     "patients_20200101.tsv"),
    ("P1", "Female", dt.datetime(1950, 2, 28, 10, 0), "White", "Divorced", "English", "8",
     "patients_20200105.tsv"),
]
ADMISSIONS = [
    ("P1", "1", T0, T0 + dt.timedelta(days=3), "admissions_20200102.tsv"),
    ("P1", "01", T0, T0 + dt.timedelta(days=9), "admissions_20200103.tsv"),
    ("P2", "2", T0, None, "admissions_20200102.tsv"),
    ("PX", "1", T0, None, "admissions_20200102.tsv"),
    ("P2", "x", T0, None, "admissions_20200102.tsv"),
]
DIAGNOSES = [
    ("P1", "1", "A01", "First", "diagnoses_20200102.tsv"),
    ("P1", "1", "B02", "Second", "diagnoses_20200104.tsv"),
    ("P2", "2", "", "Blank", "diagnoses_20200102.tsv"),
    ("P1", "9", "C03", "Nowhere", "diagnoses_20200102.tsv"),
]
LABS = [
    ("P1", "1", "CHEM: A", "1.5", "mg", T0, "labs_20200102.tsv"),
    ("P1", "1", "CHEM: A", "2.5", "g", T0 + dt.timedelta(hours=1), "labs_20200102.tsv"),
    ("P1", "1", "CHEM: A", "9.9", "g", T0 + dt.timedelta(hours=1), "labs_20200109.tsv"),
    ("P1", "1", "CHEM: A", "", "mg", T0 + dt.timedelta(hours=2), "labs_20200102.tsv"),
    ("P1", "1", "CHEM: A", "high", "mg", T0 + dt.timedelta(hours=3), "labs_20200102.tsv"),
    ("P1", "1", "CHEM: B", "3", "", T0, "labs_20200102.tsv"),
    ("P2", "7", "CHEM: A", "4", "mg", T0, "labs_20200102.tsv"),
]


@pytest.fixture(scope="module")
def staging(spark):
    def frame(rows, name):
        return spark.createDataFrame(rows, schemas.INPUTS[name])
    return {
        "stage_patients": frame(PATIENTS, "stage_patients"),
        "stage_admissions": frame(ADMISSIONS, "stage_admissions"),
        "stage_diagnoses": frame(DIAGNOSES, "stage_diagnoses"),
        "stage_labs": frame(LABS, "stage_labs"),
    }


def rows(df, *order):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


def test_lookups(staging):
    t, _ = build_clinical(staging)
    assert rows(t["genders"], "gender_id") == [(1, "Female"), (2, "Male")]
    # 'Unknown' is an ordinary label.
    assert rows(t["races"], "race_id") == [(1, "Asian"), (2, "Unknown"), (3, "White")]
    assert rows(t["lab_units"], "unit_id") == [(1, "g"), (2, "mg")]
    # One unit per test (the smallest); a test never seen with a unit has no row.
    assert rows(t["lab_tests"], "lab_test_id") == [(1, "CHEM: A", 1)]


def test_entities_take_earliest_drop_and_blank_labels_give_null(staging):
    t, _ = build_clinical(staging)
    p = {r.patient_id: r for r in t["patients"].collect()}
    assert set(p) == {"P1", "P2"}  # P3's poverty share is not a number
    # Divorced=1, Married=2, Single=3: the earliest drop says Married.
    assert p["P1"].patient_marital_status == 2
    assert p["P2"].patient_gender is None and p["P2"].patient_population_pct_below_poverty is None
    assert rows(t["admissions"], "patient_id") == [
        ("P1", 1, T0, T0 + dt.timedelta(days=3)), ("P2", 2, T0, None)]


def test_facts(staging):
    t, _ = build_clinical(staging)
    assert rows(t["admission_primary_diagnoses"]) == [("P1", 1, "A01")]
    labs = rows(t["admission_lab_results"].select("lab_value", "lab_datetime"), "lab_datetime")
    # Both units stay unconverted; the corrected later value loses; a blank value is NULL.
    assert labs == [(1.5, T0), (2.5, T0 + dt.timedelta(hours=1)),
                    (None, T0 + dt.timedelta(hours=2))]


def test_stage_validation_counts(staging):
    got = {(r.stage_table, r.reason): r.bad_rows for r in stage_validation(staging).collect()}
    assert got == {
        ("stage_patients", "bad_poverty"): 1,
        ("stage_admissions", "unknown_patient"): 1,
        ("stage_admissions", "bad_admission_id"): 1,
        ("stage_diagnoses", "unknown_admission"): 1,
        ("stage_labs", "bad_lab_value"): 1,
        ("stage_labs", "unknown_admission"): 1,
    }


def test_incremental_load_keeps_stored_rows_and_ids(spark, staging, scratch_dir):
    target = os.path.join(scratch_dir, "clinical")
    first = {k: v.where(F.col("src_file").rlike("2020010[12]")) for k, v in staging.items()}
    load_clinical(first, target)
    before = {n: rows(df) for n, df in read_clinical(spark, target).items()}
    load_clinical(staging, target)
    after = read_clinical(spark, target)
    # Stored patients and admissions are unchanged by the later drops.
    assert set(before["patients"]) <= set(rows(after["patients"]))
    assert set(before["admissions"]) <= set(rows(after["admissions"]))
    # A repeated load adds nothing.
    counts = {r.table_name: r.row_count for r in load_clinical(staging, target).collect()}
    assert counts == {n: after[n].count() for n in after}
    assert rows(read_quarantine(spark, target).groupBy("stage_table").count(),
                "stage_table")


def test_waiting_rows_load_once_what_they_lacked_is_known(spark, staging, scratch_dir):
    """Made-up drops in the wrong order: facts first, then the admission, the patient, and the test's unit."""
    day, hour = dt.timedelta(days=1), dt.timedelta(hours=1)
    drops = [
        {"stage_diagnoses": [("W1", "01", "D1", "d", "diagnoses_20210101.tsv")],
         "stage_labs": [("W1", "1", "CHEM: W", "1.25", "", T0, "labs_20210101.tsv"),  # neither test nor admission known
                        ("W1", "1", "CHEM: V", "7", "g", T0, "labs_20210101.tsv"),
                        ("W1", "1", "CHEM: V", "high", "g", T0 + hour, "labs_20210101.tsv"),
                        ("W1", "1", "CHEM: NONE", "5", "", T0, "labs_20210101.tsv")]},
        {"stage_admissions": [("W1", "1", T0, None, "admissions_20210102.tsv"), ("W1", "y", T0, None, "admissions_20210102.tsv")],
         "stage_labs": [("W1", "1", "CHEM: V", "8", "g", T0, "labs_20210102.tsv")]},
        {"stage_patients": [("W1", "Other", T0 - day, "White", "Single", "English", "1", "patients_20210103.tsv")]},
        {"stage_labs": [("W1", "1", "CHEM: W", "2.5", "g", T0, "labs_20210104.tsv")]},
    ]
    frames = [{name: spark.createDataFrame(drop.get(name, []), schemas.INPUTS[name]) for name in staging} for drop in drops]
    home = os.path.join(scratch_dir, "waiting")
    ids = []
    for frame in frames:
        load_clinical(frame, home)
        ids.append({r.lab_name: r.lab_test_id for r in read_clinical(spark, home)["lab_tests"].collect()})
    assert all(before.items() <= after.items() for before, after in zip(ids, ids[1:]))
    got = read_clinical(spark, home)
    whole = {name: frames[0][name] for name in staging}
    for frame in frames[1:]:
        whole = {name: whole[name].unionByName(frame[name]) for name in staging}
    want, _ = build_clinical(whole)
    for name in ("admissions", "admission_primary_diagnoses"):
        assert rows(got[name]) == rows(want[name])
    values = {(r.lab_name, r.lab_value) for r in got["admission_lab_results"].join(got["lab_tests"], "lab_test_id").collect()}
    assert values == {("CHEM: W", 1.25), ("CHEM: V", 7.0)}  # the earliest drop wins, though it waited
    assert {r.reason: r.copies for r in read_quarantine(spark, home).collect()} == {"bad_lab_value": 1, "bad_admission_id": 1}
    versions = published(spark, home)
    load_clinical(whole, home)
    assert published(spark, home) == versions  # nothing new, nothing published


def test_named_tsv_reports_missing_columns_sorted(spark, tmp_path):
    path = tmp_path / "patients_20200101.tsv"
    # Made-up file with a byte-order mark, CRLF line ends and an extra column.
    path.write_text("\ufeffPatientID\tExtra\tPatientGender\r\nP9\tx\tMale\r\n", encoding="utf-8")
    with pytest.raises(MissingColumnsError) as err:
        stage_tsv(spark, str(path), "stage_patients")
    msg = str(err.value)
    assert msg.index("PatientDateOfBirth") < msg.index("PatientLanguage")


def test_named_tsv_reads_by_name(spark, tmp_path):
    path = tmp_path / "admissions_20200102.tsv"
    # Made-up admissions file with reordered columns.
    path.write_text(
        "\ufeffAdmissionEndDate\tAdmissionID\tPatientID\tAdmissionStartDate\r\n"
        "2020-01-05 10:00:00\t01\tP1\t2020-01-01 08:00:00\r\n", encoding="utf-8")
    got = stage_tsv(spark, str(path), "stage_admissions").collect()
    assert [tuple(r) for r in got] == [("P1", "01", T0, dt.datetime(2020, 1, 5, 10),
                                        "admissions_20200102.tsv")]


def test_integrity_check_counts_injected_violations(spark, staging):
    from tessera.plans.clinical.load import integrity_checks

    t, _ = build_clinical(staging)
    clean = {(r.table_name, r.check_name): r.violations for r in integrity_checks(t).collect()}
    assert len(clean) == 38 and not any(clean.values())
    # Made-up damage: a repeated patient, an admission of an unknown patient,
    # a lab result with a NULL time and an unknown test.
    bad = dict(t)
    bad["patients"] = t["patients"].unionByName(t["patients"].where(F.col("patient_id") == "P1"))
    bad["admissions"] = t["admissions"].unionByName(spark.createDataFrame(
        [("PZ", 1, T0, None)], schemas.CLINICAL["admissions"]))
    bad["admission_lab_results"] = t["admission_lab_results"].unionByName(spark.createDataFrame(
        [("P1", 1, 99, 1.0, None)], schemas.CLINICAL["admission_lab_results"]))
    got = {(r.table_name, r.check_name): r.violations for r in integrity_checks(bad).collect()}
    assert {k: v for k, v in got.items() if v} == {
        ("patients", "primary_key"): 2,
        ("admissions", "fk_patient_id"): 1,
        ("admission_lab_results", "not_null"): 1,
        ("admission_lab_results", "fk_lab_test_id"): 1,
    }
