"""The set-based replay ids equal those of an actual date-by-date incremental load."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tessera import schemas
from tessera.plans.clinical.load import LOOKUP_COLUMNS, load_clinical, read_clinical
from tessera.plans.clinical.replay import replayed_lookup_ids
from tessera.plans.clinical.staging import drop_date

T0 = dt.datetime(2020, 1, 1, 8)

# Made-up drops over three dates; labels first appear on different dates.
PATIENTS = [
    ("P1", "Male", T0, "White", "Single", "English", "1", "patients_20200101.tsv"),
    ("P2", "Female", T0, "Asian", "", "Spanish", "2", "patients_20200102.tsv"),
    ("P3", "Agender", T0, "Asian", "Married", "Basque", "3", "patients_20200103.tsv"),
]
ADMISSIONS = [("P1", "1", T0, None, "admissions_20200101.tsv")]
DIAGNOSES = [("P1", "1", "A1", "x", "diagnoses_20200102.tsv")]
LABS = [
    ("P1", "1", "ZINC", "1", "mg", T0, "labs_20200101.tsv"),
    ("P1", "1", "IRON", "1", "", T0, "labs_20200101.tsv"),
    ("P1", "1", "IRON", "1", "g", T0, "labs_20200103.tsv"),
    ("P1", "1", "COPPER", "1", "ug", T0, "labs_20200102.tsv"),
]


def test_replay_matches_incremental_loads(spark, scratch_dir):
    staging = {
        "stage_patients": spark.createDataFrame(PATIENTS, schemas.STAGE_PATIENTS),
        "stage_admissions": spark.createDataFrame(ADMISSIONS, schemas.STAGE_ADMISSIONS),
        "stage_diagnoses": spark.createDataFrame(DIAGNOSES, schemas.STAGE_DIAGNOSES),
        "stage_labs": spark.createDataFrame(LABS, schemas.STAGE_LABS),
    }
    target = os.path.join(scratch_dir, "replay")
    for day in ["20200101", "20200102", "20200103"]:
        load_clinical({k: v.where(drop_date(F.col("src_file")) == day)
                       for k, v in staging.items()}, target)
    stored = read_clinical(spark, target)
    loaded = set()
    for name, (id_col, label) in LOOKUP_COLUMNS.items():
        loaded |= {(name, r[label], r[id_col]) for r in stored[name].collect()}
    replayed = {tuple(r) for r in replayed_lookup_ids(staging).collect()}
    assert replayed == loaded
    # IRON first has a unit on the last date, after COPPER and ZINC.
    assert ("lab_tests", "IRON", 3) in replayed
