"""Hand-worked analytics: a few admissions and lab results whose reports are known."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tessera import schemas
from tessera.plans.clinical import analytics
from tessera.plans.clinical.readmission import readmission_risk

T0 = dt.datetime(2020, 1, 1, 8)
HOUR, DAY = dt.timedelta(hours=1), dt.timedelta(days=1)

# Made-up stays: one begins as another ends, one overlaps and stays open, one ends before it starts, one is empty.
ADMISSIONS = [
    ("P1", 1, T0, T0 + 3 * DAY),
    ("P1", 2, T0 + 3 * DAY, T0 + 9 * DAY),
    ("P1", 3, T0 + 8 * DAY, None),
    ("P2", 1, dt.datetime(2020, 1, 5), dt.datetime(2020, 1, 3)),
    ("P2", 2, dt.datetime(2020, 2, 2), dt.datetime(2020, 2, 2)),
]
LABS = [
    ("P1", 1, 1, 1.5, T0), ("P1", 1, 1, None, T0 + HOUR), ("P1", 1, 1, 4.0, T0 + 3 * HOUR), ("P1", 1, 2, 7.0, T0 + HOUR),
]


@pytest.fixture(scope="module")
def tables(spark):
    return {"admissions": spark.createDataFrame(ADMISSIONS, schemas.CLINICAL["admissions"]),
            "admission_lab_results": spark.createDataFrame(LABS, schemas.CLINICAL["admission_lab_results"])}


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_readmissions_count_from_no_gap_to_thirty_whole_days(tables):
    assert rows(analytics.readmissions_30d(tables)) == [("P1", 1, 2, 0.0), ("P2", 1, 2, 30.0)]


def test_overlaps_need_a_shared_instant(tables):
    assert rows(analytics.overlapping_admissions(tables)) == [("P1", 2, 3)]


def test_census_counts_each_day(tables):
    got = {r.day: (r.in_house, r.admitted, r.discharged) for r in analytics.daily_census(tables).collect()}
    assert len(got) == 33 and min(got) == dt.date(2020, 1, 1) and max(got) == dt.date(2020, 2, 2)
    expected = {(1, 1): (1, 1, 0), (1, 4): (2, 1, 1), (1, 5): (1, 0, 0), (1, 9): (2, 1, 0), (1, 10): (2, 0, 1),
                (1, 11): (1, 0, 0), (2, 2): (2, 1, 1)}
    assert {k: got[dt.date(2020, *k)] for k in expected} == expected


def test_lab_deltas_and_latest_results(tables):
    assert rows(analytics.lab_result_deltas(tables)) == sorted([
        ("P1", 1, 1, T0, None, None, None, None),
        ("P1", 1, 1, T0 + HOUR, T0, 1.5, None, 1.0),
        ("P1", 1, 1, T0 + 3 * HOUR, T0 + HOUR, None, None, 2.0),
        ("P1", 1, 2, T0 + HOUR, None, None, None, None)], key=str)
    assert rows(analytics.latest_lab_per_admission(tables)) == [
        ("P1", 1, 1, T0 + 3 * HOUR, 4.0, 3), ("P1", 1, 2, T0 + HOUR, 7.0, 1)]


def test_readmission_risk_learns_and_does_not_look_ahead(spark):
    # Made-up patients: every third comes back each 20 days or so, the others each 120.
    stays = []
    for p in range(90):
        at, gap = dt.datetime(2022, 1, 1) + p * HOUR, 20 if p % 3 == 0 else 120
        for i in range(700 // gap):
            stays.append((f"P{p}", i, at, at + 2 * DAY))
            at += (gap + (7 * i + p) % 5 + (40 if (i + p) % 9 == 0 else 0)) * DAY
    since = dt.datetime(2023, 1, 1)
    t = {"admissions": spark.createDataFrame(stays, schemas.CLINICAL["admissions"]),
         "patients": spark.createDataFrame([(f"P{p}", None, dt.datetime(1930 + p % 60, 1, 1), None, None, None, None) for p in range(90)],
                                           schemas.CLINICAL["patients"])}
    got = {(r.patient_id, r.admission_id): r for r in readmission_risk(t, since).collect()}
    assert set(got) == {s[:2] for s in stays if s[3] >= since}
    loss = -sum(math.log(r.risk if r.readmitted else 1 - r.risk) for r in got.values()) / len(got)
    rate = sum(r.readmitted for r in got.values()) / len(got)
    assert loss < 0.8 * -(rate * math.log(rate) + (1 - rate) * math.log(1 - rate))
    # Without what happened later, every risk is the same.
    until = dt.datetime(2023, 4, 1)
    early = readmission_risk(t | {"admissions": t["admissions"].where(F.col("admission_start") < F.lit(until).cast("timestamp_ntz"))}, since)
    assert all(abs(got[r.patient_id, r.admission_id].risk - r.risk) < 1e-5 for r in early.collect())
