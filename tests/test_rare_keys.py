"""Large tables whose keys hardly repeat: rows move once, and only what can matter is compared."""

from __future__ import annotations

import datetime as dt
from itertools import takewhile

from pyspark.sql import functions as F

from tessera import schemas
from tessera.operators.checks import may_violate_keys
from tessera.operators.keys import aggregate_rare_keys
from tessera.operators.loads import stored_beside
from tessera.plans.clinical.analytics import latest_lab_per_admission
from tessera.plans.clinical.load import label_candidates, lab_result_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def below_range_shuffle(df) -> list[str]:
    """The lines of the plan that run before rows are shuffled by ranges of the key; these are indented further."""
    lines = plan(df).splitlines()
    at = next(i for i, line in enumerate(lines) if "rangepartitioning" in line)
    return list(takewhile(lambda line: line.find("+- ") > lines[at].find("+- "), lines[at + 1:]))


def test_rare_and_large_keys_are_aggregated_alike(spark):
    rows = spark.range(6000).select(F.when(F.col("id") % 2 == 0, "large").otherwise(F.col("id").cast("string")).alias("k"), "id")
    rows = rows.unionByName(spark.createDataFrame([(None, 1), (None, 2)], "k string, id long"))
    sums = [F.min("id").alias("first"), F.count(F.lit(1)).alias("n")]
    got, expected = aggregate_rare_keys(rows, ["k"], *sums), rows.groupBy("k").agg(*sums)
    assert got.count() == 3002
    assert got.exceptAll(expected).isEmpty()


def test_lab_results_are_not_sorted_before_the_shuffle(spark):
    time = dt.datetime(2024, 1, 1)
    rows = spark.createDataFrame([("P", 1, 1, time, "labs_2", "7"), ("P", 1, 1, time, "labs_1", "5"), ("Q", 1, 1, time, "labs_1", "")],
                                 "PatientID string, admission_id int, lab_test_id int, LabDateTime timestamp_ntz, src_file string, LabValue string")
    results = lab_result_table(rows)
    assert not any("Aggregate" in line for line in below_range_shuffle(results))
    assert {(r.patient_id, r.lab_value) for r in results.collect()} == {("P", 5.0), ("Q", None)}
    latest = latest_lab_per_admission({"admission_lab_results": spark.createDataFrame(
        [("P", 1, 1, 2.5, time)], schemas.CLINICAL["admission_lab_results"])})
    assert not any("Aggregate" in line for line in below_range_shuffle(latest))
    assert latest.first().latest_value == 2.5


def test_labels_are_gathered_without_sorting_the_staging_rows(spark):
    staging = {name: spark.createDataFrame([], schemas.INPUTS[name]) for name in ("stage_patients", "stage_labs")}
    lab = dict.fromkeys(schemas.INPUTS["stage_labs"].fieldNames()) | {"LabName": "Sodium"}
    staging["stage_labs"] = spark.createDataFrame([lab | {"LabUnits": u} for u in ("mmol/L", "mg/dL", "")], schemas.INPUTS["stage_labs"])
    found = label_candidates(staging)
    assert "Generate" not in plan(found)
    assert {tuple(r) for r in found.collect()} == {("lab_tests", "Sodium", "mg/dL"), ("lab_units", "mg/dL", None), ("lab_units", "mmol/L", None)}


def test_hashes_clear_keys_only_without_violations(spark):
    def check(rows):
        return may_violate_keys(spark.createDataFrame(rows, "a string, b int"), ["a"], ["a", "b"])

    assert not check([("x", 1), ("x", 2), ("y", 1)])
    assert check([("x", 1), ("x", 1)])
    assert check([(None, 1)])


def test_only_stored_keys_of_incoming_groups_are_compared(spark):
    stored = spark.createDataFrame([("P", 1, 1), ("P", 1, 2), ("P", 2, 1), ("Q", 1, 1)], "p string, a int, t int")
    incoming = spark.createDataFrame([("P", 1), ("P", 1), ("R", 1)], "p string, a int")
    assert {tuple(r) for r in stored_beside(incoming, stored, ["p", "a"], ["p", "a", "t"]).collect()} == {("P", 1, 1), ("P", 1, 2)}
