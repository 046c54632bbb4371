"""Lookup ids that a day-by-day replay of the staging drops assigns.

Replaying drops in date order as insert-if-absent loads numbers the labels
first seen on date D after every label seen earlier, in code-point order
within D.  Ids are never reused or changed, so the id of a label is its
rank by (first date seen, label) within its lookup.  That rank is computed
here in one pass over the staging tables instead of one load per date; the
tests check it against an actual per-date replay of the incremental load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import non_blank
from tessera.operators.keys import dense_ids, materialize
from tessera.plans.clinical.load import PATIENT_LABELS
from tessera.plans.clinical.staging import drop_date


def first_seen_labels(staging: dict[str, DataFrame]) -> DataFrame:
    """``(lookup, label, first_date)``: the earliest drop date each label appears on."""
    patients = staging["stage_patients"]
    labs = staging["stage_labs"]
    parts = [
        patients.where(non_blank(col)).select(
            F.lit(lookup).alias("lookup"), F.col(col).alias("label"),
            drop_date(F.col("src_file")).alias("d"))
        for lookup, col in PATIENT_LABELS
    ]
    parts.append(labs.where(non_blank("LabUnits")).select(
        F.lit("lab_units").alias("lookup"), F.col("LabUnits").alias("label"),
        drop_date(F.col("src_file")).alias("d")))
    parts.append(labs.where(non_blank("LabName") & non_blank("LabUnits")).select(
        F.lit("lab_tests").alias("lookup"), F.col("LabName").alias("label"),
        drop_date(F.col("src_file")).alias("d")))
    return reduce(DataFrame.unionByName, parts).groupBy("lookup", "label").agg(
        F.min("d").alias("first_date"))


def replayed_lookup_ids(staging: dict[str, DataFrame]) -> DataFrame:
    """``(lookup, label, id)`` after replaying every drop date in order."""
    seen = materialize(first_seen_labels(staging), "first-seen-labels")
    numbered = dense_ids(seen, ["first_date", "label"], "id", group_by=["lookup"], id_type="int")
    return numbered.select("lookup", "label", "id")
