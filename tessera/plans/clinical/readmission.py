"""How likely a patient is to return within 30 days of a discharge.

A logistic regression learns from discharges whose 30 days had passed at a given moment and scores those from
then on.  It sees only what was known at the discharge: age, length of stay, and how long before this admission the
last one was.  A count of all earlier admissions is no such fact, as it grows with the years on record.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.dates import days_between_ts
from tessera.operators.joins import dimension_join
from tessera.operators.keys import materialize, neighbour_rows
from tessera.plans.clinical.analytics import ADMISSION, Tables, readmissions_30d

FEATURES = ["age", "stay", "first", "recent", "returned"]


def discharges(t: Tables) -> DataFrame:
    """Every discharge with the facts known by then (``FEATURES``) and whether the patient was ``readmitted``."""
    order = ["admission_start", "admission_id"]
    before = neighbour_rows(t["admissions"], ["patient_id"], order, ["admission_start"], "previous_")
    closed = before.where(F.col("admission_end") >= F.col("admission_start"))
    born = dimension_join(closed, t["patients"].select("patient_id", "patient_dob"), ["patient_id"], "left", salt_by=ADMISSION)
    back = readmissions_30d(t).select(*ADMISSION, F.lit(True).alias("back"))
    gap = days_between_ts(F.col("previous_admission_start"), F.col("admission_start"))
    return born.join(back, ADMISSION, "left").select(
        *ADMISSION, "admission_end", F.coalesce("back", F.lit(False)).alias("readmitted"),
        F.coalesce(days_between_ts(F.col("patient_dob"), F.col("admission_end")) / 365.25, F.lit(0.0)).alias("age"),
        F.log1p(days_between_ts(F.col("admission_start"), F.col("admission_end"))).alias("stay"),
        gap.isNull().cast("double").alias("first"),
        F.coalesce(F.exp(-gap / 90), F.lit(0.0)).alias("recent"),
        F.coalesce((gap <= 30).cast("double"), F.lit(0.0)).alias("returned"))


def readmission_risk(t: Tables, since: dt.datetime, window_days: int = 30) -> DataFrame:
    """``risk`` (0 to 1) and ``readmitted`` of every discharge at or after ``since``.

    Only discharges at least ``window_days`` before ``since`` are learned from, as the outcome of others was open.  If all of
    these ended alike, their rate is everyone's risk; without any, it is one half.
    """
    rows = materialize(discharges(t), "discharges")
    at, known = (F.lit(x.isoformat(sep=" ")).cast("timestamp_ntz") for x in (since, since - dt.timedelta(days=window_days)))
    past = rows.where(F.col("admission_end") <= known).withColumn("label", F.col("readmitted").cast("double"))
    scored = rows.where(F.col("admission_end") >= at)
    rate = past.agg(F.avg("label").alias("rate")).first()["rate"]
    if rate is None or rate in (0.0, 1.0):
        return scored.select(*ADMISSION, "readmitted", F.lit(0.5 if rate is None else rate).alias("risk"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
        LogisticRegression(regParam=0.01, probabilityCol="p"),
    ]).fit(past)
    # Sums of doubles differ in their last digits with the order of tasks.
    return model.transform(scored).select(*ADMISSION, "readmitted", F.round(vector_to_array("p")[1], 6).alias("risk"))
