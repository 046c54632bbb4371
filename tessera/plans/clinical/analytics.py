"""Analytics over the clinical warehouse.

Each function takes the dict of warehouse tables and returns a lazy
DataFrame.  A stay's length in days is (end - start) in microseconds
divided by 86,400,000,000.  Per-patient and per-admission work is written
so that one patient holding a large share of the rows does not end up in
one task: aggregates reduce map-side, neighbours are found in globally sorted
partitions, and interval overlaps are matched inside time buckets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.dates import (completed_years, days_between_ts, hours_between_ts,
                                     micros_between)
from tessera.functions.numbers import blank_to_null_float
from tessera.functions.text import non_blank
from tessera.operators.joins import dimension_join
from tessera.operators.keys import aggregate_rare_keys, materialize, neighbour_rows
from tessera.plans.clinical.staging import drop_date, lab_rows, patient_rows

Tables = dict[str, DataFrame]

ADMISSION = ["patient_id", "admission_id"]
LAB_KEY = ["patient_id", "admission_id", "lab_test_id", "lab_datetime"]


def stay_days(t: Tables) -> DataFrame:
    return t["admissions"].withColumn(
        "stay_days", days_between_ts(F.col("admission_start"), F.col("admission_end"))
    )


def length_of_stay(t: Tables) -> DataFrame:
    """Length of each admission in fractional days (NULL while open)."""
    return stay_days(t).select(*ADMISSION, F.col("stay_days").alias("length_of_stay_days"))


def patient_age(t: Tables, as_of: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """Each patient's age in completed years at ``as_of``."""
    return t["patients"].select(
        "patient_id", completed_years(F.col("patient_dob"), F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz"))
        .alias("age")
    )


def age_at_admission(t: Tables) -> DataFrame:
    """Each admission's patient age in completed years at the admission start."""
    births = t["patients"].select("patient_id", "patient_dob")
    joined = dimension_join(t["admissions"], births, ["patient_id"], "inner",
                            salt_by=ADMISSION)
    return joined.select(*ADMISSION, completed_years(F.col("patient_dob"),
                                                     F.col("admission_start")).alias("age_years"))


def readmissions_30d(t: Tables, window_days: int = 30) -> DataFrame:
    """Admissions whose patient's next admission starts within ``window_days`` after discharge.

    Admissions are ordered by start, then id, per patient; the next one is
    found in sorted partitions, not by a per-patient window.
    """
    adm = t["admissions"].select(*ADMISSION, "admission_start", "admission_end")
    nxt = neighbour_rows(adm, ["patient_id"], ["admission_start", "admission_id"],
                         ["admission_id", "admission_start"], "next_", step=-1)
    gap = micros_between(F.col("admission_end"), F.col("next_admission_start"))
    limit = window_days * 86_400_000_000
    return nxt.where(
        F.col("admission_end").isNotNull() & F.col("next_admission_id").isNotNull()
        & (gap >= 0) & (gap <= limit)
    ).select(*ADMISSION, F.col("next_admission_id").alias("next_admission_id"),
             (gap.cast("double") / F.lit(86_400_000_000.0)).alias("days_between"))


def patient_admission_summary(t: Tables) -> DataFrame:
    """Per patient: admissions, first and last start, days in hospital and lab result count."""
    adm = stay_days(t).groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("n_admissions"),
        F.min("admission_start").alias("first_start"),
        F.max("admission_start").alias("last_start"),
        F.sum("stay_days").alias("total_stay_days"),
    )
    labs = t["admission_lab_results"].groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("n_lab_results"))
    return t["patients"].select("patient_id").join(adm, "patient_id", "left").join(
        labs, "patient_id", "left"
    ).select(
        "patient_id", F.coalesce("n_admissions", F.lit(0)).alias("n_admissions"),
        "first_start", "last_start", "total_stay_days",
        F.coalesce("n_lab_results", F.lit(0)).alias("n_lab_results"),
    )


def diagnosed_admissions(t: Tables) -> DataFrame:
    return t["admission_primary_diagnoses"].join(stay_days(t), ADMISSION)


def length_of_stay_by_diagnosis(t: Tables) -> DataFrame:
    """Admissions, closed admissions and mean stay per primary diagnosis code."""
    per = diagnosed_admissions(t).groupBy("diagnosis_code").agg(
        F.count(F.lit(1)).alias("n_admissions"),
        F.count("admission_end").alias("n_closed"),
        F.avg("stay_days").alias("avg_stay_days"),
    )
    return per.join(t["diagnosis_codes"], "diagnosis_code", "left").select(
        "diagnosis_code", "diagnosis_description", "n_admissions", "n_closed", "avg_stay_days"
    )


def diagnosis_yearly_counts(t: Tables) -> DataFrame:
    """Admissions per diagnosis code and admission year, ranked within the year."""
    per = diagnosed_admissions(t).groupBy(
        F.year("admission_start").alias("year"), "diagnosis_code"
    ).agg(F.count(F.lit(1)).alias("n_admissions"))
    w = Window.partitionBy("year").orderBy(F.desc("n_admissions"), "diagnosis_code")
    return per.select(F.col("year").cast("int").alias("year"), "diagnosis_code", "n_admissions",
                      F.row_number().over(w).cast("int").alias("rank"))


def lab_test_stats(t: Tables) -> DataFrame:
    """Count, range and mean of stored values per lab test (units pooled as stored)."""
    v = F.col("lab_value").cast("double")
    per = t["admission_lab_results"].groupBy("lab_test_id").agg(
        F.count(F.lit(1)).alias("n_results"),
        F.count("lab_value").alias("n_values"),
        F.min(v).alias("min_value"), F.max(v).alias("max_value"), F.avg(v).alias("mean_value"),
    )
    return per.join(t["lab_tests"].select("lab_test_id", "lab_name"), "lab_test_id", "left").select(
        "lab_test_id", "lab_name", "n_results", "n_values", "min_value", "max_value", "mean_value"
    )


def latest_lab_per_admission(t: Tables) -> DataFrame:
    """The most recent result of each test in each admission."""
    per = aggregate_rare_keys(
        t["admission_lab_results"], ["patient_id", "admission_id", "lab_test_id"],
        F.max(F.struct("lab_datetime", "lab_value")).alias("last"),
        F.count(F.lit(1)).alias("n_results"),
    )
    return per.select("patient_id", "admission_id", "lab_test_id",
                      F.col("last.lab_datetime").alias("latest_datetime"),
                      F.col("last.lab_value").alias("latest_value"), "n_results")


def demographic_counts(t: Tables) -> DataFrame:
    """Patient counts per (gender, race, language) label combination, NULL included."""
    per = t["patients"].groupBy("patient_gender", "patient_race", "patient_language").agg(
        F.count(F.lit(1)).alias("n_patients"))
    g = t["genders"].select(F.col("gender_id").alias("patient_gender"),
                            F.col("gender_desc").alias("gender"))
    r = t["races"].select(F.col("race_id").alias("patient_race"), F.col("race_desc").alias("race"))
    lang = t["languages"].select(F.col("language_id").alias("patient_language"),
                                 F.col("language_desc").alias("language"))
    out = per.join(g, "patient_gender", "left").join(r, "patient_race", "left").join(
        lang, "patient_language", "left")
    return out.groupBy("gender", "race", "language").agg(
        F.sum("n_patients").cast("bigint").alias("n_patients"))


def lab_results_outside_admission(t: Tables) -> DataFrame:
    """Lab results timed before their admission started or after it ended."""
    adm = t["admissions"].select(*ADMISSION, "admission_start", "admission_end")
    joined = dimension_join(t["admission_lab_results"], adm, ADMISSION, "inner", salt_by=LAB_KEY)
    side = F.when(F.col("lab_datetime") < F.col("admission_start"), "before").when(
        F.col("admission_end").isNotNull() & (F.col("lab_datetime") > F.col("admission_end")),
        "after")
    return joined.select(*LAB_KEY, side.alias("side")).where(F.col("side").isNotNull())


def overlapping_admissions(t: Tables, bucket_days: int = 7) -> DataFrame:
    """Pairs of one patient's admissions whose stays [start, end) share an instant.

    A NULL end is open-ended; an empty or negative stay never overlaps.  Two
    stays overlap exactly when the later-starting one starts inside the
    other.  Each stay is spread over the ``bucket_days`` buckets it covers
    (open stays up to the patient's last admission start) and each start is
    probed only in its own bucket, so candidate pairs are limited to stays
    active in the same bucket rather than all pairs of a patient.
    """
    adm = t["admissions"].where(
        F.col("admission_end").isNull() | (F.col("admission_end") > F.col("admission_start"))
    ).select(*ADMISSION, "admission_start", "admission_end")

    def bucket(ts):
        # Calendar days since 1970-01-01 of the zone-less timestamp, in buckets.
        return F.floor(F.unix_date(F.to_date(ts)) / F.lit(bucket_days)).cast("bigint")

    last_start = adm.groupBy("patient_id").agg(F.max("admission_start").alias("_last"))
    cover_end = F.coalesce(F.least(F.col("admission_end"), F.col("_last")), F.col("_last"))
    build = dimension_join(adm, last_start, ["patient_id"], "inner", salt_by=ADMISSION).select(
        "patient_id", F.col("admission_id").alias("id_a"),
        F.col("admission_start").alias("start_a"), F.col("admission_end").alias("end_a"),
        F.explode(F.sequence(bucket(F.col("admission_start")),
                             F.greatest(bucket(cover_end), bucket(F.col("admission_start")))))
        .alias("bucket"),
    )
    probe = adm.select("patient_id", F.col("admission_id").alias("id_b"),
                       F.col("admission_start").alias("start_b"),
                       bucket(F.col("admission_start")).alias("bucket"))
    pairs = build.join(probe, ["patient_id", "bucket"]).where(
        (F.struct("start_a", "id_a") < F.struct("start_b", "id_b"))
        & (F.col("end_a").isNull() | (F.col("start_b") < F.col("end_a")))
    )
    return pairs.select(
        "patient_id", F.least("id_a", "id_b").alias("admission_id_a"),
        F.greatest("id_a", "id_b").alias("admission_id_b"),
    )


def daily_census(t: Tables) -> DataFrame:
    """Admissions in hospital, admitted and discharged on each calendar day.

    Daily starts and discharges are counted first (one row per day), then
    running totals give the census: in house on day D are the admissions
    started by D minus those discharged before D.  Stays that end before
    they start are ignored.
    """
    adm = t["admissions"].where(
        F.col("admission_end").isNull() | (F.col("admission_end") >= F.col("admission_start"))
    ).select(F.to_date("admission_start").alias("s"), F.to_date("admission_end").alias("e"))
    starts = adm.groupBy(F.col("s").alias("day")).agg(F.count(F.lit(1)).alias("admitted"))
    ends = adm.where(F.col("e").isNotNull()).groupBy(F.col("e").alias("day")).agg(
        F.count(F.lit(1)).alias("discharged"))
    span = adm.agg(F.min("s").alias("lo"), F.greatest(F.max("s"), F.max("e")).alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    daily = days.join(starts, "day", "left").join(ends, "day", "left").fillna(
        0, ["admitted", "discharged"])
    # One row per calendar day of the span: a bounded, ordered running total.
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return daily.select(
        "day",
        (F.sum("admitted").over(upto) - F.coalesce(F.sum("discharged").over(before), F.lit(0)))
        .cast("bigint").alias("in_house"),
        F.col("admitted").cast("bigint").alias("admitted"),
        F.col("discharged").cast("bigint").alias("discharged"),
    )


def lab_result_deltas(t: Tables) -> DataFrame:
    """Change of each lab result from the previous result of the same test in the same admission."""
    labs = t["admission_lab_results"].select(*LAB_KEY, "lab_value")
    prev = neighbour_rows(labs, ["patient_id", "admission_id", "lab_test_id"], ["lab_datetime"],
                          ["lab_datetime", "lab_value"], "prev_", step=1)
    return prev.select(
        *LAB_KEY,
        F.col("prev_lab_datetime").alias("prev_datetime"),
        F.col("prev_lab_value").alias("prev_value"),
        (F.col("lab_value").cast("double") - F.col("prev_lab_value").cast("double")).alias("delta"),
        hours_between_ts(F.col("prev_lab_datetime"), F.col("lab_datetime")).alias("hours_since"),
    )


def approx_lab_value_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of stored values per test."""
    q = F.percentile_approx(F.col("lab_value").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return t["admission_lab_results"].where(F.col("lab_value").isNotNull()).groupBy(
        "lab_test_id").agg(q.alias("q")).select(
        "lab_test_id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))


def approx_distinct_patients_per_test(t: Tables, lg_k: int = 12) -> DataFrame:
    """Estimated distinct patients per lab test, from a mergeable HyperLogLog sketch."""
    return t["admission_lab_results"].groupBy("lab_test_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", lg_k)).cast("double")
        .alias("approx_patients"))


def lab_unit_conflicts(stage_labs: DataFrame) -> DataFrame:
    """Lab test names staged with two or more units, and the unit the lookup keeps."""
    rows = stage_labs.where(non_blank("LabName") & non_blank("LabUnits"))
    per = rows.groupBy(F.col("LabName").alias("lab_name")).agg(
        F.array_sort(F.collect_set("LabUnits")).alias("units"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return per.where(F.size("units") > 1).select(
        "lab_name", "units", F.col("units")[0].alias("chosen_unit"), "n_rows")


def accepted_labs(stage_labs: DataFrame, t: Tables) -> DataFrame:
    """Staged lab rows that the load accepts, with their value as a 4-byte float (``value``), written once."""
    rows = lab_rows(stage_labs, t["lab_tests"], t["admissions"]).where(F.col("reason").isNull())
    return materialize(rows.withColumn("value", blank_to_null_float(F.col("LabValue"))).drop("reason", "LabValue", "AdmissionID"), "accepted-labs")


def lab_results_by_unit(stage_labs: DataFrame, t: Tables) -> DataFrame:
    """Count, range and mean of lab values per test and unit, so that units are never pooled.

    Rows that differ in their drop or value only are one result; the earliest drop gives its value, and there
    the smallest one.  Results without a unit are a group of their own.
    """
    rows = accepted_labs(stage_labs, t).withColumn("unit", F.nullif("LabUnits", F.lit("")))
    results = aggregate_rare_keys(
        rows.drop("LabUnits", "lab_test_id"), ["PatientID", "admission_id", "LabName", "unit", "LabDateTime"],
        F.min(F.struct("src_file", F.col("value").isNull().alias("blank"), "value"))["value"].cast("double").alias("v"))
    return results.groupBy(F.col("LabName").alias("lab_name"), "unit").agg(
        F.count(F.lit(1)).alias("n_results"), F.count("v").alias("n_values"),
        F.min("v").alias("min_value"), F.max("v").alias("max_value"), F.avg("v").alias("mean_value"))


def lab_value_corrections(stage_labs: DataFrame, t: Tables) -> DataFrame:
    """Stored lab results whose last drop sent another value than the first, which the load keeps."""
    sent = F.struct("src_file", "value")
    per = aggregate_rare_keys(
        accepted_labs(stage_labs, t).drop("LabName", "LabUnits"), ["PatientID", "admission_id", "lab_test_id", "LabDateTime"],
        F.min(sent).alias("first"), F.max(sent).alias("last"))
    return per.where((F.col("first.src_file") < F.col("last.src_file")) & ~F.col("first.value").eqNullSafe(F.col("last.value"))).select(
        F.col("PatientID").alias("patient_id"), "admission_id", "lab_test_id", F.col("LabDateTime").alias("lab_datetime"),
        F.col("first.value").alias("stored_value"), F.col("last.value").alias("latest_value"),
        F.col("last.src_file").alias("latest_file"))


def patient_history(stage_patients: DataFrame) -> DataFrame:
    """Every version of each patient's record over the drops, with the dates between which it held.

    Each drop date has one record of a patient (the smallest, if rows differ), so a patient has at most as many
    rows in the window as there are drop dates.
    """
    labels = {"gender": "PatientGender", "race": "PatientRace", "marital_status": "PatientMaritalStatus",
              "language": "PatientLanguage"}
    text = {name: F.nullif(column, F.lit("")).alias(name) for name, column in labels.items()}
    record = F.struct(text["gender"], F.col("PatientDateOfBirth").alias("date_of_birth"), text["race"], text["marital_status"],
                      text["language"],
                      blank_to_null_float(F.col("PatientPopulationPercentageBelowPoverty")).alias("pct_below_poverty"))
    day = F.to_date(F.nullif(drop_date("src_file"), F.lit("")), "yyyyMMdd")
    daily = patient_rows(stage_patients).where(F.col("reason").isNull()).groupBy(
        F.col("PatientID").alias("patient_id"), day.alias("valid_from")).agg(F.min(record).alias("record"))
    order = Window.partitionBy("patient_id").orderBy("valid_from")
    changed = daily.withColumn("before", F.lag("record").over(order)).where(
        F.col("before").isNull() | ~F.col("record").eqNullSafe(F.col("before")))
    return changed.select("patient_id", F.row_number().over(order).alias("version"), "valid_from",
                          F.lead("valid_from").over(order).alias("valid_to"), "record.*")
