"""Streaming jobs: stop and restart part-way, then compare with the batch results."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.jobs import clinical, sales, streams
from tessera.plans.clinical.load import build_clinical
from tessera.plans.clinical.warehouse import read_staging
from tessera.plans.sales.extract import validate_extract
from tessera.sources.tables import read_input
from tessera.streaming.extract_validation import start_extract_validation
from tessera.streaming.labs import (read_hourly_lab_counts, read_lab_results,
                                    start_hourly_lab_counts, start_lab_results)
from tessera.streaming.sources import stream_table
from tests.conftest import data_dir


def _drop_files(df, folder, pieces, order_col):
    """Write ``df`` as ``pieces`` Parquet files, split along ``order_col``, oldest first."""
    # Small test tables only: one ordered window is fine here.
    ranked = df.withColumn("_b", F.ntile(pieces).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, pieces + 1):
        path = os.path.join(folder, f"part{i:02d}")
        ranked.where(F.col("_b") == i).drop("_b").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _arrive(spark, src, dst, name):
    """Copy one written piece into the stream folder as a single new file."""
    df = spark.read.parquet(src)
    tmp = dst + "_staging_" + os.path.basename(src)
    df.coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.rename(os.path.join(tmp, part), os.path.join(dst, f"{name}_{os.path.basename(src)}.parquet"))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda r: tuple((v is None, v if v is not None else 0) for v in r))


def test_extract_validation_survives_restart(spark, scratch_dir):
    src = data_dir("odd")
    extract = read_input(spark, src, "order_extract")
    pieces = _drop_files(extract, os.path.join(scratch_dir, "pieces"), 3, "line_no")
    incoming = os.path.join(scratch_dir, "incoming")
    os.makedirs(incoming)
    sink, ckpt = os.path.join(scratch_dir, "quarantine"), os.path.join(scratch_dir, "ckpt")
    for piece in pieces:  # each arrival is processed by a fresh run of the job
        _arrive(spark, piece, incoming, "order_extract")
        q = start_extract_validation(
            stream_table(spark, incoming, "order_extract", glob="*.parquet"), sink, ckpt,
            available_now=True)
        q.awaitTermination()
    got = spark.read.parquet(sink)
    assert got.count() == got.dropDuplicates(["src_file", "line_no"]).count()
    assert _rows(got.select("src_file", "line_no", "reason")) == _rows(validate_extract(extract))


def test_lab_stream_equals_batch_load(spark, scratch_dir):
    src = data_dir("sf0.001")
    staging = read_staging(spark, src)
    tables, _ = build_clinical(staging)
    lab_tests = tables["lab_tests"].cache()
    admissions = tables["admissions"].cache()
    pieces = _drop_files(staging["stage_labs"], os.path.join(scratch_dir, "pieces"), 3,
                         "src_file")
    incoming = os.path.join(scratch_dir, "incoming")
    os.makedirs(incoming)
    results = os.path.join(scratch_dir, "results")
    for piece in pieces:
        _arrive(spark, piece, incoming, "stage_labs")
        q = start_lab_results(stream_table(spark, incoming, "stage_labs", glob="*.parquet"),
                              lab_tests, admissions, results, os.path.join(scratch_dir, "rej"),
                              os.path.join(scratch_dir, "ckpt"), available_now=True)
        q.awaitTermination()
    assert {name.split("=")[0] for name in os.listdir(results) if "=" in name} == {"bucket"}
    got = read_lab_results(spark, results)
    assert _rows(got) == _rows(tables["admission_lab_results"])


def test_hourly_counts_add_late_rows(spark, scratch_dir):
    src = data_dir("sf0.001")
    labs = read_input(spark, src, "stage_labs")
    # Arrival order by time: later pieces carry rows for hours already counted.
    pieces = _drop_files(labs, os.path.join(scratch_dir, "pieces"), 3, "src_file")
    incoming = os.path.join(scratch_dir, "incoming")
    os.makedirs(incoming)
    checkpoint = os.path.join(scratch_dir, "ckpt")
    for piece in pieces:
        _arrive(spark, piece, incoming, "stage_labs")
        q = start_hourly_lab_counts(stream_table(spark, incoming, "stage_labs", glob="*.parquet"),
                                    checkpoint, available_now=True)
        q.awaitTermination()
    expect = labs.where((F.col("LabName") != "") & F.col("LabDateTime").isNotNull()).groupBy(
        F.col("LabName").alias("lab_name"),
        F.date_trunc("hour", F.col("LabDateTime")).cast("timestamp_ntz").alias("window_start"),
    ).agg(F.count(F.lit(1)).alias("n_rows"))
    assert _rows(read_hourly_lab_counts(spark, checkpoint)) == _rows(expect)


def test_jobs_stream_tables_of_one_file_and_of_many(spark, scratch_dir):
    """The streams end with what the batch jobs find, whether a table is a file or a folder of files."""
    tables = ["order_extract", "stage_patients", "stage_admissions", "stage_diagnoses", "stage_labs"]
    for name in tables:
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    found = []
    for folder in (data_dir("sf0.001"), scratch_dir):
        assert _rows(streams.stream_extract_validate(spark, folder)) == _rows(sales.sales_extract_validate(spark, folder))
        assert _rows(streams.clinical_labs_stream(spark, folder)) == _rows(clinical.clinical_lab_results(spark, folder))
        found.append(_rows(streams.stream_hourly_lab_counts(spark, folder)))
        assert _rows(streams.stream_hourly_lab_counts(spark, folder)) == found[-1]  # a second run counts nothing twice
    assert found[0] == found[1] and sum(r[2] for r in found[0]) == spark.read.parquet(f"{scratch_dir}/stage_labs.parquet").where(
        "LabName <> '' and LabDateTime is not null").count()


def test_a_stream_without_files_has_no_counts(spark, scratch_dir):
    query = start_hourly_lab_counts(stream_table(spark, scratch_dir, "stage_labs", glob="*.parquet"), f"{scratch_dir}/ckpt", available_now=True)
    query.awaitTermination()
    assert read_hourly_lab_counts(spark, f"{scratch_dir}/ckpt").count() == 0
