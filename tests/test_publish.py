"""Loads are published as a whole: simultaneous callers neither fail nor store anything twice."""

from __future__ import annotations

import os
import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from tessera.jobs import clinical, sales
from tessera.operators.publish import PublishConflict, new_folder, publish, published
from tessera.plans.clinical.warehouse import NAME_CONF
from tessera.sources.tables import MissingColumnsError, read_input
from tests.conftest import data_dir


def test_versions_add_up_and_conflicts_fail(spark, scratch_dir):
    home = os.path.join(scratch_dir, "home")
    assert published(spark, home) == (0, [])
    a, b, c = (new_folder(home) for _ in range(3))
    publish(spark, home, a, 0)
    publish(spark, home, b, 1)
    assert published(spark, home) == (2, [a, b])
    with pytest.raises(PublishConflict):
        publish(spark, home, c, 1)
    publish(spark, home, c, 2, full=True)
    assert published(spark, home) == (3, [c])


@pytest.mark.parametrize("left", [".half-written", "0000000002"])
def test_a_stop_while_publishing_disturbs_nobody(spark, scratch_dir, left):
    home = os.path.join(scratch_dir, "home")
    a, b = new_folder(home), new_folder(home)
    publish(spark, home, a, 0)
    open(os.path.join(home, "_versions", left), "w").close()  # an empty file, as a writer leaves it that stops
    version, folders = published(spark, home)
    assert folders == [a]
    publish(spark, home, b, version)
    assert published(spark, home)[1] == [a, b]


def _copy(scratch_dir, tables):
    """A folder of input tables that no other test has loaded."""
    folder = os.path.join(scratch_dir, "in")
    os.makedirs(folder)
    for name in tables:
        shutil.copy(os.path.join(data_dir("sf0.001"), f"{name}.parquet"), folder)
    return folder


def test_first_calls_at_once(spark, scratch_dir):
    stage = ["stage_patients", "stage_admissions", "stage_diagnoses", "stage_labs"]
    folder = _copy(scratch_dir, ["order_extract", *stage])
    with ThreadPoolExecutor(4) as pool:
        calls = [pool.submit(lambda job=job: sorted(map(tuple, job(spark, folder).collect())))
                 for job in (sales.sales_region, sales.sales_region, clinical.clinical_genders, clinical.clinical_genders)]
        region, again, genders, also = (c.result() for c in calls)
    assert region == again and len(region) == len({r[1] for r in region}) > 0
    assert genders == also and len(genders) == len({g[1] for g in genders}) > 0
    table = sales.region_totals(spark, folder)
    sales.sales_extract_load(spark, folder)  # a load does not disturb a reader that began before it
    assert table.count() == len(region)


def test_named_warehouse_grows_by_drops(spark, scratch_dir):
    stage = ["stage_patients", "stage_admissions", "stage_diagnoses", "stage_labs"]
    full = _copy(scratch_dir, stage)
    part = os.path.join(scratch_dir, "part")
    for name in stage:
        df = spark.read.parquet(f"{full}/{name}.parquet")
        df.where("regexp_extract(src_file, '([0-9]{8})', 1) < '20210101'").write.parquet(f"{part}/{name}.parquet")
    spark.conf.set(NAME_CONF, "grows")
    try:
        clinical.clinical_load(spark, part)
        before = {r["gender_id"]: r["gender_desc"] for r in clinical.clinical_genders(spark, part).select("gender_id", "gender_desc").collect()}
        patients = clinical.clinical_patients(spark, part).count()
        first = {tuple(r) for r in clinical.clinical_load(spark, full).collect()}
        after = {r["gender_id"]: r["gender_desc"] for r in clinical.clinical_genders(spark, full).select("gender_id", "gender_desc").collect()}
        assert before.items() <= after.items() and patients < clinical.clinical_patients(spark, full).count()
        assert {tuple(r) for r in clinical.clinical_load(spark, full).collect()} == first
    finally:
        spark.conf.unset(NAME_CONF)


def test_missing_column_fails_by_name(spark, scratch_dir):
    spark.read.parquet(f"{data_dir('sf0.001')}/stage_patients.parquet").drop("PatientGender", "PatientRace").write.parquet(
        f"{scratch_dir}/stage_patients.parquet")
    with pytest.raises(MissingColumnsError, match="PatientGender, PatientRace"):
        read_input(spark, scratch_dir, "stage_patients")
