"""Dense ids and ordered scans do not depend on how rows are partitioned."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tessera.operators.keys import dense_ids, neighbour_rows, running_sum


def _data(spark, n=3000, parts=7):
    rnd = random.Random(5)
    # A hot key holding a third of the rows, as skewed input would.
    rows = [("hot" if i % 3 == 0 else f"k{rnd.randrange(50)}", rnd.randrange(10_000), i,
             rnd.randrange(100)) for i in range(n)]
    return spark.createDataFrame(rows, "k string, t int, u int, v int").repartition(parts)


def test_dense_ids_are_exact_ranks(spark):
    df = _data(spark)
    got = {(r.k, r.t, r.u): r.id for r in dense_ids(df, ["k", "t", "u"], "id").collect()}
    expect = {key: i + 1 for i, key in enumerate(sorted(got))}
    assert got == expect


def test_dense_ids_per_group_restart_and_take_offset(spark):
    df = _data(spark)
    got = dense_ids(df, ["t", "u"], "id", group_by=["k"], offset=F.lit(100)).collect()
    by_key = {}
    for r in got:
        by_key.setdefault(r.k, []).append(((r.t, r.u), r.id))
    for items in by_key.values():
        items.sort()
        assert [i for _, i in items] == list(range(101, 101 + len(items)))


def test_results_do_not_depend_on_partition_count(spark):
    df = _data(spark)
    one = sorted(tuple(r) for r in dense_ids(df.coalesce(1), ["k", "t", "u"], "id").collect())
    many = sorted(tuple(r) for r in dense_ids(df.repartition(13), ["k", "t", "u"], "id").collect())
    assert one == many


def test_neighbour_rows_match_a_sorted_scan(spark):
    df = _data(spark)
    got = {(r.k, r.t, r.u): r.prev_u
           for r in neighbour_rows(df, ["k"], ["t", "u"], ["u"], "prev_").collect()}
    rows = sorted(got)
    expect = {}
    for i, key in enumerate(rows):
        expect[key] = rows[i - 1][2] if i and rows[i - 1][0] == key[0] else None
    assert got == expect


def test_running_sum_matches_a_sorted_scan(spark):
    df = _data(spark)
    got = {(r.k, r.t, r.u): r.run
           for r in running_sum(df, ["k"], ["t", "u"], "v", "run").collect()}
    values = {(r.k, r.t, r.u): r.v for r in df.collect()}
    expect, total, last = {}, 0, None
    for key in sorted(values):
        total = values[key] + (total if key[0] == last else 0)
        last = key[0]
        expect[key] = total
    assert got == expect


def test_next_rows_match_a_sorted_scan(spark):
    df = _data(spark)
    got = {(r.k, r.t, r.u): r.next_u
           for r in neighbour_rows(df, ["k"], ["t", "u"], ["u"], "next_", step=-1).collect()}
    rows = sorted(got)
    assert got == {key: after[2] if after and after[0] == key[0] else None for key, after in zip(rows, [*rows[1:], None])}
