"""Joins to dimensions that are too large to broadcast."""

from __future__ import annotations

import pytest

from tessera.operators.joins import BROADCAST_BYTES_CONF, _salted, dimension_join, mark_known
from tests.test_plans import plan


@pytest.fixture()
def small_limit(spark):
    spark.conf.set(BROADCAST_BYTES_CONF, "2000")
    yield spark
    spark.conf.unset(BROADCAST_BYTES_CONF)


def test_only_large_keys_are_copied(small_limit):
    """Half of the facts belong to key 0; the others are spread over 20,000 keys."""
    fact = small_limit.range(40_000).selectExpr("id", "if(id % 2 = 0, 0, id) as key")
    dim = small_limit.range(40_000).selectExpr("id as key", "id * 2 as twice")
    facts, copies = _salted(fact, dim, ["key"], ["id"])
    assert copies.where("key = 0").count() == 32 == facts.where("key = 0").select("_salt").distinct().count()
    assert copies.count() <= 40_000 + 31 * 1000
    joined = dimension_join(fact, dim, ["key"], "left", salt_by=["id"])
    assert joined.count() == 40_000 == joined.where("twice = 2 * key").count()


def test_known_keys_do_not_move_the_facts(small_limit):
    fact = small_limit.createDataFrame([(i % 500, i) for i in range(3000)] + [(None, -1), (900, -2), (900, -3)], "key int, n int")
    known = small_limit.range(500).selectExpr("cast(id as int) as key")
    marked = mark_known(fact, known, ["key"], "known", salt_by=["n"])
    assert "hashpartitioning" not in plan(marked)
    assert sorted(r.n for r in marked.where("not known").collect()) == [-3, -2, -1] and marked.where("known").count() == 3000
