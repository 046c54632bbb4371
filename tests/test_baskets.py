"""Products bought together: a hand-worked case, and customers whose products are dealt into parts."""

from __future__ import annotations

import itertools

from tessera.plans.sales.baskets import bought_pairs, products_bought_together

BOUGHT = {1: [1, 2, 3], 2: [1, 2], 3: [2], 4: [3, 1]}


def test_ranks_others_by_shared_customers(spark):
    lines = [(customer, product) for customer, products in BOUGHT.items() for product in products for _ in range(2)]
    tables = {"OrderDetail": spark.createDataFrame(lines, "CustomerID long, ProductID long"),
              "Product": spark.createDataFrame([(1, "ale"), (2, "bun"), (3, "cod"), (4, "dip")], "ProductID long, ProductName string")}
    got = sorted(tuple(r) for r in products_bought_together(tables, top=1).collect())
    assert got == [("ale", 1, "bun", 2, 2 / 3), ("bun", 1, "ale", 2, 2 / 3), ("cod", 1, "ale", 2, 1.0)]


def test_every_pair_is_met_once_however_the_products_are_dealt(spark):
    sizes = {1: 40, 2: 3, 3: 1, 4: 7}
    rows = [(customer, product) for customer, n in sizes.items() for product in range(n)]
    got = sorted(tuple(r) for r in bought_pairs(spark.createDataFrame(rows, "CustomerID long, ProductID long"), part=5).collect())
    assert got == sorted(pair for n in sizes.values() for pair in itertools.combinations(range(n), 2))
