"""Hand-worked sales cases: a small extract whose normalised tables and reports are known."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from tessera.operators.publish import published
from tessera.plans.sales import reports
from tessera.plans.sales.normalize import build_sales_tables, customer_keys
from tessera.plans.sales.extract import validate_extract
from tessera.sources.tsv import scan_positional_tsv

# Made-up extract lines; '|' stands for a tab.
LINES = [
    "Zoe de Luca|1 Elm|Rome|Italy|South|Tea;Jam;Tea|Drinks;Spreads;Drinks|Hot;Sweet;Cold"
    "|2.50;1.25;9.00|1;2;1|20200101;20200111;20200121",
    "Al Roy|2 Oak|Lyon|France|South|Tea|Drinks|Iced|2.00|3|20200401",
    "Al Roy|3 Ash|Nice|France|West|Jam;Tea;Nut|Spreads;Drinks;Snacks|Sweet;Iced;Dry"
    "|1.25;2.00;4.00|4;2|20200401;20200401;20200402",
    "Bo Li|4 Fir|Bari|Italy|South|Nut|Snacks|Salty|5.00|1|20210115",
]


def write_extract(folder: str, lines: list[str], name: str = "orders_000001.tsv") -> str:
    header = "\t".join(f"f{i}" for i in range(11))
    body = [line.replace("|", "\t") for line in lines]
    text = "\n".join([header, body[0], "", *body[1:]]) + "\n"
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


@pytest.fixture(scope="module")
def fixture_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("extract"))
    write_extract(folder, LINES)
    extract = scan_positional_tsv(spark, folder)
    tables, quarantine = build_sales_tables(extract)
    tables = {n: df.cache() for n, df in tables.items()}
    return extract, tables, quarantine


def rows(df, order=None):
    if order:
        df = df.orderBy(*order)
    return [tuple(r) for r in df.collect()]


def test_positional_scan_numbers_lines_and_skips_header_and_blanks(fixture_tables):
    extract = fixture_tables[0]
    got = rows(extract.select("line_no", "cust_name", "order_dates"), ["line_no"])
    assert [r[0] for r in got] == [2, 4, 5, 6]
    assert got[0][1] == "Zoe de Luca" and got[-1][2] == "20210115"


def test_region_and_country(fixture_tables):
    t = fixture_tables[1]
    assert rows(t["Region"], ["RegionID"]) == [(1, "South"), (2, "West")]
    # The last line naming France says West.
    assert rows(t["Country"], ["CountryID"]) == [(1, "France", 2), (2, "Italy", 1)]


def test_customer_keeps_namesakes_and_splits_at_first_space(fixture_tables):
    t = fixture_tables[1]
    assert rows(t["Customer"], ["CustomerID"]) == [
        (1, "Al", "Roy", "2 Oak", "Lyon", 1),
        (2, "Al", "Roy", "3 Ash", "Nice", 1),
        (3, "Bo", "Li", "4 Fir", "Bari", 2),
        (4, "Zoe", "de Luca", "1 Elm", "Rome", 2),
    ]
    assert dict(rows(customer_keys(t["Customer"]))) == {"Al Roy": 2, "Bo Li": 3,
                                                       "Zoe de Luca": 4}


def test_category_and_product_take_first_occurrence(fixture_tables):
    t = fixture_tables[1]
    assert rows(t["ProductCategory"], ["ProductCategoryID"]) == [
        (1, "Drinks", "Hot"), (2, "Snacks", "Dry"), (3, "Spreads", "Sweet")]
    # Nut's first price comes from an item that has no quantity.
    assert rows(t["Product"], ["ProductID"]) == [
        (1, "Jam", Decimal("1.2500"), 3), (2, "Nut", Decimal("4.0000"), 2),
        (3, "Tea", Decimal("2.5000"), 1)]


def test_order_detail_cuts_ragged_lists_and_moves_namesake_orders(fixture_tables):
    t = fixture_tables[1]
    d = dt.date
    assert rows(t["OrderDetail"], ["OrderID"]) == [
        (1, 4, 3, d(2020, 1, 1), 1), (2, 4, 1, d(2020, 1, 11), 2), (3, 4, 3, d(2020, 1, 21), 1),
        (4, 2, 3, d(2020, 4, 1), 3), (5, 2, 1, d(2020, 4, 1), 4), (6, 2, 3, d(2020, 4, 1), 2),
        (7, 3, 2, d(2021, 1, 15), 1)]


def test_reports_on_fixture(fixture_tables):
    t = fixture_tables[1]
    assert rows(reports.customer_totals(t)) == [("Al Roy", 17.5), ("Zoe de Luca", 7.5),
                                                ("Bo Li", 4.0)]
    assert rows(reports.country_totals(t)) == [("France", 18.0), ("Italy", 12.0)]
    assert rows(reports.monthly_sales_rank(t)) == [("April", 18.0, 1), ("January", 13.0, 2)]
    d = dt.date
    assert rows(reports.longest_order_gap(t)) == [
        (4, "Zoe", "de Luca", "Italy", d(2020, 1, 11), d(2020, 1, 1), 10.0),
        (2, "Al", "Roy", "France", d(2020, 4, 1), d(2020, 4, 1), 0.0),
        (3, "Bo", "Li", "Italy", d(2021, 1, 15), None, None),
    ]


def test_customer_total_and_lines_by_name(fixture_tables):
    t = fixture_tables[1]
    assert rows(reports.customer_total(t, "Al Roy")) == [("Al Roy", 17.5)]
    assert len(rows(reports.customer_order_lines(t, "Al Roy"))) == 3
    with pytest.raises(reports.UnknownCustomerError):
        reports.customer_total(t, "No Body")


def test_ranking_ties_follow_rounding_rules(spark, tmp_path):
    # Made-up lines: totals 10.2 and 10.4 in one region and one quarter.
    lines = [
        "Ann Ash|1 A|X|Aland|North|P|C|D|10.20|1|20200105",
        "Ben Birch|2 B|Y|Bland|North|Q|C|D|10.40|1|20200106",
    ]
    write_extract(str(tmp_path), lines)
    tables, _ = build_sales_tables(scan_positional_tsv(spark, str(tmp_path)))
    # Country ranking uses the unrounded sum: 10.4 first.
    assert [r.Country for r in reports.country_rank_in_region(tables).collect()] == [
        "Bland", "Aland"]
    # Quarterly ranking sees two rounded totals of 10: the lower id first.
    top = reports.quarterly_top_customers(tables).collect()
    assert [(r.CustomerID, r.Total, r.CustomerRank) for r in top] == [(1, 10.0, 1),
                                                                     (2, 10.0, 2)]


def test_invalid_lines_are_quarantined_with_first_reason(spark, tmp_path):
    # Made-up bad lines: no space in the name, a short line, an impossible
    # date, a fractional quantity, a bad price.
    lines = [
        "Cleo|1 A|X|Aland|North|P|C|D|1.00|1|20200105",
        "Dan Dune|1 A|X|Aland|North|P|C|D|1.00|1",
        "Eve East|1 A|X|Aland|North|P|C|D|1.00|1|20200230",
        "Fay Fox|1 A|X|Aland|North|P|C|D|1.00|1.5|20200105",
        "Gus Gray|1 A|X|Aland|North|P|C|D|1,50|1|20200105",
        "Hal Hill|1 A|X|Aland|North|P;Q|C|D|1.00|1;2|20200105",
    ]
    write_extract(str(tmp_path), lines)
    got = dict(
        (r.line_no, r.reason)
        for r in validate_extract(scan_positional_tsv(spark, str(tmp_path))).collect()
    )
    assert got == {2: "name_without_space", 4: "missing_field", 5: "bad_date",
                   6: "bad_quantity", 7: "bad_price"}


def test_load_fails_before_writing_when_a_category_has_no_row(spark, tmp_path):
    from tessera.operators.checks import IntegrityError
    from tessera.plans.sales.warehouse import load_sales

    # Made-up line whose second category has no description, so the
    # ProductCategory table has no row for it and Product cannot resolve it.
    lines = ["Ann Ash|1 A|X|Aland|North|P;Q|C;Lonely|D|1.00;2.00|1;1|20200105;20200106"]
    write_extract(str(tmp_path), lines)
    target = str(tmp_path / "warehouse")
    with pytest.raises(IntegrityError, match="Product"):
        load_sales(scan_positional_tsv(spark, str(tmp_path)), target)
    assert published(spark, target) == (0, [])


def test_reload_leaves_the_same_tables(spark, tmp_path):
    from tessera.plans.sales.warehouse import load_sales, read_sales

    folder = tmp_path / "in"
    folder.mkdir()
    write_extract(str(folder), LINES + ["Cleo|1 A|X|Aland|North|P|C|D|1.00|1|20200105"])
    target = str(tmp_path / "warehouse")

    def snapshot():
        return {n: sorted(tuple(r) for r in df.collect())
                for n, df in read_sales(spark, target).items()}

    first = {r.table_name: r.row_count
             for r in load_sales(scan_positional_tsv(spark, str(folder)), target).collect()}
    assert first["Quarantine"] == 1 and first["OrderDetail"] == 7
    before = snapshot()
    load_sales(scan_positional_tsv(spark, str(folder)), target)
    assert snapshot() == before
    # A load that stopped part-way is a folder that nothing reads.
    os.makedirs(os.path.join(target, "load-stopped", "OrderDetail"))
    assert snapshot() == before


def test_running_yearly_and_top_revenue(fixture_tables):
    t = fixture_tables[1]
    running = rows(reports.customer_running_revenue(t).select("OrderID", "RunningTotal"), ["OrderID"])
    assert running == [(1, 2.5), (2, 5.0), (3, 7.5), (4, 7.5), (5, 12.5), (6, 17.5), (7, 4.0)]
    assert rows(reports.region_yoy_growth(t), ["Region", "Year"]) == [
        ("South", 2020, 7.5, None, None), ("South", 2021, 4.0, 7.5, 4.0 / 7.5 - 1), ("West", 2020, 17.5, None, None)]
    assert rows(reports.top_products_per_category(t, 1), ["ProductCategory"]) == [
        ("Drinks", 1, "Tea", 17.5), ("Snacks", 1, "Nut", 4.0), ("Spreads", 1, "Jam", 7.5)]
