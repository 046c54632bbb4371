"""Physical plans stay on the JVM, never pair all rows, and cut top-k work before shuffles."""

from __future__ import annotations

import contextlib
import io

import pytest

from tessera.functions.dates import COMPACT_DATE_PATTERN
from tessera.jobs import clinical, sales
from tessera.plans.sales.extract import parse_lines
from tessera.sources.tables import read_input
from tests.conftest import data_dir

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas"]

SALES_REPORTS = ["customer_totals", "region_totals", "country_totals", "country_rank_in_region",
                 "top_country_per_region", "quarterly_customer_sales", "quarterly_top_customers",
                 "monthly_sales_rank", "longest_order_gap", "customer_running_revenue",
                 "region_yoy_growth", "top_products_per_category", "product_revenue_totals"]
CLINICAL_REPORTS = ["readmissions_30d", "patient_admission_summary", "lab_result_deltas",
                    "overlapping_admissions", "daily_census", "latest_lab_per_admission",
                    "lab_results_outside_admission", "age_at_admission", "diagnosis_yearly_counts"]


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", SALES_REPORTS)
def test_sales_plans(spark, name):
    text = plan(getattr(sales, name)(spark, data_dir("sf0.001")))
    assert not [f for f in FORBIDDEN if f in text]


@pytest.mark.parametrize("name", CLINICAL_REPORTS)
def test_clinical_plans(spark, name):
    text = plan(getattr(clinical, name)(spark, data_dir("sf0.001")))
    assert not [f for f in FORBIDDEN if f in text]


def test_top_k_is_limited_before_the_shuffle(spark):
    text = plan(sales.quarterly_top_customers(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text


def test_parsing_checks_each_line_once(spark):
    text = plan(parse_lines(read_input(spark, data_dir("sf0.001"), "order_extract")))
    assert text.count(COMPACT_DATE_PATTERN) == 1
