"""Sales jobs on a folder of input tables: each takes ``(spark, source_dir)``.

Report jobs read the sales warehouse built from ``source_dir``'s
``order_extract`` (loading it first when it does not exist yet) and return
a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans.sales import audits, baskets, reports
from tessera.plans.sales.extract import validate_extract
from tessera.plans.sales.normalize import customer_keys
from tessera.plans.sales.warehouse import integrity_checks, run_sales_load, sales_warehouse
from tessera.sources.tables import read_input


def _tables(spark: SparkSession, source_dir: str):
    return sales_warehouse(spark, source_dir)


def sales_extract_validate(spark: SparkSession, source_dir: str) -> DataFrame:
    return validate_extract(read_input(spark, source_dir, "order_extract"))


def sales_extract_load(spark: SparkSession, source_dir: str) -> DataFrame:
    _, counts = run_sales_load(spark, source_dir)
    return counts


def sales_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tables(spark, source_dir)["Region"]


def sales_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tables(spark, source_dir)["Country"]


def sales_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tables(spark, source_dir)["Customer"]


def sales_customer_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_keys(_tables(spark, source_dir)["Customer"])


def sales_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tables(spark, source_dir)["ProductCategory"]


def sales_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tables(spark, source_dir)["Product"]


def sales_order_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tables(spark, source_dir)["OrderDetail"]


def sales_integrity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return integrity_checks(_tables(spark, source_dir))


def customer_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of the customer name with the most order lines."""
    t = _tables(spark, source_dir)
    return reports.customer_order_lines(t, reports.busiest_customer_name(t))


def customer_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total of the customer name with the most order lines."""
    t = _tables(spark, source_dir)
    return reports.customer_total(t, reports.busiest_customer_name(t))


def customer_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_totals(_tables(spark, source_dir))


def region_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.region_totals(_tables(spark, source_dir))


def country_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.country_totals(_tables(spark, source_dir))


def country_rank_in_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.country_rank_in_region(_tables(spark, source_dir))


def top_country_per_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_country_per_region(_tables(spark, source_dir))


def quarterly_customer_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.quarterly_customer_sales(_tables(spark, source_dir))


def quarterly_top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.quarterly_top_customers(_tables(spark, source_dir))


def monthly_sales_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_sales_rank(_tables(spark, source_dir))


def longest_order_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.longest_order_gap(_tables(spark, source_dir))


def count_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.count_countries(_tables(spark, source_dir))


def average_sales_per_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.average_sales_per_customer(_tables(spark, source_dir))


def count_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.count_categories(_tables(spark, source_dir))


def product_revenue_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_revenue_totals(_tables(spark, source_dir))


def category_revenue_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.category_revenue_by_year(_tables(spark, source_dir))


def customer_first_last_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_first_last_order(_tables(spark, source_dir))


def customer_running_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_running_revenue(_tables(spark, source_dir))


def region_yoy_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.region_yoy_growth(_tables(spark, source_dir))


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_products_per_category(_tables(spark, source_dir))


def customer_namesakes(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_namesakes(_tables(spark, source_dir))


def approx_distinct_customers_per_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_distinct_customers_per_product(_tables(spark, source_dir))


def approx_customer_total_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_customer_total_quantiles(_tables(spark, source_dir))


def country_region_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.country_region_conflicts(read_input(spark, source_dir, "order_extract"))


def product_price_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.product_price_conflicts(read_input(spark, source_dir, "order_extract"))


def extract_file_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.extract_file_summary(read_input(spark, source_dir, "order_extract"))


def customer_master(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_master(read_input(spark, source_dir, "order_extract"), _tables(spark, source_dir))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.products_bought_together(_tables(spark, source_dir))
