"""Assistant jobs on a folder of input tables: each takes ``(spark, source_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans.assistant import answers, responses
from tessera.plans.assistant.run_sql import run_sql as run_checked_sql
from tessera.plans.clinical.warehouse import clinical_warehouse
from tessera.plans.sales.warehouse import sales_warehouse
from tessera.sources.tables import read_input

# A question the assistant advertises, answered over both warehouse models:
# revenue per region and year next to the number of admissions that year.
REGION_YEAR_SQL = """
WITH sales AS (
  SELECT r.Region, year(o.OrderDate) AS year,
         round(sum(p.ProductUnitPrice * o.QuantityOrdered), 2) AS revenue
  FROM OrderDetail o
  JOIN Product p ON p.ProductID = o.ProductID
  JOIN Customer c ON c.CustomerID = o.CustomerID
  JOIN Country k ON k.CountryID = c.CountryID
  JOIN Region r ON r.RegionID = k.RegionID
  GROUP BY r.Region, year(o.OrderDate)
), stays AS (
  SELECT year(admission_start) AS year, count(*) AS admissions
  FROM admissions GROUP BY year(admission_start)
)
SELECT s.Region, s.year, CAST(s.revenue AS DOUBLE) AS revenue, t.admissions
FROM sales s LEFT JOIN stays t ON t.year = s.year
ORDER BY s.Region, s.year
"""


def extract_sql_column(spark: SparkSession, source_dir: str) -> DataFrame:
    return responses.extract_sql_column(read_input(spark, source_dir, "assistant_responses"))


def question_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    return responses.question_frequency(read_input(spark, source_dir, "assistant_responses"))


def sql_response_read_only_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return responses.sql_response_read_only_check(
        read_input(spark, source_dir, "assistant_responses"))


def _warehouse(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    tables = {**sales_warehouse(spark, source_dir), **clinical_warehouse(spark, source_dir)}
    tables.pop("Quarantine", None)
    return tables


def answered_sql_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run every stored answer that is a query over both warehouses; report its rows or its error."""
    return answers.answered_sql_results(read_input(spark, source_dir, "assistant_responses"),
                                        lambda session: _warehouse(session, source_dir))


def run_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per region and year beside yearly admissions, as user SQL over both models."""
    return run_checked_sql(spark, REGION_YEAR_SQL, _warehouse(spark, source_dir))
