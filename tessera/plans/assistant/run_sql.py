"""Running a user's SQL over the warehouse tables."""

from __future__ import annotations

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.assistant.responses import read_only_verdict


class RejectedQueryError(ValueError):
    """The text is not exactly one read-only query."""


def register_views(tables: dict[str, DataFrame], prefix: str = "") -> list[str]:
    """Register each table as a temporary view named ``prefix + name``."""
    names = []
    for name, df in tables.items():
        df.createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names


def run_sql(spark: SparkSession, sql: str, tables: dict[str, DataFrame],
            prefix: str = "") -> DataFrame:
    """Run ``sql`` (Spark SQL) over ``tables`` registered as views.

    The text is screened first, and Spark itself must accept it as a query to describe, which no
    statement that writes is; a rejected text raises ``RejectedQueryError`` with the reason.  The views
    exist only while the query is analysed (a same-named temporary view of
    the session is replaced and then dropped).  The result is a lazy
    DataFrame; nothing is collected here.
    """
    verdict = spark.range(1).select(read_only_verdict(F.lit(sql)).alias("v")).first()["v"]
    if verdict is not None:
        raise RejectedQueryError(verdict)
    names = register_views(tables, prefix)
    try:
        try:
            spark.sql(f"DESCRIBE QUERY {sql}")
        except ParseException as error:
            raise RejectedQueryError("not_a_query") from error
        return spark.sql(sql)
    finally:
        for name in names:
            spark.catalog.dropTempView(name)
