"""Products that the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.joins import dimension_join
from tessera.operators.keys import materialize

_PART = 500  # products of one customer that one group of rows pairs up


def bought_pairs(bought: DataFrame, part: int = _PART) -> DataFrame:
    """Every two products that a customer bought: ``ProductID`` < ``OtherID``, one row for each such customer.

    ``bought`` holds each customer's different products (``CustomerID``, ``ProductID``).  A customer with very many products
    would be one huge group of pairs.  Their products are dealt into parts instead, and every two parts meet in
    a group of their own, so that many tasks share the customer.
    """
    many = bought.groupBy("CustomerID").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > part).select(
        "CustomerID", F.ceil(F.col("n") / part).cast("int").alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    dealt = dimension_join(bought, many, ["CustomerID"], "left", salt_by=["ProductID"]).select(
        "CustomerID", "ProductID", F.pmod(F.xxhash64("ProductID"), parts).cast("int").alias("own"),
        F.explode(F.sequence(F.lit(0), parts - 1)).alias("met")).select(
        "CustomerID", "ProductID", "own", F.least("own", "met").alias("low"), F.greatest("own", "met").alias("high"))
    other = dealt.select("CustomerID", "low", "high", F.col("ProductID").alias("OtherID"), F.col("own").alias("other_own"))
    # Two products of one part meet where it meets itself; those of different parts where these meet.
    return dealt.join(other, ["CustomerID", "low", "high"]).where(
        "ProductID < OtherID and (low = high or own <> other_own)").select("ProductID", "OtherID")


def products_bought_together(t: dict[str, DataFrame], top: int = 5) -> DataFrame:
    """For each product, the ``top`` others that most of its customers bought too (ties by name).

    ``share`` is the part of the product's customers who bought the other.  Repeated purchases count once.
    """
    bought = materialize(t["OrderDetail"].select("CustomerID", "ProductID").distinct(), "bought")
    counts = bought_pairs(bought).groupBy("ProductID", "OtherID").agg(F.count(F.lit(1)).alias("n_customers"))
    both = counts.select("n_customers", F.inline(F.array(
        F.struct("ProductID", "OtherID"), F.struct(F.col("OtherID").alias("ProductID"), F.col("ProductID").alias("OtherID")))))
    # Product ids are in the order of the names.
    rank = F.row_number().over(Window.partitionBy("ProductID").orderBy(F.desc("n_customers"), "OtherID"))
    best = both.withColumn("OtherRank", rank).where(F.col("OtherRank") <= top)
    buyers = bought.groupBy("ProductID").agg(F.count(F.lit(1)).alias("buyers"))
    names = t["Product"].select("ProductID", "ProductName")
    others = names.select(F.col("ProductID").alias("OtherID"), F.col("ProductName").alias("OtherProductName"))
    return best.join(buyers, "ProductID").join(names, "ProductID").join(others, "OtherID").select(
        "ProductName", "OtherRank", "OtherProductName", "n_customers", (F.col("n_customers") / F.col("buyers")).alias("share"))
