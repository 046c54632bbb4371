"""Conflicts the normalisation resolves silently, reported for data stewards.

The extract repeats a country's region and a product's price on every
line.  When lines disagree, normalisation keeps one value by a fixed rule
(last line for a country's region, first item for a product's price);
these reports list where that happened and which value was kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera import schemas
from tessera.operators.reshape import zip_explode
from tessera.plans.sales.extract import LINE_ORDER, parse_lines


def country_region_conflicts(extract: DataFrame) -> DataFrame:
    """Countries that valid lines place in two or more regions, with the region kept."""
    valid = parse_lines(extract).where(F.col("reason").isNull())
    per = valid.groupBy("country").agg(
        F.array_sort(F.collect_set("region")).alias("Regions"),
        F.max(F.struct(*[F.col(c) for c in LINE_ORDER], F.col("region"))).alias("last"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    return per.where(F.size("Regions") > 1).select(
        F.col("country").alias("Country"), "Regions",
        F.col("last.region").alias("ChosenRegion"), "n_lines",
    )


def product_price_conflicts(extract: DataFrame) -> DataFrame:
    """Products whose items disagree on the unit price, with the price kept."""
    valid = parse_lines(extract).where(F.col("reason").isNull())
    items = zip_explode(
        valid.select(*LINE_ORDER, "names", "prices", "categories"),
        {"product": F.col("names"), "price": F.col("prices"), "category": F.col("categories")},
    ).withColumn("price", F.col("price").cast(schemas.PRICE))
    # Distinct (product, price) first: a hot product keeps one row per price.
    per_price = items.groupBy("product", "price").agg(
        F.min(F.struct(*[F.col(c) for c in [*LINE_ORDER, "item"]])).alias("first")
    )
    per = per_price.groupBy("product").agg(
        F.count(F.lit(1)).alias("n_prices"),
        F.min("price").alias("MinPrice"),
        F.max("price").alias("MaxPrice"),
        F.min(F.struct(F.col("first"), F.col("price"))).alias("chosen"),
    )
    return per.where(F.col("n_prices") > 1).select(
        F.col("product").alias("ProductName"), "n_prices", "MinPrice", "MaxPrice",
        F.col("chosen.price").alias("ChosenPrice"),
    )


def extract_file_summary(extract: DataFrame) -> DataFrame:
    """Per extract file: lines, invalid lines, ordered items and the span of order dates.

    Items are counted as normalisation counts them (names, quantities and
    dates paired, stopping at the shortest list), over valid lines only.
    """
    parsed = parse_lines(extract)
    valid = F.col("reason").isNull()
    n_items = F.least(F.size("names"), F.size("quantities"), F.size("dates"))
    dates = F.transform(F.slice("dates", 1, n_items), lambda d: F.to_date(d, "yyyyMMdd"))
    per_line = parsed.select(
        "src_file", "reason",
        F.when(valid, n_items).otherwise(0).alias("items"),
        F.when(valid, F.array_min(dates)).alias("lo"),
        F.when(valid, F.array_max(dates)).alias("hi"),
    )
    return per_line.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count("reason").alias("n_invalid"),
        F.sum("items").cast("bigint").alias("n_order_items"),
        F.min("lo").alias("first_order_date"),
        F.max("hi").alias("last_order_date"),
    )
