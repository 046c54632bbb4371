"""Parsing and validation of the wide sales extract.

Each extract line holds one customer (name, address, city, country,
region) and six ``;``-separated lists aligned by position: product names,
categories, category descriptions, unit prices, quantities and order
dates.  A line is valid when it can be normalised; otherwise it carries
the first reason it fails, checked in this order:

``missing_field``       a field is NULL
``name_without_space``  the name has no space to split first from last name
``bad_price``           a price, among the items that pair name, price and
                        category, is not decimal text
``bad_quantity``        a quantity, among the items that pair name, quantity
                        and date, is not integer text
``bad_date``            a date in that range is not a real ``YYYYMMDD`` date

Ragged lists never make a line invalid: each table zips only the lists it
needs and stops at the shortest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera import schemas
from tessera.functions.dates import is_compact_date
from tessera.functions.numbers import PRICE_PATTERN
from tessera.functions.text import WS_CLASS, lstrip_ws, rstrip_ws, split_list

REASONS = ["missing_field", "name_without_space", "bad_price", "bad_quantity", "bad_date"]

# Order in which lines were read: file name, then line number.
LINE_ORDER = ["src_file", "line_no"]

# Integer text, outer white space allowed.
_QUANTITY_PATTERN = rf"^{WS_CLASS}*[+-]?[0-9]+{WS_CLASS}*\z"


def _any_item(items: Column, count: Column, test) -> Column:
    """True when ``test`` holds for any of the first ``count`` items."""
    return F.exists(F.slice(items, 1, count), test)


def parse_lines(extract: DataFrame) -> DataFrame:
    """Split every extract line into lists and add ``reason`` (NULL for a valid line).

    The line's outer white space is removed first: leading white space of
    the name and trailing white space of the dates.  ``line`` holds the fields of an invalid line as they came.
    """
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in schemas.EXTRACT_FIELDS])
    # Each step reads the columns of the one before, so no text is split or checked twice.
    lists = extract.select(
        *schemas.ORDER_EXTRACT.fieldNames(),
        missing.alias("missing"),
        lstrip_ws("cust_name").alias("name"),
        split_list("product_names").alias("names"),
        split_list("product_categories").alias("categories"),
        split_list("category_descriptions").alias("descriptions"),
        split_list("unit_prices").alias("prices"),
        split_list("quantities").alias("amounts"),
        split_list(rstrip_ws("order_dates")).alias("dates"),
    )
    priced = F.least(F.size("names"), F.size("prices"), F.size("categories"))
    ordered = F.least(F.size("names"), F.size("amounts"), F.size("dates"))
    reason = (
        F.when(F.col("missing"), "missing_field")
        .when(~F.col("name").contains(" "), "name_without_space")
        .when(_any_item(F.col("prices"), priced, lambda p: ~p.rlike(PRICE_PATTERN)), "bad_price")
        .when(_any_item(F.col("amounts"), ordered, lambda q: ~q.rlike(_QUANTITY_PATTERN)), "bad_quantity")
        .when(_any_item(F.col("dates"), ordered, lambda d: ~is_compact_date(d)), "bad_date")
    )
    return lists.withColumn("reason", reason).select(
        "src_file",
        "line_no",
        "name",
        "address",
        "city",
        "country",
        "region",
        "names",
        "categories",
        "descriptions",
        "prices",
        F.col("amounts").alias("quantities"),
        "dates",
        "reason",
        F.when(F.col("reason").isNotNull(), F.struct(*schemas.ORDER_EXTRACT.fieldNames())).alias("line"),
    )


def invalid_lines(parsed: DataFrame) -> DataFrame:
    """``(src_file, line_no, reason)`` of every line that cannot be normalised."""
    return parsed.where(F.col("reason").isNotNull()).select("src_file", "line_no", "reason")


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Invalid lines with all their fields and the reason."""
    return parsed.where(F.col("reason").isNotNull()).select("line.*", "reason")


def validate_extract(extract: DataFrame) -> DataFrame:
    """Invalid extract lines with the first reason each fails."""
    return invalid_lines(parse_lines(extract))
