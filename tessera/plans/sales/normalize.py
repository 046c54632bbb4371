"""Normalisation of the sales extract into six tables.

From the valid lines of the extract:

* ``Region``: distinct region texts; ids in code-point order.
* ``Country``: distinct country texts; the region of the last line naming
  the country wins; ids in code-point order.
* ``Customer``: one row per line (never deduplicated), name split at the
  first space; ids by first name, last name, then file order.
* ``ProductCategory``: categories paired with descriptions by position; the
  first description wins; ids in code-point order.
* ``Product``: names paired with prices and categories; the first price and
  category win; ids in code-point order.
* ``OrderDetail``: names paired with quantities and dates, one row per
  item; the customer is the highest id holding the line's full name; ids in
  file order, then item position.

Texts are compared exactly (case and spaces matter).  "File order" is the
source file name, then the line number, then the item position.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera import schemas
from tessera.functions.dates import compact_to_date
from tessera.functions.text import after_first_word, first_word, full_name, strip_ws
from tessera.operators.joins import dimension_join
from tessera.operators.keys import dense_ids, first_per_key, last_per_key, materialize
from tessera.operators.reshape import spread, zip_explode
from tessera.plans.sales.extract import LINE_ORDER, parse_lines, quarantined_lines

ITEM_ORDER = [*LINE_ORDER, "item"]

_PAYLOAD = ["region", "description", "price", "category"]


def _labels(df: DataFrame, table: str, label: str, **payload) -> DataFrame:
    cols = [F.lit(table).alias("tbl"), F.col(label).alias("label")]
    for p in _PAYLOAD:
        cols.append((payload[p] if p in payload else F.lit(None).cast("string")).alias(p))
    return df.select(*cols)


def dimension_rows(valid: DataFrame) -> DataFrame:
    """Region, Country, ProductCategory and Product rows with their ids, in one numbering pass.

    Each dimension is aggregated with its own duplicate rule, the four are
    stacked as ``(tbl, label, payload...)`` and numbered per ``tbl`` in
    code-point order of ``label``.
    """
    regions = valid.select("region").distinct()
    countries = last_per_key(valid, ["country"], LINE_ORDER, ["region"])
    cat_items = zip_explode(
        valid.select(*LINE_ORDER, "categories", "descriptions"),
        {"category": F.col("categories"), "description": F.col("descriptions")},
    )
    categories = first_per_key(cat_items, ["category"], ITEM_ORDER, ["description"])
    prod_items = zip_explode(
        valid.select(*LINE_ORDER, "names", "prices", "categories"),
        {"product": F.col("names"), "price": F.col("prices"), "category": F.col("categories")},
    )
    products = first_per_key(prod_items, ["product"], ITEM_ORDER, ["price", "category"])
    stacked = reduce(
        DataFrame.unionByName,
        [
            _labels(regions, "Region", "region"),
            _labels(countries, "Country", "country", region=F.col("region")),
            _labels(categories, "ProductCategory", "category",
                    description=F.col("description")),
            _labels(products, "Product", "product", price=F.col("price"),
                    category=F.col("category")),
        ],
    )
    # Written once: the sort samples its input, which would otherwise rerun
    # the four aggregations.
    return dense_ids(materialize(stacked, "dimension-labels"), ["label"], "id", group_by=["tbl"])


def dimension_tables(dims: DataFrame) -> dict[str, DataFrame]:
    """Split numbered dimension rows into the four dimension tables."""
    def part(name):
        return dims.where(F.col("tbl") == name)

    region = part("Region").select(F.col("id").alias("RegionID"), F.col("label").alias("Region"))
    country = part("Country").alias("c").join(
        region.alias("r"), F.col("c.region") == F.col("r.Region"), "left"
    ).select(
        F.col("c.id").alias("CountryID"), F.col("c.label").alias("Country"),
        F.col("r.RegionID").alias("RegionID"),
    )
    category = part("ProductCategory").select(
        F.col("id").alias("ProductCategoryID"), F.col("label").alias("ProductCategory"),
        F.col("description").alias("ProductCategoryDescription"),
    )
    product = part("Product").alias("p").join(
        category.alias("k"), F.col("p.category") == F.col("k.ProductCategory"), "left"
    ).select(
        F.col("p.id").alias("ProductID"), F.col("p.label").alias("ProductName"),
        F.col("p.price").cast(schemas.PRICE).alias("ProductUnitPrice"),
        F.col("k.ProductCategoryID").alias("ProductCategoryID"),
    )
    return {"Region": region, "Country": country, "ProductCategory": category, "Product": product}


def customer_table(valid: DataFrame, country: DataFrame) -> DataFrame:
    """One Customer row per valid line, numbered by name then file order."""
    people = valid.select(
        first_word("name").alias("FirstName"),
        after_first_word("name").alias("LastName"),
        F.col("address").alias("Address"),
        F.col("city").alias("City"),
        F.col("country").alias("Country"),
        *LINE_ORDER,
    )
    numbered = dense_ids(people, ["FirstName", "LastName", *LINE_ORDER], "CustomerID")
    joined = dimension_join(numbered, country.select("Country", "CountryID"), ["Country"], "left",
                            salt_by=LINE_ORDER)
    return joined.select(*schemas.SALES["Customer"].fieldNames())


def customer_keys(customer: DataFrame) -> DataFrame:
    """Full name to the highest CustomerID holding it: the id that receives the name's orders."""
    return customer.groupBy(full_name("FirstName", "LastName").alias("Name")).agg(
        F.max("CustomerID").alias("CustomerID")
    )


def order_detail_table(valid: DataFrame, keys: DataFrame, product: DataFrame) -> DataFrame:
    """One OrderDetail row per ordered item, resolved to customer and product ids."""
    items = zip_explode(
        valid.select(*LINE_ORDER, F.col("name").alias("Name"), "names", "quantities", "dates"),
        {"ProductName": F.col("names"), "qty": F.col("quantities"), "odate": F.col("dates")},
    )
    numbered = dense_ids(items, ITEM_ORDER, "OrderID")
    with_customer = dimension_join(numbered, keys, ["Name"], "left", salt_by=ITEM_ORDER)
    with_product = dimension_join(
        with_customer, product.select("ProductName", "ProductID"), ["ProductName"], "left",
        salt_by=ITEM_ORDER,
    )
    return with_product.select(
        "OrderID",
        "CustomerID",
        "ProductID",
        compact_to_date(F.col("odate")).alias("OrderDate"),
        strip_ws(F.col("qty")).cast("bigint").alias("QuantityOrdered"),
    )


def build_sales_tables(extract: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """All six sales tables and the quarantined lines, as lazy DataFrames.

    The parsed extract and the customers are materialised once because several tables read them;
    the numbering steps materialise their own sorted inputs.
    """
    parsed = materialize(parse_lines(spread(extract)), "parsed-extract")
    valid = parsed.where(F.col("reason").isNull())
    dims = dimension_tables(dimension_rows(valid))
    customer = materialize(customer_table(valid, dims["Country"]), "customers")
    keys = materialize(customer_keys(customer), "customer-keys")
    order_detail = order_detail_table(valid, keys, dims["Product"])
    tables = {
        "Region": dims["Region"],
        "Country": dims["Country"],
        "Customer": customer,
        "ProductCategory": dims["ProductCategory"],
        "Product": dims["Product"],
        "OrderDetail": order_detail,
    }
    return tables, quarantined_lines(parsed)
