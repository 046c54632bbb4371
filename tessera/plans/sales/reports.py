"""Reports over the sales warehouse.

Every report takes the dict of sales tables (``Region``, ``Country``,
``Customer``, ``ProductCategory``, ``Product``, ``OrderDetail``) and returns
a lazy DataFrame.  A line's amount is the product's unit price times the
quantity, computed in exact decimal; rounding is half away from zero and
money leaves as double.

Plans aggregate before they attach labels: lines are summed per customer
(or product) first, so the joins to Customer, Country and Region see one
row per id, and a customer or product holding a large share of the lines
is reduced map-side instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.dates import compact_to_date, month_name, quarter_label
from tessera.functions.text import collapse_ws, full_name, strip_ws
from tessera.operators.joins import dimension_join
from tessera.operators.keys import running_sum
from tessera.operators.reshape import spread, zip_explode
from tessera.plans.sales.extract import LINE_ORDER, parse_lines

Tables = dict[str, DataFrame]


class UnknownCustomerError(KeyError):
    """The name is not held by any customer."""


def money(c: Column, places: int) -> Column:
    """Round half away from zero and return a double."""
    return F.round(c, places).cast("double")


def priced_lines(t: Tables) -> DataFrame:
    """OrderDetail lines with their product's price and the line ``amount`` (decimal)."""
    products = t["Product"].select("ProductID", "ProductUnitPrice", "ProductCategoryID")
    lines = dimension_join(t["OrderDetail"], products, ["ProductID"], "inner", salt_by=["OrderID"])
    return lines.withColumn(
        "amount", F.col("ProductUnitPrice") * F.col("QuantityOrdered").cast("decimal(19,0)")
    )


def customer_names(t: Tables) -> DataFrame:
    return t["Customer"].select(
        "CustomerID", full_name("FirstName", "LastName").alias("Name"), "CountryID"
    )


def customer_id_for(t: Tables, name: str) -> int:
    """The id that receives ``name``'s orders (the highest id holding the name)."""
    row = (
        t["Customer"].where(full_name("FirstName", "LastName") == F.lit(name))
        .agg(F.max("CustomerID").alias("id")).first()
    )
    if row is None or row["id"] is None:
        raise UnknownCustomerError(name)
    return int(row["id"])


def busiest_customer_name(t: Tables) -> str:
    """The full name whose customer id has the most order lines (ties: smallest name)."""
    keys = t["Customer"].groupBy(full_name("FirstName", "LastName").alias("Name")).agg(
        F.max("CustomerID").alias("CustomerID")
    )
    counts = t["OrderDetail"].groupBy("CustomerID").agg(F.count(F.lit(1)).alias("n"))
    row = keys.join(counts, "CustomerID").orderBy(F.desc("n"), "Name").select("Name").first()
    if row is None:
        raise UnknownCustomerError("no customer has order lines")
    return row["Name"]


def customer_order_lines(t: Tables, name: str) -> DataFrame:
    """One named customer's order lines, each with its total rounded to cents."""
    cid = customer_id_for(t, name)
    lines = priced_lines(t).where(F.col("CustomerID") == F.lit(cid))
    who = customer_names(t).where(F.col("CustomerID") == F.lit(cid)).select("CustomerID", "Name")
    return lines.join(who, "CustomerID").join(
        t["Product"].select("ProductID", "ProductName"), "ProductID"
    ).select(
        "Name", "ProductName", "OrderDate",
        F.col("ProductUnitPrice").cast("double").alias("ProductUnitPrice"),
        "QuantityOrdered", money(F.col("amount"), 2).alias("Total"),
    )


def customer_total(t: Tables, name: str) -> DataFrame:
    """One row: the named customer's total sales, rounded to cents (NULLs without lines)."""
    cid = customer_id_for(t, name)
    lines = priced_lines(t).where(F.col("CustomerID") == F.lit(cid))
    who = customer_names(t).where(F.col("CustomerID") == F.lit(cid)).select("CustomerID", "Name")
    return lines.join(who, "CustomerID").agg(
        F.max("Name").alias("Name"), money(F.sum("amount"), 2).alias("Total")
    )


def sales_per_customer(t: Tables) -> DataFrame:
    """Unrounded sum of amount per CustomerID with lines."""
    return priced_lines(t).groupBy("CustomerID").agg(F.sum("amount").alias("raw"))


def customer_totals(t: Tables) -> DataFrame:
    """Total per customer id, rounded to cents, largest first."""
    return (
        sales_per_customer(t).join(customer_names(t), "CustomerID")
        .select("Name", money(F.col("raw"), 2).alias("Total"))
        .orderBy(F.desc("Total"))
    )


def sales_per_country(t: Tables) -> DataFrame:
    """Unrounded sum per CountryID, with country and region labels."""
    per_customer = sales_per_customer(t).join(
        t["Customer"].select("CustomerID", "CountryID"), "CustomerID"
    )
    per_country = per_customer.groupBy("CountryID").agg(F.sum("raw").alias("raw"))
    return per_country.join(t["Country"], "CountryID").join(t["Region"], "RegionID")


def region_totals(t: Tables) -> DataFrame:
    """Total per region, rounded to cents, largest first."""
    return (
        sales_per_country(t).groupBy("RegionID", "Region").agg(F.sum("raw").alias("raw"))
        .select("Region", money(F.col("raw"), 2).alias("Total"))
        .orderBy(F.desc("Total"))
    )


def country_totals(t: Tables) -> DataFrame:
    """Total per country, rounded to whole units, largest first."""
    return (
        sales_per_country(t)
        .select("Country", money(F.col("raw"), 0).alias("Total"))
        .orderBy(F.desc("Total"))
    )


def country_rank_in_region(t: Tables) -> DataFrame:
    """Countries ranked by unrounded sales within their region (ties by name)."""
    w = Window.partitionBy("Region").orderBy(F.desc("raw"), "Country")
    return (
        sales_per_country(t)
        .select("Region", "Country", money(F.col("raw"), 0).alias("CountryTotal"),
                F.row_number().over(w).cast("int").alias("TotalRank"))
        .orderBy("Region", "TotalRank")
    )


def top_country_per_region(t: Tables) -> DataFrame:
    """The best-selling country of each region."""
    return (
        country_rank_in_region(t).where(F.col("TotalRank") == 1)
        .select("Region", "Country", "CountryTotal",
                F.col("TotalRank").alias("CountryRegionalRank"))
        .orderBy("Region")
    )


def _quarterly(t: Tables) -> DataFrame:
    lines = priced_lines(t)
    return (
        lines.groupBy(F.year("OrderDate").alias("Year"),
                      quarter_label(F.col("OrderDate")).alias("Quarter"), "CustomerID")
        .agg(money(F.sum("amount"), 0).alias("Total"))
        .select("Quarter", F.col("Year").cast("int").alias("Year"), "CustomerID", "Total")
    )


def quarterly_customer_sales(t: Tables) -> DataFrame:
    """Sales per calendar year, quarter and customer id, rounded to whole units."""
    return _quarterly(t).orderBy("Year", "Quarter", "CustomerID")


def quarterly_top_customers(t: Tables, top: int = 5) -> DataFrame:
    """The ``top`` customers of each quarter by rounded total (ties: lower id first)."""
    w = Window.partitionBy("Year", "Quarter").orderBy(F.desc("Total"), "CustomerID")
    ranked = _quarterly(t).withColumn(
        "CustomerRank", F.row_number().over(w).cast("int")
    )
    return ranked.where(F.col("CustomerRank") <= top).orderBy("Year", "Quarter", "CustomerRank")


def monthly_sales_rank(t: Tables) -> DataFrame:
    """Calendar months (years pooled) ranked by the sum of per-line rounded amounts."""
    per_month = priced_lines(t).groupBy(F.month("OrderDate").alias("m")).agg(
        F.sum(F.round(F.col("amount"), 0)).alias("raw")
    )
    # At most twelve rows, so one ordered window is cheap.
    w = Window.orderBy(F.desc("raw"), "m")
    return per_month.select(
        month_name(F.col("m")).alias("Month"),
        F.col("raw").cast("double").alias("Total"),
        F.row_number().over(w).cast("int").alias("TotalRank"),
    ).orderBy("TotalRank")


def longest_order_gap(t: Tables) -> DataFrame:
    """Each customer's longest gap in days between consecutive order lines.

    Lines on one day give gap 0, so the longest gap always lies between two
    consecutive *distinct* order dates (or is 0 when a customer ordered
    several lines on a single day).  Lines are therefore first reduced to
    distinct (customer, date) pairs, which bounds the work per customer by
    the number of calendar days however many lines it has.
    """
    days = t["OrderDetail"].groupBy("CustomerID", "OrderDate").agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("CustomerID").orderBy("OrderDate")
    gaps = days.withColumn("prev", F.lag("OrderDate").over(w)).withColumn(
        "gap", F.datediff("OrderDate", "prev")
    )
    per_customer = gaps.groupBy("CustomerID").agg(
        F.max(F.struct(F.col("gap"), F.negative(F.unix_date("OrderDate")).alias("neg"),
                       F.col("OrderDate"), F.col("prev"))).alias("best"),
        F.count(F.lit(1)).alias("n_days"),
        F.sum("n").alias("n_lines"),
        F.min("OrderDate").alias("first_day"),
    )
    single_day = F.col("n_days") == 1
    order_date = F.when(single_day, F.col("first_day")).otherwise(F.col("best.OrderDate"))
    prev_date = F.when(single_day & (F.col("n_lines") > 1), F.col("first_day")).when(
        ~single_day, F.col("best.prev"))
    gap = F.when(single_day & (F.col("n_lines") > 1), F.lit(0.0)).when(
        ~single_day, F.col("best.gap").cast("double"))
    result = per_customer.select(
        "CustomerID", order_date.alias("OrderDate"), prev_date.alias("PreviousOrderDate"),
        gap.alias("MaxDaysWithoutOrder"),
    )
    names = t["Customer"].select("CustomerID", "FirstName", "LastName", "CountryID").join(
        t["Country"].select("CountryID", "Country"), "CountryID"
    )
    return result.join(names, "CustomerID").select(
        "CustomerID", "FirstName", "LastName", "Country", "OrderDate", "PreviousOrderDate",
        "MaxDaysWithoutOrder",
    ).orderBy(F.desc_nulls_last("MaxDaysWithoutOrder"))


def count_countries(t: Tables) -> DataFrame:
    """Number of rows of the Country table."""
    return t["Country"].agg(F.count(F.lit(1)).alias("n_countries"))


def count_categories(t: Tables) -> DataFrame:
    """Number of rows of the ProductCategory table."""
    return t["ProductCategory"].agg(F.count(F.lit(1)).alias("n_categories"))


def average_sales_per_customer(t: Tables) -> DataFrame:
    """Mean of the unrounded totals of customer ids with lines, rounded to cents."""
    return sales_per_customer(t).agg(money(F.avg("raw"), 2).alias("AverageSales"))


def product_revenue_totals(t: Tables) -> DataFrame:
    """Lines, units and revenue per product with lines."""
    per_product = priced_lines(t).groupBy("ProductID").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("QuantityOrdered").alias("quantity"),
        F.sum("amount").alias("raw"),
    )
    return per_product.join(t["Product"].select("ProductID", "ProductName"), "ProductID").select(
        "ProductName", "n_lines", F.col("quantity").cast("bigint").alias("quantity"),
        money(F.col("raw"), 2).alias("Revenue"),
    )


def category_revenue_by_year(t: Tables) -> DataFrame:
    """Revenue per product category and calendar year."""
    per = priced_lines(t).groupBy("ProductCategoryID", F.year("OrderDate").alias("Year")).agg(
        F.sum("amount").alias("raw")
    )
    return per.join(t["ProductCategory"], "ProductCategoryID").select(
        "ProductCategory", F.col("Year").cast("int").alias("Year"),
        money(F.col("raw"), 2).alias("Revenue"),
    )


def customer_first_last_order(t: Tables) -> DataFrame:
    """First and last order date, line count and distinct order days per customer id."""
    days = t["OrderDetail"].groupBy("CustomerID", "OrderDate").agg(F.count(F.lit(1)).alias("n"))
    return days.groupBy("CustomerID").agg(
        F.min("OrderDate").alias("FirstOrderDate"),
        F.max("OrderDate").alias("LastOrderDate"),
        F.sum("n").cast("bigint").alias("n_lines"),
        F.count(F.lit(1)).alias("n_order_days"),
    )


def customer_running_revenue(t: Tables) -> DataFrame:
    """Running total of each customer's spending, line by line (date, then OrderID)."""
    lines = priced_lines(t).select("OrderID", "CustomerID", "OrderDate", "amount")
    running = running_sum(lines, ["CustomerID"], ["OrderDate", "OrderID"], "amount", "running")
    return running.select("OrderID", "CustomerID", "OrderDate",
                          money(F.col("running"), 2).alias("RunningTotal"))


def region_yoy_growth(t: Tables) -> DataFrame:
    """Yearly revenue per region with the change against the previous calendar year."""
    per_customer_year = priced_lines(t).groupBy("CustomerID", F.year("OrderDate").alias("Year")).agg(
        F.sum("amount").alias("raw")
    )
    with_region = per_customer_year.join(
        t["Customer"].select("CustomerID", "CountryID"), "CustomerID"
    ).join(t["Country"].select("CountryID", "RegionID"), "CountryID")
    per_region = with_region.groupBy("RegionID", "Year").agg(F.sum("raw").alias("raw")).join(
        t["Region"], "RegionID"
    ).select("Region", F.col("Year").cast("int").alias("Year"), money(F.col("raw"), 2).alias("Total"))
    prev = per_region.select("Region", (F.col("Year") + 1).alias("Year"),
                             F.col("Total").alias("PrevTotal"))
    joined = per_region.join(prev, ["Region", "Year"], "left")
    growth = F.when(F.col("PrevTotal").isNull() | (F.col("PrevTotal") == 0), F.lit(None)).otherwise(
        F.col("Total") / F.col("PrevTotal") - 1
    )
    return joined.select("Region", "Year", "Total", "PrevTotal", growth.cast("double").alias("Growth"))


def top_products_per_category(t: Tables, top: int = 3) -> DataFrame:
    """The ``top`` products of each category by unrounded revenue (ties by name)."""
    per_product = priced_lines(t).groupBy("ProductID", "ProductCategoryID").agg(
        F.sum("amount").alias("raw")
    )
    named = per_product.join(t["Product"].select("ProductID", "ProductName"), "ProductID").join(
        t["ProductCategory"].select("ProductCategoryID", "ProductCategory"), "ProductCategoryID"
    )
    w = Window.partitionBy("ProductCategory").orderBy(F.desc("raw"), "ProductName")
    ranked = named.withColumn("ProductRank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("ProductRank") <= top).select(
        "ProductCategory", "ProductRank", "ProductName", money(F.col("raw"), 2).alias("Revenue")
    )


def customer_namesakes(t: Tables) -> DataFrame:
    """Full names held by several customer rows, with the id that receives their orders."""
    c = t["Customer"].withColumn("Name", full_name("FirstName", "LastName"))
    return c.groupBy("Name").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.count_distinct("Address", "City").alias("n_addresses"),
        F.max("CustomerID").alias("KeptCustomerID"),
    ).where(F.col("n_customers") > 1)


def approx_distinct_customers_per_product(t: Tables, lg_k: int = 12) -> DataFrame:
    """Estimated distinct buying customers per product.

    A HyperLogLog sketch per product (2^lg_k buckets, about 1.6% error at
    lg_k=12); sketches merge map-side, so only small sketches are shuffled.
    The sketch keeps exact hash lists while a product has few customers, so
    small counts are not distorted by bucket collisions.
    """
    per = t["OrderDetail"].groupBy("ProductID").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("CustomerID", lg_k)).alias("n")
    )
    return per.join(t["Product"].select("ProductID", "ProductName"), "ProductID").select(
        "ProductName", F.col("n").cast("double").alias("ApproxCustomers")
    )


def approx_customer_total_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the customer totals."""
    q = F.percentile_approx(F.col("raw").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return sales_per_customer(t).agg(q.alias("q")).select(
        F.col("q")[0].alias("P50"), F.col("q")[1].alias("P90"), F.col("q")[2].alias("P99")
    )


def customer_master(extract: DataFrame, t: Tables) -> DataFrame:
    """One record per real customer, with the orders of its own lines.

    Extract lines are of one customer if name, address, city and country agree, white space and case aside; namesakes
    at other addresses stay apart.  The first line gives the texts.
    """
    fields = {"Name": "name", "Address": "address", "City": "city", "Country": "country"}
    valid = parse_lines(spread(extract)).where(F.col("reason").isNull())
    lines = valid.select(
        *LINE_ORDER, "names", "quantities", "dates", *[strip_ws(c).alias(name) for name, c in fields.items()])
    items = zip_explode(lines, {"ProductName": F.col("names"), "qty": F.col("quantities"), "date": F.col("dates")}).select(
        *LINE_ORDER, "item", *fields, "ProductName", strip_ws("qty").cast("decimal(19,0)").alias("qty"),
        compact_to_date(F.col("date")).alias("date"))
    priced = dimension_join(items, t["Product"].select("ProductName", "ProductUnitPrice"), ["ProductName"], "left",
                            salt_by=[*LINE_ORDER, "item"])
    # Every valid line has a first item, so those count the lines.
    per = priced.groupBy(*[F.lower(collapse_ws(name)).alias(f"_{name}") for name in fields]).agg(
        F.min(F.struct(*LINE_ORDER, *fields)).alias("first"), F.count_if(F.col("item") == 0).alias("n_extract_lines"),
        F.count(F.lit(1)).alias("n_order_lines"), F.min("date").alias("FirstOrderDate"), F.max("date").alias("LastOrderDate"),
        money(F.sum(F.col("ProductUnitPrice") * F.col("qty")), 2).alias("Revenue"))
    return per.select(*[F.col(f"first.{name}").alias(name) for name in fields], "n_extract_lines", "n_order_lines",
                      "FirstOrderDate", "LastOrderDate", "Revenue")
