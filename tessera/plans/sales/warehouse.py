"""The sales warehouse: a full-refresh load of six tables plus quarantine, and its checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera import schemas
from tessera.operators import checks
from tessera.operators.loads import replace_table, run_together
from tessera.operators.publish import PublishConflict, new_folder, publish, published
from tessera.plans.sales.normalize import build_sales_tables
from tessera.session import warehouse_root
from tessera.sources.tables import fingerprint, read_input, table_path

# Invalid lines keep all their fields, so they can be corrected and loaded again.
QUARANTINE = T.StructType(
    schemas.ORDER_EXTRACT.fields + [T.StructField("reason", T.StringType())]
)
# Part of the warehouse folder's name: a change of the load's rules gets a new number, so that no
# report reads tables written by older rules.
LOAD_VERSION = 2


def integrity_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Not-null, primary-key and foreign-key violation counts of the six tables (17 rows)."""
    parts = []
    for name in schemas.SALES_ORDER:
        df = tables[name]
        parts.append(checks.key_checks(df, name, schemas.SALES[name].fieldNames(),
                                       schemas.SALES_KEYS[name]))
    for child, col, parent, pcol in schemas.SALES_FOREIGN_KEYS:
        parts.append(checks.foreign_key(tables[child], child, [col], tables[parent], [pcol],
                                        f"fk_{col}"))
    return checks.report(parts)


def load_sales(extract: DataFrame, home: str) -> DataFrame:
    """Normalise ``extract`` and publish the six tables and ``Quarantine`` as the new version of ``home``.

    The tables are written to a folder of their own, checked there (not-null, primary and
    foreign keys) and then published together; a load that stops or fails leaves
    the published tables as they were.  Returns ``(table_name, row_count)`` of the written tables.
    """
    spark = extract.sparkSession
    folder = new_folder(home)
    tables, quarantine = build_sales_tables(extract)
    writes = {name: (lambda name=name: replace_table(tables[name], f"{folder}/{name}",
                                                      schemas.SALES[name]))
              for name in schemas.SALES_ORDER}
    writes["Quarantine"] = lambda: replace_table(quarantine, f"{folder}/Quarantine", QUARANTINE)
    counts = run_together(writes)
    checks.require_clean(integrity_checks(_written(spark, folder)), "sales load")
    while True:  # the tables depend on the extract alone, so another version published meanwhile may be replaced
        try:
            publish(spark, home, folder, published(spark, home)[0], full=True)
            break
        except PublishConflict:
            continue
    return spark.createDataFrame([(n, counts[n]) for n in writes],
                                 "table_name string, row_count bigint")


def _written(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    out = {n: spark.read.schema(schemas.SALES[n]).parquet(f"{folder}/{n}")
           for n in schemas.SALES_ORDER}
    out["Quarantine"] = spark.read.schema(QUARANTINE).parquet(f"{folder}/Quarantine")
    return out


def read_sales(spark: SparkSession, home: str) -> dict[str, DataFrame]:
    """The six published tables (and ``Quarantine``) as DataFrames."""
    return _written(spark, published(spark, home)[1][-1])


def sales_target(spark: SparkSession, source_dir: str) -> str:
    """Warehouse folder for the extract in ``source_dir``, keyed by the extract's file digest."""
    digest = fingerprint(spark, [table_path(source_dir, "order_extract")])
    return f"{warehouse_root(spark)}/sales-{LOAD_VERSION}-{digest}"


def run_sales_load(spark: SparkSession, source_dir: str) -> tuple[str, DataFrame]:
    """Load the extract of ``source_dir`` into its warehouse folder; return the folder and counts."""
    target = sales_target(spark, source_dir)
    return target, load_sales(read_input(spark, source_dir, "order_extract"), target)


def sales_warehouse(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The sales tables built from ``source_dir``'s extract, loading them first if needed.

    Later calls on the same (unchanged) extract read the published tables instead of normalising again.
    """
    target = sales_target(spark, source_dir)
    if not published(spark, target)[1]:
        run_sales_load(spark, source_dir)
    return read_sales(spark, target)
