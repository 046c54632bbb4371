"""Running all stored answers of the SQL assistant over the warehouse.

Equal answers run once.  Spark's own parser decides what is a query, and every query runs to its end in a session apart
from the caller's, a few at a time; what happens to one is no concern of the others.

A log asks the same of many countries or products.  Answers that differ only in the values they compare with ``=`` are read
as one query, joined laterally with the table of those values: the warehouse is then read once for all of them, and each still
gets all of its own rows.  Where Spark cannot run them so, or one of them fails, each runs alone.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import batched

from pyspark.errors import ParseException, PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tessera.operators.joins import dimension_join
from tessera.plans.assistant.responses import code_only, extract_sql_column
from tessera.session import scratch_path

RESULT = "statement string, status string, n_rows bigint, error string"
#: Functions that call any Java method by name, and so could do more than read.
_CALLERS = ["reflect", "java_method", "try_reflect"]
#: A text or whole number compared with ``=``; else what may hold such signs without meaning them: texts, names and comments.
_COMPARED = re.compile(r"""(?<![<>!=])=\s*(?:'(?P<text>[^']*)'(?!\s*')|(?P<number>\d{1,9})(?![\w.]))"""
                       r"""|'[^']*'|"[^"]*"|`[^`]*`|--[^\r\n]*""")
#: Escapes, block comments and dollar quotes, which ``_COMPARED`` does not read.
_OTHER_QUOTES = re.compile(r"\\|/\*|\$")
_AT_ONCE = 8
_KEPT_RESULTS = 1000  # results that the driver holds before it writes them


class _CalledMethod(ValueError):
    """An answer tried to call a Java method."""


def reading_session(spark: SparkSession, tables: Callable[[SparkSession], dict[str, DataFrame]]) -> SparkSession:
    """A session with the settings of ``spark`` that knows ``tables`` by name, but no files by path and no Java methods."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set("spark.sql.runSQLOnFiles", "false")

    def refuse(*_):
        raise _CalledMethod("Java methods may not be called")

    for name in _CALLERS:
        session.udf.register(name, refuse, "string")
    for name, df in tables(session).items():
        df.createOrReplaceTempView(name)
    return session


def is_query(session: SparkSession, statement: str) -> bool:
    """Whether Spark's parser reads ``statement`` (without its closing semicolon) as exactly one query."""
    # DESCRIBE QUERY takes queries only, but would read a single name, or nothing, as a column of a table "query".
    if re.fullmatch(r"\s*[\w.`]*\s*", statement) or statement.rstrip().endswith(";"):
        return False
    try:
        session.sql(f"DESCRIBE QUERY {statement}")
    except ParseException:
        return False
    except PySparkException:
        pass  # a query that cannot be resolved is a query
    return True


def count_rows(df: DataFrame) -> int:
    """Rows of ``df`` after working out every column of every row in order, as a plain count would not."""
    columns = [f"c{i}" for i in range(len(df.columns))]  # a query may name two columns alike
    row = F.xxhash64(F.to_json(F.struct(*columns)))
    return df.toDF(*columns).agg(F.count(F.lit(1)), F.last(row)).first()[0]


def run_statement(session: SparkSession, statement: str,
                  run: Callable[[DataFrame], int | None] = count_rows) -> tuple[str, str, int | None, str | None]:
    """``statement``, ``status``, ``n_rows`` and ``error`` of one answer's SQL; ``run`` counts the rows of its DataFrame."""
    if not is_query(session, statement):
        return statement, "refused", None, None
    try:
        return statement, "ok", run(session.sql(statement)), None
    except Exception as error:  # whatever stops one answer is its result
        return statement, "failed", None, str(error).strip().split("\n")[0] or type(error).__name__


def shared_form(statement: str, values: str) -> tuple[str, list[str]]:
    """``statement`` with columns of a table named ``values`` for what it compares with ``=``, and what that was."""
    if _OTHER_QUOTES.search(statement):
        return statement, []
    found = []

    def column(match: re.Match) -> str:
        kind = match.lastgroup
        if kind is None:
            return match[0]
        found.append(match[kind])
        return f"= {values}.{kind}{len(found) - 1}"

    return _COMPARED.sub(column, statement), found


def run_together(session: SparkSession, alike: DataFrame, form: str, n_values: int, values: str, path: str) -> bool:
    """Write the results of all statements of ``alike``, which share ``form``, from one run; False if that cannot be done."""
    if re.search(r"(?i)\bORDER\s+BY\b", form) and not re.search(r"(?i)\bLIMIT\s+\d+\s*\Z", form):
        return False  # a join would skip the sort
    columns = [c for i in range(n_values) for c in (F.col("found")[i].alias(f"text{i}"),
                                                    F.col("found")[i].try_cast("int").alias(f"number{i}"))]
    view = f"{values}_{uuid.uuid4().hex}"
    alike.select("statement", *columns).createOrReplaceTempView(view)
    try:
        # The digest makes Spark work out every column of every row; it is written, as it would be left out otherwise.
        session.sql(f"""
            SELECT {values}.statement, 'ok' AS status, count(answer.digest) AS n_rows, CAST(NULL AS STRING) AS error,
                   last(answer.digest) AS digest
            FROM {view} AS {values}
            LEFT JOIN LATERAL (SELECT xxhash64(to_json(struct(rows.*))) AS digest FROM ({form}\n) AS rows) AS answer
            GROUP BY {values}.statement""").write.parquet(path)
    except Exception:  # each then runs alone and has its own error
        return False
    finally:
        session.catalog.dropTempView(view)
    return True


def _a_few_at_once(pool: ThreadPoolExecutor, run: Callable, rows: Iterable) -> Iterator:
    """``run`` of every row, in order; rows are fetched as they are needed."""
    for some in batched(rows, 10 * _AT_ONCE):
        yield from pool.map(run, some)


def answered_sql_results(responses: DataFrame, tables: Callable[[SparkSession], dict[str, DataFrame]]) -> DataFrame:
    """What became of every answer: ``response_id``, ``status``, ``n_rows``, ``error``.

    ``tables`` reads the warehouse's tables with the session it is given.  ``status`` is ``unanswered`` without SQL, ``refused`` unless
    the SQL is exactly one query that only reads (one closing semicolon is allowed), ``ok`` with the number of all its rows,
    or ``failed`` with the error.  Queries that pass rows to a script are refused.
    """
    spark = responses.sparkSession
    sql = F.col("sql")
    answers = extract_sql_column(responses).select(
        "response_id", F.regexp_replace(sql, r";\s*\z", "").alias("statement"), code_only(sql).rlike(r"(?i)\bUSING\s+_\s").alias("script"))
    session = reading_session(spark, tables)
    path = scratch_path(spark, "answers")
    values = f"compared_{uuid.uuid4().hex}"  # a name that no answer can know
    form = F.udf(lambda statement: shared_form(statement, values), "form string, found array<string>")
    statements = answers.where("statement is not null and not script").select("statement").distinct()
    statements.select("statement", form("statement").alias("f")).select("statement", "f.*").write.parquet(f"{path}/statements")
    statements = session.read.parquet(f"{path}/statements")
    forms = statements.groupBy("form").agg(F.min("statement").alias("example"), F.first(F.size("found")).alias("n_values"),
                                           F.count(F.lit(1)).alias("n")).where("n > 1")

    def run_form(row: Row) -> str | None:
        to = f"{path}/{uuid.uuid4().hex}"
        alike = statements.where(F.col("form") == row["form"])
        # Whether SQL is a query that Spark can resolve does not hang on such values, so one example is checked for all.
        _, status, _, error = run_statement(session, row["example"], run=lambda df: None)
        if status != "ok":
            alike.select("statement", F.lit(status).alias("status"), F.lit(error).cast("string").alias("error")).write.parquet(to)
            return to
        return to if run_together(session, alike, row["form"], row["n_values"], values, to) else None

    alone = f"{path}/alone"
    spark.createDataFrame([], RESULT).write.parquet(alone)
    with ThreadPoolExecutor(_AT_ONCE) as pool:
        together = [to for to in _a_few_at_once(pool, run_form, forms.toLocalIterator()) if to]
        rest = statements.select("statement")
        if together:
            rest = rest.join(session.read.schema(RESULT).parquet(*together), "statement", "left_anti")
        done = _a_few_at_once(pool, lambda row: run_statement(session, row["statement"]), rest.toLocalIterator())
        for results in batched(done, _KEPT_RESULTS):
            spark.createDataFrame(results, RESULT).coalesce(1).write.mode("append").parquet(alone)
    results = spark.read.schema(RESULT).parquet(alone, *together)
    found = dimension_join(answers, results, ["statement"], "left", salt_by=["response_id"])
    status = F.when(F.col("statement").isNull(), "unanswered").when(F.col("script"), "refused").otherwise(F.col("status"))
    return found.select("response_id", status.alias("status"), "n_rows", "error")
