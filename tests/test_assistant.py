"""Answer cleaning, read-only screening, question statistics and user SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera import schemas
from tessera.plans.assistant.responses import (extract_sql_column, question_frequency,
                                               sql_response_read_only_check)
from tessera.plans.assistant.run_sql import RejectedQueryError, run_sql

T = dt.datetime(2024, 1, 1, 9, 0)

# Made-up assistant answers covering the fence shapes answers come in.
ANSWERS = [
    (1, "SELECT 1;"),
    (2, "```sql\nSELECT 2;\n```"),
    (3, "Here it is:\n```SQL\r\nSELECT 3\r\n```\r\nDone."),
    (4, None),
    (5, "```sql\nSELECT a FROM t;\n```\nand\n```sql\nSELECT b FROM t;\n```"),
    (6, "```\nSELECT 6\n```"),
    (7, "  ```sql   SELECT 7 ```  "),
]


@pytest.fixture(scope="module")
def answers(spark):
    rows = [(i, T, "q", text) for i, text in ANSWERS]
    return spark.createDataFrame(rows, schemas.ASSISTANT_RESPONSES)


def test_fences_are_removed(answers):
    got = {r.response_id: r.sql for r in extract_sql_column(answers).collect()}
    assert got[1] == "SELECT 1;"
    assert got[2] == "SELECT 2;"
    # '\r' is white space, not a line end: the closing fence before '\r\n' stays.
    assert got[3] == "Here it is:\nSELECT 3\r\n```\r\nDone."
    assert got[4] is None
    assert got[5] == "SELECT a FROM t;\nand\nSELECT b FROM t;"
    # Three backticks that end a line go, whether they open or close the block.
    assert got[6] == "SELECT 6"
    # Not at a line start, and followed by spaces rather than a line end: both stay.
    assert got[7] == "```sql   SELECT 7 ```"


def test_read_only_screen(spark):
    # Made-up answers: queries, writes hidden in CTEs, comments and strings.
    texts = {
        1: "SELECT * FROM Region;",
        2: "WITH x AS (SELECT 1) SELECT * FROM x",
        3: "DROP TABLE Region",
        4: "SELECT 1; SELECT 2",
        5: "WITH x AS (SELECT 1) INSERT INTO t SELECT * FROM x",
        6: "SELECT 'DROP TABLE x; --' AS s",
        7: "-- just a comment\nSELECT 1 /* delete */",
        8: None,
        9: "   ",
        10: "Here is the query: SELECT 1",
        11: "SELECT replace(Region, 'a', 'b'), comment FROM Region",
        13: r"WITH x AS (SELECT 'it\'s' AS s) INSERT INTO t SELECT * FROM x",
    }
    df = spark.createDataFrame([(k, T, "q", v) for k, v in texts.items()],
                               schemas.ASSISTANT_RESPONSES)
    got = {r.response_id: (r.read_only, r.reason)
           for r in sql_response_read_only_check(df).collect()}
    assert got[1] == (True, None) and got[2] == (True, None)
    assert got[3] == (False, "not_a_query")
    assert got[4] == (False, "multiple_statements")
    assert got[5] == (False, "writes")
    assert got[6] == (True, None) and got[7] == (True, None)
    assert got[8] == (False, "no_sql") and got[9] == (False, "empty")
    assert got[10] == (False, "not_a_query")
    assert got[11] == (True, None) and got[13] == (False, "writes")


def test_question_frequency_normalises_case_and_spaces(spark):
    rows = [(1, T, "  How many  countries? ", "SELECT 1"),
            (2, T + dt.timedelta(hours=1), "how many countries?", None),
            (3, T, "Other\tquestion", "x")]
    df = spark.createDataFrame(rows, schemas.ASSISTANT_RESPONSES)
    got = {r.question: (r.n_asked, r.n_answered, r.first_asked, r.last_asked)
           for r in question_frequency(df).collect()}
    assert got == {"how many countries?": (2, 1, T, T + dt.timedelta(hours=1)),
                   "other question": (1, 1, T, T)}


def test_run_sql_runs_queries_and_refuses_commands(spark):
    tables = {"Region": spark.createDataFrame([(1, "South"), (2, "West")],
                                              "RegionID long, Region string")}
    out = run_sql(spark, "SELECT count(*) AS n FROM Region", tables)
    assert out.first()["n"] == 2
    assert not spark.catalog.tableExists("Region")
    assert out.where(F.col("n") == 2).count() == 1
    with pytest.raises(RejectedQueryError):
        run_sql(spark, "DROP VIEW Region", tables)
    with pytest.raises(RejectedQueryError):
        run_sql(spark, r"WITH x AS (SELECT 'it\'s' AS s) INSERT INTO Region SELECT 3, s FROM x", tables)
    assert run_sql(spark, "SELECT replace(Region, 'S', 'M') AS r FROM Region WHERE RegionID = 1", tables).first()["r"] == "Mouth"
