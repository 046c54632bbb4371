"""Running stored answers: each has its own fate, and none can do more than read."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tessera import schemas
from tessera.plans.assistant import answers
from tessera.plans.assistant.answers import answered_sql_results, shared_form

# Made-up answers and what becomes of them.
ANSWERS = {
    "SELECT Region FROM region": ("ok", 3),
    "```sql\nSELECT Region FROM region;\n```": ("ok", 3),
    "SELECT * FROM Region WHERE RegionID > 9": ("ok", 0),
    "WITH r AS (SELECT * FROM Region) SELECT a.*, b.* FROM r a CROSS JOIN r b ORDER BY 1": ("ok", 9),
    "FROM Region SELECT count(*) -- all": ("ok", 1),
    "VALUES (1), (2)": ("ok", 2),
    "TABLE Region": ("ok", 3),
    "SELECT replace(Region, 'S', ';') AS comment, map(1, 2) AS into, ';' FROM Region": ("ok", 3),
    "SELECT map(RegionID, Region) m, current_date() - DATE'2020-01-01' i, NULL n FROM Region": ("ok", 3),
    "SELECT CAST(Region AS INT) FROM Region": ("failed", None),  # only running it shows that
    "SELECT * FROM Nowhere": ("failed", None),
    "SELECT Nothing FROM Region": ("failed", None),
    "SELECT nofunction(Region) FROM Region": ("failed", None),
    "SELECT date_part('nopart', DATE'2020-01-01')": ("failed", None),
    "SELECT reflect('java.lang.System', 'currentTimeMillis')": ("failed", None),
    "SELECT java_method('java.lang.System', 'currentTimeMillis')": ("failed", None),
    "SELECT 1; SELECT 2": ("refused", None),
    "SELECT 1;;": ("refused", None),
    "Here is the query: SELECT 1": ("refused", None),
    "SELECT 1\n```\nIt returns one row.": ("refused", None),
    "DROP VIEW Region": ("refused", None),
    "INSERT INTO Region SELECT 4, 'North'": ("refused", None),
    "WITH r AS (SELECT 1) INSERT INTO Region SELECT 4, 'North'": ("refused", None),
    "CREATE TABLE copied AS SELECT * FROM Region": ("refused", None),
    "SET spark.sql.shuffle.partitions = 1": ("refused", None),
    "SELECT TRANSFORM (Region) USING 'cat' AS (r) FROM Region": ("refused", None),
    "SELECT": ("refused", None),
    "Region": ("refused", None),
    "": ("refused", None),
    None: ("unanswered", None),
}


@pytest.fixture(scope="module")
def results(spark):
    rows = [(i, dt.datetime(2024, 1, 1), "q", text) for i, text in enumerate(ANSWERS)]
    responses = spark.createDataFrame(rows, schemas.ASSISTANT_RESPONSES)
    regions = lambda session: {"Region": session.createDataFrame([(1, "South"), (2, "West"), (3, "East")], "RegionID long, Region string")}
    return {r.response_id: r for r in answered_sql_results(responses, regions).collect()}


def test_every_answer_has_its_status(results):
    got = {text: (results[i].status, results[i].n_rows) for i, text in enumerate(ANSWERS)}
    assert got == ANSWERS
    assert all((r.error is not None) == (r.status == "failed") for r in results.values())


def test_files_cannot_be_read_by_path(spark, scratch_dir):
    spark.range(3).write.parquet(os.path.join(scratch_dir, "private"))
    row = (1, dt.datetime(2024, 1, 1), "q", f"SELECT * FROM parquet.`{scratch_dir}/private`")
    found = answered_sql_results(spark.createDataFrame([row], schemas.ASSISTANT_RESPONSES), lambda session: {}).first()
    assert found.status == "failed"


def test_no_answers(spark):
    assert answered_sql_results(spark.createDataFrame([], schemas.ASSISTANT_RESPONSES), lambda session: {}).count() == 0


# Made-up questions asked of several values, with the number of rows for each value.
ALIKE = {
    "SELECT count(*) FROM Region WHERE Region = '{}'": {"South": 1, "West": 1, "Nowhere": 1},
    "SELECT Region, max(RegionID) FROM Region WHERE Region = '{}' GROUP BY 1 ORDER BY 2 DESC LIMIT 2": {"South": 1, "West": 1, "Nowhere": 0},
    "SELECT a.*, b.* FROM Region a CROSS JOIN Region b WHERE a.RegionID = {} -- pairs": {"1": 3, "2": 3, "9": 0},
    "SELECT b.Region FROM Region a JOIN Region b ON b.RegionID >= a.RegionID WHERE a.Region = '{}' ORDER BY 1 LIMIT 2": {"South": 2, "West": 2, "East": 1},
}
# These cannot share a run: one value is no number, a subquery compares it, the rows are sorted in full, the sort fails.
APART = {
    "SELECT * FROM Region WHERE RegionID = '{}'": {"1": 1, "2": 1, "one": None},
    "SELECT * FROM Region WHERE RegionID IN (SELECT RegionID FROM Region WHERE Region = '{}')": {"South": 1, "Nowhere": 0},
    "SELECT * FROM Region WHERE Region = '{}' ORDER BY RegionID": {"South": 1, "Nowhere": 0},
    "SELECT * FROM Region WHERE Region = '{}' ORDER BY CAST(Region AS INT)": {"South": None, "West": None},
}


def run_counted(spark, monkeypatch, asked):
    """Rows per statement (None: failed), and the statements that ran alone."""
    alone = []
    original = answers.run_statement

    def run_statement(session, statement, **run):
        if not run:
            alone.append(statement)
        return original(session, statement, **run)

    monkeypatch.setattr(answers, "run_statement", run_statement)
    want = {sql.format(value): n for sql, values in asked.items() for value, n in values.items()}
    rows = [(i, dt.datetime(2024, 1, 1), "q", text) for i, text in enumerate(want)]
    regions = lambda session: {"Region": session.createDataFrame([(1, "South"), (2, "West"), (3, "East")], "RegionID long, Region string")}
    found = {r.response_id: r for r in answered_sql_results(spark.createDataFrame(rows, schemas.ASSISTANT_RESPONSES), regions).collect()}
    assert {text: found[i].n_rows for i, text in enumerate(want)} == want
    assert all(found[i].status == ("failed" if n is None else "ok") for i, n in enumerate(want.values()))
    return alone


def test_answers_that_differ_in_values_share_a_run(spark, monkeypatch):
    assert run_counted(spark, monkeypatch, ALIKE) == []


def test_answers_that_cannot_share_a_run_have_their_own_results(spark, monkeypatch):
    assert len(run_counted(spark, monkeypatch, APART)) == sum(len(values) for values in APART.values())


@pytest.mark.parametrize("sql, form, found", [
    ("a = 'x' AND b = 12", "a = v.text0 AND b = v.number1", ["x", "12"]),
    ("a >= 'x' OR a != 'y' OR a <= 3 OR a = 1.5 OR a = 2L", None, []),
    ("a = 'it''s' OR a = 'x' 'y'", None, []),
    ("\" = 'x'\" || ' = ' || `= 1` -- = 'x'", None, []),
    (r"a = 'x' OR a = '\'' OR b = ' = 1'", None, []),
    ("a /* ' */ = 'x'", None, []),
])
def test_shared_form_replaces_compared_values_only(sql, form, found):
    assert shared_form(sql, "v") == (form or sql, found)
