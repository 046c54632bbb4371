"""Processing of the SQL assistant's stored answers.

The assistant answers questions about the warehouse with SQL, bare or
wrapped in Markdown code fences, sometimes with prose around it.  These
jobs clean the answers, vet them before anything runs, and summarise what
users ask.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import WS_CLASS, collapse_ws, strip_ws

# Fence removal: at a line start, three backticks and 'sql' (any case) with
# all white space after it; or white space followed by three backticks that
# end a line.  (?d) makes '\n' the only line end, so '\r' counts as white
# space, and (?m) anchors ^ and $ at every line.
FENCE_PATTERN = r"(?dm)^```(?iu:sql)" + WS_CLASS + r"*|" + WS_CLASS + r"*```$"

# How statements that begin like a query go on to write; single words are left alone, as they
# may name a function or a column.
WRITES = (r"(?i)\b(?:INSERT\s+(?:INTO|OVERWRITE|TABLE)|INTO|DELETE\s+FROM|MERGE\s+INTO"
          r"|UPDATE\s+[\w.]+(?:\s+(?:AS\s+)?\w+)?\s+SET)\b")
# First words that start a query.
QUERY_STARTS = ["SELECT", "WITH", "VALUES", "TABLE", "FROM"]


def extract_sql(text: Column) -> Column:
    """The SQL inside an answer: fences removed, outer white space stripped; prose stays."""
    return strip_ws(F.regexp_replace(text, FENCE_PATTERN, ""))


def extract_sql_column(responses: DataFrame) -> DataFrame:
    """``(response_id, sql)`` for every answer; NULL when no answer came back."""
    return responses.select("response_id", extract_sql(F.col("response_text")).alias("sql"))


def normalise_question(q: Column) -> Column:
    """Outer white space removed, lower-cased, inner runs of white space made one space."""
    return collapse_ws(F.lower(strip_ws(q)))


def question_frequency(responses: DataFrame) -> DataFrame:
    """How often each (normalised) question is asked and answered, first and last time."""
    return responses.groupBy(normalise_question(F.col("question")).alias("question")).agg(
        F.count(F.lit(1)).alias("n_asked"),
        F.count("response_text").alias("n_answered"),
        F.min("asked_at").alias("first_asked"),
        F.max("asked_at").alias("last_asked"),
    )


def code_only(sql: Column) -> Column:
    """SQL with string literals, quoted names and comments blanked out.

    One left-to-right pass, so a comment marker inside a string (or a quote
    inside a comment) is read as the lexer would.
    """
    quoted = r"""'(?:[^'\\]|\\.|'')*'|"(?:[^"\\]|\\.|"")*"|`(?:[^`]|``)*`"""
    # Comments go (strings are matched first and put back as they were) ...
    no_comments = F.regexp_replace(sql, r"(?s)(" + quoted + r")|--[^\n]*|/\*.*?\*/", "$1")
    # ... then literals and quoted names become a neutral token.
    return F.regexp_replace(no_comments, "(?s)" + quoted, " _ ")


def read_only_verdict(sql: Column) -> Column:
    """Why an answer may not run (NULL when it is exactly one read-only query).

    Reasons: ``no_sql`` (no answer), ``empty``, ``multiple_statements``,
    ``not_a_query`` (does not start with SELECT, WITH, VALUES, TABLE or
    FROM), ``writes`` (goes on to change data).
    This is a screen against accidents, not a sandbox: the engine parses
    the query again before it runs.
    """
    code = code_only(sql)
    body = F.regexp_replace(code, r";[\s;]*\z", "")
    body = strip_ws(body)
    first = F.upper(F.regexp_extract(body, r"^[(\s]*([A-Za-z]+)", 1))
    return (
        F.when(sql.isNull(), "no_sql")
        .when(body == "", "empty")
        .when(body.contains(";"), "multiple_statements")
        .when(~first.isin(*QUERY_STARTS), "not_a_query")
        .when(body.rlike(WRITES), "writes")
    )


def sql_response_read_only_check(responses: DataFrame) -> DataFrame:
    """Per answer: the extracted SQL, whether it is one read-only query, and why not."""
    extracted = extract_sql_column(responses)
    verdict = read_only_verdict(F.col("sql"))
    return extracted.select("response_id", "sql", verdict.isNull().alias("read_only"),
                            verdict.alias("reason"))
