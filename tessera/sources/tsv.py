"""Tab-separated text sources.

Two readers match the two ways extracts arrive:

* ``scan_positional_tsv`` reads the wide sales extract, whose fields bind by
  position and whose header is skipped unread.  It yields the same columns
  as the ``order_extract`` table, including each line's file and line number.
* ``NamedFiles`` reads clinical drops, whose columns bind by header name.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import schemas
from tessera.functions.text import strip_ws
from tessera.sources.lines import numbered_lines, quoted_records, read_lines, survey


class MissingColumnsError(ValueError):
    """A file lacks columns the load needs."""


def scan_positional_tsv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read extract files into ``order_extract`` rows.

    Blank lines are skipped (they still count for line numbers), the first
    non-blank line of each file is the header and is dropped, each line is
    stripped of outer white space and split at tabs.  Missing trailing
    fields are NULL.  Large files are read by many tasks.
    """
    fields = F.split(strip_ws("value"), "\t", -1)
    return numbered_lines(spark, paths).select("src_file", "line_no", fields.alias("_fields")).where(
        (F.size("_fields") > 1) | (F.get("_fields", F.lit(0)) != "")).select(
        "src_file", "line_no", *[F.get("_fields", F.lit(i)).alias(name) for i, name in enumerate(schemas.EXTRACT_FIELDS)])


def header_names(header: str) -> list[str]:
    """The column names of a header line, without a byte-order mark or quotes."""
    return [name.strip('"') for name in header.lstrip("﻿").rstrip("\r").split("\t")]


@dataclass(frozen=True)
class NamedFiles:
    """Headed TSV files, each read by its own header.

    ``files`` has one row for each file: ``path``, ``src_file`` and ``missing_columns`` (those of the wanted ones that it lacks, in
    code-point order).  ``rows`` holds the wanted columns, as text, and ``src_file`` of the rows of all files that lack none.
    """

    files: DataFrame
    rows: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str]) -> NamedFiles:
        """Read UTF-8 files with an optional byte-order mark and LF or CRLF line ends.

        Order of columns and extra ones do not matter.  A quoted field may hold tabs, line breaks and doubled quotes; other fields hold
        no quotes.  Large files are read by many tasks.  An empty field is NULL, and a file
        without any content is passed over.
        """
        lines = read_lines(spark, paths, line_end="\n")
        surveyed = survey(lines)
        headers = [r["header"] for r in surveyed.select("header").distinct().collect()]  # files of one kind share theirs
        lacking = {h: sorted(set(columns) - set(header_names(h))) for h in headers}
        places = {h: [header_names(h).index(c) for c in columns] for h in headers if not lacking[h]}
        found = spark.createDataFrame(list(lacking.items()), "header string, missing_columns array<string>")
        files = surveyed.where("block = 0").join(F.broadcast(found), "header").select("path", "src_file", "missing_columns")
        return cls(files, quoted_records(lines, surveyed, columns, places))


def typed(rows: DataFrame, table: str) -> DataFrame:
    """Rows of text as rows of staging table ``table``; an unparseable timestamp fails the load."""
    return rows.select(*[rows[f.name].cast(f.dataType).alias(f.name) for f in schemas.INPUTS[table].fields])


def staged_columns(table: str) -> list[str]:
    """The columns that a drop file of staging table ``table`` must have."""
    return [name for name in schemas.INPUTS[table].fieldNames() if name != "src_file"]


def stage_tsv(spark: SparkSession, paths: str | Sequence[str], table: str) -> DataFrame:
    """Read clinical drop files into the rows of staging table ``table``.

    A file that lacks a column stops the step, naming it.  ``src_file`` is the name of the drop file each row came from.
    """
    read = NamedFiles.read(spark, paths, staged_columns(table))
    missing = read.files.where(F.size("missing_columns") > 0).orderBy("path").limit(5).collect()
    if missing:
        raise MissingColumnsError("; ".join(f"{r['path']} is missing columns: {', '.join(r['missing_columns'])}" for r in missing))
    return typed(read.rows, table)
