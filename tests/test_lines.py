"""Text files cut into tiny splits give the same lines and records as files read from start to end."""

from __future__ import annotations

import csv
import os
import random

import pytest

from tessera.sources.lines import OpenQuoteError, numbered_lines, read_lines, survey
from tessera.sources.tsv import NamedFiles
from tests.test_plans import plan


@pytest.fixture(params=["40", "500", "134217728"])
def split_bytes(spark, request):
    spark.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as file:
        file.write(text)


def test_lines_are_numbered_across_splits(spark, scratch_dir, split_bytes):
    files = {"a.tsv": ["", "  ", "header", "", *(f"line {i} é" for i in range(60)), "", "last"], "b.tsv": ["header", "x"], "c.tsv": ["", " "]}
    for name, lines in files.items():
        write(scratch_dir, name, "\n".join(lines))
    got = sorted(tuple(r) for r in numbered_lines(spark, scratch_dir).where("trim(value) <> ''").collect())
    assert got == sorted((name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1)
                         if line.strip() and line != "header")


def test_quoted_records_across_splits(spark, scratch_dir, split_bytes):
    draw = random.Random(4)  # made-up values full of separators
    value = lambda: draw.choice(["", "x", "plain text", 'say "so"', "two\nlines", "\n\n\n", "tab\there", "a\r\nb", '"', "é中" * 9, " \r", "long\n" * 30])
    rows = {}
    for name, header, end in (("a.tsv", ["A", "B", "C"], "\n"), ("b.tsv", ["More", "C", "B", "A"], "\r\n"), ("c.tsv", ["A", "C"], "\n")):
        records = [[value() for _ in header] for _ in range(80)]
        with open(os.path.join(scratch_dir, name), "w", encoding="utf-8-sig", newline="") as file:
            csv.writer(file, delimiter="\t", lineterminator=end, quoting=csv.QUOTE_ALL).writerows([header, *records])
        if name != "c.tsv":
            rows[name] = [tuple(r[header.index(c)] or None for c in "ABC") for r in records]
    write(scratch_dir, "empty.tsv", "")
    read = NamedFiles.read(spark, scratch_dir, ["A", "B", "C"])
    assert {r.src_file: r.missing_columns for r in read.files.collect()} == {"a.tsv": [], "b.tsv": [], "c.tsv": ["B"]}
    order = lambda found: sorted(found, key=repr)
    assert order(tuple(r) for r in read.rows.collect()) == order((*r, name) for name, found in rows.items() for r in found)


def test_an_open_quote_is_an_error(spark, scratch_dir):
    write(scratch_dir, "a.tsv", 'A\tB\n1\t"2\n3\t4\n')  # made up: the quote never closes
    with pytest.raises(OpenQuoteError, match="a.tsv"):
        NamedFiles.read(spark, scratch_dir, ["A", "B"])


def test_survey_keeps_lines_unsorted(spark, tmp_path, monkeypatch):
    (tmp_path / "a.tsv").write_text("x\ty\n1\t2\n")
    monkeypatch.setattr("tessera.sources.lines.materialize", lambda df, purpose: df)
    assert "SortAggregate" not in plan(survey(read_lines(spark, str(tmp_path))))
