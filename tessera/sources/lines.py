"""Reading text files in many tasks where the meaning of a line depends on the lines before it.

A large file is read in splits, and a task does not see what came before its own.  So the files are read twice: a first pass counts
the lines and quotes of every split, sums over a file's earlier splits then tell how many lines lie before each
one and whether it begins inside a quoted field, and the second pass goes on from there.  Nothing is sorted or copied.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import strip_ws
from tessera.operators.keys import materialize

_BATCH = 10_000  # records handed on at once


class OpenQuoteError(ValueError):
    """A file ends inside a quoted field."""


def read_lines(spark: SparkSession, paths: str | Sequence[str], line_end: str | None = None) -> DataFrame:
    """``value``, ``src_file``, ``path``, ``block`` and ``split`` (a number for file and block) of every line, in file order within a task."""
    reader = spark.read.option("lineSep", line_end) if line_end else spark.read
    path, block = F.col("_metadata.file_path"), F.col("_metadata.file_block_start")
    return reader.text(paths).select("value", F.col("_metadata.file_name").alias("src_file"), path.alias("path"), block.alias("block"),
                                     F.xxhash64(path, block).alias("split"))


def survey(lines: DataFrame) -> DataFrame:
    """One row for each split: ``before`` (lines of its file before it), ``inside`` (whether it begins in a quoted field) and what its
    file has as ``first_text`` (number of the first line with text), ``header`` (its first line) and ``open`` (whether it ends in a quoted field)."""
    row = F.monotonically_increasing_id()
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    # Spark sorts all rows for the first text of a group, unless something is collected as well: then it keeps the few groups in memory.
    counted = lines.select("*", row.alias("row"), quotes.alias("quotes"), (strip_ws("value") != "").alias("text")).groupBy(
        "path", "block", "split").agg(
        F.collect_set("src_file")[0].alias("src_file"), F.count(F.lit(1)).alias("n"), F.sum("quotes").alias("quotes"), F.min("row").alias("row"),
        F.min(F.when(F.col("text"), F.col("row"))).alias("text_row"), F.min_by(F.when(F.col("block") == 0, F.col("value")), "row").alias("first"))
    file = Window.partitionBy("path")
    earlier = file.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n").over(earlier), F.lit(0))
    placed = counted.withColumn("before", before).select(
        "path", "src_file", "block", "split", "before", (F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1).alias("inside"),
        F.min(F.col("before") + F.col("text_row") - F.col("row") + 1).over(file).alias("first_text"),
        F.max("first").over(file).alias("header"), (F.sum("quotes").over(file) % 2 == 1).alias("open"))
    return materialize(placed, "splits")


@dataclass(frozen=True)
class Splits:
    """What the second pass has to know of every split: some 30 bytes for each, which stand for up to 128 MB of text."""

    ids: np.ndarray
    facts: dict[str, np.ndarray]

    @classmethod
    def of(cls, surveyed: DataFrame, *facts: str) -> Splits:
        table = surveyed.select("split", *facts).toArrow().sort_by("split")
        return cls(table["split"].to_numpy(), {f: table[f].to_numpy() for f in facts})

    def at(self, split: np.ndarray) -> np.ndarray:
        """The places of splits in the arrays."""
        place = np.minimum(np.searchsorted(self.ids, split), len(self.ids) - 1)
        if not (self.ids[place] == split).all():
            raise RuntimeError("the files changed, or were split in another way, between the two passes")
        return place


def numbered_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """``src_file``, ``line_no`` (from 1, every line counts) and ``value`` of the lines after each file's first line with text."""
    lines = read_lines(spark, paths)
    shared = spark.sparkContext.broadcast(Splits.of(survey(lines), "before", "first_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splits, last, done = shared.value, None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            split = batch.column("split").to_numpy()
            starts = np.flatnonzero(np.r_[True, split[1:] != split[:-1]])
            runs = np.diff(np.r_[starts, len(split)])
            index = np.arange(len(split)) - np.repeat(starts, runs)
            if split[0] == last:
                index[:runs[0]] += done  # the split went on from the batch before
            last, done = split[-1], index[-1] + 1
            at = splits.at(split)
            line_no = splits.facts["before"][at] + index + 1
            rows = pa.RecordBatch.from_arrays([batch.column("src_file"), pa.array(line_no), batch.column("value")],
                                              names=["src_file", "line_no", "value"])
            yield rows.filter(pa.array(line_no > splits.facts["first_text"][at]))  # NaN, and so nothing, for a file without text

    return lines.select("src_file", "split", "value").mapInArrow(run, "src_file string, line_no long, value string")


def _closed(lines: Iterable[str], rest: list[str]) -> Iterator[str]:
    """The lines, each once the record it belongs to is complete; what stays open at the end goes to ``rest``."""
    odd = False
    for line in lines:
        odd ^= line.count('"') % 2 == 1
        rest.append(line)
        if not odd:
            yield from rest
            rest.clear()


def _fields(lines: Iterable[str]) -> Iterator[list[str]]:
    csv.field_size_limit(2**31 - 1)
    return (fields for fields in csv.reader((f"{line}\n" for line in lines), delimiter="\t") if fields)


def _table(columns: Sequence[str], src_file: str, rows: list[list[str]], places: Sequence[int]) -> dict[str, list]:
    out = {c: [row[p] or None if p < len(row) else None for row in rows] for c, p in zip(columns, places)}
    return out | {"src_file": [src_file] * len(rows)}


def quoted_records(lines: DataFrame, surveyed: DataFrame, columns: Sequence[str], places: Mapping[str, Sequence[int]]) -> DataFrame:
    """The records of tab-separated files whose quoted fields may hold tabs, line breaks and doubled quotes.

    ``places`` gives for a header line where its files have each of ``columns``; files with other headers are left out.  Fields
    are text, null where empty or missing.  The lines must end with a line feed alone (``read_lines`` with that ``line_end``).
    """
    spark = lines.sparkSession
    broken = [r["src_file"] for r in surveyed.where("open").select("src_file").distinct().limit(5).collect()]
    if broken:
        raise OpenQuoteError(f"these files end inside a quoted field: {', '.join(sorted(broken))}")
    layouts = list(places)  # one for each different header
    layout = F.coalesce(F.array_position(F.array(*map(F.lit, layouts)), F.col("header")), F.lit(0)) - 1 if layouts else F.lit(-1)
    known = surveyed.withColumn("layout", layout.cast("int"))
    shared = spark.sparkContext.broadcast((Splits.of(known, "before", "inside", "layout"), [places[h] for h in layouts]))
    names = [*columns, "src_file"]
    schema = ", ".join(f"`{c}` string" for c in names)

    def of_split(values: Iterator[str], first: bool, inside: bool, pieces: list[tuple[int, str]]) -> Iterator[list[str]]:
        """Records that lie within one split; ``pieces`` gets what belongs to one that began earlier (0) or ends later (1)."""
        if first:
            next(values, None)  # the header
        if inside:
            head = []
            for value in values:
                head.append(value)
                if value.count('"') % 2:
                    break
            pieces.append((0, "\n".join(head)))
        rest: list[str] = []
        yield from _fields(_closed(values, rest))
        if rest:
            pieces.append((1, "\n".join(rest)))

    def by_split(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str, int, Iterator[str]]]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("split", "src_file", "value"))))
        splits = shared.value[0]
        for split, own in groupby(rows, key=lambda row: row[0]):
            first = next(own)
            yield split, first[1], int(splits.at(np.array([split]))[0]), (v for some in ((first,), own) for _, _, v in some)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splits, found = shared.value
        for _, src_file, at, values in by_split(batches):
            kind = splits.facts["layout"][at]
            if kind >= 0:
                records = of_split(values, splits.facts["before"][at] == 0, splits.facts["inside"][at], [])
                while some := list(islice(records, _BATCH)):
                    yield pa.RecordBatch.from_pydict(_table(columns, src_file, some, found[kind]), pa.schema([(c, pa.string()) for c in names]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splits, _ = shared.value
        for split, _, at, values in by_split(batches):
            if splits.facts["layout"][at] >= 0:
                pieces: list[tuple[int, str]] = []
                for _ in of_split(values, splits.facts["before"][at] == 0, splits.facts["inside"][at], pieces):
                    pass
                yield pa.RecordBatch.from_pydict({"split": [split] * len(pieces), "later": [p for p, _ in pieces], "piece": [t for _, t in pieces]},
                                                 pa.schema([("split", pa.int64()), ("later", pa.int32()), ("piece", pa.string())]))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splits, found = shared.value
        for batch in batches:
            for split, src_file, text in zip(*(batch.column(c).to_pylist() for c in ("split", "src_file", "text"))):
                kind = splits.facts["layout"][splits.at(np.array([split]))[0]]
                yield pa.RecordBatch.from_pydict(_table(columns, src_file, list(_fields([text])), found[kind]), pa.schema([(c, pa.string()) for c in names]))

    values = lines.select("split", "src_file", "value")
    records = values.mapInArrow(whole, schema)
    if not shared.value[0].facts["inside"].any():
        return records
    # Records that a split's border cuts: each begins with what one split left open and takes in pieces until it closes.
    pieces = materialize(values.mapInArrow(cut, "split long, later int, piece string"), "pieces")
    placed = pieces.join(surveyed.select("split", "path", "src_file", "block"), "split")
    record = F.sum("later").over(Window.partitionBy("path").orderBy("block", "later"))
    ordered = F.array_sort(F.collect_list(F.struct("block", "later", "piece")))
    texts = placed.withColumn("record", record).groupBy("path", "src_file", "record").agg(
        F.min("split").alias("split"), F.array_join(F.transform(ordered, lambda p: p["piece"]), "\n").alias("text"))
    return records.unionByName(texts.select("split", "src_file", "text").mapInArrow(joined, schema))
