"""Allow or block web pages by their address.

Listed rules decide first.  Every other address is judged by a logistic regression on
hashed character n-grams of host and path, trained from a small table of labelled addresses.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.keys import materialize


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path of an address; both empty if it is null or has no ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching(rules: Sequence[Rule], host: Column, path: Column, value: str) -> Column:
    """``value`` (name or verdict) of the longest rule that fits, else null."""
    fitting = [
        F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path), F.lit(getattr(r, value)))
        for r in sorted(rules, key=lambda r: -len(r.name))]
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def _grams(host: Column, path: Column, sizes: Sequence[int] = (2, 3, 4)) -> Column:
    """Character n-grams of the whole address; a split into characters keeps long addresses linear."""
    chars = F.split(F.concat(F.lit("^"), host, path, F.lit("$")), "")

    def of(n: int) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.size(chars) - n + 1, F.lit(1))), lambda i: F.concat_ws(
            "", *(F.try_element_at(chars, i + j) for j in range(n))))

    return F.concat(*(of(n) for n in sizes))


def train(labelled: DataFrame, max_rows: int = 20_000, features: int = 1 << 14) -> Transformer | None:
    """Fit the model to ``host``, ``path`` and ``blocked`` (boolean) of at most ``max_rows`` different labelled addresses.

    Beyond that number those with the smallest hashes are taken.  Rows with a null label are left out.
    An address with both labels counts once with each.
    Returns None if no labelled row exists.
    """
    different = labelled.where("blocked is not null").select("host", "path", "blocked").distinct()
    rows = (different.orderBy(F.xxhash64("host", "path"), "host", "path", "blocked").limit(max_rows)
            .select(_grams(F.col("host"), F.col("path")).alias("grams"), F.col("blocked").cast("double").alias("label")))
    rows = materialize(rows, "labelled-urls")
    if rows.isEmpty():
        return None
    hashing = HashingTF(numFeatures=features, binary=True, inputCol="grams", outputCol="features")
    model = LogisticRegression(maxIter=40, regParam=1e-3, probabilityCol="p", rawPredictionCol="raw",
                               predictionCol="predicted").fit(hashing.transform(rows))
    return PipelineModel([hashing, model])


def judge(pages: DataFrame, rules: Sequence[Rule], model: Transformer | None, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (name or null), ``p_block`` and ``verdict`` to every row.

    Without a model (nothing was labelled), addresses that no rule fits are allowed.
    Columns of the input with the names of new ones are replaced.
    """
    host, path = split_url(F.col(url))
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "p_block", "verdict")]
    # The model's columns are set apart in ``_in``, so that no name of the input clashes with them.
    rows = pages.select(F.struct(*kept).alias("_in"), host.alias("host"), path.alias("path"))
    if model is None:
        rows = rows.withColumn("p_block", F.lit(0.0))
    else:
        rows = model.transform(rows.withColumn("grams", _grams(F.col("host"), F.col("path")))).withColumn(
            "p_block", vector_to_array("p")[1])
    by_rule, verdict = (matching(rules, F.col("host"), F.col("path"), v) for v in ("name", "verdict"))
    by_model = F.when(F.col("p_block") > 0.5, "block").otherwise("allow")
    return rows.select("_in.*", "host", "path", by_rule.alias("rule"), "p_block",
                       F.coalesce(verdict, by_model).alias("verdict"))
