"""From raw documents to packed training sequences.

Every stage takes the session, the documents that the stage before kept, and the folder of the input tables.
All but the last return the columns of ``documents``; each result is written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import jobs, language_id, order_minhash, packing, quality
from tessera.operators.keys import materialize
from tessera.sources.tables import table_path


def _apart(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with only the ``used`` columns in sight, so that new ones cannot replace any of the others."""
    return docs.select(*used, F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("document"))


def _together(rows: DataFrame, docs: DataFrame, *changed: str) -> DataFrame:
    """The columns of ``docs`` again, with the text and the ``changed`` ones as they are in ``rows``."""
    return rows.select(*(F.col(c) if c in ("text", *changed) else F.col("document")[c].alias(c) for c in docs.columns))


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the documents that importance resampling draws."""
    chosen = quality.select_good(_apart(docs, "doc_id", "text"), jobs.quality_labels(spark, source_dir))
    return _together(chosen.where("selected"), docs)


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the documents that fit a language of the labelled ones; a missing ``lang`` is filled in.

    A document with letters also stays if it is labelled with a language of which too few are known to tell what fits.
    If no document with letters has a language, nothing can be learned: every document that has text stays, as it is.
    """
    model = language_id.train(docs, reject=True)
    if model is None:
        return docs.where(F.col("text").rlike(r"\S"))
    named = language_id.identify(_apart(docs, "text", "lang"), model)
    unsure = F.col("lang").isin(model.unsure) & (F.col("score") > 0)
    named = named.where((F.col("lang_pred") != language_id.UNKNOWN) | unsure)
    return _together(named.withColumn("lang", F.coalesce("lang", "lang_pred")), docs, "lang")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return order_minhash.keep_one(docs)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut the documents into training sequences, similar ones next to each other."""
    return packing.pack(docs, jobs.tokenizer_path())


STAGES = [
    ("quality classifier", keep_good),
    ("language ID", keep_known_languages),
    ("near duplicates", keep_one_of_each),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, source_dir), "documents")
    return STAGES[-1][1](spark, docs, source_dir)
