"""The operators applied to input tables: each job takes the session and the folder of the tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (bpe, cover_tree, language_id, lattice_hash, license_scan, order_minhash, packing, quality, ranked_bpe, sharding,
                         target_resampling, url_filter)
from tessera.llm.url_labels import labelled_addresses
from tessera.session import warehouse_root
from tessera.sources.tables import table_path


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def tokenizer_path() -> str:
    """The byte-level BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count and digests of the token ids and the decoded text of every document."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    coded = bpe.encode_and_decode(docs, tokenizer_path())
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def encode_documents_by_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count of every document by a local rank file, and digests of the ids and of the bytes they decode to."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    coded = ranked_bpe.encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def draw_documents_like_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words are those of the benchmark's texts."""
    docs, target = _table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark")
    return target_resampling.resample(docs, target, percent=10, longest=1, buckets=10_000, least_words=20, seed=2024)


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes, by the slot map stored for their folder."""
    folder = hashlib.sha256(source_dir.encode()).hexdigest()[:16]
    placed = sharding.assign_shards(_table(spark, source_dir, "documents"), 24, map_path=f"{warehouse_root(spark)}/slot-maps/{folder}-24")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def pack_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack(_table(spark, source_dir, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


#: Rules for addresses: what they block or allow, for a host with its subdomains and a path.
URL_RULES = (
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
)


def judge_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """A verdict for every page's address: the rules', else that of a model of labelled addresses."""
    pages = _table(spark, source_dir, "pages").select("page_id", "url")
    return url_filter.judge(pages, URL_RULES, url_filter.train(labelled_addresses(spark))).drop("url")


def scan_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences found in all documents."""
    return license_scan.scan(_table(spark, source_dir, "documents"))


def identify_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = language_id.train(docs.where(~held_out))
    return language_id.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model, keep_text=False)


def quality_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents people have called good."""
    return _table(spark, source_dir, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))


def select_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Importance weight of every document, and whether it was drawn."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    return quality.select_good(docs, quality_labels(spark, source_dir)).drop("text")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The class of near duplicates of every document, and whether it is the one to keep."""
    return order_minhash.near_duplicates(_table(spark, source_dir, "documents")).select("doc_id", "class_id", "kept")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 highest inner products for every twentieth vector against all others."""
    vectors = _table(spark, source_dir, "embeddings").select("vec_id", cover_tree.whole_numbers("embedding").alias("vector"))
    return cover_tree.top_k(vectors, vectors.where("vec_id % 20 = 0"), 20)


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and components of vectors of one label with a cosine of 0.93 or more."""
    return lattice_hash.near_duplicates(_table(spark, source_dir, "embeddings"))
