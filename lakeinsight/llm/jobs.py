"""The operators applied to a folder of tables (``documents``, ``pages``, ``embeddings``), one function per job.

Every function takes the session and the folder, reads the whole table and returns the full result. Tokenizer files
are taken from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeinsight.llm import (exact_copies, importance, language, mixing, near_copies, page_text, pieces, quality, token_counts, top_vectors,
                             url_rules, warc, whitening)
from lakeinsight.llm.stored import stored

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def run_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates of every document, and whether the document stays."""
    return near_copies.near_copy_classes(_table(spark, data_dir, "documents"))


def run_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of every document, and whether the document stays."""
    return exact_copies.copy_groups(_table(spark, data_dir, "documents"))


def run_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to compressed archives and report the records found when they are read back."""
    pages = _table(spark, data_dir, "pages")
    found = warc.read_archives(warc.write_archives(pages))
    number = lambda name: F.col(name).cast(pages.schema["page_id"].dataType)
    return found.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))


def held_out(key: str = "doc_id") -> Column:
    """The quarter of documents that the language model does not learn from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def run_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model learned from those that are not held out."""
    docs = _table(spark, data_dir, "documents")
    model = language.fit_language_model(docs.where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), language.language_of(docs, model).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))


def run_url_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by host and path rules."""
    return url_rules.judge_urls(_table(spark, data_dir, "pages"), spark.createDataFrame(RULES, "host string, path string, verdict string"))


def run_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return page_text.main_text(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def run_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of 1024 tokens."""
    docs = _table(spark, data_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                       token_counts.token_counter(docs, _tokenizer("byte_bpe_50k.json")).alias("n_tokens")) \
        .withColumn("over_limit", F.col("n_tokens") > 1024)


def run_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The piece ids of every document, and whether they decode to its text."""
    return encode_documents(_table(spark, data_dir, "documents"))


def encode_documents(docs: DataFrame) -> DataFrame:
    found = docs.select("doc_id", pieces.token_ids(docs, _tokenizer("piece_bpe_32k.model")).alias("p"))
    return found.select("doc_id", F.col("p.ids").alias("token_ids"), F.size("p.ids").cast("long").alias("n_tokens"), F.col("p.restored").alias("restored"))


def run_top_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = stored(top_vectors.whole_vectors(_table(spark, data_dir, "embeddings"), "vec_id", "embedding"), "vectors")
    return top_vectors.top_vectors(vectors, vectors.where("id % 50 = 0"), k=5)


def run_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document."""
    sizes = stored(mixing.sized(_table(spark, data_dir, "documents")).select("doc_id", "_source", "_size", "_class", "_chance"), "sized")
    return mixing.with_copies(sizes, mixing.mixing_plan(sizes)).select(
        "doc_id", F.col("_size").alias("size"), "source_size", "target", (F.col("copies") * F.col("_size")).alias("taken"), "rate", "copies")


def run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality measures of every document, and whether it stays."""
    return quality.judge_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def run_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's coordinates on the four leading components, a row for each."""
    vectors = stored(whitening.scaled_vectors(_table(spark, data_dir, "embeddings")), "vectors")
    return whitening.whitened_rows(vectors, whitening.fit_whitening(vectors)).withColumnRenamed("id", "vec_id")


def run_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weight of every document by its likeness to the benchmark, and the rank of those drawn."""
    return importance.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
