"""Ready-to-run jobs over a folder that holds one ``<table>.parquet`` per table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm import (
    decontaminate,
    exact_dedup,
    language_id,
    language_model,
    line_dedup,
    near_dedup,
    page_text,
    paragraph_dedup,
    sampled_pieces,
    token_shards,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def id_fold(id_col: str, folds: int) -> Column:
    """A stable fold number from an id: the CRC-32 of its decimal text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie inside a ten-word passage of a benchmark item, and the items concerned."""
    docs = _table(spark, data_dir, "documents")
    hits = decontaminate.benchmark_hits(docs, _table(spark, data_dir, "benchmark"))
    found = docs.select("doc_id", hits.alias("hits"))
    return found.select(
        "doc_id", "hits.n_words", "hits.n_hit", F.size("hits.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"), (F.col("hits.n_hit") > 0).alias("contaminated"),
        "hits.spans")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of byte-identical documents, of which the latest (largest id) stays."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"), survivor=F.max("doc_id"))


def token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes the token ids of all documents as wavelet-matrix files and reads them back, one digest per document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = token_shards.write_token_shards(_table(spark, data_dir, "documents"), f"{folder}/word_bpe_49k.json")
    return token_shards.read_token_shards(files)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents of two of three folds."""
    return language_id.identify_languages(_table(spark, data_dir, "documents"), held_out=id_fold("doc_id", 3) == 1)


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
"""What exact_duplicate_documents returns, as SQL."""


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of paragraphs that repeat, exactly or nearly, across the documents."""
    return paragraph_dedup.repeated_paragraphs(_table(spark, data_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that already stand, exactly or with one edit, earlier in the corpus."""
    return line_dedup.without_repeated_lines(_table(spark, data_dir, "documents"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document under a model learned from nine of ten folds."""
    return language_model.score_documents(_table(spark, data_dir, "documents"), held_out=id_fold("doc_id", 10) == 0)


def sampled_segmentations(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Two different random segmentations of every document, for training with subword regularisation."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return sampled_pieces.sample_segmentations(_table(spark, data_dir, "documents"), f"{folder}/piece_bpe_32k.model")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page, without what the site puts around it."""
    return page_text.main_text(_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"), "shared_lines")
