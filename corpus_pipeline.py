"""Prepares a table of documents for training a language model, stage by stage.

Each stage takes the documents that the one before it kept.  All but the last
return documents with the same columns; the last returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from visitlens.llm import decontaminate, language_id, line_dedup, near_dedup, sampled_pieces
from visitlens.session import new_run_dir


def identify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents whose language is clear."""
    return language_id.keep_identified(docs)


def dedupe_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts lines that stand earlier in the corpus; documents without other words go."""
    return line_dedup.drop_repeated_lines(docs)


def dedupe_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_dedup.keep_one_of_each(docs)


def decontaminate_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Samples segmentations of the remaining texts into pieces."""
    return sampled_pieces.sample_segmentations(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language identification", identify),
    ("line deduplication", dedupe_lines),
    ("near-duplicate removal", dedupe_documents),
    ("benchmark decontamination", decontaminate_documents),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir``; each result is written to the shared work folder and read again."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
