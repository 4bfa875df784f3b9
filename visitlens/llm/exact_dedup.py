"""Exact duplicates of whole texts, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     survivor: Column | None = None) -> DataFrame:
    """Groups documents with byte-identical texts and names the one that stays.

    Rows are grouped by the text's 128-bit hash and, within a hash, by the
    bytes themselves, so a collision never merges different texts.  Copies are
    pre-aggregated in the task that reads them: a text that fills a third of
    the table crosses the shuffle once per task.

    ``survivor`` is an aggregate over ``doc_id``; by default the smallest id
    stays.  Returns one row per input row: doc_id, keep_id, group_size, kept
    and text_sha256.  A null text counts as empty; rows that repeat an id are
    all marked like that id; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    digests = F.md5("text").alias("md5"), F.sha2("text", 256).alias("text_sha256")
    groups = (
        rows.groupBy(F.md5("text").alias("md5"), "text")
        .agg((F.min("doc_id") if survivor is None else survivor).alias("keep_id"), F.count("*").alias("group_size"))
        .select("md5", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    return rows.select("doc_id", *digests).join(groups, ["md5", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
