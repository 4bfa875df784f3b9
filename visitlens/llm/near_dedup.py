"""Near-duplicate documents by ProbMinHash.

Each document is a bag of weighted five-word shingles.  Every shingle sends
exponential arrivals, faster the larger its weight, to random registers; a
register keeps its earliest sender.  Two documents agree in a register with the
probability Jaccard similarity of their bags.  A shingle stops as soon as its
next arrival is later than all registers of the document, which is soon.
A second set of registers gives every shingle the same weight, as the final
comparison does, so copies that repeat a phrase more often are found too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.llm.links import rare_shingle_links, shingle_jaccard, similar_groups
from visitlens.llm.text import GOLDEN, WordIndex, mix, shingles, words
from visitlens.session import new_run_dir

BANDS, ROWS = 16, 4
"""At a similarity of 0.8 two documents share a band with a probability of 0.9998."""


def signatures(bags: list[np.ndarray], registers: int = BANDS * ROWS) -> np.ndarray:
    """ProbMinHash registers of each bag (an array of shingle hashes, repeats included)."""
    parts = [np.unique(b, return_counts=True) for b in bags]
    item = np.concatenate([np.zeros(0, np.uint64), *(p[0] for p in parts)])
    weight = np.concatenate([np.zeros(0), *(p[1] for p in parts)])
    bag = np.repeat(np.arange(len(bags)), [len(p[0]) for p in parts])
    first = np.full((len(bags), registers), np.inf)
    sender = np.zeros((len(bags), registers), np.uint64)
    times, senders = first.reshape(-1), sender.reshape(-1)
    at, turn = np.zeros(len(item)), 0
    while len(item):
        turn += 1
        r = mix(item + np.uint64(turn * int(GOLDEN) % 2**64))
        at = at - np.log1p((r >> np.uint64(11)).astype(float) * -(2.0**-53)) / weight
        slot = bag * registers + (mix(r) % np.uint64(registers)).astype(np.int64)
        wins = np.flatnonzero(at < times[slot])
        wins = wins[np.argsort(-at[wins], kind="stable")]
        times[slot[wins]] = at[wins]
        senders[slot[wins]] = item[wins]
        go = at < first.max(axis=1)[bag]
        item, weight, bag, at = item[go], weight[go], bag[go], at[go]
    return sender


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import xxhash

    for batch in batches:
        texts = batch["text"].cast(pa.binary())
        for at in range(0, len(batch), 500):
            index = WordIndex()
            tokens = [words(t) for t in texts.slice(at, 500).to_pylist()]
            bags = [shingles(t, index) for t in tokens]
            signs = signatures(bags + [np.unique(b) for b in bags]).reshape(2 * len(tokens), BANDS, ROWS)
            band = np.arange(1, BANDS + 1, dtype=np.uint64) * GOLDEN
            for k in range(ROWS):
                band = mix(band + signs[:, :, k])
            flat = pa.array(np.concatenate([band[: len(tokens)], band[len(tokens):]], axis=1).view(np.int64).reshape(-1))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(at, 500), pa.array([xxhash.xxh3_128_digest(b" ".join(t)) if t else None for t in tokens], pa.binary()),
                 pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, 2 * BANDS, dtype=np.int32), flat)], ["doc_id", "body", "bands"])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """Classes of documents linked by a shingle similarity of ``threshold`` or more.

    Returns one row per input row: doc_id, class_id (smallest id of its class),
    class_size and kept (it is the document that stays).  Documents with the
    same words are one item from the start, however many there are.  Texts that
    are null, empty or without words have no partner, nor have rows without an id.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    folder = new_run_dir(spark, "near-duplicates")
    rows.where("doc_id is not null").mapInArrow(_sketches, "doc_id bigint, body binary, bands array<bigint>").write.parquet(folder)
    sketch = spark.read.parquet(folder)
    bodies = sketch.where("body is not null").groupBy("body").agg(F.min("doc_id").alias("id"))
    items = sketch.join(bodies, F.col("doc_id") == F.col("id"), "left_semi").where("body is not null")
    buckets = items.select(F.explode(F.array_distinct("bands")).alias("bucket"), F.col("doc_id").alias("id"))

    def similar(a: str, b: str) -> Column:
        return shingle_jaccard(a, b) >= threshold

    labels = similar_groups(buckets, rows.select(F.col("doc_id").alias("id"), "text"), similar,
                            lambda members: rare_shingle_links(members, threshold, similar))
    classes = bodies.join(labels, "id", "left").select("body", F.coalesce("root", "id").alias("root"))
    members = sketch.join(classes, "body", "left").select("doc_id", F.coalesce("root", "doc_id").alias("class_id"))
    sizes = members.groupBy("class_id").agg(F.count("*").alias("class_size"))
    lone = rows.where("doc_id is null").select("doc_id", F.lit(None).cast("bigint").alias("class_id"), F.lit(1).cast("bigint").alias("class_size"))
    return members.join(sizes, "class_id").select("doc_id", "class_id", "class_size").union(lone).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class of near duplicates."""
    gone = near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("_gone"))
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")
