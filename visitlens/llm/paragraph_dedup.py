"""Passages that repeat across documents.

Paragraphs are compared with each other by MinHash.  Passages copied into other
paragraphs, or wrapped into other lines, are found by word runs: of every so many
consecutive runs the one with the smallest hash stands for its surroundings, so
two texts pick the same runs wherever they agree for long enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.llm.links import rare_shingle_links, shingle_jaccard, similar_groups, standing_elsewhere
from visitlens.llm.text import GOLDEN, WordIndex, mix, shingles, words
from visitlens.session import checkpointed, new_run_dir

MIN_WORDS = 20
"""Shorter paragraphs (headings, stock phrases) are left alone."""
KNOWN = 500_000
"""A task remembers so many paragraphs, to send the bands of equal ones once."""


def tune_bands(threshold: float = 0.8, recall: float = 0.999, hashes: int = 64) -> tuple[int, int]:
    """Bands and rows: the longest rows with which a pair at ``threshold`` still meets with probability ``recall``."""
    fits = [(hashes // rows, rows) for rows in range(1, hashes + 1) if 1 - (1 - threshold**rows) ** (hashes // rows) >= recall]
    return max(fits, key=lambda f: f[1])


def minhash(bags: list[np.ndarray], hashes: int) -> np.ndarray:
    """The smallest value of each hash function over each (non-empty) bag of shingles."""
    flat = np.concatenate(bags)
    starts = np.cumsum([0, *map(len, bags[:-1])])
    out = np.empty((len(bags), hashes), np.uint64)
    for k in range(hashes):
        odd = mix(np.array([k + 1], np.uint64) * GOLDEN) | np.uint64(1)
        h = flat * odd
        out[:, k] = np.minimum.reduceat(h ^ (h >> np.uint64(32)), starts)
    return out


def picked_runs(hashes: np.ndarray, span: int) -> np.ndarray:
    """Positions of the smallest of every ``span`` consecutive hashes; of equal neighbours one in each ``span`` positions."""
    if len(hashes) < span:
        return np.zeros(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, span)
    at = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    new = np.concatenate([[True], hashes[at[1:]] != hashes[at[:-1]]])
    turn = (at - at[new][np.cumsum(new) - 1]) // span
    return at[new | np.concatenate([[False], turn[1:] != turn[:-1]])]


def repeated_paragraphs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8,
                        min_words: int = MIN_WORDS) -> DataFrame:
    """Paragraphs (lines) and word runs that stand elsewhere too, one row for each place where one stands.

    Returns doc_id, paragraph (the number of its line in the text, from 0),
    n_words, class_id, copies (places in its class), kept and first_word (its
    first word's number in the text, from 0): the first place of a class stays
    and the others are to be removed.  Similar means a Jaccard similarity
    of five-word shingles of at least ``threshold``; classes are connected
    through such links.  Equal paragraphs are one item from the start.  Null or
    empty texts, rows without an id and paragraphs under ``min_words`` give no rows.

    Besides, wherever two places agree in 2 * ``min_words`` - 1 words or more,
    across any line breaks, overlapping runs of ``min_words`` words cover what
    they share.  Runs inside a paragraph that is to be removed are left out.
    """
    spark = docs.sparkSession
    n_bands, n_rows = tune_bands(threshold)
    names = ["doc_id", "paragraph", "last", "first_word", "n_words", "body", "bands"]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        known: set[int] = set()
        for batch in batches:
            texts = batch["text"].cast(pa.binary())
            for at in range(0, len(batch), 200):
                index, places, fresh, tokens, runs = WordIndex(), [], [], [], []
                for doc_id, text in zip(batch["doc_id"].slice(at, 200).to_pylist(), texts.slice(at, 200).to_pylist(), strict=True):
                    lines = [words(line) for line in text.split(b"\n")]
                    starts = np.cumsum([0, *map(len, lines)])
                    for number, ws in enumerate(lines):
                        if len(ws) >= min_words:
                            body = xxhash.xxh3_64_intdigest(b" ".join(ws)) - (1 << 63)
                            places.append((doc_id, number, None, int(starts[number]), len(ws), body))
                            fresh.append(body not in known)
                            if fresh[-1]:
                                known.add(body)
                                tokens.append(ws)
                    if starts[-1] >= 2 * min_words - 1:
                        hashes = shingles([w for ws in lines for w in ws], index, min_words)
                        first = picked_runs(hashes, min_words)
                        line, last = (np.searchsorted(starts, x, "right") - 1 for x in (first, first + min_words - 1))
                        runs.append((np.full(len(first), doc_id), line, last, first, np.full(len(first), min_words), hashes[first].view(np.int64)))
                if len(known) > KNOWN:
                    known.clear()
                if runs:
                    columns = [pa.array(np.concatenate(c), pa.int64()) for c in zip(*runs, strict=True)]
                    yield pa.RecordBatch.from_arrays([*columns, pa.nulls(len(columns[0]), pa.list_(pa.int64()))], names)
                if not places:
                    continue
                flat = np.zeros(0, np.int64)
                if tokens:
                    signs = minhash([shingles(t, index) for t in tokens], n_bands * n_rows).reshape(-1, n_bands, n_rows)
                    band = np.arange(1, n_bands + 1, dtype=np.uint64) * GOLDEN
                    for k in range(n_rows):
                        band = mix(band + signs[:, :, k])
                    flat = band.view(np.int64).reshape(-1)
                ends = np.cumsum([0, *fresh], dtype=np.int32) * np.int32(n_bands)
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, pa.int64()) for c in zip(*places, strict=True)), pa.ListArray.from_arrays(ends, pa.array(flat))], names)

    def similar(a: str, b: str) -> Column:
        return shingle_jaccard(a, b) >= threshold

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")).where(
        "doc_id is not null and text is not null")
    folder = new_run_dir(spark, "paragraphs")
    rows.mapInArrow(sketch, ", ".join(f"{n} bigint" for n in names[:-1]) + ", bands array<bigint>").write.parquet(folder)
    places = spark.read.parquet(folder).where("last is null")
    buckets = standing_elsewhere(places.select(F.explode("bands").alias("bucket"), F.col("body").alias("id")))
    known = places.groupBy("body").agg(F.min(F.struct("doc_id", "paragraph")).alias("first"), F.count("*").alias("n"))
    sought = buckets.select("id").distinct().join(known.select(F.col("body").alias("id"), "first"), "id")
    lines = sought.groupBy(F.col("first.doc_id").alias("doc_id")).agg(F.collect_list(F.struct("first.paragraph", "id")).alias("wanted"))
    texts = rows.join(lines, "doc_id").select(F.split("text", "\n").alias("lines"), F.explode("wanted").alias("w")).select(
        "w.id", F.get("lines", F.col("w.paragraph").cast("int")).alias("text"))
    labels = similar_groups(buckets, texts, similar, lambda members: rare_shingle_links(members, threshold, similar))
    classes = known.join(labels.withColumnRenamed("id", "body"), "body", "left").withColumn("class_id", F.coalesce("root", "body"))
    sizes = classes.groupBy("class_id").agg(F.sum("n").alias("copies"), F.min("first").alias("stays")).where("copies > 1")
    repeated = classes.select("body", "class_id").join(sizes, "class_id")
    out = ["doc_id", "paragraph", "n_words", "class_id", "copies", "kept", "first_word"]
    found = checkpointed(places.drop("bands").join(repeated, "body").withColumn("kept", F.struct("doc_id", "paragraph") == F.col("stays")).select(out))

    runs = standing_elsewhere(spark.read.parquet(folder).where("last is not null").select(
        F.col("body").alias("class_id"), "doc_id", "first_word", "paragraph", "last"))
    gone = found.where("not kept").select("doc_id", "paragraph", F.col("paragraph").alias("last"))
    runs = checkpointed(runs.join(gone, ["doc_id", "paragraph", "last"], "left_anti").withColumn("n_words", F.lit(min_words).cast("bigint")))
    sizes = runs.groupBy("class_id").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "first_word")).alias("first")).where("copies > 1")
    return found.union(runs.join(sizes, "class_id").withColumn("kept", F.struct("doc_id", "first_word") == F.col("first")).select(out))
