"""Groups similar items that share a hash bucket, without pairing everything in a bucket."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitlens.llm.text import WordIndex, shingles, words
from visitlens.session import checkpointed, new_run_dir, shuffle_partitions


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to a new shared folder and read back.

    Checkpoints keep what the planner inferred about their columns; over many
    rounds of joins that grows until planning takes longer than the work.
    """
    folder = new_run_dir(df.sparkSession, "links")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: (id, root), for links (a, b).

    Labels spread to neighbours and then jump to their own label's label, so
    even a long chain settles in about a logarithmic number of steps.
    """
    edges = checkpointed(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = checkpointed(edges.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("root")))
    while True:
        near = edges.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("root").alias("near"))
        spread = labels.join(near, "id").select("id", "root", F.least("root", "near").alias("near"))
        jump = labels.select(F.col("id").alias("near"), F.col("root").alias("far"))
        step = checkpointed(spread.join(jump, "near").select("id", F.col("root").alias("old"), F.least("near", "far").alias("root")))
        labels = step.select("id", "root")
        if step.where("old <> root").isEmpty():
            return labels


def standing_elsewhere(rows: DataFrame) -> DataFrame:
    """Distinct rows whose first column's value stands in another row too, in one shuffle.

    All columns are non-null bigints.  Rows are range-partitioned by all of them, so
    a frequent value is dealt over many tasks, and each is compared with its
    neighbours.  The rows at both ends of a partition are always kept: up to two
    for each partition may have no partner.
    """
    names = rows.columns

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, joined = np.zeros((len(names), 0), np.int64), True
        for batch in batches:
            if len(batch):
                part = np.concatenate([held, np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])], axis=1)
                part = part[:, np.concatenate([[True], (part[:, 1:] != part[:, :-1]).any(axis=0)])]
                same = np.concatenate([[joined], part[0, 1:] == part[0, :-1]])
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in part[:, :-1][:, same[:-1] | same[1:]]], names)
                held, joined = part[:, -1:], same[-1]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in held], names)

    return stored(rows.repartitionByRange(*names).sortWithinPartitions(*names).mapInArrow(keep, ", ".join(f"{n} bigint" for n in names)))


WHOLE = 24
"""Up to so many members of a bucket are compared with each other; larger buckets are split first."""


def similar_pairs(pairs: DataFrame, texts: DataFrame, similar: Callable) -> DataFrame:
    """Those of the ``pairs`` (a, b) whose texts are similar."""
    both = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    return stored(both.where(similar("text_a", "text_b")).select("a", "b"))


def unsettled(buckets: DataFrame, labels: DataFrame | None) -> DataFrame:
    """(bucket, id, root, n) of buckets whose n members are in more than one class."""
    if labels is None:
        rows = buckets.select("bucket", "id", F.col("id").alias("root"))
    else:
        rows = buckets.join(labels, "id", "left").select("bucket", "id", F.coalesce("root", "id").alias("root"))
    mixed = rows.groupBy("bucket").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    return stored(rows.join(mixed.select("bucket", "n"), "bucket"))


def similar_groups(buckets: DataFrame, items: DataFrame, similar: Callable, split: Callable | None = None, looks: int = 3) -> DataFrame:
    """Classes of similar items: (id, root) for every item that has a partner.

    ``buckets`` holds (bucket, id) and ``items`` (id, text).  In each look every
    bucket picks one member that the others are compared with, so a bucket of n
    items costs n - 1 comparisons and no bucket is gathered in one task.  The
    first look picks the smallest id; later ones pick at random and compare only
    items that are in different classes by then.  After that, small buckets
    compare all members that are still in different classes.  For large ones,
    ``split`` takes their members (bucket, id, root, text) and returns the links
    (a, b) between classes.
    """
    crowded = buckets.groupBy("bucket").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a <> b").select("bucket")
    buckets = checkpointed(buckets.join(crowded, "bucket"))
    texts = checkpointed(items.join(buckets.select("id").distinct(), "id").select("id", "text").dropDuplicates(["id"]))
    labels, links = None, None

    def add(found: DataFrame) -> None:
        nonlocal labels, links
        if labels is None or not found.isEmpty():
            links = found if links is None else links.union(found)
            labels = components(links)

    for look in range(looks):
        order = F.col("id") if look == 0 else F.xxhash64("id", "bucket", F.lit(look))
        picks = checkpointed(buckets.groupBy("bucket").agg(F.min_by("id", order).alias("b")))
        pairs = buckets.join(picks, "bucket").where("id <> b").select(F.least("id", "b").alias("a"), F.greatest("id", "b").alias("b")).distinct()
        if labels is not None:
            for side in ("a", "b"):
                pairs = pairs.join(labels.select(F.col("id").alias(side), F.col("root").alias(f"root_{side}")), side, "left")
            pairs = pairs.where("not coalesce(root_a, a) <=> coalesce(root_b, b)").select("a", "b")
        add(similar_pairs(pairs, texts, similar))
    rest = unsettled(buckets.distinct(), labels)
    small = rest.where(F.col("n").between(3, WHOLE))
    other = small.select("bucket", F.col("id").alias("b"), F.col("root").alias("root_b"))
    add(similar_pairs(small.withColumnRenamed("id", "a").join(other, "bucket").where("a < b and root <> root_b").select("a", "b").distinct(), texts, similar))
    if split is not None:
        large = unsettled(rest.where(F.col("n") > WHOLE).select("bucket", "id"), labels)
        if not large.isEmpty():
            add(split(large.drop("n").join(texts, "id")))
    return labels


@F.arrow_udf(T.DoubleType())
def shingle_jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
    """Jaccard similarity of two texts' sets of five-word shingles; 0 when neither has a word."""
    index = WordIndex()
    out = []
    for a, b in zip(left.cast(pa.binary()).to_pylist(), right.cast(pa.binary()).to_pylist(), strict=True):
        x, y = (np.unique(shingles(words(t), index)) for t in (a, b))
        common = len(np.intersect1d(x, y, assume_unique=True))
        out.append(common / max(1, len(x) + len(y) - common))
    return pa.array(out, pa.float64())


SLOTS = 1 << 20
"""Counters of shingle frequency, whatever the number of texts: 8 MB in each task."""
PARITY = 8
"""So many 64-bit columns hold the parities of a text's shingles."""


def rare_shingle_links(members: DataFrame, threshold: float, similar: Callable) -> DataFrame:
    """Links (a, b) between all similar ``members`` (id, root, text) of different classes.

    An exact prefix-filter join.  With the shingles of all texts in one order,
    the first shingle that two similar texts share comes early in both: among the
    first n - 2tn / (1 + t) + 1 of the n shingles of the shorter text, and the
    first n - tn + 1 of the longer one.  Rare shingles come first, so what a whole
    template shares is not among those of the shorter text, unless it makes up so
    much of the texts that they are similar and in one class already.  The order
    comes from hashed counters: collisions in them cost time, never links.

    Many variants of one text share rare shingles without being similar.  So the
    join also bounds from below in how many shingles two texts differ: all those
    before their first common one, and of the rest at least as many as there are
    slots that hold an odd number in one text and an even number in the other.
    Only pairs that may differ little enough have their texts compared.  Texts of
    thousands of words fill the slots, so for them the bound is weaker.
    """
    texts = stored(members.select("id", "root", "text").dropDuplicates(["id"]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, total = WordIndex(), np.zeros(SLOTS, np.int64)
        for batch in batches:
            for text in batch["text"].cast(pa.binary()).to_pylist():
                np.add.at(total, (np.unique(shingles(words(text), index)) % np.uint64(SLOTS)).astype(np.int64), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])

    counted = texts.select("text").mapInArrow(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    often = np.zeros(SLOTS, np.int64)
    often[counted["slot"].to_numpy()] = counted["n"].to_numpy()
    frequency = texts.sparkSession.sparkContext.broadcast(often)

    parities = [f"odd{k}" for k in range(PARITY)]

    def slots(keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(32)).astype(np.int64) % (64 * PARITY)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index = WordIndex()
            for doc, root, text in zip(batch["id"].to_pylist(), batch["root"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), strict=True):
                keys = np.unique(shingles(words(text), index))
                n = len(keys)
                long, short = (n - math.ceil(share * n - 1e-6) + 1 for share in (threshold, 2 * threshold / (1 + threshold)))
                if not n:
                    continue
                odd = np.packbits(np.bincount(slots(keys), minlength=64 * PARITY) & 1, bitorder="little").view(np.int64)
                keys = keys[np.argsort(frequency.value[(keys % np.uint64(SLOTS)).astype(np.int64)], kind="stable")[:long]]
                place, at = np.arange(len(keys)), slots(keys)
                own = np.zeros((len(keys), PARITY), np.int64)
                own[place, at // 64] = np.left_shift(np.int64(1), at % 64)
                rest = odd ^ np.bitwise_xor.accumulate(own, axis=0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), *(pa.array(np.full(len(keys), x, np.int64)) for x in (doc, root, n)), pa.array(place),
                     pa.array(place < short), *map(pa.array, np.ascontiguousarray(rest.T))], ["shingle", "id", "root", "n", "place", "early", *parities])

    keys = stored(texts.mapInArrow(prefixes, "shingle bigint, id bigint, root bigint, n bigint, place bigint, early boolean, " + ", ".join(
        f"{p} bigint" for p in parities)))
    # Their rows are few for the work they cause, so adaptive execution would join them all in one task.
    dealt = keys.repartition(shuffle_partitions(keys.sparkSession), "shingle")
    a, b = dealt.where("early").alias("a"), dealt.alias("b")
    differ = " + ".join(["a.place + b.place", *(f"bit_count(a.{p} ^ b.{p})" for p in parities)])
    met = F.expr(f"a.shingle = b.shingle and a.root <> b.root and a.n <= b.n and a.n >= {threshold} * b.n - 1e-6"
                 f" and {differ} <= {(1 - threshold) / (1 + threshold)} * (a.n + b.n) + 1e-6")
    pairs = a.join(b, met).select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct()
    return similar_pairs(pairs, texts, similar)
