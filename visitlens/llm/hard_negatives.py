"""Hard negatives: rows of another label that score almost as high with an anchor as its positives.

Scores are integer inner products.  The search follows Fagin's threshold
algorithm: a block of rows keeps one sorted list for each dimension, and an
anchor reads each list from the end that its own sign makes the better one.
Rows met on the way are scored in full.  No row still unseen can score more
than the values at which the lists stand allow, so an anchor stops once that
threshold lies below the last place of every result it is looking for.
Anchors of a block share their accesses: what one meets is scored for all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlens.session import new_run_dir

BLOCK_ROWS = 65_536
"""Most rows, and most anchors, that meet in one task."""

CELLS = 4_000_000
"""Scores that a task holds at a time."""

ANY = np.iinfo(np.int64).max


def quantised(vector: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down; null where a component is null or not finite, or the vector is null."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """One row for each vector; shorter ones are filled with zeros."""
    vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _aligned(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both cut to their common dimensions, as floats where all scores are exact in them."""
    d = min(a.shape[1], b.shape[1])
    a, b = a[:, :d], b[:, :d]
    exact = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * d < 2**53
    return (a.astype(float), b.astype(float)) if exact else (a, b)


def sorted_access(rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray | None, np.ndarray | None]]:
    """Rows in the order in which reading every list from both ends meets them, the depth doubling from step to step.

    Yields the rows newly met and the lowest and highest value that an unseen row may have in each dimension
    (none once all are met).
    """
    n = len(rows)
    order = np.argsort(rows, axis=0, kind="stable")
    met = np.full(n, n)
    for column in order.T:
        np.minimum.at(met, column, np.minimum(np.arange(n), np.arange(n)[::-1]))
    by_depth, start, depth = np.argsort(met, kind="stable"), 0, max(1, n // 1024)
    while start < n:
        end = int(np.searchsorted(met[by_depth], depth)) if rows.shape[1] else n
        if end == n:
            yield by_depth[start:], None, None
            return
        dims = np.arange(rows.shape[1])
        yield by_depth[start:end], rows[order[depth], dims], rows[order[n - 1 - depth], dims]
        start, depth = end, depth * 2


def _leaders(query: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the first ``k`` of each query, by falling score, then rising id."""
    order = np.lexsort((ids, -score, query))
    ranked = query[order]
    return order[np.arange(len(ranked)) - np.searchsorted(ranked, ranked) < k]


def best_in_windows(rows: np.ndarray, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, anchor_ids: np.ndarray,
                    anchor_labels: np.ndarray, low: np.ndarray, high: np.ndarray, same_label: bool, k: int) -> tuple[np.ndarray, ...]:
    """For each anchor and each of its score windows, the ``k`` best rows of the same or of another label.

    ``low`` and ``high`` hold one window in each column.  Returns anchor, window, row and score of each find.
    """
    n_windows = low.shape[1]
    rows, anchors = _aligned(rows, anchors)
    found = [np.zeros(0, np.int64)] * 4
    last = low.copy()  # the score that a row must reach to enter a window's result
    active = np.flatnonzero((low <= high).any(axis=1))
    for new, lowest, highest in sorted_access(rows):
        each = max(1, CELLS // max(1, len(new)))
        parts = [found]
        for at in range(0, len(active), each):
            some = active[at:at + each]
            scores = (anchors[some] @ rows[new].T).astype(np.int64)
            fits = (anchor_labels[some, None] == labels[new]) == same_label
            if same_label:
                fits &= anchor_ids[some, None] != ids[new]
            fits &= (scores >= last[some].min(axis=1)[:, None]) & (scores <= high[some].max(axis=1)[:, None])
            a, r = np.nonzero(fits)
            scores, a, r = scores[a, r], some[a], new[r]
            for w in range(n_windows):
                inside = (scores >= last[a, w]) & (scores <= high[a, w])
                parts.append([a[inside], np.full(int(inside.sum()), w), r[inside], scores[inside]])
        anchor, window, row, score = (np.concatenate(p) for p in zip(*parts))
        lead = _leaders(anchor * n_windows + window, score, ids[row], k)
        found = [anchor[lead], window[lead], row[lead], score[lead]]
        if lowest is None:
            break
        full = np.flatnonzero(np.bincount(found[0] * n_windows + found[1], minlength=last.size) == k)
        worst = np.full(last.size, ANY)
        np.minimum.at(worst, found[0] * n_windows + found[1], found[3])
        last.reshape(-1)[full] = worst[full]
        threshold = np.maximum(anchors[active] * lowest, anchors[active] * highest).sum(axis=1)
        active = active[((threshold[:, None] >= last[active]) & (low[active] <= high[active])).any(axis=1)]
    return tuple(found)


def _search(same_label: bool, k: int):
    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        low, high = (_matrix(anchors[name]) for name in ("low", "high"))
        if len(rows) == 0 or len(anchors) == 0:
            found = [np.zeros(0, np.int64)] * 4
        else:
            taken = [c[name].to_numpy() for c in (rows, anchors) for name in ("id", "label")]
            found = best_in_windows(_matrix(rows["vector"]), taken[0], taken[1], _matrix(anchors["vector"]), taken[2], taken[3], low, high, same_label, k)
        anchor, window, row, score = found
        return pa.table({"anchor_id": anchors["id"].take(pa.array(anchor)), "window": pa.array(window, pa.int32()),
                         "id": rows["id"].take(pa.array(row)), "score": pa.array(score)})

    return search


def _best(rows: DataFrame, anchors: DataFrame, blocks: tuple[int, int], same_label: bool, k: int) -> DataFrame:
    """The best ``k`` rows of every window of every anchor, over all blocks of rows."""
    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))

    sides = (rows.select("*", block(blocks[0]).alias("row_block"), every(blocks[1]).alias("anchor_block")),
             anchors.select("*", every(blocks[0]).alias("row_block"), block(blocks[1]).alias("anchor_block")))
    found = sides[0].groupBy("row_block", "anchor_block").cogroup(sides[1].groupBy("row_block", "anchor_block")).applyInArrow(
        _search(same_label, k), "anchor_id bigint, window int, id bigint, score bigint")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(rows: DataFrame, is_anchor: Column, id_col: str, label_col: str, vector_col: str, positives: int = 5, negatives: int = 5,
         least_percent: int = 80, most_percent: int = 100) -> DataFrame:
    """The best-scoring negatives of each anchor whose scores lie within two shares of a positive's score.

    An anchor's positives are its best-scoring other rows of the same label.
    ``vector_col`` holds whole numbers (see ``quantised``), small enough for scores of 63 bits; a missing component
    counts as 0.  Ties go to the smaller id.  Rows without an id, label or
    vector take no part.  Rows that repeat an id are rows of their own, but as an anchor only the one with the greatest
    label and vector counts.  An empty table or one without anchors gives an empty result.

    Rows are dealt by the hash of their id into blocks, and each block meets
    the anchors in blocks, so a frequent label or vector is spread evenly.
    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    """
    rows = rows.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"),
                       F.col(vector_col).cast("array<bigint>").alias("vector"), is_anchor.alias("is_anchor")).where(
        "id is not null and label is not null and vector is not null")
    anchors = rows.where("is_anchor").groupBy("id").agg(F.max(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    rows = rows.drop("is_anchor")
    tasks = rows.sparkSession.sparkContext.defaultParallelism
    blocks = max(tasks, -(-rows.count() // BLOCK_ROWS)), max(1, -(-anchors.count() // BLOCK_ROWS))

    whole = [F.array(F.lit(int(v)).cast("bigint")).alias(name) for name, v in (("low", -ANY), ("high", ANY))]
    near = _best(rows, anchors.select("*", *whole), blocks, True, positives)
    near = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct(F.col("rank").alias("place"), F.col("id").alias("positive_id"), "score"))).alias("near"))

    def bound(percent: int, rounded: str) -> Column:
        return F.expr(f"transform(near, p -> {rounded}(cast(p.score as decimal(20, 0)) * {percent} / 100))").cast("array<bigint>")

    folder = new_run_dir(rows.sparkSession, "hard-negatives")
    anchors.join(near, F.col("id") == F.col("anchor_id")).select(
        "id", "label", "vector", "near", bound(least_percent, "ceil").alias("low"), bound(most_percent, "floor").alias("high")).write.parquet(folder)
    asked = rows.sparkSession.read.parquet(folder)
    positive = asked.select(F.col("id").alias("anchor_id"), F.posexplode("near").alias("window", "positive"))
    hard = _best(rows, asked.drop("near"), blocks, False, negatives).join(positive, ["anchor_id", "window"])
    return hard.select("anchor_id", "positive.positive_id", "rank", F.col("id").alias("negative_id"),
                       F.col("positive.score").alias("positive_score"), F.col("score").alias("negative_score"))
