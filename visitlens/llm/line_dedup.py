"""Removes lines that repeat, exactly or within a small edit distance, across a corpus.

A line is cut into one segment more than the edits allowed, so a line within
that distance keeps at least one segment whole, shifted by no more than the
edits before it.  Lines meet in buckets of (length, segment number, segment
text); a line looks up the segments of lines as long as itself or a little
shorter.  What meets is verified with a bit-parallel edit distance; buckets
too crowded to compare all their lines are split by further segments.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitlens.llm.links import WHOLE, similar_groups, similar_pairs, stored
from visitlens.session import new_run_dir

MIN_SEGMENT = 8
"""With shorter segments an edit makes another line (``page 1``, ``page 2``): such lines repeat only if they are equal."""


def _segments(line: Column, edits: int, shorter: int, *within: Column) -> list[tuple[Column, Column]]:
    """Keys under which ``line`` meets lines that are ``shorter`` by so many characters, each with what is left of the line."""
    size, parts, out = F.char_length(line), edits + 1, []
    length = size - shorter
    for i in range(parts):
        start = F.floor(length * i / parts).cast("int")
        width = F.floor(length * (i + 1) / parts).cast("int") - start
        after = edits - i
        for shift in range(max(-i, shorter - after), min(i, shorter + after) + 1):
            key = F.xxhash64(*within, length, F.lit(i), line.substr(start + 1 + shift, width))
            out.append((key, F.concat(line.substr(F.lit(1), start + shift), line.substr(start + shift + width + 1, size))))
    return out


def segment_buckets(line: Column, edits: int) -> Column:
    """Bucket keys under which ``line`` meets every line within ``edits`` edits."""
    return F.array_distinct(F.array(*(key for shorter in range(edits + 1) for key, _ in _segments(line, edits, shorter))))


def split_buckets(members: DataFrame, edits: int, close: Callable, whole: int = WHOLE) -> DataFrame:
    """Links (a, b) between members (bucket, id, root, text) of crowded buckets that are in different classes.

    Two lines within the distance that share a segment are within it without
    that segment too.  What is left of them is cut into segments again, until
    at most ``whole`` lines share a bucket or hardly a character is left.
    """
    cuts = [F.struct(key.alias("key"), F.lit(shorter).alias("shorter"), rest.alias("rest"))
            for shorter in range(edits + 1) for key, rest in _segments(F.col("text"), edits, shorter)]
    rows = members.select("bucket", "id", "root", F.explode(F.array(*cuts)).alias("cut")).where("cut.key = bucket").select("bucket", "id", "root", "cut.shorter", "cut.rest")
    texts, links = members.select("id", "text").dropDuplicates(["id"]), members.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0)
    while True:
        rows = rows.distinct()
        mixed = rows.groupBy("bucket").agg(F.count("*").alias("n"), F.min("shorter").alias("least"), F.min("root").alias("low"),
                                           F.max("root").alias("high")).where("least = 0 and low <> high")
        rows = stored(rows.join(mixed.select("bucket", "n"), "bucket"))
        if rows.isEmpty():
            return links
        last = (F.col("n") <= whole) | (F.char_length("rest") - F.col("shorter") <= edits)
        ready = rows.where(last)
        other = ready.select("bucket", F.col("id").alias("b"), F.col("root").alias("root_b"), F.col("shorter").alias("more"))
        pairs = ready.where("shorter = 0").join(other, "bucket").where("root <> root_b and (more > 0 or id < b)")
        links = links.union(similar_pairs(pairs.select(F.least("id", "b").alias("a"), F.greatest("id", "b").alias("b")).distinct(), texts, close))
        cuts = [F.when(F.col("shorter") == shorter, F.array(*(F.struct(key.alias("key"), rest.alias("rest"))
                for key, rest in _segments(F.col("rest"), edits, shorter, F.col("bucket"))))) for shorter in range(edits + 1)]
        rows = rows.where(~last).select("id", "root", "shorter", F.explode(F.coalesce(*cuts)).alias("cut")).select(
            F.col("cut.key").alias("bucket"), "id", "root", "shorter", "cut.rest")


def within_edits(a: str, b: str, edits: int) -> bool:
    """Whether the edit distance of two strings is at most ``edits``.

    Works on the band of 2 * edits + 1 diagonals around the main one: bit d of
    ``reach[j]`` says that diagonal d can be reached here with j edits.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    same = 0
    while same < min(len(a), len(b)) and a[same] == b[same]:
        same += 1
    a, b = a[same:], b[same:]
    where: dict[str, int] = {}
    for i, c in enumerate(b):
        where[c] = where.get(c, 0) | 1 << i + edits
    band = (1 << 2 * edits + 1) - 1
    reach = [sum(1 << edits + q for q in range(j + 1)) for j in range(edits + 1)]
    for i, c in enumerate(a):
        match, old = where.get(c, 0) >> i & band, reach
        reach = [old[0] & match]
        for j in range(1, edits + 1):
            reach.append((old[j] & match | old[j - 1] | old[j - 1] >> 1 | reach[j - 1] << 1) & band)
        if not reach[edits]:
            return False
    return bool(reach[edits] >> len(b) - len(a) + edits & 1)


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", edits: int = 1, min_segment: int = MIN_SEGMENT) -> DataFrame:
    """Places of lines that repeat an earlier place: (doc_id, line), the line's number counting from 0.

    Lines are compared in lower case without outer blanks; blank lines are left
    alone.  Lines of any length repeat when they are equal, and within ``edits``
    edits when each of their segments has ``min_segment`` characters.  The place
    with the smallest (doc_id, line) of each class of similar lines is not listed.
    Equal lines count as one from the start, by a 64-bit hash.
    """
    spark = docs.sparkSession
    lines = docs.select(F.col(id_col).alias("doc_id"), F.posexplode(F.split(F.col(text_col), "\n")).alias("line", "raw")).where("doc_id is not null")
    lines = lines.select("doc_id", "line", F.lower(F.trim("raw")).alias("text")).where(F.col("text").rlike(r"(?U)\S"))
    lines = lines.withColumn("id", F.xxhash64("text"))
    folder = new_run_dir(spark, "lines")
    long = F.char_length("text") >= min_segment * (edits + 1)
    lines.select("doc_id", "line", "id", F.when(long, segment_buckets(F.col("text"), edits)).alias("buckets")).write.parquet(folder)
    places = spark.read.parquet(folder)

    @F.arrow_udf(T.BooleanType())
    def close(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([within_edits(a, b, edits) for a, b in zip(left.to_pylist(), right.to_pylist(), strict=True)], pa.bool_())

    buckets = places.select(F.explode("buckets").alias("bucket"), "id").distinct()
    labels = similar_groups(buckets, lines.where(long).select("id", "text").dropDuplicates(["id"]), close, lambda members: split_buckets(members, edits, close), looks=1)
    place = F.min(F.struct("doc_id", "line"))
    known = places.groupBy("id").agg(place.alias("first"), F.count("*").alias("n"))
    classes = known.join(labels, "id", "left").withColumn("root", F.coalesce("root", "id"))
    firsts = classes.groupBy("root").agg(F.min("first").alias("kept"), F.sum("n").alias("places")).where("places > 1")
    repeated = classes.join(firsts, "root").select("id", "kept")
    return places.select("doc_id", "line", "id").join(repeated, "id").where(F.struct("doc_id", "line") != F.col("kept")).select("doc_id", "line")


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", edits: int = 1,
                           min_segment: int = MIN_SEGMENT) -> DataFrame:
    """doc_id, n_lines, n_removed and the text that is left, one row per input row.

    Only the first place of each class of similar lines stays.  A null text has
    no lines and stays null.  Rows without an id stay whole, and so do rows that
    share one, as their lines can't be told apart.
    """

    @F.arrow_udf(T.StringType())
    def rest(texts: pa.Array, gone: pa.Array) -> pa.Array:
        out = []
        for text, numbers in zip(texts.to_pylist(), gone.to_pylist(), strict=True):
            drop = set(numbers or ())
            out.append("\n".join(x for i, x in enumerate(text.split("\n")) if i not in drop) if drop else text)
        return pa.array(out, pa.string())

    places = repeated_lines(docs, id_col, text_col, edits, min_segment).distinct()
    shared = docs.groupBy(F.col(id_col).alias("doc_id")).agg(F.count("*").alias("n")).where("n > 1")
    gone = places.groupBy("doc_id").agg(F.collect_list("line").alias("gone")).join(shared, "doc_id", "left_anti")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).join(gone, "doc_id", "left")
    return rows.select("doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"),
                       F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"), rest("text", "gone").alias("text"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines cut from the texts; a document that loses all its words goes.

    All columns stay, whatever their names, and ``n_chars`` follows the text.  Null
    and empty texts stay as they are; see ``without_repeated_lines`` for missing and shared ids.
    """
    cut = without_repeated_lines(docs).where("n_removed > 0").select("doc_id", F.struct("text").alias("cut"))
    rows = docs.select("doc_id", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")).join(cut, "doc_id", "left")
    rows = rows.where(F.col("cut").isNull() | F.col("cut.text").rlike(r"[^\s]"))

    def column(name: str) -> Column:
        old, new = F.col("row")[name], {"text": F.col("cut.text"), "n_chars": F.char_length("cut.text").cast("bigint")}.get(name)
        return (old if new is None else F.when(F.col("cut").isNull(), old).otherwise(new)).alias(name)

    return rows.select(*map(column, docs.columns))
