import random

from pyspark.sql import functions as F
from visitlens.llm import line_dedup


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def changed(rng, s, n):
    for _ in range(n):
        i, kind = rng.randrange(len(s)), rng.randrange(3)
        s = s[:i] + ("" if kind == 0 else rng.choice("abé")) + s[i + (kind < 2):]
    return s


def test_banded_distance_equals_the_full_table():
    rng = random.Random(1)
    for _ in range(3000):
        a = "".join(rng.choice("ab") for _ in range(rng.randrange(1, 12)))
        b = changed(rng, a, rng.randrange(5)) if rng.random() < 0.8 and len(a) > 5 else "".join(rng.choice("ab") for _ in range(rng.randrange(12)))
        for k in range(4):
            assert line_dedup.within_edits(a, b, k) == (distance(a, b) <= k), (a, b, k)


def test_lines_within_the_distance_share_a_bucket(spark):
    rng = random.Random(4)
    base = ["".join(rng.choice("abcdef") for _ in range(rng.randrange(8, 30))) for _ in range(150)]
    for k in (1, 2, 3):
        pairs = [(s, changed(rng, s, k)) for s in base]
        got = spark.createDataFrame(pairs, "a string, b string").select(
            "a", "b", F.arrays_overlap(line_dedup.segment_buckets(F.col("a"), k), line_dedup.segment_buckets(F.col("b"), k)).alias("met"))
        assert all(r.met for r in got.collect())


def test_the_first_of_similar_lines_stays(spark):
    """Lines made up for the test."""
    a, b, c = ("The quick brown fox jumps over the lazy dog, twice a day.", "Nobody has ever seen this other sentence before today.",
               "A third sentence that is long enough to be compared at all.")
    texts = {1: f"{a}\nshort\n{b}", 2: f"{a.upper()}\nshort\nown words", 3: f"{a[:-1]}!\n{c}\n{c}", 4: None, 5: "", 6: b, 7: "x" * 200_000}
    docs = spark.createDataFrame([(i, t, 7, "y") for i, t in texts.items()] + [(None, a, 1, "y")], "doc_id bigint, text string, n_chars bigint, gone string")
    got = {r.doc_id: (r.n_lines, r.n_removed, r.text) for r in line_dedup.without_repeated_lines(docs).collect()}
    assert got == {1: (3, 0, texts[1]), 2: (3, 2, "own words"), 3: (3, 2, c), 4: (0, 0, None), 5: (1, 0, ""), 6: (1, 1, ""),
                   7: (1, 0, texts[7]), None: (1, 0, a)}
    left = line_dedup.drop_repeated_lines(docs)
    assert left.columns == docs.columns
    assert {r.doc_id: r.n_chars for r in left.collect()} == {1: 7, 2: 9, 3: len(c), 4: 7, 5: 7, 7: 7, None: 1}
    assert line_dedup.without_repeated_lines(docs.limit(0)).count() == 0


def test_lines_of_one_template_find_their_partners(spark):
    """Log lines made up for the test: all share their first half, pairs differ by one character in the second."""
    rng = random.Random(6)
    texts = []
    for n in range(300):
        tail = "".join(rng.choice("abcdefgh") for _ in range(40))
        at = rng.randrange(1, 39)
        other = (tail[:at] + "X" + tail[at + 1:], tail[:at] + "X" + tail[at:], tail[:at] + tail[at + 1:])[n % 3]
        texts += [f"{'worker finished the nightly job, code ':>40}{t}" for t in (tail, other)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r.doc_id for r in line_dedup.repeated_lines(docs).collect()} == set(range(1, 600, 2))


def test_split_buckets_link_all_lines_within_the_distance(spark):
    rng = random.Random(7)
    for k in (1, 2):
        lines = sorted({"".join(rng.choice("ab") for _ in range(rng.randrange(8, 11))) for _ in range(120)})
        rows = spark.createDataFrame(list(enumerate(lines)), "id bigint, text string")
        members = rows.select(F.explode(line_dedup.segment_buckets(F.col("text"), k)).alias("bucket"), "id", F.col("id").alias("root"), "text")

        @F.udf("boolean")
        def close(a, b, k=k):
            return line_dedup.within_edits(a, b, k)

        got = {tuple(sorted(r)) for r in line_dedup.split_buckets(members, k, lambda a, b: close(a, b), whole=3).collect()}
        want = {(i, j) for i, a in enumerate(lines) for j, b in enumerate(lines) if i < j and distance(a, b) <= k}
        assert got == want


def test_short_lines_repeat_when_equal(spark):
    """Menu lines and notices made up for the test."""
    texts = ["Home\nPage 1\n \n版权所有。", "home \nPage 2\n \n版权所有。", "Read the full story\n}", "Read the full story!\n}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {(r.doc_id, r.line) for r in line_dedup.repeated_lines(docs).collect()} == {(1, 0), (1, 3), (3, 0), (3, 1)}


def test_shared_ids_and_clashing_columns(spark):
    line = "This line stands in several documents."
    rows = [(1, line, 7, 1), (5, f"{line}\nFirst of two", 8, 2), (5, f"Second of two\n{line}", 9, 3), (6, f"{line}\nlast", 10, 4), (7, line, 11, 5), (None, line, 12, 6)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, _id int, n_chars bigint").withColumn("row", F.lit("x"))
    got = sorted((r["_id"], r.text, r.n_chars) for r in line_dedup.drop_repeated_lines(docs).collect())
    assert got == [(7, line, 1), (8, rows[1][1], 2), (9, rows[2][1], 3), (10, "last", 4), (12, line, 6)]
    assert line_dedup.drop_repeated_lines(docs).columns == docs.columns
