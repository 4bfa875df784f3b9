import os

import duckdb
from pyspark.sql import functions as F

from tests.conftest import data_root
from visitlens.llm import exact_dedup, jobs


def test_groups_and_survivors(spark):
    rows = [(1, "a", 1), (2, "a", 1), (3, None, 1), (4, "", 1), (5, "A", 1), (None, "a", 1), (5, "A", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, kept int")
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert got == {(1, 1, 3, True), (2, 1, 3, False), (None, 1, 3, False), (3, 3, 2, True), (4, 3, 2, False), (5, 5, 2, True)}
    last = exact_dedup.exact_duplicates(docs, survivor=F.max("doc_id")).where("doc_id = 1").first()
    assert last.keep_id == 2
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_equals_sql_over_the_sample_table(spark):
    folder = os.path.join(data_root(), "sf0.01")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
    want = con.execute(jobs.EXACT_DUPLICATES_SQL).fetchall()
    assert sorted(map(tuple, jobs.exact_duplicate_documents(spark, folder).collect())) == sorted(want)
