from tests.conftest import data_root
from visitlens.llm import jobs, language_id


def test_held_out_accuracy(spark):
    folder = f"{data_root()}/sf0.01"
    truth = dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect())
    rows = jobs.document_languages(spark, folder).where("held_out").collect()
    right = [r.lang_pred == truth[r.doc_id] for r in rows if truth[r.doc_id]]
    assert len(right) > 200 and sum(right) / len(right) > 0.97


def test_odd_rows(spark):
    """Short sentences made up for the test."""
    rows = [(i, t, lang, 0.5) for i, (t, lang) in enumerate([("the cat and the dog", "en"), ("der Hund und die Katze", "de")] * 15)]
    rows += [(97, None, "en", 1.0), (98, "", None, 1.0), (99, "12 + 3!", "de", 1.0), (100, "the dog " * 20_000, None, 1.0), (None, "die Katze", "de", 0.0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, score double")
    got = {r.doc_id: r for r in language_id.identify_languages(docs, jobs.id_fold("doc_id", 3) == 1).collect()}
    assert len(got) == len(rows)
    assert [got[i].lang_pred for i in (97, 98, 99, 100, None)] == ["und", "und", "und", "en", "de"]
    assert all(0 <= r.score <= 1 for r in got.values())
    assert language_id.keep_identified(docs).count() == 32 and language_id.keep_identified(docs).columns == docs.columns
    assert language_id.identify_languages(docs.limit(0), jobs.id_fold("doc_id", 3) == 1).count() == 0


def test_numerals_are_no_letters_and_unlabelled_corpora_stay(spark):
    rows = [(i, t, None) for i, t in enumerate(["one text", "another text", None])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert language_id.keep_identified(docs).count() == 3
    labelled = spark.createDataFrame([(0, "the cat", "en"), (1, "½ ② ³", None), (2, "½ dog", None)], docs.schema)
    got = {r.doc_id: r.lang_pred for r in language_id.identify_languages(labelled, jobs.id_fold("doc_id", 3) == 9).collect()}
    assert got == {0: "en", 1: "und", 2: "en"}
