import corpus_pipeline
from tests.conftest import data_root


def test_stages_hand_documents_on(spark):
    folder = f"{data_root()}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert 0 < out.count() < docs.count() and out.columns == ["doc_id", "samples"]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
