"""The pipeline's stages on the small corpus, and on an empty one."""

import corpus_pipeline
import pytest
from invented_corpus import corpus, no_documents, texts


@pytest.fixture(params=["corpus", "no_documents"])
def folder(request, spark, tmp_path):
    folder = request.getfixturevalue(request.param)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = docs.selectExpr("doc_id", "int(length(text) > 20) as quality", "0 as toxic")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_stages_keep_the_columns_and_take_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    everything, kept = docs.count(), []
    for name, stage in corpus_pipeline.STAGES[1:4]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns
        docs = after
        kept.append(docs.count())
    if everything:
        assert everything > kept[0] > kept[1]
        assert docs.select("doc_id").distinct().count() <= kept[1] < kept[2]


def test_the_whole_pipeline_ends_in_token_ids(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == ["doc_id", "source", "ids", "n_tokens"]
    assert found.where("n_tokens != size(ids)").count() == 0
