"""The pipeline's stages take effect, one after another."""

import corpus_pipeline


def test_stages_hand_documents_on(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = corpus_pipeline.queries.read(spark, folder, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).checkpoint()
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
        docs = kept
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_stages_accept_odd_and_missing_rows(spark, data_root, odd_docs, no_docs):
    for docs in (odd_docs, no_docs):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, docs, f"{data_root}/sf0.001").count() <= 3 * docs.count()
