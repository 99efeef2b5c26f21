"""Test the pipeline stages on a synthetic corpus with low-quality documents, duplicates and shared passages."""

import pytest

import corpus_pipeline
from attrition.llm.tables import SCHEMAS, read_table
from attrition.runtime import materialize
from tests.llm.corpus import make_random_text, with_conflicting_columns

SHARED_PASSAGE = make_random_text(999, 60)
CLEAN_DOCS = {doc_id: make_random_text(doc_id, 120) for doc_id in range(100, 160)} | {
    160: make_random_text(160, 6000)
}
LOW_QUALITY_DOCS = {
    doc_id: make_random_text(doc_id, 40).replace(" ", "### ")
    for doc_id in range(200, 230)
}
DUPLICATE_DOCS = {300: CLEAN_DOCS[100], 301: CLEAN_DOCS[160] + " more"}
SHARED_PASSAGE_DOCS = {
    doc_id: f"{make_random_text(doc_id, 90)}\n{SHARED_PASSAGE}"
    for doc_id in (400, 401, 402)
} | {403: SHARED_PASSAGE}


@pytest.fixture
def data_folder(frame, tmp_path):
    def write_corpus(texts) -> str:
        documents = [
            (doc_id, text, None, "made up", text and len(text) or None)
            for doc_id, text in texts
        ]
        labels = [
            (doc_id, int(doc_id in CLEAN_DOCS), 0)
            for doc_id in [*CLEAN_DOCS, *LOW_QUALITY_DOCS]
            if doc_id % 3
        ]
        for name, rows in (("documents", documents), ("labels", labels)):
            frame(SCHEMAS[name], rows).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write_corpus


def test_pipeline_filters_deduplicates_and_packs(spark, data_folder, tokenizer):
    chunks = corpus_pipeline.run(
        spark,
        data_folder(
            (
                CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS | SHARED_PASSAGE_DOCS
            ).items()
        ),
    ).collect()
    tokens_by_doc = {}
    for chunk in sorted(chunks):
        tokens_by_doc.setdefault(chunk.doc_id, []).extend(
            memoryview(chunk.token_ids).cast("I")
        )
    trimmed_docs = {
        doc_id: SHARED_PASSAGE_DOCS[doc_id].removesuffix(SHARED_PASSAGE)
        for doc_id in (401, 402)
    }
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in tokens_by_doc.items()
    } == CLEAN_DOCS | {400: SHARED_PASSAGE_DOCS[400]} | trimmed_docs


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(
    spark, data_folder, awkward_rows, name, stage
):
    data_dir = data_folder(
        [*awkward_rows, *CLEAN_DOCS.items(), *LOW_QUALITY_DOCS.items()]
    )
    docs_df = with_conflicting_columns(
        read_table(spark, data_dir, "documents")
    ).selectExpr("*", "1 AS removed")
    result_df = materialize(stage(spark, docs_df, data_dir))
    assert {row.doc_id for row in result_df.select("doc_id").collect()} >= set(
        CLEAN_DOCS
    )
    assert name == "packing" or result_df.dtypes == docs_df.dtypes


def test_handles_empty_corpus(spark, data_folder):
    assert corpus_pipeline.run(spark, data_folder([])).collect() == []
