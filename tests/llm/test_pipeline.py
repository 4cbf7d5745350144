import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.helpers import make_arrow_table, make_df
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    collect_by_doc_id,
    make_document_rows,
    make_edge_case_documents,
    generate_text,
)

# Expected output row count of each stage when run on ``make_edge_case_documents``.
EDGE_CASE_ROW_COUNTS = {
    "language_id": 5,
    "near_dedup": 7,
    "decontamination": 8,
    "secret_scan": 8,
    "bpe_encoding": 8,
}

QUESTION = generate_text(50, 15)

TEXTS = {
    "clean": generate_text(0, 200),
    "near copy": generate_text(0, 200) + " ka",
    "exact copy": generate_text(0, 200),
    "no letters": "12 34 56",
    "null": None,
    "leak": f"{generate_text(1)} {QUESTION.title()}.",
    # Dummy token, not a real credential.
    "secret": f'{generate_text(2)} token = "9f3b07c1d2e84a65b0c97d13e8f2a4567b1c0d9e" ka',
    "also clean": generate_text(3),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        make_arrow_table(make_document_rows(TEXTS.values()), DOCUMENT_SCHEMA),
        path / "documents.parquet",
    )
    pq.write_table(
        make_arrow_table([(1, QUESTION)], "item_id int, text string"),
        path / "benchmark.parquet",
    )
    return str(path)


def test_pipeline_applies_all_stages(spark, folder):
    redacted_text = f'{generate_text(2)} token = "[SECRET]" ka'
    result_df = corpus_pipeline.run(spark, folder)
    assert collect_by_doc_id(result_df, "doc_id", "text", "n_chars", "round_trip") == [
        (doc_id, text, len(text), True)
        for doc_id, text in [
            (0, TEXTS["clean"]),
            (6, redacted_text),
            (7, TEXTS["also clean"]),
        ]
    ]
    assert all(
        len(ids) == count > 0
        for ids, count in collect_by_doc_id(result_df, "token_ids", "n_tokens")
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, folder, name, stage
):
    docs = make_edge_case_documents(spark)
    result_df = stage(spark, docs, folder)
    rows = result_df.collect()
    assert len(rows) == EDGE_CASE_ROW_COUNTS[name]
    if stage is not corpus_pipeline.encode_tokens:
        assert result_df.dtypes == docs.dtypes and set(rows) <= set(docs.collect())


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, folder, name, stage):
    assert stage(spark, make_df(spark, [], DOCUMENT_SCHEMA), folder).collect() == []
