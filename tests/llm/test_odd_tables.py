"""Test every operator on empty input, nulls, duplicate rows and column name collisions."""

import pytest
from pyspark.sql.functions import col

from placetally.llm import (
    bpe,
    decontamination,
    jobs,
    language,
    licences,
    lm_scoring,
    near_duplicates,
    pseudonyms,
    quality_classifier,
    quality_rules,
    secret_scan,
    unigrams,
)
from tests.helpers import make_df
from tests.llm.corpus import DOCUMENT_SCHEMA, make_edge_case_documents


def decontaminate(docs):
    benchmark_df = make_df(docs.sparkSession, [(1, "ka")], "item_id int, text string")
    return decontamination.cut_contaminated_spans(docs, benchmark_df)


def round_trip(docs):
    vocabulary = jobs.load_vocabulary()
    return bpe.decode_documents(bpe.encode_documents(docs, vocabulary), vocabulary)


def identify(docs):
    return language.identify_languages(docs, language.train_language_model(docs))


def classify(docs):
    labels_df = docs.select("doc_id", (col("doc_id") % 2).alias("quality"))
    model = quality_classifier.train_quality_model(docs, labels_df)
    return quality_classifier.score_quality(docs, model)


def score(docs):
    scored_df = lm_scoring.score_documents(
        docs, lm_scoring.train_context_model(docs, slot_bits=10)
    )
    return unigrams.score_unigrams(scored_df, unigrams.train_unigram_model(docs))


def redact(docs):
    return secret_scan.redact_secrets(docs, secret_scan.get_default_forest(), "source")


def pseudonymize(docs):
    return pseudonyms.pseudonymize(docs, "key")


# Pairs of (operator, output column that is never null).
OPERATORS = [
    (decontaminate, "n_hit"),
    (near_duplicates.near_duplicate_groups, "kept"),
    (round_trip, "token_ids"),
    (identify, "score"),
    (pseudonymize, "pseudonyms"),
    (redact, "secrets"),
    (licences.scan_licences, "licences"),
    (classify, "score"),
    (quality_rules.judge_documents, "kept"),
    (score, "base_score"),
]


@pytest.mark.parametrize("operator, column", OPERATORS)
def test_returns_result_for_every_edge_case_row(spark, operator, column):
    docs = make_edge_case_documents(spark)
    result_df = operator(docs)
    rows = result_df.collect()
    assert len(rows) == docs.count()
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    assert all(row[column] not in (None, "extra") for row in rows)
    first, second = (row for row in rows if row.doc_id == 1)
    assert first == second
    assert "a.b" not in result_df.columns or {row["a.b"] for row in rows} == {"extra"}


@pytest.mark.parametrize("operator, column", OPERATORS)
def test_empty_input_returns_empty_result(spark, operator, column):
    assert operator(make_df(spark, [], DOCUMENT_SCHEMA)).select(column).collect() == []
