"""Tests for secret detection and redaction. All credentials are randomly generated test data."""

import random
import re
import string

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from placetally.llm import jobs, secret_scan
from placetally.llm.forest import RandomForest
from placetally.llm.secret_candidates import extract_features
from placetally.llm.secret_starter import generate_synthetic_findings
from tests.helpers import get_query_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    read_sample_table,
)


def random_string(
    seed: int, length: int, alphabet: str = string.ascii_letters + string.digits
) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


HEX_TOKEN = random_string(1, 40, "0123456789abcdef")

SECRET_CASES = [
    ('é😀 token = "{}" and so on', HEX_TOKEN),
    ("export STRIPE_SECRET_KEY={}", random_string(2, 32)),
    ('{{"clientSecret": "{}"}}', random_string(3, 28)),
    ("curl -H 'Authorization: Bearer {}'", random_string(4, 48)),
    ("mysql://root:{}@db.example/shop", random_string(5, 14)),
    ("I pasted {} by mistake.", "ghp_" + random_string(6, 36)),
    (
        "-----BEGIN PRIVATE KEY-----\n{}\n-----END PRIVATE KEY-----",
        f"{random_string(7, 64)}\n{random_string(8, 64)}",
    ),
    ("word " * 50_000 + "password: {}", random_string(9, 16)),
]

NON_SECRET_TEXTS = [
    f'commit = "{HEX_TOKEN}"',
    f"Fixed in {HEX_TOKEN} last week.",
    'api_key = "your_api_key_here"',
    'password = "xxxxxxxxxxxx"',
    'token = "${ACCESS_TOKEN}"',
    "token = request.headers.get('X-Token')",
    "request_id: 3f2b8c1e-7a4d-4e9b-b6c2-1d5e8f0a9c37",
    "See https://example.org/reports/2024/annual_report_final_v2",
    "Card 4111111111111111 was used at 10:30.",
]


@pytest.fixture(scope="module")
def forest() -> RandomForest:
    return secret_scan.get_default_forest()


def test_redacts_secrets_and_reports_offsets(spark, forest):
    texts = [template.format(secret) for template, secret in SECRET_CASES]
    redacted_df = secret_scan.redact_secrets(make_documents(spark, texts), forest)
    results = collect_by_doc_id(redacted_df, "text", "secrets")
    for (template, secret), text, (redacted_text, findings) in zip(
        SECRET_CASES, texts, results
    ):
        assert redacted_text == template.format(secret_scan.REDACTION)
        assert [text[finding.start : finding.end] for finding in findings] == [secret]
    assert (
        "Exchange" not in get_query_plan(redacted_df)
        and get_query_plan(redacted_df).count("ArrowEvalPython") == 1
    )


def test_redacts_keys_without_digits_and_preserves_long_words(spark, forest):
    # These keys are synthetic test data.
    key_cases = [
        (
            "I pasted {} by mistake.",
            "AKIA" + random_string(10, 16, string.ascii_uppercase),
        ),
        ("{}", "ghp_" + random_string(11, 36, string.ascii_letters)),
        ("Send Bearer {} with it", random_string(12, 32, string.ascii_letters)),
        ("Authorization: bearer  {}", random_string(13, 40, string.ascii_letters)),
        ("Use the token {} today", random_string(14, 32, string.ascii_letters)),
    ]
    long_word_texts = [
        "The bearer Donaudampfschifffahrtsgesellschaft was paid.",
        "The key AbstractSingletonProxyFactoryBean is in src/main/resources/application",
        "Try sk-learn-compatible-estimators or npm_config_registry_mirror",
    ]
    texts = [template.format(key) for template, key in key_cases] + long_word_texts
    expected = [
        template.format(secret_scan.REDACTION) for template, _ in key_cases
    ] + long_word_texts
    assert (
        collect_by_doc_id(
            secret_scan.redact_secrets(make_documents(spark, texts), forest), "text"
        )
        == expected
    )


def test_non_secrets_and_edge_case_texts_are_unchanged(spark, forest):
    texts = NON_SECRET_TEXTS + EDGE_CASE_TEXTS + ["a=" * 20_000, "://" * 20_000]
    redacted_df = secret_scan.redact_secrets(
        make_documents(spark, texts), forest, "source"
    )
    assert collect_by_doc_id(redacted_df, "text", "secrets") == [
        (text, []) for text in texts
    ]


def test_default_forest_is_accurate_on_unseen_findings(forest):
    findings = generate_synthetic_findings(1500, seed=99)
    scores = forest.predict(
        np.array([extract_features(*finding[:-1]) for finding in findings])
    )
    assert np.mean((scores >= 0.5) == [finding[-1] for finding in findings]) > 0.97


def test_forest_learns_two_feature_interaction():
    features = np.random.default_rng(0).random((3000, 4))
    labels = (features[:, 0] > 0.5) != (features[:, 1] > 0.3)
    scores = RandomForest(features[:2000], labels[:2000]).predict(features[2000:])
    assert np.mean((scores > 0.5) == labels[2000:]) > 0.95


def test_forest_learns_path_features_from_labeled_candidates(spark):
    is_secret = col("doc_id") % 2 == 0
    docs = make_documents(
        spark, [f"key={random_string(seed, 30)}" for seed in range(200)]
    ).withColumn(
        "source", when(is_secret, "deploy/.env").otherwise("tests/fixtures.py")
    )
    labeled_df = secret_scan.list_candidates(docs, "source").withColumn(
        "is_secret", when(col("doc_id") >= 20, is_secret)
    )
    redacted_df = secret_scan.redact_secrets(
        docs, secret_scan.train_forest(labeled_df), "source"
    )
    assert list(map(len, collect_by_doc_id(redacted_df, "secrets")[:20])) == [1, 0] * 10
    with pytest.raises(ValueError, match="both"):
        secret_scan.train_forest(labeled_df.filter("is_secret"))


def test_job_redacts_only_tokens_in_sample_data(spark, data_dir):
    expected = [
        re.subn(r'(?i)(?<=")[0-9a-f]{40}(?=")', secret_scan.REDACTION, row["text"])
        for row in read_sample_table(data_dir, "documents")
    ]
    assert (
        collect_by_doc_id(jobs.document_secrets(spark, data_dir), "text", "n_secrets")
        == expected
    )
