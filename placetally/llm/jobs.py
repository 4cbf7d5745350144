"""Entry points that run one corpus operator on a folder of tables and return a row per document.

The tables are ``documents(doc_id, text, lang, source, n_chars)``, ``benchmark(item_id, text)`` and
``labels(doc_id, quality)``. ``sql/<job>.sql`` is the equivalent DuckDB query for the output columns
that have an exact definition.
"""

import logging
import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, sha2, size

from placetally.llm import (
    bpe,
    decontamination,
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
from placetally.llm.bpe_vocabulary import Vocabulary
from placetally.llm.columns import held_out
from placetally.llm.shingles import JaccardSimilarity
from placetally.sources.files import read_files
from placetally.sources.tables import repartition_if_small, table_path

logger = logging.getLogger(__name__)

PSEUDONYM_KEY_SETTING = "spark.placetally.pseudonymSecret"
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Anyone can reverse pseudonyms generated with this key. It only makes demo runs reproducible.
_DEMO_KEY = "trial"

_CLASSIFIER_TEST_FOLD = 0
_LANGUAGE_MODEL_TEST_FOLD = 1


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the contaminated words and matching benchmark items in each document."""
    marked = decontamination.mark_contamination(
        read_corpus(spark, data_dir), read_side_table(spark, data_dir, "benchmark")
    )
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _list_digest("item_ids").alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_components(
    spark: SparkSession, data_dir: str, shingle_words: int = 4
) -> DataFrame:
    """Assign each document to a near-duplicate group, and mark the first in each group as kept."""
    docs = read_corpus(spark, data_dir)
    return near_duplicates.near_duplicate_groups(
        docs, JaccardSimilarity(shingle_words)
    ).drop("key")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of its tokens and decoded text."""
    return bpe.encode_and_decode(
        read_corpus(spark, data_dir), load_vocabulary(tokenizer)
    ).select(
        "doc_id",
        "n_tokens",
        _list_digest("token_ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out 20% of the documents from training."""
    docs = read_corpus(spark, data_dir).withColumn(
        "held_out", held_out(_CLASSIFIER_TEST_FOLD)
    )
    model = language.train_language_model(docs.filter(~col("held_out")))
    predictions = language.identify_languages(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize personal data using the key in ``spark.placetally.pseudonymSecret``."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        logger.warning(
            "%s is not set, so anyone can undo the pseudonyms", PSEUDONYM_KEY_SETTING
        )
    pseudonymized = pseudonyms.pseudonymize(
        read_corpus(spark, data_dir), key or _DEMO_KEY
    )
    return pseudonymized.select(
        "doc_id",
        "text",
        size("pseudonyms").cast("long").alias("n_pseudonyms"),
        "pseudonyms",
    )


def document_secrets(
    spark: SparkSession, data_dir: str, findings: str | None = None
) -> DataFrame:
    """Redact and list each document's secrets. ``findings`` is a Parquet table to train on."""
    if findings:
        forest = secret_scan.train_forest(read_files(spark, findings, "parquet"))
    else:
        forest = secret_scan.get_default_forest()
    scanned = secret_scan.redact_secrets(read_corpus(spark, data_dir), forest, "source")
    return scanned.select(
        "doc_id", "text", size("secrets").cast("long").alias("n_secrets"), "secrets"
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licences detected in each document and their match locations."""
    scanned = licences.scan_licences(read_corpus(spark, data_dir))
    return scanned.select("doc_id", "licences", "licence_matches")


def quality_scores(
    spark: SparkSession, data_dir: str, min_score: float = 0.3
) -> DataFrame:
    """Score every document's quality, holding out 20% of the labels from training."""
    docs = read_corpus(spark, data_dir)
    is_held_out = held_out(_CLASSIFIER_TEST_FOLD)
    labels = read_side_table(spark, data_dir, "labels").filter(~is_held_out)
    model = quality_classifier.train_quality_model(docs, labels)
    return quality_classifier.score_quality(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= min_score).cast("int").alias("predicted"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics, marking documents as kept unless they or their source fail."""
    return quality_rules.judge_documents(read_corpus(spark, data_dir), "source").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "host",
        "host_failure_rate",
        "host_failed",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with context-mixing and unigram models trained on 80% of the corpus."""
    is_held_out = held_out(_LANGUAGE_MODEL_TEST_FOLD).alias("held_out")
    docs = read_corpus(spark, data_dir).select("doc_id", is_held_out, "text")
    train_docs = docs.filter(~col("held_out"))
    baseline = unigrams.train_unigram_model(train_docs)
    scored = lm_scoring.with_scores(
        docs, lm_scoring.train_context_model(train_docs), "mixed"
    )
    return unigrams.score_unigrams(scored, baseline).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(baseline.tokens).cast("long").alias("train_tokens"),
        "base_score",
        col("mixed.log10_probability").alias("score"),
        "mixed.bits_per_byte",
    )


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    path = table_path(data_dir, "documents")
    return repartition_if_small(read_files(spark, path, "parquet"), path)


def read_side_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_files(spark, table_path(data_dir, name), "parquet")


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load the tokenizer file at ``path``, or the default tokenizer from ``TOKENIZER_DIR``."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Name a tokenizer file, or set TOKENIZER_DIR")
    return Vocabulary.load(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


def equivalent_sql(job: str) -> str:
    return (resources.files(__package__) / "sql" / f"{job}.sql").read_text(
        encoding="utf-8"
    )


def _list_digest(column_name: str) -> Column:
    return sha2(concat_ws(",", col(column_name).cast("array<string>")), 256)
