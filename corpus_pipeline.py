"""Five-stage pipeline that turns raw documents into training tokens.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and all
but the last preserve the input columns. Each result is checkpointed as Parquet in the shared
folder, so losing an executor never triggers recomputation of an earlier stage.

All stages accept empty input and null or duplicate ids. Extra columns are passed through regardless
of their names, except that the last stage overwrites any that collide with its output columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, col, size, struct, when

from placetally.llm import bpe, decontamination, language, near_duplicates, secret_scan
from placetally.llm.columns import sanitize_text
from placetally.llm.jobs import load_vocabulary, read_corpus, read_side_table
from placetally.sources import folders
from placetally.sources.files import materialize, store


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the labelled languages or tie between two.

    Null and empty texts are also dropped. Documents with a null label are classified as usual.
    """
    return language.filter_by_language(docs, language.train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar texts, keeping the smallest id of each. Texts with no words are kept."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from ``benchmark``. Texts with no words are kept."""
    return decontamination.drop_contaminated(
        docs, read_side_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``. Rows without secrets are unchanged."""
    packed = docs.select("text", "source", struct("*").alias("row"))
    scanned = secret_scan.redact_secrets(
        packed, secret_scan.get_default_forest(), "source"
    )
    n_chars = char_length("text").cast(docs.schema["n_chars"].dataType)
    redacted = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    row = when(size("secrets") > 0, redacted).otherwise(col("row"))
    return scanned.select(row.alias("row")).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether decoding restores the text).

    Null text is treated as empty and produces no tokens.
    """
    decoded = bpe.encode_and_decode(docs, load_vocabulary())
    return decoded.withColumn("round_trip", col("decoded") == sanitize_text()).drop(
        "decoded"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Intermediate tables are deleted on exit."""
    docs = read_corpus(spark, sf_dir)
    *intermediate_stages, (last_name, last_stage) = STAGES
    with folders.scratch_folder(spark, "corpus") as scratch_dir:
        for name, stage in intermediate_stages:
            docs = store(
                stage(spark, docs, sf_dir), folders.join_path(scratch_dir, name)
            )
        return materialize(last_stage(spark, docs, sf_dir), last_name)
