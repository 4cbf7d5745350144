"""Small test corpora and helpers. All text in these tests is synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "aa": "ka lo mi nu ta ri so ha ye wa".split(),
    "bb": "str eng ürk pfl och tzä ung sch ard ilb".split(),
    "cc": "да ле ми но ру ся то ве жи ку".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "12 + 34 = 46!",
    "one",
    "ÉCOLE École école İ ΟΔΟΣ K",
    "nul\x00byte no break line end \x1c\x85 😀 é",
    "a" * 100_000,
    "again and " * 30_000,
]


def generate_text(seed: int, num_words: int = 60, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_document_rows(
    texts: Iterable[str | None], lang: str | None = "aa"
) -> list[tuple]:
    return [
        (doc_id, text, lang, "site", None if text is None else len(text))
        for doc_id, text in enumerate(texts)
    ]


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, make_document_rows(texts), DOCUMENT_SCHEMA)


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` sorted by ``doc_id``: plain values for one column, tuples for several."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]


def read_sample_table(data_dir: str, table_name: str) -> list[dict]:
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    return sorted(rows, key=lambda row: row["doc_id"])


def lower_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents with nulls, a duplicate row (ID 1), an ID collision and extra columns."""
    rows = [
        *[(1, generate_text(1), "aa", "site", 1)] * 2,
        (2, generate_text(2), "aa", "site", 2),
        (2, generate_text(3, 30_000), "aa", "site", 3),
        (3, None, "aa", "site", 0),
        (4, "", "aa", "site", 0),
        (None, generate_text(4), None, None, None),
        (None, None, None, None, None),
    ]
    extra_columns = """
        _working _fields a.b base_score bucket count decoded features fingerprint first hash host
        item_ids kept key label lang_pred licences n_hit n_words node path place pseudonyms row
        SCORE secrets spans token_ids word words
    """
    return make_df(spark, rows, DOCUMENT_SCHEMA).select(
        "*", *(lit("extra").alias(name) for name in extra_columns.split())
    )
