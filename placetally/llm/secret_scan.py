"""Secret detection and redaction.

High-recall regexes find candidates, and a random forest trained on labelled findings filters out
false positives. Both steps run map-side, so the corpus is never shuffled.

To improve the model, review the output of ``list_candidates``, add ``is_secret``, and retrain.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, inline, lit, struct, xxhash64

from placetally.llm.batches import to_struct_array, chunked_udf
from placetally.llm.columns import let, sanitize_text, with_struct_fields
from placetally.llm.forest import RandomForest
from placetally.llm.secret_candidates import (
    PREFILTER_PATTERN,
    Candidate,
    extract_features,
    find_candidates,
)
from placetally.llm.secret_starter import generate_synthetic_findings

REDACTION = "[SECRET]"
MAX_TRAINING_FINDINGS = 100_000

_CONTEXT_COLUMNS = ("kind", "before", "value", "after")
_SPAN_FIELDS = {"start": pa.int32(), "end": pa.int32()}
_CANDIDATES_TYPE = pa.list_(
    pa.struct(_SPAN_FIELDS | dict.fromkeys(_CONTEXT_COLUMNS, pa.string()))
)
_SECRETS_TYPE = pa.list_(
    pa.struct(_SPAN_FIELDS | {"kind": pa.string(), "score": pa.float64()})
)
_SCAN_RESULT_TYPE = pa.struct({"secrets": _SECRETS_TYPE, "redacted": pa.string()})


def get_default_forest() -> RandomForest:
    """Return a random forest trained on the built-in synthetic findings."""
    return _fit_forest(generate_synthetic_findings())


def train_forest(
    labelled_findings: DataFrame, max_findings: int = MAX_TRAINING_FINDINGS
) -> RandomForest:
    """Train a random forest on at most ``max_findings`` distinct rows, sampled by hash.

    Expects columns ``path``, ``kind``, ``before``, ``value``, ``after`` and ``is_secret``.
    Unlabelled rows are dropped, and other nulls are treated as empty. Both classes must be present.
    """
    columns = [sanitize_text(name).alias(name) for name in ("path", *_CONTEXT_COLUMNS)]
    findings = (
        labelled_findings.select(*columns, col("is_secret").cast("boolean"))
        .dropna()
        .distinct()
    )
    return _fit_forest(
        findings.orderBy(xxhash64(*findings.columns)).limit(max_findings).collect()
    )


def list_candidates(docs: DataFrame, path_column: str | None = None) -> DataFrame:
    """Return one row per candidate for review and labelling. Values are in plaintext."""

    def extract_candidates(texts: pa.Array) -> pa.Array:
        candidates_by_row = dict(_candidates_by_row(texts))
        return pa.array(
            [candidates_by_row.get(row, []) for row in range(len(texts))],
            _CANDIDATES_TYPE,
        )

    candidates = chunked_udf(extract_candidates, _CANDIDATES_TYPE)(sanitize_text())
    return docs.select(
        "doc_id", _path_or_empty(path_column).alias("path"), inline(candidates)
    )


def redact_secrets(
    docs: DataFrame,
    forest: RandomForest,
    path_column: str | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace each secret in ``text`` with ``REDACTION`` and add a ``secrets`` array.

    A secret is a candidate scoring at least ``min_score``. It is reported as ``(start, end, kind,
    score)``, with character offsets into the original text; its value is never included. Texts
    without secrets, including null and empty ones, are unchanged and get an empty array. Null paths
    are treated as empty. Each text is scanned independently and in full, regardless of id.
    """

    def scan_batch(texts: pa.Array, paths: pa.Array) -> pa.Array:
        candidates = [
            (row, candidate)
            for row, matches in _candidates_by_row(texts)
            for candidate in matches
        ]
        features = [
            extract_features(paths[row].as_py(), *candidate[2:])
            for row, candidate in candidates
        ]
        scores = forest.predict(np.array(features)) if candidates else []
        secrets = [[] for _ in range(len(texts))]
        for (row, candidate), score in zip(candidates, scores):
            if score >= min_score:
                secrets[row].append(
                    (candidate.start, candidate.end, candidate.kind, score)
                )
        redacted = [
            _redact_text(text.as_py(), spans) if spans else None
            for text, spans in zip(texts, secrets)
        ]
        return to_struct_array(_SCAN_RESULT_TYPE, secrets, redacted)

    def build_output(result: Column) -> Column:
        return struct(
            coalesce(result["redacted"], "text").alias("text"),
            result["secrets"].alias("secrets"),
        )

    return with_struct_fields(
        docs,
        let(
            chunked_udf(scan_batch, _SCAN_RESULT_TYPE)(
                sanitize_text(), _path_or_empty(path_column)
            ),
            build_output,
        ),
    )


def _fit_forest(findings: Sequence[tuple]) -> RandomForest:
    labels = np.array([finding[-1] for finding in findings], bool)
    if labels.all() or not labels.any():
        raise ValueError("Training needs both secrets and false positives")
    return RandomForest(
        np.array([extract_features(*finding[:-1]) for finding in findings]), labels
    )


def _path_or_empty(column: str | None) -> Column:
    return sanitize_text(column) if column else lit("")


def _candidates_by_row(texts: pa.Array) -> Iterator[tuple[int, list[Candidate]]]:
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN)
    ).to_pylist():
        yield row, list(find_candidates(texts[row].as_py()))


def _redact_text(text: str, secrets: list[tuple]) -> str:
    boundaries = [
        0,
        *(offset for secret in secrets for offset in secret[:2]),
        len(text),
    ]
    return REDACTION.join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
