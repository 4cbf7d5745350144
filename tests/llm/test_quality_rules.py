import random
import re
from collections import Counter

import numpy as np
import pytest

from placetally.llm import quality_rules
from placetally.llm.quality_rules import judge_documents, with_quality_metrics
from tests.helpers import as_if_large, make_df, get_query_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    generate_text,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def compute_expected_metrics(text: str) -> tuple:
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 10 or 100 * n_repeat_words > 20 * len(words),
    )


def test_quality_metrics_match_brute_force(spark):
    rng = random.Random(6)
    fragments = ["a ", "a ", "a ", "A ", "b\n", "\n", "\r\n", "#|😀 "]
    filler = " ".join(map(str, range(40)))
    boundary_cases = [
        f"v w x y z {filler} v w x y z",
        f"v w x y z {filler[2:]} v w x y z",
        "a " * 6,
    ]
    texts = [*EDGE_CASE_TEXTS, *boundary_cases]
    texts += ["".join(rng.choices(fragments, k=rng.randint(1, 80))) for _ in range(150)]
    metrics_df = with_quality_metrics(make_documents(spark, texts))
    assert collect_by_doc_id(metrics_df, *METRIC_COLUMNS) == [
        compute_expected_metrics(text or "") for text in texts
    ]
    assert "Python" not in get_query_plan(
        metrics_df
    ) and "Exchange" not in get_query_plan(metrics_df)


def test_host_filter_drops_high_failure_hosts_unless_sample_is_small(spark):
    valid_text, symbol_text = generate_text(1), generate_text(2).replace(" ", "## ")
    texts_by_url = {
        f"site{n}.example": [valid_text] * 18 + ["short"] * 2 for n in range(30)
    }
    texts_by_url |= {
        "https://WWW.Spam.example/a?b": [symbol_text] * 50 + [valid_text],
        "spam.example": ["short"] * 30,
        "small.example": ["short", "short", valid_text],
        None: ["short"] * 50 + [valid_text],
    }
    rows = [(None, text, url) for url, texts in texts_by_url.items() for text in texts]
    with as_if_large(spark):
        result_df = judge_documents(
            make_df(spark, rows, "doc_id int, text string, url string"), "url"
        )
        results = result_df.collect()
    assert len(results) == len(rows) and not any(
        row.kept and row.base_failed for row in results
    )
    passing_by_host = {row.host: row for row in results if not row.any_failed}
    assert [host for host, row in passing_by_host.items() if not row.kept] == [
        "spam.example"
    ]
    assert (
        passing_by_host["spam.example"].host_docs,
        passing_by_host["spam.example"].host_failures,
    ) == (81, 80)
    assert 0.1 < passing_by_host["small.example"].host_failure_rate < 0.5
    assert passing_by_host[None].host_failure_rate is None


def test_beta_prior_is_recovered_from_simulated_hosts():
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 60, 50_000)
    failure_rates = (
        rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts))) / doc_counts
    )
    prior = quality_rules._beta_prior(
        failure_rates.mean(), failure_rates.var(ddof=1), (1 / doc_counts).mean()
    )
    assert prior == pytest.approx((0.2, 10), rel=0.08)


def test_single_host_at_failure_threshold_passes(spark):
    result_df = judge_documents(make_documents(spark, [generate_text(1), None]))
    assert collect_by_doc_id(result_df, "host_failure_rate", "kept") == [
        (0.5, True),
        (0.5, False),
    ]
