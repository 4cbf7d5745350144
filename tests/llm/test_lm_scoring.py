import math
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from placetally.llm import (
    batches,
    context_mixing,
    context_table,
    jobs,
    lm_scoring,
    unigrams,
)
from tests.helpers import as_if_large, get_query_plan, setting
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    lower_words,
    generate_text,
    read_sample_table,
)

SLOT_BITS = 14
TRAINING_TEXTS = [generate_text(seed, 200) for seed in range(50)]


def compute_unigram_scores(texts: list, train_texts: list) -> list[tuple]:
    counts = Counter(
        token for text in train_texts for token in [*lower_words(text), None]
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    return [
        (
            len(tokens),
            sum(token in counts for token in tokens),
            pytest.approx(
                sum(math.log10((counts[t] + 0.5) / total) for t in tokens), abs=1e-6
            ),
        )
        for tokens in ([*lower_words(text), None] for text in texts)
    ]


def build_context_entries(
    texts: list[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    chunks = [
        keys.ravel()
        for _, keys in context_mixing._ByteStream(pa.array(texts)).all_keys()
    ]
    keys, counts = np.unique(np.concatenate(chunks), return_counts=True)
    return keys, context_table.log_odds(keys, counts), counts


def build_context_table(texts: list[str]) -> context_table.ContextTable:
    return context_table.ContextTable(*build_context_entries(texts))


def get_bit_contexts(text: str) -> list[tuple]:
    """Return ``(predictor, context, bit index, byte prefix through that bit)`` per scored bit."""
    data = (
        "\t" * 8 + "".join(f"{word} " for word in lower_words(text)) + "\n"
    ).encode()

    def get_context(order: int | str, offset: int) -> bytes:
        word_start = max(data.rfind(b" ", 0, offset), 7, offset - 8)
        return data[word_start if order == "word" else offset - order : offset]

    return [
        (order, get_context(order, offset), bit, data[offset] >> bit)
        for order in (2, 3, 5, "word")
        for offset in range(8, len(data))
        for bit in range(8)
    ]


def compute_code_lengths(
    table: context_table.ContextTable, texts: list[str]
) -> np.ndarray:
    return context_mixing.code_lengths(table, pa.array(texts))[0]


@pytest.mark.parametrize("training", [TRAINING_TEXTS + EDGE_CASE_TEXTS, []])
def test_unigrams_match_brute_force_for_frequent_rare_and_unknown_words(
    spark, training
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(99),
        generate_text(98, lang="bb"),
        "</s> ONE",
    ]
    model = unigrams.train_unigram_model(make_documents(spark, training))
    with as_if_large(spark):
        scored_df = unigrams.score_unigrams(
            make_documents(spark, texts), model, max_frequent_words=30
        )
        assert collect_by_doc_id(
            scored_df, "n_tokens", "n_known", "base_score"
        ) == compute_unigram_scores(texts, training)


def test_distributed_context_counts_match_local_counts(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "_PAGE_TEXT_BYTES", 100)
    monkeypatch.setattr(lm_scoring, "_FLUSH_ENTRIES", 1000)
    texts = TRAINING_TEXTS + EDGE_CASE_TEXTS
    with setting(spark, batches.BATCH_BYTES_SETTING, "2000"):
        entries = lm_scoring.count_contexts(
            make_documents(spark, texts).repartition(4)
        ).collect()
    assert sorted(entries) == list(
        zip(*build_context_entries([text or "" for text in texts]))
    )


def test_bit_log_odds_depend_only_on_matching_context_counts():
    train_texts = [*TRAINING_TEXTS[:5], "\0" * 9 + " a\0b ab é"]
    table = build_context_table(train_texts)
    counts = Counter(
        bit_context for text in train_texts for bit_context in get_bit_contexts(text)
    )
    for text in [
        train_texts[0],
        train_texts[-1],
        generate_text(99),
        generate_text(98, lang="bb"),
        generate_text(97, lang="cc"),
    ]:
        expected = [
            round(
                16
                * math.log(
                    (counts[*context, prefix] + 0.3)
                    / (counts[*context, prefix ^ 1] + 0.3)
                )
            )
            for *context, prefix in get_bit_contexts(text)
        ]
        ((_, keys),) = context_mixing._ByteStream(pa.array([text])).all_keys()
        assert (
            table.odds(keys).view(np.int8).ravel() == np.clip(expected, -127, 127)
        ).all()


def test_scores_are_independent_of_broadcast_size(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *TRAINING_TEXTS[:3],
        TRAINING_TEXTS[0],
        generate_text(99),
        generate_text(98, lang="bb"),
    ]

    def compute_scores(slot_bits: int) -> list[float]:
        model = lm_scoring.train_context_model(
            make_documents(spark, TRAINING_TEXTS), slot_bits
        )
        return collect_by_doc_id(
            lm_scoring.score_documents(make_documents(spark, texts), model),
            "bits_per_byte",
        )

    with as_if_large(spark):
        scores_via_join = compute_scores(9)
    assert scores_via_join == pytest.approx(
        compute_scores(lm_scoring.SLOT_BITS), rel=1e-12
    )


def test_byte_probabilities_sum_to_one_per_context():
    counts = np.zeros(10 * 256, np.int64)
    counts.reshape(10, -1)[:, 96:112] = np.random.default_rng(0).integers(
        0, 50, (10, 16)
    )
    keys = np.flatnonzero(counts)
    table = context_table.ContextTable(
        keys, context_table.log_odds(keys, counts[keys]), counts[keys]
    )
    log_odds = table.odds(np.arange(len(counts))).view(np.int8).reshape(10, -1, 8) / 16
    probabilities = (1 / (1 + np.exp(-log_odds))).prod(axis=2)
    assert probabilities.sum(axis=1) == pytest.approx(1)
    frequencies = counts.reshape(10, -1) / counts.reshape(10, -1).sum(
        axis=1, keepdims=True
    )
    assert probabilities == pytest.approx(frequencies, abs=0.01)


def test_byte_probabilities_sum_to_one_after_mixing():
    table = build_context_table(TRAINING_TEXTS)
    weights = context_mixing._INITIAL_WEIGHTS[0]
    stream = context_mixing._ByteStream(pa.array([generate_text(70)]))
    positions = np.flatnonzero(stream.is_text)
    prefix_bits = context_mixing._gate_code_lengths(
        table, stream, positions[:-1], weights
    )[0]
    total = 0
    stream._data = stream._data.copy()
    for stream._data[-1] in range(256):
        total += 2 ** (
            prefix_bits
            - context_mixing._gate_code_lengths(table, stream, positions, weights)[0]
        )
    assert total == pytest.approx(1)


def test_scores_are_independent_of_batching():
    table = build_context_table(TRAINING_TEXTS)
    texts = [text or "" for text in EDGE_CASE_TEXTS] + TRAINING_TEXTS[:5]
    assert compute_code_lengths(table, texts) == pytest.approx(
        [compute_code_lengths(table, [text])[0] for text in texts]
    )


def test_bits_per_byte_is_lowest_in_distribution_and_ignores_case_and_whitespace(spark):
    model = lm_scoring.train_context_model(
        make_documents(spark, TRAINING_TEXTS), SLOT_BITS
    )
    unseen_text = generate_text(99)
    texts = [
        unseen_text,
        f"\n {unseen_text.upper().replace(' ', '\t ')}",
        unseen_text[::-1],
        None,
        "",
    ]
    scores = collect_by_doc_id(
        lm_scoring.score_documents(make_documents(spark, texts), model), "bits_per_byte"
    )
    assert scores[0] == scores[1] < 2.5 < 5 < scores[2] and scores[3] == scores[4]


def test_untrained_model_scores_eight_bits_per_byte(spark):
    model = lm_scoring.train_context_model(make_documents(spark, []), SLOT_BITS)
    scored_df = lm_scoring.score_documents(make_documents(spark, ["ab é", None]), model)
    assert collect_by_doc_id(scored_df, "log10_probability") == pytest.approx(
        [-n * math.log10(256) for n in (7, 1)]
    )


def test_job_fits_only_training_folds_and_scores_held_out_fold(spark, small_data_dir):
    rows = read_sample_table(small_data_dir, "documents")
    held_out = [zlib.crc32(str(row["doc_id"]).encode()) % 5 == 1 for row in rows]
    texts = [row["text"] for row in rows]
    train_texts = [
        text for text, is_held_out in zip(texts, held_out) if not is_held_out
    ]
    results = sorted(jobs.language_model_scores(spark, small_data_dir).collect())
    assert [row.held_out for row in results] == held_out
    expected = compute_unigram_scores(texts, train_texts)
    assert [(row.n_tokens, row.n_known, row.base_score) for row in results] == expected
    train_tokens = sum(row.n_tokens for row in results if not row.held_out)
    assert {row.train_tokens for row in results} == {train_tokens}
    unseen_text = " ".join(
        " ".join(lower_words(text)) for text in texts if text not in train_texts
    )
    bits = -sum(
        r.score for r, text in zip(results, texts) if text not in train_texts
    ) / math.log10(2)
    assert bits < 8 * len(zlib.compress(unseen_text.encode(), 9))


@pytest.mark.parametrize("slot_bits", [SLOT_BITS, 9])
def test_both_models_score_in_one_python_worker(spark, monkeypatch, slot_bits):
    docs = make_documents(spark, TRAINING_TEXTS)
    plans = []
    materialize = unigrams.materialize
    baseline = unigrams.train_unigram_model(docs)
    scored_df = lm_scoring.with_scores(
        docs, lm_scoring.train_context_model(docs, slot_bits), "mixed"
    )

    def spy_materialize(df, label):
        plans.append(get_query_plan(df))
        return materialize(df, label)

    monkeypatch.setattr(unigrams, "materialize", spy_materialize)
    unigrams.score_unigrams(scored_df, baseline)
    assert [plan.count("ArrowEvalPython") for plan in plans] == [1]


def test_training_cleans_up_shuffle_files(spark):
    def list_shuffle_files() -> set[Path]:
        block_manager = (
            spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
        )
        return {
            file
            for root in block_manager.localDirsString()
            for file in Path(root).rglob("*.data")
        }

    files_before = list_shuffle_files()
    lm_scoring.train_context_model(make_documents(spark, TRAINING_TEXTS))
    assert (
        sum(file.stat().st_size for file in list_shuffle_files() - files_before)
        < 10_000
    )
    assert spark.conf.get(lm_scoring._SHUFFLE_CLEANUP_SETTING) == "false"


@pytest.mark.parametrize("floor", [1, 2, 16, 10**6])
def test_finds_all_missing_keys_from_longest_contexts(floor):
    entries = build_context_entries(TRAINING_TEXTS)
    frequent_entries = [column[entries[2] >= floor] for column in entries]
    for texts in (
        TRAINING_TEXTS[:2],
        [TRAINING_TEXTS[0], "", generate_text(99), generate_text(98, lang="bb")],
    ):
        expected = [
            (row_index, key)
            for row_index, text in enumerate(texts)
            for key in np.setdiff1d(
                build_context_entries([text])[0], frequent_entries[0]
            )
        ]
        actual = context_mixing.find_missing_keys(
            context_table.ContextTable(*frequent_entries), pa.array(texts)
        )
        assert list(zip(*actual)) == expected


def test_rare_entries_are_preserved_with_small_batches_and_early_flushes(
    spark, monkeypatch
):
    monkeypatch.setattr(lm_scoring, "_FLUSH_LOOKUPS", 100)
    texts = [*TRAINING_TEXTS[:3], generate_text(99)]
    model = lm_scoring.train_context_model(make_documents(spark, TRAINING_TEXTS), 9)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 7):
        scored_df = lm_scoring.score_documents(make_documents(spark, texts), model)
        scores = collect_by_doc_id(scored_df, "log10_probability")
    assert scores == pytest.approx(
        -compute_code_lengths(build_context_table(TRAINING_TEXTS), texts)
        * math.log10(2),
        rel=1e-12,
    )
