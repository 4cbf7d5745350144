import random

import pytest
from pyspark.sql.functions import col

from placetally.llm import decontamination
from placetally.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated,
    mark_contamination,
)
from tests.helpers import make_df, get_query_plan
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    lower_words,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEM_SCHEMA = "item_id bigint, text string"
QUESTION = "Which of the twelve rivers runs past the old mill before it ends?"


def brute_force_contamination(text: str | None, items: list[tuple]) -> tuple:
    words = lower_words(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = lower_words(item_text, WORD_PATTERN)
        size = min(len(item_words), 10)
        ngrams = [
            item_words[i : i + size] for i in range(len(item_words) - size + 1) if size
        ]
        for start in range(len(words)):
            if words[start : start + size] in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(str(matched_id) for matched_id in matched_ids - {None}),
    )


@pytest.mark.parametrize("max_broadcast_hashes", [1000, 15])
def test_single_and_multi_pass_match_brute_force(spark, max_broadcast_hashes):
    rng = random.Random(1)

    def make_xy_text(num_words: int) -> str:
        return "".join(
            rng.choice("xXyY") + rng.choice(" ,_\n") for _ in range(num_words)
        )

    items = [
        (item_id, make_xy_text(size))
        for item_id, size in enumerate([7, 10, 14, 20, 25], 8)
    ]
    items += [
        (1, "école"),
        (1, "école"),
        (2, "AND, again"),
        (3, "?!"),
        (4, None),
        (None, "one"),
    ]
    texts = [*EDGE_CASE_TEXTS, *(make_xy_text(rng.randint(5, 150)) for _ in range(60))]
    docs = make_documents(spark, texts)
    benchmark_df = make_df(spark, items, ITEM_SCHEMA)
    marked_df = mark_contamination(
        docs, benchmark_df, max_broadcast_hashes=max_broadcast_hashes
    )
    assert collect_by_doc_id(marked_df, "n_words", "n_hit", "item_ids") == [
        brute_force_contamination(t, items) for t in texts
    ]


def test_removes_contaminated_spans_and_preserves_other_text(spark):
    texts = [
        f"¿? Intro. {QUESTION.upper()} Middle,\n{QUESTION[9:]} End.",
        QUESTION[:40],
        None,
    ]
    cleaned_df = cut_contaminated_spans(
        make_documents(spark, texts), make_df(spark, [(1, QUESTION)], ITEM_SCHEMA)
    )
    assert collect_by_doc_id(cleaned_df, "text", "spans") == [
        ("¿? Intro. Middle,\nEnd.", [(3, 15), (17, 27)]),
        (texts[1], []),
        (None, []),
    ]


def test_rows_with_duplicate_or_null_ids_are_filtered_independently(spark):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id in (1, None)
        for text in (QUESTION, "fine")
    ]
    filtered_df = drop_contaminated(
        make_df(spark, rows * 2, DOCUMENT_SCHEMA),
        make_df(spark, [(1, QUESTION)], ITEM_SCHEMA),
    )
    assert [row.text for row in filtered_df.collect()] == ["fine"] * 4


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    original_windows = decontamination._windows
    monkeypatch.setattr(
        decontamination,
        "_windows",
        lambda *args: original_windows(*args).withColumn("hash", col("hash") % 2),
    )
    docs = make_documents(spark, [QUESTION, "a b c d e f g h i j k l m n o p"])
    marked_df = mark_contamination(docs, make_df(spark, [(1, QUESTION)], ITEM_SCHEMA))
    assert collect_by_doc_id(marked_df, "n_hit") == [13, 0]


def test_empty_benchmark_marks_no_contamination(spark):
    marked_df = mark_contamination(
        make_documents(spark, [QUESTION]), make_df(spark, [], ITEM_SCHEMA)
    )
    assert collect_by_doc_id(marked_df, "n_words", "n_hit", "item_ids") == [(13, 0, [])]
    assert "Python" not in get_query_plan(marked_df)
