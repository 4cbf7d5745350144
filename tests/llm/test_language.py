import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from placetally.llm import jobs, language
from placetally.llm.suffix_automaton import PhraseCounter
from tests.helpers import make_df
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents,
    generate_text,
    read_sample_table,
)

LABELLED_SCHEMA = "text string, lang string"
TRAINING_ROWS = [
    *(
        (generate_text(seed, lang=lang), lang)
        for seed in range(40)
        for lang in ("aa", "bb")
    ),
    (generate_text(0, 12, "cc"), "cc"),
    *[("ka ka ka", "aa")] * 100,
    (generate_text(1, lang="bb"), None),
    (None, "dd"),
    ("1234", "dd"),
]


@pytest.fixture(scope="module")
def model(spark) -> language.LanguageModel:
    return language.train_language_model(make_df(spark, TRAINING_ROWS, LABELLED_SCHEMA))


@given(st.text("abc", min_size=1, max_size=40), st.text("abcd", max_size=40))
def test_phrase_count_equals_greedy_longest_match_parse(sample, text):
    phrase_count, remaining = 0, text
    while remaining:
        match_length = max(
            n for n in range(len(remaining) + 1) if remaining[:n] in sample
        )
        phrase_count, remaining = phrase_count + 1, remaining[max(match_length, 1) :]
    padded = np.frombuffer(text.encode() + b"\0\0", np.uint8)
    assert PhraseCounter(sample.encode()).count(padded[:, None]).tolist() == [
        phrase_count
    ]


def test_identifies_unseen_texts_regardless_of_training_sample_size(spark, model):
    langs = ["aa", "bb", "cc"] * 10
    texts = [
        generate_text(100 + seed, 8, lang).upper() for seed, lang in enumerate(langs)
    ]
    predictions = collect_by_doc_id(
        language.identify_languages(make_documents(spark, texts), model),
        "lang_pred",
        "score",
    )
    assert [lang for lang, _ in predictions] == langs
    assert all(0.5 < score <= 1 for _, score in predictions)
    assert sorted(model.languages) == ["aa", "bb", "cc"]


def test_scores_full_text_and_marks_texts_without_letters_undetermined(spark, model):
    texts = [
        f"{generate_text(1, 3000)} {generate_text(2, 30_000, 'bb')}",
        None,
        "",
        "12 + 3 😀 ́",
    ]
    predictions = collect_by_doc_id(
        language.identify_languages(make_documents(spark, texts), model),
        "lang_pred",
        "score",
    )
    assert predictions == [("bb", 1.0), *[("und", 0.0)] * 3]


def test_tie_resolves_to_first_language_with_score_one_half():
    tied_model = language.LanguageModel({"x": b" ab cd ", "y": b" ab ef "})
    assert tied_model.predict(pa.array(["ab"])).to_pylist() == [
        {"lang_pred": "x", "score": 0.5}
    ]


def test_filter_drops_unknown_scripts_and_unselected_languages(spark, model):
    docs = make_documents(
        spark,
        [
            generate_text(77),
            generate_text(78, lang="bb"),
            "これは別の文字で書かれた文です",
            "42",
            None,
        ],
    )
    assert collect_by_doc_id(language.filter_by_language(docs, model), "doc_id") == [
        0,
        1,
    ]
    assert collect_by_doc_id(
        language.filter_by_language(docs, model, ["bb"]), "doc_id"
    ) == [1]


def test_model_without_labels_predicts_undetermined_and_keeps_texts_with_letters(spark):
    empty_model = language.train_language_model(
        make_df(spark, [("text", None)], LABELLED_SCHEMA)
    )
    docs = make_documents(spark, ["text", "42"])
    assert collect_by_doc_id(
        language.identify_languages(docs, empty_model), "lang_pred"
    ) == ["und", "und"]
    assert collect_by_doc_id(
        language.filter_by_language(docs, empty_model), "text"
    ) == ["text"]


def test_training_sample_is_independent_of_partitioning(spark):
    labelled_df = make_df(spark, TRAINING_ROWS, LABELLED_SCHEMA)
    models = [
        language.train_language_model(labelled_df.repartition(n), 600) for n in (1, 7)
    ]
    texts = pa.array([generate_text(seed, 2) for seed in range(200, 230)])
    assert models[0].predict(texts) == models[1].predict(texts)


def test_job_is_accurate_on_held_out_documents(spark, data_dir):
    predictions = collect_by_doc_id(
        jobs.document_languages(spark, data_dir), "held_out", "lang_pred"
    )
    pairs = zip(predictions, read_sample_table(data_dir, "documents"), strict=True)
    is_correct = [
        lang_pred == row["lang"] for (held_out, lang_pred), row in pairs if held_out
    ]
    assert len(is_correct) > 100 and np.mean(is_correct) > 0.97
