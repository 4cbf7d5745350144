import numpy as np
import pyarrow as pa
import pytest

from placetally.llm import jobs
from placetally.llm.additive_model import AdditiveModel
from placetally.llm.quality_classifier import (
    FEATURES,
    score_quality,
    extract_text_features,
    train_quality_model,
)
from tests.helpers import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    generate_text,
    read_sample_table,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_text_features_match_hand_computed_values():
    features = dict(
        zip(
            FEATURES,
            extract_text_features(pa.array(["Ab Ab 1!\nAb Ab 1!\né"]))[0],
            strict=True,
        )
    )
    assert {name: value for name, value in features.items() if value} == pytest.approx(
        {
            "space_share": 4 / 19,
            "newline_share": 2 / 19,
            "lower_share": 5 / 19,
            "upper_share": 4 / 19,
            "digit_share": 2 / 19,
            "shout_share": 2 / 19,
            "words": 7,
            "mean_word_length": 13 / 7,
            "short_word_share": 1,
            "stutter_share": 2 / 7,
            "distinct_word_share": 3 / 7,
            "distinct_trigram_share": 4 / 5,
            "words_per_line": 7 / 3,
            "distinct_line_share": 2 / 3,
        }
    )


def test_features_are_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + ["one", "one one"]
    unbatched = np.concatenate(
        [extract_text_features(pa.array([text])) for text in texts]
    )
    assert (
        np.isfinite(unbatched).all()
        and (extract_text_features(pa.array(texts)) == unbatched).all()
    )


def test_additive_model_learns_nonlinear_effect_and_interaction():
    rng = np.random.default_rng(0)
    features = rng.random((12_000, 4))
    interaction = (features[:, 1] > 0.5) != (features[:, 3] > 0.5)
    true_probs = 1 / (
        1 + np.exp(-(2 * np.cos(6 * features[:, 0]) + np.where(interaction, 2, -2)))
    )
    labels = (rng.random(len(features)) < true_probs).astype(float)

    def mean_absolute_error(model: AdditiveModel) -> float:
        return np.abs(model.predict(features[8000:]) - true_probs[8000:]).mean()

    pairwise_model = AdditiveModel(features[:8000], labels[:8000])
    assert pairwise_model.pairs[0] == (1, 3)
    assert mean_absolute_error(pairwise_model) < 0.1
    assert (
        mean_absolute_error(AdditiveModel(features[:8000], labels[:8000], pairs=0))
        > 0.2
    )


def test_duplicate_null_and_unmatched_labels_do_not_affect_scores(spark):
    texts = [
        generate_text(seed) if seed % 2 else generate_text(seed).upper()
        for seed in range(100)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(80)]
    dirty_labels = [*labels[:30], (90, None), (None, 1), (5000, 0)]
    docs = make_documents(spark, texts + EDGE_CASE_TEXTS)
    clean_scores, dirty_scores = (
        collect_by_doc_id(
            score_quality(
                docs, train_quality_model(docs, make_df(spark, rows, LABELS_SCHEMA))
            ),
            "score",
        )
        for rows in (labels, labels + dirty_labels)
    )
    assert clean_scores == dirty_scores and all(0 < score < 1 for score in clean_scores)
    assert [round(score) for score in clean_scores[80:100]] == [0, 1] * 10
    assert clean_scores[100] == clean_scores[101]


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs = make_documents(spark, ["a b c", None])
    model = train_quality_model(docs, make_df(spark, labels, LABELS_SCHEMA))
    assert collect_by_doc_id(score_quality(docs, model), "score") == pytest.approx(
        [score, score]
    )


def test_job_is_accurate_on_held_out_documents(spark, data_dir):
    held_out_df = jobs.quality_scores(spark, data_dir).filter("held_out")
    predictions = dict(held_out_df.select("doc_id", "predicted").collect())
    labels = [
        row
        for row in read_sample_table(data_dir, "labels")
        if row["doc_id"] in predictions
    ]
    assert (
        np.mean([predictions[row["doc_id"]] == row["quality"] for row in labels]) > 0.92
    )
