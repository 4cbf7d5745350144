"""Document quality scoring with an additive model over simple text statistics.

The model consists of a few small lookup tables, which makes it interpretable: ``model.tables[i]``
holds the log-odds contribution of each bin of ``FEATURES[i]``. Scoring needs no shuffle.
"""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, struct, xxhash64

from placetally.llm import batches
from placetally.llm.additive_model import AdditiveModel
from placetally.llm.columns import sanitize_text, with_struct_fields
from placetally.llm.shingles import distinct_shingle_hashes, word_hashes

MAX_TRAINING_ROWS = 50_000

_PUNCTUATION = {
    "newline": "\n",
    "stop": ".?",
    "pause": ",;:",
    "shout": "!",
    "bar": "|\t",
}
_CHARACTER_CLASSES = ("space", "lower", "upper", "digit", *_PUNCTUATION, "symbol")

FEATURES = (
    *(f"{name}_share" for name in _CHARACTER_CLASSES),
    "words",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "stutter_share",
    "distinct_word_share",
    "distinct_trigram_share",
    "words_per_line",
    "distinct_line_share",
)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> AdditiveModel:
    """Train a model on at most ``max_rows`` labelled documents, sampled by id hash.

    ``labels`` has columns ``doc_id`` and ``quality``, where 1 means good. Null labels and labels
    with no matching document are ignored. Rows are deduplicated, and conflicting labels for a
    document are averaged. With no labels, the model always predicts 0.5.
    """
    sample_key = xxhash64("doc_id")
    sampled_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(avg((col("quality").cast("int") == 1).cast("double")).alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(sample_key, "doc_id")
        .limit(max_rows)
    )

    def featurize_batch(texts: pa.Array) -> pa.Array:
        values = extract_text_features(texts).ravel()
        return batches.to_list_array(
            values, np.arange(0, len(values) + 1, len(FEATURES))
        )

    features_udf = batches.chunked_udf(featurize_batch, pa.list_(pa.float64()))
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", features_udf(sanitize_text()).alias("features"))
        .distinct()
        .orderBy(sample_key, "features")
        .limit(max_rows)
        .toArrow()
    )
    features = (
        pc.list_flatten(examples["features"]).to_numpy().reshape(-1, len(FEATURES))
    )
    return AdditiveModel(features, examples["label"].to_numpy())


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score``, the probability that a document is good, based only on its full text.

    Null text is treated as empty, and identical texts get identical scores.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.predict(extract_text_features(texts)))

    score = batches.chunked_udf(score_batch, pa.float64())(sanitize_text())
    return with_struct_fields(docs, struct(score.alias("score")))


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in ``FEATURES`` order."""
    code_points, offsets = batches.code_points(texts)
    classes = batches.map_characters(code_points, _character_class, np.uint8)
    class_counts = np.bincount(
        batches.parent_indices(offsets) * len(_CHARACTER_CLASSES) + classes,
        minlength=len(texts) * len(_CHARACTER_CLASSES),
    ).reshape(len(texts), len(_CHARACTER_CLASSES))

    words, word_offsets = batches.split_on_whitespace(texts)
    hashes = word_hashes(words)
    lengths = pc.utf8_length(words).to_numpy()
    row_indices = batches.parent_indices(word_offsets)
    n_words = np.diff(word_offsets)
    repeats_previous = np.zeros(len(words), bool)
    repeats_previous[1:] = (hashes[1:] == hashes[:-1]) & (
        row_indices[1:] == row_indices[:-1]
    )
    word_features = lengths, lengths < 4, lengths > 15, repeats_previous
    feature_totals = [
        np.bincount(row_indices, feature, len(texts)) for feature in word_features
    ]
    distinct_ngrams = [
        list(map(len, distinct_shingle_hashes(hashes, word_offsets, width)))
        for width in (1, 3)
    ]

    lines = pc.split_pattern(texts, "\n")
    line_offsets = lines.offsets.to_numpy()
    distinct_lines = list(
        map(len, distinct_shingle_hashes(word_hashes(lines.flatten()), line_offsets, 1))
    )
    return np.column_stack(
        [
            class_counts / np.maximum(np.diff(offsets), 1)[:, None],
            n_words,
            *(
                total / np.maximum(n_words, 1)
                for total in (*feature_totals, distinct_ngrams[0])
            ),
            distinct_ngrams[1] / np.maximum(n_words - 2, 1),
            n_words / np.diff(line_offsets),
            distinct_lines / np.diff(line_offsets),
        ]
    )


def _character_class(character: str) -> int:
    for name, members in _PUNCTUATION.items():
        if character in members:
            return _CHARACTER_CLASSES.index(name)
    if character.isspace():
        return _CHARACTER_CLASSES.index("space")
    letter_class = "upper" if character.isupper() else "lower"
    class_by_category = {"L": letter_class, "M": letter_class, "N": "digit"}
    return _CHARACTER_CLASSES.index(
        class_by_category.get(unicodedata.category(character)[0], "symbol")
    )
