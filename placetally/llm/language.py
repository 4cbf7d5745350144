"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is parsed into the longest phrases found in a language's sample. Fewer phrases indicate lower
cross-entropy between the two. Phrase counts are converted to bits using the cost of encoding a
phrase reference into a sample of that size, and the language with the fewest bits is predicted.

Texts are normalised to lower-case letters, with a single space between words.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Collection

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    char_length,
    col,
    greatest,
    lit,
    map_from_arrays,
    pmod,
    struct,
    substring,
    xxhash64,
)

from placetally.llm import batches
from placetally.llm.columns import unique_column_name, sanitize_text, with_struct_fields
from placetally.llm.suffix_automaton import PADDING, PhraseCounter

UNDETERMINED = "und"
SAMPLE_BYTES = 64 << 10
MAX_LANGUAGES = 256
MAX_MODEL_BYTES = 256 << 20

_RESULT_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})

# Texts are sampled and parsed in passages of this length, so long texts can be parsed in parallel.
_PASSAGE_LENGTH = 256

# Oversample to allow for empty, short or duplicate documents.
_OVERSAMPLING_FACTOR = 4

# Bits to encode a phrase's length, in addition to those for its offset in the sample.
_LENGTH_BITS = 8

# A text whose mean phrase length is at most this many bytes matches none of the trained languages.
_BASELINE_PHRASE_BYTES = 1.5

# A margin of this many bits doubles the odds. This is conservative for texts of a few words.
_BITS_PER_DOUBLING = 8


class LanguageModel:
    """Language classifier with one phrase counter per sample. Ties go to the earlier language."""

    def __init__(self, samples: dict[str, bytes]):
        self.languages, self._counters = list(samples), []
        self._phrase_bits = (
            np.log2([len(sample) for sample in samples.values()]) + _LENGTH_BITS
        )
        for sample in samples.values():
            self._counters.append(PhraseCounter(sample))
            if sum(counter.table_bytes for counter in self._counters) > MAX_MODEL_BYTES:
                raise ValueError(
                    "The model is too large to send to tasks; lower sample_bytes"
                )

    def predict(self, texts: pa.Array) -> pa.Array:
        if not self.languages:
            return batches.to_struct_array(
                _RESULT_TYPE, [UNDETERMINED] * len(texts), [0.0] * len(texts)
            )
        data, offsets = batches.utf8_bytes(_normalize_texts(texts))
        passages, first_columns = _passages(data, offsets)
        phrase_counts = np.stack(
            [np.add.reduceat(c.count(passages), first_columns) for c in self._counters],
            1,
        )
        bits = phrase_counts * self._phrase_bits
        best = bits.argmin(axis=1)

        baseline_bits = (
            np.diff(offsets) / _BASELINE_PHRASE_BYTES * self._phrase_bits[best]
        )
        sorted_bits = np.sort(bits, axis=1)
        margin = (
            np.column_stack([sorted_bits[:, 1:], baseline_bits]).min(axis=1)
            - sorted_bits[:, 0]
        )
        score = 1 / (1 + np.exp2(np.clip(-margin / _BITS_PER_DOUBLING, -60, 60)))

        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        return batches.to_struct_array(
            _RESULT_TYPE,
            labels.take(np.where(has_letter, best, len(self.languages))),
            score * has_letter,
        )


def train_language_model(
    train_docs: DataFrame, sample_bytes: int = SAMPLE_BYTES
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` columns, sampling at most ``sample_bytes`` per language.

    Documents and one passage from each are sampled by hash, so the result does not depend on
    partitioning. Rows without a language or without letters are ignored, and duplicates count once.
    Raises ``ValueError`` if the model exceeds ``MAX_LANGUAGES`` or ``MAX_MODEL_BYTES``.
    """
    train_docs = train_docs.select(
        col("lang").cast("string"), sanitize_text().alias("text")
    ).filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    text_hash = xxhash64("text")
    # The approximate distinct count is independent of partitioning and unaffected by duplicates.
    counts = (
        train_docs.groupBy("lang")
        .agg(approx_count_distinct(text_hash))
        .limit(MAX_LANGUAGES + 1)
    )
    counts_by_lang = dict(sorted(counts.collect(), key=lambda row: (-row[1], row[0])))
    if len(counts_by_lang) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
    if not counts_by_lang:
        return LanguageModel({})

    target_count = _OVERSAMPLING_FACTOR * (
        sample_bytes // _PASSAGE_LENGTH + _OVERSAMPLING_FACTOR
    )
    num_texts = map_from_arrays(
        lit(list(counts_by_lang)), lit(list(counts_by_lang.values()))
    )[col("lang")]
    start = (
        pmod(text_hash, greatest(char_length("text") - _PASSAGE_LENGTH + 1, lit(1))) + 1
    )
    sampled = (
        # "place" approximates the hash rank within a language: about n texts have a value below n.
        train_docs.withColumn("place", (text_hash / 2.0**64 + 0.5) * num_texts)
        .filter(col("place") < target_count)
        .select(
            "place",
            "lang",
            substring("text", start.cast("int"), _PASSAGE_LENGTH).alias("passage"),
        )
        .distinct()
        .orderBy("place", "lang", "passage")
        .limit(2 * target_count * len(counts_by_lang))
        .toArrow()
    )
    samples = defaultdict(bytearray)
    passages = _normalize_texts(sampled["passage"].combine_chunks()).cast(pa.binary())
    for language, passage in zip(sampled["lang"].to_pylist(), passages.to_pylist()):
        samples[language] += passage
    sampled_languages = (name for name in counts_by_lang if name in samples)
    return LanguageModel(
        {name: bytes(samples[name][:sample_bytes]) for name in sampled_languages}
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` between 0 and 1, classifying each full text independently.

    Ties score 0.5 and go to the language with more training texts. The score is below 0.5 if even
    the best language fits worse than chance. Texts that are null or have no letters get ``und``
    with score 0, as do all texts if the model has no languages.
    """
    return with_struct_fields(
        docs, batches.chunked_udf(model.predict, _RESULT_TYPE)(sanitize_text())
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    score_threshold: float = 0.5,
) -> DataFrame:
    """Keep rows that score above ``score_threshold`` for one of ``languages`` (default: any).

    Rows are returned unchanged. The default threshold drops ties, unknown scripts and texts without
    letters. A model with no languages drops only texts without letters.
    """
    if not model.languages:
        return docs.filter(sanitize_text().rlike(r"\p{L}"))
    prediction_col = unique_column_name(docs)
    prediction = batches.chunked_udf(model.predict, _RESULT_TYPE)(
        sanitize_text()
    ).alias(prediction_col)
    is_allowed = col(prediction_col)["lang_pred"].isin(
        [*(model.languages if languages is None else languages)]
    )
    scored = with_struct_fields(docs, struct(prediction))
    return scored.filter(
        is_allowed & (col(prediction_col)["score"] > score_threshold)
    ).drop(prediction_col)


def _normalize_texts(texts: pa.Array) -> pa.Array:
    letters = batches.normalize_characters(
        texts, lambda character: unicodedata.category(character)[0] in "LM"
    )
    return batches.join_words(
        *batches.split_on_whitespace(letters), before=" ", after=""
    )


def _passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a padded byte matrix with one passage per column, and each text's first column."""
    lengths = np.diff(offsets)
    column_offsets = batches.lengths_to_offsets(-(-lengths // _PASSAGE_LENGTH))
    padded = np.full(column_offsets[-1] * _PASSAGE_LENGTH, PADDING, np.uint8)
    padded[
        np.arange(len(data))
        + np.repeat(column_offsets[:-1] * _PASSAGE_LENGTH - offsets[:-1], lengths)
    ] = data
    return (
        np.ascontiguousarray(padded.reshape(-1, _PASSAGE_LENGTH).T),
        column_offsets[:-1],
    )
