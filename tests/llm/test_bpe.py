import hashlib
import os
import random
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from placetally.llm import bpe, jobs
from placetally.llm.bpe_vocabulary import Vocabulary
from tests.helpers import make_df, get_query_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    read_sample_table,
)

TEXT_FRAGMENTS = [
    *" \n\t \x1c'aSs1!é",
    "'ll",
    "'re",
    "'d",
    "  ",
    "the",
    "<|endoftext|>",
    "<|endof",
]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return jobs.load_vocabulary()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], jobs.DEFAULT_TOKENIZER))
    )


def encode_with_reference(tokenizer: Tokenizer, texts: list) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=12
        ).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_encoding_matches_reference_for_arbitrary_batches(vocabulary, library, texts):
    encoded = bpe._Encoder(vocabulary).encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == encode_with_reference(library, texts)


def test_encoding_matches_reference_for_all_fragment_triples(
    vocabulary, library, monkeypatch
):
    monkeypatch.setattr(bpe, "_MAX_MEMORY_BYTES", 3000)
    texts = ["".join(triple) for triple in product(TEXT_FRAGMENTS, repeat=3)]
    encoder = bpe._Encoder(vocabulary)
    for start in range(0, len(texts), 500):
        batch = texts[start : start + 500]
        assert encoder.encode(pa.array(batch)).to_pylist() == encode_with_reference(
            library, batch
        )


def test_speculation_flags_exactly_the_incorrect_encodings(vocabulary):
    rng = random.Random(4)
    alphabets = ["ab", "etaoinsh", "01", "=-", "éñß漢"]
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 14)))
        for alphabet in alphabets * 800
    ]
    candidates, failed_indices = vocabulary.speculate(pa.array(words))
    expected = [vocabulary.merge(word.encode()) for word in words]
    mismatches = [
        i for i, ids in enumerate(candidates.to_pylist()) if ids != expected[i]
    ]
    assert failed_indices.tolist() == mismatches and 0 < len(mismatches) < len(words)


def test_speculation_skips_tokens_unreachable_by_merges():
    tokens = [bytes([byte]) for byte in range(256)] + [b"ab", b"bc", b"abc"]
    small_vocab = Vocabulary(tokens, [(97, 98), (98, 99), (97, 257)], {})
    assert small_vocab.encode_words(pa.array(["abc", "bc"])).to_pylist() == [
        [256, 99],
        [257],
    ]


def test_edge_case_texts_round_trip_without_shuffle(spark, vocabulary, library):
    encoded_df = bpe.encode_documents(
        make_documents(spark, EDGE_CASE_TEXTS), vocabulary
    )
    decoded_df = bpe.decode_documents(encoded_df, vocabulary)
    expected = zip(
        encode_with_reference(library, EDGE_CASE_TEXTS),
        (text or "" for text in EDGE_CASE_TEXTS),
    )
    assert collect_by_doc_id(decoded_df, "token_ids", "decoded") == list(expected)
    assert (
        "Exchange" not in get_query_plan(decoded_df)
        and get_query_plan(decoded_df).count("ArrowEvalPython") == 2
    )


def test_decoding_matches_reference_for_invalid_token_ids(spark, vocabulary, library):
    partial_emoji_ids = encode_with_reference(library, ["😀"])[0][:1]
    id_lists = [partial_emoji_ids + [64], [99_999, 65, 50256], [None, -1, 66], None]
    encoded_df = make_df(spark, enumerate(id_lists), "doc_id int, token_ids array<int>")
    expected = [
        library.decode(ids, skip_special_tokens=False) for ids in id_lists[:2]
    ] + ["c", ""]
    assert (
        collect_by_doc_id(bpe.decode_documents(encoded_df, vocabulary), "decoded")
        == expected
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_job_digests_match_reference(spark, library, small_data_dir):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    texts = [row["text"] for row in read_sample_table(small_data_dir, "documents")]
    result_df = jobs.bpe_round_trip(spark, small_data_dir)
    assert collect_by_doc_id(result_df, "n_tokens", "ids_sha256", "decoded_sha256") == [
        (len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text or ""))
        for text, ids in zip(texts, encode_with_reference(library, texts))
    ]
