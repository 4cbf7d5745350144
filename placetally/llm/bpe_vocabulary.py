"""A byte-level BPE vocabulary with speculative word encoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding
of that pair's bytes. Words are therefore tokenized by greedy longest match, all adjacent pairs in a
batch are validated at once, and only words with an invalid pair fall back to step-by-step merging.
"""

import heapq
import json
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from placetally.llm.batches import to_list_array, parent_indices, utf8_bytes

TOKEN_IDS_TYPE = pa.list_(pa.int32())


class Vocabulary:
    """A BPE vocabulary. ``tokens`` holds each id's bytes, and ``merges`` the id pairs by rank."""

    def __init__(
        self,
        tokens: list[bytes],
        merges: list[tuple[int, int]],
        special_tokens: dict[str, int],
    ):
        self.tokens = pa.array(tokens, pa.binary())
        self.special = special_tokens
        special_ids = set(special_tokens.values())
        token_to_id = {
            token: token_id
            for token_id, token in enumerate(tokens)
            if token_id not in special_ids
        }
        self._byte_ids = [token_to_id[bytes([byte])] for byte in range(256)]
        self._merged = [
            token_to_id[tokens[left] + tokens[right]] for left, right in merges
        ]
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}

        # Record the rank and input pair of the merge producing each token. Single bytes have rank -1.
        pairs = np.array(merges, np.int64).reshape(-1, 2)
        self._pairs = pd.Index(pairs[:, 0] * len(tokens) + pairs[:, 1])
        self._rank_of = np.full(len(tokens), -1)
        self._rank_of[self._merged] = ranks = np.arange(len(merges))
        self._parts = np.zeros((len(tokens), 2), np.int64)
        self._parts[self._merged] = pairs
        if (
            len(set(self._merged)) < len(merges)
            or (self._rank_of[pairs] >= ranks[:, None]).any()
        ):
            raise ValueError(
                "Each merge must make a new token from tokens made before it"
            )

        # Greedy matching may only use tokens that are the BPE encoding of their own bytes.
        reachable_ids = set(self._byte_ids)
        compatible = self._compatible(pairs[:, 0], pairs[:, 1], ranks)
        for pair, token_id, is_compatible in zip(
            merges, self._merged, compatible.tolist()
        ):
            if is_compatible and reachable_ids.issuperset(pair):
                reachable_ids.add(token_id)
        self._edges, self._token_at = _build_trie(
            {tokens[token_id]: token_id for token_id in sorted(reachable_ids)}
        )

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a byte-level BPE vocabulary from the JSON format of the tokenizers library.

        Truncation, padding and post-processing settings are ignored.
        """
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(config)
        token_to_id = config["model"]["vocab"]
        char_to_byte = _byte_alphabet()
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        tokens = [b""] * (max([*token_to_id.values(), *special_tokens.values()]) + 1)
        for text, token_id in (token_to_id | special_tokens).items():
            tokens[token_id] = (
                text.encode()
                if text in special_tokens
                else bytes(map(char_to_byte.get, text))
            )
        merges = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        return cls(
            tokens,
            [(token_to_id[left], token_to_id[right]) for left, right in merges],
            special_tokens,
        )

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word."""
        greedy_ids, failed_indices = self.speculate(words)
        failed_words = words.take(failed_indices).cast(pa.binary()).to_pylist()
        fallback_ids = pa.array(
            [self.merge(word) for word in failed_words], TOKEN_IDS_TYPE
        )
        take_indices = np.arange(len(words))
        take_indices[failed_indices] = len(words) + np.arange(len(failed_indices))
        return pa.concat_arrays([greedy_ids, fallback_ids]).take(take_indices)

    def speculate(self, words: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return each word's greedy token ids, and the indices of words that fail validation."""
        data, offsets = utf8_bytes(words)
        token_ids, lengths = self._longest_matches(
            data, np.repeat(offsets[1:], np.diff(offsets))
        )
        is_token_start = np.zeros(len(data), bool)
        positions, ends = offsets[:-1], offsets[1:]
        while (active := positions < ends).any():
            positions, ends = positions[active], ends[active]
            is_token_start[positions] = True
            positions = positions + lengths[positions]
        starts = np.flatnonzero(is_token_start)
        greedy_ids = token_ids[starts]
        offsets = np.searchsorted(starts, offsets)

        word_indices = parent_indices(offsets)
        left = np.flatnonzero(word_indices[:-1] == word_indices[1:])
        compatible = self._compatible(
            greedy_ids[left],
            greedy_ids[left + 1],
            np.full(len(left), len(self._merged)),
        )
        return to_list_array(greedy_ids.astype(np.int32), offsets), np.unique(
            word_indices[left[~compatible]]
        )

    def merge(self, word: bytes) -> list[int]:
        """Run exact BPE: apply the lowest-ranked merge, leftmost first, until none applies."""
        ids = [None, *(self._byte_ids[byte] for byte in word), None]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        get_rank = self._ranks.get
        ranks = map(get_rank, zip(ids, ids[1:]))
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank is not None)
        while heap:
            rank, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if get_rank((ids[pos], ids[right])) != rank:
                continue
            ids[pos], ids[right] = self._merged[rank], None
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                if (rank := get_rank((ids[left], ids[next_pos[left]]))) is not None:
                    heapq.heappush(heap, (rank, left))
        return [token_id for token_id in ids if token_id is not None]

    def _longest_matches(
        self, data: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the id and length of the longest token starting at each byte, within its word."""
        token_ids, lengths = np.zeros((2, len(data)), np.int64)
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        depth = 0
        while len(starts):
            nodes = self._edges.get_indexer(256 * nodes + data[starts + depth]) + 1
            depth += 1
            node_tokens = self._token_at[nodes]
            matched_starts = starts[node_tokens >= 0]
            token_ids[matched_starts], lengths[matched_starts] = (
                node_tokens[node_tokens >= 0],
                depth,
            )
            active = (nodes > 0) & (starts + depth < ends[starts])
            starts, nodes = starts[active], nodes[active]
        return token_ids, lengths

    def _compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Check, per token pair, that no merge ranked below ``rank_limit`` crosses its boundary.

        The tokens' merges are undone in reverse order. At each step, the two parts at the boundary
        must not form a merge that takes priority over the one just undone.
        """
        compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            boundary_rank = self._pairs.get_indexer(left * len(self.tokens) + right)
            has_conflict = (boundary_rank >= 0) & (boundary_rank < rank_limit)
            compatible[pending[has_conflict]] = False
            left_rank = self._rank_of[left]
            right_rank = self._rank_of[right]
            active = ~has_conflict & (np.maximum(left_rank, right_rank) >= 0)
            # Merges of equal rank apply left to right, so on a tie undo the right token's first.
            undo_left = left_rank > right_rank
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)[active]
            left = np.where(undo_left, self._parts[left, 1], left)[active]
            right = np.where(undo_left, right, self._parts[right, 0])[active]
            pending = pending[active]
        return compatible


def _build_trie(token_to_id: dict[bytes, int]) -> tuple[pd.Index, np.ndarray]:
    """Return the edges ``256 * parent + byte`` of nodes 1 and up, and each node's token id or -1."""
    prefixes = sorted(
        {token[:end] for token in token_to_id for end in range(len(token) + 1)}
    )
    prefix_to_node = {prefix: node for node, prefix in enumerate(prefixes)}
    edges = pd.Index(
        [256 * prefix_to_node[prefix[:-1]] + prefix[-1] for prefix in prefixes[1:]]
    )
    return edges, np.array([token_to_id.get(prefix, -1) for prefix in prefixes])


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes.

    Visible Latin-1 bytes represent themselves; the rest are assigned code points from U+0100.
    """
    printable = {
        chr(byte): byte for byte in range(ord("!"), 256) if chr(byte).isprintable()
    }
    non_printable = (byte for byte in range(256) if chr(byte) not in printable)
    return printable | {
        chr(256 + index): byte for index, byte in enumerate(non_printable)
    }


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")
