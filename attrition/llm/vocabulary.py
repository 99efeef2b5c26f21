"""A byte-level BPE vocabulary, loaded from a tokenizer file into tables that support vectorized lookups."""

import functools
import json
import os
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from attrition.llm.word_split import character_classes

DEFAULT_FILE = "byte_bpe_50k.json"
NO_MERGE = np.iinfo(np.int32).max


class Vocabulary:
    """Tokens and merges indexed by id. A merge's rank is its position in the file; lower ranks are applied first."""

    def __init__(
        self,
        tokens: dict[int, bytes],
        merges: list[tuple[int, int, int]],
        special_tokens: dict[bytes, int],
    ):
        id_to_bytes = tokens | {token: text for text, token in special_tokens.items()}
        self.size = max(id_to_bytes) + 1
        self.specials = special_tokens
        self.spellings = pa.array(
            [id_to_bytes.get(token, b"") for token in range(self.size)],
            pa.large_binary(),
        )
        self.lengths = np.array(
            [len(id_to_bytes.get(token, b"")) for token in range(self.size)]
        )
        self.classes = character_classes()

        bytes_to_id = {text: token for token, text in tokens.items()}
        self.byte_ids = np.array([bytes_to_id[bytes([byte])] for byte in range(256)])

        left_ids, right_ids, self.merged = (
            np.array(merges, np.int64).reshape(-1, 3).T.copy()
        )
        self._pairs = pd.Index(left_ids * self.size + right_ids)
        self._made_at, self._left, self._right = np.full((3, self.size), -1)
        self._made_at[self.merged] = ranks = np.arange(len(merges))
        self._left[self.merged], self._right[self.merged] = left_ids, right_ids
        max_child_ranks = np.maximum(self._made_at[left_ids], self._made_at[right_ids])
        if (self._made_at[self.merged] != ranks).any() or (
            max_child_ranks >= ranks
        ).any():
            raise ValueError(
                "Each token must come from one merge, listed after the merges of its parts"
            )
        self._edges, self._token_at = _build_trie(
            {tokens[token]: token for token in self._reachable()}
        )

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or `NO_MERGE` if it has none."""
        return self._pairs.get_indexer(left * self.size + right) & NO_MERGE

    @functools.cached_property
    def ranks(self) -> dict[tuple[int, int], int]:
        """Merge ranks keyed by token pair, for scalar lookups."""
        return {
            divmod(pair, self.size): rank
            for rank, pair in enumerate(self._pairs.tolist())
        }

    def compatible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        rank_limit: np.ndarray | int = NO_MERGE,
    ) -> np.ndarray:
        """Check whether encoding each pair's bytes with the merges ranked below `rank_limit` reproduces that pair.

        The merges that produced the two tokens are undone in reverse order. A pair is incompatible if
        the two subtokens at the boundary would have merged before either was consumed by another merge.
        """
        is_compatible = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        while len(pair_indices):
            merges_across = self.rank(left, right) < rank_limit
            is_compatible[pair_indices[merges_across]] = False
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            left_is_later = left_rank > right_rank
            # Equal ranks merge left to right, so a merge across the boundary wins a tie against the right token.
            rank_limit = np.where(left_is_later, left_rank, right_rank + 1)
            left = np.where(left_is_later, self._right[left], left)
            right = np.where(left_is_later, right, self._left[right])
            unresolved = np.flatnonzero(~merges_across & (right >= 0))
            pair_indices, left, right, rank_limit = (
                values[unresolved] for values in (pair_indices, left, right, rank_limit)
            )
        return is_compatible

    def longest_match(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the longest token that is a prefix of each byte span. Spans must be non-empty."""
        longest = np.empty(len(starts), np.int64)
        span_indices = np.arange(len(starts))
        nodes = np.zeros(len(starts), np.int64)
        while len(span_indices):
            nodes = self._edges.get_indexer(nodes << 8 | data[starts]) + 1
            tokens = self._token_at[nodes]
            matched = np.flatnonzero(tokens >= 0)
            longest[span_indices[matched]] = tokens[matched]
            active = np.flatnonzero((nodes > 0) & (starts + 1 < ends))
            span_indices = span_indices[active]
            nodes = nodes[active]
            starts = starts[active] + 1
            ends = ends[active]
        return longest

    def _reachable(self) -> list[int]:
        """Return the tokens whose bytes encode back to the token itself. BPE never produces any others."""
        left_ids = self._left[self.merged]
        right_ids = self._right[self.merged]
        is_compatible = self.compatible(
            left_ids, right_ids, np.arange(len(self.merged))
        )
        reachable = set(self.byte_ids.tolist())
        for token, left, right in zip(
            *(
                values[is_compatible].tolist()
                for values in (self.merged, left_ids, right_ids)
            )
        ):
            if left in reachable and right in reachable:
                reachable.add(token)
        return sorted(reachable)


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a Hugging Face `tokenizers` JSON file, by default `byte_bpe_50k.json` in `$TOKENIZER_DIR`.

    The file is only needed on the driver. Raises `ValueError` for anything but plain byte-level BPE.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Pass the path of a tokenizer file, or set TOKENIZER_DIR")
    return _parse_vocabulary(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_text("utf-8")
    )


@functools.lru_cache(maxsize=2)
def _parse_vocabulary(tokenizer_json: str) -> Vocabulary:
    config = json.loads(tokenizer_json)
    _check_supported(config)
    ids = config["model"]["vocab"]
    alphabet = _byte_alphabet()
    special_tokens = {
        added["content"].encode(): added["id"] for added in config["added_tokens"]
    }
    tokens = {
        token: bytes(map(alphabet.get, text))
        for text, token in ids.items()
        if alphabet.keys() >= set(text)
    }
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    )
    return Vocabulary(
        tokens,
        [(ids[left], ids[right], ids[left + right]) for left, right in pairs],
        special_tokens,
    )


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            added[option]
            for added in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "Only byte-level BPE with the standard word split and no normaliser is supported"
        )


def _byte_alphabet() -> dict[str, int]:
    """Map tokenizer file characters to bytes. Visible Latin-1 maps to itself; other bytes are numbered from U+0100."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + index): byte for index, byte in enumerate(remapped)
    }


def _build_trie(tokens: dict[bytes, int]) -> tuple[pd.Index, np.ndarray]:
    """Return the trie's edges, keyed `node << 8 | byte` with edge n leading to node n + 1, and each node's token or -1."""
    edges, terminal_nodes = {}, {}
    for text, token in tokens.items():
        node = 0
        for byte in text:
            node = edges.setdefault(node << 8 | byte, len(edges) + 1)
        terminal_nodes[node] = token
    token_at = np.full(len(edges) + 1, -1)
    token_at[list(terminal_nodes)] = list(terminal_nodes.values())
    return pd.Index(list(edges)), token_at
