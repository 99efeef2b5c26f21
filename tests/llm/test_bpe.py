"""Test BPE encoding and decoding against the tokenizers library."""

import hashlib
import json
import random
import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from attrition.llm import queries
from attrition.llm.batches import flatten_bytes
from attrition.llm.bpe import decode, encode
from attrition.llm.speculation import (
    encode_bytes,
    find_mistokenized_words,
    tokenize_greedy,
)
from attrition.llm.vocabulary import load_vocabulary
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    to_multiset,
    make_random_text,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    "'",
    "s",
    "re",
    "ll",
    "S",
    " ",
    "  ",
    "\n",
    "　",
    "\x85",
    "é",
    "1",
    "٣",
    "!",
    "=" * 30,
    "a",
    "<|endoftext|>",
]


def encode_texts(vocabulary, texts, **options):
    ids, offsets = encode_bytes(
        vocabulary, *flatten_bytes(pa.array(texts, pa.string())), **options
    )
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def encode_with_reference(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=12
        ).map("".join),
        max_size=8,
    )
)
def test_encoding_matches_reference_regardless_of_adjacent_texts(
    vocabulary, tokenizer, texts
):
    assert encode_texts(vocabulary, texts) == encode_with_reference(tokenizer, texts)


def test_encoding_matches_reference_across_unicode_planes(vocabulary, tokenizer):
    code_points = [
        code_point
        for code_point in [*range(0x3100), *range(0x3100, sys.maxunicode, 97)]
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        f"a{chr(code_point)}s 1{chr(code_point)}'s {chr(code_point)}b"
        for code_point in code_points
    ]
    assert encode_texts(vocabulary, texts) == encode_with_reference(tokenizer, texts)


def test_encodes_very_long_words(vocabulary, tokenizer):
    texts = [
        "a" * 100_001,
        "".join(random.Random(1).choices("etaoin", k=50_000)),
        " " * 5000 + "x",
        "-" * 777,
    ]
    assert encode_texts(vocabulary, texts) == encode_with_reference(tokenizer, texts)


def test_verification_flags_exactly_the_mistokenized_words(vocabulary, tokenizer):
    words = [f" {word.strip('.')}" for word in make_random_text(1, 3000).split()] + [
        " the",
        " information",
        "aaaaaaa",
    ]
    data, offsets = flatten_bytes(pa.array(words))
    tokens = tokenize_greedy(vocabulary, data, offsets)
    greedy_ids = [
        [token for token in tokens[start:end] if token >= 0]
        for start, end in pairwise(offsets)
    ]
    mismatched_indices = [
        i
        for i, ids in enumerate(encode_with_reference(tokenizer, words))
        if ids != greedy_ids[i]
    ]
    assert (
        find_mistokenized_words(vocabulary, tokens, offsets).tolist()
        == mismatched_indices
    )
    assert 0 < len(mismatched_indices) < len(words)


def test_special_tokens_can_be_encoded_as_plain_text(vocabulary, tokenizer):
    literal_tokenizer = Tokenizer.from_str(tokenizer.to_str())
    literal_tokenizer.encode_special_tokens = True
    texts = ["a <|endoftext|> b"]
    assert (
        encode_texts(vocabulary, texts, specials_as_text=True)
        == encode_with_reference(literal_tokenizer, texts)
        != encode_with_reference(tokenizer, texts)
    )


def test_does_not_emit_tokens_unreachable_by_merges(tokenizer, tmp_path):
    config = json.loads(tokenizer.to_str())
    base_vocab = {
        text: token
        for text, token in config["model"]["vocab"].items()
        if len(text) == 1
    }
    config["model"] |= {
        "vocab": base_vocab | {"ab": 256, "bc": 257, "abc": 258},
        "merges": ["a b", "b c", "a bc"],
    }
    path = tmp_path / "small.json"
    path.write_text(json.dumps(config | {"added_tokens": []}))
    texts = ["abc", "abcabc bc"]
    assert encode_texts(load_vocabulary(str(path)), texts) == encode_with_reference(
        Tokenizer.from_file(str(path)), texts
    )


def test_rejects_unsupported_tokenizer(tokenizer, tmp_path):
    path = tmp_path / "lower.json"
    path.write_text(
        json.dumps(
            json.loads(tokenizer.to_str()) | {"normalizer": {"type": "Lowercase"}}
        )
    )
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(str(path))


@pytest.mark.parametrize("packed", [False, True])
def test_round_trips_edge_case_rows(
    awkward, awkward_rows, vocabulary, tokenizer, packed
):
    docs_df = with_conflicting_columns(awkward).selectExpr(
        "*", "1 AS Token_Ids", "2 AS decoded"
    )
    result_df = decode(encode(docs_df, vocabulary, packed=packed), vocabulary)
    assert result_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "token_ids",
        "decoded",
    ]
    rows = result_df.collect()
    assert to_multiset((row.doc_id, row.decoded) for row in rows) == to_multiset(
        (doc_id, text or "") for doc_id, text in awkward_rows
    )
    ids = [
        np.frombuffer(row.token_ids, "<u4").tolist() if packed else row.token_ids
        for row in rows
    ]
    assert ids == encode_with_reference(tokenizer, [row.text for row in rows])


def test_decoding_invalid_sequences_matches_reference(frame, vocabulary, tokenizer):
    rng = random.Random(2)
    sequences = [rng.choices([*range(94, 256), 50256, 60000], k=6) for _ in range(300)]
    tokens_df = frame(
        "token_ids ARRAY<INT>",
        [(ids,) for ids in [*sequences, None, [], [None, -1, 64]]],
    )
    for skip_specials in (False, True):
        actual = [
            row.decoded
            for row in decode(
                tokens_df, vocabulary, skip_specials=skip_specials
            ).collect()
        ]
        assert actual == [
            *tokenizer.decode_batch(sequences, skip_special_tokens=skip_specials),
            "",
            "",
            "a",
        ]


def test_handles_empty_input(frame, vocabulary):
    assert (
        decode(encode(frame(DOCUMENT_SCHEMA, []), vocabulary), vocabulary).collect()
        == []
    )


def test_token_round_trip_query_matches_reference(
    spark, tiny_dir, given_rows, tokenizer
):
    expected = [
        (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(data).hexdigest()
                for data in (np.array(ids, "<u4"), text.encode())
            ),
        )
        for (doc_id, text), ids in zip(
            given_rows,
            encode_with_reference(tokenizer, [text for _, text in given_rows]),
        )
    ]
    assert to_multiset(
        queries.token_round_trip(spark, tiny_dir).collect()
    ) == to_multiset(expected)
