"""Byte-level BPE encoding and decoding of a column. Neither requires a shuffle.

Token ids are stored as `ARRAY<INT>` or packed into a `BINARY` of little-endian unsigned integers.
The packed format is what trainers read and is several times cheaper to transfer.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from attrition.llm.arrays import lengths_to_offsets
from attrition.llm.batches import (
    to_binary_array,
    flatten_bytes,
    broadcast_model,
    with_arrow_columns,
)
from attrition.llm.speculation import encode_bytes
from attrition.llm.vocabulary import Vocabulary

PACKED_ID = np.dtype("<u4")


def encode(
    documents_df: DataFrame,
    vocabulary: Vocabulary,
    *,
    packed: bool = False,
    specials_as_text: bool = False,
) -> DataFrame:
    """Tokenize `text` into `token_ids`, matching the tokenizers library with no special tokens added.

    A special token that appears in the text is encoded as its id, unless `specials_as_text` is set. Null
    and empty texts produce no ids, and long texts are not truncated. All rows, including duplicates,
    and all other columns are preserved; an existing `token_ids` column is replaced.
    """
    broadcast_vocab = broadcast_model(documents_df.sparkSession, vocabulary)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = encode_bytes(
            broadcast_vocab.value, *flatten_bytes(texts), specials_as_text
        )
        return [
            (
                to_binary_array(ids.astype(PACKED_ID), offsets)
                if packed
                else pa.ListArray.from_arrays(offsets, ids)
            )
        ]

    return with_arrow_columns(
        documents_df,
        "text",
        f"token_ids {'BINARY' if packed else 'ARRAY<INT>'}",
        encode_batch,
    )


def decode(
    encoded_df: DataFrame, vocabulary: Vocabulary, *, skip_specials: bool = False
) -> DataFrame:
    """Decode `token_ids`, in packed or array format, into a `decoded` text column.

    Null and unknown ids are skipped, and a null list decodes to an empty string. Invalid UTF-8, such as
    at the end of a truncated sequence, becomes U+FFFD. An existing `decoded` column is replaced.
    """
    broadcast_tokens = broadcast_model(encoded_df.sparkSession, vocabulary.spellings)
    skipped_ids = list(vocabulary.specials.values()) if skip_specials else []

    def decode_batch(token_ids: pa.Array) -> list[list[str]]:
        ids, offsets = _flatten_token_ids(token_ids)
        skip_mask = (
            (ids < 0) | (ids >= len(broadcast_tokens.value)) | np.isin(ids, skipped_ids)
        )
        data, byte_offsets = flatten_bytes(
            broadcast_tokens.value.take(pa.array(ids, mask=skip_mask))
        )
        return [
            [
                text.decode(errors="replace")
                for text in to_binary_array(data, byte_offsets[offsets]).to_pylist()
            ]
        ]

    return with_arrow_columns(encoded_df, "token_ids", "decoded STRING", decode_batch)


def _flatten_token_ids(token_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if pa.types.is_list(token_ids.type):
        lengths = pc.list_value_length(token_ids).fill_null(0).to_numpy()
        return token_ids.flatten().fill_null(-1).to_numpy(), lengths_to_offsets(lengths)
    data, offsets = flatten_bytes(token_ids)
    if (offsets % PACKED_ID.itemsize).any():
        raise ValueError(f"Packed ids must be {PACKED_ID.itemsize} bytes each")
    return data.view(PACKED_ID), offsets // PACKED_ID.itemsize
