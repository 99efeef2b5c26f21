"""Test the block-wise separator scan against a sequential read of each token file."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from attrition.llm.token_files import TokenFiles
from tests.llm.corpus import DOCUMENT_SCHEMA, to_multiset, with_conflicting_columns

TOKEN_FILES = {
    "plain.bin": [5, 6, 9, 7, 9],
    "empty documents.bin": [9, 9, 1, 9, 9],
    "open.bin": [1, 9, 2, 3, 4, 5, 6],
    "long.bin": [1] * 23 + [9] + [2] * 8 + [9],
    "no separator.bin": [9 << 8] * 7,
    "nothing.bin": [],
}


def brute_force_document_spans(filename, token_ids):
    start = doc_index = 0
    for position, token in enumerate(token_ids):
        if token == 9:
            yield filename, doc_index, start, position - start, True
            start, doc_index = position + 1, doc_index + 1
    if start < len(token_ids):
        yield filename, doc_index, start, len(token_ids) - start, False


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 4), (">u4", 5), ("<u4", 1000)]
)
def test_counts_tokens_across_block_boundaries(
    spark, tmp_path, as_if_large, dtype, block_tokens
):
    for filename, token_ids in TOKEN_FILES.items():
        # The trailing byte simulates a truncated write.
        (tmp_path / filename).write_bytes(
            np.array(token_ids, dtype).tobytes() + b"\x09"
        )
    (tmp_path / "no bytes.bin").touch()
    rows = (
        TokenFiles(9, dtype, block_tokens).count_tokens(spark, str(tmp_path)).collect()
    )
    actual = [(path.rpartition("/")[2], *rest) for path, *rest in rows]
    assert to_multiset(actual) == to_multiset(
        row
        for filename, token_ids in TOKEN_FILES.items()
        for row in brute_force_document_spans(filename, token_ids)
    )


def test_edge_case_rows_round_trip(
    spark, awkward, awkward_rows, vocabulary, tokenizer, tmp_path
):
    reference_tokenizer = Tokenizer.from_str(tokenizer.to_str())
    reference_tokenizer.encode_special_tokens = True
    token_files = TokenFiles(block_tokens=10_000)
    output_dir = str(tmp_path / "my tokens")
    written_df = token_files.write(
        with_conflicting_columns(awkward), vocabulary, output_dir
    )
    counts_df = token_files.count_tokens(spark, output_dir).join(
        written_df, ["path", "document"], "full"
    )
    expected = [
        (doc_id, len(reference_tokenizer.encode(text or "").ids), True)
        for doc_id, text in awkward_rows
    ]
    assert to_multiset(
        counts_df.select("doc_id", "n_tokens", "terminated").collect()
    ) == to_multiset(expected)
    with pytest.raises(FileExistsError):
        token_files.write(awkward, vocabulary, output_dir)


def test_handles_empty_table(spark, frame, vocabulary, tmp_path):
    assert (
        TokenFiles()
        .write(frame(DOCUMENT_SCHEMA, []), vocabulary, str(tmp_path / "tokens"))
        .collect()
        == []
    )
    assert TokenFiles().count_tokens(spark, str(tmp_path / "tokens")).collect() == []


def test_rejects_token_ids_that_overflow_dtype(awkward, vocabulary, tmp_path):
    with pytest.raises(ValueError, match="do not fit"):
        TokenFiles(0, "u1").write(awkward, vocabulary, str(tmp_path))
