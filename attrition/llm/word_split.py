r"""Pre-tokenization for byte-level BPE: splits text into words before merges are applied.

This is a vectorized equivalent, over a batch of texts, of matching
`'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+`.
"""

import sys

import numpy as np
from tokenizers import Regex
from tokenizers.normalizers import Replace

from attrition.llm.arrays import ranges

OTHER, LETTER, NUMBER, SPACE = range(4)

# Suffixes that can follow the apostrophe in an English contraction.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class, using the tokenizers library's Unicode version."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = (
        code_points[(code_points < 0xD800) | (code_points > 0xDFFF)]
        .tobytes()
        .decode("utf-32-le")
    )
    class_table = np.full(len(code_points), OTHER, np.uint8)
    for char_class, negated_pattern in (
        (LETTER, r"\P{L}+"),
        (NUMBER, r"\P{N}+"),
        (SPACE, r"\S+"),
    ):
        class_chars = Replace(Regex(negated_pattern), "").normalize_str(characters)
        class_table[np.frombuffer(class_chars.encode("utf-32-le"), "<u4")] = char_class
    return class_table


def find_word_starts(
    data: np.ndarray, text_offsets: np.ndarray, class_table: np.ndarray
) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a word. `text_offsets` holds the boundaries of the texts."""
    padded = np.concatenate((data, np.zeros(3, np.uint8)))
    byte_classes = _byte_classes(padded, class_table)[: len(data)]
    is_boundary = np.zeros(len(padded), bool)
    is_boundary[text_offsets] = True
    is_word_start = is_boundary.copy()
    is_word_start[1 : len(data)] |= byte_classes[1:] != byte_classes[:-1]

    # Split off the last whitespace character before a word. An ASCII space becomes the word's prefix;
    # any other whitespace character becomes a separate word.
    is_whitespace = byte_classes == SPACE
    run_ends = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1 : len(data)]
    )
    is_ascii_space = data[run_ends] == ord(" ")
    is_word_start[run_ends[is_ascii_space] + 1] = False
    is_word_start[run_ends[is_ascii_space]] = True
    is_word_start[_character_starts(data, run_ends[~is_ascii_space])] = True

    apostrophes = np.flatnonzero(is_word_start & (padded == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (padded[matches + offset] == letter) & ~is_boundary[matches + offset]
            ]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True
    return is_word_start[: len(data)]


def _byte_classes(data: np.ndarray, class_table: np.ndarray) -> np.ndarray:
    """Map each byte to the class of the UTF-8 character it belongs to."""
    byte_classes = np.frombuffer(
        bytearray(data).translate(class_table[:256].tobytes()), np.uint8
    )
    lead_positions = np.flatnonzero(data >= 0xC0)
    lead_bytes = data[lead_positions].astype(np.int32)
    widths = 2 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)
    code_points = lead_bytes & (0x7F >> widths)
    for offset in (1, 2, 3):
        code_points = np.where(
            offset < widths,
            code_points << 6 | data[lead_positions + offset] & 0x3F,
            code_points,
        )
    byte_classes[ranges(lead_positions, widths)] = np.repeat(
        class_table.take(code_points, mode="clip"), widths
    )
    return byte_classes


def _character_starts(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    for _ in range(3):
        positions = positions - (data[positions] & 0xC0 == 0x80)
    return positions
