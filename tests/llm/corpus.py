"""Synthetic documents for testing the corpus operators."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING"

# Names that collide with the operators' internal columns, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "row",
    "root",
    "span",
    "cuts",
    "work",
    "block",
    "start",
    "length",
    "score",
    "text_hash",
    "c0",
    "a.b",
    "x y",
)


def make_random_text(seed: int, num_words: int) -> str:
    """Generate sentences of random letters. Different seeds produce unrelated text."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("abcdefghéß", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )
    return " ".join(
        word + "." * (position % 9 == 0 or position == num_words)
        for position, word in enumerate(words, 1)
    )


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return documents covering nulls, empty and very long texts, duplicate texts, IDs and rows, and repeated passages."""
    passage = make_random_text(0, 63)
    long_text = make_random_text(1, 50_000)
    return [
        (1, None),
        (2, ""),
        (3, " \n\t "),
        (4, "One"),
        (5, f"{make_random_text(2, 40)}\n{passage}\n{make_random_text(3, 20)}"),
        (6, f"{passage} {make_random_text(4, 30)}"),
        (7, long_text),
        (8, long_text[:90_000] + " edited " + long_text[90_010:]),
        (9, make_random_text(5, 70)),
        (9, make_random_text(5, 70)),
        (9, make_random_text(6, 70)),
        (10, make_random_text(5, 70)),
        (None, make_random_text(7, 70)),
        (None, passage),
        (None, None),
        (11, make_random_text(7, 70)),
        (
            -12,
            f"{make_random_text(8, 45)} {make_random_text(9, 9)} {make_random_text(8, 45)}",
        ),
        (2**62, "a" * 3000),
        (13, "ab" * 700 + "a" * 60),
        (14, "It's  they'll\r\nSHE'S <|endoftext|> 中文。句子！😀  x\x00y 12٣ " * 8),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def to_multiset(rows: Iterable) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(
        tuple(bytes(value) if isinstance(value, bytearray) else value for value in row)
        for row in rows
    )
