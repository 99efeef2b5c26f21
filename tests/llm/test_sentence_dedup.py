"""Test sentence span deduplication against a brute-force dictionary of all spans."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from attrition.llm import queries
from attrition.llm.batches import flatten_bytes
from attrition.llm.sentence_dedup import SentenceSpanDedup, split_sentences
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    to_multiset,
    make_random_text,
    with_conflicting_columns,
)

SENTENCE_PATTERN = re.compile(
    r"""(\S.*?(?:(?<=[.!?])["')\]]?(?=\s)|(?<=[。！？])|(?=\s*\n|\s*\Z)))\s*""",
    re.ASCII,
)


def iter_sentence_spans(sentences, dedup):
    for start in range(len(sentences)):
        for stop in range(start + 1, len(sentences) + 1):
            span = tuple(
                b" ".join(sentence[1].encode().lower().split())
                for sentence in sentences[start:stop]
            )
            size = sum(map(len, span))
            is_full = len(span) >= dedup.sentences
            if size >= (dedup.min_bytes if is_full else dedup.long_bytes):
                yield span, range(start, stop)
                if is_full:
                    break


def brute_force_dedup(rows, dedup=SentenceSpanDedup()):
    yield from (row for row in rows if None in row)
    first_doc_ids = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        sentences, seen, removed = list(SENTENCE_PATTERN.finditer(text)), set(), set()
        for span, indices in iter_sentence_spans(sentences, dedup):
            if first_doc_ids.setdefault(span, doc_id) < doc_id or span in seen:
                removed.update(indices)
            seen.add(span)
        prefix = text[: sentences[0].start()] if sentences else text
        yield doc_id, prefix + "".join(
            sentence[0]
            for index, sentence in enumerate(sentences)
            if index not in removed
        )


@pytest.fixture
def cut(frame):
    def deduplicate_texts(*texts):
        return [
            row.text
            for row in sorted(
                SentenceSpanDedup()
                .apply(frame(DOCUMENT_SCHEMA, enumerate(texts)))
                .collect()
            )
        ]

    return deduplicate_texts


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text('aé .!")\n\t。', max_size=12), max_size=4))
def test_sentences_are_split_within_each_text(texts):
    data, offsets = flatten_bytes(pa.array(texts, pa.string()))
    actual = [
        data[start:end].tobytes().decode()
        for start, end in zip(*split_sentences(data, offsets))
    ]
    assert actual == [
        sentence for text in texts for sentence in SENTENCE_PATTERN.findall(text)
    ]


def test_removes_duplicate_spans_of_three_sentences_but_not_two(cut):
    first = "The first of them is here."
    second = "Is this the second one?"
    third = 'He said "and now the third."'
    original = f"Intro. {first} {second} {third}"
    partial_duplicate = f"{first} {second} Something else."
    assert cut(
        original, f"Start.\n{first}\n{second}  {third} End.", partial_duplicate
    ) == [original, "Start.\nEnd.", partial_duplicate]


def test_matching_ignores_whitespace_and_case(cut):
    passage = make_random_text(1, 54)
    assert cut(passage, passage.replace(" ", " \t").replace("a", "A")) == [passage, ""]


def test_keeps_duplicate_spans_below_min_bytes(cut):
    texts = [
        f"{make_random_text(seed, 9)} Yes. No. Why? {make_random_text(seed + 5, 9)}"
        for seed in (1, 2)
    ]
    assert cut(*texts) == texts


def test_removes_long_duplicate_passage_without_punctuation(cut):
    passage = make_random_text(1, 55).replace(".", "")
    assert cut(passage, f"Mine.\n{passage}\nMine too.", passage) == [
        passage,
        "Mine.\nMine too.",
        "",
    ]


@pytest.mark.parametrize(
    "dedup",
    [SentenceSpanDedup(), SentenceSpanDedup(1, 0), SentenceSpanDedup(5, 400, 60)],
)
def test_edge_case_rows_match_brute_force(awkward, awkward_rows, as_if_large, dedup):
    rows = dedup.apply(
        with_conflicting_columns(awkward).selectExpr("*", "0 AS removed")
    ).collect()
    assert to_multiset((row.doc_id, row.text) for row in rows) == to_multiset(
        brute_force_dedup(awkward_rows, dedup)
    )
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, ""), (2, "")]])
def test_handles_tables_without_sentences(frame, rows):
    assert sorted(
        SentenceSpanDedup().apply(frame(DOCUMENT_SCHEMA, rows)).collect()
    ) == [(*row, []) for row in rows]


def test_query_matches_brute_force(spark, tiny_dir, given_rows):
    rows = queries.repeated_sentences_removed(spark, tiny_dir).collect()
    original_texts = dict(given_rows)
    assert to_multiset((row.doc_id, row.text) for row in rows) == to_multiset(
        brute_force_dedup(given_rows)
    )
    assert all(
        row.n_removed
        == len(original_texts[row.doc_id].encode()) - len(row.text.encode())
        for row in rows
    )
