"""Exact substring deduplication across documents, using suffix arrays over shards of the corpus.

1. Documents are hash-partitioned into blocks once. Each block emits its anchors (see `anchors`).
2. Passages whose anchors occur in several documents are shuffled by those anchors' `home` key. This
   co-locates all copies of a substring and avoids shuffling text that cannot be duplicated.
3. Homes are batched into shards. Equal substrings are adjacent in a shard's suffix array, and every
   occurrence outside the smallest `doc_id` is emitted as a match.
4. The matches are shuffled back to their blocks and removed from the text.

To limit skew, the copies of a very frequent passage are spread over several shards. Each shard emits
the substrings it would keep as candidate matches, which are then resolved across shards.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from attrition.llm import anchors
from attrition.llm.arrays import lengths_to_offsets, ranges, run_lengths, run_starts
from attrition.llm.batches import (
    BatchSchema,
    to_binary_array,
    slice_batches,
    to_bytes_list,
    flatten_bytes,
)
from attrition.llm.spans import SPANS_ARROW_TYPE, cut_out, merge_spans
from attrition.llm.suffix_array import equal_prefix_runs, build_suffix_array

# Each bucket receives roughly this many blocks' worth of anchors.
BLOCKS_PER_BUCKET = 4

# Cap the passage size so that a long text is split even if all its windows share a home (e.g. one repeated letter).
MAX_PASSAGE_WINDOWS = 8 * anchors.TILE_BYTES

# Positions are relative to the start of the block. A block emits identical passages as one row with all their positions.
# A match with a non-null `string` is only a candidate.
_INT64_LIST = pa.list_(pa.int64())
_PASSAGES_SCHEMA = BatchSchema(
    home="int64",
    block="int32",
    passage="binary",
    doc_ids=_INT64_LIST,
    starts=_INT64_LIST,
)
_MATCHES_SCHEMA = BatchSchema(
    block="int32", starts=_INT64_LIST, length="int64", doc_id="int64", string="binary"
)
_DEDUPLICATED_SCHEMA = BatchSchema(
    doc_id="int64",
    n_bytes="int64",
    spans=SPANS_ARROW_TYPE,
    kept="binary",
    copies="int64",
)


@dataclass(frozen=True)
class SuffixArrayDedup:
    """Removes every byte covered by a `length`-byte substring that also occurs in a document with a smaller id.

    The other settings only affect performance, never the result: `block_bytes` is the text size per
    block, `shard_bytes` is the passage size per suffix array, and a passage with more than `crowd`
    copies is spread over several shards.
    """

    length: int = 50
    block_bytes: int = 4 << 20
    shard_bytes: int = 2 << 20
    crowd: int = 1024

    def __post_init__(self):
        if self.length < 8:
            raise ValueError("Repeated strings must be at least 8 bytes long")

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `n_bytes`, the `spans` removed from its UTF-8 `text`, and the `kept` bytes.

        Substrings never cross document boundaries and are matched against the original input. `kept`
        is binary because a span may split a multi-byte character. Null text is treated as empty. Rows
        with the same id are not deduplicated against each other, so duplicate rows are preserved. A row
        with a null id is returned intact and does not affect other rows. Other columns are ignored.
        """
        texts = documents.select(
            col("doc_id").cast("bigint"),
            coalesce(col("text").cast("binary"), lit(b"")).alias("text"),
        )
        total_bytes = texts.agg(F.sum(F.length("text") + 8)).first()[0] or 0
        num_blocks = total_bytes // self.block_bytes + 1
        num_buckets = num_blocks // BLOCKS_PER_BUCKET + 1

        # All three passes below reuse this shuffle.
        with_block = texts.withColumn(
            "block", pmod(xxhash64("doc_id", "text"), num_blocks).cast("int")
        )
        distinct_docs = (
            with_block.repartition("block")
            .groupBy("block", "doc_id", "text")
            .agg(count("*").alias("copies"))
        )
        blocks = distinct_docs.groupBy("block")

        occurrences = blocks.applyInArrow(
            lambda block: self._sightings(block, num_buckets),
            anchors.OCCURRENCES_SCHEMA.schema,
        )
        shared_anchors = occurrences.groupBy("bucket").applyInArrow(
            lambda bucket: anchors.find_shared_anchors(bucket, self.crowd),
            anchors.SHARED_ANCHORS_SCHEMA.schema,
        )
        passages = blocks.cogroup(shared_anchors.groupBy("block")).applyInArrow(
            lambda block, block_anchors: self._passages(
                block, block_anchors, num_buckets
            ),
            _PASSAGES_SCHEMA.schema,
        )
        matches = (
            passages.repartition("home")
            .sortWithinPartitions("home")
            .mapInArrow(self._mark, _MATCHES_SCHEMA.schema)
        )
        deduplicated = blocks.cogroup(
            _resolve_candidate_matches(matches).groupBy("block")
        ).applyInArrow(_cut, _DEDUPLICATED_SCHEMA.schema)
        return deduplicated.withColumn(
            "copies", explode(sequence(lit(1), "copies"))
        ).drop("copies")

    def _sightings(self, block: pa.Table, num_buckets: int) -> pa.Table:
        data, offsets = flatten_bytes(_sort_block(block).drop_null()["text"])
        runs = anchors.compute_anchor_runs(data, offsets, self.length, num_buckets)
        return anchors.collect_anchor_occurrences(
            block["block"][0].as_py(), runs, offsets
        )

    def _passages(
        self, block: pa.Table, shared_anchors: pa.Table, num_buckets: int
    ) -> pa.Table:
        """Extract the maximal spans of each document whose windows all have the same home."""
        block = _sort_block(block).drop_null()
        data, offsets = flatten_bytes(block["text"])
        runs = anchors.compute_anchor_runs(data, offsets, self.length, num_buckets)
        homes = anchors.lookup_home_tiles(runs.anchors, shared_anchors)
        sections = (runs.starts - offsets[runs.documents]) // MAX_PASSAGE_WINDOWS
        first_runs = run_starts(runs.documents, sections, homes)
        last_runs = first_runs + run_lengths(first_runs, len(homes)) - 1
        first_runs, last_runs = (
            first_runs[homes[first_runs] >= 0],
            last_runs[homes[first_runs] >= 0],
        )
        starts = runs.starts[first_runs]
        ends = runs.starts[last_runs] + runs.counts[last_runs] + self.length - 1
        passages = pa.array(
            [data[start:end].tobytes() for start, end in zip(starts, ends)], pa.binary()
        )
        source_columns = {
            name: block[name].take(runs.documents[first_runs])
            for name in ("doc_id", "block")
        }
        passage_table = pa.table(
            {
                "home": homes[first_runs],
                "passage": passages,
                "start": starts,
                **source_columns,
            }
        )
        grouped = passage_table.group_by(
            ["home", "block", "passage"], use_threads=False
        )
        return grouped.aggregate(
            [("doc_id", "list"), ("start", "list")]
        ).rename_columns(_PASSAGES_SCHEMA.schema.names)

    def _mark(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _align_batches_by_home(
            slice_batches(map(_with_total_bytes, batches), "volume", self.shard_bytes)
        ):
            yield from self._mark_shard(shard)

    def _mark_shard(self, shard: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        copy_counts = shard["starts"].value_lengths().to_numpy()
        encoded = shard["passage"].dictionary_encode()
        homes, blocks, passage_ids = (
            np.repeat(column, copy_counts)
            for column in (shard["home"], shard["block"], encoded.indices)
        )
        doc_ids, starts = (
            shard[name].flatten().to_numpy() for name in ("doc_ids", "starts")
        )
        data, offsets = flatten_bytes(encoded.dictionary)
        passage_doc_ids = np.full(len(offsets) - 1, doc_ids.max())
        np.minimum.at(passage_doc_ids, passage_ids, doc_ids)
        substring_ids, min_doc_ids = index_distinct_substrings(
            data, offsets, passage_doc_ids, self.length
        )

        window_counts = np.diff(offsets)[passage_ids] - self.length + 1
        rows = np.repeat(np.arange(len(passage_ids)), window_counts)
        windows = ranges(offsets[passage_ids], window_counts)
        positions = ranges(starts, window_counts)
        substring_ids = substring_ids[windows]
        is_duplicate = min_doc_ids[substring_ids] < doc_ids[rows]

        runs = run_starts(rows, is_duplicate)
        lengths = run_lengths(runs, len(rows))[is_duplicate[runs]] + self.length - 1
        runs = runs[is_duplicate[runs]]
        match_starts = pa.ListArray.from_arrays(
            np.arange(len(runs) + 1), positions[runs]
        )
        nulls = pa.nulls(len(runs))
        yield _MATCHES_SCHEMA.batch(
            blocks[rows[runs]], match_starts, lengths, nulls, nulls
        )

        candidates = np.flatnonzero(
            ~is_duplicate & (homes & anchors.MULTI_TILE_HOME > 0)[rows]
        )
        candidates = candidates[
            np.lexsort((blocks[rows[candidates]], substring_ids[candidates]))
        ]
        runs = run_starts(substring_ids[candidates], blocks[rows[candidates]])
        candidate_starts = pa.ListArray.from_arrays(
            np.append(runs, len(candidates)), positions[candidates]
        )
        first_candidates = candidates[runs]
        lengths = np.full(len(first_candidates), self.length)
        substrings = to_binary_array(
            sliding_window_view(data, self.length)[windows[first_candidates]].ravel(),
            lengths_to_offsets(lengths),
        )
        yield _MATCHES_SCHEMA.batch(
            blocks[rows[first_candidates]],
            candidate_starts,
            lengths,
            doc_ids[rows[first_candidates]],
            substrings,
        )


def index_distinct_substrings(
    data: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the id of the `length`-byte substring at each passage position, and each substring's smallest doc id."""
    passage_at = np.repeat(np.arange(len(doc_ids), dtype=np.int32), np.diff(offsets))
    passage_at[ranges(offsets[1:] - length + 1, np.full(len(doc_ids), length - 1))] = -1
    suffixes = build_suffix_array(data)
    passage_ids = passage_at[suffixes]
    suffixes = suffixes[passage_ids >= 0]
    passage_ids = passage_ids[passage_ids >= 0]
    runs = equal_prefix_runs(data, suffixes, length)
    substring_ids = np.zeros(len(data), np.int32)
    substring_ids[suffixes] = np.repeat(
        np.arange(len(runs)), run_lengths(runs, len(suffixes))
    )
    return substring_ids, np.minimum.reduceat(doc_ids[passage_ids], runs)


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block into the canonical order that byte positions refer to, with null ids last."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _with_total_bytes(passages: pa.RecordBatch) -> pa.RecordBatch:
    """Add a `volume` column with the total size in bytes of all copies of each passage."""
    copy_counts = passages["starts"].value_lengths().cast(pa.int64())
    return passages.append_column(
        "volume", pc.multiply(pc.binary_length(passages["passage"]), copy_counts)
    )


def _align_batches_by_home(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch passages sorted by home so that no home is split across batches."""
    pending = []
    for batch in batches:
        last_home_start = run_starts(batch["home"].to_numpy())[-1]
        if last_home_start or pending and pending[0]["home"][0] != batch["home"][0]:
            yield pa.concat_batches([*pending, batch.slice(0, last_home_start)])
            pending = []
        pending.append(batch.slice(last_home_start))
    if pending:
        yield pa.concat_batches(pending)


def _resolve_candidate_matches(matches: DataFrame) -> DataFrame:
    """Keep all confirmed matches, plus the candidates that another shard found in a document with a smaller id."""
    is_confirmed = col("string").isNull()
    substring_window = Window.partitionBy(
        "string", when(is_confirmed, xxhash64("block", "starts"))
    )
    with_earliest = matches.withColumn(
        "earliest", F.min("doc_id").over(substring_window)
    )
    return with_earliest.filter(
        is_confirmed | (col("doc_id") > col("earliest"))
    ).select("block", "starts", "length")


def _cut(block: pa.Table, matches: pa.Table) -> pa.Table:
    block, (match_starts, lengths) = _sort_block(block), (
        matches[name].combine_chunks() for name in ("starts", "length")
    )
    texts = to_bytes_list(block["text"])
    offsets = flatten_bytes(block["text"])[1]
    starts = match_starts.flatten().to_numpy()
    lengths = np.repeat(lengths, match_starts.value_lengths())
    order = np.argsort(starts)
    starts, ends = starts[order], (starts + lengths)[order]
    spans = []
    for doc_offset, (lo, hi) in zip(
        offsets, pairwise(np.searchsorted(starts, offsets))
    ):
        merged = (
            merge_spans(starts[lo:hi] - doc_offset, ends[lo:hi] - doc_offset)
            if hi > lo
            else ()
        )
        spans.append(list(zip(*merged)))
    deduplicated_texts = list(map(cut_out, texts, spans))
    return _DEDUPLICATED_SCHEMA.table(
        block["doc_id"].combine_chunks(),
        np.diff(offsets),
        spans,
        deduplicated_texts,
        block["copies"].to_numpy(),
    )
