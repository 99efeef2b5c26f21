"""Near-duplicate detection using SimHash fingerprints and BK-tree search.

Fingerprints within Hamming distance d differ in at most d of any set of disjoint bit blocks. Each
combination of matching blocks defines a table, whose fingerprints are hash-partitioned into shards
by those bits. A BK-tree is built per shard, joined to the shard's fingerprints and queried with them.
An oversized shard is split into cells on the bits that divide it most evenly, and a cell searches only
the trees of cells within distance d. Tasks return only a spanning forest of the edges they find.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from attrition.llm.batches import BatchSchema, to_bytes_list, with_arrow_columns
from attrition.llm.bk_tree import BKTree
from attrition.llm.components import (
    connected_components,
    merge_component_labels,
    relabel,
)
from attrition.llm.rows import ROW_KEY, with_row_key
from attrition.operators.records import skew_aware_join, union_by_name
from attrition.runtime import broadcast_if_small, materialize

# Use more blocks, and so longer table keys, once more than this many fingerprints would share a key by chance.
MAX_RANDOM_COLLISIONS = 256

_TEXT_CHUNK_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)
_QUERY_BATCH_SIZE = 256
_NODE_BYTES = 12
_EDGES_SCHEMA = BatchSchema(a="int64", b="int64")


@dataclass(frozen=True)
class SimHashDedup:
    """Treats documents as near-duplicates if their fingerprints differ in at most `max_distance` bits.

    Text is split on ASCII whitespace, and ASCII letters are lowercased. Each shingle of
    `shingle_words` words is hashed with XXH64 using `seed`, and a fingerprint bit is set if it is set
    in more than half of the hashes. A shorter text forms a single shingle; a null text or one with no
    words has fingerprint 0. `tree_size` is the approximate maximum number of fingerprints per BK-tree
    and does not affect the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    tree_size: int = 1024

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 <= self.max_distance < 64:
            raise ValueError(
                "A shingle needs a word, and the distance must be from 0 to 63"
            )

    def components(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `fingerprint` (as a signed integer) and `component_id` for each input row.

        `component_id` is the smallest `doc_id` in the row's connected component, and is null only if
        every id in the component is null. Duplicate rows are preserved. Other columns are ignored.
        """
        labeled_df = self._grouped(with_row_key(documents))
        component_ids_df = labeled_df.groupBy("root").agg(
            F.min("doc_id").alias("component_id")
        )
        return skew_aware_join(labeled_df, component_ids_df, ["root"]).select(
            "doc_id", "fingerprint", "component_id"
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Keep exactly one row per component, with all its columns, choosing the smallest `doc_id` (nulls last)."""
        keyed_df = with_row_key(documents)
        key_counts_df = (
            self._grouped(keyed_df)
            .groupBy("root", *ROW_KEY)
            .agg(count("*").alias("copies"))
        )
        min_key = F.min(struct(isnull("doc_id").alias("unnamed"), *ROW_KEY, "copies"))
        retained_keys_df = materialize(
            key_counts_df.groupBy("root").agg(min_key.alias("first")).select("first.*")
        )
        deduped_df = skew_aware_join(
            keyed_df, retained_keys_df.filter("copies = 1"), ROW_KEY, "left_semi"
        )
        duplicate_keys_df = retained_keys_df.filter("copies > 1")
        if not duplicate_keys_df.isEmpty():
            deduped_df = deduped_df.union(
                skew_aware_join(
                    keyed_df, duplicate_keys_df, ROW_KEY, "left_semi"
                ).dropDuplicates(ROW_KEY)
            )
        return deduped_df.select("row.*")

    def fingerprint(self, text: bytes) -> int:
        """Compute the SimHash fingerprint of a UTF-8 text."""
        bit_counts = np.zeros(64, np.int64)
        num_shingles = 0
        for shingles in self._shingles(text):
            hashes = np.fromiter(
                map(xxh64_intdigest, shingles, repeat(self.seed)), "<u8"
            )
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.int32)
            )
            num_shingles += len(hashes)
        return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])

    def links(self, fingerprints_df: DataFrame) -> DataFrame:
        """Return edges `(a, b)` between `fingerprint` values with the same connectivity as all near-duplicate pairs."""
        return (
            self.searches(fingerprints_df)
            .hint("rebalance")
            .mapInArrow(self._search, _EDGES_SCHEMA.schema)
        )

    def searches(self, fingerprints_df: DataFrame) -> DataFrame:
        """Pair bounded lists of `members` with a `tree` to query. Every near-duplicate pair is covered by some row."""
        distinct_df = materialize(fingerprints_df.select("fingerprint").distinct())
        num_fingerprints = distinct_df.count()
        masks = build_table_masks(self.max_distance, num_fingerprints)
        entries_df = distinct_df.select(
            "fingerprint", explode(self._shards(masks, num_fingerprints)).alias("shard")
        )
        shards_df = self._dealt(entries_df, ["shard"])
        cells_df = self._dealt(
            _with_cells(shards_df.filter("parts > 1")), ["shard", "cell_bits", "cell"]
        )
        members_df = union_by_name([shards_df.filter("parts = 1"), cells_df]).fillna(
            {"cell_bits": 0, "cell": 0}
        )

        tree_inputs_df = members_df.selectExpr(
            "shard", "cell AS tree_cell", "part AS tree_part", "members"
        )
        trees_df = with_arrow_columns(
            tree_inputs_df, "members", "tree BINARY", _build_trees, keep_source=False
        )
        trees_df = broadcast_if_small(
            trees_df, _NODE_BYTES * len(masks) * num_fingerprints
        )
        queries_df = members_df.withColumn(
            "tree_cell", explode(_cells_within_distance(self.max_distance))
        ).filter("cell <= tree_cell")
        pairs_df = queries_df.join(trees_df, ["shard", "tree_cell"]).filter(
            "cell < tree_cell OR part <= tree_part"
        )
        return pairs_df.select("members", "tree")

    def _dealt(self, entries_df: DataFrame, key_cols: list[str]) -> DataFrame:
        """Hash-partition each key's fingerprints into `parts` lists of `members`, each up to about `tree_size` long."""
        part_counts_df = entries_df.groupBy(*key_cols).agg(
            ceil(count("*") / self.tree_size).alias("parts")
        )
        joined_df = skew_aware_join(
            entries_df, part_counts_df.filter("parts > 1"), key_cols, "left"
        ).fillna({"parts": 1})
        part = pmod(xxhash64("fingerprint"), col("parts")).alias("part")
        return materialize(
            joined_df.groupBy(*key_cols, "parts", part).agg(
                collect_list("fingerprint").alias("members")
            )
        )

    def _grouped(self, keyed_df: DataFrame) -> DataFrame:
        """Return each row's key and fingerprint, with a `root` label identifying its connected component."""
        fingerprints_df = with_arrow_columns(
            keyed_df.select(*ROW_KEY, "row.text"),
            "text",
            "fingerprint BIGINT",
            lambda texts: [[self.fingerprint(text) for text in to_bytes_list(texts)]],
            keep_source=False,
        )
        fingerprints_df = materialize(fingerprints_df)
        roots_df = connected_components(self.links(fingerprints_df))
        return materialize(
            relabel(
                fingerprints_df.withColumn("root", col("fingerprint")), "root", roots_df
            )
        )

    def _shingles(self, text: bytes) -> Iterator[Iterable[bytes]]:
        """Yield the shingles of a text, one bounded chunk at a time."""
        words, has_shingles = [], False
        for chunk in _TEXT_CHUNK_PATTERN.finditer(text):
            words += chunk[0].lower().split()
            if len(words) >= self.shingle_words:
                yield map(
                    b" ".join,
                    zip(*(words[offset:] for offset in range(self.shingle_words))),
                )
                words, has_shingles = words[len(words) - self.shingle_words + 1 :], True
        if words and not has_shingles:
            yield [b" ".join(words)]

    def _shards(self, masks: list[int], num_fingerprints: int) -> Column:
        """Return a fingerprint's shard id in each table. Evenly distributed shards hold about half of `tree_size`."""
        shards_per_table = 2 * num_fingerprints // self.tree_size + 1
        keys = [xxhash64(col("fingerprint").bitwiseAND(mask)) for mask in masks]
        return array(
            *[
                pmod(key, shards_per_table) + table * shards_per_table
                for table, key in enumerate(keys)
            ]
        )

    def _search(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees = map(BKTree.from_bytes, batch["tree"].to_pylist())
            edges = [
                self._forest(members.values.to_numpy(), tree)
                for members, tree in zip(batch["members"], trees)
            ]
            if edges:
                yield _EDGES_SCHEMA.batch(*map(np.concatenate, zip(*edges)))

    def _forest(
        self, queries: np.ndarray, tree: BKTree
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a spanning forest of the matches, with edges from each fingerprint to its component's minimum."""
        nodes, node_ids = np.unique(
            np.append(queries, tree.fingerprints.view(np.int64)), return_inverse=True
        )
        labels = np.arange(len(nodes))
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            query_idx, match_idx = tree.search(
                queries[start : start + _QUERY_BATCH_SIZE], self.max_distance
            )
            labels = merge_component_labels(
                labels, node_ids[start + query_idx], node_ids[len(queries) + match_idx]
            )
        non_roots = np.flatnonzero(labels != np.arange(len(nodes)))
        return nodes[non_roots], nodes[labels[non_roots]]


def build_table_masks(max_distance: int, num_fingerprints: int) -> list[int]:
    """Build signed bit masks such that any two fingerprints within `max_distance` are equal under at least one."""
    num_blocks = max_distance + 1
    while (
        num_blocks < min(max_distance + 3, 64)
        and num_fingerprints >> 64 * (num_blocks - max_distance) // num_blocks
        > MAX_RANDOM_COLLISIONS
    ):
        num_blocks += 1
    block_masks = [
        (1 << 64 * (block + 1) // num_blocks) - (1 << 64 * block // num_blocks)
        for block in range(num_blocks)
    ]
    masks = [
        sum(subset) for subset in combinations(block_masks, num_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _with_cells(oversized_shards_df: DataFrame) -> DataFrame:
    """Assign each fingerprint a `cell` by masking it with `cell_bits`, the bits that split its shard most evenly."""
    entries_df = oversized_shards_df.select(
        "shard", "parts", explode("members").alias("fingerprint")
    )
    bit_skew_sql = ", ".join(
        f"struct(abs(sum(2 * getbit(fingerprint, {position}) - 1)) AS leaning, shiftleft(1L, {position}) AS bit)"
        for position in range(64)
    )
    balanced_bits_sql = (
        f"slice(sort_array(array({bit_skew_sql})), 1, int(ceil(log2(max(parts)))))"
    )
    cell_bits = expr(
        f"aggregate({balanced_bits_sql}, 0L, (bits, chosen) -> bits | chosen.bit) AS cell_bits"
    )
    joined_df = skew_aware_join(
        entries_df.drop("parts"), entries_df.groupBy("shard").agg(cell_bits), ["shard"]
    )
    return joined_df.withColumn("cell", expr("fingerprint & cell_bits"))


def _cells_within_distance(distance: int) -> Column:
    """Return the cells that differ from `cell` in at most `distance` of the `cell_bits`, including `cell` itself."""
    bits_sql = "filter(transform(sequence(0, 63), place -> shiftleft(1L, place)), bit -> (bit & cell_bits) != 0)"
    flipped_sql = f"filter(transform(near, other -> other ^ bit), other -> bit_count(other ^ cell) <= {distance})"
    return expr(
        f"aggregate({bits_sql}, array(cell), (near, bit) -> concat(near, {flipped_sql}))"
    )


def _build_trees(parts: pa.ListArray) -> list[list[bytes]]:
    return [[BKTree.build(members.values.to_numpy()).to_bytes() for members in parts]]
