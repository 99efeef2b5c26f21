"""Exact top-k search by integer inner product, using one M-tree per shard and probing it with every query block."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, transform

from attrition.llm.batches import BatchSchema, with_arrow_columns
from attrition.llm.m_tree import MTree
from attrition.llm.vectors import QUERY_BLOCK_ROWS, Block, group_into_blocks, rank_top_k

_MATCHES_SCHEMA = BatchSchema(
    query_id="int64", query_row="int64", vec_id="int64", score="int64"
)


@dataclass(frozen=True)
class MTreeSearch:
    """Exact nearest-neighbour search over sharded M-trees.

    Each component x is quantised to `floor(scale * x)`, so that scores are integers and ties are well defined.
    A tree holds about `shard_size` vectors, in pages of at most `page_size` entries. Neither affects the result.
    """

    scale: int = 1024
    shard_size: int = 8192
    page_size: int = 64

    def __post_init__(self):
        if self.page_size < 2:
            raise ValueError("A page needs room for two entries")

    def top_k(self, corpus_df: DataFrame, queries_df: DataFrame, k: int) -> DataFrame:
        """Return up to k highest-scoring matches per query as `query_id`, `rank`, `vec_id` and `score`.

        Both inputs must come from `filter_valid_vectors`. A query's own row is excluded, but duplicates
        of it are not. Ties are broken by the smaller `vec_id`. Shorter vectors are zero-padded, and
        components and scores are clamped to the 64-bit range.
        """
        num_shards = corpus_df.count() // self.shard_size + 1
        shards_df = group_into_blocks(self._quantised(corpus_df), "members", num_shards)
        trees_df = with_arrow_columns(
            shards_df, "members", "tree BINARY", self._build, keep_source=False
        )
        query_blocks_df = group_into_blocks(
            self._quantised(queries_df),
            "queries",
            queries_df.count() // QUERY_BLOCK_ROWS + 1,
        )
        replicated_df = query_blocks_df.selectExpr(
            "queries", f"explode(sequence(0L, {num_shards - 1})) AS members_block"
        )

        def search_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for serialized_tree, query_list in zip(batch["tree"], batch["queries"]):
                    tree = MTree.from_bytes(serialized_tree.as_py())
                    block = Block.of(query_list.values)
                    query_indices, vector_indices, scores, _ = tree.search(block, k)
                    yield _MATCHES_SCHEMA.batch(
                        block.ids[query_indices],
                        block.rows[query_indices],
                        tree.vectors.ids[vector_indices],
                        scores,
                    )

        # Spark's size estimate for the queries ignores the explode, so it would broadcast all the replicas.
        # It would also coalesce shards by byte size, which is a poor proxy for search cost.
        trees_df, replicated_df = (
            df.repartition(num_shards, "members_block")
            for df in (trees_df, replicated_df)
        )
        matches_df = trees_df.join(
            replicated_df.hint("merge"), "members_block"
        ).mapInArrow(search_partition, _MATCHES_SCHEMA.schema)
        return rank_top_k(matches_df, k).select("query_id", "rank", "vec_id", "score")

    def _quantised(self, vectors_df: DataFrame) -> DataFrame:
        return vectors_df.withColumn(
            "vector",
            transform("vector", lambda component: floor(component * self.scale)),
        )

    def _build(self, shards: pa.ListArray) -> list[list[bytes]]:
        return [
            [
                MTree.build(Block.of(shard.values), self.page_size).to_bytes()
                for shard in shards
            ]
        ]
