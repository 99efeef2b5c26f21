"""Approximate nearest-neighbour search with learned partitions (Dong, Indyk, Razenshteyn and Wagner, 2020).

The k-NN graph of a sample is split into balanced regions, and a small network is trained to predict
a vector's region. Executors split each region into partitions the same way, so the partition count
scales with the corpus. Each row is assigned to one partition. A query probes several partitions,
whose rows are reranked by exact inner product. The number of probes needed depends on how clustered
the data is, so it is tuned against a brute-force search.
"""

import logging
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, expr, lit, pmod, posexplode, xxhash64

from attrition.llm.batches import BatchSchema, broadcast_model, with_arrow_columns
from attrition.llm.graph_partition import balanced_partition
from attrition.llm.network import Network
from attrition.llm.routers import SINGLE_PARTITION_NETWORK, Router, normalize_rows
from attrition.llm.vectors import (
    QUERY_BLOCK_ROWS,
    Block,
    as_matrix,
    top_k_pair_indices,
    group_into_blocks,
    rank_top_k,
    pad_or_truncate,
)
from attrition.operators.records import sample_by_hash
from attrition.runtime import materialize

logger = logging.getLogger(__name__)

_MATCHES_SCHEMA = BatchSchema(
    query_id="int64",
    query_row="int64",
    vec_id="int64",
    score="double",
    partition="int32",
)
_NETWORKS_SCHEMA = BatchSchema(region="int32", network="binary")
_QUERY_BATCH_SIZE = 128


@dataclass(frozen=True)
class PartitionIndex:
    """Corpus vectors grouped by partition. Each row of `slabs` is one block, and large partitions span several."""

    router: Broadcast
    slabs: DataFrame
    sizes: np.ndarray

    def search(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        """Return each query's k nearest neighbours within its `probes` most probable partitions.

        The output columns are `query_id`, `rank`, `vec_id` and `score`. More partitions are probed if
        these hold too few rows, so a query gets fewer than k results only if the whole index has
        fewer. The query's own row is excluded, but duplicates of it are not. Ties are broken by the
        smaller `vec_id`. Zero-vector queries return no rows.
        """
        matches_df = self._rerank(
            self._routes(_drop_zero_vectors(queries), k, probes), k
        )
        return matches_df.select("query_id", "rank", "vec_id", "score")

    def recall_by_probes(
        self, queries: DataFrame, k: int, max_queries: int = 256
    ) -> np.ndarray:
        """Return recall@k for 1, 2, ... probes, measured against a brute-force search on up to `max_queries` queries."""
        sample_df = sample_by_hash(
            _drop_zero_vectors(queries), max_queries, xxhash64("vec_id")
        )
        routes_df = self._routes(sample_df, k, len(self.sizes))
        probe_order_df = routes_df.select(
            col("row").alias("query_row"), "partition", "turn"
        )
        ground_truth_df = self._rerank(routes_df, k).join(
            probe_order_df, ["query_row", "partition"]
        )
        hit_counts = _count_by_value(ground_truth_df, "turn", len(self.sizes))
        return (
            hit_counts.cumsum() / hit_counts.sum()
            if hit_counts.any()
            else np.ones(len(hit_counts))
        )

    def probes_for(self, queries: DataFrame, k: int, recall: float = 0.95) -> int:
        """Return the minimum number of probes that reaches `recall`, as measured by `recall_by_probes`."""
        recall_curve = self.recall_by_probes(queries, k)
        probes = int(np.searchsorted(recall_curve, min(recall, 1))) + 1
        logger.info(
            "%d of %d partitions give a recall of %.3f",
            probes,
            len(recall_curve),
            recall_curve[probes - 1],
        )
        return probes

    def _routes(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        """Return one row per query and partition to probe, with the zero-based probe order in `turn`."""
        router, sizes = self.router, self.sizes

        def route_queries(vectors: pa.ListArray) -> list[list[np.ndarray]]:
            routes = []
            for start in range(0, len(vectors), _QUERY_BATCH_SIZE):
                order = router.value.preferences(
                    as_matrix(vectors.slice(start, _QUERY_BATCH_SIZE))
                ).astype(np.int32)
                rows_before = sizes[order].cumsum(axis=1) - sizes[order]
                routes += map(
                    np.compress,
                    (np.arange(len(sizes)) < probes) | (rows_before <= k),
                    order,
                )
            return [routes]

        routed_df = materialize(
            with_arrow_columns(queries, "vector", "route ARRAY<INT>", route_queries)
        )
        return routed_df.select(
            "vec_id", "row", "vector", posexplode("route").alias("turn", "partition")
        )

    def _rerank(self, routes_df: DataFrame, k: int) -> DataFrame:
        query_counts = _count_by_value(routes_df, "partition", len(self.sizes))
        query_blocks_df = group_into_blocks(
            routes_df,
            "queries",
            _lookup_by_partition(query_counts // QUERY_BLOCK_ROWS + 1),
            "partition",
        )
        slab_keys_df = self.slabs.select("partition", "members_block")
        block_pairs_df = query_blocks_df.join(slab_keys_df, "partition").join(
            self.slabs, slab_keys_df.columns
        )

        def rerank_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for partition, members, queries in zip(
                    *batch.select(["partition", "members", "queries"]).columns
                ):
                    slab = Block.of(members.values)
                    query_block = Block.of(queries.values)
                    query_idx, match_idx, scores = nearest(query_block, slab, k)
                    partition_ids = np.full(len(match_idx), partition.as_py())
                    yield _MATCHES_SCHEMA.batch(
                        query_block.ids[query_idx],
                        query_block.rows[query_idx],
                        slab.ids[match_idx],
                        scores,
                        partition_ids,
                    )

        return rank_top_k(
            block_pairs_df.mapInArrow(rerank_batches, _MATCHES_SCHEMA.schema), k
        )


@dataclass(frozen=True)
class LearnedPartitions:
    """Builds a `PartitionIndex`.

    Each k-NN graph and its network are built from at most `sample_size` vectors, with
    `sample_per_partition` per part. That ratio caps both the number of regions and the partitions per
    region. Up to the cap, a region gets one partition per `partition_rows` rows. Larger partitions
    are scanned in full, in blocks (slabs) of about `slab_size` rows.
    """

    sample_size: int = 10_000
    sample_per_partition: int = 100
    partition_rows: int = 4096
    graph_neighbours: int = 20
    imbalance: float = 0.1
    hidden_units: int = 128
    steps: int = 1000
    slab_size: int = 8192
    seed: int = 42

    def fit(self, corpus: DataFrame) -> PartitionIndex:
        """Index the output of `filter_valid_vectors`, skipping zero vectors. Shorter vectors are treated as zero-padded."""
        corpus = _drop_zero_vectors(corpus)
        sample = sample_by_hash(
            corpus, self.sample_size, xxhash64("vec_id", lit(self.seed))
        ).toArrow()
        router = self._subdivided(Router.flat(self.learn_network(sample)), corpus)
        broadcast_router = broadcast_model(corpus.sparkSession, router)
        # Not materialized: assigning partitions twice is cheaper than storing another copy of all vectors.
        assigned_df = _assign_partitions(corpus, broadcast_router)
        slab_counts = (
            _count_by_value(assigned_df, "partition", router.partitions)
            // self.slab_size
            + 1
        )
        slabs_df = materialize(
            group_into_blocks(
                assigned_df, "members", _lookup_by_partition(slab_counts), "partition"
            )
        )
        return PartitionIndex(
            broadcast_router,
            slabs_df,
            _count_by_value(slabs_df, "partition", router.partitions, "size(members)"),
        )

    def learn_network(self, sample: pa.Table) -> Network:
        """Train a network that maps a normalized vector to the fraction of its neighbourhood in each partition."""
        if not len(sample):
            return SINGLE_PARTITION_NETWORK
        points = Block.of(sample.to_struct_array().combine_chunks())
        num_parts = -(-len(sample) // self.sample_per_partition)
        sources, targets, _ = nearest(points, points, self.graph_neighbours)
        labels = balanced_partition(
            len(sample), sources, targets, num_parts, self.imbalance, self.seed
        )
        label_counts = np.eye(num_parts)[labels]
        np.add.at(label_counts, (sources, labels[targets]), 1)
        return Network.fit(
            normalize_rows(points.matrix),
            label_counts / label_counts.sum(axis=1, keepdims=True),
            hidden_units=self.hidden_units,
            steps=self.steps,
            penalty=1e-4,
            seed=self.seed,
        )

    def _subdivided(self, flat_router: Router, corpus: DataFrame) -> Router:
        """Train a network on the executors for each region that needs several partitions, using a sample of its rows."""
        assigned_df = _assign_partitions(
            corpus, broadcast_model(corpus.sparkSession, flat_router)
        )
        region_sizes = _count_by_value(assigned_df, "partition", flat_router.partitions)
        partition_counts = -(-region_sizes // self.partition_rows)
        sample_sizes = np.minimum(
            partition_counts * self.sample_per_partition, self.sample_size
        ) * (partition_counts > 1)
        if not sample_sizes.any():
            return flat_router

        def train_region(table: pa.Table) -> pa.Table:
            region = table["partition"][0].as_py()
            sample = table.sort_by([("draw", "ascending"), ("row", "ascending")]).slice(
                0, sample_sizes[region]
            )
            return _NETWORKS_SCHEMA.table(
                [region], [pickle.dumps(astuple(self.learn_network(sample)))]
            )

        # Pre-sample by hash so a task receives about twice its sample size, regardless of region size.
        hash_bucket = pmod(
            xxhash64("row", lit(self.seed)), _lookup_by_partition(region_sizes + 1)
        )
        sampled_df = assigned_df.withColumn("draw", hash_bucket).filter(
            col("draw") < _lookup_by_partition(2 * sample_sizes)
        )
        by_region = sampled_df.repartition(flat_router.partitions, "partition").groupBy(
            "partition"
        )
        networks = list(flat_router.regions)
        for region, pickled_params in by_region.applyInArrow(
            train_region, _NETWORKS_SCHEMA.schema
        ).collect():
            networks[region] = Network(*pickle.loads(pickled_params))
        return Router(flat_router.top, tuple(networks))


def nearest(
    queries: Block, candidates: Block, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, candidate indices and scores of each query's top k candidates by inner product.

    A matrix multiplication produces a shortlist, which is rescored with a fixed summation order so
    that identical vectors get identical scores in any block. Only the first k + 1 copies of a
    duplicated candidate are scored, since later copies cannot reach any query's top k.
    """
    eligible_idx = candidates.first_copies(k + 1)
    query_matrix = pad_or_truncate(queries.matrix, candidates.matrix.shape[1])
    results = []
    tolerances = (
        1e-9
        * np.linalg.norm(query_matrix, axis=1)
        * np.linalg.norm(candidates.matrix, axis=1).max()
    )
    query_columns = query_matrix.T.copy()
    candidate_columns = candidates.matrix[eligible_idx].T.copy()
    cutoff_idx = max(len(eligible_idx) - k - 1, 0)
    for start in range(0, len(query_matrix), _QUERY_BATCH_SIZE):
        approx_scores = (
            query_matrix[start : start + _QUERY_BATCH_SIZE] @ candidate_columns
        )
        thresholds = (
            np.partition(approx_scores, cutoff_idx, axis=1)[:, cutoff_idx]
            - tolerances[start : start + _QUERY_BATCH_SIZE]
        )
        query_idx, match_idx = np.divmod(
            np.flatnonzero(approx_scores >= thresholds[:, None])
            + start * approx_scores.shape[1],
            approx_scores.shape[1],
        )
        not_self = ~queries.is_same_row(query_idx, candidates, eligible_idx[match_idx])
        query_idx = query_idx[not_self]
        match_idx = match_idx[not_self]
        scores = np.zeros(not_self.sum())
        for query_column, candidate_column in zip(query_columns, candidate_columns):
            scores += query_column[query_idx] * candidate_column[match_idx]
        top_idx = top_k_pair_indices(query_idx, match_idx, scores, k)
        results.append(
            (query_idx[top_idx], eligible_idx[match_idx[top_idx]], scores[top_idx])
        )
    return tuple(map(np.concatenate, zip(*results)))


def _drop_zero_vectors(df: DataFrame) -> DataFrame:
    return df.filter(exists("vector", lambda component: component != 0))


def _assign_partitions(corpus: DataFrame, router: Broadcast) -> DataFrame:
    return with_arrow_columns(
        corpus,
        "vector",
        "partition INT",
        lambda vectors: [router.value.homes(as_matrix(vectors))],
    )


def _count_by_value(
    df: DataFrame, column: str, num_values: int, weight_expr: str = "1"
) -> np.ndarray:
    """Return the row count, or the sum of `weight_expr`, for each value of `column` in `range(num_values)`."""
    counts = dict(df.groupBy(column).agg(F.sum(expr(weight_expr))).collect())
    return np.array([counts.get(value, 0) for value in range(num_values)])


def _lookup_by_partition(values: np.ndarray) -> Column:
    return lit(values)[col("partition")]
