"""Exact and approximate k-nearest-neighbour search by Euclidean distance.

The feature space is partitioned into Voronoi cells, and large cells are split into tiles. The exact
search first finds neighbours within each tile, which gives every player a radius that contains their
true neighbours. Each pair of tiles connected by these radii is then compared once, in both directions.
The approximate search probes only each player's nearest cells.

A task compares two tiles of bounded size with a matrix product and emits only each player's top
matches. The cross join of players is never materialized.
"""

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    inline,
    lit,
    nullif,
    row_number,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from attrition.columns import USER_ID_COL, VECTOR_COL
from attrition.functions.draws import DEFAULT_SEED, random_index
from attrition.operators.cells import MAX_CELLS, NUM_PROBE_POINTS, VoronoiCells
from attrition.operators.distances import (
    nearest_across_split,
    nearest_candidates,
    nearest_within,
)
from attrition.operators.records import skew_aware_join
from attrition.operators.vectors import from_matrix, to_matrix
from attrition.runtime import materialize

logger = logging.getLogger(__name__)

NEIGHBOUR = "neighbour_id"
DISTANCE = "distance"
RANK = "rank"

TILE_ROWS = 32_768

_LARGE_DATASET_ROWS = 5_000_000

# Tiles are shuffled in groups of this size, and a worker holds two groups at a time.
_TILES_PER_GROUP = 2


def find_nearest_neighbours(
    points_df: DataFrame,
    k: int = 5,
    *,
    tolerance: float = 0.0,
    seed: int = DEFAULT_SEED,
    cell_rows: int | None = None,
    tile_rows: int = TILE_ROWS,
    max_cells: int = MAX_CELLS,
    num_probe_points: int = NUM_PROBE_POINTS,
) -> DataFrame:
    """Rank each player's `k` nearest neighbours, excluding themselves, in a DataFrame of `user_id` and `vector`.

    Ties go to the smaller id. The result is exact unless `tolerance` allows the mean distance to exceed
    the exact mean by that fraction, as measured on `num_probe_points` random players. In both modes each
    player gets `k` neighbours, or all other players if there are fewer. Cells hold about `cell_rows`
    players, and needing more than `max_cells` cells is an error.
    """
    indexed_df = materialize(_limit_duplicate_vectors(points_df, k + 1))
    row_count, max_copies = indexed_df.agg(count("*"), F.max("copy")).first()
    if row_count > _LARGE_DATASET_ROWS and not tolerance:
        logger.warning(
            "An exact search among %d players may take quadratic time; consider a tolerance",
            row_count,
        )
    cell_count = math.ceil(
        row_count / (cell_rows or _choose_cell_rows(row_count, tolerance))
    )

    if cell_count <= 1 and row_count <= tile_rows:
        matches_df = _search_single_tile(indexed_df, row_count, k)
    elif tolerance:
        cells = VoronoiCells(indexed_df, cell_count, seed, max_cells)
        matches_df = _search_nearby_cells(
            cells, cells.enough_to_visit(k, tolerance, num_probe_points), k, tile_rows
        )
    else:
        matches_df = _search_tile_pairs(
            VoronoiCells(indexed_df, cell_count, seed, max_cells), k, tile_rows
        )
    ranked_df = _select_k_nearest(matches_df, k)
    return (
        ranked_df.unionByName(
            _get_surplus_duplicate_neighbours(points_df, indexed_df, k)
        )
        if row_count and max_copies > k
        else ranked_df
    )


def _choose_cell_rows(row_count: int, tolerance: float) -> int:
    """Choose a cell size: small for cheap approximate probes, large to reduce tile replication in the exact search."""
    return (
        2 * math.isqrt(row_count) + 1
        if tolerance
        else max(TILE_ROWS // 4, 32 * math.isqrt(row_count))
    )


def _limit_duplicate_vectors(points_df: DataFrame, max_copies: int) -> DataFrame:
    """Keep the first `max_copies` players per vector, numbered in `copy`. Sorting by hash avoids comparing vectors."""
    copy_number = row_number().over(
        Window.partitionBy(xxhash64(VECTOR_COL), VECTOR_COL).orderBy(USER_ID_COL)
    )
    return points_df.select(USER_ID_COL, VECTOR_COL, copy_number.alias("copy")).filter(
        col("copy") <= max_copies
    )


def _get_surplus_duplicate_neighbours(
    points_df: DataFrame, indexed_df: DataFrame, k: int
) -> DataFrame:
    """Assign the first `k` players with the same vector as neighbours of duplicates beyond the `k` + 1 searched."""
    duplicates_df = (
        indexed_df.groupBy(VECTOR_COL)
        .agg(sort_array(collect_list(USER_ID_COL)).alias("firsts"))
        .filter(f"size(firsts) > {k}")
    )
    return (
        skew_aware_join(points_df, duplicates_df, [VECTOR_COL])
        .filter(f"{USER_ID_COL} > get(firsts, {k})")
        .selectExpr(
            USER_ID_COL, f"posexplode(slice(firsts, 1, {k})) AS (position, {NEIGHBOUR})"
        )
        .selectExpr(
            USER_ID_COL, f"position + 1 AS {RANK}", NEIGHBOUR, f"0D AS {DISTANCE}"
        )
    )


def _select_k_nearest(matches_df: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(USER_ID_COL).orderBy(DISTANCE, NEIGHBOUR)
    )
    non_self_df = matches_df.filter(col(USER_ID_COL) != col(NEIGHBOUR))
    return non_self_df.select(
        USER_ID_COL, rank.alias(RANK), NEIGHBOUR, DISTANCE
    ).filter(col(RANK) <= k)


def _search_single_tile(indexed_df: DataFrame, row_count: int, k: int) -> DataFrame:
    """Search candidates that fit in one tile by partitioning the queries and replicating the candidates."""
    num_tiles = max(1, math.ceil(row_count / 1024))
    queries_df = indexed_df.select(
        random_index(num_tiles, 0, "tile", USER_ID_COL).cast("int").alias("tile"),
        USER_ID_COL,
        VECTOR_COL,
    )
    candidates_df = indexed_df.select(
        explode(lit(list(range(num_tiles)))).alias("tile"), USER_ID_COL, VECTOR_COL
    )
    return _compare_tiles(queries_df, candidates_df, ["tile"], k)


def _search_tile_pairs(cells: VoronoiCells, k: int, tile_rows: int) -> DataFrame:
    assigned_df = materialize(cells.nearest(1).withColumn("cell", col("cells")[0]))
    tile_counts_df = assigned_df.groupBy("cell").agg(
        ceil(count("*") / tile_rows).alias("parts")
    )
    # A tile id holds its cell id in the upper 32 bits. The counts are safe to broadcast: one row per cell, and cells are capped.
    tile_id = shiftleft(col("cell").cast("bigint"), 32) + random_index(
        col("parts"), 0, "tile", USER_ID_COL
    )
    tiled_df = assigned_df.join(broadcast(tile_counts_df), "cell").select(
        tile_id.alias("tile"), USER_ID_COL, VECTOR_COL, "cells"
    )
    tiled_df = materialize(_search_within_tile(tiled_df, k))
    tiles_df = materialize(
        tiled_df.groupBy("tile").agg(
            collect_list(struct(USER_ID_COL, VECTOR_COL, "radius")).alias("members")
        )
    )

    candidate_cell = explode(
        array_append("cells", shiftright("tile", 32).cast("int"))
    ).alias("cell")
    candidate_cells_df = (
        cells.within_reach(tiled_df).select("tile", candidate_cell).distinct()
    )
    pairs_df = candidate_cells_df.join(
        tiles_df.selectExpr("tile AS other", "shiftright(tile, 32) AS cell"), "cell"
    )
    pairs_df = pairs_df.filter("tile != other").selectExpr(
        "least(tile, other) AS tile", "greatest(tile, other) AS other"
    )

    def compare_group_pair(group_pair: pa.Table) -> pa.Table:
        members_by_tile = dict(
            zip(group_pair["tile"].to_pylist(), group_pair["members"])
        )
        results = []
        for members, paired_tiles in zip(
            members_by_tile.values(), group_pair["partners"].to_pylist()
        ):
            for paired_tile in paired_tiles:
                ids, vectors, radii = pa.concat_arrays(
                    [members.values, members_by_tile[paired_tile].values]
                ).flatten()
                query_idx, neighbour_idx, distances = nearest_across_split(
                    to_matrix(vectors), radii.to_numpy(), len(members), ids, k
                )
                results.append(
                    pa.table(
                        {
                            USER_ID_COL: ids.take(query_idx),
                            NEIGHBOUR: ids.take(neighbour_idx),
                            DISTANCE: distances,
                        }
                    )
                )
                del vectors
                pa.default_memory_pool().release_unused()
        return pa.concat_tables(results)

    assignments_df = materialize(
        _assign_tiles_to_group_pairs(pairs_df.distinct(), tiles_df)
    )
    # Group pairs are compute-heavy but small in bytes, so use enough partitions for most to get their own task.
    group_pairs_df = assignments_df.join(tiles_df.hint("merge"), "tile").repartition(
        assignments_df.count() // 2 + 1, "meeting"
    )
    within_tile_df = tiled_df.select(
        USER_ID_COL, inline(arrays_zip(NEIGHBOUR, DISTANCE))
    )
    return within_tile_df.unionByName(
        group_pairs_df.groupBy("meeting").applyInArrow(
            compare_group_pair, within_tile_df.schema
        )
    )


def _assign_tiles_to_group_pairs(pairs_df: DataFrame, tiles_df: DataFrame) -> DataFrame:
    """Return a row per pair of tile groups (`meeting`) and required `tile`, with the higher tile ids to compare in `partners`.

    This bounds the tiles per group pair regardless of the total, and each replica of a tile serves several comparisons.
    """
    group_id = floor((row_number().over(Window.orderBy("tile")) - 1) / _TILES_PER_GROUP)
    groups_df = tiles_df.select("tile", group_id.alias("team"))
    return (
        pairs_df.join(groups_df, "tile")
        .join(groups_df.toDF("other", "other_team"), "other")
        .selectExpr(
            "shiftleft(team, 32) + other_team AS meeting",
            "explode(array(tile, other)) AS tile",
            "other",
        )
        .groupBy("meeting", "tile")
        .agg(collect_list(nullif("other", "tile")).alias("partners"))
    )


def _search_within_tile(tiled_df: DataFrame, k: int) -> DataFrame:
    """Add arrays of each player's `k` + 1 nearest neighbours in their tile, including themselves, and the enclosing `radius`."""

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by(USER_ID_COL)
        _, neighbour_idx, distances = nearest_within(to_matrix(tile[VECTOR_COL]), k + 1)
        distance_lists = from_matrix(distances.reshape(len(tile), -1))
        neighbour_lists = pa.ListArray.from_arrays(
            distance_lists.offsets,
            tile[USER_ID_COL].take(neighbour_idx).combine_chunks(),
        )
        radii = distances[k :: k + 1] if len(tile) > k else np.full(len(tile), np.inf)
        return pa.table(
            [*tile.columns, neighbour_lists, distance_lists, radii], names=schema.names
        )

    added_cols = [
        f"array({USER_ID_COL}) AS {NEIGHBOUR}",
        f"array(0D) AS {DISTANCE}",
        "0D AS radius",
    ]
    schema = tiled_df.selectExpr("*", *added_cols).schema.toNullable()
    return tiled_df.groupBy("tile").applyInArrow(search_tile, schema)


def _search_nearby_cells(
    cells: VoronoiCells, cells_per_query: int, k: int, tile_rows: int
) -> DataFrame:
    """Search each player's nearest cells, falling back to all remaining cells if they yield fewer than `k` neighbours."""
    assigned_df = materialize(cells.nearest(cells_per_query))
    candidates_df = assigned_df.select(
        USER_ID_COL, VECTOR_COL, col("cells")[0].alias("cell")
    )
    nearby_df = materialize(
        _select_k_nearest(
            _search_candidate_cells(assigned_df, candidates_df, k, tile_rows), k
        )
    )
    incomplete_df = assigned_df.join(
        nearby_df.filter(col(RANK) == k), USER_ID_COL, "left_anti"
    )
    fallback_df = materialize(
        cells.within_reach(incomplete_df.withColumn("radius", lit(math.inf)))
    )
    return nearby_df.drop(RANK).unionByName(
        _search_candidate_cells(fallback_df, candidates_df, k, tile_rows)
    )


def _search_candidate_cells(
    queries_df: DataFrame, candidates_df: DataFrame, k: int, tile_rows: int
) -> DataFrame:
    """Compare each query with the candidates in its `cells`. Large cells are split into tiles on both sides."""
    query_cells_df = queries_df.select(
        USER_ID_COL, VECTOR_COL, explode("cells").alias("cell")
    )

    def count_tiles(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy("cell").agg(
            ceil(count("*") / tile_rows).alias(f"{side}_tiles")
        )

    # Safe to broadcast: one row per cell, and the number of cells is capped.
    tile_counts_df = broadcast(
        count_tiles(query_cells_df, "visitor").join(
            count_tiles(candidates_df, "resident"), "cell"
        )
    )

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.join(tile_counts_df, "cell").select(
            "cell",
            random_index(col(f"{side}_tiles"), 0, "tile", USER_ID_COL).alias(
                f"{side}_tile"
            ),
            expr(f"explode(sequence(0L, {other_side}_tiles - 1)) AS {other_side}_tile"),
            USER_ID_COL,
            VECTOR_COL,
        )

    key_cols = ["cell", "visitor_tile", "resident_tile"]
    return _compare_tiles(
        assign_tiles(query_cells_df, "visitor", "resident"),
        assign_tiles(candidates_df, "resident", "visitor"),
        key_cols,
        k,
    )


def _compare_tiles(
    queries_df: DataFrame, candidates_df: DataFrame, key_cols: list[str], k: int
) -> DataFrame:
    """Return each query's `k` + 1 nearest candidates with the same key, which may include the query itself."""

    def compare(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by(NEIGHBOUR)
        query_idx = np.empty(0, int)
        neighbour_idx = np.empty(0, int)
        distances = np.empty(0)
        if len(queries) and len(candidates):
            query_idx, neighbour_idx, distances = nearest_candidates(
                to_matrix(queries[VECTOR_COL]), to_matrix(candidates[VECTOR_COL]), k + 1
            )
        ids = {
            USER_ID_COL: queries[USER_ID_COL].take(query_idx),
            NEIGHBOUR: candidates[NEIGHBOUR].take(neighbour_idx),
        }
        return pa.table(ids | {DISTANCE: distances})

    id_type = queries_df.schema[USER_ID_COL].dataType.simpleString()
    candidates_df = candidates_df.select(*key_cols, USER_ID_COL, VECTOR_COL).toDF(
        *key_cols, NEIGHBOUR, VECTOR_COL
    )
    cogrouped = queries_df.groupBy(*key_cols).cogroup(candidates_df.groupBy(*key_cols))
    return cogrouped.applyInArrow(
        compare, f"{USER_ID_COL} {id_type}, {NEIGHBOUR} {id_type}, {DISTANCE} DOUBLE"
    )
