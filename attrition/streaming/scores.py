"""Incremental churn scoring for a stream of players."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from attrition.columns import LOG_DATE_COL, LABEL_COL, USER_ID_COL, filter_unlabelled
from attrition.jobs.scoring import CHURN_PROBABILITY, predictions
from attrition.modelling.model import ChurnModel
from attrition.operators.cohort import restrict_to_players
from attrition.operators.dataset import build_dataset
from attrition.operators.lookback import WEEKLY_RANGES, DayRange
from attrition.operators.screens import PlayerScreen
from attrition.runtime import materialize
from attrition.sources.keyed_table import KeyedTable, partition_by_bucket
from attrition.sources.staging import StagingTable
from attrition.streaming.feeds import NUM_BUCKETS

_BUCKET_COL_PREFIX = "bucket_of_"


def write_bucketed_source(
    source_df: DataFrame, path: str, num_buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Write a source partitioned by bucket and read it back, so a `ScoreTable` with the same bucket count can prune partitions."""
    bucket_col = _get_bucket_column_name(num_buckets)
    bucketed_df = source_df.withColumn(
        bucket_col, expr(partition_by_bucket(USER_ID_COL, num_buckets))
    )
    table = StagingTable(
        source_df.sparkSession,
        path,
        bucketed_df.schema.toDDL(),
        partition_by=(bucket_col,),
    )
    table.replace(bucketed_df)
    return table.read()


class ScoreTable:
    """The latest score for each unlabelled player, from a model saved with its cleaning stage.

    Nothing is refitted, so scores do not depend on how the stream is batched. Only the batch's players
    are ranked and aggregated, and a prefilter drops most other log rows before parsing and shuffling.
    Finding their rows requires a full scan of each source unless it comes from `write_bucketed_source`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        model_path: str,
        sources: Mapping[str, DataFrame],
        ranges: Sequence[DayRange] = WEEKLY_RANGES,
        num_buckets: int = NUM_BUCKETS,
    ):
        bucket_cols = {
            name
            for source_df in sources.values()
            for name in source_df.columns
            if name.startswith(_BUCKET_COL_PREFIX)
        }
        if bucket_cols - {_get_bucket_column_name(num_buckets)}:
            raise ValueError(
                f"The sources are stored by {', '.join(sorted(bucket_cols))}, not in {num_buckets} buckets"
            )
        self._model = ChurnModel.load(spark, model_path)
        self._sources = sources
        self._ranges = ranges
        self._buckets = num_buckets
        schema = f"{USER_ID_COL} STRING, {LABEL_COL} INT, {CHURN_PROBABILITY} DOUBLE"
        self._table = KeyedTable(
            spark,
            path,
            schema,
            (USER_ID_COL,),
            partition_by_bucket(USER_ID_COL, num_buckets),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Score a batch of sample rows. Already applied batch IDs are skipped."""
        if batch_id in self.batches():
            return
        players_df = (
            filter_unlabelled(batch_df) if LABEL_COL in batch_df.columns else batch_df
        )
        features_df = materialize(
            build_dataset(players_df, self._sources_of(players_df), self._ranges)
        )
        self._table.upsert(predictions(self._model, features_df), batch_id)

    def batches(self) -> set[int]:
        return self._table.batches()

    def read(self) -> DataFrame:
        return self._table.read()

    def _sources_of(self, players_df: DataFrame) -> dict[str, DataFrame]:
        bucket_col = _get_bucket_column_name(self._buckets)
        prefilter = PlayerScreen(players_df)
        filtered_sources = {}
        batch_buckets = [
            bucket
            for (bucket,) in players_df.selectExpr(
                partition_by_bucket(USER_ID_COL, self._buckets)
            )
            .distinct()
            .collect()
        ]
        for name, source_df in self._sources.items():
            pruned_df = (
                source_df.filter(col(bucket_col).isin(batch_buckets)).drop(bucket_col)
                if bucket_col in source_df.columns
                else source_df
            )
            filtered_sources[name] = (
                prefilter.split(pruned_df)[0]
                if LOG_DATE_COL in pruned_df.columns
                else restrict_to_players(pruned_df, players_df)
            )
        return filtered_sources


def _get_bucket_column_name(num_buckets: int) -> str:
    return f"{_BUCKET_COL_PREFIX}{num_buckets}"
