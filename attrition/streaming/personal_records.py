"""Maintain each player's latest personal data from records that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession

from attrition.columns import USER_ID_COL
from attrition.operators.profiles import get_latest_personal_records
from attrition.sources.keyed_table import KeyedTable, partition_by_bucket
from attrition.sources.tables import SCHEMAS
from attrition.streaming.feeds import NUM_BUCKETS


class PersonalRecordTable:
    """The latest records per player, including ties and duplicates, regardless of how the input is batched."""

    def __init__(self, spark: SparkSession, path: str, num_buckets: int = NUM_BUCKETS):
        schema = SCHEMAS["personal_data"]
        self._table = KeyedTable(
            spark,
            path,
            schema,
            (USER_ID_COL,),
            partition_by_bucket(USER_ID_COL, num_buckets),
            unique=False,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a batch with its players' existing rows and keep the latest. Already applied batch IDs are skipped."""
        existing_df = self._table.read(batch_df.select(USER_ID_COL))
        self._table.upsert(
            get_latest_personal_records(existing_df.unionByName(batch_df)), batch_id
        )

    def batches(self) -> set[int]:
        return self._table.batches()

    def read(self) -> DataFrame:
        return self._table.read()
