"""Helpers for writing a stream to a table through `foreachBatch`.

Data may arrive arbitrarily late and must never be dropped, so a watermark could never evict state.
State is therefore kept in persisted tables rather than in executor memory. Each table applies batches
idempotently, which gives exactly-once results when Spark replays a batch after a restart.
"""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from attrition.sources.filesystem import list_visible_names
from attrition.sources.tables import SCHEMAS

# Default number of partitions for tables keyed by player. Aim for about 1 GB per partition.
NUM_BUCKETS = 8


class StreamingTable(Protocol):
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a batch to the table. Must be idempotent."""

    def batches(self) -> set[int]:
        """Return the IDs of already applied batches that would be skipped on replay."""

    def read(self) -> DataFrame:
        """Return the table's current rows."""


def read_table_stream(
    spark: SparkSession,
    source_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory using the named input table's schema."""
    options = {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .options(**options)
        .parquet(source_dir)
    )


def start_table_stream(
    stream_df: DataFrame,
    table: StreamingTable,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Stream into a table until all available data is processed, or indefinitely at an interval such as "1 hour".

    A table must stay paired with its checkpoint. Restarting with both resumes where the last run stopped.
    A new checkpoint would restart batch IDs at 0, so it is rejected if the table has recorded any batches.
    """
    if table.batches() and not list_visible_names(
        stream_df.sparkSession, f"{checkpoint_dir}/offsets"
    ):
        raise ValueError(
            f"The table has taken batches that the checkpoint {checkpoint_dir} does not know of"
        )
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(table.apply).option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.trigger(**trigger).start()
