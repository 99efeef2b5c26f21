"""Typed staging tables, stored as Parquet directories so that no metastore is required."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from attrition.runtime import create_small_dataframe
from attrition.sources.filesystem import check_safe_to_overwrite, exists
from attrition.sources.tables import conform_to_schema


@dataclass(frozen=True)
class StagingTable:
    """A table with a fixed schema. Input columns are resolved by name and cast to the declared types."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: tuple[str, ...] = ()

    def exists(self) -> bool:
        return exists(self.spark, self.path)

    def create(self) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self._write(self._no_rows(), "ignore")

    def append(self, df: DataFrame) -> None:
        self._write(df, "append")

    def append_query(self, query: str, **parameters) -> None:
        """Run a SQL query in the session, binding its `:name` parameters, and append the result."""
        self.append(self.spark.sql(query, args=parameters))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, creating it if it does not exist. This is idempotent."""
        check_safe_to_overwrite(
            self.spark,
            self.path,
            own_names=("part-", *[f"{name}=" for name in self.partition_by]),
        )
        self._write(df, "overwrite")

    def truncate(self) -> None:
        """Remove all rows but keep the table and its schema."""
        self.replace(self._no_rows())

    def read(self) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(self.path)
        return conform_to_schema(df, self.schema) if self.partition_by else df

    def register(self, name: str) -> None:
        """Register the table's current rows as a temporary view."""
        self.read().createOrReplaceTempView(name)

    def _no_rows(self) -> DataFrame:
        return create_small_dataframe(self.spark, [], self.schema)

    def _write(self, df: DataFrame, mode: str) -> None:
        df = conform_to_schema(df, self.schema)
        if self.partition_by:
            # Rebalance to avoid small files while still splitting skewed partitions across tasks.
            df = df.hint("rebalance", *self.partition_by)
        df.write.mode(mode).parquet(self.path, partitionBy=list(self.partition_by))
