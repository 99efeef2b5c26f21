"""Merge-on-read upserts on partitioned Parquet.

Each upsert writes only its changed rows to a new version directory, which becomes visible once its
commit file exists. Committed data is never overwritten, so an interrupted job causes no data loss.
Reads and upserts for a subset of keys touch only the partitions containing those keys.
"""

import json
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, lit

from attrition.operators.records import (
    deduplicate_by_key,
    get_latest_records,
    skew_aware_join,
)
from attrition.runtime import materialize, create_small_dataframe
from attrition.sources.filesystem import list_visible_names, read_text, write_text
from attrition.sources.tables import conform_to_schema

_VERSION, _PART = "version", "part"


def partition_by_bucket(column: str, num_buckets: int) -> str:
    """Return a SQL expression that hash-partitions by a key column."""
    return f"pmod(xxhash64(string({column})), {num_buckets})"


def partition_by_day(column: str) -> str:
    """Return a SQL expression that partitions by a date key column, as a yyyyMMdd integer."""
    return (
        f"coalesce(year({column}) * 10000L + month({column}) * 100 + day({column}), 0)"
    )


@dataclass(frozen=True)
class KeyedTable:
    """A versioned table in which the latest version of a key supersedes all earlier rows for that key.

    `partition` is an integer SQL expression derived from the key, and must never change for a table.
    `unique` assumes one row per key and version. A partition with `compact_after` versions is compacted
    into one by the next upsert that touches it. Cleanup of obsolete directories is left to the storage
    retention policy. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    key: tuple[str, ...]
    partition: str = "0"
    unique: bool = True
    compact_after: int = 16

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally only those matching `keys`.

        `keys` must contain the key columns, or a subset of them that determines the partition.
        """
        live = self._live()
        if keys is None or not live:
            return self._newest(self._stored(live, live))
        versioned_df = self._stored(live, self._parts_of(keys))
        return self._newest(
            skew_aware_join(versioned_df, keys.distinct(), keys.columns, "left_semi")
        )

    def batches(self) -> set[int]:
        """Return the IDs of all committed batches."""
        return {
            int(batch)
            for commit_name in self._commits()
            for batch in commit_name.split("_")[1:]
        }

    def upsert(self, df: DataFrame, batch: int | None = None) -> None:
        """Insert or replace rows by key. Batches may arrive in any order; those already committed are skipped."""
        if batch in self.batches():
            return
        live = self._live()
        version = len(self._commits())
        df = conform_to_schema(df, self.schema)
        parts_to_compact = {
            part
            for part, versions in live.items()
            if len(versions) >= self.compact_after
        }
        if parts_to_compact:
            df = materialize(df)
            parts_to_compact &= self._parts_of(df)
            df = self._newest(
                self._stored(live, parts_to_compact).unionByName(
                    df.withColumn(_VERSION, lit(version))
                )
            )

        version_dir = f"{self.path}/{_VERSION}={version}"
        partitioned_df = df.withColumn(_PART, expr(self.partition)).hint(
            "rebalance", _PART
        )
        partitioned_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).parquet(version_dir, partitionBy=_PART)
        for part in (
            dir_name.removeprefix(f"{_PART}=")
            for dir_name in list_visible_names(self.spark, version_dir)
        ):
            live[part] = (
                [version]
                if part in parts_to_compact
                else [*live.get(part, ()), version]
            )
        commit_name = f"{version:012}" if batch is None else f"{version:012}_{batch}"
        write_text(
            self.spark,
            f"{self.path}/_commits/{commit_name}",
            json.dumps({"partition": self.partition, "live": live}),
        )

    def _commits(self) -> list[str]:
        return list_visible_names(self.spark, f"{self.path}/_commits")

    def _live(self) -> dict[str, list[int]]:
        """Return the live versions of each partition, as of the latest commit."""
        if not (commits := self._commits()):
            return {}
        commit = json.loads(
            read_text(self.spark, f"{self.path}/_commits/{commits[-1]}")
        )
        if commit["partition"] != self.partition:
            raise ValueError(
                f"{self.path} is partitioned by {commit['partition']}, not by {self.partition}"
            )
        return commit["live"]

    def _parts_of(self, df: DataFrame) -> set[str]:
        return {
            part
            for (part,) in df.selectExpr(f"string({self.partition})")
            .distinct()
            .collect()
        }

    def _stored(self, live: dict[str, list[int]], parts: Iterable[str]) -> DataFrame:
        schema = f"{self.schema}, {_VERSION} BIGINT"
        partition_dirs = [
            f"{self.path}/{_VERSION}={version}/{_PART}={part}"
            for part in parts
            for version in live.get(part, ())
        ]
        if not partition_dirs:
            return create_small_dataframe(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*partition_dirs)
            .drop(_PART)
        )

    def _newest(self, versioned_df: DataFrame) -> DataFrame:
        if self.unique:
            return conform_to_schema(
                deduplicate_by_key(versioned_df, self.key, [desc(_VERSION)]),
                self.schema,
            )
        return conform_to_schema(
            get_latest_records(versioned_df, self.key, _VERSION), self.schema
        )
