"""Data quality checks that run on the source logs before extraction."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from attrition.operators.audit import undated_rows, validate_log
from attrition.operators.records import union_with_source_name
from attrition.sources.filesystem import check_safe_to_overwrite


def validate_sources(
    sample: DataFrame,
    logs: Mapping[str, DataFrame],
    quarantine_path: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Return a validation report for each log and quarantine rows with a missing or malformed date.

    The rows are written unchanged to a Parquet table at `quarantine_path`, which has the columns of all
    logs plus `source`. With `strict`, raises ValueError after the write if any row was quarantined.
    """
    undated_df = union_with_source_name(
        {name: undated_rows(log_df) for name, log_df in logs.items()}, "source"
    )
    check_safe_to_overwrite(sample.sparkSession, quarantine_path)
    undated_df.write.mode("overwrite").parquet(quarantine_path)
    if strict and (count := sample.sparkSession.read.parquet(quarantine_path).count()):
        raise ValueError(
            f"{count} log rows have a missing or malformed date; see {quarantine_path}"
        )
    return union_with_source_name(
        {name: validate_log(sample, log_df) for name, log_df in logs.items()}, "source"
    )
