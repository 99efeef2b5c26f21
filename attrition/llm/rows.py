"""Helpers for passing input rows through joins without column name collisions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, xxhash64

# Join key that identifies a text even when `doc_id` is null or duplicated.
ROW_KEY = ["doc_id", "text_hash"]


def with_row_key(documents: DataFrame) -> DataFrame:
    """Return the `ROW_KEY` columns, plus all input columns nested in a `row` struct."""
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return documents.select(
        doc_id, xxhash64("text").alias("text_hash"), struct("*").alias("row")
    )


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate = f"_{candidate}"
    return candidate
