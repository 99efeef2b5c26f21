"""Read and write semicolon-delimited UTF-8 files with a header, uncompressed or gzipped.

A path is a single file or a directory of part files. Writers always produce a directory, so reads
and writes stay parallel even though gzip is not splittable. A large source file is split when that
is safe; otherwise a single task tokenizes it and the rows are repartitioned before type casting.
"""

import logging
from collections.abc import Mapping
from functools import reduce
from operator import or_
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    input_file_block_start,
    input_file_name,
    lit,
    monotonically_increasing_id,
    nullif,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from attrition.columns import ANCHOR_DATE_COL, LOG_DATE_COL, USER_ID_COL
from attrition.functions.parsing import (
    DECIMAL_PATTERN,
    is_missing,
    parse_as,
    require_valid_dates,
)
from attrition.functions.sql_text import quote
from attrition.sources.filesystem import (
    check_safe_to_overwrite,
    exists,
    require_path_exists,
    get_size_in_bytes,
)

logger = logging.getLogger(__name__)

MALFORMED_COL = "malformed"
NULL_MARKER = "\\N"

# Schema inference overrides: IDs stay strings even if they look numeric, and date columns are matched by name.
KNOWN_COLUMN_TYPES = {
    USER_ID_COL: StringType(),
    LOG_DATE_COL: DateType(),
    ANCHOR_DATE_COL: DateType(),
}

_CSV_OPTIONS = {
    "sep": ";",
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to NUL, which would cause NUL characters to be dropped from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "nullValue": NULL_MARKER,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Match a line with no unterminated quoted fields.
_FIELD_PATTERN = r"""(?:"(?:[^"]++|"")*+"|(?!")[^;]*+)"""
_ROW_PATTERN = rf"\A{_FIELD_PATTERN}(?:;{_FIELD_PATTERN})*+\z"

_WRITE_OPTIONS = {
    "zlib.compress.level": "BEST_SPEED",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


class ColumnProfile(NamedTuple):
    data_type: DataType
    non_null: int


def write_delimited(
    df: DataFrame, path: str, *, compression: str = "gzip", separator: str = ";"
) -> None:
    """Write a DataFrame as delimited text with nulls as `\\N`, overwriting any previous output with a warning."""
    if exists(df.sparkSession, path):
        check_safe_to_overwrite(df.sparkSession, path)
        logger.warning("%s already exists and will be overwritten", path)
    options = (
        _CSV_OPTIONS | _WRITE_OPTIONS | {"sep": separator, "compression": compression}
    )
    df.write.mode("overwrite").options(**options).csv(path)


def export_table(
    spark: SparkSession,
    table: DataFrame | str,
    output_dir: str,
    compression: str = "gzip",
) -> DataFrame:
    """Export a DataFrame or catalog table as delimited text and return a DataFrame that reads the export."""
    df = spark.table(table) if isinstance(table, str) else table
    write_delimited(df, output_dir, compression=compression)
    return read_export(spark, output_dir, df.schema)


def read_export(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    *,
    separator: str = ";",
    multiline: bool = True,
) -> DataFrame:
    """Read `write_delimited` output losslessly: only `\\N` is null, and malformed records raise an error.

    Each part file is read by a single task. With `multiline=False`, uncompressed files can be split further.
    """
    options = _CSV_OPTIONS | {
        "sep": separator,
        "multiLine": multiline,
        "lineSep": "\n",
        "mode": "FAILFAST",
    }
    return spark.read.schema(schema).options(**options).csv(path)


def read_raw_fields(
    spark: SparkSession,
    path: str,
    *,
    multiline: bool | None = None,
    position: str | None = None,
) -> DataFrame:
    """Read all fields as strings, taking column names from the header.

    `position` names an optional sort key column that reproduces the row order of the source files.
    `multiline` sets whether quoted fields may contain line breaks, which makes uncompressed files
    unsplittable. By default, a source with too few files for its size is scanned to detect this.
    """
    require_path_exists(spark, path, "Delimited source")
    reader = spark.read.options(
        **_CSV_OPTIONS, enforceSchema=False, recursiveFileLookup=True
    )
    raw_df = reader.csv(path, multiLine=multiline is not False)
    target_partitions = (
        get_size_in_bytes(spark, path)
        // spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    is_underpartitioned = (
        target_partitions > 1 and target_partitions > raw_df.rdd.getNumPartitions()
    )
    if is_underpartitioned and multiline is None and _is_splittable(raw_df):
        raw_df = reader.csv(path, multiLine=False)
    if position and position not in raw_df.columns:
        sort_keys = (
            input_file_name(),
            input_file_block_start(),
            monotonically_increasing_id(),
        )
        raw_df = raw_df.withColumn(
            position, format_string("%s %020d %020d", *sort_keys)
        )
    return (
        raw_df.repartition(target_partitions)
        if is_underpartitioned and target_partitions > raw_df.rdd.getNumPartitions()
        else raw_df
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    *,
    strict: bool = False,
    flag_malformed: bool = False,
    multiline: bool | None = None,
    verbatim_text: bool = False,
) -> DataFrame:
    """Read a delimited source into a typed DataFrame, using the given schema or inferring one from all values.

    With `strict`, any missing or unparseable date raises an error. See `parse_fields` for
    `flag_malformed` and `verbatim_text`.
    """
    raw_df = read_raw_fields(spark, path, multiline=multiline)
    column_types = (
        {field.name: field.dataType for field in StructType.fromDDL(schema)}
        if schema
        else infer_types(raw_df)
    )
    if strict:
        require_valid_dates(
            raw_df,
            [
                name
                for name, data_type in column_types.items()
                if data_type == DateType()
            ],
        )
    return parse_fields(
        raw_df, column_types, flag_malformed=flag_malformed, verbatim_text=verbatim_text
    )


def parse_fields(
    raw_df: DataFrame,
    column_types: Mapping[str, DataType],
    *,
    flag_malformed: bool = False,
    verbatim_text: bool = False,
) -> DataFrame:
    """Cast string columns to the given types. Null tokens and unparseable values become null.

    With `flag_malformed`, a `malformed` column flags rows in which a value other than a null token
    failed to parse. With `verbatim_text`, only `\\N` and the empty string are null in string columns.
    """
    parsed_exprs = {
        name: parse_as(name, data_type) for name, data_type in column_types.items()
    }
    if verbatim_text:
        parsed_exprs |= {
            name: nullif(col(quote(name)), lit(""))
            for name in column_types
            if column_types[name] == StringType()
        }
    columns = [expr.alias(name) for name, expr in parsed_exprs.items()]
    if flag_malformed:
        parse_failures = [
            expr.isNull() & ~is_missing(name) for name, expr in parsed_exprs.items()
        ]
        columns.append(reduce(or_, parse_failures).alias(MALFORMED_COL))
    return raw_df.select(*columns)


def profile_fields(raw_df: DataFrame) -> dict[str, ColumnProfile]:
    """Count each column's non-null values and infer the narrowest type that fits: bigint, double or string."""
    exploded_df = raw_df.selectExpr(
        f"posexplode(array({', '.join(map(quote, raw_df.columns))})) AS (position, text)"
    )
    widening_order = (LongType(), DoubleType(), StringType())
    has_known_type = col("position").isin(
        [
            index
            for index, name in enumerate(raw_df.columns)
            if name in KNOWN_COLUMN_TYPES
        ]
    )
    type_rank = (
        when(
            has_known_type
            | (~col("text").contains(".") & parse_as("text", LongType()).isNotNull()),
            0,
        )
        .when(col("text").rlike(DECIMAL_PATTERN), 1)
        .otherwise(2)
    )
    stats_df = (
        exploded_df.filter(~is_missing("text"))
        .groupBy("position")
        .agg(F.max(type_rank), F.count("*"))
    )
    stats_by_position = {
        position: (widening_order[max_rank], count)
        for position, max_rank, count in stats_df.collect()
    }
    profiles = {}
    for position, name in enumerate(raw_df.columns):
        data_type, count = stats_by_position.get(position, (DoubleType(), 0))
        profiles[name] = ColumnProfile(KNOWN_COLUMN_TYPES.get(name, data_type), count)
    return profiles


def infer_types(raw_df: DataFrame) -> dict[str, DataType]:
    """Infer the type of each string column from all of its values."""
    return {name: profile.data_type for name, profile in profile_fields(raw_df).items()}


def _is_splittable(raw_df: DataFrame) -> bool:
    """Check that no input file is gzipped or contains multiline fields. The scan itself runs in parallel."""
    files = raw_df.inputFiles()
    if any(file.endswith(".gz") for file in files):
        return False
    lines = raw_df.sparkSession.read.text([unquote(file) for file in files])
    return lines.filter(
        col("value").contains('"') & ~col("value").rlike(_ROW_PATTERN)
    ).isEmpty()
