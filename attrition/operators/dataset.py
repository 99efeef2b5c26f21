"""Build the wide feature table: one row per player, with static attributes and lookback-window means."""

from collections import Counter
from collections.abc import Mapping, Sequence
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr

from attrition.columns import (
    ANCHOR_DATE_COL,
    LOG_DATE_COL,
    LABEL_COL,
    LINE_NUMBER_COL,
    USER_ID_COL,
    require_columns,
)
from attrition.functions.sql_text import quote
from attrition.operators.lookback import (
    WEEKLY_RANGES,
    DayRange,
    LookbackAggregator,
    get_measure_columns,
)
from attrition.operators.records import deduplicate_by_key, skew_aware_join

SAMPLE_COLUMNS = (USER_ID_COL, LABEL_COL, "level", "donate_total")


class StaticRows(Enum):
    """How to handle players with no rows or multiple rows in a static source."""

    FIRST = "first"
    """Deduplicate to one row per player, ordered by `line_no`, then by attributes. Unmatched players get nulls."""

    EVERY = "every"
    """Keep every source row, with its `line_no`. Unmatched players get nulls (left join)."""

    MATCHED = "matched"
    """Keep every source row, with its `line_no`. Unmatched players are dropped (inner join)."""


def build_dataset(
    sample_df: DataFrame,
    sources: Mapping[str, DataFrame],
    ranges: Sequence[DayRange] = WEEKLY_RANGES,
    static_rows: StaticRows = StaticRows.FIRST,
) -> DataFrame:
    """Join a sample with any number of sources.

    A source with a `log_dt` column is treated as a log, and each of its measure columns is averaged over
    each range. Any other source is static and is joined without aggregation. Reducing a source to one row
    per player shuffles it by player id, and the joins reuse that partitioning.
    """
    require_columns(sample_df, [USER_ID_COL, ANCHOR_DATE_COL], "the sample")
    aggregator = LookbackAggregator(sample_df, ranges)
    base_df = sample_df.select(
        *[name for name in SAMPLE_COLUMNS if name in sample_df.columns]
    )
    static_dfs = [
        source_df
        for source_df in sources.values()
        if LOG_DATE_COL not in source_df.columns
    ]
    lookback_dfs = [
        aggregator.means(log_df)
        for log_df in sources.values()
        if LOG_DATE_COL in log_df.columns and get_measure_columns(log_df)
    ]
    if static_rows is StaticRows.FIRST:
        static_dfs = [_deduplicate_by_user(source_df) for source_df in static_dfs]
    _check_distinct_columns([base_df, *static_dfs, *lookback_dfs])

    # Pack each log's means into a single struct column to keep the generated join code small.
    joined_df = base_df
    for index, df in enumerate(lookback_dfs):
        packed_df = df.select(
            USER_ID_COL,
            expr(f"struct({', '.join(_attribute_columns(df))}) AS _means_{index}"),
        )
        joined_df = joined_df.join(packed_df.hint("merge"), USER_ID_COL, "left")
    for source_df in static_dfs:
        if static_rows is StaticRows.FIRST:
            joined_df = joined_df.join(source_df.hint("merge"), USER_ID_COL, "left")
        else:
            static_df = (
                source_df
                if static_rows is StaticRows.MATCHED
                else _add_missing_players(source_df, base_df)
            )
            joined_df = skew_aware_join(static_df, joined_df, [USER_ID_COL])
    attribute_cols = [
        name for df in (base_df, *static_dfs) for name in _attribute_columns(df)
    ]
    return joined_df.selectExpr(
        USER_ID_COL,
        *attribute_cols,
        *[f"_means_{index}.*" for index in range(len(lookback_dfs))],
    )


def _attribute_columns(df: DataFrame) -> list[str]:
    return [quote(name) for name in df.columns if name != USER_ID_COL]


def _deduplicate_by_user(source_df: DataFrame) -> DataFrame:
    order_cols = sorted(source_df.columns, key=lambda name: name != LINE_NUMBER_COL)
    return deduplicate_by_key(
        source_df, [USER_ID_COL], [asc_nulls_last(quote(name)) for name in order_cols]
    ).drop(LINE_NUMBER_COL)


def _add_missing_players(source_df: DataFrame, players_df: DataFrame) -> DataFrame:
    """Add a null-filled row for each missing player, so an inner join keeps them and can still split skewed keys."""
    missing_df = players_df.select(USER_ID_COL).join(
        source_df.select(USER_ID_COL).distinct(), USER_ID_COL, "left_anti"
    )
    return source_df.unionByName(missing_df, allowMissingColumns=True)


def _check_distinct_columns(dfs: Sequence[DataFrame]) -> None:
    columns = [name for df in dfs for name in df.columns if name != USER_ID_COL]
    duplicate_cols = sorted(
        name for name, count in Counter(map(str.lower, columns)).items() if count > 1
    )
    if duplicate_cols:
        raise ValueError(
            f"More than one source provides these columns: {', '.join(duplicate_cols)}"
        )
