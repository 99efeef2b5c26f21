"""Tests that streaming tables match their batch equivalents despite late data, replays and a crash between batches."""

from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, pmod

from attrition.columns import ANCHOR_DATE_COL, LOG_DATE_COL
from attrition.functions.parsing import parse_date
from attrition.operators.lookback import LookbackAggregator, get_measure_columns
from attrition.operators.profiles import get_latest_personal_records
from attrition.operators.rollups import (
    ACTIVITY_ROLLUPS,
    SESSION_ROLLUP,
    aggregate_daily_activity,
)
from attrition.runtime import materialize
from attrition.sources.tables import read_table
from attrition.streaming.daily_activity import DailyActivityTable
from attrition.streaming.feeds import (
    StreamingTable,
    start_table_stream,
    read_table_stream,
)
from attrition.streaming.lookback_means import LookbackTable
from attrition.streaming.personal_records import PersonalRecordTable
from tests.support import assert_rows_equal


@dataclass
class CrashAfterSecondBatch:
    """Table wrapper that fails after writing the second batch but before Spark commits it, so a restart replays it."""

    table: StreamingTable

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.apply(batch, batch_id)
        if batch_id == 1:
            raise RuntimeError("made-up crash")

    def batches(self) -> set[int]:
        return self.table.batches()


@contextmanager
def unreadable(files: list[Path]):
    """Replaces files, for a while, by made-up damage that a scan would trip over."""
    original_contents = {file: file.read_bytes() for file in files}
    for file in files:
        file.write_text("damage")
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


@pytest.fixture(params=["streamed", "numbered backwards"])
def stream_into(spark, awkward_dir, tmp_path, request):
    def apply_batches_out_of_order(
        table: StreamingTable, source_name: str
    ) -> DataFrame:
        source_df = read_table(spark, awkward_dir, source_name)
        for batch_id in (1, 0, 1):
            table.apply(
                source_df.filter(pmod(F.hash(*source_df.columns), 2) == batch_id),
                batch_id,
            )
        return table.read()

    def run_stream_with_restart(table: StreamingTable, source_name: str) -> DataFrame:
        input_dir = str(tmp_path / "files")
        checkpoint_dir = str(tmp_path / "checkpoint")
        read_table(spark, awkward_dir, source_name).repartition(3).write.parquet(
            input_dir
        )
        stream_df = read_table_stream(spark, input_dir, source_name, files_per_batch=1)
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            start_table_stream(
                stream_df, CrashAfterSecondBatch(table), checkpoint_dir
            ).awaitTermination()
        start_table_stream(stream_df, table, checkpoint_dir).awaitTermination()
        return table.read()

    return (
        run_stream_with_restart
        if request.param == "streamed"
        else apply_batches_out_of_order
    )


def test_daily_activity_matches_batch_result(spark, awkward_dir, tmp_path, stream_into):
    streamed_df = stream_into(
        DailyActivityTable(spark, str(tmp_path / "table")), "game_events"
    )
    expected_df = aggregate_daily_activity(
        read_table(spark, awkward_dir, "game_events"), *ACTIVITY_ROLLUPS
    )
    assert_rows_equal(streamed_df.drop("last_delivery"), expected_df.collect())


def test_lookback_means_match_batch_result(spark, awkward_dir, tmp_path, stream_into):
    sample_df, log_df = (
        read_table(spark, awkward_dir, name) for name in ("raw_sample", "raw_sessions")
    )
    streamed_df = stream_into(
        LookbackTable(sample_df, str(tmp_path / "table"), get_measure_columns(log_df)),
        "raw_sessions",
    )
    valid_sample_df, valid_log_df = (
        df.filter(parse_date(date_col).isNotNull())
        for df, date_col in ((sample_df, ANCHOR_DATE_COL), (log_df, LOG_DATE_COL))
    )
    expected = LookbackAggregator(valid_sample_df).means(valid_log_df).collect()
    assert {row.user_id for row in expected} == {
        row.user_id for row in valid_sample_df.join(valid_log_df, "user_id").collect()
    }
    assert_rows_equal(streamed_df, expected)


def test_personal_records_match_batch_result(spark, awkward_dir, tmp_path, stream_into):
    streamed_df = stream_into(
        PersonalRecordTable(spark, str(tmp_path / "table")), "personal_data"
    )
    assert_rows_equal(
        streamed_df,
        get_latest_personal_records(
            read_table(spark, awkward_dir, "personal_data")
        ).collect(),
    )


def test_handles_overlapping_replayed_empty_and_out_of_order_batches(
    spark, awkward_dir, tmp_path
):
    events_df = read_table(spark, awkward_dir, "game_events")
    table = DailyActivityTable(spark, str(tmp_path), [SESSION_ROLLUP])
    batches = [
        (4, "false"),
        (3, "event_id % 3 = 0"),
        (1, "event_id % 2 = 0"),
        (3, "event_id % 3 = 0"),
    ]
    for batch_id, condition in [*batches, (2, "event_id % 2 != 0")]:
        table.apply(events_df.filter(condition), batch_id)
    assert_rows_equal(
        table.read().drop("last_delivery"),
        aggregate_daily_activity(events_df, SESSION_ROLLUP).collect(),
    )
    latest_batch_activity_df = aggregate_daily_activity(
        events_df.filter("event_id % 3 = 0"), SESSION_ROLLUP
    )
    assert (
        table.read().filter("last_delivery = 3").count()
        == latest_batch_activity_df.count()
    )


def test_batch_skips_unaffected_date_partitions_and_replay_writes_nothing(
    spark, tiny_dir, tmp_path
):
    events_df = read_table(spark, tiny_dir, "game_events")
    table = DailyActivityTable(spark, str(tmp_path), [SESSION_ROLLUP])
    is_late = expr("date(event_ts) = '2019-09-05' AND event_id % 2 = 0")
    table.apply(events_df.filter(~is_late), 1)
    existing_files = set(tmp_path.rglob("*.parquet"))
    with unreadable(
        [file for file in existing_files if file.parent.name != "part=20190905"]
    ):
        table.apply(events_df.filter(is_late), 2)
        paths_before_replay = set(tmp_path.rglob("*"))
        table.apply(events_df.filter(is_late), 2)
    assert set(tmp_path.rglob("*")) == paths_before_replay
    assert {
        file.parent.name for file in set(tmp_path.rglob("*.parquet")) - existing_files
    } == {"part=20190905"}
    assert_rows_equal(
        table.read().drop("last_delivery"),
        aggregate_daily_activity(events_df, SESSION_ROLLUP).collect(),
    )


def test_batch_skips_unaffected_player_buckets(spark, tiny_dir, tmp_path):
    versions_df = read_table(spark, tiny_dir, "personal_data")
    table = PersonalRecordTable(spark, str(tmp_path))
    player_df = versions_df.filter(col("user_id") == versions_df.first().user_id)
    table.apply(player_df, 0)
    (player_bucket,) = {file.parent.name for file in tmp_path.rglob("*.parquet")}
    table.apply(versions_df, 1)
    existing_files = set(tmp_path.rglob("*.parquet"))
    with unreadable(
        [file for file in existing_files if file.parent.name != player_bucket]
    ):
        table.apply(player_df, 2)
    assert {
        file.parent.name for file in set(tmp_path.rglob("*.parquet")) - existing_files
    } == {player_bucket}
    assert_rows_equal(
        table.read(),
        get_latest_personal_records(
            versions_df.union(player_df).union(player_df)
        ).collect(),
    )


def test_rejects_new_checkpoint_for_table_with_committed_batches(
    spark, tiny_dir, tmp_path
):
    table = PersonalRecordTable(spark, str(tmp_path / "table"))
    table.apply(read_table(spark, tiny_dir, "personal_data"), 0)
    with pytest.raises(ValueError, match="does not know"):
        start_table_stream(
            read_table_stream(spark, str(tmp_path), "personal_data"),
            table,
            str(tmp_path / "checkpoint"),
        )
