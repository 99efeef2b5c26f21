"""Properties of the plans that matter on a cluster, checked on small data."""

import re
from dataclasses import replace
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import xxhash64

from attrition import runtime
from attrition.features.cleaning import Cleaner
from attrition.jobs.staged_load import StagedLoad, extract_activity
from attrition.operators.dataset import StaticRows, build_dataset
from attrition.operators.lookback import LookbackAggregator, ranges_from_bounds
from attrition.operators.neighbours import find_nearest_neighbours
from attrition.operators.profiles import get_latest_personal_records
from attrition.operators.records import sample_by_hash
from attrition.operators.rollups import aggregate_daily_abuser_sessions
from attrition.operators.vectors import (
    ROWS_PER_TASK_SETTING,
    checkpoint_deterministically,
)
from attrition.plans import datasets, warehouse
from attrition.sources.tables import Warehouse
from tests.support import assert_rows_equal, get_executed_plan


def test_filters_and_column_choices_reach_the_scan(spark, tiny_dir):
    plan = get_executed_plan(warehouse.daily_logins(spark, tiny_dir))
    assert (
        "EqualTo(event_type,login)" in plan
        and "note" not in plan
        and "server_pings" not in plan
    )


def test_days_out_of_every_anchors_reach_are_not_read(spark, frame, tmp_path):
    days = [("a", date(2019, 9, day), float(day)) for day in range(1, 13)]
    frame("user_id STRING, log_dt DATE, x DOUBLE", days).write.parquet(
        str(tmp_path / "log"), partitionBy="log_dt"
    )
    log = spark.read.parquet(str(tmp_path / "log"))
    for day in ("03", "10"):
        for part in tmp_path.glob(f"log/log_dt=2019-09-{day}/part-*"):
            part.write_text("made-up damage that a scan would trip over")
    sample = frame(
        "user_id STRING, login_last_dt STRING",
        [("a", "2019-09-06"), ("b", "2019-09-10")],
    )
    assert_rows_equal(
        build_dataset(sample, {"log": log}, ranges_from_bounds([(2, 3)])),
        [("a", 4.5), ("b", None)],
    )


def test_the_dataset_shuffles_each_source_once_and_stays_in_the_jvm(spark, tiny_dir):
    plan = get_executed_plan(datasets.build_dataset(spark, tiny_dir))
    assert plan.count("Exchange hashpartitioning") == 7
    assert not re.search("Python|Arrow", plan)


def test_a_sample_too_large_to_broadcast_costs_each_log_one_shuffle_of_its_rows(
    spark, tiny_dir, settings
):
    settings("spark.sql.autoBroadcastJoinThreshold", "1")
    plan = get_executed_plan(datasets.build_dataset(spark, tiny_dir))
    assert "Broadcast" not in plan and not re.search(
        r"Exchange hashpartitioning\([^)]*log_dt", plan
    )
    assert plan.count("Exchange hashpartitioning(user_id") == 7


def test_a_shuffled_log_is_sorted_only_if_a_tasks_anchors_are_too_many_to_hash(
    frame, as_if_large, settings
):
    anchors = [
        ("a", "2019-09-06"),
        ("a", "2019-09-05"),
        ("b", "2019-09-06"),
        ("c", None),
        (None, "2019-09-06"),
    ]
    days = [
        (user, f"2019-09-0{day}", float(day))
        for user in ("a", "b", "b", "c", "d", None)
        for day in range(1, 9)
    ]
    sample = frame("user_id STRING, login_last_dt STRING", anchors)
    log = frame("user_id STRING, log_dt STRING, x DOUBLE", days)
    hashed = LookbackAggregator(sample, ranges_from_bounds([(1, 2)])).means(log)
    assert "ShuffledHashJoin" in get_executed_plan(
        hashed
    ) and "Sort" not in get_executed_plan(hashed)
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1")
    merged = LookbackAggregator(sample, ranges_from_bounds([(1, 2)])).means(log)
    assert "SortMergeJoin" in get_executed_plan(merged)
    for means in (hashed, merged):
        assert_rows_equal(means, [("a", 5.0), ("b", 5.5)])


def test_the_five_event_tables_are_loaded_from_one_scan(spark, tiny_dir, tmp_path):
    tables = Warehouse.from_folder(spark, tiny_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    events = tables.game_events.mapInArrow(counted, tables.game_events.schema)
    load = StagedLoad(replace(tables, game_events=events), str(tmp_path))
    for name in ("sample", "reports", "logins", "pings", "sessions", "shop"):
        assert not load.fill(name).isEmpty()
    assert rows_read.value == tables.game_events.count()


def test_events_are_narrowed_to_the_window_and_the_sample_before_they_are_rolled_up(
    spark, tiny_dir, frame, settings
):
    settings("spark.sql.maxMetadataStringLength", "1000")
    plan = get_executed_plan(
        extract_activity(
            Warehouse.from_folder(spark, tiny_dir), frame("user_id STRING", [("1",)])
        )
    )
    assert "GreaterThanOrEqual(event_ts" in plan and plan.rindex(
        "HashAggregate"
    ) < plan.index("LeftSemi")


@pytest.mark.parametrize(
    "query", [warehouse.warehouse_to_dataset, warehouse.cohort_funnel]
)
def test_large_inputs_meet_no_broadcast_and_no_cross_join(
    spark, tiny_dir, as_if_large, query
):
    assert not re.search(
        "Broadcast|Cartesian", get_executed_plan(query(spark, tiny_dir))
    )


@pytest.fixture
def hot_rows(spark, as_if_large, settings):
    """Rows of which a third belong to player 0, with Spark's idea of a large partition scaled down to match."""
    settings("spark.sql.shuffle.partitions", "32")
    settings("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1KB")
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1KB")
    return spark.range(60_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS user_id")


def count_skew_joins(frame) -> int:
    """Run a frame and count the joins in which Spark split a hot key."""
    frame.toArrow()
    return get_executed_plan(frame).count("SortMergeJoin(skew=true)")


def test_tied_versions_of_a_hot_player_are_split_over_tasks(hot_rows):
    versions = hot_rows.selectExpr(
        "user_id", "md5(string(id)) AS phone", "1 AS created"
    )
    newest = get_latest_personal_records(versions).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    sizes = newest.toPandas().task.value_counts()
    assert sizes.sum() == 60_000 and sizes.max() < 6_000


def test_the_log_of_a_hot_player_is_split(hot_rows):
    sample = hot_rows.selectExpr("id AS user_id", "'2019-09-30' AS login_last_dt")
    means = LookbackAggregator(sample).means(
        hot_rows.selectExpr("user_id", "'2019-09-30' AS log_dt", "id AS x")
    )
    assert count_skew_joins(means) == 1
    assert (means.count(), means.where("user_id = 0").first().x_1) == (40_001, 29_998.5)


def test_the_log_of_a_hot_player_is_also_split_when_the_anchors_are_hashed(
    hot_rows, frame
):
    sample = frame(
        "user_id BIGINT, login_last_dt STRING",
        [(user, "2019-09-30") for user in range(300)],
    )
    means = LookbackAggregator(sample).means(
        hot_rows.selectExpr("user_id", "'2019-09-30' AS log_dt", "id AS x")
    )
    assert means.toArrow().sort_by("user_id")["x_1"].to_pylist() == [
        29_998.5,
        *(n for n in range(300) if n % 3),
    ]
    assert "ShuffledHashJoin(skew=true)" in get_executed_plan(means)


def test_a_hot_player_and_a_hot_match_are_split(hot_rows):
    events = hot_rows.selectExpr(
        "xxhash64(user_id) AS user_id",
        "xxhash64(if(id % 3 = 1, 0, id)) AS match_id",
        "xxhash64(id + 1) AS target_user_id",
        "if(id % 100 = 0, 'report', 'match') AS event_type",
        "timestamp_seconds(id) AS event_ts",
    )
    assert count_skew_joins(aggregate_daily_abuser_sessions(events)) == 2


@pytest.mark.parametrize("static_rows", [StaticRows.EVERY, StaticRows.MATCHED])
def test_both_the_profiles_and_the_log_of_a_hot_player_are_split(hot_rows, static_rows):
    sample = hot_rows.selectExpr("id AS user_id", "'2019-09-30' AS login_last_dt")
    sources = {
        "profiles": hot_rows.selectExpr("user_id", "md5(string(id)) AS line_no"),
        "log": hot_rows.selectExpr("user_id", "'2019-09-30' AS log_dt", "id AS x"),
    }
    assert (
        count_skew_joins(build_dataset(sample, sources, static_rows=static_rows)) == 2
    )


def test_many_players_with_equal_features_are_split(hot_rows):
    points = hot_rows.selectExpr(
        "md5(string(id)) AS user_id", "array(double(user_id % 200)) AS vector"
    )
    assert count_skew_joins(find_nearest_neighbours(points)) == 1


@pytest.mark.parametrize("fit", [Cleaner().fit])
def test_more_columns_take_no_more_jobs(spark, fit):
    def jobs(width: int) -> int:
        features = [f"id * {index + 1} % 997 AS x{index}" for index in range(width)]
        group = f"{fit.__name__} {width}"
        spark.sparkContext.setJobGroup(group, group)
        fit(spark.range(1000).selectExpr("id % 2 AS is_churned", *features))
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert 0 < jobs(40) <= jobs(2) + 1


@pytest.mark.parametrize(("rows", "tasks"), [(99, 1), (250, 3), (4050, 41)])
def test_a_fit_has_as_many_tasks_as_its_rows_need(spark, settings, rows, tasks):
    settings(ROWS_PER_TASK_SETTING, "100")
    assert (
        checkpoint_deterministically(
            spark.range(rows).toDF("user_id"), rows
        ).rdd.getNumPartitions()
        == tasks
    )


@pytest.mark.parametrize(
    ("size", "tasks"),
    [(0, 1), (25_000, 3), (2_000_000, 24), (14_000_000, 24), (30_000_000, 48)],
)
def test_a_large_fit_gets_fuller_tasks_before_it_gets_more(spark, size, tasks):
    assert (
        checkpoint_deterministically(
            spark.range(100).toDF("user_id"), size
        ).rdd.getNumPartitions()
        == tasks
    )


def test_a_bounded_sample_is_thinned_before_it_is_gathered(spark):
    rows = spark.range(100_000, numPartitions=50)
    sample = sample_by_hash(rows, 100, xxhash64("id"))
    assert sample.collect() == rows.orderBy(xxhash64("id")).take(100)
    assert get_executed_plan(sample).index("TakeOrdered") < get_executed_plan(
        sample
    ).index("Filter")


def test_checkpoints_go_to_the_configured_folder(spark):
    stored = runtime.materialize(spark.range(3))._jdf.queryExecution().analyzed().rdd()
    assert spark.conf.get("spark.checkpoint.dir") in stored.getCheckpointFile().get()


def test_a_cluster_must_name_its_shared_folder():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(cluster)


def test_rows_are_stored_by_compiled_code_and_the_session_is_left_as_it_was(
    spark, settings, monkeypatch
):
    name = "spark.sql.codegen.hugeMethodLimit"
    rows = spark.range(3)
    monkeypatch.setattr(type(rows), "checkpoint", lambda _: spark.conf.get(name))
    settings(name, "20000")
    assert (runtime.materialize(rows), spark.conf.get(name)) == ("20000", "20000")
    spark.conf.unset(name)
    assert (runtime.materialize(rows), spark.conf.get(name, None)) == ("8000", None)
    with runtime.compiled_code(spark):
        assert (runtime.materialize(rows), spark.conf.get(name)) == ("8000", "8000")
    assert spark.conf.get(name, None) is None


def test_code_that_stores_rows_can_be_sent_to_a_task(spark, settings):
    settings(runtime.METHOD_LIMIT_SETTING, "8000")
    spark.conf.unset(runtime.METHOD_LIMIT_SETTING)
    with runtime.compiled_code(spark):
        assert callable(cloudpickle.loads(cloudpickle.dumps(runtime.materialize)))
