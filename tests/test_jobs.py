"""Tests for the file-based batch jobs and their CLI."""

import shutil
from collections import Counter
from datetime import date
from pathlib import Path

import pandas as pd
import pytest

from attrition.functions.dates import Period
from attrition.jobs import staged_load
from attrition.jobs.staged_load import TABLES, LoadSettings, StagedLoad
from attrition.jobs.validation import validate_sources
from attrition.modelling.model import ChurnModel
from attrition.plans.common import pack_means_into_arrays
from attrition.plans.sql import load_sql
from attrition.sources.tables import (
    EXTRACT_SCHEMAS,
    WAREHOUSE_SCHEMAS,
    Warehouse,
    read_table,
)
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    read_part_files,
    run,
    run_duckdb_sql,
)


def test_failed_load_resumes_without_rewriting_tables_or_duplicating_rows(
    spark, tiny_dir, tmp_path, monkeypatch
):
    load = StagedLoad(
        Warehouse.from_folder(spark, tiny_dir),
        str(tmp_path),
        attempts=3,
        pause_seconds=0,
    )
    attempts = Counter()
    original_write = staged_load.write_delimited

    def flaky_write(df, path: str) -> None:
        table_name = Path(path).name
        attempts[table_name] += 1
        if table_name == "logins" or (
            table_name == "profiles" and attempts[table_name] == 1
        ):
            raise OSError("made-up outage")
        original_write(df, path)

    def get_completed_file_mtimes() -> dict:
        return {
            path: path.stat().st_mtime_ns
            for name in TABLES[:5]
            for path in tmp_path.glob(f"*/{name}/*")
        }

    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(staged_load, "write_delimited", flaky_write)
        load.run()
    assert (attempts["profiles"], attempts["logins"], load.unfinished()) == (
        2,
        3,
        list(TABLES[5:]),
    )

    with pytest.raises(ValueError, match="Unknown table"):
        load.run("login")
    with pytest.raises(FileNotFoundError, match="not yet loaded: logins"):
        load.run("pings")
    mtimes_before = get_completed_file_mtimes()
    assert list(load.run("logins")) == list(TABLES[5:])
    assert (get_completed_file_mtimes(), load.unfinished()) == (mtimes_before, [])
    assert_tables_equal(
        load.report().toArrow(), run_duckdb_sql(load_sql("staged_load"), tiny_dir)
    )


def test_load_command_applies_window_arguments(spark, tiny_dir, tmp_path):
    window_args = [
        "--churn-window",
        "2019-09-10",
        "2019-09-20",
        "--data-window",
        "2019-09-01",
        "2019-09-03",
    ]
    for name in WAREHOUSE_SCHEMAS:
        read_table(spark, tiny_dir, name).createOrReplaceGlobalTempView(name)
    run(
        spark,
        "load",
        "global_temp",
        tmp_path,
        "--catalog",
        *window_args,
        "--levels",
        10,
        40,
        "--no-export",
    )
    sample_pdf, logins_pdf = (
        pd.read_parquet(tmp_path / "tables" / name) for name in ("sample", "logins")
    )
    assert sample_pdf.level.between(10, 40).all()
    assert sample_pdf.login_last_dt.between(date(2019, 9, 10), date(2019, 9, 19)).all()
    assert set(logins_pdf.log_dt) == {date(2019, 9, 1), date(2019, 9, 2)} and set(
        logins_pdf.user_id
    ) <= set(sample_pdf.user_id)
    assert not (tmp_path / "exports").exists()


def test_latest_churn_window_ends_thirty_days_ago():
    assert LoadSettings.latest(date(2019, 10, 31)).cohort.window == Period(
        date(2019, 9, 1), date(2019, 10, 1)
    )


def test_rows_with_invalid_dates_are_quarantined_unchanged(spark, frame, tmp_path):
    sample_df = frame("user_id STRING", [("a",)])
    logs = {
        "shop": frame(
            "log_dt STRING, user_id STRING, x INT",
            [("2019-9-1", "a", 1), ("2019-09-01", "a", 2), ("9/1", "b", 3)],
        ),
        "empty": frame("log_dt STRING, user_id STRING, y STRING", []),
    }
    day = date(2019, 9, 1)
    quarantine_path = str(tmp_path / "quarantine")
    report_df = validate_sources(sample_df, logs, quarantine_path)
    assert_rows_equal(
        report_df, [("shop", 3, 1, 1, 1, day, day), ("empty", 0, 0, 0, 0, None, None)]
    )
    assert_rows_equal(
        spark.read.parquet(quarantine_path), [("shop", "9/1", "b", 3, None)]
    )
    with pytest.raises(ValueError, match="1 log rows"):
        validate_sources(sample_df, logs, quarantine_path, strict=True)


@pytest.fixture(scope="module")
def sources(small_dir, tmp_path_factory) -> Path:
    """Write the extract as one gzipped CSV per table and split, as an external tool would deliver it."""
    sources_dir = tmp_path_factory.mktemp("sources")
    for split, sql_operator in {"train": "NOT IN", "test": "IN"}.items():
        (sources_dir / split).mkdir()
        for name in EXTRACT_SCHEMAS:
            unlabelled_ids_sql = (
                "SELECT user_id FROM raw_sample WHERE is_churned IS NULL"
            )
            table_pdf = run_duckdb_sql(
                f"FROM {name} WHERE user_id {sql_operator} ({unlabelled_ids_sql})",
                small_dir,
            ).to_pandas()
            path = sources_dir / split / f"{name.removeprefix('raw_')}.csv.gz"
            table_pdf.dropna(axis="columns", how="all").to_csv(
                path, sep=";", index=False
            )
    return sources_dir


def test_pipeline_stages_run_as_separate_commands(spark, sources, tmp_path):
    run(
        spark,
        "build",
        sources,
        tmp_path / "datasets",
        "--days",
        14,
        "--ranges",
        2,
        "--no-more",
    )
    run(
        spark,
        "clean",
        tmp_path / "datasets/test",
        tmp_path / "cleaned",
        "--no-round-missing-age",
    )
    run(
        spark,
        "train",
        tmp_path / "datasets/train",
        tmp_path / "model",
        "--n-estimators",
        3,
    )
    run(
        spark,
        "score",
        tmp_path / "datasets/test",
        tmp_path / "model",
        tmp_path / "scores",
    )
    cleaned_pdf = read_part_files(tmp_path / "cleaned")
    assert cleaned_pdf.notna().all(axis=None) and list(
        cleaned_pdf.filter(like="kd_")
    ) == ["kd_less", "kd_1", "kd_2"]
    for name, prediction_col in {
        "classes": "is_churned",
        "probabilities": "is_churned_proba",
    }.items():
        output_pdf = read_part_files(tmp_path / "scores" / name, ",")
        assert (list(output_pdf), sorted(output_pdf.user_id)) == (
            ["user_id", prediction_col],
            sorted(cleaned_pdf.user_id),
        )


def test_tuned_model_scores_separately_built_dataset(spark, sources, tmp_path):
    range_args = ["--listed", "1:7", "1:28"]
    grid_args = ["--n-estimators", 2, 5, "--max-depth", 2, "--learning-rate", 0.3]
    run(spark, "build", sources, tmp_path / "datasets", *range_args)
    run(
        spark,
        "tune",
        tmp_path / "datasets",
        tmp_path / "tuned",
        *grid_args,
        "--threshold",
        0.05,
    )
    run(
        spark,
        "build",
        sources / "test",
        tmp_path / "later",
        "--one-folder",
        *range_args,
        "--no-less",
        "--no-more",
    )
    run(
        spark,
        "score",
        tmp_path / "later",
        tmp_path / "tuned/model",
        tmp_path / "scores",
    )
    tuned_pdf, rescored_pdf = (
        read_part_files(tmp_path / name / "probabilities", ",")
        for name in ("tuned/predictions", "scores")
    )
    joined_pdf = tuned_pdf.merge(rescored_pdf, on="user_id", how="outer")
    assert (
        joined_pdf.notna().all(axis=None)
        and joined_pdf.is_churned_proba_x.corr(joined_pdf.is_churned_proba_y) > 0.95
    )


def test_train_command_applies_preprocessing_feature_selection_and_hyperparameters(
    spark, sources, tmp_path
):
    range_args = ["--anchor-period", "--ranges", 2]
    run(
        spark,
        "build",
        sources / "train",
        tmp_path / "train",
        "--one-folder",
        "--parquet",
        *range_args,
    )
    preprocessing_args = [
        "--clusters",
        2,
        "--components",
        1,
        "--select",
        "correlation",
        "--threshold",
        0.1,
    ]
    model_args = [
        "--n-estimators",
        2,
        "--row-share",
        0.8,
        "--feature-share",
        0.7,
        "--min-leaf-rows",
        9,
        "--seed",
        5,
    ]
    run(
        spark,
        "train",
        tmp_path / "train.parquet",
        tmp_path / "model",
        *preprocessing_args,
        *model_args,
    )
    model = ChurnModel.load(spark, str(tmp_path / "model"))
    train_df = spark.read.parquet(f"{tmp_path}/train.parquet")
    param_names = (
        "subsamplingRate",
        "featureSubsetStrategy",
        "minInstancesPerNode",
        "seed",
    )
    assert [model.classifier.getOrDefault(name) for name in param_names] == [
        0.8,
        "0.7",
        9,
        5,
    ]
    assert model.preparation[0].transform(train_df).columns[-3:] == [
        "cluster_0",
        "cluster_1",
        "pca_0",
    ]
    assert (
        0 < len(model.features) < 30
        and model.score(train_df).count() == train_df.count()
    )


def test_single_folder_build_accepts_custom_sample_name_and_period(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/players.csv").write_text("user_id;login_last_dt\na;2019-09-20\n")
    (tmp_path / "in/log.csv").write_text(
        "user_id;log_dt;x\na;2019-09-15;1\na;2019-09-14;2\na;2019-09-08;4\n"
    )
    period_args = ["--period", "2019-09-01", "2019-09-10", "--ranges", 2, "--no-less"]
    run(
        spark,
        "build",
        tmp_path / "in",
        tmp_path / "out",
        "--one-folder",
        "--sample",
        "players",
        *period_args,
    )
    assert read_part_files(tmp_path / "out").to_dict("records") == [
        {"user_id": "a", "x_1": 1, "x_2": 2, "x_more": 4}
    ]


def test_parquet_sources_produce_parquet_datasets(spark, tiny_dir, tmp_path):
    for split in ("train", "test"):
        (tmp_path / "sources" / split).mkdir(parents=True)
        for name in EXTRACT_SCHEMAS:
            target_path = (
                tmp_path / "sources" / split / f"{name.removeprefix('raw_')}.parquet"
            )
            shutil.copyfile(Path(tiny_dir, f"{name}.parquet"), target_path)
    run(spark, "build", tmp_path / "sources", tmp_path / "datasets", "--parquet")
    train_df = pack_means_into_arrays(
        spark.read.parquet(str(tmp_path / "datasets/train.parquet"))
    )
    assert_tables_equal(
        train_df.toArrow(), run_duckdb_sql(load_sql("build_dataset"), tiny_dir)
    )
    grid_args = ["--n-estimators", 1, 2, "--max-depth", 1, "--learning-rate", 0.1]
    run(
        spark,
        "tune",
        tmp_path / "datasets",
        tmp_path / "tuned",
        "--parquet",
        *grid_args,
    )
    assert (
        len(pd.read_parquet(tmp_path / "tuned/cleaned/test.parquet"))
        == train_df.count()
    )
