"""Fixtures for the shared Spark session, the input tables, and a copy of them with edge-case rows added."""

import os
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from attrition.runtime import materialize, create_small_dataframe
from attrition.session import create_local_session
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = SparkSession.getActiveSession() or create_local_session(
        settings=spark_conf
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: create_small_dataframe(spark, rows, schema)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark SQL settings for the duration of a test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key)
        if value is not None:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(settings):
    """Disable automatic broadcast joins and partition coalescing so small inputs are planned like large ones."""
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tiny_dir, tmp_path_factory) -> str:
    return write_edge_case_tables(tiny_dir, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def planted(spark):
    """Return synthetic players whose churn depends mainly on `strong`, less on `weak`, and on no other feature."""
    rng = np.random.default_rng(7)
    pdf = pd.DataFrame(
        rng.normal(size=(600, 4)), columns=["noise", "weak", "strong", "other noise"]
    )
    pdf["constant"] = 3.0
    pdf["is_churned"] = (
        3 * pdf.strong + 1.5 * pdf.weak + rng.normal(size=600) > 4
    ).astype("int32")
    pdf["user_id"] = [f"{i:03}" for i in range(600)]
    return materialize(spark.createDataFrame(pdf).coalesce(2))
