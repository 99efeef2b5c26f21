"""Tests for delimited files, source directories, staging tables and keyed table upserts."""

import gzip
from datetime import date, datetime
from itertools import product

import pytest

from attrition.functions.parsing import NULL_TOKENS
from attrition.sources import keyed_table
from attrition.sources.delimited import (
    export_table,
    read_delimited,
    read_raw_fields,
    write_delimited,
)
from attrition.sources.keyed_table import KeyedTable, partition_by_bucket
from attrition.sources.staging import StagingTable
from tests.support import assert_rows_equal, get_executed_plan


def test_export_round_trip_is_lossless(spark, frame, tmp_path, settings):
    settings("spark.sql.session.timeZone", "America/New_York")
    # Synthetic values: every short combination of the characters that need special handling in delimited files.
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in product('a ;"\\\n\r\t#\0\ufeff😀', repeat=length)
    ]
    dst_gap_ts = datetime(2019, 3, 10, 2, 30, 0, 1)
    rows = [
        (text, dst_gap_ts, text, text) for text in [*texts, None, "None", "x" * 100_000]
    ]
    df = frame("first STRING, at TIMESTAMP_NTZ, middle STRING, last STRING", rows)
    assert_rows_equal(export_table(spark, df, str(tmp_path / "export")), rows)


def test_repeated_export_warns_and_overwrites(spark, frame, tmp_path, caplog):
    frame("n INT, text STRING", [(1, "a")]).createOrReplaceTempView("exported")
    export_table(spark, "exported", str(tmp_path / "export"), "none")
    assert_rows_equal(
        export_table(spark, "exported", str(tmp_path / "export")), [(1, "a")]
    )
    assert "will be overwritten" in caplog.text
    assert [
        gzip.decompress(part_file.read_bytes())
        for part_file in tmp_path.glob("export/part-*")
    ] == [b"n;text\n1;a\n"]


@pytest.mark.parametrize("name", ["notes.txt", ".settings"])
def test_write_refuses_to_overwrite_directory_with_unrelated_files(
    frame, tmp_path, name
):
    (tmp_path / name).write_text("keep")
    with pytest.raises(FileExistsError, match=name):
        write_delimited(frame("n INT", [(1,)]), str(tmp_path))
    assert (tmp_path / name).exists()


def test_plain_and_gzip_files_are_parsed_consistently(spark, tmp_path):
    # Synthetic files covering every null token, CRLF line endings and malformed fields.
    header = "log_dt;user_id;spent"
    (tmp_path / "a.csv").write_text(
        "\n".join([header, *[f"{token};007;{token}" for token in NULL_TOKENS]])
    )
    crlf_text = "\r\n".join([header, "2019-9-1;NA;1e2", "2019-09-31;1e5;1", ";a; NA"])
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(crlf_text.encode()))
    schema = "log_dt DATE, user_id STRING, spent DOUBLE"
    expected_gzip_rows = [
        (date(2019, 9, 1), None, 100.0, False),
        (None, "1e5", 1.0, True),
        (None, "a", None, True),
    ]
    df = read_delimited(spark, str(tmp_path), schema, flag_malformed=True)
    assert_rows_equal(
        df, [(None, "007", None, False)] * len(NULL_TOKENS) + expected_gzip_rows
    )
    with pytest.raises(ValueError, match="malformed date in log_dt"):
        read_delimited(spark, str(tmp_path), schema, strict=True)


@pytest.mark.parametrize(
    ("name", "note", "is_split"),
    [("a b.csv", 'x;"y', True), ("a.csv", 'x\n"y', False), ("a.csv.gz", "x", False)],
)
def test_large_file_is_cast_to_schema_in_parallel(
    spark, tmp_path, settings, name, note, is_split
):
    settings("spark.sql.files.maxPartitionBytes", "2000")
    quoted_note = '"' + note.replace('"', '""') + '"'
    content = "\n".join(
        [
            "n;note",
            *[f"{n};{quoted_note if n % 700 == 0 else 'plain'}" for n in range(5000)],
        ]
    ).encode()
    (tmp_path / name).write_bytes(
        gzip.compress(content) if name.endswith(".gz") else content
    )
    df = read_delimited(spark, str(tmp_path / name), "n INT, note STRING")
    assert (
        df.rdd.getNumPartitions() > 4
        and ("Exchange" not in get_executed_plan(df)) == is_split
    )
    assert_rows_equal(df, [(n, note if n % 700 == 0 else "plain") for n in range(5000)])
    ordered_df = read_raw_fields(spark, str(tmp_path / name), position="place").orderBy(
        "place"
    )
    assert [int(row.n) for row in ordered_df.collect()] == list(range(5000))


def test_staging_table_replace_overwrites_all_partitions(spark, frame, tmp_path):
    table = StagingTable(
        spark, str(tmp_path), "log_dt DATE, x INT", partition_by=("log_dt",)
    )
    table.replace(frame(table.schema, [(date(2019, 9, 1), 1)]))
    table.replace(frame(table.schema, [(date(2019, 9, 2), 2)]))
    assert_rows_equal(table.read(), [(date(2019, 9, 2), 2)])
    assert [path.name for path in tmp_path.glob("log_dt=*")] == ["log_dt=2019-09-02"]


def test_staging_table_supports_append_query_register_and_truncate(spark, tmp_path):
    table = StagingTable(spark, str(tmp_path / "table"), "user_id STRING, log_dt DATE")
    table.append_query(
        "SELECT :day AS log_dt, id AS user_id FROM range(2)", day=date(2019, 9, 1)
    )
    table.register("staged")
    assert_rows_equal(
        spark.sql("SELECT * FROM staged"),
        [("0", date(2019, 9, 1)), ("1", date(2019, 9, 1))],
    )
    table.truncate()
    truncated_df = spark.read.parquet(table.path)
    assert (truncated_df.count(), truncated_df.dtypes) == (
        0,
        [("user_id", "string"), ("log_dt", "date")],
    )


def test_upserts_replace_rows_by_key_across_snapshots(spark, frame, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "k INT, v INT", ("k",), compact_after=3)
    expected = {}
    assert_rows_equal(table.read(), [])
    for version in range(7):
        updates = {version: version, 0: -version}
        table.upsert(frame("k INT, v INT", updates.items()))
        expected |= updates
        assert_rows_equal(table.read(), expected.items())
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) <= 3


def test_upsert_is_atomic_and_idempotent_per_batch(spark, frame, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path), "k INT, v INT", ("k",))
    table.upsert(frame("k INT, v INT", [(1, 1)]), 0)
    with monkeypatch.context() as patch:
        patch.setattr(keyed_table, "write_text", lambda *_: None)
        table.upsert(frame("k INT, v INT", [(1, 2), (2, 2)]), 1)
    assert_rows_equal(table.read(), [(1, 1)])
    table.upsert(frame("k INT, v INT", [(1, 3)]), 1)
    table.upsert(frame("k INT, v INT", [(1, 4)]), 1)
    assert_rows_equal(table.read(), [(1, 3)])


def test_keyed_table_rejects_changed_partitioning(spark, frame, tmp_path):
    KeyedTable(
        spark, str(tmp_path), "k INT", ("k",), partition_by_bucket("k", 4)
    ).upsert(frame("k INT", [(1,)]))
    with pytest.raises(ValueError, match="is partitioned by"):
        KeyedTable(
            spark, str(tmp_path), "k INT", ("k",), partition_by_bucket("k", 5)
        ).read()


def test_only_updated_partitions_are_compacted(spark, frame, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "k INT, v INT", ("k",), "k % 2", compact_after=2
    )
    for updates in ([(0, 0), (1, 0)], [(2, 1), (3, 1)], [(3, 2)]):
        table.upsert(frame("k INT, v INT", updates))
    assert_rows_equal(table.read(), [(0, 0), (1, 0), (2, 1), (3, 2)])
    partition_dirs = {
        "/".join(path.split("/")[-3:-1]) for path in table.read().inputFiles()
    }
    assert partition_dirs == {
        "version=0/part=0",
        "version=1/part=0",
        "version=2/part=1",
    }
