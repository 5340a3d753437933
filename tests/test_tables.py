"""Tests for CSV I/O, scratch tables and concurrent jobs."""

from __future__ import annotations

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import rand

from martsmith.errors import MartsmithError
from martsmith.session import map_concurrently
from martsmith.sources.formats import CSV, csv_format
from martsmith.sources.scratch import (
    materialize,
    materialized,
    releasing_scratch,
    get_checkpoint_dir,
)
from tests.comparison import assert_results_equal, collect_sorted_rows, utc

SPARK_ERRORS = (PySparkException, Py4JJavaError)


@pytest.mark.parametrize("escape", ['"', "\\"])
def test_csv_round_trip_preserves_text(spark, frame, tmp_path, escape):
    # Synthetic edge cases for CSV parsers.
    texts = [
        "a,b",
        '"',
        '""',
        'say "x"',
        "\\",
        "a\\",
        '\\"',
        " pad ",
        "\ttab",
        "a\nb",
        "a\r\nb",
        "\r",
        "#",
        "　",
    ]
    texts += ["null", "\\N", "😀", "a\x00b", "long " * 20_000, None]
    df = frame("text string, n int", *((value, n) for n, value in enumerate(texts)))
    file_format = csv_format(escape)
    path = str(tmp_path / "rows")
    file_format.writer(df.coalesce(2)).save(path)
    assert_results_equal(file_format.reader(spark, df.schema).load(path), df)


def test_csv_reader_accepts_crlf_and_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "rows.csv").write_bytes(b"a,b\r\nx,1\r\n,2\r\n")
    assert collect_sorted_rows(
        CSV.reader(spark, "a string, b int").load(str(tmp_path))
    ) == [(None, 2), ("x", 1)]
    with pytest.raises(SPARK_ERRORS):
        CSV.reader(spark, "b string, a int").load(str(tmp_path)).collect()


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    scratch_df = materialize(spark.range(5).withColumn("luck", rand()))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in scratch_df.inputFiles()
    )


def test_scratch_table_is_deleted_on_context_exit(spark):
    with materialized(spark.range(5)) as scratch_df:
        files = [Path(file.removeprefix("file:")) for file in scratch_df.inputFiles()]
        assert scratch_df.count() == 5 and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_job_releases_only_scratch_tables_created_by_its_threads(spark):
    existing_df = materialize(spark.range(5))
    with releasing_scratch():
        tables = map_concurrently(spark, lambda n: materialize(spark.range(n)), [1, 2])
        files = [
            Path(file.removeprefix("file:"))
            for table in tables
            for file in table.inputFiles()
        ]
    assert (
        files and not any(file.exists() for file in files) and existing_df.count() == 5
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(MartsmithError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(spark, lambda n: spark.range(n).count(), [30, 2, 11]) == [
        30,
        2,
        11,
    ]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0])
