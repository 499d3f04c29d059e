"""Tests for table I/O, file fingerprints, session defaults and the shared scratch directory."""

import csv
from pathlib import Path

import pytest

from bookspark.errors import ConfigurationError, MissingInputError
from bookspark.session import temporary_defaults
from bookspark.sources import files, scratch, tables
from tests.builders import table

EDGE_CASE_STRINGS = [
    " padded ",
    'a,"b"',
    "岚 Ö",
    "two\nlines",
    "",
    None,
    "back\\slash\\",
    "#hash",
    "NULL",
]


def test_overwriting_partitioned_table_removes_stale_partitions(
    spark, tmp_path, setting
):
    setting("spark.sql.sources.partitionOverwriteMode", "dynamic")
    df = spark.range(4).selectExpr("id", "id % 2 AS part")
    tables.write_table(df, str(tmp_path), "numbers", ["part"])
    assert (
        tables.write_table(
            df.filter("id = 0"), str(tmp_path), "numbers", ["part"]
        ).count()
        == 1
    )


def test_missing_input_error_includes_file_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="nothing.parquet"):
        tables.read_table(spark, str(tmp_path), "nothing")


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a")
    fingerprint_before = files.compute_fingerprint(spark, [str(tmp_path)])
    assert files.compute_fingerprint(spark, [str(tmp_path)]) == fingerprint_before
    (tmp_path / "b.csv").write_text("b")
    assert files.compute_fingerprint(spark, [str(tmp_path)]) != fingerprint_before


def test_materialize_writes_to_configured_directory(spark):
    shared_dir = scratch.get_shared_folder(spark)
    assert spark.conf.get(scratch.SHARED_FOLDER_SETTING, "") in shared_dir
    assert all(
        Path(shared_dir).name in file
        for file in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_temporary_defaults_preserve_session_config_and_are_unset_on_exit(spark):
    configured_key = "spark.sql.session.timeZone"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with temporary_defaults(spark, {configured_key: "UTC", unset_key: "7"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "Pacific/Auckland",
            "7",
        )
    assert spark.conf.get(unset_key, None) is None


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "k8s://https://host"])
def test_cluster_master_does_not_fall_back_to_local_directory(master):
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        scratch._get_local_folder(master)
