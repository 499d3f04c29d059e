"""Test that streaming results match batch results regardless of batching, order and restarts."""

import random
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from bookspark.sources.tables import read_table, stream_parquet
from bookspark.streaming import current_state, intake, tables
from bookspark.streaming.tables import AppendTable, UpsertTable
from tests.builders import TABLE_TYPES, to_arrow_table, make_edge_case_tables
from tests.comparing import assert_same_rows, run_statement

# Maps each reference statement to its job factory, streaming source table and any static tables.
JOBS = {
    "stream_ingest_files": (intake.ingest_files, "booking_files"),
    "stream_validate_bookings": (intake.validate_bookings, "raw_bookings"),
    "stream_dedup_bookings": (intake.deduplicate_bookings, "raw_bookings"),
    "stream_risk_scoring": (intake.score_risk, "raw_bookings", "bookings"),
    "stream_hotel_day_demand": (current_state.track_hotel_demand, "bookings"),
    "stream_latest_status": (current_state.track_latest_status, "booking_updates"),
    "stream_daily_cancellations": (
        current_state.track_cancellations,
        "booking_updates",
        "bookings",
    ),
}
BATCH_COUNT = 4


def run_with_restarts(spark, name, folder, work_dir):
    """Stream randomly ordered rows from four files and return the job's result.

    The job is restarted after the first micro-batch, and again after a failure injected between
    writing and committing the third.
    """
    job_factory, source_table, *static_tables = JOBS[name]
    rows = make_edge_case_tables()[source_table]
    random.Random(1).shuffle(rows)
    (work_dir / "in").mkdir()

    def write_input_file(file_index):
        arrow_table = to_arrow_table(source_table, rows[file_index::BATCH_COUNT])
        pq.write_table(arrow_table, work_dir / "in" / f"{file_index}.parquet")

    def create_job():
        stream_df = stream_parquet(
            spark, f"{work_dir}/in", TABLE_TYPES[source_table], files_per_batch=1
        )
        return job_factory(
            stream_df,
            *(read_table(spark, folder, table_name) for table_name in static_tables),
            str(work_dir),
        )

    def write_then_fail(batch_df, batch_id):
        failing_job.write_batch(batch_df, batch_id)
        if batch_id == 2:
            raise InterruptedError("stopped between writing and committing")

    write_input_file(0)
    create_job().catch_up()
    for file_index in range(1, BATCH_COUNT):
        write_input_file(file_index)
    failing_job = create_job()
    with pytest.raises(StreamingQueryException, match="between writing and committing"):
        replace(failing_job, write_batch=write_then_fail).catch_up()
    return create_job().catch_up()


@pytest.mark.parametrize("name", JOBS)
def test_stream_output_is_exactly_once_across_restarts(
    spark, odd_folder, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(tables, "COMPACTION_INTERVAL", 2)
    actual_df = run_with_restarts(spark, name, odd_folder, tmp_path)
    assert_same_rows(actual_df, run_statement(name, odd_folder))


def test_streaming_ingest_accepts_same_records_as_batch_job(
    spark, odd_folder, tmp_path
):
    run_with_restarts(spark, "stream_ingest_files", odd_folder, tmp_path)
    accepted_df = spark.read.parquet(f"{tmp_path}/accepted").drop("batch")
    assert_same_rows(accepted_df, run_statement("ingest_booking_files", odd_folder))


def test_every_row_passes_validation_or_is_quarantined(spark, odd_folder, tmp_path):
    run_with_restarts(spark, "stream_validate_bookings", odd_folder, tmp_path)
    raw_df = read_table(spark, odd_folder, "raw_bookings")
    valid_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/{name}").select(raw_df.columns)
        for name in ("passed", "quarantined")
    )
    assert_same_rows(valid_df.union(quarantined_df), raw_df)


def test_upsert_table_reads_only_committed_batches(spark, tmp_path):
    upsert_table = UpsertTable(
        AppendTable(str(tmp_path), "key bigint, value int"), ["key"]
    )
    assert upsert_table.read(spark).isEmpty()
    for batch_id in range(3):
        updates_df = spark.range(batch_id, batch_id + 2)
        upsert_table.upsert(
            updates_df.selectExpr("id AS key", f"{batch_id} AS value"), batch_id
        )
    (tmp_path / "batch=2" / "_SUCCESS").unlink()
    assert dict(upsert_table.read(spark).collect()) == {0: 0, 1: 1, 2: 1}
    assert dict(upsert_table.read(spark, before=1).collect()) == {0: 0, 1: 0}


def test_compaction_rewrites_only_changed_partitions_and_removes_obsolete_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACTION_INTERVAL", 2)
    upsert_table = UpsertTable(
        AppendTable(str(tmp_path), "key bigint, value int"), ["key"], "key div 10"
    )
    for batch_id in range(6):
        updates_df = spark.range(0, 30 if batch_id == 0 else 1, 5, 1)
        upsert_table.upsert(
            updates_df.selectExpr("id AS key", f"{batch_id} AS value"), batch_id
        )

    data_dirs = {
        str(file.parent.relative_to(tmp_path)) for file in tmp_path.rglob("*.parquet")
    }
    compacted_dirs = {
        f"compacted/batch={batch}/part={part}"
        for batch, part in [(3, 0), (1, 1), (1, 2)]
    }
    assert data_dirs == {"batch=4", "batch=5"} | compacted_dirs
    assert dict(upsert_table.read(spark).collect()) == {
        0: 5,
        5: 0,
        10: 0,
        15: 0,
        20: 0,
        25: 0,
    }
    matched_df = upsert_table.read_keys(spark.range(15, 17).toDF("key"), before=6)
    assert matched_df.collect() == [(15, 0)]
    assert not [
        file for file in matched_df.inputFiles() if "part=0" in file or "part=2" in file
    ]
