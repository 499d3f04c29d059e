"""Test resuming multi-stage jobs and running jobs from the CLI."""

import pytest

from bookspark import cli
from bookspark.errors import MissingColumnsError
from bookspark.plans import end_to_end
from bookspark.plans.progress import Stage, run_stages
from bookspark.schema import EXPORT_COLUMNS
from bookspark.sources.tables import read_table, table_path
from tests.builders import to_csv_text, make_edge_case_tables


@pytest.fixture
def run_three(spark, tmp_path):
    """Return a three-stage runner that lists the stages run; `failing_stage` fails after writing."""
    (tmp_path / "input").write_text("first")

    def run(failing_stage=None):
        def make_stage(name):
            def write():
                (tmp_path / name).mkdir(exist_ok=True)
                (tmp_path / name / "_SUCCESS").touch()
                if name == failing_stage:
                    raise InterruptedError

            return Stage(name, write, [str(tmp_path / name)])

        return run_stages(
            spark,
            list(map(make_stage, "abc")),
            [str(tmp_path / "input")],
            str(tmp_path),
        )

    return run


def test_job_resumes_at_first_incomplete_stage(run_three):
    with pytest.raises(InterruptedError):
        run_three(failing_stage="b")
    assert run_three() == ["b", "c"]
    assert run_three() == []


def test_interrupted_rerun_invalidates_previous_completion(run_three, tmp_path):
    run_three()
    (tmp_path / "b" / "_SUCCESS").unlink()
    with pytest.raises(InterruptedError):
        run_three(failing_stage="b")
    assert run_three() == ["b", "c"]


def test_changed_input_reruns_all_stages(run_three, tmp_path):
    run_three()
    (tmp_path / "input").write_text("second")
    assert run_three() == ["a", "b", "c"]


def test_schema_is_validated_before_any_write(spark, odd_folder, tmp_path):
    with pytest.raises(MissingColumnsError):
        end_to_end.run_all_stages(
            spark, table_path(odd_folder, "booking_facts"), str(tmp_path)
        )
    assert not list(tmp_path.iterdir())


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda command_line: cli.main(command_line.split())


def test_cli_builds_feature_report_from_csv_export(command, tmp_path, capsys):
    csv_without_city = to_csv_text(
        make_edge_case_tables()["raw_bookings"], EXPORT_COLUMNS[:-1]
    )
    (tmp_path / "export.csv").write_text(csv_without_city, encoding="utf-8")
    assert command(f"run-all --export {tmp_path}/export.csv --output {tmp_path}") == 0
    assert command(f"select --dataset {tmp_path}/modeling --output {tmp_path}") == 0
    assert "overall_preview_rank" in capsys.readouterr().out
    assert (tmp_path / "feature_selection_report.csv").exists()


def test_cli_runs_streams_and_named_queries(spark, command, odd_folder, tmp_path):
    updates_path = table_path(odd_folder, "booking_updates")
    assert command(f"stream-status --updates {updates_path} --output {tmp_path}") == 0
    assert (
        command(f"query booking_overview --tables {odd_folder} --output {tmp_path}")
        == 0
    )
    assert (tmp_path / "latest_status" / "batch=0").is_dir()
    assert read_table(spark, str(tmp_path), "booking_overview").count() == 1


def test_cli_reports_failure_in_one_line(command, tmp_path, capsys):
    assert command(f"check --export {tmp_path}/absent.csv") == 1
    assert (
        capsys.readouterr().err
        == f"bookspark: Input does not exist: {tmp_path}/absent.csv\n"
    )
