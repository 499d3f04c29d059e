"""Progress tracking that lets a multi-stage job resume after an interruption."""

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from bookspark.sources import files

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """An idempotent pipeline step and the paths of its output tables."""

    name: str
    run: Callable[[], object]
    tables: Sequence[str] = ()


def run_stages(
    spark: SparkSession,
    stages: Sequence[Stage],
    input_paths: Sequence[str],
    folder: str,
) -> list[str]:
    """Run incomplete stages in order and return their names.

    Completion is recorded by a marker in ``<folder>/progress``. The marker is cleared before the
    stage writes anything, and stores the previous stage's run ID (or the input fingerprint), so
    partially written or stale tables are never treated as complete.
    """
    upstream_id = files.compute_fingerprint(spark, input_paths)
    executed = []
    for stage in stages:
        marker_path = f"{folder}/progress/{stage.name}.json"
        marker = read_progress_marker(spark, marker_path)
        outputs_complete = all(
            files.exists(spark, f"{table}/_SUCCESS") for table in stage.tables
        )
        if marker.get("based_on") == upstream_id and outputs_complete:
            log.info("Stage %s is already finished", stage.name)
        else:
            log.info("Running stage %s", stage.name)
            write_note(spark, marker_path, {})
            stage.run()
            marker = {"based_on": upstream_id, "run": uuid.uuid4().hex}
            write_note(spark, marker_path, marker)
            executed.append(stage.name)
        upstream_id = marker["run"]
    return executed


def write_note(spark: SparkSession, path: str, marker: dict) -> None:
    """Write a progress marker as JSON."""
    files.write_text(spark, path, json.dumps(marker))


def read_progress_marker(spark: SparkSession, path: str) -> dict:
    """Read a progress marker, returning an empty dict if it is missing or partially written."""
    try:
        return (
            json.loads(files.read_text(spark, path))
            if files.exists(spark, path)
            else {}
        )
    except json.JSONDecodeError:
        return {}
