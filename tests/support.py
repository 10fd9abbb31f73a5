"""Test helpers for small inputs, landing files and simulated crashes."""

import csv
import json
from collections.abc import Callable
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

from pyspark.sql.types import StructType

from siltgate import Files
from siltgate.sources.folders import FileSystemClient
from siltgate.sources.literals import to_parquet_bytes


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def land_json(folder: Path, records, delivery=None) -> Path:
    path = _make_file_path(folder, delivery, "json")
    path.write_text("".join(json.dumps(record) + "\n" for record in records))
    return path


def land_csv(folder: Path, header, rows, delivery=None) -> Path:
    path = _make_file_path(folder, delivery, "csv")
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows([header, *rows])
    return path


class ParquetFeed:
    """A landing directory that tests append Parquet files to."""

    def __init__(self, folder: Path, schema: str):
        folder.mkdir()
        self._folder = folder
        self.files = Files(folder.name, str(folder), "parquet", schema)

    def add(self, rows) -> None:
        content = to_parquet_bytes(rows, StructType.fromDDL(self.files.schema))
        _make_file_path(self._folder, None, "parquet").write_bytes(content)


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def run_with_crashes(
    job: Callable[[], object], first_attempt_publishes: bool = True
) -> int:
    """Retry ``job`` until it succeeds, allowing at most one data batch to be published per attempt.

    This injects one crash between each pair of consecutive steps. Returns the number of crashes.
    """
    original_move = FileSystemClient.move
    for crash_count in range(50):
        publish_permits = iter([first_attempt_publishes or crash_count > 0])

        def move_or_crash(fs, source, destination, publish_permits=publish_permits):
            is_data_batch = (
                not destination.endswith(".json") and "/event_log/" not in destination
            )
            if is_data_batch and not next(publish_permits, False):
                raise SimulatedCrash(destination)
            original_move(fs, source, destination)

        with patch.object(FileSystemClient, "move", move_or_crash):
            try:
                job()
            except SimulatedCrash:
                continue
        return crash_count
    raise AssertionError("the job makes no progress")


def _make_file_path(folder: Path, delivery, suffix: str) -> Path:
    folder = folder if delivery is None else folder / f"delivery={delivery}"
    folder.mkdir(parents=True, exist_ok=True)
    return folder / f"{uuid4().hex}.{suffix}"
