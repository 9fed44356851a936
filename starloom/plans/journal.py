"""Durable journal of the stages that a warehouse refresh has completed."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from starloom.sources.files import write_text_atomically, list_names, read_text


@dataclass(frozen=True)
class StageRecord:
    """A completed stage's run number, row and issue counts and, if reusable, file fingerprint."""

    run: int
    row_count: int
    issue_count: int
    fingerprint: str | None = None


class Journal:
    """Tracks a refresh in a directory with one small file per started run and completed stage.

    A stage is recorded only after its output is fully written, so the journal, not the presence of
    output files, is the source of truth. Each new refresh starts with a new, empty directory.
    """

    def __init__(self, spark: SparkSession, output_dir: str, resume: bool = True):
        self._spark = spark
        refresh_numbers = self._numbers(f"{output_dir}/journal", "refresh-")
        current_number = max(refresh_numbers, default=0) + (
            0 if resume and refresh_numbers else 1
        )
        self._name = f"refresh-{current_number:06d}"
        self._folder = f"{output_dir}/journal/{self._name}"
        self._folder_before = f"{output_dir}/journal/refresh-{current_number - 1:06d}"

    def load_name(self, run_number: int) -> str:
        """Return the name under which a run of this refresh writes dimensions and facts."""
        return f"{self._name}-run-{run_number}"

    def finished(self) -> dict[str, StageRecord]:
        """Return this refresh's completed stages, keyed by name."""
        return self._records(self._folder)

    def finished_before(self) -> dict[str, StageRecord]:
        """Return the previous refresh's completed stages, keyed by name."""
        return self._records(self._folder_before)

    def require_input(self, input_dir: str) -> None:
        """Raise `ValueError` if an earlier run of this refresh used a different input directory."""
        for run_number in self._numbers(self._folder, "run-"):
            if (
                previous_input_dir := read_text(self._spark, self._run_file(run_number))
            ) != input_dir:
                raise ValueError(
                    f"the refresh to resume read {previous_input_dir}, not {input_dir}"
                )

    def start_run(self, input_dir: str) -> int:
        """Record the start of a new run of this refresh and return its number."""
        run_number = max(self._numbers(self._folder, "run-"), default=0) + 1
        write_text_atomically(self._spark, self._run_file(run_number), input_dir)
        return run_number

    def record(self, stage: str, record: StageRecord) -> None:
        """Record a completed stage."""
        write_text_atomically(
            self._spark, f"{self._folder}/{stage}.json", json.dumps(asdict(record))
        )

    def _records(self, directory: str) -> dict[str, StageRecord]:
        names = [
            name
            for name in list_names(self._spark, directory)
            if name.endswith(".json")
        ]
        contents = {
            name: read_text(self._spark, f"{directory}/{name}") for name in names
        }
        return {
            name.removesuffix(".json"): StageRecord(**json.loads(text))
            for name, text in contents.items()
        }

    def _run_file(self, run_number: int) -> str:
        return f"{self._folder}/run-{run_number:06d}"

    def _numbers(self, directory: str, prefix: str) -> list[int]:
        names = list_names(self._spark, directory)
        return [
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        ]
