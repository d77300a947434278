"""Job status journal, persisted alongside the tables so that a later process can resume the run."""

import json
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tallymart.sources import files


@dataclass(frozen=True)
class JobJournal:
    """Append-only event log with one folder per job and one small, sequentially numbered JSON file per event."""

    spark: SparkSession
    folder: str

    def record(self, job: str, **entry: object) -> None:
        """Append an entry to a job's history."""
        sequence_number = len(files.list_folder(self.spark, f"{self.folder}/{job}"))
        files.write_text(
            self.spark,
            f"{self.folder}/{job}/{sequence_number:08d}.json",
            json.dumps(entry),
        )

    def latest(self, job: str) -> dict:
        """Return a job's latest entry, or an empty dict if there is none or it was truncated by a crash."""
        filenames = files.list_folder(self.spark, f"{self.folder}/{job}")
        try:
            return (
                json.loads(
                    files.read_text(self.spark, f"{self.folder}/{job}/{filenames[-1]}")
                )
                if filenames
                else {}
            )
        except json.JSONDecodeError:
            return {}
