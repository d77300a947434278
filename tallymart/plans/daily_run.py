"""The daily pipeline: run six cleaning jobs concurrently, then the transformations once all have succeeded."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallymart.cleaning.jobs import CLEANING_JOBS, CleaningJob
from tallymart.cleaning.sampling import limit_export
from tallymart.functions.times import as_utc
from tallymart.operators.concurrent import run_concurrently
from tallymart.operators.lineage import ensure_checkpoint_dir
from tallymart.plans import transformations
from tallymart.plans.journal import JobJournal
from tallymart.session import tune_shuffle_partitions
from tallymart.sources import files
from tallymart.sources.layout import CLEAN, INCONSISTENCIES, Table
from tallymart.sources.raw import RawExport
from tallymart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

TRANSFORMATIONS_JOB = "business_transformations"
# The tables that each job writes.
JOB_TABLES: dict[str, Sequence[Table]] = {
    **{job.name: [job.table] for job in CLEANING_JOBS},
    TRANSFORMATIONS_JOB: transformations.OUTPUT_TABLES,
}
TABLES = tuple(table for tables in JOB_TABLES.values() for table in tables)


class RunFailedError(RuntimeError):
    """Raised when at least one job fails. ``statuses`` maps every job to its final status."""

    def __init__(self, statuses: dict[str, str]):
        super().__init__(
            f"failed jobs: {', '.join(job for job, status in statuses.items() if status == 'failed')}"
        )
        self.statuses = statuses


def run_daily_pipeline(
    spark: SparkSession,
    raw_root: str,
    output_root: str,
    run_time: datetime,
    clean_database: str = CLEAN,
    inconsistencies_database: str = INCONSISTENCIES,
    row_cap: int | None = None,
    resume: bool = True,
) -> DataFrame:
    """Build all 19 tables from the CSV folders under ``raw_root`` and return their row counts.

    See :func:`run_jobs` for the options, or call it directly for an export in another format.
    """
    warehouse = Warehouse(spark, output_root, clean_database, inconsistencies_database)
    tune_shuffle_partitions(spark, raw_root)
    run_jobs(RawExport.from_csv(spark, raw_root), warehouse, run_time, row_cap, resume)
    return warehouse.row_counts(TABLES)


def run_jobs(
    raw: RawExport,
    warehouse: Warehouse,
    run_time: datetime,
    row_cap: int | None = None,
    resume: bool = True,
) -> dict[str, str]:
    """Run one attempt of the pipeline and return each job's status: ``done`` or ``skipped``.

    With ``resume``, a job is skipped if an earlier attempt with the same run time and row cap completed it, its
    input files are unchanged, and its tables have not been written since. Setting ``row_cap`` runs on a sample
    of complete orders and their related rows; such a run is rejected if it would overwrite full tables.

    Raises:
        RunFailedError: if a job is ``failed``. The other cleaning jobs still finish; the transformations are
            ``blocked``.
    """
    spark = warehouse.spark
    # Fail fast if the session has no usable checkpoint directory.
    ensure_checkpoint_dir(spark, warehouse.root)
    if row_cap is not None:
        raw, warehouse = limit_export(raw, row_cap), replace(warehouse, is_sample=True)
        for table in TABLES:
            warehouse.check_writable(table)
    journal = JobJournal(spark, f"{warehouse.root}/_journal")
    attempt = _RunAttempt(
        warehouse,
        journal,
        {"run_time": as_utc(run_time).isoformat(), "row_cap": row_cap},
        resume,
    )

    def run_cleaning_job(job: CleaningJob) -> str:
        signatures = [
            path and files.signature(spark, path)
            for path in map(raw.location, job.sources)
        ]
        return attempt.execute(job.name, signatures, partial(job.run, raw, warehouse))

    cleaning_statuses = run_concurrently(
        spark, *[partial(run_cleaning_job, job) for job in CLEANING_JOBS]
    )
    statuses = dict(zip(JOB_TABLES, [*cleaning_statuses, "blocked"], strict=True))
    if attempt.errors:
        attempt.record(TRANSFORMATIONS_JOB, "blocked")
    else:
        input_versions = list(map(warehouse.version, transformations.INPUT_TABLES))
        transform = partial(transformations.run_transformations, warehouse, run_time)
        statuses[TRANSFORMATIONS_JOB] = attempt.execute(
            TRANSFORMATIONS_JOB, input_versions, transform
        )
    if attempt.errors:
        raise RunFailedError(statuses) from attempt.errors[0]
    return statuses


def count_rows_by_job(warehouse: Warehouse) -> dict[str, int]:
    """Return the total row count of each job's currently published tables."""
    published = [table for table in TABLES if warehouse.exists(table)]
    counts = (
        {
            row.table_name: row.row_count
            for row in warehouse.row_counts(published).collect()
        }
        if published
        else {}
    )
    return {
        job: sum(counts.get(table.name, 0) for table in tables)
        for job, tables in JOB_TABLES.items()
    }


@dataclass
class _RunAttempt:
    """Executes the jobs of one ``run``, recording their statuses in the journal and collecting their errors."""

    warehouse: Warehouse
    journal: JobJournal
    run: dict
    resume: bool
    errors: list[Exception] = field(default_factory=list)

    def record(self, job: str, status: str, **details: object) -> None:
        """Record a job's status in the journal."""
        self.journal.record(job, **self.run, status=status, **details)

    def execute(self, job: str, inputs: list, run_job: Callable[[], object]) -> str:
        """Run a job unless it is up to date, and return its status. Jobs with unknown ``inputs`` are never skipped."""
        expected_entry = {**self.run, "status": "done", "inputs": inputs}
        latest_entry = self.journal.latest(job) if self.resume and all(inputs) else {}
        if latest_entry and latest_entry == {
            **expected_entry,
            "outputs": self._outputs(job),
        }:
            self.warehouse.attach(JOB_TABLES[job])
            return "skipped"
        self.record(job, "started")
        try:
            run_job()
        except Exception as error:
            logger.error("%s failed: %s", job, error)
            self.errors.append(error)
            self.record(job, "failed", error=str(error))
            return "failed"
        self.record(job, "done", inputs=inputs, outputs=self._outputs(job))
        return "done"

    def _outputs(self, job: str) -> list[dict]:
        return list(map(self.warehouse.version, JOB_TABLES[job]))
