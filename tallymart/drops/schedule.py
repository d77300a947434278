"""Track and commit a table's pending drops.

The most expensive part of a merge is looking up rows in the large target table. Changes for all pending drops
are therefore computed cumulatively in a single pass, then committed one drop at a time. Backfilling a week
costs about as much as processing one day, and the table still gets a separate commit for each day.
"""

import json
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.operators.lineage import materialize_as_table
from tallymart.sources import files
from tallymart.sources.batch_table import BatchTable


class DropChangedError(ValueError):
    """Raised when a drop's rows have changed since it was merged."""


def drop_days(df: DataFrame) -> list[date]:
    """Return the sorted distinct ``drop_date`` values. At most one row per day is collected to the driver."""
    return sorted(day for (day,) in df.select("drop_date").distinct().collect())


def pending_days(table: BatchTable, days: Sequence[date]) -> list[date]:
    """Return the days whose drops have not been committed to the table."""
    committed = table.labels()
    return sorted(day for day in days if str(day) not in committed)


def register_drops(
    table: BatchTable, updates: DataFrame, days: Sequence[date]
) -> list[date]:
    """Record checksums for pending drops, verify those of merged drops, and return the :func:`pending_days`.

    Raises:
        DropChangedError: a file arrived or changed for an already merged date and would never be processed.
    """
    row_hash = F.xxhash64(*updates.columns).cast("decimal(20)")
    drop_stats = (
        updates.groupBy("drop_date")
        .agg(F.count("*"), F.sum(row_hash).cast("string"))
        .collect()
    )
    pending = pending_days(table, days)
    for day, *stats in drop_stats:
        path = f"{table.path}/_drops/{day}.json"
        checksum = json.dumps(stats)
        if day in pending:
            files.write_text(table.spark, path, checksum, overwrite=True)
        elif day in days and not (
            files.exists(table.spark, path)
            and files.read_text(table.spark, path) == checksum
        ):
            raise DropChangedError(
                f"the drop of {day} changed after its merge; give the late file a new date, or catch up"
            )
    return pending


def commit_drops(table: BatchTable, changes: DataFrame, days: Sequence[date]) -> None:
    """Commit the ``changes`` for each ``drop_date`` as one batch, labelled with the date."""
    staged = materialize_as_table(changes, "drop_date")
    for day in days:
        table.apply(day, staged.filter(F.col("drop_date") == day).drop("drop_date"))
