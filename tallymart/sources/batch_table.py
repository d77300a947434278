"""An incrementally updated Parquet table whose write cost scales with the batch size, not the table size.

Plain Parquet has no MERGE, and the jobs should not depend on a separately installed table format.
Each batch is a partition folder, ``batch=<number>_<kind>_<label>``, and is committed only once Spark has
written its ``_SUCCESS`` marker. Batches are therefore atomic for readers, and a restarted writer uses
the labels to determine which batches it has already applied.

A ``snapshot`` batch contains the full table and a ``changes`` batch contains a subsequent delta. Committed folders
are never rewritten or deleted; those older than the latest snapshot can be expired by a retention policy.

A table with a ``name`` is also registered as a catalog view, which every commit updates to read the active batches.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymart.sources import catalog, files
from tallymart.sources.warehouse import LARGE_DICTIONARY_OPTIONS

# Optional boolean tombstone column that marks a key as deleted in a change batch.
CLEARED = "cleared"

_SNAPSHOT, _CHANGES = "snapshot", "changes"
_DEFINITION_FILE = "_table.json"
_WRITE_OPTIONS = {
    "compression": "zstd",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    **LARGE_DICTIONARY_OPTIONS,
}


class _Batch(NamedTuple):
    number: str
    kind: str
    label: str

    @property
    def folder(self) -> str:
        """The name of the batch's partition folder."""
        return f"batch={'_'.join(self)}"


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table updated in atomic batches. Supports only one writer at a time.

    Attributes:
        key: Non-null key columns. A batch replaces all earlier rows for the keys it contains. Without
            a key, batches are append-only.
        compact_after: Number of change batches after which a keyed table is compacted into a new
            snapshot, which bounds the merge-on-read cost.
        name: ``<database>.<view>`` name of the catalog view that exposes the current rows.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ()
    compact_after: int = 30
    name: str | None = None

    @classmethod
    def open(
        cls,
        path: str,
        initial_df: DataFrame,
        key: Sequence[str] = (),
        name: str | None = None,
    ) -> BatchTable:
        """Open the table at ``path``, initializing it from ``initial_df`` if it has no committed batches."""
        table = cls(
            initial_df.sparkSession, path, initial_df.schema, key, name=name
        ).registered()
        if not table._committed():
            table.replace("initial", initial_df)
        return table

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BatchTable:
        """Load an existing table from ``path`` using its stored schema and key."""
        definition = json.loads(files.read_text(spark, f"{path}/{_DEFINITION_FILE}"))
        return cls(
            spark, path, StructType.fromJson(definition["schema"]), definition["key"]
        )

    def registered(self) -> BatchTable:
        """Sync the catalog entries and return the table. Also works for an empty table or after a crash."""
        self._register()
        return self

    def labels(self) -> set[str]:
        """Return the labels of all committed batches."""
        return {batch.label for batch in self._committed()}

    def has(self, label: object) -> bool:
        """Return whether a batch with this label has been committed."""
        return str(label) in self.labels()

    def replace(self, label: object, df: DataFrame) -> None:
        """Commit ``df`` as a snapshot that replaces the table's contents."""
        self._write(_SNAPSHOT, label, df)

    def apply(self, label: object, df: DataFrame) -> None:
        """Upsert a change batch, or append it if there is no key. A row marked ``CLEARED`` is a tombstone for its key."""
        self._write(_CHANGES, label, df)
        if (
            self.key
            and len(_get_snapshot_and_deltas(self._committed())[1])
            >= self.compact_after
        ):
            self.replace(label, self.read())

    def read(self, without: Iterable[object] = ()) -> DataFrame:
        """Read the current table state. Pass the latest batches' labels in ``without`` to read the state before them."""
        excluded_labels = set(map(str, without))
        snapshot, changes = _get_snapshot_and_deltas(
            batch for batch in self._committed() if batch.label not in excluded_labels
        )
        return self.spark.sql(
            self._rows_sql("{stored}", snapshot, changes),
            stored=self._scan([*snapshot, *changes]),
        )

    def read_initial(self) -> DataFrame:
        """Read the rows the table was initialized with."""
        return self._scan(self._committed()[:1]).drop(CLEARED, "batch")

    def read_changes(self, labels: Iterable[object]) -> DataFrame:
        """Read the change batches with these labels, excluding tombstones and adding a ``label`` column."""
        label_set = set(map(str, labels))
        df = self._scan(
            [
                batch
                for batch in self._committed()
                if batch.kind == _CHANGES and batch.label in label_set
            ]
        )
        return df.filter(F.isnull(CLEARED)).selectExpr(
            *self.schema.names, "split(batch, '_', 3)[2] AS label"
        )

    def _committed(self) -> list[_Batch]:
        markers = files.glob_paths(self.spark, f"{self.path}/batch=*/_SUCCESS")
        return [
            _Batch(*marker.split("/")[-2].removeprefix("batch=").split("_", 2))
            for marker in markers
        ]

    def _rows_sql(
        self, relation: str, snapshot: Sequence[_Batch], changes: Sequence[_Batch]
    ) -> str:
        """Build the SQL that merges the given snapshot and change batches of ``relation``."""
        columns = ", ".join(self.schema.names)
        key = ", ".join(self.key)

        def build_subquery(batches: Sequence[_Batch]) -> str:
            batch_literals = (
                ", ".join(
                    catalog.quote_sql_literal("_".join(batch)) for batch in batches
                )
                or "NULL"
            )
            return f"(SELECT * FROM {relation} WHERE batch IN ({batch_literals}))"

        if not (self.key and changes):
            return f"SELECT {columns} FROM {build_subquery([*snapshot, *changes])}"
        ranked_sql = f"SELECT *, rank() OVER (PARTITION BY {key} ORDER BY batch DESC) AS age FROM {build_subquery(changes)}"
        return f"""
            SELECT {columns} FROM ({ranked_sql}) WHERE age = 1 AND {CLEARED} IS NULL
            UNION ALL SELECT {columns} FROM {build_subquery(snapshot)} old ANTI JOIN {build_subquery(changes)} new USING ({key})"""

    def _register(self, new_partitions: list[list[str]] | None = None) -> None:
        if not self.name:
            return
        backing_table = catalog.backing_table_name(self.name)
        schema = self._stored_schema()
        path = files.qualify_path(self.spark, self.path)
        if not new_partitions:
            catalog.validate_table_location(self.spark, backing_table, path)
            self._define()
        catalog.register_table(
            self.spark,
            backing_table,
            path,
            schema,
            "parquet",
            _WRITE_OPTIONS,
            ["batch"],
            new_partitions,
        )
        catalog.register_view(
            self.spark,
            self.name,
            self._rows_sql(backing_table, *_get_snapshot_and_deltas(self._committed())),
        )

    def _define(self) -> None:
        if not self._committed():
            definition = json.dumps(
                {"schema": self.schema.jsonValue(), "key": list(self.key)}
            )
            files.write_text(
                self.spark,
                f"{self.path}/{_DEFINITION_FILE}",
                definition,
                overwrite=True,
            )

    def _stored_schema(self) -> StructType:
        return (
            StructType(list(self.schema)).add(CLEARED, "boolean").add("batch", "string")
        )

    def _scan(self, batches: Sequence[_Batch]) -> DataFrame:
        reader = self.spark.read.schema(self._stored_schema())
        if batches:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*[f"{self.path}/{batch.folder}" for batch in batches])

    def _write(self, kind: str, label: object, df: DataFrame) -> None:
        batch_number = max(
            (int(batch.number) + 1 for batch in self._committed()), default=0
        )
        if batch_number == 0:
            self._define()
        batch = _Batch(f"{batch_number:010d}", kind, str(label))
        folder = f"{self.path}/{batch.folder}"
        if files.exists(self.spark, folder):
            # Move aside partial output from an uncommitted write.
            files.move(self.spark, folder, f"{self.path}/_abandoned/{uuid.uuid4().hex}")
        df.write.options(**_WRITE_OPTIONS).parquet(folder)
        self._register([["_".join(batch)]])


def _get_snapshot_and_deltas(
    batches: Iterable[_Batch],
) -> tuple[list[_Batch], list[_Batch]]:
    """Return the latest snapshot, if any, and the change batches that follow it."""
    snapshot, changes = [], []
    for batch in batches:
        if batch.kind == _SNAPSHOT:
            snapshot, changes = [batch], []
        else:
            changes.append(batch)
    return snapshot, changes
