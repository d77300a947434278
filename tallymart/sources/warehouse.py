"""Snappy-compressed Parquet tables under one root, registered in the session catalog on write.

A table or partition is overwritten by writing the new data under ``<root>/_staging`` and renaming it into
place. Readers see the old data until then, and a failed write changes nothing. Between the two renames the old
files are held under ``<root>/_swapping``, so after a crash the next job to access the table can restore them.
They are then archived under ``<root>/_replaced`` for rollback or the storage retention policy; nothing is deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymart.functions.times import as_utc
from tallymart.operators.frames import union_all
from tallymart.operators.joins import anti_join
from tallymart.operators.lineage import scratch_folder
from tallymart.sources import catalog, files
from tallymart.sources.layout import CLEAN, INCONSISTENCIES, Table

# Parquet's default 1 MB dictionary fills up after about 30,000 IDs, and later rows fall back to plain encoding.
LARGE_DICTIONARY_OPTIONS = {"parquet.dictionary.page.size": str(8 << 20)}
# The time zone applies to timestamps in partition folder names.
_WRITE_OPTIONS = {
    "compression": "snappy",
    "timeZone": "UTC",
    **LARGE_DICTIONARY_OPTIONS,
}
# Stored alongside each table's data files, since an empty table has no other record of its schema.
_SCHEMA_FILE = "_schema.ddl"
_VERSION_FILE = "_version.json"


@dataclass
class Warehouse:
    """Storage for the jobs' output tables. ``root`` is a path or URI accessible to all executors.

    With ``is_sample`` set, the warehouse writes sampled data and refuses to modify a table that holds full data.
    """

    spark: SparkSession
    root: str
    clean_database: str = CLEAN
    inconsistencies_database: str = INCONSISTENCIES
    is_sample: bool = False

    def __post_init__(self) -> None:
        # The catalog and the writer would resolve a relative root to different folders.
        self.root = files.qualify_path(self.spark, self.root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch folder, with its own databases."""
        suffix = uuid.uuid4().hex[:12]
        return cls(
            spark,
            scratch_folder(spark, "warehouse"),
            f"{CLEAN}_{suffix}",
            f"{INCONSISTENCIES}_{suffix}",
        )

    def path(self, table: Table) -> str:
        """Return the table's storage path."""
        return f"{self.root}/{table.layer}/{table.name}"

    def name(self, table: Table) -> str:
        """Return the table's qualified name in the catalog."""
        database = {
            CLEAN: self.clean_database,
            INCONSISTENCIES: self.inconsistencies_database,
        }[table.layer]
        return f"{database}.{table.name}"

    def exists(self, table: Table) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name(table))

    def read(self, table: Table) -> DataFrame:
        """Read the table from the catalog. Partition columns come last."""
        return self.spark.table(self.name(table))

    def version(self, table: Table) -> dict:
        """Return the table's version metadata: an ``id`` that changes on every write, and ``is_sample``.

        The result is empty if the version file is missing or is not valid JSON.
        """
        self.recover(table)
        path = f"{self.path(table)}/{_VERSION_FILE}"
        try:
            return (
                json.loads(files.read_text(self.spark, path))
                if files.exists(self.spark, path)
                else {}
            )
        except json.JSONDecodeError:
            return {}

    def check_writable(self, table: Table) -> None:
        """Raise ``ValueError`` if the table is registered at another location or a sample would overwrite full data."""
        self.recover(table)
        catalog.validate_table_location(self.spark, self.name(table), self.path(table))
        if (
            self.is_sample
            and self._stored_schema(table)
            and not self.version(table).get("is_sample")
        ):
            raise ValueError(
                f"{self.name(table)} holds full data; write the sample under another root"
            )

    def recover(self, table: Table) -> None:
        """Resolve any pending swap: restore the old files if the target is missing, otherwise archive them."""
        swap_dir = self._side_folder("_swapping", table)
        for name in files.list_folder(self.spark, swap_dir):
            relative_path = unquote(name)
            if files.exists(self.spark, f"{self.root}/{relative_path}"):
                relative_path = f"_replaced/{relative_path}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%fZ}"
            files.move(self.spark, f"{swap_dir}/{name}", f"{self.root}/{relative_path}")

    def withdraw_old_copies(self, table: Table, folder: str) -> None:
        """Move the table's archived and leftover staging files into ``folder``, leaving only its current files."""
        self.recover(table)
        for prefix in ("_replaced", "_staging"):
            if files.exists(self.spark, source_dir := self._side_folder(prefix, table)):
                files.move(
                    self.spark,
                    source_dir,
                    f"{folder}/{table.layer}/{table.name}/{uuid.uuid4().hex}",
                )

    def replace(self, table: Table, df: DataFrame, rebalance: bool = True) -> DataFrame:
        """Overwrite the whole table with ``df`` and return the stored rows.

        Disable ``rebalance`` to avoid a shuffle when ``df`` already produces well-sized files in each partition.
        """
        self.check_writable(table)
        staging_dir = self._staging_folder(table)
        _build_writer(table, df, rebalance).parquet(staging_dir)
        files.write_text(self.spark, f"{staging_dir}/{_SCHEMA_FILE}", df.schema.toDDL())
        self._stamp(staging_dir)
        self._swap(table, staging_dir, self.path(table))
        return self._register(table, df.schema).select(*df.columns)

    def replace_partition(
        self, table: Table, df: DataFrame, *values: int | datetime
    ) -> DataFrame:
        """Overwrite the partition identified by ``values`` with ``df`` and return its stored rows.

        Unlike dynamic partition overwrite, this also clears the partition when ``df`` is empty.
        """
        self.check_writable(table)
        utc_values = [
            as_utc(value) if isinstance(value, datetime) else value for value in values
        ]
        partition_spec = dict(zip(table.partition_by, utc_values, strict=True))
        schema = self._widened_schema(table, df.schema)
        staging_dir = self._staging_folder(table)
        df.drop(*partition_spec).write.options(**_WRITE_OPTIONS).parquet(staging_dir)
        self._stamp(self.path(table))
        self._swap(
            table, staging_dir, f"{self.path(table)}/{_partition_path(partition_spec)}"
        )
        self._store_schema(table, schema)

        stored_df = self._register(
            table, schema, [list(map(_format_partition_value, utc_values))]
        ).select(*df.columns)
        for name, value in partition_spec.items():
            stored_df = stored_df.filter(F.col(name) == F.lit(value))
        return stored_df

    def append(
        self, table: Table, df: DataFrame, unless_stored: str | None = None
    ) -> DataFrame:
        """Append ``df``, skipping rows whose ``unless_stored`` key already exists, and return the whole table.

        New columns are added to the catalog schema and read as null from existing files, which are
        not rewritten. Columns missing from ``df`` read as null in the appended rows.
        """
        self.check_writable(table)
        schema = self._widened_schema(table, df.schema)
        if unless_stored and self._stored_schema(table):
            df = anti_join(df, self._register(table, schema), unless_stored)
        # Write the schema first, so that a retry after a crash checks for rows that were already written.
        self._store_schema(table, schema)
        self._stamp(self.path(table))
        _build_writer(table, df).parquet(self.path(table), "append")
        return self._register(table, schema)

    def attach(self, tables: Iterable[Table]) -> None:
        """Register tables written by an earlier process whose catalog was not persisted."""
        for table in tables:
            self.recover(table)
            catalog.validate_table_location(
                self.spark, self.name(table), self.path(table)
            )
            schema = self._stored_schema(table)
            if not schema:
                raise FileNotFoundError(f"no table is stored at {self.path(table)}")
            self._register(table, schema)

    def row_counts(self, tables: Iterable[Table]) -> DataFrame:
        """Return the ``layer``, ``table_name`` and ``row_count`` of each table, as read from the catalog."""
        return union_all(
            self.read(table).agg(
                F.lit(table.layer).alias("layer"),
                F.lit(table.name).alias("table_name"),
                F.count("*").alias("row_count"),
            )
            for table in tables
        )

    def _staging_folder(self, table: Table) -> str:
        return f"{self._side_folder('_staging', table)}/{uuid.uuid4().hex}"

    def _side_folder(self, prefix: str, table: Table) -> str:
        return f"{self.root}/{prefix}/{table.layer}/{table.name}"

    def _swap(self, table: Table, staging_dir: str, target_dir: str) -> None:
        if not files.exists(self.spark, target_dir):
            files.move(self.spark, staging_dir, target_dir)
            return
        encoded_path = quote(target_dir.removeprefix(f"{self.root}/"), safe="")
        files.move(
            self.spark,
            target_dir,
            f"{self._side_folder('_swapping', table)}/{encoded_path}",
        )
        try:
            files.move(self.spark, staging_dir, target_dir)
        finally:
            self.recover(table)

    def _stamp(self, folder: str) -> None:
        version = json.dumps({"id": uuid.uuid4().hex, "is_sample": self.is_sample})
        files.write_text(
            self.spark, f"{folder}/{_VERSION_FILE}", version, overwrite=True
        )

    def _register(
        self,
        table: Table,
        schema: StructType,
        new_partitions: list[list[str]] | None = None,
    ) -> DataFrame:
        name = self.name(table)
        path = self.path(table)
        catalog.register_table(
            self.spark,
            name,
            path,
            schema,
            "parquet",
            _WRITE_OPTIONS,
            table.partition_by,
            new_partitions,
        )
        return self.read(table)

    def _stored_schema(self, table: Table) -> StructType:
        """Return the stored schema, or an empty one if the table has never been written."""
        path = f"{self.path(table)}/{_SCHEMA_FILE}"
        if not files.exists(self.spark, path):
            return StructType()
        return StructType.fromDDL(files.read_text(self.spark, path))

    def _store_schema(self, table: Table, schema: StructType) -> None:
        if schema != self._stored_schema(table):
            files.write_text(
                self.spark,
                f"{self.path(table)}/{_SCHEMA_FILE}",
                schema.toDDL(),
                overwrite=True,
            )

    def _widened_schema(self, table: Table, incoming_schema: StructType) -> StructType:
        """Merge the stored and incoming schemas, with new columns last."""
        fields = {field.name: field for field in self._stored_schema(table)}
        for field in incoming_schema:
            if fields.setdefault(field.name, field).dataType != field.dataType:
                raise ValueError(
                    f"{self.name(table)} stores another type in {field.name}"
                )
        return StructType(list(fields.values()))


def _build_writer(
    table: Table, df: DataFrame, rebalance: bool = True
) -> DataFrameWriter:
    # Data quality tables and small partitions get only a few rows from each task. Rebalancing avoids
    # small files, and splits skewed partitions such as the largest customer state.
    if rebalance and (table.partition_by or table.layer == INCONSISTENCIES):
        df = df.hint("rebalance", *table.partition_by)
    return df.write.partitionBy(*table.partition_by).options(**_WRITE_OPTIONS)


def _partition_path(partition_spec: dict[str, int | datetime]) -> str:
    """Return the partition's path relative to its table, as Spark would write it."""
    return "/".join(
        f"{name}={quote(_format_partition_value(value), safe=' ')}"
        for name, value in partition_spec.items()
    )


def _format_partition_value(value: int | datetime) -> str:
    return str(value.replace(tzinfo=None) if isinstance(value, datetime) else value)
