from dataclasses import replace
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tallymart.operators.frames import create_literal_df
from tallymart.sources import files
from tallymart.sources.batch_table import CLEARED, BatchTable
from tallymart.sources.layout import CLEAN, Table
from tallymart.sources.warehouse import Warehouse
from tests.compare import rows_of
from tests.settings import setting

PLAIN = Table(CLEAN, "plain")
BY_STATE = Table(CLEAN, "by_state", ("state",))
BY_RUN = Table(CLEAN, "by_run", ("run",))


def make_states_df(spark, *rows):
    return create_literal_df(spark, rows, "state string, n int")


def make_failing_df(spark):
    """Return a DataFrame whose last task fails after the other tasks have written their output."""
    return spark.range(4, numPartitions=4).selectExpr(
        "'SP' AS state", "int(if(id = 3, raise_error('lost'), id)) AS n"
    )


def test_table_is_stored_as_snappy_parquet_in_layer_directory(spark, warehouse):
    (path,) = warehouse.replace(PLAIN, make_states_df(spark, ("SP", 1))).inputFiles()
    assert "/clean/plain/" in path and path.endswith(".snappy.parquet")


def test_replace_removes_stale_partitions(spark, warehouse):
    with setting(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        warehouse.replace(BY_STATE, make_states_df(spark, ("SP", 1), ("RJ", 2)))
        stored_df = warehouse.replace(
            BY_STATE, make_states_df(spark, ("SP", 3), (None, 4))
        )
    assert rows_of(stored_df) == [("SP", 3), (None, 4)]
    assert spark.read.parquet(warehouse.path(BY_STATE)).count() == 2


def test_failed_write_does_not_expose_partial_table(spark, warehouse):
    with pytest.raises(Exception, match="lost"):
        warehouse.replace(PLAIN, make_failing_df(spark))
    assert not warehouse.exists(PLAIN)


def test_failed_rerun_preserves_existing_table_and_partition(spark, warehouse):
    run_col = F.lit(1)
    warehouse.replace(PLAIN, make_states_df(spark, ("RJ", 1)))
    warehouse.replace_partition(
        BY_RUN, make_states_df(spark, ("RJ", 2)).withColumn("run", run_col), 1
    )
    with pytest.raises(Exception, match="lost"):
        warehouse.replace(PLAIN, make_failing_df(spark))
    with pytest.raises(Exception, match="lost"):
        warehouse.replace_partition(
            BY_RUN, make_failing_df(spark).withColumn("run", run_col), 1
        )
    assert rows_of(warehouse.read(PLAIN)) == [("RJ", 1)]
    assert rows_of(warehouse.read(BY_RUN)) == [("RJ", 2, 1)]


def test_replace_supports_self_overwrite_and_archives_old_files(spark, warehouse):
    original_df = warehouse.replace(PLAIN, make_states_df(spark, ("SP", 1)))
    warehouse.replace(PLAIN, original_df.selectExpr("string(n + 1) AS n"))
    assert rows_of(warehouse.read(PLAIN)) == [("2",)]
    assert rows_of(spark.read.parquet(f"{warehouse.root}/_replaced/clean/plain/*")) == [
        ("SP", 1)
    ]


def test_attach_rolls_back_replace_interrupted_between_renames(
    spark, warehouse, monkeypatch
):
    old_df = make_states_df(spark, ("RJ", 1))
    new_df = make_states_df(spark, ("SP", 2))
    original_move = files.move
    warehouse.replace(PLAIN, old_df)
    warehouse.replace_partition(BY_RUN, old_df.withColumn("run", F.lit(1)), 1)

    def move_then_fail(session, source, target):
        original_move(session, source, target)
        raise ConnectionError

    with monkeypatch.context() as patch:
        patch.setattr(files, "move", move_then_fail)
        with pytest.raises(ConnectionError):
            warehouse.replace(PLAIN, new_df)
        with pytest.raises(ConnectionError):
            warehouse.replace_partition(BY_RUN, new_df.withColumn("run", F.lit(1)), 1)
    assert not files.exists(spark, warehouse.path(PLAIN))

    warehouse.attach([PLAIN, BY_RUN])
    assert rows_of(warehouse.read(PLAIN)) == [("RJ", 1)] and rows_of(
        warehouse.read(BY_RUN)
    ) == [("RJ", 1, 1)]


def test_replace_rejects_table_registered_under_another_root(
    spark, warehouse, tmp_path
):
    warehouse.replace(PLAIN, make_states_df(spark, ("SP", 1)))
    with pytest.raises(ValueError, match="is registered at"):
        replace(warehouse, root=str(tmp_path)).replace(
            PLAIN, make_states_df(spark, ("RJ", 2))
        )
    assert rows_of(warehouse.read(PLAIN)) == [("SP", 1)]


def test_replace_does_not_overwrite_managed_table_with_same_name(spark, warehouse):
    spark.sql(f"CREATE DATABASE {warehouse.clean_database}")
    spark.range(1).write.saveAsTable(warehouse.name(PLAIN))
    with pytest.raises(ValueError, match="not an external table"):
        warehouse.replace(PLAIN, make_states_df(spark, ("RJ", 2)))
    assert rows_of(warehouse.read(PLAIN)) == [(0,)]


def test_run_time_maps_to_same_partition_across_time_zones(spark, warehouse):
    first_run = datetime(2025, 10, 1)
    second_run = datetime(2025, 10, 1, 0, 0, 0, 500)
    for i, run_time in enumerate(
        [
            first_run,
            second_run,
            datetime(2025, 10, 1, 3, tzinfo=timezone(timedelta(hours=3))),
        ]
    ):
        warehouse.replace_partition(
            BY_RUN, spark.range(i, i + 1).withColumn("run", F.lit(run_time)), run_time
        )
    incoming_df = spark.range(7, 9).withColumn(
        "run", F.expr("timestamp'2025-10-01 00:00:00Z' + make_dt_interval(id - 7)")
    )
    with setting(spark, {"spark.sql.session.timeZone": "America/Sao_Paulo"}):
        stored_rows = rows_of(
            warehouse.append(BY_RUN, incoming_df, unless_stored="run")
        )
    assert (
        stored_rows
        == rows_of(warehouse.read(BY_RUN))
        == [(1, second_run), (2, first_run), (8, datetime(2025, 10, 2))]
    )


def test_append_evolves_schema_without_rewriting_existing_files(spark, warehouse):
    files_before = warehouse.replace(
        PLAIN, make_states_df(spark, ("SP", 1))
    ).inputFiles()
    stored_df = warehouse.append(
        PLAIN, create_literal_df(spark, [(True, "RJ")], "is_new boolean, state string")
    )
    assert rows_of(stored_df) == [("RJ", None, True), ("SP", 1, None)]
    assert set(files_before) < set(stored_df.inputFiles())
    with pytest.raises(ValueError, match="another type"):
        warehouse.append(PLAIN, create_literal_df(spark, [("one",)], "n string"))


def test_new_catalog_can_attach_existing_tables_including_empty_ones(spark, tmp_path):
    first_warehouse = Warehouse(spark, str(tmp_path / "it's here"), "first_catalog")
    first_warehouse.replace(PLAIN, make_states_df(spark, ("SP", 1)))
    first_warehouse.replace(BY_STATE, make_states_df(spark))
    second_warehouse = replace(first_warehouse, clean_database="second_catalog")
    second_warehouse.attach([PLAIN, BY_STATE])
    first_warehouse.attach([PLAIN, BY_STATE])
    assert rows_of(second_warehouse.row_counts([PLAIN, BY_STATE])) == [
        ("clean", "by_state", 0),
        ("clean", "plain", 1),
    ]


def test_batches_upsert_and_delete_keys_and_earlier_snapshots_stay_readable(
    spark, tmp_path
):
    table = BatchTable.open(
        str(tmp_path),
        make_states_df(spark, ("SP", 1), ("SP", 2), ("RJ", 3), ("MG", 4)),
        ["state"],
    )
    initial_df = table.read()
    table.apply("day_1", make_states_df(spark, ("SP", 5), ("AC", 6), ("AC", 7)))
    table.apply(
        "day_2",
        make_states_df(spark, ("RJ", None), ("SP", None)).withColumn(
            CLEARED, F.lit(True)
        ),
    )

    assert rows_of(table.read()) == [("AC", 6), ("AC", 7), ("MG", 4)]
    assert rows_of(table.read(without=["day_2"])) == [
        ("AC", 6),
        ("AC", 7),
        ("MG", 4),
        ("RJ", 3),
        ("SP", 5),
    ]
    changes_df = table.read_changes(["day_1", "day_2"])
    assert rows_of(changes_df) == [
        ("AC", 6, "day_1"),
        ("AC", 7, "day_1"),
        ("SP", 5, "day_1"),
    ]
    assert (
        rows_of(initial_df)
        == rows_of(table.read_initial())
        == [("MG", 4), ("RJ", 3), ("SP", 1), ("SP", 2)]
    )


def test_uncommitted_batch_is_not_visible_and_can_be_retried(spark, tmp_path):
    table = BatchTable.open(str(tmp_path), make_states_df(spark, ("SP", 1)))
    with pytest.raises(Exception, match="lost"):
        table.apply(1, make_failing_df(spark))
    table.apply(1, make_states_df(spark, ("RJ", 2)))
    # Simulate a crash after the files were moved into place but before the _SUCCESS marker was written.
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    assert not table.has(1) and rows_of(table.read()) == [("SP", 1)]
    table.apply(1, make_states_df(spark, ("RJ", 2)))
    assert rows_of(table.read()) == [("RJ", 2), ("SP", 1)]


def test_registered_table_starts_empty_and_exposes_only_current_rows(spark, tmp_path):
    table = BatchTable(
        spark, str(tmp_path), make_states_df(spark).schema, ["state"], 3, "named.states"
    ).registered()
    assert spark.table("named.states").collect() == []
    for batch_id, state in enumerate(["SP", "RJ", "SP", "RJ", "MG"]):
        table.apply(
            batch_id,
            make_states_df(spark, (state, batch_id)).withColumn(
                CLEARED, F.when(F.lit(batch_id == 3), True)
            ),
        )
        assert rows_of(spark.newSession().table("named.states")) == rows_of(
            table.read()
        )
    assert rows_of(spark.table("named.states")) == [("MG", 4), ("SP", 2)]


def test_compaction_preserves_rows_and_batch_labels(spark, tmp_path):
    table = BatchTable(
        spark, str(tmp_path), make_states_df(spark).schema, ["state"], compact_after=2
    )
    for batch_id, state in enumerate(["SP", "RJ", "SP"]):
        table.apply(batch_id, make_states_df(spark, (state, batch_id)))
    assert rows_of(table.read()) == [("RJ", 1), ("SP", 2)]
    assert table.labels() == {"0", "1", "2"}
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) == 2
