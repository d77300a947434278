import math
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from tallymart.cleaning.export import CleanExport
from tallymart.sources import schemas
from tallymart.sources.csv_files import read_csv, read_drop_file_lines, write_csv
from tallymart.sources.discovery import discover_tables
from tallymart.sources.raw import RawExport
from tests.compare import rows_of
from tests.exports import PAYMENT_HEADER, item, update
from tests.settings import setting


def write_lines(path, *lines, end="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + end for line in lines).encode())


def test_csv_round_trip_preserves_all_values(spark, export, tmp_path):
    # Generate synthetic strings from characters that CSV readers commonly mishandle.
    rng = random.Random(0)
    tokens = [
        '"',
        ",",
        " ",
        "\t",
        "\n",
        "\r",
        "\r\n",
        "\\",
        "#",
        "a",
        "\u00e3",
        "a\u0303",
        "\x00",
        "\ufeff",
    ]
    texts = [None, "", "null", "\\N", "x" * 10_000]
    texts += ["".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(1_500)]
    numbers = [None, -0.0, 0.1 + 0.2, 1e-300, math.nan, math.inf, -math.inf]
    rows = [
        item(text, rng.choice(texts), rng.choice(numbers), rng.choice(numbers))
        for text in texts
    ]
    original = export(
        raw_order_items=rows,
        raw_sellers=[(None,) * 4, *[("s", 1, "c", text) for text in texts]],
        raw_order_updates=[update("a", "2025-10-01 23:59:59.000001", 1)],
    ).raw
    for table in (
        schemas.ORDER_ITEMS,
        schemas.SELLERS,
        schemas.ORDER_UPDATES,
        schemas.ORDERS,
    ):
        write_csv(original.read(table), f"{tmp_path}/{table.folder}")
        reloaded_df = RawExport.from_csv(spark, str(tmp_path)).read(table)
        assert sorted(map(repr, rows_of(reloaded_df))) == sorted(
            map(repr, rows_of(original.read(table)))
        )


def test_csv_is_read_by_position_and_invalid_numbers_become_null(spark, tmp_path):
    write_lines(
        tmp_path / "order_payments" / "a.csv",
        "a,b,c,d,e",
        'o1,n/a,"",,1.5',
        "o2,1,voucher,2,3",
        end="\r\n",
    )
    for multi_line in (True, False):
        payments_df = RawExport.from_csv(spark, str(tmp_path), multi_line).read(
            schemas.PAYMENTS
        )
        assert rows_of(payments_df) == [
            ("o1", None, "", None, 1.5),
            ("o2", 1, "voucher", 2, 3.0),
        ]


def test_large_file_is_split_even_with_multiline_values(spark, tmp_path):
    write_lines(tmp_path / "plain.csv", "file,text", *['plain,"a, ""b"""'] * 1_000)
    write_lines(
        tmp_path / "spanning 100%.csv", "file,text", *['spanning,"a\n\nb"'] * 1_000
    )
    write_lines(tmp_path / "small.csv", "file,text", 'small,"a\nb"', "", end="\r\n")
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "4000",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with setting(spark, split_conf):
        df = read_csv(spark, str(tmp_path), {"file": "string", "text": "string"})
        by_file = df.withColumn("task", F.spark_partition_id()).groupBy("file", "text")
        assert rows_of(by_file.agg(F.count("*"), F.count_distinct("task") > 1)) == [
            ("plain", 'a, "b"', 1_000, True),
            ("small", "a\nb", 1, False),
            ("spanning", "a\n\nb", 1_000, True),
        ]


# Synthetic malformed records: one unclosed quote, two unclosed quotes, too few fields and too many fields.
@pytest.mark.parametrize(
    "damage",
    [['bad,1,"voucher,1,10.0'], ['a"', 'b"'], ["cut,1"], ["o,1,voucher,1,12,50"]],
)
@pytest.mark.parametrize("split_bytes", ["4000", "128m"])
def test_malformed_record_fails_job_or_is_quarantined_without_losing_valid_rows(
    spark, tmp_path, damage, split_bytes
):
    valid_lines = [f"o{number},1,voucher,1,10.0" for number in range(1_000)]
    write_lines(
        tmp_path / "order_payments" / "a.csv",
        PAYMENT_HEADER,
        *valid_lines[:10],
        damage[0],
        *valid_lines[10:],
        *damage[1:],
    )
    quarantine_dir = str(tmp_path / "quarantine")
    with setting(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        for multi_line in (True, False):
            with pytest.raises(Exception, match="damaged CSV record in .*a.csv"):
                CleanExport(
                    RawExport.from_csv(spark, str(tmp_path), multi_line)
                ).payments.count()
        assert (
            CleanExport(
                RawExport.from_csv(spark, str(tmp_path), False, quarantine_dir)
            ).payments.count()
            == 1_000
        )
    assert rows_of(
        spark.read.parquet(f"{quarantine_dir}/order_payments").select("record")
    ) == [(line,) for line in damage]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = [str(number) if number % 9 else "" for number in range(1, 2_001)]
    for day in (1, 2):
        write_lines(tmp_path / f"drop_date=2025-10-0{day}" / "p.csv", *lines)
    with setting(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        numbered_lines = rows_of(read_drop_file_lines(spark, str(tmp_path)))
    assert numbered_lines == [
        ("p.csv", n, date(2025, 10, day), line)
        for n, line in enumerate(lines, 1)
        for day in (1, 2)
    ]


def test_discovery_infers_schemas_despite_malformed_lines_and_registers_tables(
    spark, tmp_path
):
    valid_lines = [
        f'o{number},{number},"card, gold",,{number}.5' for number in range(30)
    ]
    # The malformed lines are synthetic test data.
    write_lines(
        tmp_path / "order_payments" / "a.csv",
        PAYMENT_HEADER,
        *valid_lines[:15],
        "",
        "export interrupted",
        'x,"1',
    )
    write_lines(
        tmp_path / "order_payments" / "b.csv",
        PAYMENT_HEADER,
        *valid_lines[15:],
        "o1,1,voucher,,n/a",
        "o2,1,voucher,,7",
    )
    write_lines(
        tmp_path / "events" / "a.csv",
        "2025-01-01,2025-01-01 23:00:00,true",
        "2025-01-02,2025-01-02,FALSE",
    )
    write_lines(tmp_path / "blank" / "a.csv", "")

    report = rows_of(discover_tables(spark, str(tmp_path), "found"))

    assert report == [
        ("events", False, 2, 0, 1, "col0", "date", 0, 0),
        ("events", False, 2, 0, 2, "col1", "timestamp", 0, 0),
        ("events", False, 2, 0, 3, "col2", "boolean", 0, 0),
        ("order_payments", True, 32, 2, 1, "order_id", "string", 0, 0),
        ("order_payments", True, 32, 2, 2, "payment_sequential", "bigint", 0, 0),
        ("order_payments", True, 32, 2, 3, "payment_type", "string", 0, 0),
        ("order_payments", True, 32, 2, 4, "payment_installments", "string", 32, 0),
        ("order_payments", True, 32, 2, 5, "payment_value", "double", 0, 1),
    ]
    assert [(row[1].hour, row[2]) for row in rows_of(spark.table("found.events"))] == [
        (23, True),
        (0, False),
    ]
    assert spark.table("found.order_payments").count() == 32
    assert CleanExport(RawExport.from_catalog(spark, "found")).payments.count() == 31

    write_lines(tmp_path / "events" / "a.csv", "Day,Event Name", "2025-01-01,sale")
    discover_tables(spark, str(tmp_path), "found")
    assert spark.table("found.events").dtypes == [
        ("day", "date"),
        ("event_name", "string"),
    ]


def test_first_line_is_header_only_when_inferred_or_declared(spark, tmp_path):
    write_lines(tmp_path / "names" / "a.csv", "redes,hammocks", "jogos,games")
    write_lines(tmp_path / "names" / "b.csv", "livros,books", "flores,flowers")
    write_lines(tmp_path / "agreed" / "a.csv", "name,english", "redes,hammocks")
    write_lines(tmp_path / "agreed" / "old" / "b.csv", "name,english", "jogos,games")
    write_lines(tmp_path / "agreed" / "old" / "c.csv", "livros,books")
    write_lines(tmp_path / "declared" / "a.csv", "name,english", 'redes,"ham\nmocks"')
    report_df = discover_tables(
        spark, str(tmp_path), "evidence", headers={"declared": True}
    )
    table_stats = rows_of(
        report_df.select(
            "table_name", "has_header", "row_count", "malformed_rows"
        ).distinct()
    )
    assert table_stats == [
        ("agreed", True, 3, 0),
        ("declared", True, 1, 0),
        ("names", False, 4, 0),
    ]
    assert [
        len(spark.table(f"evidence.{row[0]}").collect()) for row in table_stats
    ] == [3, 1, 4]


def test_catalog_types_and_time_zone_do_not_change_ids_or_timestamps(spark, tmp_path):
    timestamps = ["2025-01-02 03:04:05"] * 20 + ["2025-01-02", "2025-01-02T03:04:05"]
    lines = [
        f"00{number},c1,delivered,{timestamp},,,,"
        for number, timestamp in enumerate(timestamps)
    ]
    write_lines(tmp_path / "orders" / "a.csv", "a,b,c,d,e,f,g,h", *lines)
    discover_tables(spark, str(tmp_path), "typed")
    assert [dtype for _, dtype in spark.table("typed.orders").dtypes[:4]] == [
        "bigint",
        "string",
        "string",
        "timestamp",
    ]
    csv_orders_df = CleanExport(RawExport.from_csv(spark, str(tmp_path))).orders
    assert rows_of(
        CleanExport(RawExport.from_catalog(spark, "typed")).orders
    ) == rows_of(csv_orders_df)

    spark.sql("CREATE DATABASE true_times")
    csv_orders_df.write.saveAsTable("true_times.orders")
    assert rows_of(
        CleanExport(RawExport.from_catalog(spark, "true_times")).orders
    ) == rows_of(csv_orders_df)
