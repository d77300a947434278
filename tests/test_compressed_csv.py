"""Test that values round-trip through compressed CSV files."""

from tallymart.operators.frames import create_literal_df
from tallymart.sources.csv_files import read_csv, write_csv
from tests.compare import rows_of


def test_gzip_csv_round_trip_preserves_values(spark, tmp_path):
    rows = list(
        enumerate([None, "", " padded ", 'a "quote", a comma', "two\nlines", "são"])
    )
    df = create_literal_df(spark, rows, "id bigint, city string")
    output_dir = tmp_path / "cities"
    write_csv(df, str(output_dir), "gzip")
    assert list(output_dir.glob("*.csv.gz"))
    assert rows_of(read_csv(spark, str(output_dir), dict(df.dtypes))) == rows
