"""Row-level diff between two versions of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def diff_rows(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys whose row was ``inserted``, ``deleted`` or ``updated``. Keys must be unique in each table.

    Comparisons are null-safe, including on the key. For an update, ``changed_columns`` is a comma-separated
    list of the columns that differ, in table order.
    """
    value_cols = [name for name in before.columns if name not in key]
    # Struct equality treats null fields as equal.
    old = before.select(F.struct(*key).alias("key"), F.struct(*value_cols).alias("old"))
    new = after.select(F.struct(*key).alias("key"), F.struct(*value_cols).alias("new"))
    change_type = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "deleted")
        .otherwise("updated")
    )
    changed_names = [
        F.when(~F.equal_null(f"old.{name}", f"new.{name}"), name) for name in value_cols
    ]
    changed_columns = F.when(change_type == "updated", F.concat_ws(",", *changed_names))
    return (
        old.join(new, "key", "full")
        .filter(~F.equal_null("old", "new"))
        .select(
            "key.*",
            change_type.alias("change"),
            changed_columns.alias("changed_columns"),
        )
    )
