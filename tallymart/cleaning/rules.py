"""Declarative cleaning rules, defined once so that a clean table and its quarantine table stay consistent."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.operators.dedupe import Dedupe, flag_first_per_key, keep_least
from tallymart.operators.joins import skew_join


@dataclass(frozen=True)
class Rules:
    """A table's cleaning steps as Spark SQL expressions, in the order they are applied.

    Attributes:
        columns: maps each output column to an expression over the raw columns.
        checks: maps each rejection reason (``outcome``) to a condition that the output columns must satisfy.
        unique_by: deduplication key; only the first row in sort order is kept for each key.
        survivor_checks: like ``checks``, but applied after deduplication.
    """

    columns: Mapping[str, str]
    checks: Mapping[str, str] = field(default_factory=dict)
    unique_by: Sequence[str] = ()
    survivor_checks: Mapping[str, str] = field(default_factory=dict)

    def typed(self, raw_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Project every raw row to the clean schema, appending ``passthrough_cols`` unchanged."""
        return raw_df.selectExpr(
            *[f"{expr} AS {name}" for name, expr in self.columns.items()],
            *passthrough_cols,
        )

    def checked(self, raw_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return typed rows that pass ``checks``, without deduplicating. Supports streaming DataFrames."""
        return _filter_by_checks(self.typed(raw_df, *passthrough_cols), self.checks)

    def failed_check(self) -> Column:
        """Return the outcome of the first check that a typed row fails, or null if all pass."""
        return _first_failed_check(self.checks)

    def kept(
        self, raw_df: DataFrame, through: str | None = None, dedupe: Dedupe = keep_least
    ) -> DataFrame:
        """Return the clean table, optionally pruned to the columns up to and including ``through``.

        Deduplication compares rows column by column, so later columns cannot affect earlier ones. Spark cannot
        infer this, and would otherwise read, parse and shuffle every column for a query that uses only a few.
        """
        df = self.checked(raw_df)
        if through:
            df = df.select(*df.columns[: df.columns.index(through) + 1])
        if self.unique_by:
            df = dedupe(df, self.unique_by)
        return _filter_by_checks(df, self.survivor_checks)

    def rejected(self, raw_df: DataFrame) -> DataFrame:
        """Return the raw rows excluded from the clean table, with the first rejection reason in ``outcome``."""
        df = self.typed(raw_df, "struct(*) AS raw")
        passed = _filter_by_checks(df, self.checks)
        outcome = _first_failed_check(self.survivor_checks)
        if self.unique_by:
            sort_order = [F.asc_nulls_last(name) for name in [*self.columns, "raw"]]
            passed = flag_first_per_key(
                self._in_doubt(passed), self.unique_by, sort_order, "survives"
            )
            outcome = F.when(F.col("survives"), outcome).otherwise("duplicate")
        classified = df.select("raw.*", self.failed_check().alias("outcome")).union(
            passed.select("raw.*", outcome)
        )
        return classified.filter(F.isnotnull("outcome"))

    def _in_doubt(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is duplicated or may fail ``survivor_checks``. Only these few need ranking."""
        hashed = df.withColumn("key_hash", F.xxhash64(*self.unique_by))
        needs_ranking = (F.count("*") > 1) | (
            F.count(_first_failed_check(self.survivor_checks)) > 0
        )
        candidate_keys = (
            hashed.groupBy("key_hash").agg(needs_ranking.alias("doubt")).filter("doubt")
        )
        return skew_join(hashed, candidate_keys, "key_hash", "left_semi")


def _filter_by_checks(df: DataFrame, checks: Mapping[str, str]) -> DataFrame:
    return (
        df.filter(" AND ".join(f"({condition})" for condition in checks.values()))
        if checks
        else df
    )


def _first_failed_check(checks: Mapping[str, str]) -> Column:
    failures = [
        f"if({condition}, NULL, '{outcome}')" for outcome, condition in checks.items()
    ]
    return F.expr(f"coalesce({', '.join([*failures, 'string(NULL)'])})")
