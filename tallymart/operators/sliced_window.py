"""Exact running sums, lags and leads over groups that may be too large for one task.

A Spark window sorts each group in a single task, and an unpartitioned window does so for the whole dataset.
Here the rows are range-partitioned by group and sort order into *slices*, so that a large group spans many
of them. A regular window runs within each slice, and values needed from the group's other slices
come from a table with one summary row per group and slice.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallymart.operators.lineage import materialize

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class SlicedWindow:
    """A window partitioned by non-null ``group`` columns and sorted by an ``order`` with no ties within a group.

    Call :meth:`slice` first. The other methods take its result, which may be filtered in between.
    """

    group: Sequence[str]
    order: Sequence[Column | str]

    def slice(self, df: DataFrame) -> DataFrame:
        """Assign slice IDs. Range bounds are sampled, so the result is checkpointed to keep the IDs stable."""
        partitioned = df.repartitionByRange(*self.group, *self.order)
        return materialize(
            partitioned.withColumn(_SLICE_COLUMN, F.spark_partition_id())
        )

    def with_sums(self, sliced: DataFrame, **values: Column) -> DataFrame:
        """Add the cumulative sum ``running_<name>`` and the group total ``total_<name>`` for each value."""
        preceding_slices = self._across_slices().rowsBetween(
            Window.unboundedPreceding, -1
        )
        all_slices = self._across_slices().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        running_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        whole_slice = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        slice_aggs = {}
        cross_slice_cols = {}
        result_cols = {}
        for name, value in values.items():
            slice_aggs[f"_sum_{name}"] = F.sum(value)
            cross_slice_cols[f"_before_{name}"] = F.sum(f"_sum_{name}").over(
                preceding_slices
            )
            cross_slice_cols[f"_all_{name}"] = F.sum(f"_sum_{name}").over(all_slices)
            result_cols[f"running_{name}"] = F.zeroifnull(f"_before_{name}") + F.sum(
                value
            ).over(running_window)
            result_cols[f"total_{name}"] = F.coalesce(
                f"_all_{name}", F.sum(value).over(whole_slice)
            )
        return (
            self._carry(sliced, slice_aggs, cross_slice_cols)
            .withColumns(result_cols)
            .drop(*cross_slice_cols)
        )

    def with_previous(self, sliced: DataFrame, name: str, *columns: str) -> DataFrame:
        """Add a struct with the previous row's ``columns``; it is null on a group's first row.

        The columns must begin with those of ``order``, which must be ascending.
        """
        return self._with_neighbour(
            sliced, name, F.struct(*columns), edge=F.max, shift=F.lag
        )

    def with_next(self, sliced: DataFrame, name: str, *columns: str) -> DataFrame:
        """Like :meth:`with_previous`, but for the next row."""
        return self._with_neighbour(
            sliced, name, F.struct(*columns), edge=F.min, shift=F.lead
        )

    def _with_neighbour(
        self, sliced: DataFrame, name: str, row: Column, edge, shift
    ) -> DataFrame:
        joined = self._carry(
            sliced,
            {"_edge": edge(row)},
            {name: shift("_edge").over(self._across_slices())},
        )
        return joined.withColumn(
            name, F.coalesce(shift(row).over(self._within_slice()), name)
        )

    def _carry(
        self,
        sliced: DataFrame,
        slice_aggs: dict[str, Column],
        cross_slice_cols: dict[str, Column],
    ) -> DataFrame:
        """Join ``cross_slice_cols`` to the rows of groups that span multiple slices; other rows get nulls."""
        join_key = [*self.group, _SLICE_COLUMN]
        slice_summaries = (
            sliced.groupBy(*join_key)
            .agg(*[agg_expr.alias(name) for name, agg_expr in slice_aggs.items()])
            .withColumns(
                {
                    **cross_slice_cols,
                    "_slices": F.count("*").over(Window.partitionBy(*self.group)),
                }
            )
            .filter(F.col("_slices") > 1)
            .select(*join_key, *cross_slice_cols)
        )
        # Only a slice's first and last group can span slices, so this broadcasts at most two rows per shuffle partition.
        return sliced.join(F.broadcast(slice_summaries), join_key, "left")

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.group, _SLICE_COLUMN).orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.group).orderBy(_SLICE_COLUMN)
