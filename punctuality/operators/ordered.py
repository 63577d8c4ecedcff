"""Running calculations over ordered groups that may be too large for one task.

A plain window sends a whole group, say all flights into a hub, to one task. Here the rows are sorted across the
cluster and split into slices of bounded size. A window runs within each slice, and the carry-over from a group's
preceding slices is computed from one summary row per slice and joined back.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from punctuality.session import get_max_slice_rows
from punctuality.workspace import materialize

_POSITION = "_position"
_SLICE = "_slice"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows in a fixed order within their groups. Each method adds a column that subsequent calls can reference.

    Each method reads its input twice, so rows are materialized between calls to avoid doubling the query plan.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    is_stored: bool = True

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Eagerly sort and slice the rows. Empty ``keys`` form one group; null keys get no carry-over between slices.

        ``order`` must be unique within a group. The result is materialized because range partition boundaries are
        sampled and must stay the same for every later pass.
        """
        sorted_df = rows.orderBy(*keys, *order).withColumn(
            _POSITION, F.monotonically_increasing_id()
        )
        slice_number = F.expr(
            f"{_POSITION} DIV {get_max_slice_rows(rows.sparkSession)}"
        )
        return cls(
            materialize(sorted_df, "ordered").withColumn(_SLICE, slice_number),
            tuple(keys),
        )

    def with_previous(self, name: str, value: Column) -> "OrderedGroups":
        """Add the last non-null ``value`` among the preceding rows of the group."""
        last_in_slice = F.max_by(value, F.when(value.isNotNull(), F.col(_POSITION)))
        return self._scan(
            name,
            value,
            lambda column: F.last(column, ignorenulls=True),
            last_in_slice,
            F.coalesce,
        )

    def with_earlier_max(self, name: str, value: Column) -> "OrderedGroups":
        """Add the maximum ``value`` among the preceding rows of the group."""
        return self._scan(name, value, F.max, F.max(value), F.greatest)

    def with_running_total(self, name: str, value: Column) -> "OrderedGroups":
        """Add the cumulative sum of ``value`` within the group, including the current row."""

        def combine_totals(slice_total: Column, carry_over: Column) -> Column:
            return (
                F.zeroifnull(slice_total)
                + F.zeroifnull(carry_over)
                + F.zeroifnull(value)
            )

        return self._scan(name, value, F.sum, F.sum(value), combine_totals)

    def _scan(
        self,
        name: str,
        value: Column,
        agg_func: Callable[[Column], Column],
        slice_summary: Column,
        combine: Callable[[Column, Column], Column],
    ) -> "OrderedGroups":
        """Add ``combine(agg_func(preceding rows in the slice), agg_func(preceding slice summaries))`` per group."""
        slice_keys = [_SLICE, *self.keys]
        materialized_df = (
            self.rows if self.is_stored else materialize(self.rows, "ordered")
        )
        carry_over_df = (
            materialized_df.groupBy(*slice_keys)
            .agg(slice_summary.alias("_summary"))
            .select(
                *slice_keys,
                agg_func(F.col("_summary"))
                .over(_preceding_rows_window(self.keys, _SLICE))
                .alias("_carried"),
            )
            .filter(F.col("_carried").isNotNull())
        )
        df = materialized_df.withColumn(
            "_within",
            agg_func(value).over(_preceding_rows_window(slice_keys, _POSITION)),
        )
        df = df.join(carry_over_df, slice_keys, "left").withColumn(
            name, combine(F.col("_within"), F.col("_carried"))
        )
        return replace(self, rows=df.drop("_within", "_carried"), is_stored=False)


def _preceding_rows_window(keys: Sequence[str], order: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
