"""Running aggregates over ordered groups of any size.

A plain window sorts each group in one task, which does not scale to a global ordering or a heavily
skewed key. This module range-partitions the rows evenly, regardless of group boundaries. Each
partition runs its own window, and groups that span partitions are combined using per-partition totals.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanledger.functions.numbers import null_to_zero
from scanledger.functions.text import ColumnOrName
from scanledger.scratch import checkpoint

_SLICE_COLUMN = "_slice"
_GROUP_COLUMN = "_group"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` over the rows before (or after) the current one in its group."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]
    after: bool = False

    def over(
        self, value: ColumnOrName, group_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        sort_order = [F.desc(name) if self.after else F.asc(name) for name in order_by]
        window_spec = (
            Window.partitionBy(*group_by)
            .orderBy(*sort_order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return self.aggregate(value).over(window_spec)


def sum_before(value: ColumnOrName) -> RunningAggregate:
    """Return the running sum over preceding rows, or 0 if there are none."""
    return RunningAggregate(value, F.sum, _add_null_safe)


def running_sum_after(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(value, F.sum, _add_null_safe, after=True)


def running_count_before() -> RunningAggregate:
    return sum_before(F.lit(1))


def running_max_before(value: ColumnOrName) -> RunningAggregate:
    """Return the maximum over preceding rows. For ascending values, this is the previous non-null value."""
    return RunningAggregate(value, F.max, F.greatest)


def running_min_before(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.least)


def running_min_after(value: ColumnOrName) -> RunningAggregate:
    """Return the minimum over following rows. For ascending values, this is the next non-null value."""
    return RunningAggregate(value, F.min, F.least, after=True)


def with_running_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    **columns: RunningAggregate
) -> DataFrame:
    """Add running aggregates within groups ordered ascending, nulls first.

    Ties are ordered arbitrarily. The input is eagerly checkpointed because range partition bounds are
    sampled and must not change between the two downstream consumers or on a retry.
    """
    repartitioned = df.repartitionByRange(*group_by, *order_by)
    group_key = F.struct(*group_by) if group_by else F.lit(0)
    checkpointed = checkpoint(
        repartitioned.withColumn(_SLICE_COLUMN, F.spark_partition_id())
    ).withColumn(_GROUP_COLUMN, group_key)

    local_aggregates = checkpointed.withColumns(
        {
            name: agg.over(agg.value, [_SLICE_COLUMN, *group_by], order_by)
            for name, agg in columns.items()
        }
    )
    carryover = F.broadcast(
        _compute_partition_carryover(
            _get_boundary_groups(checkpointed) if group_by else checkpointed, columns
        )
    )
    return local_aggregates.join(
        carryover, [_SLICE_COLUMN, _GROUP_COLUMN], "left"
    ).select(
        *df.columns,
        *[
            agg.combine(F.col(name), F.col("_carried")[name]).alias(name)
            for name, agg in columns.items()
        ],
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[str], name: str = "position"
) -> DataFrame:
    """Add a global row number starting at 1, in ascending order with nulls first."""
    return with_running_aggregates(
        df, [], order_by, **{name: running_count_before()}
    ).withColumn(name, F.col(name) + 1)


def _add_null_safe(inside: Column, carried: Column) -> Column:
    return null_to_zero(inside) + null_to_zero(carried)


def _get_boundary_groups(df: DataFrame) -> DataFrame:
    """Return the rows of each partition's first and last group, the only groups that can span partitions."""
    boundary_keys = df.groupBy(_SLICE_COLUMN).agg(
        F.explode(F.array(F.min(_GROUP_COLUMN), F.max(_GROUP_COLUMN))).alias(
            _GROUP_COLUMN
        )
    )
    return df.join(
        F.broadcast(boundary_keys), [_SLICE_COLUMN, _GROUP_COLUMN], "left_semi"
    )


def _compute_partition_carryover(
    boundary_rows: DataFrame, columns: dict[str, RunningAggregate]
) -> DataFrame:
    """Compute each group's carryover from other partitions: at most two rows per partition for any input size."""
    partition_totals = boundary_rows.groupBy(_SLICE_COLUMN, _GROUP_COLUMN).agg(
        *[agg.aggregate(agg.value).alias(name) for name, agg in columns.items()]
    )
    carryover_columns = [
        agg.over(name, [_GROUP_COLUMN], [_SLICE_COLUMN]).alias(name)
        for name, agg in columns.items()
    ]
    return partition_totals.select(
        _SLICE_COLUMN, _GROUP_COLUMN, F.struct(*carryover_columns).alias("_carried")
    )
