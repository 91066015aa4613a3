"""Ranks and running totals over groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tagtide.operators.parallelism import get_shuffle_partitions
from tagtide.sources.workspace import materialize

# Range ID (the ``stretch`` column) of a group that isn't split.
UNSPLIT_RANGE_ID = -1
# A key is hot if its row count exceeds this fraction of an average shuffle partition.
HOT_KEY_FRACTION = 0.1


def top_per_group(
    df: DataFrame, group: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based rank in ``place``.

    Spark also applies the rank limit before the shuffle, so each task emits at most ``n`` rows
    per group, regardless of the group's size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def find_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` that have too many rows for a single task.

    Regardless of input size, there are fewer than ``1 / HOT_KEY_FRACTION`` hot keys per task.
    """
    rows_per_task = df.count() / get_shuffle_partitions(df)
    counts = df.groupBy(key).count()
    return materialize(
        counts.filter(F.col("count") > HOT_KEY_FRACTION * rows_per_task).select(key)
    )


def split_into_ranges(df: DataFrame, *order_by: str) -> DataFrame:
    """Partition rows into consecutive ranges of similar size, with the range ID in ``stretch``.

    Spark picks the range boundaries by sampling, so the result is materialized to keep them stable.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "stretch", F.spark_partition_id()
    )
    return materialize(partitioned)


def assign_single_range(df: DataFrame) -> DataFrame:
    """Assign each group to one range. Use instead of ``split_into_ranges`` if no group is hot.

    Unsplit groups have no carryover, so Spark eliminates the joins in ``with_running_total`` and
    ``with_adjacent_value``, and consecutive calls share one shuffle.
    """
    return df.withColumn("stretch", F.lit(UNSPLIT_RANGE_ID))


def _group_split_ranges(stretches: DataFrame, group: Sequence[str]) -> GroupedData:
    return stretches.filter(F.col("stretch") != UNSPLIT_RANGE_ID).groupBy(
        *group, "stretch"
    )


def with_carried(
    stretches: DataFrame, carried: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Add a ``carried`` struct with the values carried over from the group's other ranges.

    Only groups that span a range boundary have carryover, so at most a few rows per range are
    joined when the ranges are ordered by group. The join on ``group`` is null-safe.
    """
    join_keys = [*group, "stretch"]
    value_cols = [name for name in carried.columns if name not in join_keys]
    carryover = carried.dropna(how="all", subset=value_cols).select(
        F.struct("*").alias("carried")
    )
    join_condition = [
        F.col(key).eqNullSafe(F.col(f"carried.{key}")) for key in join_keys
    ]
    return stretches.join(carryover, join_condition, "left")


def with_running_total(
    stretches: DataFrame,
    output_col: str,
    value: Column,
    group: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add the running total of ``value`` within each group, including the current row.

    ``stretches`` must come from ``assign_single_range``, or from ``split_into_ranges`` with an
    ordering consistent with ``order_by`` within each group. Each range is summed independently,
    then offset by the totals of the group's preceding ranges, so no task has to process more than
    one range of a group.
    """
    group_window = Window.partitionBy(*group).orderBy("stretch")
    range_window = Window.partitionBy(*group, "stretch").orderBy(*order_by)
    prior_total = F.sum("total").over(
        group_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_total = F.sum(value).over(
        range_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    range_totals = _group_split_ranges(stretches, group).agg(
        F.sum(value).alias("total")
    )
    return (
        stretches.withColumn(output_col, running_total)
        .transform(with_carried, range_totals.withColumn("total", prior_total), group)
        .withColumn(
            output_col, F.col(output_col) + F.coalesce("carried.total", F.lit(0))
        )
        .drop("carried")
    )


def with_adjacent_value(
    stretches: DataFrame,
    output_col: str,
    value: Column | Sequence[str],
    group: Sequence[str],
    order_by: Sequence[str],
    ahead: bool = False,
) -> DataFrame:
    """Add ``value`` from the group's previous row (lag), or its next row (lead) if ``ahead``.

    ``stretches`` has the same requirements as in ``with_running_total``. A row at a range boundary
    takes its value from the nearest row of the group's adjacent range.

    To get a struct of several columns, pass their names as ``value``. The struct is then built
    after the shuffle, whereas a prebuilt one is shuffled and sorted along with its source columns.
    """
    shift, boundary_agg = (F.lead, F.min_by) if ahead else (F.lag, F.max_by)
    group_window = Window.partitionBy(*group).orderBy("stretch")
    range_window = Window.partitionBy(*group, "stretch").orderBy(*order_by)
    if isinstance(value, Column):
        shifted = shift(value).over(range_window)
    else:
        shifted = F.struct(
            *(shift(column).over(range_window).alias(column) for column in value)
        )
        value = F.struct(*value)
    has_adjacent_row = shift(F.lit(True)).over(range_window)
    # Wrap in a struct to distinguish a null value from a missing adjacent row.
    wrapped = F.struct(value.alias("value"))
    boundaries = _group_split_ranges(stretches, group).agg(
        boundary_agg(wrapped, F.struct(*order_by)).alias("edge")
    )
    return (
        stretches.withColumn(
            output_col, F.when(has_adjacent_row, F.struct(shifted.alias("value")))
        )
        .transform(
            with_carried,
            boundaries.withColumn("edge", shift("edge").over(group_window)),
            group,
        )
        .withColumn(output_col, F.coalesce(output_col, "carried.edge")["value"])
        .drop("carried")
    )
