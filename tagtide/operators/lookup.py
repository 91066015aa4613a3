"""Lookup joins and filters where one side is usually small, but not guaranteed to be."""

from collections.abc import Sequence
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.operators.parallelism import get_shuffle_partitions
from tagtide.sources.workspace import materialize_and_measure

# Lists up to this length are inlined into the query plan as literals.
MAX_INLINE_VALUES = 1000
# Overhead per broadcast row, in addition to eight bytes per column.
ROW_OVERHEAD_BYTES = 48


def collect_if_small(
    listed: DataFrame, max_inline: int = MAX_INLINE_VALUES
) -> list | None:
    """Collect a one-column table's values, or return ``None`` if it exceeds ``max_inline`` rows."""
    values = [value for (value,) in listed.take(max_inline + 1)]
    return values if len(values) <= max_inline else None


def is_in_values(column: str, values: Sequence) -> Column:
    """Build an IN predicate on a short list that can be pushed down to the Parquet scan."""
    # Dates before the year 1000 can't be passed to the JVM as Python objects.
    return F.col(column).isin(
        [
            F.lit(str(value)).cast("date") if type(value) is date else value
            for value in values
        ]
    )


def keep_listed(
    rows: DataFrame, listed: DataFrame, max_inline: int = MAX_INLINE_VALUES
) -> DataFrame:
    """Return the rows whose value is in ``listed``, a one-column table matched by column name.

    A short list becomes a filter, which avoids a shuffle and is pushed down to the Parquet scan.
    A longer list uses a semi join.
    """
    (column,) = listed.columns
    values = collect_if_small(listed, max_inline)
    if values is None:
        return rows.join(listed, column, "left_semi").select(rows.columns)
    return rows.filter(is_in_values(column, values))


def drop_listed(
    rows: DataFrame, listed: DataFrame, max_inline: int = MAX_INLINE_VALUES
) -> DataFrame:
    """Return the rows that ``keep_listed`` excludes, including those with a null value."""
    (column,) = listed.columns
    values = collect_if_small(listed, max_inline)
    if values is None:
        return rows.join(listed, column, "left_anti").select(rows.columns)
    return rows.filter(~F.coalesce(is_in_values(column, values), F.lit(False)))


def anti_join(rows: DataFrame, table: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the rows whose join key isn't in ``table``, which may be much larger.

    An anti join can't broadcast its left side, so ``table`` is first semi-joined to the keys of
    ``rows``. If Spark finds those keys small enough to broadcast, ``table`` is never shuffled.
    """
    join_keys = list(join_keys)
    existing_keys = table.select(join_keys).join(
        rows.select(join_keys), join_keys, "left_semi"
    )
    return rows.join(existing_keys, join_keys, "left_anti")


def _fits_broadcast(table: DataFrame, row_count: int) -> bool:
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    disk_bytes = int(
        str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        max(disk_bytes, row_count * (ROW_OVERHEAD_BYTES + 8 * len(table.columns)))
        <= threshold
    )


def lookup(rows: DataFrame, table: DataFrame, join_key: str, salt_by: str) -> DataFrame:
    """Left join to a lookup table with unique keys. ``rows`` must be cheap to compute twice.

    The table is materialized, then broadcast if it fits the session's threshold. Otherwise
    ``rows`` is salted by ``salt_by``, and each lookup row is replicated only for the salts in use.
    Either way, a hot key is distributed across all tasks, regardless of the session's AQE settings.
    """
    return lookup_materialized(rows, *materialize_and_measure(table), join_key, salt_by)


def lookup_materialized(
    rows: DataFrame, table: DataFrame, row_count: int, join_key: str, salt_by: str
) -> DataFrame:
    """Like ``lookup``, for an already materialized table of at most ``row_count`` rows."""
    if _fits_broadcast(table, row_count):
        return rows.join(F.broadcast(table), join_key, "left")
    salt_col = f"salt_{uuid4().hex[:8]}"
    salted = rows.withColumn(
        salt_col, F.pmod(F.xxhash64(salt_by), get_shuffle_partitions(rows))
    )
    replicated = salted.select(join_key, salt_col).distinct().join(table, join_key)
    return salted.join(replicated, [join_key, salt_col], "left").drop(salt_col)
