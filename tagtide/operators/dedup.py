"""Deduplicate by key, keeping one complete row per key.

Uses aggregations instead of window functions: each task partially aggregates its duplicates
before the shuffle, so a heavily duplicated key does not cause skew.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the first row per key in sort order, optionally with the key's row count."""
    return _deduplicate(F.min_by, df, keys, order_by, count_as)


def keep_last(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the last row per key in sort order, optionally with the key's row count."""
    return _deduplicate(F.max_by, df, keys, order_by, count_as)


def _deduplicate(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count_as: str | None,
) -> DataFrame:
    values = F.struct(*(name for name in df.columns if name not in keys))
    count_exprs = [F.count("*").alias(count_as)] if count_as else []
    return (
        df.groupBy(*keys)
        .agg(agg_func(values, F.struct(*order_by)).alias("chosen"), *count_exprs)
        .select(*keys, "chosen.*", *([count_as] if count_as else []))
    )
