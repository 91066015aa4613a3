"""Logs partitioned by batch ID, so that replaying a batch is idempotent.

A log is partitioned by month first, as ``<path>/month=<yyyymm>/batch=<id>``. Date lookups list
only the matching month partitions, regardless of the log's age. Files are sorted by date, so their
statistics let the scan skip the other dates in those months.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagtide.operators.lookup import is_in_values, collect_if_small
from tagtide.sources import files, parquet


@dataclass(frozen=True)
class LoggedBatch:
    """A saved batch, its row count, and the rows from earlier batches for the affected dates."""

    rows: DataFrame
    row_count: int
    earlier_rows: DataFrame


def write_batch(
    df: DataFrame, path: str, batch_id: int, measure: Column | None = None
) -> Any:
    """Write ``<path>/batch=<id>`` with ``write_parquet``, overwriting any previous attempt."""
    batch_path = f"{path}/batch={batch_id}"
    return parquet.write_parquet(df, batch_path, mode="overwrite", measure=measure)


def read_batch(
    spark: SparkSession, path: str, batch_id: int, schema: StructType | str
) -> DataFrame:
    """Read a batch written by ``write_batch``."""
    return parquet.read_parquet(spark, f"{path}/batch={batch_id}", schema)


def _read_folders(
    spark: SparkSession, path: str, partitions: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the given partition directories of a log, including the ``batch`` column."""
    schema = StructType([*schema]).add("batch", "long")
    if not partitions:
        return parquet.empty_table(spark, schema)
    paths = [f"{path}/{partition}" for partition in partitions]
    return parquet.read_parquet(spark, paths, schema, basePath=path)


def write_log_entry(
    df: DataFrame, path: str, batch_id: int, date_column: str, *secondary_sort_cols: str
) -> tuple[DataFrame, int]:
    """Write a batch, overwriting any previous attempt. Return the saved rows and their count."""
    month = F.zeroifnull(F.year(date_column) * 100 + F.month(date_column))
    row_count, months = parquet.write_parquet(
        df.withColumns({"month": month, "batch": F.lit(batch_id)}),
        path,
        ["month", "batch"],
        "overwrite",
        measure=F.struct(F.count("*"), F.collect_set("month")),
        sort_by=[date_column, *secondary_sort_cols],
        partitionOverwriteMode="dynamic",
    )
    partitions = [f"month={month}/batch={batch_id}" for month in months]
    return (
        _read_folders(df.sparkSession, path, partitions, df.schema).drop("batch"),
        row_count,
    )


def read_earlier_batches(
    dates: DataFrame, path: str, batch_id: int, schema: StructType
) -> DataFrame:
    """Read the batches before ``batch_id``, filtered to ``dates`` (a single-column DataFrame)."""
    spark, (date_column,) = dates.sparkSession, dates.columns
    if not batch_id:
        return parquet.empty_table(spark, schema)
    partitions = files.list_names(spark, path)
    date_values = collect_if_small(dates)
    if date_values is None:
        df = _read_folders(spark, path, partitions, schema).join(
            dates, date_column, "left_semi"
        )
    else:
        affected_partitions = {
            f"month={day.year * 100 + day.month}" for day in date_values if day
        }
        df = _read_folders(
            spark, path, sorted(affected_partitions.intersection(partitions)), schema
        )
        df = df.filter(is_in_values(date_column, date_values))
    return df.filter(F.col("batch") < batch_id).select(schema.names)


def log_batch(
    df: DataFrame, path: str, batch_id: int, date_column: str, days_around: int = 0
) -> LoggedBatch:
    """Add a batch to the log at ``path``. Batch IDs start at 0.

    The affected dates are those in the batch, plus ``days_around`` days on either side.
    """
    logged_df, row_count = write_log_entry(df, path, batch_id, date_column)
    date_range = F.sequence(
        F.date_sub(date_column, days_around), F.date_add(date_column, days_around)
    )
    dates = (
        logged_df.select(F.explode(date_range).alias(date_column))
        .filter(F.year(date_column).between(1, 9999))
        .distinct()
    )
    return LoggedBatch(
        logged_df, row_count, read_earlier_batches(dates, path, batch_id, df.schema)
    )
