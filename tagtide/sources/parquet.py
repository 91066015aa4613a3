"""Parquet read and write helpers shared by the tables, the queue and the lake."""

from collections.abc import Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagtide.session import temporary_settings
from tagtide.sources import files

# Large joins execute during the write, so force skew join optimization in any caller's session.
WRITE_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}
# Each small partition needs its own file anyway, so avoid coalescing them all into one task.
PARTITIONED_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k"
}
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so that it can eliminate joins."""
    columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in _to_struct_type(schema)
    ]
    return spark.range(1).selectExpr(*columns).limit(0)


def read_parquet(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: StructType | str,
    **options: object,
) -> DataFrame:
    """Read one or more paths and return exactly the declared columns, in schema order."""
    read_schema = _to_struct_type(schema)
    paths = [path] if isinstance(path, str) else path
    df = spark.read.schema(read_schema).options(**options).parquet(*paths)
    return df if df.columns == read_schema.names else df.selectExpr(*read_schema.names)


def read_if_present(
    spark: SparkSession, path: str, schema: StructType | str, **options: object
) -> DataFrame:
    """Like ``read_parquet``, but return an empty DataFrame if the path doesn't exist."""
    if not files.exists(spark, path):
        return empty_table(spark, schema)
    return read_parquet(spark, path, schema, **options)


def file_paths(df: DataFrame) -> list[str]:
    """Return decoded input file paths. Spark lists encoded URLs but only accepts decoded paths."""
    return [unquote(url) for url in df.inputFiles()]


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
    measure: Column | None = None,
    sort_by: Sequence[str] = (),
    **options: object,
) -> Any:
    """Write rows to Parquet and return the ``measure`` aggregate, if given, observed on write.

    A partitioned write is rebalanced first: a small partition becomes one file, and a skewed one
    is split across tasks according to its size. With ``sort_by``, rebalancing is skipped and each
    file is sorted by those columns.
    """
    if partition_by and not sort_by:
        rows = rows.hint("rebalance", *partition_by)
    observation = Observation()
    if measure is not None:
        rows = rows.observe(observation, measure.alias("measure"))
    if sort_by:
        rows = rows.sortWithinPartitions(*partition_by, *sort_by)
    writer = rows.write.options(**options, **SUCCESS_MARKER_OPTIONS)
    settings = WRITE_SETTINGS | (PARTITIONED_WRITE_SETTINGS if partition_by else {})
    with temporary_settings(rows.sparkSession, settings):
        writer.parquet(path, mode=mode, partitionBy=list(partition_by) or None)
    return None if measure is None else observation.get["measure"]


def is_complete(spark: SparkSession, path: str) -> bool:
    """Check for the ``_SUCCESS`` marker that ``write_parquet`` creates on completion."""
    return files.exists(spark, f"{path}/_SUCCESS")


def replace_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Create or replace the table at ``path`` and read it back."""
    write_parquet(
        rows, path, partition_by, "overwrite", partitionOverwriteMode="static"
    )
    return read_parquet(rows.sparkSession, path, rows.schema)


def replace_partitions(rows: DataFrame, path: str, partition_by: Sequence[str]) -> int:
    """Overwrite only the partitions present in ``rows``. Return the number of rows written."""
    return write_parquet(
        rows,
        path,
        partition_by,
        "overwrite",
        F.count("*"),
        partitionOverwriteMode="dynamic",
    )
