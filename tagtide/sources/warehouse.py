"""The warehouse: Parquet tables in ``<work_dir>/warehouse/<name>/<version>``.

A table is replaced by writing its next version. Readers use the latest complete version, so they
never see a missing or partially written table, and a failed write leaves the previous one in use.
"""

from pyspark.sql import DataFrame, SparkSession

from tagtide.sources.parquet import replace_table
from tagtide.sources.versioned_table import current_version
from tagtide.sources.workspace import new_work_dir


def _table_path(work_dir: str, name: str) -> str:
    return f"{work_dir}/warehouse/{name}"


def published_path(spark: SparkSession, work_dir: str, name: str) -> str | None:
    """Return the path of a table's current version, or ``None`` if it has never been written."""
    version = current_version(spark, _table_path(work_dir, name))
    return f"{_table_path(work_dir, name)}/{version}" if version else None


def read_table(spark: SparkSession, work_dir: str, name: str) -> DataFrame:
    """Read the current version of a warehouse table."""
    if path := published_path(spark, work_dir, name):
        return spark.read.parquet(path)
    raise FileNotFoundError(f"the table {name} has never been written in {work_dir}")


def save_table(df: DataFrame, work_dir: str | None, name: str) -> DataFrame:
    """Create or replace a warehouse table and read it back."""
    path = _table_path(work_dir or new_work_dir(df.sparkSession), name)
    return replace_table(df, f"{path}/{current_version(df.sparkSession, path) + 1}")
