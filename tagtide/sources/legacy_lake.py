"""The legacy lake layout: ``date=<first day of month>`` partitions with monthly and daily files.

Monthly files have an extra column, also named ``date``, that holds the question's day. Daily
files lack it. Timestamps have microsecond or nanosecond precision, depending on the library that
wrote the file.
"""

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.times import EPOCH, midnight
from tagtide.sources import parquet
from tagtide.sources.schemas import INPUT_TABLES, QUESTION_SCHEMA

FILE_SCHEMA = f"{QUESTION_SCHEMA}, date date"

# Spark has no nanosecond type. This must stay set from the read until the rows are consumed.
READ_SETTINGS = {"spark.sql.legacy.parquet.nanosAsLong": "true"}


def read_legacy_lake(spark: SparkSession, path: str) -> DataFrame:
    """Read monthly and daily files into the ``lake_questions`` schema. Requires ``READ_SETTINGS``.

    ``folder_month`` is the partition date; ``question_day`` is the file's ``date`` column, if any.
    """
    # Disable partition discovery so that the partition value can't override the ``date`` column.
    lake_df = parquet.read_parquet(spark, path, FILE_SCHEMA, recursiveFileLookup=True)
    dfs = [
        _read_files(spark, paths, time_type)
        for time_type, paths in _group_by_time_type(
            spark, parquet.file_paths(lake_df)
        ).items()
        if paths
    ]
    empty_df = parquet.empty_table(spark, INPUT_TABLES["lake_questions"])
    return reduce(DataFrame.unionByName, dfs, empty_df)


def _group_by_time_type(spark: SparkSession, paths: list[str]) -> dict[str, list[str]]:
    """Group non-empty files by the type of ``creation_date``, in a fixed number of Spark jobs.

    Executors first try to read the column as a timestamp. Files that fail must all use
    nanoseconds, so a corrupt or temporarily unavailable file fails the job.
    """

    def filter_non_empty(
        candidates: list[str], time_type: str, **options: object
    ) -> list[str]:
        if not candidates:
            return []
        df = parquet.read_parquet(
            spark, candidates, f"creation_date {time_type}", **options
        )
        counts = (
            df.groupBy("_metadata.file_path").agg(F.count("creation_date")).collect()
        )
        non_empty_paths = {_without_scheme(unquote(url)) for url, _ in counts}
        return [path for path in candidates if _without_scheme(path) in non_empty_paths]

    micros_paths = filter_non_empty(paths, "timestamp_ntz", ignoreCorruptFiles=True)
    nanos_paths = filter_non_empty(sorted(set(paths) - set(micros_paths)), "bigint")
    if nanos_paths:
        dtype = dict(spark.read.parquet(*nanos_paths, mergeSchema=True).dtypes)[
            "creation_date"
        ]
        if dtype != "bigint":
            raise OSError(
                f"could not read creation_date as {dtype} in files like {nanos_paths[0]}"
            )
    return {"timestamp_ntz": micros_paths, "bigint": nanos_paths}


def _without_scheme(path: str) -> str:
    return path.partition(":")[2].lstrip("/")


def _read_files(spark: SparkSession, paths: list[str], time_type: str) -> DataFrame:
    schema = FILE_SCHEMA
    created_at = F.col("creation_date")
    if time_type == "bigint":
        schema = schema.replace("creation_date timestamp_ntz", "creation_date bigint")
        micros = F.call_function(
            "div", created_at - F.pmod(created_at, 1000), F.lit(1000)
        )
        created_at = F.timestamp_add("MICROSECOND", micros, midnight(EPOCH))
    partition_value = F.regexp_extract("_metadata.file_path", r".*/date=([^/]+)/", 1)
    columns = {
        "creation_date": created_at,
        "folder_month": partition_value.cast("date"),
        "file_name": F.col("_metadata.file_name"),
    }
    df = spark.read.schema(schema).parquet(*paths)
    return df.withColumns(columns).withColumnRenamed("date", "question_day")
