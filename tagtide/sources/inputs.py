"""Input table readers. Each table is a file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.operators.parallelism import repartition_small_scan
from tagtide.sources.parquet import read_parquet
from tagtide.sources.schemas import INPUT_TABLES

FILES_PER_BATCH = 1000


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name``."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return read_parquet(spark, input_path(data_dir, name), INPUT_TABLES[name])


def read_json_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of pages or messages, repartitioning small inputs for parallel parsing."""
    return repartition_small_scan(read_input(spark, data_dir, name))


def read_tracked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the tracked language names as a single ``langage`` column."""
    return read_input(spark, data_dir, "tracked_languages").select("langage")


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int,
    file_format: str = "parquet",
    **options: object,
) -> DataFrame:
    """Read a directory as a stream in bounded micro-batches, oldest file first."""
    return (
        spark.readStream.schema(schema)
        # By default, Spark skips late-arriving files with timestamps more than a week old.
        .options(
            maxFilesPerTrigger=files_per_batch, maxFileAge="36500d", **options
        ).load(path, file_format)
    )


def stream_table(
    spark: SparkSession, path: str, schema: str, files_per_batch: int
) -> DataFrame:
    """Stream a table like ``stream_files``, also accepting a single-file path."""
    # The file source rejects a single-file path, but accepts a glob pattern that matches one.
    parent_dir, _, name = path.rpartition("/")
    return stream_files(spark, f"{parent_dir}/{{{name}}}", schema, files_per_batch)


def stream_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a stream. Row order is not guaranteed."""
    return stream_table(
        spark, input_path(data_dir, name), INPUT_TABLES[name], files_per_batch
    )


def stream_json_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream a table of pages or messages, repartitioning small inputs for parallel parsing."""
    stream = stream_input(spark, data_dir, name, files_per_batch)
    return repartition_small_scan(stream, read_input(spark, data_dir, name))
