"""Scratch space on shared storage for intermediate results that must survive executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.session import temporary_settings
from tagtide.sources.files import staging_folder
from tagtide.sources.parquet import read_parquet, write_parquet

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SCRATCH_SETTING = "spark.tagtide.scratch.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    if folder := spark.conf.get(SHARED_FOLDER_SETTING, None):
        return folder.rstrip("/")
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tagtide-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession) -> str:
    """Return a unique path in the shared folder, grouped by application for easy cleanup."""
    app_dir = f"{shared_folder(spark)}/tagtide-{spark.sparkContext.applicationId}"
    return f"{spark.conf.get(SCRATCH_SETTING, app_dir)}/{uuid4().hex}"


@contextmanager
def disposable_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect scratch tables to a temporary folder that is deleted on exit.

    Results may read those tables lazily, so they must be consumed inside the ``with`` block.
    """
    with staging_folder(spark, shared_folder(spark)) as folder:
        with temporary_settings(spark, {SCRATCH_SETTING: folder}):
            yield


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to the shared folder and reading it back.

    This truncates lineage in a way that survives executor loss. It also gives Spark accurate size
    statistics: a join broadcasts the table if it is under the broadcast threshold, and otherwise
    shuffles both sides, which lets adaptive query execution split skewed partitions.
    """
    path = new_work_dir(rows.sparkSession)
    write_parquet(rows, path)
    return read_parquet(rows.sparkSession, path, rows.schema)


def materialize_and_measure(
    rows: DataFrame, measure: Column | None = None
) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also return an observed integer metric (row count by default)."""
    path = new_work_dir(rows.sparkSession)
    metric = write_parquet(
        rows, path, measure=F.count("*") if measure is None else measure
    )
    return read_parquet(rows.sparkSession, path, rows.schema), metric or 0


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
