"""Readers for the full question dataset: the union of the history and the lake.

With a ``work_dir``, the readers include the job output written there. Without one, they read only
the input tables.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.times import created_since
from tagtide.settings import HISTORY_START
from tagtide.sources.inputs import read_input
from tagtide.sources.lake import read_lake
from tagtide.sources.parquet import read_parquet
from tagtide.sources.schemas import QUESTION_SCHEMA, QUESTION_COLUMNS
from tagtide.sources.warehouse import published_path


def read_dump(
    spark: SparkSession, data_dir: str, since: date = HISTORY_START
) -> DataFrame:
    """Read all columns of the public dump for questions created on or after ``since``."""
    return read_input(spark, data_dir, "public_questions").filter(created_since(since))


def read_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Read the question columns from the history table if published, otherwise from the dump."""
    if work_dir and (path := published_path(spark, work_dir, "history")):
        return read_parquet(spark, path, QUESTION_SCHEMA)
    return read_dump(spark, data_dir).selectExpr(*QUESTION_COLUMNS)


def combine_questions(history_df: DataFrame, lake_df: DataFrame) -> DataFrame:
    """Union the question columns of the history and the lake, without deduplicating."""
    return history_df.selectExpr(*QUESTION_COLUMNS).union(
        lake_df.selectExpr(*QUESTION_COLUMNS)
    )


def read_questions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Read all questions from the history and the lake."""
    return combine_questions(
        read_history(spark, data_dir, work_dir), read_lake(spark, data_dir, work_dir)
    )


def read_questions_with_origin(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Read all questions with an ``origin`` column set to ``history`` or ``lake``."""
    history_df = read_history(spark, data_dir, work_dir).withColumn(
        "origin", F.lit("history")
    )
    lake_df = read_lake(spark, data_dir, work_dir).withColumn("origin", F.lit("lake"))
    return history_df.unionByName(lake_df.select(history_df.columns))
