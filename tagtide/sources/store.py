"""The question store: one row per ``id``, deduplicated by keeping the first occurrence."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.times import created_between
from tagtide.operators.dedup import keep_first
from tagtide.sources.inputs import input_path, read_input
from tagtide.sources.schemas import QUESTION_SCHEMA, QUESTION_COLUMNS
from tagtide.sources.versioned_table import VersionedTable
from tagtide.sources.workspace import materialize

# Source feeds recorded in the ``origin`` column, which is null for seed rows.
QUEUE = "queue"
DAILY_FETCH = "daily"
BACKFILL = "backfill"


@dataclass(frozen=True)
class QuestionStore(VersionedTable):
    """A versioned table of questions that can be read by creation day.

    Spark supports Parquet predicate pushdown on dates but not on ``timestamp_ntz``, so the store
    also writes the creation day as ``jour`` and sorts its files by it.
    """

    schema: str = QUESTION_SCHEMA

    def insert_first_copies(
        self, questions: DataFrame, order: Sequence[str], origin: str
    ) -> int:
        """Insert the first record by ``order`` for each new ``id``. Return the number inserted."""
        deduplicated_df = keep_first(
            questions.select(*QUESTION_COLUMNS, *order), ["id"], order
        )
        page_expr = "page_id" if "page_id" in order else "bigint(NULL)"
        staged_df = deduplicated_df.selectExpr(
            *QUESTION_COLUMNS, f"'{origin}' AS origin", f"{page_expr} AS origin_page"
        )
        return self.insert_absent(materialize(staged_df), ["id"])

    def read_created(self, first_day: date, end_day: date) -> DataFrame:
        """Read the questions created from ``first_day`` (inclusive) to ``end_day`` (exclusive)."""
        day = F.col("jour")
        # The seed has no ``jour`` column, so it is fully scanned until the store is rewritten.
        may_match = day.isNull() | ((day >= F.lit(first_day)) & (day < F.lit(end_day)))
        candidates = self.read(f"{self.schema}, jour date").filter(may_match)
        return candidates.filter(created_between(first_day, end_day)).drop("jour")

    def read_with_origin(self) -> DataFrame:
        """Read all rows with their source feed and page ID, if any."""
        return self.read(f"{self.schema}, origin string, origin_page bigint")

    def read_with_inserted_flag(self) -> DataFrame:
        """Read all rows with an ``inserted`` flag, which is false for seed rows."""
        df = self.read_with_origin()
        return df.selectExpr(*QUESTION_COLUMNS, "origin IS NOT NULL AS inserted")

    def _lay_out(self, df: DataFrame) -> DataFrame:
        return df.withColumn("jour", F.to_date("creation_date")).sortWithinPartitions(
            "jour"
        )


def open_store(spark: SparkSession, data_dir: str, work_dir: str) -> QuestionStore:
    """Open the store in ``work_dir``, with ``stored_questions`` as its read-only seed."""
    seed_path = input_path(data_dir, "stored_questions")
    return QuestionStore(spark, f"{work_dir}/store", seed_path=seed_path)


def read_store(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Read the stored questions, including any inserts and updates in ``work_dir``."""
    if work_dir:
        return open_store(spark, data_dir, work_dir).read()
    return read_input(spark, data_dir, "stored_questions")
