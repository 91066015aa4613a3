"""Data lake maintenance: inventory, reconciliation, repair and compaction."""

import logging
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.times import created_since
from tagtide.settings import LAKE_START
from tagtide.sources.lake import (
    REPAIR_PREFIX,
    Lake,
    with_export_columns,
    open_lake,
    read_lake,
)
from tagtide.sources.schemas import QUESTION_COLUMNS
from tagtide.sources.store import read_store
from tagtide.sources.workspace import new_work_dir

log = logging.getLogger(__name__)


def summarize_month_folders(lake_rows: DataFrame) -> DataFrame:
    """Return file, row, question and day counts for each ``folder_month``."""
    return lake_rows.groupBy("folder_month").agg(
        F.date_format("folder_month", "yyyy-MM").alias("month_label"),
        F.count_distinct("file_name").alias("file_count"),
        F.count("*").alias("row_count"),
        F.count_distinct("id").alias("question_count"),
        F.count_distinct(F.to_date("creation_date")).alias("day_count"),
        F.min("creation_date").alias("first_created"),
        F.max("creation_date").alias("last_created"),
    )


def lake_month_inventory(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List the lake's month folders with their file, row and day counts."""
    return summarize_month_folders(read_lake(spark, data_dir, work_dir))


def reconcile(
    stored: DataFrame, lake_rows: DataFrame, since: date = LAKE_START
) -> DataFrame:
    """Compare the lake with the store and return missing, mismatched or duplicated ids.

    Only the store side is filtered to questions created on or after ``since``.
    """
    content = F.struct(*(name for name in QUESTION_COLUMNS if name != "id"))
    # All copies equal the stored row if and only if both their min and max do.
    lake_by_id = lake_rows.groupBy("id").agg(
        F.count("*").alias("copies"),
        F.min(content).alias("least"),
        F.max(content).alias("greatest"),
        F.min("creation_date").alias("earliest"),
    )
    store_by_id = stored.filter(created_since(since)).select(
        "id", content.alias("stored")
    )
    stored_row = F.col("stored")
    copy_count = F.col("copies")
    finding = (
        F.when(copy_count.isNull(), "missing_in_lake")
        .when(stored_row.isNull(), "missing_in_store")
        .when(
            (F.col("least") != stored_row) | (F.col("greatest") != stored_row),
            "differs",
        )
        .when(copy_count > 1, "repeated")
    )
    return (
        store_by_id.join(lake_by_id, "id", "full_outer")
        .select(
            "id",
            finding.alias("finding"),
            F.coalesce(copy_count, F.lit(0)).alias("lake_copies"),
            F.to_date(F.coalesce("stored.creation_date", "earliest")).alias("jour"),
        )
        .filter(F.col("finding").isNotNull())
    )


def store_lake_reconciliation(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find questions missing from the store or lake, or duplicated or mismatched in the lake."""
    return reconcile(
        read_store(spark, data_dir, work_dir), read_lake(spark, data_dir, work_dir)
    )


def export_missing_questions(
    lake: Lake, stored: DataFrame, since: date = LAKE_START
) -> str:
    """Append stored questions that are missing from the lake, and return the export name.

    Existing files aren't modified, and an interrupted repair adds no rows.
    """
    export_name = f"{REPAIR_PREFIX}{uuid4().hex}"
    existing_ids = lake.read().select("id").distinct()
    missing = stored.filter(created_since(since)).join(existing_ids, "id", "left_anti")
    added = lake.add(with_export_columns(missing, F.lit(export_name)))
    log.info("added %d missing questions to %s", added.row_count, lake.path)
    return export_name


def lake_gap_repair(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill late and missed questions into the lake; return daily counts before and after."""
    lake = open_lake(spark, data_dir, work_dir or new_work_dir(spark))
    lake.take_in_seed()
    export_name = export_missing_questions(lake, read_store(spark, data_dir, work_dir))
    is_added = F.col("export") == export_name
    return (
        lake.read()
        .groupBy("jour")
        .agg(
            F.count_if(~is_added).alias("rows_before"),
            F.count_if(is_added).alias("rows_added"),
            F.count("*").alias("rows_after"),
            F.count_distinct("id").alias("questions_after"),
        )
    )


def lake_compaction(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compact each month's daily and monthly files, dropping exact duplicates.

    Versions of a question that differ in any column are all retained. Only months with new files
    are rewritten, and an interrupted run leaves the lake unchanged.
    """
    lake = open_lake(spark, data_dir, work_dir or new_work_dir(spark))
    lake.compact()
    return lake.read().select("folder_month", *QUESTION_COLUMNS, "copies")
