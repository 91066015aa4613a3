"""Export questions from the store to the lake, and read individual month partitions."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tagtide.settings import DAILY_FEED_START, LAKE_START
from tagtide.sources.lake import MONTHLY_EXPORT, Lake, Written, open_lake
from tagtide.sources.schemas import QUESTION_COLUMNS
from tagtide.sources.store import QuestionStore, open_store
from tagtide.sources.workspace import new_work_dir

log = logging.getLogger(__name__)


def export_day(store: QuestionStore, lake: Lake, day: date) -> Written:
    """Export the questions created on ``day``."""
    period = day, day + timedelta(days=1)
    return lake.export(store.read_created(*period), day.isoformat(), *period)


def export_period(
    store: QuestionStore,
    lake: Lake,
    first_day: date = LAKE_START,
    end_day: date = DAILY_FEED_START,
) -> Written:
    """Export the questions created in ``[first_day, end_day)``, partitioned by month."""
    return lake.export(
        store.read_created(first_day, end_day), MONTHLY_EXPORT, first_day, end_day
    )


def daily_lake_export(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_of: date = DAILY_FEED_START,
) -> DataFrame:
    """Export one day's stored questions to their month partition, and read that day back.

    A rerun overwrites only that day, including rows moved by a repair or compaction. If the day
    has no questions, any earlier export is left unchanged.
    """
    work_dir = work_dir or new_work_dir(spark)
    lake = open_lake(spark, data_dir, work_dir)
    exported = export_day(open_store(spark, data_dir, work_dir), lake, as_of)
    log.info("exported %d questions of %s", exported.row_count, as_of)
    return exported.rows.select(*QUESTION_COLUMNS, "mois", "jour")


def monthly_lake_export(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    first_day: date = LAKE_START,
    end_day: date = DAILY_FEED_START,
) -> DataFrame:
    """Export the backfilled period of the store to month partitions, and read them back.

    A rerun overwrites the period's monthly-export rows, including those moved by a repair or
    compaction. Days outside the period are left unchanged, even within the same month.
    """
    work_dir = work_dir or new_work_dir(spark)
    lake = open_lake(spark, data_dir, work_dir)
    exported = export_period(
        open_store(spark, data_dir, work_dir), lake, first_day, end_day
    ).rows
    for month, row_count in sorted(exported.groupBy("mois").count().collect()):
        log.info("exported %d questions of the month from %s", row_count, month)
    return exported.select(*QUESTION_COLUMNS, "jour", "mois")


def lake_one_month_read(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    month: date = DAILY_FEED_START,
) -> DataFrame:
    """Read one month partition of the lake without scanning the others.

    Seed exports that aren't in the month partitions yet are copied there first.
    """
    lake = open_lake(spark, data_dir, work_dir or new_work_dir(spark))
    lake.take_in_seed()
    return lake.read_month(month).select(*QUESTION_COLUMNS, "jour")
