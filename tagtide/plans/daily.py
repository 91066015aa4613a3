"""Daily ingestion: publish landed API pages as messages, store questions and export to the lake."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.json_values import count_keys
from tagtide.plans.lake_exports import export_day
from tagtide.settings import DAILY_FEED_START
from tagtide.sources.inputs import FILES_PER_BATCH, stream_files, stream_json_input
from tagtide.sources.lake import Lake, open_lake
from tagtide.sources.pages import PAGE_ORDER, pages_to_messages
from tagtide.sources.parquet import read_if_present
from tagtide.sources.question_json import with_message_fields
from tagtide.sources.schemas import FETCHED_MESSAGE_SCHEMA
from tagtide.sources.store import DAILY_FETCH, QuestionStore, open_store
from tagtide.sources.workspace import new_work_dir
from tagtide.streaming.drain import drain_to_store
from tagtide.streaming.runner import append_and_count

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyReport:
    """Row counts for one attempt of the daily run, excluding work done by earlier attempts."""

    published: int
    inserted: int
    ignored: int
    exported: int


def topic_path(work_dir: str) -> str:
    """Return the directory that the daily fetch publishes messages to."""
    return f"{work_dir}/daily_fetch/messages"


def publish_pages(pages: DataFrame, work_dir: str) -> int:
    """Publish each item in a stream of pages once, without validation, and return the count.

    Skips unparseable pages and files already published by an earlier run.
    """
    checkpoint_path = f"{work_dir}/daily_fetch/checkpoint"
    published = append_and_count(
        pages_to_messages(pages), topic_path(work_dir), checkpoint_path
    )
    log.info("published %d questions to %s", published, topic_path(work_dir))
    return published


def run_daily_ingest(
    pages: DataFrame, store: QuestionStore, lake: Lake, as_of: date, work_dir: str
) -> DailyReport:
    """Publish a stream of pages, then consume, insert and export, in that order.

    A failed stage raises, so downstream stages don't run. Every stage skips or overwrites the
    output of earlier attempts, so the whole run is safe to retry.
    """
    spark = pages.sparkSession
    published = publish_pages(pages, work_dir)
    messages = stream_files(
        spark, topic_path(work_dir), FETCHED_MESSAGE_SCHEMA, FILES_PER_BATCH
    )
    stats = drain_to_store(
        messages, PAGE_ORDER, store, f"{work_dir}/daily_ingest", DAILY_FETCH
    )
    exported = export_day(store, lake, as_of).row_count
    report = DailyReport(published, stats.inserted, stats.ignored, exported)
    log.info("daily run for %s: %s", as_of, report)
    return report


def daily_fetch_publish(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Publish one JSON message per fetched question, and return all published messages.

    Each payload is the unmodified API item. The result also includes its id, title and field count.
    """
    work_dir = work_dir or new_work_dir(spark)
    publish_pages(
        stream_json_input(spark, data_dir, "daily_pages", files_per_batch), work_dir
    )
    published = read_if_present(spark, topic_path(work_dir), FETCHED_MESSAGE_SCHEMA)
    payload = F.col("payload").cast("string")
    return with_message_fields(published, "question_id", "title").select(
        *PAGE_ORDER,
        payload,
        "question_id",
        "title",
        count_keys(payload).alias("field_count"),
    )


def daily_ingest_run(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_of: date = DAILY_FEED_START,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Run the daily pipeline end to end, from landed pages to the lake, and return the store.

    ``inserted`` flags new questions, and ``exported`` flags those in the export for ``as_of``.
    """
    work_dir = work_dir or new_work_dir(spark)
    store = open_store(spark, data_dir, work_dir)
    lake = open_lake(spark, data_dir, work_dir)
    pages = stream_json_input(spark, data_dir, "daily_pages", files_per_batch)
    run_daily_ingest(pages, store, lake, as_of, work_dir)
    daily_export = lake.read_month(as_of).filter(F.col("export") == as_of.isoformat())
    exported = daily_export.select("id", "creation_date", F.lit(True).alias("exported"))
    stored = store.read_with_inserted_flag()
    flagged = stored.join(exported, ["id", "creation_date"], "left").fillna(
        False, ["exported"]
    )
    return flagged.select(*stored.columns, "exported")
