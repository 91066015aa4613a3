"""Data quality checks on API responses from the daily fetch and the per-language crawl."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions import json_values as json
from tagtide.functions.times import from_epoch_seconds, to_epoch_seconds
from tagtide.operators.ranking import (
    split_into_ranges,
    top_per_group,
    with_running_total,
)
from tagtide.settings import CRAWL_WINDOW
from tagtide.sources.inputs import read_json_input
from tagtide.sources.pages import (
    HTTP_OK,
    PAGE_ORDER,
    explode_items,
    is_first_row_of_page,
    page_error_reason,
    page_items,
    parse_pages,
)
from tagtide.sources.quarantine import quarantine
from tagtide.sources.question_json import (
    BACKFILL_RULES,
    creation_epoch,
    decode_questions,
    is_valid,
    with_fields,
)
from tagtide.sources.workspace import new_work_dir

FETCH_WINDOW_SECONDS = 24 * 60 * 60
PREVIEW_SIZE = 5


def find_bad_pages(daily_pages: DataFrame, backfill_pages: DataFrame) -> DataFrame:
    """Return daily and backfill pages with no usable response, with ``reason`` and ``body``."""
    pages = daily_pages.withColumn("origin", F.lit("daily")).unionByName(
        backfill_pages.withColumn("origin", F.lit("backfill")), allowMissingColumns=True
    )
    request_columns = [
        "origin",
        "page_id",
        "run_id",
        "langage",
        "page_no",
        "http_status",
    ]
    return (
        parse_pages(pages, fields=())
        .select(*request_columns, page_error_reason().alias("reason"), "body")
        .filter(F.col("reason").isNotNull())
    )


def page_rejects(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine API pages with no usable response, and list them for refetching."""
    bad_pages = find_bad_pages(
        read_json_input(spark, data_dir, "daily_pages"),
        read_json_input(spark, data_dir, "backfill_pages"),
    )
    path = f"{work_dir or new_work_dir(spark)}/quarantine/pages"
    return quarantine(bad_pages, path, ["origin", "page_id"]).read().drop("body")


def count_page_items(pages: DataFrame) -> DataFrame:
    """Count ``accepted`` and ``ignored`` items per backfill page, with running totals."""
    masked_pages = pages.withColumn(
        "body", F.when(F.col("http_status") == HTTP_OK, F.col("body"))
    )
    items = explode_items(parse_pages(masked_pages), keep_empty_pages=True)
    accepted = F.count_if(is_valid())
    counts_by_page = (
        decode_questions(items, BACKFILL_RULES)
        .groupBy("page_id", "run_id", "langage")
        .agg(
            accepted.alias("accepted"), (F.count("item_no") - accepted).alias("ignored")
        )
    )
    totals = split_into_ranges(counts_by_page, "run_id", "page_id")
    for name, keys in [
        ("language_total", ["run_id", "langage"]),
        ("run_total", ["run_id"]),
    ]:
        totals = with_running_total(totals, name, F.col("accepted"), keys, ["page_id"])
    return totals.drop("stretch")


def backfill_page_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report backfill progress by page, with running totals per language and run."""
    return count_page_items(read_json_input(spark, data_dir, "backfill_pages"))


def audit_fetch_windows(pages: DataFrame) -> DataFrame:
    """Count each run's in-window, out-of-window, undated and duplicate items."""
    window_start = to_epoch_seconds(F.col("run_at")) - FETCH_WINDOW_SECONDS
    is_in_window = creation_epoch().between(
        window_start, to_epoch_seconds(F.col("fetched_at"))
    )
    return (
        explode_items(
            parse_pages(pages, ["question_id", "creation_date"]), keep_empty_pages=True
        )
        .transform(with_fields, "question_id")
        .select("run_id", "item_no", "question_id", is_in_window.alias("inside"))
        .groupBy("run_id")
        .agg(
            F.count_if(is_first_row_of_page()).alias("pages"),
            F.count("item_no").alias("item_count"),
            F.count_if("inside").alias("in_window"),
            F.count_if(~F.col("inside")).alias("outside_window"),
            (F.count("item_no") - F.count("inside")).alias("undated"),
            (F.count("question_id") - F.count_distinct("question_id")).alias("repeats"),
        )
    )


def daily_fetch_window_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each daily fetch against its 24-hour window and count duplicates from pagination drift.

    A page's window runs from 24 hours before its run started until the page was fetched.
    """
    return audit_fetch_windows(read_json_input(spark, data_dir, "daily_pages"))


def filter_requested_questions(
    pages: DataFrame, window: tuple[int, int] = CRAWL_WINDOW
) -> DataFrame:
    """Return crawled questions matching their page's tag and ``window``, numbered oldest first."""
    tags = json.as_list(F.col("item.tags"))
    has_tag = F.exists(tags, lambda tag: json.as_string(tag) == F.col("langage"))
    min_created = from_epoch_seconds(F.min("created"))
    questions = (
        pages.filter(F.col("http_status") == HTTP_OK)
        .transform(page_items, "question_id", "creation_date", "tags")
        .filter(has_tag)
        .transform(with_fields, "question_id")
        .select("langage", "question_id", creation_epoch().alias("created"))
        .filter(F.col("question_id").isNotNull() & F.col("created").between(*window))
        .groupBy("langage", "question_id")
        .agg(min_created.alias("creation_date"), F.count("*").alias("copies"))
    )
    order_by = ["creation_date", "question_id"]
    partitioned = split_into_ranges(questions, "langage", *order_by)
    numbered = with_running_total(
        partitioned, "crawl_position", F.lit(1), ["langage"], order_by
    )
    return numbered.drop("stretch")


def backfill_request_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the crawled questions that match the request's tag and time window, per language."""
    return filter_requested_questions(
        read_json_input(spark, data_dir, "backfill_pages")
    )


def get_latest_items_per_run(pages: DataFrame, top_n: int = PREVIEW_SIZE) -> DataFrame:
    """Return each run's latest items that have an id and creation date, without deduplicating."""
    fields = ["question_id", "creation_date", "title"]
    items = with_fields(page_items(pages, *fields), *fields)
    valid_items = items.dropna(subset=["question_id", "creation_date"])
    latest = top_per_group(
        valid_items, ["run_id"], [F.desc("creation_date"), *PAGE_ORDER], top_n
    )
    return latest.select("run_id", "place", *fields)


def fetch_run_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the five latest questions of each daily fetch, as a check before publishing."""
    return get_latest_items_per_run(read_json_input(spark, data_dir, "daily_pages"))
