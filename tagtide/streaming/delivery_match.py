"""Find questions that were fetched from the API but never reached the queue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.operators.intervals import count_events_in_intervals
from tagtide.sources import files
from tagtide.sources.incremental_table import IncrementalTable
from tagtide.sources.inputs import FILES_PER_BATCH, stream_json_input
from tagtide.sources.pages import page_items
from tagtide.sources.parquet import replace_partitions, replace_table
from tagtide.sources.question_json import with_message_fields, with_fields
from tagtide.sources.workspace import new_work_dir
from tagtide.streaming.runner import run_available_now, build_foreach_batch_sink

DELIVERY_WINDOW = "INTERVAL 1 HOUR"
MATCH_SCHEMA = (
    "page_id bigint, question_id bigint, fetched_at timestamp_ntz, message_count bigint, "
    "first_published timestamp_ntz"
)


def extract_question_events(pages: DataFrame, messages: DataFrame) -> DataFrame:
    """Union fetch and delivery events, keyed by each fetch date (``jour``) they can affect.

    Each row has a ``page_id`` or a ``message_id``, with its event time in ``moment``. A message
    published shortly after midnight may match the previous day's fetch, so it gets both dates.
    """
    fetched = with_fields(page_items(pages, "question_id"), "question_id").select(
        "question_id",
        F.col("fetched_at").alias("moment"),
        "page_id",
        F.to_date("fetched_at").alias("jour"),
    )
    earliest_fetch = F.col("publish_time") - F.expr(DELIVERY_WINDOW)
    delivered = with_message_fields(messages, "question_id").select(
        "question_id",
        F.col("publish_time").alias("moment"),
        "message_id",
        F.explode(
            F.sequence(F.to_date(earliest_fetch), F.to_date("publish_time"))
        ).alias("jour"),
    )
    return fetched.unionByName(delivered, allowMissingColumns=True).dropna(
        subset=["question_id"]
    )


def match_sightings(sightings: DataFrame) -> DataFrame:
    """Count distinct messages published within an hour after the fetch, per page and question."""
    is_fetch = F.col("page_id").isNotNull()
    message_counts = count_events_in_intervals(
        sightings.drop("jour").distinct(),
        "question_id",
        is_fetch,
        F.expr(DELIVERY_WINDOW),
    )
    return message_counts.select(
        "page_id",
        "question_id",
        F.col("moment").alias("fetched_at"),
        F.col("event_count").alias("message_count"),
        F.col("first_event").alias("first_published"),
        F.to_date("moment").alias("jour"),
    )


def _replace_unmatched(matches: DataFrame, path: str) -> None:
    """Overwrite each day's partition with its unmatched rows, clearing fully matched days."""
    replace_partitions(matches.filter("message_count = 0"), path, ["jour"])
    daily_min_counts = matches.groupBy("jour").agg(
        F.min("message_count").alias("fewest")
    )
    for day, _ in daily_min_counts.filter("fewest > 0").collect():
        if files.exists(matches.sparkSession, f"{path}/jour={day}"):
            replace_table(matches.drop("jour").limit(0), f"{path}/jour={day}")


def update_delivery_matches(
    pages: DataFrame, messages: DataFrame, job_dir: str
) -> DataFrame:
    """Process available input from both streams into ``<job_dir>/table`` and return the table.

    Matches are recomputed for the days in each batch. Unlike a stream-stream join, this works in
    any arrival order, leaves no rows buffered at the end and avoids a many-to-many join on hot
    question ids. Unmatched rows overwrite those days' partitions in ``<job_dir>/unmatched``.
    """
    spark = pages.sparkSession
    table = IncrementalTable(spark, job_dir, MATCH_SCHEMA, "jour", match_sightings)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_days = table.apply(batch_df, batch_id)
        _replace_unmatched(table.read_periods(affected_days), f"{job_dir}/unmatched")

    events = extract_question_events(pages, messages)
    run_available_now(
        spark, build_foreach_batch_sink(events, process_batch, f"{job_dir}/checkpoint")
    )
    return table.read()


def stream_fetch_delivery_match(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Match fetched questions to messages from the following hour to detect missed deliveries."""
    return update_delivery_matches(
        stream_json_input(spark, data_dir, "daily_pages", files_per_batch),
        stream_json_input(spark, data_dir, "question_messages", files_per_batch),
        f"{work_dir or new_work_dir(spark)}/delivery_match",
    )
