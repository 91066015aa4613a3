"""Ingest API responses and queue messages landed as raw JSON files, one record per line."""

import logging
from collections import Counter, defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.times import month_start
from tagtide.session import run_concurrently
from tagtide.sources.batch_log import write_batch
from tagtide.sources.incremental_table import IncrementalTable
from tagtide.sources.inputs import FILES_PER_BATCH, stream_files
from tagtide.sources.pages import (
    HTTP_OK,
    explode_items,
    is_first_row_of_page,
    page_error_reason,
    parse_pages,
)
from tagtide.sources.question_json import (
    BACKFILL_RULES,
    MESSAGE_RULES,
    decode_questions,
    is_valid,
    parse_messages,
)
from tagtide.sources.schemas import QUESTION_SCHEMA, QUESTION_COLUMNS
from tagtide.sources.store import BACKFILL, DAILY_FETCH, QUEUE
from tagtide.sources.workspace import materialize, new_work_dir
from tagtide.streaming.runner import run_available_now, build_foreach_batch_sink

log = logging.getLogger(__name__)

FIELD_RULES_BY_ORIGIN = {
    DAILY_FETCH: MESSAGE_RULES,
    BACKFILL: BACKFILL_RULES,
    QUEUE: MESSAGE_RULES,
}
TYPED_QUESTION_SCHEMA = f"origin string, {QUESTION_SCHEMA}, copies bigint"


def _decode(lines: DataFrame, origin: str) -> DataFrame:
    """Decode raw lines into one row per candidate question.

    A line with no candidates yields one row with a null ``item_no``. Invalid rows have a rejection
    ``reason`` and the rejected ``content``: the bytes of the whole line or of a single item.
    """
    line_bytes = F.col("value").cast("binary")
    if origin == QUEUE:
        items = parse_messages(lines.withColumn("payload", line_bytes))
        items = items.withColumn("item_no", F.when(F.col("item").isNotNull(), 1))
        reason, content = F.col("reason"), line_bytes
    else:
        pages = parse_pages(
            lines.selectExpr("*", "value AS body", f"{HTTP_OK} AS http_status")
        )
        error_cols = {
            "fault": page_error_reason(),
            "value": F.when(page_error_reason().isNotNull(), F.col("value")),
        }
        items = explode_items(pages.withColumns(error_cols), keep_empty_pages=True)
        reason = F.when(F.col("item_no").isNull(), F.col("fault")).otherwise(
            F.col("reason")
        )
        content = F.coalesce(line_bytes, F.to_json("item").cast("binary"))
    return decode_questions(items, FIELD_RULES_BY_ORIGIN[origin]).select(
        F.lit(origin).alias("origin"),
        "file",
        "item_no",
        *QUESTION_COLUMNS,
        reason.alias("reason"),
        F.when(reason.isNotNull(), content).alias("content"),
    )


def _sum_copies(rows: DataFrame) -> DataFrame:
    return rows.groupBy("origin", *QUESTION_COLUMNS, "mois").agg(
        F.sum("copies").alias("copies")
    )


def _typed_table(spark: SparkSession, job_dir: str) -> IncrementalTable:
    return IncrementalTable(spark, job_dir, TYPED_QUESTION_SCHEMA, "mois", _sum_copies)


def ingest_new_files(
    spark: SparkSession,
    landing_dir: str,
    job_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> dict[str, Counter]:
    """Ingest new files and return the ``lines``, ``valid`` and ``rejected`` counts per origin."""
    table = _typed_table(spark, job_dir)
    report = defaultdict(Counter)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        decoded = materialize(batch_df)
        is_candidate = F.col("item_no").isNotNull()
        questions = decoded.filter(is_candidate & is_valid()).withColumns(
            {"mois": month_start("creation_date"), "copies": F.lit(1)}
        )
        metrics = decoded.groupBy("origin").agg(
            F.count_if(is_first_row_of_page()),
            F.count_if(is_candidate & is_valid()),
            F.count_if(is_candidate & ~is_valid()),
        )
        invalid = decoded.filter(~is_valid()).drop(*QUESTION_COLUMNS)
        metric_rows, *_ = run_concurrently(
            spark,
            metrics.collect,
            lambda: table.apply(_sum_copies(questions), batch_id),
            lambda: write_batch(invalid, f"{job_dir}/quarantine", batch_id),
        )
        for origin, line_count, valid_count, rejected_count in metric_rows:
            report[origin].update(
                lines=line_count, valid=valid_count, rejected=rejected_count
            )

    def read_origin_stream(origin: str) -> DataFrame:
        # Use a glob pattern so the origin's directory doesn't have to exist yet.
        path_glob = f"{landing_dir}/{{{origin}}}"
        lines = stream_files(spark, path_glob, "value string", files_per_batch, "text")
        return _decode(lines.selectExpr("value", "_metadata.file_path AS file"), origin)

    combined = reduce(DataFrame.union, map(read_origin_stream, FIELD_RULES_BY_ORIGIN))
    run_available_now(
        spark,
        build_foreach_batch_sink(combined, process_batch, f"{job_dir}/checkpoint"),
    )
    for origin, counts in report.items():
        log.info("%s: %s", origin, dict(counts))
    return report


def take_in_raw_files(
    spark: SparkSession,
    landing_dir: str,
    work_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest raw JSON files into a typed question table and return it, quarantining bad records.

    The ``daily`` and ``backfill`` directories hold API responses, and ``queue`` holds messages.
    Identical questions from the same origin are deduplicated into one row with a ``copies`` count.
    Each file is ingested once.
    """
    job_dir = f"{work_dir or new_work_dir(spark)}/raw_intake"
    ingest_new_files(spark, landing_dir, job_dir, files_per_batch)
    return _typed_table(spark, job_dir).read()
