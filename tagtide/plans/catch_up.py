"""Process all pending scheduled days in one batch, with the same result as sequential runs.

A daily run inserts the questions from its pages, exports those created that day, and repairs the
lake. A question's outcome therefore depends only on the dates it was created and first stored, so
any number of days need just one pass over the pages and one lake update.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.times import created_since
from tagtide.settings import LAKE_START
from tagtide.sources.inputs import read_json_input
from tagtide.sources.journal import Journal
from tagtide.sources.lake import REPAIR_PREFIX, Lake, with_export_columns, open_lake
from tagtide.sources.pages import PAGE_ORDER, pages_to_messages
from tagtide.sources.quarantine import quarantine
from tagtide.sources.question_json import (
    decode_messages,
    is_valid,
    get_rejected_messages,
)
from tagtide.sources.schemas import QUESTION_COLUMNS
from tagtide.sources.store import DAILY_FETCH, QuestionStore, open_store
from tagtide.sources.workspace import materialize, new_work_dir

log = logging.getLogger(__name__)


def _compute_question_lifecycle(
    store: QuestionStore, lake: Lake, page_days: DataFrame, days: list[date]
) -> DataFrame:
    """Return the questions affected by ``days``, with their insert, export and repair dates."""
    daily_page_id = F.when(F.col("origin") == DAILY_FETCH, F.col("origin_page"))
    stored = store.read_with_origin().withColumn("page_id", daily_page_id)
    # Most rows have a null page_id. Exclude them from the join to avoid skew on the null key.
    enriched = stored.dropna(subset="page_id").join(page_days, "page_id", "left")
    enriched = enriched.unionByName(
        stored.filter("page_id IS NULL"), allowMissingColumns=True
    )
    lake_ids = lake.read().select("id", F.lit(True).alias("in_lake")).distinct()

    created = F.to_date("creation_date")
    available = F.coalesce("stored_on", F.lit(days[0]))
    is_exported = created.isin(days) & (available <= created)
    # A question stored before its creation date is written by a repair first and exported later.
    is_repaired = (
        (available != created) & F.col("in_lake").isNull() & created_since(LAKE_START)
    )
    return (
        enriched.join(lake_ids, "id", "left")
        .select(
            *QUESTION_COLUMNS,
            "stored_on",
            F.when(is_exported, created).alias("exported_on"),
            F.when(is_repaired, available).alias("repaired_on"),
        )
        .dropna(how="all", subset=["stored_on", "exported_on", "repaired_on"])
    )


def run_pending_days(
    pages: DataFrame, store: QuestionStore, lake: Lake, job_dir: str
) -> list[Row]:
    """Process each pending ``run_at`` date and return its insert, export and repair counts.

    Days are marked finished last and all earlier steps are idempotent, so retries lose no data.
    """
    journal = Journal(pages.sparkSession, f"{job_dir}/finished")
    finished_days = journal.latest().get("days", [])
    pages = pages.withColumn("stored_on", F.to_date("run_at"))
    landed_days = pages.select("stored_on").distinct().collect()
    days = sorted(day for (day,) in landed_days if str(day) not in finished_days)
    if not days:
        return []

    pages = pages.filter(F.col("stored_on").isin(days))
    decoded = materialize(decode_messages(pages_to_messages(pages, "stored_on")))
    quarantine(
        get_rejected_messages(decoded, PAGE_ORDER), f"{job_dir}/quarantine", PAGE_ORDER
    )
    store.insert_first_copies(
        decoded.filter(is_valid()), ["stored_on", *PAGE_ORDER], DAILY_FETCH
    )

    lifecycle = materialize(
        _compute_question_lifecycle(
            store, lake, pages.select("page_id", "stored_on"), days
        )
    )
    output_rows = lifecycle.withColumn(
        "run_day", F.coalesce("exported_on", "repaired_on")
    )
    export_name = F.expr(
        f"coalesce(string(exported_on), '{REPAIR_PREFIX}' || repaired_on)"
    )
    lake.add(
        with_export_columns(output_rows.dropna(subset="run_day"), export_name),
        replacing=lifecycle.dropna(subset="exported_on"),
    )
    journal.append({"days": sorted([*finished_days, *map(str, days)])})

    stages = ["stored_on", "exported_on", "repaired_on"]
    stats = (
        lifecycle.unpivot([], stages, "stage", "day")
        .groupBy("day", "stage")
        .count()
        .collect()
    )
    counts = {(day, stage): count for day, stage, count in stats}
    day_report = Row("day", "inserted", "exported", "repaired")
    report = [
        day_report(day, *(counts.get((day, stage), 0) for stage in stages))
        for day in days
    ]
    for row in report:
        log.info("%s: %d inserted, %d exported, %d repaired", *row)
    return report


def scheduled_days_catch_up(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Insert, export and repair for every day whose fetch has landed, and return the lake.

    Dates come from run timestamps, never the system clock. An export replaces all lake rows with
    matching ids. ``written_by`` and ``run_day`` are null for rows not written by a scheduled day.
    """
    work_dir = work_dir or new_work_dir(spark)
    store = open_store(spark, data_dir, work_dir)
    lake = open_lake(spark, data_dir, work_dir)
    pages = read_json_input(spark, data_dir, "daily_pages")
    run_pending_days(pages, store, lake, f"{work_dir}/scheduled_days")
    stage = F.when(F.col("export").startswith(REPAIR_PREFIX), "repair").otherwise(
        "export"
    )
    written_by = F.when(F.col("run_day").isNotNull(), stage).alias("written_by")
    return lake.read().select(*QUESTION_COLUMNS, written_by, "run_day")
