"""Backfill the years between history and the daily feed from a per-language crawl."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.functions import json_values as json
from tagtide.operators.dedup import keep_first
from tagtide.operators.lookup import keep_listed
from tagtide.operators.parallelism import repartition_small_scan
from tagtide.plans.lake_exports import export_period
from tagtide.plans.models import monthly_mentions
from tagtide.plans.warehouse import history_bootstrap
from tagtide.session import run_concurrently
from tagtide.settings import MINIMUM_QUOTA
from tagtide.sources.inputs import input_path, read_input, read_json_input, read_tracked
from tagtide.sources.journal import Journal
from tagtide.sources.lake import Lake
from tagtide.sources.pages import (
    PAGE_ORDER,
    explode_items,
    page_error_reason,
    parse_pages,
)
from tagtide.sources.quarantine import quarantine
from tagtide.sources.question_json import BACKFILL_RULES, decode_questions, is_valid
from tagtide.sources.questions import combine_questions
from tagtide.sources.store import BACKFILL, QuestionStore, open_store
from tagtide.sources.versioned_table import VersionedTable
from tagtide.sources.warehouse import save_table
from tagtide.sources.workspace import materialize, new_work_dir

log = logging.getLogger(__name__)

CHECKPOINT_SCHEMA = "langage string, finished_at timestamp_ntz, last_page_id bigint"
ATTEMPT_KEY = ["run_id", "langage"]


@dataclass(frozen=True)
class BackfillReport:
    """Per-language ``accepted``, ``ignored`` and ``bad_pages`` counts, and total rows inserted."""

    by_language: dict[str, Row]
    inserted: int

    def total(self, counter: str) -> int:
        """Return the sum of ``counter`` across all languages."""
        return sum(counters[counter] for counters in self.by_language.values())


def open_checkpoint(
    spark: SparkSession, data_dir: str, work_dir: str
) -> VersionedTable:
    """Open the table of completed languages, seeded from ``backfill_checkpoint`` if it exists.

    Languages added after seeding also record their crawl's end time and last page.
    """
    table_name = "backfill_checkpoint"
    seed_path = input_path(data_dir, table_name)
    return VersionedTable(
        spark, f"{work_dir}/{table_name}", CHECKPOINT_SCHEMA, seed_path
    )


def _open_load_journal(spark: SparkSession, work_dir: str) -> Journal:
    """Open the journal that tracks the last page loaded into the store for each language."""
    return Journal(spark, f"{work_dir}/backfill_loaded")


def load_pages(
    pages: DataFrame,
    languages: DataFrame,
    store: QuestionStore,
    work_dir: str,
    order_by: Sequence[str] = PAGE_ORDER,
) -> BackfillReport:
    """Idempotently load the questions from all pages of ``languages`` into the store.

    Bad pages and invalid items are written to ``<work_dir>/quarantine``.
    """
    parsed = parse_pages(keep_listed(pages, languages)).select(
        "page_id",
        "langage",
        "fetched_at",
        page_error_reason().alias("page_fault"),
        F.when(page_error_reason().isNull(), F.col("items")).alias("items"),
        F.when(page_error_reason().isNotNull(), F.col("body")).alias("bad_body"),
    )
    is_bad_page = F.col("page_fault").isNotNull()
    is_bad_item = F.col("item_no").isNotNull() & ~is_valid()
    items = decode_questions(
        explode_items(parsed, keep_empty_pages=True), BACKFILL_RULES
    )
    # Materialize so the JSON is parsed only once for the store, both quarantines and the report.
    decoded = materialize(
        items.withColumn("item", F.when(is_bad_item, F.to_json("item")))
    )

    bad_pages = decoded.filter(is_bad_page).select(
        "page_id",
        "langage",
        F.col("page_fault").alias("reason"),
        F.col("bad_body").alias("body"),
    )
    bad_items = decoded.filter(is_bad_item).select(
        *PAGE_ORDER, "reason", "bad_field", "item"
    )
    counters = F.struct(
        "langage",
        F.count_if(is_valid()).alias("accepted"),
        F.count_if(is_bad_item).alias("ignored"),
        F.count_if(is_bad_page).alias("bad_pages"),
    )
    inserted, stats, *_ = run_concurrently(
        pages.sparkSession,
        lambda: store.insert_first_copies(
            decoded.filter(is_valid()), order_by, BACKFILL
        ),
        decoded.groupBy("langage").agg(counters, F.max("page_id")).collect,
        lambda: quarantine(
            bad_pages, f"{work_dir}/quarantine/backfill_pages", ["page_id"]
        ),
        lambda: quarantine(
            bad_items, f"{work_dir}/quarantine/backfill_items", PAGE_ORDER
        ),
    )
    journal = _open_load_journal(pages.sparkSession, work_dir)
    journal.append(
        journal.latest() | {language: last_page for language, _, last_page in stats}
    )
    report = BackfillReport(
        {language: row for language, row, _ in sorted(stats)}, inserted
    )
    for row in report.by_language.values():
        log.info("%s: %d accepted, %d ignored, %d bad pages", *row)
    log.info(
        "backfill: %d accepted, of which %d new", report.total("accepted"), inserted
    )
    return report


def classify_crawls(pages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``pages``, ``last_page_id``, ``last_fetch`` and ``verdict``, grouped by ``keys``.

    The crawl status (``verdict``) depends only on the last page. A bad page isn't treated as the
    end of the data, so it never marks a crawl as complete.
    """
    progress = materialize(
        pages.groupBy(*keys).agg(
            F.count("*").alias("pages"),
            F.max("page_id").alias("last_page_id"),
            F.max("fetched_at").alias("last_fetch"),
        )
    )
    last_pages = pages.withColumnRenamed("page_id", "last_page_id").join(
        progress, [*keys, "last_page_id"]
    )
    has_more = json.as_boolean(F.col("reply.has_more")).eqNullSafe(True)
    quota = json.as_integer(F.col("reply.quota_remaining"), "int")
    crawl_status = (
        F.when(page_error_reason().isNotNull(), "bad_page")
        .when((F.size("items") == 0) | ~has_more, "complete")
        .when(quota < MINIMUM_QUOTA, "quota_stop")
        .otherwise("interrupted")
    )
    return parse_pages(last_pages).select(
        *progress.columns, crawl_status.alias("verdict")
    )


def get_crawl_states(
    pages: DataFrame, tracked: DataFrame, finished: DataFrame
) -> DataFrame:
    """Return each tracked language's ``crawl_state`` and progress across all runs."""
    return (
        tracked.join(classify_crawls(pages, ["langage"]), "langage", "left")
        .join(
            finished.select("langage", F.lit("skipped").alias("skipped")),
            "langage",
            "left",
        )
        .select(
            "langage",
            "crawl_order",
            F.coalesce("pages", F.lit(0)).alias("pages"),
            "last_page_id",
            "last_fetch",
            F.coalesce("skipped", "verdict", F.lit("not_started")).alias("crawl_state"),
        )
    )


def classify_attempts(
    pages: DataFrame, tracked: DataFrame, finished: DataFrame
) -> DataFrame:
    """Return ``crawl_state`` and ``finished_at`` for each attempt (run and tracked language).

    A run skips languages completed before it started. The comparison uses page timestamps, so the
    result is the same on a restart, even after those languages have been added to the checkpoint.
    """
    run_starts = pages.groupBy("run_id").agg(F.min("fetched_at").alias("run_start"))
    checkpointed = finished.selectExpr(
        "langage", "finished_at AS saved", "finished_at IS NULL AS is_old"
    )
    end_time = F.when(F.col("verdict") == "complete", F.col("last_fetch"))
    first_end_time = F.least(
        F.min(end_time).over(Window.partitionBy("langage")), "saved"
    )
    is_skipped = F.col("is_old") | (first_end_time < F.col("run_start"))
    return (
        classify_crawls(keep_listed(pages, tracked), ATTEMPT_KEY)
        .join(run_starts, "run_id")
        .join(checkpointed, "langage", "left")
        .withColumn(
            "crawl_state", F.when(is_skipped, "skipped").otherwise(F.col("verdict"))
        )
        .withColumn("finished_at", F.when(F.col("crawl_state") == "complete", end_time))
        .select(*ATTEMPT_KEY, "pages", "crawl_state", "finished_at", "last_page_id")
    )


def language_backfill_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the crawled pages of all unfinished languages, and return the store.

    A language is loaded from its first page unless it is checkpointed and its last page has
    already been loaded. Missing tags default to ``''`` and missing counts to 0; ``inserted`` flags
    the new rows.
    """
    work_dir = work_dir or new_work_dir(spark)
    offsets = _open_load_journal(spark, work_dir).latest()
    last_loaded = F.create_map(
        *(F.lit(value) for entry in offsets.items() for value in entry)
    )
    is_loaded = (
        F.col("last_page_id") <= last_loaded.cast("map<string,long>")[F.col("langage")]
    )
    checkpointed = open_checkpoint(spark, data_dir, work_dir).read()
    finished = checkpointed.filter(F.col("last_page_id").isNull() | is_loaded)
    unfinished = read_tracked(spark, data_dir).join(finished, "langage", "left_anti")
    store = open_store(spark, data_dir, work_dir)
    load_pages(
        read_json_input(spark, data_dir, "backfill_pages"), unfinished, store, work_dir
    )
    return store.read_with_inserted_flag()


def language_backfill_resume(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Checkpoint fully crawled languages and report which ones remain to be crawled.

    ``language_backfill_load`` skips a checkpointed language only after loading its pages.
    ``resume_order`` is the order in which to resume the remaining languages.
    """
    checkpoint = open_checkpoint(spark, data_dir, work_dir or new_work_dir(spark))
    finished = checkpoint.read()
    pages = read_input(spark, data_dir, "backfill_pages")
    states = materialize(
        get_crawl_states(
            pages, read_input(spark, data_dir, "tracked_languages"), finished
        )
    )
    complete = states.filter(F.col("crawl_state") == "complete")
    new_entries = complete.withColumnRenamed("last_fetch", "finished_at").select(
        finished.columns
    )
    checkpointed = checkpoint.rewrite(finished.union(new_entries)).select("langage")

    window = Window.partitionBy("in_checkpoint").orderBy("crawl_order", "langage")
    return (
        states.join(
            checkpointed.withColumn("in_checkpoint", F.lit(True)), "langage", "left"
        )
        .fillna(False, ["in_checkpoint"])
        .withColumn(
            "resume_order", F.when(~F.col("in_checkpoint"), F.row_number().over(window))
        )
        .drop("last_fetch")
    )


def checkpointed_backfill_run(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the full crawl, checkpoint its completed languages, and report on every attempt.

    An attempt is one run's pages for one language. Deduplication keeps the earliest fetched record
    of each question, and ``inserted`` counts the stored rows that came from the attempt. A language
    is checkpointed only after its rows are stored, so the job is safe to restart at any point.
    """
    work_dir = work_dir or new_work_dir(spark)
    store = open_store(spark, data_dir, work_dir)
    tracked = read_tracked(spark, data_dir)
    checkpoint = open_checkpoint(spark, data_dir, work_dir)
    pages = read_input(spark, data_dir, "backfill_pages")
    attempts = materialize(classify_attempts(pages, tracked, checkpoint.read()))

    # Join the full pages on page_id to avoid skew when one language has most of the pages.
    eligible = attempts.filter("crawl_state <> 'skipped'")
    page_ids = materialize(
        pages.select("page_id", *ATTEMPT_KEY).join(eligible, ATTEMPT_KEY, "left_semi")
    )
    pages_to_load = repartition_small_scan(pages).join(page_ids, "page_id", "left_semi")
    load_pages(pages_to_load, tracked, store, work_dir, ["fetched_at", *PAGE_ORDER])
    finished = attempts.select("langage", "finished_at", "last_page_id").dropna()
    checkpoint.insert_absent(
        keep_first(finished, ["langage"], finished.columns), ["langage"]
    )

    backfilled = store.read_with_origin().filter(F.col("origin") == BACKFILL)
    counts_by_page = backfilled.groupBy(F.col("origin_page").alias("page_id")).count()
    inserted = (
        counts_by_page.join(page_ids, "page_id")
        .groupBy(ATTEMPT_KEY)
        .agg(F.sum("count"))
    )
    checkpointed = checkpoint.read().select(
        "langage", F.lit(True).alias("in_checkpoint")
    )
    return (
        attempts.join(inserted.toDF(*ATTEMPT_KEY, "inserted"), ATTEMPT_KEY, "left")
        .join(checkpointed, "langage", "left")
        .fillna({"inserted": 0, "in_checkpoint": False})
        .select(
            *ATTEMPT_KEY,
            "pages",
            "crawl_state",
            "finished_at",
            "inserted",
            "in_checkpoint",
        )
    )


def cold_start_rebuild(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild history, store, lake and monthly language counts from the raw inputs alone.

    Output is written to ``<work_dir>/rebuild``, separate from the live tables. Each stage
    overwrites its output or inserts only missing rows, so an interrupted job can be rerun.
    """
    root = f"{work_dir or new_work_dir(spark)}/rebuild"
    tracked = read_tracked(spark, data_dir)
    store = QuestionStore(spark, f"{root}/store")
    lake = Lake(spark, f"{root}/lake")

    def build_lake() -> None:
        load_pages(
            read_json_input(spark, data_dir, "backfill_pages"), tracked, store, root
        )
        export_period(store, lake)

    history, _ = run_concurrently(
        spark, lambda: history_bootstrap(spark, data_dir, root), build_lake
    )
    questions = save_table(
        combine_questions(history, lake.read()), root, "all_questions_table"
    )
    return save_table(monthly_mentions(questions, tracked), root, "language_by_month")
