"""Aggregate tables that are updated incrementally as messages and push events arrive.

Each table counts distinct questions or pushes by creation time, so redeliveries and arrival order
don't affect the results. Each is stored in ``<job_dir>/table``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.times import month_start
from tagtide.operators.lookup import keep_listed
from tagtide.operators.ranking import top_per_group
from tagtide.operators.repositories import join_repository_languages, filter_push_events
from tagtide.settings import FOCUS_LANGUAGES
from tagtide.sources.incremental_table import IncrementalTable
from tagtide.sources.inputs import (
    FILES_PER_BATCH,
    read_input,
    read_tracked,
    stream_input,
    stream_json_input,
)
from tagtide.sources.question_json import with_message_fields
from tagtide.sources.workspace import new_work_dir
from tagtide.streaming.distinct_counts import (
    run_distinct_count,
    run_sliding_distinct_count,
)

TRENDING_WINDOW_HOURS = 24
TRENDING_SLIDE_HOURS = 6
TOP_TRENDING_TAGS = 5

DAILY_COUNT_SCHEMA = "jour date, langage string, nombre_questions bigint"
TRENDING_TAG_SCHEMA = (
    "window_start timestamp_ntz, place int, tag_name string, nombre_questions bigint"
)


def explode_message_tags(messages: DataFrame) -> DataFrame:
    """Explode tags into ``question_id``, ``creation_date``, ``tag_name`` rows, dropping nulls."""
    return (
        with_message_fields(messages, "question_id", "creation_date", "tags")
        .select("question_id", "creation_date", F.explode("tags").alias("tag_name"))
        .dropna()
    )


def _extract_daily_tags(messages: DataFrame) -> DataFrame:
    return explode_message_tags(messages).select(
        F.to_date("creation_date").alias("jour"),
        F.col("tag_name").alias("langage"),
        "question_id",
    )


def update_daily_language_counts(messages: DataFrame, job_dir: str) -> DataFrame:
    """Update the daily counts in ``job_dir`` from a message stream and return them."""

    def sum_increments(increments: DataFrame) -> DataFrame:
        grouped = increments.groupBy("mois", "jour", "langage")
        return grouped.agg(F.sum("new_items").alias("nombre_questions"))

    def apply_increments(increments: DataFrame, batch_id: int) -> None:
        table.apply(increments.withColumn("mois", month_start("jour")), batch_id)

    table = IncrementalTable(
        messages.sparkSession, job_dir, DAILY_COUNT_SCHEMA, "mois", sum_increments
    )
    focus_tags = _extract_daily_tags(messages).filter(
        F.col("langage").isin(*FOCUS_LANGUAGES)
    )
    run_distinct_count(focus_tags, "question_id", apply_increments, job_dir)
    return table.read()


def stream_daily_language_counts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain daily question counts for the seven focus languages from the message stream."""
    messages = stream_json_input(spark, data_dir, "question_messages", files_per_batch)
    job_dir = f"{work_dir or new_work_dir(spark)}/daily_language_counts"
    return update_daily_language_counts(messages, job_dir)


def update_trending_tags(
    messages: DataFrame, job_dir: str, top_n: int = TOP_TRENDING_TAGS
) -> DataFrame:
    """Update sliding-window tag counts from a message stream and return each window's top tags.

    A late message can raise any tag's rank, so all counts are retained and rankings are recomputed
    for the weeks affected by each batch.
    """

    def rank_tags(increments: DataFrame) -> DataFrame:
        counts = increments.groupBy("week", "window_start", "tag_name").agg(
            F.sum("new_items").alias("nombre_questions")
        )
        order_cols = [F.desc("nombre_questions"), "tag_name"]
        return top_per_group(counts, ["window_start"], order_cols, top_n)

    def apply_increments(increments: DataFrame, batch_id: int) -> None:
        week = F.trunc(F.to_date("window_start"), "week")
        table.apply(increments.withColumn("week", week), batch_id)

    table = IncrementalTable(
        messages.sparkSession, job_dir, TRENDING_TAG_SCHEMA, "week", rank_tags
    )
    tag_events = (
        explode_message_tags(messages)
        .filter(F.col("tag_name") != "")
        .withColumnRenamed("creation_date", "moment")
    )
    run_sliding_distinct_count(
        tag_events,
        "question_id",
        TRENDING_WINDOW_HOURS,
        TRENDING_SLIDE_HOURS,
        apply_increments,
        job_dir,
    )
    return table.read()


def stream_trending_tags(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track the top five tags by question count in 24-hour windows that slide every six hours."""
    messages = stream_json_input(spark, data_dir, "question_messages", files_per_batch)
    return update_trending_tags(
        messages, f"{work_dir or new_work_dir(spark)}/trending_tags"
    )


def update_questions_vs_pushes(
    messages: DataFrame,
    events: DataFrame,
    repositories: DataFrame,
    tracked_languages: DataFrame,
    job_dir: str,
) -> DataFrame:
    """Update the daily question and push counts in ``job_dir`` and return them.

    Both streams feed one query, so the table has a single writer and updates when either stream
    advances. Pushes are aggregated per repository before the join to repository languages.
    """

    def sum_counts(counts: DataFrame) -> DataFrame:
        measures = [F.sum(name).alias(name) for name in ("nombre_questions", "nb_push")]
        return counts.groupBy("mois", "jour", "langage").agg(*measures)

    def apply_increments(increments: DataFrame, batch_id: int) -> None:
        def select_counts(kind: str, subject_col: str, count_col: str) -> DataFrame:
            counts = increments.filter(F.col("kind") == kind).select(
                "jour", "subject", "new_items"
            )
            return counts.toDF("jour", subject_col, count_col)

        question_counts = select_counts("question", "langage", "nombre_questions")
        push_counts = join_repository_languages(
            select_counts("push", "repo_name", "nb_push"), repositories
        )
        counts = question_counts.unionByName(push_counts, allowMissingColumns=True)
        daily_counts = sum_counts(counts.withColumn("mois", month_start("jour")))
        table.apply(
            daily_counts.join(tracked_languages, "langage", "left_semi"), batch_id
        )

    schema = f"{DAILY_COUNT_SCHEMA}, nb_push bigint"
    table = IncrementalTable(messages.sparkSession, job_dir, schema, "mois", sum_counts)
    questions = keep_listed(_extract_daily_tags(messages), tracked_languages).select(
        F.lit("question"), "jour", "langage", "question_id"
    )
    pushes = filter_push_events(events).select(
        F.lit("push"), F.to_date("created_at"), "repo_name", "event_id"
    )
    combined = questions.union(pushes).toDF("kind", "jour", "subject", "item")
    run_distinct_count(combined, "item", apply_increments, job_dir)
    return table.read()


def stream_questions_vs_pushes(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain a live daily comparison of questions and pushes per tracked language.

    If a day has no questions or no pushes, the corresponding count is null, not 0.
    """
    return update_questions_vs_pushes(
        stream_json_input(spark, data_dir, "question_messages", files_per_batch),
        stream_input(spark, data_dir, "repo_events", files_per_batch),
        read_input(spark, data_dir, "repo_languages"),
        read_tracked(spark, data_dir),
        f"{work_dir or new_work_dir(spark)}/live_questions_vs_pushes",
    )
