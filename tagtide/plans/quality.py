"""Data quality reports on how duplicates, gaps and malformed tags distort warehouse counts."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.tags import split_nonempty_tags, normalize_tags, tag_pieces
from tagtide.functions.times import created_since, month_start
from tagtide.operators.dedup import keep_first
from tagtide.operators.series import scalar_aggregate
from tagtide.operators.tagging import with_languages
from tagtide.plans.models import monthly_mentions
from tagtide.settings import DAILY_FEED_START, HISTORY_START, LAKE_START
from tagtide.sources.inputs import read_input, read_tracked
from tagtide.sources.lake import read_lake
from tagtide.sources.questions import (
    read_history,
    read_questions,
    read_questions_with_origin,
)
from tagtide.sources.schemas import QUESTION_COLUMNS
from tagtide.sources.store import read_store
from tagtide.sources.workspace import materialize

COVERAGE_KINDS = ("untagged", "brace_encoded", "tracked", "untracked")
BASELINE_MONTHS = 12


def _is_blank(text: Column) -> Column:
    return text.isNull() | (text == "")


def check_questions(questions: DataFrame) -> DataFrame:
    """Run all checks in one pass; return ``failing`` and ``row_count`` per ``check_name``."""
    tags = F.col("tags")
    tokens = split_nonempty_tags("tags")
    failure_conditions = {
        "missing_date": F.col("creation_date").isNull(),
        "early_date": ~created_since(HISTORY_START),
        "blank_title": _is_blank(F.trim("title")),
        "no_tags": _is_blank(tags),
        "brace_tags": tags.startswith("{"),
        "repeated_tag": F.array_size(F.array_distinct(tokens)) < F.array_size(tokens),
        "missing_counts": F.col("score").isNull() | F.col("answer_count").isNull(),
    }
    totals = questions.select(
        F.count("*").alias("row_count"),
        (F.count("*") - F.count_distinct("id")).alias("repeated_id"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ),
    )
    return totals.unpivot("row_count", None, "check_name", "failing").select(
        "check_name", "failing", "row_count"
    )


def source_quality_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Check the three question tables for data quality issues that affect the warehouse."""
    tables = {
        "public_questions": read_input(spark, data_dir, "public_questions"),
        "stored_questions": read_store(spark, data_dir, work_dir),
        "lake_questions": read_lake(spark, data_dir, work_dir),
    }
    reports = (
        check_questions(questions).select(F.lit(name).alias("table_name"), "*")
        for name, questions in tables.items()
    )
    return reduce(DataFrame.unionByName, reports)


def deduplicate_questions(history: DataFrame, lake_rows: DataFrame) -> DataFrame:
    """Keep one full source row per ``id``, with its ``origin`` and the number of ``copies``.

    History is already unique by id, so only the lake needs deduplicating before the join.
    """

    def pack_struct(df: DataFrame, origin: str, *extra_columns: str) -> DataFrame:
        value_columns = [name for name in QUESTION_COLUMNS if name != "id"]
        row = F.struct(*value_columns, F.lit(origin).alias("origin"))
        return df.select("id", row.alias(origin), *extra_columns)

    deduped_lake = keep_first(
        lake_rows, ["id"], ["folder_month", "file_name"], "lake_copies"
    )
    copy_count = F.zeroifnull("lake_copies") + F.col("history").isNotNull().cast("int")
    return (
        pack_struct(history, "history")
        .join(pack_struct(deduped_lake, "lake", "lake_copies"), "id", "full_outer")
        .withColumn("first", F.coalesce("history", "lake"))
        .select("id", "first.*", copy_count.alias("copies"))
    )


def dedup_all_questions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate history and the lake to one row per question, and count its copies.

    History takes precedence; within the lake, the first row by month folder and file name is kept.
    """
    history = read_history(spark, data_dir, work_dir)
    return deduplicate_questions(history, read_lake(spark, data_dir, work_dir))


def compute_clean_monthly_counts(questions: DataFrame, tracked: DataFrame) -> DataFrame:
    """Count distinct questions per month and language using decoded, trimmed, lower-cased tags."""
    tokens = F.explode(tag_pieces(F.lower(normalize_tags(F.col("tags")))))
    return (
        questions.select(
            "id", month_start("creation_date").alias("mois"), tokens.alias("piece")
        )
        .groupBy("mois", F.trim("piece").alias("langage"))
        .agg(F.count_distinct("id").alias("clean_count"))
        .join(tracked, "langage", "left_semi")
    )


def clean_language_by_month(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compare the published monthly language counts with cleaned, deduplicated counts."""
    questions = read_questions(spark, data_dir, work_dir)
    tracked = read_tracked(spark, data_dir)
    return (
        monthly_mentions(questions, tracked)
        .withColumnRenamed("nombre_questions", "raw_count")
        .join(
            compute_clean_monthly_counts(questions, tracked),
            ["mois", "langage"],
            "full_outer",
        )
        .fillna(0, ["raw_count", "clean_count"])
        .withColumn("difference", F.col("clean_count") - F.col("raw_count"))
    )


def compute_monthly_coverage(questions: DataFrame, tracked: DataFrame) -> DataFrame:
    """Count rows with a tracked language, and the rest by reason, per month and ``origin``."""
    kind = (
        F.when(_is_blank(F.col("tags")), "untagged")
        .when(F.col("tags").startswith("{"), "brace_encoded")
        .when(F.size("languages") > 0, "tracked")
        .otherwise("untracked")
    )
    return (
        with_languages(questions, tracked)
        .select(
            month_start("creation_date").alias("mois"), "origin", kind.alias("kind")
        )
        .groupBy("mois", "origin")
        .agg(
            F.count("*").alias("nombre_questions"),
            *(F.count_if(F.col("kind") == name).alias(name) for name in COVERAGE_KINDS),
        )
        .withColumn("tracked_share", F.col("tracked") / F.col("nombre_questions"))
    )


def coverage_by_month(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report how coverage changes between full history, the backfill and the daily feed."""
    questions = read_questions_with_origin(spark, data_dir, work_dir)
    return compute_monthly_coverage(questions, read_tracked(spark, data_dir))


def estimate_full_volume(questions: DataFrame, tracked: DataFrame) -> DataFrame:
    """Count distinct questions per month, scaled up where only tracked languages were collected."""
    normalized = questions.withColumn("tags", normalize_tags(F.col("tags")))
    daily = materialize(
        with_languages(normalized, tracked)
        .groupBy(month_start("creation_date").alias("mois"), "id")
        .agg(
            F.min(F.to_date("creation_date")).alias("jour"),
            F.bool_or(F.size("languages") > 0).alias("has_language"),
            F.bool_or(F.col("origin") == "history").alias("in_history"),
        )
        .groupBy("mois", "jour", "in_history")
        .agg(
            F.count("*").alias("collected"),
            F.count_if("has_language").alias("with_language"),
        )
    )
    baseline = daily.filter(
        F.months_between(F.lit(LAKE_START), "mois").between(1, BASELINE_MONTHS)
    )
    scale_factor = scalar_aggregate(
        baseline, F.try_divide(F.sum("collected"), F.sum("with_language"))
    )
    after_history = scalar_aggregate(
        daily.filter("in_history"), F.date_add(F.max("jour"), 1)
    )
    day = F.col("jour")
    is_backfilled = F.col("is_backfilled")
    in_gap = (day >= F.greatest(after_history, F.lit(LAKE_START))) & (
        day < F.lit(DAILY_FEED_START)
    )
    missed_count = F.when(
        is_backfilled, F.col("with_language") * scale_factor - F.col("collected")
    )
    return (
        daily.withColumn("is_backfilled", in_gap)
        .withColumn("missed", missed_count)
        .groupBy("mois")
        .agg(
            *(F.sum(name).alias(name) for name in ("collected", "with_language")),
            F.bool_or(is_backfilled).alias("is_backfilled"),
            (F.sum("collected") + F.greatest(F.sum("missed"), F.lit(0.0))).alias(
                "estimated_total"
            ),
        )
    )


def comparable_volume_by_month(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate total questions per month, so that a coverage change isn't mistaken for decline.

    The backfill collected only questions with a tracked language. Backfill-only days, between the
    end of history and the daily feed, are scaled by the ratio of all questions to tracked-language
    questions in the last twelve fully covered months. Estimates are never below ``collected``.
    """
    questions = read_questions_with_origin(spark, data_dir, work_dir)
    return estimate_full_volume(questions, read_tracked(spark, data_dir))
