"""Warehouse tables defined as DataFrame transformations.

They count mentions: tokens in the tag string that exactly match a language name. Duplicate rows
and tokens are all counted, and nothing is trimmed or case-folded. ``tagtide.plans.quality``
measures how much this differs from a count of cleaned, deduplicated questions.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.tags import tag_pieces
from tagtide.functions.times import created_since, month_start
from tagtide.operators.tagging import count_mentions
from tagtide.settings import AI_ERA_START, FOCUS_LANGUAGES, RELEASE_ERA_START
from tagtide.sources.inputs import read_tracked
from tagtide.sources.questions import read_questions


def monthly_mentions(questions: DataFrame, tracked: DataFrame) -> DataFrame:
    """Return ``nombre_questions`` per ``mois`` and tracked ``langage``, omitting empty months."""
    return count_mentions(
        questions, tracked, month_start("creation_date").alias("mois")
    ).select("mois", "langage", "nombre_questions")


def read_monthly_mentions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Read the input tables and compute ``monthly_mentions``, the basis of most trend reports."""
    questions = read_questions(spark, data_dir, work_dir)
    return monthly_mentions(questions, read_tracked(spark, data_dir))


def daily_mentions(
    questions: DataFrame,
    languages: Sequence[str] = FOCUS_LANGUAGES,
    since: date = RELEASE_ERA_START,
) -> DataFrame:
    """Return ``nombre_questions`` per ``jour`` and ``langage`` for the given languages."""
    return (
        questions.filter(created_since(since))
        .select("creation_date", F.explode(tag_pieces("tags")).alias("langage"))
        .filter(F.col("langage").isin(*languages))
        .groupBy(F.to_date("creation_date").alias("jour"), "langage")
        .agg(F.count("*").alias("nombre_questions"))
    )


def daily_mentions_of(
    questions: DataFrame, language: str = "python", since: date = AI_ERA_START
) -> DataFrame:
    """Return ``nombre_questions`` per ``jour`` for one language."""
    # Pre-filter by substring to avoid splitting most rows; every exact match passes this filter.
    candidates = questions.filter(F.col("tags").contains(language))
    return daily_mentions(candidates, [language], since).drop("langage")


def daily_volume(questions: DataFrame, since: date = AI_ERA_START) -> DataFrame:
    """Return ``nombre_questions`` per ``jour``, regardless of tags.

    Coverage isn't constant: history and the daily feed include every question, while the years in
    between were backfilled for the tracked languages only. See ``coverage_by_month``.
    """
    return (
        questions.filter(created_since(since))
        .groupBy(F.to_date("creation_date").alias("jour"))
        .agg(F.count("*").alias("nombre_questions"))
    )


def compare_with_pushes(mentions: DataFrame, push_activity: DataFrame) -> DataFrame:
    """Full outer join mentions and pushes on month and lower-cased language.

    Unmatched counts stay null rather than 0. Push rows aren't aggregated, so two case variants of
    a language name produce two rows.
    """
    language = F.lower("langage").alias("langage")
    return mentions.select("mois", language, "nombre_questions").join(
        push_activity.select("mois", language, "nb_push"),
        ["mois", "langage"],
        "full_outer",
    )
