"""Measure how question activity changed with the adoption of AI models."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.functions.tags import tag_pieces
from tagtide.functions.times import created_since, month_start
from tagtide.operators.series import (
    explode_range,
    fill_series,
    scalar_aggregate,
    explode_periods,
)
from tagtide.plans.models import daily_mentions, daily_volume, read_monthly_mentions
from tagtide.settings import AI_ERA_START, FOCUS_LANGUAGES
from tagtide.sources.inputs import read_input, read_tracked
from tagtide.sources.questions import read_questions
from tagtide.sources.workspace import materialize

# Tags that mark a question as being about AI.
AI_TAGS = (
    "machine-learning",
    "deep-learning",
    "neural-network",
    "nlp",
    "computer-vision",
    "large-language-model",
)
RELEASE_WINDOW_DAYS = 90
TREND_MONTHS = 24
EFFECT_MONTHS = 12
BASELINE_WEEKS = 7


def _read_dated_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_input(spark, data_dir, "ai_releases")
        .select("release_id", "release_date")
        .dropna()
    )


def _sum_questions_when(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("nombre_questions"))), F.lit(0))


def compare_around_releases(
    questions: DataFrame,
    releases: DataFrame,
    languages: Sequence[str] = FOCUS_LANGUAGES,
    window_days: int = RELEASE_WINDOW_DAYS,
) -> DataFrame:
    """Compare each language's mentions in the ``window_days`` before and after each release.

    The release date counts as after. Each release is exploded into one row per day, which turns
    the range join into an equi-join.
    """
    return (
        releases.withColumn("langage", F.explode(F.lit(list(languages))))
        .withColumn("offset", explode_range(-window_days, window_days - 1))
        .withColumn("jour", F.date_add("release_date", "offset"))
        .join(daily_mentions(questions, languages), ["jour", "langage"], "left")
        .groupBy("release_id", "langage", "release_date")
        .agg(
            _sum_questions_when(F.col("offset") < 0).alias("count_before"),
            _sum_questions_when(F.col("offset") >= 0).alias("count_after"),
        )
        .withColumn("relative_change", F.try_divide("count_after", "count_before") - 1)
    )


def release_before_after(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compare seven languages' question counts in the 90 days before and after each AI release."""
    releases = _read_dated_releases(spark, data_dir)
    return compare_around_releases(read_questions(spark, data_dir, work_dir), releases)


def estimate_release_effects(
    monthly_counts: DataFrame, tracked: DataFrame, releases: DataFrame
) -> DataFrame:
    """Extrapolate each language's pre-release least-squares trend and compare it with actuals."""
    release_month = month_start("release_date")
    first_month = scalar_aggregate(
        releases, F.add_months(F.min(release_month), -TREND_MONTHS)
    )
    last_month = scalar_aggregate(
        releases, F.add_months(F.max(release_month), EFFECT_MONTHS)
    )
    series = fill_series(monthly_counts, tracked, "mois", first_month, last_month)

    # Every fit uses the same month offsets, so the regression needs only two exact sums.
    offset = F.col("offset")
    trend_centre = -(TREND_MONTHS + 1) / 2
    effect_centre = (EFFECT_MONTHS + 1) / 2
    sum_squares = TREND_MONTHS * (TREND_MONTHS**2 - 1) / 12
    slope = (
        F.sum(F.when(offset < 0, (offset - trend_centre) * F.col("nombre_questions")))
        / sum_squares
    )
    baseline_mean = _sum_questions_when(offset < 0) / TREND_MONTHS
    expected = EFFECT_MONTHS * (baseline_mean + slope * (effect_centre - trend_centre))
    actual = _sum_questions_when(offset > 0)
    return (
        releases.withColumn("offset", explode_range(-TREND_MONTHS, EFFECT_MONTHS))
        .withColumn("mois", F.add_months(release_month, offset))
        .join(series, "mois")
        .groupBy("release_id", "langage")
        .agg(
            F.round(slope, 6).alias("trend_slope"),
            F.round(expected, 6).alias("expected"),
            actual.alias("actual"),
            F.round(actual - expected, 6).alias("effect"),
        )
    )


def release_counterfactual(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate how many questions each language gained or lost in the year after a release.

    The baseline is a linear trend fitted to the preceding 24 months. The release month is
    excluded from both periods.
    """
    return estimate_release_effects(
        read_monthly_mentions(spark, data_dir, work_dir),
        read_tracked(spark, data_dir),
        _read_dated_releases(spark, data_dir),
    )


def compute_python_shares(
    questions: DataFrame, ai_tags: Sequence[str] = AI_TAGS
) -> DataFrame:
    """Compute Python's monthly share of all questions and of non-AI questions."""
    tokens = tag_pieces("tags")
    flagged = questions.select(
        month_start("creation_date").alias("mois"),
        F.array_contains(tokens, "python").alias("is_python"),
        F.arrays_overlap(tokens, F.lit(list(ai_tags))).alias("is_ai"),
    )
    total = F.count("*")
    python_count = F.count_if("is_python")
    ai_count = F.count_if("is_ai")
    both_count = F.count_if(F.col("is_python") & F.col("is_ai"))
    return flagged.groupBy("mois").agg(
        total.alias("nombre_questions"),
        python_count.alias("python_count"),
        ai_count.alias("ai_count"),
        both_count.alias("both_count"),
        (python_count / total).alias("python_share"),
        F.try_divide(python_count - both_count, total - ai_count).alias(
            "python_share_without_ai"
        ),
    )


def python_ai_tag_share(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Measure how much of Python's monthly share of questions comes from AI topics."""
    questions = read_questions(spark, data_dir, work_dir)
    return compute_python_shares(questions.filter(created_since(AI_ERA_START)))


def flag_anomalies(daily_counts: DataFrame, start_date: date) -> DataFrame:
    """Gap-fill and smooth a daily series, and flag outliers against the trailing weekday median."""
    end_date_df = daily_counts.select(F.max("jour").alias("last_day"))
    series = (
        explode_periods(end_date_df, "jour", F.lit(start_date), F.col("last_day"))
        .join(daily_counts, "jour", "left")
        .fillna(0, ["nombre_questions"])
    )
    # Partition the window by year, replicating the previous year's last weeks for the lookback.
    years = F.sequence(F.year("jour"), F.year(F.date_add("jour", 7 * BASELINE_WEEKS)))
    year_window = Window.partitionBy("annee").orderBy("jour")
    count = F.col("nombre_questions")
    baseline = F.col("usual")
    day_index = F.datediff("jour", F.lit(start_date))

    def rolling_mean(days: int) -> Column:
        return F.when(
            day_index >= days - 1,
            F.avg(count).over(year_window.rowsBetween(1 - days, 0)),
        )

    weekly_lags = [
        F.lag(count, 7 * week).over(year_window)
        for week in range(1, BASELINE_WEEKS + 1)
    ]
    median = F.sort_array(F.array(*weekly_lags))[BASELINE_WEEKS // 2]
    anomaly = F.when((baseline > 0) & (count > 2 * baseline), "spike").when(
        2 * count < baseline, "drop"
    )
    return (
        series.withColumn("annee", F.explode(years))
        .withColumns(
            {
                "mean_7": rolling_mean(7),
                "mean_28": rolling_mean(28),
                "usual": F.when(day_index >= 7 * BASELINE_WEEKS, median),
            }
        )
        .filter(F.col("annee") == F.year("jour"))
        .select("jour", count, "mean_7", "mean_28", baseline, anomaly.alias("anomaly"))
    )


def volume_trend_and_anomalies(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Smooth the daily volume and flag days that deviate from the weekly pattern.

    A ``drop`` is under half of the weekday's median over the previous seven weeks, and suggests
    an outage. A ``spike`` is over twice that median, and suggests a duplicate load.
    """
    daily_counts = materialize(daily_volume(read_questions(spark, data_dir, work_dir)))
    return flag_anomalies(daily_counts, AI_ERA_START)
