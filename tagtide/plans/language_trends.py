"""Language popularity trends: growth, peaks and decline.

Every report scans the questions once, aggregating them by language and day, month or year.
Window functions then run over those aggregates, so partition size depends on the date range and
the tracked languages, not on the number of questions.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.functions.fractions import fraction_sort_key, to_wide_decimal
from tagtide.functions.times import created_since, month_index, month_start
from tagtide.operators.series import fill_series, scalar_aggregate
from tagtide.operators.tagging import count_mentions
from tagtide.plans.models import monthly_mentions, read_monthly_mentions
from tagtide.settings import AI_ERA_START
from tagtide.sources.inputs import read_tracked
from tagtide.sources.questions import read_questions
from tagtide.sources.workspace import materialize

TRAILING_MONTHS = 12
VANISHED_PEAK_RATIO = 10
MIN_GAP_DAYS = 30
MIN_SEGMENT_MONTHS = 6


def _read_daily_mentions(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> DataFrame:
    questions = read_questions(spark, data_dir, work_dir)
    tracked = read_tracked(spark, data_dir)
    return materialize(
        count_mentions(questions, tracked, F.to_date("creation_date").alias("jour"))
    )


def _read_yearly_mentions(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> DataFrame:
    questions = read_questions(spark, data_dir, work_dir)
    tracked = read_tracked(spark, data_dir)
    return materialize(
        count_mentions(questions, tracked, F.year("creation_date").alias("annee"))
    )


def rank_by_share(monthly: DataFrame) -> DataFrame:
    """Add each language's monthly share of mentions, its rank, and its previous month's rank."""
    by_month = Window.partitionBy("mois")
    by_language = Window.partitionBy("langage").orderBy("mois")
    is_consecutive = F.lag("mois").over(by_language) == F.add_months("mois", -1)
    return monthly.select(
        "*",
        (F.col("nombre_questions") / F.sum("nombre_questions").over(by_month)).alias(
            "mention_share"
        ),
        F.rank().over(by_month.orderBy(F.desc("nombre_questions"))).alias("month_rank"),
    ).withColumn(
        "previous_rank", F.when(is_consecutive, F.lag("month_rank").over(by_language))
    )


def language_share_rank(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rank languages by monthly share of mentions, alongside their previous month's rank."""
    return rank_by_share(read_monthly_mentions(spark, data_dir, work_dir))


def compute_yearly_growth(yearly: DataFrame, tracked: DataFrame) -> DataFrame:
    """Compute ``growth`` and ``running_total`` for every tracked language and year in the data."""
    first_year = scalar_aggregate(yearly, F.min("annee"))
    last_year = scalar_aggregate(yearly, F.max("annee"))
    by_language = Window.partitionBy("langage").orderBy("annee")
    count = F.col("nombre_questions")
    return fill_series(yearly, tracked, "annee", first_year, last_year).select(
        "annee",
        "langage",
        count,
        (F.try_divide(count, F.lag(count).over(by_language)) - 1).alias("growth"),
        F.sum(count).over(by_language).alias("running_total"),
    )


def language_year_over_year(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report yearly counts, growth and running totals per language, including empty years."""
    yearly = _read_yearly_mentions(spark, data_dir, work_dir)
    return compute_yearly_growth(yearly, read_tracked(spark, data_dir))


def find_peak_periods(yearly: DataFrame) -> DataFrame:
    """Find each language's peak share and the consecutive years around it at 50% of peak or more."""
    count = F.col("nombre_questions")
    total = F.col("year_total")
    year = F.col("annee")
    by_language = Window.partitionBy("langage")
    peak = F.max_by(
        F.struct(year, count, total), F.struct(fraction_sort_key(count, total), -year)
    )
    peak_count = F.col("peak.nombre_questions")
    peak_total = F.col("peak.year_total")
    peak_year = F.col("peak.annee")
    latest_year = scalar_aggregate(yearly, F.max("annee"))
    phase = (
        F.when(peak_year == latest_year, "rising")
        .when(F.col("to_year") == latest_year, "holding")
        .otherwise("faded")
    )
    return (
        yearly.withColumn("year_total", F.sum(count).over(Window.partitionBy("annee")))
        .withColumn("peak", peak.over(by_language))
        .filter(
            to_wide_decimal(count) * 2 * to_wide_decimal(peak_total)
            >= to_wide_decimal(peak_count) * to_wide_decimal(total)
        )
        # Gaps and islands: year minus row number is constant across consecutive years.
        .withColumn("run", year - F.row_number().over(by_language.orderBy("annee")))
        .groupBy("langage", "peak", "run")
        .agg(F.min(year).alias("from_year"), F.max(year).alias("to_year"))
        .filter(peak_year.between(F.col("from_year"), F.col("to_year")))
        .select(
            "langage",
            peak_year.alias("peak_year"),
            (peak_count / peak_total).alias("peak_share"),
            "from_year",
            "to_year",
            phase.alias("phase"),
        )
    )


def language_fashion_cycles(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find when each language became popular, peaked and declined."""
    return find_peak_periods(_read_yearly_mentions(spark, data_dir, work_dir))


def find_vanished_languages(daily: DataFrame) -> DataFrame:
    """Return languages whose latest trailing 12-month count is at most 10% of its peak."""
    months_ago = scalar_aggregate(daily, month_index(F.max("jour"))) - month_index(
        "mois"
    )
    trailing_year = (
        Window.partitionBy("langage")
        .orderBy(month_index("mois"))
        .rangeBetween(1 - TRAILING_MONTHS, 0)
    )
    recent_mentions = F.when(
        F.col("months_ago") < TRAILING_MONTHS, F.col("mentions")
    ).otherwise(0)
    # A trailing count only rises in a month with mentions, so empty months can't be the peak.
    return (
        daily.groupBy("langage", month_start("jour").alias("mois"))
        .agg(
            F.sum("nombre_questions").alias("mentions"),
            F.max("jour").alias("last_seen"),
        )
        .withColumns(
            {
                "trailing": F.sum("mentions").over(trailing_year),
                "months_ago": months_ago,
            }
        )
        .groupBy("langage")
        .agg(
            F.max_by("mois", F.struct("trailing", "months_ago")).alias("peak_month"),
            F.max("trailing").alias("peak_count"),
            F.sum(recent_mentions).alias("recent_count"),
            F.max("last_seen").alias("last_seen"),
        )
        .filter(F.col("recent_count") * VANISHED_PEAK_RATIO <= F.col("peak_count"))
    )


def vanished_languages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List the languages whose question volume has fallen to 10% of its peak or less."""
    return find_vanished_languages(_read_daily_mentions(spark, data_dir, work_dir))


def find_mention_gaps(daily: DataFrame, min_days: int = MIN_GAP_DAYS) -> DataFrame:
    """Find gaps of at least ``min_days`` after a mention; open gaps end on the data's last day."""
    next_mention = F.lead("jour").over(Window.partitionBy("langage").orderBy("jour"))
    last_day = F.coalesce(
        F.date_sub("next_mention", 1), scalar_aggregate(daily, F.max("jour"))
    )
    return (
        daily.withColumn("next_mention", next_mention)
        .withColumn("last_day", last_day)
        .select(
            "langage",
            F.date_add("jour", 1).alias("first_day"),
            "last_day",
            F.datediff("last_day", "jour").alias("silent_days"),
            F.col("next_mention").isNotNull().alias("came_back"),
        )
        .filter(F.col("silent_days") >= min_days)
    )


def language_silent_spells(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find each language's gaps of 30 days or more without a question, and whether they ended."""
    return find_mention_gaps(_read_daily_mentions(spark, data_dir, work_dir))


def find_change_points(monthly: DataFrame, first_month: date) -> DataFrame:
    """Split each language's series into two segments, minimizing the sum of squared errors (SSE).

    With n months totalling T, a split after k months totalling S reduces the SSE by
    (nS - kT)^2 / (k(n - k)) / n, so one running sum scores all splits in exact arithmetic.
    """
    languages = monthly.select("langage").distinct()
    last_month = scalar_aggregate(monthly, F.max("mois"))
    series = fill_series(monthly, languages, "mois", F.lit(first_month), last_month)

    by_language = Window.partitionBy("langage")
    preceding_rows = by_language.orderBy("mois").rowsBetween(
        Window.unboundedPreceding, -1
    )
    months = F.col("months")
    months_before = F.col("months_before")
    total = F.col("total")
    total_before = F.col("total_before")
    months_after = months - months_before
    imbalance = to_wide_decimal(months * total_before - months_before * total)
    gain = fraction_sort_key(imbalance * imbalance, months_before * months_after)
    split = F.struct(
        F.col("mois").alias("break_month"),
        (total_before / months_before).alias("mean_before"),
        ((total - total_before) / months_after).alias("mean_after"),
    )
    return (
        series.select(
            "langage",
            "mois",
            F.count("*").over(by_language).alias("months"),
            F.sum("nombre_questions").over(by_language).alias("total"),
            F.count("*").over(preceding_rows).alias("months_before"),
            F.sum("nombre_questions").over(preceding_rows).alias("total_before"),
        )
        .filter(F.least(months_before, months_after) >= MIN_SEGMENT_MONTHS)
        .groupBy("langage")
        .agg(F.max_by(split, F.struct(gain, months_after)).alias("best"))
        .select("langage", "best.*")
    )


def language_change_point(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find the strongest change point in each language's monthly volume since 2017."""
    questions = read_questions(spark, data_dir, work_dir).filter(
        created_since(AI_ERA_START)
    )
    monthly = materialize(monthly_mentions(questions, read_tracked(spark, data_dir)))
    return find_change_points(monthly, AI_ERA_START)
