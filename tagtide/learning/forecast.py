"""Forecast each language's monthly question volume one year ahead."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.functions.times import month_index
from tagtide.operators.series import fill_series, scalar_aggregate
from tagtide.plans.models import read_monthly_mentions
from tagtide.sources.inputs import read_tracked
from tagtide.sources.workspace import materialize

FORECAST_YEAR = 2025
# A month is an outlier if it exceeds OUTLIER_FACTOR times the rolling median (NEIGHBOURS months on
# each side) by more than OUTLIER_DEVIATIONS Poisson standard deviations.
OUTLIER_FACTOR = 1.5
NEIGHBOURS = 3
OUTLIER_DEVIATIONS = 5
# Exponential decay for a language's level: each month's weight relative to the following month.
MONTHLY_WEIGHT_DECAY = 0.85
# Pseudo-count that shrinks each language's growth toward the pooled growth of all languages.
POOLED_QUESTIONS = 60
# Trend damping: the fraction of the previous month's growth that each forecast month retains.
DAMPING = 0.95
# Faster yearly change is more likely a break in coverage than a trend.
MAX_YEARLY_FACTOR = 2.0


def _replace_outliers(history: DataFrame) -> DataFrame:
    """Replace monthly spikes, such as those from a duplicate load, with the rolling median."""
    count = F.col("nombre_questions")
    window = (
        Window.partitionBy("langage")
        .orderBy("age")
        .rangeBetween(-NEIGHBOURS, NEIGHBOURS)
    )
    # Months without questions have no row, and the window is truncated for the latest months.
    median_index = F.floor((NEIGHBOURS + F.least("age", F.lit(NEIGHBOURS))) / 2).cast(
        "int"
    )
    median = F.zeroifnull(
        F.get(F.sort_array(F.collect_list(count).over(window), False), median_index)
    )
    is_outlier = count > OUTLIER_FACTOR * median + OUTLIER_DEVIATIONS * F.sqrt(
        median + 1
    )
    return history.withColumn(
        "nombre_questions", F.when(is_outlier, median).otherwise(count)
    )


def fit_trends(monthly: DataFrame, first_month: date) -> DataFrame:
    """Estimate each language's monthly ``growth`` factor and ``level`` just before ``first_month``.

    All earlier months contribute, with exponentially decaying weights. Growth compares the weighted
    sum with its value a year earlier. The level scales a curve with that growth to match the sum.
    """
    age = F.col("age")
    count = F.col("nombre_questions")
    with_age = monthly.withColumn(
        "age", month_index(F.lit(first_month)) - month_index("mois") - 1
    )
    weighted_sums = materialize(
        _replace_outliers(with_age.filter(age >= 0))
        .groupBy("langage")
        .agg(
            F.sum(F.pow(MONTHLY_WEIGHT_DECAY, age) * count).alias("now"),
            F.sum(
                F.when(
                    age >= 12, F.pow(MONTHLY_WEIGHT_DECAY, age - 12) * count
                ).otherwise(0)
            ).alias("before"),
        )
    )
    pooled_growth = scalar_aggregate(
        weighted_sums,
        (F.sum("now") + POOLED_QUESTIONS) / (F.sum("before") + POOLED_QUESTIONS),
    )
    smoothed_growth = (F.col("now") + POOLED_QUESTIONS * pooled_growth) / (
        F.col("before") + POOLED_QUESTIONS
    )
    yearly_growth = F.least(
        F.greatest(smoothed_growth, F.lit(1 / MAX_YEARLY_FACTOR)),
        F.lit(MAX_YEARLY_FACTOR),
    )
    return weighted_sums.withColumn("growth", F.pow(yearly_growth, 1 / 12)).select(
        "langage",
        "growth",
        (F.col("now") * (1 - MONTHLY_WEIGHT_DECAY / F.col("growth"))).alias("level"),
    )


def forecast_year(monthly: DataFrame, tracked: DataFrame, year: int) -> DataFrame:
    """Return ``actual`` and ``forecast`` for each month of ``year``, fitting only on earlier years."""
    first_month = date(year, 1, 1)
    last_month = date(year, 12, 1)
    damped_horizon = DAMPING * (1 - F.pow(DAMPING, F.month("mois"))) / (1 - DAMPING)
    forecast = F.coalesce(F.col("level") * F.pow("growth", damped_horizon), F.lit(0.0))
    return (
        fill_series(monthly, tracked, "mois", F.lit(first_month), F.lit(last_month))
        .withColumnRenamed("nombre_questions", "actual")
        .join(fit_trends(monthly, first_month), "langage", "left")
        .select("langage", "mois", "actual", forecast.alias("forecast"))
    )


def language_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    year: int = FORECAST_YEAR,
) -> DataFrame:
    """Forecast a year of monthly question counts per tracked language, alongside the actuals."""
    monthly = materialize(read_monthly_mentions(spark, data_dir, work_dir))
    return forecast_year(monthly, read_tracked(spark, data_dir), year)
