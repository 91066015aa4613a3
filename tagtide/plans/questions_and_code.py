"""Compare questions with code pushes to see if a language is used less or only asked about less."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.times import created_in_year, month_start
from tagtide.operators.series import explode_range
from tagtide.plans.models import monthly_mentions, read_monthly_mentions
from tagtide.plans.pushes import push_activity_extend
from tagtide.sources.inputs import read_input, read_tracked
from tagtide.sources.questions import read_questions

YEAR_BEFORE_AI = 2021
YEAR_AFTER_AI = 2024
MAX_LAG_MONTHS = 12
MIN_PAIRS = 3


def aggregate_monthly_pushes(push_activity: DataFrame) -> DataFrame:
    """Sum ``nb_push`` per calendar month and lower-cased language, dropping rows with nulls."""
    return (
        push_activity.dropna()
        .groupBy(month_start("mois").alias("mois"), F.lower("langage").alias("langage"))
        .agg(F.sum("nb_push").alias("nb_push"))
    )


def diagnose_decline(
    questions: DataFrame,
    tracked: DataFrame,
    push_activity: DataFrame,
    year_before: int = YEAR_BEFORE_AI,
    year_after: int = YEAR_AFTER_AI,
) -> DataFrame:
    """Compare each tracked language's questions and pushes in two years and classify the change."""

    def sum_by_year(monthly: DataFrame, measure: str, prefix: str) -> DataFrame:
        def total(year: int) -> Column:
            return F.sum(F.when(F.year("mois") == year, F.col(measure)))

        return monthly.groupBy("langage").agg(
            total(year_before).alias(f"{prefix}_before"),
            total(year_after).alias(f"{prefix}_after"),
        )

    filtered = questions.filter(
        created_in_year(year_before) | created_in_year(year_after)
    )
    mentions = sum_by_year(
        monthly_mentions(filtered, tracked), "nombre_questions", "questions"
    )
    pushes = sum_by_year(aggregate_monthly_pushes(push_activity), "nb_push", "pushes")
    verdict = (
        F.when(
            (F.col("questions_before") == 0) | (F.col("pushes_before") == 0),
            "no_baseline",
        )
        .when(F.col("questions_after") >= F.col("questions_before"), "holding")
        .when(F.col("pushes_after") < F.col("pushes_before"), "real_decline")
        .otherwise("less_need_to_ask")
    )
    return (
        tracked.join(mentions, "langage", "left")
        .join(pushes, "langage", "left")
        .fillna(0)
        .withColumn("verdict", verdict)
    )


def decline_diagnosis(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Distinguish lower usage from less need to ask, using 2021 and 2024 questions and pushes."""
    return diagnose_decline(
        read_questions(spark, data_dir, work_dir),
        read_tracked(spark, data_dir),
        read_input(spark, data_dir, "push_activity"),
    )


def correlate_with_lags(
    mentions: DataFrame, pushes: DataFrame, max_lag: int = MAX_LAG_MONTHS
) -> DataFrame:
    """Compute the Pearson correlation of monthly questions with pushes ``lag_months`` later."""
    n_questions = F.col("nombre_questions")
    n_pushes = F.col("nb_push")
    has_variance = (F.min(n_questions) < F.max(n_questions)) & (
        F.min(n_pushes) < F.max(n_pushes)
    )
    # ``corr`` itself raises on a constant series when ANSI mode is on.
    pearson = F.try_divide(
        F.covar_pop(n_questions, n_pushes),
        F.stddev_pop(n_questions) * F.stddev_pop(n_pushes),
    )
    return (
        mentions.withColumn("lag_months", explode_range(-max_lag, max_lag))
        .withColumn("mois", F.add_months("mois", "lag_months"))
        .join(pushes, ["mois", "langage"])
        .groupBy("langage", "lag_months")
        .agg(
            F.count("*").alias("pair_count"),
            F.when((F.count("*") >= MIN_PAIRS) & has_variance, pearson).alias(
                "correlation"
            ),
        )
    )


def question_push_lag_correlation(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Test per language whether questions lead code pushes (a positive lag) or follow them."""
    pushes = aggregate_monthly_pushes(read_input(spark, data_dir, "push_activity"))
    return correlate_with_lags(read_monthly_mentions(spark, data_dir, work_dir), pushes)


def compute_question_rates(
    mentions: DataFrame, pushes: DataFrame, tracked: DataFrame
) -> DataFrame:
    """Compute mentions ``per_thousand_pushes`` for each tracked language and month with pushes."""
    n_questions = F.coalesce("nombre_questions", F.lit(0))
    return (
        pushes.filter(F.col("nb_push") > 0)
        .join(tracked, "langage", "left_semi")
        .join(mentions, ["mois", "langage"], "left")
        .select(
            "mois",
            "langage",
            "origin",
            n_questions.alias("nombre_questions"),
            "nb_push",
        )
        .withColumn(
            "per_thousand_pushes", 1000 * F.col("nombre_questions") / F.col("nb_push")
        )
    )


def questions_per_push(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report monthly questions per thousand pushes for each language.

    The push table is first refreshed from the event archive, so the series is up to date. Compare
    rates only within one ``origin``, because the two sources count pushes differently.
    """
    return compute_question_rates(
        read_monthly_mentions(spark, data_dir, work_dir),
        push_activity_extend(spark, data_dir, work_dir),
        read_tracked(spark, data_dir),
    )
