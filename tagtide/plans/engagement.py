"""Question engagement metrics and asker migration between languages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.functions.times import whole_seconds_between
from tagtide.operators.dedup import keep_first
from tagtide.operators.ranking import top_per_group
from tagtide.operators.sketches import raise_sort_fallback_threshold
from tagtide.operators.tagging import explode_languages, with_languages
from tagtide.sources.inputs import read_tracked
from tagtide.sources.lake import read_lake
from tagtide.sources.questions import read_dump, read_history
from tagtide.sources.workspace import materialize

ALL = "*"
TOP_QUESTIONS = 10
LIFETIME_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def explode_tracked_languages(questions: DataFrame, tracked: DataFrame) -> DataFrame:
    """Return one row per question and tracked ``langage``, with the creation year as ``annee``."""
    return explode_languages(questions, tracked).withColumn(
        "annee", F.year("creation_date")
    )


def roll_up_answer_rates(history: DataFrame, tracked: DataFrame) -> DataFrame:
    """Aggregate answer statistics by year and language, with ``*`` marking subtotals.

    Each question is counted under each of its languages and once under ``*``, so multi-language
    questions aren't double-counted there. Years are disjoint, so their total is rolled up from the
    yearly sums.
    """
    language_groups = F.when(F.size("languages") > 0, F.array_append("languages", ALL))
    yearly_totals = (
        with_languages(history, tracked)
        .withColumn("langage", F.explode(language_groups))
        .groupBy(F.year("creation_date").alias("annee"), "langage")
        .agg(
            F.count("*").alias("questions"),
            F.count_if(F.col("answer_count") > 0).alias("answered"),
            F.count("accepted_answer_id").alias("accepted"),
            F.count("score").alias("scored"),
            F.sum("score").alias("score"),
            F.sum(F.coalesce("comment_count", F.lit(0))).alias("comments"),
            F.sum(F.coalesce("favorite_count", F.lit(0))).alias("favorites"),
        )
    )
    year_labels = F.array(F.col("annee").cast("string"), F.lit(ALL))
    return (
        yearly_totals.withColumn("year_label", F.explode(year_labels))
        .groupBy("year_label", "langage")
        .agg(
            F.sum("questions").alias("nombre_questions"),
            (F.sum("answered") / F.sum("questions")).alias("answered_share"),
            (F.sum("accepted") / F.sum("questions")).alias("accepted_share"),
            F.try_divide(F.sum("score"), F.sum("scored")).alias("mean_score"),
            F.sum("comments").alias("comment_total"),
            F.sum("favorites").alias("favorite_total"),
        )
    )


def answer_rates_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report answer rates by year and language, with subtotals."""
    return roll_up_answer_rates(
        read_dump(spark, data_dir), read_tracked(spark, data_dir)
    )


def rank_top_questions(
    history: DataFrame,
    lake_rows: DataFrame,
    tracked: DataFrame,
    top_n: int = TOP_QUESTIONS,
) -> DataFrame:
    """Return the top questions per language and year, keeping the highest-scoring row per id.

    History is unique by id, so only its top N rows per group can appear in the result. Filtering
    to those first leaves just the lake's rows to be shuffled for deduplication.
    """
    keys = ["langage", "annee"]
    order_by = [F.desc("score"), "id"]

    def get_candidates(questions: DataFrame) -> DataFrame:
        scored = questions.filter(F.col("score").isNotNull())
        return explode_tracked_languages(scored, tracked).select(
            *keys, "id", "score", "title"
        )

    top_history = top_per_group(get_candidates(history), keys, order_by, top_n).drop(
        "place"
    )
    dedup_order = [-F.col("score").cast("bigint"), F.col("title").isNull(), "title"]
    deduped = keep_first(
        top_history.unionByName(get_candidates(lake_rows)), [*keys, "id"], dedup_order
    )
    return top_per_group(deduped, keys, order_by, top_n).select(
        *keys, "place", "id", "score", "title"
    )


def top_questions_by_language(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List the ten highest-scoring questions for each language and year."""
    return rank_top_questions(
        read_history(spark, data_dir, work_dir),
        read_lake(spark, data_dir, work_dir),
        read_tracked(spark, data_dir),
    )


def count_language_transitions(history: DataFrame, tracked: DataFrame) -> DataFrame:
    """Count askers by their primary-language transition between consecutive active years.

    Questions are pre-aggregated by asker, year and language, so even a shared account with a
    large share of all questions contributes only a few rows to the window partitions.
    """
    asker_window = Window.partitionBy("owner_user_id").orderBy("annee")
    from_language_window = Window.partitionBy("annee", "from_language")
    return (
        explode_tracked_languages(
            history.filter(F.col("owner_user_id").isNotNull()), tracked
        )
        .groupBy("owner_user_id", "annee", "langage")
        .count()
        # Repartition by asker so the next aggregation and the window share one shuffle.
        .repartition("owner_user_id")
        .groupBy("owner_user_id", "annee")
        .agg(
            F.min_by("langage", F.struct(-F.col("count"), "langage")).alias(
                "to_language"
            )
        )
        .withColumn("from_language", F.lag("to_language").over(asker_window))
        .filter(F.col("from_language").isNotNull())
        .groupBy("annee", "from_language", "to_language")
        .agg(F.count("*").alias("askers"))
        .withColumn(
            "move_share", F.col("askers") / F.sum("askers").over(from_language_window)
        )
    )


def asker_language_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yearly asker transitions to show where users of a declining language moved."""
    return count_language_transitions(
        read_dump(spark, data_dir), read_tracked(spark, data_dir)
    )


def estimate_lifetimes(history: DataFrame, tracked: DataFrame) -> DataFrame:
    """Estimate quantiles of the seconds between a question's creation and its last activity."""
    created = F.col("creation_date")
    last_active = F.col("last_activity_date")
    quantiles = F.percentile_approx(
        whole_seconds_between(created, last_active),
        list(LIFETIME_QUANTILES.values()),
        QUANTILE_ACCURACY,
    )
    return (
        explode_tracked_languages(history.filter(last_active >= created), tracked)
        .groupBy("langage", "annee")
        .agg(
            F.count("*").alias("nombre_questions"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(LIFETIME_QUANTILES)
            ),
        )
    )


def approx_question_lifetime_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long questions stay active, by language and year."""
    quantiles = estimate_lifetimes(
        read_dump(spark, data_dir), read_tracked(spark, data_dir)
    )
    with raise_sort_fallback_threshold(spark):
        return materialize(quantiles)
