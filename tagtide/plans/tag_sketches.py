"""Approximate aggregations over all tags that shuffle only small, mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.tags import tag_set
from tagtide.functions.times import month_start
from tagtide.operators.sketches import SKETCH_BITS, raise_sort_fallback_threshold
from tagtide.operators.tagging import explode_tags
from tagtide.sources.questions import read_questions
from tagtide.sources.warehouse import save_table

# With this many counters, the estimation error is below 0.025% of the year's tag occurrences.
# A 0.45% threshold therefore includes every tag at 0.5% or above and none below 0.4%.
HEAVY_TAG_COUNTERS = 10_000
HEAVY_TAG_SHARE = 0.0045
# At most this many tags can each have a 0.4% share.
MAX_HEAVY_TAGS = 250


def summarize_months(questions: DataFrame) -> DataFrame:
    """Compute each month's exact ``row_count`` and HyperLogLog sketches of ``ids`` and ``tags``."""
    exploded_tags = F.posexplode_outer(tag_set(F.col("tags"))).alias(
        "position", "tag_name"
    )
    is_first_row = F.coalesce("position", F.lit(0)) == 0
    return (
        questions.select(
            month_start("creation_date").alias("mois"), "id", exploded_tags
        )
        .groupBy("mois")
        .agg(
            F.count_if(is_first_row).alias("row_count"),
            F.hll_sketch_agg(F.when(is_first_row, F.col("id")), SKETCH_BITS).alias(
                "ids"
            ),
            F.hll_sketch_agg("tag_name", SKETCH_BITS).alias("tags"),
        )
    )


def roll_up_summaries(summaries: DataFrame) -> DataFrame:
    """Roll up monthly summaries by month, by year and overall (``all``)."""
    labels = F.array(
        F.date_format("mois", "yyyy-MM"), F.date_format("mois", "yyyy"), F.lit("all")
    )
    return (
        summaries.withColumn("period_label", F.explode(labels))
        .groupBy("period_label")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("distinct_ids"),
            F.hll_sketch_estimate(F.hll_union_agg("tags")).alias("distinct_tags"),
        )
    )


def approx_distinct_tags_rollup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate distinct questions and tags per month, year and overall, from stored summaries."""
    summaries = summarize_months(read_questions(spark, data_dir, work_dir))
    with raise_sort_fallback_threshold(spark):
        return roll_up_summaries(save_table(summaries, work_dir, "monthly_summaries"))


def find_heavy_tags(questions: DataFrame) -> DataFrame:
    """Return estimated counts for tags with about 0.5% or more of a year's tag occurrences."""
    top_tags = F.call_function(
        "approx_top_k",
        F.col("tag_name"),
        F.lit(MAX_HEAVY_TAGS),
        F.lit(HEAVY_TAG_COUNTERS),
    )
    return (
        explode_tags(questions, F.year("creation_date").alias("annee"))
        .groupBy("annee")
        .agg(F.count("*").alias("year_total"), top_tags.alias("leaders"))
        .select("*", F.inline("leaders").alias("tag_name", "estimated_questions"))
        .filter(F.col("estimated_questions") >= HEAVY_TAG_SHARE * F.col("year_total"))
        .select("annee", "tag_name", "year_total", "estimated_questions")
    )


def approx_heavy_tags(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find each year's heavy-hitter tags, tracked or not, in one pass with bounded memory."""
    return find_heavy_tags(read_questions(spark, data_dir, work_dir))
