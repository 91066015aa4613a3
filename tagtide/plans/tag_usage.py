"""Tag frequency and co-occurrence analysis.

Every row counts as a question, including duplicates, and tags are deduplicated within each row.
Rows with brace-formatted tags count as untagged questions.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.functions.tags import SEPARATOR, tag_set
from tagtide.operators.lookup import keep_listed
from tagtide.operators.ranking import top_per_group
from tagtide.operators.series import scalar_aggregate
from tagtide.operators.tagging import TagCounts, count_tags_by_year
from tagtide.settings import HISTORY_START
from tagtide.sources.inputs import read_tracked
from tagtide.sources.questions import read_questions
from tagtide.sources.workspace import materialize_and_measure

TOP_COOCCURRING_TAGS = 10
TOP_EMERGING_TAGS = 20
MIN_COOCCURRENCES = 3
# A stack also needs a minimum support of 1 / STACK_SUPPORT_DIVISOR.
STACK_SUPPORT_DIVISOR = 10_000


def rank_cooccurring_tags(
    questions: DataFrame,
    tracked_languages: DataFrame,
    top_n: int = TOP_COOCCURRING_TAGS,
) -> DataFrame:
    """Return each language's top co-occurring tags per year, with their share of its questions."""
    group_cols = ["langage", "annee"]
    counts = (
        questions.select(F.year("creation_date"), tag_set(F.col("tags")))
        .toDF("annee", "tags")
        .withColumn("langage", F.explode("tags"))
        .transform(keep_listed, tracked_languages)
        .withColumn("companion", F.explode("tags"))
        .groupBy(*group_cols, "companion")
        .agg(F.count("*").alias("nombre_questions"))
    )
    # A language's self-pair holds its total count, so rank it first and filter it out afterwards.
    order_by = [
        F.col("companion") != F.col("langage"),
        F.desc("nombre_questions"),
        "companion",
    ]
    language_total = F.max("nombre_questions").over(Window.partitionBy(*group_cols))
    return (
        top_per_group(counts, group_cols, order_by, top_n + 1)
        .select(
            *group_cols,
            (F.col("place") - 1).alias("place"),
            "companion",
            "nombre_questions",
            (F.col("nombre_questions") / language_total).alias("language_share"),
        )
        .filter(F.col("place") > 0)
    )


def companion_tags(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find each language's top ten co-occurring tags per year, to show what it was used for."""
    return rank_cooccurring_tags(
        read_questions(spark, data_dir, work_dir), read_tracked(spark, data_dir)
    )


def measure_affinity(
    questions: DataFrame, min_questions: int = MIN_COOCCURRENCES
) -> DataFrame:
    """Compute Jaccard similarity and lift for tag pairs on at least ``min_questions`` questions."""
    pair_count = F.col("together")
    count_a = F.col("count_a")
    count_b = F.col("count_b")
    pairs = TagCounts(questions).pairs_with_totals().filter(pair_count >= min_questions)
    total_questions = scalar_aggregate(questions, F.count("*")).cast("double")
    return pairs.withColumns(
        {
            "jaccard": pair_count / (count_a + count_b - pair_count),
            "lift": pair_count * total_questions / (count_a.cast("double") * count_b),
        }
    )


def tag_pair_affinity(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Measure association strength for all tag pairs that co-occur on three or more questions."""
    return measure_affinity(read_questions(spark, data_dir, work_dir))


def rank_emerging_tags(
    questions: DataFrame, tracked_languages: DataFrame, top_n: int = TOP_EMERGING_TAGS
) -> DataFrame:
    """Return the untracked tags with the largest year-over-year increase in question count."""
    tag_window = Window.partitionBy("tag_name").orderBy("annee")
    previous_year_count = F.sum("nombre_questions").over(
        tag_window.rangeBetween(-1, -1)
    )
    yoy_change = F.col("nombre_questions") - F.col("previous_count")
    growing_tags = (
        count_tags_by_year(questions)
        .join(
            tracked_languages.withColumnRenamed("langage", "tag_name"),
            "tag_name",
            "left_anti",
        )
        .withColumns(
            {
                "previous_count": F.coalesce(previous_year_count, F.lit(0)),
                "first_seen": F.min("first_seen").over(tag_window),
            }
        )
        .filter((F.col("annee") > HISTORY_START.year) & (yoy_change > 0))
    )
    return top_per_group(
        growing_tags, ["annee"], [yoy_change.desc(), "tag_name"], top_n
    ).select(
        "annee", "place", "tag_name", "nombre_questions", "previous_count", "first_seen"
    )


def emerging_untracked_tags(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find each year's twenty fastest-growing untracked tags, as candidates for tracking."""
    return rank_emerging_tags(
        read_questions(spark, data_dir, work_dir), read_tracked(spark, data_dir)
    )


def _extend_tag_sets(candidates: DataFrame) -> DataFrame:
    """Extend each ``tag_set`` by each tag in ``later``, keeping the remaining suffix as ``later``."""
    return candidates.select(
        "*", F.posexplode("later").alias("position", "tag")
    ).select(
        F.concat_ws(SEPARATOR, "tag_set", "tag").alias("tag_set"),
        F.slice("later", F.col("position") + 2, F.size("later")).alias("later"),
        "count",
    )


def find_frequent_stacks(
    questions: DataFrame,
    min_questions: int = MIN_COOCCURRENCES,
    support_divisor: int = STACK_SUPPORT_DIVISOR,
) -> DataFrame:
    """Mine frequent itemsets of two or more tags.

    An itemset needs at least ``min_questions`` questions and ``1 / support_divisor`` support.
    Identical tag lists are aggregated into one weighted row. Each pass extends the itemsets by one
    tag, in sorted order, and prunes infrequent ones: no itemset is more frequent than its prefix.
    """
    tag_lists, total_questions = materialize_and_measure(
        questions.groupBy(F.sort_array(tag_set(F.col("tags"))).alias("later")).count(),
        F.sum("count"),
    )
    count = F.col("nombre_questions")
    is_frequent = (count >= min_questions) & (
        count * support_divisor >= total_questions
    )

    candidates = tag_lists.withColumn("tag_set", F.lit(None).cast("string"))
    itemsets_by_size, frequent_count = [], True
    while frequent_count:
        candidates = _extend_tag_sets(candidates)
        candidate_counts = candidates.groupBy("tag_set").agg(
            F.sum("count").alias("nombre_questions")
        )
        frequent_sets, frequent_count = materialize_and_measure(
            candidate_counts.filter(is_frequent)
        )
        itemsets_by_size.append(
            frequent_sets.withColumn("set_size", F.lit(len(itemsets_by_size) + 1))
        )
        candidates = candidates.join(frequent_sets, "tag_set", "left_semi")
    return (
        reduce(DataFrame.unionByName, itemsets_by_size)
        .filter(F.col("set_size") > 1)
        .select(
            "tag_set", "set_size", count, (count / total_questions).alias("support")
        )
    )


def frequent_tag_stacks(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find technology stacks: sets of two or more tags that frequently co-occur."""
    return find_frequent_stacks(read_questions(spark, data_dir, work_dir))
