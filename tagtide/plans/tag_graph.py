"""Tag co-occurrence graph, with edges weighted by the number of questions that have both tags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.tags import tag_set
from tagtide.functions.times import month_start
from tagtide.operators.graph import (
    symmetrize_links,
    connected_components,
    find_roots,
    page_rank,
    with_node_attributes,
)
from tagtide.operators.lookup import lookup
from tagtide.operators.tagging import TagCounts, with_languages
from tagtide.sources.inputs import read_tracked
from tagtide.sources.questions import read_questions
from tagtide.sources.workspace import materialize, materialize_and_measure

PAGE_RANK_ITERATIONS = 20
DAMPING = 0.85
# A strong edge needs a minimum question count and a Jaccard similarity of at least 1 / divisor.
STRONG_EDGE_MIN_QUESTIONS = 2
STRONG_EDGE_SUPPORT_DIVISOR = 20


def _to_edges(pairs: DataFrame) -> DataFrame:
    return pairs.select("tag_a", "tag_b", "together").toDF("source", "target", "weight")


def rank_tags(questions: DataFrame) -> DataFrame:
    """Return each connected tag's degree (``neighbours``) and PageRank (``centrality``)."""
    ranks = page_rank(
        _to_edges(TagCounts(questions).pairs()), PAGE_RANK_ITERATIONS, DAMPING
    )
    return ranks.withColumnsRenamed({"node": "tag_name", "rank": "centrality"})


def tag_centrality(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rank tags by weighted PageRank, as a second measure of a language's importance."""
    return rank_tags(read_questions(spark, data_dir, work_dir))


def group_into_ecosystems(questions: DataFrame) -> DataFrame:
    """Return each tag with the size and most frequent tag of its ecosystem."""
    counts = TagCounts(questions)
    pair_count = F.col("together")
    union_count = F.col("count_a") + F.col("count_b") - pair_count
    strong_pairs = counts.pairs_with_totals().filter(
        (pair_count >= STRONG_EDGE_MIN_QUESTIONS)
        & (pair_count * STRONG_EDGE_SUPPORT_DIVISOR >= union_count)
    )
    components = materialize(connected_components(_to_edges(strong_pairs))).toDF(
        "tag_name", "component"
    )
    top_tag = F.min_by("tag_name", F.struct(-F.col("nombre_questions"), "tag_name"))
    ecosystems = (
        components.join(counts.tags, "tag_name")
        .groupBy("component")
        .agg(top_tag.alias("ecosystem"), F.count("*").alias("ecosystem_size"))
    )
    members = lookup(components, ecosystems, "component", "tag_name")
    return counts.tags.join(members, "tag_name", "left").select(
        "tag_name",
        "nombre_questions",
        F.coalesce("ecosystem", "tag_name").alias("ecosystem"),
        F.coalesce("ecosystem_size", F.lit(1)).alias("ecosystem_size"),
    )


def tag_ecosystems(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Group tags into ecosystems: connected components over strong co-occurrence edges.

    An edge is strong if its tags share at least two questions and have a Jaccard similarity of
    at least 0.05. A tag with no strong edges forms its own ecosystem.
    """
    return group_into_ecosystems(read_questions(spark, data_dir, work_dir))


def resolve_root_tags(questions: DataFrame, tracked_languages: DataFrame) -> DataFrame:
    """Assign each tag a parent and resolve its root, which may be a tracked language.

    The parent is the most frequently co-occurring tag that is a tracked language or has more
    questions. Counts strictly increase until a language ends the path, so there are no cycles.
    """
    counts = TagCounts(questions)
    languages = tracked_languages.select(F.col("langage").alias("tag_name"), "langage")
    tags, tag_count = materialize_and_measure(
        counts.tags.join(languages, "tag_name", "left")
    )
    edges = symmetrize_links(_to_edges(counts.pairs()))
    parents = (
        with_node_attributes(edges, tags.toDF("node", "count", "language"), tag_count)
        .filter("source_language IS NULL")
        .filter("target_language IS NOT NULL OR target_count > source_count")
        .groupBy(F.col("source").alias("node"))
        .agg(F.min_by("target", F.struct(-F.col("weight"), "target")).alias("parent"))
    )
    forest = materialize(
        tags.select(F.col("tag_name").alias("node")).join(parents, "node", "left")
    )
    nodes_with_roots = forest.join(find_roots(forest), "node")
    return (
        lookup(
            nodes_with_roots,
            languages.withColumnRenamed("tag_name", "root"),
            "root",
            "node",
        )
        .select("node", "parent", "root", "hops", "langage")
        .withColumnsRenamed(
            {"node": "tag_name", "parent": "parent_tag", "root": "root_tag"}
        )
    )


def tag_language_attribution(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Map library and topic tags to a language, to attribute questions with no language tag."""
    questions = read_questions(spark, data_dir, work_dir)
    return resolve_root_tags(questions, read_tracked(spark, data_dir))


def attribute_to_languages(
    questions: DataFrame, tracked_languages: DataFrame
) -> DataFrame:
    """Count tagged (``named``) and attributed (``credited``) questions per month and language."""
    tag_languages = (
        resolve_root_tags(questions, tracked_languages)
        .select("tag_name", "langage")
        .dropna()
    )
    labelled = with_languages(questions, tracked_languages).withColumn(
        "mois", month_start("creation_date")
    )
    direct_mentions = labelled.select("mois", F.explode("languages").alias("langage"))
    unmatched_counts = (
        labelled.filter(F.size("languages") == 0)
        .groupBy("mois", "tags")
        .agg(F.count("*").alias("credited"))
        .withColumn("tag_name", F.explode(tag_set(F.col("tags"))))
    )
    attributed_counts = (
        lookup(unmatched_counts, tag_languages, "tag_name", "tags")
        .dropna(subset="langage")
        .drop("tag_name")
        .distinct()
    )
    return (
        direct_mentions.withColumns({"named": F.lit(1), "credited": F.lit(0)})
        .unionByName(attributed_counts.withColumn("named", F.lit(0)).drop("tags"))
        .groupBy("mois", "langage")
        .agg(F.sum("named").alias("named"), F.sum("credited").alias("credited"))
        .withColumn(
            "credited_share", F.col("credited") / (F.col("named") + F.col("credited"))
        )
    )


def attributed_language_by_month(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count monthly questions tagged with a language and those tagged only with its libraries.

    A question without a tracked language is attributed once to each language that its tags map
    to. A growing ``credited_share`` means that direct tag counts understate the language.
    """
    questions = read_questions(spark, data_dir, work_dir)
    return attribute_to_languages(questions, read_tracked(spark, data_dir))
