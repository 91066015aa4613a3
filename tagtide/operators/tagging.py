"""Extract tags, tracked languages and tag co-occurrences from questions."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.functions.tags import tag_pieces, tag_set
from tagtide.operators.graph import with_node_attributes
from tagtide.operators.lookup import (
    MAX_INLINE_VALUES,
    keep_listed,
    lookup,
    collect_if_small,
)
from tagtide.sources.workspace import materialize


def count_mentions(
    questions: DataFrame, tracked: DataFrame, *group_cols: Column | str
) -> DataFrame:
    """Count the tag tokens that match a tracked language, per ``group_cols`` and ``langage``.

    Aggregating before the join avoids skew on popular languages. When the tracked list is small
    enough to broadcast, Spark automatically pushes the join below the aggregation.
    """
    return (
        questions.withColumn("langage", F.explode(tag_pieces("tags")))
        .groupBy(*group_cols, "langage")
        .agg(F.count("*").alias("nombre_questions"))
        .join(tracked, "langage", "left_semi")
    )


def explode_languages(questions: DataFrame, tracked: DataFrame) -> DataFrame:
    """Return one row per question and distinct tracked ``langage`` among its tag tokens."""
    tokens = F.explode(F.array_distinct(tag_pieces("tags")))
    return keep_listed(questions.withColumn("langage", tokens), tracked)


def with_languages(
    questions: DataFrame, tracked: DataFrame, max_inline: int = MAX_INLINE_VALUES
) -> DataFrame:
    """Add ``languages``, a possibly empty array of the distinct tracked names in the tag tokens.

    A short tracked list is inlined as an array filter, which avoids a shuffle. A longer list is
    joined to the distinct tag strings.
    """
    tracked_names = collect_if_small(tracked, max_inline)
    if tracked_names is not None:
        matches = F.filter(tag_pieces("tags"), lambda token: token.isin(tracked_names))
        enriched = questions.withColumn("languages", F.array_distinct(matches))
    else:
        languages_by_tags = (
            questions.select("tags", F.explode(tag_pieces("tags")).alias("langage"))
            .distinct()
            .join(tracked, "langage", "left_semi")
            .groupBy("tags")
            .agg(F.collect_list("langage").alias("languages"))
        )
        enriched = lookup(questions, languages_by_tags, "tags", questions.columns[0])
    empty_array = F.array().cast("array<string>")
    return enriched.select(
        *questions.columns, F.coalesce("languages", empty_array).alias("languages")
    )


def explode_tags(questions: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per question and distinct tag, with ``columns`` and ``tag_name``."""
    return questions.select(
        *columns, F.explode(tag_set(F.col("tags"))).alias("tag_name")
    )


def count_tags_by_year(questions: DataFrame) -> DataFrame:
    """Compute ``nombre_questions`` and the ``first_seen`` date per ``tag_name`` and ``annee``."""
    return (
        explode_tags(questions, F.to_date("creation_date").alias("jour"))
        .groupBy("tag_name", F.year("jour").alias("annee"))
        .agg(F.count("*").alias("nombre_questions"), F.min("jour").alias("first_seen"))
    )


class TagCounts:
    """Question counts per tag and per tag pair, computed in one pass over the questions.

    Pairs are generated from each question's few tags and partially aggregated before the shuffle.
    There is no self-join on questions, so a hot tag adds no extra work. Pairing a tag with itself
    gives its total count.
    """

    def __init__(self, questions: DataFrame) -> None:
        self._counts = materialize(
            questions.select(tag_set(F.col("tags")).alias("tags"))
            .select("tags", F.explode("tags").alias("tag_a"))
            .select("tag_a", F.explode("tags").alias("tag_b"))
            .filter("tag_a <= tag_b")
            .groupBy("tag_a", "tag_b")
            .agg(F.count("*").alias("together"))
        )

    def pairs(self) -> DataFrame:
        """Return the pairs where ``tag_a < tag_b``, with their co-occurrence count ``together``."""
        return self._counts.filter("tag_a < tag_b")

    @cached_property
    def tags(self) -> DataFrame:
        """``nombre_questions`` per ``tag_name``, materialized to give joins size statistics."""
        self_pairs = self._counts.filter("tag_a = tag_b")
        return materialize(
            self_pairs.select("tag_a", "together").toDF("tag_name", "nombre_questions")
        )

    def pairs_with_totals(self) -> DataFrame:
        """Return ``pairs`` with each tag's total question count, as ``count_a`` and ``count_b``."""
        edges = self.pairs().toDF("source", "target", "together")
        return (
            with_node_attributes(
                edges, self.tags.toDF("node", "count"), self.tags.count()
            )
            .select("source", "target", "together", "source_count", "target_count")
            .toDF("tag_a", "tag_b", "together", "count_a", "count_b")
        )
