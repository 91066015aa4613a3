"""Find the terms, such as title words, that are significantly associated with each tag."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.operators.lookup import lookup
from tagtide.sources.workspace import materialize_and_measure

MIN_COOCCURRENCES = 3
# Minimum ratio of a term's frequency within a tag to its overall frequency.
MIN_LIFT = 1.5
# Minimum likelihood-ratio statistic. About 1 in 100,000 pairs reaches this by chance.
MIN_SIGNIFICANCE_SCORE = 20.0


def is_significant_association(observed: Column, expected: Column) -> Column:
    """Return whether an observed count meets both the lift and significance thresholds."""
    g_statistic = 2 * (observed * F.log(observed / expected) - (observed - expected))
    return (observed >= MIN_LIFT * expected) & (g_statistic >= MIN_SIGNIFICANCE_SCORE)


def find_associated_terms(df: DataFrame) -> DataFrame:
    """Return the tag-term pairs that co-occur significantly more often than expected by chance.

    The ``tags`` and ``terms`` arrays must not contain duplicates. Returns ``tag_name``, its row
    count ``tag_rows``, ``term``, the observed (``together``) and ``expected`` co-occurrence
    counts, and ``excess``, their difference as a fraction of the tag's rows. Appending a null to
    both arrays lets a single aggregation also compute the per-tag, per-term and grand totals.
    """
    null_string = F.lit(None).cast("string")
    counts, total_rows = materialize_and_measure(
        df.withColumn("terms", F.array_append("terms", null_string))
        .withColumn("tag_name", F.explode_outer(F.array_append("tags", null_string)))
        .select("tag_name", F.explode("terms").alias("term"))
        .groupBy("tag_name", "term")
        .agg(F.count("*").alias("together"))
        .filter(F.col("together") >= MIN_COOCCURRENCES),
        F.max("together"),
    )
    observed = F.col("together")
    tag_counts = counts.filter(F.col("term").isNull()).select(
        "tag_name", observed.alias("tag_rows")
    )
    term_counts = counts.filter(F.col("tag_name").isNull()).select(
        "term", observed.alias("term_rows")
    )
    expected = F.col("tag_rows") * (F.col("term_rows") / total_rows)
    with_tag_counts = lookup(counts.dropna(), tag_counts, "tag_name", "term")
    return (
        lookup(with_tag_counts, term_counts, "term", "tag_name")
        .filter(is_significant_association(observed, expected))
        .withColumn("excess", (observed - expected) / F.col("tag_rows"))
        .select(
            "tag_name",
            "tag_rows",
            "term",
            "together",
            expected.alias("expected"),
            "excess",
        )
    )
