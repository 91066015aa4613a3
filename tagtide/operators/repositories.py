"""Count pushes per repository from code hosting events, and join them to repository languages.

Pushes are aggregated per repository first. This reduces even a bot's repository to one row per
period, so the join with the language lists has no hot key.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.functions.times import month_start

NameNormalizer = Callable[[Column], Column]


def filter_push_events(events: DataFrame) -> DataFrame:
    """Return the push events with a non-null repository name, without deduplicating."""
    return events.filter(
        (F.col("event_type") == "PushEvent") & F.col("repo_name").isNotNull()
    )


def deduplicate_pushes(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Return distinct pushes with their ``mois``, ``repo_name`` and any ``extra_cols``."""
    month = month_start("created_at").alias("mois")
    return (
        filter_push_events(events)
        .select("event_id", month, "repo_name", *extra_cols)
        .distinct()
    )


def count_pushes_per_repository(events: DataFrame) -> DataFrame:
    """Count distinct pushes per ``mois`` and ``repo_name``, as ``nb_push``."""
    return (
        deduplicate_pushes(events)
        .groupBy("mois", "repo_name")
        .agg(F.count("*").alias("nb_push"))
    )


def join_repository_languages(
    repo_stats: DataFrame, repositories: DataFrame, normalize: NameNormalizer = F.lower
) -> DataFrame:
    """Explode each row into one row per distinct ``langage`` of its repository."""
    names = F.array_distinct(
        F.array_compact(F.transform("languages.lang_name", normalize))
    )
    repo_languages = repositories.select("repo_name", names.alias("names"))
    return (
        repo_stats.join(repo_languages, "repo_name")
        .withColumn("langage", F.explode("names"))
        .drop("names")
    )
