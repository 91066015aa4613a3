"""Code pushes per language, from the code host's event archive and its language lists."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.times import month_start
from tagtide.operators.repositories import (
    NameNormalizer,
    deduplicate_pushes,
    join_repository_languages,
    count_pushes_per_repository,
)
from tagtide.operators.sketches import SKETCH_BITS, raise_sort_fallback_threshold
from tagtide.sources.inputs import read_input
from tagtide.sources.versioned_table import VersionedTable
from tagtide.sources.warehouse import save_table
from tagtide.sources.workspace import materialize, new_work_dir

EXTENDED_ACTIVITY_SCHEMA = "mois date, langage string, nb_push bigint, origin string"


def count_pushes(
    events: DataFrame,
    repositories: DataFrame,
    spelling: NameNormalizer = lambda name: name,
) -> DataFrame:
    """Return ``nb_push`` per ``mois`` and ``langage``.

    A push counts once for each of its repository's languages.
    """
    return (
        join_repository_languages(
            count_pushes_per_repository(events), repositories, spelling
        )
        .groupBy("mois", "langage")
        .agg(F.sum("nb_push").alias("nb_push"))
    )


def _read_archive(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "repo_events"), read_input(
        spark, data_dir, "repo_languages"
    )


def push_volume_by_month(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build the table of monthly pushes per language, using the code host's language names."""
    pushes = count_pushes(*_read_archive(spark, data_dir))
    return save_table(pushes, work_dir, "push_volume_by_month")


def clean_name(name: Column) -> Column:
    """Lower-case and trim a language name."""
    return F.trim(F.lower(name))


def clean_push_activity(push_activity: DataFrame) -> DataFrame:
    """Drop nulls and duplicates from the manual push table, then sum by month and language."""
    return (
        push_activity.dropna()
        .distinct()
        .groupBy(
            month_start("mois").alias("mois"),
            clean_name(F.col("langage")).alias("langage"),
        )
        .agg(F.sum("nb_push").alias("nb_push"))
    )


def push_activity_extend(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Clean the manual push table, then upsert the monthly counts from the event archive.

    When both have a month and language, the archive count takes precedence, even after that month
    has expired from the archive. ``origin`` records each row's source.
    """
    path = f"{work_dir or new_work_dir(spark)}/push_activity"
    key_columns = ["mois", "langage"]
    table = VersionedTable(spark, path, EXTENDED_ACTIVITY_SCHEMA)
    archived = table.read().filter(F.col("origin") == "archive")
    manual = clean_push_activity(read_input(spark, data_dir, "push_activity"))
    manual_only = manual.join(archived, key_columns, "left_anti").withColumn(
        "origin", F.lit("manual")
    )
    table.rewrite(manual_only.unionByName(archived))
    updates = materialize(
        count_pushes(*_read_archive(spark, data_dir), spelling=clean_name)
    )
    return table.upsert(updates.withColumn("origin", F.lit("archive")), key_columns)


def weight_pushes_by_size(events: DataFrame, repositories: DataFrame) -> DataFrame:
    """Return ``weighted_pushes`` and ``repo_count`` per month and lower-cased language."""
    valid = F.filter(
        "languages", lambda lang: lang.lang_name.isNotNull() & (lang.byte_count > 0)
    )
    total_bytes = F.aggregate(
        "languages.byte_count", F.lit(0.0), lambda acc, size: acc + size
    )
    repo_sizes = repositories.withColumn("languages", valid).withColumn(
        "all_bytes", total_bytes
    )
    weighted_pushes = F.col("nb_push") * (F.col("byte_count") / F.col("all_bytes"))
    return (
        count_pushes_per_repository(events)
        .join(repo_sizes, "repo_name")
        .select("mois", "repo_name", "nb_push", "all_bytes", F.inline("languages"))
        .groupBy("mois", F.lower("lang_name").alias("langage"))
        .agg(
            F.sum(weighted_pushes).alias("weighted_pushes"),
            F.count_distinct("repo_name").alias("repo_count"),
        )
    )


def push_volume_byte_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight pushes by each language's share of repository bytes, so minor files count less."""
    return weight_pushes_by_size(*_read_archive(spark, data_dir))


def measure_concentration(events: DataFrame, repositories: DataFrame) -> DataFrame:
    """Compute the top repository's share and median pushes per repository, by month and language.

    The exact median comes from a histogram of pushes per repository. N pushes yield fewer than
    sqrt(2N) distinct counts, so the histogram stays small regardless of the number of repositories.
    """
    histogram = (
        join_repository_languages(count_pushes_per_repository(events), repositories)
        .groupBy("mois", "langage", F.col("nb_push").alias("pushes"))
        .agg(F.count("*").alias("repositories"), F.min("repo_name").alias("first_name"))
    )
    total_pushes = F.sum(F.col("pushes") * F.col("repositories"))
    return histogram.groupBy("mois", "langage").agg(
        total_pushes.alias("nb_push"),
        F.sum("repositories").alias("repo_count"),
        F.max_by("first_name", "pushes").alias("top_repo"),
        (F.max("pushes") / total_pushes).alias("top_share"),
        F.percentile("pushes", 0.5, F.col("repositories")).alias("median_pushes"),
    )


def push_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect months in which one repository, such as a bot's, dominates a language's pushes."""
    return measure_concentration(*_read_archive(spark, data_dir))


def estimate_distinct_pushers(events: DataFrame, repositories: DataFrame) -> DataFrame:
    """Return exact ``nb_push`` and approximate distinct ``pushers`` per month and language."""
    actor_sketch = F.hll_sketch_agg("actor_id", SKETCH_BITS)
    per_repository = (
        deduplicate_pushes(events, "actor_id")
        .groupBy("mois", "repo_name")
        .agg(F.count("*").alias("nb_push"), actor_sketch.alias("actors"))
    )
    return (
        join_repository_languages(per_repository, repositories)
        .groupBy("mois", "langage")
        .agg(
            F.sum("nb_push").alias("nb_push"),
            F.hll_sketch_estimate(F.hll_union_agg("actors")).alias("pushers"),
        )
    )


def approx_distinct_pushers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct pushers per language and month, a metric less sensitive to bots."""
    with raise_sort_fallback_threshold(spark):
        return materialize(estimate_distinct_pushers(*_read_archive(spark, data_dir)))
