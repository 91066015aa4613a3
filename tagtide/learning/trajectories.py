"""Cluster tags by their yearly popularity trajectories."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.operators.series import scalar_aggregate
from tagtide.operators.tagging import count_tags_by_year
from tagtide.settings import RANDOM_SEED
from tagtide.sources.parquet import empty_table
from tagtide.sources.questions import read_questions
from tagtide.sources.workspace import materialize, materialize_and_measure

CLUSTERS = 6
MIN_QUESTIONS = 10
MAX_ITERATIONS = 20
CLUSTERED_TAG_SCHEMA = (
    "tag_name string, nombre_questions bigint, cluster_no int, distance double"
)


def build_yearly_profiles(
    questions: DataFrame, min_questions: int = MIN_QUESTIONS
) -> DataFrame:
    """Build each tag's ``profile``: the fraction of its questions in each year with tag data."""
    yearly = materialize(count_tags_by_year(questions))
    counts_by_year = F.map_from_entries(
        F.collect_list(F.struct("annee", "nombre_questions"))
    )
    total = F.col("nombre_questions")
    profile = F.transform(
        "years", lambda year: F.zeroifnull(F.col("by_year")[year]) / total
    )
    return (
        yearly.groupBy("tag_name")
        .agg(
            F.sum("nombre_questions").alias("nombre_questions"),
            counts_by_year.alias("by_year"),
        )
        .filter(total >= min_questions)
        .withColumn(
            "years", scalar_aggregate(yearly, F.sort_array(F.collect_set("annee")))
        )
        .select("tag_name", total, profile.alias("profile"))
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = CLUSTERS) -> DataFrame:
    """Cluster profiles with k-means and compute each one's ``distance`` to its centroid."""
    profiles, tag_count = materialize_and_measure(
        profiles.withColumn("features", array_to_vector("profile"))
    )
    if not tag_count:
        return empty_table(profiles.sparkSession, CLUSTERED_TAG_SCHEMA)
    kmeans = KMeans(
        k=num_clusters,
        seed=RANDOM_SEED,
        maxIter=MAX_ITERATIONS,
        predictionCol="cluster_no",
    )
    assignments = kmeans.fit(profiles).transform(profiles)
    # Recompute the centroids, since the model's centers come from the second-to-last assignment.
    centroids = materialize(
        assignments.groupBy("cluster_no").agg(
            vector_to_array(Summarizer.mean(F.col("features"))).alias("centre")
        )
    )
    squared_diffs = F.zip_with(
        "profile", "centre", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return assignments.join(centroids, "cluster_no").select(
        "tag_name", "nombre_questions", "cluster_no", distance.alias("distance")
    )


def tag_trajectory_clusters(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Group tags with at least ten questions into six clusters by popularity trajectory."""
    return cluster_profiles(
        build_yearly_profiles(read_questions(spark, data_dir, work_dir))
    )
