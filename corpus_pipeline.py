"""Pipeline that turns raw documents into packed training sequences.

The stages filter toxic documents, remove near duplicates, redact secrets and pack the remaining
text. Each stage's output is written to the cluster's shared storage before the next stage reads
it, so losing an executor only reruns tasks of the current stage. A stage's temporary tables are
deleted when it finishes.

Each stage takes the session, the previous stage's documents and the input table directory. All but
the last preserve their input columns, whatever any extra columns are named. Every stage processes
text of any length without truncation, treats null text as empty, and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.llm import packing, queries, secret_scan, simhash, toxicity
from tagtide.llm.tasks import unique_column_name
from tagtide.operators.parallelism import repartition_small_scan
from tagtide.sources.workspace import disposable_scratch, new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows at or above their language's toxicity threshold. Duplicates get the same result."""
    return toxicity.drop_toxic(
        repartition_small_scan(docs), queries.training_labels(spark, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, with the lowest id. Texts without words form one cluster."""
    return simhash.drop_near_duplicates(
        repartition_small_scan(docs), shingle_words=3, max_distance=3
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars`` for the redacted rows only."""
    original_col = unique_column_name(docs, "original")
    redacted = secret_scan.redact_secrets(
        repartition_small_scan(docs).withColumn(original_col, F.col("text"))
    )
    new_length = F.when(F.col("text") != F.col(original_col), F.length("text"))
    return redacted.withColumn("n_chars", F.coalesce(new_length, "n_chars")).drop(
        original_col
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 1024-token sequence."""
    return packing.pack_documents(repartition_small_scan(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed chunks."""
    docs = queries.read_table(spark, sf_dir, "documents")
    work_dir = new_work_dir(spark)
    for name, stage in STAGES:
        with disposable_scratch(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs
