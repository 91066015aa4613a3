"""Audits of queue messages: rejects and ingestion counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.sources.inputs import read_json_input
from tagtide.sources.quarantine import quarantine
from tagtide.sources.question_json import (
    decode_messages,
    is_valid,
    get_rejected_messages,
)
from tagtide.sources.schemas import QUEUE_ORDER
from tagtide.sources.store import QUEUE, open_store
from tagtide.sources.workspace import new_work_dir


def message_rejects(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid queue messages and list each with its rejection reason."""
    decoded = decode_messages(read_json_input(spark, data_dir, "question_messages"))
    path = f"{work_dir or new_work_dir(spark)}/quarantine/messages"
    rejects = quarantine(
        get_rejected_messages(decoded, QUEUE_ORDER), path, QUEUE_ORDER
    ).read()
    payload_bytes = F.octet_length("payload").alias("payload_bytes")
    return rejects.select(
        "message_id", "publish_time", "reason", "bad_field", payload_bytes
    )


def count_outcomes(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the outcomes of loading ``messages`` into ``stored``, per publish date."""
    # Invalid rows are grouped under a null id. After aggregation, (id, day) is unique.
    valid_id = F.when(is_valid(), F.col("id"))
    deliveries = (
        decode_messages(messages)
        .select(valid_id.alias("id"), F.to_date("publish_time").alias("jour"))
        .groupBy("id", "jour")
        .count()
        .withColumn(
            "is_first_day",
            F.col("jour") == F.min("jour").over(Window.partitionBy("id")),
        )
        .join(stored.select("id", F.lit(True).alias("is_stored")), "id", "left")
    )
    is_rejected = F.col("id").isNull()
    is_stored = F.col("is_stored").isNotNull()
    row_count = F.col("count")
    return (
        deliveries.groupBy("jour")
        .agg(
            F.sum(row_count).alias("attempted"),
            F.sum(F.when(is_rejected, row_count).otherwise(0)).alias("rejected"),
            F.count_if(~is_rejected & ~is_stored & F.col("is_first_day")).alias(
                "inserted"
            ),
            F.sum(F.when(is_stored, row_count).otherwise(0)).alias("already_stored"),
        )
        .withColumn(
            "repeats", F.expr("attempted - rejected - inserted - already_stored")
        )
    )


def ingest_counters(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count daily deliveries by outcome: rejected, inserted, already stored or duplicate.

    Questions ingested from the queue don't count as already stored, so the counts are the same
    before and after the queue is drained.
    """
    messages = read_json_input(spark, data_dir, "question_messages")
    stored = open_store(
        spark, data_dir, work_dir or new_work_dir(spark)
    ).read_with_origin()
    return count_outcomes(messages, stored.filter(~F.col("origin").eqNullSafe(QUEUE)))
