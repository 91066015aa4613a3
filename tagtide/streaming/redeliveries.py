"""Deduplicate the queue's at-least-once deliveries so each message is written exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tagtide.operators.lookup import anti_join
from tagtide.sources.batch_log import write_log_entry, read_earlier_batches
from tagtide.sources.inputs import FILES_PER_BATCH, stream_input
from tagtide.sources.parquet import read_if_present
from tagtide.sources.schemas import MESSAGE_SCHEMA
from tagtide.sources.workspace import new_work_dir
from tagtide.streaming.runner import run_available_now, build_foreach_batch_sink


def build_deduplicating_sink(messages: DataFrame, job_dir: str) -> DataStreamWriter:
    """Build a sink that appends each message to ``<job_dir>/messages`` once, in any arrival order.

    Redeliveries keep the original publish time, so each batch is checked only against the ids
    already written for the days it contains. Ids from other days are not loaded. The executors
    keep no state, and previously written payloads are never read.
    """
    path = f"{job_dir}/messages"

    def append_new_messages(batch_df: DataFrame, batch_id: int) -> None:
        existing = read_earlier_batches(
            batch_df.select("jour").distinct(), path, batch_id, batch_df.schema
        )
        new_messages = anti_join(batch_df.distinct(), existing, ["message_id"])
        write_log_entry(new_messages, path, batch_id, "jour", "publish_time")

    dated = messages.withColumn("jour", F.to_date("publish_time"))
    return build_foreach_batch_sink(dated, append_new_messages, f"{job_dir}/checkpoint")


def stream_drop_redeliveries(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Deduplicate queue messages with bounded state and return a summary row per message.

    Payloads are neither parsed nor modified; the result includes each payload's size and MD5.
    """
    work_dir = work_dir or new_work_dir(spark)
    job_dir = f"{work_dir}/without_redeliveries"
    messages = stream_input(spark, data_dir, "question_messages", files_per_batch)
    run_available_now(spark, build_deduplicating_sink(messages, job_dir))
    return read_if_present(spark, f"{job_dir}/messages", MESSAGE_SCHEMA).select(
        "message_id",
        "publish_time",
        F.octet_length("payload").alias("payload_bytes"),
        F.md5("payload").alias("payload_md5"),
    )
