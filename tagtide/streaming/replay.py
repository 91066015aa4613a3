"""Republish stored questions in the API's JSON format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.json_values import count_keys
from tagtide.functions.tags import join_tags, split_either_form
from tagtide.functions.times import to_epoch_seconds
from tagtide.operators.parallelism import repartition_small_scan
from tagtide.sources import files
from tagtide.sources.inputs import FILES_PER_BATCH, stream_files, stream_table
from tagtide.sources.parquet import read_if_present
from tagtide.sources.schemas import MESSAGE_SCHEMA
from tagtide.sources.store import QuestionStore, open_store
from tagtide.sources.workspace import new_work_dir
from tagtide.streaming.runner import run_available_now, build_parquet_sink

PUBLISHED_QUESTION_SCHEMA = (
    "question_id bigint, title string, creation_date bigint, tags array<string>, score int, "
    "answer_count int"
)


def stream_store(
    store: QuestionStore, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read the store's current version as a stream, including subsequent inserts."""
    snapshot_path, inserts_path = store.locate()
    files.make_folder(store.spark, inserts_path)
    return stream_table(
        store.spark, snapshot_path, store.schema, files_per_batch
    ).unionByName(
        stream_files(
            store.spark,
            inserts_path,
            store.schema,
            files_per_batch,
            recursiveFileLookup=True,
        )
    )


def to_messages(questions: DataFrame) -> DataFrame:
    """Serialize each question as a queue message, using its creation time as the publish time."""
    question = F.struct(
        F.col("id").alias("question_id"),
        "title",
        to_epoch_seconds(F.col("creation_date")).alias("creation_date"),
        split_either_form(F.col("tags")).alias("tags"),
        "score",
        "answer_count",
    )
    return questions.select(
        F.col("id").alias("message_id"),
        F.col("creation_date").alias("publish_time"),
        F.to_json(question, {"ignoreNullFields": "false"})
        .cast("binary")
        .alias("payload"),
    )


def stream_store_replay(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Replay the store as JSON messages for a new consumer and return the parsed messages.

    Subsequent runs publish only newly inserted questions. After a store rewrite, the replay
    restarts in a new output directory.
    """
    work_dir = work_dir or new_work_dir(spark)
    store = open_store(spark, data_dir, work_dir)
    job_dir = f"{work_dir}/store_replay/{store.version()}"
    messages = to_messages(stream_store(store, files_per_batch))
    run_available_now(
        spark,
        build_parquet_sink(messages, f"{job_dir}/messages", f"{job_dir}/checkpoint"),
    )

    payload_json = F.col("payload").cast("string")
    return (
        repartition_small_scan(
            read_if_present(spark, f"{job_dir}/messages", MESSAGE_SCHEMA)
        )
        .select(
            payload_json,
            F.from_json(payload_json, PUBLISHED_QUESTION_SCHEMA).alias("question"),
        )
        .select(
            "question.question_id",
            "payload",
            "question.title",
            F.col("question.creation_date").alias("creation_epoch"),
            join_tags("question.tags").alias("tag_text"),
            "question.score",
            "question.answer_count",
            count_keys(payload_json).alias("field_count"),
        )
    )
