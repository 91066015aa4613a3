"""Jobs that rewrite the question store. The previous version stays readable during a rewrite."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.tags import split_nonempty_tags, normalize_tags, tag_form
from tagtide.operators.dedup import keep_last
from tagtide.sources.inputs import read_json_input
from tagtide.sources.quarantine import quarantine
from tagtide.sources.question_json import (
    decode_messages,
    is_valid,
    get_rejected_messages,
)
from tagtide.sources.schemas import QUESTION_COLUMNS, QUEUE_ORDER
from tagtide.sources.store import QUEUE, open_store
from tagtide.sources.workspace import materialize, new_work_dir

EDITABLE_COLUMNS = ("title", "tags", "score", "answer_count")


def normalize_stored_tags(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Normalize brace-encoded tags in the store to ``a|b`` so that language counts include them.

    ``tag_form`` records each row's original encoding.
    """
    store = open_store(spark, data_dir, work_dir or new_work_dir(spark))
    tags = F.col("tags")
    column_updates = {"tags": normalize_tags(tags), "tag_form": tag_form(tags)}
    normalized = store.rewrite(store.read_with_origin().withColumns(column_updates))
    tag_count = F.coalesce(F.array_size(split_nonempty_tags(tags)), F.lit(0))
    return normalized.select("id", "tags", "tag_form", tag_count.alias("tag_count"))


def merge_updates(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert one update per ``id`` into the stored questions, and label each row's ``outcome``.

    An update overwrites the editable columns, even with nulls, but never a stored creation time.
    """
    has_update = F.col("update").isNotNull()
    column_updates = {
        name: F.when(has_update, F.col(f"update.{name}")).otherwise(F.col(name))
        for name in EDITABLE_COLUMNS
    }
    outcome = (
        F.when(~has_update, "kept")
        .when(F.col("is_stored"), "updated")
        .otherwise("inserted")
    )
    return (
        stored.withColumn("is_stored", F.lit(True))
        .join(
            updates.select("id", F.struct(*QUESTION_COLUMNS).alias("update")),
            "id",
            "full_outer",
        )
        .withColumns(column_updates)
        .withColumn(
            "creation_date", F.coalesce("creation_date", "update.creation_date")
        )
        .select(*stored.columns, outcome.alias("outcome"))
    )


def read_valid_messages(spark: SparkSession, data_dir: str, work_dir: str) -> DataFrame:
    """Decode the queue messages, quarantine the invalid ones and return the rest."""
    decoded = materialize(
        decode_messages(read_json_input(spark, data_dir, "question_messages"))
    )
    rejects = get_rejected_messages(decoded, QUEUE_ORDER)
    quarantine(rejects, f"{work_dir}/quarantine/messages", QUEUE_ORDER)
    return decoded.filter(is_valid()).select(*QUESTION_COLUMNS, *QUEUE_ORDER)


def question_latest_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert each question's latest valid message into the store to keep its values current."""
    work_dir = work_dir or new_work_dir(spark)
    latest = keep_last(
        read_valid_messages(spark, data_dir, work_dir), ["id"], QUEUE_ORDER
    )
    store = open_store(spark, data_dir, work_dir)
    origin = F.when(F.col("outcome") == "inserted", QUEUE).otherwise(F.col("origin"))
    merged = merge_updates(store.read_with_origin(), latest).withColumn(
        "origin", origin
    )
    return store.rewrite(merged).select(*QUESTION_COLUMNS, "outcome")
