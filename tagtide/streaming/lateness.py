"""Daily question volume, finalized after a one-day grace period, with late-arrival counts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tagtide.functions.times import FIRST_EPOCH_SECOND, to_epoch_seconds
from tagtide.sources.batch_log import read_batch, write_batch
from tagtide.sources.inputs import FILES_PER_BATCH, stream_files, stream_json_input
from tagtide.sources.journal import Journal
from tagtide.sources.parquet import read_if_present
from tagtide.sources.question_json import with_message_fields
from tagtide.sources.workspace import new_work_dir
from tagtide.streaming.runner import (
    run_available_now,
    build_foreach_batch_sink,
    build_parquet_sink,
)

GRACE_DAYS = 1
DATED_QUESTION_SCHEMA = "jour date, question_id bigint"
ALL_FILES = 2**31 - 1
EVENT_TIME_OFFSET_SECONDS = 24 * 60 * 60 - FIRST_EPOCH_SECOND


def _deadline() -> Column:
    return F.date_add("jour", 1 + GRACE_DAYS)


def _shifted_event_time(day: Column) -> Column:
    """Convert the start of a UTC day to a shifted timestamp suitable for watermarking.

    The initial watermark is the Unix epoch and drops rows at or before it, so timestamps are
    shifted to put year 1 after the epoch. Only their ordering and differences are meaningful.
    """
    return F.timestamp_seconds(
        to_epoch_seconds(day.cast("timestamp_ntz")) + EVENT_TIME_OFFSET_SECONDS
    )


def stage_messages(messages: DataFrame, job_dir: str) -> DataFrame:
    """Parse new messages into ``<job_dir>/inbox`` in bounded batches and stream that directory.

    Each row keeps ``question_id`` and ``jour``; only late messages keep their payload. Files
    arrive out of order and the watermark only advances between batches, so each run's narrow rows
    are streamed as a single batch. ``queued_on`` is the later of the publish date and the
    high-water mark from previous runs, so no message ever falls behind the watermark.
    """
    spark = messages.sparkSession
    path = f"{job_dir}/inbox"
    journal = Journal(spark, f"{job_dir}/clock")
    high_water_mark = F.lit(journal.latest().get("day") or "0001-01-01").cast("date")
    day = F.when(F.col("question_id").isNotNull(), F.to_date("creation_date"))
    parsed = (
        with_message_fields(messages, "question_id", "creation_date")
        .withColumns(
            {
                "jour": day,
                "queued_on": F.greatest(F.to_date("publish_time"), high_water_mark),
            }
        )
        .withColumn(
            "payload", F.when(F.col("queued_on") >= _deadline(), F.col("payload"))
        )
        .drop("creation_date")
    )
    run_available_now(
        spark, build_parquet_sink(parsed, path, f"{job_dir}/checkpoint/inbox")
    )
    recent = read_if_present(spark, path, parsed.schema).filter(
        F.col("queued_on") >= high_water_mark
    )
    journal.append({"day": recent.select(F.max("queued_on").cast("string")).first()[0]})
    return stream_files(spark, path, parsed.schema.toDDL(), ALL_FILES)


def build_closed_days_sink(staged: DataFrame, job_dir: str) -> DataStreamWriter:
    """Build a sink that appends each day's count to ``<job_dir>/days`` after its deadline.

    The state store holds the question ids of open days, keyed by their ``due`` time. Spark uses
    the minimum of the two watermarks, and the queue-time watermark never exceeds the other. Each
    day is therefore emitted and evicted from state exactly when queue time reaches its
    deadline.
    """
    queue_time = _shifted_event_time(F.col("queued_on"))
    on_time = (
        staged.withColumn(
            "due", F.greatest(_shifted_event_time(_deadline()), queue_time)
        )
        .withWatermark("due", "0 seconds")
        .filter(F.col("due") > queue_time)
        .select("due", "jour", "question_id")
    )
    # This branch only advances the watermark. The filter drops all rows, but Spark can't infer that.
    heartbeat = (
        staged.select(queue_time.alias("due"))
        .withWatermark("due", "0 seconds")
        .filter("due IS NULL")
    )
    closed = (
        on_time.unionByName(heartbeat, allowMissingColumns=True)
        .groupBy("due", "jour", "question_id")
        .count()
        .select("jour", "question_id")
    )

    def append_daily_counts(questions: DataFrame, batch_id: int) -> None:
        path = f"{job_dir}/counted"
        if write_batch(questions, path, batch_id, measure=F.count("*")):
            counted = read_batch(
                staged.sparkSession, path, batch_id, DATED_QUESTION_SCHEMA
            )
            daily_counts = counted.groupBy("jour").agg(F.count("*").alias("on_time"))
            write_batch(daily_counts, f"{job_dir}/days", batch_id)

    return build_foreach_batch_sink(
        closed, append_daily_counts, f"{job_dir}/checkpoint/days"
    )


def build_late_messages_sink(staged: DataFrame, job_dir: str) -> DataStreamWriter:
    """Build a sink that appends messages that missed their day's deadline to ``<job_dir>/late``."""
    late = staged.filter(F.col("queued_on") >= _deadline())
    return build_parquet_sink(late, f"{job_dir}/late", f"{job_dir}/checkpoint/late")


def read_closed_days(spark: SparkSession, job_dir: str) -> DataFrame:
    """Return each closed day's counts of questions that arrived ``on_time`` or only ``late``."""
    counted = read_if_present(spark, f"{job_dir}/counted", DATED_QUESTION_SCHEMA)
    late_counts = (
        read_if_present(spark, f"{job_dir}/late", DATED_QUESTION_SCHEMA)
        .distinct()
        .join(counted, ["jour", "question_id"], "left_anti")
        .groupBy("jour")
        .agg(F.count("*").alias("late"))
    )
    on_time_counts = read_if_present(
        spark, f"{job_dir}/days", "jour date, on_time bigint"
    )
    return on_time_counts.join(late_counts, "jour", "full_outer").fillna(0)


def stream_daily_volume_lateness(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Emit each day's question volume once, after a one-day grace period, and count late arrivals.

    Days whose deadline the queue hasn't reached yet stay open and aren't returned.
    """
    work_dir = work_dir or new_work_dir(spark)
    job_dir = f"{work_dir}/daily_volume"
    messages = stream_json_input(spark, data_dir, "question_messages", files_per_batch)
    staged = stage_messages(messages, job_dir)
    run_available_now(
        spark,
        build_closed_days_sink(staged, job_dir),
        build_late_messages_sink(staged, job_dir),
    )
    return read_closed_days(spark, job_dir)
