"""Drain a stream of question messages into the store."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.session import run_concurrently
from tagtide.sources import files
from tagtide.sources.inputs import FILES_PER_BATCH, stream_json_input
from tagtide.sources.parquet import read_parquet, write_parquet
from tagtide.sources.quarantine import quarantine
from tagtide.sources.question_json import (
    decode_messages,
    is_valid,
    get_rejected_messages,
)
from tagtide.sources.schemas import QUEUE_ORDER
from tagtide.sources.store import QUEUE, QuestionStore, open_store
from tagtide.sources.workspace import new_work_dir
from tagtide.streaming.runner import run_available_now, build_foreach_batch_sink

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DrainReport:
    """Message counts for a single drain run."""

    consumed: int = 0
    inserted: int = 0
    rejected: int = 0

    @property
    def ignored(self) -> int:
        """Number of messages skipped as invalid, duplicate or already stored."""
        return self.consumed - self.inserted


def drain_to_store(
    messages: DataFrame,
    order_cols: Sequence[str],
    store: QuestionStore,
    job_dir: str,
    origin: str = QUEUE,
) -> DrainReport:
    """Insert the first valid record for each new question into the store.

    ``order_cols`` both orders and identifies messages. Each batch is decoded and staged in
    ``<job_dir>/inbox`` before it is acknowledged. Once the stream is drained, all batches without
    a marker in ``<job_dir>/stored`` are loaded together. This makes the result independent of
    arrival order and needs one store lookup per run rather than one per batch.
    """
    spark = messages.sparkSession
    decoded = decode_messages(messages)
    inbox_dir = f"{job_dir}/inbox"
    marker_dir = f"{job_dir}/stored"

    def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_parquet(batch_df, f"{inbox_dir}/{batch_id}", mode="overwrite")

    run_available_now(
        spark, build_foreach_batch_sink(decoded, stage_batch, f"{job_dir}/checkpoint")
    )

    pending = sorted(
        set(files.list_names(spark, inbox_dir))
        - set(files.list_names(spark, marker_dir))
    )
    report = DrainReport()
    if pending:
        staged = read_parquet(
            spark, [f"{inbox_dir}/{batch}" for batch in pending], decoded.schema
        )
        report = _store_messages(staged, order_cols, store, origin, job_dir)
    for batch in pending:
        files.touch(spark, f"{marker_dir}/{batch}")
    log.info("%d inserted and %d ignored: %s", report.inserted, report.ignored, report)
    return report


def _store_messages(
    decoded: DataFrame,
    order_cols: Sequence[str],
    store: QuestionStore,
    origin: str,
    job_dir: str,
) -> DrainReport:
    (consumed, rejected), inserted, _ = run_concurrently(
        decoded.sparkSession,
        decoded.select(F.count("*"), F.count_if(~is_valid())).first,
        lambda: store.insert_first_copies(
            decoded.filter(is_valid()), order_cols, origin
        ),
        lambda: quarantine(
            get_rejected_messages(decoded, order_cols),
            f"{job_dir}/quarantine",
            order_cols,
        ),
    )
    return DrainReport(consumed, inserted, rejected)


def queue_drain_to_store(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Drain the queue into the store, deduplicating by question, and return the store's rows.

    Keeps the valid message with the earliest ``publish_time``, breaking ties by ``message_id``.
    Invalid messages are quarantined. The ``inserted`` column flags the rows that were added.
    """
    work_dir = work_dir or new_work_dir(spark)
    store = open_store(spark, data_dir, work_dir)
    messages = stream_json_input(spark, data_dir, "question_messages", files_per_batch)
    drain_to_store(messages, QUEUE_ORDER, store, f"{work_dir}/queue_drain")
    return store.read_with_inserted_flag()
