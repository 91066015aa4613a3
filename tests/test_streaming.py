"""Tests that streaming results are consistent across batch sizes, crashes and restarts."""

import json
import math
import shutil
from datetime import UTC, date, timedelta
from pathlib import Path

import pytest

from tagtide.jobs import JOBS
from tagtide.sources.batch_log import read_earlier_batches
from tagtide.sources.inputs import read_input, stream_input
from tagtide.sources.schemas import QUESTION_SCHEMA
from tagtide.sources.store import open_store
from tagtide.streaming import lateness, live_counts, redeliveries
from tagtide.streaming.delivery_match import stream_fetch_delivery_match
from tagtide.streaming.replay import stream_store_replay
from tagtide.streaming.runner import run_available_now
from tests.support import (
    add_file,
    assert_matches_sql,
    at,
    data_files,
    create_df,
    message_row,
    page_row,
    question_object,
    question_row,
    collect_sorted,
    count_scanned_rows,
    fetch_sql_rows,
)

STREAMED_TABLES = ("question_messages", "daily_pages", "repo_events")


def delete_last_commits(work_dir: str) -> None:
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    for commits_dir in Path(work_dir).rglob("commits"):
        max(commits_dir.glob("[0-9]*"), key=lambda commit: int(commit.name)).unlink()


@pytest.mark.parametrize(
    "job_name",
    [
        "stream_daily_language_counts",
        "stream_trending_tags",
        "stream_questions_vs_pushes",
        "stream_fetch_delivery_match",
        "stream_drop_redeliveries",
    ],
)
def test_restart_with_new_files_does_not_lose_or_duplicate_rows(
    spark, awkward_data, tmp_path, work_dir, job_name
):
    def ignore_second_part_file(directory: str, names: list[str]) -> list[str]:
        return ["part-1.parquet"] if Path(directory).stem in STREAMED_TABLES else []

    data_dir = str(
        shutil.copytree(awkward_data, tmp_path / "data", ignore=ignore_second_part_file)
    )
    JOBS[job_name](spark, data_dir, work_dir)
    delete_last_commits(work_dir)
    shutil.copytree(awkward_data, data_dir, dirs_exist_ok=True)
    result_df = JOBS[job_name](spark, data_dir, work_dir, files_per_batch=1)
    assert_matches_sql(result_df, data_dir, job_name)


def test_question_with_changed_creation_date_counts_once_per_window(
    spark, data_dir, work_dir
):
    for message_id, created_at in enumerate(["2026-05-31 23:00", "2026-06-01 07:00"]):
        message = message_row(message_id, "2026-06-02", question_object(1, created_at))
        add_file(data_dir, "question_messages", [message])
        trending_df = live_counts.stream_trending_tags(spark, data_dir, work_dir)
    window_starts = [at("2026-05-31") + timedelta(hours=6 * n) for n in range(6)]
    assert collect_sorted(trending_df) == [
        (start, 1, "python", 1) for start in window_starts
    ]


def test_redelivery_deduplication_scans_only_matching_day(spark, data_dir, work_dir):
    def process_messages(*messages: tuple):
        add_file(data_dir, "question_messages", messages)
        return redeliveries.stream_drop_redeliveries(spark, data_dir, work_dir)

    recent_message = message_row(1, "2026-06-30", b"a")
    old_message = message_row(2, "2026-06-01", b"b")
    batches = [
        [recent_message, recent_message],
        [old_message, recent_message],
        [old_message],
    ]
    assert [process_messages(*batch).count() for batch in batches] == [1, 2, 2]
    deduped_df = spark.read.parquet(f"{work_dir}/without_redeliveries/messages").drop(
        "month", "batch"
    )
    assert collect_sorted(deduped_df.drop("jour")) == [recent_message, old_message]
    day_df = create_df(spark, [(date(2026, 6, 30),)], "jour date")
    seen_df = read_earlier_batches(
        day_df, f"{work_dir}/without_redeliveries/messages", 3, deduped_df.schema
    )
    assert count_scanned_rows(seen_df) == 1


def test_daily_windows_close_once_across_runs_and_are_evicted_from_state(
    spark, awkward_data, data_dir, work_dir
):
    messages = fetch_sql_rows(
        awkward_data, "SELECT * FROM question_messages ORDER BY publish_time"
    )
    midpoint = len(messages) // 2
    for new_messages in (messages[:midpoint], messages[midpoint:]):
        delete_last_commits(work_dir)
        add_file(data_dir, "question_messages", new_messages[1::2])
        add_file(data_dir, "question_messages", new_messages[::2])
        staged_df = lateness.stage_messages(
            stream_input(spark, data_dir, "question_messages", 1), work_dir
        )
        late_sink = lateness.build_late_messages_sink(staged_df, work_dir)
        closed_days_query, _ = run_available_now(
            spark, lateness.build_closed_days_sink(staged_df, work_dir), late_sink
        )

    result_df = lateness.read_closed_days(spark, work_dir)
    assert_matches_sql(result_df, awkward_data, "stream_daily_volume_lateness")
    expected_state_sql = """
        SELECT DISTINCT question_id, creation_date::DATE FROM messages
        WHERE question_id IS NOT NULL
          AND creation_date::DATE + 2 > (SELECT max(publish_time) FROM messages)
    """
    state_metrics = closed_days_query.lastProgress.stateOperators[0]
    assert state_metrics.numRowsTotal == len(
        fetch_sql_rows(awkward_data, expected_state_sql)
    )


def test_any_message_closes_daily_window_exactly_at_deadline(spark, data_dir, work_dir):
    def process_messages(*messages: tuple) -> list[tuple]:
        add_file(data_dir, "question_messages", messages)
        return collect_sorted(
            lateness.stream_daily_volume_lateness(spark, data_dir, work_dir)
        )

    assert (
        process_messages(
            message_row(1, "2026-06-18 23:59:59.999999", question_object(1))
        )
        == []
    )
    assert process_messages(message_row(2, "2026-06-19", b"")) == [
        (date(2026, 6, 17), 1, 0)
    ]
    late_messages = [
        message_row(2 + n, "2026-06-19", question_object(n)) for n in (1, 2)
    ]
    assert process_messages(*late_messages) == [(date(2026, 6, 17), 1, 1)]
    out_of_order_message = message_row(9, "2026-06-17 12:00", question_object(3))
    assert process_messages(out_of_order_message) == [(date(2026, 6, 17), 1, 2)]


def test_question_is_removed_from_unmatched_output_when_message_arrives(
    spark, data_dir, work_dir
):
    def run_and_collect_unmatched() -> list[tuple]:
        stream_fetch_delivery_match(spark, data_dir, work_dir)
        return collect_sorted(
            spark.read.parquet(f"{work_dir}/delivery_match/unmatched"), "question_id"
        )

    add_file(
        data_dir, "daily_pages", [page_row(1, [question_object(1), question_object(2)])]
    )
    assert run_and_collect_unmatched() == [(1,), (2,)]
    on_time_message = message_row(1, "2026-06-18 01:00", question_object(1))
    late_message = message_row(2, "2026-06-18 01:00:00.000001", question_object(2))
    add_file(data_dir, "question_messages", [on_time_message, late_message])
    assert run_and_collect_unmatched() == [(2,)]

    first_partition_dir = f"{work_dir}/delivery_match/unmatched/jour=2026-06-18"
    files_before = data_files(first_partition_dir)
    later_page = page_row(2, [question_object(3)], fetched_at=at("2026-06-25 12:00"))
    add_file(data_dir, "daily_pages", [later_page])
    assert (
        run_and_collect_unmatched() == [(2,), (3,)]
        and data_files(first_partition_dir) == files_before
    )
    add_file(
        data_dir,
        "question_messages",
        [message_row(3, "2026-06-18", question_object(2))],
    )
    assert run_and_collect_unmatched() == [(3,)]


def as_published(row) -> dict:
    raw_tags = row.tags or ""
    is_array_literal = raw_tags.startswith("{") and raw_tags.endswith("}")
    tags = (
        raw_tags[1:-1].replace('"', "").split(",")
        if is_array_literal
        else raw_tags.split("|")
    )
    return {
        "question_id": row.id,
        "title": row.title,
        "creation_date": math.floor(row.creation_date.replace(tzinfo=UTC).timestamp()),
        "tags": None if row.tags is None else [tag for tag in tags if tag],
        "score": row.score,
        "answer_count": row.answer_count,
    }


@pytest.mark.parametrize("dataset", ["awkward_data", "tiny_data", "empty_data"])
def test_replay_publishes_every_stored_question(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    stored_rows = (
        read_input(spark, data_dir, "stored_questions").orderBy("id").collect()
    )
    messages = stream_store_replay(spark, data_dir).orderBy("question_id").collect()

    assert [json.loads(row.payload) for row in messages] == list(
        map(as_published, stored_rows)
    )
    for question_id, payload, *decoded_values in messages:
        published = json.loads(payload)
        published["tags"] = (
            None if published["tags"] is None else "|".join(published["tags"])
        )
        assert [question_id, *decoded_values] == [*published.values(), 6]


def test_second_replay_publishes_only_new_questions(spark, data_dir, work_dir):
    add_file(data_dir, "stored_questions", [question_row(1, "2026-06-01")])
    stream_store_replay(spark, data_dir, work_dir)
    delete_last_commits(work_dir)
    new_questions_df = create_df(
        spark, [question_row(2, "2026-06-02")], QUESTION_SCHEMA
    )
    open_store(spark, data_dir, work_dir).insert_absent(new_questions_df, ["id"])
    assert collect_sorted(
        stream_store_replay(spark, data_dir, work_dir), "question_id"
    ) == [(1,), (2,)]
