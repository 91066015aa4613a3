"""Multi-day tests for jobs sharing one ``work_dir``, with crashes and maintenance between runs."""

from datetime import date

import pytest

from tagtide.jobs import JOBS
from tagtide.plans import backfill, catch_up
from tagtide.sources.inputs import read_input
from tagtide.sources.lake import open_lake
from tagtide.sources.store import open_store, read_store
from tests.support import (
    add_file,
    at,
    crash_at,
    data_files,
    message_row,
    page_row,
    question_object,
    question_row,
    collect_sorted,
)

MAY, JUNE = date(2026, 5, 1), date(2026, 6, 1)
FIRST_DAY = date(2026, 6, 17)
SECOND_DAY = date(2026, 6, 18)


def test_two_day_schedule_end_to_end(spark, data_dir, work_dir):
    def run_job(job_name: str, *columns: str, **options: object) -> list[tuple]:
        return collect_sorted(
            JOBS[job_name](spark, data_dir, work_dir, **options), *columns
        )

    def get_monthly_counts(job_name: str) -> dict:
        return dict(run_job(job_name, "mois", "nombre_questions"))

    add_file(data_dir, "tracked_languages", [("python", 1)])
    add_file(data_dir, "public_questions", [question_row(1, "2020-01-01")])
    add_file(data_dir, "stored_questions", [question_row(2, "2026-05-02", "{python}")])
    add_file(
        data_dir, "backfill_pages", [page_row(1, [question_object(3, "2026-06-03")])]
    )
    assert run_job("history_bootstrap", "id") == [(1,)]
    assert run_job("normalize_stored_tags", "id", "tags") == [(2, "python")]
    # Deliberately save the checkpoint before the rows are loaded.
    assert run_job("language_backfill_resume", "crawl_state", "in_checkpoint") == [
        ("complete", True)
    ]
    assert run_job("language_backfill_load", "id", "inserted") == [
        (2, False),
        (3, True),
    ]
    assert run_job("monthly_lake_export", "id", "mois") == [(2, MAY), (3, JUNE)]

    add_file(data_dir, "daily_pages", [page_row(1, [question_object(4)])])
    exported = run_job("daily_ingest_run", "id", "exported", as_of=FIRST_DAY)
    assert exported == [(2, False), (3, False), (4, True)]
    assert get_monthly_counts("incremental_language_by_month") == {
        date(2020, 1, 1): 1,
        MAY: 1,
        JUNE: 2,
    }

    messages = [message_row(n, "2026-06-18", question_object(n)) for n in (4, 5, 5)]
    add_file(data_dir, "question_messages", messages)
    assert run_job("ingest_counters") == [(SECOND_DAY, 3, 0, 1, 1, 1)]
    assert run_job("queue_drain_to_store", "id") == [(2,), (3,), (4,), (5,)]
    assert run_job("store_lake_reconciliation", "id", "finding") == [
        (5, "missing_in_lake")
    ]
    assert run_job("lake_gap_repair")[-1] == (FIRST_DAY, 1, 1, 2, 2)
    assert run_job("lake_compaction", "id", "copies") == [
        (2, 1),
        (3, 1),
        (4, 1),
        (5, 1),
    ]
    run_job("normalize_stored_tags")
    assert run_job("ingest_counters") == [(SECOND_DAY, 3, 0, 1, 1, 1)]

    add_file(data_dir, "daily_pages", [page_row(2, [question_object(6, "2026-06-18")])])
    for day, expected_ids in [(SECOND_DAY, [6]), (FIRST_DAY, [4, 5])]:
        exported = run_job("daily_ingest_run", "id", "exported", as_of=day)
        assert exported == [(n, n in expected_ids) for n in range(2, 7)]
    assert run_job("monthly_lake_export", "id") == [(2,), (3,)]
    assert run_job("store_lake_reconciliation") == []
    assert run_job("warehouse_build", "question_total") == [(6,)] * 6
    for job_name in ("incremental_language_by_month", "language_by_month"):
        assert get_monthly_counts(job_name) == {date(2020, 1, 1): 1, MAY: 1, JUNE: 4}


@pytest.mark.parametrize("way", ["singly", "together", "stopped"])
def test_catch_up_builds_same_lake_regardless_of_batching_or_crashes(
    spark, data_dir, work_dir, way
):
    lake_rows = [
        (1, "2026-04-01"),
        (1, "2026-04-01"),
        (2, "2026-05-01"),
        (2, "2026-06-17"),
    ]
    add_file(
        data_dir, "lake_questions", [question_row(*row, score=-1) for row in lake_rows]
    )
    stored_rows = [
        (2, "2026-06-17"),
        (3, "2026-05-05"),
        (4, "2026-06-18"),
        (9, "2022-08-31"),
    ]
    add_file(
        data_dir,
        "stored_questions",
        [question_row(*row, score=0) for row in stored_rows],
    )
    first_day_items = [question_object(5, score=1), {"title": "invalid"}]
    second_day_items = [
        question_object(5, score=2),
        question_object(6),
        question_object(7, "2026-06-18"),
    ]

    add_file(
        data_dir,
        "daily_pages",
        [page_row(8, first_day_items, run_at=at("2026-06-17 23:00"))],
    )
    if way == "singly":
        catch_up.scheduled_days_catch_up(spark, data_dir, work_dir)
    add_file(
        data_dir,
        "daily_pages",
        [page_row(1, second_day_items, run_at=at("2026-06-18 23:00"))],
    )
    if way == "stopped":
        with crash_at("tagtide.sources.lake.Lake.add"):
            catch_up.scheduled_days_catch_up(spark, data_dir, work_dir)

    tables = open_store(spark, data_dir, work_dir), open_lake(spark, data_dir, work_dir)
    pages_df = read_input(spark, data_dir, "daily_pages")
    report = catch_up.run_pending_days(pages_df, *tables, f"{work_dir}/scheduled_days")
    assert report == [(FIRST_DAY, 1, 2, 2), (SECOND_DAY, 2, 2, 1)][way == "singly" :]
    written_files = data_files(work_dir)
    lake_df = catch_up.scheduled_days_catch_up(spark, data_dir, work_dir)
    assert collect_sorted(lake_df, "id", "score", "written_by", "run_day") == [
        (1, -1, None, None),
        (1, -1, None, None),
        (2, 0, "export", FIRST_DAY),
        (3, 0, "repair", FIRST_DAY),
        (4, 0, "export", SECOND_DAY),
        (5, 1, "export", FIRST_DAY),
        (6, 0, "repair", SECOND_DAY),
        (7, 0, "export", SECOND_DAY),
    ]
    assert data_files(work_dir) == written_files
    assert sum("/mois=2026-04-01/" in path for path in written_files) == 1


def test_backfill_checkpoints_language_only_after_writing_its_rows(
    spark, data_dir, work_dir
):
    def make_page(
        page_id: int,
        run_id: int,
        language: str,
        hour: int,
        ids: list[int],
        has_more: bool,
    ) -> dict:
        items = [question_object(n, score=page_id) for n in ids]
        fetched_at = at(f"2026-06-01 0{hour}:00")
        return page_row(
            page_id,
            items,
            has_more,
            run_id=run_id,
            langage=language,
            fetched_at=fetched_at,
        )

    add_file(data_dir, "tracked_languages", [("c", 1), ("go", 2), ("r", 3)])
    add_file(data_dir, "backfill_checkpoint", [("c",)])
    pages = [
        make_page(7, 1, "c", 1, [1], False),
        make_page(8, 1, "go", 2, [2, 3], False),
        make_page(4, 2, "go", 2, [4], True),
        make_page(5, 2, "untracked", 3, [5], False),
        make_page(1, 3, "go", 4, [6], False),
        make_page(2, 3, "r", 5, [3, 7], True),
    ]
    add_file(data_dir, "backfill_pages", pages)
    for crash_point in (
        "sources.store.QuestionStore.insert_first_copies",
        "plans.backfill.keep_first",
    ):
        with crash_at(f"tagtide.{crash_point}"):
            backfill.checkpointed_backfill_run(spark, data_dir, work_dir)
        checkpoint_df = backfill.open_checkpoint(spark, data_dir, work_dir).read()
        assert collect_sorted(checkpoint_df, "langage") == [("c",)]

    for _ in range(2):
        assert collect_sorted(
            backfill.checkpointed_backfill_run(spark, data_dir, work_dir)
        ) == [
            (1, "c", 1, "skipped", None, 0, True),
            (1, "go", 1, "complete", at("2026-06-01 02:00"), 2, True),
            (2, "go", 1, "interrupted", None, 1, True),
            (3, "go", 1, "skipped", None, 0, True),
            (3, "r", 1, "interrupted", None, 1, False),
        ]
    stored_df = read_store(spark, data_dir, work_dir)
    assert collect_sorted(stored_df, "id", "score") == [(2, 8), (3, 8), (4, 4), (7, 2)]
