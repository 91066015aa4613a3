"""Tests for ingesting pages and messages into the store: reports, quarantine, retries and restarts.

The malformed pages and messages are synthetic test data.
"""

import json
from datetime import date

import pytest

from tagtide.plans import backfill, daily, fetch_audits, queue_audits, store_upkeep
from tagtide.sources.inputs import read_input, read_tracked, stream_input
from tagtide.sources.lake import open_lake
from tagtide.sources.schemas import QUEUE_ORDER
from tagtide.sources.store import open_store, read_store
from tagtide.sources.versioned_table import VersionedTable
from tagtide.streaming import raw_intake
from tagtide.streaming.drain import DrainReport, drain_to_store, queue_drain_to_store
from tests.support import (
    add_file,
    assert_matches_sql,
    crash_at,
    data_files,
    message_row,
    page_row,
    question_object,
    question_row,
    collect_sorted,
    fetch_sql_rows,
)

INSERT_PATCH_TARGET = "tagtide.sources.store.QuestionStore.insert_first_copies"


def to_canonical_json(value: object) -> str:
    return json.dumps(value, sort_keys=True)


@pytest.mark.parametrize("dataset", ["awkward_data", "tiny_data", "empty_data"])
def test_page_items_are_published_unchanged(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    pages_query = "SELECT page_id, body FROM api_pages WHERE origin = 'daily' AND items IS NOT NULL"
    items = {
        (page_id, item_no): item
        for page_id, body in fetch_sql_rows(data_dir, pages_query)
        for item_no, item in enumerate(json.loads(body)["items"], start=1)
    }
    messages = daily.daily_fetch_publish(spark, data_dir).collect()

    assert sorted((row.page_id, row.item_no) for row in messages) == sorted(items)
    for row in messages:
        item = items[row.page_id, row.item_no]
        assert to_canonical_json(json.loads(row.payload)) == to_canonical_json(item)
        assert row.field_count == (len(item) if isinstance(item, dict) else None)
    expected = fetch_sql_rows(
        data_dir, "SELECT page_id, item_no, question_id, title FROM daily_items"
    )
    assert {
        (row.page_id, row.item_no, row.question_id, row.title) for row in messages
    } == {*expected}


def test_failed_daily_run_exports_nothing_and_can_be_retried(spark, data_dir, work_dir):
    add_file(
        data_dir, "stored_questions", [question_row(1, "2026-06-17", title="stored")]
    )
    items = [
        *map(question_object, (1, 2, 2)),
        question_object(3, "2026-06-16"),
        {"title": "x"},
    ]
    add_file(
        data_dir, "daily_pages", [page_row(1, items), page_row(2, [], body="<html>")]
    )
    store = open_store(spark, data_dir, work_dir)
    lake = open_lake(spark, data_dir, work_dir)

    def run_ingest() -> daily.DailyReport:
        pages = stream_input(spark, data_dir, "daily_pages")
        return daily.run_daily_ingest(pages, store, lake, date(2026, 6, 17), work_dir)

    with crash_at(INSERT_PATCH_TARGET):
        run_ingest()
    assert not data_files(lake.path)
    assert run_ingest() == daily.DailyReport(
        published=0, inserted=2, ignored=3, exported=2
    )

    add_file(
        data_dir, "daily_pages", [page_row(3, [question_object(2), question_object(4)])]
    )
    assert run_ingest() == daily.DailyReport(
        published=2, inserted=1, ignored=1, exported=3
    )
    assert collect_sorted(lake.read(), "title") == [
        ("Question 2",),
        ("Question 4",),
        ("stored",),
    ]


def test_drain_resumes_from_checkpoint(spark, data_dir, work_dir):
    store = open_store(spark, data_dir, work_dir)

    def enqueue_and_drain(*messages: tuple) -> DrainReport:
        add_file(data_dir, "question_messages", messages)
        stream = stream_input(spark, data_dir, "question_messages")
        return drain_to_store(stream, QUEUE_ORDER, store, f"{work_dir}/drain")

    malformed = message_row(9, "2026-06-18", b'{"question_id": \xff')
    original = message_row(5, "2026-06-18", question_object(1, score=1))
    updated = message_row(4, "2026-06-19", question_object(1, score=2))
    assert enqueue_and_drain(malformed, original, malformed) == DrainReport(
        consumed=3, inserted=1, rejected=2
    )
    assert enqueue_and_drain(updated, malformed) == DrainReport(
        consumed=2, inserted=0, rejected=1
    )
    assert collect_sorted(store.read(), "id", "score") == [(1, 1)]
    quarantine = VersionedTable(
        spark, f"{work_dir}/drain/quarantine", "reason string, payload binary"
    )
    assert collect_sorted(quarantine.read()) == [("not_json", malformed[2])]


def test_backfill_defaults_missing_fields_and_reports_per_language(
    spark, data_dir, work_dir
):
    add_file(data_dir, "tracked_languages", [("python", 1), ("r", 2)])
    items = [
        {"question_id": 1, "creation_date": 0},
        question_object(2, score=None),
        {"tags": []},
    ]
    pages = [page_row(1, items), page_row(2, items, langage="r", http_status=502)]
    add_file(data_dir, "backfill_pages", pages)
    store = open_store(spark, data_dir, work_dir)
    tracked_languages = read_tracked(spark, data_dir)

    pages_df = read_input(spark, data_dir, "backfill_pages")
    report = backfill.load_pages(pages_df, tracked_languages, store, work_dir)

    assert list(report.by_language.values()) == [("python", 2, 1, 0), ("r", 0, 0, 1)]
    assert (report.total("accepted"), report.inserted) == (2, 2)
    assert collect_sorted(store.read(), "id", "tags", "score") == [
        (1, "", 0),
        (2, "python", None),
    ]
    quarantine = VersionedTable(
        spark, f"{work_dir}/quarantine/backfill_pages", "body string"
    )
    assert collect_sorted(quarantine.read()) == [(pages[1]["body"],)]


def test_restarted_backfill_skips_only_completed_languages(spark, tmp_path, work_dir):
    data_dir = str(tmp_path / "without_checkpoint")
    add_file(data_dir, "stored_questions", [])
    add_file(data_dir, "tracked_languages", [("python", 1), ("r", 2), ("go", 3)])
    interrupted_page = page_row(2, [question_object(2)], has_more=True, langage="r")
    add_file(
        data_dir,
        "backfill_pages",
        [page_row(1, [question_object(1)]), interrupted_page],
    )
    backfill.language_backfill_load(spark, data_dir, work_dir)
    states = backfill.language_backfill_resume(spark, data_dir, work_dir)
    assert collect_sorted(states, "crawl_order", "crawl_state", "resume_order") == [
        (1, "complete", None),
        (2, "interrupted", 1),
        (3, "not_started", 2),
    ]

    refetched_page = page_row(4, [question_object(2), question_object(4)], langage="r")
    add_file(
        data_dir, "backfill_pages", [page_row(3, [question_object(3)]), refetched_page]
    )
    stored_df = backfill.language_backfill_load(spark, data_dir, work_dir)
    assert collect_sorted(stored_df, "id") == [(1,), (2,), (4,)]


def test_rebuild_can_restart_after_crash(spark, awkward_data, work_dir):
    with crash_at("tagtide.plans.backfill.monthly_mentions"):
        backfill.cold_start_rebuild(spark, awkward_data, work_dir)
    result = backfill.cold_start_rebuild(spark, awkward_data, work_dir)
    assert_matches_sql(result, awkward_data, "cold_start_rebuild")


@pytest.mark.parametrize(
    "job", [fetch_audits.page_rejects, queue_audits.message_rejects]
)
def test_audit_rerun_does_not_duplicate_quarantined_records(
    spark, awkward_data, work_dir, job
):
    job(spark, awkward_data, work_dir)
    assert_matches_sql(job(spark, awkward_data, work_dir), awkward_data, job.__name__)


def test_store_maintenance_preserves_changes_from_previous_runs(
    spark, data_dir, work_dir
):
    stored_rows = [
        question_row(1, "2026-06-01", '{r,"c++"}'),
        question_row(2, "2026-06-01"),
    ]
    add_file(data_dir, "stored_questions", stored_rows)
    update_message = message_row(1, "2026-06-18", question_object(2, tags=["go"]))
    add_file(data_dir, "question_messages", [update_message])

    store_upkeep.normalize_stored_tags(spark, data_dir, work_dir)
    for _ in range(2):
        store_upkeep.question_latest_upsert(spark, data_dir, work_dir)

    creation_date = stored_rows[0]["creation_date"]
    actual = collect_sorted(
        read_store(spark, data_dir, work_dir), "id", "creation_date", "tags"
    )
    assert actual == [(1, creation_date, "r|c++"), (2, creation_date, "go")]


def test_publish_preserves_json_number_literals(spark, data_dir):
    items = [
        '{"a":12345678901234567.5,"b":[1e400,-1.0E-2,7],"c":"1.5 \\" 2.50"}',
        "0.10",
        '"1.0"',
    ]
    add_file(
        data_dir,
        "daily_pages",
        [page_row(1, [], body=f'{{"items": [{", ".join(items)}]}}')],
    )
    published_df = daily.daily_fetch_publish(spark, data_dir)
    assert collect_sorted(published_df, "item_no", "payload") == list(
        enumerate(items, start=1)
    )


def test_parser_rejects_json_injection(spark, data_dir):
    question = json.dumps(question_object(1))
    payloads = [
        f'{{}}], "text_and_seal": [{question}',
        f'{question}], "x": [{{}}',
        f"{question}, 1",
    ]
    messages = [
        message_row(n, "2026-06-18", text.encode()) for n, text in enumerate(payloads)
    ]
    add_file(data_dir, "question_messages", messages)
    assert (
        collect_sorted(queue_audits.message_rejects(spark, data_dir), "reason")
        == [("not_json",)] * 3
    )


def test_raw_files_are_ingested_exactly_once(spark, tmp_path, work_dir):
    def write_raw_file(name: str, *records: bytes | dict) -> None:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        lines = [
            record if isinstance(record, bytes) else json.dumps(record).encode()
            for record in records
        ]
        (tmp_path / name).write_bytes(b"\n".join(lines))

    minimal_question = {"question_id": 2, "creation_date": 0}
    write_raw_file(
        "queue/a.json",
        question_object(1),
        question_object(1),
        minimal_question,
        b'{"cut": \xff',
    )
    write_raw_file(
        "backfill/b.json",
        {"items": [minimal_question, {"title": "no id"}]},
        {"items": []},
        b"<html>",
    )
    assert raw_intake.ingest_new_files(
        spark, str(tmp_path), f"{work_dir}/raw_intake"
    ) == {
        "queue": {"lines": 4, "valid": 2, "rejected": 1},
        "backfill": {"lines": 3, "valid": 1, "rejected": 1},
    }
    write_raw_file("queue/c.json", question_object(1), question_object(1, score=5))
    write_raw_file("daily/d.json", {"items": [question_object(1)]})
    ingested_df = raw_intake.take_in_raw_files(spark, str(tmp_path), work_dir)
    assert collect_sorted(ingested_df, "origin", "id", "tags", "score", "copies") == [
        ("backfill", 2, "", 0, 1),
        ("daily", 1, "python", 0, 1),
        ("queue", 1, "python", 0, 3),
        ("queue", 1, "python", 5, 1),
    ]
    quarantine_df = spark.read.parquet(f"{work_dir}/raw_intake/quarantine")
    assert collect_sorted(
        quarantine_df.selectExpr("right(file, 6)", "reason", "content")
    ) == [
        ("a.json", "missing_key", json.dumps(minimal_question).encode()),
        ("a.json", "not_json", b'{"cut": \xff'),
        ("b.json", "missing_key", b'{"title":"no id"}'),
        ("b.json", "not_json", b"<html>"),
    ]
