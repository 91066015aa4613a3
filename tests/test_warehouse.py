"""Tests for building, replacing and updating warehouse tables."""

import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tagtide.plans import (
    lake_exports,
    lake_upkeep,
    models,
    pushes,
    store_upkeep,
    warehouse,
)
from tagtide.plans.incremental import incremental_language_by_month
from tests.support import (
    add_file,
    assert_matches_sql,
    at,
    crash_at,
    data_files,
    sort_rows,
    question_row,
    collect_sorted,
    write_inputs,
)

MAY, JUNE = date(2026, 5, 1), date(2026, 6, 1)


@pytest.mark.parametrize(
    "job, sort_key",
    [
        (warehouse.language_by_month, lambda row: (row.mois, -row.nombre_questions)),
        (warehouse.focus_language_by_day, lambda row: (row.jour,)),
        (warehouse.python_by_day, lambda row: (row.jour,)),
        (warehouse.volume_by_day, lambda row: (row.jour,)),
        (warehouse.questions_vs_pushes, lambda row: (row.mois, row.langage)),
    ],
)
def test_output_rows_are_sorted(spark, tiny_data, job, sort_key):
    keys = [sort_key(row) for row in job(spark, tiny_data).collect()]
    assert keys and keys == sort_rows(keys)


@pytest.mark.parametrize(
    "job",
    [
        warehouse.history_bootstrap,
        warehouse.warehouse_build,
        pushes.push_activity_extend,
    ],
)
def test_job_is_idempotent(spark, awkward_data, work_dir, job):
    job(spark, awkward_data, work_dir)
    assert_matches_sql(job(spark, awkward_data, work_dir), awkward_data, job.__name__)


def test_failed_table_blocks_downstream_tables(spark, tiny_data, work_dir, monkeypatch):
    failing_df = spark.range(1).select(
        F.raise_error("disk full").cast("date").alias("mois")
    )
    monkeypatch.setattr(models, "monthly_mentions", lambda *tables: failing_df)
    with pytest.raises(Exception, match="disk full"):
        warehouse.warehouse_build(spark, tiny_data, work_dir)
    assert data_files(f"{work_dir}/warehouse/volume_by_day")
    assert not Path(f"{work_dir}/warehouse/questions_vs_pushes").exists()


def test_next_build_includes_exported_rows(spark, data_dir, work_dir):
    add_file(data_dir, "stored_questions", [question_row(1, "2026-06-17")])
    assert warehouse.volume_by_day(spark, data_dir, work_dir).collect() == []
    lake_exports.daily_lake_export(spark, data_dir, work_dir)
    assert warehouse.volume_by_day(spark, data_dir, work_dir).collect() == [
        (date(2026, 6, 17), 1)
    ]


def test_new_lake_files_are_merged_once_into_month_partitions(
    spark, data_dir, work_dir
):
    def update_counts() -> list[tuple]:
        return collect_sorted(incremental_language_by_month(spark, data_dir, work_dir))

    add_file(data_dir, "tracked_languages", [("python", 1)])
    add_file(
        data_dir, "lake_questions", [question_row(n, f"2026-0{n}-02") for n in (5, 6)]
    )
    assert update_counts() == [(MAY, "python", 1, 0), (JUNE, "python", 1, 0)]
    may_partition_dir = f"{work_dir}/incremental_language_by_month/table/mois={MAY}"
    may_files = data_files(may_partition_dir)

    new_row = question_row(7, "2026-06-17", file_name="questions_2026-06-17.parquet")
    add_file(data_dir, "lake_questions", [new_row])
    # Historical data is not reprocessed, so this row must not be counted.
    add_file(data_dir, "public_questions", [question_row(8, "2026-06-01")])
    with crash_at("tagtide.sources.versioned_table.VersionedTable.rewrite"):
        update_counts()
    assert (
        update_counts()
        == update_counts()
        == [(MAY, "python", 1, 0), (JUNE, "python", 2, 1)]
    )
    assert data_files(may_partition_dir) == may_files


def test_incremental_counts_reflect_exports_and_compaction(spark, data_dir, work_dir):
    def update_counts() -> list[tuple]:
        counts_df = incremental_language_by_month(spark, data_dir, work_dir)
        return collect_sorted(counts_df, "mois", "nombre_questions")

    add_file(data_dir, "tracked_languages", [("python", 1)])
    add_file(
        data_dir,
        "lake_questions",
        [question_row(n, f"2026-0{n}-02") for n in (5, 5, 6, 6)],
    )
    assert update_counts() == [(MAY, 2), (JUNE, 2)]

    add_file(data_dir, "stored_questions", [question_row(5, "2026-05-02", "retagged")])
    lake_exports.monthly_lake_export(spark, data_dir, work_dir)
    assert update_counts() == [(JUNE, 2)]
    lake_upkeep.lake_compaction(spark, data_dir, work_dir)
    assert update_counts() == [(JUNE, 1)]


def test_push_counts_are_retained_after_archive_expires(spark, tmp_path, work_dir):
    tables = {
        "push_activity": [(MAY, "R", 7), (JUNE, "R", 7)],
        "repo_languages": [("a/b", [("R", 1)])],
    }
    events = [(1, "PushEvent", at("2026-06-02"), "a/b")]
    data_dir_with_archive = write_inputs(
        tmp_path / "with_archive", repo_events=events, **tables
    )
    for data_dir in (
        data_dir_with_archive,
        write_inputs(tmp_path / "expired", **tables),
    ):
        activity_df = pushes.push_activity_extend(spark, data_dir, work_dir)
        assert collect_sorted(activity_df) == [
            (MAY, "r", 7, "manual"),
            (JUNE, "r", 1, "archive"),
        ]


def test_failed_write_keeps_previous_rows_and_retry_completes_build(
    spark, data_dir, work_dir
):
    def collect_build_results(report_df) -> dict:
        return {
            row.model_name: (row.outcome, row.question_total)
            for row in report_df.collect()
        }

    add_file(data_dir, "tracked_languages", [("python", 1)])
    add_file(data_dir, "lake_questions", [question_row(1, "2026-05-02")])
    warehouse.warehouse_build(spark, data_dir, work_dir)
    add_file(data_dir, "lake_questions", [question_row(2, "2026-05-02")])
    definitions = warehouse.table_definitions(spark, data_dir, work_dir)
    definitions["language_by_month"] = lambda df: df.selectExpr(
        "date(raise_error('full')) m"
    )
    warehouse.refresh_tables(spark, definitions, work_dir)

    stale_tables = {
        "language_by_month": ("failed", 1),
        "questions_vs_pushes": ("blocked", 1),
    }
    actual = collect_build_results(warehouse.describe_last_build(spark, work_dir))
    assert actual == dict.fromkeys(definitions, ("built", 2)) | stale_tables
    actual = collect_build_results(warehouse.warehouse_retry(spark, data_dir, work_dir))
    assert actual == dict.fromkeys(definitions, ("kept", 2)) | dict.fromkeys(
        stale_tables, ("built", 2)
    )


def test_incremental_update_recounts_rewritten_export_and_skips_unchanged_files(
    spark, data_dir, work_dir
):
    def export_and_update() -> list[tuple]:
        lake_exports.daily_lake_export(spark, data_dir, work_dir)
        return collect_sorted(incremental_language_by_month(spark, data_dir, work_dir))

    add_file(data_dir, "tracked_languages", [("python", 1)])
    stored_rows = [
        question_row(1, "2026-06-17"),
        question_row(2, "2026-06-17", "{python}"),
    ]
    add_file(data_dir, "stored_questions", stored_rows)
    assert export_and_update() == [(JUNE, "python", 1, 1)]
    store_upkeep.normalize_stored_tags(spark, data_dir, work_dir)
    assert export_and_update() == [(JUNE, "python", 2, 2)]

    # Zero out the lake files so any read fails, preserving size and mtime so they look unchanged.
    for path in Path(work_dir, "lake").rglob("*.parquet"):
        file_stat = path.stat()
        path.write_bytes(bytes(file_stat.st_size))
        os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    counts_df = incremental_language_by_month(spark, data_dir, work_dir)
    assert collect_sorted(counts_df) == [(JUNE, "python", 2, 2)]
