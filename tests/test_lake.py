"""Tests for data lake exports, repair, compaction and migration."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tagtide.plans import lake_exports, lake_upkeep
from tagtide.plans.lake_migration import MigrationError, migrate_legacy_lake
from tagtide.plans.store_upkeep import normalize_stored_tags
from tagtide.sources import parquet
from tagtide.sources.lake import read_lake
from tagtide.sources.schemas import QUESTION_SCHEMA
from tests.support import (
    add_file,
    create_arrow_table,
    assert_matches_sql,
    at,
    crash_at,
    data_files,
    question_row,
    collect_sorted,
)


def test_daily_export_overwrites_only_target_day(spark, data_dir, work_dir):
    def export_day(day: int) -> list[tuple]:
        exported_df = lake_exports.daily_lake_export(
            spark, data_dir, work_dir, date(2026, 6, day)
        )
        return collect_sorted(exported_df, "id")

    add_file(
        data_dir, "stored_questions", [question_row(n, f"2026-06-0{n}") for n in (1, 2)]
    )
    export_day(1)
    first_day_files = data_files(work_dir)
    export_day(2)
    add_file(
        data_dir, "stored_questions", [question_row(3, "2026-06-02 23:59:59.999999")]
    )
    assert export_day(2) == [(2,), (3,)]

    all_files = data_files(work_dir)
    assert export_day(3) == []
    assert first_day_files < all_files == data_files(work_dir)
    assert all("/mois=2026-06-01/" in name for name in all_files)
    assert collect_sorted(read_lake(spark, data_dir, work_dir), "id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_monthly_export_overwrites_only_monthly_files_in_target_partitions(
    spark, data_dir, work_dir
):
    daily_row = question_row(3, "2026-05-09", file_name="questions_2026-05-09.parquet")
    existing_rows = [
        question_row(1, "2026-04-01"),
        question_row(2, "2026-05-01"),
        daily_row,
    ]
    add_file(data_dir, "lake_questions", existing_rows)
    add_file(data_dir, "stored_questions", [question_row(4, "2026-05-02")])
    for _ in range(2):
        lake_exports.monthly_lake_export(spark, data_dir, work_dir)
    assert collect_sorted(read_lake(spark, data_dir, work_dir), "id") == [
        (1,),
        (3,),
        (4,),
    ]


def test_single_month_read_scans_only_target_partition(spark, awkward_data, work_dir):
    june_df = lake_exports.lake_one_month_read(spark, awkward_data, work_dir)
    assert june_df.inputFiles() and all(
        "/mois=2026-06-01/" in name for name in june_df.inputFiles()
    )
    missing_month_df = lake_exports.lake_one_month_read(
        spark, awkward_data, work_dir, date(2030, 1, 1)
    )
    assert (
        missing_month_df.collect() == [] and missing_month_df.dtypes == june_df.dtypes
    )


def test_gap_repair_is_append_only_and_idempotent(spark, data_dir, work_dir):
    existing_row = question_row(1, "2026-04-01")
    missing_row = question_row(2, "2026-05-01")
    add_file(data_dir, "lake_questions", [existing_row, existing_row])
    add_file(data_dir, "stored_questions", [existing_row, missing_row])

    first_report = collect_sorted(
        lake_upkeep.lake_gap_repair(spark, data_dir, work_dir)
    )
    repaired_files = data_files(work_dir)
    second_report = collect_sorted(
        lake_upkeep.lake_gap_repair(spark, data_dir, work_dir)
    )

    assert first_report == [
        (date(2026, 4, 1), 2, 0, 2, 1),
        (date(2026, 5, 1), 0, 1, 1, 1),
    ]
    assert second_report == [
        (date(2026, 4, 1), 2, 0, 2, 1),
        (date(2026, 5, 1), 1, 0, 1, 1),
    ]
    assert data_files(work_dir) == repaired_files


def test_compaction_rerun_writes_no_files(spark, tiny_data, work_dir):
    lake_upkeep.lake_compaction(spark, tiny_data, work_dir)
    compacted_files = data_files(work_dir)
    assert len({Path(name).parent for name in compacted_files}) == len(compacted_files)

    rerun_df = lake_upkeep.lake_compaction(spark, tiny_data, work_dir)
    assert_matches_sql(rerun_df, tiny_data, "lake_compaction")
    assert data_files(work_dir) == compacted_files


def test_compaction_is_atomic_and_rewrites_only_changed_partitions(
    spark, data_dir, work_dir
):
    add_file(
        data_dir, "lake_questions", [question_row(n, f"2026-0{n}-02") for n in (5, 6)]
    )
    lake_upkeep.lake_compaction(spark, data_dir, work_dir)
    compacted_files = data_files(work_dir)
    add_file(data_dir, "lake_questions", [question_row(6, "2026-06-02")])
    with crash_at("tagtide.sources.journal.Journal.append"):
        lake_upkeep.lake_compaction(spark, data_dir, work_dir)
    assert collect_sorted(read_lake(spark, data_dir, work_dir), "id") == [
        (5,),
        (6,),
        (6,),
    ]

    rerun_df = lake_upkeep.lake_compaction(spark, data_dir, work_dir)
    assert collect_sorted(rerun_df, "id", "copies") == [(5, 1), (6, 2)]
    assert all(
        "/mois=2026-06-01/" in name for name in data_files(work_dir) - compacted_files
    )


@pytest.mark.parametrize(
    "upkeep", [lake_upkeep.lake_gap_repair, lake_upkeep.lake_compaction]
)
@pytest.mark.parametrize(
    "export, day",
    [(lake_exports.daily_lake_export, "17"), (lake_exports.monthly_lake_export, "16")],
)
def test_export_after_maintenance_has_no_duplicate_or_stale_rows(
    spark, data_dir, work_dir, upkeep, export, day
):
    add_file(data_dir, "stored_questions", [question_row(1, f"2026-06-{day}", "{r}")])
    export(spark, data_dir, work_dir)
    new_rows = [
        question_row(2, f"2026-06-{day}", "{r}"),
        question_row(3, "2026-06-20", "{r}"),
    ]
    add_file(data_dir, "stored_questions", new_rows)
    if upkeep is lake_upkeep.lake_compaction:
        add_file(data_dir, "lake_questions", new_rows)
    upkeep(spark, data_dir, work_dir)
    normalize_stored_tags(spark, data_dir, work_dir)

    assert collect_sorted(export(spark, data_dir, work_dir), "id", "tags") == [
        (1, "r"),
        (2, "r"),
    ]
    lake_rows = collect_sorted(read_lake(spark, data_dir, work_dir), "id", "tags")
    assert lake_rows == [(1, "r"), (2, "r"), (3, "{r}")]


def test_partial_month_export_preserves_other_days(spark, data_dir, work_dir):
    add_file(
        data_dir, "lake_questions", [question_row(n, f"2026-05-{n}") for n in (10, 16)]
    )
    dates_by_id = {1: "2026-04-09", 2: "2026-05-02", 3: "2026-05-20", 4: "2026-05-26"}
    add_file(
        data_dir,
        "stored_questions",
        [question_row(*row) for row in dates_by_id.items()],
    )
    for first_day, expected in [(15, [(3,), (4,)]), (25, [(4,)])]:
        exported_df = lake_exports.monthly_lake_export(
            spark, data_dir, work_dir, date(2026, 5, first_day)
        )
        assert collect_sorted(exported_df, "id") == expected
        assert collect_sorted(read_lake(spark, data_dir, work_dir), "id") == [
            (3,),
            (4,),
            (10,),
        ]


def test_reads_include_late_arriving_input_files(spark, data_dir, work_dir):
    add_file(data_dir, "stored_questions", [question_row(1, "2026-06-02")])
    lake_exports.monthly_lake_export(spark, data_dir, work_dir)
    for question_id in (2, 3):
        add_file(data_dir, "lake_questions", [question_row(question_id, "2026-06-02")])
        expected = [(n,) for n in range(1, question_id + 1)]
        assert collect_sorted(read_lake(spark, data_dir, work_dir), "id") == expected
        june_df = lake_exports.lake_one_month_read(spark, data_dir, work_dir)
        assert collect_sorted(june_df, "id") == expected


@pytest.fixture
def old_lake(spark, tmp_path) -> str:
    """Write a monthly and a daily file per time unit; ns values have a sub-microsecond part."""
    for month, unit in [(5, "us"), (6, "ns")]:
        partition_dir = tmp_path / "old lake" / f"date=2026-0{month}-01"
        partition_dir.mkdir(parents=True)
        table = create_arrow_table(
            [question_row(month, f"2026-0{month}-09 01:02:03.000004")], QUESTION_SCHEMA
        )
        ticks = table["creation_date"].cast(pa.timestamp(unit))[0].value + 999 * (
            unit == "ns"
        )
        table = table.set_column(
            2, "creation_date", pa.array([ticks], pa.timestamp(unit))
        )
        pq.write_table(table, partition_dir / f"questions_2026-0{month}-09.parquet")
        monthly_table = table.append_column("date", pa.array([date(2026, month, 9)]))
        pq.write_table(monthly_table, partition_dir / "questions.parquet")
    return str(tmp_path / "old lake")


def test_migration_reads_both_schemas_and_both_time_units(spark, old_lake, work_dir):
    migrated_df = migrate_legacy_lake(spark, old_lake, work_dir)
    assert collect_sorted(
        migrated_df, "creation_date", "folder_month", "question_day"
    ) == [
        (at(f"2026-0{month}-09 01:02:03.000004"), date(2026, month, 1), day)
        for month in (5, 6)
        for day in (None, date(2026, month, 9))
    ]
    partition_dirs = {str(Path(name).parent) for name in data_files(work_dir)}
    assert partition_dirs == {
        "mois=2026-05-01/jour=2026-05-09",
        "mois=2026-06-01/jour=2026-06-09",
    }


def test_migration_does_not_overwrite_existing_directory(spark, old_lake):
    original_files = data_files(old_lake)
    with pytest.raises(AnalysisException, match="already exists"):
        migrate_legacy_lake(spark, old_lake, old_lake)
    assert data_files(old_lake) == original_files


def test_migration_fails_on_row_count_mismatch(spark, old_lake, work_dir, monkeypatch):
    original_write = parquet.write_parquet
    monkeypatch.setattr(
        parquet, "write_parquet", lambda df, *args: original_write(df.limit(3), *args)
    )
    with pytest.raises(MigrationError, match="4 rows .* 3 rows"):
        migrate_legacy_lake(spark, old_lake, work_dir)


def test_migration_fails_on_corrupt_file(spark, old_lake, work_dir):
    # Write a deliberately corrupt Parquet file.
    Path(old_lake, "date=2026-05-01", "questions_2026-05-10.parquet").write_bytes(
        b"cut short"
    )
    with pytest.raises(Exception, match="questions_2026-05-10"):
        migrate_legacy_lake(spark, old_lake, work_dir)
