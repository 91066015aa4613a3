"""Tests for table consistency under failed or repeated writes, and for scratch storage."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tagtide.session import run_concurrently
from tagtide.sources import files, workspace
from tagtide.sources.incremental_table import IncrementalTable
from tagtide.sources.versioned_table import VersionedTable
from tests.support import data_files, create_df, collect_sorted

PAIR_SCHEMA = "id int, text string"
COUNT_SCHEMA = "jour date, total bigint"


def test_insert_keeps_existing_rows_and_never_modifies_seed(spark, tmp_path):
    seed_path = str(tmp_path / "seed")
    create_df(spark, [(1, "seed")], PAIR_SCHEMA).write.parquet(seed_path)
    seed_files = data_files(seed_path)
    table = VersionedTable(spark, str(tmp_path / "table"), PAIR_SCHEMA, seed_path)
    incoming_df = create_df(spark, [(1, "new"), (2, "new")], PAIR_SCHEMA)

    assert [table.insert_absent(incoming_df, ["id"]) for _ in range(2)] == [1, 0]
    assert collect_sorted(table.read()) == [(1, "seed"), (2, "new")]
    assert collect_sorted(
        table.upsert(create_df(spark, [(1, None)], PAIR_SCHEMA), ["id"])
    ) == [(1, None), (2, "new")]
    assert data_files(seed_path) == seed_files


def test_failed_rewrite_keeps_previous_version(spark, work_dir):
    table = VersionedTable(spark, work_dir, PAIR_SCHEMA)
    table.rewrite(create_df(spark, [(1, "a"), (2, "b")], PAIR_SCHEMA))
    failing_expr = F.when(F.col("id") == 2, F.raise_error("disk full")).otherwise(
        "changed"
    )
    with pytest.raises(Exception, match="disk full"):
        table.rewrite(table.read().withColumn("text", failing_expr))

    assert (table.version(), collect_sorted(table.read())) == (1, [(1, "a"), (2, "b")])
    assert collect_sorted(table.rewrite(table.read().filter("id = 1"))) == [(1, "a")]


def test_apply_batch_is_idempotent_and_rewrites_only_affected_partitions(
    spark, work_dir
):
    def sum_by_day(log_df):
        return log_df.groupBy("jour").agg(F.sum("total").alias("total"))

    old_day = date(1, 1, 1)
    new_day = date(2026, 6, 17)
    table = IncrementalTable(spark, work_dir, COUNT_SCHEMA, "jour", sum_by_day)
    table.apply(create_df(spark, [(old_day, 1), (new_day, 2)], COUNT_SCHEMA), 0)
    files_before = data_files(f"{work_dir}/table/jour={new_day}")
    for _ in range(2):
        table.apply(create_df(spark, [(old_day, 10)], COUNT_SCHEMA), 1)
    table.apply(create_df(spark, [], COUNT_SCHEMA), 2)

    assert collect_sorted(table.read()) == [(old_day, 11), (new_day, 2)]
    assert data_files(f"{work_dir}/table/jour={new_day}") == files_before


def test_scratch_tables_are_written_to_shared_folder(spark, shared_dir):
    df = workspace.materialize(spark.range(5))
    assert df.count() == 5
    assert all(str(shared_dir) in path for path in df.inputFiles())


def test_disposable_scratch_removes_only_its_own_folder(spark, shared_dir):
    workspace.materialize(spark.range(5))
    paths_before = set(shared_dir.rglob("*"))
    with workspace.disposable_scratch(spark):
        assert workspace.materialize(spark.range(5)).count() == 5
    assert set(shared_dir.rglob("*")) == paths_before


def test_local_session_creates_shared_folder_once(spark):
    unconfigured_session = SimpleNamespace(conf={}, sparkContext=spark.sparkContext)
    folder = workspace.shared_folder(unconfigured_session)
    assert (
        files.exists(spark, folder)
        and workspace.shared_folder(unconfigured_session) == folder
    )


def test_cluster_session_requires_shared_folder_setting():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
