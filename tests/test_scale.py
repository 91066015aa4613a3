"""Test optimizations for large tables: column pruning, data skipping and partial aggregation."""

import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from tagtide.jobs import JOBS
from tagtide.operators.lookup import lookup
from tagtide.operators.parallelism import repartition_small_scan
from tagtide.plans import models
from tagtide.session import temporary_settings
from tagtide.sources.batch_log import log_batch
from tagtide.sources.parquet import write_parquet
from tagtide.sources.schemas import QUESTION_SCHEMA
from tagtide.sources.store import QuestionStore
from tests.support import (
    data_files,
    create_df,
    physical_plan,
    question_row,
    collect_sorted,
    count_scanned_rows,
)


def scanned_columns(df) -> set[str]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", physical_plan(df))
    return set(re.findall(r"(\w+):", " ".join(schemas)))


def test_monthly_counts_prune_columns_and_aggregate_before_shuffle(spark, tiny_data):
    counts_df = models.read_monthly_mentions(spark, tiny_data)
    assert scanned_columns(counts_df) == {"creation_date", "tags", "langage"}
    (exchange_child,) = re.findall(
        r"Exchange hashpartitioning.*\n(.*)", physical_plan(counts_df)
    )
    assert "partial_count" in exchange_child


@pytest.mark.parametrize(
    "job_name",
    [
        "source_quality_report",
        "answer_rates_rollup",
        "push_concentration",
        "dedup_all_questions",
    ],
)
def test_reports_prune_wide_columns(spark, tiny_data, job_name):
    assert not scanned_columns(JOBS[job_name](spark, tiny_data)) & {"body", "payload"}


@pytest.mark.parametrize(
    "job_name",
    [
        "top_questions_by_language",
        "companion_tags",
        "emerging_untracked_tags",
        "fetch_run_preview",
    ],
)
def test_top_n_limit_is_applied_before_shuffle(spark, tiny_data, job_name):
    plan = physical_plan(JOBS[job_name](spark, tiny_data))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "job_name", ["ingest_counters", "daily_fetch_window_audit", "fetch_run_preview"]
)
def test_json_is_parsed_once_and_in_the_jvm(spark, tiny_data, job_name):
    plan = physical_plan(JOBS[job_name](spark, tiny_data))
    assert plan.count("from_json(") == 1 and "Python" not in plan


def test_store_date_filter_skips_other_loads(spark, work_dir):
    store = QuestionStore(spark, work_dir)
    for day in (1, 2, 3):
        store.insert_absent(
            create_df(spark, [question_row(day, f"2026-06-0{day}")], QUESTION_SCHEMA),
            ["id"],
        )
    second_day_df = store.read_created(date(2026, 6, 2), date(2026, 6, 3))
    assert (
        collect_sorted(second_day_df, "id") == [(2,)]
        and count_scanned_rows(second_day_df) == 1
    )


def test_batch_log_scans_only_rows_for_batch_dates(spark, work_dir):
    for batch_id, day in enumerate([1, 2, 3, 2]):
        df = create_df(spark, [(date(2026, 6, day), batch_id)], "jour date, item int")
        earlier_df = log_batch(df, work_dir, batch_id, "jour").earlier_rows
    assert (
        collect_sorted(earlier_df, "item") == [(1,)]
        and count_scanned_rows(earlier_df) == 1
    )


def test_batch_log_reads_only_partitions_for_batch_months(spark, work_dir):
    may = date(2026, 5, 31)
    june = date(2026, 6, 1)
    min_date = date(1, 1, 1)
    for batch_id, days in enumerate(
        [[may, june, min_date], [], [may, None], [june, min_date]]
    ):
        df = create_df(spark, [(day, batch_id) for day in days], "jour date, item int")
        batch = log_batch(df, work_dir, batch_id, "jour")
        assert batch.row_count == batch.rows.count() == len(days)
    assert collect_sorted(batch.earlier_rows) == [(min_date, 0), (june, 0)]
    assert not any("month=202605" in path for path in batch.earlier_rows.inputFiles())
    replayed = log_batch(df, work_dir, 3, "jour", days_around=1)
    assert collect_sorted(replayed.rows) == [(min_date, 3), (june, 3)]
    assert collect_sorted(replayed.earlier_rows) == [
        (min_date, 0),
        (may, 0),
        (may, 2),
        (june, 0),
    ]


def test_skewed_partition_is_written_by_multiple_tasks(spark, work_dir):
    partition_col = (
        F.when(F.col("id") % 1000 == 0, "cold").otherwise("hot").alias("folder")
    )
    df = spark.range(0, 40_000, numPartitions=8).select(
        F.xxhash64("id").alias("noise"), partition_col
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    ):
        assert write_parquet(df, work_dir, ["folder"], measure=F.count("*")) == 40_000
    assert len(data_files(f"{work_dir}/folder=hot")) > 2


@pytest.mark.parametrize("splits, is_shuffled", [(1, True), (2, False), (50, False)])
def test_scan_is_repartitioned_only_when_cores_would_be_idle(
    spark, splits, is_shuffled
):
    df = repartition_small_scan(spark.range(100, numPartitions=splits))
    assert ("Exchange" in physical_plan(df)) == is_shuffled


def test_non_broadcast_lookup_distributes_hot_key_across_partitions(spark, as_if_large):
    skewed_df = spark.range(900).selectExpr(
        "id", "if(id < 890, 0, nullif(id, 899)) AS key"
    )
    lookup_df = create_df(
        spark, [(0, "hot"), (895, "cold"), (7, "unused")], "key long, value string"
    )
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined_df = lookup(skewed_df, lookup_df, "key", "id").select(
            "value", F.spark_partition_id()
        )
        result = joined_df.collect()
    assert "Broadcast" not in physical_plan(joined_df)
    assert Counter(value for value, _ in result) == {"hot": 890, "cold": 1, None: 9}
    assert max(Counter(partition_id for _, partition_id in result).values()) < 300
