"""Tests for rendezvous sharding: balance, stability, slot assignment and output files."""

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tagtide.llm import queries, sharding
from tagtide.session import temporary_settings
from tests.llm.samples import EDGE_CASE_DOCUMENTS
from tests.support import data_files, sort_rows, physical_plan, collect_sorted


def assert_contiguous_slots(rows: list) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_match_weights_and_rebalancing_is_minimal(spark):
    weights = {0: 1, 1: 2, 5: 5}
    layouts = [weights, {**weights, 9: 2}, {**weights, 1: 0}, {**weights, 0: 3}]
    shard_columns = [sharding.rendezvous_shard("id", layout) for layout in layouts]
    baseline, added, removed, reweighted = zip(
        *spark.range(16_000).select(*shard_columns).collect()
    )
    assert Counter(baseline) == pytest.approx({0: 2000, 1: 4000, 5: 10_000}, rel=0.06)
    moved_counts = Counter(new for old, new in zip(baseline, added) if old != new)
    assert moved_counts == pytest.approx({9: 3200}, rel=0.06)
    assert {old for old, new in zip(baseline, removed) if old != new} == {
        1
    } and 1 not in removed
    assert {new for old, new in zip(baseline, reweighted) if old != new} == {0}


@pytest.mark.parametrize("shards", [0, {0: 0}, {0: 1, 1: -1}, {0: float("nan")}])
def test_rejects_invalid_weights(shards):
    with pytest.raises(ValueError, match="weights"):
        sharding.rendezvous_shard("id", shards)


def test_hot_key_slots_are_contiguous_and_independent_of_partitioning(
    spark, as_if_large
):
    skewed_df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, null, id) AS source")
    first_run = sharding.assign_shards(skewed_df, 5, "source", ["id"]).collect()
    assert_contiguous_slots(first_run)
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "9"}):
        int_key_df = skewed_df.repartition(7).selectExpr("id", "int(source) AS source")
        second_run = sharding.assign_shards(int_key_df, 5, "source", ["id"]).collect()
    assert sort_rows(first_run) == sort_rows(second_run)


def test_assigns_slots_to_edge_case_documents_and_preserves_columns(
    odd_documents, no_documents
):
    assigned_df = sharding.assign_shards(odd_documents, 3)
    assert_contiguous_slots(assigned_df.collect())
    assert collect_sorted(assigned_df.drop("shard", "slot")) == collect_sorted(
        odd_documents.drop("shard", "slot")
    )
    assert sharding.assign_shards(no_documents, 3).collect() == []


def test_report_is_computed_without_python_udfs(spark, odd_documents, tmp_path):
    odd_documents.write.parquet(f"{tmp_path}/documents.parquet")
    report_df = queries.document_shards(spark, str(tmp_path))
    rows = report_df.collect()
    contents = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_DOCUMENTS]
    expected = [
        (doc_id, len(content) + 8, zlib.crc32(content), "key")
        for doc_id, content in contents
    ]
    assert sort_rows(row[:4] for row in rows) == sort_rows(expected)
    assert all(
        0 <= row.shard < 24 and row.grown_shard in (row.shard, 24) for row in rows
    )
    assert not any(
        name in physical_plan(report_df)
        for name in ("Python", "Arrow", "SinglePartition")
    )


def test_output_files_contain_consecutive_slots_in_order(spark, work_dir):
    sharding.write_shards(
        sharding.assign_shards(spark.range(250), 2, "id"), work_dir, 100
    )
    files = sorted(data_files(work_dir))
    slots_per_file = [
        pq.ParquetFile(f"{work_dir}/{name}").read()["slot"].to_pylist()
        for name in files
    ]
    assert [slots[0] for slots in slots_per_file] == [0, 100, 0, 100] and sum(
        map(len, slots_per_file)
    ) == 250
    assert all(
        slots == list(range(slots[0], slots[-1] + 1)) for slots in slots_per_file
    )
