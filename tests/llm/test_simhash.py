"""Tests for SimHash near-duplicate grouping against a brute-force reference."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from tagtide.llm import queries, simhash
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    reference_connected_components,
    generate_text,
)
from tests.support import create_df, sort_rows, collect_sorted


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(documents: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in documents]
    nodes = {fp for _, fp in fingerprints}
    edges = [(a, b) for a, b in combinations(nodes, 2) if (a ^ b).bit_count() <= 3]
    components = reference_connected_components(nodes, edges)
    rows_with_id = sorted(
        (row for row in fingerprints if row[0] is not None), reverse=True
    )
    min_doc_ids = {components[fp]: doc_id for doc_id, fp in rows_with_id}
    return sort_rows(
        (doc_id, f"{fp:016x}", min_doc_ids.get(components[fp]))
        for doc_id, fp in fingerprints
    )


def test_edge_case_and_near_duplicate_groups_match_brute_force(spark, as_if_large):
    base_text = generate_text(1, words=900)
    near_duplicates = [
        (100 + n, f"{base_text} {generate_text(n, words=n)}") for n in range(2, 30)
    ]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *near_duplicates,
        (50, "Two Words"),
        (51, "two\x0bwords"),
        (52, "É"),
        (53, "é"),
    ]
    actual = collect_sorted(
        simhash.find_simhash_groups(create_documents_df(spark, rows))
    )
    assert actual == reference_groups(rows)
    assert len({fp for _, fp, group_id in actual if group_id == 102}) > 3


def test_sample_corpus_groups_match_brute_force(spark, tiny_data):
    documents = collect_sorted(
        queries.read_table(spark, tiny_data, "documents"), "doc_id", "text"
    )
    assert collect_sorted(
        queries.simhash_duplicates(spark, tiny_data)
    ) == reference_groups(documents)


@pytest.mark.parametrize(
    ("distance", "planned_for"), [(3, 700), (3, 10**10), (1, 700), (6, 700)]
)
def test_preserves_connectivity_in_skewed_buckets_and_chains(
    spark, distance, planned_for
):
    rng = random.Random(distance)
    fingerprints = {0, 2**64 - 1}
    for num_steps, num_bits in ((500, 20), (200, 64)):
        fp = rng.getrandbits(64)
        for _ in range(num_steps):
            num_flips = rng.choice([distance, distance, distance + 1])
            fp ^= sum(1 << bit for bit in rng.sample(range(num_bits), num_flips))
            fingerprints.add(fp)
    nodes = [fp - 2**64 * (fp >= 2**63) for fp in fingerprints]
    reference_edges = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    nodes_df = create_df(spark, [(node,) for node in nodes], "node long")
    edges = simhash.link_fingerprints(nodes_df, planned_for, distance).collect()
    assert reference_connected_components(
        nodes, edges
    ) == reference_connected_components(nodes, reference_edges)


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(odd_documents):
    deduplicated_df = simhash.drop_near_duplicates(odd_documents)
    assert deduplicated_df.dtypes == odd_documents.dtypes
    assert collect_sorted(deduplicated_df, "doc_id") == [
        (None,),
        (-8,),
        (1,),
        (4,),
        (5,),
        (7,),
        (2**62,),
    ]


def test_empty_input_has_no_groups(no_documents):
    assert simhash.find_simhash_groups(no_documents).collect() == []
