"""Tests for embedding deduplication with spherical-cap filters against a brute-force reference."""

import math
from collections import Counter
from itertools import product

import numpy as np
import pytest

from tagtide.llm.embedding_dedup import find_embedding_groups
from tagtide.llm.product_code import ProductCode
from tests.llm.samples import reference_connected_components, with_conflicting_columns
from tests.support import create_df, sort_rows, collect_sorted

SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def test_list_decoding_finds_exactly_the_filters_above_the_threshold():
    code = ProductCode(dimension=24, population=16, seed=1)
    assert len(code.books) == 2
    directions = np.array([sum(codewords) for codewords in product(*code.books)])
    assert np.allclose(np.linalg.norm(directions, axis=1), 1)
    vectors = l2_normalize(np.random.default_rng(1).standard_normal((30, 24)))
    dot_products = vectors @ directions.T
    expected = np.nonzero(dot_products >= dot_products.max(axis=1, keepdims=True) - 0.1)
    assert np.array_equal(code.decode(vectors, 0.1), expected)


@pytest.mark.parametrize(
    ("dimension", "population"), [(3, 100), (64, 2000), (64, 10**6), (384, 10**4)]
)
def test_pairs_at_similarity_threshold_share_a_filter(dimension, population):
    num_pairs, rng = 3000, np.random.default_rng(2)
    base, other = l2_normalize(rng.standard_normal((2, num_pairs, dimension)))
    orthogonal = l2_normalize(other - base * (base * other).sum(axis=1, keepdims=True))
    code = ProductCode(dimension, population, seed=0)
    filter_matches = [
        set(zip(*code.decode(vectors, code.margin(0.98, 1.6))))
        for vectors in (base, 0.98 * base + math.sqrt(1 - 0.98**2) * orthogonal)
    ]
    assert (
        len({row for row, _ in filter_matches[0] & filter_matches[1]})
        >= 0.999 * num_pairs
    )


def test_degrees_and_groups_match_brute_force(spark, as_if_large):
    rng = np.random.default_rng(3)
    cluster = rng.standard_normal(64) + 0.155 * rng.standard_normal((330, 64))
    chain = rng.standard_normal(64) + np.cumsum(
        0.18 * rng.standard_normal((60, 64)), axis=0
    )
    vectors = np.vstack(
        [cluster, chain, rng.standard_normal((100, 64)), cluster[:5], chain[:10]]
    )
    labels = np.zeros(len(vectors), int)
    ids = rng.permutation(len(vectors)).tolist()
    labels[300:330] = labels[-5:] = 1
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98) & (
        labels == labels[:, None]
    )
    edges = [(ids[a], ids[b]) for a, b in zip(*np.nonzero(adjacency)) if a != b]
    component_ids = reference_connected_components(ids, edges)
    degree = Counter(a for a, _ in edges)
    assert 0.1 < adjacency[:300, :300].mean() < 0.95

    groups_df = find_embedding_groups(
        create_df(spark, zip(ids, vectors.tolist(), labels.tolist()), SCHEMA)
    )
    assert collect_sorted(groups_df) == sorted(
        (n, degree[n], component_ids[n], component_ids[n] == n) for n in ids
    )


def test_invalid_vectors_are_unmatched_and_duplicate_rows_are_grouped(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    singletons = [(n, vector, 1) for n, vector in enumerate(2 * invalid_vectors)]
    singletons += [
        (12, [1.0, 2.0], None),
        (13, [1.0, 2.0], None),
        (14, [1.0, 2.0, 0.0], 1),
    ]
    duplicates = 2 * [(20, [1.0, 2.0], 1)] + [
        (21, [1e300, 2e300], 1),
        (None, [2.0, 4.1], 1),
    ]
    df = with_conflicting_columns(
        create_df(spark, [*singletons, *duplicates, (None, [-1.0], 1)], SCHEMA)
    )
    assert collect_sorted(find_embedding_groups(df)) == sort_rows(
        [
            *((n, 0, n, True) for n, _, _ in singletons),
            *((n, 3, 20, n == 20) for n, _, _ in duplicates),
            (None, 0, None, True),
        ]
    )


def test_empty_input_has_no_groups(spark):
    assert find_embedding_groups(create_df(spark, [], SCHEMA)).collect() == []
