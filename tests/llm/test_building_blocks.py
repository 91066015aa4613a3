"""Tests for word hashing, skew-resistant joins and connected components."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tagtide.llm import joins, words
from tagtide.llm.components import connected_components
from tagtide.llm.tasks import make_text_udf
from tagtide.session import temporary_settings
from tests.llm.samples import LONG_TEXT, reference_connected_components
from tests.support import create_df, collect_sorted


def test_word_hashes_ignore_case_and_chunk_boundaries():
    hasher = words.WordHasher()
    assert len(LONG_TEXT) > 3 * words.CHUNK_CHARS
    pairs = set(
        zip(LONG_TEXT.split(), hasher.hashes(LONG_TEXT)[:, 0].tolist(), strict=True)
    )
    assert len(pairs) == len(dict(pairs)) == len({word_hash for _, word_hash in pairs})
    assert (hasher.hashes("Straße, ÉTÉ!") == hasher.hashes(" STRASSE\nété")).all()
    assert hasher.hashes("").shape == hasher.hashes("... !").shape == (0, 1)


def test_words_with_common_prefix_share_prefix_hash():
    walked, walking = words.WordHasher().hashes("walked walking", prefixes=(4, 5))
    assert (walked == walking).tolist() == [False, True, False]


def test_text_udf_decodes_invalid_utf8_as_replacement_characters(spark):
    # 0xFF is intentionally invalid UTF-8.
    invalid_df = spark.range(1).select(
        F.unhex(F.lit("61FF62")).cast("string").alias("text")
    )
    upper_udf = make_text_udf(lambda: str.upper, "string")
    assert collect_sorted(invalid_df.select(upper_udf("text"))) == [("A�B",)]


def test_bucket_pairs_are_compared_exactly_once_in_bounded_tiles(spark):
    def generate_pairs(tiles):
        nodes = tiles.rows["node"].to_pylist()
        for start, left_end, right_start, end in zip(*tiles[1:]):
            assert end - start < 3 * 128
            pairs = [
                sorted((nodes[a], nodes[b]))
                for a in range(start, left_end)
                for b in range(max(a + 1, right_start), end)
            ]
            yield pa.record_batch({"pair": pa.array(pairs, pa.list_(pa.int64()))})

    members_df = spark.range(420).selectExpr(
        "id AS node", "if(id < 400, 0, id div 3) AS bucket"
    )
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        actual = joins.compare_in_buckets(
            members_df, generate_pairs, "pair array<long>"
        ).toArrow()["pair"]
    expected = [
        [a, b]
        for a, b in combinations(range(420), 2)
        if b < 400 or (a >= 400 and a // 3 == b // 3)
    ]
    assert sorted(actual.to_pylist()) == expected


@pytest.mark.parametrize("links_per_task", [40, 10_000])
def test_connected_components_of_chain_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(1)
    chain = rng.sample(range(-100, 0), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((150, n) for n in range(100, 200)),
        *((rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(130)),
    ]
    connected_nodes = {node for a, b in edges if a != b for node in (a, b)}
    components_df = connected_components(
        create_df(spark, edges, "source long, target long"), links_per_task
    )
    expected = reference_connected_components(
        connected_nodes, [(a, b) for a, b in edges if a != b]
    )
    assert collect_sorted(components_df) == sorted(expected.items())
