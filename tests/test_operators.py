"""Test distributed operators against brute-force results on skewed data."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tagtide.operators import graph, ranking
from tagtide.operators.association import find_associated_terms
from tagtide.operators.dedup import keep_first, keep_last
from tagtide.operators.intervals import count_events_in_intervals
from tagtide.operators.lookup import anti_join, drop_listed, keep_listed
from tagtide.operators.tagging import with_languages
from tests.support import assert_same_rows, create_df, collect_sorted

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_deduplication_keeps_whole_row_including_nulls(spark):
    df = create_df(
        spark,
        [(1, 2, "b"), (1, 1, None), (None, 1, "c")],
        "id int, seq int, text string",
    )
    first_df = keep_first(df, ["id"], ["seq"], count_as="copies")
    assert collect_sorted(first_df) == [(None, 1, "c", 1), (1, 1, None, 2)]
    assert collect_sorted(keep_last(df, ["id"], ["seq"])) == [
        (None, 1, "c"),
        (1, 2, "b"),
    ]


def test_anti_join_returns_unmatched_rows(spark):
    left_df = create_df(spark, [(1,), (2,)], "id int")
    right_df = create_df(spark, [(2,), (2,), (3,)], "id int")
    assert collect_sorted(anti_join(left_df, right_df, ["id"])) == [(1,)]


@pytest.mark.parametrize("max_inline", [1, 2])
def test_filter_results_do_not_depend_on_inline_threshold(spark, max_inline):
    tracked_df = create_df(spark, [("r",), ("c#",)], "langage string")
    df = create_df(
        spark, [(1, "r"), (2, "R"), (3, None), (1, "r")], "id int, langage string"
    )
    assert collect_sorted(keep_listed(df, tracked_df, max_inline)) == [
        (1, "r"),
        (1, "r"),
    ]

    questions_df = create_df(
        spark, [(1, "r|x|c#|r"), (2, "x"), (3, None)], "id int, tags string"
    )
    result_df = with_languages(questions_df, tracked_df, max_inline).select(
        "id", F.sort_array("languages")
    )
    assert collect_sorted(result_df) == [(1, ["c#", "r"]), (2, []), (3, [])]


@pytest.mark.parametrize("max_inline", [0, 2])
@pytest.mark.parametrize("ids", [[], [1], [1, None]])
def test_keep_listed_and_drop_listed_are_complementary(spark, ids, max_inline):
    df = create_df(
        spark, [("a", 1), ("a", 1), ("b", 2), ("c", None)], "text string, id int"
    )
    ids_df = create_df(spark, [(n,) for n in ids], "id int")
    union_df = keep_listed(df, ids_df, max_inline).union(
        drop_listed(df, ids_df, max_inline)
    )
    assert collect_sorted(union_df) == collect_sorted(df)


def test_running_total_spans_range_partitions_for_hot_key(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, "a", *["hot"] * 6, "z"]), n, rng.randrange(5))
        for n in range(300)
    ]
    partitioned_df = ranking.split_into_ranges(
        create_df(spark, rows, "k string, n int, v int"), "k", "n"
    )
    assert partitioned_df.filter("k = 'hot'").select("stretch").distinct().count() > 1

    totals, expected = Counter(), []
    for key, row_id, value in rows:
        totals[key] += value
        expected.append((row_id, totals[key]))
    result_df = ranking.with_running_total(
        partitioned_df, "total", F.col("v"), ["k"], ["n"]
    )
    assert collect_sorted(result_df, "n", "total") == expected


@pytest.mark.parametrize("ahead", [False, True])
def test_adjacent_value_distinguishes_nulls_from_missing_row_across_partitions(
    spark, ahead
):
    values = {n: None if n % 3 else n for n in range(30)}
    df = create_df(
        spark, [(None, n, v) for n, v in values.items()], "k string, n int, v int"
    )
    result_df = ranking.split_into_ranges(df, "k", "n")
    for name, value in [("plain", F.col("v")), ("several", ["k", "v"])]:
        result_df = ranking.with_adjacent_value(
            result_df, name, value, ["k"], ["n"], ahead
        )
    offset = 1 if ahead else -1
    assert collect_sorted(result_df, "n", "plain", "several") == [
        (
            n,
            values.get(n + offset),
            (None, values[n + offset]) if n + offset in values else None,
        )
        for n in values
    ]


def test_interval_event_counts_match_range_join(spark):
    rng = random.Random(2)
    keys = [1, 2, 2, 2, 2, 3]
    rows = [(n, rng.choice(keys), rng.randrange(99), n % 2 == 0) for n in range(400)]
    expected = []
    for row_id, key, start, is_interval in rows:
        event_times = [
            t
            for _, k, t, other_is_interval in rows
            if k == key and not other_is_interval and 0 <= t - start <= 3
        ]
        if is_interval:
            expected.append((row_id, len(event_times), min(event_times, default=None)))
    df = create_df(spark, rows, "number int, key int, moment int, is_interval boolean")
    result_df = count_events_in_intervals(df, "key", F.col("is_interval"), F.lit(3))
    assert collect_sorted(result_df, "number", "event_count", "first_event") == expected


@pytest.mark.parametrize("max_broadcast_nodes", [0, 100])
def test_page_rank_matches_power_iteration(spark, max_broadcast_nodes):
    edges = [("hub", f"n{n}", n + 1) for n in range(9)] + [
        ("n1", "n2", 5),
        ("x", "y", 1),
    ]
    weights = defaultdict(dict)
    for source, target, weight in edges:
        weights[source][target] = weights[target][source] = weight
    ranks = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(6):
        contribs = {
            node: rank / sum(weights[node].values()) for node, rank in ranks.items()
        }
        ranks = {
            node: 0.15 / len(weights)
            + 0.85 * sum(contribs[n] * w for n, w in neighbours.items())
            for node, neighbours in weights.items()
        }
    edges_df = create_df(spark, edges, "source string, target string, weight bigint")
    result_df = graph.page_rank(edges_df, 6, 0.85, max_broadcast_nodes)
    assert_same_rows(
        result_df.collect(), [(n, len(weights[n]), ranks[n]) for n in weights]
    )


def test_finds_roots_at_any_depth(spark):
    chain = [(0, None), (99, None), *((n, n - 1) for n in range(1, 21))]
    result_df = graph.find_roots(create_df(spark, chain, "node int, parent int"))
    assert collect_sorted(result_df) == [*((n, 0, n) for n in range(21)), (99, 99, 0)]


def test_finds_connected_components_of_path_and_star_graphs(spark):
    chain = random.Random(3).sample(range(120), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((250, leaf) for leaf in range(200, 250)),
        (250, 200),
    ]
    result_df = graph.connected_components(
        create_df(spark, edges, "source int, target int")
    )
    assert collect_sorted(result_df) == [(n, 0) for n in range(120)] + [
        (n, 200) for n in range(200, 251)
    ]


def test_associated_terms_must_cooccur_above_chance(spark):
    rows = (
        [(["sql"], ["how", "join"])] * 50
        + [(["css"], ["how"])] * 149
        + [(None, ["how"])]
    )
    result_df = find_associated_terms(
        create_df(spark, rows, "tags array<string>, terms array<string>")
    )
    assert collect_sorted(result_df) == [("sql", 50, "join", 50, 12.5, 0.75)]
