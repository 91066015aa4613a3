"""Tests that approximate aggregations match the exact results within their error bounds."""

import math

import pytest

from tagtide.plans import engagement, pushes, tag_sketches
from tests.support import fetch_sql_rows


@pytest.fixture(params=["awkward_data", "medium_data", "empty_data"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close_counts(estimates: list[tuple], exact: list[tuple]) -> None:
    """Assert that grouping keys match exactly and counts (the last column) are within tolerance."""
    approx_counts, exact_counts = (
        {row[:-1]: row[-1] for row in rows} for rows in (estimates, exact)
    )
    assert approx_counts.keys() == exact_counts.keys() and len(estimates) == len(exact)
    errors = [
        (abs(approx_counts[key] - count), count) for key, count in exact_counts.items()
    ]
    assert all(error <= max(0.15 * count, 3) for error, count in errors)
    assert sum(error <= max(0.05 * count, 2) for error, count in errors) >= 0.95 * len(
        errors
    )


def test_approx_distinct_pushers_within_error_bounds(spark, tables):
    query = """
        SELECT mois, langage, count(*), count(DISTINCT actor_id) FROM language_pushes GROUP BY ALL
    """
    estimates = pushes.approx_distinct_pushers(spark, tables).collect()
    assert_close_counts(estimates, fetch_sql_rows(tables, query))


def test_approx_distinct_questions_and_tags_within_error_bounds(spark, tables):
    query = """
        SELECT period, count(*), count(DISTINCT id), list_unique(flatten(list(tag_list)))
        FROM (SELECT *, unnest([strftime(mois, '%Y-%m'), annee::TEXT, 'all']) AS period
              FROM questions)
        GROUP BY ALL
    """
    exact = fetch_sql_rows(tables, query)
    estimates = tag_sketches.approx_distinct_tags_rollup(spark, tables).collect()
    for column_index in (2, 3):
        assert_close_counts(
            [(*row[:2], row[column_index]) for row in estimates],
            [(*row[:2], row[column_index]) for row in exact],
        )


def test_approx_heavy_tags_within_error_bounds(spark, tables):
    query = """
        SELECT annee, tag_name, count(*), sum(count(*)) OVER (PARTITION BY annee)
        FROM question_tags GROUP BY annee, tag_name
    """
    heavy_hitters = {
        row[:2]: row for row in tag_sketches.approx_heavy_tags(spark, tables).collect()
    }
    for year, tag, count, total in fetch_sql_rows(tables, query):
        if row := heavy_hitters.pop((year, tag), None):
            assert count >= 0.004 * total and row.year_total == total
            assert abs(row.estimated_questions - count) <= 0.001 * total
        else:
            assert count < 0.005 * total
    assert not heavy_hitters


def test_approx_lifetime_quantiles_within_error_bounds(spark, tables):
    query = """
        SELECT langage, annee,
               list_sort(list((epoch_us(last_activity_date) - epoch_us(creation_date)) // 1000000))
        FROM history_languages WHERE last_activity_date >= creation_date GROUP BY ALL
    """
    exact = {row[:2]: row[2] for row in fetch_sql_rows(tables, query)}
    for row in engagement.approx_question_lifetime_quantiles(spark, tables).collect():
        lifetimes = exact.pop(row[:2])
        assert row.nombre_questions == len(lifetimes) and row.p50 <= row.p90 <= row.p99
        for name, quantile in engagement.LIFETIME_QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.005) * len(lifetimes)), 1)
            max_rank = math.ceil((quantile + 0.005) * len(lifetimes))
            assert row[name] in lifetimes[min_rank - 1 : max_rank]
    assert not exact
