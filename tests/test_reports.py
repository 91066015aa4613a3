"""Test reports against hand-computed results, covering ties, gaps and nulls."""

from datetime import date, timedelta

import pytest

from tagtide.jobs import JOBS
from tests.support import (
    assert_same_rows,
    at,
    message_row,
    page_row,
    question_object,
    question_row,
    write_inputs,
)

TRACKED = [("c", 1), ("go", 2), ("r", 3)]


def make_questions_by_day(
    *groups: tuple[str, str | None, int], first_id: int = 0
) -> list[dict]:
    """Build `count` question rows for each (day, tags, count) group, with sequential IDs."""
    day_tags = [(day, tags) for day, tags, count in groups for _ in range(count)]
    return [
        question_row(n, *question)
        for n, question in enumerate(day_tags, start=first_id)
    ]


def make_questions_by_tags(tag_counts: dict[str | None, int]) -> list[dict]:
    """Build the given number of question rows for each tag string, all on the same day."""
    return make_questions_by_day(
        *(("2020-01-05", tags, count) for tags, count in tag_counts.items())
    )


@pytest.fixture
def report(spark, tmp_path):
    def run_job(job: str, **tables: list) -> list:
        data_dir = write_inputs(tmp_path, tracked_languages=TRACKED, **tables)
        return JOBS[job](spark, data_dir).collect()

    return run_job


def test_change_point_selects_best_split_and_earliest_on_tie(report):
    months = [f"{2017 + n // 12}-{n % 12 + 1:02}-09" for n in range(14)]
    steady = [(day, "c", 1) for day in months]
    step_down = [(day, "r", 3) for day in months[:7]]
    questions = make_questions_by_day(*steady, *step_down, ("2016-12-31", "go", 5))
    assert_same_rows(
        report("language_change_point", public_questions=questions),
        [("c", date(2017, 7, 1), 1.0, 1.0), ("r", date(2017, 8, 1), 3.0, 0.0)],
    )


def test_fashion_cycle_ends_below_half_of_peak_or_at_empty_year(report):
    tags_by_year = {2010: "c|c|r|r", 2011: "c|r|r|r", 2013: "c|go", 2014: "go"}
    questions = make_questions_by_day(
        *((f"{year}-06-01", tags, 1) for year, tags in tags_by_year.items())
    )
    assert_same_rows(
        report("language_fashion_cycles", public_questions=questions),
        [
            ("c", 2010, 0.5, 2010, 2011, "faded"),
            ("go", 2014, 1.0, 2013, 2014, "rising"),
            ("r", 2011, 0.75, 2010, 2011, "faded"),
        ],
    )


def test_language_counts_as_vanished_at_exactly_ten_percent_of_peak(report):
    questions = make_questions_by_day(
        ("2010-01-05", "c|r", 9), ("2010-12-05", "c", 1), ("2015-03-07", "c|r", 1)
    )
    assert_same_rows(
        report("vanished_languages", public_questions=questions),
        [("c", date(2010, 12, 1), 10, 1, date(2015, 3, 7))],
    )


def test_release_effect_is_measured_against_pre_release_trend(report):
    pre_release = [(f"{2018 + n // 12}-{n % 12 + 1:02}-09", "go", n) for n in range(24)]
    post_release = [
        ("2020-01-31", "go|r", 7),
        ("2021-01-31", "go|r", 6),
        ("2021-02-01", "r", 5),
    ]
    questions = make_questions_by_day(*pre_release, *post_release)
    releases = [(1, "dated", date(2020, 1, 15)), (2, "undated", None)]
    # The linear trend predicts 25 to 36 questions a month for the year after the release month.
    assert_same_rows(
        report(
            "release_counterfactual", public_questions=questions, ai_releases=releases
        ),
        [
            (1, "c", 0.0, 0.0, 0, 0.0),
            (1, "go", 1.0, 366.0, 6, -360.0),
            (1, "r", 0.0, 0.0, 6, 6.0),
        ],
    )


def test_real_decline_requires_fewer_questions_and_fewer_pushes(report):
    before, after = date(2021, 5, 1), date(2024, 5, 1)
    pushes = [(before, "C", 5), (before, "C", 5), (after, "c", 10), (after, "c", None)]
    pushes += [(before, "Go", 5), (after, "Go", 4), (after, "Go ", 9), (after, "R", 1)]
    questions = make_questions_by_day(
        ("2021-12-31", "c|go|r", 2), ("2024-01-01", "c", 1), ("2023-01-01", "go", 9)
    )
    assert_same_rows(
        report("decline_diagnosis", lake_questions=questions, push_activity=pushes),
        [
            ("c", 2, 1, 10, 10, "less_need_to_ask"),
            ("go", 2, 0, 5, 4, "real_decline"),
            ("r", 2, 0, 0, 1, "no_baseline"),
        ],
    )


def test_ties_share_rank_and_previous_rank_is_null_after_gap(report):
    questions = make_questions_by_day(
        ("2020-01-05", "c|c|go|r", 1), ("2020-02-05", "r", 1), ("2020-04-05", "r", 1)
    )
    assert_same_rows(
        report("language_share_rank", public_questions=questions),
        [
            (date(2020, 1, 1), "c", 2, 0.5, 1, None),
            (date(2020, 1, 1), "go", 1, 0.25, 2, None),
            (date(2020, 1, 1), "r", 1, 0.25, 2, None),
            (date(2020, 2, 1), "r", 1, 1.0, 1, 2),
            (date(2020, 4, 1), "r", 1, 1.0, 1, None),
        ],
    )


def test_inactivity_gap_requires_at_least_thirty_days(report):
    questions = make_questions_by_day(
        ("2021-01-01", "c|go|r", 1), ("2021-01-31", "go", 1), ("2021-02-01", "c", 1)
    )
    assert_same_rows(
        report("language_silent_spells", public_questions=questions),
        [
            ("c", date(2021, 1, 2), date(2021, 1, 31), 30, True),
            ("r", date(2021, 1, 2), date(2021, 2, 1), 31, False),
        ],
    )


def test_pushes_are_deduplicated_and_weighted_by_bytes(report):
    languages = [
        ("a/b", [("C", 1), ("c", 2), ("Go", 1), ("R", 0), (None, 9)]),
        ("a/c", [("C", 5)]),
    ]
    pushes = [(1, "a/b"), (1, "a/b"), (2, "a/b"), (3, "a/c"), (4, "A/C")]
    events = [(n, "PushEvent", at("2025-01-09"), repo) for n, repo in pushes]
    assert_same_rows(
        report(
            "push_volume_byte_weighted", repo_events=events, repo_languages=languages
        ),
        [(date(2025, 1, 1), "c", 2.5, 2), (date(2025, 1, 1), "go", 0.5, 1)],
    )


def test_questions_per_push_requires_pushes_but_allows_zero_questions(report):
    may = date(2024, 5, 1)
    result = report(
        "questions_per_push",
        lake_questions=make_questions_by_day(
            ("2024-05-09", "c|r", 2), ("2025-01-09", "c", 1)
        ),
        push_activity=[
            (may, "C", 400),
            (may, "Go", 10),
            (may, "R", 0),
            (may, "Make", 5),
        ],
        repo_events=[(1, "PushEvent", at("2025-01-09"), "a/b")],
        repo_languages=[("a/b", [("C", 1)])],
    )
    archive_row = (date(2025, 1, 1), "c", "archive", 1, 1, 1000.0)
    manual_rows = [(may, "c", "manual", 2, 400, 5.0), (may, "go", "manual", 0, 10, 0.0)]
    assert_same_rows(result, [*manual_rows, archive_row])


def test_question_is_attributed_once_to_language_of_its_libraries(report):
    no_language_tag = [
        ("2020-01-05", tags, 1) for tags in ("plots|frames", "stray", None)
    ]
    questions = make_questions_by_day(
        ("2020-01-05", "r|plots|frames", 3),
        *no_language_tag,
        ("2020-02-05", "plots", 2),
    )
    assert_same_rows(
        report("attributed_language_by_month", public_questions=questions),
        [(date(2020, 1, 1), "r", 3, 1, 0.25), (date(2020, 2, 1), "r", 0, 2, 1.0)],
    )


def test_volume_scaling_is_limited_to_backfill_only_days(report):
    history = make_questions_by_day(
        ("2022-08-05", "r", 2), ("2022-08-05", "css", 1), ("2022-09-30", "r", 4)
    )
    lake = make_questions_by_day(
        ("2022-10-01", "r", 2), ("2026-06-16", "r", 2), ("2026-06-17", "{r}", 10)
    )
    assert_same_rows(
        report(
            "comparable_volume_by_month", public_questions=history, lake_questions=lake
        ),
        [
            (date(2022, 8, 1), 3, 2, False, 3.0),
            (date(2022, 9, 1), 4, 4, False, 4.0),
            (date(2022, 10, 1), 2, 2, True, 3.0),
            (date(2026, 6, 1), 12, 12, True, 13.0),
        ],
    )


def test_version_history_tracks_every_change_across_partitions(report, as_if_large):
    snapshots = [
        (1, "r", 0),
        (2, "r", 0),
        (3, "r", None),
        (3, "go", None),
        (4, "go", None),
        (5, "r", 0),
    ]
    messages = [
        message_row(
            n, f"2026-06-0{day}", question_object(1, title="t", tags=[tag], score=score)
        )
        for n, (day, tag, score) in enumerate(snapshots)
    ]
    stored = question_row(1, "2026-05-01", "{r}", title="t", score=0, answer_count=0)
    delivered = [*messages[::-1], *messages, message_row(9, "2026-06-09", b"invalid")]
    june_3 = at("2026-06-03")
    june_5 = at("2026-06-05")
    assert_same_rows(
        report(
            "question_version_history",
            stored_questions=[stored],
            question_messages=delivered,
        ),
        [
            (1, 1, "t", "r", 0, 0, None, june_3, False),
            (1, 2, "t", "r", None, 0, june_3, june_3, False),
            (1, 3, "t", "go", None, 0, june_3, june_5, True),
            (1, 4, "t", "r", 0, 0, june_5, None, True),
        ],
    )


def test_growth_requires_prior_year_and_missing_years_are_zero_filled(report):
    questions = make_questions_by_day(
        ("2010-03-01", "c|c", 1), ("2011-03-01", "c", 3), ("2012-03-01", "go", 1)
    )
    assert_same_rows(
        report("language_year_over_year", public_questions=questions),
        [
            *[(2010, "c", 2, None, 2), (2011, "c", 3, 0.5, 5), (2012, "c", 0, -1.0, 5)],
            *[
                (2010, "go", 0, None, 0),
                (2011, "go", 0, None, 0),
                (2012, "go", 1, None, 1),
            ],
            *[(year, "r", 0, None, 0) for year in (2010, 2011, 2012)],
        ],
    )


def test_release_windows_span_ninety_days_and_release_day_counts_as_after(report):
    boundary_counts = {
        "2020-12-31": 9,
        "2021-01-01": 2,
        "2021-04-01": 1,
        "2021-06-29": 2,
        "2021-06-30": 9,
    }
    questions = make_questions_by_day(
        *((day, "r", count) for day, count in boundary_counts.items()),
        ("2021-05-01", "c#", 1),
    )
    day = date(2021, 4, 1)
    releases = [(1, "dated", day), (2, "undated", None)]
    zero_count_rows = [
        (1, name, day, 0, 0, None)
        for name in "python javascript java scala rust".split()
    ]
    assert_same_rows(
        report(
            "release_before_after", public_questions=questions, ai_releases=releases
        ),
        [(1, "r", day, 2, 3, 0.5), (1, "c#", day, 0, 1, None), *zero_count_rows],
    )


def test_non_ai_share_is_null_when_month_has_only_ai_questions(report):
    january = [
        ("2020-01-05", tags, 1) for tags in ("python|nlp|nlp", "python", "Python", None)
    ]
    questions = make_questions_by_day(
        *january, ("2020-02-05", "nlp", 1), ("2016-12-31", "python", 1)
    )
    assert_same_rows(
        report("python_ai_tag_share", public_questions=questions),
        [
            (date(2020, 1, 1), 4, 2, 1, 1, 0.5, 1 / 3),
            (date(2020, 2, 1), 1, 0, 1, 0, 0.0, None),
        ],
    )


def test_flags_anomalies_above_double_or_below_half_weekday_median(report):
    sundays = [date(2017, 1, 1) + timedelta(weeks=n) for n in range(11)]
    counts = [2, 2, 2, 2, 2, 2, 2, 4, 5, 0, 1]
    questions = make_questions_by_day(
        *((str(day), None, count) for day, count in zip(sundays, counts))
    )
    result = report("volume_trend_and_anomalies", public_questions=questions)
    assert len(result) == 71
    assert_same_rows(
        [
            row
            for row in result
            if row.jour in (sundays[0], *sundays[6:]) or row.anomaly
        ],
        [
            (sundays[0], 2, None, None, None, None),
            (sundays[6], 2, 2 / 7, 8 / 28, None, None),
            (sundays[7], 4, 4 / 7, 10 / 28, 2, None),
            (sundays[8], 5, 5 / 7, 13 / 28, 2, "spike"),
            (sundays[9], 0, 0.0, 11 / 28, 2, "drop"),
            (sundays[10], 1, 1 / 7, 10 / 28, 2, None),
        ],
    )


def test_correlation_requires_three_pairs_and_nonzero_variance(report):
    questions = make_questions_by_day(*((f"2020-0{n}-09", "c", n) for n in (1, 2, 3)))
    questions += make_questions_by_day(
        *((f"2020-0{n}-09", "r", 1) for n in (1, 2, 3)), first_id=10
    )
    pushes = [(date(2020, n, 1), name, 50 - 10 * n) for n in (2, 3, 4) for name in "CR"]
    sparse_lags = [(-1, 1, None), (0, 2, None), (2, 2, None), (3, 1, None)]
    assert_same_rows(
        report(
            "question_push_lag_correlation",
            public_questions=questions,
            push_activity=pushes,
        ),
        [
            ("c", 1, 3, -1.0),
            ("r", 1, 3, None),
            *((name, *lag) for name in "cr" for lag in sparse_lags),
        ],
    )


def test_asker_migration_spans_gap_years_and_breaks_ties_alphabetically(report):
    activity = [
        (1, 2010, "r|c"),
        (1, 2011, "css"),
        (1, 2013, "go"),
        (2, 2012, "c"),
        (2, 2013, "c"),
    ]
    activity += [(None, 2012, "r"), (None, 2013, "r"), (3, 2013, "r")]
    questions = [
        question_row(n, f"{year}-05-01", tags, owner_user_id=user_id)
        for n, (user_id, year, tags) in enumerate(activity)
    ]
    assert_same_rows(
        report("asker_language_migration", public_questions=questions),
        [(2013, "c", "c", 1, 0.5), (2013, "c", "go", 1, 0.5)],
    )


def test_coverage_assigns_each_row_to_first_matching_category(report):
    lake = make_questions_by_day(
        *(("2022-09-05", tags, 1) for tags in (None, "", "{r}", "css|r", "R"))
    )
    history = make_questions_by_day(("2022-09-05", "c|r", 2), ("2007-12-31", "r", 1))
    september = date(2022, 9, 1)
    assert_same_rows(
        report("coverage_by_month", public_questions=history, lake_questions=lake),
        [
            (september, "history", 2, 0, 0, 2, 0, 1.0),
            (september, "lake", 5, 2, 1, 1, 1, 0.2),
        ],
    )


def test_cleaning_removes_duplicates_and_parses_braced_tags(report):
    history = [question_row(1, "2022-09-05", "r|r")]
    lake = [
        question_row(1, "2022-09-05", "r"),
        question_row(2, "2022-09-06", '{" Go",css}'),
    ]
    assert_same_rows(
        report(
            "clean_language_by_month", public_questions=history, lake_questions=lake
        ),
        [(date(2022, 9, 1), "r", 3, 1, -2), (date(2022, 9, 1), "go", 0, 1, 1)],
    )


def test_rollup_subtotals_count_multi_language_question_once(report):
    answered = {
        "answer_count": 2,
        "accepted_answer_id": 7,
        "score": -3,
        "comment_count": 4,
    }
    questions = [
        question_row(1, "2010-05-01", "c|r|r", **answered),
        question_row(2, "2011-05-01", "r", favorite_count=1),
        question_row(3, "2011-05-01", "css", **answered),
    ]
    stats_2010 = (1, 1.0, 1.0, -3.0, 4, 0)
    stats_2011 = (1, 0.0, 0.0, None, 0, 1)
    stats_total = (2, 0.5, 0.5, -3.0, 4, 1)
    assert_same_rows(
        report("answer_rates_rollup", public_questions=questions),
        [
            *[
                ("2010", "c", *stats_2010),
                ("2010", "r", *stats_2010),
                ("2010", "*", *stats_2010),
            ],
            *[("2011", "r", *stats_2011), ("2011", "*", *stats_2011)],
            *[
                ("*", "c", *stats_2010),
                ("*", "r", *stats_total),
                ("*", "*", *stats_total),
            ],
        ],
    )


def test_top_questions_are_deduplicated_by_highest_score(report):
    records = [(1, 5, None), (1, 5, "b"), (1, 4, "a"), (2, 5, "c"), (3, None, "d")]
    records += [(n, 0, "e") for n in range(10, 20)]
    lake = [
        question_row(n, "2023-05-01", "r", score=score, title=t)
        for n, score, t in records
    ]
    remaining_rows = [("r", 2023, rank, rank + 7, 0, "e") for rank in range(3, 11)]
    assert_same_rows(
        report("top_questions_by_language", lake_questions=lake),
        [("r", 2023, 1, 1, 5, "b"), ("r", 2023, 2, 2, 5, "c"), *remaining_rows],
    )


def test_inventory_counts_rows_distinct_questions_and_distinct_days(report):
    daily = question_row(
        1, "2026-06-02 08:00", file_name="questions_2026-06-02.parquet"
    )
    lake = [
        daily,
        daily,
        question_row(1, "2026-06-02 08:00"),
        question_row(2, "2026-06-02 09:00"),
    ]
    assert_same_rows(
        report("lake_month_inventory", lake_questions=lake),
        [
            (
                date(2026, 6, 1),
                "2026-06",
                2,
                4,
                2,
                1,
                at("2026-06-02 08:00"),
                at("2026-06-02 09:00"),
            )
        ],
    )


@pytest.mark.parametrize(
    "job, expected",
    [
        ("push_volume_by_month", [("C", 4), ("c", 2), ("R", 3)]),
        (
            "push_concentration",
            [("c", 4, 2, "a/b", 0.5, 2.0), ("r", 3, 2, "a/c", 2 / 3, 1.5)],
        ),
    ],
)
def test_push_counts_once_per_repository_language(report, job, expected):
    languages_by_repo = {"a/b": ["C", "C", "c", None], "a/c": ["C", "R"], "a/d": ["R"]}
    languages = [
        (repo, [(name, 0) for name in names])
        for repo, names in languages_by_repo.items()
    ]
    pushes = [
        (1, "a/b"),
        (1, "a/b"),
        (2, "a/b"),
        (3, "a/c"),
        (4, "a/c"),
        (5, "a/d"),
        (6, None),
    ]
    events = [(n, "PushEvent", at("2025-01-09"), repo) for n, repo in pushes]
    events.append((7, "ForkEvent", at("2025-01-09"), "a/d"))
    assert_same_rows(
        report(job, repo_events=events, repo_languages=languages),
        [(date(2025, 1, 1), *row) for row in expected],
    )


def test_running_totals_skip_failed_pages_and_reset_per_run(report):
    item = question_object(1)
    pages = [
        page_row(1, [item, item, {"question_id": 2}, 5], langage="r"),
        page_row(2, [item], langage="r", http_status=502),
        page_row(3, [item], langage="c"),
        page_row(4, [item], langage="r", run_id=2),
    ]
    assert_same_rows(
        report("backfill_page_counters", backfill_pages=pages),
        [
            (1, 1, "r", 2, 2, 2, 2),
            (2, 1, "r", 0, 0, 2, 2),
            (3, 1, "c", 1, 0, 1, 3),
            (4, 2, "r", 1, 0, 1, 1),
        ],
    )


def test_backfill_filter_uses_inclusive_bounds_and_exact_tag_match(report):
    start = "2022-09-25 05:56:32"
    end = "2026-06-17 08:55:10"
    records = [(3, start), (3, end), (2, end), (1, end), (4, "2026-06-17 08:55:11")]
    items = [
        *(question_object(*record) for record in records),
        question_object(5, start, tags=["Python"]),
    ]
    assert_same_rows(
        report("backfill_request_filter", backfill_pages=[page_row(1, items)]),
        [
            ("python", 3, at(start), 2, 1),
            ("python", 1, at(end), 1, 2),
            ("python", 2, at(end), 1, 3),
        ],
    )


def test_affinity_requires_three_questions_and_lift_includes_untagged_questions(report):
    tag_counts = {"b|a|a": 3, "a|c": 2, "b": 1, None: 3, "{a,b}": 1}
    questions = make_questions_by_tags(tag_counts)
    assert_same_rows(
        report("tag_pair_affinity", public_questions=questions),
        [("a", "b", 3, 5, 4, 0.5, 1.5)],
    )


def test_frequent_tag_stacks_include_their_subsets(report):
    tag_counts = {"c|b|a": 3, "a|b|d": 2, None: 5}
    questions = make_questions_by_tags(tag_counts)
    assert_same_rows(
        report("frequent_tag_stacks", public_questions=questions),
        [
            ("a|b", 2, 5, 0.5),
            ("a|c", 2, 3, 0.3),
            ("b|c", 2, 3, 0.3),
            ("a|b|c", 3, 3, 0.3),
        ],
    )


def test_companion_tags_include_languages_and_break_ties_alphabetically(report):
    questions = make_questions_by_day(
        *(("2020-01-05", tags, 1) for tags in ("r|z|z", "r|z|c", "r|b", "r"))
    )
    r_companions = [(1, "z", 2, 0.5), (2, "b", 1, 0.25), (3, "c", 1, 0.25)]
    c_companions = [(1, "r", 1, 1.0), (2, "z", 1, 1.0)]
    assert_same_rows(
        report("companion_tags", public_questions=questions),
        [
            *(("r", 2020, *row) for row in r_companions),
            *(("c", 2020, *row) for row in c_companions),
        ],
    )


def test_emerging_tags_use_gain_over_previous_calendar_year(report):
    groups = [
        ("2008-05-01", "back", 9),
        ("2009-05-01", "flat", 2),
        ("2010-05-01", "back|flat|r", 2),
    ]
    assert_same_rows(
        report(
            "emerging_untracked_tags", public_questions=make_questions_by_day(*groups)
        ),
        [
            (2009, 1, "flat", 2, 0, date(2009, 5, 1)),
            (2010, 1, "back", 2, 0, date(2008, 5, 1)),
        ],
    )


def test_star_graph_page_rank_matches_closed_form(report, as_if_large):
    tag_counts = {"hub|a": 3, "hub|b": 1, "c": 1}
    questions = make_questions_by_tags(tag_counts)
    # Leaves link only to the hub, so each iteration updates its rank h to 0.05 + 0.85 * (1 - h).
    prev_rank, hub_rank = (
        0.9 / 1.85 + (1 / 3 - 0.9 / 1.85) * (-0.85) ** n_iter for n_iter in (19, 20)
    )
    leaves = [
        ("a", 1, 0.05 + 0.85 * 0.75 * prev_rank),
        ("b", 1, 0.05 + 0.85 * 0.25 * prev_rank),
    ]
    result = report("tag_centrality", public_questions=questions)
    assert_same_rows(result, [("hub", 2, hub_rank), *leaves])


def test_ecosystems_include_edges_at_exactly_five_percent_threshold(
    report, as_if_large
):
    tag_counts = {"a|b": 2, "b|c": 2, "b": 36, "x|y": 2, "x": 39, "p|q": 1}
    questions = make_questions_by_tags(tag_counts)
    singletons = [
        ("x", 41, "x", 1),
        ("y", 2, "y", 1),
        ("p", 1, "p", 1),
        ("q", 1, "q", 1),
    ]
    assert_same_rows(
        report("tag_ecosystems", public_questions=questions),
        [("a", 2, "b", 3), ("b", 40, "b", 3), ("c", 2, "b", 3), *singletons],
    )


def test_parent_tag_is_language_or_has_more_questions(report, as_if_large):
    tag_counts = {"axes|plots": 1, "plots|r": 1, "plots|go": 1, "x|y": 1}
    questions = make_questions_by_tags(tag_counts)
    assert_same_rows(
        report("tag_language_attribution", public_questions=questions),
        [
            *[("axes", "plots", "go", 2, "go"), ("plots", "go", "go", 1, "go")],
            *[("go", None, "go", 0, "go"), ("r", None, "r", 0, "r")],
            *[("x", None, "x", 0, None), ("y", None, "y", 0, None)],
        ],
    )
