"""Evaluate models on held-out data or on synthetic data with known patterns."""

import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from tagtide.jobs import JOBS
from tagtide.learning import (
    answers,
    forecast,
    successors,
    title_language,
    topics,
    trajectories,
)
from tagtide.sources.schemas import QUESTION_SCHEMA
from tests.support import (
    create_df,
    question_row,
    collect_sorted,
    fetch_sql_rows,
    write_inputs,
)

MONTHLY_SCHEMA = "mois date, langage string, nombre_questions bigint"
TRACKED_SCHEMA = "langage string"
LEARNING_JOBS = [name for name, job in JOBS.items() if ".learning." in job.__module__]


@pytest.mark.parametrize("job_name", LEARNING_JOBS)
def test_models_handle_empty_and_edge_case_inputs(
    spark, empty_data, awkward_data, job_name
):
    empty_df = JOBS[job_name](spark, empty_data)
    edge_case_df = JOBS[job_name](spark, awkward_data)
    assert empty_df.collect() == [] and empty_df.dtypes == edge_case_df.dtypes
    values = [value for row in edge_case_df.collect() for value in row]
    assert values and all(
        math.isfinite(value) for value in values if isinstance(value, float)
    )


def test_language_classifier_beats_majority_class_baseline(spark, small_data):
    predictions = title_language.language_from_title(spark, small_data).collect()
    labelled = [row for row in predictions if row.actual]
    ((_, majority_count),) = Counter(row.actual for row in labelled).most_common(1)
    correct_count = sum(row.actual == row.predicted for row in labelled)
    assert (correct_count - majority_count) / len(labelled) >= 0.3

    holdout_sql = """
        SELECT id, if(count(langage) = 1, min(langage), NULL) AS label
        FROM history LEFT JOIN (SELECT id, langage FROM history_languages) USING (id)
        WHERE title IS NOT NULL
        GROUP BY id
        HAVING label IS NULL OR year(min(creation_date)) >= 2021
    """
    assert sorted(row[:2] for row in predictions) == sorted(
        fetch_sql_rows(small_data, holdout_sql)
    )


def test_out_of_vocabulary_title_falls_back_to_majority_class(spark):
    long_title = " ".join(f"word{i}" for i in range(30))
    titles = [(long_title, "java"), *[("pip", "python")] * 3]
    train_df = create_df(spark, titles, "title string, actual string")
    test_df = create_df(
        spark, [("",), ("unheard of",), ("word1 word2",)], "title string"
    )
    predictions_df = title_language.predict_languages(train_df, test_df, ["title"])
    assert collect_sorted(predictions_df) == [
        ("", "python"),
        ("unheard of", "python"),
        ("word1 word2", "java"),
    ]


def test_answer_model_meets_holdout_auc_and_calibration_thresholds(spark, small_data):
    scored = answers.answer_likelihood(spark, small_data).toPandas()
    holdout = fetch_sql_rows(
        small_data, "SELECT id FROM history WHERE year(creation_date) >= 2021"
    )
    assert sorted(scored.id) == sorted(question_id for (question_id,) in holdout)
    assert scored.probability.between(0, 1).all()

    labelled = scored.dropna()
    is_answered = labelled.answered.astype(bool)
    mean_rank = labelled.probability.rank()[is_answered].mean()
    assert (mean_rank - (is_answered.sum() + 1) / 2) / (~is_answered).sum() >= 0.66
    assert labelled.probability.mean() == pytest.approx(is_answered.mean(), abs=0.05)


def test_holdout_outcomes_do_not_leak_into_answer_model(spark, tmp_path):
    def predict_probabilities(answer_count: int) -> list[float]:
        train = [
            question_row(
                n, "2020-01-01", title=("hard", "easy")[n % 2], answer_count=n % 2
            )
            for n in range(40)
        ]
        outcome = {"answer_count": answer_count, "score": answer_count}
        holdout = [question_row(100, "2021-01-01", title="hard", **outcome)]
        holdout += [question_row(101, "2021-01-01", title="easy", **outcome)]
        data_dir = write_inputs(
            tmp_path / str(answer_count), public_questions=train + holdout
        )
        return [
            row[2] for row in collect_sorted(answers.answer_likelihood(spark, data_dir))
        ]

    hard_prob, easy_prob = predict_probabilities(0)
    assert hard_prob < 0.5 < easy_prob
    assert predict_probabilities(9) == pytest.approx([hard_prob, easy_prob])


def test_forecast_beats_seasonal_naive_baseline(spark, medium_data):
    baseline_sql = "SELECT langage, month(mois), count(*) FROM mentions WHERE annee = 2024 GROUP BY ALL"
    baseline = {row[:2]: row[2] for row in fetch_sql_rows(medium_data, baseline_sql)}
    rows = forecast.language_volume_forecast(spark, medium_data).collect()

    actuals_sql = (
        "SELECT langage, mois, count(*) FROM mentions WHERE annee = 2025 GROUP BY ALL"
    )
    assert {row[:3] for row in rows if row.actual} == set(
        fetch_sql_rows(medium_data, actuals_sql)
    )
    baseline_error = sum(
        abs(row.actual - baseline.get((row.langage, row.mois.month), 0)) for row in rows
    )
    assert sum(abs(row.actual - row.forecast) for row in rows) <= 0.9 * baseline_error


def test_forecast_ignores_target_year_and_old_spikes(spark):
    steady = [
        (date(2015 + month // 12, month % 12 + 1, 1), "r", 100) for month in range(120)
    ]
    spikes = [
        (date(year, 1, 1), name, 999_999) for year in (2014, 2025) for name in "rc"
    ]
    monthly_df = create_df(spark, steady + spikes, MONTHLY_SCHEMA)
    tracked_df = create_df(spark, [("r",), ("c",)], "langage string")
    result = (
        forecast.forecast_year(monthly_df, tracked_df, 2025)
        .orderBy("langage")
        .collect()
    )
    assert [row.forecast for row in result] == pytest.approx([0] * 12 + [100] * 12)


def test_clusters_explain_variance_in_yearly_profiles(spark, medium_data):
    profiles = defaultdict(lambda: np.zeros(30))
    yearly_sql = "SELECT tag_name, annee, count(*) FROM question_tags GROUP BY ALL"
    for tag, year, count in fetch_sql_rows(medium_data, yearly_sql):
        profiles[tag][year - 2008] = count
    result = trajectories.tag_trajectory_clusters(spark, medium_data).toPandas()

    totals = {
        tag: counts.sum() for tag, counts in profiles.items() if counts.sum() >= 10
    }
    assert dict(zip(result.tag_name, result.nombre_questions)) == totals
    assert set(result.cluster_no) == set(range(6))
    points = np.array([profiles[tag] / totals[tag] for tag in result.tag_name])
    centroids = np.array(
        [points[result.cluster_no == i].mean(axis=0) for i in range(6)]
    )
    assert np.allclose(
        result.distance, np.linalg.norm(points - centroids[result.cluster_no], axis=1)
    )
    assert (result.distance**2).sum() <= 0.7 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_recovers_synthetic_topics_and_tracks_their_shares(spark):
    # The titles are synthetic.
    subjects = {
        "regex": ("match pattern", 90, 10),
        "docker": ("container image", 10, 80),
    }
    rows = [
        question_row(1, created, tag, title=f"How do I {subject}")
        for tag, (subject, *counts) in subjects.items()
        for created, count in zip(["2022-01-05", "2024-01-05"], counts)
        for _ in range(count)
    ]
    rows += [question_row(2, "2024-01-05", None, title="How do I")] * 10
    counts_df = topics.count_topics(
        create_df(spark, rows, QUESTION_SCHEMA),
        create_df(spark, [], TRACKED_SCHEMA),
        topics=2,
    )
    result_df = topics.with_topic_shares(counts_df)

    shares = {
        frozenset(row.top_words.split()): (
            row.share_before_ai,
            row.share_with_ai,
            row.topic_share,
        )
        for row in result_df.where("mois = '2024-01-01'").collect()
    }
    assert shares == {
        frozenset({"match", "pattern"}): (0.9, 0.1, 0.1),
        frozenset({"container", "image"}): (0.1, 0.8, 0.8),
        frozenset(): (0.0, 0.1, 0.1),
    }


@pytest.mark.parametrize("is_large", [False, True])
def test_similar_successor_outranks_larger_unrelated_tag(spark, request, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    # The library names are fictional.
    histories = {
        "python|oldtest": ("assert fixture runner", 100, 2),
        "python|newtest": ("assert fixture plugin", 2, 100),
        "python|tensors": ("gradient layer", 2, 400),
        "python|webkit": ("route template", 500, 500),
        "java|applets": ("browser sandbox", 100, 2),
        "java|beans": ("inject context", 2000, 2000),
    }
    rows = [
        question_row(1, created, tags, title=f"How to {subject}")
        for tags, (subject, *counts) in histories.items()
        for created, count in zip(["2015-01-05", "2016-01-05"], counts)
        for _ in range(count)
    ]
    tracked_df = create_df(spark, [("python",), ("java",)], "langage string")
    result_df = successors.find_successors(
        create_df(spark, rows, QUESTION_SCHEMA), tracked_df
    )
    assert collect_sorted(
        result_df, "tag_name", "fading_since", "successor", "is_clear"
    ) == [
        ("applets", 2016, None, False),
        ("oldtest", 2016, "newtest", True),
    ]


def test_rare_word_determines_language_and_topic_in_large_vocabulary(spark):
    # The vocabulary is synthetic. Every filler word has a higher document frequency than "borrowck".
    filler_df = spark.range(6 * 7100).selectExpr(
        "array_join(transform(sequence(0, 9), n -> 'w' || id % 7100 || '_' || n), ' ') AS title",
        "'python' AS tags",
    )
    rust_rows = [("lifetime", "rust")] * 500 + [("lifetime borrowck", "rust")] * 4
    titles_df = filler_df.union(
        create_df(spark, [*rust_rows, ("borrowck", None)], "title string, tags string")
    )
    questions_df = titles_df.selectExpr(
        "*", "tags AS actual", "timestamp_ntz'2020-01-01' creation_date"
    )

    train_df = questions_df.dropna()
    test_df = questions_df.where("tags IS NULL")
    predictions_df = title_language.predict_languages(train_df, test_df, ["title"])
    assert collect_sorted(predictions_df) == [("borrowck", "rust")]
    counts_df = topics.count_topics(
        questions_df, create_df(spark, [], TRACKED_SCHEMA), topics=1
    )
    assert collect_sorted(counts_df, "top_words", "nombre_questions") == [
        ("", 42_600),
        ("lifetime", 505),
    ]


def test_same_subject_forms_one_topic_across_languages(spark):
    # The titles are synthetic.
    languages = {"python": "pip", "java": "maven", "rust": "cargo"}
    subject_counts = {"memory leak": 20, "install fails": 30, "": 50}
    rows = [
        question_row(1, "2020-01-01", language, title=f"{language} {tool}: {subject}")
        for language, tool in languages.items()
        for subject, count in subject_counts.items()
        for _ in range(count)
    ]
    tracked_df = create_df(
        spark, [(language,) for language in languages], TRACKED_SCHEMA
    )
    counts_df = topics.count_topics(
        create_df(spark, rows, QUESTION_SCHEMA), tracked_df, topics=2
    )
    result = collect_sorted(counts_df, "top_words", "nombre_questions")
    assert result == [("", 150), ("fails install", 90), ("leak memory", 60)]


def test_forecast_uses_full_history(spark):
    def fit_level(first_year: int) -> float:
        years = range(first_year, 2025)
        rows = [
            (date(year, month, 1), "r", 100) for year in years for month in range(1, 13)
        ]
        return (
            forecast.fit_trends(
                create_df(spark, rows, MONTHLY_SCHEMA), date(2025, 1, 1)
            )
            .first()
            .level
        )

    assert fit_level(2008) != fit_level(2012)


def test_no_clear_successor_for_language_only_overlap_or_close_runner_up(spark):
    # The library names are fictional.
    histories = {
        "python|oldlib": ("pip", 100, 2),
        "python|newlib": ("pip", 2, 100),
        "java|oldbuild": ("bundle split minify shrink", 100, 2),
        "java|bundler": ("bundle split", 2, 100),
        "java|minifier": ("minify shrink", 2, 100),
        "python": ("pip", 200, 200),
        "java": ("maven", 2000, 2000),
    }
    rows = [
        question_row(1, created, tags, title=title)
        for tags, (title, *counts) in histories.items()
        for created, count in zip(["2015-01-05", "2016-01-05"], counts)
        for _ in range(count)
    ]
    tracked_df = create_df(spark, [("python",), ("java",)], TRACKED_SCHEMA)
    result_df = successors.find_successors(
        create_df(spark, rows, QUESTION_SCHEMA), tracked_df
    )
    assert collect_sorted(result_df, "tag_name", "successor", "is_clear") == [
        ("oldbuild", "bundler", False),
        ("oldlib", None, False),
    ]
