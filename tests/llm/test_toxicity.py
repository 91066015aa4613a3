"""Tests for the CNN toxicity classifier and its thresholds. The toxic words are synthetic."""

import copy

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagtide.llm import queries, text_cnn, toxicity
from tagtide.llm.text_cnn import CnnSettings, hash_word_buckets
from tagtide.llm.words import WordHasher
from tests.llm.samples import EDGE_CASE_DOCUMENTS, create_documents_df, generate_text
from tests.support import create_df, collect_sorted

SETTINGS = CnnSettings()
LABEL_SCHEMA = "doc_id long, toxic int"
HASHER = WordHasher()


def buckets(text: str) -> np.ndarray:
    return hash_word_buckets(HASHER, text, SETTINGS)


def example(number: int) -> tuple[str, int]:
    is_toxic = number % 4 == 0
    return (
        f"{generate_text(number, 20)} {'grumpf blarg' * is_toxic} {generate_text(-number, 20)}",
        int(is_toxic),
    )


@pytest.fixture(scope="module")
def network():
    texts, labels = zip(*map(example, range(200)))
    return text_cnn.train(list(map(buckets, texts)), labels, 1 / 3, SETTINGS)


@pytest.mark.parametrize("weights", ["embeddings", "filters", "filter_bias", "weights"])
def test_training_step_matches_numerical_gradient(network, weights):
    features = buckets(example(4)[0])
    model = copy.deepcopy(network)
    model.bias -= np.log(1 / (1 - model.probability(features)) - 1)
    updated_model = copy.deepcopy(model)
    updated_model.learn(features, 0, rate=0.01, embedding_rate=0.01)
    gradient = (getattr(model, weights) - getattr(updated_model, weights)) / 0.01
    max_index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
    initial_loss = -np.log(1 - model.probability(features))
    getattr(model, weights)[max_index] += 1e-3
    numerical_gradient = (
        -np.log(1 - model.probability(features)) - initial_loss
    ) / 1e-3
    assert numerical_gradient == pytest.approx(gradient[max_index], rel=0.05)


def test_wide_filters_learn_word_order():
    def make_features(number: int) -> np.ndarray:
        phrase = "bad dog" if number % 2 else "dog bad"
        return buckets(
            f"{generate_text(number, 5)} {phrase} {generate_text(-number, 5)}"
        )

    settings = CnnSettings(word_dropout=0)
    model = text_cnn.train(
        list(map(make_features, range(600))), [n % 2 for n in range(600)], 1, settings
    )
    assert (
        np.mean(
            [
                round(model.probability(make_features(n))) == n % 2
                for n in range(600, 800)
            ]
        )
        > 0.95
    )


def test_score_includes_end_of_long_text_regardless_of_block_size(network, monkeypatch):
    filler = "unseen " * 30_000
    toxic_features = buckets(f"{filler} grumpf blarg")
    score = network.probability(toxic_features)
    assert network.probability(buckets(filler)) < 0.1 and score > 0.9
    monkeypatch.setattr(text_cnn, "BLOCK_WORDS", 30_001)
    assert network.probability(toxic_features) == pytest.approx(score)


def test_held_out_set_has_high_recall_and_low_false_positive_rate(spark, medium_data):
    scores = queries.toxicity_scores(spark, medium_data)
    labels = queries.read_table(spark, medium_data, "labels")
    held_out = scores.where("held_out").join(labels, "doc_id").toPandas()
    for predictions in (held_out.predicted, held_out.rejected):
        assert predictions[held_out.toxic == 1].mean() > 0.85
        assert predictions[held_out.toxic == 0].mean() < 0.015


def test_calibration_minimizes_errors_per_language(spark):
    groups = [("high", 0.7, 0), ("high", 0.9, 1), (None, 0.1, 0), (None, 0.305, 1)]
    rows = [(n, *group) for n, group in enumerate([*groups * 10, ("rare", 0.9, 0)])]
    scores_df = create_df(
        spark, rows, "doc_id long, lang string, score double, toxic int"
    )
    thresholds = toxicity.calibrate_thresholds(scores_df, scores_df)
    assert collect_sorted(thresholds) == [(None, 0.3), ("high", 0.71), ("rare", 0.5)]
    classified_df = toxicity.apply_thresholds(
        scores_df.replace("rare", "new"), thresholds
    )
    assert collect_sorted(
        classified_df.where("rejected <> (toxic = 1)"), "lang", "threshold"
    ) == [("new", 0.5)]


def test_drop_toxic_handles_edge_cases_and_drops_only_toxic_rows(spark):
    examples = {100 + n: example(n) for n in range(200)}
    toxic_rows = [(None, "grumpf blarg"), (4, "GRUMPF, blarg!")]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *toxic_rows,
        *((n, text, "en") for n, (text, _) in examples.items()),
    ]
    labels = [
        (None, 1),
        (2, None),
        (999, 1),
        *((n, label) for n, (_, label) in examples.items()),
    ]
    documents = create_documents_df(spark, rows)
    filtered_df = toxicity.drop_toxic(
        documents, create_df(spark, [*labels, *labels], LABEL_SCHEMA)
    )
    assert filtered_df.dtypes == documents.dtypes
    is_toxic = F.lower("text").contains("grumpf").eqNullSafe(True)
    assert collect_sorted(filtered_df) == collect_sorted(documents.where(~is_toxic))


def test_training_sample_respects_size_limits(spark, monkeypatch):
    samples = []
    monkeypatch.setattr(
        text_cnn, "train", lambda texts, labels, **_: samples.append(labels)
    )
    documents = create_documents_df(spark, [(n, f"{n:0100}") for n in range(200)])
    labels = create_df(spark, [(n, int(n < 30)) for n in range(200)], LABEL_SCHEMA)
    for limit in ({"max_examples": 40}, {"max_example_chars": 1000}):
        toxicity.train_classifier(documents, labels, toxicity.ToxicitySettings(**limit))
    assert [(len(sample), sum(sample)) for sample in samples] == [(40, 20), (10, 5)]


def test_no_documents_are_rejected_without_labels(spark, odd_documents):
    screened = toxicity.screen_documents(
        odd_documents, create_df(spark, [], LABEL_SCHEMA)
    ).collect()
    assert len(screened) == len(EDGE_CASE_DOCUMENTS)
    assert {(round(row.score, 9), row.rejected) for row in screened} == {(0.1, False)}
