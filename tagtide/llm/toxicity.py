"""Toxicity screening with a convolutional classifier and per-language rejection thresholds."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.llm import text_cnn
from tagtide.llm.tasks import (
    broadcast_dataclass,
    make_text_udf,
    unique_column_name,
    whole_text,
)
from tagtide.llm.text_cnn import CnnSettings, TextCnn, hash_word_buckets
from tagtide.llm.words import WordHasher
from tagtide.operators.lookup import lookup
from tagtide.sources.workspace import materialize

DEFAULT_THRESHOLD = 0.5
THRESHOLD_STEPS = 100
# Shifting a threshold by 0.1 must avoid more than one error, so rare languages keep the default.
THRESHOLD_SHIFT_PENALTY = 10


@dataclass(frozen=True)
class ToxicitySettings:
    """Column names, network settings and training sample limits.

    Only the sample is collected to the driver: at most ``max_examples`` distinct, untruncated
    texts totalling at most ``max_example_chars``, with up to half going to the minority class.
    """

    max_examples: int = 6000
    max_example_chars: int = 32_000_000
    network: CnnSettings = CnnSettings()
    id_column: str = "doc_id"
    text_column: str = "text"
    language_column: str = "lang"
    label_column: str = "toxic"


DEFAULTS = ToxicitySettings()


def _clean_labels(labels: DataFrame, settings: ToxicitySettings) -> DataFrame:
    """Return one ``(id, label)`` per id, ignoring non-binary labels. Conflicts resolve to 1."""
    label = F.col(settings.label_column).try_cast("int")
    return (
        labels.filter(label.isin(0, 1))
        .groupBy(F.col(settings.id_column).alias("id"))
        .agg(F.max(label).alias("label"))
    )


def _sample_examples(
    candidates: DataFrame, label_counts: dict[int, int], settings: ToxicitySettings
) -> dict[int, int]:
    """Sample the lowest text hashes, regardless of row order, and return ``{text_hash: label}``."""
    sampled_labels = {}
    rows_left = settings.max_examples
    chars_left = settings.max_example_chars
    for label, labels_left in zip(
        sorted(label_counts, key=lambda n: (label_counts[n], n)), (2, 1)
    ):
        row_budget = rows_left // labels_left
        char_budget = chars_left // labels_left
        # Downsample first so the sort before the limit stays small for any input size.
        sample_fraction = (2 * row_budget + 100) / max(label_counts[label], 1)
        downsampled = candidates.filter(
            F.col("text_hash") / 2.0**64 + 0.5 <= sample_fraction
        )
        for example in (
            downsampled.filter(F.col("label") == label)
            .orderBy("text_hash")
            .take(row_budget)
        ):
            if example.chars <= char_budget:
                sampled_labels[example.text_hash] = label
                char_budget = char_budget - example.chars
                chars_left = chars_left - example.chars
                rows_left -= 1
    return sampled_labels


def train_classifier(
    documents: DataFrame, labels: DataFrame, settings: ToxicitySettings = DEFAULTS
) -> TextCnn:
    """Train the classifier on a bounded sample of labelled documents, deduplicated by text."""
    text = whole_text(settings.text_column)
    texts = documents.select(
        F.col(settings.id_column).alias("id"),
        text.alias("text"),
        F.xxhash64(text).alias("text_hash"),
    )
    candidates = materialize(
        texts.select("id", "text_hash", F.length("text").alias("chars"))
        .join(_clean_labels(labels, settings), "id")
        .groupBy("text_hash", "chars")
        .agg(F.max("label").alias("label"))
    )
    label_counts = {0: 0, 1: 0, **dict(candidates.groupBy("label").count().collect())}
    sampled_labels = _sample_examples(candidates, label_counts, settings)
    sampled_hashes = pa.table({"text_hash": pa.array(list(sampled_labels), pa.int64())})
    sample = (
        texts.join(
            F.broadcast(documents.sparkSession.createDataFrame(sampled_hashes)),
            "text_hash",
        )
        .select("text_hash", "text")
        .distinct()
        .toArrow()
        .sort_by("text_hash")
    )
    hasher = WordHasher()
    return text_cnn.train(
        [
            hash_word_buckets(hasher, text.as_py(), settings.network)
            for text in sample["text"]
        ],
        [sampled_labels[text_hash] for text_hash in sample["text_hash"].to_pylist()],
        prior_odds=(label_counts[1] + 0.1) / (label_counts[0] + 0.9),
        settings=settings.network,
    )


def with_score(
    documents: DataFrame, network: TextCnn, settings: ToxicitySettings = DEFAULTS
) -> DataFrame:
    """Add ``score``, the toxicity probability, computed solely from each row's full text."""
    get_network = broadcast_dataclass(documents.sparkSession, network)

    def make_scorer() -> Callable[[str], float]:
        hasher, model = WordHasher(), get_network()
        return lambda text: model.probability(
            hash_word_buckets(hasher, text, settings.network)
        )

    return documents.withColumn(
        "score", make_text_udf(make_scorer, "double")(settings.text_column)
    )


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, settings: ToxicitySettings = DEFAULTS
) -> DataFrame:
    """Find the ``threshold`` per ``language`` that minimizes errors on all its labelled rows.

    Distance from 0.5 is penalized. Ties go to the threshold closest to 0.5, then to the lower one.
    """
    score_bin = F.floor(F.col("score") * THRESHOLD_STEPS)
    histogram = (
        scored.select(settings.id_column, settings.language_column, score_bin)
        .toDF("id", "language", "step")
        .join(_clean_labels(labels, settings), "id")
        .groupBy("language", "step", "label")
        .count()
    )
    is_error = (F.col("step") >= F.col("cut")) != (F.col("label") == 1)
    threshold = F.col("cut") / THRESHOLD_STEPS
    shift = F.abs(threshold - DEFAULT_THRESHOLD)
    cost = F.struct(F.col("errors") + THRESHOLD_SHIFT_PENALTY * shift, shift, threshold)
    return (
        histogram.withColumn(
            "cut", F.explode(F.sequence(F.lit(1), F.lit(THRESHOLD_STEPS - 1)))
        )
        .groupBy("language", "cut")
        .agg(F.sum(F.col("count") * is_error.cast("int")).alias("errors"))
        .groupBy("language")
        .agg(F.min_by(threshold, cost).alias("threshold"))
    )


def apply_thresholds(
    scored: DataFrame, thresholds: DataFrame, settings: ToxicitySettings = DEFAULTS
) -> DataFrame:
    """Add the per-language ``threshold`` (default 0.5) and a ``rejected`` flag."""
    join_key = unique_column_name(scored, "language_hash")
    keyed_scores = scored.drop("threshold").withColumn(
        join_key, F.xxhash64(settings.language_column)
    )
    keyed_thresholds = thresholds.select(
        F.xxhash64("language").alias(join_key), "threshold"
    )
    return (
        lookup(keyed_scores, keyed_thresholds, join_key, settings.id_column)
        .drop(join_key)
        .withColumn("threshold", F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD)))
        .withColumn("rejected", F.col("score") >= F.col("threshold"))
    )


def screen_documents(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = DEFAULTS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Train the classifier, score each document once, and apply per-language thresholds.

    Returns the id, the language, the columns in ``carry``, ``score``, ``threshold`` and
    ``rejected``. Other columns are ignored. Null text is scored as empty, and text is never
    truncated. Null is treated as a separate language. Rows with null ids are classified but
    excluded from training, and duplicate rows get the same result. If either class has no
    examples, every score is the smoothed rate of toxic labels, or 0.1 if there are no labels.
    """
    network = train_classifier(documents, labels, settings)
    columns = (settings.id_column, settings.language_column, *carry, "score")
    scored = materialize(with_score(documents, network, settings).select(*columns))
    return apply_thresholds(
        scored, calibrate_thresholds(scored, labels, settings), settings
    )


def drop_toxic(
    documents: DataFrame, labels: DataFrame, settings: ToxicitySettings = DEFAULTS
) -> DataFrame:
    """Return the rows that pass ``screen_documents``, unchanged. No text is shuffled."""
    input_columns = (settings.id_column, settings.text_column, settings.language_column)
    struct_column = unique_column_name(documents, "row")
    wrapped = documents.select(*input_columns, F.struct("*").alias(struct_column))
    screened = screen_documents(wrapped, labels, settings, carry=[struct_column])
    return screened.filter(~F.col("rejected")).select(f"{struct_column}.*")
