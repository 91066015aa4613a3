"""Predict a question's language from its title, so questions with no language tag can be counted."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.text import ANY_TEXT, words
from tagtide.functions.times import created_since
from tagtide.learning.scoring import predict_class
from tagtide.operators.parallelism import repartition_small_scan
from tagtide.operators.tagging import with_languages
from tagtide.settings import TRAINING_END
from tagtide.sources.inputs import read_tracked
from tagtide.sources.questions import read_dump
from tagtide.sources.workspace import materialize

SMOOTHING = 0.1


def predict_languages(
    train_df: DataFrame, questions: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Train on ``title`` and ``actual`` in ``train_df``; return ``predicted`` per question key.

    Naive Bayes needs only the word counts per language. These stay in a DataFrame, so rare words
    don't have to be pruned. Only the per-language totals are collected to the driver.
    """
    title_words = F.array_append(words("title"), ANY_TEXT)
    count = F.col("count")
    word_counts = materialize(
        train_df.select("actual", F.explode(title_words).alias("word"))
        .groupBy("actual", "word")
        .count()
    )
    language_totals = dict(
        sorted(word_counts.groupBy("actual").agg(F.sum(count)).collect())
    )
    if not language_totals:
        return questions.select(
            *key_cols, F.lit(None).cast("string").alias("predicted")
        )
    smoothing_total = SMOOTHING * word_counts.select("word").distinct().count()
    unseen_log_probs = [
        math.log(SMOOTHING / (total + smoothing_total))
        for total in language_totals.values()
    ]

    languages = F.lit(list(language_totals))
    class_no = F.col("class_no")
    log_likelihood = F.element_at(F.lit(unseen_log_probs), class_no) + F.log1p(
        count / SMOOTHING
    )
    # Every title contains ``ANY_TEXT`` exactly once, so its weight encodes the class prior.
    weights = word_counts.withColumn(
        "class_no", F.array_position(languages, F.col("actual")).cast("int")
    ).withColumn(
        "weight",
        F.when(F.col("word") == ANY_TEXT, F.log(count)).otherwise(log_likelihood),
    )
    predictions = predict_class(
        questions.select(*key_cols, title_words.alias("words")),
        weights,
        unseen_log_probs,
    )
    return predictions.select(
        *key_cols, F.element_at(languages, class_no).alias("predicted")
    )


def language_from_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a language from the title of every question outside the training set.

    The model trains on questions before 2021 that have exactly one tracked language. ``actual``
    holds that language for single-language questions and can be used to measure held-out accuracy.
    """
    titled_questions = repartition_small_scan(read_dump(spark, data_dir)).filter(
        F.col("title").isNotNull()
    )
    labelled = with_languages(
        titled_questions, read_tracked(spark, data_dir)
    ).withColumn("actual", F.when(F.size("languages") == 1, F.get("languages", 0)))
    is_training = F.col("actual").isNotNull() & ~created_since(TRAINING_END)
    train_df = labelled.filter(is_training)
    inference_df = labelled.filter(~is_training)
    return predict_languages(train_df, inference_df, ["id", "actual"])
