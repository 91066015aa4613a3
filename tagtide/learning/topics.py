"""Discover topics in question titles and track their monthly shares.

A topic is an anchor word plus the words that co-occur with it in titles. Language-specific words
are down-weighted so that topics capture question types rather than programming languages.
"""

from datetime import date

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.functions.text import words
from tagtide.functions.times import month_start
from tagtide.learning.scoring import predict_class
from tagtide.operators.association import find_associated_terms
from tagtide.operators.lookup import lookup
from tagtide.operators.parallelism import repartition_small_scan
from tagtide.operators.ranking import top_per_group
from tagtide.operators.series import scalar_aggregate
from tagtide.operators.tagging import with_languages
from tagtide.settings import AI_ASSISTANTS_START
from tagtide.sources.inputs import read_tracked
from tagtide.sources.questions import read_questions
from tagtide.sources.workspace import materialize, materialize_and_measure

TOPICS = 20
WORDS_PER_TOPIC = 5
CANDIDATES_PER_TOPIC = 4
MIN_DRIFT = 0.002
# Two words share a topic if their co-occurrence rate, in either direction, is this far above chance.
SAME_TOPIC_EXCESS = 0.3
# Minimum weight, relative to the topic's top word, for a word to appear in the topic label.
NAMING_SHARE = 0.15
COMPARISON_WINDOW_MONTHS = 36


def compute_word_weights(titles: DataFrame, title_count: int) -> DataFrame:
    """Return each ``word`` with its document frequency (``titles``) and ``weight``.

    The weight is IDF times language neutrality. Neutrality is 1 for a word whose language
    distribution matches the corpus, and approaches 0 for a word specific to one language.
    """
    counts = materialize(
        titles.select("languages", F.explode("words").alias("word"))
        .select("word", F.posexplode_outer("languages").alias("place", "langage"))
        .groupBy("word", "langage")
        .agg(
            F.count("langage").alias("uses"),
            F.expr("count_if(nvl(place, 0) = 0) AS titles"),
        )
    )
    tagged_count = F.sum(F.when(F.col("langage").isNotNull(), F.col("titles")))
    baseline_share = F.sum("uses") / scalar_aggregate(counts, tagged_count + 1)
    baseline = counts.groupBy("langage").agg(baseline_share.alias("usual"))
    share = F.col("uses") / (tagged_count.over(Window.partitionBy("word")) + 1)
    language_bias = F.greatest(
        (share - F.col("usual")) / (1 - F.col("usual")), F.lit(0.0)
    )
    idf = F.log(title_count / F.sum("titles"))
    return (
        lookup(counts, baseline, "langage", "word")
        .withColumn("leaning", language_bias)
        .groupBy("word")
        .agg(
            F.sum("titles").alias("titles"),
            (idf * (1 - F.max("leaning"))).alias("weight"),
        )
        .filter(F.col("weight") > 0)
    )


def measure_drift(titles: DataFrame) -> DataFrame:
    """Compute each word's ``drift``: the share of its occurrences above expected yearly counts."""
    yearly = materialize(
        titles.select(F.year("mois").alias("annee"), F.explode("words").alias("word"))
        .groupBy("word", "annee")
        .count()
    )
    total = F.sum("count")
    baseline = yearly.groupBy("annee").agg(
        (total / scalar_aggregate(yearly, total)).alias("usual")
    )
    expected = F.col("usual") * total.over(Window.partitionBy("word"))
    return (
        lookup(yearly, baseline, "annee", "word")
        .withColumn(
            "surplus",
            F.greatest(F.col("count") - expected - F.sqrt(expected), F.lit(0)),
        )
        .groupBy("word")
        .agg((F.sum("surplus") / total).alias("drift"))
    )


def fit_topics(titles: DataFrame, title_count: int, topics: int) -> DataFrame:
    """Fit topics and return the ``weight`` of each associated ``word`` per topic (``class_no``).

    Anchors are frequent, high-weight words not strongly associated with a higher-ranked anchor.
    Generic phrases such as "best way" are equally common every year, so the ranking favors words
    whose usage has drifted.
    """
    vocabulary = materialize(compute_word_weights(titles, title_count))
    anchor_score = F.col("titles") * F.col("weight") ** 2 * (F.col("drift") + MIN_DRIFT)
    ranked = vocabulary.join(measure_drift(titles), "word").orderBy(
        anchor_score.desc(), "word"
    )
    candidates = [row.word for row in ranked.take(CANDIDATES_PER_TOPIC * topics)]
    title_candidates = F.filter("words", lambda word: word.isin(candidates))
    associations = find_associated_terms(
        titles.select(title_candidates, "words").toDF("tags", "terms")
    )

    related = associations.filter(
        F.col("term").isin(candidates) & (F.col("excess") >= SAME_TOPIC_EXCESS)
    )
    related_pairs = set(map(frozenset, related.select("tag_name", "term").collect()))
    anchors = []
    for word in candidates:
        if not any({word, anchor} in related_pairs for anchor in anchors):
            anchors.append(word)
    topic_no = F.array_position(
        F.lit(anchors[:topics]).cast("array<string>"), F.col("tag_name")
    )
    return materialize(
        associations.join(vocabulary, F.col("term") == F.col("word"))
        .select(
            "word",
            topic_no.cast("int").alias("class_no"),
            F.expr("excess * weight AS weight"),
        )
        .filter("class_no > 0")
    )


def count_topics(
    questions: DataFrame, tracked: DataFrame, topics: int = TOPICS
) -> DataFrame:
    """Count questions (``nombre_questions``) per ``mois`` and topic (``topic_no``, ``top_words``)."""
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    titles, title_count = materialize_and_measure(
        with_languages(questions, tracked).select(
            F.monotonically_increasing_id().alias("title_no"),
            month_start("creation_date").alias("mois"),
            F.filter(words("title"), lambda word: ~word.isin(stop_words)).alias(
                "words"
            ),
            "languages",
        )
    )
    weights = fit_topics(titles, title_count, topics)
    top_words = top_per_group(
        weights, ["class_no"], [F.desc("weight"), "word"], WORDS_PER_TOPIC
    )
    topic_labels = (
        top_words.withColumn(
            "most", F.max("weight").over(Window.partitionBy("class_no"))
        )
        .filter(F.col("weight") >= NAMING_SHARE * F.col("most"))
        .groupBy("class_no")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("place", "word")))["word"], " "
            )
        )
    )
    return (
        predict_class(titles.drop("languages"), weights, [0] * topics)
        .groupBy("mois", "class_no")
        .agg(F.count("*").alias("nombre_questions"))
        .join(topic_labels.toDF("class_no", "top_words"), "class_no", "left")
        .fillna("", "top_words")
        .selectExpr("mois", "class_no AS topic_no", "top_words", "nombre_questions")
    )


def with_topic_shares(
    counts: DataFrame, cutoff_date: date = AI_ASSISTANTS_START
) -> DataFrame:
    """Add each topic's monthly share and its shares in the three years before and from a cutoff."""
    month_offset = F.months_between("mois", F.lit(cutoff_date))
    count = F.col("nombre_questions")

    def period_share(first_month: int, last_month: int) -> Column:
        period_total = F.sum(
            F.when(month_offset.between(first_month, last_month), count).otherwise(0)
        )
        topic_total = period_total.over(Window.partitionBy("topic_no"))
        return F.try_divide(topic_total, scalar_aggregate(counts, period_total))

    return counts.withColumns(
        {
            "topic_share": count / F.sum(count).over(Window.partitionBy("mois")),
            "share_before_ai": period_share(-COMPARISON_WINDOW_MONTHS, -1),
            "share_with_ai": period_share(0, COMPARISON_WINDOW_MONTHS - 1),
        }
    )


def title_topics_over_time(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find title topics and track their monthly shares to show which declined with AI adoption.

    Each question is assigned to one topic, or to topic 0 if its title matches none, so each
    month's shares sum to 1. ``share_before_ai`` and ``share_with_ai`` are the topic's shares
    in the three years before and from December 2022.
    """
    questions = repartition_small_scan(read_questions(spark, data_dir, work_dir))
    return with_topic_shares(
        materialize(count_topics(questions, read_tracked(spark, data_dir)))
    )
