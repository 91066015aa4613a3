"""Find the rising language or library that replaced each declining one."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.functions.tags import tag_set
from tagtide.functions.text import words
from tagtide.operators.association import (
    is_significant_association,
    find_associated_terms,
)
from tagtide.operators.dedup import keep_first
from tagtide.operators.lookup import keep_listed, lookup
from tagtide.operators.parallelism import repartition_small_scan
from tagtide.operators.ranking import top_per_group
from tagtide.operators.series import scalar_aggregate
from tagtide.operators.tagging import count_tags_by_year, with_languages
from tagtide.session import run_concurrently
from tagtide.sources.inputs import read_tracked
from tagtide.sources.questions import read_questions
from tagtide.sources.workspace import materialize

# Thresholds on the ratio of a tag's share from a given year onward to its earlier share.
DECLINING_RATIO_THRESHOLD = 0.6
RISING_RATIO_THRESHOLD = 1.5
# A decline or rise must also reach this absolute z-score.
MIN_Z_SCORE = 3.0
# Unrelated tags that happen to share a word or two stay below this similarity.
CONFIDENT_SIMILARITY = 0.15
# A confident match also needs this multiple of the runner-up's similarity and multiple shared terms.
CONFIDENT_MARGIN = 2.0


def detect_share_shifts(questions: DataFrame, tracked: DataFrame) -> DataFrame:
    """Find the tags and years (``annee``) where a tag's share of all usage changed significantly.

    ``share_ratio`` is its share from that year onward divided by its earlier share, ``gain`` is its
    count minus the count expected at a constant share, and ``deviations`` is that gain's z-score.
    """
    yearly_counts = materialize(count_tags_by_year(questions))
    total_count = F.sum("nombre_questions")
    counts_by_year = F.collect_list(F.struct("annee", "nombre_questions"))
    yearly_totals = yearly_counts.groupBy("annee").agg(
        total_count.alias("nombre_questions")
    )
    tag_window = Window.partitionBy("tag_name")
    onward_window = tag_window.orderBy(F.desc("annee"))

    tag_total = F.col("uses")
    later_count = F.col("later")
    expected_fraction = F.col("usual")
    gain = later_count - tag_total * expected_fraction
    # A pseudo-count of 0.5 per period keeps the ratio finite for new or discontinued tags.
    ratio = (
        (later_count + 0.5)
        / (tag_total - later_count + 0.5)
        * F.try_divide(1 - expected_fraction, expected_fraction)
    )
    languages = tracked.select(
        F.col("langage").alias("tag_name"), F.lit("language").alias("kind")
    )
    return (
        yearly_counts.groupBy("tag_name")
        .agg(
            total_count.alias("uses"),
            F.map_from_entries(counts_by_year).alias("own_years"),
        )
        .withColumn("all_years", scalar_aggregate(yearly_totals, counts_by_year))
        .select("*", F.inline("all_years"))
        .withColumn(
            "later",
            F.sum(F.zeroifnull(F.col("own_years")[F.col("annee")])).over(onward_window),
        )
        .withColumn(
            "usual", total_count.over(onward_window) / total_count.over(tag_window)
        )
        .join(languages, "tag_name", "left")
        .select(
            "tag_name",
            F.coalesce("kind", F.lit("library")).alias("kind"),
            "annee",
            ratio.alias("share_ratio"),
            gain.alias("gain"),
            F.try_divide(
                gain, F.sqrt(tag_total * expected_fraction * (1 - expected_fraction))
            ).alias("deviations"),
        )
        .filter(F.abs("deviations") >= MIN_Z_SCORE)
        .filter(F.abs("gain") >= MIN_Z_SCORE)
    )


def _tag_to_term(tag: Column) -> Column:
    return F.concat(F.lit("["), tag, F.lit("]"))


def _adjust_for_language_baseline(terms: DataFrame, tracked: DataFrame) -> DataFrame:
    """Rescore a library's terms against its languages' term rates instead of the global baseline.

    A term's rates and a library's language counts are each joined as a single row, with at most one
    entry per tracked language, so common words and popular tags don't cause partition skew.
    """
    language_tags = tracked.toDF("tag_name")
    term_rates = (
        keep_listed(terms, language_tags)
        .groupBy("term")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("tag_name", "excess"))).alias(
                "rates"
            )
        )
    )
    language = F.expr("substr(term, 2, length(term) - 2)").alias("langage")
    language_counts = (
        keep_listed(terms, tracked.select(_tag_to_term(F.col("langage")).alias("term")))
        .groupBy("tag_name")
        .agg(F.sort_array(F.collect_list(F.struct(language, "together"))).alias("uses"))
        .join(language_tags, "tag_name", "left_anti")
    )
    baseline_adjustment = F.aggregate(
        "uses",
        F.lit(0.0),
        lambda acc, entry: acc
        + entry.together * F.zeroifnull(F.col("rates")[entry.langage]),
    )
    return (
        lookup(
            lookup(terms, language_counts, "tag_name", "term"),
            term_rates,
            "term",
            "tag_name",
        )
        .withColumn("expected", F.col("expected") + F.zeroifnull(baseline_adjustment))
        .filter(is_significant_association(F.col("together"), F.col("expected")))
        .withColumn("excess", F.expr("(together - expected) / tag_rows"))
        .select(terms.columns)
    )


def build_tag_vectors(questions: DataFrame, tracked: DataFrame) -> DataFrame:
    """Build a unit ``weight`` vector per tag from its associated title words and co-occurring tags.

    Words and tags each contribute half of the vector. Terms explained by a library's language alone
    are excluded. Each tag is included in its own terms as ``[tag]``, so direct co-occurrence also
    contributes to similarity.
    """
    tags = tag_set(F.col("tags"))
    tag_terms = F.transform(tags, _tag_to_term)
    question_terms = questions.select(tags, F.concat(words("title"), tag_terms)).toDF(
        "tags", "terms"
    )
    salience = F.expr("excess * ln(together / expected)")
    terms = materialize(
        _adjust_for_language_baseline(
            materialize(find_associated_terms(question_terms)), tracked
        ).withColumns({"is_tag": F.col("term").startswith("["), "salience": salience})
    )
    salience_totals = terms.groupBy("tag_name").agg(
        F.expr("sum(salience) FILTER (WHERE is_tag) AS of_tags"),
        F.expr("sum(salience) FILTER (WHERE NOT is_tag) AS of_words"),
    )
    weight = F.expr("sqrt(salience / if(is_tag, of_tags, of_words) / 2)")
    return lookup(terms, salience_totals, "tag_name", "term").select(
        "tag_name", "term", "excess", weight.alias("weight")
    )


def _join_terms_to_shifts(terms: DataFrame, shifts: DataFrame) -> DataFrame:
    """Join each tag's terms to its shifts and add a ``context`` join key of kind, year and term.

    A tag has at most one shift per year. They are joined as one row so its terms stay distributed.
    """
    shift = F.struct("kind", "annee", "share_ratio", "gain")
    shifts_by_tag = shifts.groupBy("tag_name").agg(
        F.collect_list(shift).alias("shifts")
    )
    return (
        lookup(terms, shifts_by_tag, "tag_name", "term")
        .select(*terms.columns, F.inline("shifts"))
        .withColumn("context", F.concat_ws(" ", "kind", "annee", "term"))
    )


def find_successors(questions: DataFrame, tracked: DataFrame) -> DataFrame:
    """Match each declining tag to the rising tag of the same kind that best covers its terms.

    For each kind and start year, a term is assigned to the rising tag that gained the most questions
    with it. Candidates are scored on the declining tag's terms assigned to them for the year its
    decline began. This is linear in the number of terms and avoids an all-pairs tag comparison.

    Only questions with a tracked language are used, as only those were collected in all years.
    """
    spark = questions.sparkSession
    ratio = F.col("share_ratio")
    tracked_questions = with_languages(questions, tracked).filter(
        F.size("languages") > 0
    )
    shifts, terms = run_concurrently(
        spark,
        lambda: materialize(detect_share_shifts(tracked_questions, tracked)),
        lambda: materialize(build_tag_vectors(tracked_questions, tracked)),
    )
    declines = keep_first(
        shifts.filter(ratio < DECLINING_RATIO_THRESHOLD),
        ["tag_name"],
        ["deviations", "annee"],
    )
    declining_terms, rising_terms = run_concurrently(
        spark,
        lambda: _join_terms_to_shifts(terms, declines),
        lambda: _join_terms_to_shifts(
            terms, shifts.filter(ratio > RISING_RATIO_THRESHOLD)
        ),
    )
    term_assignments = keep_first(
        rising_terms, ["context"], [-F.col("gain") * F.col("excess"), "tag_name"]
    ).select(
        "context",
        F.col("tag_name").alias("successor"),
        ratio.alias("successor_share_ratio"),
        F.col("weight").alias("claim"),
    )

    term_score = F.col("weight") * F.col("claim")
    top_term = F.max_by("term", F.struct(term_score, "term"))
    shared_terms = F.count("*").alias("shared_terms")
    candidates = (
        lookup(declining_terms, term_assignments, "context", "tag_name")
        .dropna(subset="successor")
        .groupBy("tag_name", "successor", "successor_share_ratio")
        .agg(
            F.sum(term_score).alias("similarity"),
            top_term.alias("evidence"),
            shared_terms,
        )
    )
    top_candidates = top_per_group(
        candidates, ["tag_name"], [F.desc("similarity"), "successor"], 2
    )
    runner_up = F.lead("similarity", 1, 0.0).over(
        Window.partitionBy("tag_name").orderBy("place")
    )
    best_matches = (
        top_candidates.withColumn("runner_up_similarity", runner_up)
        .filter("place = 1")
        .drop("place")
    )
    declining_tags = declines.select(
        "tag_name", "kind", F.col("annee").alias("fading_since"), "share_ratio"
    )
    min_similarity = F.greatest(
        F.lit(CONFIDENT_SIMILARITY), CONFIDENT_MARGIN * F.col("runner_up_similarity")
    )
    is_confident = (F.zeroifnull("similarity") >= min_similarity) & (
        F.col("shared_terms") > 1
    )
    return declining_tags.join(best_matches, "tag_name", "left").withColumn(
        "is_clear", is_confident
    )


def successor_tag_discovery(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find the rising tag that replaced each declining tag, using titles and co-occurring tags.

    The share ratios compare the years from ``fading_since`` onward with earlier years. ``similarity``
    ranges from 0 to 1, ``is_clear`` flags matches well above both chance and the runner-up, and
    ``evidence`` is the highest-scoring shared term. Sharing a language doesn't count as evidence,
    and a tag whose terms match no rising tag has a null successor.
    """
    questions = repartition_small_scan(read_questions(spark, data_dir, work_dir))
    return find_successors(questions, read_tracked(spark, data_dir))
