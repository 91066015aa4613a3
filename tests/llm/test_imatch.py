"""Tests for I-Match lexicons and fingerprints."""

import math
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql import functions as F

from tagtide.llm import imatch
from tagtide.llm.words import WordHasher
from tests.llm.samples import EDGE_CASE_DOCUMENTS, create_documents_df, generate_text
from tests.support import create_df, collect_sorted

TEXTS = [
    f"the {generate_text(n, words=80, vocabulary=3000)} only{n}" for n in range(300)
]


@pytest.fixture(scope="module")
def lexicon(spark):
    return imatch.build_lexicon(create_documents_df(spark, enumerate(TEXTS)))


def compare_text_pairs(spark, lexicon, pairs: list[tuple]) -> list[tuple[bool, float]]:
    pairs_df = create_df(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )
    fingerprints_df = imatch.with_fingerprints(pairs_df, lexicon, {"a": "a", "b": "b"})
    result_df = fingerprints_df.select(
        "n", imatch.is_match("a", "b"), imatch.fingerprint_similarity("a", "b")
    )
    return [row[1:] for row in collect_sorted(result_df)]


def test_lexicon_contains_exactly_the_terms_in_idf_band(spark):
    doc_frequency = Counter(word for text in TEXTS for word in set(text.split()))
    terms_in_band = [
        word
        for word, count in doc_frequency.items()
        if 3.5 <= math.log(300 / count) <= 4
    ]
    lexicon_df = imatch.build_lexicon(
        create_documents_df(spark, enumerate(TEXTS)), idf_band=(3.5, 4)
    )
    expected = imatch.hash_distinct_terms(
        WordHasher(), " ".join(terms_in_band)
    ).tolist()
    assert [term for (term,) in collect_sorted(lexicon_df, "term")] == expected
    assert 100 < len(expected) < 2000


def test_fingerprints_ignore_order_case_repeats_and_out_of_band_terms(spark, lexicon):
    reordered = " ".join(2 * TEXTS[0].upper().split()[-2:0:-1]) + ", a typo"
    pairs = [
        (TEXTS[0], reordered),
        (None, ""),
        ("no known term", "nor here"),
        ("", TEXTS[0]),
    ]
    assert compare_text_pairs(spark, lexicon, pairs) == [
        (True, 1),
        (True, 1),
        (False, 0),
        (False, 0),
    ]


def test_small_edits_match_and_similarity_tracks_vocabulary_overlap(spark, lexicon):
    def compare_after_replacing(num_words: int) -> list[tuple[bool, float]]:
        words = [text.split() for text in TEXTS[:101]]
        edited_texts = [
            " ".join([*b[: num_words + 1], *a[num_words + 1 :]])
            for a, b in zip(words, words[1:])
        ]
        return compare_text_pairs(spark, lexicon, list(zip(TEXTS, edited_texts)))

    one_replaced, half_replaced, all_replaced = (
        list(map(mean, zip(*compare_after_replacing(n)))) for n in (1, 40, 80)
    )
    assert one_replaced[0] > 0.97 and half_replaced[0] == all_replaced[0] == 0
    assert (
        one_replaced[1] > 0.9
        and 0.2 < half_replaced[1] < 0.4
        and all_replaced[1] < 0.03
    )


def test_broadcast_and_join_produce_same_fingerprints_for_edge_cases(
    spark, lexicon, as_if_large
):
    documents_df = create_documents_df(
        spark, [*EDGE_CASE_DOCUMENTS, *enumerate(TEXTS[:20], start=100)]
    )
    broadcast_df = imatch.with_fingerprints(documents_df, lexicon)
    joined_df = imatch.with_fingerprints(documents_df, lexicon, max_broadcast_terms=10)
    assert collect_sorted(joined_df, *documents_df.columns) == collect_sorted(
        broadcast_df
    )
    assert collect_sorted(
        broadcast_df.filter(F.col("fingerprint") == ""), "doc_id"
    ) == [(1,), (2,), (3,)]


def test_empty_input_produces_empty_lexicon(odd_documents, no_documents):
    lexicon = imatch.build_lexicon(no_documents)
    assert imatch.with_fingerprints(no_documents, lexicon).collect() == []
    assert (
        len(
            set(
                collect_sorted(
                    imatch.with_fingerprints(odd_documents, lexicon), "fingerprint"
                )
            )
        )
        == 7
    )
