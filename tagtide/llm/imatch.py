"""I-Match fingerprints with randomised lexicons (Chowdhury et al., 2002; Kolcz et al., 2004).

The lexicon contains terms that are neither very common nor very rare. A text's signature is the
hash of its sorted distinct lexicon terms, so word order, stop words and typos don't change it.
Changing one lexicon term does, so extra signatures are computed over random lexicon subsets.
Fifteen subsets sample half of the lexicon; a small edit is likely to leave one of them unaffected.
The rest use decreasing sampling rates to estimate the vocabulary overlap of less similar texts.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.llm.tasks import (
    make_batch_udf,
    flatten_lists,
    make_text_udf,
    unique_column_name,
    whole_text,
)
from tagtide.llm.words import WordHasher, mix64
from tagtide.operators.lookup import lookup
from tagtide.sources.workspace import materialize

# Natural-log IDF range, covering document frequencies from 1 in 5 down to 1 in 10,000.
IDF_BAND = (1.6, 9.2)
MAX_BROADCAST_TERMS = 4_000_000
MATCHING_SUBSETS = 16
SUBSET_SAMPLING_RATES = np.array(
    [1, *[0.5] * (MATCHING_SUBSETS - 1), *np.geomspace(0.25, 0.001, 48)]
)
SUBSET_KEYS = (
    mix64(np.arange(1, len(SUBSET_SAMPLING_RATES) + 1, dtype=np.uint64))[:, None] | 1
)
SUBSET_HASH_THRESHOLDS = (SUBSET_SAMPLING_RATES * 2**32).astype(np.uint64)[:, None]


def hash_distinct_terms(hasher: WordHasher, text: str) -> np.ndarray:
    """Return the sorted distinct hashes of a text's words."""
    terms = np.sort(hasher.hashes(text).view(np.int64), axis=None)
    return np.append(terms[:1], terms[1:][terms[1:] != terms[:-1]])


def fingerprint(terms: np.ndarray) -> str:
    """Fingerprint sorted terms with a term count and hash per subset, such as ``12.ab…``.

    Signatures are joined with hyphens. A subset with no matching terms has an empty signature.
    """
    is_member = (SUBSET_KEYS * terms.view(np.uint64)) >> 32 < SUBSET_HASH_THRESHOLDS
    term_bytes = (
        np.broadcast_to(terms, is_member.shape)[is_member].astype("<i8").tobytes()
    )
    counts = np.count_nonzero(is_member, axis=1)
    return "-".join(
        (
            f"{count}.{xxhash.xxh64_hexdigest(term_bytes[end - 8 * count : end])}"
            if count
            else ""
        )
        for count, end in zip(counts.tolist(), (8 * np.cumsum(counts)).tolist())
    ).rstrip("-")


def build_lexicon(
    documents: DataFrame,
    idf_band: tuple[float, float] = IDF_BAND,
    min_documents: int = 2,
    text_column: str = "text",
) -> DataFrame:
    """Materialize ``(term, idf)`` for terms within ``idf_band`` and in at least ``min_documents``.

    Every row counts as a document, including duplicates and null texts. Counts are pre-aggregated
    per batch, so a term that appears in every document does not skew the shuffle.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            doc_terms = [
                hash_distinct_terms(hasher, text.as_py()) for text in batch["text"]
            ]
            terms, counts = np.unique(np.concatenate(doc_terms), return_counts=True)
            yield pa.record_batch({"term": terms, "documents": counts})

    return materialize(
        documents.select(whole_text(text_column).alias("text"))
        .mapInArrow(count_terms, "term long, documents long")
        .groupBy("term")
        .agg(F.sum("documents").alias("documents"))
        .filter(F.col("documents") >= min_documents)
        .select("term", F.log(documents.count() / F.col("documents")).alias("idf"))
        .filter(F.col("idf").between(*idf_band))
    )


def _fingerprint_by_broadcast(
    df: DataFrame, lexicon: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    sorted_terms = np.sort(lexicon.select("term").toArrow()["term"].to_numpy())
    broadcast_terms = df.sparkSession.sparkContext.broadcast(sorted_terms)

    def make_fingerprinter() -> Callable[[pa.ListArray], list[list[str]]]:
        hasher = WordHasher()
        lexicon_terms = broadcast_terms.value

        @lru_cache(maxsize=2 * len(columns))
        def fingerprint_text(text: str) -> str:
            terms = hash_distinct_terms(hasher, text)
            if len(lexicon_terms):
                in_lexicon = (
                    lexicon_terms.take(lexicon_terms.searchsorted(terms), mode="clip")
                    == terms
                )
                terms = terms[in_lexicon] if in_lexicon.any() else terms
            return fingerprint(terms)

        return lambda text_lists: [
            list(map(fingerprint_text, texts.as_py())) for texts in text_lists
        ]

    temp_column = unique_column_name(df, "prints")
    texts = F.array(*map(whole_text, columns.values()))
    return (
        df.withColumn(
            temp_column, make_batch_udf(make_fingerprinter, "array<string>")(texts)
        )
        .withColumns(
            {output: F.col(temp_column)[i] for i, output in enumerate(columns)}
        )
        .drop(temp_column)
    )


def _fingerprint_by_join(
    df: DataFrame, lexicon: DataFrame, columns: Mapping[str, str], id_column: str
) -> DataFrame:
    def make_term_hasher() -> Callable[[str], np.ndarray]:
        hasher = WordHasher()
        return lambda text: hash_distinct_terms(hasher, text)

    def fingerprint_batch(term_lists: pa.ListArray) -> list[str]:
        terms, offsets = flatten_lists(term_lists)
        return [
            fingerprint(terms[start:end]) for start, end in zip(offsets, offsets[1:])
        ]

    distinct_texts = materialize(
        df.select(F.explode(F.array(*map(whole_text, columns.values()))).alias("text"))
        .select(
            F.sha2("text", 256), make_text_udf(make_term_hasher, "array<long>")("text")
        )
        .toDF("digest", "terms")
        .dropDuplicates(["digest"])
    )
    matched_terms = (
        lookup(
            distinct_texts.select("digest", F.explode("terms").alias("term")),
            lexicon,
            "term",
            "digest",
        )
        .dropna(subset="idf")
        .groupBy("digest")
        .agg(F.sort_array(F.collect_list("term")).alias("kept"))
    )
    signatures = make_batch_udf(lambda: fingerprint_batch, "string")(
        F.coalesce("kept", "terms")
    )
    fingerprints = materialize(
        distinct_texts.join(matched_terms, "digest", "left").select(
            "digest", signatures.alias("p")
        )
    )
    join_key = unique_column_name(df, "digest")
    for output, text_column in columns.items():
        keyed_df = df.withColumn(join_key, F.sha2(whole_text(text_column), 256)).drop(
            output
        )
        df = lookup(
            keyed_df, fingerprints.toDF(join_key, output), join_key, id_column
        ).drop(join_key)
    return df


def with_fingerprints(
    df: DataFrame,
    lexicon: DataFrame,
    columns: Mapping[str, str] | None = None,
    id_column: str = "doc_id",
    max_broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Add a ``fingerprint`` of ``text``, or one per ``{output: text column}`` entry in ``columns``.

    Identical texts have identical fingerprints, and texts are never truncated. A text with no
    lexicon terms falls back to all of its terms, so such texts don't all match. Null text is
    treated as empty. Other columns are preserved unless they share a name with an output column.

    A lexicon of up to ``max_broadcast_terms`` terms (eight bytes each) is broadcast to avoid a
    shuffle. A larger one is joined to the terms, with the same result.
    """
    columns = columns or {"fingerprint": "text"}
    if lexicon.count() <= max_broadcast_terms:
        return _fingerprint_by_broadcast(df, lexicon, columns)
    return _fingerprint_by_join(df, lexicon, columns, id_column)


def is_match(left: Column | str, right: Column | str) -> Column:
    """Flag near duplicates: fingerprints that agree on any of the first ``MATCHING_SUBSETS``."""
    prefixes = (
        F.slice(F.split(side, "-"), 1, MATCHING_SUBSETS) for side in (left, right)
    )
    matches = F.zip_with(*prefixes, lambda a, b: a.eqNullSafe(b) & (a != ""))
    return F.array_contains(matches, True) | F.equal_null(left, right)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the weighted fraction of matching signatures: 1 if all match, 0 if none do.

    A subset with just one term from the two texts matches only if both contain it. Subsets are
    weighted by the inverse square of their term count, so this approximates Jaccard similarity.
    """

    def parse_term_count(signature: Column) -> Column:
        return F.substring_index(signature, ".", 1).try_cast("int")

    def signed_weight(a: Column, b: Column) -> Column:
        term_count = F.greatest(
            F.when(a != "", parse_term_count(a)), F.when(b != "", parse_term_count(b))
        )
        return F.when(a == b, 1.0).otherwise(-1.0) / term_count / term_count

    def add_weight(acc: Column, weight: Column) -> Column:
        return F.array(acc[0] + F.greatest(weight, F.lit(0.0)), acc[1] + F.abs(weight))

    return F.aggregate(
        F.array_compact(
            F.zip_with(F.split(left, "-"), F.split(right, "-"), signed_weight)
        ),
        F.array(F.lit(0.0), F.lit(0.0)),
        add_weight,
        lambda acc: F.coalesce(F.try_divide(acc[0], acc[1]), F.lit(1.0)),
    )
