"""Near-duplicate detection using SimHash and pivot-based filtering.

A pivot is a fixed reference fingerprint. By the triangle inequality, the difference between two
fingerprints' distances to any pivot is a lower bound on their Hamming distance. Pairs are pruned
by the largest such bound and only the remaining ones are verified, with no false negatives.

Pivot distances also serve as blocking keys. In addition to the random pivots, there is a zero
pivot and 32 pivots with two bits set each. Relative to the zero pivot, flipping a bit changes the
distance to exactly one of the 32. These are split into families; a pair ``k`` bits apart differs
in at most ``k`` families, so it shares a cell for at least one combination of families.
"""

import math
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.llm.components import label_components, with_component_min
from tagtide.llm.joins import TileBatch, compare_in_buckets
from tagtide.llm.tasks import make_text_udf, unique_column_name, whole_text
from tagtide.llm.words import mix64
from tagtide.operators.lookup import lookup
from tagtide.sources.workspace import materialize, materialize_and_measure

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
RANDOM_PIVOTS = mix64(np.arange(1, 33, dtype=np.uint64))
TWO_BIT_PIVOTS = (3 << np.arange(0, 64, 2, dtype=np.uint64)).view(np.int64).tolist()
# Probability that two unrelated fingerprints are equidistant from a two-bit pivot.
EQUAL_DISTANCE_PROBABILITY = 3 / 8
TARGET_COLLISIONS_PER_CELL = 50
MAX_CELLS = 64
SHINGLE_BATCH_SIZE = 1 << 16
PAIR_BATCH_SIZE = 1 << 20


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash by bitwise majority vote over the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Text shorter than one
    shingle is treated as a single shingle; text with no words has a fingerprint of zero.
    """
    words = text.encode().lower().split()
    shingles = zip(
        *(islice(words, n, None) for n in range(min(shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
    votes = np.zeros(64, np.int64)
    while digests := b"".join(islice(hashes, SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), signed=True)


def _choose_family_count(fingerprint_count: int, max_distance: int) -> int:
    """Choose the pivot family count. Higher counts give more, finer cells but the same matches."""

    def estimate_collisions(family_count: int) -> float:
        equal_pivots = len(TWO_BIT_PIVOTS) * (1 - max_distance / family_count)
        return fingerprint_count * EQUAL_DISTANCE_PROBABILITY**equal_pivots

    for family_count in range(max_distance + 2, len(TWO_BIT_PIVOTS)):
        next_exceeds_limit = math.comb(family_count + 1, max_distance) > MAX_CELLS
        if (
            next_exceeds_limit
            or estimate_collisions(family_count) <= TARGET_COLLISIONS_PER_CELL
        ):
            return family_count
    return max(len(TWO_BIT_PIVOTS), max_distance + 1)


def _assign_cells(nodes: DataFrame, family_count: int, max_distance: int) -> DataFrame:
    """Assign each fingerprint to one cell per family combination, keyed by its pivot distances."""
    distances = [
        f"bit_count(node ^ {pivot}L) - bit_count(node)" for pivot in TWO_BIT_PIVOTS
    ]
    family_columns = [f"family_{n}" for n in range(family_count)]
    family_exprs = [
        f"xxhash64({', '.join([str(n), *distances[n::family_count]])}) AS {name}"
        for n, name in enumerate(family_columns)
    ]
    family_subsets = combinations(family_columns, family_count - max_distance)
    cells = F.array(*(F.xxhash64(*subset) for subset in family_subsets))
    return nodes.selectExpr("node", *family_exprs).select(
        "node", F.explode(cells).alias("bucket")
    )


def _iter_candidate_pairs(tiles: TileBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the tiles' candidate pairs in batches of bounded size."""
    indices = np.arange(len(tiles.rows))
    sizes = tiles.ends - tiles.starts
    first_right = np.maximum(indices + 1, np.repeat(tiles.right_starts, sizes))
    pair_counts = (np.repeat(tiles.ends, sizes) - first_right) * (
        indices < np.repeat(tiles.left_ends, sizes)
    )
    batch_ids = np.cumsum(pair_counts) // PAIR_BATCH_SIZE
    for batch_indices in np.split(indices, np.flatnonzero(np.diff(batch_ids)) + 1):
        counts = pair_counts[batch_indices]
        offsets = np.repeat(
            first_right[batch_indices] - (np.cumsum(counts) - counts), counts
        )
        yield np.repeat(batch_indices, counts), np.arange(len(offsets)) + offsets


def _find_links_in_tiles(
    tiles: TileBatch, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Prune pairs by pivot distance, verify the rest, and yield edges spanning each component."""
    nodes = tiles.rows["node"].to_numpy()
    bits = nodes.view(np.uint64)
    pivot_distances = np.bitwise_count(RANDOM_PIVOTS[:, None] ^ bits).astype(np.int8)
    for left, right in _iter_candidate_pairs(tiles):
        for distances in pivot_distances:
            is_candidate = np.abs(distances[left] - distances[right]) <= max_distance
            left = left[is_candidate]
            right = right[is_candidate]
        is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
        roots = nodes[label_components(len(nodes), left[is_match], right[is_match])]
        yield pa.record_batch(
            {"source": nodes[roots != nodes], "target": roots[roots != nodes]}
        )


def link_fingerprints(
    nodes: DataFrame, node_count: int, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return ``(source, target)`` edges that connect near-duplicate fingerprints.

    The edges form the same connected components as the full set of pairs within ``max_distance``.
    ``nodes`` is a materialized table with about ``node_count`` distinct fingerprints in ``node``.
    """
    cells = _assign_cells(
        nodes, _choose_family_count(node_count, max_distance), max_distance
    )
    return compare_in_buckets(
        cells,
        lambda tiles: _find_links_in_tiles(tiles, max_distance),
        "source long, target long",
    )


def _dedup_sort_key(id_column: str, text_column: str) -> Column:
    """Build the sort key for rows within a group: id with nulls last, then text hash."""
    return F.struct(
        F.col(id_column).isNull().alias("lacks_id"),
        F.col(id_column).alias("id"),
        F.xxhash64(whole_text(text_column)).alias("text_hash"),
    )


def _group_by_fingerprint(
    documents: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Return document fingerprints, and the minimum sort key of each fingerprint and its group."""
    simhash_udf = make_text_udf(
        lambda: lambda text: simhash(text, shingle_words), "long"
    )
    fingerprints = materialize(
        documents.select(
            _dedup_sort_key(id_column, text_column).alias("row"),
            simhash_udf(text_column).alias("node"),
        )
    )
    nodes, node_count = materialize_and_measure(
        fingerprints.groupBy("node").agg(
            F.min("row").alias("first"), F.count("*").alias("copies")
        )
    )
    edges = materialize(link_fingerprints(nodes, node_count, max_distance))
    return fingerprints, with_component_min(nodes, edges, "first")


def find_simhash_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, hex ``fingerprint`` and ``component_id`` (its component's lowest id).

    Fingerprints match at a Hamming distance of at most ``max_distance``. They are deduplicated
    before the search, so exact duplicates add no search cost. Text is never truncated; null and
    empty text has a fingerprint of zero, which matches like any other. Duplicate rows are
    preserved. Rows with null ids are matched too; a group of only such rows has a null
    ``component_id``. Other columns are ignored, and empty input returns an empty result.
    """
    fingerprints, groups = _group_by_fingerprint(
        documents, shingle_words, max_distance, id_column, text_column
    )
    duplicate_nodes = groups.filter("copies > 1 OR lowest <> first")
    component_ids = duplicate_nodes.select(
        "node", F.col("lowest.id").alias("lowest_id")
    )
    return lookup(
        fingerprints.select("row.id", "node"), component_ids, "node", "id"
    ).select(
        F.col("id").alias(id_column),
        F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        F.coalesce("lowest_id", "id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``find_simhash_groups`` group, preserving all columns.

    The row with the lowest id is kept, with null ids sorted last. Ties are broken by text hash,
    and rows with the same id and text are deduplicated to one.
    """
    _, groups = _group_by_fingerprint(
        documents, shingle_words, max_distance, id_column, text_column
    )
    join_key = unique_column_name(documents, "row")
    # A string join key needs no cast, so the join can reuse the preceding shuffle.
    canonical_keys = groups.filter("lowest = first").select(
        F.to_json("first").alias(join_key)
    )
    return (
        documents.withColumn(
            join_key, F.to_json(_dedup_sort_key(id_column, text_column))
        )
        .dropDuplicates([join_key])
        .join(canonical_keys, join_key, "left_semi")
        .drop(join_key)
    )
