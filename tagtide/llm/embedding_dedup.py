"""Detect near-duplicate embeddings using spherical-cap filters.

Each distinct vector is list-decoded to the filters of a random product code whose threshold it
exceeds. Vectors are joined on their filters, and candidate pairs are verified by exact cosine
similarity. Vectors are shuffled only to shared filters, and pair lists are never shuffled.
"""

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.llm.components import label_components, with_component_min
from tagtide.llm.joins import TileBatch, compare_in_buckets
from tagtide.llm.product_code import ProductCode
from tagtide.llm.tasks import make_batch_udf, flatten_lists, to_list_array
from tagtide.operators.lookup import lookup
from tagtide.sources.workspace import materialize

VECTOR_BATCH_SIZE = 1024
FILTER_BATCH_SIZE = 256


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return float64 vectors, scaled by powers of two to avoid overflow, and their norms."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    vectors = np.ldexp(vectors.astype(np.float64), -exponents)
    return vectors, np.linalg.norm(vectors, axis=1)


def _make_filter_udf(
    num_vectors: int, min_cosine: float, deviations: float, seed: int
) -> Callable[[Column], Column]:
    """Build a UDF that maps valid vectors of any dimension to their filter ids."""

    def make_decoder() -> Callable[[pa.ListArray], pa.ListArray]:
        get_code = cache(lambda dimension: ProductCode(dimension, num_vectors, seed))

        def decode(vectors: pa.ListArray) -> pa.ListArray:
            values, offsets = flatten_lists(vectors)
            dimensions, matches = np.diff(offsets), []
            for dimension in np.unique(dimensions).tolist():
                code = get_code(dimension)
                indices = np.flatnonzero(dimensions == dimension)
                for rows in np.split(
                    indices, range(VECTOR_BATCH_SIZE, len(indices), VECTOR_BATCH_SIZE)
                ):
                    batch, norms = _rescale_vectors(
                        values[offsets[rows, None] + np.arange(dimension)]
                    )
                    margin = code.margin(min_cosine, deviations)
                    row_ids, filters = code.decode(batch / norms[:, None], margin)
                    matches.append([rows[row_ids], filters])
            row_ids, filters = np.hstack(matches)
            order = np.argsort(row_ids, kind="stable")
            return to_list_array(
                filters[order], np.searchsorted(row_ids[order], range(len(offsets)))
            )

        return decode

    return make_batch_udf(make_decoder, "array<long>")


def _find_shared_filters(nodes: DataFrame) -> DataFrame:
    """Return ``(bucket, filter, node)`` for filters with at least two vectors in the same group.

    Similar vectors share many filters, so filters with identical members are deduplicated, keeping
    the lowest id.
    """
    members = nodes.select("node", "group", F.explode("filters").alias("filter"))
    bucket = F.xxhash64("group", "filter").alias("bucket")
    shared = (
        members.groupBy("group", "filter")
        .agg(
            F.count("*").alias("size"),
            F.min("node").alias("first"),
            F.bit_xor(F.xxhash64("node")).alias("checksum"),
        )
        .filter("size > 1")
        .groupBy("group", "first", "checksum")
        .agg(F.min("filter").alias("filter"))
        .select(bucket, "filter")
    )
    return lookup(members.select(bucket, "node"), shared, "bucket", "node").dropna(
        subset="filter"
    )


def _has_common_filter(
    row_ids: np.ndarray, filters: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Return a mask of the (left, right) row pairs in a tile that share any of ``filters``."""
    _, column, counts = np.unique(filters, return_inverse=True, return_counts=True)
    is_shared = counts[column] > 1
    row_ids = row_ids[is_shared]
    column = (np.cumsum(counts > 1) - 1)[column[is_shared]]
    shares_filter = np.zeros((left.stop, right.stop - right.start), bool)
    batch_ids, column = np.divmod(column, FILTER_BATCH_SIZE)
    for batch_id in range(batch_ids.max(initial=-1) + 1):
        membership = np.zeros((right.stop, column.max() + 1), np.float32)
        membership[row_ids[batch_ids == batch_id], column[batch_ids == batch_id]] = 1
        shares_filter |= membership[left] @ membership[right].T > 0
    return shares_filter


def _verify_candidate_pairs(
    tiles: TileBatch, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """Yield the matching row count and smallest connected node for each matched vector in a tile.

    A pair is counted only at its lowest shared filter, so each match is counted once.
    """
    values, offsets = flatten_lists(tiles.rows["vector"])
    filters, filter_offsets = flatten_lists(tiles.rows["filters"])
    nodes, copies, tile_filter = (
        tiles.rows[name].to_numpy() for name in ("node", "copies", "filter")
    )
    row_ids = np.repeat(np.arange(len(nodes)), np.diff(filter_offsets))
    degrees = np.zeros(len(nodes), np.int64)
    targets = nodes.copy()
    for start, left_end, right_start, end in zip(
        *(bound.tolist() for bound in tiles[1:])
    ):
        left = slice(0, left_end - start)
        right = slice(right_start - start, end - start)
        vectors, norms = _rescale_vectors(
            values[offsets[start] : offsets[end]].reshape(end - start, -1)
        )
        is_match = (
            vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
            >= min_cosine
        )
        is_match = np.triu(is_match, 1 - right.start)
        if not is_match.any():
            continue
        lower_idx = filter_offsets[start] + np.flatnonzero(
            filters[filter_offsets[start] : filter_offsets[end]] < tile_filter[start]
        )
        is_match &= ~_has_common_filter(
            row_ids[lower_idx] - start, filters[lower_idx], left, right
        )
        degrees[start:left_end] += is_match @ copies[right_start:end]
        degrees[right_start:end] += copies[start:left_end] @ is_match
        left_idx, right_idx = np.nonzero(is_match)
        roots = label_components(end - start, left_idx, right.start + right_idx)
        targets[start:end] = nodes[start + roots]
    yield pa.record_batch(
        {"source": nodes, "target": targets, "links": degrees}
    ).filter(degrees > 0)


def _vector_digest() -> Column:
    """Return a 128-bit hash that identifies a (group, vector) pair."""
    return F.struct(
        *(F.xxhash64(F.lit(salt), "group", "vector").alias(salt) for salt in "ab")
    )


def find_embedding_groups(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    deviations: float = 1.6,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
    seed: int = 0,
) -> DataFrame:
    """Group vectors with the same label and a cosine similarity of at least ``min_cosine``.

    Returns each row's id, ``n_links`` (the number of other rows it matches directly),
    ``component_id`` (the smallest id in its component) and ``kept`` (whether that is its own id).
    Matches are verified in double precision, so there are no false positives. ``deviations``
    widens the caps: by default, in 64 dimensions, the false negative rate is about 1 in 20,000 at
    the threshold and far lower for more similar pairs. Lower thresholds need many more filters.

    A row never matches if its label is null, or if its vector is null, empty, zero or has a null
    or non-finite element. Vectors of different dimensions never match. Duplicate rows match each
    other and are all returned. Rows with a null id can also match; a group of only such rows has a
    null ``component_id`` and is kept. Other columns are ignored, and empty input gives an empty
    result. Without a ``label_column``, all rows are compared.
    """
    vector = F.col(vector_column)
    label = F.col(label_column) if label_column else F.lit(0)
    is_valid = (
        label.isNotNull()
        & F.forall(vector, lambda value: F.abs(value) < float("inf"))
        & F.exists(vector, lambda value: value != 0)
    )
    rows = embeddings.select(
        F.col(id_column).alias("id"),
        F.when(is_valid, F.xxhash64(label, F.size(vector))).alias("group"),
        vector.alias("vector"),
    )
    filter_udf = _make_filter_udf(embeddings.count(), min_cosine, deviations, seed)
    nodes = materialize(
        rows.dropna(subset="group")
        .groupBy("group", "vector")
        .agg(F.min("id").alias("first"), F.count("*").alias("copies"))
        .withColumns(
            {"digest": _vector_digest(), "filters": filter_udf(F.col("vector"))}
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = materialize(_find_shared_filters(nodes))
    edges = materialize(
        compare_in_buckets(
            members.join(nodes.select("node", "copies", "vector", "filters"), "node"),
            lambda tiles: _verify_candidate_pairs(tiles, min_cosine),
            "source long, target long, links long",
        )
    )
    degrees = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("links").alias("links")
    )
    duplicates = (
        with_component_min(nodes, edges, "first")
        .join(degrees, "node", "left")
        .selectExpr("digest", "lowest", "coalesce(links, 0) + copies - 1 AS n_links")
        .filter("n_links > 0")
    )
    component_id = F.coalesce("lowest", "id")
    return lookup(
        rows.select("id", _vector_digest().alias("digest")), duplicates, "digest", "id"
    ).select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )
