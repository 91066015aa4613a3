"""Tests for local-search bin packing and the resulting token sequences."""

import math
import struct
import zlib
from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest

from tagtide.llm import bin_packing, packing, queries
from tests.llm.samples import EDGE_CASE_DOCUMENTS
from tests.support import sort_rows, collect_sorted


def reference_pieces(
    tokenizer, documents: list[tuple], capacity: int = 1024
) -> list[tuple]:
    pieces = []
    for doc_id, text in documents:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        end_offsets = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
        for piece_index, end in enumerate(end_offsets):
            start = max(end - capacity, 0)
            crc = zlib.crc32(struct.pack(f"<{end - start}I", *ids[start:end]))
            pieces.append((doc_id, piece_index, start, end - start, crc))
    return sort_rows(pieces)


def count_tokens_per_sequence(placements: list) -> Counter:
    token_counts = Counter()
    for piece in sorted(placements, key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
    assert max(token_counts.values()) <= 1024
    return token_counts


@pytest.mark.parametrize(
    ("bins", "fewest"),
    [
        pytest.param([[3], [4], [2]], 1, id="moves"),
        pytest.param([[4, 4], [3, 3, 3], [3]], 2, id="one for one"),
        pytest.param([[5, 2, 2], [5, 4], [6, 3], [3]], 3, id="two for one"),
    ],
)
def test_swaps_reduce_bin_count(bins, fewest):
    lengths = np.concatenate(bins)
    initial_bins = np.repeat(range(len(bins)), list(map(len, bins)))
    bin_loads = np.bincount(
        bin_packing.improve_by_swaps(lengths, initial_bins, 10), lengths
    )
    assert np.count_nonzero(bin_loads) == fewest and bin_loads.max() <= 10


def test_local_search_beats_best_fit_and_reaches_local_optimum():
    lengths = np.random.default_rng(1).integers(200, 500, 300)
    bins, _ = bin_packing.pack(lengths, 1024)
    assert math.ceil(lengths.sum() / 1024) <= bins.max()
    assert bins.max() < bin_packing.best_fit_decreasing(lengths, 1024).max()
    bin_contents = [lengths[bins == n].tolist() for n in range(bins.max() + 1)]
    for bin_a, bin_b in permutations(
        [items for items in bin_contents if sum(items) < 1024], 2
    ):
        outgoing_sizes = [
            sum(subset) for count in range(3) for subset in combinations(bin_a, count)
        ]
        for delta in {
            incoming - outgoing for incoming in bin_b for outgoing in outgoing_sizes
        }:
            new_loads = sum(bin_a) + delta, sum(bin_b) - delta
            assert max(new_loads) > 1024 or max(new_loads) <= max(
                sum(bin_a), sum(bin_b)
            )


def test_packs_all_edge_case_documents(odd_documents, no_documents, library_tokenizer):
    placements = packing.pack_documents(odd_documents).collect()
    assert sort_rows(row[:5] for row in placements) == reference_pieces(
        library_tokenizer, EDGE_CASE_DOCUMENTS
    )
    count_tokens_per_sequence(placements)
    assert packing.pack_documents(no_documents).collect() == []


def test_sample_corpus_sequence_count_is_near_lower_bound(
    spark, small_data, library_tokenizer
):
    documents = collect_sorted(
        queries.read_table(spark, small_data, "documents"), "doc_id", "text"
    )
    placements = queries.packed_pieces(spark, small_data).collect()
    assert sort_rows(row[:5] for row in placements) == reference_pieces(
        library_tokenizer, documents
    )
    token_counts = count_tokens_per_sequence(placements)
    assert len(token_counts) <= 1.003 * math.ceil(token_counts.total() / 1024)


def test_documents_round_trip_through_sequences_from_multiple_pools(
    spark, tiny_data, library_tokenizer
):
    documents_df = queries.read_table(spark, tiny_data, "documents")
    settings = packing.PackingSettings(capacity=256, end_id=50256, pool_pieces=150)
    sequences = packing.build_packed_sequences(documents_df, settings).collect()
    pieces_by_doc = defaultdict(dict)
    for _, ids, pieces in sequences:
        assert len(ids) <= 256
        for piece, end in zip(
            pieces, [*(piece.offset for piece in pieces[1:]), len(ids)]
        ):
            pieces_by_doc[piece.id][piece.piece] = ids[piece.offset : end]
    assert len({row.sequence_id >> 32 for row in sequences}) > 3
    for doc_id, text in collect_sorted(documents_df, "doc_id", "text"):
        ids = [
            token_id
            for _, piece in sorted(pieces_by_doc[doc_id].items())
            for token_id in piece
        ]
        assert (
            library_tokenizer.decode(ids, skip_special_tokens=False)
            == f"{text}<|endoftext|>"
        )
