"""Tests for forced-boundary BPE, using the tokenizers library as the reference."""

import hashlib
import os
import struct
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagtide.llm import queries, tokens
from tagtide.llm.byte_bpe import ByteBpe
from tests.llm.samples import EDGE_CASE_DOCUMENTS
from tests.support import create_df, collect_sorted

EDGE_CASE_FRAGMENTS = [
    *"'st \n\t 　\x85\x1caé中1½!😀\0",
    "re",
    "ll",
    "<|endoftext|>",
    "ab" * 30,
    "0" * 70,
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4), max_size=10
).map("".join)


@pytest.fixture(scope="module")
def bpe(tokenizer_path) -> ByteBpe:
    return ByteBpe.from_json(Path(tokenizer_path).read_bytes())


def reference_token_ids(tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=6))
def test_encoding_matches_reference_and_round_trips(bpe, library_tokenizer, texts):
    encoded = bpe.encode(pa.array(texts))
    assert encoded.to_pylist() == reference_token_ids(library_tokenizer, texts)
    assert bpe.decode(encoded) == texts


def test_character_classes_match_reference_across_unicode_planes(
    bpe, library_tokenizer
):
    code_points = [n for n in range(0, sys.maxunicode, 89) if not 0xD800 <= n < 0xE000]
    texts = [f"a{chr(n)}1 {chr(n)}'s" for n in code_points]
    assert bpe.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        library_tokenizer, texts
    )


def test_forced_boundaries_split_unspaced_text_without_splitting_tokens(
    bpe, library_tokenizer
):
    text = "吾輩は猫である名前はまだ無いqzjxqkvjqxTheQuickBrownFox"
    boundaries = set(
        np.flatnonzero(bpe.forced_cuts(np.frombuffer(text.encode(), np.uint8)))
    )
    token_lengths = [
        len(bpe.tokens[n].as_py())
        for n in reference_token_ids(library_tokenizer, [text])[0]
    ]
    assert len(boundaries) > 10 and boundaries <= {0, *np.cumsum(token_lengths)}


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.from_json(
            Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_bytes()
        )


def test_decoding_arbitrary_ids_matches_reference(spark, library_tokenizer):
    id_lists = np.random.default_rng(1).integers(90, 260, (200, 6)).tolist()
    rows = [*enumerate(id_lists), (200, None), (201, [64, None, 10**6, -1, 50256])]
    decoded_df = tokens.decode_ids(create_df(spark, rows, "number int, ids array<int>"))
    expected = [*library_tokenizer.decode_batch(id_lists), "", "a<|endoftext|>"]
    assert collect_sorted(decoded_df, "number", "decoded") == list(enumerate(expected))


def test_edge_case_documents_round_trip(odd_documents, no_documents, library_tokenizer):
    rows = tokens.decode_ids(tokens.encode_texts(odd_documents)).collect()
    texts = [row.text or "" for row in rows]
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    assert [row.ids for row in rows] == reference_token_ids(library_tokenizer, texts)
    assert [row.decoded for row in rows] == texts
    assert tokens.decode_ids(tokens.encode_texts(no_documents)).collect() == []


def test_sample_corpus_digests_match_reference(spark, tiny_data, library_tokenizer):
    doc_ids, texts = zip(
        *collect_sorted(
            queries.read_table(spark, tiny_data, "documents"), "doc_id", "text"
        )
    )
    expected = [
        (
            doc_id,
            len(token_ids),
            hashlib.sha256(struct.pack(f"<{len(token_ids)}I", *token_ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text, token_ids in zip(
            doc_ids, texts, reference_token_ids(library_tokenizer, list(texts))
        )
    ]
    assert collect_sorted(queries.token_round_trip(spark, tiny_data)) == expected
