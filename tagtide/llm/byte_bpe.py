"""Byte-level BPE on Arrow arrays, using forced-boundary splitting.

If two bytes are never adjacent in any vocabulary token, no merge can join them, so a text can be
split between them without changing its token ids. Together with the pre-tokenizer's word
boundaries, these splits yield short fragments, even in scripts without spaces. Each distinct
fragment in a batch is encoded once, independently, and the ids are concatenated per text.
"""

import heapq
import json
import re
import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Regex, normalizers

from tagtide.llm.tasks import (
    to_binary_array,
    flatten_strings,
    flatten_lists,
    to_list_array,
)
from tagtide.llm.words import to_code_points

OTHER, LETTER, NUMBER, SPACE = range(4)
# The byte-level pre-tokenizer keeps runs of one character class and English contractions intact.
CHAR_CLASS_PATTERNS = {LETTER: r"\p{L}", NUMBER: r"\p{N}", SPACE: r"\s"}
CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")
# Bytes that map to themselves in a vocabulary file; the rest map to code points from U+0100 up.
PRINTABLE_BYTES = (*range(33, 127), *range(161, 173), *range(174, 256))
LONG_FRAGMENT_THRESHOLD = 48


def _build_char_class_table() -> np.ndarray:
    """Map each code point to its character class, per the tokenizers library's Unicode version."""
    # Only the first four Unicode planes contain letters, numbers or whitespace.
    characters = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x40000))))
    char_classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for char_class, pattern in CHAR_CLASS_PATTERNS.items():
        class_filter = normalizers.Replace(Regex(f"[^{pattern}]+"), "")
        char_classes[to_code_points(class_filter.normalize_str(characters))] = (
            char_class
        )
    return char_classes


def _validate_byte_bpe_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


@dataclass
class ByteBpe:
    """Byte-level BPE tokenizer backed by lookup tables the size of its file, a few megabytes."""

    tokens: pa.Array
    byte_ids: np.ndarray
    merges: pd.Index
    merged_ids: np.ndarray
    never_adjacent: np.ndarray
    special_ids: dict[bytes, int]
    kinds: np.ndarray

    @classmethod
    def from_json(cls, content: str | bytes) -> "ByteBpe":
        """Load a tokenizer from JSON in the tokenizers library's format."""
        config = json.loads(content)
        _validate_byte_bpe_config(config)
        vocab = config["model"]["vocab"]
        non_printable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
        byte_decoder = dict(enumerate(non_printable, start=256))
        byte_vocab = {
            token.translate(byte_decoder).encode("latin-1"): i
            for token, i in vocab.items()
        }
        special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            i: token for token, i in (*byte_vocab.items(), *special_ids.items())
        }
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        never_adjacent = np.ones(1 << 16, bool)
        never_adjacent[
            [a << 8 | b for token in byte_vocab for a, b in zip(token, token[1:])]
        ] = False
        return cls(
            tokens=pa.array(
                [id_to_token.get(i, b"") for i in range(max(id_to_token) + 1)],
                pa.large_binary(),
            ),
            byte_ids=np.array([byte_vocab[bytes([byte])] for byte in range(256)]),
            merges=pd.Index(
                [vocab[left] << 32 | vocab[right] for left, right in pairs], np.int64
            ),
            merged_ids=np.array(
                [vocab[left + right] for left, right in pairs], np.int64
            ),
            never_adjacent=never_adjacent,
            special_ids=special_ids,
            kinds=_build_char_class_table(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as token ids. Special tokens in the text map to their own ids."""
        data, offsets = flatten_strings(texts)
        special_spans = self._special_spans(data, offsets)
        boundaries = np.zeros(len(data) + 1, bool)
        boundaries[offsets] = boundaries[np.array(special_spans, int)] = True
        splits = self.forced_cuts(data) | self._word_cuts(data, boundaries)
        for start, end in special_spans:
            splits[start + 1 : end] = False
        starts = np.flatnonzero(splits)
        fragments = to_binary_array(data, starts).dictionary_encode()
        ids, id_offsets = flatten_lists(
            self._encode_each(fragments.dictionary).take(fragments.indices)
        )
        return to_list_array(ids, id_offsets[np.searchsorted(starts, offsets)])

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode lists of token ids. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        ids, offsets = flatten_lists(id_lists, null=-1)
        is_unknown = (ids < 0) | (ids >= len(self.tokens))
        data, starts = flatten_strings(self.tokens.take(pa.array(ids, mask=is_unknown)))
        texts = to_binary_array(data, starts[offsets]).to_pylist()
        return [text.decode("utf-8", "replace") for text in texts]

    def forced_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the byte offsets, including the end, that no token can span."""
        splits = np.ones(len(data) + 1, bool)
        splits[1:-1] = self.never_adjacent[data[:-1].astype(np.uint16) << 8 | data[1:]]
        return splits

    def _special_spans(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        pattern = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        return [
            match.span()
            for start, end in zip(offsets.tolist(), offsets[1:].tolist())
            for match in pattern.finditer(data.data, start, end)
        ]

    def _word_cuts(self, data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        """Return the pre-tokenizer's split mask. Spans between ``boundaries`` are independent."""
        # Every byte of a multibyte character gets that character's class.
        char_classes = self.kinds[data]
        non_ascii = np.flatnonzero(data >= 0x80)
        non_ascii_classes = self.kinds[
            to_code_points(data[non_ascii].tobytes().decode())
        ]
        char_classes[non_ascii] = non_ascii_classes[
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]

        splits = boundaries.copy()
        splits[1:-1] |= char_classes[1:] != char_classes[:-1]
        # Split off the last character of a whitespace run; a plain space attaches to the next word.
        last_space = np.flatnonzero(
            (char_classes[:-1] == SPACE) & splits[1:-1] & ~boundaries[1:-1]
        )
        splits[last_space + 1] = data[last_space] != ord(" ")
        while (is_continuation_byte := data[last_space] & 0xC0 == 0x80).any():
            last_space -= is_continuation_byte
        splits[last_space] = True
        for match in CONTRACTION.finditer(data.data):
            start, end = match.span()
            if splits[start] and not boundaries[start + 1 : end].any():
                splits[start + 1], splits[end] = False, True
        return splits

    def _encode_each(self, fragments: pa.Array) -> pa.ListArray:
        """Return the token ids of each fragment.

        Short fragments are vectorized as the rows of a matrix. In each pass, a row either shrinks
        by one symbol through its best merge or is finished, and fragments of the next shorter
        length are appended.
        """
        data, starts = flatten_strings(fragments)
        symbols = self.byte_ids[data]
        lengths = np.diff(starts)
        unbatched = {
            i: self._merge_long(symbols[starts[i] : starts[i + 1]].tolist())
            for i in np.flatnonzero(lengths > LONG_FRAGMENT_THRESHOLD)
        }
        for token, token_id in self.special_ids.items():
            if (i := fragments.index(token).as_py()) >= 0:
                unbatched[i] = [token_id]
        lengths[list(unbatched)] = 0
        order = [np.array(list(unbatched), int)]
        encoded = [pa.array(list(unbatched.values()), pa.list_(pa.int32()))]

        max_width = lengths.max(initial=0)
        fragment_indices = np.empty(0, int)
        rows = np.empty((0, max_width), np.int64)
        for width in range(max_width, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            fragment_indices = np.concatenate([fragment_indices, new_indices])
            rows = np.vstack(
                [rows, symbols[starts[new_indices, None] + np.arange(width)]]
            )
            can_merge, merged_rows = self._merge_once(rows)
            finished = rows[~can_merge].astype(np.int32).ravel()
            order.append(fragment_indices[~can_merge])
            encoded.append(
                to_list_array(finished, np.arange(0, len(finished) + 1, width))
            )
            fragment_indices = fragment_indices[can_merge]
            rows = merged_rows
        return pa.concat_arrays(encoded).take(np.argsort(np.concatenate(order)))

    def _merge_once(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of mergeable rows and those rows after their leftmost lowest-rank merge."""
        num_rows, width = rows.shape
        pairs = rows[:, :-1] << 32 | rows[:, 1:]
        ranks = np.full(rows.shape, -1)
        ranks[:, :-1] = self.merges.get_indexer(pairs.ravel()).reshape(pairs.shape)
        # View as unsigned so that -1 (no merge for the pair) becomes the highest rank.
        positions = ranks.view(np.uint64).argmin(axis=1)
        best_ranks = ranks[np.arange(num_rows), positions]
        rows = rows[best_ranks >= 0]
        positions = positions[best_ranks >= 0]
        merged_rows = np.where(
            np.arange(width - 1) < positions[:, None], rows[:, :-1], rows[:, 1:]
        )
        merged_rows[np.arange(len(rows)), positions] = self.merged_ids[
            best_ranks[best_ranks >= 0]
        ]
        return best_ranks >= 0, merged_rows

    def _merge_long(self, symbols: list[int | None]) -> list[int]:
        """Apply merges to one long fragment in O(n log n), using a heap over a linked list."""
        end, heap = len(symbols), []
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))

        def pair_at(pos: int) -> int:
            is_pair = pos >= 0 and symbols[pos] is not None and next_pos[pos] < end
            return symbols[pos] << 32 | symbols[next_pos[pos]] if is_pair else -1

        def push_candidate(pos: int) -> None:
            if (pair := pair_at(pos)) in self.merges:
                heapq.heappush(heap, (self.merges.get_loc(pair), pos, pair))

        for pos in range(end):
            push_candidate(pos)
        while heap:
            rank, pos, pair = heapq.heappop(heap)
            if pair == pair_at(pos):
                symbols[pos], symbols[next_pos[pos]] = int(self.merged_ids[rank]), None
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return [symbol for symbol in symbols if symbol is not None]
