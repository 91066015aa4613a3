"""Vectorized word hashing over arrays of Unicode code points."""

import sys
from collections.abc import Sequence

import numpy as np
import regex

CHUNK_CHARS = 1 << 16
WORD = r"[\p{L}\p{M}\p{N}]+"
# Any odd base works, since it is invertible modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_code_points(text: str) -> np.ndarray:
    """Convert text to a uint32 array of code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _powers(base: int) -> np.ndarray:
    return np.cumprod(np.full(CHUNK_CHARS + 2, base, np.uint64))


class WordHasher:
    """Computes case-insensitive 64-bit hashes of words (runs of letters, marks and digits).

    Text is processed in chunks, so working memory is independent of its length. Words longer
    than a chunk are split into multiple words.
    """

    def __init__(self) -> None:
        all_code_points = np.arange(sys.maxunicode + 1, dtype="<u4").tobytes()
        self._in_word = np.zeros(sys.maxunicode + 1, bool)
        for match in regex.finditer(
            WORD, all_code_points.decode("utf-32-le", "surrogatepass")
        ):
            self._in_word[match.start() : match.end()] = True
        self._powers = _powers(HASH_BASE)
        self._inverse_powers = _powers(pow(HASH_BASE, -1, 1 << 64))

    def hashes(self, text: str, prefixes: Sequence[int] = ()) -> np.ndarray:
        """Return one row per word: its full hash, then a prefix hash per length in ``prefixes``."""
        text = text.casefold()
        lengths = np.array([CHUNK_CHARS, *prefixes])
        chunk_hashes = [np.empty((0, len(lengths)), np.uint64)]
        offset = 0
        while offset < len(text):
            code_points = to_code_points(f" {text[offset : offset + CHUNK_CHARS]} ")
            in_word = self._in_word.take(code_points)
            boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
            consumed = CHUNK_CHARS
            if offset + CHUNK_CHARS < len(text) and in_word[-2] and boundaries[-2] > 0:
                # The last word may cross the chunk boundary, so defer it to the next chunk.
                consumed = boundaries[-2]
                boundaries = boundaries[:-2]
            starts = boundaries[0::2, None]
            ends = boundaries[1::2, None]
            prefix_sums = np.cumsum(code_points * self._powers[: len(code_points)])
            range_sums = (
                prefix_sums[np.minimum(ends, starts + lengths)] - prefix_sums[starts]
            )
            chunk_hashes.append(
                mix64(
                    range_sums * self._inverse_powers[starts] + lengths.view(np.uint64)
                )
            )
            offset += consumed
        return np.concatenate(chunk_hashes)
