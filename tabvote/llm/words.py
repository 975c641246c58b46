"""Tokenize small batches of texts into words, stems and shingles, as arrays of 64-bit hashes."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabvote.llm.batches import find_run_boundaries

SPACE = ord(" ")
_HASH_BASE = 0x9E3779B97F4A7C15

_WHITESPACE_TO_SPACE = bytes(
    SPACE if bytes([byte]).isspace() else byte for byte in range(256)
)
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else SPACE for byte in range(256)
)
# Latin-1, general and CJK punctuation in UTF-8: first byte, range of the second byte, and length.
_MULTIBYTE_PUNCTUATION = (
    (0xC2, 0x80, 0xBF, 2),
    (0xE2, 0x80, 0x81, 3),
    (0xE3, 0x80, 0x80, 3),
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def random_odd_numbers(count: int, dtype: type) -> np.ndarray:
    """Generate odd hash multipliers that are deterministic across processes and runs."""
    return (
        mix64(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(_HASH_BASE)) | 1
    ).astype(dtype)


def shingle_set(words: list[bytes], width: int) -> set[bytes]:
    """Return a text's shingles as bytes, for exact checks that cannot risk hash collisions."""
    shifted = (words[offset:] for offset in range(min(width, len(words))))
    return set(map(b" ".join, zip(*shifted, strict=False)))


class SpanHasher:
    """Hashes any span of a byte string in constant time using polynomial prefix sums."""

    def __init__(self, data: np.ndarray):
        powers = np.multiply.accumulate(
            np.full(len(data) + 1, _HASH_BASE, dtype=np.uint64)
        )
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        terms = self._sums[1:]
        np.add(data, np.uint64(1), out=terms)
        np.cumsum(np.multiply(terms, powers[:-1], out=terms), out=terms)
        self._to_end = powers[::-1]
        self._from_end = np.uint64(pow(_HASH_BASE, -len(data), 1 << 64))

    def __call__(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        span_sums = self._sums[ends] - self._sums[starts]
        return mix64(span_sums * self._to_end[starts] * self._from_end)


class HashIndex:
    """Looks up hashes in a sorted array. A bitmap filters out most misses before binary search."""

    def __init__(self, sorted_hashes: np.ndarray):
        self.ordered = sorted_hashes
        self._mask = (1 << min(24, len(sorted_hashes).bit_length() + 6)) - 1
        self._maybe = np.zeros(self._mask + 1, dtype=bool)
        self._maybe[sorted_hashes & self._mask] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of every match in ``hashes`` and in the sorted array."""
        candidates = np.flatnonzero(self._maybe[(hashes & self._mask).astype(np.intp)])
        starts = np.searchsorted(self.ordered, hashes[candidates], "left")
        counts = np.searchsorted(self.ordered, hashes[candidates], "right") - starts
        offsets = np.repeat(starts - (np.cumsum(counts) - counts), counts)
        return np.repeat(candidates, counts), offsets + np.arange(len(offsets))


class Hashes(NamedTuple):
    """Hashes ordered by text, with the index of each one's source text in ``owners``."""

    values: np.ndarray
    owners: np.ndarray

    def bounds(self, n_texts: int) -> np.ndarray:
        """Return the start offset of each text's hashes, followed by the total hash count."""
        return np.searchsorted(self.owners, np.arange(n_texts + 1))

    def distinct(self, n_texts: int) -> "Hashes":
        """Sort and deduplicate the hashes within each text."""
        return self.counted(n_texts)[0]

    def counted(self, n_texts: int) -> tuple["Hashes", np.ndarray]:
        """Return each text's sorted distinct hashes and their frequencies in that text."""
        values = self.values.copy()
        for start, end in pairwise(self.bounds(n_texts).tolist()):
            values[start:end].sort()
        boundaries = find_run_boundaries(values, self.owners)
        return Hashes(values[boundaries[:-1]], self.owners[boundaries[:-1]]), np.diff(
            boundaries
        )


class Words:
    """Tokens of a small batch of texts, split on ASCII whitespace with ASCII letters lowercased."""

    def __init__(self, texts: pa.Array):
        self._texts = self._fold(texts).cast(pa.binary()).to_pylist()
        self.n_texts = len(self._texts)
        self._text_starts = np.cumsum([1, *(len(text) + 1 for text in self._texts)])
        self._data = self._blank_gaps(b" ".join([b"", *self._texts, b""]))
        is_delimiter = self._data == SPACE
        boundaries = np.flatnonzero(is_delimiter[1:] != is_delimiter[:-1]) + 1
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        self.bounds = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(self.n_texts), self.counts)
        self.lengths = self._ends - self._starts
        self._hasher = SpanHasher(self._data)
        self.hashes = Hashes(self._hasher(self._starts, self._ends), self.owners)

    def _fold(self, texts: pa.Array) -> pa.Array:
        return pc.ascii_lower(texts)

    def _blank_gaps(self, joined: bytes) -> np.ndarray:
        return np.frombuffer(joined.translate(_WHITESPACE_TO_SPACE), np.uint8)

    def stems(self, n_bytes: int) -> tuple[np.ndarray, Hashes]:
        """Return the indices and prefix hashes of words longer than ``n_bytes``.

        The hashes are bitwise inverted so that a stem does not match an identical whole word.
        """
        word_indices = np.flatnonzero(self.lengths > n_bytes)
        starts = self._starts[word_indices]
        return word_indices, Hashes(
            ~self._hasher(starts, starts + n_bytes), self.owners[word_indices]
        )

    def shingles(self, width: int) -> Hashes:
        """Hash every n-gram of ``width`` words in order. A shorter text forms a single shingle."""
        word_hashes = self.hashes.values
        n_remaining = np.repeat(self.bounds[1:], self.counts) - np.arange(
            len(word_hashes)
        )
        values = word_hashes.copy()
        for offset, multiplier in enumerate(
            random_odd_numbers(width - 1, np.uint64), start=1
        ):
            values[:-offset] += (
                word_hashes[offset:] * multiplier * (n_remaining[:-offset] > offset)
            )
        is_shingle = n_remaining >= width
        is_shingle[self.bounds[:-1][self.counts > 0]] = True
        return Hashes(mix64(values[is_shingle]), self.owners[is_shingle])

    def spelled(self, text_idx: int) -> list[bytes]:
        """Return the tokens of one text as bytes."""
        return (
            self._data[self._text_starts[text_idx] : self._text_starts[text_idx + 1]]
            .tobytes()
            .split()
        )

    def spans(self, text_idx: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of one text's tokens, in code points."""
        is_lead_byte = np.frombuffer(self._texts[text_idx], np.uint8) & 0xC0 != 0x80
        char_offsets = np.concatenate([[0], np.cumsum(is_lead_byte)])
        word_slice = slice(self.bounds[text_idx], self.bounds[text_idx + 1])
        offset = self._text_starts[text_idx]
        return (
            char_offsets[self._starts[word_slice] - offset],
            char_offsets[self._ends[word_slice] - offset],
        )


class Terms(Words):
    """Tokens for semantic matching: Unicode-lowercased and also split on punctuation."""

    def _fold(self, texts: pa.Array) -> pa.Array:
        return pc.utf8_lower(texts)

    def _blank_gaps(self, joined: bytes) -> np.ndarray:
        data = np.frombuffer(
            bytearray(joined.translate(_PUNCTUATION_TO_SPACE)), np.uint8
        )
        for lead_byte, low, high, length in _MULTIBYTE_PUNCTUATION:
            positions = np.flatnonzero(data == lead_byte)
            positions = positions[
                (data[positions + 1] >= low) & (data[positions + 1] <= high)
            ]
            data[positions[:, None] + np.arange(length)] = SPACE
        return data
