"""The two disjoint feature views used for document quality classification.

The content view uses word and character statistics, but not the page's source or layout. The
metadata view uses the page's attributes, size and line layout, but not its words.

Each feature vector holds a few ratios in [0, 1], followed by hashed counts or indicators.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tabvote.llm.words import Words

_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:'",
    "!?",
    "".join(sorted(set(string.punctuation) - set(".,;:'!?"))),
)
_SENTENCE_ENDS = (b".", b"?", b'"', "。".encode())
_SHORT_LINE_BYTES = 40
_KNOTS = np.array([0, 0.01, 0.03, 0.06, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1])


@dataclass(frozen=True)
class FeatureView:
    """The layout of a view's stored features."""

    name: str
    n_shares: int
    n_buckets: int

    def design(self, packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Build the design matrix. Ratios get a piecewise-linear basis for non-monotonic effects."""
        values = np.frombuffer(b"".join(packed.to_pylist()), np.float16).astype(
            np.float32
        )
        values = values.reshape(len(packed), self.n_shares + self.n_buckets)
        basis = (values[:, : self.n_shares, None] - _KNOTS[:-1]) / np.diff(_KNOTS)
        basis = np.clip(basis, 0, 1).reshape(
            len(packed), self.n_shares * (len(_KNOTS) - 1)
        )
        return np.hstack([basis, values[:, self.n_shares :]], dtype=np.float32)


CONTENT_VIEW = FeatureView(
    "content", n_shares=len(_CHARACTER_CLASSES) + 4, n_buckets=64
)
METADATA_VIEW = FeatureView("metadata", n_shares=7, n_buckets=64)


def extract_content_features(texts: pa.Array) -> np.ndarray:
    """Extract character class ratios, word lengths, repetition and hashed word frequencies."""
    words, n_texts = Words(texts), len(texts)
    n_words = np.maximum(words.counts, 1)

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners, values, n_texts) / n_words

    def duplicate_shingle_ratio(width: int) -> np.ndarray:
        shingles = words.shingles(width)
        n_distinct = np.diff(shingles.distinct(n_texts).bounds(n_texts))
        return (np.diff(shingles.bounds(n_texts)) - n_distinct) / n_words

    raw = texts.cast(pa.binary()).to_pylist()
    byte_counts = np.array(
        [np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in raw]
    )
    n_bytes = np.maximum(byte_counts.sum(axis=1), 1)
    buckets = (words.hashes.values % CONTENT_VIEW.n_buckets).astype(np.int64)
    flat_idx = words.owners * CONTENT_VIEW.n_buckets + buckets
    counts = np.bincount(flat_idx, minlength=n_texts * CONTENT_VIEW.n_buckets).reshape(
        n_texts, -1
    )
    columns = [
        *(
            byte_counts[:, list(chars.encode())].sum(axis=1) / n_bytes
            for chars in _CHARACTER_CLASSES
        ),
        mean_over_words(words.lengths <= 3),
        mean_over_words(np.minimum(words.lengths / 16, 1)),
        duplicate_shingle_ratio(1),
        duplicate_shingle_ratio(3),
        np.sqrt(counts / n_words[:, None]),
    ]
    return np.column_stack(columns).astype(np.float16)


def extract_metadata_features(
    texts: pa.Array, attribute_hashes: pa.Array
) -> np.ndarray:
    """Extract size, line layout and hashed attribute indicators for each document."""
    layouts = [
        _extract_layout_features(text) for text in texts.cast(pa.binary()).to_pylist()
    ]
    indicators = np.zeros((len(texts), METADATA_VIEW.n_buckets))
    hashes = attribute_hashes.flatten().to_numpy().reshape(len(texts), -1)
    np.put_along_axis(indicators, hashes % METADATA_VIEW.n_buckets, 1, axis=1)
    return np.hstack([layouts, indicators]).astype(np.float16)


def _extract_layout_features(text: bytes) -> list[float]:
    lines = text.splitlines() or [b""]
    line_lengths = [len(line) for line in lines]
    size_stats = (len(text), len(lines), len(text) / len(lines), max(line_lengths))
    return [
        *(min(1.0, math.log2(1 + value) / 16) for value in size_stats),
        sum(length < _SHORT_LINE_BYTES for length in line_lengths) / len(lines),
        sum(line.endswith(_SENTENCE_ENDS) for line in lines) / len(lines),
        1 - len(set(lines)) / len(lines),
    ]
