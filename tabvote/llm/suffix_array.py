"""Per-shard suffix array construction (DC3) and repeated substring detection."""

from collections.abc import Sequence

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix start positions of a positive integer sequence in lexicographic order.

    Uses the difference cover {1, 2} modulo 3 (Kärkkäinen and Sanders, 2003). Suffixes at those
    positions form the sample and are ranked by their leading triples, recursing on the ranks if
    there are ties. The remaining suffixes are one or two symbols away from a sample suffix, whose
    rank is used to sort and merge them.
    """
    n = len(symbols)
    if n < 2:
        return np.arange(n)
    text = np.concatenate([symbols, np.zeros(3, dtype=np.int64)])
    base = max(int(text.max()), n) + 2
    pairs = text[:-1] * base + text[1:]
    if base**3 >= 1 << 63:
        pairs = _dense_rank(pairs)[0]

    # When needed, an empty suffix acts as a sentinel between the mod-1 and mod-2 sample halves.
    sample = np.concatenate([np.arange(1, n + 1, 3), np.arange(2, n, 3)])
    triple_ranks, order = _dense_rank(pairs[sample] * base + text[sample + 2])
    if triple_ranks[order[-1]] < len(sample):
        order = suffix_array(triple_ranks)
    sample = sample[order]
    rank = np.zeros(n + 3, dtype=np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)
    sample = sample[sample < n]

    mod1_keys = text[:n] * base + rank[1 : n + 1]
    mod2_keys = pairs[:n] * base + rank[2 : n + 2]
    non_sample = 3 * np.argsort(mod1_keys[::3])
    is_mod1 = sample % 3 == 1
    merge_positions = np.arange(len(non_sample))
    merge_positions += np.searchsorted(
        mod1_keys[sample[is_mod1]], mod1_keys[non_sample]
    )
    merge_positions += np.searchsorted(
        mod2_keys[sample[~is_mod1]], mod2_keys[non_sample]
    )
    merged = np.full(n, -1)
    merged[merge_positions] = non_sample
    merged[merged < 0] = sample
    return merged


def _dense_rank(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's one-based dense rank and the indices that sort the keys."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    ranks = np.empty(len(keys), dtype=np.int64)
    ranks[order] = np.cumsum(
        np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]])
    )
    return ranks, order


def _find_matching_prefixes(
    data: bytes, left: np.ndarray, right: np.ndarray, length: int
) -> np.ndarray:
    """Return the indices of the position pairs whose next ``length`` bytes are equal."""
    step = 8 if length >= 8 else 1
    windows = np.ndarray(len(data) - step + 1, f"u{step}", data, strides=(1,))
    candidates = np.arange(len(left))
    for offset in (length - step, *range(0, length - step, step)):
        is_equal = windows[offset:][left] == windows[offset:][right]
        if not is_equal.all():
            candidates = candidates[is_equal]
            left = left[is_equal]
            right = right[is_equal]
    return candidates


def find_repeated_spans(pieces: Sequence[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Return the spans ``(piece index, start, end)`` of repeated ``length``-byte substrings.

    Every piece must be at least ``length`` bytes. Suffixes with a common prefix are adjacent in the
    suffix array, so only adjacent entries are compared. Spans within a piece may overlap.
    """
    data = b"\0".join([*pieces, b""])
    sizes = np.array([len(piece) + 1 for piece in pieces])
    piece_ends = np.cumsum(sizes) - 1
    symbols = np.frombuffer(data, np.uint8).astype(np.int64) + 1
    symbols[piece_ends] = 257 + np.arange(len(pieces))

    order = suffix_array(symbols)
    is_long_enough = np.repeat(piece_ends, sizes) - np.arange(len(data)) >= length
    order = order[is_long_enough[order]]
    match_indices = _find_matching_prefixes(data, order[:-1], order[1:], length)
    is_repeat = np.zeros(len(data), dtype=bool)
    is_repeat[order[match_indices]] = is_repeat[order[match_indices + 1]] = True

    boundaries = np.flatnonzero(np.diff(is_repeat, prepend=False))
    run_starts = boundaries[::2]
    run_ends = boundaries[1::2] - 1
    piece_indices = np.searchsorted(piece_ends, run_starts)
    offsets = (piece_ends + 1 - sizes)[piece_indices]
    return piece_indices, run_starts - offsets, run_ends + length - offsets
