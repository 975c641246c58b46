"""Text spans and helpers for merging and replacing them."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"


class Span(NamedTuple):
    """A labelled text range, as zero-based, end-exclusive code point offsets."""

    kind: str
    start: int
    end: int


def merge_overlaps(ranges: Iterable[Sequence[int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent ``(start, end)`` ranges and return them sorted."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def apply_edits(text: str, edits: Iterable[tuple[int, int, str]]) -> str:
    """Apply ``(start, end, replacement)`` edits. Overlaps merge and use the first replacement."""
    parts, cursor = [], 0
    for start, end, replacement in sorted(edits, key=lambda edit: (edit[0], -edit[1])):
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
