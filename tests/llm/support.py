"""Synthetic text generators and pure-Python reference implementations of the corpus operators."""

import itertools
import random
import re
from collections import Counter
from collections.abc import Iterable

CLASHING_COLUMNS = (
    *(
        "id",
        "key",
        "group",
        "component",
        "other",
        "count",
        "size",
        "block",
        "data",
        "copies",
    ),
    *(
        "label",
        "score",
        "spans",
        "kept",
        "target",
        "weight",
        "term",
        "section",
        "name",
        "item_id",
    ),
    "text.length",
)

_SYLLABLES = [a + b for a in "bdfgklmnprstvz" for b in "aeiouäé"]


def random_words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n)]


def prose(rng: random.Random, n_words: int) -> str:
    return " ".join(random_words(rng, n_words))


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def shingles(text: str | None, width: int) -> set[tuple]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(1, len(tokens) - width + 1)) if tokens else ()
    return {tuple(tokens[start : start + width]) for start in starts}


def components(ids: Iterable[int], edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    labels = {node: node for node in ids}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def near_duplicate_components(
    texts: dict[int, str], width: int, threshold_pct: int
) -> dict[int, int]:
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}

    def is_similar(left: set, right: set) -> bool:
        n_shared = len(left & right)
        return n_shared > 0 and 100 * n_shared >= threshold_pct * (
            len(left) + len(right) - n_shared
        )

    pairs = itertools.combinations(sets, 2)
    return components(sets, [(a, b) for a, b in pairs if is_similar(sets[a], sets[b])])


def remove_repeated_spans(
    texts: list[str | None], length: int
) -> list[tuple[list, bytes]]:
    """Return the removed spans and remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(d[i : i + length]) for d in encoded for i in range(len(d) - length + 1)
    )
    results = []
    for data in encoded:
        mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[hash(data[i : i + length])] > 1:
                mask[i : i + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        results.append(
            (spans, bytes(byte for byte, masked in zip(data, mask) if not masked))
        )
    return results
