"""Detect benchmark contamination with a size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is near zero between a short item and a long document
even if the document contains the item. Items are therefore partitioned by size in powers of two,
and for each partition documents are split into overlapping windows of twice that size. A passage as
long as the item fits in one window, so containment gives a lower bound on the similarity to that
window. This bound determines how many signature slots must match (as in LSH Ensemble; Zhu et al.,
2016). Candidates are verified against the exact shingle sets in the same task.

The corpus is scanned without a shuffle. The index is broadcast in size-bounded blocks.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabvote.llm.batches import (
    Columns,
    map_chunks,
    pack_rows,
    make_text_udf,
    unpack_rows,
)
from tabvote.llm.minhash import (
    compute_signatures,
    max_hamming_distance,
    compute_row_signatures,
)
from tabvote.llm.words import Hashes, HashIndex, Terms, random_odd_numbers, shingle_set
from tabvote.operators.ordering import with_running_sums
from tabvote.session import stage_to_parquet

MATCHES_TYPE = "array<struct<item_id: long, n_shared: long, n_shingles: long>>"

INDEX_BLOCK_BYTES = 16 << 20
# Window signatures are computed for about this many shingles at a time, regardless of text length.
SHINGLES_PER_BATCH = 32_768


@dataclass(frozen=True)
class ContainmentConfig:
    """Search settings. A document matches if it has at least ``threshold`` of an item's shingles.

    The false negative rate is at most ``miss_rate`` when those shingles occur in a passage no longer
    than the item. Recall is lower for shingles scattered across a long document and for highly
    repetitive items.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_hashes: int = 96
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and self.shingle_words >= 1):
            raise ValueError(f"settings out of range: {self}")

    def slots_needed(self, n_shingles: int, partition_size: int) -> int:
        """Return how many signature slots must match a window for the item to be a candidate."""
        min_shared = self.threshold * n_shingles
        similarity = min_shared / (2 * partition_size + n_shingles - min_shared)
        return max(
            1,
            self.n_hashes
            - max_hamming_distance(self.n_hashes, similarity, self.miss_rate),
        )


def find_contamination(
    docs: DataFrame, items: DataFrame, config: ContainmentConfig = ContainmentConfig()
) -> DataFrame:
    """Return a row per document and contained item ``(item_id, text)``, with exact ``containment``.

    Case and punctuation are ignored, and texts are never truncated. A text that is null or shorter
    than one shingle never matches. Items are deduplicated; duplicate documents are each reported.
    Ids are passed through unchanged, including nulls.
    """
    texts = docs.select("doc_id", "text")
    match_dfs = [
        stage_to_parquet(texts.select("doc_id", F.inline(matches)), "matches")
        for matches in _iter_match_columns(items, config)
    ]
    containment = F.col("n_shared") / F.col("n_shingles")
    return reduce(DataFrame.union, match_dfs).withColumn("containment", containment)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: ContainmentConfig = ContainmentConfig()
) -> DataFrame:
    """Drop the documents that ``find_contamination`` would flag, preserving all columns."""
    for block_idx, matches in enumerate(_iter_match_columns(items, config)):
        docs = (stage_to_parquet(docs, "cleared") if block_idx else docs).filter(
            F.size(matches) == 0
        )
    return docs


def _iter_match_columns(
    items: DataFrame, config: ContainmentConfig
) -> Iterator[Column]:
    """Yield a column of matches in ``text`` per index block. There is always at least one block."""
    texts = items.select(F.col("item_id").cast("long").alias("item_id"), "text")
    signatures = map_chunks(
        texts.filter(F.col("text").isNotNull()).distinct(),
        lambda chunk: _compute_item_signatures(config, chunk),
        "item_id long, text string, partition long, slots_needed long, signature binary",
    )
    item_bytes = F.octet_length("text") + F.octet_length("signature")
    with_sizes = stage_to_parquet(
        signatures.withColumns({"all": F.lit(0), "size": item_bytes}), "items"
    )
    cumulative = with_running_sums(
        with_sizes, ["all"], ["partition", "item_id", "text"], {"upto": "size"}
    )
    block = F.floor((F.col("upto") - F.col("size")) / INDEX_BLOCK_BYTES)
    blocks = stage_to_parquet(
        cumulative.select(*signatures.columns, block.alias("block")), "index"
    )
    for block_idx in range((blocks.agg(F.max("block")).first()[0] or 0) + 1):
        yield _build_match_column(blocks.filter(F.col("block") == block_idx), config)


def _build_match_column(block: DataFrame, config: ContainmentConfig) -> Column:
    broadcast_block = block.sparkSession.sparkContext.broadcast(block.toArrow())
    index_cache: list[_ContainmentIndex] = []

    def search(texts: pa.Array) -> list[list[tuple]]:
        if not index_cache:
            index_cache.append(_ContainmentIndex(broadcast_block.value, config))
        return index_cache[0].matches(texts)

    return make_text_udf(search, MATCHES_TYPE)("text")


def _compute_item_signatures(
    config: ContainmentConfig, chunk: pa.RecordBatch
) -> Columns:
    shingle_size = config.shingle_words
    chunk = chunk.filter(Terms(chunk["text"]).counts >= shingle_size)
    terms = Terms(chunk["text"])
    shingles = terms.shingles(shingle_size).distinct(len(chunk))
    offsets = shingles.bounds(len(chunk))
    partition_sizes = [
        1 << (count - shingle_size).bit_length() for count in terms.counts.tolist()
    ]
    slots_needed = list(
        map(cache(config.slots_needed), np.diff(offsets).tolist(), partition_sizes)
    )
    signatures = compute_signatures(shingles.values, offsets[:-1], config.n_hashes)
    return (
        chunk["item_id"],
        chunk["text"],
        partition_sizes,
        slots_needed,
        pack_rows(signatures),
    )


def _slot_keys(signatures: np.ndarray) -> np.ndarray:
    """Salt each signature value by its slot and flatten the result in row-major order."""
    return (
        signatures ^ random_odd_numbers(signatures.shape[1], np.uint32) >> 1
    ).ravel()


def _stride_signatures(
    shingles: Hashes, stride: int, n_hashes: int
) -> tuple[np.ndarray, ...]:
    """Return the signature, text index and per-text run index of each run of ``stride`` shingles."""
    offsets = shingles.bounds(shingles.owners[-1] + 1)
    run_counts = -(-np.diff(offsets) // stride)
    text_indices = np.repeat(np.arange(len(run_counts)), run_counts)
    run_indices = (
        np.arange(len(text_indices))
        - (np.cumsum(run_counts) - run_counts)[text_indices]
    )
    positions = (offsets[text_indices] + run_indices * stride)[:, None]
    # Pad each text's last run with its last shingle, which does not affect the MinHash.
    positions = np.minimum(
        positions + np.arange(stride), offsets[text_indices + 1, None] - 1
    )
    return (
        compute_row_signatures(shingles.values[positions], n_hashes),
        text_indices,
        run_indices,
    )


def _window_signatures(
    shingles: Hashes, n_hashes: int, partition_sizes: Collection[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield window signatures and text indices per partition size, merging up from smaller sizes."""
    max_size = max(partition_sizes)
    step = max(SHINGLES_PER_BATCH, max_size)
    for start in range(0, len(shingles.values), step):
        segment = Hashes(
            *(column[start : start + step + max_size] for column in shingles)
        )
        stride = min(partition_sizes)
        signatures, text_indices, run_indices = _stride_signatures(
            segment, stride, n_hashes
        )
        while stride <= max_size:
            next_indices = np.arange(len(text_indices))
            next_indices[:-1] += text_indices[1:] == text_indices[:-1]
            windows = np.minimum(signatures, signatures[next_indices])
            if stride in partition_sizes:
                yield stride, windows, text_indices
            is_even = run_indices % 2 == 0
            signatures = windows[is_even]
            text_indices = text_indices[is_even]
            run_indices = run_indices[is_even] // 2
            stride *= 2


class _ContainmentIndex:
    """Inverted index from signature slot values to items, per size partition, for one block."""

    def __init__(self, items: pa.Table, config: ContainmentConfig):
        self._items, self._containment = items, config
        self._needed = items["slots_needed"].to_numpy()
        self._partitions: dict[int, tuple[HashIndex, np.ndarray]] = {}
        sizes = items["partition"].to_numpy()
        for size in np.unique(sizes).tolist():
            rows = np.flatnonzero(sizes == size)
            keys = _slot_keys(unpack_rows(items["signature"].take(rows), np.uint32))
            order = np.argsort(keys)
            self._partitions[size] = (
                HashIndex(keys[order]),
                rows[order // config.n_hashes],
            )

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the items contained in each text, with their shared and total shingle counts."""
        if not self._partitions:
            return [[]] * len(texts)
        terms = Terms(texts)
        candidates = self._candidates(terms)
        return [
            list(self._verified(terms.spelled(text_idx), sorted(rows))) if rows else []
            for text_idx, rows in enumerate(candidates)
        ]

    def _candidates(self, terms: Terms) -> list[set[int]]:
        candidates: list[set[int]] = [set() for _ in range(terms.n_texts)]
        shingles = terms.shingles(self._containment.shingle_words)
        n_hashes = self._containment.n_hashes
        for size, windows, text_indices in _window_signatures(
            shingles, n_hashes, self._partitions
        ):
            hash_index, item_rows = self._partitions[size]
            query_indices, hit_indices = hash_index.find(_slot_keys(windows))
            pairs = (
                query_indices // n_hashes * len(self._items) + item_rows[hit_indices]
            )
            pairs, n_matching_slots = np.unique(pairs, return_counts=True)
            window_indices, rows = np.divmod(pairs, len(self._items))
            is_candidate = n_matching_slots >= self._needed[rows]
            for text_idx, row in zip(
                text_indices[window_indices[is_candidate]],
                rows[is_candidate].tolist(),
                strict=True,
            ):
                candidates[text_idx].add(row)
        return candidates

    def _verified(self, words: list[bytes], rows: list[int]) -> Iterator[tuple]:
        shingle_size = self._containment.shingle_words
        threshold = str(self._containment.threshold)
        text_shingles = shingle_set(words, shingle_size)
        items = self._items.take(rows)
        terms = Terms(items["text"].combine_chunks())
        for item_idx, item_id in enumerate(items["item_id"].to_pylist()):
            item_shingles = shingle_set(terms.spelled(item_idx), shingle_size)
            n_shared = len(item_shingles & text_shingles)
            if n_shared >= Fraction(threshold) * len(item_shingles):
                yield item_id, n_shared, len(item_shingles)
