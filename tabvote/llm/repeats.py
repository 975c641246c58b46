"""Exact substring deduplication using a suffix array sharded across the cluster.

Only suffixes that share their first ``length`` bytes need to be adjacent, so each suffix is
assigned to a shard by its minimizer: the smallest hash among the seeds (shorter substrings) in that
prefix. Equal prefixes have equal minimizers, so sharding never misses a duplicate.

1. Split texts into pieces: runs of suffixes with the same minimizer, plus the bytes they span.
2. Drop pieces with a unique minimizer before the shuffle, since they cannot match anything.
   Deduplicate identical pieces and keep their count.
3. Sort each shard's suffixes by difference cover and compare adjacent ones (``suffix_array``).
4. Handle skewed minimizers that would overflow a shard by re-splitting their pieces with longer
   seeds. In the base case the seed is the whole substring, so equal minimizers imply equality.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabvote.llm.batches import (
    CHUNK_BYTES,
    Columns,
    iter_column_batches,
    map_chunks,
    map_partitions,
    find_run_boundaries,
    select_texts,
)
from tabvote.llm.scratch import stage_and_release
from tabvote.llm.spans import merge_overlaps
from tabvote.llm.suffix_array import find_repeated_spans
from tabvote.llm.words import SpanHasher
from tabvote.session import stage_to_parquet

# Tasks sort one shard of about SHARD_BYTES at a time. Minimizers over MAX_SHARD_BYTES are skewed.
SHARD_BYTES = 64 << 10
MAX_SHARD_BYTES = 1 << 20
# Each re-split of skewed pieces divides the number of seeds per substring by this factor.
REFINEMENT = 8


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that occurs more than once in the corpus.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``removed`` (merged, end-exclusive byte
    ranges) and ``kept`` (the remaining bytes; a removal may split a multi-byte character).
    All occurrences are removed, including overlapping ones and those within a single document.
    Matches never cross document boundaries.

    Null text is treated as empty, and texts shorter than ``length`` are unchanged. IDs do not
    affect matching and may be null. Duplicate rows are treated like any other duplicate text.
    """
    if length < 1:
        raise ValueError("length must be positive")
    texts = select_texts(docs).select(
        F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("id"),
        F.col("text").cast("binary").alias("data"),
        F.lit(1).alias("copies"),
    )
    spans = _find_repeats_in_texts(texts, length, n_seeds=length - length // 4)
    spans_by_text = spans.groupBy("id").agg(
        F.collect_set(F.array("start", "end")).alias("spans")
    )
    joined = texts.drop("copies").join(
        stage_and_release(spans_by_text, "repeats"), "id", "left"
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return map_chunks(joined, _remove_spans, schema, "data")


def _find_repeats_in_texts(texts: DataFrame, length: int, n_seeds: int) -> DataFrame:
    """Return the repeated spans ``(id, start, end)`` in byte strings ``(id, data, copies)``."""
    pieces = _find_candidate_pieces(texts, length, n_seeds)
    deduped = pieces.groupBy("key", "digest", "data").agg(
        F.sum("copies").alias("copies")
    )
    key_sizes = (
        pieces.select("key", "digest", "size")
        .distinct()
        .groupBy("key")
        .agg(F.sum("size"))
    )
    skewed_keys = stage_to_parquet(
        key_sizes.filter(key_sizes[1] > MAX_SHARD_BYTES).select("key"), "crowded"
    )
    if n_seeds == 1 or skewed_keys.isEmpty():
        spans = _find_repeats_in_shards(deduped, length)
    else:
        skewed_pieces = (
            deduped.join(skewed_keys, "key", "semi")
            .drop("key")
            .withColumnRenamed("digest", "id")
        )
        skewed_spans = _find_repeats_in_texts(
            stage_to_parquet(skewed_pieces, "recut"),
            length,
            max(1, n_seeds // REFINEMENT),
        )
        spans = _find_repeats_in_shards(
            deduped.join(skewed_keys, "key", "anti"), length
        ).union(skewed_spans)
    spans_with_offsets = pieces.select("id", "digest", "offset").join(spans, "digest")
    return spans_with_offsets.select(
        "id",
        *((F.col("offset") + F.col(bound)).alias(bound) for bound in ("start", "end")),
    )


def _find_candidate_pieces(texts: DataFrame, length: int, n_seeds: int) -> DataFrame:
    """Return the pieces whose minimizer (``key``) occurs more than once."""
    base_schema = f"id {texts.schema['id'].dataType.simpleString()}, key long, offset long, size long"
    split_fn = partial(_split_texts, length, n_seeds)
    splits = stage_to_parquet(
        map_chunks(texts, split_fn, f"{base_schema}, occurrences long", "data"), "cuts"
    )
    key_counts = splits.groupBy("key").agg(F.sum("occurrences").alias("n"))
    duplicate_keys = stage_to_parquet(
        key_counts.filter(F.col("n") > 1).select("key"), "shared-keys"
    )
    candidate_splits = (
        splits.join(duplicate_keys, "key", "semi")
        .groupBy("id")
        .agg(F.collect_set(F.array("key", "offset", "size")).alias("cuts"))
    )
    pieces = map_partitions(
        texts.join(stage_and_release(candidate_splits, "wanted"), "id"),
        lambda batches: iter_column_batches(_extract_pieces(batches)),
        f"{base_schema}, digest binary, data binary, copies long",
    )
    return stage_and_release(pieces, "pieces")


def _find_minimizer_runs(data: np.ndarray, length: int, n_seeds: int) -> np.ndarray:
    """Return rows of key, offset, size and occurrences (capped at 2), with one column per piece."""
    seed_length = length - n_seeds + 1
    hashes = SpanHasher(data)(slice(None, -seed_length), slice(seed_length, None))
    # Pack the position into the low bits to recover the argmin and break ties by leftmost seed.
    position_mask = np.uint64((1 << (CHUNK_BYTES + length).bit_length()) - 1)
    window_min = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < n_seeds:
        step = min(width, n_seeds - width)
        window_min = np.minimum(window_min[:-step], window_min[step:])
        width += step
    min_positions = (window_min & position_mask).view(np.int64)
    keys = hashes.view(np.int64)[min_positions]
    boundaries = find_run_boundaries(keys)
    if np.diff(boundaries).max() > length:
        # Periodic text produces very long runs. Fixed-size splits give short, identical pieces.
        run_offsets = np.arange(len(keys)) - np.repeat(
            boundaries[:-1], np.diff(boundaries)
        )
        boundaries = find_run_boundaries(keys, run_offsets // length)
    run_starts = boundaries[:-1]
    run_ends = boundaries[1:] - 1
    occurrences = 1 + (min_positions[run_starts] != min_positions[run_ends])
    return np.array(
        [keys[run_starts], run_starts, run_ends - run_starts + length, occurrences]
    )


def _split_texts(length: int, n_seeds: int, chunk: pa.RecordBatch) -> Columns:
    parts, row_indices = [], []
    for row, text in enumerate(chunk["data"].to_pylist()):
        data = np.frombuffer(text, np.uint8)
        for start in range(0, len(data) - length + 1, CHUNK_BYTES):
            runs = _find_minimizer_runs(
                data[start : start + CHUNK_BYTES + length - 1], length, n_seeds
            )
            runs[1] += start
            parts.append(runs)
            row_indices += [row] * runs.shape[1]
    if not parts:
        return ()
    keys, offsets, sizes, occurrences = np.concatenate(parts, axis=1)
    copies = chunk["copies"].to_numpy()[row_indices]
    return chunk["id"].take(row_indices), keys, offsets, sizes, occurrences * copies


def _extract_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for row in batch.to_pylist():
            for key, offset, size in sorted(row["cuts"], key=lambda split: split[1]):
                data = row["data"][offset : offset + size]
                digest = hashlib.sha256(data).digest()[:16]
                yield row["id"], key, offset, size, digest, data, row["copies"]


def _find_repeats_in_shards(pieces: DataFrame, length: int) -> DataFrame:
    """Return the repeated spans ``(digest, start, end)`` in deduplicated pieces."""

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in _iter_shards(batches):
            duplicates = [piece for piece in shard if piece["copies"] > 1]
            yield from iter_column_batches(
                (piece["digest"], 0, len(piece["data"])) for piece in duplicates
            )
            unresolved_keys = {piece["key"] for piece in shard if piece["copies"] == 1}
            if candidates := [
                piece for piece in shard if piece["key"] in unresolved_keys
            ]:
                piece_indices, starts, ends = find_repeated_spans(
                    [piece["data"] for piece in candidates], length
                )
                yield [candidates[i]["digest"] for i in piece_indices], starts, ends

    sorted_pieces = pieces.repartition("key").sortWithinPartitions("key")
    return map_partitions(
        sorted_pieces, search_partition, "digest binary, start long, end long"
    )


def _iter_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Group pieces already sorted by key into shards, never splitting a key across shards."""
    shard, size = [], 0
    for batch in batches:
        for piece in batch.to_pylist():
            if size >= SHARD_BYTES and piece["key"] != shard[-1]["key"]:
                yield shard
                shard, size = [], 0
            shard.append(piece)
            size += len(piece["data"])
    yield shard


def _remove_spans(chunk: pa.RecordBatch) -> Columns:
    texts = chunk["data"].to_pylist()
    removed_spans = [
        merge_overlaps(spans or ()) for spans in chunk["spans"].to_pylist()
    ]
    deduped_texts = []
    for text, spans in zip(texts, removed_spans, strict=True):
        boundaries = [0, *(bound for span in spans for bound in span), len(text)]
        deduped_texts.append(
            b"".join(
                text[a:b]
                for a, b in zip(boundaries[::2], boundaries[1::2], strict=True)
            )
        )
    return (
        chunk["id"].field("doc_id"),
        [len(text) for text in texts],
        removed_spans,
        deduped_texts,
    )
