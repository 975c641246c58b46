"""Near-duplicate detection using a multi-index Hamming join of b-bit MinHash signatures.

1. Deduplicate documents with identical shingle sets to one representative, the original.
2. Bucket each original by its multi-index keys. Any two signatures within the Hamming radius share
   a bucket.
3. Compare each original with the leaders of its buckets. This connects a near-duplicate cluster of
   any size in linear time.
4. Exhaustively compare, in tiles, all pairs that share a bucket but are not yet connected.

Candidate pairs are filtered by signature distance before their texts are fetched to verify the
similarity on the full shingle sets. Tasks emit only links that merge two components.
"""

import hashlib
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabvote.llm.batches import (
    Columns,
    map_chunks,
    pack_rows,
    select_texts,
    unpack_rows,
)
from tabvote.llm.components import connected_components, with_component
from tabvote.llm.minhash import MultiIndex, compute_signatures, max_hamming_distance
from tabvote.llm.scratch import stage_and_release
from tabvote.llm.tiles import TILE_SCHEMA, assign_tiles, map_tiles, split_tile
from tabvote.llm.words import Words, shingle_set
from tabvote.operators.relational import column_named
from tabvote.session import stage_to_parquet

KEYS_PER_TASK = 500_000
# Leaders compared per document before the exhaustive pass. Affects performance, not results.
N_LEADERS = 3
# A block holds about this many short documents, or BLOCK_LOAD * SHINGLES_PER_LOAD shingles.
BLOCK_LOAD = 256
SHINGLES_PER_LOAD = 1000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash settings for near-duplicate detection.

    A signature has ``n_chunks * chunk_size`` symbols of ``bits`` bits each (at most 16). The
    Hamming radius is chosen so that a pair exactly at ``threshold`` is missed with probability at
    most ``miss_rate``. That probability drops sharply for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bits: int = 16
    n_chunks: int = 16
    chunk_size: int = 6
    miss_rate: float = 1e-4

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and 1 <= self.bits <= 16 and self.shingle_words >= 1
        ):
            raise ValueError(f"settings out of range: {self}")

    @property
    def n_hashes(self) -> int:
        return self.n_chunks * self.chunk_size

    def index(self) -> MultiIndex:
        radius = max_hamming_distance(self.n_hashes, self.threshold, self.miss_rate)
        return MultiIndex(self.n_chunks, self.chunk_size, radius)


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Two documents are linked if the Jaccard similarity of their shingle sets meets the threshold.
    ``component_id`` is the smallest id in the connected component, and that document is kept.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Texts are never truncated. A
    text shorter than a shingle forms a single shingle, and null or blank texts are never linked.
    Rows with the same id count as one document. Rows with a null id are never linked, have no
    component and are always kept.
    """
    texts = select_texts(docs)
    schema = "doc_id long, n_shingles long, digest binary, signature binary"
    sketches = stage_to_parquet(
        map_chunks(texts, partial(_compute_sketches, similarity), schema), "sketches"
    )
    is_linkable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    duplicate_groups = sketches.filter(is_linkable).groupBy(
        "digest", "signature", "n_shingles"
    )
    originals = stage_to_parquet(
        duplicate_groups.agg(F.min("doc_id").alias("id")), "originals"
    )

    buckets = _find_candidate_buckets(originals, similarity.index())
    verify = partial(_verify_candidate_links, originals, texts, similarity)
    components = connected_components(
        verify(_group_by_leader(buckets), by_bucket=False)
    )
    remaining_links = verify(
        _find_cross_component_buckets(buckets, components), by_bucket=True
    )

    with_originals = sketches.filter(is_linkable).join(
        originals.select("digest", "id"), "digest"
    )
    duplicate_links = with_originals.select("id", F.col("doc_id").alias("other"))
    components = connected_components(
        components.union(remaining_links).union(duplicate_links)
    )
    clustered = with_component(
        sketches.select(F.col("doc_id").alias("id"), "n_shingles"), components
    )
    return clustered.select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents kept by ``find_near_duplicates``, with all columns and one row per id.

    If rows share an id, the one that sorts first as JSON is kept. Rows with a null id are all kept.
    """
    duplicate_ids = (
        find_near_duplicates(docs, similarity).filter(~F.col("kept")).select("doc_id")
    )
    has_id = F.col("doc_id").isNotNull()
    deduplicated = _deduplicate_by_id(docs.filter(has_id)).join(
        duplicate_ids, "doc_id", "anti"
    )
    return docs.filter(~has_id).unionByName(deduplicated)


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per id. Ids are usually unique, so check them first to avoid sorting texts."""
    if docs.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        return docs
    row = F.struct(*map(column_named, docs.columns))
    return (
        docs.groupBy("doc_id")
        .agg(F.min_by(row, F.to_json(row)).alias("row"))
        .select("row.*")
    )


def _compute_sketches(similarity: SimilarityConfig, chunk: pa.RecordBatch) -> Columns:
    shingles = (
        Words(chunk["text"]).shingles(similarity.shingle_words).distinct(len(chunk))
    )
    bounds = shingles.bounds(len(chunk))
    sizes = np.diff(bounds)
    min_hashes = compute_signatures(
        shingles.values, bounds[:-1][sizes > 0], similarity.n_hashes
    )
    signatures = np.zeros((len(chunk), similarity.n_hashes), dtype=np.uint16)
    signatures[sizes > 0] = (min_hashes >> 1) & ((1 << similarity.bits) - 1)
    digests = [
        hashlib.sha256(shingles.values[start:end]).digest()[:16]
        for start, end in pairwise(bounds.tolist())
    ]
    return chunk["doc_id"], sizes, digests, pack_rows(signatures)


def _find_candidate_buckets(originals: DataFrame, index: MultiIndex) -> DataFrame:
    """Return ``(key, id, leader)`` for multi-member buckets. The leader is the smallest id."""

    def explode_keys(chunk: pa.RecordBatch) -> Columns:
        keys = index.keys(unpack_rows(chunk["signature"], np.uint16))
        return keys.ravel(), np.repeat(chunk["id"].to_numpy(), index.n_probes)

    # Each signature expands to about 100 keys, so size partitions by key count, not stored bytes.
    n_partitions = originals.count() * index.n_probes // KEYS_PER_TASK + 1
    signatures = originals.select("id", "signature").repartition(n_partitions, "id")
    entries = map_chunks(signatures, explode_keys, "key long, id long", "signature")
    bucket_stats = entries.groupBy("key").agg(
        F.min("id").alias("leader"), F.count("*").alias("n")
    )
    shared_keys = stage_and_release(
        bucket_stats.filter(F.col("n") > 1).drop("n"), "shared-keys"
    )
    return stage_and_release(
        entries.join(shared_keys.hint("shuffle_hash"), "key"), "buckets"
    )


def _group_by_leader(buckets: DataFrame) -> DataFrame:
    """Group each document with the N_LEADERS leaders it shares the most buckets with."""
    rank_window = Window.partitionBy("id").orderBy(F.desc("count"), "leader")
    top_leaders = (
        buckets.filter(F.col("id") != F.col("leader"))
        .groupBy("id", "leader")
        .count()
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= N_LEADERS)
    )
    members = top_leaders.select(
        F.col("leader").alias("group"), F.explode(F.array("id", "leader")).alias("id")
    )
    member_columns = {
        "component": F.col("id"),
        "settled": F.col("id") != F.col("group"),
    }
    return members.distinct().withColumns(member_columns)


def _find_cross_component_buckets(
    buckets: DataFrame, components: DataFrame
) -> DataFrame:
    """Return buckets spanning multiple components, flagging the largest in each as ``settled``."""
    members = with_component(
        buckets.select(F.col("key").alias("group"), "id"), components
    )
    mixed_buckets = (
        members.groupBy("group", "component")
        .count()
        .groupBy("group")
        .agg(
            F.max(F.struct("count", "component")).alias("largest"),
            F.count("*").alias("n"),
        )
        .filter(F.col("n") > 1)
    )
    in_largest_component = F.col("component") == F.col("largest.component")
    joined = members.join(stage_to_parquet(mixed_buckets, "mixed-buckets"), "group")
    return joined.select(
        "group", "id", "component", in_largest_component.alias("settled")
    )


def _verify_candidate_links(
    originals: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    members: DataFrame,
    by_bucket: bool,
) -> DataFrame:
    """Return links ``(id, other)`` between the components of similar members in each group."""
    comparison = _TileComparison(similarity, similarity.index(), by_bucket)
    with_signatures = stage_to_parquet(
        members.join(originals.drop("digest"), "id"), "members"
    )
    load = F.greatest(F.lit(1), F.col("n_shingles") / SHINGLES_PER_LOAD)
    tiled = assign_tiles(with_signatures, load, BLOCK_LOAD).drop("n_shingles")
    schema = f"{TILE_SCHEMA}, id long, component long, signature binary"
    candidates = map_tiles(tiled, comparison.members_with_candidates, schema)
    with_texts = candidates.join(texts.withColumnRenamed("doc_id", "id"), "id")
    links = map_tiles(with_texts, comparison.links, "id long, other long")
    return stage_and_release(links, "links")


@dataclass(frozen=True)
class _TileComparison:
    similarity: SimilarityConfig
    index: MultiIndex
    by_bucket: bool

    def _candidates(self, tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return cross-component row pairs within the Hamming radius, closest first."""
        left, right, is_diagonal = split_tile(tile)
        signatures = unpack_rows(tile["signature"], np.uint16)
        components = tile["component"].to_numpy()
        mismatches = signatures[left, None] != signatures[right]
        distances = mismatches.sum(axis=2, dtype=np.int16)
        is_candidate = (distances <= self.index.radius) & (
            components[left, None] != components[right]
        )
        rows, columns = np.nonzero(
            np.triu(is_candidate, 1) if is_diagonal else is_candidate
        )
        if self.by_bucket:
            # A pair can share many buckets, so compare it only in the first one.
            probe = tile["group"][0].as_py() % self.index.n_probes
            is_first_probe = self.index.first_probe(mismatches[rows, columns]) == probe
            rows = rows[is_first_probe]
            columns = columns[is_first_probe]
        order = np.argsort(distances[rows, columns], kind="stable")
        return left[rows[order]], right[columns[order]]

    def members_with_candidates(self, tile: pa.RecordBatch) -> Columns:
        left, right = self._candidates(tile) if len(tile) > 1 else ((), ())
        return tile.take(np.union1d(left, right)).columns if len(left) else ()

    def links(self, tile: pa.RecordBatch) -> Columns:
        threshold = Fraction(str(self.similarity.threshold))
        shingle_sets = [
            shingle_set(text.lower().split(), self.similarity.shingle_words)
            for text in tile["text"].cast(pa.binary()).to_pylist()
        ]
        components = tile["component"].to_numpy().copy()
        links = []
        for left, right in zip(*self._candidates(tile), strict=True):
            if components[left] == components[right]:
                continue
            n_shared = len(shingle_sets[left] & shingle_sets[right])
            n_union = len(shingle_sets[left]) + len(shingle_sets[right]) - n_shared
            if (
                n_shared
                and n_shared * threshold.denominator >= n_union * threshold.numerator
            ):
                low, high = sorted((components[left], components[right]))
                links.append((high, low))
                components[components == high] = low
        return list(zip(*links, strict=True))
