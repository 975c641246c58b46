"""Redaction of PII and of terms that could disclose it (Sánchez and Batet, 2016).

Masking an address is not enough if a nearby name identifies the same person. The protected entities
are the direct identifiers in the corpus. Using corpus-wide document frequencies, the disclosure
risk of a term t for an entity c is the ratio of PMI(c; t) = log p(c | t) / p(c) to the information
content IC(c) = -log p(c). If the ratio reaches a threshold, every occurrence of the term is
generalised to its prefix, or removed if the prefix is also revealing.

The first pass counts and the second rewrites. Only hashes and counts are shuffled.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabvote.llm.batches import (
    Columns,
    iter_chunks,
    map_chunks,
    map_partitions,
    select_texts,
)
from tabvote.llm.identifiers import PREFILTER_PATTERN, find_identifiers
from tabvote.llm.scratch import stage_and_release
from tabvote.llm.spans import SPANS_TYPE, Span, apply_edits
from tabvote.llm.words import Hashes, HashIndex, Terms
from tabvote.session import stage_to_parquet

GENERALISED, REMOVED = "generalised", "removed"
STEM_BYTES = 3

# Broadcast up to this many revealing terms (8 bytes each). Above that, fall back to a join.
MAX_BROADCAST_TERMS = 4_000_000
# Number of chunks over which a task pre-aggregates term counts before emitting them.
CHUNKS_PER_COUNT = 128

_RESULT_SCHEMA = f"doc_id long, text string, spans {SPANS_TYPE}"


@dataclass(frozen=True)
class DisclosureConfig:
    """Criteria for deciding whether a term reveals an entity.

    A term co-occurs with an entity if it appears within ``window`` words of it in a document. It
    reveals the entity if its PMI / IC ratio is at least ``threshold`` and they co-occur in at least
    ``min_contexts`` distinct contexts. This prevents false positives from duplicated passages and
    from rare words that co-occur once by chance.
    """

    threshold: float = 0.9
    window: int = 10
    min_contexts: int = 3


def sanitise(
    docs: DataFrame, disclosure: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Return ``doc_id``, the sanitised ``text`` and the redacted ``spans`` for each input row.

    Spans refer to the original text and are ordered by kind, then start: identifiers first, then
    GENERALISED and REMOVED terms. Identifiers of different kinds may overlap, in which case the
    first one's placeholder replaces them all.

    Texts are never truncated, and null text is treated as empty. IDs do not affect the result and
    may be null. Duplicate rows add to document counts but not to distinct contexts.
    """
    texts = select_texts(docs)
    terms = find_revealing_terms(texts, disclosure).select("term")
    if terms.count() > MAX_BROADCAST_TERMS:
        return _sanitise_by_join(texts, terms)
    sorted_hashes = np.sort(terms.toArrow()["term"].to_numpy().view(np.uint64))
    broadcast_hashes = docs.sparkSession.sparkContext.broadcast(sorted_hashes)

    def sanitise_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        return map(
            partial(_sanitise_chunk, HashIndex(broadcast_hashes.value)),
            iter_chunks(batches),
        )

    return map_partitions(texts, sanitise_partition, _RESULT_SCHEMA)


def find_revealing_terms(
    docs: DataFrame, disclosure: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Return each revealing term or stem's hash (``term``) and maximum PMI / IC (``share``)."""
    texts = select_texts(docs)
    schema = "entity long, term long, context long, n_docs long"
    cooccurrences = map_chunks(
        texts, partial(_extract_cooccurrences, disclosure.window), schema
    )
    pair_counts = stage_to_parquet(
        cooccurrences.groupBy("entity", "term").agg(
            F.sum("n_docs").alias("n_both"),
            F.count_distinct("context").alias("n_contexts"),
        ),
        "co-occurrences",
    )
    is_entity = F.col("term").isNull()
    entity_counts = pair_counts.filter(is_entity).select(
        "entity", F.col("n_both").alias("n_entity")
    )
    supported_pairs = pair_counts.filter(
        ~is_entity & (F.col("n_contexts") >= disclosure.min_contexts)
    )
    partial_counts = map_partitions(texts, _count_terms, "term long, n_docs long")
    term_counts = partial_counts.groupBy("term").agg(F.sum("n_docs").alias("n_term"))

    information_content = F.log(F.lit(texts.count()) / F.col("n_entity"))
    pmi = information_content + F.log(F.col("n_both") / F.col("n_term"))
    risk_scores = (
        supported_pairs.join(entity_counts, "entity")
        .join(term_counts, "term")
        .groupBy("term")
        .agg(F.max(F.try_divide(pmi, information_content)).alias("share"))
    )
    return stage_and_release(
        risk_scores.filter(F.col("share") >= disclosure.threshold), "terms"
    )


def _terms_and_stems(terms: Terms) -> list[Hashes]:
    """Return the distinct term hashes and distinct stem hashes of each text."""
    return [
        hashes.distinct(terms.n_texts)
        for hashes in (terms.hashes, terms.stems(STEM_BYTES)[1])
    ]


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    chunk_hashes = (
        np.concatenate(
            [hashes.values for hashes in _terms_and_stems(Terms(chunk["text"]))]
        )
        for chunk in iter_chunks(batches)
    )
    for hash_batch in batched(chunk_hashes, CHUNKS_PER_COUNT):
        yield np.unique(np.concatenate(hash_batch).view(np.int64), return_counts=True)


def _scan_identifiers(texts: pa.Array) -> list[list[Span]]:
    prefilter_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
    return [
        find_identifiers(texts[row].as_py()) if matched else []
        for row, matched in enumerate(prefilter_mask)
    ]


def _word_ranges(terms: Terms, row: int, spans: list[Span]) -> tuple[np.ndarray, ...]:
    """Return each span's start and end word indices, and a mask of words outside all spans."""
    starts, ends = terms.spans(row)
    start_indices = np.searchsorted(ends, [span.start for span in spans], "right")
    end_indices = np.searchsorted(starts, [span.end for span in spans], "left")
    outside_spans = np.ones(len(starts), dtype=bool)
    for start_idx, end_idx in zip(start_indices, end_indices, strict=True):
        outside_spans[start_idx:end_idx] = False
    return start_indices, end_indices, outside_spans


def _hash64(data: bytes) -> int:
    return int.from_bytes(hashlib.sha256(data).digest()[:8], signed=True)


def _hash_entity(span: Span, text: str) -> int:
    """Hash an identifier, ignoring case and any separators in card and phone numbers."""
    value = text[span.start : span.end].lower()
    if span.kind in ("card", "phone"):
        value = "".join(filter(str.isdigit, value))
    return _hash64(f"{span.kind}:{value}".encode())


def _extract_cooccurrences(window: int, chunk: pa.RecordBatch) -> Columns:
    """Pair each entity with nearby terms and a null term, counting each pair once per document."""
    records = []
    for row, spans in enumerate(_scan_identifiers(chunk["text"])):
        if not spans:
            continue
        text = chunk["text"][row].as_py()
        terms = Terms(chunk["text"][row : row + 1])
        words = terms.hashes.values.view(np.int64)
        stems = words.copy()
        stemmed_indices, stem_hashes = terms.stems(STEM_BYTES)
        stems[stemmed_indices] = stem_hashes.values.view(np.int64)
        start_indices, end_indices, outside_spans = _word_ranges(terms, 0, spans)
        seen_pairs = set()
        for span, start_idx, end_idx in zip(
            spans, start_indices, end_indices, strict=True
        ):
            context_indices = np.arange(
                max(0, start_idx - window), min(len(words), end_idx + window)
            )
            context_indices = context_indices[outside_spans[context_indices]]
            entity = _hash_entity(span, text)
            context = _hash64(words[context_indices].tobytes())
            for term in {
                None,
                *words[context_indices].tolist(),
                *stems[context_indices].tolist(),
            }:
                records.append(
                    (entity, term, context, int((entity, term) not in seen_pairs))
                )
                seen_pairs.add((entity, term))
    return list(zip(*records, strict=True))


def _sanitise_chunk(revealing: HashIndex, chunk: pa.RecordBatch) -> Columns:
    terms = Terms(chunk["text"])
    stemmed_indices, stems = terms.stems(STEM_BYTES)
    has_safe_stem = np.zeros(len(terms.owners), dtype=bool)
    has_safe_stem[stemmed_indices] = True
    has_safe_stem[stemmed_indices[revealing.find(stems.values)[0]]] = False
    flagged = revealing.find(terms.hashes.values)[0]
    flagged_by_text = np.split(flagged, np.searchsorted(flagged, terms.bounds[1:-1]))

    texts = chunk["text"].to_pylist()
    all_spans = _scan_identifiers(chunk["text"])
    for row, (spans, word_indices) in enumerate(
        zip(all_spans, flagged_by_text, strict=True)
    ):
        if len(word_indices):
            (starts, ends), outside_spans = (
                terms.spans(row),
                _word_ranges(terms, row, spans)[2],
            )
            spans += sorted(
                Span(
                    GENERALISED if has_safe_stem[word_idx] else REMOVED,
                    starts[local_idx],
                    ends[local_idx],
                )
                for word_idx, local_idx in zip(
                    word_indices, word_indices - terms.bounds[row], strict=True
                )
                if outside_spans[local_idx]
            )
        text = texts[row]
        texts[row] = apply_edits(
            text, [(s.start, s.end, _get_replacement(s, text)) for s in spans]
        )
    return chunk["doc_id"], texts, all_spans


def _get_replacement(span: Span, text: str) -> str:
    if span.kind == GENERALISED:
        stem = text[span.start : span.end].encode()[:STEM_BYTES]
        return stem.decode(errors="ignore") + "*"
    return f"[{span.kind.upper()}]"


def _sanitise_by_join(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Sanitise without a broadcast by joining each text to the revealing terms it contains."""

    def explode_terms(chunk: pa.RecordBatch) -> Columns:
        hash_fields = zip(*_terms_and_stems(Terms(chunk["text"])), strict=True)
        values, row_indices = map(np.concatenate, hash_fields)
        return chunk["key"].take(row_indices), values.view(np.int64)

    def sanitise_joined_chunk(chunk: pa.RecordBatch) -> Columns:
        term_hashes = chunk["terms"].flatten().to_numpy().view(np.uint64)
        return _sanitise_chunk(HashIndex(np.unique(term_hashes)), chunk)

    keyed_texts = texts.withColumn("key", F.xxhash64("doc_id", "text"))
    matched_terms = map_chunks(keyed_texts, explode_terms, "key long, term long").join(
        terms, "term", "semi"
    )
    terms_by_key = stage_to_parquet(
        matched_terms.groupBy("key").agg(F.collect_set("term").alias("terms")),
        "own-terms",
    )
    return map_chunks(
        keyed_texts.join(terms_by_key, "key", "left"),
        sanitise_joined_chunk,
        _RESULT_SCHEMA,
    )
