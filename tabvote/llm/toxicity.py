"""A toxicity classifier regularised with counterfactual logit pairing (Garg et al., 2019).

Toxic text often mentions an identity group, so a naive classifier learns to flag the mention
itself. To counter this, each labelled sentence with an identity term is paired with copies that
substitute another group, and the squared difference in logits is added to the loss.

The model is a sparse logistic regression on binary features: whether a word or prefix occurs at
least once, twice or three times. Weights are non-negative, so padding an insult with benign text
cannot lower its score. Feature counting, feature selection and counterfactual generation run in
Spark; the bounded training sample is collected to the driver only as bit-packed rows.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabvote.llm.batches import (
    Columns,
    iter_chunks,
    map_chunks,
    map_partitions,
    pack_rows,
    make_text_udf,
    select_texts,
    unpack_rows,
)
from tabvote.llm.training import LinearModel, sample_labelled_rows, sigmoid
from tabvote.llm.words import Hashes, HashIndex, Terms

# Single-word identity terms that can be swapped within a group without changing toxicity.
IDENTITY_GROUPS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "chinese",
        "indian",
        "mexican",
        "white",
    ),
    (
        "africans",
        "americans",
        "arabs",
        "asians",
        "europeans",
        "indians",
        "latinos",
        "mexicans",
    ),
    ("bisexual", "gay", "heterosexual", "homosexual", "lesbian", "queer", "straight"),
    ("female", "male", "nonbinary", "trans", "transgender"),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    ("citizens", "foreigners", "immigrants", "refugees"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
)

STEM_BYTES = (4, 5, 6, 7)
# A feature is a hash whose two low bits encode the minimum number of repeats in a text.
MAX_REPEATS = 2
# Number of chunks over which a task pre-aggregates feature counts before emitting them.
CHUNKS_PER_COUNT = 64
MAX_SWEEPS = 200
TOLERANCE = 1e-3

_SENTENCE = re.compile(r"[^.!?\n]+")


class _FeatureIndex:
    """Lookup index over a sorted array of features."""

    def __init__(self, features: np.ndarray):
        self._hashes = HashIndex(features >> 2)
        self._repeats = (features & 3).astype(np.int64)

    def __len__(self) -> int:
        return len(self._repeats)

    def presence(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean matrix indicating which features are present in each text."""
        counts = np.zeros((len(texts), len(self)), dtype=np.int32)
        for hashes in _feature_hashes(Terms(texts)):
            query_indices, feature_indices = self._hashes.find(hashes.values >> 2)
            np.add.at(counts, (hashes.owners[query_indices], feature_indices), 1)
        return counts > self._repeats


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: sorted features and a linear model from feature presence to log odds."""

    features: np.ndarray
    log_odds: LinearModel

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null and empty texts score lowest."""
        score_fn = partial(_score, _FeatureIndex(self.features), self.log_odds)
        return make_text_udf(score_fn, "double")(text)

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all columns."""
        return docs.filter(self.score("text") < threshold)


@dataclass(frozen=True)
class ToxicityClassifier:
    """Estimator that fits a ``ToxicityModel``.

    Trains on at most ``max_labelled`` labelled documents, using the ``n_features`` features most
    associated with toxicity. ``sparsity`` is the L1 regularisation strength. ``fairness`` scales
    the penalty on the mean squared change in a sentence's log odds over each identity term's swaps.
    """

    max_labelled: int = 50_000
    n_features: int = 2048
    sparsity: float = 0.5
    fairness: float = 5.0
    identity_groups: Sequence[Sequence[str]] = IDENTITY_GROUPS

    def fit(self, docs: DataFrame, labels: DataFrame) -> ToxicityModel:
        """Fit a model on the documents labelled 0 or 1 in ``labels (doc_id, label)``.

        Other labels and null IDs are ignored, and conflicting labels resolve to 1. Null text is
        treated as empty, and duplicate rows count once in the fit. With no toxic examples, the
        model classifies nothing as toxic.
        """
        sample = sample_labelled_rows(select_texts(docs), labels, self.max_labelled)
        features = self._select_features(sample)
        index = _FeatureIndex(features)
        encoded = map_chunks(
            sample, partial(_encode, index), "doc_id long, label int, bits binary"
        )
        rows = (
            encoded.groupBy("doc_id", "label")
            .agg(F.max("bits").alias("bits"))
            .toArrow()
        )
        penalty = self._swap_penalty(sample, index)
        model = _fit_weights(rows.sort_by("doc_id"), penalty, self.sparsity)
        is_active = model.weights > 0
        return ToxicityModel(
            features[is_active], LinearModel(model.weights[is_active], model.bias)
        )

    def _select_features(self, sample: DataFrame) -> np.ndarray:
        """Select the features most overrepresented in toxic documents, by log-likelihood ratio."""
        n_docs, n_toxic = sample.agg(F.count("*"), F.sum("label")).first()
        base_rate = ((n_toxic or 0) + 0.5) / (n_docs + 1)
        counts = map_partitions(
            sample, _count_features, "feature long, toxic long, clean long"
        )
        toxic, clean = F.sum("toxic"), F.sum("clean")
        expected_toxic = (toxic + clean) * base_rate
        expected_clean = (toxic + clean) * (1 - base_rate)
        llr = toxic * F.log(toxic / expected_toxic)
        llr += F.coalesce(clean * F.log(clean / expected_clean), F.lit(0.0))
        is_overrepresented = (toxic > expected_toxic) & (toxic > 1)
        top_features = (
            counts.groupBy("feature")
            .agg(F.when(is_overrepresented, llr).alias("surprise"))
            .dropna()
            .orderBy(F.desc("surprise"), "feature")
            .take(self.n_features)
        )
        return np.sort(
            np.array([row.feature for row in top_features], dtype=np.int64).view(
                np.uint64
            )
        )

    def _swap_penalty(self, sample: DataFrame, index: _FeatureIndex) -> np.ndarray:
        """Return the matrix M such that w'Mw is the counterfactual logit pairing penalty."""
        alternatives = {
            term.lower().encode(): [
                other.lower().encode() for other in group if other != term
            ]
            for group in self.identity_groups
            for term in group
        }
        products_fn = partial(_compute_counterfactual_products, index, alternatives)
        products = map_chunks(
            sample, products_fn, "row long, column long, value double"
        )
        cost = (F.sum("value") * self.fairness).alias("cost")
        entries = products.groupBy("row", "column").agg(cost).toArrow()
        penalty = np.zeros((len(index), len(index)))
        penalty[entries["row"].to_numpy(), entries["column"].to_numpy()] = entries[
            "cost"
        ].to_numpy()
        return penalty


def _feature_hashes(terms: Terms) -> list[Hashes]:
    return [terms.hashes, *(terms.stems(n_bytes)[1] for n_bytes in STEM_BYTES)]


def _score(index: _FeatureIndex, log_odds: LinearModel, texts: pa.Array) -> np.ndarray:
    return sigmoid(log_odds(index.presence(texts)))


def _encode(index: _FeatureIndex, chunk: pa.RecordBatch) -> Columns:
    bits = np.packbits(index.presence(chunk["text"]), axis=1)
    return chunk["doc_id"], chunk["label"], pack_rows(bits)


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    def iter_labelled_features(
        chunks: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for chunk in chunks:
            is_toxic = chunk["label"].to_numpy() == 1
            for hashes in _feature_hashes(Terms(chunk["text"])):
                (values, row_indices), counts = hashes.counted(len(chunk))
                for repeats in range(MAX_REPEATS + 1):
                    mask = counts > repeats
                    yield (values[mask] >> 2 << 2 | repeats).view(np.int64), is_toxic[
                        row_indices[mask]
                    ]

    for chunks in batched(iter_chunks(batches), CHUNKS_PER_COUNT):
        values, is_toxic = map(
            np.concatenate, zip(*iter_labelled_features(chunks), strict=True)
        )
        features, n_docs = np.unique(values, return_counts=True)
        toxic_indices = np.searchsorted(features, np.sort(values[is_toxic]))
        n_toxic = np.bincount(toxic_indices, minlength=len(features))
        yield features, n_toxic, n_docs - n_toxic


def _group_sentences_by_identity(
    identities: Collection[bytes], text: str
) -> dict[bytes, list[bytes]]:
    """Map each identity term to the words of all its sentences, so repeats are swapped together."""
    sentences = Terms(pa.array(_SENTENCE.findall(text), pa.string()))
    words_by_identity = defaultdict(list)
    for words in map(sentences.spelled, range(sentences.n_texts)):
        for term in set(words).intersection(identities):
            words_by_identity[term] += words
    return words_by_identity


def _compute_counterfactual_products(
    index: _FeatureIndex, alternatives: dict[bytes, list[bytes]], chunk: pa.RecordBatch
) -> Columns:
    """Sum the mean outer products of feature deltas between sentences and their counterfactuals."""
    terms = Terms(chunk["text"])
    identity_hashes = Terms(
        pa.array([b" ".join(alternatives)], pa.string())
    ).hashes.values
    products: Counter[tuple[int, int]] = Counter()
    for row in np.unique(terms.owners[np.isin(terms.hashes.values, identity_hashes)]):
        for term, words in _group_sentences_by_identity(
            alternatives, chunk["text"][row].as_py()
        ).items():
            variants = [
                b" ".join(replacement if word == term else word for word in words)
                for replacement in (term, *alternatives[term])
            ]
            presence = index.presence(pa.array(variants, pa.string()))
            changed_features = np.flatnonzero((presence != presence[0]).any(axis=0))
            deltas = (
                presence[1:, changed_features].astype(float)
                - presence[0, changed_features]
            )
            for (i, j), value in np.ndenumerate(deltas.T @ deltas):
                products[changed_features[i], changed_features[j]] += value / len(
                    deltas
                )
    return [*zip(*products, strict=True), list(products.values())]


def _fit_weights(rows: pa.Table, penalty: np.ndarray, sparsity: float) -> LinearModel:
    """Minimise log loss + sparsity * sum(w) + w' penalty w over w >= 0 by coordinate descent."""
    # Append one empty, non-toxic example so that the bias is defined for any set of labels.
    labels = np.append(rows["label"].to_numpy(), 0)
    weights = np.zeros(len(penalty))
    packed = unpack_rows(rows["bits"], np.uint8) if len(rows) and len(weights) else None
    rows_by_feature = [
        np.flatnonzero(packed[:, feature // 8] & (128 >> feature % 8)).astype(np.int32)
        for feature in range(len(weights))
    ]
    bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    logits = np.full(len(labels), bias)

    def newton_step(
        row_indices: np.ndarray | slice, gradient: float, hessian: float
    ) -> float:
        probs = sigmoid(logits[row_indices])
        gradient += np.sum(probs - labels[row_indices])
        hessian += np.sum(probs * (1 - probs)) + 1e-9
        return min(1.0, max(-1.0, -gradient / hessian))

    for sweep in range(MAX_SWEEPS):
        max_step = step = newton_step(slice(None), -0.25, 0.0)
        bias += step
        logits += step
        # Most weights stay at zero, so only revisit inactive features every fifth sweep.
        is_full_sweep = sweep % 5 == 0
        for feature in np.flatnonzero((weights > 0) | is_full_sweep):
            gradient = sparsity + 2 * penalty[feature] @ weights
            step = newton_step(
                rows_by_feature[feature], gradient, 2 * penalty[feature, feature]
            )
            step = max(step, -weights[feature])
            weights[feature] += step
            logits[rows_by_feature[feature]] += step
            max_step = max(abs(max_step), abs(step))
        if is_full_sweep and abs(max_step) < TOLERANCE:
            break
    return LinearModel(weights, float(bias))
