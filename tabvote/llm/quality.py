"""Document quality classification using co-training (Blum and Mitchell, 1998).

A content classifier and a metadata classifier are first trained on the labelled documents. In each
round, both score every unlabelled document, and each adds its most confident predictions to the
other's training set as pseudo-labels. Held-out labelled documents are then used to calibrate the
two classifiers and fit their ensemble weights.

Texts are scanned once. All later passes read only the stored features.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabvote.llm.batches import Columns, map_chunks, pack_rows
from tabvote.llm.quality_views import (
    CONTENT_VIEW,
    METADATA_VIEW,
    FeatureView,
    extract_content_features,
    extract_metadata_features,
)
from tabvote.llm.training import (
    LinearModel,
    fit_logistic,
    clean_labels,
    sample_labelled_rows,
    sigmoid,
)
from tabvote.session import stage_to_parquet

VIEWS = (CONTENT_VIEW, METADATA_VIEW)
# Hold out every Nth labelled document for calibration.
CALIBRATION_EVERY = 4


@dataclass(frozen=True)
class CoTrainer:
    """Co-training settings, including the metadata columns used alongside the page layout.

    At most ``max_labelled`` labelled documents are used. In each of the ``n_exchanges`` rounds, a
    view pseudo-labels up to ``n_exchanged`` documents, stratified by class, whose predicted class
    probability is at least ``confidence``. Pseudo-labels have a sample weight of ``pseudo_weight``
    relative to true labels.
    """

    attributes: Sequence[str] = ("source", "lang")
    max_labelled: int = 20_000
    n_exchanges: int = 3
    n_exchanged: int = 1_000
    confidence: float = 0.9
    pseudo_weight: float = 0.5
    ridge: float = 0.3

    def score(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Return ``doc_id``, the combined ``score`` and each view's calibrated score per input row.

        A score is the probability of label 1, learned from ``labels (doc_id, label)``. Labels other
        than 0 and 1 are ignored, and conflicts resolve to 1. With no labels, every score is 0.5.

        Texts are never truncated, and null text is treated as empty. A null attribute is its own
        category. Rows with a null id are scored but not used for training. Duplicate rows count as
        one example and get the same score. Confidence ties are broken by the smaller id.
        """
        features = stage_to_parquet(self._features(docs), "views")
        sample = _collect_examples(
            sample_labelled_rows(features, labels, self.max_labelled)
        )
        # Rows are sorted by label, so taking every Nth row gives a stratified split.
        is_held_out = (
            np.arange(len(sample)) % CALIBRATION_EVERY == CALIBRATION_EVERY - 1
        )
        unlabelled = features.join(
            stage_to_parquet(clean_labels(labels), "labels"), "doc_id", "anti"
        )
        models = self.co_train(
            sample.filter(~is_held_out), unlabelled.dropna(subset="doc_id")
        )
        ensemble = _Judge.calibrate(models, sample.filter(is_held_out))
        schema = (
            "doc_id long, score double, content_score double, metadata_score double"
        )
        return map_chunks(features, ensemble.scores, schema, CONTENT_VIEW.name)

    def co_train(
        self, labelled: pa.Table, unlabelled: DataFrame
    ) -> dict[FeatureView, LinearModel]:
        """Co-train and return one classifier per view. Both inputs must hold the view features."""
        positive_rate = labelled["label"].to_numpy().mean() if len(labelled) else 0.0
        examples = dict.fromkeys(VIEWS, labelled)
        models = {view: self._fit(view, labelled, len(labelled)) for view in VIEWS}
        pool = stage_to_parquet(unlabelled, "unlabelled")
        for _ in range(self.n_exchanges if 0 < positive_rate < 1 else 0):
            for teacher, student in (VIEWS, VIEWS[::-1]):
                pseudo_labelled = self._confident(
                    teacher, models[teacher], pool, examples[student], positive_rate
                )
                examples[student] = pa.concat_tables(
                    [examples[student], pseudo_labelled]
                )
            models = {
                view: self._fit(view, examples[view], len(labelled)) for view in VIEWS
            }
        return models

    def _features(self, docs: DataFrame) -> DataFrame:
        attribute_hashes = [F.xxhash64(F.lit(name), name) for name in self.attributes]
        inputs = docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
            F.array(*attribute_hashes).cast("array<long>").alias("attributes"),
        )
        return map_chunks(
            inputs,
            _extract_view_features,
            "doc_id long, content binary, metadata binary",
        )

    def _fit(
        self, view: FeatureView, examples: pa.Table, n_labelled: int
    ) -> LinearModel:
        sample_weights = np.where(
            np.arange(len(examples)) < n_labelled, 1.0, self.pseudo_weight
        )
        design = view.design(examples[view.name])
        labels = examples["label"].to_numpy()
        return fit_logistic(design, labels, self.ridge, sample_weights)

    def _confident(
        self,
        view: FeatureView,
        model: LinearModel,
        pool: DataFrame,
        known: pa.Table,
        positive_rate: float,
    ) -> pa.Table:
        """Return the view's most confident pseudo-labels in the pool, excluding ``known`` rows."""
        predict = partial(
            _predict_pseudo_labels,
            view,
            model,
            self.confidence,
            known["doc_id"].to_numpy(),
        )
        schema = "doc_id long, label int, margin double"
        predictions = map_chunks(
            pool.select("doc_id", view.name), predict, schema, view.name
        )
        top_per_class = [
            predictions.filter(F.col("label") == label)
            .orderBy(F.desc("margin"), "doc_id")
            .limit(math.ceil(class_prior * self.n_exchanged))
            for label, class_prior in ((0, 1 - positive_rate), (1, positive_rate))
        ]
        pseudo_labels = stage_to_parquet(
            DataFrame.union(*top_per_class).drop("margin"), "pseudo-labels"
        )
        return _collect_examples(pool.join(F.broadcast(pseudo_labels), "doc_id"))


def _extract_view_features(chunk: pa.RecordBatch) -> Columns:
    content = extract_content_features(chunk["text"])
    metadata = extract_metadata_features(chunk["text"], chunk["attributes"])
    return chunk["doc_id"], pack_rows(content), pack_rows(metadata)


def _collect_examples(df: DataFrame) -> pa.Table:
    """Collect one row per id to the driver, sorted by label and id. The id count must be bounded."""
    example = F.max(F.struct("label", CONTENT_VIEW.name, METADATA_VIEW.name)).alias(
        "example"
    )
    table = df.groupBy("doc_id").agg(example).select("doc_id", "example.*").toArrow()
    return table.sort_by([("label", "ascending"), ("doc_id", "ascending")])


def _predict_pseudo_labels(
    view: FeatureView,
    model: LinearModel,
    confidence: float,
    known_ids: np.ndarray,
    chunk: pa.RecordBatch,
) -> Columns:
    ids = chunk["doc_id"].to_numpy()
    logits = model(view.design(chunk[view.name]))
    eligible = (sigmoid(np.abs(logits)) >= confidence) & ~np.isin(ids, known_ids)
    return (
        ids[eligible],
        (logits[eligible] > 0).astype(np.int32),
        np.abs(logits[eligible]),
    )


@dataclass(frozen=True)
class _Judge:
    """A stacked ensemble that combines the calibrated logits of the per-view models."""

    views: dict[FeatureView, LinearModel]
    combined: LinearModel

    @classmethod
    def calibrate(
        cls, models: dict[FeatureView, LinearModel], held_out: pa.Table
    ) -> "_Judge":
        labels = held_out["label"].to_numpy()
        # Platt scaling smooths targets away from 0 and 1 to keep slopes finite on separable data.
        n_positive = labels.sum()
        n_negative = len(labels) - labels.sum()
        targets = np.where(
            labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        calibrated, view_logits = {}, []
        for view, model in models.items():
            logits = model(view.design(held_out[view.name]))[:, None]
            scaling = fit_logistic(logits, targets, ridge=0.01)
            calibrated[view] = LinearModel(
                model.weights * scaling.weights, scaling(np.array([model.bias]))
            )
            view_logits.append(scaling(logits))
        return cls(
            calibrated, fit_logistic(np.column_stack(view_logits), targets, ridge=1.0)
        )

    def scores(self, chunk: pa.RecordBatch) -> Columns:
        logits = [
            model(view.design(chunk[view.name])) for view, model in self.views.items()
        ]
        combined_logits = self.combined(np.column_stack(logits))
        return chunk["doc_id"], sigmoid(combined_logits), *map(sigmoid, logits)
