"""Binary classifiers built on Spark ML, each defined by immutable hyperparameters.

Each classifier selects the training set representation it needs, derives data-dependent parameters
such as the input size, and returns pipeline stages that add its score and prediction columns.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.ml import Transformer
from pyspark.ml.classification import (
    GBTClassifier,
    LinearSVC,
    LinearSVCModel,
    MultilayerPerceptronClassifier,
    ProbabilisticClassificationModel,
    ProbabilisticClassifier,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame

from tabvote.concurrency import map_concurrently
from tabvote.features.encode import FEATURES
from tabvote.models.binning import find_binnings
from tabvote.models.scores import RandomBaselineModel, ScoreExtractor
from tabvote.models.shared_networks import fit_network, fit_network_scorers
from tabvote.models.shared_trees import (
    fit_forest_scorers,
    fit_boosted_scorers,
    grow_boosted_trees,
    grow_forests,
)
from tabvote.models.training_set import TARGET, WEIGHT, TrainingSet
from tabvote.models.tree_models import build_boosted_model, build_forest_model

SEED = 7

# The maximum tree depth Spark supports, used to represent unlimited depth.
UNLIMITED_DEPTH = 30


class Classifier(ABC):
    """Base class for the hyperparameters and training logic of a model type."""

    gives_probability: ClassVar[bool] = True
    shares_passes_on_small_sets: ClassVar[bool] = True

    @abstractmethod
    def fit(self, data: TrainingSet, name: str) -> list[Transformer]:
        """Fit stages that add ``<name>_score`` and ``<name>_prediction`` to vectorized rows."""

    @property
    def family(self) -> Hashable | None:
        """Grouping key for classifiers that can share training passes, or None if unsupported."""
        return None

    def fit_family(
        self, members: Mapping[str, Self], sets: Sequence[TrainingSet]
    ) -> list[list[Transformer]]:
        """Fit all members and return their stages per training set. These may not be savable."""
        return [
            [
                stage
                for name, member in members.items()
                for stage in member.fit(data, name)
            ]
            for data in sets
        ]


def _mean_probability(
    name: str, *weighted_models: tuple[ProbabilisticClassificationModel, int]
) -> list[Transformer]:
    stages, weights = [], {}
    for i, (model, weight) in enumerate(weighted_models):
        probability_col = f"{name}_probability_{i}"
        stages.append(
            model.setRawPredictionCol("")
            .setPredictionCol("")
            .setProbabilityCol(probability_col)
        )
        weights[probability_col] = weight
    return [*stages, ScoreExtractor(name, weights, threshold=0.5)]


@dataclass(frozen=True)
class BoostedTrees(Classifier):
    """Gradient-boosted trees with logistic loss.

    Numeric features with at most ``max_bins`` distinct values can be split between any two
    adjacent values. Those with more are split at quantiles.
    """

    n_trees: int = 20
    max_depth: int = 5
    learning_rate: float = 0.1
    max_bins: int = 32
    seed: int = SEED

    def fit(self, data: TrainingSet, name: str) -> list[Transformer]:
        if data.is_large:
            data.check()
            [binning] = find_binnings([data], self.max_bins)
            [trees] = grow_boosted_trees([self], [data], [binning])
            params = {
                "maxDepth": self.max_depth,
                "stepSize": float(self.learning_rate),
                "maxBins": self.max_bins,
            }
            return _mean_probability(
                name, (build_boosted_model(data.spark, binning, trees, params), 1)
            )
        estimator = GBTClassifier(
            maxIter=self.n_trees,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            maxBins=self.max_bins,
            weightCol=WEIGHT,
            seed=self.seed,
        )
        return _mean_probability(name, (estimator.fit(data.distinct_rows()), 1))

    @property
    def family(self) -> Hashable:
        return BoostedTrees, self.max_bins

    def fit_family(
        self, members: Mapping[str, Self], sets: Sequence[TrainingSet]
    ) -> list[list[Transformer]]:
        return [
            [scorer] for scorer in fit_boosted_scorers(members, sets, self.max_bins)
        ]


@dataclass(frozen=True)
class RandomForest(Classifier):
    """A random forest trained on bootstrap samples, with ``max_bins`` as in ``BoostedTrees``.

    Each split considers a ``feature_share`` fraction of the features, or the square root of the
    feature count if set to "sqrt".
    """

    n_trees: int = 20
    max_depth: int = 5
    feature_share: float | str = "sqrt"
    max_bins: int = 32
    seed: int = SEED

    MAX_SHALLOW_DEPTH: ClassVar[int] = 10
    DEEP_TREES_PER_FIT: ClassVar[int] = 13

    def features_per_split(self, n_features: int) -> int:
        fraction = self.feature_share
        return math.ceil(
            math.sqrt(n_features)
            if fraction == "sqrt"
            else float(fraction) * n_features
        )

    def fit(self, data: TrainingSet, name: str) -> list[Transformer]:
        if data.is_large:
            data.check()
            [binning] = find_binnings([data], self.max_bins)
            [[levels]] = grow_forests([self], [data], [binning])
            params = {"maxDepth": self.max_depth, "maxBins": self.max_bins}
            return _mean_probability(
                name, (build_forest_model(data.spark, binning, levels, params), 1)
            )
        # The cost of deep trees scales with nodes rather than rows, and small datasets yield few
        # tasks. Fit subforests concurrently, and cache node IDs to avoid sending trees to tasks.
        is_deep = self.max_depth > self.MAX_SHALLOW_DEPTH
        n_subforests = (
            math.ceil(self.n_trees / self.DEEP_TREES_PER_FIT) if is_deep else 1
        )

        def fit_subforest(
            subforest_idx: int,
        ) -> tuple[ProbabilisticClassificationModel, int]:
            n_trees = len(range(subforest_idx, self.n_trees, n_subforests))
            estimator = RandomForestClassifier(
                numTrees=n_trees,
                maxDepth=self.max_depth,
                maxBins=self.max_bins,
                featureSubsetStrategy=str(self.features_per_split(data.width)),
                cacheNodeIds=is_deep,
                # Spark adds the partition index to the seed, so space seeds out to avoid overlap.
                seed=self.seed + subforest_idx * 1_000_003,
            )
            return estimator.fit(data.all_rows()), n_trees

        return _mean_probability(
            name, *map_concurrently(data.spark, fit_subforest, range(n_subforests))
        )

    @property
    def family(self) -> Hashable:
        return RandomForest, self.max_bins

    def fit_family(
        self, members: Mapping[str, Self], sets: Sequence[TrainingSet]
    ) -> list[list[Transformer]]:
        return [[scorer] for scorer in fit_forest_scorers(members, sets, self.max_bins)]


@dataclass(frozen=True)
class Perceptron(Classifier):
    """A feed-forward network of sigmoid units. ``step_size`` applies only to the 'gd' solver."""

    hidden_layers: tuple[int, ...] = (100,)
    max_iterations: int = 100
    solver: str = "l-bfgs"
    step_size: float = 0.03
    seed: int = SEED

    shares_passes_on_small_sets = False

    def fit(self, data: TrainingSet, name: str) -> list[Transformer]:
        if data.is_large:
            data.check()
            return _mean_probability(name, (fit_network(self, data), 1))
        estimator = MultilayerPerceptronClassifier(
            layers=[data.width, *self.hidden_layers, 2],
            maxIter=self.max_iterations,
            solver=self.solver,
            stepSize=self.step_size,
            seed=self.seed,
        )
        return _mean_probability(name, (estimator.fit(data.all_rows()), 1))

    @property
    def family(self) -> Hashable:
        return Perceptron

    def fit_family(
        self, members: Mapping[str, Self], sets: Sequence[TrainingSet]
    ) -> list[list[Transformer]]:
        if not all(data.is_large for data in sets):
            return super().fit_family(members, sets)
        map_concurrently(sets[0].spark, TrainingSet.check, sets)
        return [[scorer] for scorer in fit_network_scorers(members, sets)]


def fit_hinge(
    weighted_df: DataFrame, n_rows: int, penalty: float, max_iterations: int
) -> LinearSVCModel:
    """Minimise ``|w| ** 2 / 2 + penalty * sum(hinge loss)`` without feature standardization."""
    return LinearSVC(
        regParam=1 / (n_rows * penalty),
        maxIter=max_iterations,
        standardization=False,
        weightCol=WEIGHT,
    ).fit(weighted_df)


@dataclass(frozen=True)
class LinearSvm(Classifier):
    """A linear support vector machine whose score is the margin. ``penalty`` is the C parameter."""

    penalty: float = 1.0
    max_iterations: int = 100

    gives_probability = False

    def fit(self, data: TrainingSet, name: str) -> list[Transformer]:
        model = fit_hinge(
            data.distinct_rows(), data.n_rows, self.penalty, self.max_iterations
        )
        margins_col = f"{name}_margins"
        model.setPredictionCol("").setRawPredictionCol(margins_col)
        return [model, ScoreExtractor(name, {margins_col: 1}, threshold=0.0)]


@dataclass(frozen=True)
class PriorBaseline(Classifier):
    """A random baseline that samples predictions from the training class distribution."""

    seed: int = SEED

    def fit(self, data: TrainingSet, name: str) -> list[Transformer]:
        return [RandomBaselineModel(name, data.key, data.positive_rate(), self.seed)]


@dataclass(frozen=True)
class SparkClassifier(Classifier):
    """Wraps any other probabilistic Spark ML classifier and fits it on all rows."""

    estimator: ProbabilisticClassifier

    def fit(self, data: TrainingSet, name: str) -> list[Transformer]:
        estimator = self.estimator.copy().setFeaturesCol(FEATURES).setLabelCol(TARGET)
        return _mean_probability(name, (estimator.fit(data.all_rows()), 1))
