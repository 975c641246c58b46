"""Fit and cross-validate classifiers on a labelled DataFrame."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import chain

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabvote.concurrency import DEFAULT_PARALLELISM, map_concurrently
from tabvote.errors import InvalidInputError
from tabvote.features.recipe import FeatureRecipe
from tabvote.features.summary import Summary, summarize_by_fold
from tabvote.models.classifiers import Classifier
from tabvote.models.scores import Vote, explode_outputs
from tabvote.models.shared_trees import merge_binned_scorers
from tabvote.models.training_set import TrainingSet
from tabvote.operators.folds import FOLD, Folds
from tabvote.operators.metrics import evaluate
from tabvote.operators.relational import union_all
from tabvote.session import stage_to_parquet

Members = Mapping[str, Classifier]

_OUTPUTS = ("score", "prediction")


@dataclass(frozen=True)
class _Split:
    """Fitted feature transformers, their training set, and the held-out rows."""

    steps: list[Transformer]
    training: TrainingSet
    held_out: DataFrame


class Trainer:
    """Prepare a labelled DataFrame once and reuse it across model fits.

    The source is read once and the required columns are staged to Parquet. A single summary of the
    staged data is used to fit the feature transformers for the full dataset and for each fold.
    Held-out rows never leak into the transformers used to score them. Up to ``parallelism`` fits,
    or model families that share passes over the data, run concurrently.
    """

    def __init__(
        self,
        rows: DataFrame,
        recipe: FeatureRecipe,
        key: str,
        label: str,
        folds: Folds | None = None,
        parallelism: int = DEFAULT_PARALLELISM,
    ):
        if not recipe.vector:
            raise ValueError("the recipe must name the columns of its vector")
        self.spark = rows.sparkSession
        self.recipe = recipe
        self.key = key
        self.label = label
        self.parallelism = parallelism

        rows = (
            folds.assign(rows, key, label) if folds else rows.withColumn(FOLD, F.lit(0))
        )
        staged_df = stage_to_parquet(
            recipe.inputs(rows, keep=[key, label, FOLD]), "training"
        )
        summary, fold_summaries = summarize_by_fold(
            staged_df, recipe.needs(), folds.n_folds if folds else 0
        )
        if not summary.n_rows:
            raise InvalidInputError("there are no rows to train on")
        self.n_rows = summary.n_rows
        self._whole = self._split(staged_df, None, summary)
        self._folds = {
            fold: self._split(staged_df, fold, fold_summaries[fold])
            for fold in fold_summaries
        }

    def fit(self, members: Members, vote: type[Vote] | None = None) -> PipelineModel:
        """Fit a pipeline on all rows that maps raw columns to member outputs and the ensemble vote.

        Members that output a margin instead of a probability are excluded from the vote.
        """
        vote_stages = _vote_stage(members, vote)

        def fit_member(name: str) -> list[Transformer]:
            return members[name].fit(self._whole.training, name)

        member_stages = map_concurrently(
            self.spark, fit_member, members, self.parallelism
        )
        return PipelineModel(
            [
                *self.recipe.derive,
                *self._whole.steps,
                *chain(*member_stages),
                *vote_stages,
            ]
        )

    def held_out_outputs(
        self, members: Members, vote: type[Vote] | None = None
    ) -> DataFrame:
        """Return each row's key, label and fold_no with its out-of-fold scores and predictions."""
        vote_stages = _vote_stage(members, vote)
        output_cols = [
            f"{name}_{suffix}"
            for name in _output_names(members, vote)
            for suffix in _OUTPUTS
        ]
        outputs_df = union_all(
            PipelineModel([*merge_binned_scorers(stages), *vote_stages])
            .transform(self._folds[fold].held_out)
            .select(self.key, self.label, FOLD, *output_cols)
            for fold, stages in self._fit_on_folds(members).items()
        )
        return stage_to_parquet(outputs_df, "held-out")

    def held_out_scores(
        self, members: Members, vote: type[Vote] | None = None
    ) -> DataFrame:
        """Return out-of-fold outputs as (key, label, fold_no, model_name, score, prediction)."""
        return self._one_row_each(
            self.held_out_outputs(members, vote), _output_names(members, vote)
        )

    def fold_metrics(
        self, outputs_df: DataFrame, model_names: Sequence[str]
    ) -> DataFrame:
        """Compute counts and metrics per ``model_name`` and fold from out-of-fold outputs."""
        scores_df = self._one_row_each(outputs_df, model_names)
        return evaluate(
            scores_df, ["model_name", FOLD], "score", "prediction", self.label
        )

    def cross_validate(
        self, members: Members, vote: type[Vote] | None = None
    ) -> DataFrame:
        """Return counts and metrics per ``model_name`` and fold. The vote reuses fitted members."""
        return self.fold_metrics(
            self.held_out_outputs(members, vote), _output_names(members, vote)
        )

    def _one_row_each(
        self, outputs_df: DataFrame, model_names: Sequence[str]
    ) -> DataFrame:
        return outputs_df.select(
            self.key, self.label, FOLD, explode_outputs(model_names)
        )

    def _split(
        self, staged_df: DataFrame, fold: int | None, summary: Summary
    ) -> _Split:
        *steps, assembler = self.recipe.learn(summary)
        # Use single precision: a fitted mean's rounding error depends on row order, and training
        # would amplify it.
        assembler = replace(assembler, precision="float")
        encoded_df = PipelineModel(steps).transform(staged_df)
        is_held_out = F.col(FOLD).eqNullSafe(fold)
        train_df = encoded_df.filter(~is_held_out)
        return _Split(
            steps=[*steps, assembler],
            training=TrainingSet(
                train_df, self.key, self.label, assembler, summary.n_rows
            ),
            held_out=assembler.transform(encoded_df.filter(is_held_out)),
        )

    def _fit_on_folds(self, members: Members) -> dict[int, list[Transformer]]:
        """Return the members' stages for each fold, fitted with that fold held out."""
        if not self._folds:
            raise ValueError("cross-validation needs a Trainer that was given folds")
        families = defaultdict(dict)
        all_folds_large = all(split.training.is_large for split in self._folds.values())
        for name, member in members.items():
            shares_passes = all_folds_large or member.shares_passes_on_small_sets
            families[member.family if shares_passes else None][name] = member
        standalone = families.pop(None, {})
        tasks = [(family, list(self._folds)) for family in families.values()]
        tasks += [
            ({name: standalone[name]}, [fold])
            for name in standalone
            for fold in self._folds
        ]

        def fit_task(task: tuple[Members, list[int]]) -> list[list[Transformer]]:
            family, folds = task
            training_sets = [self._folds[fold].training for fold in folds]
            return next(iter(family.values())).fit_family(family, training_sets)

        stages_by_fold = defaultdict(list)
        results = map_concurrently(self.spark, fit_task, tasks, self.parallelism)
        for (_, folds), task_result in zip(tasks, results, strict=True):
            for fold, fitted_stages in zip(folds, task_result, strict=True):
                stages_by_fold[fold] += fitted_stages
        return stages_by_fold


def _output_names(members: Members, vote: type[Vote] | None) -> list[str]:
    return [*members, vote.name] if vote else list(members)


def _vote_stage(members: Members, vote: type[Vote] | None) -> list[Vote]:
    voters = [name for name, member in members.items() if member.gives_probability]
    if vote and not voters:
        raise ValueError("a vote needs a member that gives a probability")
    return [vote(voters)] if vote else []
