"""Feature pipelines: recipes that build a feature vector, and column routes for any DataFrame."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.sql import DataFrame

from tabvote.features.encode import FeatureAssembler
from tabvote.features.steps import JointLearner, Learner, Step
from tabvote.features.summary import Needs, Summary, summarize
from tabvote.operators.relational import select_existing_columns


@dataclass(eq=False)
class FeatureRecipe(Estimator):
    """Chains stateless steps, estimators that share one summary, and optional vector assembly."""

    derive: Sequence[Transformer]
    learners: Sequence[Learner]
    vector: Sequence[str] = ()

    def __post_init__(self):
        super().__init__()

    def needs(self) -> Needs:
        return JointLearner(self.learners).needs()

    def inputs(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Apply the stateless steps, then select ``keep`` and the columns needed downstream."""
        columns = dict.fromkeys([*keep, *self.needs().columns, *self.vector])
        return select_existing_columns(
            PipelineModel(list(self.derive)).transform(df), list(columns)
        )

    def learn(self, summary: Summary) -> list[Transformer]:
        """Fit and return the stages that follow the stateless steps."""
        steps = JointLearner(self.learners).learn(summary).stages
        return [*steps, FeatureAssembler(list(self.vector))] if self.vector else steps

    def _fit(self, df: DataFrame) -> PipelineModel:
        summary = summarize(self.inputs(df), self.needs())
        return PipelineModel([*self.derive, *self.learn(summary)])


@dataclass(eq=False)
class ColumnSelector(Step):
    """Selects the listed columns, ignoring any that are not in the DataFrame."""

    columns: Sequence[str]

    def _transform(self, df: DataFrame) -> DataFrame:
        return select_existing_columns(df, self.columns)


@dataclass(frozen=True)
class ColumnRoute:
    """A group of columns and the steps to apply to them.

    Each step is a factory that builds a pipeline stage from a column list, such as ``MeanImputer``.
    It receives the columns added by the previous step, or that step's inputs if none were added.
    """

    columns: Sequence[str]
    steps: Sequence[Callable[[list[str]], Estimator | Transformer]]


def build_column_pipeline(
    routes: Sequence[ColumnRoute], passthrough: Sequence[str] = ()
) -> Pipeline:
    """Build a pipeline that outputs the passthrough columns and each route's final columns."""
    stages, output_cols = [], list(passthrough)
    for route in routes:
        columns = list(route.columns)
        for make_stage in route.steps:
            stages.append(make_stage(columns))
            columns = getattr(stages[-1], "new_columns", None) or columns
        output_cols += columns
    return Pipeline(
        stages=[*_merge_adjacent_estimators(stages), ColumnSelector(output_cols)]
    )


def _merge_adjacent_estimators(
    stages: Sequence[Estimator | Transformer],
) -> list[Estimator | Transformer]:
    """Merge adjacent summary estimators to share a scan, unless one reads a column another adds."""
    merged = []
    for stage in stages:
        composite = (
            merged[-1] if merged and isinstance(merged[-1], JointLearner) else None
        )
        if not isinstance(stage, Learner):
            merged.append(stage)
        elif composite and not set(stage.needs().columns) & set(composite.new_columns):
            merged[-1] = JointLearner([*composite.learners, stage])
        else:
            merged.append(JointLearner([stage]))
    return merged
