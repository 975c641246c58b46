"""Base classes for pipeline stages, and stateless transformers.

All stages are standard Spark ML transformers or estimators. They can be combined with built-in
stages in a ``pyspark.ml.Pipeline``, and are saved and loaded with ``PipelineModel``.
"""

import json
import operator
import pkgutil
from abc import abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from functools import reduce

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.util import (
    DefaultParamsReader,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabvote.features.summary import Needs, Summary, summarize
from tabvote.functions.numbers import finite_or_null


class StepWriter(MLWriter):
    """Saves a step's class and settings as Spark ML metadata, and its DataFrames as Parquet."""

    def __init__(self, step: "Step"):
        super().__init__()
        self.step = step

    def saveImpl(self, path: str) -> None:
        step_cls = type(self.step)
        state = {
            field.name: getattr(self.step, field.name) for field in fields(step_cls)
        }
        table_names = [
            name for name, value in state.items() if isinstance(value, DataFrame)
        ]
        for name in table_names:
            state.pop(name).write.parquet(f"{path}/{name}")
        metadata = {
            "class": f"{step_cls.__module__}.{step_cls.__name__}",
            "settings": state,
        }
        metadata_json = json.dumps(metadata | {"tables": table_names})
        metadata_df = self.sparkSession.range(1, numPartitions=1).select(
            F.lit(metadata_json)
        )
        metadata_df.write.text(f"{path}/metadata")


class StepReader(MLReader):
    """Loads a step from its saved settings and DataFrames."""

    def __init__(self, kind: type):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> Transformer:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        read_parquet = self.sparkSession.read.parquet
        tables = {
            name: read_parquet(f"{path}/{name}") for name in metadata.get("tables", ())
        }
        return self.kind(**metadata["settings"], **tables)


@dataclass(eq=False)
class Step(Transformer, MLReadable, MLWritable):
    """A transformer that stores all state in JSON-serializable or DataFrame dataclass fields.

    Subclasses must use ``@dataclass(eq=False)`` and implement ``_transform``.
    """

    def __post_init__(self):
        super().__init__()

    def summary_after(self, summary: Summary) -> Summary:
        """Return the summary for downstream estimators.

        Steps that modify existing columns must override this.
        """
        return summary

    def write(self) -> MLWriter:
        return StepWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return StepReader(cls)


@dataclass(eq=False)
class Learner(Estimator):
    """An estimator fitted from a Summary, so it can share a table scan with other estimators."""

    def __post_init__(self):
        super().__init__()

    @property
    def new_columns(self) -> list[str]:
        """The columns that the fitted step adds."""
        return []

    @abstractmethod
    def needs(self) -> Needs:
        """Declare the statistics required by ``learn``."""

    @abstractmethod
    def learn(self, summary: Summary) -> Transformer:
        """Fit a transformer from the summary statistics."""

    def _fit(self, df: DataFrame) -> Transformer:
        return self.learn(summarize(df, self.needs()))


@dataclass(eq=False)
class JointLearner(Learner):
    """Fits estimators sequentially from one summary, each on the preceding stages' output."""

    learners: Sequence[Learner]

    @property
    def new_columns(self) -> list[str]:
        return [
            column for estimator in self.learners for column in estimator.new_columns
        ]

    def needs(self) -> Needs:
        return reduce(
            operator.or_, (estimator.needs() for estimator in self.learners), Needs()
        )

    def learn(self, summary: Summary) -> PipelineModel:
        steps = []
        for estimator in self.learners:
            steps.append(estimator.learn(summary))
            summary = steps[-1].summary_after(summary).through(steps[-1])
        return PipelineModel(steps)


@dataclass(eq=False)
class FunctionStep(Step):
    """Wraps a DataFrame-to-DataFrame function, which is saved by import path and never pickled."""

    import_path: str

    @classmethod
    def of(cls, func: Callable[[DataFrame], DataFrame]) -> "FunctionStep":
        if "<" in func.__qualname__:
            raise ValueError(
                "a step's function must be importable: define it at module level"
            )
        return cls(f"{func.__module__}:{func.__qualname__}")

    def _transform(self, df: DataFrame) -> DataFrame:
        return pkgutil.resolve_name(self.import_path)(df)


@dataclass(eq=False)
class NullNonFinite(Step):
    """Replaces NaN and infinite values with null, the only value estimators treat as missing."""

    columns: Sequence[str]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: finite_or_null(F.col(name)) for name in self.columns}
        )
