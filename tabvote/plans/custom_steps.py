"""Examples of user-defined pipeline steps: a transform function and an estimator."""

from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabvote.features.steps import Step
from tabvote.functions.numbers import ratio_or_zero


def with_relatives(passengers: DataFrame) -> DataFrame:
    """Add the number of relatives aboard; null if either family count is null."""
    return passengers.withColumn(
        "relatives", F.col("sibsp").cast("double") + F.col("parch")
    )


@dataclass(eq=False)
class DivideBy(Step):
    """Transformer that adds ``output`` as ``column / divisor``, or 0 if the divisor is 0."""

    column: str
    output: str
    divisor: float

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            self.output, ratio_or_zero(F.col(self.column), F.lit(self.divisor))
        )


class MaxValueScaler(Estimator):
    """Estimator that scales a column by its maximum value in the training data."""

    def __init__(self, column: str, output: str):
        super().__init__()
        self.column = column
        self.output = output

    def _fit(self, df: DataFrame) -> DivideBy:
        return DivideBy(self.column, self.output, df.agg(F.max(self.column)).first()[0])
