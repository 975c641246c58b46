"""One-hot encode categorical columns, standardize numeric ones and assemble feature vectors."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tabvote.features.index import (
    join_lookup,
    index_by_frequency,
    index_by_value,
    count_categories,
)
from tabvote.features.steps import Learner, Step
from tabvote.features.summary import Needs, Summary
from tabvote.functions.categories import (
    array_literal,
    slot_to_bit_string,
    indicators,
    category_index,
)

FEATURES = "features"

# Wider vectors are sparse, so their cost scales with the number of input columns, not slots.
MAX_DENSE_WIDTH = 256

# Mean-imputed values should get a z-score of exactly 0 despite floating-point error.
ZERO_TOLERANCE = 1e-9


@dataclass(eq=False)
class OneHotModel(Step):
    """Adds ``<column>_slot``: a one-hot encoding stored as the index of its active slot.

    Null and unseen values map to an extra last slot if ``spare_slot`` is set, else to all zeros.
    The width and slot names are stored as column metadata, which ``FeatureAssembler`` and
    ``one_hot_bit_string`` use to expand the encoding.
    """

    categories: dict[str, list]
    spare_slot: bool

    def _transform(self, df: DataFrame) -> DataFrame:
        encoded_columns = []
        for column, categories in self.categories.items():
            names = [f"{column}={category}" for category in categories]
            names += [f"{column} other"] if self.spare_slot else []
            slot = category_index(F.col(column), df.schema[column].dataType, categories)
            metadata = {"width": len(names), "slot_names": names}
            encoded_columns.append(slot.alias(f"{column}_slot", metadata=metadata))
        return df.select("*", *encoded_columns)


@dataclass(eq=False)
class JoinOneHotModel(Step):
    """One-hot encodes columns of any cardinality by joining a lookup table. Slots are unnamed."""

    sizes: dict[str, int]
    numbering: DataFrame
    spare_slot: bool

    def _transform(self, df: DataFrame) -> DataFrame:
        df = join_lookup(df, self.numbering, self.sizes, "slot")
        for column, size in self.sizes.items():
            name = f"{column}_slot"
            metadata = {"width": size + self.spare_slot, "slot_names": []}
            df = df.withColumn(name, F.col(name).cast("int")).withMetadata(
                name, metadata
            )
        return df


def one_hot_bit_string(df: DataFrame, column: str) -> Column:
    """Format a one-hot encoded column as a bit string, such as '0100'."""
    return slot_to_bit_string(F.col(column), df.schema[column].metadata["width"])


@dataclass(eq=False)
class _OneHotEncoder(Learner):
    columns: Sequence[str]

    @property
    def new_columns(self) -> list[str]:
        return [f"{column}_slot" for column in self.columns]

    def needs(self) -> Needs:
        return Needs(groupings=tuple((column,) for column in self.columns))

    def _joined(self, index_df: DataFrame, spare_slot: bool) -> JoinOneHotModel:
        return JoinOneHotModel(
            count_categories(index_df, self.columns), index_df, spare_slot
        )


class FrequencyOneHotEncoder(_OneHotEncoder):
    """Orders slots by descending count, then string value. Null and unseen values share a last slot."""

    def learn(self, summary: Summary) -> OneHotModel | JoinOneHotModel:
        if not all(map(summary.has_cells_by, self.columns)):
            return self._joined(
                index_by_frequency(summary.rows(), self.columns), spare_slot=True
            )

        def sort_by_frequency(column: str) -> list:
            counts = summary.counts(column)
            return sorted(counts, key=lambda value: (-counts[value], str(value)))

        return OneHotModel(
            {column: sort_by_frequency(column) for column in self.columns},
            spare_slot=True,
        )


class SortedOneHotEncoder(_OneHotEncoder):
    """Orders slots by ascending value. Null and unseen values are encoded as all zeros."""

    def learn(self, summary: Summary) -> OneHotModel | JoinOneHotModel:
        if not all(map(summary.has_cells_by, self.columns)):
            return self._joined(
                index_by_value(summary.rows(), self.columns), spare_slot=False
            )
        return OneHotModel(
            {c: sorted(summary.counts(c)) for c in self.columns}, spare_slot=False
        )


@dataclass(eq=False)
class FixedCategoryOneHotEncoder(_OneHotEncoder):
    """One-hot encodes predefined categories, even those absent from the training data."""

    columns: Mapping[str, list]

    def learn(self, summary: Summary) -> OneHotModel:
        return OneHotModel(dict(self.columns), spare_slot=False)


@dataclass(eq=False)
class StandardizerModel(Step):
    """Adds each column's z-score. Nulls are preserved, and zero-variance columns map to 0."""

    means: dict[str, float]
    stddevs: dict[str, float]
    suffix: str

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name + self.suffix: self._score(name) for name in self.means}
        )

    def _score(self, name: str) -> Column:
        z_score = F.try_divide(
            F.col(name) - self.means[name], F.lit(self.stddevs[name])
        )
        return F.when(F.abs(z_score) > ZERO_TOLERANCE, z_score).when(
            F.col(name).isNotNull(), 0.0
        )


@dataclass(eq=False)
class Standardizer(Learner):
    """Fits z-score scaling with the population (``ddof=0``) or sample (``ddof=1``) stddev."""

    columns: Sequence[str]
    ddof: int = 0
    suffix: str = "_z"

    @property
    def new_columns(self) -> list[str]:
        return [column + self.suffix for column in self.columns]

    def needs(self) -> Needs:
        return Needs(moments=tuple(self.columns))

    def learn(self, summary: Summary) -> StandardizerModel:
        moments = {column: summary.moments(column) for column in self.columns}
        return StandardizerModel(
            {column: stats.mean for column, stats in moments.items()},
            {column: stats.stddev(self.ddof) for column, stats in moments.items()},
            self.suffix,
        )


@dataclass(eq=False)
class FeatureAssembler(Step):
    """Assembles numeric and one-hot columns into the ``features`` vector, naming each slot.

    Names are stored as Spark ML attribute metadata, from which classifiers read the vector size.
    If ``precision`` is 'float', numeric values are rounded to single precision.
    """

    columns: Sequence[str]
    precision: str = "double"

    def numbers(self, df: DataFrame) -> dict[str, Column]:
        """Return the numeric (not one-hot) columns, cast for use in the feature vector."""
        names = [
            name for name in self.columns if "width" not in df.schema[name].metadata
        ]
        return {name: F.col(name).cast(self.precision).cast("double") for name in names}

    def block_widths(self, df: DataFrame) -> dict[str, int]:
        """Return the number of vector slots for each input column."""
        return {name: df.schema[name].metadata.get("width", 1) for name in self.columns}

    def _transform(self, df: DataFrame) -> DataFrame:
        numeric_columns = self.numbers(df)
        widths = self.block_widths(df)
        offsets = dict(zip(widths, accumulate(widths.values(), initial=0)))
        attributes = {}
        for column, offset in offsets.items():
            attr_type = "numeric" if column in numeric_columns else "binary"
            names = (
                [column]
                if column in numeric_columns
                else df.schema[column].metadata["slot_names"]
            )
            for idx, name in enumerate(names, offset):
                attributes.setdefault(attr_type, []).append({"idx": idx, "name": name})
        width = sum(widths.values())
        if width <= MAX_DENSE_WIDTH:
            vector = _dense_vector(numeric_columns, widths)
        else:
            vector = _sparse_vector(numeric_columns, widths, offsets)
        metadata = {"ml_attr": {"attrs": attributes, "num_attrs": width}}
        return df.select("*", vector.alias(FEATURES, metadata=metadata))


def _dense_vector(
    numeric_columns: Mapping[str, Column], widths: Mapping[str, int]
) -> Column:
    arrays = (
        (
            F.array(numeric_columns[name])
            if name in numeric_columns
            else indicators(F.col(name), width)
        )
        for name, width in widths.items()
    )
    return array_to_vector(F.concat(*arrays))


def _sparse_vector(
    numeric_columns: Mapping[str, Column],
    widths: Mapping[str, int],
    offsets: Mapping[str, int],
) -> Column:
    def build_entry(name: str) -> Column:
        slot, value = (
            (F.lit(0), numeric_columns[name])
            if name in numeric_columns
            else (F.col(name), F.lit(1.0))
        )
        fields = (slot + offsets[name]).cast("int").alias("index"), value.alias("value")
        return F.when(slot < widths[name], F.struct(*fields))

    entries = F.array_compact(F.array(*map(build_entry, widths)))
    fields = F.struct(
        F.lit(0).alias("type"),
        F.lit(sum(widths.values())).alias("size"),
        entries["index"].alias("indices"),
        entries["value"].alias("values"),
    )
    # Spark SQL has no sparse vector constructor, but from_json can build one from the UDT's fields.
    vector_schema = StructType().add(FEATURES, VectorUDT())
    return F.from_json(F.to_json(F.struct(fields.alias(FEATURES))), vector_schema)[
        FEATURES
    ]


def get_slot_names(df: DataFrame) -> list[str | None]:
    """Return the vector's slot names, with None for the unnamed slots of high-cardinality columns."""
    ml_attr = df.schema[FEATURES].metadata["ml_attr"]
    names = {
        slot["idx"]: slot["name"]
        for slots in ml_attr["attrs"].values()
        for slot in slots
    }
    return [names.get(idx) for idx in range(ml_attr["num_attrs"])]


def compute_slot_statistics(df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Return slot_no, slot_name, n_nonzero, mean_value and sample_stddev per group and slot."""
    metrics = ("numNonZeros", "mean", "std")
    summary = Summarizer.metrics(*metrics).summary(F.col(FEATURES))
    stats_df = df.groupBy(*group_by).agg(
        *(vector_to_array(summary[m]).alias(m) for m in metrics)
    )
    names = array_literal(get_slot_names(df), StringType())
    slot = F.col("slot_no")
    return stats_df.select(
        "*", F.posexplode(names).alias("slot_no", "slot_name")
    ).select(
        *group_by,
        "slot_no",
        "slot_name",
        F.get("numNonZeros", slot).cast("bigint").alias("n_nonzero"),
        F.get("mean", slot).alias("mean_value"),
        F.get("std", slot).alias("sample_stddev"),
    )
