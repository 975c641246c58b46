"""Category lookups and one-hot encoding for small constant lists.

Each lookup is a compact expression over a single literal, regardless of list length. A CASE WHEN
chain would push the generated code past the JVM's compilation size limit and run much slower.
"""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, IntegerType

# Up to this width, a lookup table of one-hot arrays is small and avoids building one per row.
_MAX_TABULATED_WIDTH = 64


def array_literal(values: Iterable, element_type: DataType) -> Column:
    """Build an array literal. Unlike ``lit``, this sends all values to the JVM in one call."""
    return F.from_json(F.lit(json.dumps(list(values))), ArrayType(element_type))


def translate(
    value: Column, value_type: DataType, mapping: Mapping, default: int | float
) -> Column:
    """Map the value to a number, returning ``default`` for null or unmapped values."""
    result_type = DoubleType() if isinstance(default, float) else IntegerType()
    keys = array_literal(mapping, value_type)
    results = array_literal(mapping.values(), result_type)
    return F.coalesce(
        F.try_element_at(F.map_from_arrays(keys, results), value), F.lit(default)
    )


def category_index(value: Column, value_type: DataType, categories: Sequence) -> Column:
    """Return the zero-based category index, or ``len(categories)`` for null or unseen values."""
    indices = {category: i for i, category in enumerate(categories)}
    return translate(value, value_type, indices, len(categories))


def indicators(index: Column, width: int) -> Column:
    """One-hot encode the index as an array of length ``width``; all zeros if ``index == width``."""
    if width <= _MAX_TABULATED_WIDTH:
        one_hot_arrays = [
            [float(i == hot_idx) for i in range(width)] for hot_idx in range(width + 1)
        ]
        return F.get(array_literal(one_hot_arrays, ArrayType(DoubleType())), index)
    padded_one_hot = array_literal([0.0] * width + [1.0] + [0.0] * width, DoubleType())
    return F.slice(padded_one_hot, width + 1 - index, width)


def slot_to_bit_string(index: Column, width: int) -> Column:
    """One-hot encode the index as a bit string, such as '0100'."""
    return F.substring(F.lit("0" * width + "1" + "0" * width), width + 1 - index, width)
