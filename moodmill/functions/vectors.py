"""Operations on dense vectors stored as arrays and binary vectors stored as non-zero indices."""

import math
from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from moodmill.functions.literals import double_array


def array_sum(values: Column) -> Column:
    """Sum the array elements from left to right."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def dot(vector: Column, weights: Sequence[float]) -> Column:
    """Compute the dot product of ``vector`` and constant ``weights``."""
    return array_sum(
        F.zip_with(vector, double_array(weights), lambda x, weight: x * weight)
    )


def sum_at(indices: Column, values: Sequence[float]) -> Column:
    """Sum the constant ``values`` at the given ``indices``."""
    lookup = double_array(values)
    return F.aggregate(indices, F.lit(0.0), lambda acc, index: acc + lookup[index])


def euclidean_norm(vector: Column) -> Column:
    """Compute the L2 norm in double precision."""
    doubles = vector.cast("array<double>")
    return F.sqrt(F.aggregate(doubles, F.lit(0.0), lambda acc, x: acc + x * x))


def vector_status(vector: Column, width: int) -> Column:
    """Validate a feature vector as ``ok``, ``missing``, ``wrong_width`` or ``not_finite``."""
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return (
        F.when(vector.isNull(), "missing")
        .when(F.size(vector) != width, "wrong_width")
        .when(~is_finite, "not_finite")
        .otherwise("ok")
    )


def binary_vector(indices: Column, width: int) -> Column:
    """Build a sparse MLlib vector with ones at ``indices``, which must be in ascending order."""
    # Spark SQL has no sparse vector constructor, but can parse the underlying struct from JSON.
    vector_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(width).alias("size"),
        indices.alias("indices"),
        F.array_repeat(F.lit(1), F.size(indices)).alias("values"),
    )
    return F.from_json(F.to_json(F.array(vector_struct)), ArrayType(VectorUDT()))[0]
