"""Arithmetic on factor vectors stored as ``array<double>`` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    expr,
    forall,
    hypot,
    lit,
    size,
    try_divide,
    zip_with,
)


def is_valid_vector(features: Column, rank: int) -> Column:
    """Check whether the array contains exactly ``rank`` finite numbers."""
    return (size(features) == rank) & forall(
        features, lambda x: F.abs(x) < float("inf")
    )


def dot(left: str, right: str, rank: int) -> Column:
    """Compute the dot product of two vector columns, given by name.

    The sum is unrolled so that it benefits from Spark's code generation; a higher-order function
    would be interpreted and several times slower.
    """
    return expr(
        " + ".join(["0d", *(f"`{left}`[{i}] * `{right}`[{i}]" for i in range(rank))])
    )


def l2_normalize(features: Column) -> Column:
    """Scale the vector to unit L2 norm. The elements of an all-zero vector become null."""
    norm = aggregate(features, lit(0.0), hypot)
    return zip_with(features, array_repeat(norm, size(features)), try_divide)
