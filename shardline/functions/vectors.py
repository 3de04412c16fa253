"""Vector expressions over ``array<float>`` columns, evaluated in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_finite(vec: Column) -> Column:
    """True when no component is NaN or infinite."""
    return F.forall(vec, lambda x: ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))


def has_nan(vec: Column) -> Column:
    """True when some component is NaN."""
    return F.exists(vec, lambda x: F.isnan(x))


def dot(a: Column, b: Column) -> Column:
    """Dot product in double precision (arrays of equal length)."""
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0).cast("double"),
        lambda acc, x: acc + x,
    )


def norm(vec: Column) -> Column:
    """Euclidean length in double precision."""
    return F.sqrt(dot(vec, vec))


def max_abs_diff(a: Column, b: Column) -> Column:
    """Largest absolute difference between matching positions."""
    return F.array_max(F.zip_with(a, b, lambda x, y: F.abs(x.cast("double") - y.cast("double"))))
