"""Arithmetic on arrays of doubles, whose elements may be null, NaN or infinite."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, exists, forall, lit, size, when

from signalloom.functions.readings import is_finite


def element_sum(vector: Column) -> Column:
    """Sum all elements, returning 0 for an empty vector."""
    return aggregate(vector, lit(0.0), lambda acc, element: acc + element)


def finite_sum(vector: Column) -> Column:
    """Sum the finite elements, returning null if there are none."""
    return when(exists(vector, is_finite), element_sum(F.filter(vector, is_finite)))


def all_finite(vector: Column) -> Column:
    """Check that no element is null, NaN or infinite."""
    return forall(vector, lambda element: coalesce(is_finite(element), lit(False)))


def is_complete_vector(vector: Column, length: int) -> Column:
    """Check that a vector has exactly ``length`` elements, all finite."""
    return (size(vector) == length) & all_finite(vector)
