"""Array expressions for the operators that run without Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    get,
    greatest,
    lit,
    size,
    split,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it for every array element."""
    return transform(F.array(value), lambda bound_value: body(bound_value))[0]


def int_array_literal(values: Iterable[int]) -> Column:
    """Build an integer array literal, sent to the JVM as one string rather than per element, then constant-folded."""
    return split(lit(",".join(map(str, values))), ",").cast("array<int>")


def drop_last(values: Column, count: int) -> Column:
    """Drop the last ``count`` elements of an array."""
    return F.slice(values, 1, greatest(size(values) - count, lit(0)))


def running_totals(values: Column) -> Column:
    """Compute the cumulative sum of an integer array.

    Uses a Hillis-Steele scan, where each pass doubles the number of elements in each partial sum. Appending one
    sum at a time would copy the array for every element.
    """

    def add_shifted(totals: Column, stride: Column) -> Column:
        return transform(
            totals,
            lambda total, index: total + coalesce(get(totals, index - stride), lit(0)),
        )

    def scan(array: Column) -> Column:
        strides = F.filter(
            int_array_literal(1 << power for power in range(31)),
            lambda stride: stride < size(array),
        )
        return aggregate(strides, array, add_shifted)

    return let(values, scan)
