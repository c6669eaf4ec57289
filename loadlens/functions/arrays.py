"""Array expressions with the semantics of Python's list operations.

Positions count from 0. Lists are never changed in place: each expression returns a new
array. A NULL array gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(arr: Column) -> Column:
    """Sum from left to right; 0 for an empty array, NULL when any element is NULL."""
    return F.aggregate(arr, F.lit(0).cast("bigint"), lambda acc, x: F.try_add(acc, x.cast("bigint")))


def peak(arr: Column, floor=None) -> Column:
    """Largest non-NULL element; with `floor`, never below it (so empty gives `floor`)."""
    top = F.array_max(arr)
    if floor is None:
        return top
    return F.when(arr.isNotNull(), F.greatest(top, F.lit(floor).cast("bigint")))


def keep_even(arr: Column) -> Column:
    """Elements divisible by 2, in order with repeats; NULL elements are dropped."""
    return F.filter(arr, lambda x: x % 2 == 0)


def distinct_sorted(arr: Column) -> Column:
    """Distinct elements in ascending order, one NULL kept at the end when present."""
    return F.array_sort(F.array_distinct(arr))


def sorted_nulls_last(arr: Column) -> Column:
    """Elements in ascending order with repeats, NULL elements after all values."""
    return F.array_sort(arr)


def element_at0(arr: Column, i: int) -> Column:
    """`x[i]`, NULL past the end."""
    return F.get(arr, F.lit(i))


def slice0(arr: Column, start: int, stop: int | None = None) -> Column:
    """`x[start:stop]`; `stop` defaults to the end. Past the end gives an empty array."""
    length = F.size(arr) - start if stop is None else F.lit(stop - start)
    return F.slice(arr, F.lit(start + 1), F.greatest(length, F.lit(0)))


def set_at(arr: Column, i: int, value) -> Column:
    """The element at position `i` replaced; shorter arrays are unchanged."""
    v = F.lit(value)
    return F.transform(arr, lambda x, j: F.when(j == i, v).otherwise(x))


def append(arr: Column, value) -> Column:
    return F.array_append(arr, F.lit(value))


def extend(arr: Column, values) -> Column:
    return F.concat(arr, F.array(*[F.lit(v) for v in values]))


def insert(arr: Column, i: int, value) -> Column:
    """`x.insert(i, value)`: before position `i`, or at the end when the array is shorter."""
    pos = F.least(F.lit(i), F.size(arr)) + 1
    return F.array_insert(arr, pos, F.lit(value))


def remove_first(arr: Column, value) -> Column:
    """`x.remove(value)` without the error: only the first equal element is taken out."""
    if value is None:
        raise ValueError("the value to remove must not be NULL")
    pos = F.array_position(arr, F.lit(value))
    return F.filter(arr, lambda x, j: j != pos - 1)


def cleared(arr: Column, element_type: str = "string") -> Column:
    """`x.clear()`: an empty array of the same element type."""
    return F.when(arr.isNotNull(), F.array().cast(f"array<{element_type}>"))


def index_of(arr: Column, value) -> Column:
    """`x.index(value)`, NULL when absent."""
    return (F.nullif(F.array_position(arr, F.lit(value)), F.lit(0)) - 1).cast("int")
