"""Number expressions with the semantics of Python's operators.

Bad input gives NULL instead of failing a job: zero divisors, unparsable text and
results that do not fit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_int(text: Column, type_: str = "int") -> Column:
    """The integer written in `text` once spaces at both ends are removed: an optional
    sign and decimal digits within the range of `type_`; NULL otherwise."""
    t = F.trim(text)
    return F.when(t.rlike(r"\A[+-]?[0-9]+\z"), t.try_cast(type_))


def _nonzero(b: Column) -> Column:
    return F.nullif(b.cast("bigint"), F.lit(0))


def _floor_fix(a: Column, b: Column) -> Column:
    # Truncating remainder differs from the floored one when it is non-zero and its sign
    # differs from the divisor's.
    r = a % b
    return (r != 0) & ((r < 0) != (b < 0))


def floor_div(a: Column, b: Column) -> Column:
    """`a // b`: the quotient rounded toward minus infinity; NULL when b is 0."""
    a, b = a.cast("bigint"), _nonzero(b)
    q = F.call_function("div", a, b)
    return q - F.when(_floor_fix(a, b), F.lit(1)).otherwise(F.lit(0))


def floor_mod(a: Column, b: Column) -> Column:
    """`a % b` with the divisor's sign, so that `b * (a // b) + a % b == a`; NULL when b is 0."""
    a, b = a.cast("bigint"), _nonzero(b)
    r = a % b
    return r + F.when(_floor_fix(a, b), b).otherwise(F.lit(0))


def true_divide(a: Column, b: Column) -> Column:
    """`a / b` as a double; NULL when b is 0."""
    return F.try_divide(a.cast("double"), F.nullif(b.cast("double"), F.lit(0.0)))


def exact_power(base: Column, exp: Column) -> Column:
    """`base ** exp` as an exact 64-bit integer, NULL when it does not fit or is no integer.

    Repeated checked multiplication: any overflow turns the product NULL. Bases of
    magnitude two or more overflow past exponent 63, so longer loops are never built.
    """
    b, e = base.cast("bigint"), exp.cast("bigint")
    small = (
        F.when(b == 1, F.lit(1).cast("bigint"))
        .when(b == -1, F.when(F.pmod(e, F.lit(2)) == 0, F.lit(1)).otherwise(F.lit(-1)).cast("bigint"))
        .when((b == 0) & (e == 0), F.lit(1).cast("bigint"))
        .when((b == 0) & (e > 0), F.lit(0).cast("bigint"))
    )
    looped = F.aggregate(
        F.sequence(F.lit(1).cast("bigint"), e),
        F.lit(1).cast("bigint"),
        lambda acc, _: F.try_multiply(acc, b),
    )
    return (
        F.when(b.isNull() | e.isNull(), F.lit(None).cast("bigint"))
        .when(F.abs(b) <= 1, small)
        .when(e == 0, F.lit(1).cast("bigint"))
        .when((e > 0) & (e <= 63), looped)
    )


def sqrt_or_null(x: Column) -> Column:
    """Square root; NULL for negative input instead of NaN."""
    return F.when(x >= 0, F.sqrt(x))


def round_half_even(x: Column) -> Column:
    """Round to a whole number, an exact half going to the even neighbour, as a bigint."""
    return F.bround(x.cast("double"), 0).cast("bigint")
