"""Join forms used by the audit and the analytic queries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def _conjunction(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys, how: str, null_safe: bool = True, extra: Column | None = None
) -> DataFrame:
    """Equi-join on `keys` where NULL equals NULL (`null_safe=False` gives plain equality,
    under which NULL matches nothing). Still planned as a hash or sort-merge join: Spark
    turns `<=>` into join keys. `extra` is ANDed to the condition. For `left_semi` and
    `left_anti` the output has the left columns only."""
    keys = list(keys)
    carried = [c for c in right.columns if c not in keys]
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *carried)
    eq = (lambda a, b: a.eqNullSafe(b)) if null_safe else (lambda a, b: a == b)
    conds = [eq(left[k], r[f"__r_{k}"]) for k in keys]
    if extra is not None:
        conds.append(extra)
    out = left.join(r, _conjunction(conds), how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    return out.drop(*[f"__r_{k}" for k in keys])


def null_aware_not_in(left: DataFrame, right: DataFrame, key: str, right_key: str | None = None) -> DataFrame:
    """Rows of `left` whose `key` is `NOT IN (SELECT right_key FROM right)`, with SQL's
    three-valued logic: when `right` is empty every row stays; otherwise a row stays only
    if its key is not NULL and not in `right`, and no row stays when `right` holds a NULL.

    Written as a plain anti join plus two scalar counts, so the planner is free to
    shuffle the right side instead of the broadcast that a null-aware anti join forces.
    """
    rk = right_key or key
    n_all = right.select(F.count(F.lit(1))).scalar()
    n_known = right.select(F.count(F.col(rk))).scalar()
    known = right.where(F.col(rk).isNotNull()).select(F.col(rk).alias("__nin_key"))
    kept = left.join(known, left[key] == known["__nin_key"], "left_anti")
    return kept.where((n_all == 0) | ((n_all == n_known) & F.col(key).isNotNull()))
