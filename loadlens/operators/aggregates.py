"""Grouping operators that stay parallel when one group is huge."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets a group is split into before its top-k is taken.
TOP_K_BUCKETS = 64
# A key is frequent if it has more than one in so many rows.
FREQUENT = 500


def top_k_per_group(
    df: DataFrame,
    group_cols,
    order: list[Column],
    k: int,
    rank_col: str,
    item_cols,
    buckets: int = TOP_K_BUCKETS,
) -> DataFrame:
    """The first `k` rows of every group under `order`, numbered 1..k in `rank_col`.

    `order` must be a total order within a group. A group is first split into `buckets`
    by a hash of `item_cols` and each bucket keeps its own first `k`; the final ranking
    then sorts at most `k * buckets` candidates per group, so no task ever has to sort
    a whole large group.
    """
    group_cols = list(group_cols)
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in item_cols]), F.lit(buckets))
    staged = df.withColumn("__bucket", bucket)
    w1 = Window.partitionBy(*group_cols, "__bucket").orderBy(*order)
    cand = staged.withColumn("__r", F.row_number().over(w1)).where(F.col("__r") <= k)
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = cand.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k)
    return ranked.drop("__bucket", "__r")


def row_copies(df: DataFrame, cols, copies_col: str = "copies") -> DataFrame:
    """One row per distinct combination of `cols` (NULL equal to NULL) with its number of
    occurrences. Partial aggregation collapses repeats before the shuffle."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(copies_col))


def combined_by_key(df: DataFrame, keys: list[str], within: list[str], combine: dict[str, Callable[[str], Column]]) -> DataFrame:
    """`df` grouped by `keys` and `within`, with every column of `combine` combined by its function.
    All rows of `keys` end up in one partition, so that windows over `keys` don't move them again.

    The functions must be able to combine their own results, as sum and max are. Rows of frequent keys
    are combined where they are read, so no task gets them all. A sketch finds these keys first; it
    reads the key columns only.
    """

    def combined(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys, *within).agg(*[f(c).alias(c) for c, f in combine.items()])

    key = F.xxhash64(*keys)
    top = F.expr(f"approx_top_k(key, {FREQUENT}, {2 * FREQUENT})").alias("top")
    found = df.select(key.alias("key")).agg(top, F.count("*").alias("rows")).first()
    frequent = [x["item"] for x in found["top"] if x["count"] * FREQUENT > found["rows"]]
    if frequent:
        df = df.where(~key.isin(frequent)).unionByName(combined(df.where(key.isin(frequent))))
    return combined(df.repartition(*keys))
