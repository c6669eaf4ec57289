"""Join and grouping operators against brute-force versions."""

import random

from pyspark.sql import functions as F

from loadlens.operators.aggregates import top_k_per_group
from loadlens.operators.joins import null_aware_not_in, null_safe_join


def test_salted_top_k_equals_a_full_sort_with_a_hot_group(spark):
    rng = random.Random(3)
    # One group holds most items, as a skewed key would; scores repeat to test tie-breaks.
    rows = [("hot" if i % 10 else f"g{i % 7}", f"item{i:05d}", rng.randint(0, 50)) for i in range(5000)]
    df = spark.createDataFrame(rows, "grp string, item string, score int")
    got = top_k_per_group(df, ["grp"], [F.col("score").desc(), F.col("item").asc()], 10, "rank", ["item"], buckets=16)
    got = sorted((r.grp, r.rank, r.item) for r in got.collect())
    want = []
    for g in sorted({r[0] for r in rows}):
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:10]
        want += [(g, i + 1, r[1]) for i, r in enumerate(members)]
    assert got == sorted(want)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()



def test_null_safe_and_null_aware_joins(spark):
    left = spark.createDataFrame([(1, "a"), (None, "b"), (3, None)], "k int, v string")
    right = spark.createDataFrame([(None, "x"), (3, None)], "k int, w string")
    kept = null_safe_join(left, right, ["k"], "left_anti")
    assert sorted(r.v for r in kept.collect()) == ["a"]
    plain = null_safe_join(left, right, ["k"], "left_anti", null_safe=False)
    assert sorted((r.k, r.v) for r in plain.collect() if r.k is not None) == [(1, "a")]
    assert plain.count() == 2
    assert null_aware_not_in(left, right, "k").count() == 0
    assert sorted(r.k for r in null_aware_not_in(left, right.where("k IS NOT NULL"), "k").collect()) == [1]
    assert null_aware_not_in(left, right.limit(0), "k").count() == 3
