"""Planned items, cross-selling and the best configurations, on rows made up for the tests."""

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from loadlens.operators.asof import next_event
from loadlens.operators.skyline import skyline
from loadlens.plans import baskets

from .sql_compare import duck


def at(day: int, month: int = 1) -> dt.datetime:
    return dt.datetime(2025, month, day)


def test_next_event_in_any_later_slot(spark):
    rows = spark.createDataFrame(
        [(1, "a", at(5)), (2, "a", at(6)), (3, "a", at(7)), (4, "a", at(9, 4)), (5, "b", at(1)), (6, None, at(1)), (7, "a", None)],
        "id int, k string, at timestamp_ntz",
    )
    events = spark.createDataFrame(
        [("a", at(6)), ("a", at(6)), ("a", at(2, 3)), ("a", at(8, 4)), ("b", None), (None, at(3))], "k string, at timestamp_ntz"
    )
    found = {r.id: r.next_at for r in next_event(rows, events, ["k"], "at", "at", "next_at").collect()}
    assert found == {1: at(6), 2: at(6), 3: at(2, 3), 4: None, 5: None, 6: None, 7: None}


def test_lists_written_at_one_time_share_a_purchase(spark):
    lists = spark.createDataFrame(
        [(1, 1, at(1), ["Milk", " MILK", None, "Tea"]), (2, 1, at(1), ["milk"]), (3, 1, at(9), ["milk"]), (4, 2, at(1), None), (5, 2, at(2), [])],
        "list_id bigint, customer_id bigint, created_ts timestamp_ntz, items array<string>",
    )
    purchases = spark.createDataFrame(
        [(1, "milk", -1, at(2)), (1, "milk ", 1, at(3)), (1, "milk", 1, at(4)), (1, "tea", 1, at(9)), (None, "tea", 1, at(2))],
        "customer_id bigint, product_name string, qty int, purchase_ts timestamp_ntz",
    )
    found = {tuple(r) for r in baskets.planned_items_bought(lists, purchases).collect()}
    assert found == {(1, "milk", at(3)), (1, "tea", None), (2, "milk", at(3)), (3, "milk", None)}


def test_cross_sell_of_a_folder(spark, small_dir):
    want = {(a, b): (n, larger) for a, b, n, larger in duck(small_dir).execute(baskets.EXACT_CROSS_SELL_SQL).fetchall()}
    found = baskets.cross_sell_matrix_job(spark, small_dir).collect()
    assert len(found) == len(want) > 0
    for a, b, customers in found:
        exact, larger = want[a, b]
        assert customers >= 0 and abs(customers - exact) <= 0.05 * larger


def test_cross_sell_beyond_the_size_of_a_sketch(spark, scratch):
    """Products of 300,000, 200,000 and 90 customers, in two instalments of which one is taken twice."""
    sold = {"a": range(300_000), "b": range(150_000, 350_000), "c": range(299_990, 300_080)}
    rows = [
        spark.range(r.start, r.stop).select(F.col("id").alias("customer_id"), F.lit(p).alias("product_name")) for p, r in sold.items()
    ]
    purchases = rows[0].union(rows[1]).union(rows[2])
    for part in (0, 1, 1):
        baskets.add_buyers(purchases.where(F.col("customer_id") % 2 == part), f"{scratch}/sketches")
    found = {(r.bought, r.never_bought): r.customers for r in baskets.cross_sell_matrix(spark, f"{scratch}/sketches").collect()}
    assert set(found) == set(itertools.permutations(sold, 2))
    for (a, b), customers in found.items():
        assert abs(customers - len(set(sold[a]) - set(sold[b]))) <= 0.05 * max(len(sold[a]), len(sold[b]))


@pytest.mark.parametrize("values", [3, 1000])
def test_skyline_equals_comparing_all_pairs(spark, values):
    dice = random.Random(values)
    rows = [tuple(dice.randrange(values) for _ in range(3)) + (dice.randrange(values) / 4,) for _ in range(600)]
    df = spark.createDataFrame(rows, "speed int, ram int, hd int, price double").repartition(5)

    def beats(a, b):
        return a != b and a[0] >= b[0] and a[1] >= b[1] and a[2] >= b[2] and a[3] <= b[3]

    found = [tuple(r) for r in skyline(df, ["speed", "ram", "hd"], "price").collect()]
    assert sorted(found) == sorted({b for b in rows if not any(beats(a, b) for a in rows)})
    assert skyline(df.limit(0), ["speed", "ram", "hd"], "price").count() == 0
