"""The catalogue and grocery questions on hand-built tables (made up for the tests)."""

import pytest

from loadlens.plans import retail


@pytest.fixture
def catalogue(spark):
    product = spark.createDataFrame(
        [("A", 1, "PC"), ("A", 2, "PC"), ("A", 3, "Printer"), ("B", 4, "PC"), ("C", 5, "PC"), ("C", 6, "Printer"),
         ("C", 7, "PC")],
        "maker string, model bigint, type string",
    )
    pc = spark.createDataFrame(
        [(1, 500, 32), (2, 500, 32), (4, 500, 32), (5, 450, 32), (7, 900, 64)], "model bigint, speed int, ram int"
    )
    return product, pc


def test_best_among_lowest_keeps_ties_and_repeats(spark, catalogue):
    product, pc = catalogue
    assert sorted(r.maker for r in retail.best_among_lowest(pc, product).collect()) == ["A", "A", "B"]
    assert [r.maker for r in retail.best_among_lowest_in_category(pc, product).collect()] == ["A"]
    with_null = pc.unionByName(spark.createDataFrame([(7, 999, None)], pc.schema))
    assert sorted(r.maker for r in retail.best_among_lowest(with_null, product).collect()) == ["A", "A", "B"]
    assert retail.best_among_lowest(pc.limit(0), product).count() == 0


BASE = [(1, "Молоко"), (1, "Молоко"), (2, "Молоко"), (2, "Сметана"), (3, "Сметана"), (4, "Хлеб")]


@pytest.mark.parametrize(
    "rows,not_in,known",
    [
        (BASE, [1], [1]),
        (BASE + [(None, "Сметана")], [], [1]),
        (BASE + [(None, "Молоко")], [1], [1]),
        ([r for r in BASE if r[1] != "Сметана"] + [(None, "Молоко")], [1, 2, None], [1, 2]),
    ],
)
def test_bought_never_bought_null_semantics(spark, rows, not_in, known):
    purchases = spark.createDataFrame(rows, "customer_id bigint, product_name string")
    got = sorted((r.customer_id for r in retail.bought_never_bought(purchases).collect()), key=lambda x: (x is None, x))
    assert got == not_in
    assert sorted(r.customer_id for r in retail.bought_never_bought_known(purchases).collect()) == known


def test_normalized_names_ignore_case_space_and_unicode_form(spark):
    # Made-up spellings: case, padding, a no-break space, a decomposed й, and a suffix.
    rows = [(1, " МОЛОКО "), (2, "молоко "), (2, "Сметана  "), (3, "Молоко 3,2%"), (4, "Молоко"),
            (4, "сметана"), (5, "Йогурт"), (5, "молоко"), (None, "молоко")]
    purchases = spark.createDataFrame(rows, "customer_id bigint, product_name string")
    got = sorted(r.customer_id for r in retail.bought_never_bought_normalized(purchases).collect())
    assert got == [1, 5]
    norms = {r.product_name: r.norm_name for r in retail.normalized_names(
        spark.createDataFrame([(1, "Йogurt  x")], "customer_id bigint, product_name string")).collect()}
    assert norms == {"Йogurt  x": "йogurt x"}
