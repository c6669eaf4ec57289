"""Column functions against the Python operations they reproduce."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadlens.functions import arrays, numeric, text
from loadlens.functions.loads import load_day, source_label

SETTINGS = settings(max_examples=15, deadline=None)
ints = st.integers(min_value=-10**6, max_value=10**6)
words = st.text(alphabet="aAbBяЯДдzZ .-_1", max_size=8)
qty_lists = st.lists(st.one_of(st.none(), st.integers(-50, 50)), max_size=6)
item_lists = st.lists(st.one_of(st.none(), st.sampled_from(["Молоко", "молоко", "Хлеб", "Вода", "b", "a"])), max_size=6)


def one_column(spark, values, type_):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {type_}")


def collect(df, expr):
    return [r[0] for r in df.orderBy("i").select(expr).collect()]


@SETTINGS
@given(st.lists(st.tuples(ints, ints), min_size=1, max_size=20))
def test_floor_div_mod_match_python(spark, pairs):
    df = spark.createDataFrame(pairs, "a long, b long").withColumn("i", F.monotonically_increasing_id())
    got = [(r[0], r[1]) for r in df.orderBy("i").select(numeric.floor_div(F.col("a"), F.col("b")),
                                                          numeric.floor_mod(F.col("a"), F.col("b"))).collect()]
    want = [(a // b, a % b) if b else (None, None) for a, b in pairs]
    assert got == want


def test_floor_div_mod_cases(spark):
    df = spark.createDataFrame([(3, 4), (-7, 2), (7, -2), (-7, -2), (5, 0), (None, 1)], "a long, b long")
    got = [tuple(r) for r in df.select(numeric.floor_div(F.col("a"), F.col("b")), numeric.floor_mod(F.col("a"), F.col("b"))).collect()]
    assert got == [(0, 3), (-4, 1), (-4, -1), (3, -1), (None, None), (None, None)]


@SETTINGS
@given(st.lists(words, min_size=1, max_size=20))
def test_text_functions_match_python(spark, values):
    df = one_column(spark, values, "string")
    v = F.col("v")
    assert collect(df, F.reverse(v)) == [s[::-1] for s in values]
    assert collect(df, text.is_palindrome(v)) == [s.lower() == s.lower()[::-1] for s in values]
    assert collect(df, text.is_upper(v)) == [s.isupper() for s in values]
    assert collect(df, text.char_at(v, 2)) == [s[2] if len(s) > 2 else None for s in values]
    assert collect(df, text.find(v, "а")) == [s.index("а") if "а" in s else None for s in values]
    assert collect(df, text.replace_all(v, "a.", "-")) == [s.replace("a.", "-") for s in values]
    assert collect(df, text.count_occurrences(v, "aa")) == [s.count("aa") for s in values]


def test_text_cases(spark):
    df = one_column(spark, ["WORD", "A1", "ЯД", "12", "Ab", "", "Топот", "a ba", None], "string")
    v = F.col("v")
    assert collect(df, text.is_upper(v)) == [True, True, True, False, False, False, False, False, None]
    assert collect(df, text.is_palindrome(v)) == [False, False, False, False, False, True, True, False, None]
    assert collect(df, F.length(v))[0] == 4
    assert collect(df, text.char_at(v, 2))[0] == "R"
    assert collect(df, text.find(v, "D"))[0] == 3


def test_source_labels(spark):
    df = one_column(spark, ["lz_repl_bank_hist", "land_web_hist", "x_hist_hist", "solo", "lz_repl_bank"], "string")
    assert collect(df, source_label(F.col("v"))) == ["bank", "web", "hist", "solo", "bank"]


def test_load_days(spark):
    df = one_column(spark, [20240229, 20230229, 2024011, None, 20241301, -20240101], "long")
    days = collect(df, load_day(F.col("v")))
    assert [str(d) if d else None for d in days] == ["2024-02-29", None, None, None, None, None]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet=" +-0123456789a.", max_size=6)), min_size=1, max_size=20))
def test_parse_int_matches_python(spark, values):
    df = one_column(spark, values, "string")

    def py(s):
        if s is None:
            return None
        t = s.strip(" ")
        if not re.fullmatch(r"[+-]?[0-9]+", t):
            return None
        n = int(t)
        return n if -2**31 <= n < 2**31 else None

    assert collect(df, numeric.parse_int(F.col("v"))) == [py(s) for s in values]


def test_round_half_even_and_power(spark):
    df = one_column(spark, [2.5, 3.5, -2.5, 3.90746597, None], "double")
    assert collect(df, numeric.round_half_even(F.col("v"))) == [2, 4, -2, 4, None]
    bases = one_column(spark, [0, 1, -1, 2, 3, 15, 16, -3, None], "int")
    want = [1, 1, -1, 4, 27, 15**15, None, None, None]
    assert collect(bases, numeric.exact_power(F.col("v"), F.col("v"))) == want
    roots = one_column(spark, [15625.0, -1.0, None], "double")
    assert collect(roots, numeric.sqrt_or_null(F.col("v"))) == [125.0, None, None]


@SETTINGS
@given(st.lists(st.one_of(st.none(), qty_lists), min_size=1, max_size=12))
def test_quantity_arrays_match_python(spark, values):
    df = one_column(spark, values, "array<bigint>")
    v = F.col("v")

    def total(xs):
        return None if xs is None or any(x is None for x in xs) else sum(xs)

    def peak(xs, floor=None):
        if xs is None:
            return None
        known = [x for x in xs if x is not None]
        top = max(known) if known else None
        return top if floor is None else max([floor] + known)

    assert collect(df, arrays.total(v)) == [total(xs) for xs in values]
    assert collect(df, arrays.peak(v)) == [peak(xs) for xs in values]
    assert collect(df, arrays.peak(v, 0)) == [peak(xs, 0) for xs in values]
    assert collect(df, arrays.keep_even(v)) == [None if xs is None else [x for x in xs if x is not None and x % 2 == 0] for xs in values]
    assert collect(df, arrays.sorted_nulls_last(v)) == [
        None if xs is None else sorted(x for x in xs if x is not None) + [None] * xs.count(None) for xs in values
    ]


@SETTINGS
@given(st.lists(st.one_of(st.none(), item_lists), min_size=1, max_size=12))
def test_item_arrays_match_python(spark, values):
    df = one_column(spark, values, "array<string>")
    v = F.col("v")

    def py_insert(xs):
        ys = list(xs)
        ys.insert(3, "Вода")
        return ys

    def py_remove(xs):
        ys = list(xs)
        if "Молоко" in ys:
            ys.remove("Молоко")
        return ys

    def py_set(xs):
        ys = list(xs)
        if len(ys) > 2:
            ys[2] = "Вода"
        return ys

    def dedup(xs):
        known = sorted({x for x in xs if x is not None})
        return known + ([None] if None in xs else [])

    m = lambda f: [None if xs is None else f(xs) for xs in values]
    assert collect(df, arrays.element_at0(v, 1)) == m(lambda xs: xs[1] if len(xs) > 1 else None)
    assert collect(df, arrays.slice0(v, 1)) == m(lambda xs: xs[1:])
    assert collect(df, arrays.slice0(v, 0, 2)) == m(lambda xs: xs[0:2])
    assert collect(df, arrays.set_at(v, 2, "Вода")) == m(py_set)
    assert collect(df, arrays.insert(v, 3, "Вода")) == m(py_insert)
    assert collect(df, arrays.append(v, "Хлеб")) == m(lambda xs: xs + ["Хлеб"])
    assert collect(df, arrays.extend(v, ["Соль", "Сахар"])) == m(lambda xs: xs + ["Соль", "Сахар"])
    assert collect(df, arrays.remove_first(v, "Молоко")) == m(py_remove)
    assert collect(df, arrays.index_of(v, "Молоко")) == [
        None if xs is None or "Молоко" not in xs else xs.index("Молоко") for xs in values
    ]
    assert collect(df, arrays.distinct_sorted(v)) == m(dedup)
    assert collect(df, arrays.cleared(v)) == m(lambda xs: [])


def test_parsing_and_palindrome_edge_cases(spark):
    from loadlens.functions import numeric, text
    from loadlens.plans import quality

    # Made-up values: a trailing line break, Greek capitals, and text behind a JSON object.
    row = spark.sql("SELECT '12\\n' AS n, 'σασ' AS low, 'ΣΑΣ' AS up").select(
        numeric.parse_int(F.col("n")), text.is_palindrome(F.col("low")), text.is_palindrome(F.col("up"))).first()
    assert tuple(row) == (None, True, True)
    payloads = ['{"id":1}', ' {"id":1} ', '{"id":1} x', '{"id":1}{"id":2}', '{"id":1}, "w":2', '{"id":1}, 2', None, "[1]"]
    landed = spark.createDataFrame([("s", "t", i, 1, p) for i, p in enumerate(payloads)],
                                   "schema_name string, table_name string, rec_id long, ctl_loading long, payload string")
    assert {r.rec_id for r in quality.payload_parse(landed).where("valid").collect()} == {0, 1}
