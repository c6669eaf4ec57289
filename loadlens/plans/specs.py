"""Per-row arithmetic over PC specs, with the semantics of Python's number operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.functions import numeric as N
from loadlens.sources.tables import DataDir

# Centres subtracted before floor division, so that negatives and zero divisors occur.
SPEED_CENTRE = 3000
RAM_CENTRE = 16
# Speed units are speed divided by this step, rounded half to even.
SPEED_STEP = 400


def spec_arithmetic(pc: DataFrame) -> DataFrame:
    a, b = F.col("speed").cast("bigint"), F.col("ram").cast("bigint")
    nested = N.true_divide(a * (b + N.floor_mod(a, b)), N.true_divide(b, a))
    return pc.select(
        "code",
        (a + b).alias("a_plus_b"),
        (a - b).alias("a_minus_b"),
        (a * b).alias("a_times_b"),
        N.true_divide(a, b).alias("a_div_b"),
        (-a).alias("neg_a"),
        F.when((a != 0) & (b != 0), nested).alias("nested"),
    )


def spec_floor_div_mod(pc: DataFrame) -> DataFrame:
    a = (F.col("speed") - SPEED_CENTRE).cast("int")
    b = (F.col("ram") - RAM_CENTRE).cast("int")
    return pc.select("code", a.alias("a"), b.alias("b"), N.floor_div(a, b).alias("fdiv"), N.floor_mod(a, b).alias("fmod"))


def spec_power_root(pc: DataFrame) -> DataFrame:
    ram = F.col("ram")
    return pc.select(
        "code",
        N.exact_power(ram, ram).alias("ram_pow_ram"),
        F.pow(ram.cast("double"), F.lit(2.0)).alias("ram_sq"),
        N.sqrt_or_null(F.col("hd")).alias("hd_root"),
    )


def spec_min_max(pc: DataFrame) -> DataFrame:
    hd, price = F.col("hd"), F.col("price")
    return pc.select("code", F.greatest(hd, price).alias("hi"), F.least(hd, price).alias("lo"))


def price_round_half_even(pc: DataFrame, step: int = SPEED_STEP) -> DataFrame:
    return pc.select(
        "code",
        N.round_half_even(F.col("price")).alias("price_whole"),
        N.round_half_even(F.col("speed") / F.lit(step)).alias("speed_units"),
    )


def _job(fn):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(DataDir(spark, data_dir).pc_specs)

    run.__name__ = f"{fn.__name__}_job"
    run.__doc__ = f"{fn.__name__} over the pc_specs table of a data folder."
    return run


spec_arithmetic_job = _job(spec_arithmetic)
spec_floor_div_mod_job = _job(spec_floor_div_mod)
spec_power_root_job = _job(spec_power_root)
spec_min_max_job = _job(spec_min_max)
price_round_half_even_job = _job(price_round_half_even)


# Reference SQL (DuckDB). DuckDB's % truncates, so the floored modulo is rebuilt. ----------

SPEC_ARITHMETIC_SQL = """
WITH v AS (SELECT code, speed::BIGINT AS a, ram::BIGINT AS b FROM pc_specs),
m AS (SELECT *, CASE WHEN b <> 0 THEN ((a % b) + b) % b END AS fmod FROM v)
SELECT code, a + b AS a_plus_b, a - b AS a_minus_b, a * b AS a_times_b,
       CASE WHEN b <> 0 THEN a::DOUBLE / b END AS a_div_b, -a AS neg_a,
       CASE WHEN a <> 0 AND b <> 0 THEN (a * (b + fmod))::DOUBLE / (b::DOUBLE / a) END AS nested
FROM m
"""

SPEC_FLOOR_DIV_MOD_SQL = """
WITH v AS (SELECT code, (speed - 3000)::INTEGER AS a, (ram - 16)::INTEGER AS b FROM pc_specs),
m AS (SELECT *, CASE WHEN b <> 0 THEN ((a::BIGINT % b) + b) % b END AS fmod FROM v)
SELECT code, a, b, ((a - fmod) // b)::BIGINT AS fdiv, fmod::BIGINT AS fmod FROM m
"""

# ram ** ram fits in 64 bits only up to 15 ** 15; 16 ** 16 is already 2 ** 64.
SPEC_POWER_ROOT_SQL = """
SELECT code,
       CASE WHEN ram IS NULL THEN NULL
            WHEN ram = 0 OR ram = 1 THEN 1
            WHEN ram = -1 THEN -1
            WHEN ram < 0 OR ram >= 16 THEN NULL
            ELSE list_reduce(list_transform(range(ram), lambda i: ram::BIGINT), lambda x, y: x * y) END::BIGINT
           AS ram_pow_ram,
       pow(ram::DOUBLE, 2) AS ram_sq,
       CASE WHEN hd >= 0 THEN sqrt(hd) END AS hd_root
FROM pc_specs
"""

SPEC_MIN_MAX_SQL = "SELECT code, greatest(hd, price) AS hi, least(hd, price) AS lo FROM pc_specs"

PRICE_ROUND_HALF_EVEN_SQL = """
SELECT code, round_even(price, 0)::BIGINT AS price_whole, round_even(speed / 400.0, 0)::BIGINT AS speed_units
FROM pc_specs
"""
