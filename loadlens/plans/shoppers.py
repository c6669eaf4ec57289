"""Per-shopper column jobs: parsing typed-in ages, banding them, and the name operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.functions import text
from loadlens.functions.numeric import parse_int
from loadlens.sources.tables import DataDir

# Age bands as (low, high, label), both bounds exclusive, tried in order; ages outside
# every band, gaps included, get AGE_DEFAULT.
AGE_BANDS = (
    (0, 10, "childhood"),
    (11, 19, "teenage"),
    (20, 35, "best_age"),
    (36, 50, "family"),
    (51, 70, "chilling"),
)
AGE_DEFAULT = "retirement"
# Substring replaced in first names and its replacement (Cyrillic "ва" to Latin "wa").
REPLACE_OLD = "ва"
REPLACE_NEW = "wa"
# Letter looked up in last names: Cyrillic small a (U+0430).
LOCATE_LETTER = "а"


def band(age, bands=AGE_BANDS, default=AGE_DEFAULT):
    """The label of the first band strictly containing `age`; NULL age gives NULL."""
    expr = None
    for lo, hi, label in bands:
        cond = (age > lo) & (age < hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(age.isNotNull(), expr.otherwise(F.lit(default)))


def age_parse(shoppers: DataFrame) -> DataFrame:
    return shoppers.select("customer_id", "age_text", parse_int(F.col("age_text"), "int").alias("age"))


def age_band(shoppers: DataFrame, bands=AGE_BANDS, default=AGE_DEFAULT) -> DataFrame:
    parsed = age_parse(shoppers)
    return parsed.select("customer_id", "age", band(F.col("age"), bands, default).alias("band"))


def full_name(shoppers: DataFrame) -> DataFrame:
    first, last, city = F.col("first_name"), F.col("last_name"), F.col("city")
    return shoppers.select(
        "customer_id",
        text.concat_strict(first, " ", last).alias("full_name"),
        text.concat_strict(first, "_", last, "_", city).alias("display_key"),
    )


def name_case(shoppers: DataFrame) -> DataFrame:
    first = F.col("first_name")
    return shoppers.select(
        "customer_id",
        F.lower(first).alias("lower_name"),
        F.upper(first).alias("upper_name"),
        text.is_upper(first).alias("is_upper"),
    )


def name_locate(shoppers: DataFrame, letter: str = LOCATE_LETTER) -> DataFrame:
    last = F.col("last_name")
    return shoppers.select(
        "customer_id",
        F.length(last).cast("int").alias("name_length"),
        text.char_at(last, 2).alias("third_char"),
        text.find(last, letter).alias("pos_a"),
    )


def name_replace(shoppers: DataFrame, old: str = REPLACE_OLD, new: str = REPLACE_NEW) -> DataFrame:
    first = F.col("first_name")
    return shoppers.select(
        "customer_id",
        text.replace_all(first, old, new).alias("new_first_name"),
        text.count_occurrences(first, old).alias("replaced"),
    )


def customer_id_reverse(shoppers: DataFrame) -> DataFrame:
    """The id's text reversed (1200 gives '0021', -12 gives '21-') and the reversed digits
    as a signed number (21 and -21), NULL when that does not fit in 64 bits."""
    t = F.col("customer_id").cast("string")
    digits = F.regexp_replace(t, "^-", "")
    sign = F.when(t.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    return shoppers.select(
        "customer_id",
        F.reverse(t).alias("reversed_text"),
        F.concat(sign, F.reverse(digits)).try_cast("bigint").alias("reversed_value"),
    )


def palindrome_last_names(shoppers: DataFrame) -> DataFrame:
    last = F.col("last_name")
    return shoppers.where(last.isNotNull() & text.is_palindrome(last)).select("customer_id", "last_name")


def pack_shopper_profile(shoppers: DataFrame) -> DataFrame:
    """Flat shopper columns packed into a list, a map, a struct, bytes and a set."""
    names = F.array(F.col("first_name"), F.col("last_name"))
    return shoppers.select(
        "customer_id",
        names.alias("names"),
        F.create_map(F.lit("city"), F.col("city"), F.lit("age_text"), F.col("age_text")).alias("tags"),
        F.struct("customer_id", "first_name", "last_name", "signup_ts").alias("person"),
        F.encode(F.col("last_name"), "UTF-8").alias("name_bytes"),
        F.array_sort(F.array_distinct(F.array_compact(names))).alias("name_set"),
    )


def _job(fn):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(DataDir(spark, data_dir).shoppers)

    run.__name__ = f"{fn.__name__}_job"
    run.__doc__ = f"{fn.__name__} over the shoppers table of a data folder."
    return run


age_parse_job = _job(age_parse)
age_band_job = _job(age_band)
full_name_job = _job(full_name)
name_case_job = _job(name_case)
name_locate_job = _job(name_locate)
name_replace_job = _job(name_replace)
customer_id_reverse_job = _job(customer_id_reverse)
palindrome_last_names_job = _job(palindrome_last_names)
pack_shopper_profile_job = _job(pack_shopper_profile)


# Reference SQL (DuckDB) -----------------------------------------------------------------

_AGE_SQL = "CASE WHEN regexp_full_match(trim(age_text, ' '), '[+-]?[0-9]+') THEN try_cast(trim(age_text, ' ') AS INTEGER) END"

AGE_PARSE_SQL = f"SELECT customer_id, age_text, {_AGE_SQL} AS age FROM shoppers"

AGE_BAND_SQL = f"""
SELECT customer_id, age,
       CASE WHEN age IS NULL THEN NULL
            WHEN age > 0 AND age < 10 THEN 'childhood'
            WHEN age > 11 AND age < 19 THEN 'teenage'
            WHEN age > 20 AND age < 35 THEN 'best_age'
            WHEN age > 36 AND age < 50 THEN 'family'
            WHEN age > 51 AND age < 70 THEN 'chilling'
            ELSE 'retirement' END AS band
FROM (SELECT customer_id, {_AGE_SQL} AS age FROM shoppers)
"""

FULL_NAME_SQL = """
SELECT customer_id, first_name || ' ' || last_name AS full_name,
       first_name || '_' || last_name || '_' || city AS display_key
FROM shoppers
"""

NAME_CASE_SQL = r"""
SELECT customer_id, lower(first_name) AS lower_name, upper(first_name) AS upper_name,
       regexp_matches(first_name, '[\p{Lu}\p{Lt}]') AND NOT regexp_matches(first_name, '\p{Ll}') AS is_upper
FROM shoppers
"""

NAME_LOCATE_SQL = """
SELECT customer_id, length(last_name)::INTEGER AS name_length,
       CASE WHEN length(last_name) > 2 THEN substring(last_name, 3, 1) END AS third_char,
       (nullif(strpos(last_name, 'а'), 0) - 1)::INTEGER AS pos_a
FROM shoppers
"""

NAME_REPLACE_SQL = """
SELECT customer_id, replace(first_name, 'ва', 'wa') AS new_first_name,
       ((length(first_name) - length(replace(first_name, 'ва', ''))) // 2)::INTEGER AS replaced
FROM shoppers
"""

CUSTOMER_ID_REVERSE_SQL = """
SELECT customer_id, reverse(customer_id::VARCHAR) AS reversed_text,
       try_cast((CASE WHEN customer_id < 0 THEN '-' ELSE '' END) || reverse(ltrim(customer_id::VARCHAR, '-')) AS BIGINT)
           AS reversed_value
FROM shoppers
"""

PALINDROME_LAST_NAMES_SQL = """
SELECT customer_id, last_name FROM shoppers
WHERE last_name IS NOT NULL AND lower(last_name) = array_to_string(list_reverse(string_split(lower(last_name), '')), '')
"""
