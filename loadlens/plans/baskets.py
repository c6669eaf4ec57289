"""What customers planned, bought and never bought, over product names in any spelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadlens.operators.asof import next_event
from loadlens.plans.retail import norm_sql, with_norm
from loadlens.sources import sinks
from loadlens.sources.tables import DataDir

# Entries of a customer sketch, as a power of two: a standard error of 0.8% of the larger product's customers.
SKETCH_SIZE = 14
SKETCH_SCHEMA = "product string, buyers binary"
# The data-folder job takes purchases from this time on as a second instalment.
SECOND_INSTALMENT = "2026-01-01"


def planned_items_bought(lists: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per shopping list and distinct planned item, when its customer first bought the item
    before writing the next list; NULL if they didn't. Returns are no purchases."""
    periods = lists.select("customer_id", "created_ts").distinct().withColumn(
        "next_ts", F.lead("created_ts").over(Window.partitionBy("customer_id").orderBy("created_ts"))
    )
    planned = with_norm(lists.select("list_id", "customer_id", "created_ts", F.explode("items").alias("product_name")))
    items = planned.select("list_id", "customer_id", "created_ts", F.col("norm_name").alias("item")).distinct()
    bought = with_norm(purchases.where("customer_id IS NOT NULL AND qty > 0")).select(
        "customer_id", F.col("norm_name").alias("item"), "purchase_ts"
    )
    found = next_event(items, bought, ["customer_id", "item"], "created_ts", "purchase_ts", "bought_ts")
    in_time = F.col("next_ts").isNull() | (F.col("bought_ts") < F.col("next_ts"))
    return found.join(periods, ["customer_id", "created_ts"]).select(
        "list_id", "item", F.when(in_time, F.col("bought_ts")).alias("first_bought")
    )


def add_buyers(purchases: DataFrame, sketches_path: str) -> None:
    """Takes an instalment of purchases into the stored customer sketches, one row per product.

    Earlier purchases are not read again. Taking the same purchases twice changes no estimate,
    so an instalment that stopped halfway can simply be repeated.
    """
    known = with_norm(purchases.where("customer_id IS NOT NULL"))
    sketches = known.groupBy(F.col("norm_name").alias("product")).agg(
        F.theta_sketch_agg("customer_id", F.lit(SKETCH_SIZE)).alias("buyers")
    )
    sinks.append(sketches, sketches_path)


def cross_sell_matrix(spark: SparkSession, sketches_path: str) -> DataFrame:
    """For every ordered pair of different products, about how many customers bought the first
    and never the second, from the stored sketches.

    Every pair is a row of the result, so the products are paired with each other; only the
    sketches of one row per product take part, spread over the tasks.
    """
    stored = sinks.read_sink(spark, sketches_path, SKETCH_SCHEMA)
    products = stored.groupBy("product").agg(F.theta_union_agg("buyers", F.lit(SKETCH_SIZE)).alias("buyers"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    first = products.select(F.col("product").alias("bought"), F.col("buyers").alias("have")).repartition(tasks, "bought")
    second = products.select(F.col("product").alias("never_bought"), F.col("buyers").alias("exclude"))
    only_first = F.theta_sketch_estimate(F.theta_difference("have", "exclude"))
    return first.join(second, F.col("bought") != F.col("never_bought")).select(
        "bought", "never_bought", only_first.cast("double").alias("customers")
    )


# Jobs over a data folder ---------------------------------------------------------------


def planned_items_bought_job(spark: SparkSession, data_dir: str) -> DataFrame:
    d = DataDir(spark, data_dir)
    return planned_items_bought(d.shopping_lists, d.purchases)


def cross_sell_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketches of a folder's purchases, taken in two instalments."""
    purchases = DataDir(spark, data_dir).purchases
    path = f"{sinks.new_workspace(spark, 'cross-sell')}/sketches"
    later = F.col("purchase_ts") >= F.lit(SECOND_INSTALMENT).cast("timestamp_ntz")
    add_buyers(purchases.where(~later), path)
    add_buyers(purchases.where(later), path)
    return cross_sell_matrix(spark, path)


# Reference SQL (DuckDB) -----------------------------------------------------------------

# The earliest purchase of each planned item within its list's period.
PLANNED_ITEMS_BOUGHT_SQL = f"""
WITH periods AS (
    SELECT customer_id, created_ts, lead(created_ts) OVER (PARTITION BY customer_id ORDER BY created_ts) AS next_ts
    FROM (SELECT DISTINCT customer_id, created_ts FROM shopping_lists)),
planned AS (
    SELECT DISTINCT list_id, customer_id, created_ts, {norm_sql("name")} AS item
    FROM (SELECT list_id, customer_id, created_ts, unnest(items) AS name FROM shopping_lists) WHERE name IS NOT NULL),
bought AS (SELECT customer_id, purchase_ts, {norm_sql("product_name")} AS item FROM purchases WHERE qty > 0)
SELECT list_id, planned.item, min(purchase_ts) AS first_bought
FROM planned JOIN periods USING (customer_id, created_ts)
LEFT JOIN bought b ON b.customer_id = planned.customer_id AND b.item = planned.item
                  AND purchase_ts >= created_ts AND (next_ts IS NULL OR purchase_ts < next_ts)
GROUP BY list_id, planned.item
"""

# Exact numbers of customers, with those of both products; the estimates may differ by their error.
EXACT_CROSS_SELL_SQL = f"""
WITH b AS (SELECT DISTINCT customer_id, {norm_sql("product_name")} AS p FROM purchases WHERE customer_id IS NOT NULL),
n AS (SELECT p, count(*) AS buyers FROM b GROUP BY p),
shared AS (SELECT x.p AS p, y.p AS q, count(*) AS both_bought FROM b x JOIN b y USING (customer_id) GROUP BY ALL)
SELECT x.p AS bought, y.p AS never_bought, x.buyers - coalesce(both_bought, 0) AS customers, greatest(x.buyers, y.buyers) AS larger
FROM n x JOIN n y ON x.p <> y.p LEFT JOIN shared s ON s.p = x.p AND s.q = y.p
"""
