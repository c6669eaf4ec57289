"""The computer-catalogue and grocery questions.

"Best among the lowest": the makers of the PCs with the least RAM and, among those, the
top speed. "Bought X but never Y": customers with a purchase of one product and none of
another, in the original NOT IN form and in null-free and spelling-tolerant forms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.functions.text import nfc, squash_space
from loadlens.operators.aggregates import row_copies, top_k_per_group
from loadlens.operators.joins import null_aware_not_in
from loadlens.operators.skyline import skyline
from loadlens.plans import shoppers as shopper_plans
from loadlens.sources import sinks
from loadlens.sources.tables import DataDir

# Product names of the grocery question, exactly as stored: milk and sour cream.
MILK = "Молоко"
SOUR_CREAM = "Сметана"
# The same two products after name normalization.
MILK_NORM = "молоко"
SOUR_CREAM_NORM = "сметана"
PRINTER = "Printer"
PC = "PC"
TOP_PRODUCTS = 5


def best_configurations(pc: DataFrame, ram: str = "ram", speed: str = "speed") -> DataFrame:
    """PC rows with the least RAM and, among those, the top speed; all ties kept.

    Both thresholds are scalar subqueries that Spark runs once each; the rows are then a
    plain filter, so no single task ever ranks the whole table.
    """
    low = pc.select(F.min(ram)).scalar()
    high = pc.where(F.col(ram) == low).select(F.max(speed)).scalar()
    return pc.where((F.col(ram) == low) & (F.col(speed) == high))


def best_among_lowest(pc: DataFrame, product: DataFrame) -> DataFrame:
    """One maker row per matching configuration and catalogue row, repeats kept."""
    return best_configurations(pc).join(product, "model").select("maker")


def best_among_lowest_in_category(pc: DataFrame, product: DataFrame, category: str = PRINTER) -> DataFrame:
    """Makers of a best configuration that also make a product of `category`; one row each."""
    makers = best_among_lowest(pc, product).distinct()
    in_category = product.where(F.col("type") == category).select("maker")
    return makers.join(in_category, "maker", "left_semi")


def pc_specs_problems(pc: DataFrame, product: DataFrame) -> DataFrame:
    """Groups of identical PC rows with the problems found in them, in a fixed order:
    unknown_model, not_pc, null_speed, null_ram, null_price, repeated."""
    cols = ["code", "model", "speed", "ram", "hd", "price"]
    groups = row_copies(pc, cols)
    models = product.groupBy("model").agg(F.coalesce(F.bool_or(F.col("type") == PC), F.lit(False)).alias("__pc"))
    g = groups.join(models, "model", "left")
    problems = F.array_compact(
        F.array(
            F.when(F.col("__pc").isNull(), F.lit("unknown_model")),
            F.when(F.col("__pc") == F.lit(False), F.lit("not_pc")),
            F.when(F.col("speed").isNull(), F.lit("null_speed")),
            F.when(F.col("ram").isNull(), F.lit("null_ram")),
            F.when(F.col("price").isNull(), F.lit("null_price")),
            F.when(F.col("copies") > 1, F.lit("repeated")),
        )
    )
    out = g.select(*cols, problems.alias("problems"), F.col("copies").cast("bigint"))
    return out.where(F.size("problems") > 0)


def unbeaten_pcs(pc: DataFrame, product: DataFrame) -> DataFrame:
    """PC configurations that no other one beats on speed, RAM, disk and price together, with
    their makers (NULL for unknown models). Equal configurations stay together; rows that lack one
    of the four numbers take no part."""
    numbers = ["speed", "ram", "hd", "price"]
    known = pc.dropna(subset=numbers)  # drops NaN too
    best = skyline(known, ["speed", "ram", "hd"], "price")
    rows = known.join(best, numbers, "left_semi").select("code", "model", *numbers).distinct()
    return rows.join(product.select("model", "maker"), "model", "left").select("code", "maker", "model", *numbers)


def bought_never_bought(purchases: DataFrame, has: str = MILK, never: str = SOUR_CREAM) -> DataFrame:
    """Distinct customers who bought `has` and are NOT IN the buyers of `never`, with SQL's
    NULL semantics: a NULL buyer of `never` empties the result, and a NULL buyer of `has`
    stays only when nobody bought `never`."""
    m = purchases.where(F.col("product_name") == has).select("customer_id").distinct()
    s = purchases.where(F.col("product_name") == never).select("customer_id").distinct()
    return null_aware_not_in(m, s, "customer_id")


def _known_flags(rows: DataFrame, name_col: str, has: str, never: str) -> DataFrame:
    flags = rows.where(F.col(name_col).isin(has, never)).groupBy("customer_id").agg(
        F.bool_or(F.col(name_col) == has).alias("__has"), F.bool_or(F.col(name_col) == never).alias("__never")
    )
    return flags.where(F.col("__has") & ~F.col("__never")).select("customer_id")


def bought_never_bought_known(purchases: DataFrame, has: str = MILK, never: str = SOUR_CREAM) -> DataFrame:
    """Distinct known customers with a purchase of `has` and none of `never`."""
    known = purchases.where(F.col("customer_id").isNotNull())
    return _known_flags(known, "product_name", has, never)


def normalized_names(purchases: DataFrame) -> DataFrame:
    """(product_name, norm_name) for every distinct raw name: NFC, white space trimmed and
    squeezed, lower case. Only the distinct names pass through Python."""
    names = purchases.select("product_name").where(F.col("product_name").isNotNull()).distinct()
    return names.select("product_name", squash_space(nfc(F.col("product_name"))).alias("norm_name"))


def with_norm(purchases: DataFrame) -> DataFrame:
    return purchases.join(normalized_names(purchases), "product_name")


def bought_never_bought_normalized(purchases: DataFrame, has: str = MILK_NORM, never: str = SOUR_CREAM_NORM) -> DataFrame:
    """Known customers who bought `has` under any spelling and `never` under none."""
    known = purchases.where(F.col("customer_id").isNotNull())
    return _known_flags(with_norm(known), "norm_name", has, never)


def bought_never_bought_by_age_band(purchases: DataFrame, shoppers: DataFrame) -> DataFrame:
    """How the known milk-but-never-sour-cream customers spread over the age bands."""
    customers = bought_never_bought_known(purchases)
    bands = shopper_plans.age_band(shoppers).select("customer_id", "band")
    return customers.join(bands, "customer_id", "left").groupBy("band").agg(
        F.countDistinct("customer_id").cast("bigint").alias("customers")
    )


def product_name_variants(purchases: DataFrame) -> DataFrame:
    """Per normalized name: raw spellings, purchase rows, distinct buyers and the commonest
    spelling (ties to the smallest by code point)."""
    per_buyer = purchases.where(F.col("product_name").isNotNull()).groupBy("product_name", "customer_id").agg(
        F.count(F.lit(1)).alias("__rows")
    )
    normed = per_buyer.join(normalized_names(purchases), "product_name")
    per_raw = normed.groupBy("norm_name", "product_name").agg(F.sum("__rows").alias("__rows"))
    raw_stats = per_raw.groupBy("norm_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("variants"),
        F.sum("__rows").cast("bigint").alias("purchase_rows"),
        F.min(F.struct((-F.col("__rows")).alias("r"), F.col("product_name").alias("n"))).alias("__best"),
    )
    buyers = normed.groupBy("norm_name").agg(F.countDistinct("customer_id").cast("bigint").alias("buyers"))
    return raw_stats.join(buyers, "norm_name").select(
        "norm_name", "variants", "purchase_rows", "buyers", F.col("__best.n").alias("most_common")
    )


PURCHASE_COLUMNS = ["receipt_id", "customer_id", "product_name", "qty", "purchase_ts"]


def purchases_dedup(purchases: DataFrame) -> DataFrame:
    """One row per distinct purchase row with its number of copies."""
    return row_copies(purchases, PURCHASE_COLUMNS).withColumn("copies", F.col("copies").cast("bigint"))


# Relative standard deviation of the buyer-count sketch; 1% keeps estimates inside 5%.
APPROX_RSD = 0.01


def approx_buyers_per_product(purchases: DataFrame) -> DataFrame:
    """Estimated distinct buyers and exact rows per raw product name."""
    return purchases.where(F.col("product_name").isNotNull()).groupBy("product_name").agg(
        F.approx_count_distinct("customer_id", APPROX_RSD).cast("double").alias("approx_buyers"),
        F.count(F.lit(1)).cast("bigint").alias("purchase_rows"),
    )


def top_products_per_month(purchases: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """The `k` products with most units per calendar month, ties by name."""
    month = F.trunc(F.to_date("purchase_ts"), "month")
    units = (
        purchases.where(F.col("purchase_ts").isNotNull() & F.col("product_name").isNotNull())
        .groupBy(month.alias("month"), "product_name")
        .agg(F.sum("qty").cast("bigint").alias("units"))
    )
    order = [F.col("units").desc_nulls_last(), F.col("product_name").asc()]
    top = top_k_per_group(units, ["month"], order, k, "product_rank", ["product_name"])
    return top.select("month", F.col("product_rank").cast("int"), "product_name", "units")


# Jobs over a data folder ---------------------------------------------------------------


def best_among_lowest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    d = DataDir(spark, data_dir)
    return best_among_lowest(d.pc_specs, d.product_catalog)


def best_among_lowest_in_category_job(spark, data_dir):
    d = DataDir(spark, data_dir)
    return best_among_lowest_in_category(d.pc_specs, d.product_catalog)


def unbeaten_pcs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    d = DataDir(spark, data_dir)
    return unbeaten_pcs(d.pc_specs, d.product_catalog)


def pc_specs_validation_job(spark, data_dir):
    d = DataDir(spark, data_dir)
    ws = sinks.new_workspace(spark, "pc-specs")
    pc_specs_problems(d.pc_specs, d.product_catalog).write.parquet(f"{ws}/quarantine")
    return spark.read.parquet(f"{ws}/quarantine")


def bought_never_bought_job(spark, data_dir):
    return bought_never_bought(DataDir(spark, data_dir).purchases)


def bought_never_bought_known_job(spark, data_dir):
    return bought_never_bought_known(DataDir(spark, data_dir).purchases)


def bought_never_bought_normalized_job(spark, data_dir):
    return bought_never_bought_normalized(DataDir(spark, data_dir).purchases)


def bought_never_bought_by_age_band_job(spark, data_dir):
    d = DataDir(spark, data_dir)
    return bought_never_bought_by_age_band(d.purchases, d.shoppers)


def product_name_variants_job(spark, data_dir):
    return product_name_variants(DataDir(spark, data_dir).purchases)


def purchases_dedup_job(spark, data_dir):
    ws = sinks.new_workspace(spark, "purchases")
    purchases_dedup(DataDir(spark, data_dir).purchases).write.parquet(f"{ws}/purchases_dedup")
    return spark.read.parquet(f"{ws}/purchases_dedup")


def approx_buyers_per_product_job(spark, data_dir):
    return approx_buyers_per_product(DataDir(spark, data_dir).purchases)


def top_products_per_month_job(spark, data_dir):
    return top_products_per_month(DataDir(spark, data_dir).purchases)


# Reference SQL (DuckDB) -----------------------------------------------------------------

PC_SPECS_VALIDATION_SQL = """
WITH g AS (SELECT code, model, speed, ram, hd, price, count(*)::BIGINT AS copies FROM pc_specs GROUP BY ALL),
m AS (SELECT model, bool_or(type = 'PC') AS is_pc FROM product_catalog GROUP BY model),
p AS (
    SELECT g.*, list_concat(
        CASE WHEN m.is_pc IS NULL THEN ['unknown_model'] ELSE []::VARCHAR[] END,
        CASE WHEN m.is_pc = false THEN ['not_pc'] ELSE []::VARCHAR[] END,
        CASE WHEN g.speed IS NULL THEN ['null_speed'] ELSE []::VARCHAR[] END,
        CASE WHEN g.ram IS NULL THEN ['null_ram'] ELSE []::VARCHAR[] END,
        CASE WHEN g.price IS NULL THEN ['null_price'] ELSE []::VARCHAR[] END,
        CASE WHEN g.copies > 1 THEN ['repeated'] ELSE []::VARCHAR[] END) AS problems
    FROM g LEFT JOIN m ON g.model = m.model)
SELECT code, model, speed, ram, hd, price, problems, copies FROM p WHERE len(problems) > 0
"""

BOUGHT_NEVER_BOUGHT_KNOWN_SQL = """
SELECT customer_id FROM purchases WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING bool_or(product_name = 'Молоко') AND NOT coalesce(bool_or(product_name = 'Сметана'), false)
"""

# Unicode white space as the JVM's Unicode-aware \s matches it.
_WHITE_SPACE = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def norm_sql(name: str) -> str:
    """A name without differences in Unicode form, white space and case."""
    trimmed = f"regexp_replace(nfc_normalize({name}), '^{_WHITE_SPACE}+|{_WHITE_SPACE}+$', '', 'g')"
    return f"lower(regexp_replace({trimmed}, '{_WHITE_SPACE}+', ' ', 'g'))"


_NORM_SQL = norm_sql("product_name")

BOUGHT_NEVER_BOUGHT_NORMALIZED_SQL = f"""
SELECT customer_id FROM (SELECT customer_id, {_NORM_SQL} AS n FROM purchases
                         WHERE customer_id IS NOT NULL AND product_name IS NOT NULL)
GROUP BY customer_id
HAVING bool_or(n = 'молоко') AND NOT bool_or(n = 'сметана')
"""

PRODUCT_NAME_VARIANTS_SQL = f"""
WITH r AS (SELECT {_NORM_SQL} AS norm_name, product_name, customer_id FROM purchases WHERE product_name IS NOT NULL),
raw AS (SELECT norm_name, product_name, count(*) AS n FROM r GROUP BY ALL)
SELECT raw.norm_name, count(*)::BIGINT AS variants, sum(n)::BIGINT AS purchase_rows,
       (SELECT count(DISTINCT customer_id) FROM r WHERE r.norm_name = raw.norm_name)::BIGINT AS buyers,
       first(product_name ORDER BY n DESC, product_name) AS most_common
FROM raw GROUP BY raw.norm_name
"""

PURCHASES_DEDUP_SQL = """
SELECT receipt_id, customer_id, product_name, qty, purchase_ts, count(*)::BIGINT AS copies FROM purchases GROUP BY ALL
"""

TOP_PRODUCTS_PER_MONTH_SQL = """
SELECT month, product_rank, product_name, units FROM (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY units DESC NULLS LAST, product_name)::INTEGER AS product_rank
    FROM (SELECT date_trunc('month', purchase_ts)::DATE AS month, product_name, sum(qty)::BIGINT AS units
          FROM purchases WHERE purchase_ts IS NOT NULL AND product_name IS NOT NULL GROUP BY ALL))
WHERE product_rank <= 5
"""

PURCHASE_COUNTS_STREAM_SQL = """
SELECT purchase_ts::DATE AS day, product_name, sum(qty)::BIGINT AS units, count(*)::BIGINT AS purchase_rows
FROM purchases WHERE purchase_ts IS NOT NULL AND product_name IS NOT NULL GROUP BY ALL
"""

BOUGHT_NEVER_BOUGHT_BY_AGE_BAND_SQL = f"""
WITH c AS ({BOUGHT_NEVER_BOUGHT_KNOWN_SQL}), b AS ({shopper_plans.AGE_BAND_SQL})
SELECT b.band, count(DISTINCT c.customer_id)::BIGINT AS customers
FROM c LEFT JOIN b ON c.customer_id = b.customer_id GROUP BY b.band
"""

# Configurations without a better one, each code once.
UNBEATEN_PCS_SQL = """
WITH known AS (
    SELECT DISTINCT code, model, speed, ram, hd, price FROM pc_specs
    WHERE speed IS NOT NULL AND ram IS NOT NULL AND NOT isnan(hd) AND NOT isnan(price)),
specs AS (SELECT DISTINCT speed, ram, hd, price FROM known)
SELECT k.code, c.maker, k.model, k.speed, k.ram, k.hd, k.price
FROM known k LEFT JOIN product_catalog c USING (model)
WHERE NOT EXISTS (
    SELECT 1 FROM specs o
    WHERE o.speed >= k.speed AND o.ram >= k.ram AND o.hd >= k.hd AND o.price <= k.price
      AND (o.speed, o.ram, o.hd, o.price) <> (k.speed, k.ram, k.hd, k.price))
"""
