"""Streaming jobs: the load audit, the daily volume, the loading periods and the purchase counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadlens.functions.loads import load_day
from loadlens.layout import AUDIT_COLUMNS, AUDIT_TYPES, FACT_SCHEMA, TABLE_KEY, audited_schemas
from loadlens.plans import audit, inventory, quality, retail
from loadlens.sources import sinks
from loadlens.sources.tables import DataDir, table_path
from loadlens.streaming.sink import SnapshotSink, run_available

KEY = list(TABLE_KEY)
AUDIT = list(AUDIT_COLUMNS)


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The table `<name>.parquet` of a folder, one file or a folder of files, read as an
    append-only stream with the table's own schema."""
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A stream takes a single file only by a pattern; this one matches the table's path alone.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def _targets(catalog_columns, registry, schemas, with_ids: bool) -> DataFrame:
    if with_ids:
        t = audit.audit_targets(catalog_columns, registry, schemas).select(*KEY, "table_id")
    else:
        t = inventory.eligible(catalog_columns, schemas).select(*KEY, "source_label")
    return t


def load_audit_stream(
    spark: SparkSession,
    landed_stream: DataFrame,
    catalog_columns: DataFrame,
    registry: DataFrame,
    fact: DataFrame,
    sink_path: str,
    checkpoint_path: str,
    schemas=None,
) -> DataFrame:
    """Counts batches of the registered eligible tables as landed rows stream in, and
    keeps the fact sink at one row per batch not in the given fact, with its latest count.
    Returns the sink's rows once all available input has been processed."""
    schemas = audited_schemas() if schemas is None else list(schemas)
    targets = _targets(catalog_columns, registry, schemas, with_ids=True)
    rows = landed_stream.where(F.col("schema_name").isin(schemas)).select(*KEY, *AUDIT).join(targets, KEY)
    counts = rows.groupBy("table_id", *KEY, *AUDIT).agg(F.count(F.lit(1)).alias("succeeded_count"))
    sink = SnapshotSink(spark, sink_path, audit.BATCH_KEY, FACT_SCHEMA)

    def handle(updates: DataFrame, epoch_id: int) -> None:
        sink.write_epoch(audit.new_batches(updates, fact), epoch_id)

    run_available(counts, handle, checkpoint_path)
    return sink.read()


BATCH_VOLUME_SCHEMA = T.StructType(
    [
        T.StructField("source_label", T.StringType()),
        T.StructField("schema_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        *[T.StructField(c, AUDIT_TYPES[c]) for c in AUDIT],
        T.StructField("rows", T.LongType()),
    ]
)


def daily_volume_stream(
    spark: SparkSession,
    landed_stream: DataFrame,
    catalog_columns: DataFrame,
    sink_path: str,
    checkpoint_path: str,
    schemas=None,
) -> DataFrame:
    """Keeps per-batch row counts of the eligible tables up to date as rows stream in; the
    daily volume per source, side and load day is rolled up from them on read, so
    distinct batch and table counts stay exact."""
    schemas = audited_schemas() if schemas is None else list(schemas)
    targets = _targets(catalog_columns, None, schemas, with_ids=False)
    rows = (
        landed_stream.where(F.col("schema_name").isin(schemas))
        .where(load_day(F.col("ctl_loading")).isNotNull())
        .select(*KEY, *AUDIT)
        .join(targets, KEY)
    )
    counts = rows.groupBy("source_label", *KEY, *AUDIT).agg(F.count(F.lit(1)).alias("rows"))
    sink = SnapshotSink(spark, sink_path, ["source_label", *KEY, *AUDIT], BATCH_VOLUME_SCHEMA)
    run_available(counts, lambda df, epoch: sink.write_epoch(df, epoch), checkpoint_path)
    return quality.daily_volume(sink.read())


BUYER_FLAGS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("has", T.BooleanType()),
        T.StructField("never", T.BooleanType()),
    ]
)


def bought_never_bought_stream(
    spark: SparkSession,
    purchases_stream: DataFrame,
    sink_path: str,
    checkpoint_path: str,
    has: str = retail.MILK,
    never: str = retail.SOUR_CREAM,
) -> DataFrame:
    """Per known customer, whether they ever bought `has` and `never`, kept as purchases
    stream in; a later `never` purchase removes the customer from the result."""
    rows = purchases_stream.where(F.col("customer_id").isNotNull() & F.col("product_name").isin(has, never))
    flags = rows.groupBy("customer_id").agg(
        F.max(F.col("product_name") == has).alias("has"), F.max(F.col("product_name") == never).alias("never")
    )
    sink = SnapshotSink(spark, sink_path, ["customer_id"], BUYER_FLAGS_SCHEMA)
    run_available(flags, lambda df, epoch: sink.write_epoch(df, epoch), checkpoint_path)
    return sink.read().where(F.col("has") & ~F.col("never")).select("customer_id")


PURCHASE_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("units", T.LongType()),
        T.StructField("purchase_rows", T.LongType()),
    ]
)


def purchase_counts_stream(spark: SparkSession, purchases_stream: DataFrame, sink_path: str, checkpoint_path: str) -> DataFrame:
    """Daily units and rows per product, kept up to date as purchases stream in."""
    rows = purchases_stream.where(F.col("purchase_ts").isNotNull() & F.col("product_name").isNotNull())
    counts = rows.groupBy(F.to_date("purchase_ts").alias("day"), "product_name").agg(
        F.sum("qty").cast("bigint").alias("units"), F.count(F.lit(1)).cast("bigint").alias("purchase_rows")
    )
    sink = SnapshotSink(spark, sink_path, ["day", "product_name"], PURCHASE_COUNTS_SCHEMA)
    run_available(counts, lambda df, epoch: sink.write_epoch(df, epoch), checkpoint_path)
    return sink.read()


PERIODS_SCHEMA = T.StructType(
    [
        T.StructField("schema_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("period_start", T.TimestampNTZType()),
        T.StructField("period_end", T.TimestampNTZType()),
        T.StructField("arrived_rows", T.LongType()),
        T.StructField("write_ids", T.ArrayType(T.LongType())),
    ]
)
PERIOD_GAP = "30 minutes"


def merge_periods(earlier: DataFrame, updates: DataFrame, keys: list[str], gap: str = PERIOD_GAP) -> DataFrame:
    """Joins periods of one table that overlap or lie at most `gap` apart into one."""
    in_order = Window.partitionBy(*keys).orderBy("period_start", "period_end")
    reached = F.max("period_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = reached.isNull() | (F.col("period_start") > reached + F.expr(f"INTERVAL {gap}"))
    numbered = earlier.unionByName(updates).withColumn("apart", apart.cast("int")).withColumn("period", F.sum("apart").over(in_order))
    return numbered.groupBy(*keys, "period").agg(
        F.min("period_start").alias("period_start"), F.max("period_end").alias("period_end"), F.sum("arrived_rows").alias("arrived_rows"),
        F.array_distinct(F.flatten(F.collect_list("write_ids"))).alias("write_ids")).drop("period")


def loading_periods_stream(spark: SparkSession, arrivals_stream: DataFrame, sink_path: str, checkpoint_path: str, gap: str = PERIOD_GAP) -> DataFrame:
    """When each table was being loaded: a period ends once no row arrives for more than `gap`.

    Rows may come in any order, however late: a micro-batch's rows extend stored periods, join two of
    them or form new ones, and only the tables that it brings are rewritten. Each period has its
    first and last arrival, its rows, repeated ones included, and its number of distinct writes.
    """
    sink = SnapshotSink(spark, sink_path, KEY, PERIODS_SCHEMA, merge=lambda old, new, keys: merge_periods(old, new, keys, gap))

    def handle(rows: DataFrame, epoch_id: int) -> None:
        # Rows of one second are one short period, which takes most of a busy table's rows off the windows.
        moments = rows.groupBy(*KEY, F.col("arrived_at").alias("period_start")).agg(
            F.count(F.lit(1)).alias("arrived_rows"), F.collect_set("write_id").alias("write_ids"))
        sink.write_epoch(moments.withColumn("period_end", F.col("period_start")), epoch_id)

    run_available(arrivals_stream.select(*KEY, F.col("arrived_at").cast("timestamp_ntz").alias("arrived_at"), "write_id"), handle, checkpoint_path, "append")
    return sink.read().select(*KEY, "period_start", "period_end", "arrived_rows", F.size("write_ids").cast("long").alias("writes"))


# Jobs over a data folder ---------------------------------------------------------------


def loading_periods_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = sinks.new_workspace(spark, "periods-stream")
    return loading_periods_stream(spark, read_stream(spark, data_dir, "landed_arrivals"), f"{ws}/sink", f"{ws}/checkpoint")


def load_audit_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    d = DataDir(spark, data_dir)
    ws = sinks.new_workspace(spark, "audit-stream")
    return load_audit_stream(
        spark, read_stream(spark, data_dir, "landed_rows"), d.catalog_columns, d.load_registry, d.load_fact,
        f"{ws}/fact_sink", f"{ws}/checkpoint",
    )


def daily_volume_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    d = DataDir(spark, data_dir)
    ws = sinks.new_workspace(spark, "volume-stream")
    return daily_volume_stream(
        spark, read_stream(spark, data_dir, "landed_rows"), d.catalog_columns, f"{ws}/sink", f"{ws}/checkpoint"
    )


def bought_never_bought_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = sinks.new_workspace(spark, "buyers-stream")
    return bought_never_bought_stream(spark, read_stream(spark, data_dir, "purchases"), f"{ws}/sink", f"{ws}/checkpoint")


def purchase_counts_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = sinks.new_workspace(spark, "purchases-stream")
    return purchase_counts_stream(spark, read_stream(spark, data_dir, "purchases"), f"{ws}/sink", f"{ws}/checkpoint")


# Reference SQL (DuckDB) -----------------------------------------------------------------

# Loading periods from all arrivals at once.
LOADING_PERIODS_SQL = """
WITH a AS (SELECT *, lag(arrived_at) OVER (PARTITION BY schema_name, table_name ORDER BY arrived_at) AS earlier FROM landed_arrivals),
p AS (SELECT *, sum(CASE WHEN earlier IS NULL OR arrived_at > earlier + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
             OVER (PARTITION BY schema_name, table_name ORDER BY arrived_at ROWS UNBOUNDED PRECEDING) AS period FROM a)
SELECT schema_name, table_name, min(arrived_at) AS period_start, max(arrived_at) AS period_end, count(*) AS arrived_rows,
       count(DISTINCT write_id) AS writes
FROM p GROUP BY schema_name, table_name, period
"""
