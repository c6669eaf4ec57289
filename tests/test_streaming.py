"""Streaming jobs end where their batch versions do, whatever the split into
micro-batches, and a restart from the checkpoint does not count anything twice."""

import os

from pyspark.sql import functions as F

from loadlens.plans import audit, quality, retail
from loadlens.sources import sinks
from loadlens.sources.tables import DataDir
from loadlens.streaming import jobs
from loadlens.streaming.sink import SnapshotSink

from .sql_compare import rows_of


def _split(df, folder, parts, prefix="part"):
    """Writes `df` as `parts` files, each its own commit, so that a stream reading one
    file per trigger sees them as separate micro-batches."""
    shuffled = df.withColumn("__p", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for p in range(parts):
        shuffled.where(F.col("__p") == p).drop("__p").coalesce(1).write.parquet(f"{folder}/{prefix}-{p}")


def _stream(spark, folder, schema):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def test_load_audit_stream_over_many_micro_batches_and_a_restart(spark, small_dir, scratch):
    d = DataDir(spark, small_dir)
    landed = d.landed_rows
    first, second = landed.randomSplit([0.5, 0.5], seed=7)
    src = f"{scratch}/landed"
    _split(first, src, 3, "a")
    ws = sinks.new_workspace(spark, "stream-test")
    args = (d.catalog_columns, d.load_registry, d.load_fact, f"{ws}/sink", f"{ws}/cp")
    jobs.load_audit_stream(spark, _stream(spark, src, landed.schema), *args)
    _split(second, src, 3, "b")
    result = jobs.load_audit_stream(spark, _stream(spark, src, landed.schema), *args)
    want = audit.load_audit(landed, d.catalog_columns, d.load_registry, d.load_fact)
    assert rows_of(result) == rows_of(want)
    assert result.count() == result.select(*audit.BATCH_KEY).distinct().count()


def test_daily_volume_stream_matches_batch(spark, small_dir, scratch):
    d = DataDir(spark, small_dir)
    src = f"{scratch}/landed"
    _split(d.landed_rows, src, 4)
    ws = sinks.new_workspace(spark, "volume-test")
    got = jobs.daily_volume_stream(spark, _stream(spark, src, d.landed_rows.schema), d.catalog_columns,
                                   f"{ws}/sink", f"{ws}/cp")
    assert rows_of(got) == rows_of(quality.daily_load_volume_by_source(d.landed_rows, d.catalog_columns))
    versions = [p for p in os.listdir(f"{ws}/sink".replace("file:", "")) if p.startswith("v=")]
    assert 1 <= len(versions) <= 2


def test_late_sour_cream_removes_a_customer(spark, scratch):
    # Made-up receipts: customer 7 buys milk first and sour cream in a later file.
    schema = "receipt_id bigint, customer_id bigint, product_name string, qty int, purchase_ts timestamp_ntz"
    early = spark.createDataFrame([(1, 7, "Молоко", 1, None), (2, 8, "Молоко", 1, None), (3, None, "Сметана", 1, None)], schema)
    late = spark.createDataFrame([(4, 7, "Сметана", 1, None)], schema)
    src = f"{scratch}/purchases"
    early.coalesce(1).write.parquet(f"{src}/a")
    ws = sinks.new_workspace(spark, "buyers-test")
    run = lambda: jobs.bought_never_bought_stream(spark, _stream(spark, src, early.schema), f"{ws}/sink", f"{ws}/cp")
    assert sorted(r.customer_id for r in run().collect()) == [7, 8]
    late.coalesce(1).write.parquet(f"{src}/b")
    assert sorted(r.customer_id for r in run().collect()) == [8]


def test_purchase_counts_stream_matches_batch(spark, small_dir, scratch):
    d = DataDir(spark, small_dir)
    src = f"{scratch}/purchases"
    _split(d.purchases, src, 3)
    ws = sinks.new_workspace(spark, "counts-test")
    got = jobs.purchase_counts_stream(spark, _stream(spark, src, d.purchases.schema), f"{ws}/sink", f"{ws}/cp")
    want = (d.purchases.where(F.col("purchase_ts").isNotNull() & F.col("product_name").isNotNull())
            .groupBy(F.to_date("purchase_ts").alias("day"), "product_name")
            .agg(F.sum("qty").cast("bigint").alias("units"), F.count(F.lit(1)).alias("purchase_rows")))
    assert rows_of(got) == rows_of(want)
    assert os.path.isdir(f"{ws}/cp".replace("file:", ""))


def test_buyer_stream_equals_batch_known(spark, small_dir, scratch):
    d = DataDir(spark, small_dir)
    src = f"{scratch}/purchases"
    _split(d.purchases, src, 3)
    ws = sinks.new_workspace(spark, "known-test")
    got = jobs.bought_never_bought_stream(spark, _stream(spark, src, d.purchases.schema), f"{ws}/sink", f"{ws}/cp")
    assert rows_of(got) == rows_of(retail.bought_never_bought_known(d.purchases))


def test_streams_read_one_file_or_a_folder_and_no_similar_name(spark, small_dir, scratch):
    d = DataDir(spark, small_dir)
    d.purchases.repartition(3).write.parquet(f"{scratch}/purchases.parquet")
    d.purchases.write.parquet(f"{scratch}/purchases_dedup.parquet")
    want = rows_of(jobs.purchase_counts_stream_job(spark, small_dir))
    assert want and rows_of(jobs.purchase_counts_stream_job(spark, scratch)) == want


def test_loading_periods_merge_late_rows_in_any_split_and_after_a_restart(spark, scratch):
    # Made-up arrivals: gaps of exactly 30 minutes stay in one period, one second more ends it.
    times = [("a", "2026-01-01 10:00:00", 1), ("a", "2026-01-01 10:30:00", 1), ("a", "2026-01-01 11:00:01", 2), ("a", "2026-01-01 10:30:00", 3),
             ("a", "2026-01-01 12:30:00", 2), ("a", "2026-01-01 13:20:00", 4), ("b", "2026-01-01 10:10:00", 5), ("b", "2026-01-01 10:10:00", 5)]
    rows = spark.createDataFrame([("s", *t) for t in times], "schema_name string, table_name string, arrived_at string, write_id long")
    rows = rows.withColumn("arrived_at", F.col("arrived_at").cast("timestamp_ntz"))
    late = spark.createDataFrame([("s", "a", "2026-01-01 12:55:00", 9)], "schema_name string, table_name string, arrived_at string, write_id long")
    late = late.withColumn("arrived_at", F.col("arrived_at").cast("timestamp_ntz"))
    src, ws = f"{scratch}/arrivals", sinks.new_workspace(spark, "periods-test")

    def run():
        found = jobs.loading_periods_stream(spark, _stream(spark, src, rows.schema), f"{ws}/sink", f"{ws}/cp").collect()
        return sorted((r.table_name, str(r.period_start)[11:], str(r.period_end)[11:], r.arrived_rows, r.writes) for r in found)

    _split(rows, src, 5, "a")
    first = [("a", "10:00:00", "10:30:00", 3, 2), ("a", "11:00:01", "11:00:01", 1, 1), ("a", "12:30:00", "12:30:00", 1, 1), ("a", "13:20:00", "13:20:00", 1, 1),
             ("b", "10:10:00", "10:10:00", 2, 1)]
    assert run() == first and run() == first
    late.coalesce(1).write.parquet(f"{src}/late")
    assert run() == [*first[:2], ("a", "12:30:00", "13:20:00", 3, 3), first[-1]]


def test_a_small_update_rewrites_a_small_part(spark):
    schema = "id long, value long"
    ws = sinks.new_workspace(spark, "part-test")
    sink = SnapshotSink(spark, f"{ws}/sink", ["id"], spark.createDataFrame([], schema).schema, parts=8)
    sink.write_epoch(spark.range(1000).selectExpr("id", "0L AS value"), 0)
    for epoch in range(1, 5):
        sink.write_epoch(spark.createDataFrame([(5, epoch), (None, epoch)], schema), epoch)
    assert sink.read().where("value > 0").count() == 2 and sink.read().count() == 1001
    sink.write_epoch(spark.createDataFrame([(5, 3)], schema), 4)
    assert sorted((r.id or 0, r.value) for r in sink.read().where("value > 0").collect()) == [(0, 3), (5, 3)]
    folders = {f.rsplit("/", 2)[0].rsplit("/", 1)[1] for f in sink.read().inputFiles()}
    assert "0" in folders and len(folders) == 3
