"""Sketch-based reports stay within their error bounds against exact counts."""

from pyspark.sql import functions as F

from loadlens.plans import quality, retail
from loadlens.sources.tables import DataDir


def test_distinct_records_within_five_percent(spark, data_root):
    d = DataDir(spark, str(data_root / "sf0.01"))
    approx = quality.approx_distinct_records_per_table(d.landed_rows)
    exact = d.landed_rows.groupBy("schema_name", "table_name").agg(
        F.countDistinct("rec_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    joined = approx.join(exact, ["schema_name", "table_name"]).collect()
    assert len(joined) == approx.count() == exact.count()
    for r in joined:
        assert r.landed == r.n
        assert abs(r.approx_records - r.exact) <= 0.05 * r.exact


def test_buyers_within_five_percent(spark, data_root):
    d = DataDir(spark, str(data_root / "sf0.01"))
    approx = retail.approx_buyers_per_product(d.purchases)
    exact = d.purchases.where("product_name IS NOT NULL").groupBy("product_name").agg(
        F.countDistinct("customer_id").alias("exact"))
    for r in approx.join(exact, "product_name").collect():
        assert abs(r.approx_buyers - r.exact) <= 0.05 * r.exact


def test_quantiles_are_batch_sizes_near_their_rank(spark, data_root):
    d = DataDir(spark, str(data_root / "sf0.01"))
    q = {r.source_label: r for r in quality.batch_size_quantiles(d.landed_rows, d.catalog_columns).collect()}
    sizes = {}
    for r in quality.table_batches(d.landed_rows, d.catalog_columns).select("source_label", "rows").collect():
        sizes.setdefault(r.source_label, []).append(r.rows)
    assert set(q) == set(sizes)
    for label, values in sizes.items():
        values.sort()
        n = len(values)
        assert q[label].batches == n
        for name, p in [("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p99", 0.99)]:
            v = getattr(q[label], name)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, (label, name, v)
            # Rank error of the sketch is below 0.01 * n; a position is a whole number,
            # so within one position of q * n is allowed as well.
            assert min(abs(pos - p * n) for pos in positions) <= max(0.01 * n, 1.0), (label, name)
