"""The physical plans the audit relies on for scale."""

from loadlens.plans import audit, quality, retail
from loadlens.sources.tables import DataDir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_load_audit_scans_landed_rows_once_with_pruned_columns(spark, small_dir):
    d = DataDir(spark, small_dir)
    plan = _plan(audit.load_audit(d.landed_rows, d.catalog_columns, d.load_registry, d.load_fact))
    scans = [line for line in plan.splitlines() if "landed_rows.parquet" in line]
    assert len(scans) == 1
    assert "payload" not in scans[0] and "rec_id" not in scans[0]
    assert "PushedFilters: [In(schema_name" in scans[0]
    for slow in ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin"):
        assert slow not in plan


def test_fact_is_matched_after_the_batch_aggregation(spark, small_dir):
    d = DataDir(spark, small_dir)
    plan = _plan(audit.load_audit(d.landed_rows, d.catalog_columns, d.load_registry, d.load_fact))
    lines = plan.splitlines()
    anti = next(i for i, line in enumerate(lines) if "LeftAnti" in line)
    final_agg = next(i for i, line in enumerate(lines) if "HashAggregate" in line and "partial_" not in line and i > anti)
    assert anti < final_agg


def test_reports_pre_aggregate_before_the_shuffle(spark, small_dir):
    d = DataDir(spark, small_dir)
    plan = _plan(quality.daily_load_volume_by_source(d.landed_rows, d.catalog_columns))
    assert "partial_count" in plan
    assert "CartesianProduct" not in plan


def test_normalization_runs_python_on_distinct_names_only(spark, small_dir):
    d = DataDir(spark, small_dir)
    plan = _plan(retail.bought_never_bought_normalized(d.purchases))
    assert "ArrowEvalPython" in plan
    assert "BatchEvalPython" not in plan
