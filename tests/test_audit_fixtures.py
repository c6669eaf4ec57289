"""The audit on hand-built landing tables (made up for the tests).

Tables: land_alpha.pay (batches K1 x3, K2 x1, K3 x2, K3 has a NULL archive), its history
twin land_alpha_hist.pay (K1 x2, a batch shared with the current table), land_beta.blank
(audit columns, no rows), land_beta.partial (no archive_name column), land_beta.stray
(not in the id list) and an id for land_beta.gone, which no longer exists.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loadlens.layout import FACT_COLUMNS, FACT_SCHEMA, REGISTRY_SCHEMA
from loadlens.plans import audit, inventory
from loadlens.sources import sinks

SCHEMAS = ["land_alpha", "land_beta", "land_alpha_hist", "land_beta_hist"]
K1 = (20240101, dt.datetime(2024, 1, 1), "a.csv", "x.zip")
K2 = (20240102, dt.datetime(2024, 1, 2), "b.csv", "x.zip")
K3 = (20240103, dt.datetime(2024, 1, 3), "c.csv", None)
AUDIT = ["ctl_loading", "ctl_validfrom", "file_name", "archive_name"]


@pytest.fixture
def zone(spark):
    catalog = []
    for schema, table, cols in [
        ("land_alpha", "pay", ["amount", *AUDIT]),
        ("land_alpha_hist", "pay", ["amount", *AUDIT]),
        ("land_beta", "blank", AUDIT),
        ("land_beta", "partial", ["amount", "ctl_loading", "ctl_validfrom", "file_name"]),
        ("land_beta", "stray", AUDIT),
        ("elsewhere", "other", AUDIT),
    ]:
        catalog += [(schema, table, c, i + 1, "string") for i, c in enumerate(cols)]
    catalog_df = spark.createDataFrame(
        catalog, "schema_name string, table_name string, column_name string, ordinal int, data_type string"
    )
    landed = (
        [("land_alpha", "pay", *K1)] * 3
        + [("land_alpha", "pay", *K2)]
        + [("land_alpha", "pay", *K3)] * 2
        + [("land_alpha_hist", "pay", *K1)] * 2
        + [("land_beta", "stray", *K2)]
        + [("elsewhere", "other", *K1)]
    )
    landed_df = spark.createDataFrame(
        landed,
        "schema_name string, table_name string, ctl_loading bigint, ctl_validfrom timestamp_ntz, "
        "file_name string, archive_name string",
    )
    ids = spark.createDataFrame(
        [("1", "land_alpha", "pay"), ("2", "land_alpha_hist", "pay"), ("3", "land_beta", "blank"),
         (" 4", "land_beta", "partial"), ("9", "land_beta", "gone")],
        "table_id string, schemaName string, tableName string",
    )
    return catalog_df, landed_df, ids


def _empty(spark, schema):
    return spark.createDataFrame([], schema)


def _fact_rows(df):
    return sorted((r.table_id, r.ctl_loading, r.file_name, r.archive_name, r.succeeded_count) for r in df.collect())


def _paths(spark):
    ws = sinks.new_workspace(spark, "fixture")
    reg, fact = f"{ws}/registry", f"{ws}/fact"
    sinks.create_table(_empty(spark, REGISTRY_SCHEMA), reg)
    sinks.create_table(_empty(spark, FACT_SCHEMA), fact)
    return ws, reg, fact


EXPECTED_FACT = [
    (1, 20240101, "a.csv", "x.zip", 3),
    (1, 20240102, "b.csv", "x.zip", 1),
    (1, 20240103, "c.csv", None, 2),
    (2, 20240101, "a.csv", "x.zip", 2),
]


def test_first_run_fills_registry_and_fact(spark, zone):
    catalog, landed, ids = zone
    ws, reg, fact = _paths(spark)
    summary = audit.monitor_run(spark, landed, catalog, ids, reg, fact, f"{ws}/summary", schemas=SCHEMAS).collect()[0]
    registry = sinks.read_sink(spark, reg, REGISTRY_SCHEMA)
    assert sorted(r.table_id for r in registry.collect()) == [1, 2, 3, 4]
    assert {r.source_label for r in registry.collect()} == {"alpha", "beta"}
    assert _fact_rows(sinks.read_sink(spark, fact, FACT_SCHEMA)) == EXPECTED_FACT
    assert (summary.tables_found, summary.id_rows, summary.eligible_tables, summary.unregistered_tables) == (5, 5, 4, 1)
    assert (summary.registry_rows, summary.fact_rows, summary.appended_rows, summary.changed) == (4, 4, 4, True)


def test_rerun_appends_nothing(spark, zone):
    catalog, landed, ids = zone
    ws, reg, fact = _paths(spark)
    audit.monitor_run(spark, landed, catalog, ids, reg, fact, f"{ws}/summary", schemas=SCHEMAS)
    again = audit.monitor_run(spark, landed, catalog, ids, reg, fact, f"{ws}/summary", schemas=SCHEMAS).collect()[0]
    assert (again.appended_rows, again.changed, again.registry_rows, again.fact_rows) == (0, False, 4, 4)
    summaries = spark.read.parquet(f"{ws}/summary").collect()
    assert sorted(r.changed for r in summaries) == [False, True]


def test_plain_equality_records_null_batches_again(spark, zone):
    catalog, landed, ids = zone
    ws, reg, fact = _paths(spark)
    audit.monitor_run(spark, landed, catalog, ids, reg, fact, f"{ws}/summary", schemas=SCHEMAS)
    registry = sinks.read_sink(spark, reg, REGISTRY_SCHEMA)
    stored = sinks.read_sink(spark, fact, FACT_SCHEMA)
    assert audit.load_audit(landed, catalog, registry, stored, SCHEMAS).count() == 0
    again = audit.load_audit(landed, catalog, registry, stored, SCHEMAS, null_safe=False)
    assert _fact_rows(again) == [(1, 20240103, "c.csv", None, 2)]


def test_batch_shared_with_history_twin(spark, zone):
    catalog, landed, ids = zone
    registry = inventory.registry_rebuild_rows(catalog, ids, SCHEMAS)
    first = audit.load_audit(landed, catalog, registry, _empty(spark, FACT_SCHEMA), ["land_alpha"])
    fact = first.select(*FACT_COLUMNS)
    second = audit.load_audit(landed, catalog, registry, fact, ["land_alpha_hist"])
    assert _fact_rows(second) == [(2, 20240101, "a.csv", "x.zip", 2)]
    legacy = audit.load_audit(landed, catalog, registry, fact, ["land_alpha_hist"], per_table=False)
    assert legacy.count() == 0


def test_restart_after_registry_append(spark, zone):
    """A run stopped after its registry append ends, once restarted, like one run."""
    catalog, landed, ids = zone
    ws, reg, fact = _paths(spark)
    registry = sinks.read_sink(spark, reg, REGISTRY_SCHEMA)
    sinks.append(inventory.registry_refresh_rows(catalog, ids, registry, SCHEMAS), reg)
    audit.monitor_run(spark, landed, catalog, ids, reg, fact, f"{ws}/summary", schemas=SCHEMAS)
    assert sinks.read_sink(spark, reg, REGISTRY_SCHEMA).count() == 4
    assert _fact_rows(sinks.read_sink(spark, fact, FACT_SCHEMA)) == EXPECTED_FACT


def test_restart_after_part_of_the_fact_was_written(spark, zone):
    """Some batches already stored when the run restarts are not stored twice."""
    catalog, landed, ids = zone
    ws, reg, fact = _paths(spark)
    registry = inventory.registry_rebuild_rows(catalog, ids, SCHEMAS)
    sinks.append(registry, reg)
    partial = audit.load_audit(landed, catalog, registry, _empty(spark, FACT_SCHEMA), SCHEMAS).where(
        F.col("table_id") == 2
    )
    sinks.append(partial, fact)
    audit.monitor_run(spark, landed, catalog, ids, reg, fact, f"{ws}/summary", schemas=SCHEMAS)
    assert _fact_rows(sinks.read_sink(spark, fact, FACT_SCHEMA)) == EXPECTED_FACT


def test_counts_sum_to_landed_rows(spark, zone):
    catalog, landed, ids = zone
    registry = inventory.registry_rebuild_rows(catalog, ids, SCHEMAS)
    recount = audit.batch_recount(landed, catalog, registry, SCHEMAS)
    per_table = {(r.schema_name, r.table_name): r.n for r in recount.groupBy("schema_name", "table_name").agg(
        F.sum("batch_rows").alias("n")).collect()}
    assert per_table == {("land_alpha", "pay"): 6, ("land_alpha_hist", "pay"): 2, ("land_beta", "stray"): 1}
    stray = [r for r in recount.collect() if r.table_name == "stray"]
    assert stray[0].table_id is None


def test_backfill_in_instalments_equals_one_run(spark, zone):
    catalog, landed, ids = zone
    ws, reg, fact = _paths(spark)
    registry = inventory.registry_rebuild_rows(catalog, ids, SCHEMAS)
    appended = audit.audit_backfill_instalments(spark, landed, catalog, registry, fact, f"{ws}/work", SCHEMAS)
    assert _fact_rows(appended) == EXPECTED_FACT
    again = audit.audit_backfill_instalments(spark, landed, catalog, registry, fact, f"{ws}/work", SCHEMAS)
    assert _fact_rows(again) == EXPECTED_FACT
    assert sinks.read_sink(spark, fact, FACT_SCHEMA).count() == 4


def test_parallel_sources_equal_one_run_and_restart(spark, zone):
    catalog, landed, ids = zone
    ws, reg, fact = _paths(spark)
    registry = inventory.registry_rebuild_rows(catalog, ids, SCHEMAS)
    sources = ["alpha", "beta"]
    audit.load_audit_parallel_sources(spark, landed, catalog, registry, fact, sources=sources, prefix="land_")
    # A restarted run of one source while the other's appends are already stored.
    audit.load_audit_parallel_sources(spark, landed, catalog, registry, fact, sources=sources, only=["alpha"],
                                      prefix="land_")
    assert _fact_rows(sinks.read_sink(spark, fact, FACT_SCHEMA)) == EXPECTED_FACT


def test_upsert_overwrites_changed_counts_in_place(spark, zone):
    catalog, landed, ids = zone
    ws, reg, fact = _paths(spark)
    registry = inventory.registry_rebuild_rows(catalog, ids, SCHEMAS)
    stale = spark.createDataFrame(
        [(1, "land_alpha", "pay", *K1, 1), (1, "land_alpha", "pay", *K1, 1), (7, "land_beta", "gone", *K2, 5)],
        FACT_SCHEMA,
    )
    sinks.append(stale, fact)
    merged = audit.fact_upsert_counts(spark, landed, catalog, registry, fact, SCHEMAS)
    want = sorted(EXPECTED_FACT + [(7, 20240102, "b.csv", "x.zip", 5)])
    assert _fact_rows(merged) == want
    assert _fact_rows(audit.fact_upsert_counts(spark, landed, catalog, registry, fact, SCHEMAS)) == want


def test_id_list_intake_reasons(spark, zone):
    catalog, _, _ = zone
    # Made-up id list rows: a bad id, an unknown table, a conflict and a repeat.
    ids = spark.createDataFrame(
        [("n/a", "land_alpha", "pay"), ("5", "land_beta", "gone"), ("1", "land_alpha", "pay"),
         ("6", "land_alpha", "pay"), ("3", "land_beta", "blank"), ("3", "land_beta", "blank"), (None, None, None)],
        "table_id string, schemaName string, tableName string",
    )
    got = sorted((r.table_id_text or "", r.reason or "") for r in inventory.id_list_intake(ids, catalog, SCHEMAS).collect())
    assert got == [("", "bad_id"), ("1", "conflict"), ("3", ""), ("3", "repeat"), ("5", "unknown_table"),
                   ("6", "conflict"), ("n/a", "bad_id")]


def test_backfill_resumes_a_half_written_instalment(spark, zone):
    """An instalment folder without its completion marker is finished without repeats."""
    catalog, landed, ids = zone
    ws, reg, fact = _paths(spark)
    registry = inventory.registry_rebuild_rows(catalog, ids, SCHEMAS)
    first = audit.load_audit(landed, catalog, registry, _empty(spark, FACT_SCHEMA), SCHEMAS)
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    hconf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        first.where((F.col("table_id") == 1) & (F.col("file_name") == "a.csv")).write.parquet(
            f"{fact}/writer=instalment-202401")
    finally:
        hconf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    audit.audit_backfill_instalments(spark, landed, catalog, registry, fact, f"{ws}/work", SCHEMAS)
    assert _fact_rows(sinks.read_sink(spark, fact, FACT_SCHEMA)) == EXPECTED_FACT


def test_second_backfill_appends_a_new_batch_of_an_old_month(spark, zone):
    catalog, landed, ids = zone
    ws, reg, fact = _paths(spark)
    registry = inventory.registry_rebuild_rows(catalog, ids, SCHEMAS)
    audit.audit_backfill_instalments(spark, landed, catalog, registry, fact, f"{ws}/work", SCHEMAS)
    late = spark.createDataFrame([("land_alpha", "pay", 20240104, dt.datetime(2024, 1, 4), "d.csv", "x.zip")], landed.schema)
    for work in ("work", "other"):
        audit.audit_backfill_instalments(spark, landed.union(late), catalog, registry, fact, f"{ws}/{work}", SCHEMAS)
        assert _fact_rows(sinks.read_sink(spark, fact, FACT_SCHEMA)) == sorted(EXPECTED_FACT + [(1, 20240104, "d.csv", "x.zip", 1)])


def test_backfill_ignores_a_half_written_start(spark, zone):
    """A start folder without its completion marker, as a stop leaves it, is written anew."""
    catalog, landed, ids = zone
    ws, reg, fact = _paths(spark)
    registry = inventory.registry_rebuild_rows(catalog, ids, SCHEMAS)
    recorded = audit.load_audit(landed, catalog, registry, _empty(spark, FACT_SCHEMA), SCHEMAS)
    sinks.append(recorded.where("file_name = 'a.csv'"), fact)
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    hconf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        recorded.select(*audit.BATCH_KEY).limit(0).write.parquet(f"{ws}/work/start")
    finally:
        hconf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    appended = audit.audit_backfill_instalments(spark, landed, catalog, registry, fact, f"{ws}/work", SCHEMAS)
    assert appended.count() == 2
    assert _fact_rows(sinks.read_sink(spark, fact, FACT_SCHEMA)) == EXPECTED_FACT


def test_a_replacement_that_stops_halfway_leaves_the_old_table(spark, scratch):
    path = f"{scratch}/table"
    sinks.create_table(spark.range(5), path)
    broken = spark.range(4).selectExpr("CASE WHEN id = 3 THEN raise_error('stopped') ELSE id END AS id")
    with pytest.raises(Exception, match="stopped"):
        sinks.overwrite(broken, path)
    schema = spark.range(1).schema
    assert sinks.read_sink(spark, path, schema).count() == 5
    sinks.overwrite(sinks.read_sink(spark, path, schema).where("id < 2"), path)
    sinks.append(spark.range(7, 8), path)
    assert sorted(r.id for r in sinks.read_sink(spark, path, schema).collect()) == [0, 1, 7]


def test_tables_sharing_an_id_give_one_row_per_key(spark, zone):
    catalog, landed, _ = zone
    registry = spark.createDataFrame([(1, "land_alpha", "pay", "alpha", None), (1, "land_alpha_hist", "pay", "alpha", None)], REGISTRY_SCHEMA)
    merged = audit.fact_upsert_rows(_empty(spark, FACT_SCHEMA), landed, catalog, registry, SCHEMAS)
    assert _fact_rows(merged) == [r for r in EXPECTED_FACT if r[0] == 1]


def test_id_change_of_a_dropped_table_is_reported(spark):
    ids = spark.createDataFrame([("5", "s", "gone"), ("12\n", "s", "gone")], "table_id string, schemaName string, tableName string")
    registry = spark.createDataFrame([(4, "s", "gone", "s", None)], REGISTRY_SCHEMA)
    assert [tuple(r) for r in inventory.registry_id_changes(ids, registry).collect()] == [("s", "gone", 4, 5)]
