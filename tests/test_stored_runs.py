"""What the audit and the registry runs leave in their tables, read back."""

import pytest

from loadlens.layout import FACT_COLUMNS, FACT_SCHEMA, REGISTRY_COLUMNS, REGISTRY_SCHEMA
from loadlens.plans import audit, inventory
from loadlens.sources import sinks
from loadlens.sources.tables import DataDir

from .sql_compare import rows_of


@pytest.fixture
def data(spark, small_dir):
    d, ws = DataDir(spark, small_dir), sinks.new_workspace(spark, "runs-test")
    sinks.create_table(d.load_fact.select(*FACT_COLUMNS), f"{ws}/fact")
    sinks.create_table(d.load_registry.select(*REGISTRY_COLUMNS), f"{ws}/registry")
    return d, ws


def test_audit_appends_its_rows_once_and_counts_skipped_tables(spark, data):
    d, ws = data
    run = lambda name: audit.record_new_batches(d.landed_rows, d.catalog_columns, d.load_registry, f"{ws}/fact", f"{ws}/{name}")
    new, tables = run("first")
    assert new.count() and rows_of(sinks.read_sink(spark, f"{ws}/fact", FACT_SCHEMA)) == rows_of(d.load_fact.select(*FACT_COLUMNS).unionByName(new))
    eligible = {(r.schema_name, r.table_name) for r in inventory.eligible(d.catalog_columns).collect()}
    registered = {(r.schema_name, r.table_name) for r in d.load_registry.collect()}
    assert tuple(tables.first()) == (len(eligible), len(eligible - registered))
    assert run("second")[0].count() == 0


def test_refresh_appends_and_quarantines(spark, data):
    d, ws = data
    new = inventory.registry_refresh(d.catalog_columns, d.table_ids, f"{ws}/registry", f"{ws}/first")
    after = sinks.read_sink(spark, f"{ws}/registry", REGISTRY_SCHEMA)
    assert new.count() and rows_of(after) == rows_of(d.load_registry.select(*REGISTRY_COLUMNS).unionByName(new))
    assert inventory.registry_refresh(d.catalog_columns, d.table_ids, f"{ws}/registry", f"{ws}/second").count() == 0
    expected = inventory.id_list_intake(d.table_ids, d.catalog_columns).where("reason <> 'repeat'")
    assert expected.count() and rows_of(spark.read.parquet(f"{ws}/first/quarantine")) == rows_of(expected)


def test_rebuild_replaces_and_quarantines(spark, data):
    d, ws = data
    inventory.registry_rebuild(d.catalog_columns, d.table_ids, f"{ws}/registry", f"{ws}/quarantine")
    assert rows_of(sinks.read_sink(spark, f"{ws}/registry", REGISTRY_SCHEMA)) == rows_of(inventory.registry_rebuild_rows(d.catalog_columns, d.table_ids))
    assert {r.reason for r in spark.read.parquet(f"{ws}/quarantine").collect()} <= {"bad_id", "unknown_table", "conflict"}
