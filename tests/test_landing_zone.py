"""The landing zone in the Spark catalog and its monitor, on small made-up tables."""

import uuid

import pytest

from loadlens.layout import FACT_SCHEMA, REGISTRY_SCHEMA
from loadlens.plans import landing_zone

AUDIT = [("ctl_loading", "bigint"), ("ctl_validfrom", "timestamp"), ("file_name", "string"), ("archive_name", "string")]


@pytest.fixture
def zone(spark, scratch):
    """A catalog with two schemas; `Pay` and `pay` differ in case only."""
    session = spark.newSession()
    session.conf.set("spark.sql.caseSensitive", "true")
    session.conf.set("spark.sql.session.timeZone", "UTC")
    schema = f"lz_{uuid.uuid4().hex[:8]}_bank"
    columns = {"pay": [("rec_id", "bigint"), *AUDIT], "Pay": AUDIT, "caps": [("FILE_NAME", "string"), ("extra", "string")], "none": AUDIT, "listless": AUDIT}
    catalog = session.createDataFrame([(schema, t, c, i, k) for t, cs in columns.items() for i, (c, k) in enumerate(cs)],
                                      "schema_name string, table_name string, column_name string, ordinal int, data_type string")
    rows = [("pay", 1, 20240101, None, "f1", "z"), ("pay", 1, 20240101, None, "f1", "z"), ("pay", 2, 20240102, None, "f2", None),
            ("Pay", 3, 20240103, None, "f3", None), ("caps", 4, 20240104, None, "f4", None), ("gone", 5, 20240105, None, "f5", None),
            ("listless", 6, 20240106, None, "f6", None)]
    landed = session.createDataFrame([(schema, *r) for r in rows], "schema_name string, table_name string, rec_id long, ctl_loading long, "
                                     "ctl_validfrom timestamp_ntz, file_name string, archive_name string")
    yield session, schema, catalog, landed, scratch
    session.sql(f"DROP DATABASE IF EXISTS {schema} CASCADE")
    session.sql(f"DROP DATABASE IF EXISTS {schema}_runs CASCADE")


def test_deploying_twice_doubles_no_row(zone):
    session, schema, catalog, landed, scratch = zone
    for _ in range(2):
        left = landing_zone.deploy_landing_zone(session, catalog, landed, f"{scratch}/zone")
        assert [r.table_name for r in left.collect()] == ["gone"]
        found = {(r.table_name, r.column_name): (r.data_type, r.table_rows, r.filled_rows) for r in landing_zone.catalog_contents(session, [schema]).collect()}
        assert len(found) == 19 and found["pay", "archive_name"] == ("string", 3, 2) and found["Pay", "file_name"] == ("string", 1, 1)
        assert found["caps", "FILE_NAME"] == ("string", 1, 1) and found["caps", "extra"] == ("string", 1, 0) and found["none", "ctl_loading"] == ("bigint", 0, 0)


def test_monitor_appends_once(zone):
    session, schema, catalog, landed, scratch = zone
    landing_zone.deploy_landing_zone(session, catalog, landed, f"{scratch}/zone")
    session.sql(f"CREATE DATABASE {schema}_runs LOCATION '{scratch}/runs'")
    registry, fact = f"{schema}_runs.registry", f"{schema}_runs.fact"
    session.createDataFrame([], REGISTRY_SCHEMA).select(*reversed(REGISTRY_SCHEMA.names)).write.saveAsTable(registry)
    session.createDataFrame([], FACT_SCHEMA).write.saveAsTable(fact)
    ids = [(" 7", schema, "pay"), ("8", schema, "Pay"), ("9", schema, "none"), ("10", schema, "pay "), ("11", schema, "caps")]
    session.createDataFrame(ids, "table_id string, schemaName string, tableName string").write.option("header", "true").option(
        "ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(f"{scratch}/ids")

    def run(name):
        report = landing_zone.catalog_load_monitor(session, f"{scratch}/ids", registry, fact, f"{scratch}/{name}", [schema])
        return sorted((r.table_name, r.table_id, r.outcome, r.new_batches, r.new_rows) for r in report.collect())

    others = [("caps", 11, "missing_columns", 0, 0), ("listless", None, "unregistered", 0, 0), ("none", 9, "nothing_new", 0, 0)]
    assert run("first") == [("Pay", 8, "appended", 1, 1), *others, ("pay", 7, "appended", 2, 3)]
    assert run("second") == [("Pay", 8, "nothing_new", 0, 0), *others, ("pay", 7, "nothing_new", 0, 0)]
    assert session.table(registry).count() == 4 and session.table(fact).count() == 3


def test_contents_take_one_scan_for_tables_whose_columns_fit(zone):
    session, schema, catalog, landed, scratch = zone
    landing_zone.deploy_landing_zone(session, catalog, landed, f"{scratch}/a zone%20é+")
    contents = landing_zone.catalog_contents(session, [schema])
    assert contents._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 2
    assert {(r.table_name, r.table_rows) for r in contents.collect()} == {("pay", 3), ("Pay", 1), ("caps", 1), ("none", 0), ("listless", 1)}
