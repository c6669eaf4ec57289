"""Catalog listing, the id-list CSV and the table sinks."""

import uuid

from pyspark.sql import functions as F

from loadlens.layout import FACT_SCHEMA
from loadlens.plans import inventory
from loadlens.sources import sinks
from loadlens.plans import audit
from loadlens.sources.catalog import catalog_columns_from_spark, catalog_list_tables, landed_rows_from_catalog
from loadlens.sources.id_list import read_id_list_csv
from loadlens.sources.tables import DataDir


def test_catalog_relation_from_spark_metadata(spark, scratch):
    schema = f"land_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {schema} LOCATION '{scratch}/{schema}'")
    try:
        spark.createDataFrame([(1, 20240101, None, "a.csv", "x.zip")],
                              "id int, ctl_loading bigint, ctl_validfrom timestamp, file_name string, archive_name string"
                              ).write.saveAsTable(f"{schema}.full")
        spark.createDataFrame([(1, "a.csv")], "id int, FILE_NAME string").write.saveAsTable(f"{schema}.caps")
        spark.range(1).createOrReplaceTempView("not_a_table")
        assert sorted(catalog_list_tables(spark, [schema, "missing_schema"])) == [(schema, "caps"), (schema, "full")]
        catalog = catalog_columns_from_spark(spark, [schema])
        tables = {(r.table_name, r.eligible, tuple(r.missing)) for r in inventory.audited_tables(catalog, [schema]).collect()}
        assert tables == {("full", True, ()), ("caps", False, ("ctl_loading", "ctl_validfrom", "file_name", "archive_name"))}
    finally:
        spark.sql(f"DROP DATABASE {schema} CASCADE")


def test_id_list_csv_reads_text_by_header(spark, small_dir, scratch):
    ids = DataDir(spark, small_dir).table_ids
    path = f"{scratch}/ids_csv"
    (ids.select("tableName", "table_id", "schemaName").write.option("header", "true")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))
    back = read_id_list_csv(spark, path)
    assert [f.dataType.simpleString() for f in back.schema.fields] == ["string"] * 3
    # CSV cannot tell an empty field from a missing one, so NULL and '' both read as NULL.
    def key(df):
        return sorted(tuple("" if v is None else v for v in r) for r in df.select("table_id", "schemaName", "tableName").collect())
    assert key(back) == key(ids)


def test_append_and_overwrite_of_a_table_that_reads_itself(spark):
    path = f"{sinks.new_workspace(spark, 'sink-test')}/fact"
    rows = spark.createDataFrame([(1, "s", "t", 1, None, "f", None, 3)] * 2, FACT_SCHEMA)
    sinks.create_table(rows, path)
    sinks.append(rows.limit(1), path, writer="other")
    assert sinks.read_sink(spark, path, FACT_SCHEMA).count() == 3
    sinks.overwrite(sinks.read_sink(spark, path, FACT_SCHEMA).distinct(), path)
    assert sinks.read_sink(spark, path, FACT_SCHEMA).count() == 1
    assert sinks.read_sink(spark, path, FACT_SCHEMA).where(F.col("succeeded_count") == 3).count() == 1


def test_audit_of_tables_in_the_spark_catalog(spark, scratch):
    """Made-up landing tables registered in the catalog, audited through metadata."""
    schema = f"land_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {schema} LOCATION '{scratch}/{schema}'")
    try:
        cols = "amount double, ctl_loading bigint, ctl_validfrom timestamp_ntz, file_name string, archive_name string"
        spark.createDataFrame([(1.0, 20240101, None, "a.csv", "x.zip")] * 3 + [(2.0, 20240102, None, "b.csv", None)],
                              cols).write.saveAsTable(f"{schema}.pay")
        spark.createDataFrame([(1.0,)], "amount double").write.saveAsTable(f"{schema}.plain")
        catalog = catalog_columns_from_spark(spark, [schema])
        eligible = [(r.schema_name, r.table_name) for r in inventory.eligible(catalog, [schema]).collect()]
        assert eligible == [(schema, "pay")]
        landed = landed_rows_from_catalog(spark, eligible)
        ids = spark.createDataFrame([("7", schema, "pay")], "table_id string, schemaName string, tableName string")
        registry = inventory.registry_rebuild_rows(catalog, ids, [schema])
        empty_fact = spark.createDataFrame([], FACT_SCHEMA)
        new = audit.load_audit(landed, catalog, registry, empty_fact, [schema])
        assert sorted((r.table_id, r.file_name, r.succeeded_count) for r in new.collect()) == [(7, "a.csv", 3), (7, "b.csv", 1)]
        plan = new._jdf.queryExecution().executedPlan().toString()
        assert "amount" not in plan
    finally:
        spark.sql(f"DROP DATABASE {schema} CASCADE")


def test_landed_rows_of_many_tables_take_one_scan(spark, scratch):
    """Made-up tables; the partitioned one is read on its own."""
    schema = f"land_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {schema} LOCATION '{scratch}/{schema}'")
    try:
        rows = spark.createDataFrame([(20240101, None, "a.csv", "x.zip")], "ctl_loading bigint, ctl_validfrom timestamp_ntz, file_name string, archive_name string")
        names = [f"t{i}" for i in range(6)]
        for name in names:
            rows.write.saveAsTable(f"{schema}.{name}")
        rows.selectExpr("*", "1 AS part").write.partitionBy("part").saveAsTable(f"{schema}.parts")
        landed = landed_rows_from_catalog(spark, [(schema, name) for name in [*names, "parts"]])
        assert landed._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 2
        assert sorted((r.table_name, r.file_name) for r in landed.collect()) == [(name, "a.csv") for name in ["parts", *names]]
    finally:
        spark.sql(f"DROP DATABASE {schema} CASCADE")
