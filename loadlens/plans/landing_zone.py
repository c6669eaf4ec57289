"""The landing zone in the Spark catalog: setting it up from its metadata, and the monitoring
run that learns from the catalog which tables there are.

Names are exact, so sessions that run these jobs compare them with case
(`spark.sql.caseSensitive`). What is read from the catalog on the driver is metadata, a row per
column; landed rows stay in Spark jobs.
"""

from __future__ import annotations

import uuid
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.layout import AUDIT_COLUMNS, FACT_COLUMNS, REGISTRY_COLUMNS, TABLE_KEY, audited_schemas
from loadlens.plans import audit, inventory
from loadlens.sources import sinks
from loadlens.sources.catalog import (catalog_columns_from_spark, catalog_fields, catalog_list_tables, for_each_table,
                                      landed_rows_from_catalog, quoted, shared_layouts, stacked_tables, union_all)
from loadlens.sources.id_list import read_id_list_csv

KEY = list(TABLE_KEY)
# Parts that rows are dealt to at most when tables are filled.
MOST_PARTS = 10000


def deploy_landing_zone(spark: SparkSession, catalog_columns: DataFrame, landed_rows: DataFrame, root: str) -> DataFrame:
    """Creates every table that `catalog_columns` lists and fills it with its landed rows.

    Tables whose columns fit together are written in one job, whatever their number; a table that holds
    most rows is split over several tasks. A column takes the landed column of the same name, case
    aside, or is NULL. Each run writes to a new folder below `root` and then points the tables to it,
    so a second run doubles no row. Returned are the landed rows of tables that the metadata lacks,
    which were written to the run's quarantine.
    """
    layouts: dict[tuple, list[tuple[str, str]]] = defaultdict(list)
    tables: dict[tuple[str, str], list] = defaultdict(list)
    for row in catalog_columns.orderBy("ordinal", "column_name").collect():
        tables[row.schema_name, row.table_name].append((row.column_name, row.data_type))
    for name, columns in tables.items():
        layouts[tuple(columns)].append(name)
    run = f"{root}/run-{uuid.uuid4().hex}"
    jobs = shared_layouts(layouts)
    numbers = {layout: number for number, layout in enumerate(layouts)}
    places = [(*name, job, numbers[layout], number) for job, (_, members) in enumerate(jobs)
              for number, (layout, name) in enumerate((layout, name) for layout in members for name in layouts[layout])]
    placed = landed_rows.join(F.broadcast(spark.createDataFrame(
        places, "schema_name string, table_name string, landing_job int, layout int, landing_table int")), KEY, "left")
    source = {c.lower(): c for c in landed_rows.columns}
    for job, (columns, members) in enumerate(jobs):
        values = []
        for column, kind in columns:
            value = F.col(source[column.lower()]) if column.lower() in source else F.lit(None)
            holders = [numbers[layout] for layout in members if (column, kind) in layout]
            if len(holders) < len(members):
                value = F.when(F.col("layout").isin(holders), value)
            values.append(value.cast(kind).alias(column))
        rows = placed.where(F.col("landing_job") == job).select(*values, "landing_table")
        # As many parts as tables: Spark joins small ones and splits large ones, so that few tables have several files.
        parts = min(sum(len(layouts[layout]) for layout in members), MOST_PARTS)
        rows.hint("rebalance", parts, "landing_table").write.partitionBy("landing_table").parquet(f"{run}/job-{job}")

    def point(place):
        schema, table, job, _, number = place
        name, folder = quoted(schema, table), f"{run}/job-{job}/landing_table={number}"
        if spark.catalog.tableExists(name):
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
            spark.catalog.refreshTable(name)
        else:
            shape = ", ".join(f"{quoted(column)} {kind}" for column, kind in tables[schema, table])
            spark.sql(f"CREATE TABLE {name} ({shape}) USING parquet LOCATION '{folder}'")

    for schema in sorted({schema for schema, _ in tables}):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(schema)} LOCATION '{run}/databases/{schema}'")
    for_each_table(point, places)
    return sinks.checkpoint_copy(placed.where(F.col("landing_job").isNull()).select(landed_rows.columns), f"{run}/quarantine")


def catalog_contents(spark: SparkSession, schemas) -> DataFrame:
    """One row per column of every catalog table of the schemas: its type, the table's rows and those
    in which the column is filled."""
    fields = catalog_fields(spark, catalog_list_tables(spark, schemas))
    columns = catalog_columns_from_spark(spark, schemas, fields)
    counts = [spark.createDataFrame([], "schema_name string, table_name string, table_rows long, column_name string, filled_rows long")]
    for rows, named in stacked_tables(spark, fields):
        # Counted per file first: the names of tables are then looked up once per file, not per row.
        filled = [F.count(F.col("row").getField(c)).alias(f"filled_{i}") for i, c in enumerate(rows.schema["row"].dataType.names)]
        per_table = named(rows.groupBy("file").agg(F.count(F.lit(1)).alias("table_rows"), *filled)).groupBy(*KEY)
        per_column = F.array(*[F.struct(F.lit(c).alias("column_name"), F.sum(f"filled_{i}").alias("filled_rows"))
                               for i, c in enumerate(rows.schema["row"].dataType.names)])
        counts.append(per_table.agg(F.sum("table_rows").alias("table_rows"), per_column.alias("filled")).select(*KEY, "table_rows", F.inline("filled")))
    counted = [F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("table_rows", "filled_rows")]
    return columns.join(union_all(counts), [*KEY, "column_name"], "left").select(*KEY, "column_name", "data_type", *counted)


def append_by_name(rows: DataFrame, table: str) -> None:
    """Appends rows to a catalog table, whatever the order of its columns."""
    rows.write.mode("append").format("parquet").saveAsTable(table)


def catalog_load_monitor(spark: SparkSession, id_list_path: str, registry_table: str, fact_table: str, work_path: str,
                         schemas=None) -> DataFrame:
    """The monitoring run against the live catalog; one row per table of the schemas.

    Finds the landed tables and their columns in the catalog, reads the id list from a headed CSV
    file, appends what the registry lacks, counts the batches of all eligible tables in one plan and
    appends the new ones to the fact in one write. The outcome of a table is `missing_columns`,
    `unregistered`, `nothing_new` or `appended`. Only what the tables lack is ever appended, so a
    run that stopped can simply start again. `work_path` is a new folder for the run.
    """
    schemas = audited_schemas() if schemas is None else list(schemas)
    catalog = sinks.checkpoint_copy(catalog_columns_from_spark(spark, schemas), f"{work_path}/catalog")
    ids = read_id_list_csv(spark, id_list_path)
    refresh = inventory.registry_refresh_rows(catalog, ids, spark.table(registry_table), schemas)
    append_by_name(refresh.select(*REGISTRY_COLUMNS), registry_table)
    registry = spark.table(registry_table)

    tables = inventory.audited_tables(catalog, schemas)
    landed = landed_rows_from_catalog(spark, [(r.schema_name, r.table_name) for r in tables.where("eligible").collect()], AUDIT_COLUMNS)
    new = audit.load_audit(landed, catalog, registry, spark.table(fact_table), schemas)
    new = sinks.checkpoint_copy(new, f"{work_path}/new-batches")
    append_by_name(new.select(*FACT_COLUMNS), fact_table)

    appended = new.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"), F.sum("succeeded_count").alias("n_rows"))
    report = tables.join(inventory.registry_ids(registry), KEY, "left").join(appended, KEY, "left")
    outcome = (F.when(~F.col("eligible"), "missing_columns").when(F.col("table_id").isNull(), "unregistered")
               .when(F.col("n").isNull(), "nothing_new").otherwise("appended"))
    report = report.select(*KEY, "table_id", outcome.alias("outcome"), F.coalesce("n", F.lit(0)).cast("long").alias("new_batches"),
                           F.coalesce("n_rows", F.lit(0)).cast("long").alias("new_rows"))
    return sinks.checkpoint_copy(report, f"{work_path}/report")
