"""Command line for the scheduled jobs.

    python -m loadlens monitor  --data-dir D --registry R --fact F --summary S
    python -m loadlens backfill --data-dir D --registry R --fact F --work W
    python -m loadlens catalog  --ids CSV --registry R --fact F --work W

`--data-dir` holds the landed_rows, catalog_columns and table_ids tables as Parquet;
registry, fact and summary are Parquet tables that the run appends to (created empty when
missing). `catalog` monitors the landed tables of the Spark catalog instead: the id list is a headed
CSV file, registry and fact are catalog tables, and W is a new folder. Set `spark.checkpoint.dir` to a folder the cluster shares.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from loadlens.layout import FACT_SCHEMA, REGISTRY_SCHEMA
from loadlens.plans import audit, landing_zone
from loadlens.sources import sinks
from loadlens.sources.tables import DataDir


def _ensure(spark: SparkSession, path: str, schema) -> None:
    if not sinks.path_exists(spark, path):
        sinks.create_table(spark.createDataFrame([], schema), path)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="loadlens")
    parser.add_argument("command", choices=["monitor", "backfill", "catalog"])
    parser.add_argument("--data-dir")
    parser.add_argument("--ids")
    parser.add_argument("--registry", required=True)
    parser.add_argument("--fact", required=True)
    parser.add_argument("--summary")
    parser.add_argument("--work")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"loadlens-{args.command}").getOrCreate()
    if args.command == "catalog":
        if not (args.ids and args.work):
            parser.error("catalog needs --ids and --work")
        spark.conf.set("spark.sql.caseSensitive", "true")
        landing_zone.catalog_load_monitor(spark, args.ids, args.registry, args.fact, args.work).show(1000, False)
        return
    if not args.data_dir:
        parser.error(f"{args.command} needs --data-dir")
    d = DataDir(spark, args.data_dir)
    _ensure(spark, args.registry, REGISTRY_SCHEMA)
    _ensure(spark, args.fact, FACT_SCHEMA)
    if args.command == "monitor":
        if not args.summary:
            parser.error("monitor needs --summary")
        row = audit.monitor_run(spark, d.landed_rows, d.catalog_columns, d.table_ids,
                                args.registry, args.fact, args.summary).collect()[0]
        print(row.asDict())
    else:
        if not args.work:
            parser.error("backfill needs --work")
        registry = sinks.read_sink(spark, args.registry, REGISTRY_SCHEMA)
        appended = audit.audit_backfill_instalments(spark, d.landed_rows, d.catalog_columns, registry,
                                                    args.fact, args.work)
        print({"appended_rows": appended.count()})


if __name__ == "__main__":
    main()
