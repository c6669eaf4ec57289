"""A ledger of arrivals: rows per batch and day, extended by runs that count only new rows.

The ledger is a folder with one sub-folder per run, named for the last day that the run covers.
A run's rows count once its write is complete, so a run that was stopped leaves nothing behind
that a later one would count twice, and rows once written never change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadlens.layout import AUDIT_COLUMNS, TABLE_KEY
from loadlens.operators.joins import null_safe_join
from loadlens.plans import inventory
from loadlens.sources import sinks
from loadlens.sources.tables import DataDir

BATCH = [*TABLE_KEY, *AUDIT_COLUMNS]
LEDGER_SCHEMA = (
    "schema_name string, table_name string, ctl_loading bigint, ctl_validfrom timestamp_ntz, file_name string, "
    "archive_name string, arrival_day date, added_rows bigint, total_rows bigint"
)
# How many days the data-folder job leaves to its second run.
LAST_RUN_DAYS = 30


def covered_days(spark: SparkSession, ledger_path: str) -> list[dt.date]:
    """The last day of every complete run, in order."""
    jvm = spark.sparkContext._jvm
    done = jvm.org.apache.hadoop.fs.Path(f"{ledger_path}/through=*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done) or []
    return sorted(dt.date.fromisoformat(f.getPath().getParent().getName().removeprefix("through=")) for f in found)


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """The rows of all complete runs."""
    runs = [f"{ledger_path}/through={day}" for day in covered_days(spark, ledger_path)]
    return spark.read.schema(LEDGER_SCHEMA).parquet(*runs) if runs else spark.createDataFrame([], LEDGER_SCHEMA)


def count_arrivals(
    spark: SparkSession, arrivals: DataFrame, catalog_columns: DataFrame, ledger_path: str, through: dt.date, schemas=None
) -> None:
    """Adds the days after the last run, up to and including `through`, to the ledger.

    `through` must be over, as its rows are counted once. Only rows that arrived on those days
    are read, by a range on `arrived_at` that reaches the files; earlier totals come from the
    ledger. Without new arrivals nothing is written.
    """
    def midnight_after(day: dt.date):
        return F.lit(str(day + dt.timedelta(days=1))).cast("timestamp_ntz")

    covered = covered_days(spark, ledger_path)
    arrived = arrivals.where(F.col("arrived_at") < midnight_after(through))
    if covered:
        arrived = arrived.where(F.col("arrived_at") >= midnight_after(covered[-1]))
    if arrived.isEmpty():
        return
    tables = inventory.eligible(catalog_columns, schemas).select(*TABLE_KEY)
    days = arrived.join(tables, list(TABLE_KEY), "left_semi").groupBy(
        *BATCH, F.col("arrived_at").cast("date").alias("arrival_day")
    ).agg(F.count(F.lit(1)).alias("added_rows"))
    so_far = F.sum("added_rows").over(Window.partitionBy(*BATCH).orderBy("arrival_day"))
    earlier = read_ledger(spark, ledger_path).groupBy(*BATCH).agg(F.max("total_rows").alias("earlier_rows"))
    rows = null_safe_join(days.withColumn("so_far", so_far), earlier, BATCH, "left").select(
        *BATCH, "arrival_day", "added_rows", (F.col("so_far") + F.coalesce("earlier_rows", F.lit(0))).alias("total_rows")
    )
    rows.write.mode("overwrite").parquet(f"{ledger_path}/through={through}")


def load_count_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new ledger over a folder's arrivals: one run up to a month before the newest arrival,
    then one for the days since."""
    d = DataDir(spark, data_dir)
    path = f"{sinks.new_workspace(spark, 'ledger')}/ledger"
    newest = d.landed_arrivals.agg(F.max("arrived_at")).first()[0]
    if newest is not None:
        for through in (newest.date() - dt.timedelta(days=LAST_RUN_DAYS), newest.date()):
            count_arrivals(spark, d.landed_arrivals, d.catalog_columns, path, through)
    return read_ledger(spark, path)


# Reference SQL (DuckDB): rows per batch and day with their running total.
LOAD_COUNT_LEDGER_SQL = f"""
WITH t AS ({inventory.AUDITED_TABLES_SQL}),
days AS (
    SELECT schema_name, table_name, ctl_loading, ctl_validfrom, file_name, archive_name,
           arrived_at::DATE AS arrival_day, count(*) AS added_rows
    FROM landed_arrivals SEMI JOIN (SELECT * FROM t WHERE eligible) USING (schema_name, table_name) GROUP BY ALL)
SELECT *, sum(added_rows) OVER (PARTITION BY schema_name, table_name, ctl_loading, ctl_validfrom, file_name, archive_name
                                ORDER BY arrival_day)::BIGINT AS total_rows
FROM days
"""
