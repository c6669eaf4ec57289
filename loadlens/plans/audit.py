"""The load audit: which load batches are new, how many rows each brought, and the
runs that record them in the load fact.

A batch is a distinct combination of the four audit columns within one table. All
audited tables are counted in one plan: landed rows are filtered to the audited schemas
at the scan, joined to the (broadcast, catalog-sized) list of eligible tables, and
grouped by table and batch. The count is combinable, so each task pre-aggregates its rows
and only one row per batch and task is shuffled, whatever the size of the largest table.
The fact is then matched at batch grain.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loadlens.functions.loads import load_day
from loadlens.layout import (
    AUDIT_COLUMNS,
    FACT_COLUMNS,
    FACT_SCHEMA,
    REGISTRY_SCHEMA,
    SCHEMA_PREFIX,
    SOURCES,
    TABLE_KEY,
    audited_schemas,
)
from loadlens.operators.joins import null_safe_join
from loadlens.plans import inventory
from loadlens.sources import sinks
from loadlens.sources.tables import DataDir

KEY = list(TABLE_KEY)
AUDIT = list(AUDIT_COLUMNS)
BATCH_KEY = ["table_id", *AUDIT]

# Instalment of the rows whose load id spells no date; it sorts after every month.
INSTALMENT_UNREADABLE = 999999

# Fixed run time of the summary jobs over a data folder, so that reruns compare equal.
DEFAULT_RUN_TS = dt.datetime(2027, 1, 1, 0, 0, 0)


def _schemas(schemas):
    return audited_schemas() if schemas is None else list(schemas)


def audit_targets(catalog_columns: DataFrame, registry: DataFrame, schemas=None, registered_only=True) -> DataFrame:
    """Eligible tables with the id the audit records them under (smallest registry id).
    With `registered_only=False`, unregistered tables stay with a NULL id."""
    how = "inner" if registered_only else "left"
    return inventory.eligible(catalog_columns, schemas).join(inventory.registry_ids(registry), KEY, how)


def batch_counts(
    landed_rows: DataFrame, tables: DataFrame, schemas=None, count_col: str = "rows"
) -> DataFrame:
    """Row count of every batch of the given tables. `tables` holds the table key plus any
    attributes (such as table_id) to carry into the result."""
    attrs = [c for c in tables.columns if c not in KEY]
    rows = landed_rows.where(F.col("schema_name").isin(_schemas(schemas))).select(*KEY, *AUDIT)
    tagged = rows.join(tables, KEY)
    return tagged.groupBy(*KEY, *attrs, *AUDIT).agg(F.count(F.lit(1)).alias(count_col))


def new_batches(
    batches: DataFrame, fact: DataFrame, per_table: bool = True, null_safe: bool = True, count_col: str = "succeeded_count"
) -> DataFrame:
    """Batches not yet recorded in the fact.

    `per_table` matches on table_id and the audit columns; without it any fact row with
    the same audit values counts, whatever its table. `null_safe` lets NULL equal NULL;
    without it a batch with a NULL audit value is new on every run.
    """
    keys = BATCH_KEY if per_table else AUDIT
    recorded = fact.select(*keys)
    # The condition on the batch count is always true. It keeps the optimizer from
    # pushing the anti join below the aggregation, where a fact too large to broadcast
    # would be matched against every landed row instead of once per batch.
    at_batch_grain = batches[count_col] >= 0
    return null_safe_join(batches, recorded, keys, "left_anti", null_safe=null_safe, extra=at_batch_grain)


def load_audit(
    landed_rows: DataFrame,
    catalog_columns: DataFrame,
    registry: DataFrame,
    fact: DataFrame,
    schemas=None,
    per_table: bool = True,
    null_safe: bool = True,
    targets: DataFrame | None = None,
) -> DataFrame:
    """One fact row per registered eligible table and batch not yet in the fact, with the
    batch's row count as succeeded_count."""
    if targets is None:
        targets = audit_targets(catalog_columns, registry, schemas)
    batches = batch_counts(landed_rows, targets.select(*KEY, "table_id"), schemas, "succeeded_count")
    return new_batches(batches, fact, per_table, null_safe).select(*FACT_COLUMNS)


def record_new_batches(
    landed_rows: DataFrame, catalog_columns: DataFrame, registry: DataFrame, fact_path: str, work_path: str, schemas=None
) -> tuple[DataFrame, DataFrame]:
    """Appends the audit's rows to the stored fact in one write; a second run appends none.

    Returns the appended rows and, as one row (eligible_tables, skipped_tables), how many eligible
    tables there are and how many of them were skipped for want of a registry row. Both are kept
    under `work_path`, a new folder for the run.
    """
    fact = sinks.read_sink(landed_rows.sparkSession, fact_path, FACT_SCHEMA)
    new = sinks.checkpoint_copy(load_audit(landed_rows, catalog_columns, registry, fact, schemas), f"{work_path}/new-batches")
    sinks.append(new, fact_path)
    tables = audit_targets(catalog_columns, registry, schemas, registered_only=False)
    counts = tables.agg(F.count(F.lit(1)).alias("eligible_tables"), F.count_if(F.col("table_id").isNull()).alias("skipped_tables"))
    return new, sinks.checkpoint_copy(counts, f"{work_path}/tables")


def load_audit_legacy_match(landed_rows, catalog_columns, registry, fact, schemas=None) -> DataFrame:
    """The audit with the original job's matching: audit values only, plain equality."""
    return load_audit(landed_rows, catalog_columns, registry, fact, schemas, per_table=False, null_safe=False)


def batch_recount(landed_rows: DataFrame, catalog_columns: DataFrame, registry: DataFrame, schemas=None) -> DataFrame:
    """Every batch of every eligible table, recorded or not, registered or not."""
    targets = audit_targets(catalog_columns, registry, schemas, registered_only=False)
    counts = batch_counts(landed_rows, targets.select(*KEY, "table_id"), schemas, "batch_rows")
    return counts.select(*KEY, "table_id", *AUDIT, "batch_rows")


# The monitoring run ------------------------------------------------------------------


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n")).select(F.lit(name).alias("metric"), "n")


def _one_row(metrics: list[DataFrame], names: list[str]) -> DataFrame:
    """Folds (metric, n) rows into one row with a column per metric."""
    stacked = reduce(DataFrame.unionByName, metrics)
    return stacked.agg(*[F.max(F.when(F.col("metric") == m, F.col("n"))).alias(m) for m in names])


SUMMARY_COLUMNS = [
    "tables_found",
    "id_rows",
    "eligible_tables",
    "unregistered_tables",
    "registry_rows",
    "fact_rows",
    "appended_rows",
]


def _summary(counts: DataFrame, run_ts) -> DataFrame:
    ts = F.lit(run_ts).cast("timestamp_ntz")
    return counts.select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in SUMMARY_COLUMNS],
        (F.coalesce(F.col("appended_rows"), F.lit(0)) > 0).alias("changed"),
        ts.alias("last_loaded_time"),
        ts.alias("max_processed_date"),
    )


def _state_metrics(tables: DataFrame, table_ids: DataFrame, registry_after: DataFrame) -> list[DataFrame]:
    """Table, id-list and registry metrics of a run, from the audited tables and the
    registry as it stands after the refresh."""
    registered = registry_after.select(*KEY).distinct().withColumn("__reg", F.lit(True))
    per_table = tables.join(registered, KEY, "left").agg(
        F.count(F.lit(1)).alias("tables_found"),
        F.count_if(F.col("eligible")).alias("eligible_tables"),
        F.count_if(F.col("eligible") & F.col("__reg").isNull()).alias("unregistered_tables"),
    )
    stacked = per_table.select(
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("bigint").alias("n"))
                            for m in ("tables_found", "eligible_tables", "unregistered_tables")])).alias("m")
    ).select("m.metric", "m.n")
    return [stacked, _count(table_ids, "id_rows"), _count(registry_after, "registry_rows")]


def _refreshed_state(catalog_columns, table_ids, registry, schemas):
    """The audited tables and the registry after a refresh, each checkpointed: both are
    catalog-sized and used by several branches of the run."""
    sinks.ensure_checkpoint_dir(catalog_columns.sparkSession)
    tables = inventory.audited_tables(catalog_columns, schemas).checkpoint()
    new_reg = inventory.registry_refresh_rows(catalog_columns, table_ids, registry, schemas)
    registry_after = registry.select(*new_reg.columns).unionByName(new_reg).checkpoint()
    return tables, registry_after


def _targets_from(tables: DataFrame, registry: DataFrame) -> DataFrame:
    eligible = tables.where("eligible").select(*KEY, "source_label")
    return eligible.join(inventory.registry_ids(registry), KEY)


def load_run_summary(
    landed_rows: DataFrame,
    catalog_columns: DataFrame,
    table_ids: DataFrame,
    registry: DataFrame,
    fact: DataFrame,
    run_ts=DEFAULT_RUN_TS,
    schemas=None,
) -> DataFrame:
    """The one-row report of a run from the given state, without writing to the registry
    or the fact: the registry refresh, then the audit against the refreshed registry."""
    tables, registry_after = _refreshed_state(catalog_columns, table_ids, registry, schemas)
    appended = load_audit(landed_rows, catalog_columns, registry_after, fact, schemas,
                          targets=_targets_from(tables, registry_after))
    metrics = _state_metrics(tables, table_ids, registry_after) + [
        _count(fact.select("table_id").unionByName(appended.select("table_id")), "fact_rows"),
        _count(appended, "appended_rows"),
    ]
    return _summary(_one_row(metrics, SUMMARY_COLUMNS), run_ts)


def monitor_run(
    spark: SparkSession,
    landed_rows: DataFrame,
    catalog_columns: DataFrame,
    table_ids: DataFrame,
    registry_path: str,
    fact_path: str,
    summary_path: str,
    run_ts=None,
    schemas=None,
) -> DataFrame:
    """The scheduled run: append new registry rows, append new batches to the fact in one
    write, and append the run's one-row summary. Returns the summary row.

    Every step appends only what the stored tables lack, so a run stopped at any point
    and started again ends with the same tables as one uninterrupted run, and a rerun
    appends nothing.
    """
    run_ts = run_ts or dt.datetime.now().replace(microsecond=0)
    registry = sinks.read_sink(spark, registry_path, REGISTRY_SCHEMA)
    sinks.append(inventory.registry_refresh_rows(catalog_columns, table_ids, registry, schemas), registry_path)
    registry_after = sinks.read_sink(spark, registry_path, REGISTRY_SCHEMA)

    fact = sinks.read_sink(spark, fact_path, FACT_SCHEMA)
    appended = Observation("appended")
    new = load_audit(landed_rows, catalog_columns, registry_after, fact, schemas)
    sinks.append(new.observe(appended, F.count(F.lit(1)).alias("n")), fact_path)
    n_appended = int(appended.get["n"])

    fact_after = sinks.read_sink(spark, fact_path, FACT_SCHEMA)
    tables = inventory.audited_tables(catalog_columns, schemas)
    metrics = _state_metrics(tables, table_ids, registry_after) + [_count(fact_after, "fact_rows")]
    counts = _one_row(metrics, SUMMARY_COLUMNS[:-1]).withColumn("appended_rows", F.lit(n_appended).cast("bigint"))
    summary = _summary(counts, run_ts)
    sinks.append(summary, summary_path)
    return summary


def audit_backfill_instalments(
    spark: SparkSession,
    landed_rows: DataFrame,
    catalog_columns: DataFrame,
    registry: DataFrame,
    fact_path: str,
    work_path: str,
    schemas=None,
) -> DataFrame:
    """Audits history in monthly instalments, oldest first, each appended to the fact
    before the next; rows without a readable load day form the last instalment.

    The load id is part of the batch key, so every batch lies in one month and no
    instalment's appends can match another month's batches. Each run therefore matches all
    batches once against the fact as it stands, in a single scan of the landed rows, and
    writes them to a new plan under `work_path`, partitioned by instalment; every instalment
    then appends its own partition. A run started again after a stop plans anew: it leaves out
    what was already appended and sees what has landed since. `work_path` also keeps the
    recorded keys from before the first run; returned are all rows appended since then.
    """
    targets = audit_targets(catalog_columns, registry, schemas).select(*KEY, "table_id")
    fact = sinks.read_sink(spark, fact_path, FACT_SCHEMA)
    start = sinks.checkpoint_copy(fact.select(*BATCH_KEY), f"{work_path}/start", reuse=True)
    day = load_day(F.col("ctl_loading"))
    month = F.coalesce(F.year(day) * 100 + F.month(day), F.lit(INSTALMENT_UNREADABLE))
    counted = batch_counts(landed_rows, targets, schemas, "succeeded_count")
    planned_path = f"{work_path}/planned-{uuid.uuid4().hex}"
    planned = new_batches(counted, fact).select(*FACT_COLUMNS, month.alias("instalment"))
    planned.repartition("instalment").write.partitionBy("instalment").parquet(planned_path)
    planned = spark.read.schema(planned.schema).parquet(planned_path)
    for m in sorted(r[0] for r in planned.select("instalment").distinct().collect()):
        part = planned.where(F.col("instalment") == m).select(*FACT_COLUMNS)
        sinks.append(part, fact_path, writer=f"instalment-{m}")
    final = sinks.read_sink(spark, fact_path, FACT_SCHEMA)
    return null_safe_join(final, start, BATCH_KEY, "left_anti")


def load_audit_parallel_sources(
    spark: SparkSession,
    landed_rows: DataFrame,
    catalog_columns: DataFrame,
    registry: DataFrame,
    fact_path: str,
    sources=SOURCES,
    only=None,
    prefix: str = SCHEMA_PREFIX,
) -> None:
    """Runs the audit of every source (its current and history schema) at the same time,
    each appending to the shared fact in its own writer folder. Sources cover disjoint
    tables, so the runs never hide each other's batches; a restarted run appends only
    what it had not yet recorded. `only` restricts the run to some sources."""

    def run(source):
        schemas = audited_schemas([source], prefix)
        fact = sinks.read_sink(spark, fact_path, FACT_SCHEMA)
        new = load_audit(landed_rows, catalog_columns, registry, fact, schemas)
        sinks.append(new, fact_path, writer=source)

    chosen = [s for s in sources if only is None or s in only]
    with ThreadPoolExecutor(max_workers=len(chosen)) as pool:
        for f in [pool.submit(run, s) for s in chosen]:
            f.result()


# Keeping the fact right ---------------------------------------------------------------


def fact_count_drift(fact: DataFrame, landed_rows: DataFrame, catalog_columns: DataFrame, schemas=None) -> DataFrame:
    """Recorded batches whose count differs from the batch's current number of rows."""
    tables = inventory.eligible(catalog_columns, schemas).select(*KEY)
    recorded = fact.distinct().join(tables, KEY, "left_semi")
    current = batch_counts(landed_rows, tables, schemas, "current_count")
    renamed = current.select(*[F.col(c).alias(f"__c_{c}") for c in current.columns])
    cond = reduce(lambda a, b: a & b, [recorded[c].eqNullSafe(F.col(f"__c_{c}")) for c in [*KEY, *AUDIT]])
    cur = recorded.join(renamed, cond, "left")
    out = cur.select(
        "table_id",
        *KEY,
        *AUDIT,
        F.col("succeeded_count").alias("recorded_count"),
        F.coalesce(F.col("__c_current_count"), F.lit(0)).cast("bigint").alias("current_count"),
    )
    return out.where(F.col("recorded_count") != F.col("current_count")).withColumn(
        "diff", F.col("current_count") - F.col("recorded_count")
    )


def fact_upsert_rows(
    fact: DataFrame, landed_rows: DataFrame, catalog_columns: DataFrame, registry: DataFrame, schemas=None
) -> DataFrame:
    """The fact after a merge: one row per batch key (table_id and audit values, NULL equal
    to NULL); current batches of registered eligible tables get their current count and
    are inserted when absent; all other keys keep their recorded row."""
    best = F.max(F.struct("succeeded_count", "schema_name", "table_name"))
    base = fact.groupBy(*BATCH_KEY).agg(best.alias("__b")).select(
        *BATCH_KEY,
        F.col("__b.schema_name").alias("schema_name"),
        F.col("__b.table_name").alias("table_name"),
        F.col("__b.succeeded_count").alias("succeeded_count"),
        F.lit(True).alias("__old"),
    )
    targets = audit_targets(catalog_columns, registry, schemas)
    cur = batch_counts(landed_rows, targets.select(*KEY, "table_id"), schemas, "current_count")
    # Tables that share one id share its keys; as among recorded rows, the largest count stands.
    best = F.max(F.struct("current_count", "schema_name", "table_name")).alias("__b")
    cur = cur.groupBy(*BATCH_KEY).agg(best).select(*BATCH_KEY, "__b.*")
    cur = cur.select(*[F.col(c).alias(f"__n_{c}") for c in cur.columns])
    cond = [base[k].eqNullSafe(F.col(f"__n_{k}")) for k in BATCH_KEY]
    merged = base.join(cur, reduce(lambda a, b: a & b, cond), "full_outer")
    old = F.col("__old").isNotNull()
    return merged.select(
        *[F.when(old, F.col(k)).otherwise(F.col(f"__n_{k}")).alias(k) for k in ["table_id"]],
        *[F.when(old, F.col(k)).otherwise(F.col(f"__n_{k}")).alias(k) for k in KEY],
        *[F.when(old, F.col(k)).otherwise(F.col(f"__n_{k}")).alias(k) for k in AUDIT],
        F.coalesce(F.col("__n_current_count"), F.col("succeeded_count")).cast("bigint").alias("succeeded_count"),
    )


def fact_upsert_counts(spark, landed_rows, catalog_columns, registry, fact_path, schemas=None) -> DataFrame:
    """Merges current counts into the stored fact in place; a second merge changes nothing."""
    fact = sinks.read_sink(spark, fact_path, FACT_SCHEMA)
    sinks.overwrite(fact_upsert_rows(fact, landed_rows, catalog_columns, registry, schemas), fact_path)
    return sinks.read_sink(spark, fact_path, FACT_SCHEMA)


def fact_duplicates(fact: DataFrame) -> DataFrame:
    """Fact rows repeated verbatim (NULL equal to NULL), with their number of copies."""
    groups = fact.groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") > 1)


def fact_dedup(spark: SparkSession, fact_path: str, report_path: str) -> DataFrame:
    """Writes the repeated-row report, then rewrites the fact with one copy of each row."""
    fact = sinks.read_sink(spark, fact_path, FACT_SCHEMA)
    fact_duplicates(fact).write.mode("overwrite").parquet(report_path)
    sinks.overwrite(fact.distinct(), fact_path)
    return spark.read.parquet(report_path)


def fact_table_summary(fact: DataFrame, registry: DataFrame) -> DataFrame:
    """What the load fact records per table: one row per (table_id, schema_name,
    table_name) of the fact, with its distinct batches, their rows (the largest count
    recorded for each batch, since repeated or stale rows are run artifacts), the range
    of load ids, and whether the registry holds that id under those names."""
    per_batch = fact.groupBy("table_id", *KEY, *AUDIT).agg(F.max("succeeded_count").alias("__n"))
    per_table = per_batch.groupBy("table_id", *KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("batches"),
        F.sum("__n").cast("bigint").alias("recorded_rows"),
        F.min("ctl_loading").alias("first_loading"),
        F.max("ctl_loading").alias("last_loading"),
    )
    known = registry.select("table_id", *KEY).distinct().withColumn("registered", F.lit(True))
    return per_table.join(known, ["table_id", *KEY], "left").select(
        "table_id", *KEY, "batches", "recorded_rows", "first_loading", "last_loading",
        F.coalesce(F.col("registered"), F.lit(False)).alias("registered"),
    )


# Jobs over a data folder ---------------------------------------------------------------


def _stage(spark: SparkSession, d: DataDir, purpose: str) -> tuple[str, str, str]:
    """A fresh workspace holding writable copies of the given registry and fact."""
    ws = sinks.new_workspace(spark, purpose)
    sinks.create_table(d.load_registry.select(*REGISTRY_SCHEMA.names), f"{ws}/registry")
    sinks.create_table(d.load_fact.select(*FACT_COLUMNS), f"{ws}/fact")
    return ws, f"{ws}/registry", f"{ws}/fact"


def load_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audits into a copy of the fact in a fresh workspace and returns the appended rows."""
    d = DataDir(spark, data_dir)
    ws = sinks.new_workspace(spark, "audit")
    sinks.create_table(d.load_fact.select(*FACT_COLUMNS), f"{ws}/fact")
    return record_new_batches(d.landed_rows, d.catalog_columns, d.load_registry, f"{ws}/fact", ws)[0]


def load_audit_legacy_match_job(spark: SparkSession, data_dir: str) -> DataFrame:
    d = DataDir(spark, data_dir)
    return load_audit_legacy_match(d.landed_rows, d.catalog_columns, d.load_registry, d.load_fact)


def batch_recount_job(spark: SparkSession, data_dir: str) -> DataFrame:
    d = DataDir(spark, data_dir)
    return batch_recount(d.landed_rows, d.catalog_columns, d.load_registry)


def load_run_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    d = DataDir(spark, data_dir)
    return load_run_summary(d.landed_rows, d.catalog_columns, d.table_ids, d.load_registry, d.load_fact)


def load_monitor_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    d = DataDir(spark, data_dir)
    ws, registry_path, fact_path = _stage(spark, d, "monitor")
    monitor_run(spark, d.landed_rows, d.catalog_columns, d.table_ids, registry_path, fact_path,
                f"{ws}/run_summary", run_ts=DEFAULT_RUN_TS)
    return sinks.read_sink(spark, fact_path, FACT_SCHEMA)


def audit_backfill_instalments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    d = DataDir(spark, data_dir)
    ws, _, fact_path = _stage(spark, d, "backfill")
    appended = audit_backfill_instalments(
        spark, d.landed_rows, d.catalog_columns, d.load_registry, fact_path, f"{ws}/backfill"
    )
    return sinks.checkpoint_copy(appended, f"{ws}/appended")


def load_audit_parallel_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    d = DataDir(spark, data_dir)
    ws, _, fact_path = _stage(spark, d, "parallel")
    load_audit_parallel_sources(spark, d.landed_rows, d.catalog_columns, d.load_registry, fact_path)
    final = sinks.read_sink(spark, fact_path, FACT_SCHEMA)
    return null_safe_join(final, d.load_fact.select(*BATCH_KEY), BATCH_KEY, "left_anti")


def fact_count_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    d = DataDir(spark, data_dir)
    return fact_count_drift(d.load_fact, d.landed_rows, d.catalog_columns)


def fact_upsert_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    d = DataDir(spark, data_dir)
    _, _, fact_path = _stage(spark, d, "upsert")
    return fact_upsert_counts(spark, d.landed_rows, d.catalog_columns, d.load_registry, fact_path)


def fact_table_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    d = DataDir(spark, data_dir)
    return fact_table_summary(d.load_fact, d.load_registry)


def fact_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    d = DataDir(spark, data_dir)
    ws, _, fact_path = _stage(spark, d, "dedup")
    return fact_dedup(spark, fact_path, f"{ws}/fact_repeats")


# Reference SQL (DuckDB) -----------------------------------------------------------------

def targets_sql(registry: str) -> str:
    return f"""
    SELECT t.schema_name, t.table_name, t.source_label, i.table_id
    FROM ({inventory.AUDITED_TABLES_SQL}) t
    LEFT JOIN (SELECT schema_name, table_name, min(table_id) AS table_id FROM {registry} GROUP BY ALL) i
      ON t.schema_name = i.schema_name AND t.table_name = i.table_name
    WHERE t.eligible
    """


def batches_sql(registry: str, count_col: str, registered_only: bool) -> str:
    where = "WHERE t.table_id IS NOT NULL" if registered_only else ""
    return f"""
    SELECT t.table_id, l.schema_name, l.table_name, l.ctl_loading, l.ctl_validfrom, l.file_name, l.archive_name,
           count(*)::BIGINT AS {count_col}
    FROM landed_rows l JOIN ({targets_sql(registry)}) t ON l.schema_name = t.schema_name AND l.table_name = t.table_name
    {where}
    GROUP BY ALL
    """


_NULL_SAFE_MATCH = """
      f.ctl_loading IS NOT DISTINCT FROM b.ctl_loading AND f.ctl_validfrom IS NOT DISTINCT FROM b.ctl_validfrom
      AND f.file_name IS NOT DISTINCT FROM b.file_name AND f.archive_name IS NOT DISTINCT FROM b.archive_name"""


def _audit_sql(registry: str) -> str:
    return f"""
    SELECT b.* FROM ({batches_sql(registry, "succeeded_count", True)}) b
    WHERE NOT EXISTS (SELECT 1 FROM load_fact f WHERE f.table_id = b.table_id AND {_NULL_SAFE_MATCH})
    """


# New batches per registered eligible table, matched null-safely per table id.
LOAD_AUDIT_SQL = _audit_sql("load_registry")

# The audit with the original matching: audit values of any fact row, plain equality.
LOAD_AUDIT_LEGACY_MATCH_SQL = f"""
SELECT b.* FROM ({batches_sql("load_registry", "succeeded_count", True)}) b
WHERE NOT EXISTS (SELECT 1 FROM load_fact f
                  WHERE f.ctl_loading = b.ctl_loading AND f.ctl_validfrom = b.ctl_validfrom
                    AND f.file_name = b.file_name AND f.archive_name = b.archive_name)
"""

# Every batch of every eligible table.
BATCH_RECOUNT_SQL = f"""
SELECT schema_name, table_name, table_id, ctl_loading, ctl_validfrom, file_name, archive_name, batch_rows
FROM ({batches_sql("load_registry", "batch_rows", False)})
"""

REFRESHED_REGISTRY_SQL = f"""
SELECT table_id, schema_name, table_name, source_label, reserved FROM load_registry
UNION ALL ({inventory.REGISTRY_REFRESH_SQL})
"""

# The fact after a monitoring run: given rows plus the audit against the refreshed registry.
LOAD_MONITOR_RUN_SQL = f"""
WITH refreshed AS ({REFRESHED_REGISTRY_SQL})
SELECT * FROM load_fact
UNION ALL
SELECT * FROM ({_audit_sql("refreshed")})
"""

# The one-row summary of a run from the given state.
LOAD_RUN_SUMMARY_SQL = f"""
WITH t AS ({inventory.AUDITED_TABLES_SQL}),
refreshed AS ({REFRESHED_REGISTRY_SQL}),
appended AS ({_audit_sql("refreshed")})
SELECT (SELECT count(*) FROM t)::BIGINT AS tables_found,
       (SELECT count(*) FROM table_ids)::BIGINT AS id_rows,
       (SELECT count(*) FROM t WHERE eligible)::BIGINT AS eligible_tables,
       (SELECT count(*) FROM t WHERE eligible AND NOT EXISTS (
            SELECT 1 FROM refreshed r WHERE r.schema_name = t.schema_name AND r.table_name = t.table_name))::BIGINT
           AS unregistered_tables,
       (SELECT count(*) FROM refreshed)::BIGINT AS registry_rows,
       ((SELECT count(*) FROM load_fact) + (SELECT count(*) FROM appended))::BIGINT AS fact_rows,
       (SELECT count(*) FROM appended)::BIGINT AS appended_rows,
       (SELECT count(*) FROM appended) > 0 AS changed,
       TIMESTAMP '2027-01-01 00:00:00' AS last_loaded_time,
       TIMESTAMP '2027-01-01 00:00:00' AS max_processed_date
"""

# Recorded batches whose count differs from the current number of landed rows.
FACT_COUNT_DRIFT_SQL = f"""
WITH cur AS ({batches_sql("load_registry", "current_count", False)}),
rec AS (SELECT DISTINCT f.* FROM load_fact f
        JOIN ({inventory.AUDITED_TABLES_SQL}) t ON f.schema_name = t.schema_name AND f.table_name = t.table_name
        WHERE t.eligible)
SELECT r.table_id, r.schema_name, r.table_name, r.ctl_loading, r.ctl_validfrom, r.file_name, r.archive_name,
       r.succeeded_count AS recorded_count, coalesce(c.current_count, 0)::BIGINT AS current_count,
       (coalesce(c.current_count, 0) - r.succeeded_count)::BIGINT AS diff
FROM rec r LEFT JOIN cur c
  ON r.schema_name = c.schema_name AND r.table_name = c.table_name
 AND r.ctl_loading IS NOT DISTINCT FROM c.ctl_loading AND r.ctl_validfrom IS NOT DISTINCT FROM c.ctl_validfrom
 AND r.file_name IS NOT DISTINCT FROM c.file_name AND r.archive_name IS NOT DISTINCT FROM c.archive_name
WHERE r.succeeded_count <> coalesce(c.current_count, 0)
"""

# The fact after merging in current counts: one row per batch key.
FACT_UPSERT_COUNTS_SQL = f"""
WITH base AS (
    SELECT table_id, ctl_loading, ctl_validfrom, file_name, archive_name,
           arg_max(struct_pack(s := schema_name, t := table_name, n := succeeded_count),
                   struct_pack(n := succeeded_count, s := schema_name, t := table_name)) AS r
    FROM load_fact GROUP BY ALL),
cur AS ({batches_sql("load_registry", "current_count", True)})
SELECT coalesce(b.table_id, c.table_id) AS table_id,
       CASE WHEN b.r IS NOT NULL THEN b.r.s ELSE c.schema_name END AS schema_name,
       CASE WHEN b.r IS NOT NULL THEN b.r.t ELSE c.table_name END AS table_name,
       CASE WHEN b.r IS NOT NULL THEN b.ctl_loading ELSE c.ctl_loading END AS ctl_loading,
       CASE WHEN b.r IS NOT NULL THEN b.ctl_validfrom ELSE c.ctl_validfrom END AS ctl_validfrom,
       CASE WHEN b.r IS NOT NULL THEN b.file_name ELSE c.file_name END AS file_name,
       CASE WHEN b.r IS NOT NULL THEN b.archive_name ELSE c.archive_name END AS archive_name,
       coalesce(c.current_count, b.r.n)::BIGINT AS succeeded_count
FROM base b FULL OUTER JOIN cur c
  ON b.table_id IS NOT DISTINCT FROM c.table_id
 AND b.ctl_loading IS NOT DISTINCT FROM c.ctl_loading AND b.ctl_validfrom IS NOT DISTINCT FROM c.ctl_validfrom
 AND b.file_name IS NOT DISTINCT FROM c.file_name AND b.archive_name IS NOT DISTINCT FROM c.archive_name
"""

# Fact rows repeated verbatim, with their number of copies.
FACT_DEDUP_SQL = """
SELECT *, count(*)::BIGINT AS copies FROM load_fact GROUP BY ALL HAVING count(*) > 1
"""

# Per table of the fact: distinct batches, rows by the largest count per batch, load-id range.
FACT_TABLE_SUMMARY_SQL = """
WITH b AS (SELECT table_id, schema_name, table_name, ctl_loading, ctl_validfrom, file_name, archive_name,
                  max(succeeded_count) AS n
           FROM load_fact GROUP BY ALL)
SELECT table_id, schema_name, table_name, count(*)::BIGINT AS batches, sum(n)::BIGINT AS recorded_rows,
       min(ctl_loading) AS first_loading, max(ctl_loading) AS last_loading,
       EXISTS (SELECT 1 FROM load_registry r WHERE r.table_id = b.table_id AND r.schema_name = b.schema_name
                                               AND r.table_name = b.table_name) AS registered
FROM b GROUP BY table_id, schema_name, table_name
"""
