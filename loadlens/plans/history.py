"""What the landing zone held over time: ids of tables, batches that grew, states of records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadlens.layout import AUDIT_COLUMNS, TABLE_KEY
from loadlens.operators.aggregates import combined_by_key
from loadlens.operators.joins import null_safe_join
from loadlens.plans import inventory
from loadlens.sources.id_list import parse_table_id
from loadlens.sources.tables import DataDir

KEY = list(TABLE_KEY)
BATCH = [*TABLE_KEY, *AUDIT_COLUMNS]
DELETED = "coalesce(op_type = 'D', false) AS deleted"


def registry_history(snapshots: DataFrame) -> DataFrame:
    """Every id that a table has held, with the first run that saw it in the registry and the
    first that saw it in the id list.

    `snapshots` stacks both lists as each run saw them (run_id, run_ts, origin 'registry' or
    'id_list', table_id as text and the table key). Rows without a readable id or a full name
    are left out; ' 10' and '10' are one id. An id that came back keeps its first run.
    """
    ids = snapshots.withColumn("table_id", parse_table_id(F.col("table_id"))).where(
        F.col("origin").isin("registry", "id_list") & F.col("table_id").isNotNull()
        & F.col("schema_name").isNotNull() & F.col("table_name").isNotNull()
    )

    def first_run(origin: str) -> Column:
        return F.min(F.when(F.col("origin") == origin, F.struct("run_ts", "run_id")))

    firsts = ids.groupBy(*KEY, "table_id").agg(first_run("registry").alias("registry"), first_run("id_list").alias("list"))
    return firsts.select(
        *KEY,
        "table_id",
        F.col("registry.run_id").alias("first_registry_run"),
        F.col("registry.run_ts").alias("first_registry_ts"),
        F.col("list.run_id").alias("first_list_run"),
        F.col("list.run_ts").alias("first_list_ts"),
    )


def batch_growth(fact: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Recorded batches that have more landed rows now than the fact says, and the loads that
    brought the rows beyond the recorded ones, in order of arrival.

    Arrivals are counted per batch and load before anything is joined or sorted, so the rest
    works on one row per load. A batch recorded more than once counts with its largest count.
    """
    recorded = fact.groupBy(*BATCH).agg(F.max("succeeded_count").alias("recorded_count"))
    loads = arrivals.groupBy(*BATCH, "write_id").agg(F.count("*").alias("rows"), F.min("arrived_at").alias("first_at"))
    until_now = Window.partitionBy(*BATCH).orderBy("first_at", "write_id").rowsBetween(Window.unboundedPreceding, 0)
    running = loads.select(*BATCH, "write_id", F.sum("rows").over(until_now).alias("so_far"))
    beyond = null_safe_join(running, recorded, BATCH, "inner").where("so_far > recorded_count")
    added = F.array_sort(F.collect_list(F.struct("so_far", "write_id")))
    return beyond.groupBy(*BATCH, "recorded_count").agg(
        F.max("so_far").alias("current_count"), added.getField("write_id").alias("added_by")
    )


def replica_current_records(landed_rows: DataFrame) -> DataFrame:
    """The records that each replica table holds after all landed inserts, updates and deletes.

    The latest row of a record is the one valid from the latest time, then of the latest
    load; among equals a delete wins, then the greatest payload. It is a combinable maximum,
    so each task passes on one row per record, however often the record was updated.
    """
    latest = F.max(F.struct("ctl_validfrom", "ctl_loading", F.expr(DELETED), "payload")).alias("latest")
    records = landed_rows.groupBy(*KEY, "rec_id").agg(latest).where("NOT latest.deleted")
    return records.select(*KEY, "rec_id", "latest.payload", "latest.ctl_validfrom", "latest.ctl_loading")


def replica_history(landed_rows: DataFrame) -> DataFrame:
    """Every state that a replica record had, with the time from which and until which it lasted.

    Of the rows valid from the same time only the one that `replica_current_records` prefers
    counts. Rows that repeat the state before them don't begin a new one. `valid_from` is NULL
    for a state without a known beginning, `valid_to` for one that still lasts.
    """
    versions = landed_rows.select(*KEY, "rec_id", "ctl_validfrom", F.struct("ctl_loading", F.expr(DELETED), "payload").alias("last"))
    at_time = combined_by_key(versions, [*KEY, "rec_id"], ["ctl_validfrom"], {"last": F.max})
    in_time = Window.partitionBy(*KEY, "rec_id").orderBy("ctl_validfrom")
    state = F.struct("last.deleted", F.when(~F.col("last.deleted"), F.col("last.payload")).alias("payload"))
    states = at_time.select(*KEY, "rec_id", "ctl_validfrom", state.alias("state"))
    begins = states.withColumn("before", F.lag("state").over(in_time)).where(~F.col("state").eqNullSafe(F.col("before")))
    return begins.withColumn("valid_to", F.lead("ctl_validfrom").over(in_time)).where("NOT state.deleted").select(
        *KEY, "rec_id", F.col("ctl_validfrom").alias("valid_from"), "valid_to", "state.payload"
    )


def load_effects(landed_rows: DataFrame) -> DataFrame:
    """Per load of a replica table, its rows and how many records it created, changed and removed.

    A record's state after a load is its preferred row among all loads up to that one, so a
    late load that brings only outdated versions has no effect. Each load is first reduced to
    one row per record; only those are put in order.
    """
    version = F.struct("ctl_validfrom", "ctl_loading", F.expr(DELETED), "payload")
    versions = landed_rows.select(*KEY, "rec_id", "ctl_loading", F.lit(1).cast("long").alias("rows"), version.alias("newest"))
    brought = combined_by_key(versions, [*KEY, "rec_id"], ["ctl_loading"], {"rows": F.sum, "newest": F.max})
    by_load = Window.partitionBy(*KEY, "rec_id").orderBy("ctl_loading")
    after = brought.withColumn("after", F.max("newest").over(by_load))
    states = after.withColumn("before", F.lag("after").over(by_load))
    existed, exists = F.expr("NOT coalesce(before.deleted, true)"), F.expr("NOT after.deleted")
    differs = ~F.col("before.payload").eqNullSafe(F.col("after.payload"))
    return states.groupBy(*KEY, "ctl_loading").agg(
        F.sum("rows").alias("rows_landed"),
        F.count_if(exists & ~existed).alias("created"),
        F.count_if(exists & existed & differs).alias("changed"),
        F.count_if(existed & ~exists).alias("removed"),
    )


def registry_id_changes_over_time(snapshots: DataFrame) -> DataFrame:
    """Per table, its registry ids in order of time as an array of (since, table_id), one entry
    per change. Among ids that one run shows, the smallest counts; among runs at one time, the
    last. An id holds until a later run shows another one."""
    ids = snapshots.where("origin = 'registry' AND schema_name IS NOT NULL AND table_name IS NOT NULL")
    ids = ids.select(*KEY, "run_ts", "run_id", parse_table_id(F.col("table_id")).alias("table_id")).where("table_id IS NOT NULL")
    per_run = ids.groupBy(*KEY, "run_ts", "run_id").agg(F.min("table_id").alias("table_id"))
    per_time = per_run.groupBy(*KEY, "run_ts").agg(F.max_by("table_id", "run_id").alias("table_id"))
    before = F.lag("table_id").over(Window.partitionBy(*KEY).orderBy("run_ts"))
    changes = per_time.withColumn("before", before).where("before IS NULL OR before <> table_id")
    entry = F.struct(F.col("run_ts").alias("since"), "table_id")
    return changes.groupBy(*KEY).agg(F.array_sort(F.collect_list(entry)).alias("ids"))


def batch_table_ids(arrivals: DataFrame, snapshots: DataFrame, catalog_columns: DataFrame, schemas=None) -> DataFrame:
    """Every batch of the eligible tables with the id its table had in the registry when the
    batch's first row arrived (NULL if it had none yet), and the table's latest id.

    The few id changes of a table travel as one array, so the lookup is a join on the table
    name that neither multiplies batches nor sorts the batches of a large table in one task.
    """
    tables = inventory.eligible(catalog_columns, schemas).select(*KEY)
    batches = arrivals.join(tables, KEY, "left_semi").groupBy(*BATCH).agg(F.min("arrived_at").alias("first_arrival"))
    held = F.filter("ids", lambda entry: entry["since"] <= F.col("first_arrival"))
    return batches.join(registry_id_changes_over_time(snapshots), KEY, "left").select(
        *BATCH, "first_arrival",
        F.try_element_at(held, F.lit(-1))["table_id"].alias("id_at_load"),
        F.try_element_at("ids", F.lit(-1))["table_id"].alias("latest_id"),
    )


# Jobs over a data folder ---------------------------------------------------------------


def registry_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry_history(DataDir(spark, data_dir).id_snapshots)


def batch_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    d = DataDir(spark, data_dir)
    return batch_growth(d.load_fact, d.landed_arrivals)


def replica_current_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return replica_current_records(DataDir(spark, data_dir).landed_rows)


def replica_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return replica_history(DataDir(spark, data_dir).landed_rows)


def load_effects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_effects(DataDir(spark, data_dir).landed_rows)


def batch_table_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    d = DataDir(spark, data_dir)
    return batch_table_ids(d.landed_arrivals, d.id_snapshots, d.catalog_columns)


# Reference SQL (DuckDB) -----------------------------------------------------------------

# First run per table, id and origin.
REGISTRY_HISTORY_SQL = """
WITH ids AS (
    SELECT schema_name, table_name, TRY_CAST(trim(table_id, ' ') AS BIGINT) AS id, origin, run_id, run_ts
    FROM id_snapshots
    WHERE schema_name IS NOT NULL AND table_name IS NOT NULL AND regexp_full_match(trim(table_id, ' '), '[+-]?[0-9]+')),
firsts AS (
    SELECT * FROM ids WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY schema_name, table_name, id, origin ORDER BY run_ts, run_id) = 1),
held AS (SELECT DISTINCT schema_name, table_name, id FROM firsts WHERE origin IN ('registry', 'id_list'))
SELECT h.schema_name, h.table_name, h.id AS table_id, r.run_id AS first_registry_run, r.run_ts AS first_registry_ts,
       l.run_id AS first_list_run, l.run_ts AS first_list_ts
FROM held h
LEFT JOIN firsts r ON r.origin = 'registry' AND (r.schema_name, r.table_name, r.id) = (h.schema_name, h.table_name, h.id)
LEFT JOIN firsts l ON l.origin = 'id_list' AND (l.schema_name, l.table_name, l.id) = (h.schema_name, h.table_name, h.id)
"""

# Batches with more arrived rows than recorded, and the loads past the recorded count.
BATCH_GROWTH_SQL = """
WITH recorded AS (
    SELECT schema_name, table_name, ctl_loading, ctl_validfrom, file_name, archive_name, max(succeeded_count) AS n
    FROM load_fact GROUP BY ALL),
loads AS (
    SELECT schema_name, table_name, ctl_loading, ctl_validfrom, file_name, archive_name, write_id,
           count(*) AS n, min(arrived_at) AS first_at
    FROM landed_arrivals GROUP BY ALL),
running AS (
    SELECT *, sum(n) OVER (PARTITION BY schema_name, table_name, ctl_loading, ctl_validfrom, file_name, archive_name
                           ORDER BY first_at, write_id NULLS FIRST ROWS UNBOUNDED PRECEDING)::BIGINT AS so_far
    FROM loads)
SELECT r.schema_name, r.table_name, r.ctl_loading, r.ctl_validfrom, r.file_name, r.archive_name,
       r.n AS recorded_count, max(w.so_far) AS current_count, list(w.write_id ORDER BY w.so_far) AS added_by
FROM recorded r JOIN running w
  ON r.schema_name IS NOT DISTINCT FROM w.schema_name AND r.table_name IS NOT DISTINCT FROM w.table_name
 AND r.ctl_loading IS NOT DISTINCT FROM w.ctl_loading AND r.ctl_validfrom IS NOT DISTINCT FROM w.ctl_validfrom
 AND r.file_name IS NOT DISTINCT FROM w.file_name AND r.archive_name IS NOT DISTINCT FROM w.archive_name
WHERE w.so_far > r.n
GROUP BY ALL
"""

# The latest row of every record, unless it deletes the record.
REPLICA_CURRENT_RECORDS_SQL = """
SELECT schema_name, table_name, rec_id, payload, ctl_validfrom, ctl_loading
FROM (SELECT *, row_number() OVER (
                  PARTITION BY schema_name, table_name, rec_id
                  ORDER BY ctl_validfrom DESC NULLS LAST, ctl_loading DESC NULLS LAST,
                           op_type IS NOT DISTINCT FROM 'D' DESC, payload DESC NULLS LAST) AS place
      FROM landed_rows)
WHERE place = 1 AND op_type IS DISTINCT FROM 'D'
"""

# Changes of every record's state, each lasting until the next one; times without a record are dropped.
REPLICA_HISTORY_SQL = """
WITH counting AS (
    SELECT schema_name, table_name, rec_id, ctl_validfrom, op_type IS NOT DISTINCT FROM 'D' AS deleted,
           CASE WHEN op_type IS DISTINCT FROM 'D' THEN payload END AS payload
    FROM landed_rows
    QUALIFY row_number() OVER (PARTITION BY schema_name, table_name, rec_id, ctl_validfrom
                               ORDER BY ctl_loading DESC NULLS LAST, op_type IS NOT DISTINCT FROM 'D' DESC,
                                        landed_rows.payload DESC NULLS LAST) = 1),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY schema_name, table_name, rec_id ORDER BY ctl_validfrom NULLS FIRST) AS place
    FROM counting),
changes AS (
    SELECT n.* FROM numbered n
    LEFT JOIN numbered b ON (b.schema_name, b.table_name, b.rec_id, b.place) = (n.schema_name, n.table_name, n.rec_id, n.place - 1)
    WHERE b.place IS NULL OR b.deleted <> n.deleted OR b.payload IS DISTINCT FROM n.payload),
lasting AS (
    SELECT *, lead(ctl_validfrom) OVER (PARTITION BY schema_name, table_name, rec_id ORDER BY place) AS valid_to FROM changes)
SELECT schema_name, table_name, rec_id, ctl_validfrom AS valid_from, valid_to, payload FROM lasting WHERE NOT deleted
"""

# States before and after each load, from the best-ranked row among all loads so far.
LOAD_EFFECTS_SQL = """
WITH ranked AS (
    SELECT schema_name, table_name, rec_id, ctl_loading, op_type IS DISTINCT FROM 'D' AS live, payload,
           row_number() OVER (PARTITION BY schema_name, table_name, rec_id
                              ORDER BY ctl_validfrom NULLS FIRST, ctl_loading NULLS FIRST,
                                       op_type IS NOT DISTINCT FROM 'D', payload NULLS FIRST) AS place
    FROM landed_rows),
loads AS (
    SELECT schema_name, table_name, rec_id, ctl_loading, count(*) AS n, max(place) AS top FROM ranked GROUP BY ALL),
tops AS (
    SELECT *, max(top) OVER (PARTITION BY schema_name, table_name, rec_id ORDER BY ctl_loading NULLS FIRST) AS now_place,
           max(top) OVER (PARTITION BY schema_name, table_name, rec_id ORDER BY ctl_loading NULLS FIRST
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS old_place
    FROM loads)
SELECT t.schema_name, t.table_name, t.ctl_loading, sum(t.n)::BIGINT AS rows_landed,
       count(*) FILTER (a.live AND NOT coalesce(b.live, false)) AS created,
       count(*) FILTER (a.live AND b.live AND a.payload IS DISTINCT FROM b.payload) AS changed,
       count(*) FILTER (NOT a.live AND b.live) AS removed
FROM tops t
JOIN ranked a ON (a.schema_name, a.table_name, a.rec_id, a.place) = (t.schema_name, t.table_name, t.rec_id, t.now_place)
LEFT JOIN ranked b ON (b.schema_name, b.table_name, b.rec_id, b.place) = (t.schema_name, t.table_name, t.rec_id, t.old_place)
GROUP BY ALL
"""

# The newest registry entry at a batch's first arrival, and the newest of all.
BATCH_TABLE_IDS_SQL = f"""
WITH t AS ({inventory.AUDITED_TABLES_SQL}),
entries AS (
    SELECT schema_name, table_name, run_ts, run_id, TRY_CAST(trim(table_id, ' ') AS BIGINT) AS id
    FROM id_snapshots WHERE origin = 'registry' AND regexp_full_match(trim(table_id, ' '), '[+-]?[0-9]+')),
batches AS (
    SELECT schema_name, table_name, ctl_loading, ctl_validfrom, file_name, archive_name, min(arrived_at) AS first_arrival
    FROM landed_arrivals SEMI JOIN (SELECT * FROM t WHERE eligible) USING (schema_name, table_name) GROUP BY ALL)
SELECT b.*,
       (SELECT id FROM entries e WHERE (e.schema_name, e.table_name) = (b.schema_name, b.table_name)
          AND id IS NOT NULL AND run_ts <= first_arrival ORDER BY run_ts DESC, run_id DESC, id LIMIT 1) AS id_at_load,
       (SELECT id FROM entries e WHERE (e.schema_name, e.table_name) = (b.schema_name, b.table_name)
          AND id IS NOT NULL ORDER BY run_ts DESC, run_id DESC, id LIMIT 1) AS latest_id
FROM batches b
"""
