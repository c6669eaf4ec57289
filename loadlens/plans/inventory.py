"""Which tables the audit covers, and the registry that gives them their ids.

Everything here works on catalog-sized relations (one row per table or column), never on
landed rows, except the landed row counts of `eligible_tables`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadlens.functions.loads import source_label
from loadlens.layout import AUDIT_COLUMNS, REGISTRY_COLUMNS, REGISTRY_SCHEMA, TABLE_KEY, audited_schemas
from loadlens.sources import sinks
from loadlens.sources.id_list import parse_table_id
from loadlens.sources.tables import DataDir

KEY = list(TABLE_KEY)


def audited_tables(catalog_columns: DataFrame, schemas=None) -> DataFrame:
    """One row per table of the audited schemas: schema_name, table_name, source_label,
    missing (the absent audit columns, in key order, compared case-sensitively) and
    eligible (none missing)."""
    schemas = audited_schemas() if schemas is None else list(schemas)
    cols = catalog_columns.where(F.col("schema_name").isin(schemas))
    has = [F.coalesce(F.bool_or(F.col("column_name") == F.lit(c)), F.lit(False)).alias(f"has_{c}") for c in AUDIT_COLUMNS]
    per_table = cols.groupBy(*KEY).agg(*has)
    missing = F.array_compact(F.array(*[F.when(~F.col(f"has_{c}"), F.lit(c)) for c in AUDIT_COLUMNS]))
    return per_table.select(
        *KEY,
        source_label(F.col("schema_name")).alias("source_label"),
        missing.alias("missing"),
        (F.size(missing) == 0).alias("eligible"),
    )


def eligible(catalog_columns: DataFrame, schemas=None) -> DataFrame:
    """(schema_name, table_name, source_label) of the tables that carry all audit columns."""
    return audited_tables(catalog_columns, schemas).where("eligible").select(*KEY, "source_label")


def registry_ids(registry: DataFrame) -> DataFrame:
    """The id the audit uses for each registered table: its smallest registry id."""
    return registry.groupBy(*KEY).agg(F.min("table_id").alias("table_id"))


def with_parsed_ids(table_ids: DataFrame) -> DataFrame:
    """The id list with the raw id text, the parsed id and snake-case names."""
    return table_ids.select(
        F.col("table_id").alias("table_id_text"),
        parse_table_id(F.col("table_id")).alias("table_id"),
        F.col("schemaName").alias("schema_name"),
        F.col("tableName").alias("table_name"),
    )


def valid_id_rows(table_ids: DataFrame, tables: DataFrame) -> DataFrame:
    """Distinct (table_id, schema_name, table_name) of id-list rows whose id parses and
    whose names equal a table's exactly."""
    parsed = with_parsed_ids(table_ids).where(F.col("table_id").isNotNull())
    known = parsed.join(tables.select(*KEY), KEY, "left_semi")
    return known.select("table_id", *KEY).distinct()


def unique_ids(valid: DataFrame) -> DataFrame:
    """Valid id rows without conflicts: tables listed with two ids, and tables sharing an
    id with another table, are left out."""
    per_table = valid.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_ids"))
    per_id = valid.groupBy("table_id").agg(F.count(F.lit(1)).alias("n_tables"))
    return (
        valid.join(per_table.where("n_ids = 1"), KEY, "left_semi")
        .join(per_id.where("n_tables = 1"), "table_id", "left_semi")
    )


def registry_rows(ids: DataFrame, tables: DataFrame) -> DataFrame:
    """Registry-shaped rows for (table_id, schema_name, table_name) pairs."""
    labelled = ids.join(tables.select(*KEY, "source_label"), KEY)
    return labelled.select(
        F.col("table_id").cast("bigint"),
        *KEY,
        "source_label",
        F.lit(None).cast("string").alias("reserved"),
    )


def registry_refresh_rows(
    catalog_columns: DataFrame, table_ids: DataFrame, registry: DataFrame, schemas=None
) -> DataFrame:
    """Registry rows to append: listed, conflict-free tables of the audited schemas that
    the registry does not yet hold under that id."""
    tables = audited_tables(catalog_columns, schemas)
    ids = unique_ids(valid_id_rows(table_ids, tables))
    new = ids.join(registry.select("table_id", *KEY), ["table_id", *KEY], "left_anti")
    return registry_rows(new, tables).select(*REGISTRY_COLUMNS)


def registry_rebuild_rows(catalog_columns: DataFrame, table_ids: DataFrame, schemas=None) -> DataFrame:
    """The whole registry built afresh from the catalog and the id list."""
    tables = audited_tables(catalog_columns, schemas)
    ids = unique_ids(valid_id_rows(table_ids, tables))
    return registry_rows(ids, tables).select(*REGISTRY_COLUMNS)


def quarantine_ids(catalog_columns: DataFrame, table_ids: DataFrame, quarantine_path: str, schemas=None) -> None:
    """Appends the id-list rows that a run can't use, with the reason, to the quarantine. A further
    copy of a good row is no reason to set it aside."""
    intake = id_list_intake(table_ids, catalog_columns, schemas)
    intake.where(F.col("reason").isin("bad_id", "unknown_table", "conflict")).write.mode("append").parquet(quarantine_path)


def registry_refresh(catalog_columns: DataFrame, table_ids: DataFrame, registry_path: str, work_path: str, schemas=None) -> DataFrame:
    """Appends to the registry what it lacks, keeping its rows, and quarantines unusable id rows under
    `work_path`. Returns the appended rows; a second run appends none."""
    spark = catalog_columns.sparkSession
    quarantine_ids(catalog_columns, table_ids, f"{work_path}/quarantine", schemas)
    registry = sinks.read_sink(spark, registry_path, REGISTRY_SCHEMA)
    new = sinks.checkpoint_copy(registry_refresh_rows(catalog_columns, table_ids, registry, schemas), f"{work_path}/new-registry-rows")
    sinks.append(new, registry_path)
    return new


def registry_rebuild(catalog_columns: DataFrame, table_ids: DataFrame, registry_path: str, quarantine_path: str, schemas=None) -> None:
    """Replaces the registry table's contents with the rebuilt rows and quarantines unusable id rows."""
    quarantine_ids(catalog_columns, table_ids, quarantine_path, schemas)
    sinks.overwrite(registry_rebuild_rows(catalog_columns, table_ids, schemas), registry_path)


def write_id_list_intake(intake: DataFrame, accepted_path: str, quarantine_path: str) -> None:
    """Writes accepted id rows and, separately, quarantined ones with their reason."""
    intake.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(accepted_path)
    intake.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)


def id_list_intake(table_ids: DataFrame, catalog_columns: DataFrame, schemas=None) -> DataFrame:
    """Every id-list row, sorted into accepted (reason NULL) or quarantined with the first
    reason that applies: bad_id, unknown_table, conflict, repeat."""
    tables = audited_tables(catalog_columns, schemas).select(*KEY, F.lit(True).alias("__known"))
    rows = with_parsed_ids(table_ids).join(tables, KEY, "left")
    usable = F.col("table_id").isNotNull() & F.col("__known").isNotNull()
    by_table = Window.partitionBy(*KEY)
    by_id = Window.partitionBy("table_id")
    ids_of_table = F.size(F.collect_set(F.when(usable, F.col("table_id"))).over(by_table))
    tables_of_id = F.size(
        F.collect_set(F.when(usable, F.struct(*KEY))).over(by_id)
    )
    same_row = Window.partitionBy("table_id_text", *KEY).orderBy(F.lit(1))
    staged = rows.select(
        "*",
        ids_of_table.alias("__ids"),
        tables_of_id.alias("__tables"),
        F.row_number().over(same_row).alias("__copy"),
    )
    reason = (
        F.when(F.col("table_id").isNull(), F.lit("bad_id"))
        .when(F.col("__known").isNull(), F.lit("unknown_table"))
        .when((F.col("__ids") > 1) | (F.col("__tables") > 1), F.lit("conflict"))
        .when(F.col("__copy") > 1, F.lit("repeat"))
    )
    return staged.select("table_id_text", "table_id", *KEY, reason.alias("reason"))


def eligible_tables(
    catalog_columns: DataFrame, registry: DataFrame, landed_rows: DataFrame, schemas=None
) -> DataFrame:
    """Inventory of the audited schemas: source label, missing audit columns, eligibility,
    registration and landed row count of each table."""
    tables = audited_tables(catalog_columns, schemas)
    schemas = audited_schemas() if schemas is None else list(schemas)
    counts = (
        landed_rows.where(F.col("schema_name").isin(schemas))
        .join(tables.select(*KEY), KEY, "left_semi")
        .groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("landed_rows"))
    )
    registered = registry.select(*KEY).distinct().withColumn("registered", F.lit(True))
    out = tables.join(registered, KEY, "left").join(counts, KEY, "left")
    return out.select(
        *KEY,
        "source_label",
        "missing",
        "eligible",
        F.coalesce(F.col("registered"), F.lit(False)).alias("registered"),
        F.coalesce(F.col("landed_rows"), F.lit(0)).cast("bigint").alias("landed_rows"),
    )


def unregistered_eligible_tables(
    catalog_columns: DataFrame, table_ids: DataFrame, registry: DataFrame, landed_rows: DataFrame, schemas=None
) -> DataFrame:
    """Eligible tables the audit skips for want of an id, even after a registry refresh,
    with what the id list says about them: not_listed, bad_id or conflict."""
    el = eligible(catalog_columns, schemas)
    refreshed = registry.select(*KEY).unionByName(
        registry_refresh_rows(catalog_columns, table_ids, registry, schemas).select(*KEY)
    )
    skipped = el.join(refreshed, KEY, "left_anti")
    listed = with_parsed_ids(table_ids).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("__listed"), F.count("table_id").alias("__parsed")
    )
    status = (
        F.when(F.col("__listed").isNull(), F.lit("not_listed"))
        .when(F.col("__parsed") == 0, F.lit("bad_id"))
        .otherwise(F.lit("conflict"))
    )
    schemas = audited_schemas() if schemas is None else list(schemas)
    counts = (
        landed_rows.where(F.col("schema_name").isin(schemas))
        .join(skipped.select(*KEY), KEY, "left_semi")
        .groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("landed_rows"))
    )
    return skipped.join(listed, KEY, "left").join(counts, KEY, "left").select(
        *KEY,
        status.alias("id_status"),
        F.coalesce(F.col("landed_rows"), F.lit(0)).cast("bigint").alias("landed_rows"),
    )


def registry_id_changes(table_ids: DataFrame, registry: DataFrame) -> DataFrame:
    """Tables whose listed id differs from an id the registry holds for them, also when the
    catalog no longer has the table."""
    listed = with_parsed_ids(table_ids).where("table_id IS NOT NULL").select(*KEY, F.col("table_id").alias("listed_id"))
    reg = registry.select(*KEY, F.col("table_id").alias("registry_id"))
    return (
        listed.join(reg, KEY)
        .where(F.col("registry_id") != F.col("listed_id"))
        .select(*KEY, "registry_id", "listed_id")
        .distinct()
    )


def registry_orphans(registry: DataFrame, catalog_columns: DataFrame, fact: DataFrame) -> DataFrame:
    """Registry entries whose table is gone from the catalog, with the fact rows still
    referring to their id."""
    present = catalog_columns.select(*KEY).distinct()
    orphans = (
        registry.select("table_id", *KEY, "source_label").distinct().join(present, KEY, "left_anti")
    )
    refs = (
        fact.join(orphans.select("table_id").distinct(), "table_id", "left_semi")
        .groupBy("table_id")
        .agg(F.count(F.lit(1)).alias("fact_rows"), F.max("ctl_loading").alias("last_loading"))
    )
    return orphans.join(refs, "table_id", "left").select(
        "table_id",
        *KEY,
        "source_label",
        F.coalesce(F.col("fact_rows"), F.lit(0)).cast("bigint").alias("fact_rows"),
        F.col("last_loading").cast("bigint"),
    )


# Jobs over a data folder ---------------------------------------------------------------


def registry_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refreshes a copy of the registry in a fresh workspace and returns the appended rows."""
    d = DataDir(spark, data_dir)
    ws = sinks.new_workspace(spark, "refresh")
    sinks.create_table(d.load_registry.select(*REGISTRY_COLUMNS), f"{ws}/registry")
    return registry_refresh(d.catalog_columns, d.table_ids, f"{ws}/registry", ws)


def id_list_intake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorts the id list, writes accepted and quarantined rows to a fresh workspace, and
    returns every row with its reason."""
    d = DataDir(spark, data_dir)
    ws = sinks.new_workspace(spark, "id-list")
    intake = sinks.checkpoint_copy(id_list_intake(d.table_ids, d.catalog_columns), f"{ws}/intake")
    write_id_list_intake(intake, f"{ws}/accepted", f"{ws}/quarantine")
    return intake


def eligible_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    d = DataDir(spark, data_dir)
    return eligible_tables(d.catalog_columns, d.load_registry, d.landed_rows)


def unregistered_eligible_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    d = DataDir(spark, data_dir)
    return unregistered_eligible_tables(d.catalog_columns, d.table_ids, d.load_registry, d.landed_rows)


def registry_rebuild_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuilds a registry table in a fresh workspace and returns what was written."""
    d = DataDir(spark, data_dir)
    ws = sinks.new_workspace(spark, "rebuild")
    path = f"{ws}/registry"
    sinks.create_table(d.load_registry.select(*REGISTRY_COLUMNS), path)
    registry_rebuild(d.catalog_columns, d.table_ids, path, f"{ws}/quarantine")
    return sinks.read_sink(spark, path, REGISTRY_SCHEMA)


def registry_id_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    d = DataDir(spark, data_dir)
    return registry_id_changes(d.table_ids, d.load_registry)


def registry_orphans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    d = DataDir(spark, data_dir)
    return registry_orphans(d.load_registry, d.catalog_columns, d.load_fact)


# Reference SQL (DuckDB) -----------------------------------------------------------------

# The twelve audited schemas as an SQL list.
AUDITED_SCHEMAS_SQL = (
    "('lz_repl_pension', 'lz_repl_assetmgmt', 'lz_repl_realty', 'lz_repl_broker', 'lz_repl_bank', "
    "'lz_repl_insure', 'lz_repl_pension_hist', 'lz_repl_assetmgmt_hist', 'lz_repl_realty_hist', "
    "'lz_repl_broker_hist', 'lz_repl_bank_hist', 'lz_repl_insure_hist')"
)

# Tables of the audited schemas with source label, missing audit columns and eligibility.
AUDITED_TABLES_SQL = f"""
SELECT schema_name, table_name,
       regexp_extract(regexp_replace(schema_name, '_hist$', ''), '([^_]*)$', 1) AS source_label,
       list_concat(
           CASE WHEN has_l THEN []::VARCHAR[] ELSE ['ctl_loading'] END,
           CASE WHEN has_v THEN []::VARCHAR[] ELSE ['ctl_validfrom'] END,
           CASE WHEN has_f THEN []::VARCHAR[] ELSE ['file_name'] END,
           CASE WHEN has_a THEN []::VARCHAR[] ELSE ['archive_name'] END) AS missing,
       has_l AND has_v AND has_f AND has_a AS eligible
FROM (
    SELECT schema_name, table_name,
           bool_or(column_name = 'ctl_loading') AS has_l, bool_or(column_name = 'ctl_validfrom') AS has_v,
           bool_or(column_name = 'file_name') AS has_f, bool_or(column_name = 'archive_name') AS has_a
    FROM catalog_columns WHERE schema_name IN {AUDITED_SCHEMAS_SQL}
    GROUP BY schema_name, table_name)
"""

# The id list with raw text, parsed id and snake-case names.
PARSED_IDS_SQL = """
SELECT table_id AS table_id_text,
       CASE WHEN regexp_full_match(trim(table_id), '[+-]?[0-9]+') THEN try_cast(trim(table_id) AS BIGINT) END AS table_id,
       schemaName AS schema_name, tableName AS table_name
FROM table_ids
"""

# Conflict-free valid (table_id, schema_name, table_name) of the id list.
UNIQUE_IDS_SQL = f"""
WITH t AS ({AUDITED_TABLES_SQL}),
v AS (SELECT DISTINCT p.table_id, p.schema_name, p.table_name
      FROM ({PARSED_IDS_SQL}) p JOIN t ON p.schema_name = t.schema_name AND p.table_name = t.table_name
      WHERE p.table_id IS NOT NULL),
one_id AS (SELECT schema_name, table_name FROM v GROUP BY ALL HAVING count(*) = 1),
one_table AS (SELECT table_id FROM v GROUP BY ALL HAVING count(*) = 1)
SELECT v.* FROM v
JOIN one_id o ON v.schema_name = o.schema_name AND v.table_name = o.table_name
JOIN one_table u ON v.table_id = u.table_id
"""

# Registry rows a refresh appends.
REGISTRY_REFRESH_SQL = f"""
WITH t AS ({AUDITED_TABLES_SQL}), ids AS ({UNIQUE_IDS_SQL})
SELECT ids.table_id, ids.schema_name, ids.table_name, t.source_label, NULL::VARCHAR AS reserved
FROM ids JOIN t ON ids.schema_name = t.schema_name AND ids.table_name = t.table_name
WHERE NOT EXISTS (SELECT 1 FROM load_registry r
                  WHERE r.table_id = ids.table_id AND r.schema_name = ids.schema_name AND r.table_name = ids.table_name)
"""

# The registry rebuilt from the catalog and the id list alone.
REGISTRY_REBUILD_SQL = f"""
WITH t AS ({AUDITED_TABLES_SQL}), ids AS ({UNIQUE_IDS_SQL})
SELECT ids.table_id, ids.schema_name, ids.table_name, t.source_label, NULL::VARCHAR AS reserved
FROM ids JOIN t ON ids.schema_name = t.schema_name AND ids.table_name = t.table_name
"""

# Every id-list row with the first quarantine reason that applies, NULL when accepted.
ID_LIST_INTAKE_SQL = f"""
WITH t AS ({AUDITED_TABLES_SQL}),
k AS (SELECT p.*, t.schema_name IS NOT NULL AS known
      FROM ({PARSED_IDS_SQL}) p LEFT JOIN t ON p.schema_name = t.schema_name AND p.table_name = t.table_name),
u AS (SELECT * FROM k WHERE table_id IS NOT NULL AND known),
ct AS (SELECT schema_name, table_name FROM u GROUP BY ALL HAVING count(DISTINCT table_id) > 1),
ci AS (SELECT table_id FROM u GROUP BY ALL HAVING count(DISTINCT struct_pack(schema_name, table_name)) > 1)
SELECT table_id_text, table_id, schema_name, table_name,
       CASE WHEN table_id IS NULL THEN 'bad_id'
            WHEN NOT known THEN 'unknown_table'
            WHEN EXISTS (SELECT 1 FROM ct WHERE ct.schema_name = k.schema_name AND ct.table_name = k.table_name)
              OR table_id IN (SELECT table_id FROM ci) THEN 'conflict'
            WHEN row_number() OVER (PARTITION BY table_id_text, schema_name, table_name) > 1 THEN 'repeat'
       END AS reason
FROM k
"""

# Inventory of the audited schemas.
ELIGIBLE_TABLES_SQL = f"""
WITH t AS ({AUDITED_TABLES_SQL}),
n AS (SELECT schema_name, table_name, count(*) AS c FROM landed_rows GROUP BY ALL)
SELECT t.schema_name, t.table_name, t.source_label, t.missing, t.eligible,
       EXISTS (SELECT 1 FROM load_registry r WHERE r.schema_name = t.schema_name AND r.table_name = t.table_name)
           AS registered,
       coalesce(n.c, 0)::BIGINT AS landed_rows
FROM t LEFT JOIN n ON t.schema_name = n.schema_name AND t.table_name = n.table_name
"""

# Eligible tables left without an id after a refresh, and why.
UNREGISTERED_ELIGIBLE_TABLES_SQL = f"""
WITH t AS ({AUDITED_TABLES_SQL}), added AS ({REGISTRY_REFRESH_SQL}),
skipped AS (
    SELECT t.schema_name, t.table_name FROM t
    WHERE t.eligible
      AND NOT EXISTS (SELECT 1 FROM load_registry r WHERE r.schema_name = t.schema_name AND r.table_name = t.table_name)
      AND NOT EXISTS (SELECT 1 FROM added a WHERE a.schema_name = t.schema_name AND a.table_name = t.table_name)),
listed AS (SELECT schema_name, table_name, count(*) AS n, count(table_id) AS parsed
           FROM ({PARSED_IDS_SQL}) GROUP BY ALL),
cnt AS (SELECT schema_name, table_name, count(*) AS c FROM landed_rows GROUP BY ALL)
SELECT s.schema_name, s.table_name,
       CASE WHEN l.n IS NULL THEN 'not_listed' WHEN l.parsed = 0 THEN 'bad_id' ELSE 'conflict' END AS id_status,
       coalesce(cnt.c, 0)::BIGINT AS landed_rows
FROM skipped s
LEFT JOIN listed l ON s.schema_name = l.schema_name AND s.table_name = l.table_name
LEFT JOIN cnt ON s.schema_name = cnt.schema_name AND s.table_name = cnt.table_name
"""

# Listed ids that differ from a registry id for the same table.
REGISTRY_ID_CHANGES_SQL = f"""
SELECT DISTINCT v.schema_name, v.table_name, r.table_id AS registry_id, v.table_id AS listed_id
FROM ({PARSED_IDS_SQL}) v JOIN load_registry r ON v.schema_name = r.schema_name AND v.table_name = r.table_name
WHERE r.table_id <> v.table_id
"""

# Registry rows whose table is gone from the catalog, with the fact rows that refer to them.
REGISTRY_ORPHANS_SQL = """
WITH o AS (
    SELECT DISTINCT table_id, schema_name, table_name, source_label FROM load_registry r
    WHERE NOT EXISTS (SELECT 1 FROM catalog_columns c WHERE c.schema_name = r.schema_name AND c.table_name = r.table_name)),
f AS (SELECT table_id, count(*) AS n, max(ctl_loading) AS last_loading FROM load_fact GROUP BY ALL)
SELECT o.table_id, o.schema_name, o.table_name, o.source_label, coalesce(f.n, 0)::BIGINT AS fact_rows, f.last_loading
FROM o LEFT JOIN f ON o.table_id = f.table_id
"""
