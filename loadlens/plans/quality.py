"""Health reports over the landing zone.

Almost every report starts from `table_batches`: the landed rows of the tables of
interest, counted per table and batch in one scan. The scan reads only the key and audit
columns with the schema filter pushed into Parquet, and the count is pre-aggregated in
every task, so a table holding a large share of all rows costs no more shuffle than any
other. Later steps work at batch grain.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadlens.functions.loads import load_day, side, source_label
from loadlens.layout import AUDIT_COLUMNS, HIST_SUFFIX, TABLE_KEY, audited_schemas
from loadlens.operators.aggregates import row_copies, top_k_per_group
from loadlens.operators.joins import null_safe_join
from loadlens.plans import audit, inventory
from loadlens.sources import sinks
from loadlens.sources.tables import DataDir

KEY = list(TABLE_KEY)
AUDIT = list(AUDIT_COLUMNS)
BATCH = [*KEY, *AUDIT]

# Date the staleness report is taken on by default, and the days a table may go without a load.
STALE_AS_OF = dt.date(2027, 1, 1)
STALE_MAX_DAYS = 30
# Number of files kept per source by the largest-files report.
TOP_FILES = 10
# Outlier rule: tables need this many batches; a batch is flagged beyond this many MADs.
OUTLIER_MIN_BATCHES = 5
OUTLIER_MADS = 5.0


def _schemas(schemas):
    return audited_schemas() if schemas is None else list(schemas)


def table_batches(
    landed_rows: DataFrame,
    catalog_columns: DataFrame,
    registry: DataFrame | None = None,
    schemas=None,
    eligible_only: bool = True,
) -> DataFrame:
    """Rows per table and batch: table key, source_label, table_id (when a registry is
    given; NULL for unregistered tables), the audit columns and `rows`."""
    tables = inventory.audited_tables(catalog_columns, schemas)
    if eligible_only:
        tables = tables.where("eligible")
    tables = tables.select(*KEY, "source_label")
    if registry is not None:
        tables = tables.join(inventory.registry_ids(registry), KEY, "left")
    return audit.batch_counts(landed_rows, tables, schemas, "rows")


def shared_batches(landed_rows, catalog_columns, registry, fact, schemas=None) -> DataFrame:
    """Batches found in both a current table and its history twin, with each side's row
    count and whether the fact records it for that side."""
    b = table_batches(landed_rows, catalog_columns, registry, schemas)
    recorded = fact.select(*audit.BATCH_KEY).distinct().withColumn("__rec", F.lit(True))
    b = null_safe_join(b, recorded, audit.BATCH_KEY, "left")
    b = b.withColumn("recorded", F.col("__rec").isNotNull() & F.col("table_id").isNotNull())
    is_hist = F.col("schema_name").endswith(HIST_SUFFIX)
    cur = b.where(~is_hist).select("source_label", "table_name", *AUDIT,
                                   F.col("rows").alias("current_rows"), F.col("recorded").alias("recorded_current"))
    hist = b.where(is_hist).select("source_label", "table_name", *AUDIT,
                                   F.col("rows").alias("hist_rows"), F.col("recorded").alias("recorded_hist"))
    pair_key = ["source_label", "table_name", *AUDIT]
    h = hist.select(*[F.col(c).alias(f"__h_{c}") for c in hist.columns])
    cond = [cur[c].eqNullSafe(h[f"__h_{c}"]) for c in pair_key]
    joined = cur.join(h, reduce(lambda x, y: x & y, cond), "inner")
    return joined.select(
        "source_label", "table_name", *AUDIT,
        "current_rows", F.col("__h_hist_rows").alias("hist_rows"),
        "recorded_current", F.col("__h_recorded_hist").alias("recorded_hist"),
    )


def late_batches(landed_rows, catalog_columns, schemas=None) -> DataFrame:
    """Batches whose valid-from time is earlier than that of a batch loaded before them
    into the same table (by strictly smaller load id)."""
    b = table_batches(landed_rows, catalog_columns, None, schemas).where(
        F.col("ctl_loading").isNotNull() & F.col("ctl_validfrom").isNotNull()
    )
    earlier = Window.partitionBy(*KEY).orderBy("ctl_loading").rangeBetween(Window.unboundedPreceding, -1)
    staged = b.withColumn("prior_max_validfrom", F.max("ctl_validfrom").over(earlier))
    return staged.where(F.col("ctl_validfrom") < F.col("prior_max_validfrom")).select(
        *BATCH, "prior_max_validfrom", F.col("rows").alias("batch_rows")
    )


def landed_duplicate_rows(landed_rows, catalog_columns, schemas=None) -> DataFrame:
    """Per table and batch, rows repeated verbatim across all columns. Payloads are compared by
    their SHA-256, so that only 32 bytes of each are shuffled."""
    tables = inventory.audited_tables(catalog_columns, schemas).select(*KEY)
    rows = landed_rows.where(F.col("schema_name").isin(_schemas(schemas))).join(
        tables, KEY, "left_semi"
    )
    short = rows.withColumn("payload", F.unhex(F.sha2("payload", 256)))
    copies = row_copies(short, short.columns, "__n")
    per_batch = copies.groupBy(*BATCH).agg(
        F.sum("__n").cast("bigint").alias("batch_rows"), F.count(F.lit(1)).cast("bigint").alias("distinct_rows")
    )
    return per_batch.where(F.col("batch_rows") > F.col("distinct_rows")).withColumn(
        "extra_copies", F.col("batch_rows") - F.col("distinct_rows")
    )


def null_batch_keys(landed_rows, catalog_columns, schemas=None) -> DataFrame:
    """Per eligible table, batches and rows with a NULL audit value."""
    b = table_batches(landed_rows, catalog_columns, None, schemas)
    any_null = F.lit(False)
    for c in AUDIT:
        any_null = any_null | F.col(c).isNull()
    nulls = b.where(any_null)

    def rows_where(c):
        return F.sum(F.when(F.col(c).isNull(), F.col("rows")).otherwise(0)).cast("bigint")

    return nulls.groupBy(*KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("null_batches"),
        F.sum("rows").cast("bigint").alias("null_rows"),
        rows_where("ctl_loading").alias("null_loading"),
        rows_where("ctl_validfrom").alias("null_validfrom"),
        rows_where("file_name").alias("null_file"),
        rows_where("archive_name").alias("null_archive"),
    )


def _json_type(v, path: str):
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def _json_text(v, path: str):
    return F.when(_json_type(v, path) == "STRING", F.variant_get(v, path, "string"))


def _json_number(v, path: str):
    t = _json_type(v, path)
    numeric = t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    return F.when(numeric, F.try_variant_get(v, path, "double"))


def _payload_valid(v):
    """A JSON object whose `id` is an integer literal within 64 bits. Only objects have
    an `$.id` path, so the type of that one value decides, without typing the whole
    object."""
    return F.coalesce(_json_type(v, "$.id") == "BIGINT", F.lit(False))


PARSED_COLUMNS = [*KEY, "rec_id", "ctl_loading", "valid", "rec_key", "acc", "amt", "cur", "note", "id_matches"]


def _parse_payloads(landed_rows: DataFrame, keep_invalid_payload: bool) -> DataFrame:
    # The parser stops after the first value. Text behind it breaks at least one of these two wrappings.
    payload = F.col("payload")
    wrapped = F.try_parse_json(F.concat(F.lit('{"v":'), payload, F.lit("}")))
    alone = F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]"))).isNotNull()
    parsed = landed_rows.select(
        *KEY, "rec_id", "ctl_loading", "payload", F.when(alone, F.variant_get(wrapped, "$.v", "variant")).alias("__v")
    )
    v = F.col("__v")
    valid = _payload_valid(v)
    rec_key = F.when(valid, F.variant_get(v, "$.id", "bigint"))
    extra = [F.when(~valid, F.col("payload")).alias("raw_payload")] if keep_invalid_payload else []
    return parsed.select(
        *KEY,
        "rec_id",
        "ctl_loading",
        valid.alias("valid"),
        rec_key.alias("rec_key"),
        F.when(valid, _json_text(v, "$.acc")).alias("acc"),
        F.when(valid, _json_number(v, "$.amt")).alias("amt"),
        F.when(valid, _json_text(v, "$.cur")).alias("cur"),
        F.when(valid, _json_text(v, "$.note")).alias("note"),
        F.when(valid, rec_key == F.col("rec_id")).alias("id_matches"),
        *extra,
    )


def payload_parse(landed_rows: DataFrame) -> DataFrame:
    """Each landed row's JSON payload as typed fields. A payload is valid when it is a
    JSON object whose `id` is an integer literal within 64 bits; other rows keep NULL
    fields. The text is parsed once per row into a VARIANT, in a projection of its own so
    that every field reads the same parsed value, and the value types decide which
    fields are usable, all inside the JVM."""
    return _parse_payloads(landed_rows, keep_invalid_payload=False)


def write_parsed_payloads(landed_rows: DataFrame, parsed_path: str, quarantine_path: str) -> DataFrame:
    """Writes the parsed rows in one pass over the landed rows, keeping the raw payload of
    invalid rows only; the quarantine table of invalid rows is then written from that
    output, so no payload is parsed twice. Returns the parsed rows."""
    spark = landed_rows.sparkSession
    _parse_payloads(landed_rows, keep_invalid_payload=True).write.mode("overwrite").parquet(parsed_path)
    written = spark.read.parquet(parsed_path)
    written.where(~F.col("valid")).write.mode("overwrite").parquet(quarantine_path)
    return written.select(*PARSED_COLUMNS)


def load_days(landed_rows, catalog_columns, schemas=None) -> DataFrame:
    """Distinct (table, load day) of the eligible tables, from batch grain."""
    b = table_batches(landed_rows, catalog_columns, None, schemas)
    return b.select(*KEY, load_day(F.col("ctl_loading")).alias("day")).where("day IS NOT NULL").distinct()


def load_calendar_gaps(landed_rows, catalog_columns, schemas=None) -> DataFrame:
    """Per eligible table, maximal runs of days without a load between its first and
    last load day."""
    days = load_days(landed_rows, catalog_columns, schemas)
    nxt = F.lead("day").over(Window.partitionBy(*KEY).orderBy("day"))
    staged = days.withColumn("__next", nxt).where(F.datediff("__next", "day") > 1)
    return staged.select(
        *KEY,
        F.date_add("day", 1).alias("gap_start"),
        F.date_sub("__next", 1).alias("gap_end"),
        (F.datediff("__next", "day") - 1).cast("int").alias("gap_days"),
    )


def stale_tables(landed_rows, catalog_columns, as_of=STALE_AS_OF, max_days=STALE_MAX_DAYS, schemas=None) -> DataFrame:
    """Eligible tables whose latest load day is missing or more than `max_days` before `as_of`."""
    el = inventory.eligible(catalog_columns, schemas)
    last = load_days(landed_rows, catalog_columns, schemas).groupBy(*KEY).agg(F.max("day").alias("last_load_day"))
    since = F.datediff(F.lit(as_of), F.col("last_load_day"))
    return (
        el.join(last, KEY, "left")
        .where(F.col("last_load_day").isNull() | (since > max_days))
        .select(*KEY, "source_label", "last_load_day", since.cast("int").alias("days_since"))
    )


def archive_contents(landed_rows, catalog_columns, schemas=None) -> DataFrame:
    """Per delivered archive: files, tables, rows, sources and load-id range."""
    b = table_batches(landed_rows, catalog_columns, None, schemas).where(F.col("archive_name").isNotNull())
    return b.groupBy("archive_name").agg(
        F.countDistinct("file_name").cast("bigint").alias("files"),
        F.countDistinct(*KEY).cast("bigint").alias("tables"),
        F.sum("rows").cast("bigint").alias("landed"),
        F.array_sort(F.collect_set("source_label")).alias("sources"),
        F.min("ctl_loading").alias("first_loading"),
        F.max("ctl_loading").alias("last_loading"),
    )


def load_lag_by_source(landed_rows, catalog_columns, schemas=None) -> DataFrame:
    """Days from valid-from date to load day, per batch, summarized per source."""
    b = table_batches(landed_rows, catalog_columns, None, schemas)
    lag = F.datediff(load_day(F.col("ctl_loading")), F.to_date("ctl_validfrom"))
    lags = b.select("source_label", lag.alias("lag")).where("lag IS NOT NULL")
    return lags.groupBy("source_label").agg(
        F.count(F.lit(1)).cast("bigint").alias("batches"),
        F.min("lag").cast("int").alias("min_lag"),
        F.avg("lag").cast("double").alias("avg_lag"),
        F.max("lag").cast("int").alias("max_lag"),
    )


def daily_volume(batches: DataFrame) -> DataFrame:
    """Rows, batches and tables per source, side and load day, from per-batch row counts
    (source_label, table key, audit columns, rows)."""
    dated = batches.select(
        "source_label",
        side(F.col("schema_name")).alias("side"),
        load_day(F.col("ctl_loading")).alias("load_day"),
        *KEY,
        "rows",
    ).where("load_day IS NOT NULL")
    return dated.groupBy("source_label", "side", "load_day").agg(
        F.sum("rows").cast("bigint").alias("landed"),
        F.count(F.lit(1)).cast("bigint").alias("batches"),
        F.countDistinct(*KEY).cast("bigint").alias("tables"),
    )


def daily_load_volume_by_source(landed_rows, catalog_columns, schemas=None) -> DataFrame:
    return daily_volume(table_batches(landed_rows, catalog_columns, None, schemas))


def new_rows_by_source(landed_rows, catalog_columns, registry, fact, schemas=None) -> DataFrame:
    """What the next audit would append, per source label."""
    new = audit.load_audit(landed_rows, catalog_columns, registry, fact, schemas)
    return new.groupBy(source_label(F.col("schema_name")).alias("source_label")).agg(
        F.count(F.lit(1)).cast("bigint").alias("new_batches"),
        F.sum("succeeded_count").cast("bigint").alias("new_rows"),
        F.countDistinct(*KEY).cast("bigint").alias("tables"),
        F.min("ctl_loading").alias("first_loading"),
        F.max("ctl_loading").alias("last_loading"),
    )


# Relative standard deviation asked of the distinct-count sketches; 1% keeps every
# estimate well inside a 5% error.
APPROX_RSD = 0.01


def approx_distinct_records_per_table(landed_rows: DataFrame) -> DataFrame:
    """Estimated distinct record ids and exact row count of every landed table. The
    HyperLogLog sketches merge across tasks, so a huge table is no hotspot."""
    return landed_rows.groupBy(*KEY).agg(
        F.approx_count_distinct("rec_id", APPROX_RSD).cast("double").alias("approx_records"),
        F.count(F.lit(1)).cast("bigint").alias("landed"),
    )


# Accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def batch_size_quantiles(landed_rows, catalog_columns, schemas=None) -> DataFrame:
    """Quartiles and 99th percentile of batch sizes per source, from mergeable sketches."""
    b = table_batches(landed_rows, catalog_columns, None, schemas)
    q = F.percentile_approx("rows", [0.25, 0.5, 0.75, 0.99], QUANTILE_ACCURACY)
    agg = b.groupBy("source_label").agg(F.count(F.lit(1)).cast("bigint").alias("batches"), q.alias("__q"))
    return agg.select(
        "source_label", "batches",
        *[F.col("__q")[i].cast("bigint").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p99"])],
    )


def top_files_by_rows(landed_rows, catalog_columns, k=TOP_FILES, schemas=None) -> DataFrame:
    """The `k` files with most landed rows in each source, ties broken by file name."""
    b = table_batches(landed_rows, catalog_columns, None, schemas).where(F.col("file_name").isNotNull())
    files = b.groupBy("source_label", "file_name").agg(
        F.sum("rows").cast("bigint").alias("file_rows"), F.countDistinct(*KEY).cast("bigint").alias("tables")
    )
    top = top_k_per_group(
        files, ["source_label"], [F.col("file_rows").desc(), F.col("file_name").asc()], k, "file_rank", ["file_name"]
    )
    return top.select("source_label", F.col("file_rank").cast("int"), "file_name", "file_rows", "tables")


def batch_size_outliers(landed_rows, catalog_columns, schemas=None) -> DataFrame:
    """Batches whose size is more than five median absolute deviations from their table's
    median batch size (tables with at least five batches and a non-zero deviation)."""
    b = table_batches(landed_rows, catalog_columns, None, schemas)
    med = b.groupBy(*KEY).agg(F.count(F.lit(1)).alias("__n"), F.median("rows").alias("med")).where(
        F.col("__n") >= OUTLIER_MIN_BATCHES
    )
    dev = b.join(med, KEY).withColumn("__dev", F.abs(F.col("rows") - F.col("med")))
    mad = dev.groupBy(*KEY).agg(F.median("__dev").alias("mad"))
    scored = dev.join(mad, KEY)
    return scored.where((F.col("mad") > 0) & (F.col("__dev") > OUTLIER_MADS * F.col("mad"))).select(
        *BATCH,
        F.col("rows").alias("batch_rows"),
        F.col("med").cast("double"),
        F.col("mad").cast("double"),
        ((F.col("rows") - F.col("med")) / F.col("mad")).cast("double").alias("score"),
    )


# Jobs over a data folder ---------------------------------------------------------------


def shared_batches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    d = DataDir(spark, data_dir)
    return shared_batches(d.landed_rows, d.catalog_columns, d.load_registry, d.load_fact)


def late_batches_job(spark, data_dir):
    d = DataDir(spark, data_dir)
    return late_batches(d.landed_rows, d.catalog_columns)


def landed_duplicate_rows_job(spark, data_dir):
    d = DataDir(spark, data_dir)
    return landed_duplicate_rows(d.landed_rows, d.catalog_columns)


def null_batch_keys_job(spark, data_dir):
    d = DataDir(spark, data_dir)
    return null_batch_keys(d.landed_rows, d.catalog_columns)


def payload_parse_job(spark, data_dir):
    d = DataDir(spark, data_dir)
    ws = sinks.new_workspace(spark, "payloads")
    return write_parsed_payloads(d.landed_rows, f"{ws}/parsed", f"{ws}/quarantine")


def load_calendar_gaps_job(spark, data_dir):
    d = DataDir(spark, data_dir)
    return load_calendar_gaps(d.landed_rows, d.catalog_columns)


def stale_tables_job(spark, data_dir):
    d = DataDir(spark, data_dir)
    return stale_tables(d.landed_rows, d.catalog_columns)


def archive_contents_job(spark, data_dir):
    d = DataDir(spark, data_dir)
    return archive_contents(d.landed_rows, d.catalog_columns)


def load_lag_by_source_job(spark, data_dir):
    d = DataDir(spark, data_dir)
    return load_lag_by_source(d.landed_rows, d.catalog_columns)


def daily_load_volume_by_source_job(spark, data_dir):
    d = DataDir(spark, data_dir)
    return daily_load_volume_by_source(d.landed_rows, d.catalog_columns)


def new_rows_by_source_job(spark, data_dir):
    d = DataDir(spark, data_dir)
    return new_rows_by_source(d.landed_rows, d.catalog_columns, d.load_registry, d.load_fact)


def approx_distinct_records_per_table_job(spark, data_dir):
    return approx_distinct_records_per_table(DataDir(spark, data_dir).landed_rows)


def batch_size_quantiles_job(spark, data_dir):
    d = DataDir(spark, data_dir)
    return batch_size_quantiles(d.landed_rows, d.catalog_columns)


def top_files_by_rows_job(spark, data_dir):
    d = DataDir(spark, data_dir)
    return top_files_by_rows(d.landed_rows, d.catalog_columns)


def batch_size_outliers_job(spark, data_dir):
    d = DataDir(spark, data_dir)
    return batch_size_outliers(d.landed_rows, d.catalog_columns)


# Reference SQL (DuckDB) -----------------------------------------------------------------

# The calendar date a load id spells as yyyymmdd, NULL when it is none.
_LOAD_DAY_SQL = (
    "CASE WHEN regexp_full_match(ctl_loading::VARCHAR, '[0-9]{8}') "
    "THEN try_strptime(ctl_loading::VARCHAR, '%Y%m%d')::DATE END"
)

# Rows per batch of the eligible tables, with their source label.
_TABLE_BATCHES_SQL = f"""
SELECT l.schema_name, l.table_name, t.source_label, t.table_id,
       l.ctl_loading, l.ctl_validfrom, l.file_name, l.archive_name, count(*)::BIGINT AS rows
FROM landed_rows l JOIN ({audit.targets_sql("load_registry")}) t ON l.schema_name = t.schema_name AND l.table_name = t.table_name
GROUP BY ALL
"""

SHARED_BATCHES_SQL = f"""
WITH b AS (
    SELECT b.*, b.table_id IS NOT NULL AND EXISTS (
        SELECT 1 FROM load_fact f WHERE f.table_id = b.table_id
          AND f.ctl_loading IS NOT DISTINCT FROM b.ctl_loading AND f.ctl_validfrom IS NOT DISTINCT FROM b.ctl_validfrom
          AND f.file_name IS NOT DISTINCT FROM b.file_name AND f.archive_name IS NOT DISTINCT FROM b.archive_name)
        AS recorded
    FROM ({_TABLE_BATCHES_SQL}) b)
SELECT c.source_label, c.table_name, c.ctl_loading, c.ctl_validfrom, c.file_name, c.archive_name,
       c.rows AS current_rows, h.rows AS hist_rows, c.recorded AS recorded_current, h.recorded AS recorded_hist
FROM b c JOIN b h
  ON c.source_label = h.source_label AND c.table_name = h.table_name
 AND c.ctl_loading IS NOT DISTINCT FROM h.ctl_loading AND c.ctl_validfrom IS NOT DISTINCT FROM h.ctl_validfrom
 AND c.file_name IS NOT DISTINCT FROM h.file_name AND c.archive_name IS NOT DISTINCT FROM h.archive_name
WHERE NOT suffix(c.schema_name, '_hist') AND suffix(h.schema_name, '_hist')
"""

LATE_BATCHES_SQL = f"""
SELECT * FROM (
    SELECT schema_name, table_name, ctl_loading, ctl_validfrom, file_name, archive_name,
           max(ctl_validfrom) OVER (PARTITION BY schema_name, table_name ORDER BY ctl_loading
                                    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_validfrom,
           rows AS batch_rows
    FROM ({_TABLE_BATCHES_SQL}) WHERE ctl_loading IS NOT NULL AND ctl_validfrom IS NOT NULL)
WHERE ctl_validfrom < prior_max_validfrom
"""

LANDED_DUPLICATE_ROWS_SQL = f"""
WITH c AS (
    SELECT l.*, count(*) AS n FROM landed_rows l
    JOIN ({inventory.AUDITED_TABLES_SQL}) t ON l.schema_name = t.schema_name AND l.table_name = t.table_name
    GROUP BY ALL)
SELECT schema_name, table_name, ctl_loading, ctl_validfrom, file_name, archive_name,
       sum(n)::BIGINT AS batch_rows, count(*)::BIGINT AS distinct_rows, (sum(n) - count(*))::BIGINT AS extra_copies
FROM c GROUP BY ALL HAVING sum(n) > count(*)
"""

NULL_BATCH_KEYS_SQL = f"""
SELECT schema_name, table_name, count(*)::BIGINT AS null_batches, sum(rows)::BIGINT AS null_rows,
       coalesce(sum(rows) FILTER (WHERE ctl_loading IS NULL), 0)::BIGINT AS null_loading,
       coalesce(sum(rows) FILTER (WHERE ctl_validfrom IS NULL), 0)::BIGINT AS null_validfrom,
       coalesce(sum(rows) FILTER (WHERE file_name IS NULL), 0)::BIGINT AS null_file,
       coalesce(sum(rows) FILTER (WHERE archive_name IS NULL), 0)::BIGINT AS null_archive
FROM ({_TABLE_BATCHES_SQL})
WHERE ctl_loading IS NULL OR ctl_validfrom IS NULL OR file_name IS NULL OR archive_name IS NULL
GROUP BY schema_name, table_name
"""

_LOAD_DAYS_SQL = f"""
SELECT DISTINCT schema_name, table_name, {_LOAD_DAY_SQL} AS day FROM ({_TABLE_BATCHES_SQL})
"""

LOAD_CALENDAR_GAPS_SQL = f"""
SELECT schema_name, table_name, (day + 1)::DATE AS gap_start, (nxt - 1)::DATE AS gap_end,
       (date_diff('day', day, nxt) - 1)::INTEGER AS gap_days
FROM (SELECT *, lead(day) OVER (PARTITION BY schema_name, table_name ORDER BY day) AS nxt
      FROM ({_LOAD_DAYS_SQL}) WHERE day IS NOT NULL)
WHERE date_diff('day', day, nxt) > 1
"""

STALE_TABLES_SQL = f"""
WITH last AS (SELECT schema_name, table_name, max(day) AS d FROM ({_LOAD_DAYS_SQL}) GROUP BY ALL)
SELECT t.schema_name, t.table_name, t.source_label, l.d AS last_load_day,
       date_diff('day', l.d, DATE '2027-01-01')::INTEGER AS days_since
FROM ({inventory.AUDITED_TABLES_SQL}) t LEFT JOIN last l ON t.schema_name = l.schema_name AND t.table_name = l.table_name
WHERE t.eligible AND (l.d IS NULL OR date_diff('day', l.d, DATE '2027-01-01') > 30)
"""

ARCHIVE_CONTENTS_SQL = f"""
SELECT archive_name, count(DISTINCT file_name)::BIGINT AS files,
       count(DISTINCT struct_pack(schema_name, table_name))::BIGINT AS tables, sum(rows)::BIGINT AS landed,
       list_sort(list(DISTINCT source_label)) AS sources, min(ctl_loading) AS first_loading,
       max(ctl_loading) AS last_loading
FROM ({_TABLE_BATCHES_SQL}) WHERE archive_name IS NOT NULL GROUP BY archive_name
"""

LOAD_LAG_BY_SOURCE_SQL = f"""
SELECT source_label, count(*)::BIGINT AS batches, min(lag)::INTEGER AS min_lag, avg(lag)::DOUBLE AS avg_lag,
       max(lag)::INTEGER AS max_lag
FROM (SELECT source_label, date_diff('day', ctl_validfrom::DATE, {_LOAD_DAY_SQL}) AS lag FROM ({_TABLE_BATCHES_SQL}))
WHERE lag IS NOT NULL GROUP BY source_label
"""

DAILY_LOAD_VOLUME_BY_SOURCE_SQL = f"""
SELECT source_label, CASE WHEN suffix(schema_name, '_hist') THEN 'hist' ELSE 'current' END AS side,
       {_LOAD_DAY_SQL} AS load_day, sum(rows)::BIGINT AS landed, count(*)::BIGINT AS batches,
       count(DISTINCT struct_pack(schema_name, table_name))::BIGINT AS tables
FROM ({_TABLE_BATCHES_SQL}) WHERE {_LOAD_DAY_SQL} IS NOT NULL GROUP BY ALL
"""

NEW_ROWS_BY_SOURCE_SQL = f"""
SELECT regexp_extract(regexp_replace(schema_name, '_hist$', ''), '([^_]*)$', 1) AS source_label,
       count(*)::BIGINT AS new_batches, sum(succeeded_count)::BIGINT AS new_rows,
       count(DISTINCT struct_pack(schema_name, table_name))::BIGINT AS tables,
       min(ctl_loading) AS first_loading, max(ctl_loading) AS last_loading
FROM ({audit.LOAD_AUDIT_SQL}) GROUP BY ALL
"""

TOP_FILES_BY_ROWS_SQL = f"""
SELECT source_label, file_rank, file_name, file_rows, tables FROM (
    SELECT source_label, file_name, sum(rows)::BIGINT AS file_rows,
           count(DISTINCT struct_pack(schema_name, table_name))::BIGINT AS tables,
           row_number() OVER (PARTITION BY source_label ORDER BY sum(rows) DESC, file_name)::INTEGER AS file_rank
    FROM ({_TABLE_BATCHES_SQL}) WHERE file_name IS NOT NULL GROUP BY source_label, file_name)
WHERE file_rank <= 10
"""

BATCH_SIZE_OUTLIERS_SQL = f"""
WITH b AS ({_TABLE_BATCHES_SQL}),
m AS (SELECT schema_name, table_name, median(rows)::DOUBLE AS med FROM b GROUP BY ALL HAVING count(*) >= 5),
d AS (SELECT b.*, m.med, abs(b.rows - m.med) AS dev FROM b JOIN m USING (schema_name, table_name)),
a AS (SELECT schema_name, table_name, median(dev)::DOUBLE AS mad FROM d GROUP BY ALL)
SELECT d.schema_name, d.table_name, d.ctl_loading, d.ctl_validfrom, d.file_name, d.archive_name,
       d.rows AS batch_rows, d.med, a.mad, ((d.rows - d.med) / a.mad)::DOUBLE AS score
FROM d JOIN a USING (schema_name, table_name)
WHERE a.mad > 0 AND d.dev > 5 * a.mad
"""

PAYLOAD_PARSE_SQL = """
SELECT schema_name, table_name, rec_id, ctl_loading, valid,
       CASE WHEN valid THEN (payload ->> '$.id')::BIGINT END AS rec_key,
       CASE WHEN valid AND json_type(payload, '$.acc') = 'VARCHAR' THEN payload ->> '$.acc' END AS acc,
       CASE WHEN valid AND json_type(payload, '$.amt') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (payload ->> '$.amt')::DOUBLE END AS amt,
       CASE WHEN valid AND json_type(payload, '$.cur') = 'VARCHAR' THEN payload ->> '$.cur' END AS cur,
       CASE WHEN valid AND json_type(payload, '$.note') = 'VARCHAR' THEN payload ->> '$.note' END AS note,
       CASE WHEN valid THEN (payload ->> '$.id')::BIGINT = rec_id END AS id_matches
FROM (SELECT *, coalesce(json_valid(payload) AND json_type(payload) = 'OBJECT'
                         AND json_type(payload, '$.id') IN ('BIGINT', 'UBIGINT')
                         AND try_cast(payload ->> '$.id' AS BIGINT) IS NOT NULL, false) AS valid
      FROM landed_rows)
"""
