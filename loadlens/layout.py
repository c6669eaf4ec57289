"""Names and shapes shared by the audit jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The six source systems whose replicas land in the audited schemas.
SOURCES = ("pension", "assetmgmt", "realty", "broker", "bank", "insure")
# Audited schemas are SCHEMA_PREFIX + source, each with a HIST_SUFFIX twin.
SCHEMA_PREFIX = "lz_repl_"
HIST_SUFFIX = "_hist"

# The four audit columns that together identify one load batch, in key order.
AUDIT_COLUMNS = ("ctl_loading", "ctl_validfrom", "file_name", "archive_name")
TABLE_KEY = ("schema_name", "table_name")

AUDIT_TYPES = {
    "ctl_loading": T.LongType(),
    "ctl_validfrom": T.TimestampNTZType(),
    "file_name": T.StringType(),
    "archive_name": T.StringType(),
}

FACT_SCHEMA = T.StructType(
    [
        T.StructField("table_id", T.LongType()),
        T.StructField("schema_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        *[T.StructField(c, AUDIT_TYPES[c]) for c in AUDIT_COLUMNS],
        T.StructField("succeeded_count", T.LongType()),
    ]
)
FACT_COLUMNS = tuple(f.name for f in FACT_SCHEMA.fields)

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("table_id", T.LongType()),
        T.StructField("schema_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("source_label", T.StringType()),
        T.StructField("reserved", T.StringType()),
    ]
)
REGISTRY_COLUMNS = tuple(f.name for f in REGISTRY_SCHEMA.fields)

ID_LIST_SCHEMA = T.StructType(
    [
        T.StructField("table_id", T.StringType()),
        T.StructField("schemaName", T.StringType()),
        T.StructField("tableName", T.StringType()),
    ]
)


def audited_schemas(sources=SOURCES, prefix: str = SCHEMA_PREFIX) -> list[str]:
    """The current schema of every source followed by the history twins."""
    current = [prefix + s for s in sources]
    return current + [s + HIST_SUFFIX for s in current]
