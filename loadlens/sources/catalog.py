"""The catalog as a relation: one row per column of every table of some schemas.

The audit works from a `catalog_columns` relation (schema_name, table_name, column_name,
ordinal, data_type). A deployment whose landing zone lives in the Spark catalog builds it
here from catalog metadata only; no table data is read.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CATALOG_COLUMNS_SCHEMA = T.StructType(
    [
        T.StructField("schema_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("ordinal", T.IntegerType()),
        T.StructField("data_type", T.StringType()),
    ]
)


# Statements about single tables that run at the same time: each takes milliseconds, and a landing zone has thousands.
STATEMENTS = 8


def quoted(*names: str) -> str:
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def for_each_table(work: Callable, tables: Iterable) -> list:
    """The results of a short catalog task for every table, in order."""
    with ThreadPoolExecutor(STATEMENTS) as pool:
        return list(pool.map(work, tables))


def catalog_list_tables(spark: SparkSession, schemas) -> list[tuple[str, str]]:
    """(schema, table) of every persistent table of the schemas; temporary views are left out."""
    found = []
    for schema in schemas:
        if spark.catalog.databaseExists(quoted(schema)):
            found += [(schema, t.tableName) for t in spark.sql(f"SHOW TABLES IN {quoted(schema)}").collect() if not t.isTemporary]
    return found


def catalog_fields(spark: SparkSession, tables) -> dict[tuple[str, str], list[T.StructField]]:
    """The columns of each catalog table."""
    return dict(zip(tables, for_each_table(lambda name: spark.table(quoted(*name)).schema.fields, tables)))


def catalog_columns_from_spark(spark: SparkSession, schemas, fields=None) -> DataFrame:
    """Builds the catalog relation from Spark's catalog. Column names keep their case. `fields` are
    those of `catalog_fields`, when they are known already."""
    if fields is None:
        fields = catalog_fields(spark, catalog_list_tables(spark, schemas))
    rows = [(*name, c.name, i, c.dataType.simpleString()) for name, columns in fields.items() for i, c in enumerate(columns, start=1)]
    return spark.createDataFrame(rows, CATALOG_COLUMNS_SCHEMA)


def shared_layouts(layouts: Iterable[tuple]) -> list[tuple[list, list]]:
    """Puts together the layouts whose columns can stand in the same file: where names agree, case
    aside, case and type agree too. A layout is a tuple of (column, type); returned are the columns
    of each group and its layouts."""
    groups: list[tuple[dict, list]] = []
    for layout in layouts:
        columns = defaultdict(list)
        for name, kind in layout:
            columns[name.lower()].append((name, kind))
        for shared, members in groups:
            if all(shared.get(name, spelled) == spelled for name, spelled in columns.items()):
                break
        else:
            shared, members = {}, []
            groups.append((shared, members))
        shared.update(columns)
        members.append(layout)
    return [([column for spelled in shared.values() for column in spelled], members) for shared, members in groups]


def _parquet_locations(spark: SparkSession, schema: str) -> dict[str, str]:
    """The folders of those tables of a schema that are nothing but the Parquet files in one folder:
    they have no partitions and no read options."""
    found = {}
    for t in spark.sql(f"SHOW TABLE EXTENDED IN {quoted(schema)} LIKE '*'").collect():
        facts = [line.partition(": ") for line in t.information.split("\nSchema: ")[0].split("\n")]
        named = {name: value for name, _, value in facts}
        plain = len(named) == len(facts) and all(sep for _, sep, _ in facts) and not {"Partition Columns", "Storage Properties"} & set(named)
        if plain and named.get("Provider", "").lower() == "parquet" and not re.search(r"[*?{}\[\]\\]", named.get("Location", "*")):
            found[t.tableName] = named["Location"]
    return found


def _existing_folder(spark: SparkSession, location: str) -> str | None:
    """A folder's name as the names of its files begin; None where there is none, as for a table without rows."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toUri().toString() if fs.exists(path) else None


def stacked_tables(spark: SparkSession, fields, columns=None) -> list[tuple[DataFrame, Callable[[DataFrame], DataFrame]]]:
    """The rows of catalog tables as (file, row), in as few relations as possible.

    Plain Parquet tables whose columns fit together are read in one scan, whatever their number; a
    column that only some of them have is NULL in the others. Any other table has a relation of its
    own. `fields` has the columns of each table, as `catalog_fields` gives them; `columns` names those
    to read when not all are needed, and every table must have them. With each relation comes a
    function that puts schema_name and table_name in place of `file`, in the rows or in what was
    counted per file.
    """
    locations = {schema: _parquet_locations(spark, schema) for schema in {schema for schema, _ in fields}}

    def look_up(name):
        kept = tuple((f.name, f.dataType) for f in fields[name] if columns is None or f.name in columns)
        location = locations[name[0]].get(name[1])
        # Only a table's own scan applies the defaults and fixed lengths of its columns.
        if location is None or any(set(f.metadata) - {"comment"} for f in fields[name]) or columns and len(kept) < len(columns):
            return None
        return kept, location, _existing_folder(spark, location)

    layouts, parts = defaultdict(list), []
    for name, found in zip(fields, for_each_table(look_up, fields)):
        if found is None:
            rows = spark.table(quoted(*name))
            row = F.struct(*[rows[quoted(c)].alias(c) for c in columns or rows.columns])
            parts.append((rows.select(F.lit("").alias("file"), row.alias("row")), _one_table(*name)))
        elif found[2] is not None:
            layouts[found[0]].append((*name, *found[1:]))
    scans = []
    for shared, members in shared_layouts(layouts):
        by_depth = defaultdict(list)
        for place in (place for layout in members for place in layouts[layout]):
            by_depth[place[3].count("/")].append(place)
        scans += [(shared, places) for places in by_depth.values()]
    for shared, places in scans:
        files = spark.read.schema(T.StructType([T.StructField(*column) for column in shared])).parquet(*{place[2] for place in places})
        file = files.metadataColumn("_metadata").getField("file_path")
        rows = files.select(file.alias("file"), F.struct(*[files[quoted(c)] for c in files.columns]).alias("row"))
        parts.append((rows, _by_folder(spark, [(schema, table, folder) for schema, table, _, folder in places])))
    return parts


def _one_table(schema: str, table: str) -> Callable[[DataFrame], DataFrame]:
    return lambda rows: rows.select(F.lit(schema).alias("schema_name"), F.lit(table).alias("table_name"), *[c for c in rows.columns if c != "file"])


def _by_folder(spark: SparkSession, places: list[tuple[str, str, str]]) -> Callable[[DataFrame], DataFrame]:
    """Names the tables by the folders of their files, which all lie equally deep."""
    names = spark.createDataFrame(places, "schema_name string, table_name string, folder string")
    folder = F.substring_index("file", "/", places[0][2].count("/") + 1)
    return lambda rows: (rows.withColumn("folder", folder).join(F.broadcast(names), "folder")
                         .select("schema_name", "table_name", *[c for c in rows.columns if c != "file"]))


def landed_rows_from_catalog(spark: SparkSession, tables, audit_columns=None) -> DataFrame:
    """The landed rows of catalog tables as one relation: each table's audit columns,
    tagged with its schema and table name.

    `tables` lists (schema, table) pairs that carry all audit columns, such as the
    eligible tables of `plans.inventory.eligible`. Only the tag and audit columns are
    read, so every scan is pruned to them; the audit counts all tables in one plan.
    """
    from loadlens.layout import AUDIT_COLUMNS, AUDIT_TYPES

    audit_columns = list(AUDIT_COLUMNS if audit_columns is None else audit_columns)
    audit = [F.col("row").getField(c).cast(AUDIT_TYPES[c]).alias(c) for c in audit_columns]
    parts = [named(rows.select("file", *audit)) for rows, named in stacked_tables(spark, catalog_fields(spark, tables), audit_columns)]
    if not parts:
        empty = T.StructType(
            [T.StructField("schema_name", T.StringType()), T.StructField("table_name", T.StringType())]
            + [T.StructField(c, AUDIT_TYPES[c]) for c in audit_columns]
        )
        return spark.createDataFrame([], empty)
    return union_all(parts)


def union_all(parts: list[DataFrame]) -> DataFrame:
    """Stacks the rows of one or more relations, pairwise, so that the plan's depth grows with the
    logarithm of their number."""
    while len(parts) > 1:
        parts = [a.unionByName(b) for a, b in zip(parts[::2], parts[1::2])] + parts[len(parts) - len(parts) % 2 :]
    return parts[0]
