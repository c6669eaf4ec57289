"""The hand-kept table id list: a headed CSV of table_id, schemaName, tableName as text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_id_list_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads the list with every column as text, binding columns by header name.

    An explicit schema would bind by position and ignore the header, so the header is
    read and the three columns are selected by name instead. Surrounding white space is
    kept: a name with a trailing space is another name.
    """
    raw = (
        spark.read.option("header", "true")
        .option("inferSchema", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    return raw.select(
        F.col("table_id").cast("string").alias("table_id"),
        F.col("schemaName").cast("string").alias("schemaName"),
        F.col("tableName").cast("string").alias("tableName"),
    )


def parse_table_id(text: Column) -> Column:
    """The id written in `text` once surrounding spaces are removed: an optional sign and
    decimal digits within 64 bits. Anything else gives NULL instead of failing the job."""
    t = F.trim(text)
    return F.when(t.rlike(r"\A[+-]?[0-9]+\z"), t.try_cast("bigint"))
