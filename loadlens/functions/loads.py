"""Expressions over the audit columns and landing-zone names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadlens.layout import HIST_SUFFIX


def source_label(schema_name: Column) -> Column:
    """The source a schema belongs to: one trailing `_hist` removed, then the part after
    the last underscore (`lz_repl_bank_hist` gives `bank`)."""
    stripped = F.regexp_replace(schema_name, HIST_SUFFIX + "$", "")
    return F.substring_index(stripped, "_", -1)


def side(schema_name: Column) -> Column:
    """'hist' for a history schema, else 'current'."""
    return F.when(schema_name.endswith(HIST_SUFFIX), F.lit("hist")).otherwise(F.lit("current"))


def load_day(ctl_loading: Column) -> Column:
    """The calendar date that a load id spells as yyyymmdd; NULL when it is no real date."""
    text = ctl_loading.cast("string")
    return F.when(text.rlike("^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))
