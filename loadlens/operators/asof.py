"""Matches rows with the next event in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Keys with many events are put in order one slot of time at a time.
SLOT = "month"


def next_event(rows: DataFrame, events: DataFrame, keys: list[str], at: str, event_at: str, found: str, slot: str = SLOT) -> DataFrame:
    """Every row with the time of its key's first event at or after `at`, in the column `found`
    (NULL when there is none). Rows with a NULL key find nothing; NULL event times are ignored.

    Rows and events are merged and sorted instead of joined, so nothing is multiplied when a key
    has many of both. A task sorts one key's rows of one slot; an event beyond the slot comes
    from the first event of each later one.
    """
    carried = F.struct(*[F.col(c) for c in rows.columns]).alias("__row")
    dated = rows.select(*keys, F.col(at).alias("__at"), carried)
    times = events.select(*keys, F.col(event_at).alias("__at"), F.col(event_at).alias("__event")).dropna()
    both = dated.unionByName(times, allowMissingColumns=True).withColumn("__slot", F.date_trunc(slot, "__at"))
    within = F.min("__event").over(Window.partitionBy(*keys, "__slot").orderBy(F.desc("__at")))
    slots = both.groupBy(*keys, "__slot").agg(F.min("__event").alias("__first"))
    beyond = F.min("__first").over(Window.partitionBy(*keys).orderBy(F.desc("__slot")).rowsBetween(Window.unboundedPreceding, -1))
    later = slots.select(*keys, "__slot", beyond.alias("__later"))
    matched = both.withColumn("__within", within).where("__row IS NOT NULL").join(later, [*keys, "__slot"], "left")
    return matched.select("__row.*", F.coalesce("__within", "__later").alias(found))
