"""Mixes sources to target sizes and orders their documents by a training curriculum.

Each source has a schedule of weights over training time. Its integral is the source's
cumulative demand for words; a document at some offset of its source is trained on at the
time when the demand reaches that offset. Everything but the final sort works on narrow rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadlens.sources.tables import read_table

MAX_EPOCHS = 3
# Sources in order of their names weigh 1, 2, 3, 1, 2, 3, ...
WEIGHT_CYCLE = 3
# Documents of one source are summed in this many hash buckets, so that no task sees a whole source.
BUCKETS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Adds `weight` and `target` to rows of (source, source_size).

    The targets share the sum of all sizes by weight. None exceeds `max_epochs` times its
    source's size; what that cuts off is shared by weight among the others. In order of
    capacity per weight, the sources that fill up come first, and the level (words per unit
    of weight) that the others reach is the highest one found on the way.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sources.withColumn("weight", (F.row_number().over(by_name) - 1) % WEIGHT_CYCLE + 1)
    capacity = F.col("source_size") * F.lit(float(max_epochs))
    everything, filled = Window.partitionBy(), Window.orderBy(capacity / F.col("weight"), F.col("source")).rowsBetween(Window.unboundedPreceding, -1)
    words_left = F.sum("source_size").over(everything) - F.coalesce(F.sum(capacity).over(filled), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filled), F.lit(0))
    levels = weighed.withColumn("level", words_left / weight_left)
    level = F.max("level").over(everything)
    return levels.withColumn("target", F.least(capacity, level * F.col("weight"))).drop("level")


def training_time(share: Column, schedule: Column) -> Column:
    """The time in 0..1 when a source has had `share` (0..1) of its demand.

    `schedule` holds positive weights at evenly spaced times, linear in between. The demand is
    the integral; within one segment it is quadratic in time and is inverted in closed form.
    """
    step = F.lit(1.0) / (F.size(schedule) - 1)
    areas = F.transform(F.sequence(F.lit(1), F.size(schedule) - 1),
                        lambda i: (F.get(schedule, i - 1) + F.get(schedule, i)) / 2 * step)
    passed = F.transform(F.sequence(F.lit(0), F.size(schedule) - 1),
                         lambda i: F.aggregate(F.slice(areas, F.lit(1), i), F.lit(0.0), lambda a, b: a + b))

    def invert(sums: Column) -> Column:
        demand = share * F.element_at(sums, -1)
        segment = F.greatest(F.least(F.size(F.filter(sums, lambda x: x <= demand)), F.size(sums) - 1), F.lit(1)) - 1
        rest = F.greatest(demand - F.get(sums, segment), F.lit(0.0))
        first, last = F.get(schedule, segment), F.get(schedule, segment + 1)
        return segment * step + 2 * rest / (first + F.sqrt(F.greatest(first * first + 2 * (last - first) * rest / step, F.lit(0.0))))

    return F.get(F.transform(F.array(passed), invert), F.lit(0))


def _plain_source(source: Column) -> list[Column]:
    return [F.coalesce(source.cast("string"), F.lit("")).alias("source_name"), source.isNotNull().alias("source_known")]


def mix_documents(docs: DataFrame, max_epochs: int = MAX_EPOCHS, schedule: Column | None = None) -> DataFrame:
    """All rows and columns of `docs` with their part in the mix.

    Adds `size` (words of the text), `source_size`, `target` (words the mix wants of the
    source), `taken` (words of this document in the mix, repeats counted) and `copies`, one
    (epoch, words, position) for each time the document is trained on; positions lie in 0..1.
    Columns of these names are replaced. `schedule` gives a source's weights over time from
    its `weight`; by default they run from 1 to the weight. Documents are taken in a fixed
    random order, so the copy that crosses a source's target is taken in part. A null source
    is a source of its own, a null text has size 0, and rows of size 0 are never taken.
    Repeated rows are documents of their own. An empty table gives no rows.
    """
    added = ("size", "source_size", "target", "taken", "copies")
    if schedule is None:
        schedule = F.array(F.lit(1.0), F.col("weight").cast("double"))
    # The given columns travel in one of their own, so that their names can't clash with those below.
    spread = F.xxhash64("row.doc_id", F.lit("mix"))
    sized = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row")).select(
        "row", F.col("row.source").alias("source"), word_count(F.col("row.text")).alias("size"), spread.alias("spread"),
        F.pmod(spread, F.lit(BUCKETS)).alias("bucket"))
    buckets = sized.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    sources = buckets.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sources, max_epochs).withColumn("schedule", schedule)
    placed = buckets.select(F.col("source").alias("of"), "bucket", "before").join(targets, F.col("of").eqNullSafe(F.col("source")))
    # The source without nulls: plain equality lets the join and the window share one shuffle of the texts.
    placed = placed.select(*_plain_source(F.col("of")), "bucket", "before", "source_size", "target", "schedule")
    place = ["source_name", "source_known", "bucket"]
    joined = sized.select("row", "size", "spread", "bucket", *_plain_source(F.col("source"))).join(placed, place)
    within = (Window.partitionBy(*place).orderBy("spread", "row.doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    offset = F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0))
    wanted = F.round("target").cast("long")

    def copy(epoch: Column) -> Column:
        start = epoch * F.col("source_size") + F.col("offset")
        return F.struct(epoch.alias("epoch"), F.greatest(F.lit(0), F.least(F.col("size"), wanted - start)).alias("words"),
                        F.least(F.lit(1.0), training_time(start / F.col("target"), F.col("schedule"))).alias("position"))

    epochs = F.array(*[F.lit(e) for e in range(max_epochs)])
    copies = F.filter(F.transform(epochs, copy), lambda c: c["words"] > 0)
    mixed = joined.withColumn("offset", offset).withColumn("copies", F.when(F.col("target") > 0, copies).otherwise(F.array()))
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda total, c: total + c["words"])
    return mixed.withColumn("taken", taken).select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in added], *added)


def in_training_order(mixed: DataFrame) -> DataFrame:
    """One row per copy that the mix takes, range-sorted by position; a copy taken in part
    counts if at least half of it is wanted. `copy`, the row's own of `copies`, replaces a column of this name."""
    copies = mixed.withColumn("copy", F.explode("copies")).where(F.col("copy.words") * 2 >= F.col("size"))
    return copies.repartitionByRange("copy.position", "doc_id").sortWithinPartitions("copy.position", "doc_id")


def mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document of a data folder, in order of first training."""
    mixed = mix_documents(read_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    first = F.get("copies", F.lit(0))["position"]
    return (mixed.select("doc_id", "size", "source_size", "target", "taken", first.alias("first_position"))
            .repartitionByRange("first_position", "doc_id").sortWithinPartitions("first_position", "doc_id"))
