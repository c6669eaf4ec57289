"""Per-list jobs over shopping lists: the list exercises applied to every row's arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.functions import arrays
from loadlens.sources.tables import DataDir

# Items used by the list edits, as stored in the data: water, bread, salt, sugar, milk.
WATER = "Вода"
BREAD = "Хлеб"
SALT = "Соль"
SUGAR = "Сахар"
MILK = "Молоко"



def _items():
    return F.col("items")


def _qty():
    return F.col("qty_changes")


def list_qty_total(lists: DataFrame) -> DataFrame:
    return lists.select("list_id", arrays.total(_qty()).alias("qty_total"))


def list_qty_peak(lists: DataFrame) -> DataFrame:
    return lists.select("list_id", arrays.peak(_qty()).alias("qty_max"), arrays.peak(_qty(), 0).alias("qty_max_floor0"))


def list_qty_even(lists: DataFrame) -> DataFrame:
    return lists.select("list_id", arrays.keep_even(_qty()).alias("even_qty"))


def list_qty_sorted(lists: DataFrame) -> DataFrame:
    return lists.select("list_id", arrays.sorted_nulls_last(_qty()).alias("sorted_qty"))


def list_items_dedup(lists: DataFrame) -> DataFrame:
    return lists.select("list_id", arrays.distinct_sorted(_items()).alias("unique_items"))


def list_items_index_slice(lists: DataFrame) -> DataFrame:
    return lists.select(
        "list_id",
        arrays.element_at0(_items(), 1).alias("second_item"),
        arrays.slice0(_items(), 1).alias("tail_items"),
        arrays.slice0(_items(), 0, 2).alias("head_items"),
    )


def list_items_set_at(lists: DataFrame, position: int = 2, value: str = WATER) -> DataFrame:
    return lists.select("list_id", arrays.set_at(_items(), position, value).alias("new_items"))


def list_items_grow(lists: DataFrame) -> DataFrame:
    return lists.select(
        "list_id",
        arrays.append(_items(), BREAD).alias("appended"),
        arrays.extend(_items(), [SALT, SUGAR]).alias("extended"),
        arrays.insert(_items(), 3, WATER).alias("inserted"),
    )


def list_items_shrink(lists: DataFrame, value: str = MILK) -> DataFrame:
    return lists.select("list_id", arrays.remove_first(_items(), value).alias("removed"), arrays.cleared(_items()).alias("cleared"))


def list_item_position(lists: DataFrame, value: str = MILK) -> DataFrame:
    return lists.select("list_id", arrays.index_of(_items(), value).alias("milk_pos"))


def _job(fn):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(DataDir(spark, data_dir).shopping_lists)

    run.__name__ = f"{fn.__name__}_job"
    run.__doc__ = f"{fn.__name__} over the shopping_lists table of a data folder."
    return run


list_qty_total_job = _job(list_qty_total)
list_qty_peak_job = _job(list_qty_peak)
list_qty_even_job = _job(list_qty_even)
list_qty_sorted_job = _job(list_qty_sorted)
list_items_dedup_job = _job(list_items_dedup)
list_items_index_slice_job = _job(list_items_index_slice)
list_items_set_at_job = _job(list_items_set_at)
list_items_grow_job = _job(list_items_grow)
list_items_shrink_job = _job(list_items_shrink)
list_item_position_job = _job(list_item_position)


# Reference SQL (DuckDB). DuckDB lists count from 1. ---------------------------------------

LIST_QTY_TOTAL_SQL = """
SELECT list_id, CASE WHEN qty_changes IS NULL OR len(list_filter(qty_changes, lambda x: x IS NULL)) > 0 THEN NULL
                     ELSE coalesce(list_sum(qty_changes), 0) END::BIGINT AS qty_total
FROM shopping_lists
"""

LIST_QTY_PEAK_SQL = """
SELECT list_id, list_max(qty_changes) AS qty_max,
       CASE WHEN qty_changes IS NOT NULL THEN greatest(coalesce(list_max(qty_changes), 0), 0) END::BIGINT
           AS qty_max_floor0
FROM shopping_lists
"""

LIST_QTY_EVEN_SQL = "SELECT list_id, list_filter(qty_changes, lambda x: x % 2 = 0) AS even_qty FROM shopping_lists"

LIST_QTY_SORTED_SQL = "SELECT list_id, list_sort(qty_changes, 'ASC', 'NULLS LAST') AS sorted_qty FROM shopping_lists"

LIST_ITEMS_DEDUP_SQL = """
SELECT list_id, CASE WHEN items IS NOT NULL THEN list_concat(
           list_sort(list_distinct(items)),
           CASE WHEN len(list_filter(items, lambda x: x IS NULL)) > 0 THEN [NULL::VARCHAR] ELSE []::VARCHAR[] END) END
           AS unique_items
FROM shopping_lists
"""

LIST_ITEMS_INDEX_SLICE_SQL = """
SELECT list_id, items[2] AS second_item, list_slice(items, 2, len(items)) AS tail_items,
       list_slice(items, 1, 2) AS head_items
FROM shopping_lists
"""

LIST_ITEMS_SET_AT_SQL = """
SELECT list_id, list_transform(items, lambda x, i: CASE WHEN i = 3 THEN 'Вода' ELSE x END) AS new_items
FROM shopping_lists
"""

LIST_ITEMS_GROW_SQL = """
SELECT list_id,
       CASE WHEN items IS NOT NULL THEN list_append(items, 'Хлеб') END AS appended,
       CASE WHEN items IS NOT NULL THEN list_concat(items, ['Соль', 'Сахар']) END AS extended,
       CASE WHEN items IS NOT NULL THEN list_concat(list_slice(items, 1, 3), ['Вода'], list_slice(items, 4, len(items))) END
           AS inserted
FROM shopping_lists
"""

LIST_ITEMS_SHRINK_SQL = """
SELECT list_id,
       CASE WHEN items IS NULL THEN NULL
            WHEN list_position(items, 'Молоко') IS NULL THEN items
            ELSE list_concat(list_slice(items, 1, list_position(items, 'Молоко') - 1),
                             list_slice(items, list_position(items, 'Молоко') + 1, len(items))) END AS removed,
       CASE WHEN items IS NOT NULL THEN []::VARCHAR[] END AS cleared
FROM shopping_lists
"""

LIST_ITEM_POSITION_SQL = """
SELECT list_id, (list_position(items, 'Молоко') - 1)::INTEGER AS milk_pos FROM shopping_lists
"""
