"""The ledger of arrivals ends the same however its runs are split, on rows of a small folder."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from loadlens.plans import ledger
from loadlens.sources.tables import DataDir

from .sql_compare import assert_same, duck

DAYS = [dt.date(2024, 6, 30), dt.date(2024, 7, 1), dt.date(2025, 12, 31), dt.date(2027, 6, 1)]


@pytest.mark.parametrize("runs", [DAYS, DAYS[-1:]], ids=["four runs", "one run"])
def test_any_split_gives_the_same_ledger(spark, small_dir, scratch, runs):
    d, path = DataDir(spark, small_dir), f"{scratch}/ledger"
    for through in runs:
        ledger.count_arrivals(spark, d.landed_arrivals, d.catalog_columns, path, through)
    assert_same(ledger.read_ledger(spark, path), duck(small_dir), ledger.LOAD_COUNT_LEDGER_SQL)


def test_stopped_and_repeated_runs_count_nothing_twice(spark, small_dir, scratch):
    d, path = DataDir(spark, small_dir), f"{scratch}/ledger"

    def run(through):
        ledger.count_arrivals(spark, d.landed_arrivals, d.catalog_columns, path, through)

    run(DAYS[1])
    # A run that stopped before its write was complete has left some rows.
    ledger.read_ledger(spark, path).write.parquet(f"{path}/through={DAYS[2]}")
    Path(f"{path}/through={DAYS[2]}/_SUCCESS").unlink()
    assert ledger.covered_days(spark, path) == [DAYS[1]]
    run(DAYS[3])
    files = sorted(Path(path).rglob("*"))
    run(DAYS[3])
    run(DAYS[0])
    run(DAYS[3] + dt.timedelta(days=1))
    assert sorted(Path(path).rglob("*")) == files
    assert_same(ledger.read_ledger(spark, path), duck(small_dir), ledger.LOAD_COUNT_LEDGER_SQL)


def test_later_runs_read_only_new_rows(spark, small_dir, scratch):
    d, path = DataDir(spark, small_dir), f"{scratch}/ledger"
    ledger.count_arrivals(spark, d.landed_arrivals, d.catalog_columns, path, DAYS[2])
    old = F.col("arrived_at") < F.lit(str(DAYS[2])).cast("timestamp_ntz")
    # Reading an old row would fail.
    guarded = d.landed_arrivals.withColumn("file_name", F.when(old, F.raise_error(F.lit("old row"))).otherwise(F.col("file_name")))
    ledger.count_arrivals(spark, guarded, d.catalog_columns, path, DAYS[3])
    assert_same(ledger.read_ledger(spark, path), duck(small_dir), ledger.LOAD_COUNT_LEDGER_SQL)


def test_no_arrivals(spark, small_dir, scratch):
    d = DataDir(spark, small_dir)
    ledger.count_arrivals(spark, d.landed_arrivals.limit(0), d.catalog_columns, f"{scratch}/ledger", DAYS[0])
    assert ledger.read_ledger(spark, f"{scratch}/ledger").count() == 0
