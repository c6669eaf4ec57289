"""Compacting a table that many writers filled: no row changes, whatever happens meanwhile."""

import pytest

from loadlens.layout import FACT_SCHEMA
from loadlens.sources import sinks


def fact_rows(spark, *numbers):
    return spark.createDataFrame([(n, "s", " T ", n, None, None, f"a{n}", 1) for n in numbers], FACT_SCHEMA)


@pytest.fixture
def table(spark):
    """A made-up fact with repeated rows, appended by five writers."""
    path = f"{sinks.new_workspace(spark, 'compaction-test')}/fact"
    sinks.create_table(fact_rows(spark, 1, 1, 2).repartition(3), path)
    for writer in range(5):
        sinks.append(fact_rows(spark, 10 + writer, 2), path, writer=f"w{writer}")
    return path


def held(spark, path):
    return sorted(r.table_id for r in sinks.read_sink(spark, path, FACT_SCHEMA).collect())


def test_all_writers_become_one_file_set(spark, table):
    before = held(spark, table)
    for _ in range(2):
        sinks.compact(spark, table, FACT_SCHEMA)
        assert held(spark, table) == before
        assert len(sinks.read_sink(spark, table, FACT_SCHEMA).inputFiles()) == 1
    sinks.append(fact_rows(spark, 99), table, writer="w0")
    assert held(spark, table) == sorted([*before, 99])


def test_rows_appended_during_a_compaction_are_kept(spark, table, monkeypatch):
    before, listed = held(spark, table), sinks._data_files

    def append_after_listing(session, folder):
        found = listed(session, folder)
        if folder == table:
            monkeypatch.setattr(sinks, "_data_files", listed)
            sinks.append(fact_rows(spark, 77), table, writer="late")
        return found

    monkeypatch.setattr(sinks, "_data_files", append_after_listing)
    sinks.compact(spark, table, FACT_SCHEMA)
    assert held(spark, table) == sorted([*before, 77])
    sinks.compact(spark, table, FACT_SCHEMA)
    assert held(spark, table) == sorted([*before, 77])
    assert len(sinks.read_sink(spark, table, FACT_SCHEMA).inputFiles()) == 1


def test_a_stopped_compaction_changes_nothing(spark, table, monkeypatch):
    before = held(spark, table)
    spark.createDataFrame([("half a list",)], "file string").write.json(f"{table}/_v1-replaces")
    assert held(spark, table) == before
    with pytest.raises(RuntimeError, match="stopped"):
        sinks.overwrite(fact_rows(spark, 5), table)
    sinks.append(fact_rows(spark, 6), table)
    sinks.compact(spark, table, FACT_SCHEMA)
    assert held(spark, table) == sorted([*before, 6])
    sinks.overwrite(fact_rows(spark, 5), table)
    assert held(spark, table) == [5]
