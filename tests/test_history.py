"""Ids, batches and records over time, on rows made up for the tests."""

import datetime as dt

from loadlens.layout import FACT_SCHEMA
from loadlens.plans import history


def day(n: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2025, 1, n, 0, minute)


def test_first_runs_of_every_id(spark):
    rows = [
        (2, day(2), "registry", "10", "s", "t"),
        (1, day(1), "id_list", " 10", "s", "t"),
        (2, day(2), "id_list", "10", "s", "t"),
        (3, day(3), "id_list", "11", "s", "t"),
        (4, day(4), "id_list", "10", "s", "t"),  # came back
        (4, day(4), "id_list", "10\n", "s", "u"),
        (4, day(4), "id_list", "12", None, "t"),
        (4, day(4), "elsewhere", "13", "s", "t"),
    ]
    snapshots = spark.createDataFrame(
        rows, "run_id bigint, run_ts timestamp_ntz, origin string, table_id string, schema_name string, table_name string"
    )
    found = {tuple(r) for r in history.registry_history(snapshots).collect()}
    assert found == {("s", "t", 10, 2, day(2), 1, day(1)), ("s", "t", 11, None, None, 3, day(3))}


def test_loads_that_made_a_batch_grow(spark):
    grown, same = (20250101, day(1), "a.csv", None), (20250102, None, "b.csv", "x.zip")
    fact = spark.createDataFrame(
        [(1, "s", "t", *grown, 2), (1, "s", "t", *grown, 3), (7, "s", "t", *same, 1), (1, "s", "gone", *same, 5)], FACT_SCHEMA
    )
    arrivals = [(5, day(3), *grown)] * 2 + [(9, day(2), *grown)] * 3 + [(4, day(3), *grown), (8, day(1), *same)]
    arrivals = spark.createDataFrame(
        [("s", "t", *r) for r in arrivals],
        "schema_name string, table_name string, write_id bigint, arrived_at timestamp_ntz, "
        "ctl_loading bigint, ctl_validfrom timestamp_ntz, file_name string, archive_name string",
    )
    assert [tuple(r) for r in history.batch_growth(fact, arrivals).collect()] == [("s", "t", *grown, 3, 6, [4, 5])]


def test_latest_version_of_every_record(spark):
    rows = [
        ("t", 1, "I", "a", day(1), 1),
        ("t", 1, "U", "b", day(3), 1),
        ("t", 1, "U", "late", day(2), 9),
        ("t", 2, "D", None, day(2), 2),
        ("t", 2, "U", "z", day(2), 2),  # the delete is as new and wins
        ("t", 3, "D", "x", day(1), 1),
        ("t", 3, "I", None, day(2), None),
        ("t", 4, "U", "a", None, 5),
        ("t", 4, "U", "b", None, 5),
        ("t_hist", 2, "I", "kept", day(1), 1),
    ]
    landed = spark.createDataFrame(
        [("s", *r) for r in rows],
        "schema_name string, table_name string, rec_id bigint, op_type string, payload string, "
        "ctl_validfrom timestamp_ntz, ctl_loading bigint",
    )
    found = {tuple(r)[1:] for r in history.replica_current_records(landed).collect()}
    assert found == {
        ("t", 1, "b", day(3), 1), ("t", 3, None, day(2), None), ("t", 4, "b", None, 5), ("t_hist", 2, "kept", day(1), 1),
    }


LANDED = (
    "schema_name string, table_name string, rec_id bigint, op_type string, payload string, "
    "ctl_validfrom timestamp_ntz, ctl_loading bigint"
)


def test_states_of_a_record_last_until_the_next_change(spark):
    rows = [
        (1, "I", "a", None, 1),
        (1, "U", "a", day(2), 2),  # repeats the state before it
        (1, "U", "b", day(3), 3),
        (1, "U", "outdated", day(3), 2),
        (1, "D", "b", day(4), 4),
        (1, "D", None, day(5), 5),
        (1, "I", "b", day(6), 6),
        (2, "I", None, day(1), 1),
        (2, "U", None, day(2), 2),
        (3, "D", "never lived", day(1), 1),
    ]
    landed = spark.createDataFrame([("s", "t", *r) for r in rows + rows], LANDED)
    assert {tuple(r)[2:] for r in history.replica_history(landed).collect()} == {
        (1, None, day(3), "a"), (1, day(3), day(4), "b"), (1, day(6), None, "b"), (2, day(1), None, None),
    }
    assert history.replica_history(landed.limit(0)).count() == 0


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def often_updated(spark):
    """A third of the rows update one record on two days, others have NULL keys or come twice."""
    return spark.range(0, 3000, 1, 3).selectExpr(
        "if(id % 50 = 1, NULL, 's') AS schema_name", "'t' AS table_name", "if(id % 3 = 0, 0, id % 1400) AS rec_id",
        "if(id % 7 = 0, 'D', if(id % 7 = 1, NULL, 'U')) AS op_type", "if(id % 11 = 0, NULL, string(id % 13)) AS payload",
        "if(id % 4 = 0, NULL, timestamp_ntz'2025-01-01' + make_dt_interval(int(id % 2))) AS ctl_validfrom",
        "if(id % 9 = 0, NULL, id % 5) AS ctl_loading",
    )


def test_history_moves_each_record_once(spark):
    landed = spark.createDataFrame([("s", "t", n, "I", "a", day(1), 1) for n in range(2000)], LANDED)
    assert shuffles(history.replica_history(landed)) == 1


def test_history_of_an_often_updated_record(spark):
    landed, want = often_updated(spark), set()
    records = {}
    for row in landed.collect():
        records.setdefault((row.schema_name, row.rec_id), {}).setdefault(row.ctl_validfrom, []).append(row)
    for key, times in records.items():
        states = []
        for at in sorted(times, key=lambda at: (at is not None, at)):
            last = max(times[at], key=lambda r: (r.ctl_loading is not None, r.ctl_loading or 0, r.op_type == "D",
                                                 r.payload is not None, r.payload or ""))
            state = None if last.op_type == "D" else (last.payload,)
            if not states or states[-1][1] != state:
                states.append((at, state))
        ends = [at for at, _ in states[1:]] + [None]
        want |= {(*key, at, end, state[0]) for (at, state), end in zip(states, ends) if state}
    found = [(r.schema_name, r.rec_id, r.valid_from, r.valid_to, r.payload) for r in history.replica_history(landed).collect()]
    assert len(found) == len(want) and set(found) == want


def test_loads_with_and_without_effect(spark):
    rows = [
        (1, "I", "a", day(1), None),
        (1, "I", "a", day(1), None),
        (1, "U", "b", day(5), 1),
        (2, "I", "x", day(5), 1),
        (1, "U", "late", day(2), 2),
        (2, "D", "x", day(6), 3),
        (3, "D", "x", day(6), 3),
        (1, "U", "b", day(7), 4),
        (2, "I", None, day(7), 4),
    ]
    landed = spark.createDataFrame([("s", "t", *r) for r in rows], LANDED)
    assert {tuple(r)[2:] for r in history.load_effects(landed).collect()} == {
        (None, 2, 1, 0, 0), (1, 2, 1, 1, 0), (2, 1, 0, 0, 0), (3, 2, 0, 0, 1), (4, 2, 1, 0, 0),
    }


def test_effects_move_each_record_once(spark):
    landed = spark.createDataFrame([("s", "t", n, "I", "a", day(1), 1) for n in range(2000)], LANDED)
    assert shuffles(history.load_effects(landed)) == 2  # by record, and counts by load


def test_effects_on_an_often_updated_record(spark):
    landed = often_updated(spark)

    def order(r):
        return (r.ctl_validfrom is not None, r.ctl_validfrom or day(1), r.ctl_loading is not None, r.ctl_loading or 0,
                r.op_type == "D", r.payload is not None, r.payload or "")

    want, rows, before, latest = set(), landed.collect(), {}, {}
    for load in sorted({r.ctl_loading for r in rows}, key=lambda n: (n is not None, n)):
        brought = [r for r in rows if r.ctl_loading == load]
        for r in brought:
            key = (r.schema_name, r.rec_id)
            latest[key] = max(latest.get(key, r), r, key=order)
        after = {key: r.payload for key, r in latest.items() if r.op_type != "D"}
        for schema in {r.schema_name for r in brought}:
            was, now = ({k: p for k, p in state.items() if k[0] == schema} for state in (before, after))
            changed = sum(was[k] != now[k] for k in was.keys() & now.keys())
            want.add((schema, "t", load, sum(r.schema_name == schema for r in brought), len(now.keys() - was), changed, len(was.keys() - now)))
        before = after
    assert {tuple(r) for r in history.load_effects(landed).collect()} == want


def test_ids_hold_until_a_later_run_shows_another(spark):
    snapshots = spark.createDataFrame(
        [
            (1, day(2), "registry", "10", "lz_repl_bank", "t"),
            (1, day(2), "registry", "9", "lz_repl_bank", "t"),
            (2, day(4), "registry", "20", "lz_repl_bank", "t"),
            (3, day(4), "registry", "30", "lz_repl_bank", "t"),
            (4, day(6), "id_list", "99", "lz_repl_bank", "t"),
            (5, day(7), "registry", "n/a", "lz_repl_bank", "t"),
        ],
        "run_id bigint, run_ts timestamp_ntz, origin string, table_id string, schema_name string, table_name string",
    )
    names = ["ctl_loading", "ctl_validfrom", "file_name", "archive_name"]
    catalog = spark.createDataFrame(
        [("lz_repl_bank", t, c, i + 1, "string") for t in ("t", "new") for i, c in enumerate(names)],
        "schema_name string, table_name string, column_name string, ordinal int, data_type string",
    )
    arrivals = spark.createDataFrame(
        [("lz_repl_bank", t, n, None, None, None, at) for t, n, at in [
            ("t", 1, day(1)), ("t", 1, day(9)), ("t", 2, day(2)), ("t", 3, day(3)), ("t", None, day(4)), ("new", 1, day(5))]],
        "schema_name string, table_name string, ctl_loading bigint, ctl_validfrom timestamp_ntz, file_name string, "
        "archive_name string, arrived_at timestamp_ntz",
    )
    found = history.batch_table_ids(arrivals, snapshots, catalog).collect()
    assert {(r.table_name, r.ctl_loading, r.first_arrival, r.id_at_load, r.latest_id) for r in found} == {
        ("t", 1, day(1), None, 30), ("t", 2, day(2), 9, 30), ("t", 3, day(3), 9, 30), ("t", None, day(4), 30, 30),
        ("new", 1, day(5), None, None),
    }
