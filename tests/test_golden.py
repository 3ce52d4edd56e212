"""Window counts, late drops, the interval join and running totals on hand-timed rows.

The scenarios are small made-up rows with known answers: one partition,
offsets in arrival order, event times in milliseconds.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from haulage.operators import changelog, joins
from haulage.plans import dispatch, replay
from haulage.streaming import chain
from haulage.streaming import windows as sw
from tests.rows import demand_results, supply_results, tasks, trucks

# (offset, ms, city, available): a live counter's window scenario.
WINDOW_ROWS = [
    (0, 0, "KRAKOW", True),
    (1, 1000, "KRAKOW", False),
    (2, 2000, "WARSAW", True),
    (3, 3000, "WARSAW", False),
    (4, 4000, "WARSAW", True),
    (5, 5000, "GDANSK", True),
    (6, 6000, "GDANSK", True),
    (7, 7000, "BERLIN", True),
    (8, 8000, "BERLIN", True),
    (9, 10001, "WARSAW", True),
    (10, 9991, "BERLIN", True),
    (11, 10010, "KRAKOW", True),
    (12, 9000, "BERLIN", True),
]


def _truck_rows():
    return [(0, o, ms, c, a, "GERMANY" if c == "BERLIN" else "POLAND") for o, ms, c, a in WINDOW_ROWS]


def _task_rows():
    return [(0, o, ms, c) for o, ms, c, _ in WINDOW_ROWS]


def _ms(df, col="ts"):
    return df.withColumn(col, F.unix_millis(col))


def test_supply_replay_drops_late_and_withholds_open(spark):
    got = replay.available_trucks_replay(trucks(spark, _truck_rows()))
    rows = {(r.city, r.fleetSize, r.country, r.ts) for r in _ms(got).collect()}
    assert rows == {
        ("BERLIN", 3, "GERMANY", 9991),
        ("GDANSK", 2, "POLAND", 6000),
        ("KRAKOW", 1, "POLAND", 0),
        ("WARSAW", 2, "POLAND", 4000),
    }


def test_demand_replay_drops_late_and_withholds_open(spark):
    got = replay.aggregated_tasks_replay(tasks(spark, _task_rows()))
    rows = {(r.city, r.requiredFleet, r.ts) for r in _ms(got).collect()}
    assert rows == {("BERLIN", 3, 9991), ("GDANSK", 2, 6000), ("KRAKOW", 2, 1000), ("WARSAW", 3, 4000)}


def test_late_records_lists_the_dropped_row(spark):
    from haulage.plans.replay import late_records

    got = _ms(late_records(trucks(spark, _truck_rows()), tasks(spark, _task_rows())), "stream_time").collect()
    assert {(r.source, r.offset, r.stream_time) for r in got} == {("status", 12, 10010), ("task", 12, 10010)}


def test_complete_history_counts_late_rows_and_open_windows(spark):
    got = dispatch.available_trucks(trucks(spark, _truck_rows()))
    rows = {(r.city, r.fleetSize) for r in got.collect()}
    assert rows == {("BERLIN", 4), ("GDANSK", 2), ("KRAKOW", 1), ("WARSAW", 2), ("WARSAW", 1), ("KRAKOW", 1)}


def test_streaming_counter_fed_step_by_step(spark, scratch):
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    rows = _truck_rows()
    trucks(spark, rows[:9]).coalesce(1).write.parquet(f"{landing}/step00")
    sw.run_supply_windows(spark, f"{landing}/step*", out, ck)
    for i, row in enumerate(rows[9:], start=1):
        trucks(spark, [row]).coalesce(1).write.parquet(f"{landing}/step{i:02d}")
        sw.run_supply_windows(spark, f"{landing}/step*", out, ck)
    got = {(r.city, r.fleetSize) for r in spark.read.parquet(out).collect()}
    assert got == {("BERLIN", 3), ("GDANSK", 2), ("KRAKOW", 1), ("WARSAW", 2)}


# (ms, city, n) window results of supply and demand, as they arrive.
SUPPLY = [(500, "GDANSK", 7), (1300, "KRAKOW", 6), (2400, "WARSAW", 3), (4000, "BERLIN", 5)]
DEMAND = [
    (1000, "WARSAW", 2),
    (2000, "KRAKOW", 4),
    (3000, "GDANSK", 3),
    (4100, "BERLIN", 5),
    (10500, "BERLIN", 2),
    (11200, "GDANSK", 4),
    (15000, "KRAKOW", 2),
    (18000, "WARSAW", 2),
]
LATE_SUPPLY = [(17100, "WARSAW", 1), (16100, "GDANSK", 2), (15500, "BERLIN", 5), (15100, "KRAKOW", 2)]
TOTALS = {"BERLIN": 7, "GDANSK": 5, "KRAKOW": 6, "WARSAW": 3}


def test_interval_join_totals(spark):
    s = supply_results(spark, SUPPLY + LATE_SUPPLY)
    d = demand_results(spark, DEMAND)
    got = {r.city: r.numberOfTasks for r in changelog.totals(joins.interval_join(s, d)).collect()}
    assert got == TOTALS


def test_streaming_join_and_totals_fed_in_steps(spark, scratch):
    folders = chain.ChainFolders(scratch)
    s_land, d_land = f"{scratch}/land/s", f"{scratch}/land/d"
    steps = [(SUPPLY, [])] + [([], DEMAND)] + [([row], []) for row in LATE_SUPPLY]
    for i, (s_rows, d_rows) in enumerate(steps):
        # both sides get a file each step so both stream sources exist
        supply_results(spark, s_rows).withColumn("window_end", F.col("window_start")).write.parquet(f"{s_land}/step{i:02d}")
        demand_results(spark, d_rows).withColumn("window_end", F.col("window_start")).write.parquet(f"{d_land}/step{i:02d}")
        chain.run_join_and_totals(spark, folders, f"{s_land}/step*", f"{d_land}/step*")
    got = {r.city: r.numberOfTasks for r in chain.latest_totals(spark, folders.table("changelog")).collect()}
    assert got == TOTALS


def test_repeated_truck_counts_twice_and_unavailable_has_no_row(spark):
    rows = [(0, 0, 1000, "BERLIN", True, "GERMANY", "T1"), (0, 1, 2000, "BERLIN", True, "GERMANY", "T1"),
            (0, 2, 3000, "PARIS", False), (0, 3, 3000, "PARIS", None)]
    got = {(r.city, r.fleetSize) for r in dispatch.available_trucks(trucks(spark, rows)).collect()}
    assert got == {("BERLIN", 2)}


def test_window_edge(spark):
    rows = [(0, 0, 9999, "BERLIN", True), (0, 1, 10000, "BERLIN", True)]
    got = _ms(dispatch.available_trucks(trucks(spark, rows)), "window_start").collect()
    assert sorted(r.window_start for r in got) == [0, 10000]


def test_old_row_in_open_window_is_kept(spark):
    rows = [(0, 0, 10009, "BERLIN", True), (0, 1, 0, "BERLIN", True), (0, 2, 20020, "BERLIN", True)]
    got = {(r.fleetSize, r.window_start.timestamp()) for r in replay.available_trucks_replay(trucks(spark, rows)).collect()}
    assert got == {(1, 0.0), (1, 10.0)}


def test_unavailable_rows_do_not_move_the_clock(spark):
    rows = [(0, 0, 20000, "BERLIN", False), (0, 1, 1000, "BERLIN", True), (0, 2, 30000, "BERLIN", True)]
    got = replay.available_trucks_replay(trucks(spark, rows)).collect()
    assert [(r.fleetSize, r.window_start.timestamp()) for r in got] == [(1, 0.0)]


def test_last_arriving_country_wins(spark):
    rows = [(0, 0, 2000, "BERLIN", True, "GERMANY"), (0, 1, 1000, "BERLIN", True, "POLAND")]
    got = dispatch.available_trucks(trucks(spark, rows)).collect()
    assert [(r.city, r.country, r.fleetSize) for r in got] == [("BERLIN", "POLAND", 2)]


def test_join_bounds_partners_and_same_window(spark):
    outside = joins.interval_join(supply_results(spark, [(0, "A", 1)]), demand_results(spark, [(5001, "A", 1)]))
    assert outside.count() == 0
    on_bound = joins.interval_join(supply_results(spark, [(0, "A", 1)]), demand_results(spark, [(5000, "A", 1)]))
    assert on_bound.count() == 1
    partners = joins.interval_join(
        supply_results(spark, [(9000, "A", 3)]), demand_results(spark, [(8000, "A", 2), (11000, "A", 4)])
    )
    assert changelog.totals(partners).first().numberOfTasks == 5
    same_window = joins.interval_join(supply_results(spark, [(1000, "A", 1)]), demand_results(spark, [(9000, "A", 1)]))
    assert same_window.count() == 0


def test_restart_keeps_the_running_total(spark, scratch):
    folders = chain.ChainFolders(scratch)
    pairs_land = f"{scratch}/pairs_land"
    schema = chain.PAIRS
    from tests.rows import at

    def pair(ms, n):
        return ("A", at(ms), at(ms), at(ms), at(ms), n, n, n, at(ms))

    spark.createDataFrame([pair(1000, 4)], schema).write.parquet(f"{pairs_land}/run1")
    chain.run_totals(spark, f"{pairs_land}/run*", folders.table("changelog"), folders.checkpoint("totals"))
    spark.createDataFrame([pair(2000, 2), pair(3000, 1)], schema).write.parquet(f"{pairs_land}/run2")
    chain.run_totals(spark, f"{pairs_land}/run*", folders.table("changelog"), folders.checkpoint("totals"))
    assert chain.latest_totals(spark, folders.table("changelog")).first().numberOfTasks == 7
    assert os.path.isdir(folders.checkpoint("totals"))


def test_live_counter_reports_records_per_batch(spark, scratch):
    land = f"{scratch}/land"
    trucks(spark, _truck_rows()).write.parquet(f"{land}/a")
    q = sw.run_supply_windows(spark, f"{land}/*", f"{scratch}/out", f"{scratch}/ck")
    seen = [p.observedMetrics["supply_records"]["rows"] for p in q.recentProgress if p.numInputRows]
    assert seen == [11]


def test_continuous_counter_emits_closed_windows(spark, scratch):
    land = f"{scratch}/land"
    rows = _truck_rows()
    trucks(spark, rows[:9]).write.parquet(f"{land}/a")
    q = sw.start_supply_windows(
        spark, f"{land}/*", f"{scratch}/out", f"{scratch}/ck", interval="1 second"
    )
    try:
        q.processAllAvailable()
        trucks(spark, rows[9:12]).write.parquet(f"{land}/b")
        q.processAllAvailable()
    finally:
        q.stop()
    got = {(r.city, r.fleetSize) for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert got == {("BERLIN", 3), ("GDANSK", 2), ("KRAKOW", 1), ("WARSAW", 2)}


def test_late_lag_of_the_dropped_row(spark):
    got = replay.late_lag_by_city_window(trucks(spark, _truck_rows()), tasks(spark, _task_rows())).collect()
    assert sorted((r.source, r.city, r.late_records, r.max_lag_ms, r.avg_lag_ms) for r in got) == [
        ("status", "BERLIN", 1, 0, 0.0),
        ("task", "BERLIN", 1, 0, 0.0),
    ]
