"""Task assignment, truck histories and positions against plain Python versions on invented rows."""

from __future__ import annotations

import heapq
import random

from pyspark.sql import functions as F

from haulage.operators.running import running
from haulage.plans import assignment, history, replay
from tests.rows import at, tasks, trucks

STATUS = "partition int, offset bigint, ts timestamp, truckId string, city string, available boolean"
TASK = "partition int, offset bigint, ts timestamp, taskId string, city string"
POSITION = "partition int, offset bigint, ts timestamp, truckId string, latitude double, longitude double"


def _ms(row, name):
    return None if row[name] is None else round(row[name].timestamp() * 1000)


def _statuses(rng: random.Random, n: int, span: int, n_trucks: int) -> list[tuple]:
    return [
        (k % 2, k, rng.randrange(span), f"T{min(rng.randrange(n_trucks), rng.randrange(n_trucks))}", rng.choice("AAB"), rng.random() < 0.6)
        for k in range(n)
    ]


def _frame(spark, rows, schema):
    return spark.createDataFrame([(p, o, at(ms), *rest) for p, o, ms, *rest in rows], schema)


def _queue(statuses, jobs):
    """Each city's queue played window by window."""
    last, first = {}, {}
    for row in sorted(statuses, key=lambda r: (r[2], r[0], r[1])):
        last[row[3], row[2] // 10_000] = row
    for row in sorted(jobs, key=lambda r: (r[2], r[0], r[1])):
        first.setdefault(row[3], row)
    free, new = {}, {}
    for (truck, w), row in last.items():
        if row[5]:
            free.setdefault((row[4], w), []).append((row[2], truck))
    for task, row in first.items():
        new.setdefault((row[4], row[2] // 10_000), []).append((row[2], task))
    taken = {task: (row[4], row[2], None, None) for task, row in first.items()}
    for city in {c for c, _ in (*free, *new)}:
        waiting: list[tuple] = []
        for w in sorted({w for c, w in (*free, *new) if c == city}):
            for task in new.get((city, w), []):
                heapq.heappush(waiting, task)
            for _, truck in sorted(free.get((city, w), []))[: len(waiting)]:
                since, task = heapq.heappop(waiting)
                taken[task] = (city, since, truck, w * 10_000)
    return taken


def test_assignment_equals_a_queue(spark, scratch):
    for seed, n_tasks in enumerate([40, 400, 0]):
        rng = random.Random(seed)
        statuses = _statuses(rng, 300, 400_000, 25)
        jobs = [(0, k, rng.randrange(400_000), f"J{rng.randrange(max(1, n_tasks))}", rng.choice("ABC")) for k in range(n_tasks)]
        got = assignment.assign_tasks(spark, _frame(spark, statuses, STATUS), _frame(spark, jobs, TASK), f"{scratch}/{seed}").collect()
        assert {r.taskId: (r.city, _ms(r, "ts"), r.truckId, _ms(r, "served_window")) for r in got} == _queue(statuses, jobs)
        assert len(got) == len({r.taskId for r in got})


def test_queue_numbers_do_not_depend_on_the_blocks(spark):
    rng = random.Random(5)
    rows = [("A", at(w * 10_000), rng.randrange(4), rng.randrange(4)) for w in range(60)]
    counts = spark.createDataFrame(rows, "city string, window_start timestamp, trucks bigint, tasks bigint")
    small, large = (sorted(map(tuple, assignment.queues(counts, ms).collect())) for ms in (30_000, 10_000_000))
    assert small == large and len(small) == 60


def test_running_aggregates_over_blocks(spark):
    rng = random.Random(2)
    rows = [(rng.choice("ab"), k, rng.choice([None, 1, 5, -3, 7])) for k in range(200)]
    df = spark.createDataFrame(rows, "k string, at int, v int").withColumn("block", F.floor(F.col("at") / 7))
    kinds = {"total": ("sum", F.col("v")), "least": ("min", F.col("v")), "latest": ("last", F.col("v"))}
    for r in running(df, ["k"], "block", ["at"], kinds).collect():
        seen = [v for k, i, v in rows if k == r.k and i <= r["at"] and v is not None]
        assert (r.total, r.least, r.latest) == ((sum(seen), min(seen), seen[-1]) if seen else (0, None, None))


def test_intervals_of_a_truck(spark, scratch):
    rng = random.Random(3)
    statuses = _statuses(rng, 600, 100_000, 6) + [(9, 1, 50, "T0", "A", True), (9, 2, 50, "T0", "B", False)]
    counted = {}
    for p, o, ms, truck, city, free in sorted(statuses, key=lambda r: (r[0], r[1])):
        counted[truck, ms] = (city, free)
    want = []
    for truck in {t for t, _ in counted}:
        runs = []
        for ms in sorted(m for t, m in counted if t == truck):
            if runs and tuple(runs[-1][1:3]) == counted[truck, ms]:
                runs[-1][4] += 1
            else:
                runs.append([truck, *counted[truck, ms], ms, 1])
        want += [(*r[:4], after[3] if after else None, r[4]) for r, after in zip(runs, [*runs[1:], None])]
    for block_ms in (700, 1_000_000):
        got = history.write_status_intervals(spark, _frame(spark, statuses, STATUS), f"{scratch}/{block_ms}", block_ms).collect()
        rows = [(r.truckId, r.city, r.available, _ms(r, "valid_from"), _ms(r, "valid_to"), r.reports) for r in got]
        assert sorted(rows, key=repr) == sorted(want, key=repr)


def test_last_position_at_or_before_a_report(spark):
    rng = random.Random(4)
    reports = [(0, k, rng.randrange(5_000), rng.choice("AB"), rng.random() < 0.7, "X", rng.choice(["T1", "T2", "T3"])) for k in range(200)]
    places = [(p, k, rng.randrange(5_000), rng.choice(["T1", "T2"]), float(k), float(p)) for k in range(100) for p in (0, 1)]
    positions = _frame(spark, places, POSITION)
    for block_ms in (90, 1_000_000):
        got = {r.offset: (_ms(r, "position_ts"), r.latitude, r.longitude) for r in
               history.available_truck_positions(trucks(spark, reports), positions, block_ms).collect()}
        want = {}
        for _, k, ms, _, free, _, truck in reports:
            if free:
                before = [(t, p, o, lat, lon) for p, o, t, own, lat, lon in places if own == truck and t <= ms]
                want[k] = (max(before)[0], *max(before)[3:]) if before else (None, None, None)
        assert got == want


def test_partitions_share_one_final_clock(spark):
    supply = trucks(spark, [(0, 0, 1_000, "A", True), (0, 1, 25_000, "A", True), (1, 0, 2_000, "A", True), (1, 1, 3_000, "A", True)])
    demand = tasks(spark, [(0, k, ms, "A") for k, ms in enumerate([1_000, 1_500, 2_000, 25_000])])
    assert [tuple(r) for r in replay.dispatch_end_to_end_replay(supply, demand).collect()] == [("A", 3)]
    # Alone, partition 1 has not closed the window yet, so only one truck of partition 0 is counted.
    assert [tuple(r) for r in replay.possible_tasks_replay_partitioned(supply, demand).collect()] == [(0, "A", 1)]
