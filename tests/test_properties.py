"""Laws the operators must keep, checked against brute-force versions."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from haulage import jobs
from haulage.operators import clock, joins, latest
from haulage.plans import state
from haulage.streaming import ingest as live
from tests.conftest import landing, landing_folders
from tests.rows import at, demand_results, supply_results


def _key(row) -> str:
    return repr(tuple(row))


def test_bucketed_join_equals_brute_force(spark):
    rng = random.Random(7)
    cities = ["A", "B", "C"]
    s_rows = [(rng.randrange(0, 120_000), rng.choice(cities), rng.randrange(1, 9)) for _ in range(300)]
    d_rows = [(rng.randrange(0, 120_000), rng.choice(cities), rng.randrange(1, 9)) for _ in range(300)]
    s_rows += [(50_000, "A", 1)]
    d_rows += [(45_000, "A", 2), (55_000, "A", 3), (55_001, "A", 4)]
    got = joins.interval_join(supply_results(spark, s_rows), demand_results(spark, d_rows))
    want = sorted(
        (c1, t1, t2, min(n1, n2))
        for t1, c1, n1 in s_rows
        for t2, c2, n2 in d_rows
        if c1 == c2 and abs(t1 - t2) <= 5000
    )
    rows = sorted(
        (r.city, r.supply_ts, r.demand_ts, r.possible)
        for r in got.select("city", F.unix_millis("supply_ts").alias("supply_ts"),
                            F.unix_millis("demand_ts").alias("demand_ts"), "possible").collect()
    )
    assert rows == want


def test_unmatched_equals_brute_force(spark):
    rng = random.Random(11)
    s_rows = [(rng.randrange(0, 60_000), "A", 1) for _ in range(80)]
    d_rows = [(rng.randrange(0, 60_000), "A", 1) for _ in range(40)]
    got = joins.unmatched(supply_results(spark, s_rows), demand_results(spark, d_rows))
    want = sorted(t for t, _, _ in s_rows if all(abs(t - u) > 5000 for u, _, _ in d_rows))
    assert sorted(r[0] for r in got.select(F.unix_millis("ts")).collect()) == want


def test_blocked_clock_equals_running_max(spark):
    rng = random.Random(3)
    rows = [(p, o, at(rng.randrange(0, 10_000_000))) for p in range(3) for o in range(rng.randrange(50, 400))]
    df = spark.createDataFrame(rows, "partition int, offset bigint, ts timestamp")
    for inclusive in (True, False):
        got = clock.with_stream_time(df, inclusive=inclusive, block_offsets=16)
        upto = Window.currentRow if inclusive else -1
        w = Window.partitionBy("partition").orderBy("offset").rowsBetween(Window.unboundedPreceding, upto)
        want = df.withColumn("stream_time", F.max("ts").over(w))
        a = sorted(map(tuple, got.select("partition", "offset", "stream_time").collect()))
        b = sorted(map(tuple, want.select("partition", "offset", "stream_time").collect()))
        assert a == b


def test_clock_takes_more_tasks_for_more_records(spark, monkeypatch):
    monkeypatch.setattr(clock, "TASK_RECORDS", 100, raising=False)
    df = spark.range(4000).select((F.col("id") % 2).alias("partition"), F.col("id").alias("offset"), F.timestamp_millis(F.col("id") % 777).alias("ts"))
    got = clock.with_stream_time(df, block_offsets=16).groupBy(F.spark_partition_id().alias("task")).count()
    assert max(r["count"] for r in got.collect()) < 400
    assert clock.with_stream_time(df, block_offsets=16).count() == 4000


def test_approx_distinct_within_bounds(spark):
    src = landing("sf0.01")
    exact = {(r.city, r.window_start): r.trucks for r in jobs.distinct_available_trucks(spark, src).collect()}
    approx = {(r.city, r.window_start): r.trucks_estimate for r in jobs.approx_distinct_available_trucks(spark, src).collect()}
    assert exact.keys() == approx.keys()
    for k, n in exact.items():
        e = approx[k]
        assert e >= 0
        assert abs(e - n) <= 2 if n < 14 else abs(e - n) <= 0.15 * n


def test_lag_percentiles_rank_within_one_percent(spark):
    src = landing("sf0.01")
    got = {(r.topic, r.partition): r for r in jobs.event_lag_percentiles(spark, src).collect()}
    df = spark.read.parquet(f"{src}/truck_reports.parquet").dropDuplicates(["partition", "offset"])
    w = Window.partitionBy("partition").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    lags = df.withColumn("prior", F.max("ts").over(w)).select(
        "partition",
        F.greatest(F.lit(0), F.coalesce(F.unix_millis("prior") - F.unix_millis("ts"), F.lit(0))).alias("lag"),
    )
    by_part: dict[int, list[int]] = {}
    for r in lags.collect():
        by_part.setdefault(r.partition, []).append(r.lag)
    for part, values in by_part.items():
        values.sort()
        row = got[("truck_reports", part)]
        n = len(values)
        assert row.records == n and row.max_lag == values[-1]
        for q, v in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_truck_state_merge_is_order_free_and_idempotent(spark, scratch):
    src = landing(landing_folders()[-1])
    df = spark.read.parquet(f"{src}/truck_reports.parquet")
    a, b = df.where("partition < 2"), df.where("partition >= 2")
    state.merge_truck_state(spark, f"{scratch}/x", a)
    state.merge_truck_state(spark, f"{scratch}/x", b)
    state.merge_truck_state(spark, f"{scratch}/x", b)
    state.merge_truck_state(spark, f"{scratch}/y", b)
    state.merge_truck_state(spark, f"{scratch}/y", a)
    x = state.read_truck_state(spark, f"{scratch}/x")
    y = state.read_truck_state(spark, f"{scratch}/y")
    whole = state.truck_state(df)
    key = _key
    assert sorted(map(key, x.collect())) == sorted(map(key, y.collect())) == sorted(map(key, whole.collect()))


def test_state_merge_writes_only_changes_and_folds_them(spark, scratch, monkeypatch):
    monkeypatch.setattr(latest, "FOLD_AFTER", 2)
    table, args = f"{scratch}/state", (["k"], ["t"], ["k", "t"])
    for version, rows in enumerate([[("a", 1), ("b", 5)], [("a", 3)], [("b", 2)], [("c", 1)]]):
        batch = spark.createDataFrame(rows, "k string, t int")
        latest.merge_latest(spark, table, batch, *args, version=version)
        latest.merge_latest(spark, table, batch, *args, version=version)
    sizes = {name: spark.read.parquet(f"{table}/{name}").count() for name in ("changes=0", "changes=1", "full=2", "changes=3")}
    assert sizes == {"changes=0": 2, "changes=1": 1, "full=2": 2, "changes=3": 1}
    assert sorted(map(tuple, latest.read_latest(spark, table, *args).collect())) == [("a", 3), ("b", 5), ("c", 1)]


def test_supply_upsert_over_batches_equals_whole_history(spark, scratch):
    src = landing("sf0.001")
    df = spark.read.parquet(f"{src}/truck_reports.parquet")
    cuts = df.select(F.percentile_approx(F.unix_micros("ts"), [0.3, 0.7], 1000)).first()[0]
    t = F.unix_micros("ts")
    batches = [df.where(t < cuts[0]), df.where((t >= cuts[0]) & (t < cuts[1])), df.where(t >= cuts[1]), df.where(t < cuts[0])]
    table = f"{scratch}/supply"
    for i, batch in enumerate(batches):
        live.merge_supply_batch(spark, table, batch, i)
    live.merge_supply_batch(spark, table, batches[2], 2)
    got = latest.read_current(spark, f"{table}/results").select(*live.SUPPLY_COLUMNS)
    want = jobs.available_trucks(spark, src)
    key = _key
    assert sorted(map(key, got.collect())) == sorted(map(key, want.select(*live.SUPPLY_COLUMNS).collect()))


def test_archive_rewrite_is_stable(spark, scratch):
    from haulage.plans import ingest

    src = landing("sf0.001")
    df = spark.read.parquet(f"{src}/truck_reports.parquet")
    dim = spark.read.parquet(f"{src}/city_dim.parquet")
    first = sorted(map(repr, ingest.truck_history_archive(spark, df, dim, f"{scratch}/arch").collect()))
    second = sorted(map(repr, ingest.truck_history_archive(spark, df, dim, f"{scratch}/arch").collect()))
    assert first == second and len(first) > 0


def test_task_dedup_stream_over_several_files(spark, scratch):
    src = landing("sf0.001")
    df = spark.read.parquet(f"{src}/task_records.parquet")
    land = f"{scratch}/land"
    df.where("partition = 0").write.parquet(f"{land}/a")
    df.where("partition <> 0").write.parquet(f"{land}/b")
    df.where("partition = 0").write.parquet(f"{land}/c")
    live.run_task_dedup(spark, f"{land}/*", f"{scratch}/out", f"{scratch}/ck", max_files_per_trigger=1)
    got = spark.read.parquet(f"{scratch}/out")
    ids = [r.taskId for r in got.select("taskId").collect()]
    assert len(ids) == len(set(ids)) == jobs.task_dedup(spark, src).count()


def test_task_copy_two_hours_later_is_dropped(spark, scratch):
    df = spark.read.parquet(f"{landing('sf0.001')}/task_records.parquet").limit(1)
    df.write.parquet(f"{scratch}/land/a")
    later = df.withColumn("ts", F.expr("ts + interval 2 hours")).withColumn("offset", F.col("offset") + 10_000)
    later.write.parquet(f"{scratch}/land/b")
    live.run_task_dedup(spark, f"{scratch}/land/*", f"{scratch}/out", f"{scratch}/ck", max_files_per_trigger=1)
    assert spark.read.parquet(f"{scratch}/out").count() == 1


def test_status_ingest_stream_writes_each_record_once(spark, scratch):
    src = landing("sf0.001")
    df = spark.read.parquet(f"{src}/truck_reports.parquet")
    dim = spark.read.parquet(f"{src}/city_dim.parquet")
    land = f"{scratch}/land"
    df.write.parquet(f"{land}/a")
    df.limit(50).write.parquet(f"{land}/b")
    live.run_truck_status_ingest(spark, f"{land}/*", dim, f"{scratch}/out", f"{scratch}/ck", max_files_per_trigger=1)
    got = spark.read.parquet(f"{scratch}/out").where("outcome = 'clean'").drop("batch")
    assert got.count() == got.dropDuplicates(["partition", "offset"]).count() == jobs.truck_status_ingest(spark, src).count()


def test_plans_have_no_python_udf_cartesian_product_or_single_partition(spark):
    src = landing("sf0.001")
    names = [
        "available_trucks",
        "aggregated_tasks",
        "interval_join",
        "possible_tasks",
        "available_trucks_replay",
        "aggregated_tasks_replay",
        "late_records",
        "possible_tasks_changelog",
        "fleet_gap_by_window",
        "unmatched_supply",
        "distinct_available_trucks",
        "event_lag_percentiles",
        "partition_lateness_summary",
        "top_cities_possible_tasks",
    ]
    for name in names:
        df = getattr(jobs, name)(spark, src)
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
        if name != "top_cities_possible_tasks":
            assert "SinglePartition" not in plan, name


def test_scans_read_only_needed_columns(spark):
    import contextlib
    import io
    import re

    src = landing("sf0.001")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        jobs.available_trucks(spark, src).explain("formatted")
    schemas = re.findall(r"ReadSchema: (.*)", out.getvalue())
    assert schemas, out.getvalue()
    for schema in schemas:
        for unused in ("truckId", "mileage", "headers", "record_key"):
            assert unused not in schema, schema


def test_archive_rewrite_replaces_only_that_date(spark, scratch):
    from haulage.plans import ingest
    from haulage.schemas import CITY_DIM
    from tests.rows import trucks

    dim = spark.createDataFrame([(0, "VELMORA", "Estovia"), (1, "TARNBY", "Estovia")], CITY_DIM)
    day = 86_400_000
    # made-up reports on two days: (partition, offset, ms, city, available, country, truckId, mileage)
    first = trucks(spark, [(0, 1, day + 1000, "VELMORA", True, "Estovia", "T1", 200.0),
                           (0, 2, 2 * day + 1000, "VELMORA", True, "Estovia", "T2", 200.0),
                           (0, 4, 2 * day + 2000, "TARNBY", True, "Estovia", "T4", 200.0)])
    archive = f"{scratch}/archive"
    ingest.truck_history_archive(spark, first, dim, archive)
    second = trucks(spark, [(0, 3, 2 * day + 5000, "velmora", False, "Estovia", "T3", 300.0)])
    got = ingest.truck_history_archive(spark, second, dim, archive)
    rows = sorted((str(r.event_date), r.offset) for r in got.collect())
    assert rows == [("1970-01-02", 1), ("1970-01-03", 3)]


def test_replay_clock_shuffles_raw_records_once(spark):
    import re

    from haulage.operators import windows

    src = landing("sf0.001")
    records = windows.supply_records(spark.read.parquet(f"{src}/truck_reports.parquet"), dedup=False)
    clocked = clock.with_stream_time(records)
    clocked.collect()
    plan = clocked._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert keys, plan
    # deduplication rides on the (partition, block) shuffle: nothing is hashed on the record columns
    assert not any("offset" in k or "city" in k for k in keys), keys
