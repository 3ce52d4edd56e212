"""Reports without a SQL statement, checked on made-up rows and against brute force."""

from __future__ import annotations

from pyspark.sql import functions as F

from haulage.plans import ingest, quality, replay
from haulage.schemas import CITY_DIM, POSITION_FEED, STATUS_FRAMES, TASK_RECORDS, TRUCK_REPORTS, TRUCK_STATUS_FIELDS
from haulage.sources import frames, positions
from tests.conftest import landing, landing_folders
from tests.record_codec import encode_record
from tests.rows import at

DIM = [(0, "VELMORA", "Estovia"), (1, "ALDERHEIM", "Arvenia")]


def _trucks(spark, rows):
    # made-up truck reports, one per reject reason: (offset, truckId, mileage, available, city, country)
    out = [(0, o, at(o), None, t, m, a, None if c == "<no location>" else (c, k), []) for o, t, m, a, c, k in rows]
    return spark.createDataFrame(out, TRUCK_REPORTS)


def test_quality_report_counts_first_failing_reason(spark):
    dim = spark.createDataFrame(DIM, CITY_DIM)
    trucks = _trucks(
        spark,
        [
            (1, "T1", 200.0, True, " velmora ", "Estovia"),
            (2, None, 200.0, True, "VELMORA", "Estovia"),
            (3, "T3", 200.0, True, "<no location>", None),
            (4, " \t", float("nan"), True, "VELMORA", "Estovia"),
            (5, "T5", float("nan"), True, "NOWHERE", "Estovia"),
            (6, "T6", -1.0, True, "VELMORA", "Estovia"),
            (7, "T7", float("inf"), True, "VELMORA", "Estovia"),
            (8, "T8", 200.0, False, "V́ELMORA", "Estovia"),
            (9, "T9", 200.0, None, "VELMORA", "Estovia"),
        ],
    )
    tasks = spark.createDataFrame(
        [(0, 1, at(1), None, "K1", "alderheim", []), (0, 2, at(2), None, None, "ALDERHEIM", []),
         (0, 3, at(3), None, "  ", "ALDERHEIM", []), (0, 4, at(4), None, "K4", "N/A", []),
         (0, 4, at(4), None, "K4", "N/A", [])],
        TASK_RECORDS,
    )
    # made-up feed values and frames, one per reject reason
    feed = spark.createDataFrame(
        [(0, i, at(i), None, v) for i, v in enumerate(
            [None, "[1,2]", '{"truckId": 5, "location": "1,2"}', '{"truckId": "a", "location": "1;2"}',
             '{"truckId": "a", "location": "91,2"}', '{"truckId": "a", "location": "1,2"}'])],
        POSITION_FEED,
    )
    body = encode_record(["T1", 1.0, True, "VELMORA", "Estovia"], TRUCK_STATUS_FIELDS)
    framed = spark.createDataFrame(
        [(0, i, at(i), None, v) for i, v in enumerate(
            [None, b"\x01" + b"\x00\x00\x00\x01" + body, b"\x00\x00\x00\x00\x63" + body,
             b"\x00\x00\x00\x00\x01" + body[:-1], b"\x00\x00\x00\x00\x01" + body + b"\x00",
             b"\x00\x00\x00\x00\x01" + body])],
        STATUS_FRAMES,
    )
    report = quality.quality_report(
        {
            "truck_reports": ingest.validated_status(trucks, dim),
            "task_records": ingest.validated_tasks(tasks, dim),
            "position_feed": positions.parsed_positions(feed),
            "status_frames": frames.parsed_frames(framed),
        }
    )
    got = {(r.topic, r.reason): r.records for r in report.collect()}
    assert got == {
        ("truck_reports", "null_field"): 3,
        ("truck_reports", "empty_truck_id"): 1,
        ("truck_reports", "bad_mileage"): 3,
        ("truck_reports", "unknown_city"): 1,
        ("task_records", "null_field"): 1,
        ("task_records", "empty_task_id"): 1,
        ("task_records", "unknown_city"): 1,
        ("position_feed", "null_value"): 1,
        ("position_feed", "bad_json"): 1,
        ("position_feed", "bad_truck_id"): 1,
        ("position_feed", "bad_location"): 1,
        ("position_feed", "out_of_range"): 1,
        ("status_frames", "null_value"): 1,
        ("status_frames", "bad_magic"): 1,
        ("status_frames", "bad_schema"): 1,
        ("status_frames", "bad_body"): 1,
        ("status_frames", "trailing_bytes"): 1,
    }
    clean = {r.offset: (r.city, r.country) for r in ingest.clean_status(trucks, dim).collect()}
    assert clean == {1: ("VELMORA", "Estovia")}


def test_replayed_flow_equals_brute_force_join(spark):
    src = landing(landing_folders()[-1])
    trucks = spark.read.parquet(f"{src}/truck_reports.parquet")
    tasks = spark.read.parquet(f"{src}/task_records.parquet")
    got = {r.city: r.numberOfTasks for r in replay.dispatch_end_to_end_replay(trucks, tasks).collect()}

    def merged(df, count):
        rows = df.groupBy("city", "window_start").agg(F.sum(count).alias("n"), F.max("ts").alias("ts"))
        return [(r.city, r.n, r.ts.timestamp()) for r in rows.collect()]

    s = merged(replay.available_trucks_replay(trucks), "fleetSize")
    d = merged(replay.aggregated_tasks_replay(tasks), "requiredFleet")
    want: dict[str, int] = {}
    for city, n, ts in s:
        for city2, m, ts2 in d:
            if city == city2 and abs(ts - ts2) <= 5.0 + 1e-9:
                want[city] = want.get(city, 0) + min(n, m)
    assert got == want


def test_empty_landing_folder(spark, scratch):
    from haulage import jobs
    from haulage.schemas import TOPIC_SCHEMAS

    land = f"{scratch}/landing"
    src = landing("sf0.001")
    for name in TOPIC_SCHEMAS:
        df = spark.read.parquet(f"{src}/{name}.parquet")
        (df if name == "city_dim" else df.limit(0)).coalesce(1).write.parquet(f"{land}/{name}.parquet")
    counts = {r.stage: r.rows for r in jobs.stage_counts(spark, land).collect()}
    assert set(counts.values()) == {0} and len(counts) == 8
    assert jobs.publish_records(spark, land).count() == 0
    assert jobs.possible_tasks(spark, land).count() == 0
