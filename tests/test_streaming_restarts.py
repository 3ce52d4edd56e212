"""Live jobs stopped and restarted on one checkpoint end with the batch job's table."""

from __future__ import annotations

from pyspark.sql import functions as F

from haulage import jobs
from haulage.plans import ingest, state
from haulage.streaming import ingest as live
from tests.conftest import landing, landing_folders


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_status_ingest_restart_with_relanded_copies(spark, scratch):
    src = landing(landing_folders()[-1])
    trucks = spark.read.parquet(f"{src}/truck_reports.parquet")
    dim = spark.read.parquet(f"{src}/city_dim.parquet")
    land, out, ck = f"{scratch}/land", f"{scratch}/out", f"{scratch}/ck"
    trucks.where("partition < 2").write.parquet(f"{land}/a")
    live.run_truck_status_ingest(spark, f"{land}/*", dim, out, ck)
    trucks.where("partition >= 2").write.parquet(f"{land}/b")
    trucks.where("partition = 0").limit(200).write.parquet(f"{land}/c")
    live.run_truck_status_ingest(spark, f"{land}/*", dim, out, ck, max_files_per_trigger=1)
    got = live.read_split(spark, out, "partition int, offset bigint, ts timestamp, truckId string, mileage double, "
                          "available boolean, city string, country string, sent_country string",
                          ingest.CLEAN, ingest.CLEAN_STATUS_COLUMNS)
    assert _rows(got) == _rows(ingest.clean_status(trucks, dim))


def test_frames_decode_stream_equals_batch_decode(spark, scratch):
    src = landing(landing_folders()[-1])
    framed = spark.read.parquet(f"{src}/status_frames.parquet")
    land, out, ck = f"{scratch}/land", f"{scratch}/out", f"{scratch}/ck"
    framed.where("partition % 2 = 0").write.parquet(f"{land}/a")
    live.run_status_frames_decode(spark, f"{land}/*", out, ck)
    framed.where("partition % 2 = 1").write.parquet(f"{land}/b")
    framed.write.parquet(f"{land}/c")
    live.run_status_frames_decode(spark, f"{land}/*", out, ck, max_files_per_trigger=1)
    cols = ["partition", "offset", "truckId", "available", "city", "country"]
    got = live.read_split(spark, out, "partition int, offset bigint, ts timestamp, truckId string, mileage double, "
                          "available boolean, city string, country string", ingest.CLEAN, cols)
    want = jobs.avro_decode(spark, src).select(*cols)
    assert _rows(got) == _rows(want)


def test_truck_state_stream_ignores_older_reports(spark, scratch):
    src = landing(landing_folders()[-1])
    trucks = spark.read.parquet(f"{src}/truck_reports.parquet")
    median = trucks.select(F.percentile_approx(F.unix_micros("ts"), 0.5, 1000)).first()[0]
    land, table, ck = f"{scratch}/land", f"{scratch}/state", f"{scratch}/ck"
    trucks.where(F.unix_micros("ts") >= median).write.parquet(f"{land}/newer")
    live.run_truck_state(spark, f"{land}/*", table, ck)
    trucks.where(F.unix_micros("ts") < median).write.parquet(f"{land}/older")
    trucks.write.parquet(f"{land}/again")
    live.run_truck_state(spark, f"{land}/*", table, ck, max_files_per_trigger=1)
    got = state.read_truck_state(spark, table)
    assert _rows(got) == _rows(state.truck_state(trucks))


def test_position_stream_over_batches_equals_batch(spark, scratch):
    src = landing(landing_folders()[-1])
    feed = spark.read.parquet(f"{src}/position_feed.parquet")
    land, out, ck = f"{scratch}/land", f"{scratch}/out", f"{scratch}/ck"
    feed.where("partition = 1").write.parquet(f"{land}/a")
    feed.where("partition <> 1").write.parquet(f"{land}/b")
    live.run_position_latest(spark, f"{land}/*", out, ck, max_files_per_trigger=1)
    got = live.read_positions(spark, out)
    assert _rows(got) == _rows(jobs.position_latest(spark, src))
