"""Runnable jobs: each takes a SparkSession and a landing folder.

A landing folder holds one Parquet table per topic (``truck_reports``,
``task_records``, ``position_feed``, ``status_frames``) and the city
dimension (``city_dim``).  Each job reads what it needs with the declared
schemas and returns its result as a DataFrame; jobs that write tables or run
streaming queries do so under a fresh run folder of the shared checkpoint
root and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.config import configure, landing_file, run_folder
from haulage.operators import latest, windows
from haulage.plans import analysis, assignment, dispatch, flow, history, ingest, quality, replay, state, topic_health
from haulage.schemas import KEYED_FRAMES
from haulage.sources import frames, positions, publish
from haulage.sources.topics import read_topic
from haulage.streaming import alerts, chain, framed, merges
from haulage.streaming import ingest as live
from haulage.streaming import windows as sw


def _tables(spark: SparkSession, landing_dir: str, *names: str) -> list[DataFrame]:
    configure(spark)
    return [read_topic(spark, landing_dir, n) for n in names]


def filter_available(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Available truck reports keyed by city."""
    (trucks,) = _tables(spark, landing_dir, "truck_reports")
    return dispatch.filter_available(trucks)


def city_country(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each truck report's dimension country next to the country it sent."""
    trucks, dim = _tables(spark, landing_dir, "truck_reports", "city_dim")
    return dispatch.city_country(trucks, dim)


def available_trucks(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Available trucks per city and 10 s window, whole history."""
    (trucks,) = _tables(spark, landing_dir, "truck_reports")
    return dispatch.available_trucks(trucks)


def aggregated_tasks(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Required trucks per city and 10 s window, whole history."""
    (tasks,) = _tables(spark, landing_dir, "task_records")
    return dispatch.aggregated_tasks(tasks)


def interval_join(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Supply and demand window results of a city within five seconds."""
    trucks, tasks = _tables(spark, landing_dir, "truck_reports", "task_records")
    return dispatch.pairs(trucks, tasks)


def possible_tasks(spark: SparkSession, landing_dir: str) -> DataFrame:
    """All-time servable tasks per city."""
    trucks, tasks = _tables(spark, landing_dir, "truck_reports", "task_records")
    return dispatch.possible_tasks(trucks, tasks)


def possible_tasks_changelog(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Running total per city after each pair."""
    trucks, tasks = _tables(spark, landing_dir, "truck_reports", "task_records")
    out = run_folder(spark, "possible_tasks_changelog")
    dispatch.pairs(trucks, tasks).write.parquet(out)
    return dispatch.possible_tasks_changelog(spark.read.parquet(out))


def latest_per_key(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Latest changelog total per city."""
    trucks, tasks = _tables(spark, landing_dir, "truck_reports", "task_records")
    return dispatch.latest_per_key(trucks, tasks)


def possible_tasks_same_window(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Supply and demand matched within the same city window."""
    trucks, tasks = _tables(spark, landing_dir, "truck_reports", "task_records")
    return dispatch.possible_tasks_same_window(trucks, tasks)


def fleet_gap_by_window(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Truck shortfall per city and window."""
    trucks, tasks = _tables(spark, landing_dir, "truck_reports", "task_records")
    return analysis.fleet_gap_by_window(trucks, tasks)


def unmatched_demand(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Demand results no supply result could serve."""
    trucks, tasks = _tables(spark, landing_dir, "truck_reports", "task_records")
    return analysis.unmatched_demand(trucks, tasks)


def unmatched_supply(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Supply results no demand result used."""
    trucks, tasks = _tables(spark, landing_dir, "truck_reports", "task_records")
    return analysis.unmatched_supply(trucks, tasks)


def country_available_trucks(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Window supply per country."""
    trucks, dim = _tables(spark, landing_dir, "truck_reports", "city_dim")
    return analysis.country_available_trucks(trucks, dim)


def country_possible_tasks(spark: SparkSession, landing_dir: str) -> DataFrame:
    """All-time servable tasks per country."""
    trucks, tasks, dim = _tables(spark, landing_dir, "truck_reports", "task_records", "city_dim")
    return analysis.country_possible_tasks(trucks, tasks, dim)


def top_cities_possible_tasks(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Five cities with the most servable tasks."""
    trucks, tasks = _tables(spark, landing_dir, "truck_reports", "task_records")
    return analysis.top_cities_possible_tasks(trucks, tasks)


def availability_share(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Share of available reports per city and window."""
    (trucks,) = _tables(spark, landing_dir, "truck_reports")
    return analysis.availability_share(trucks)


def distinct_available_trucks(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Distinct available trucks and reports per city and window."""
    (trucks,) = _tables(spark, landing_dir, "truck_reports")
    return analysis.distinct_available_trucks(trucks)


def approx_distinct_available_trucks(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Sketch estimate of distinct available trucks per city and window."""
    (trucks,) = _tables(spark, landing_dir, "truck_reports")
    return analysis.approx_distinct_available_trucks(trucks)


def required_fleet_distinct(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Distinct tasks and task records per city and window."""
    (tasks,) = _tables(spark, landing_dir, "task_records")
    return analysis.required_fleet_distinct(tasks)


def city_hourly_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Hourly per-city supply, demand, pairs and servable tasks."""
    trucks, tasks = _tables(spark, landing_dir, "truck_reports", "task_records")
    return analysis.city_hourly_summary(trucks, tasks)


# --- per-record late drops replayed from history -------------------------

def available_trucks_replay(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Closed supply windows after per-record late drops, per partition."""
    (trucks,) = _tables(spark, landing_dir, "truck_reports")
    return replay.available_trucks_replay(trucks)


def aggregated_tasks_replay(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Closed demand windows after per-record late drops, per partition."""
    (tasks,) = _tables(spark, landing_dir, "task_records")
    return replay.aggregated_tasks_replay(tasks)


def late_records(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Records a live windowed counter drops as late, with their stream time."""
    trucks, tasks = _tables(spark, landing_dir, "truck_reports", "task_records")
    return replay.late_records(trucks, tasks)


def late_rate_by_city(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Late fraction per source and city."""
    trucks, tasks = _tables(spark, landing_dir, "truck_reports", "task_records")
    return replay.late_rate_by_city(trucks, tasks)


def dispatch_end_to_end_replay(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Servable tasks per city from replayed (late-dropping) windows."""
    trucks, tasks = _tables(spark, landing_dir, "truck_reports", "task_records")
    return replay.dispatch_end_to_end_replay(trucks, tasks)


def possible_tasks_replay_partitioned(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Servable tasks per topic partition and city, each partition replayed alone."""
    trucks, tasks = _tables(spark, landing_dir, "truck_reports", "task_records")
    return replay.possible_tasks_replay_partitioned(trucks, tasks)


# --- topic partition health ----------------------------------------------

TOPICS = ["truck_reports", "task_records", "position_feed", "status_frames"]


def _topic_tables(spark: SparkSession, landing_dir: str, names: list[str]) -> dict[str, DataFrame]:
    return dict(zip(names, _tables(spark, landing_dir, *names)))


def event_lag_percentiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Arrival lag percentiles per topic partition."""
    return topic_health.event_lag_percentiles(_topic_tables(spark, landing_dir, TOPICS))


def partition_lateness_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Offsets, gaps, copies and disorder per topic partition."""
    return topic_health.partition_lateness_summary(_topic_tables(spark, landing_dir, TOPICS))


def header_send_delay(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Producer send time minus event time per topic partition."""
    return topic_health.header_send_delay(
        _topic_tables(spark, landing_dir, ["truck_reports", "task_records"])
    )


# --- ingest, positions and framed records --------------------------------

def truck_status_ingest(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Validated truck statuses with canonical city; rejects quarantined."""
    trucks, dim = _tables(spark, landing_dir, "truck_reports", "city_dim")
    return ingest.truck_status_ingest(spark, trucks, dim, run_folder(spark, "truck_status_ingest"))


def task_ingest(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Validated tasks with canonical city; rejects quarantined."""
    tasks, dim = _tables(spark, landing_dir, "task_records", "city_dim")
    return ingest.task_ingest(spark, tasks, dim, run_folder(spark, "task_ingest"))


def city_spelling_map(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Raw city spellings, their canonical city and record counts."""
    trucks, tasks, dim = _tables(spark, landing_dir, "truck_reports", "task_records", "city_dim")
    return ingest.city_spelling_map(trucks, tasks, dim)


def ingest_quality_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rejected records per topic and reason across the four ingest jobs."""
    trucks, tasks, feed, frames_landed, dim = _tables(
        spark, landing_dir, "truck_reports", "task_records", "position_feed", "status_frames", "city_dim"
    )
    return quality.quality_report(
        {
            "truck_reports": ingest.validated_status(trucks, dim),
            "task_records": ingest.validated_tasks(tasks, dim),
            "position_feed": positions.parsed_positions(feed),
            "status_frames": frames.parsed_frames(frames_landed),
        }
    )


def truck_history_archive(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Clean statuses archived by event date and city, read back."""
    trucks, dim = _tables(spark, landing_dir, "truck_reports", "city_dim")
    return ingest.truck_history_archive(spark, trucks, dim, run_folder(spark, "truck_history_archive"))


def location_decode(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Typed truck positions from the JSON feed; rejects written with reasons."""
    (feed,) = _tables(spark, landing_dir, "position_feed")
    out = run_folder(spark, "location_decode")
    schema = ingest.write_split(positions.parsed_positions(feed), positions.POSITION_COLUMNS, out)
    return ingest.read_outcome(spark, out, schema, ingest.CLEAN, positions.POSITION_COLUMNS)


def location_encode(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Valid positions formatted back as the feed's JSON text."""
    (feed,) = _tables(spark, landing_dir, "position_feed")
    return positions.encode_positions(positions.decode_positions(feed))


def position_latest(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Last known position of every truck."""
    (feed,) = _tables(spark, landing_dir, "position_feed")
    return positions.latest_positions(positions.decode_positions(feed))


def avro_decode(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Typed truck statuses decoded from framed binary values; rejects quarantined."""
    (frames_landed,) = _tables(spark, landing_dir, "status_frames")
    out = run_folder(spark, "avro_decode")
    schema = ingest.write_split(frames.parsed_frames(frames_landed), frames.STATUS_COLUMNS, out)
    return ingest.read_outcome(spark, out, schema, ingest.CLEAN, frames.STATUS_COLUMNS)


def avro_encode(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Truck statuses encoded as framed binary with schema id 1; null fields rejected."""
    (trucks,) = _tables(spark, landing_dir, "truck_reports")
    out = run_folder(spark, "avro_encode")
    encoded, rejects = frames.encode_status(trucks)
    rejects.write.parquet(f"{out}/rejects")
    return encoded


def avro_roundtrip(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Truck statuses encoded to framed binary and decoded again."""
    (trucks,) = _tables(spark, landing_dir, "truck_reports")
    recs = frames.encodable_status(trucks).where("complete")
    return frames.decode_status_frames(recs.select("partition", "offset", "ts", frames.status_frame().alias("value")))


def publish_records(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Truck statuses as outgoing records with a Timestamp header, written to a folder."""
    (trucks,) = _tables(spark, landing_dir, "truck_reports")
    out = run_folder(spark, "publish_records")
    records = publish.outgoing_status_records(trucks)
    publish.write_records(records, out)
    return spark.read.schema(records.schema).parquet(out).select("partition", "offset", "key", "value", "headers")


def topic_roundtrip(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Truck records written to a topic-like folder and read back unchanged."""
    (trucks,) = _tables(spark, landing_dir, "truck_reports")
    return publish.topic_roundtrip(spark, trucks, run_folder(spark, "topic_roundtrip"))


def possible_tasks_encode(spark: SparkSession, landing_dir: str, schema_id: int = 3) -> DataFrame:
    """Per-city totals as framed binary output records with a 32-bit count."""
    trucks, tasks = _tables(spark, landing_dir, "truck_reports", "task_records")
    return frames.encode_totals(dispatch.possible_tasks(trucks, tasks), schema_id)


def available_trucks_from_frames(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Available trucks per city and window straight from framed binary statuses.

    Frames are decoded once: valid and quarantined records are written in
    one pass, and the window counts read the decoded table back.
    """
    (frames_landed,) = _tables(spark, landing_dir, "status_frames")
    out = run_folder(spark, "available_trucks_from_frames")
    schema = ingest.write_split(frames.parsed_frames(frames_landed), frames.STATUS_COLUMNS, out)
    statuses = ingest.read_outcome(spark, out, schema, ingest.CLEAN, frames.STATUS_COLUMNS).where(F.col("available"))
    return windows.supply_windows(statuses.select("partition", "offset", "ts", "city", "country")).select(
        "city", "window_start", "window_end", "fleetSize", "country", "ts"
    )


# --- dedup, current state, whole flow -----------------------------------

def task_dedup(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each task once (its earliest record) with the number of copies."""
    (tasks,) = _tables(spark, landing_dir, "task_records")
    return state.task_dedup(tasks)


def truck_state_upsert(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Current state of every truck merged into a state table."""
    (trucks,) = _tables(spark, landing_dir, "truck_reports")
    table = run_folder(spark, "truck_state_upsert")
    state.merge_truck_state(spark, table, trucks)
    return state.read_truck_state(spark, table)


def stage_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rows passing each stage of the batch dispatch flow, observed while it runs."""
    trucks, tasks = _tables(spark, landing_dir, "truck_reports", "task_records")
    result = flow.run(spark, trucks, tasks, run_folder(spark, "stage_counts"), stage_counts=True)
    return flow.stage_counts_frame(spark, result)


def dispatch_end_to_end(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Raw topics to servable-task totals, writing every intermediate table."""
    trucks, tasks = _tables(spark, landing_dir, "truck_reports", "task_records")
    result = flow.run(spark, trucks, tasks, run_folder(spark, "dispatch_end_to_end"))
    return result.table(spark, "totals")


# --- dispatch plan and truck histories -----------------------------------

def task_assignment(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Which available truck serves which task, and when."""
    trucks, tasks, dim = _tables(spark, landing_dir, "truck_reports", "task_records", "city_dim")
    out = run_folder(spark, "task_assignment")
    return assignment.assign_tasks(spark, ingest.clean_status(trucks, dim), ingest.clean_tasks(tasks, dim), out)


def available_truck_positions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Available reports with the truck's last known position at that moment."""
    trucks, feed = _tables(spark, landing_dir, "truck_reports", "position_feed")
    out = run_folder(spark, "available_truck_positions")
    positions.decode_positions(feed).write.parquet(out)
    return history.available_truck_positions(trucks, spark.read.parquet(out))


def truck_status_intervals(spark: SparkSession, landing_dir: str) -> DataFrame:
    """History table: from when to when each truck was in which city, available or not."""
    trucks, dim = _tables(spark, landing_dir, "truck_reports", "city_dim")
    return history.write_status_intervals(spark, ingest.clean_status(trucks, dim), run_folder(spark, "truck_status_intervals"))


# --- live (Structured Streaming) jobs -------------------------------------
# Each runs its queries with an available-now trigger over what has landed,
# under a fresh run folder, and returns what the sinks hold afterwards.

def _source(landing_dir: str, table: str) -> str:
    return landing_file(landing_dir, table)


def available_trucks_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Closed supply windows emitted once each by a streaming counter."""
    configure(spark)
    f = chain.ChainFolders(run_folder(spark, "available_trucks_stream"))
    sw.run_supply_windows(spark, _source(landing_dir, "truck_reports"), f.table("supply_windows"), f.checkpoint("supply_windows"))
    return spark.read.parquet(f.table("supply_windows"))


def aggregated_tasks_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Closed demand windows emitted once each by a streaming counter."""
    configure(spark)
    f = chain.ChainFolders(run_folder(spark, "aggregated_tasks_stream"))
    sw.run_demand_windows(spark, _source(landing_dir, "task_records"), f.table("demand_windows"), f.checkpoint("demand_windows"))
    return spark.read.parquet(f.table("demand_windows"))


def interval_join_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Pairs appended by a streaming interval join of the two window-result streams."""
    configure(spark)
    f = chain.ChainFolders(run_folder(spark, "interval_join_stream"))
    chain.run_windows(spark, _source(landing_dir, "truck_reports"), _source(landing_dir, "task_records"), f)
    chain.run_pairs(spark, f.table("supply_windows"), f.table("demand_windows"), f.table("pairs"), f.checkpoint("pairs"))
    return spark.read.parquet(f.table("pairs"))


def possible_tasks_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Latest per-city totals of the live flow's changelog."""
    configure(spark)
    f = chain.ChainFolders(run_folder(spark, "possible_tasks_stream"))
    return chain.run_chain(spark, _source(landing_dir, "truck_reports"), _source(landing_dir, "task_records"), f)


def dispatch_end_to_end_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The whole live flow, raw topics to the changelog of totals; latest totals."""
    configure(spark)
    f = chain.ChainFolders(run_folder(spark, "dispatch_end_to_end_stream"))
    return chain.run_chain(spark, _source(landing_dir, "truck_reports"), _source(landing_dir, "task_records"), f)


def shortage_alerts_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Alerts for closed city windows with more tasks than available trucks."""
    configure(spark)
    f = chain.ChainFolders(run_folder(spark, "shortage_alerts_stream"))
    alerts.run_shortage_alerts(
        spark, _source(landing_dir, "truck_reports"), _source(landing_dir, "task_records"),
        f.table("alerts"), f.checkpoint("alerts"),
    )
    return spark.read.parquet(f.table("alerts"))


def task_dedup_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each task passed on once from the live task stream."""
    configure(spark)
    f = chain.ChainFolders(run_folder(spark, "task_dedup_stream"))
    live.run_task_dedup(spark, _source(landing_dir, "task_records"), f.table("tasks"), f.checkpoint("tasks"))
    return merges.read_batches(spark, f.table("tasks"), "taskId string, city string, ts timestamp, partition int, offset bigint")


def truck_state_upsert_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Truck current-state table kept up to date from the live status stream."""
    configure(spark)
    f = chain.ChainFolders(run_folder(spark, "truck_state_upsert_stream"))
    live.run_truck_state(spark, _source(landing_dir, "truck_reports"), f.table("state"), f.checkpoint("state"))
    return state.read_truck_state(spark, f.table("state"))


def position_latest_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Last known position per truck kept current from the live position stream."""
    configure(spark)
    f = chain.ChainFolders(run_folder(spark, "position_latest_stream"))
    live.run_position_latest(spark, _source(landing_dir, "position_feed"), f.table("positions"), f.checkpoint("positions"))
    return live.read_positions(spark, f.table("positions"))


def avro_decode_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Framed statuses decoded continuously; each valid record written once."""
    configure(spark)
    f = chain.ChainFolders(run_folder(spark, "avro_decode_stream"))
    live.run_status_frames_decode(spark, _source(landing_dir, "status_frames"), f.table("statuses"), f.checkpoint("statuses"))
    return live.read_split(spark, f.table("statuses"), _STATUS_DDL, ingest.CLEAN, frames.STATUS_COLUMNS)


def available_trucks_publish(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Framed counts of available trucks, keyed by city, published from framed truck statuses."""
    configure(spark)
    f = chain.ChainFolders(run_folder(spark, "available_trucks_publish"))
    framed.publish_supply_windows(spark, _source(landing_dir, "status_frames"), f)
    return spark.read.schema(KEYED_FRAMES).parquet(f.table("supply_topic"))


def truck_status_ingest_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Truck status ingest run continuously; each valid record written once."""
    configure(spark)
    (dim,) = _tables(spark, landing_dir, "city_dim")
    f = chain.ChainFolders(run_folder(spark, "truck_status_ingest_stream"))
    live.run_truck_status_ingest(spark, _source(landing_dir, "truck_reports"), dim, f.table("statuses"), f.checkpoint("statuses"))
    return live.read_split(spark, f.table("statuses"), _CLEAN_STATUS_DDL, ingest.CLEAN, ingest.CLEAN_STATUS_COLUMNS)


def available_trucks_upsert(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Windowed supply results kept current by merging late records into their windows."""
    configure(spark)
    f = chain.ChainFolders(run_folder(spark, "available_trucks_upsert"))
    live.run_supply_upsert(spark, _source(landing_dir, "truck_reports"), f.table("supply"), f.checkpoint("supply"))
    return latest.read_current(spark, f.table("supply") + "/results").select(*live.SUPPLY_COLUMNS)


_STATUS_DDL = (
    "partition int, offset bigint, ts timestamp, truckId string, mileage double, available boolean, "
    "city string, country string"
)
_CLEAN_STATUS_DDL = _STATUS_DDL + ", sent_country string"



def late_lag_by_city_window(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Late records per source, city and window, with how far past the close they came."""
    trucks, tasks = _tables(spark, landing_dir, "truck_reports", "task_records")
    return replay.late_lag_by_city_window(trucks, tasks)


def fleet_utilisation_by_country(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Share of available truck reports per country and hour whose window met demand."""
    trucks, tasks, dim = _tables(spark, landing_dir, "truck_reports", "task_records", "city_dim")
    return analysis.fleet_utilisation_by_country(trucks, tasks, dim)
