"""The three counters of the dispatch flow as applications of their own, with framed binary topics between them.

    framed truck statuses -> supply counter -> framed supply windows  \
                                                                        servable-task counter -> framed totals
    framed logistic tasks -> demand counter -> framed demand windows  /

Each can replace its counterpart while the others stay as they are.  An
application first decodes its input into a table by ``outcome``: ``clean``
rows go on, ``quarantine`` keeps the others with their ``reason``.  Copies of a
record stay in that table and are dropped before they are counted.

Input is any stream of the topic's schema or a landing folder.  Output goes to
a folder or, with ``kafka_options``, to a topic.  Without an ``interval`` an
application works through what has landed and stops; with one it keeps running.
Started again on the same folders, it goes on where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from haulage import schemas
from haulage.operators import joins, windows
from haulage.plans.ingest import CLEAN, OUTCOME, with_outcome
from haulage.sources import frames
from haulage.sources.topics import make_folder, read_stream
from haulage.streaming import chain
from haulage.streaming import windows as sw
from haulage.streaming.chain import ChainFolders, RunningFlow, start_in_turn

RECORD = ("partition", "offset", "ts")
KEYED = ("key", "ts")


def _decoded_schema(source: StructType, envelope: tuple[str, ...], fields: list[tuple[str, str]]) -> StructType:
    text = [StructField("reason", StringType()), StructField(OUTCOME, StringType())]
    return StructType([*(source[c] for c in envelope), *(StructField(n, frames.SPARK_TYPES[kind]) for n, kind in fields), *text])


def _start_decoding(
    stream: DataFrame, fields: list[tuple[str, str]], schema_id: int, envelope: tuple[str, ...], out_dir: str, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Append every record of a framed topic to a table by outcome."""
    parsed = frames.parsed_values(stream, fields, schema_id, envelope)
    rows = with_outcome(parsed, [*envelope, *(n for n, _ in fields)])
    return sw.start_append(rows, out_dir, checkpoint, interval, partition_by=[OUTCOME])


def _clean(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    return read_stream(spark, table_dir, schema).where(F.col(OUTCOME) == CLEAN).drop("reason", OUTCOME)


def publish_supply_windows(
    spark: SparkSession,
    statuses: str | DataFrame,
    folders: ChainFolders,
    interval: str | None = None,
    kafka_options: dict[str, str] | None = None,
    partitions: int | None = None,
) -> RunningFlow:
    """Framed truck statuses in; framed counts of available trucks per city and closed window out, at ``supply_topic``."""
    stream = read_stream(spark, statuses, schemas.STATUS_FRAMES)
    table = make_folder(spark, folders.table("statuses"))
    fields = schemas.TRUCK_STATUS_FIELDS

    def count() -> StreamingQuery:
        supply = _clean(spark, table, _decoded_schema(schemas.STATUS_FRAMES, RECORD, fields)).where("available")
        counted = sw.closed_counts(supply.select(*RECORD, "city", "country"), "fleetSize", [windows.last_arrival("country").alias("country")])
        out = frames.encode_windows(counted, schemas.SUPPLY_WINDOW_FIELDS, schemas.SUPPLY_WINDOW_ID)
        n = partitions or sw.default_state_partitions(spark)
        return sw.start_append(out, folders.table("supply_topic"), folders.checkpoint("supply_topic"), interval, n, kafka_options=kafka_options)

    decode = lambda: _start_decoding(stream, fields, schemas.TRUCK_STATUS_ID, RECORD, table, folders.checkpoint("statuses"), interval)
    return start_in_turn([decode, count], keep_running=bool(interval))


def publish_demand_windows(
    spark: SparkSession,
    tasks: str | DataFrame,
    folders: ChainFolders,
    interval: str | None = None,
    kafka_options: dict[str, str] | None = None,
    partitions: int | None = None,
) -> RunningFlow:
    """Framed logistic tasks in; framed counts of tasks per city and closed window out, at ``demand_topic``."""
    stream = read_stream(spark, tasks, schemas.STATUS_FRAMES)
    table = make_folder(spark, folders.table("tasks"))
    fields = schemas.TASK_FIELDS

    def count() -> StreamingQuery:
        demand = _clean(spark, table, _decoded_schema(schemas.STATUS_FRAMES, RECORD, fields))
        counted = sw.closed_counts(demand.select(*RECORD, "city"), "requiredFleet", [])
        out = frames.encode_windows(counted, schemas.DEMAND_WINDOW_FIELDS, schemas.DEMAND_WINDOW_ID)
        n = partitions or sw.default_state_partitions(spark)
        return sw.start_append(out, folders.table("demand_topic"), folders.checkpoint("demand_topic"), interval, n, kafka_options=kafka_options)

    decode = lambda: _start_decoding(stream, fields, schemas.TASK_ID, RECORD, table, folders.checkpoint("tasks"), interval)
    return start_in_turn([decode, count], keep_running=bool(interval))


def outgoing_totals(totals: DataFrame) -> DataFrame:
    """Totals as records for the topic: the city as key, the total, and both framed."""
    framed = frames.encode_totals(totals, schemas.POSSIBLE_TASKS_ID, keep=("numberOfTasks",))
    return framed.withColumnRenamed("city", "key")


def publish_totals(
    spark: SparkSession,
    supply: str | DataFrame,
    demand: str | DataFrame,
    folders: ChainFolders,
    interval: str | None = None,
    partitions: int | None = None,
) -> RunningFlow:
    """Framed supply and demand windows in; a changelog of framed totals per record key out, at ``totals_topic``.

    Results pair up by their record key and time.
    """
    sides = {
        "supply_results": (supply, schemas.SUPPLY_WINDOW_FIELDS, schemas.SUPPLY_WINDOW_ID),
        "demand_results": (demand, schemas.DEMAND_WINDOW_FIELDS, schemas.DEMAND_WINDOW_ID),
    }
    for name in (*sides, "pairs"):
        make_folder(spark, folders.table(name))

    def decode(name: str) -> StreamingQuery:
        source, fields, schema_id = sides[name]
        stream = read_stream(spark, source, schemas.KEYED_FRAMES)
        return _start_decoding(stream, fields, schema_id, KEYED, folders.table(name), folders.checkpoint(name), interval)

    def results(name: str, count: str) -> DataFrame:
        rows = _clean(spark, folders.table(name), _decoded_schema(schemas.KEYED_FRAMES, KEYED, sides[name][1]))
        return rows.select(F.col("key").alias("city"), windows.window_start(F.col("ts")).alias("window_start"), F.col(count).cast("bigint").alias(count), "ts")

    def join() -> StreamingQuery:
        rows = results("supply_results", "fleetSize"), results("demand_results", "requiredFleet")
        return chain.start_pairs(spark, *rows, folders.table("pairs"), folders.checkpoint("pairs"), partitions, interval)

    def total() -> StreamingQuery:
        out = folders.table("totals_topic")
        return chain.start_totals(spark, folders.table("pairs"), out, folders.checkpoint("totals_topic"), partitions, interval, outgoing_totals)

    return start_in_turn([lambda: decode("supply_results"), lambda: decode("demand_results"), join, total], keep_running=bool(interval))


def latest_published_totals(spark: SparkSession, folders: ChainFolders) -> DataFrame:
    """The last record of each key in the topic of totals."""
    log = read_totals(spark, folders)
    last = F.max_by(F.struct("numberOfTasks", "value"), "batch_id").alias("last")
    return log.groupBy("key").agg(last).select("key", "last.numberOfTasks", "last.value")


def read_totals(spark: SparkSession, folders: ChainFolders) -> DataFrame:
    """Every record of the topic of totals."""
    return spark.read.schema("key string, numberOfTasks bigint, value binary, batch_id bigint").parquet(folders.table("totals_topic"))
