"""The live dispatch flow as chained streaming queries joined by durable tables.

1. supply windows (append) and 2. demand windows (append), from the raw topics;
3. the five-second interval join of the two window-result tables (append);
4. the running total of pair values per city (update), published as a
   changelog: each micro-batch appends the totals it changed, tagged with the
   batch id, so later rows supersede earlier ones.

Each query has its own checkpoint; re-running a chain resumes every query
where it stopped, and the file sinks and batch-tagged changelog make a
replayed batch write nothing twice.

``run_chain`` works through what has landed and stops.  ``start_flow`` keeps
all four queries up until they are stopped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from haulage.operators import joins
from haulage.sources.topics import make_folder, path_exists, read_stream, write_committed
from haulage.streaming import windows as sw

PAIRS = StructType(
    [
        StructField("city", StringType()),
        StructField("supply_window_start", TimestampType()),
        StructField("demand_window_start", TimestampType()),
        StructField("supply_ts", TimestampType()),
        StructField("demand_ts", TimestampType()),
        StructField("fleetSize", LongType()),
        StructField("requiredFleet", LongType()),
        StructField("possible", LongType()),
        StructField("ts", TimestampType()),
    ]
)


@dataclass(frozen=True)
class ChainFolders:
    """Tables and checkpoints of one live flow, all under ``root``."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


@dataclass(frozen=True)
class RunningFlow:
    """Streaming queries that feed one another, in the order of the data."""

    queries: list[StreamingQuery]

    def settle(self) -> None:
        """Wait until everything that has landed so far has gone through all queries."""
        for query in self.queries:
            query.processAllAvailable()

    def wait(self) -> None:
        """Wait until a query is stopped or fails; then stop the others."""
        try:
            while all(query.isActive for query in self.queries):
                for query in self.queries:
                    query.awaitTermination(1)
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def start_in_turn(starts: list[Callable[[], StreamingQuery]], keep_running: bool) -> RunningFlow:
    """Start queries that read what earlier ones write; each ends before the next starts unless all keep running."""
    queries: list[StreamingQuery] = []
    try:
        for start in starts:
            queries.append(start())
            if not keep_running:
                queries[-1].awaitTermination()
    except BaseException:
        RunningFlow(queries).stop()
        raise
    return RunningFlow(queries)


def start_pairs(
    spark: SparkSession,
    supply: str | DataFrame,
    demand: str | DataFrame,
    out_dir: str,
    checkpoint: str,
    partitions: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start joining two streams (or tables) of window results, appending pairs.

    ``partitions`` is the number of state partitions, fixed by the first run; one for each core by default.
    """
    supply = read_stream(spark, supply, sw.SUPPLY_RESULT)
    demand = read_stream(spark, demand, sw.DEMAND_RESULT)
    pairs = joins.stream_interval_join(supply, demand).select(*PAIRS.fieldNames())
    return sw.start_append(pairs, out_dir, checkpoint, interval, partitions or sw.default_state_partitions(spark))


def run_pairs(
    spark: SparkSession, supply_dir: str, demand_dir: str, out_dir: str, checkpoint: str, partitions: int | None = None
) -> None:
    """Join everything landed in the two window-result tables so far; append pairs."""
    start_pairs(spark, supply_dir, demand_dir, out_dir, checkpoint, partitions).awaitTermination()


def _append_changelog(out_dir: str, outgoing: Callable[[DataFrame], DataFrame]):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = outgoing(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        write_committed(rows, f"{out_dir}/batch={batch_id}")

    return write


def start_totals(
    spark: SparkSession,
    pairs: str | DataFrame,
    out_dir: str,
    checkpoint: str,
    partitions: int | None = None,
    interval: str | None = None,
    outgoing: Callable[[DataFrame], DataFrame] = lambda totals: totals,
) -> StreamingQuery:
    """Start the running total per city over a stream of pairs, appended as a changelog.

    ``outgoing`` turns changed totals (city, numberOfTasks) into the rows to publish.
    """
    pairs = read_stream(spark, pairs, PAIRS)
    totals = pairs.groupBy("city").agg(F.sum("possible").cast("bigint").alias("numberOfTasks"))
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_append_changelog(out_dir, outgoing))
    )
    with sw.state_partitions(spark, partitions or sw.default_state_partitions(spark)):
        return sw.triggered(writer, interval).start()


def run_totals(spark: SparkSession, pairs_dir: str, out_dir: str, checkpoint: str, partitions: int | None = None) -> None:
    """Add everything landed in the pairs table so far to the totals."""
    start_totals(spark, pairs_dir, out_dir, checkpoint, partitions).awaitTermination()


def last_batch(spark: SparkSession, changelog_dir: str) -> int:
    """The latest micro-batch in a changelog, -1 if there is none."""
    if not path_exists(spark, changelog_dir):
        return -1
    return spark.read.parquet(changelog_dir).agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]


def latest_totals(spark: SparkSession, changelog_dir: str, upto: int | None = None) -> DataFrame:
    """Latest total per city of a changelog, or the latest after micro-batch ``upto``."""
    if not path_exists(spark, changelog_dir):
        return spark.createDataFrame([], "city string, numberOfTasks bigint")
    log = spark.read.parquet(changelog_dir)
    if upto is not None:
        log = log.where(F.col("batch_id") <= upto)
    last = F.max_by("numberOfTasks", "batch_id").alias("numberOfTasks")
    return log.groupBy("city").agg(last)


def start_flow(
    spark: SparkSession,
    trucks: str | DataFrame,
    tasks: str | DataFrame,
    folders: ChainFolders,
    interval: str = "10 seconds",
    partitions: int | None = None,
) -> RunningFlow:
    """Keep the whole flow running: window counters, join and totals, each in its own query.

    ``trucks`` and ``tasks`` are streams with the topics' schemas, or landing
    folders.  The changelog of totals grows at ``folders.table("changelog")``.
    Started again on the same folders, the flow goes on where it was stopped.
    """
    table = {name: make_folder(spark, folders.table(name)) for name in ("supply_windows", "demand_windows", "pairs")}
    last = {"partitions": partitions, "interval": interval}
    return start_in_turn(
        [
            lambda: sw.start_supply_windows(spark, trucks, table["supply_windows"], folders.checkpoint("supply_windows"), **last),
            lambda: sw.start_demand_windows(spark, tasks, table["demand_windows"], folders.checkpoint("demand_windows"), **last),
            lambda: start_pairs(spark, table["supply_windows"], table["demand_windows"], table["pairs"], folders.checkpoint("pairs"), **last),
            lambda: start_totals(spark, table["pairs"], folders.table("changelog"), folders.checkpoint("totals"), **last),
        ],
        keep_running=True,
    )


def run_windows(spark: SparkSession, truck_source: str, task_source: str, folders: ChainFolders) -> None:
    """Run the supply and demand window counters side by side over what has landed."""
    supply = sw.start_supply_windows(
        spark, truck_source, folders.table("supply_windows"), folders.checkpoint("supply_windows")
    )
    demand = sw.start_demand_windows(
        spark, task_source, folders.table("demand_windows"), folders.checkpoint("demand_windows")
    )
    try:
        supply.awaitTermination()
    finally:
        demand.awaitTermination()


def run_join_and_totals(spark: SparkSession, folders: ChainFolders, supply_dir: str | None = None, demand_dir: str | None = None) -> None:
    run_pairs(
        spark,
        supply_dir or folders.table("supply_windows"),
        demand_dir or folders.table("demand_windows"),
        folders.table("pairs"),
        folders.checkpoint("pairs"),
    )
    run_totals(spark, folders.table("pairs"), folders.table("changelog"), folders.checkpoint("totals"))


def run_chain(spark: SparkSession, truck_source: str, task_source: str, folders: ChainFolders) -> DataFrame:
    """Run all four queries over what has landed; return the latest totals."""
    run_windows(spark, truck_source, task_source, folders)
    run_join_and_totals(spark, folders)
    return latest_totals(spark, folders.table("changelog"))
