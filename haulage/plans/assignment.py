"""Which available truck serves which task, and when.

Each city is a queue: every 10 seconds its free trucks take one waiting task
each, oldest first.  Played window by window this would be a loop over time
for each city.  Running numbers replace it.  Let ``surplus`` be the tasks that
came before a window less the trucks that were free before it.  Tasks wait only
where the surplus has risen above its lowest value so far (0 at the start), so
the tasks served before the window are

    trucks free before it + lowest surplus so far

The n-th task of a city is served by the truck that is the n-th to take one,
and the two meet in a join on (city, n).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulage.operators.latest import latest
from haulage.operators.running import DAY_MS, running, time_block
from haulage.operators.windows import window_start


def free_trucks(statuses: DataFrame) -> DataFrame:
    """Trucks whose last report in a window says available, in the city of that report."""
    reports = statuses.withColumn("window_start", window_start(F.col("ts"))).withColumn("reported", F.col("ts"))
    last = latest(reports, ["truckId", "window_start"], ["ts", "partition", "offset"], ["city", "available", "reported"])
    return last.where("available").select("city", "window_start", "reported", "truckId")


def first_tasks(tasks: DataFrame) -> DataFrame:
    """Each task once, by its earliest record."""
    records = tasks.withColumn("since", F.col("ts"))
    first = latest(records, ["taskId"], ["ts", "partition", "offset"], ["city", "since"], smallest=True)
    return first.select("city", window_start(F.col("since")).alias("window_start"), F.col("since").alias("ts"), "taskId")


def queues(windows: DataFrame, block_ms: int = DAY_MS) -> DataFrame:
    """Per city and window: tasks that came before it (``came``), tasks served before it, and how many it serves.

    ``windows`` has the number of free ``trucks`` and of new ``tasks`` of each.
    """
    rows = windows.withColumn("block", time_block(F.col("window_start"), block_ms))
    by_time = (["city"], "block", ["window_start"])
    rows = running(rows, *by_time, {"all_tasks": ("sum", F.col("tasks")), "all_trucks": ("sum", F.col("trucks"))})
    came, offered = F.col("all_tasks") - F.col("tasks"), F.col("all_trucks") - F.col("trucks")
    rows = running(rows, *by_time, {"lowest": ("min", came - offered)})
    served = offered + F.col("lowest")
    return rows.select(
        "city", "window_start", came.alias("came"), served.alias("served"),
        F.least("trucks", F.col("all_tasks") - served).alias("serves"),
    )


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    return rows.withColumn("n", F.row_number().over(Window.partitionBy("city", "window_start").orderBy(*order)))


def assign_tasks(spark: SparkSession, statuses: DataFrame, tasks: DataFrame, out_dir: str) -> DataFrame:
    """Every task with the truck that takes it and the window it is taken in; both null while it waits.

    ``statuses`` and ``tasks`` are the valid records of the two ingest jobs.
    ``out_dir``, a new folder, keeps the free trucks, the tasks and their
    numbers per window, which later steps read.
    """
    stored = {}
    for name, rows in (("trucks", free_trucks(statuses)), ("tasks", first_tasks(tasks))):
        rows.write.parquet(f"{out_dir}/{name}")
        stored[name] = spark.read.parquet(f"{out_dir}/{name}")
    counts = [stored[name].groupBy("city", "window_start").agg(F.count(F.lit(1)).alias(name)) for name in stored]
    windows = counts[0].join(counts[1], ["city", "window_start"], "full").na.fill(0, list(stored))
    windows.write.parquet(f"{out_dir}/windows")
    queue = queues(spark.read.parquet(f"{out_dir}/windows"))

    waiting = _numbered(stored["tasks"], ["ts", "taskId"]).join(queue, ["city", "window_start"])
    waiting = waiting.select("city", "taskId", "ts", (F.col("came") + F.col("n")).alias("turn"))
    taking = _numbered(stored["trucks"], ["reported", "truckId"]).join(queue, ["city", "window_start"]).where("n <= serves")
    taking = taking.select("city", "truckId", F.col("window_start").alias("served_window"), (F.col("served") + F.col("n")).alias("turn"))
    return waiting.join(taking, ["city", "turn"], "left").select("taskId", "city", "ts", "truckId", "served_window")
