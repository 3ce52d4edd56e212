"""The batch dispatch flow with every intermediate table written.

supply windows, demand windows, pairs and totals are written under one
output folder; each later step reads the table before it, so a lost executor
recomputes at most one step, and the per-stage row counts are collected as
observed metrics of the running flow.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from haulage.operators import changelog, joins, windows
from haulage.sources.topics import distinct_records

STAGES = [
    "status_records",
    "supply_records",
    "supply_windows",
    "task_records",
    "demand_records",
    "demand_windows",
    "pairs",
    "totals",
]


@dataclass
class FlowResult:
    out_dir: str
    stage_rows: dict[str, int] = field(default_factory=dict)

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(f"{self.out_dir}/{name}")


def _observed(df: DataFrame, name: str, obs: dict[str, Observation]) -> DataFrame:
    o = Observation(name)
    obs[name] = o
    return df.observe(o, F.count(F.lit(1)).alias("rows"))


def run(spark: SparkSession, truck_reports: DataFrame, task_records: DataFrame, out_dir: str, stage_counts: bool = False) -> FlowResult:
    """Run the flow, writing ``supply_windows``, ``demand_windows``, ``pairs``, ``totals``.

    ``out_dir`` must not hold these tables yet; nothing there is replaced.

    With ``stage_counts`` every record is deduplicated before the filters so
    the unfiltered record counts can be observed too; otherwise filters run
    first and the dedup shuffle carries only supply and demand records.
    """
    obs: dict[str, Observation] = {}
    if stage_counts:
        trucks = _observed(
            distinct_records(truck_reports.select("partition", "offset", "ts", "available", "location")),
            "status_records",
            obs,
        )
        tasks = _observed(
            distinct_records(task_records.select("partition", "offset", "ts", "city")), "task_records", obs
        )
        supply = _observed(windows.supply_records(trucks, dedup=False), "supply_records", obs)
        demand = _observed(windows.demand_records(tasks, dedup=False), "demand_records", obs)
    else:
        supply = windows.supply_records(truck_reports)
        demand = windows.demand_records(task_records)

    def write(df: DataFrame, name: str) -> DataFrame:
        if stage_counts:
            df = _observed(df, name, obs)
        df.write.parquet(f"{out_dir}/{name}")
        return spark.read.parquet(f"{out_dir}/{name}")

    s = write(windows.supply_windows(supply), "supply_windows")
    d = write(windows.demand_windows(demand), "demand_windows")
    p = write(joins.interval_join(s, d), "pairs")
    write(changelog.totals(p), "totals")
    result = FlowResult(out_dir)
    if stage_counts:
        result.stage_rows = {name: _observed_rows(obs[name]) for name in STAGES}
    return result


def _observed_rows(observation: Observation) -> int:
    """The row count an observation collected.

    Adaptive execution drops a plan branch whose input turned out empty, so
    its observation never runs and has no row: that stage saw no rows.
    """
    try:
        metrics = observation.get
    except Exception:
        return 0
    return int(metrics.get("rows", 0) or 0)


def stage_counts_frame(spark: SparkSession, result: FlowResult) -> DataFrame:
    """Observed stage counts as rows (stage, rows)."""
    rows = [(name, result.stage_rows[name]) for name in STAGES]
    return spark.createDataFrame(rows, "stage string, rows bigint")
