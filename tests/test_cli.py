"""The command-line runner lists the jobs and writes a job's result to a new folder."""

from __future__ import annotations

from haulage import __main__ as cli
from tests.conftest import landing


def test_lists_every_job(capsys):
    assert cli.main(["--list"]) == 0
    names = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert {"available_trucks", "possible_tasks", "possible_tasks_stream", "city_hourly_summary"} <= names
    assert not any(n.startswith("_") for n in names)


def test_runs_a_job_into_a_new_folder(spark, scratch):
    out = f"{scratch}/totals"
    assert cli.main(["possible_tasks", landing("sf0.001"), "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["city", "numberOfTasks"] and written.count() > 0
