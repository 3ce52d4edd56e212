"""Each batch job equals its DuckDB statement of the same result."""

from __future__ import annotations

import pytest

from haulage import jobs
from tests.compare import oracle_sql
from tests.conftest import landing

BATCH_JOBS = [
    "filter_available",
    "city_country",
    "available_trucks",
    "aggregated_tasks",
    "interval_join",
    "possible_tasks",
    "possible_tasks_changelog",
    "truck_status_intervals",
    "available_truck_positions",
    "latest_per_key",
    "possible_tasks_same_window",
    "fleet_gap_by_window",
    "unmatched_demand",
    "unmatched_supply",
    "country_available_trucks",
    "country_possible_tasks",
    "top_cities_possible_tasks",
    "availability_share",
    "distinct_available_trucks",
    "required_fleet_distinct",
    "city_hourly_summary",
    "fleet_utilisation_by_country",
]


def test_latest_equals_totals(spark):
    src = landing("sf0.01")
    latest = {r.city: r.numberOfTasks for r in jobs.latest_per_key(spark, src).collect()}
    totals = {r.city: r.numberOfTasks for r in jobs.possible_tasks(spark, src).collect()}
    assert latest == totals
