"""Data-quality report over the reject reasons of the ingest jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quality_report(validated: dict[str, DataFrame]) -> DataFrame:
    """Rejected records per (topic, reason); inputs carry a ``reason`` column."""
    parts = [
        df.where(F.col("reason").isNotNull()).select(F.lit(topic).alias("topic"), "reason")
        for topic, df in validated.items()
    ]
    rejected = reduce(DataFrame.unionByName, parts)
    return rejected.groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("records"))
