"""Connected components of links, computed by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulage.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node in ``links`` (columns ``a``, ``b``).

    Each round points every node at the smallest node its neighbours point at
    and then at what that one points at, so chains shorten by half; it ends when
    a round changes nothing.  Labels are stored after each round.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("component")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        hooked = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("target"))
        # A node's new label may have found a smaller one itself.
        heads = hooked.select(F.col("node").alias("target"), F.col("target").alias("further"))
        step = saved(hooked.join(heads, "target", "left").select("node", "old", F.coalesce("further", "target").alias("component")), "labels")
        labels = step.select("node", "component")
        if step.where("component <> old").isEmpty():
            return labels
