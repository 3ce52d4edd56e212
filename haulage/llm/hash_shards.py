"""Shards of limited size by extendible hashing.

Documents are dealt out by the first bits of a hash.  A directory says how many
bits each part of the hash range needs: a bucket that is too large is split on
one more bit, its neighbours stay as they are.

Defined results for odd input: a missing text is empty; rows that agree in
``doc_id`` and text have one hash, which no bit can split, so they are spread
over numbered overflow shards; a document larger than the limit has a shard of
its own; no documents need no shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulage.llm.tables import documents, id_and_text, saved

SHARD_BYTES = 64_000_000
#: Bits of the hash that one pass over the directory looks at.
STEP = 10


def _prefix(bits: Column | int) -> Column:
    """The first ``bits`` of the hash; none for 0."""
    bits = F.lit(bits) if isinstance(bits, int) else bits
    return F.when(bits == 0, F.lit(0).cast("long")).otherwise(F.call_function("shiftrightunsigned", F.col("hash"), 64 - bits))


def shards(docs: DataFrame, most_bytes: int = SHARD_BYTES) -> DataFrame:
    """Every document with its shard: the hash bits, the number of the overflow shard, and the shard's size."""
    rows = id_and_text(docs).select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.xxhash64("doc_id", "text").alias("hash"))
    rows = saved(rows.groupBy("hash", "doc_id", "n_bytes").agg(F.count("*").alias("copies")), "hashed-documents")
    done, left, depth = [], rows, 0
    while not left.isEmpty():
        fine = min(64, depth + STEP)
        sizes = left.groupBy(_prefix(fine).alias("fine")).agg(
            F.sum(F.col("n_bytes") * F.col("copies")).alias("size"), F.min("hash").alias("low"), F.max("hash").alias("high"))
        levels = sizes.select("*", F.explode(F.sequence(F.lit(depth), F.lit(fine))).alias("bits"))
        bucket = Window.partitionBy("bits", F.when(F.col("bits") == 0, 0).otherwise(F.call_function("shiftrightunsigned", "fine", fine - F.col("bits"))))
        levels = levels.withColumn("total", F.sum("size").over(bucket)).withColumn("one", F.min("low").over(bucket) == F.max("high").over(bucket))
        directory = levels.where((F.col("total") <= most_bytes) | F.col("one")).groupBy("fine").agg(F.min("bits").alias("bits"))
        step = saved(left.withColumn("fine", _prefix(fine)).join(directory, "fine", "left").drop("fine"), "directory-step")
        done.append(step.where("bits is not null"))
        left, depth = step.where("bits is null").drop("bits"), fine
    found = done[0] if done else rows.withColumn("bits", F.lit(0))
    for more in done[1:]:
        found = found.union(more)
    # A bucket with one hash can still be too large; its equal rows are dealt out in order.
    each = F.greatest(F.lit(1), F.floor(F.lit(most_bytes) / F.greatest("n_bytes", F.lit(1)))).cast("long")
    found = found.select("doc_id", "n_bytes", "bits", "hash", each.alias("each"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).alias("nth"))
    found = found.select(
        "doc_id", "n_bytes", F.col("bits").alias("depth"),
        F.substring(F.lpad(F.bin("hash"), 64, "0"), F.lit(1), F.col("bits")).alias("prefix"), F.floor(F.col("nth") / F.col("each")).alias("overflow"))
    found = saved(found, "shard-rows")
    return found.join(found.groupBy("prefix", "overflow").agg(F.sum("n_bytes").alias("shard_bytes")), ["prefix", "overflow"])


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document."""
    return shards(documents(spark, folder)).select("doc_id", "n_bytes", "prefix", "depth", "overflow", "shard_bytes")
