"""Near-duplicate documents: an exact Jaccard join on word n-grams with prefix filtering.

1. Every document becomes its set of hashed five-word shingles.  Documents with
   the same set are one class; only classes are compared.
2. Shingles are put in one order, rare ones first, by how often their hash slot
   occurs in all documents.  Two sets that are similar enough share a shingle
   among the first of each, so only such prefixes are joined, and only where the
   sizes (length filter) and what follows the shared shingle (positional filter)
   leave room for enough overlap.
3. Within the classes that share a prefix shingle, all are first compared with
   one leader.  Links found join them into components, and only classes in
   different components are compared from then on: a group of a thousand near
   copies costs a thousand comparisons, and no link between components is missed.
4. The suffix filter bounds what two sets differ in: each set carries one bit for
   each of 256 hash ranges, whether it has an odd number of shingles there, and
   every bit that differs is a shingle that only one set has.  Pairs that pass
   are compared again with more bits, in proportion to the size of the sets.
5. A pair that is left is verified once, on the whole sets.

Defined results for odd input: a document without words has an empty set and
links with nothing; a document of fewer than five words has one shingle;
repeated rows are linked; a missing ``doc_id`` is never the smallest of a
component that has others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulage.llm.components import connected_components
from haulage.llm.flat_text import blocks, mixed, word_hashes
from haulage.llm.tables import documents, id_and_text, map_arrow, record_batch, saved, sized_join

WORDS = 5
#: Least similarity, as a fraction of whole numbers.
SIMILAR, OF = 4, 5
#: Slots that count how often shingles occur; the table of counts has this size for any input.
SLOT_BITS = 18
#: Rounds in which groups are compared with a leader, before what is left is compared directly.
LEADER_ROUNDS = 1

ODD = pa.struct([(f"w{k}", pa.int64()) for k in range(4)])
COUNTS = pa.schema([("slot", pa.int64()), ("n", pa.int64())])
PROFILES = pa.schema([
    ("doc_id", pa.int64()), ("text_hash", pa.int64()), ("set_id", pa.int64()), ("n", pa.int32()), ("prefix", pa.list_(pa.int64())), ("odd", ODD),
    ("parity", pa.binary())])
SETS = pa.schema([("set_id", pa.int64()), ("shingles", pa.binary())])
LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    factors = mixed(np.arange(1, WORDS + 1, dtype=np.uint64)) | np.uint64(1)
    for first, end, offsets, data in blocks(texts):
        words, bounds = word_hashes(offsets, data)
        whole = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
        for k in range(WORDS):
            whole += words[k : k + len(whole)] * factors[k]
        whole = mixed(whole)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= WORDS:
                yield np.unique(whole[a : b - WORDS + 1])
            elif b > a:
                yield mixed((words[a:b] * factors[: b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield whole[:0]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << SLOT_BITS, np.int64)
    for batch in batches:
        found = shingle_sets(batch["text"])
        while some := list(islice(found, 500)):
            counts += np.bincount((np.concatenate(some) >> np.uint64(64 - SLOT_BITS)).view(np.int64), minlength=len(counts))
    slots = np.flatnonzero(counts)
    yield record_batch(COUNTS, slots, counts[slots])


def set_id(shingles: np.ndarray) -> int:
    """A hash of the whole set."""
    return int(mixed(mixed(shingles).sum(keepdims=True) ^ np.uint64(len(shingles))).view(np.int64)[0])


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """Packed bits that tell whether a hash range has an odd number of shingles; two to four ranges for each shingle, 256 at least."""
    ranges = 1 << max(8, len(shingles).bit_length() + 1)
    return np.packbits(np.bincount((shingles & np.uint64(ranges - 1)).view(np.int64), minlength=ranges) & 1)


def folded(parity: np.ndarray, size: int) -> np.ndarray:
    """``parity`` as it is for fewer ranges, in ``size`` bytes."""
    return np.bitwise_xor.reduce(parity.reshape(-1, size))


def _profiles(classes: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each document's set, and its prefix: the rarest shingles, one more than may be missing."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, prefixes, odd, parities = [], [], [], [np.zeros((0, 32), np.uint8)], []
            for found in shingle_sets(batch["text"]):
                n = len(found)
                ids.append(set_id(found))
                sizes.append(n)
                parity = parity_bits(found)
                parities.append(parity.tobytes())
                odd.append(folded(parity, 32)[None])
                least = -(-SIMILAR * n // OF)
                # The frequency class stands above the hash, so that numbers sort in the common order.
                order = classes[found >> np.uint64(64 - SLOT_BITS)] | found >> np.uint64(8)
                prefixes.append(np.sort(order)[: n - least + 1].view(np.int64) if n else order.view(np.int64))
            bounds = np.cumsum([0, *map(len, prefixes)])
            values = np.concatenate(prefixes) if prefixes else np.zeros(0, np.int64)
            yield record_batch(
                PROFILES, batch["doc_id"], batch["text_hash"], ids, sizes, pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values)),
                pa.StructArray.from_arrays([pa.array(w) for w in np.concatenate(odd).view(np.int64).T], fields=list(ODD)), parities)

    return profile


def profiles(docs: DataFrame) -> DataFrame:
    docs = id_and_text(docs)
    counts = map_arrow(docs, _counts, COUNTS).groupBy("slot").agg(F.sum("n").alias("n")).toArrow()  # one row for each slot at most
    classes = np.zeros(1 << SLOT_BITS, np.uint64)
    classes[counts["slot"].to_numpy()] = np.minimum(127, 4 * np.log2(counts["n"].to_numpy())).astype(np.uint64) << np.uint64(56)
    return saved(map_arrow(docs.withColumn("text_hash", F.xxhash64("text")), _profiles(classes), PROFILES), "shingle-profiles")


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = list(shingle_sets(batch["text"]))
        yield record_batch(SETS, [set_id(s) for s in found], [s.tobytes() for s in found])


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose parity bits leave room for enough similarity."""
    for batch in batches:
        near = []
        for x, y, n in zip(*(batch[c].to_pylist() for c in ("parity_a", "parity_b", "n"))):
            size = min(len(x), len(y))
            differ = folded(np.frombuffer(x, np.uint8), size) ^ folded(np.frombuffer(y, np.uint8), size)
            near.append((SIMILAR + OF) * int(np.bitwise_count(differ).sum()) <= (OF - SIMILAR) * n)
        yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose sets are similar enough."""
    for batch in batches:
        links = []
        for a, b, x, y in zip(*(batch[c].to_pylist() for c in ("a", "b", "set_a", "set_b"))):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            shared = len(np.intersect1d(x, y, assume_unique=True))
            if OF * shared >= SIMILAR * (len(x) + len(y) - shared):
                links.append((a, b))
        yield record_batch(LINKS, [a for a, _ in links], [b for _, b in links])


def near_pairs(pairs: DataFrame, known: DataFrame) -> DataFrame:
    """The ``pairs`` that pass the suffix filter at full length."""
    sets = known.select("set_id", "n", "parity").dropDuplicates(["set_id"])
    joined = pairs.join(sets.select(F.col("set_id").alias("a"), F.col("n").alias("n_a"), F.col("parity").alias("parity_a")), "a")
    joined = joined.join(sets.select(F.col("set_id").alias("b"), F.col("n").alias("n_b"), F.col("parity").alias("parity_b")), "b")
    return map_arrow(joined.select("a", "b", (F.col("n_a") + F.col("n_b")).alias("n"), "parity_a", "parity_b"), _near, LINKS)


def verified(pairs: DataFrame, docs: DataFrame, owners: DataFrame) -> DataFrame:
    """The links among stored ``pairs``; sets are taken from one document of each class."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    ids = saved(needed.join(owners, "set_id").select("doc_id").distinct(), "needed-documents")
    texts = sized_join(id_and_text(docs).withColumn("key", F.coalesce("doc_id", F.lit(0))), ids.select(F.coalesce("doc_id", F.lit(0)).alias("key")).distinct(), ["key"])
    # Not stored: both joins below then read what one shuffle has written.
    sets = map_arrow(texts.select("text"), _sets, SETS).join(needed, "set_id", "left_semi").dropDuplicates(["set_id"])
    joined = pairs.join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("set_a")), "a")
    joined = joined.join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("set_b")), "b")
    return saved(map_arrow(joined.select("a", "b", "set_a", "set_b"), _similar, LINKS), "links")


def similar_classes(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``node`` (a set) and ``component`` for each set that is linked with another."""
    classes = known.where("n > 0").groupBy("set_id").agg(
        F.first("n").alias("n"), F.first("prefix").alias("prefix"))
    shingle = Window.partitionBy("shingle")
    order = shingle.orderBy("set_id")
    shared = classes.select("set_id", "n", F.posexplode("prefix").alias("p", "shingle")).select(
        "set_id", "n", "p", F.bit_xor(F.xxhash64("set_id")).over(shingle).alias("group"),
        (F.lag("n").over(order).isNotNull() | F.lead("n").over(order).isNotNull()).alias("shared"))
    # Of shingles that the same sets share, the first one in the common order stands for all.
    shared = shared.where("shared").groupBy("group", "set_id", "n").agg(F.min("p").alias("p"))
    bits = known.select("set_id", "odd").dropDuplicates(["set_id"])
    shared = saved(shared.join(bits, "set_id"), "shared-shingles")
    owners = known.where("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    links = labels = None
    for turn in range(LEADER_ROUNDS + 1):
        rows = _open_groups(shared, labels)
        pairs = saved(near_pairs(_leader_pairs(rows) if turn < LEADER_ROUNDS else _all_pairs(rows), known), "candidate-pairs")
        if not pairs.isEmpty():
            new = verified(pairs, docs, owners)
            links = new if links is None else links.union(new)
            labels = connected_components(links)
    return labels if labels is not None else docs.sparkSession.createDataFrame([], "node long, component long")


def _open_groups(shared: DataFrame, labels: DataFrame | None) -> DataFrame:
    """The sets of each group with their components, where there is more than one."""
    if labels is None:
        return shared.withColumn("component", F.col("set_id"))
    rows = shared.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    several = rows.groupBy("group").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a <> b")
    return saved(rows.join(several.select("group"), "group", "left_semi"), "open-shingles")


def _member(name: str) -> Column:
    return F.struct("set_id", "n", "p", "odd").alias(name)


def _leader_pairs(rows: DataFrame) -> DataFrame:
    """One set of each group against the group's other components.

    Copies with changes have shingles of their own, which are rare and push the
    shared ones back; the set with the shared shingle foremost is nearest to all.
    """
    foremost = F.struct(F.col("p") / F.col("n"), "set_id")
    leaders = rows.groupBy("group").agg(F.min(F.struct(foremost, "component", _member("x"))).alias("lead"))
    return _candidates(rows.select("group", "component", _member("y")).join(
        leaders.select("group", F.col("lead.component").alias("other"), F.col("lead.x").alias("x")), "group").where("component <> other"))


def _all_pairs(rows: DataFrame) -> DataFrame:
    """All pairs that share a shingle and lie in different components."""
    return _candidates(rows.select("group", "component", _member("y")).join(
        rows.select("group", F.col("component").alias("other"), _member("x")), "group").where("component < other"))


def _candidates(pairs: DataFrame) -> DataFrame:
    """Apply the length, positional and suffix filters to sets that share a shingle at position ``p`` of ``n``."""
    x, y = F.col("x"), F.col("y")
    shorter, longer = F.least(x["n"], y["n"]), F.greatest(x["n"], y["n"])
    most = F.least(x["n"] - x["p"], y["n"] - y["p"])  # the shared shingle and all that can follow it
    room = (OF * shorter >= SIMILAR * longer) & ((SIMILAR + OF) * most >= SIMILAR * (x["n"] + y["n"]))
    differ = sum((F.bit_count(x["odd"][f.name].bitwiseXOR(y["odd"][f.name])) for f in ODD), F.lit(0))
    room = room & ((SIMILAR + OF) * differ <= (OF - SIMILAR) * (x["n"] + y["n"]))
    return pairs.where(room).select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")).distinct()


def keep_one(docs: DataFrame) -> DataFrame:
    """One document of each component, the one with the smallest ``doc_id``, and all documents without words.

    A document is known by its ``doc_id`` and text, since ids can be missing or repeated.
    """
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    rows = rows.withColumn("key", _key(F.col("row.doc_id").cast("long"), F.xxhash64(F.coalesce("row.text", F.lit("")))))
    members = document_components(docs).where("n > 0").select("component", _key(F.col("doc_id"), F.col("text_hash")).alias("key"))
    members = members.join(members.groupBy("component").agg(F.min("key").alias("first")), "component")
    dropped = saved(members.where("key <> first").select("key").distinct(), "near-copies")
    kept = sized_join(rows, dropped, ["key"], "left_anti")
    repeated = saved(members.where("key = first").groupBy("key").count().where("count > 1").select("key"), "repeated-documents")
    if not repeated.isEmpty():
        one = sized_join(kept, repeated, ["key"], "left_semi").groupBy("key").agg(F.first("row").alias("row"))
        kept = sized_join(kept, repeated, ["key"], "left_anti").select("key", "row").union(one)
    return kept.select("row.*")


def _key(doc_id: Column, text_hash: Column) -> Column:
    """Sorts by ``doc_id``, missing ones last; equal also where both are missing."""
    return F.struct(doc_id.isNull().alias("no_id"), doc_id.alias("doc_id"), text_hash.alias("text_hash"))


def document_components(docs: DataFrame) -> DataFrame:
    """Every document with its set, the set's size ``n`` and its component."""
    known = profiles(docs)
    labels = similar_classes(docs, known)
    rows = known.select("doc_id", "text_hash", "set_id", "n").join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
    return saved(rows.withColumn("component", F.coalesce("component", "set_id")), "document-components")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Every document with the size of its set and the smallest document it is linked with, itself included."""
    rows = document_components(docs)
    smallest = rows.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return rows.join(smallest, "component", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.when(F.col("n") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id"))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its component of near duplicates."""
    return near_duplicates(documents(spark, folder))
