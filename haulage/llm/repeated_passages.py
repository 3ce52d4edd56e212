"""Passages that occur more than once, found by sorting suffixes.

A byte is removed when it lies in a string of 200 bytes that starts anywhere
else too.  Sorting every suffix of every text would move each byte hundreds of
times, so suffixes are sorted by induction from a few of them:

1. Each window of 200 bytes has one anchor, chosen by its content alone: the
   40-odd-per-thousand positions whose next 64 bytes hash lowest in some window.
   Equal windows have equal anchors at equal distances, so only anchors whose 64
   bytes occur again matter; the rest of the text is done.
2. Anchors that agree in all bytes of their windows are repeated whole.  One of
   each such group goes on, beside the anchors that agree with others in part.
3. Spark's external sort brings the suffixes at those anchors into order, dealt
   out by their first 64 bytes.  Each task then induces the order of the suffixes
   before them: in the order of the suffixes one byte later, they are put into a
   queue for each preceding byte, along with the length of the prefix each shares
   with the one before it.  Neighbours that share 200 bytes are repeated.  Queues
   too large for memory lie on disk and are sorted one after another.

Defined results for odd input: a missing text is empty; texts under 200 bytes
have no such string; each row is a document, so all copies of a long text are
removed whole; strings may overlap.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulage.llm.flat_text import _BASE, _power, blocks, mixed, running_hash, span_hash
from haulage.llm.tables import documents, map_arrow, record_batch, saved

LENGTH = 200
GRAM = 64
#: Most bytes from the start of a window to its anchor.
REACH = LENGTH - GRAM
#: Bytes of text that are hashed at once.
TEXT_BYTES = 1_000_000
#: Bits of a hash that give way to its place; the same for all texts, so that equal windows agree.
PLACE_BITS = np.uint64(31)
#: Suffix tuples that a task sorts in memory.
MEMORY_ROWS = 100_000

KEY = [("key", pa.int64()), ("text_hash", pa.int64())]
ANCHORS = pa.schema([*KEY, ("gram", pa.int64()), ("context", pa.int64()), ("at", pa.int32()), ("low", pa.int16()), ("high", pa.int16()), ("copied", pa.bool_()), ("copy", pa.int16())])
SUFFIXES = pa.schema([*KEY, ("gram", pa.int64()), ("at", pa.int32()), ("low", pa.int16()), ("high", pa.int16()), ("right", pa.binary()), ("left", pa.binary())])
SPANS = pa.schema([*KEY, ("start", pa.int32()), ("end", pa.int32())])
RESULT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])


def anchors(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text number, hash of the anchor's bytes, hash of all bytes of its windows, place, nearest and farthest start."""
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none, none, none, none
    sums = running_hash(data)
    inverse = _power(pow(_BASE, -1, 2**64), len(sums))
    grams = mixed((sums[GRAM:] - sums[:-GRAM]) * inverse[: len(sums) - GRAM])
    lowest = grams >> PLACE_BITS << PLACE_BITS | np.arange(len(grams), dtype=np.uint64)  # of equal ones the first
    width, windows = 1, REACH + 1
    while width * 2 <= windows:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    if width < windows:
        lowest = np.minimum(lowest[: width - windows], lowest[windows - width :])
    inside = np.zeros(len(data) + 1, np.int32)
    long = np.diff(offsets) >= LENGTH
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - LENGTH + 1, -1)
    start = np.flatnonzero(np.cumsum(inside))
    anchor = (lowest[start] & (np.uint64(1) << PLACE_BITS) - np.uint64(1)).view(np.int64)
    new = np.flatnonzero(np.diff(anchor, prepend=-1) != 0)
    first, last, anchor = start[new], start[np.append(new[1:], len(start)) - 1] if len(new) else start[:0], anchor[new]
    text = np.searchsorted(offsets, first, "right") - 1
    end = np.minimum(last + LENGTH, offsets[text + 1])
    context = mixed(span_hash(sums, first, end) + ((anchor - first) * 1024 + anchor - last).astype(np.uint64))
    return text, grams[anchor].view(np.int64), context.view(np.int64), anchor - offsets[text], anchor - last, anchor - first


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors of whole texts.

    Those that agree whole with another of the same batch need no comparing:
    ``copied`` says so, and ``copy`` numbers all but the first of them, so that
    a passage found everywhere is not sent to one task.
    """
    for batch in batches:
        for row, end, offsets, data in blocks(batch["text"], TEXT_BYTES):
            text, *columns = anchors(offsets, data)
            own = pa.array(text)
            _, first, group, sizes = np.unique(columns[1], return_index=True, return_inverse=True, return_counts=True)
            copy = 1 + np.arange(len(text)) % 10_000
            copy[first] = 0
            yield record_batch(ANCHORS, *(batch[c][row:end].take(own) for c in ("key", "text_hash")), *columns, sizes[group] > 1, copy)


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What follows each anchor, and backwards what precedes it, as far as its windows reach."""
    for batch in batches:
        for row in range(batch.num_rows):
            text = batch["text"][row].as_buffer().to_pybytes()
            found = batch["found"][row].values
            gram, at, low, high = (found.field(c).to_pylist() for c in ("gram", "at", "low", "high"))
            n = len(at)
            yield record_batch(
                SUFFIXES, [batch["key"][row].as_py()] * n, [batch["text_hash"][row].as_py()] * n, gram, at, low, high,
                [text[a : a + LENGTH] for a in at], [text[a - h : a][::-1] for a, h in zip(at, high)])


def _matrix(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Byte strings as rows of a zero-padded matrix, and their lengths."""
    at = np.frombuffer(column.buffers()[1], np.int32, len(column) + 1, column.offset * 4)
    out = np.zeros((len(column), width), np.uint8)
    sizes = np.diff(at)
    if len(column):
        out[np.arange(width) < sizes[:, None]] = np.frombuffer(column.buffers()[2] or b"", np.uint8)[at[0] : at[-1]]
    return out, sizes


#: A suffix: its row's key, its anchor, the reach of its windows, the prefix it shares with the one before (-1: none), the bytes before it.
TUPLE = np.dtype([("key", "i8"), ("text_hash", "i8"), ("gram", "i8"), ("at", "i4"), ("low", "i2"), ("high", "i2"), ("shared", "i2"), ("left", "u1", REACH)])


def _tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Sorted suffixes with the length of the prefix each shares with the one before it."""
    last_gram, last, last_size = None, np.zeros((1, LENGTH), np.uint8), np.zeros(1, np.int32)
    for batch in batches:
        if not batch.num_rows:
            continue
        out = np.zeros(batch.num_rows, TUPLE)
        for name in ("key", "text_hash", "gram", "at", "low", "high"):
            out[name] = batch[name].to_numpy(zero_copy_only=False)
        out["left"] = _matrix(batch["left"], REACH)[0]
        right, sizes = _matrix(batch["right"], LENGTH)
        before, before_sizes = np.concatenate([last, right[:-1]]), np.concatenate([last_size, sizes[:-1]])
        differ = right != before
        shared = np.where(differ.any(1), differ.argmax(1), LENGTH)
        out["shared"] = np.minimum(shared, np.minimum(sizes, before_sizes))
        new = np.diff(out["gram"], prepend=out["gram"][0]) != 0
        new[0] = last_gram is None or last_gram != out["gram"][0]
        out["shared"][new] = -1
        last_gram, last, last_size = out["gram"][-1], right[-1:].copy(), sizes[-1:].copy()
        yield out


def _least_between(shared: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For places ``a < b`` in sorted order, the prefix that the suffixes there share."""
    if not len(a):
        return shared[:0]
    return np.minimum.reduceat(np.append(shared, LENGTH), np.stack([a + 1, b + 1], 1).ravel())[::2]


def _spans(rows: np.ndarray, near: np.ndarray, far: np.ndarray) -> pa.RecordBatch:
    """The text covered by windows that start ``near`` to ``far`` bytes before their anchors."""
    some = near <= far
    rows, near, far = rows[some], near[some], far[some]
    return record_batch(SPANS, rows["key"], rows["text_hash"], rows["at"] - far, rows["at"] - near + LENGTH)


def induce(rows: np.ndarray, depth: int = 0) -> pa.RecordBatch:
    """Sort, byte by byte, the suffixes that start before the given ones; return what is repeated."""
    repeated = np.zeros((len(rows), REACH + 2), bool)
    order, shared = np.arange(len(rows)), rows["shared"]
    for distance in range(depth, REACH + 1):
        best = np.maximum(shared, np.append(shared[1:], -1))
        repeated[order, distance] = best >= LENGTH - distance
        here = np.flatnonzero((rows["high"][order] > distance) & (best >= 0))
        if not len(here):
            break
        queue = np.cumsum(shared < 0)[here] * 256 + rows["left"][order[here], distance]
        by_queue = np.argsort(queue, kind="stable")
        here, queue = here[by_queue], queue[by_queue]
        follows = np.flatnonzero(queue[1:] == queue[:-1])
        after = np.full(len(here), -1, np.int16)
        after[follows + 1] = _least_between(shared, here[follows], here[follows + 1])
        order, shared = order[here], after
    distances = np.arange(REACH + 2)
    repeated &= (distances >= rows["low"][:, None]) & (distances <= rows["high"][:, None])
    edges = np.diff(repeated.astype(np.int8), axis=1, prepend=0)
    row, near = np.nonzero(edges > 0)
    return _spans(rows[row], near, np.nonzero(edges < 0)[1] - 1)


def _stored(blocks_: Iterator[np.ndarray]) -> tuple[object, int]:
    file, n = tempfile.TemporaryFile(), 0
    for block in blocks_:
        file.write(block.tobytes())
        n += len(block)
    return file, n


def _loaded(file, most: int) -> Iterator[np.ndarray]:
    file.seek(0)
    while data := file.read(most * TUPLE.itemsize):
        yield np.frombuffer(data, TUPLE)


def induce_on_disk(file, n: int, depth: int, most: int) -> Iterator[pa.RecordBatch]:
    """``induce`` for suffixes in a file, all with the same ``depth`` bytes before them."""
    if n <= most:
        for rows in _loaded(file, most):
            yield induce(rows, depth)
        file.close()
        return
    # While all are preceded by the same bytes, their order stays as it is.
    first, same = None, REACH
    for rows in _loaded(file, most):
        first = rows["left"][0] if first is None else first
        differ = rows["left"] != first
        same = min(same, int(rows["high"].min()), int(np.where(differ.any(1), differ.argmax(1), REACH).min()))
    same = max(same, depth)
    queues = {}
    since = np.full(256, -1, np.int16)  # the least prefix shared since the last suffix of each queue
    blocks_ = _loaded(file, most)
    rows = next(blocks_)
    while rows is not None:
        following = next(blocks_, None)
        shared = rows["shared"]
        best = np.maximum(shared, np.append(shared[1:], -1 if following is None else following["shared"][0]))
        yield _spans(rows, np.maximum(np.maximum(rows["low"], depth), LENGTH - best), np.minimum(rows["high"], same))
        going = np.flatnonzero(rows["high"] > same)
        for byte in range(256):
            here = going[rows["left"][going, same] == byte]
            if len(here):
                out = rows[here].copy()
                out["shared"][1:] = _least_between(shared, here[:-1], here[1:])
                out["shared"][0] = min(since[byte], shared[: here[0] + 1].min())
                if byte not in queues:
                    queues[byte] = [tempfile.TemporaryFile(), 0]
                    out["shared"][0] = -1
                queues[byte][0].write(out.tobytes())
                queues[byte][1] += len(out)
                since[byte] = shared[here[-1] + 1 :].min(initial=LENGTH)
            elif byte in queues:
                since[byte] = min(since[byte], shared.min())
        rows = following
    file.close()
    for queue, size in queues.values():
        yield from induce_on_disk(queue, size, same + 1, most)


def _induced(most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Induce groups of suffixes with the same first bytes, as many at once as fit in memory."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        tuples = _tuples(batches)
        for rows in tuples:
            held.append(rows)
            n += len(rows)
            if n < most:
                continue
            rows = np.concatenate(held)
            cut = np.flatnonzero(rows["shared"] < 0)[-1]
            if cut:
                yield induce(rows[:cut])
                held, n = [rows[cut:]], len(rows) - cut
                continue
            # One group fills the memory: all of it goes to disk.
            rest: list[np.ndarray] = []

            def group(rows=rows, rest=rest) -> Iterator[np.ndarray]:
                yield rows
                for more in tuples:
                    if len(ends := np.flatnonzero(more["shared"] < 0)):
                        rest.append(more[ends[0] :])
                        yield more[: ends[0]]
                        return
                    yield more

            yield from induce_on_disk(*_stored(group()), 0, most)
            held, n = rest, sum(map(len, rest))
        if n:
            yield induce(np.concatenate(held))

    return run


def remaining(text: bytes, spans: list[dict] | None) -> tuple[bytes, int]:
    """``text`` without its spans, and the number of runs that they form."""
    kept, at, runs = [], 0, 0
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if start > at or not runs:
            runs += 1
            kept.append(text[at:start])
        at = max(at, end)
    return b"".join([*kept, text[at:]]), runs


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), batch["spans"].to_pylist()):
            kept, runs = remaining(text, spans)
            rows.append((doc_id, len(text), len(text) - len(kept), runs, kept))
        yield record_batch(RESULT, *([r[k] for r in rows] for k in range(5)))


def _shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [remaining(t, s)[0].decode(errors="ignore") for t, s in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["spans"].to_pylist())]
        yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), batch["row"]], names=["text", "row"])


def with_spans(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and other columns) with the repeated ``spans`` of each text."""
    keyed = docs.withColumn("text", F.coalesce("text", F.lit(""))).withColumn("key", F.coalesce(F.col("doc_id").cast("long"), F.lit(0)))
    keyed = keyed.withColumn("text_hash", F.xxhash64("doc_id", "text"))
    found = map_arrow(keyed.select("key", "text_hash", "text"), _anchor_rows, ANCHORS)
    order = Window.partitionBy("gram", "copy").orderBy("context")
    before, after = (F.coalesce(f("context").over(order) == F.col("context"), F.lit(False)) for f in (F.lag, F.lead))
    found = found.select(
        "key", "text_hash", "gram", "context", "at", "low", "high",
        (F.col("copied") | before | after).alias("whole"), ((F.col("copy") > 0) | before).alias("copy"),
        (F.lag("gram").over(order).isNotNull() | F.lead("gram").over(order).isNotNull()).alias("shared"))
    found = saved(found.where("whole or shared").drop("shared"), "shared-anchors")
    whole = found.where("whole").select(
        "key", "text_hash", (F.col("at") - F.col("high")).alias("start"), (F.col("at") - F.col("low") + LENGTH).cast("int").alias("end"))
    # Groups of which all members agree are done.
    several = found.groupBy("gram").agg(F.min("context").alias("a"), F.max("context").alias("b")).where("a <> b").select("gram")
    partly = found.where("not copy").join(several, "gram", "left_semi")
    partly = partly.groupBy("key", "text_hash").agg(F.collect_list(F.struct("gram", "at", "low", "high")).alias("found"))
    texts = keyed.repartition("key", "text_hash")
    suffixes = map_arrow(texts.join(partly.hint("shuffle_hash"), ["key", "text_hash"]).select("key", "text_hash", "text", "found"), _suffixes, SUFFIXES)
    spans = map_arrow(suffixes.repartition("gram").sortWithinPartitions("gram", "right"), _induced(MEMORY_ROWS), SPANS).union(whole)
    spans = spans.distinct().groupBy("key", "text_hash").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return texts.join(spans.hint("shuffle_hash"), ["key", "text_hash"], "left").drop("key", "text_hash")


def without_repeats(docs: DataFrame) -> DataFrame:
    """For each document: its bytes, how many are removed in how many runs, and what is kept."""
    return map_arrow(with_spans(docs.select("doc_id", "text")).select("doc_id", "text", "spans"), _cut, RESULT)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with their own columns and shorter texts; ``n_chars``, where there is one, follows.

    A character of which only some bytes are repeated goes too.
    """
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"))
    found = with_spans(docs.select("doc_id", "text", others.alias("row"))).select("text", "row", "spans")
    found = found.mapInArrow(_shorten, found.drop("spans").schema)
    return found.select(*(
        F.col("text") if c == "text" else F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else F.col(f"row.`{c}`")
        for c in docs.columns))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated passages leaves of every document."""
    return without_repeats(documents(spark, folder)).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
