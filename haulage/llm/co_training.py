"""Quality scores from two classifiers that teach each other.

One sees what a text says, as shares of hashed word beginnings and endings; the
other sees the page it came on: source, language, length, lines and the mix of
characters.  Starting from a few labelled documents, each marks the unlabelled
ones it is surest of, and the other learns from them in the next round.  Their
calibrated scores are combined and given to all documents.  Training takes a
bounded sample; scoring is one pass over all texts.

Defined results for odd input: a missing text is empty and is scored by its page
alone; a missing source or language is a value of its own; without labels every
document scores a half.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.config import landing_file
from haulage.llm.flat_text import blocks, running_hash, span_hash, word_bounds
from haulage.llm.logistic import calibrate, fit, sigmoid
from haulage.llm.tables import documents, drawn_documents, map_arrow, record_batch

#: Labelled and unlabelled documents that are learned from, and the longest text among them in bytes.
LABELLED = 3000
UNLABELLED = 3000
SAMPLE_BYTES = 60_000
ROUNDS = 5
#: Share of the unlabelled documents that each classifier marks in a round, half as good and half as bad.
CONFIDENT = 0.05
#: Every fourth labelled document is kept for calibration.
CALIBRATION = 4
GOOD = 0.5

WORD_SLOTS = 2048
NAME_SLOTS = 64
#: Blank, newline, digit, capital, small letter, byte of another script, mark.
KINDS = np.full(256, 6)
KINDS[[32, 9, 11, 12, 13]] = 0
KINDS[10] = 1
KINDS[48:58] = 2
KINDS[65:91] = 3
KINDS[97:123] = 4
KINDS[128:] = 5

SCORES = pa.schema([("doc_id", pa.int64()), ("text_score", pa.float64()), ("page_score", pa.float64()), ("score", pa.float64())])


def text_view(texts: pa.Array) -> np.ndarray:
    """A row for each text: the share of its words in each slot, by their first and last two bytes."""
    rows = [np.zeros((0, WORD_SLOTS), np.float32)]
    for first, last, offsets, data in blocks(texts, 500_000):
        start, end = word_bounds(offsets, data)
        sums = running_hash(data)
        row = np.searchsorted(offsets, start, "right") - 1
        counts = np.zeros((last - first) * WORD_SLOTS)
        for k, (a, b) in enumerate([(start, np.minimum(end, start + 2)), (np.maximum(start, end - 2), end)]):
            slot = (span_hash(sums, a, b) + np.uint64(k) >> np.uint64(8)) % np.uint64(WORD_SLOTS)
            counts += np.bincount(row * WORD_SLOTS + slot.view(np.int64), minlength=len(counts))
        counts = counts.reshape(last - first, WORD_SLOTS)
        rows.append(np.sqrt(counts / np.maximum(1, counts.sum(1, keepdims=True))).astype(np.float32))
    return np.concatenate(rows)


def page_view(texts: pa.Array, sources: pa.Array, languages: pa.Array) -> np.ndarray:
    """A row for each document: hashed source and language, length, lines and mix of characters."""
    names = np.zeros((len(texts), NAME_SLOTS), np.float32)
    for k, column in enumerate((sources, languages)):
        names_ = pa.array([f"{k}{v}" for v in column.to_pylist()], pa.string())
        for first, last, offsets, data in blocks(names_):
            slot = span_hash(running_hash(data), offsets[:-1], offsets[1:]) % np.uint64(NAME_SLOTS)
            names[np.arange(first, last), slot.view(np.int64)] = 0.5
    mixes = [np.zeros((0, 7))]
    for first, last, offsets, data in blocks(texts):
        row = np.repeat(np.arange(last - first), np.diff(offsets))
        mixes.append(np.bincount(row * 7 + KINDS[data], minlength=(last - first) * 7).reshape(-1, 7))
    counts = np.concatenate(mixes)
    size = counts.sum(1, keepdims=True)
    shape = np.concatenate([np.log1p(size) / 10, np.log1p(counts[:, 1:2]) / 5, np.sqrt(counts / np.maximum(1, size)), np.ones_like(size)], 1)
    return np.concatenate([names, shape], 1).astype(np.float32)


def co_train(views: list[np.ndarray], labels: np.ndarray, extra: list[np.ndarray]) -> list[np.ndarray]:
    """Weights of both classifiers after they have exchanged what they are sure of."""
    seen = [(view, labels.astype(np.float32)) for view in views]
    left = np.arange(len(extra[0]))
    weights = [fit(*own) for own in seen]
    for _ in range(ROUNDS):
        take = int(CONFIDENT * len(extra[0]) / 2)
        if not take or len(left) < 4 * take:
            break
        used = []
        for k in (0, 1):
            order = left[np.argsort(extra[k][left] @ weights[k], kind="stable")]
            sure = np.concatenate([order[:take], order[-take:]])
            other, known = seen[1 - k]
            marks = np.repeat(np.float32([0, 1]), take)
            seen[1 - k] = np.concatenate([other, extra[1 - k][sure]]), np.concatenate([known, marks])
            used.append(sure)
        left = np.setdiff1d(left, np.concatenate(used))
        weights = [fit(*own) for own in seen]
    return weights


def scored(docs: DataFrame, labelled: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """Scores of all ``docs``; the samples are the first rows of the others by their column ``order``."""
    columns = ["text", "source", "lang"]

    def sample(rows: DataFrame, most: int, *more: str) -> pa.Table:
        rows = rows.where(F.octet_length("text") <= SAMPLE_BYTES).orderBy("order").limit(most)
        return rows.select(*(F.col(c).cast("string").alias(c) for c in columns), *more).toArrow().combine_chunks()

    def views(table: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
        text, source, lang = (c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in (table[name] for name in columns))
        return [text_view(text), page_view(text, source, lang)]

    known = sample(labelled, LABELLED, "quality")
    labels = known["quality"].to_numpy().astype(np.int64)
    own = views(known)
    held = np.arange(len(labels)) % CALIBRATION == 0
    weights = co_train([v[~held] for v in own], labels[~held], views(sample(unlabelled, UNLABELLED)))
    logits = np.stack([v[held] @ w for v, w in zip(own, weights)], 1)
    each = [calibrate(logits[:, k : k + 1], labels[held]) for k in (0, 1)]
    both = calibrate(np.stack([logits[:, k] * each[k][0] + each[k][1] for k in (0, 1)], 1), labels[held])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                single = [v @ w * c[0] + c[1] for v, w, c in zip(views(part), weights, each)]
                yield record_batch(SCORES, part["doc_id"], *(sigmoid(s) for s in single), sigmoid(single[0] * both[0] + single[1] * both[1] + both[2]))

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("source").cast("string"), F.col("lang").cast("string"))
    return map_arrow(texts, run, SCORES).withColumn("kept", F.col("score") >= GOOD)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, learned from those with a label."""
    columns = ["text", "source", "lang"]
    docs = documents(spark, folder).select("doc_id", *columns)
    labels = spark.read.parquet(landing_file(folder, "labels")).where("quality is not null and doc_id is not null")
    labels = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).dropDuplicates(["doc_id"])
    short = docs.where(F.octet_length("text") <= SAMPLE_BYTES).select("doc_id")
    labelled = drawn_documents(docs, [short.join(labels, "doc_id")], LABELLED, columns)
    return scored(docs, labelled, drawn_documents(docs, [short.join(labels, "doc_id", "left_anti")], UNLABELLED, columns))
