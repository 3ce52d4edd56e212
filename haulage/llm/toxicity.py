"""Toxicity scores from a small convolutional text classifier.

Words are embedded by hashes of the word, its first five bytes and its last five
bytes.  Filters one, two and three words wide run over the whole text, the
strongest response of each is kept, and a logistic layer turns them into a score.
The model learns from every labelled document, whatever its length.  It starts
from how often each slot occurs in toxic and in other texts.  Then, in each round,
every task improves a copy of the model on its own documents, and the mean of
those changes goes into the model.  Scoring is a pass over all texts, with the
filters multiplied into the embedding table beforehand.  Scores read the text
alone.  A fifth of the labelled documents is kept apart to calibrate the scores
and to choose a cutoff for each language, offered beside them.

Defined results for odd input: a missing or empty text gets the score of no
responses; documents without labels are only scored; with labels of one kind
only, the scores lie near that kind.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulage.config import landing_file
from haulage.llm.flat_text import blocks, running_hash, span_hash, word_bounds
from haulage.llm.logistic import calibrate, sigmoid
from haulage.llm.tables import documents, map_arrow, record_batch, saved

SLOT_BITS = 18
SLOTS = 1 << SLOT_BITS
SIZE = 8
FILTERS = 4
WIDTHS = (1, 2, 3)
#: Passes over the labelled documents, each from the mean of what all tasks have learned before.
ROUNDS = 3
#: About every fifth labelled document is kept for calibration.
CALIBRATION = 5
TOXIC = 0.3

SCORES = pa.schema([("doc_id", pa.int64()), ("lang", pa.string()), ("score", pa.float64())])
COUNTS = pa.schema([("slot", pa.int32()), ("other", pa.int64()), ("toxic", pa.int64())])
CHANGES = pa.schema([("row", pa.int32()), *((f"change_{k}", pa.float32()) for k in range(SIZE))])
LOGITS = pa.schema([("lang", pa.string()), ("toxic", pa.int32()), ("logit", pa.float64())])


#: Bytes of text whose words are looked up at once.
TEXT_BYTES = 250_000


def features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Three embedding slots for every word of each text."""
    for _, _, offsets, data in blocks(texts, TEXT_BYTES):
        start, end = word_bounds(offsets, data)
        sums = running_hash(data, fold_case=True)
        parts = [(start, end), (start, np.minimum(end, start + 5)), (np.maximum(start, end - 5), end)]
        slots = np.stack([(span_hash(sums, a, b) + np.uint64(k)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOT_BITS) for k, (a, b) in enumerate(parts)], 1)
        bounds = np.searchsorted(start, offsets)
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield slots[a:b].astype(np.int32)


class Model:
    """Embedding, filters (by width and place), and the logistic layer on top; all are parts of ``weights``."""

    def __init__(self, prior: np.ndarray, share: float, seed: int = 7):
        rng = np.random.default_rng(seed)
        shapes = [(w, SIZE, FILTERS) for w in WIDTHS]
        ends = np.cumsum([SLOTS * SIZE, *map(np.prod, shapes), len(WIDTHS) * FILTERS, 1])
        self.weights = np.zeros((-(-ends[-1] // SIZE), SIZE), np.float32)
        embedding, *filters, self.out, self.bias, _ = np.split(self.weights.reshape(-1), ends)
        self.embedding = embedding.reshape(SLOTS, SIZE)
        self.filters = {w: part.reshape(shape) for w, part, shape in zip(WIDTHS, filters, shapes)}
        self.embedding[:] = rng.normal(0, 0.05, (SLOTS, SIZE))
        self.embedding[:, 0] += prior  # what the counts say about a slot alone is a good start
        for w in WIDTHS:
            self.filters[w][:] = rng.normal(0, 0.1, (w, SIZE, FILTERS))
            self.filters[w][:, 0] += 1 / w
        self.out[:] = 1 / (len(WIDTHS) * FILTERS)
        self.bias[:] = np.log(share / (1 - share))
        self.scale, self.shift = 1.0, 0.0

    def responses(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest response of each filter, at least 0, and where it is."""
        best, where = [], []
        vectors = self.embedding[text[:, 0]] + self.embedding[text[:, 1]] + self.embedding[text[:, 2]]
        for w in WIDTHS:
            n = len(text) - w + 1
            if n <= 0:
                best.append(np.zeros(FILTERS, np.float32))
                where.append(np.zeros(FILTERS, np.int64))
                continue
            found = sum(vectors[k : k + n] @ self.filters[w][k] for k in range(w))
            at = found.argmax(0)
            best.append(np.maximum(found[at, range(FILTERS)], 0))
            where.append(at)
        return np.concatenate(best), np.concatenate(where)

    def learn(self, text: np.ndarray, label: int, rate: float) -> None:
        best, where = self.responses(text)
        error = label - sigmoid(best @ self.out + self.bias[0])
        back = error * self.out * (best > 0)
        self.out += rate * error * best
        self.bias += rate * error
        for g, w in enumerate(WIDTHS):
            if len(text) < w:
                continue
            own = slice(g * FILTERS, (g + 1) * FILTERS)
            for k in range(w):
                slots = text[where[own] + k]
                vectors = self.embedding[slots].sum(1)
                np.add.at(self.embedding, slots.ravel(), np.repeat(rate * back[own, None] * self.filters[w][k].T, slots.shape[1], 0))
                self.filters[w][k] += rate * (back[own, None] * vectors).T

    def reader(self) -> Callable[[pa.Array], np.ndarray]:
        """Calibrated logits of whole texts; a response is a sum of table rows."""
        table = np.concatenate([self.embedding @ self.filters[w][k] for w in WIDTHS for k in range(w)], 1)
        out, bias, scale, shift = self.out.copy(), float(self.bias[0]), self.scale, self.shift  # all that is sent to the workers beside the table

        def read(texts: pa.Array) -> np.ndarray:
            logits = []
            for text in features(texts):
                best = []
                parts = table[text[:, 0]] + table[text[:, 1]] + table[text[:, 2]]
                column = 0
                for w in WIDTHS:
                    n = len(text) - w + 1
                    if n > 0:
                        found = parts[:n, column : column + FILTERS].copy()
                        for k in range(1, w):
                            found += parts[k : k + n, column + k * FILTERS : column + (k + 1) * FILTERS]
                        best.append(np.maximum(found.max(0), 0))
                    else:
                        best.append(np.zeros(FILTERS, np.float32))
                    column += w * FILTERS
                logits.append(np.concatenate(best) @ out + bias)
            return scale * np.array(logits, float) + shift

        return read


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of either kind each slot occurs; the slot past the last one counts all texts."""
    seen = np.zeros((2, SLOTS + 1), np.int64)
    for batch in batches:
        for text, label in zip(features(batch["text"]), batch["toxic"].to_pylist()):
            seen[label, np.append(np.unique(text), SLOTS)] += 1
    slots = np.flatnonzero(seen.any(0))
    yield record_batch(COUNTS, slots, *seen[:, slots])


def _learn(batches: Iterator[pa.RecordBatch], weights: np.ndarray, rate: float) -> Iterator[pa.RecordBatch]:
    """How the task's documents change the rows of the model's weights."""
    own = Model(np.zeros(SLOTS, np.float32), 0.5)
    own.weights[:] = weights
    for batch in batches:
        for text, label in zip(features(batch["text"]), batch["toxic"].to_pylist()):
            own.learn(text, label, rate)
    changes = own.weights - weights
    rows = np.flatnonzero(changes.any(1))
    yield record_batch(CHANGES, rows, *changes[rows].T)


def train(labelled: DataFrame) -> Model:
    """Fit on all of ``labelled``; what comes back from the tasks is as large as the model, however many they are."""
    counts = map_arrow(labelled.select("text", "toxic"), _count, COUNTS).groupBy("slot").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic")).toArrow()
    seen = np.zeros((2, SLOTS + 1))
    seen[:, counts["slot"].to_numpy()] = counts["other"].to_numpy(), counts["toxic"].to_numpy()
    totals, seen = seen[:, SLOTS], seen[:, :SLOTS] + 0.5
    prior = np.log(seen[1] / max(1, totals[1])) - np.log(seen[0] / max(1, totals[0]))
    prior *= 1 - 1 / np.sqrt(seen.sum(0))
    model = Model(prior.astype(np.float32), float(np.clip(totals[1] / totals.sum() if totals.any() else 0.5, 0.01, 0.99)))
    for k in range(ROUNDS if totals.any() else 0):
        changes = map_arrow(labelled.select("text", "toxic"), partial(_learn, weights=model.weights.copy(), rate=0.05 / (1 + k)), CHANGES)
        means = changes.groupBy("row").agg(*(F.avg(c).alias(c) for c in CHANGES.names[1:])).toArrow()
        model.weights[means["row"].to_numpy()] += np.column_stack([means[c].to_numpy() for c in CHANGES.names[1:]])
    return model


def _logits(batches: Iterator[pa.RecordBatch], read: Callable[[pa.Array], np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield record_batch(LOGITS, batch["lang"], batch["toxic"], np.clip(read(batch["text"]), -30, 30))


def cutoffs(checked: DataFrame) -> DataFrame:
    """For each ``lang``, the ``cutoff`` of ``score`` with the best F1, to three digits; near ``TOXIC`` among equals."""
    found = checked.select("lang", (F.floor(F.col("score") * 1000) / 1000).alias("cutoff"), F.lit(1).alias("n"), "toxic")
    usual = checked.select("lang", F.lit(TOXIC).alias("cutoff"), F.lit(0).alias("n"), F.lit(0).alias("toxic")).distinct()
    steps = found.unionByName(usual).groupBy("lang", "cutoff").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    own = Window.partitionBy("lang")
    above = own.orderBy(F.desc("cutoff"))
    f1 = 2 * F.sum("toxic").over(above) / F.greatest(F.lit(1), F.sum("toxic").over(own) + F.sum("n").over(above))
    return steps.withColumn("f1", f1).groupBy("lang").agg(F.max_by("cutoff", F.struct("f1", -F.abs(F.col("cutoff") - TOXIC))).alias("cutoff"))


def scored(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Every document's ``score``, and ``toxic`` by the cutoff of its language.

    ``labelled`` has ``text``, ``lang``, ``toxic`` and an ``order``, whose hash decides
    when a document is learned from and whether it is kept for calibration.
    """
    known = labelled.where(F.col("toxic").cast("int").isin(0, 1)).select(
        F.coalesce("text", F.lit("")).alias("text"), "lang", F.col("toxic").cast("int").alias("toxic"), F.xxhash64("order").alias("order"))
    known = saved(known.sortWithinPartitions("order"), "toxicity_labelled")
    held = F.pmod("order", F.lit(CALIBRATION)) == 0
    model = train(known.where(~held))
    checked = saved(map_arrow(known.where(held).select("text", "lang", "toxic"), partial(_logits, read=model.reader()), LOGITS), "toxicity_calibration")
    bins = checked.groupBy(F.round("logit", 2).alias("logit"), "toxic").count().orderBy("logit", "toxic").toArrow()
    if len(bins):
        model.scale, model.shift = map(float, calibrate(*(bins[c].to_numpy() for c in ("logit", "toxic", "count"))))
    read = model.reader()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield record_batch(SCORES, batch["doc_id"], batch["lang"], sigmoid(read(batch["text"])))

    rows = map_arrow(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "lang"), run, SCORES)
    logit = model.scale * F.col("logit") + model.shift
    limits = cutoffs(checked.select("lang", "toxic", (1 / (1 + F.exp(-logit))).alias("score"))).withColumnRenamed("lang", "_lang")
    found = rows.join(F.broadcast(limits), F.col("lang").eqNullSafe(F.col("_lang")), "left")
    return found.select("doc_id", "lang", "score", (F.col("score") >= F.coalesce("cutoff", F.lit(TOXIC))).alias("toxic"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; a fixed quarter of the ids is held out of training."""
    docs = documents(spark, folder).select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = spark.read.parquet(landing_file(folder, "labels")).where("toxic is not null and doc_id is not null").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    # Merged at any size: tasks learn from documents dealt by id, and labels are never sent whole to every executor.
    labelled = docs.where(~held_out).join(labels.hint("merge"), "doc_id").withColumnRenamed("doc_id", "order")
    return scored(docs, labelled).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "toxic")
