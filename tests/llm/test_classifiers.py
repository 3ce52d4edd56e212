"""Held-out accuracy of both classifiers on invented texts, and odd input."""

import random

import pytest

from haulage.llm import co_training, toxicity

COMMON = ["river", "stone", "walk", "green", "morning", "letter", "window", "paper", "quiet", "garden"]
# Stand-ins for insults, made up for this test.
INSULTS = ["blorgface", "zungwit", "krampoid"]


def rows(n, seed):
    """Invented documents: (doc_id, text, lang, source, toxic, quality)."""
    rng = random.Random(seed)
    out = []
    for i in range(n):
        toxic, quality = int(rng.random() < 0.4), int(rng.random() < 0.6)
        words = [rng.choice(COMMON) + rng.choice(["", "s", "ly"]) for _ in range(rng.randrange(20, 60))]
        if toxic:
            for _ in range(3):
                words[rng.randrange(len(words))] = rng.choice(INSULTS)
        text = " ".join(words) if quality else " | ".join(w.upper() + "!!" for w in words)
        out.append((i, text, rng.choice(["en", "de", None]), rng.choice(["good.example", "mixed.example"]) if quality else "mixed.example", toxic, quality))
    return out


SCHEMA = "doc_id long, text string, lang string, source string, toxic int, quality int"
ODD = [(9000, None, None, None, None, None), (9001, "", "en", "", None, None), (None, "x " * 5000, "xx", "s", None, None)]


def test_toxicity(spark):
    seen, new = (spark.createDataFrame(r, SCHEMA) for r in (rows(400, 1), rows(200, 2) + ODD))
    got = {r.doc_id: r for r in toxicity.scored(new, seen.withColumnRenamed("doc_id", "order")).collect()}
    assert len(got) == 203 and all(0 <= r.score <= 1 for r in got.values())
    wrong = sum((got[i].score >= 0.3) != toxic for i, _, _, _, toxic, _ in rows(200, 2))
    assert wrong <= 6
    assert got[9001].score < 0.3


def test_toxicity_learns_from_every_labelled_text(spark):
    """One insult is only in the last of many toxic texts, another only in very long ones; all are made up for this test."""
    rng = random.Random(6)
    plain = lambda words=12: " ".join(rng.choices(COMMON, k=words))
    toxic = [f"{plain()} zungwit" for _ in range(2600)] + [f"{plain()} krampoid {plain()}" for _ in range(100)] + [f"{plain(12_000)} blorgface" for _ in range(25)]
    texts = [(t, 1) for t in toxic] + [(plain(25), 0) for _ in range(2700)] + [(plain(12_000), 0) for _ in range(25)]
    seen = spark.createDataFrame([(i, t, "en", label) for i, (t, label) in enumerate(texts)], "order long, text string, lang string, toxic int")
    new = spark.createDataFrame([(0, plain(), "en"), (1, f"{plain()} krampoid", "en"), (2, f"{plain()} blorgface", "en")], "doc_id long, text string, lang string")
    scores = {r.doc_id: r.score for r in toxicity.scored(new, seen).collect()}
    assert scores[0] < 0.3 <= min(scores[1], scores[2]), scores


def test_toxicity_deals_documents_by_id(spark, scratch, monkeypatch):
    """Labels that would fit on every executor are merged with the texts too, so tasks learn from the same documents at any size."""
    docs = spark.createDataFrame(rows(40, 5), SCHEMA)
    docs.select("doc_id", "text", "lang").write.parquet(f"{scratch}/documents.parquet")
    docs.select("doc_id", "toxic").write.parquet(f"{scratch}/labels.parquet")
    usual, plans = spark.conf.get("spark.sql.autoBroadcastJoinThreshold"), []
    scored = lambda docs, labelled: plans.append(labelled._jdf.queryExecution().executedPlan().toString()) or docs.selectExpr("doc_id", "0D as score", "false as toxic")
    monkeypatch.setattr(toxicity, "scored", scored)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10MB")
    try:
        assert toxicity.toxicity_scores(spark, scratch).count() == 40
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert "SortMergeJoin" in plans[0] and "Broadcast" not in plans[0]


def test_co_training(spark):
    seen, more, new = (spark.createDataFrame(r, SCHEMA) for r in (rows(100, 1), rows(400, 3), rows(200, 2) + ODD))
    got = {r.doc_id: r for r in co_training.scored(new, seen.withColumnRenamed("doc_id", "order"), more.withColumnRenamed("doc_id", "order")).collect()}
    assert len(got) == 203 and all(0 <= r.score <= 1 for r in got.values())
    assert sum(got[i].kept != quality for i, *_, quality in rows(200, 2)) <= 6


@pytest.mark.parametrize("labels", [0, 1, 5])
def test_few_labels(spark, labels):
    docs = spark.createDataFrame(rows(20, 5), SCHEMA)
    few = docs.withColumnRenamed("doc_id", "order").where(f"order < {labels}")
    assert toxicity.scored(docs, few).count() == 20
    assert co_training.scored(docs, few, few.limit(0)).count() == 20
