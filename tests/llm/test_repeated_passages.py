"""Removed bytes against looking up every string of 200 bytes."""

import random
from collections import Counter

import pytest

from haulage.llm import repeated_passages


def expected(texts):
    texts = [(t or "").encode() for t in texts]
    often = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - 199):
            if often[t[i : i + 200]] > 1:
                gone[i : i + 200] = b"\x01" * 200
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((len(t), sum(gone), len([r for r in bytes(gone).split(b"\x00") if r]), kept))
    return out


def texts(rng):
    """Invented texts that share passages of all lengths around 200 bytes, alone, overlapping and in runs."""
    letters = "abcdefghij é\n\x00"
    make = lambda n: "".join(rng.choices(letters, k=n))
    common = make(900)
    out = [None, "", "short", "x" * 199, "x" * 200, "x" * 450, "ab" * 300, make(600) * 2, "\x00" * 230]
    for k in range(60):
        at, n = rng.randrange(600), rng.randrange(150, 300)
        out.append(make(rng.randrange(300)) + common[at : at + n] + make(rng.randrange(300)))
    out += [common[100:500], common[100:500], common[:350] + common[340:], "y" + common[5:320], "z" + common[5:320]]
    return out


@pytest.mark.parametrize("memory_rows", [100_000, 40, 7])
def test_removed_bytes(spark, monkeypatch, memory_rows):
    monkeypatch.setattr(repeated_passages, "MEMORY_ROWS", memory_rows)
    found = texts(random.Random(8))
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(found)], "doc_id long, text string, key long").repartition(4)
    got = {r.doc_id: tuple(r)[1:] for r in repeated_passages.without_repeats(docs).collect()}
    for i, want in enumerate(expected(found)):
        assert (*got[i][:3], bytes(got[i][3])) == want, i


def test_rows_without_ids_and_repeated_rows(spark):
    text = "".join(random.Random(1).choices("abcdef", k=500))
    docs = spark.createDataFrame([(None, text), (None, "other"), (4, "q" + text[:240]), (5, None), (5, None)], "doc_id long, text string")
    assert sorted((r.n_bytes, r.n_removed) for r in repeated_passages.without_repeats(docs).collect()) == [(0, 0), (0, 0), (5, 0), (241, 240), (500, 240)]
    assert repeated_passages.without_repeats(docs.limit(0)).count() == 0


def test_documents_keep_their_columns(spark):
    text = "".join(random.Random(1).choices("abcdef", k=500))
    docs = spark.createDataFrame([(1, "é" + text, 501, "a"), (2, text[:240] + " end", 244, "b"), (3, None, None, None)], "doc_id long, text string, n_chars long, spans string")
    got = sorted(tuple(r) for r in repeated_passages.remove_repeats(docs).collect())
    assert got == [(1, "é" + text[240:], 261, "a"), (2, " end", 4, "b"), (3, "", 0, None)]
