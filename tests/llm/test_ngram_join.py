"""Links and components against comparing every pair of texts."""

import random
import re

import numpy as np
import pytest

from haulage.llm import components, ngram_join


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def smallest_linked(rows):
    sets = [shingles(t) for _, t in rows]
    label = list(range(len(rows)))
    for i, x in enumerate(sets):
        for j in range(i):
            if x and sets[j] and 100 * len(x & sets[j]) >= 80 * len(x | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if v == high else v for v in label]
    ids = {v: min(i for (i, _), u in zip(rows, label) if u == v) for v in set(label)}
    return sorted((i, len(s), ids[v]) for (i, _), s, v in zip(rows, sets, label))


def texts(rng):
    """Invented texts in groups of near copies, some a chain in which only neighbours are similar."""
    words = [f"w{k}" for k in range(400)]
    out = [None, "", " \n", "one", "One", "ÜBER über", "über ÜBER", "a b c d", "a b c d e", "A\x0bB c\td e", "a b c d e f"]
    passage = rng.choices(words, k=60)
    for _ in range(12):
        base = rng.choices(words, k=rng.randrange(20, 150))
        for _ in range(rng.randrange(1, 9)):
            copy = list(base)
            for _ in range(rng.randrange(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            out.append(" ".join(copy))
        out.append(" ".join(passage + base[:10]))
        base = rng.choices(words, k=100)
        for k in range(5):
            out.append(" ".join(base[k * 5 :] + [f"new{k}{i}" for i in range(k * 5)]))
    return out


@pytest.mark.parametrize("rounds", [0, 1])
def test_components(spark, monkeypatch, rounds):
    monkeypatch.setattr(ngram_join, "LEADER_ROUNDS", rounds)
    found = texts(random.Random(11))
    ids = random.Random(2).sample(range(1000), len(found))
    rows = [*zip(ids, found), (ids[-1], found[-1])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n long").repartition(3)
    got = sorted(tuple(r) for r in ngram_join.near_duplicates(docs).collect())
    assert got == smallest_linked(rows)
    if rounds:
        kept = ngram_join.keep_one(docs)
        assert kept.columns == docs.columns
        assert {r.doc_id for r in kept.collect()} == {i for i, n, c in got if i == c}


def test_parity_never_differs_more_than_the_sets():
    rng = np.random.default_rng(5)
    for n in (0, 1, 60, 127, 128, 1500):
        base = rng.integers(0, 2**63, n, dtype=np.uint64)
        for cut in (0, n // 9, n):
            other = np.concatenate([base[cut:], rng.integers(0, 2**63, n // 3, dtype=np.uint64)])
            bits = [ngram_join.parity_bits(s) for s in (base, other)]
            x, y = (ngram_join.folded(b, min(map(len, bits))) for b in bits)
            differ = int(np.bitwise_count(x ^ y).sum())
            assert differ <= len(np.setxor1d(base, other))
            assert differ > 0 or n < 3


def test_one_is_kept_when_ids_are_missing_or_repeated(spark):
    # Invented texts: five groups of near copies.
    group = [" ".join(f"{name}{k}" for k in range(60)) for name in "abcde"]
    rows = [
        (1, group[0]), (None, group[0] + " more"), (None, group[0]),
        (None, group[1]), (None, group[1]), (None, group[1] + " more"),
        (2, group[2]), (3, group[2] + " more"), (3, group[3]),
        (4, group[4]), (4, group[4]), (None, ""), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [(r.doc_id, (r.text or "")[:1]) for r in ngram_join.keep_one(docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, "a"), (None, "b"), (2, "c"), (3, "d"), (4, "e"), (None, ""), (None, "")], key=str)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_join.near_duplicates(docs).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([((i * 7) % 101, (i * 7 + 7) % 101) for i in range(90)] + [(500, 501), (3, 3)], "a long, b long")
    got = {r.node: r.component for r in components.connected_components(links).collect()}
    chain = {(i * 7) % 101 for i in range(91)}
    assert got == {**{n: min(chain) for n in chain}, 500: 500, 501: 500}
