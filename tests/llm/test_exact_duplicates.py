"""Exact duplicates against grouping in plain Python, and the trie on its own."""

import hashlib
import random
import re

from haulage.llm import exact_duplicates
from haulage.llm.exact_duplicates import Trie


def test_trie_with_and_without_spilling():
    rng = random.Random(5)
    keys = [bytes(rng.choices(b"ab", k=rng.randrange(12))) for _ in range(600)] + [b"a" * 50 + bytes([k]) for k in range(40)]
    want = sorted(keys.count(k) for k in set(keys))
    for most in (10**9, 200, 20, 1):
        trie = Trie(lambda a, b: a + b, most)
        for key in keys:
            trie.insert(key, 1)
        assert sorted(trie.values()) == want


def test_owners(spark):
    texts = ["a b", "ab", " a\tb \n", "", None, " ", "abc", "x" * 5000, "x" * 5000, "x " * 5000, "é é", "éé", "abc", "a\x00b"]
    rows = [(i, t, "en", 1) for i, t in enumerate(texts)] + [(6, "abc", "en", 1), (None, "abc", "en", 1), (None, "only", "en", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, kept int")
    bare = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    got = exact_duplicates.with_owner(docs).collect()
    assert len(got) == len(rows)
    groups = {}
    for i, t, *_ in rows:
        groups.setdefault(bare(t), []).append((-len(t or ""), i is None, i or 0))
    by_sha = {hashlib.sha256(k.encode()).hexdigest(): v for k, v in groups.items()}
    for r in got:
        best = min(by_sha[r.text_sha256])
        assert r.group_size == len(by_sha[r.text_sha256])
        assert r.keep_id == (None if best[1] else best[2])
    assert sum(r.kept for r in got) == len(groups)
    kept = exact_duplicates.keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted(bare(r.text) for r in kept.collect()) == sorted(groups)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_duplicates.with_owner(docs).count() == 0 and exact_duplicates.keep_first(docs).count() == 0
