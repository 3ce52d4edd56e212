"""Shards fit their limit, cover the hash range once and are no deeper than needed."""

from collections import defaultdict

from haulage.llm import hash_shards


def test_shards(spark):
    rows = [(i, "x" * (i % 50), 1) for i in range(800)] + [(7, "same row", 1)] * 300 + [(1000, "y" * 5000, 1), (1001, None, 1), (None, "z", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hash int")
    got = hash_shards.shards(docs, 600).collect()
    assert sorted((r.doc_id or 0, r.n_bytes) for r in got) == sorted((i or 0, len(t or "")) for i, t, _ in rows)
    sizes, prefixes = defaultdict(list), set()
    for r in got:
        assert len(r.prefix) == r.depth
        sizes[r.prefix, r.overflow].append((r.n_bytes, r.shard_bytes))
        prefixes.add(r.prefix)
    for shard in sizes.values():
        total = sum(n for n, _ in shard)
        assert {t for _, t in shard} == {total}
        assert total <= 600 or len(shard) == 1
    for a in prefixes:
        assert not any(a != b and b.startswith(a) for b in prefixes)
    whole = defaultdict(int)
    for (prefix, _), shard in sizes.items():
        for k in range(len(prefix)):
            whole[prefix[:k]] += sum(n for n, _ in shard)
    assert all(n > 600 for n in whole.values())


def test_one_shard_and_none(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    assert {(r.prefix, r.shard_bytes) for r in hash_shards.shards(docs).collect()} == {("", 2)}
    assert hash_shards.shards(docs.limit(0)).count() == 0
