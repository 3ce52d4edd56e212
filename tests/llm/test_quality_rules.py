"""Text measures against a plain Python version, and verdicts on planted junk."""

import re
from collections import Counter

import numpy as np

from haulage.llm import quality_rules

BLANK = r"[^\x20\x09-\x0D]+"


def measures(text):
    text = text or ""
    words = re.findall(BLANK, text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(BLANK, line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_measures_and_verdicts(spark):
    # Invented texts.
    texts = [" ".join(f"w{(i * 7 + k * k) % 997}" for k in range(80)) + f"\nlast line {i}" for i in range(300)]
    odd = [None, "", " \t\n", "one two", "a b c a b c a b c\n\nx\nx\n x", "é😀 ü\x0bz\x0cq\r\n" * 5, "a a a a a", "# | " * 60,
           " ".join(f"{k} | #" for k in range(100)), "same line of words\n" * 40]
    rows = [(i, t, "en" if i % 3 else None, "web", i, i) for i, t in enumerate(texts + odd + texts[:2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words long, kept long")
    got = quality_rules.judged(quality_rules.saved(quality_rules.measured(docs), "test")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept").collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    for i, text, *_ in rows:
        assert tuple(by_id[i][1:6]) == measures(text), repr(text)
        n, *_, repeat = measures(text)
        assert by_id[i].base_failed == (n < 50 or 100 * repeat > 50 * n)
    assert all(by_id[i].kept for i in range(300))
    assert not any(by_id[300 + i].kept for i in range(len(odd)))
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns and kept.count() == 302


def test_much_junk_in_one_source(spark):
    # Invented texts: three in ten are full of symbols.
    words = [[f"w{(i * 7 + k * k) % 997}" for k in range(80)] for i in range(400)]
    rows = [(i, (" # " if i % 10 < 3 else " ").join(w), "en", "web") for i, w in enumerate(words)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in quality_rules.keep_good(docs).collect()} == {i for i in range(400) if i % 10 >= 3}


def test_cutoffs_follow_exact_quantiles(spark):
    rng = np.random.default_rng(1)
    rates = list(quality_rules.MARGINS)
    # Invented rates: two large groups, one of a single document.
    groups = {("en", "a"): 3_000, ("en", "b"): 900, ("de", "c"): 1}
    rows = [(lang, source, False, *map(float, rng.gamma(4, 1 + len(source + lang) + (source == "b"), 4))) for (lang, source), n in groups.items() for _ in range(n)]
    df = spark.createDataFrame(rows, "lang string, source string, base_failed boolean, " + ", ".join(f"{r} double" for r in rates))

    def limit(own, k):
        low, middle = np.quantile([r[3 + k] for r in own], [0.1, 0.5])
        return middle + max(quality_rules.MARGINS[rates[k]], quality_rules.SPREAD * (middle - low))

    for r in quality_rules.cutoffs(df).collect():
        own, language = [x for x in rows if x[:2] == (r.lang, r.source)], [x for x in rows if x[0] == r.lang]
        a, b = (len(x) / (len(x) + quality_rules.EVEN_GROUP) for x in (own, language))
        for k, rate in enumerate(rates):
            want = a * limit(own, k) + (1 - a) * (b * limit(language, k) + (1 - b) * limit(rows, k))
            assert abs(r[f"{rate}_cutoff"] / want - 1) < 0.1


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert quality_rules.keep_good(docs).count() == 0
