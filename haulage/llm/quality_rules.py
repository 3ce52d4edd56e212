"""Quality rules whose cutoffs follow the data: quantile sketches per language and source.

Each document gets plain text measures.  Their rates are summed up in mergeable
KLL sketches per (language, source); a document fails when a rate lies far
above what its own group shows.  The smaller a group, the more its language and
the whole collection count.  Everything is DataFrame functions.

Defined results for odd input: a missing or blank text has no words and fails
the base rule; a missing language or source counts as an empty one; repeated
rows are judged alike; other columns pass through untouched, whatever their
names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.llm.tables import documents, saved, sized_join

BLANKS = r"[\x20\x09-\x0D]+"
INK = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"

MIN_WORDS = 50
#: A rate fails when it is above ``median + SPREAD * (median - lower)`` of its group.
#: Junk has high rates: short of half a group, it leaves both quantiles among those of good documents.
LOWER_QUANTILE = 0.1
SPREAD = 8.0
#: How far above its group's median a rate may lie in any case, however uniform the group is.
MARGINS = {"symbol_rate": 0.05, "dup_line_rate": 0.5, "repeat_rate": 0.4, "word_length": 2.0}
#: A group of so many documents weighs as much as its language, and a language as much as all documents.
EVEN_GROUP = 200
SKETCH_SIZE = 400


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` as one struct column ``row``, beside its group and text measures.

    A three-word window found at least twice marks its words as repeated.  To
    find such windows, each becomes one number, its hash above and its position
    in the low bits; sorted, equal windows are neighbours.
    """
    text = F.coalesce("row.text", F.lit(""))
    step = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")).select(
        "row",
        F.coalesce("row.lang", F.lit("")).alias("lang"),
        F.coalesce("row.source", F.lit("")).alias("source"),
        F.array_remove(F.split(text, BLANKS), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(INK)).alias("lines"),
        (F.length(text) - F.regexp_count(text, F.lit(r"[\x20\x09-\x0D]"))).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
    )
    step = step.select(
        "row", "lang", "source", "word_chars", "n_symbols", "words",
        F.size("words").cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.ceil(F.log2(F.size("words") + F.lit(1))).cast("int").alias("bits"),
    )
    windows = F.when(F.col("n_words") > 3, F.sequence(F.lit(0), (F.col("n_words") - 3).cast("int"))).otherwise(F.array().cast("array<int>"))

    def numbered(i: Column) -> Column:
        window = F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2))
        return F.call_function("shiftleft", window, F.col("bits")).bitwiseOR(i.cast("long"))

    step = step.withColumn("windows", F.sort_array(F.transform(windows, numbered))).drop("words")
    step = step.withColumn("twins", F.filter(
        F.sequence(F.lit(0), F.greatest(F.size("windows") - 1, F.lit(0))),
        lambda i: F.call_function(
            "shiftrightunsigned", F.get("windows", i).bitwiseXOR(F.get("windows", i + 1)), F.col("bits")) == 0,
    ))
    position = lambda i: F.get("windows", i).bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bits")) - 1)
    repeats = F.array_sort(F.array_distinct(F.flatten(F.transform("twins", lambda i: F.array(position(i), position(i + 1))))))
    # Each repeated window adds the words that the one before it has not: three at most.
    covered = F.aggregate(
        repeats,
        F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("words")),
        lambda seen, p: F.struct(p.alias("last"), (seen["words"] + F.least(F.lit(3).cast("long"), p - seen["last"])).alias("words")),
        lambda seen: seen["words"],
    )
    step = step.select(
        "row", "lang", "source", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines",
        F.when(F.size("twins") > 0, covered).otherwise(F.lit(0).cast("long")).alias("n_repeat_words"),
    )
    words = F.greatest("n_words", F.lit(1))
    return step.select(
        "*",
        (F.col("n_symbols") / words).alias("symbol_rate"),
        (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias("dup_line_rate"),
        (F.col("n_repeat_words") / words).alias("repeat_rate"),
        (F.col("word_chars") / words).alias("word_length"),
        ((F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).alias("base_failed"),
    )


def cutoffs(rows: DataFrame) -> DataFrame:
    """Upper cutoff of each rate per (lang, source), from merged sketches.

    Documents are sketched once per group; the sketches of languages and of the
    whole collection are merged from those.
    """
    sketches = saved(rows.where(~F.col("base_failed")).groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(r, SKETCH_SIZE).alias(r) for r in MARGINS)), "rate-sketches")

    def limits(table: DataFrame, prefix: str) -> list[Column]:
        def limit(rate: str) -> Column:
            lower = F.kll_sketch_get_quantile_double(rate, F.lit(LOWER_QUANTILE))
            middle = F.kll_sketch_get_quantile_double(rate, F.lit(0.5))
            return middle + F.greatest(F.lit(MARGINS[rate]), SPREAD * (middle - lower))

        return [F.col("n").alias(f"{prefix}_n"), *(limit(r).alias(f"{prefix}_{r}") for r in MARGINS)]

    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(r, SKETCH_SIZE).alias(r) for r in MARGINS)]
    languages = sketches.groupBy("lang").agg(*merged)
    everything = languages.agg(*merged).where("n > 0").select(F.lit(True).alias("any"), *limits(languages, "all"))
    own = sketches.select("lang", "source", *limits(sketches, "own"))
    groups = own.join(languages.select("lang", *limits(languages, "lang")), "lang", "left")
    groups = groups.withColumn("any", F.lit(True)).join(everything, "any", "left")

    def blended(prefix: str, rate: str, wider: Column) -> Column:
        weight = F.col(f"{prefix}_n") / (F.col(f"{prefix}_n") + EVEN_GROUP)
        return weight * F.col(f"{prefix}_{rate}") + (1 - weight) * wider

    return groups.select("lang", "source", *(
        blended("own", r, blended("lang", r, F.col(f"all_{r}"))).alias(f"{r}_cutoff") for r in MARGINS))


def judged(rows: DataFrame) -> DataFrame:
    """Add ``kept`` to stored rows of ``measured``."""
    joined = sized_join(rows, saved(cutoffs(rows), "rate-cutoffs"), ["lang", "source"], "left")
    over = [F.coalesce(F.col(r) > F.col(f"{r}_cutoff"), F.lit(False)) for r in MARGINS]
    failed = F.col("base_failed")
    for check in over:
        failed = failed | check
    return joined.withColumn("kept", ~failed)


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns."""
    return judged(saved(measured(docs), "measured-documents")).where("kept").select("row.*")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures and verdict of every document."""
    rows = measured(documents(spark, folder))
    rows = saved(rows.withColumn("row", F.struct("row.doc_id")), "document-measures")
    return judged(rows).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
