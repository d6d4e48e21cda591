"""Rule-based quality filter: a few word counts, and how much a text reads like trusted ones.

The second part compares two bags of hashed n-grams, one from trusted documents and one
from the whole corpus. A document's score is the mean log-likelihood ratio of its n-grams
under the two; texts made of n-grams that trusted documents hardly use score low. Both
parts are built-in expressions; no text leaves the JVM.
"""

from __future__ import annotations

import json
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Hash buckets for n-grams; their weights go to every task, 8 bytes each.
BUCKETS = 1 << 16
#: Trusted documents are taken from so many labelled rows at most, by hash of their id.
TRUSTED_ROWS = 20_000
#: Added to every bucket of both bags, so that rare n-grams say little either way.
PRIOR = 8.0
MIN_MEAN_RATIO = -0.15


def word_list(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def measured(docs: DataFrame) -> DataFrame:
    """Word counts of every row: its columns as struct ``row``, its ``words``, and

    n_words, word_chars (code points in words), n_symbols (of ``SYMBOLS``), n_dup_lines (lines
    with a word that equal an earlier line), n_repeat_words (words within a run of three words
    that the text has twice or more, the first one included), and base_failed: too few words,
    or too many of them repeated. A null or empty text counts zero everywhere and fails.

    Each step is a projection of its own, because a lambda works out again what it does not
    find as a column.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    steps = docs.select(F.struct("*").alias("row"), word_list(F.col("text")).alias("words"),
                        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    steps = steps.select(
        "row", "words", F.concat_ws("", "words").alias("joined"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.slice(F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))),
                1, F.greatest(F.size("words") - 2, F.lit(0))).alias("runs"))
    some_repeat = F.size(F.array_distinct("runs")) < F.size("runs")
    steps = steps.select("row", "words", "joined", "n_dup_lines", F.when(some_repeat, F.sort_array(
        F.transform("runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("runs"))
    steps = steps.select("row", "words", "joined", "n_dup_lines", F.sort_array(F.filter(F.transform(
        "runs", lambda r, k: F.when((r["h"] == F.get(F.col("runs"), k - 1)["h"]) | (r["h"] == F.get(F.col("runs"), k + 1)["h"]), r["i"])),
        lambda i: i.isNotNull())).alias("starts"))
    covered = F.transform("starts", lambda i, k: F.least(F.coalesce(F.get("starts", k + 1) - i, F.lit(3)), F.lit(3)))
    bare = F.col("joined")
    for symbol in SYMBOLS:
        bare = F.replace(bare, F.lit(symbol), F.lit(""))
    counts = steps.select(
        "row", "words", F.size("words").cast("long").alias("n_words"), F.length("joined").cast("long").alias("word_chars"),
        (F.length("joined") - F.length(bare)).cast("long").alias("n_symbols"), "n_dup_lines",
        F.coalesce(F.aggregate(covered, F.lit(0), lambda total, n: total + n), F.lit(0)).cast("long").alias("n_repeat_words"))
    return counts.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def _grams(w: Column, i: Column) -> tuple[Column, Column]:
    """Buckets of a word and of the word with its successor (the last word stands alone)."""
    bucket = lambda *words: F.pmod(F.xxhash64(*words), F.lit(BUCKETS)).cast("int")
    return bucket(w), bucket(w, F.get("words", i + 1))


def fit_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """Log-likelihood ratio of each n-gram bucket, trusted documents against all of ``docs``.

    ``trusted`` has the ``doc_id`` of known good documents, of which the first
    ``TRUSTED_ROWS`` by hash are used; the raw counts cover every document. Counts are
    summed within each task first, and only the bucket totals reach the driver. Raw counts are
    scaled to the size of the trusted ones before both are smoothed. Without trusted text
    every ratio is 0.
    """
    ids = trusted.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_ROWS)
    words = docs.select("doc_id", word_list(F.col("text")).alias("words")).join(
        F.broadcast(ids.withColumn("good", F.lit(1))), "doc_id", "left")
    grams = words.select("good", F.explode(F.flatten(F.transform("words", lambda w, i: F.array(*_grams(w, i))))).alias("bucket"))
    totals = grams.groupBy("bucket").agg(F.count("*"), F.count("good")).collect()
    raw, good = [0] * BUCKETS, [0] * BUCKETS
    for bucket, n, n_good in totals:
        raw[bucket], good[bucket] = n, n_good
    if not sum(good):
        return [0.0] * BUCKETS
    share = sum(good) / sum(raw)
    return [log((g + PRIOR) / (share * r + PRIOR)) for g, r in zip(good, raw)]


def judged(docs: DataFrame, ratios: list[float], least: float = MIN_MEAN_RATIO) -> DataFrame:
    """The columns of :func:`measured` without the words, with ``score`` and ``kept``.

    The score is the mean ratio over a text's n-grams (0 without words). A document is kept if
    the counts do not fail it and its score is at least ``least``.
    """
    weights = F.from_json(F.lit(json.dumps([round(r, 6) for r in ratios])), "array<double>")
    each = F.transform("words", lambda w, i: F.get(weights, _grams(w, i)[0]) + F.get(weights, _grams(w, i)[1]))
    counts = measured(docs)
    total = counts.select(*counts.columns, F.aggregate(each, F.lit(0.0), lambda a, b: a + b).alias("total"))
    score = F.when(F.col("n_words") > 0, F.col("total") / (2 * F.col("n_words"))).otherwise(0.0)
    columns = [c for c in counts.columns if c not in ("row", "words")]
    # One generated row a document: a caller's filter then reads the verdict instead of repeating the steps above.
    verdict = F.inline(F.array(F.struct(*columns, score.alias("score"), (~F.col("base_failed") & (score >= least)).alias("kept"))))
    return total.select("row", verdict)


def good_labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet").filter("quality = 1").select("doc_id")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and verdict of every document, with documents labelled good as the trusted ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    rows = judged(docs, fit_ratios(docs, good_labels(spark, folder)))
    return rows.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       "base_failed", "kept", "score")
