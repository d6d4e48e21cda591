"""Frequent phrases whose words belong together, by fingerprints of all n-grams.

The texts are read once for each phrase length. A pass fingerprints every n-gram with
prefix polynomials and sends each task's distinct fingerprints with their counts and a
pointer to a text that holds the phrase. An n-gram can only be frequent if both shorter
ones inside it are, so the frequent fingerprints of one length, as a bit table, tell the
next pass what to leave out. At the end the pointers of the frequent fingerprints are
followed to the phrases themselves. A sum of checks over all occurrences shows whether
they agree with the text found there; fingerprints that different phrases share are
counted anew by their texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopseg.llm.byte_words import byte_table, find_words, range_hashes, text_slices, word_hashes
from shopseg.llm.storage import stored

LONGEST = 5
LEAST_COUNT = 100
PHRASES_PER_LANGUAGE = 2000
#: Products of counts pass 64 bits; decimals hold 38 digits.
SCORE = "CAST(1000 * a AS DECIMAL(19, 0)) * CAST(n AS DECIMAL(19, 0)) DIV (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(19, 0)))"
#: Bits of a table of fingerprints, for each of them and in all; chance hits in a full table only cost work in the next pass.
BITS_EACH, MOST_BITS = 32, 1 << 30
SEGMENT_BITS = 1 << 20
#: Checks are short, so that their sums fit 64 bits.
CHECK_BITS = 20
BREAKS = byte_table(".,;:!?\n\v\f\r")
WORD = ~(BREAKS | byte_table(" \t"))


class Grams:
    """The n-grams of a slice of texts: word positions, their pieces, languages and texts' numbers."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: np.ndarray, texts: np.ndarray, width: int):
        self.data, self.shift = data, np.uint64(64 - width)
        self.starts, self.ends = find_words(data, offsets, WORD)
        row = np.searchsorted(offsets, self.starts, "right") - 1
        self.piece = row + np.searchsorted(np.flatnonzero(BREAKS[data]), self.starts)
        self.language, self.text = languages[row], texts[row]
        self.words = word_hashes(data, self.starts, self.ends) if len(self.starts) else np.zeros(0, np.uint64)

    def places(self, n: int) -> np.ndarray:
        """First words of all n-grams within a piece; the phrase of no words stands before each word."""
        last = len(self.starts) - n + 1
        if not n:
            return np.arange(len(self.starts))
        return np.flatnonzero(self.piece[:last] == self.piece[n - 1:]) if last > 0 else np.zeros(0, np.int64)

    def fingerprints(self, places: np.ndarray, n: int) -> np.ndarray:
        """One number for each phrase and language."""
        found = range_hashes(self.words, places, places + n) if len(places) else np.zeros(0, np.uint64)
        return (found ^ (self.language[places] * np.uint64(0x9FB21C651E98DF25))) >> self.shift

    def checks(self, places: np.ndarray, n: int) -> np.ndarray:
        """Short second hashes of the phrases, from their languages and their words' hashes, lengths and first letters."""
        found = self.language[places] >> np.uint64(7)
        for at in (places + k for k in range(n)):
            word = self.words[at] + (self.ends[at] - self.starts[at]).astype(np.uint64) * np.uint64(0xA24BAED4963EE407) + self.data[self.starts[at]]
            found = (found ^ word) * np.uint64(0xC2B2AE3D27D4EB4F)
            found ^= found >> np.uint64(29)
        return (found >> np.uint64(64 - CHECK_BITS)).astype(np.int64)

    def likely(self, n: int, frequent: np.ndarray) -> np.ndarray:
        """Places of n-grams whose two shorter ones stand in the table."""
        places = self.places(n)
        if n < 3:
            return places
        first = self.places(n - 1)
        known = np.zeros(len(self.starts) + 1, dtype=bool)
        known[first] = _in_table(frequent, self.fingerprints(first, n - 1))
        return places[known[places] & known[places + 1]]

    def phrase(self, at: int, n: int) -> bytes:
        return b" ".join([self.data[a:b].tobytes() for a, b in zip(self.starts[at:at + n].tolist(), self.ends[at:at + n].tolist())])


def _in_table(table: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    bit = numbers & np.uint64(len(table) * 8 - 1)
    return (table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _bit_table(numbers: DataFrame) -> np.ndarray:
    """A table of bits with those of a stored column ``number`` set; it has a power of two of them."""
    bits = min(MOST_BITS, max(SEGMENT_BITS, 1 << (BITS_EACH * numbers.count()).bit_length()))

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        marked = np.zeros(SEGMENT_BITS, dtype=bool)
        marked[rows["bit"]] = True
        return pd.DataFrame({"segment": [rows["segment"][0]], "bits": [np.packbits(marked, bitorder="little").tobytes()]})

    bit = F.col("number").bitwiseAND(F.lit(bits - 1))
    rows = numbers.select((bit % SEGMENT_BITS).cast("int").alias("bit"), F.floor(bit / SEGMENT_BITS).cast("int").alias("segment")).distinct()
    table = np.zeros(bits // 8, dtype=np.uint8)
    for row in rows.groupBy("segment").applyInPandas(fill, "segment int, bits binary").toLocalIterator():
        at = row.segment * SEGMENT_BITS // 8
        table[at:at + SEGMENT_BITS // 8] = np.frombuffer(row.bits, np.uint8)
    return table


def _grams(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[Grams, dict[int, str]]]:
    """Slices of texts, and the names of their languages' numbers."""
    for batch in batches:
        codes, texts = (np.asarray(batch[c]).view(np.uint64) for c in ("code", "text_code"))
        numbers, first = np.unique(codes, return_index=True)
        names = dict(zip(numbers.tolist(), batch["lang"].take(pa.array(first)).to_pylist()))
        for at, to, data, offsets in text_slices(batch["text"]):
            yield Grams(data, offsets, codes[at:to], texts[at:to], width), names


def _counted(texts: DataFrame, lengths: tuple[int, ...], frequent: np.ndarray | None, width: int) -> DataFrame:
    """Fingerprints of all likely n-grams of the given lengths: print, n, checks (their sum) and text_code (a text with it)."""

    def count(batches):
        for grams, _ in _grams(batches, width):
            for n in lengths:
                places = grams.likely(n, frequent)
                prints = grams.fingerprints(places, n)
                order = np.argsort(prints)
                prints, places = prints[order], places[order]
                first = np.flatnonzero(np.diff(prints, prepend=~prints[:1]) != 0)
                sums = np.add.reduceat(grams.checks(places, n), first) if len(first) else first
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in (
                    prints[first].view(np.int64), np.diff(np.append(first, len(prints))), sums, grams.text[places[first]].view(np.int64))],
                    ["print", "n", "checks", "text_code"])

    return texts.mapInArrow(count, "print long, n long, checks long, text_code long").groupBy("print").agg(
        F.sum("n").alias("n"), F.sum("checks").alias("checks"), F.min("text_code").alias("text_code"))


def _followed(texts: DataFrame, frequent: DataFrame, longest: int, width: int) -> DataFrame:
    """The phrases at the pointers of frequent fingerprints: print, lang, phrase and check."""
    pointers = _bit_table(frequent.select(F.col("print").bitwiseXOR(F.col("text_code")).alias("number")))

    def follow(batches):
        for grams, names in _grams(batches, width):
            rows = []
            for n in range(longest + 1):
                places = grams.places(n)
                prints = grams.fingerprints(places, n)
                known = _in_table(pointers, prints ^ grams.text[places])
                prints, first = np.unique(prints[known], return_index=True)
                places = places[known][first]
                rows += [(p, names[code], grams.phrase(at, n), check) for p, code, at, check in zip(
                    prints.view(np.int64).tolist(), grams.language[places].tolist(), places.tolist(), grams.checks(places, n).tolist())]
            yield _batch(rows, print=pa.int64(), lang=pa.string(), phrase=pa.binary(), check=pa.int64())

    found = texts.mapInArrow(follow, "print long, lang string, phrase binary, check long")
    return found.groupBy("print").agg(F.min(F.struct("lang", "phrase", "check")).alias("found")).select("print", "found.*")


def _batch(rows: list[tuple], **kinds: pa.DataType) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, type=kind) for c, kind in zip(columns, kinds.values())], list(kinds))


def _counted_by_text(texts: DataFrame, prints: DataFrame, longest: int, width: int) -> DataFrame:
    """Counts of the phrases behind a few fingerprints that several phrases share."""
    shared = _bit_table(prints.select(F.col("print").alias("number")))

    def count(batches):
        for grams, names in _grams(batches, width):
            found = Counter()
            for n in range(longest + 1):
                places = grams.places(n)
                places = places[_in_table(shared, grams.fingerprints(places, n))]
                found.update((p, names[code], grams.phrase(at, n)) for p, code, at in zip(
                    grams.fingerprints(places, n).view(np.int64).tolist(), grams.language[places].tolist(), places.tolist()))
            yield _batch([(*key, n) for key, n in found.items()], print=pa.int64(), lang=pa.string(), phrase=pa.binary(), n=pa.int64())

    counts = texts.mapInArrow(count, "print long, lang string, phrase binary, n long").join(prints, "print", "left_semi")
    return counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def phrase_counts(texts: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST, width: int = 64) -> DataFrame:
    """All phrases of up to ``longest`` words that occur at least ``least`` times in their language.

    Needs ``lang`` and ``text``. Returns lang, phrase and n; the empty phrase counts the language's
    words. Phrases stay within pieces between the signs ``.,;:!?`` and line ends; their words
    stand between blanks and tabs, A-Z lower-cased. A null language counts as ``und``, a null text as
    empty. ``width`` is the fingerprints' number of bits; the counts are the same for any.
    """
    lang = F.coalesce("lang", F.lit("und"))
    texts = texts.select(lang.alias("lang"), F.xxhash64(lang).alias("code"), "text", F.xxhash64("text").alias("text_code"))
    tables, frequent = [], None
    for lengths in [(0, 1, 2), *((n,) for n in range(3, longest + 1))]:
        tables.append(stored(_counted(texts, lengths, frequent, width).filter(F.col("n") >= least), "frequent-prints"))
        frequent = _bit_table(tables[-1].select(F.col("print").alias("number")))
    counts = reduce(DataFrame.unionAll, tables).groupBy("print").agg(
        F.sum("n").alias("n"), F.sum("checks").alias("checks"), F.min("text_code").alias("text_code"))
    named = stored(counts.join(_followed(texts, counts, longest, width), "print"), "frequent-phrases")
    shared = named.filter("checks <> n * check").select("print")
    if not shared.isEmpty():
        recounted = _counted_by_text(texts, shared, longest, width).filter(F.col("n") >= least)
        named = named.filter("checks = n * check").select("lang", "phrase", "n").unionAll(recounted)
    return named.select("lang", F.col("phrase").cast("string").alias("phrase"), "n")


def _joined(words: Column, start, length) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(texts: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST) -> DataFrame:
    """Phrases of two words or more with what their weakest cut says about how far the words attract each other.

    Returns lang, phrase, a (occurrences), l and r (those of the parts before and behind the cut), n (words of
    the language) and score = floor(1000 * a * n / (l * r)), the least over all cuts; of equal cuts the first
    counts. A phrase inside a longer one that occurs as often is left out: it has no life of its own.
    """
    counts = stored(phrase_counts(texts, least, longest), "phrase-counts")
    phrases = counts.filter("phrase <> ''").withColumn("words", F.split("phrase", " "))
    size = F.size("words")
    long_ones = phrases.filter(size > 1)
    inner = long_ones.filter(size > 2).select("lang", F.col("n").alias("a"), F.explode(F.array(
        _joined(F.col("words"), 1, size - 1), _joined(F.col("words"), 2, size - 1))).alias("phrase"))
    kept = long_ones.withColumnRenamed("n", "a").join(inner, ["lang", "phrase", "a"], "left_anti")
    cuts = (kept.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
            .select("lang", "phrase", "a", "k", _joined(F.col("words"), 1, F.col("k")).alias("left"),
                    _joined(F.col("words"), F.col("k") + 1, size - F.col("k")).alias("right")))
    part = lambda name, count: phrases.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    totals = counts.filter("phrase = ''").select("lang", "n")
    scored = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(F.broadcast(totals), "lang")
    return (scored.withColumn("score", F.expr(SCORE)).groupBy("lang", "phrase", "a")
            .agg(F.min(F.struct("score", "k", "l", "r", "n")).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.n", "cut.score"))


def strongest(phrases: DataFrame, most: int = PHRASES_PER_LANGUAGE) -> DataFrame:
    """The first phrases of each language by score, then a, then phrase, with their ``rank`` from 1."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # Each share of a language names its first phrases, so that the last ranking sees a bounded number.
    shares = phrases.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    first = shares.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).filter(F.col("rank") <= most)
    return first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= most).drop("share")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    found = strongest(collocations(spark.read.parquet(f"{folder}/documents.parquet")))
    return found.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
