"""Removing passages that repeat across documents, by runs of consecutive sentences."""

from __future__ import annotations

import re
from array import array
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopseg.llm.storage import stored

#: A run has so many sentences and so many words at least; shorter lines that texts share are left alone.
SPAN_SENTENCES = 3
SPAN_WORDS = 25
#: Longer sentences are cut behind words chosen by their hash, so that copies are cut alike in any context.
LONG_SENTENCE_WORDS = 12
CUT_ONE_IN = 6
#: Where no word is chosen for longer than this, the least hash of three words within each window is.
UNCUT_WORDS, WINDOW = 24, 12
SENTENCE_END = re.compile(r"\s*\n\s*|(?<=[.!?])\s+")
GAP = re.compile(r"\s+")
#: Characters of scripts without spaces between words (Thai to Tibetan, Burmese, Khmer, Japanese, Chinese); so many count as a word.
DENSE = "\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3001-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff01-\uffef\U00020000-\U0003ffff"
WORD_CHARACTERS = 2
DENSE_CHARACTER = re.compile(f"[{DENSE}]")
DENSE_SENTENCE_END = re.compile(SENTENCE_END.pattern + r"|(?<=[。！？｡។။།])\s*")
DENSE_UNIT = re.compile(rf"([{DENSE}]|[^\s{DENSE}]+)\s*")


def _least_in_windows(codes: list[int]) -> list[int]:
    """Positions of the last least hash of three neighbours in each window; they depend on nothing farther away."""
    if len(codes) < WINDOW + 2:
        return []
    c = np.array(codes, "uint64")
    mixed = (c[2:] * np.uint64(0x9E3779B97F4A7C15) + c[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + c[:-2] * np.uint64(0x165667B19E3779F9))[::-1]
    least = np.lib.stride_tricks.sliding_window_view(mixed, WINDOW).argmin(axis=1) + np.arange(len(mixed) - WINDOW + 1)
    return (len(codes) - 1 - np.unique(least)[::-1]).tolist()


def _cuts(sentence: str, dense: bool) -> list[int]:
    """Where a long sentence is cut, in order."""
    if dense:
        units = [(crc32(m[1].encode()), m.end()) for m in DENSE_UNIT.finditer(sentence)]
        one_in, uncut = CUT_ONE_IN * WORD_CHARACTERS, UNCUT_WORDS * WORD_CHARACTERS
    else:
        units, word, one_in, uncut = [], 0, CUT_ONE_IN, UNCUT_WORDS
        for gap in GAP.finditer(sentence):
            units.append((crc32(sentence[word:gap.start()].encode()), gap.end()))
            word = gap.end()
    cuts, last = [], 0
    for i, (code, end) in enumerate(units):
        if code % one_in == 0:
            if i - last > uncut:
                cuts += [units[last + k][1] for k in _least_in_windows([c for c, _ in units[last:i]])]
            cuts.append(end)
            last = i + 1
    if len(units) - last > uncut:
        cuts += [units[last + k][1] for k in _least_in_windows([c for c, _ in units[last:]])]
    return [cut for cut in cuts if cut < len(sentence)]


def _size(sentence: str) -> float:
    """Words of a sentence; characters of scripts without spaces count as parts of one."""
    characters = len(DENSE_CHARACTER.findall(sentence))
    return len(DENSE_UNIT.findall(sentence)) - characters + characters / WORD_CHARACTERS


def sentence_ends(text: str) -> list[int]:
    """Where each sentence ends, the white space after it included; the last end is the text's."""
    ends, start, any_dense = [], 0, not text.isascii() and DENSE_CHARACTER.search(text) is not None
    for end in [*[m.end() for m in (DENSE_SENTENCE_END if any_dense else SENTENCE_END).finditer(text)], len(text)]:
        if end == start:
            continue
        sentence = text[start:end]
        dense = any_dense and DENSE_CHARACTER.search(sentence) is not None
        if (_size(sentence) if dense else sentence.count(" ")) >= LONG_SENTENCE_WORDS:
            ends += [start + cut for cut in _cuts(sentence, dense)]
        ends.append(end)
        start = end
    return ends


def sentence_runs(text: Column) -> Column:
    """The shortest run from each sentence on that is long enough.

    Structs of at, n (sentences), span (a hash) and again (whether the text has it before).
    """

    def runs(text: str | None) -> tuple[np.ndarray, ...]:
        from xxhash import xxh3_64_intdigest

        ends = sentence_ends(text or "")
        sentences = [text[a:b].split() for a, b in zip([0, *ends], ends)]
        joined = [" ".join(words) for words in sentences]
        dense = not (text or "").isascii() and DENSE_CHARACTER.search(text) is not None
        sizes, seen, end, words = [_size(s) for s in joined] if dense else [len(w) for w in sentences], set(), 0, 0
        counts, spans, again = array("i"), array("q"), array("b")
        for at, size in enumerate(sizes):
            while end < len(sizes) and (end - at < SPAN_SENTENCES or words < SPAN_WORDS):
                words += sizes[end]
                end += 1
            if end - at < SPAN_SENTENCES or words < SPAN_WORDS:
                break
            span = xxh3_64_intdigest("\n".join(joined[at:end])) - (1 << 63)
            counts.append(end - at)
            spans.append(span)
            again.append(span in seen)
            seen.add(span)
            words -= size
        return (np.arange(len(spans), dtype="int32"), np.array(counts, "int32"), np.array(spans, "int64"),
                np.array(again, "bool"))

    # Plain arrays of numbers keep a batch of texts small in the Python worker; Spark zips them to structs.
    columns = ["at", "n", "span", "again"]
    found = F.pandas_udf(lambda texts: pd.DataFrame([runs(t) for t in texts], columns=columns),
                         "at array<int>, n array<int>, span array<long>, again array<boolean>")(text)
    return F.arrays_zip(*[found[c] for c in columns]).cast("array<struct<at: int, n: int, span: long, again: boolean>>")


def _without(text: Column, sentences: Column) -> Column:
    """The text without the sentences at the given positions."""

    def cut(texts: pd.Series, positions: pd.Series) -> pd.Series:
        def one(text, drop):
            if drop is None or text is None:
                return text
            ends, drop = sentence_ends(text), set(drop)
            return "".join(text[a:b] for i, (a, b) in enumerate(zip([0, *ends], ends)) if i not in drop)

        return pd.Series([one(t, d) for t, d in zip(texts, positions)], dtype=object)

    return F.pandas_udf(cut, "string")(text, sentences)


def repeated_sentences(docs: DataFrame) -> DataFrame:
    """Positions of sentences within a run that occurred before: doc_id, ``text_hash`` and ``sentences`` (array<int>).

    The first occurrence of a run is the one with the smallest doc_id, then position;
    texts without repeats have no row. Positions belong to a text, so different texts of one
    doc_id are told apart by their hash. Runs are counted within each task before they
    are shuffled, and the repeated ones are stored, so that the join that marks them can
    split a run that very many documents share.
    """
    spans = stored(docs.select("doc_id", F.hash("text").alias("text_hash"), F.explode(sentence_runs(F.col("text"))).alias("run"))
                   .filter("doc_id is not null").select("doc_id", "text_hash", "run.*"), "spans")
    firsts = spans.filter("not again").groupBy("span").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    shared = stored(firsts.filter("first < last").select("span", "first"), "shared-spans")
    later = (spans.filter("not again").join(shared, "span").filter("doc_id > first").select("doc_id", "text_hash", "at", "n")
             .unionAll(spans.filter("again").select("doc_id", "text_hash", "at", "n")))
    covered = later.select("doc_id", "text_hash", F.explode(F.sequence("at", F.col("at") + F.col("n") - 1)).alias("sentence"))
    return covered.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set("sentence")).alias("sentences"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with every repeated run of sentences removed but its first occurrence.

    Needs ``doc_id`` and ``text``; all columns are kept, ``text`` is shortened, and
    ``removed_sentences`` counts what went (replacing a column of that name). Null and
    empty texts stay as they are, and rows without doc_id are neither searched nor changed.
    Rows that share a doc_id are searched each for itself, but what they share only with
    each other stays. A text of repeats only becomes empty.
    """
    docs = docs.drop("removed_sentences")
    repeats = repeated_sentences(docs)
    marked = docs.join(repeats, (docs["doc_id"] == repeats["doc_id"]) & (F.hash(docs["text"]) == repeats["text_hash"]), "left")
    return marked.select(*[_without(docs["text"], repeats["sentences"]).alias(c) if c == "text" else docs[c] for c in docs.columns],
                         F.coalesce(F.size(repeats["sentences"]), F.lit(0)).alias("removed_sentences"))


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The text of every document without passages that an earlier document has."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs)
