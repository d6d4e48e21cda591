"""Finding passages of benchmark items in training documents with suffix arrays.

Each task takes its documents in slices and sorts all suffixes of a slice, word by word,
into a suffix array. Every suffix of every benchmark item is then looked up by binary
search, one word deeper at a time; the interval that is left after ``WINDOW`` words names
all places where these words stand in the documents. Neighbouring places join to the
longest verbatim passages. Documents are read once and never shuffled; benchmark items
go to the tasks in blocks of bounded size.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopseg.llm.byte_words import find_words, same_words, text_slices, word_hashes
from shopseg.llm.storage import stored

#: So many words in a row count as a copied passage; an item of fewer words counts as a whole.
WINDOW = 10
#: Items are searched in blocks of about so many characters, one pass over the documents each.
BLOCK_CHARACTERS = 16 << 20
#: Digits, letters and everything outside ASCII, as UTF-8 bytes.
WORD = np.zeros(256, dtype=bool)
WORD[48:58] = WORD[97:123] = WORD[128:] = True

FOUND = "struct<n_words: long, passages: array<struct<at: int, n: int>>, items: array<string>>"


class ItemSuffixes(NamedTuple):
    """The suffixes of a block of items, cut to the window and without repeats."""

    data: np.ndarray  # bytes of all items
    hashes: np.ndarray  # of the distinct words, ascending
    word_starts: np.ndarray
    word_ends: np.ndarray
    windows: np.ndarray  # word numbers from 1, one row a suffix, 0 behind its end
    lengths: np.ndarray
    owners: np.ndarray  # items that hold each window, window by window
    owners_from: np.ndarray
    names: np.ndarray  # item ids in string order


def item_suffixes(items: pa.Table) -> ItemSuffixes | None:
    """Prepare ``item_id`` (string) and ``text``; None if no item has a word."""
    texts, ids = items["text"].combine_chunks(), items["item_id"].to_pylist()
    names = sorted({i for i in ids if i is not None}, key=lambda i: i.encode())
    place = {name: k for k, name in enumerate(names)} | {None: -1}
    parts = list(text_slices(texts))
    data = np.concatenate([part[2] for part in parts]) if parts else np.zeros(0, np.uint8)
    sizes = np.concatenate([np.diff(part[3]) for part in parts]) if parts else np.zeros(0, np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    starts, ends = find_words(data, offsets, WORD)
    if not len(starts):
        return None
    hashes, first, numbers = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
    row = np.searchsorted(offsets, starts, "right") - 1
    row_from, row_to = np.searchsorted(row, row, "left"), np.searchsorted(row, row, "right")
    at = np.arange(len(starts))
    kept = (at + WINDOW <= row_to) | (at == row_from)
    lengths = np.minimum(row_to - at, WINDOW)[kept]
    reach = at[kept][:, None] + np.arange(WINDOW)
    table = np.where(np.arange(WINDOW) < lengths[:, None], numbers[np.minimum(reach, len(starts) - 1)] + 1, 0)
    windows, which = np.unique(table, axis=0, return_inverse=True)
    pairs = np.unique(np.stack([which.ravel(), [place[ids[r]] for r in row[kept]]], axis=1), axis=0)
    pairs = pairs[pairs[:, 1] >= 0]
    return ItemSuffixes(data, hashes, starts[first], ends[first], windows.astype(np.int32), (windows > 0).sum(axis=1),
                        pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(windows) + 1)), np.array(names, dtype=object))


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Positions of all numbered words (over 0) in the order of the ``depth`` words from there on."""
    places = np.flatnonzero(words[:-depth])
    rank, reach = words.astype(np.int64), 1
    while reach < depth:
        # Ranks of twice as many words, or of the last step up to the full depth, from two ranks known before.
        step = min(reach, depth - reach)
        pair = rank[places] * (rank.max() + 1) + rank[places + step]
        rank = np.zeros_like(rank)
        rank[places] = np.unique(pair, return_inverse=True)[1] + 1
        reach += step
    return places[np.argsort(rank[places], kind="stable")]


def _bound(column: np.ndarray, suffixes: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray, after: bool) -> np.ndarray:
    """Binary search in many intervals of the suffix array at once, by the word at one depth."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) >> 1
        word = column[suffixes[np.minimum(middle, len(suffixes) - 1)]]
        up = open_ & ((word <= wanted) if after else (word < wanted))
        low, high = np.where(up, middle + 1, low), np.where(open_ & ~up, middle, high)
    return low


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, one range after another."""
    return np.arange(counts.sum()) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


def find_suffixes(words: np.ndarray, tests: ItemSuffixes) -> tuple[np.ndarray, np.ndarray]:
    """All places of all windows: window numbers and word positions."""
    suffixes = suffix_array(words, WINDOW)
    live = np.arange(len(tests.windows))
    low, high = np.zeros(len(live), np.int64), np.full(len(live), len(suffixes))
    for depth in range(WINDOW):
        deeper = np.flatnonzero((tests.lengths[live] > depth) & (low[live] < high[live]))
        now = live[deeper]
        wanted = tests.windows[now, depth]
        low[now], high[now] = (_bound(words[depth:], suffixes, low[now], high[now], wanted, after) for after in (False, True))
    counts = high - low
    return np.repeat(live, counts), suffixes[_ranges(low, counts)]


def _search_slice(data: np.ndarray, offsets: np.ndarray, tests: ItemSuffixes | None):
    """Per text of a slice: number of words; and the runs (text, at, n) and the pairs (text, item) found."""
    starts, ends = find_words(data, offsets, WORD)
    row = np.searchsorted(offsets, starts, "right") - 1
    rows = len(offsets) - 1
    n_words = np.bincount(row, minlength=rows)
    none = np.zeros((0, 3), np.int64)
    if tests is None or not len(starts):
        return n_words, none, none[:, :2]
    hashes = word_hashes(data, starts, ends)
    number = np.minimum(np.searchsorted(tests.hashes, hashes), len(tests.hashes) - 1)
    known = np.flatnonzero(tests.hashes[number] == hashes)
    number = number[known]
    true = same_words(data, starts[known], ends[known], tests.data, tests.word_starts[number], tests.word_ends[number])
    # Each text's words, an unknown word (0) behind each text, and some more at the end.
    words = np.zeros(len(starts) + rows + WINDOW, dtype=np.int32)
    words[known[true] + row[known[true]]] = number[true] + 1
    which, at = find_suffixes(words, tests)
    change = np.bincount(at, minlength=len(words)) - np.bincount(at + tests.lengths[which], minlength=len(words))
    hit = np.concatenate([[0], np.cumsum(change) > 0, [0]]).astype(np.int8)
    run, run_end = np.flatnonzero(np.diff(hit) > 0), np.flatnonzero(np.diff(hit) < 0)
    text_from = np.concatenate([[0], np.cumsum(n_words + 1)])
    text = np.searchsorted(text_from, run, "right") - 1
    runs = np.stack([text, run - text_from[text], run_end - run], axis=1)
    found = np.unique((np.searchsorted(text_from, at, "right") - 1) * len(tests.windows) + which)
    text, which = np.divmod(found, len(tests.windows))
    counts = np.diff(tests.owners_from)[which]
    owners = tests.owners[_ranges(tests.owners_from[which], counts)]
    pairs = np.unique(np.repeat(text, counts) * len(tests.names) + owners) if len(owners) else np.zeros(0, np.int64)
    return n_words, runs, np.stack(np.divmod(pairs, max(1, len(tests.names))), axis=1)


def _lists(rows: int, owner: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(rows + 1)).astype(np.int32)), values)


def _overlaps(tests: ItemSuffixes | None):
    def search(texts: pa.Array) -> pa.Array:
        parts = []
        for at, to, data, offsets in text_slices(texts):
            n_words, runs, pairs = _search_slice(data, offsets, tests)
            spans = pa.StructArray.from_arrays([pa.array(runs[:, 1].astype(np.int32)), pa.array(runs[:, 2].astype(np.int32))], ["at", "n"])
            names = pa.array(tests.names[pairs[:, 1]] if len(pairs) else [], type=pa.string())
            parts.append(pa.StructArray.from_arrays(
                [pa.array(n_words.astype(np.int64)), _lists(to - at, runs[:, 0], spans), _lists(to - at, pairs[:, 0], names)],
                ["n_words", "passages", "items"]))
        return pa.concat_arrays(parts)

    return F.arrow_udf(search, FOUND)


def _joined(passages: pd.Series) -> pd.Series:
    """Overlapping or adjoining runs of several searches as one."""

    def join(runs):
        out = []
        for at, n in sorted((r["at"], r["n"]) for r in runs):
            if out and at <= out[-1]["at"] + out[-1]["n"]:
                out[-1]["n"] = max(out[-1]["n"], at + n - out[-1]["at"])
            else:
                out.append({"at": at, "n": n})
        return out

    return passages.map(join)


def with_overlaps(docs: DataFrame, items: DataFrame, block_characters: int = BLOCK_CHARACTERS) -> DataFrame:
    """``docs`` with what they share with the texts of ``items``.

    ``docs`` needs ``text``, ``items`` needs ``item_id`` and ``text``. Adds (or replaces) the
    column ``overlap``: n_words; passages (``at``: first word from 0, ``n``: words), the longest
    stretches whose words all lie in a copied window; and items, the ids of items with a copied
    window, as strings in ascending order. Words are runs of letters, digits and characters
    outside ASCII, A-Z lower-cased. Null and empty texts have no words and share nothing; an
    item without words is found nowhere; one without an id marks words but isn't listed.
    """
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-size // block_characters) or 1
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        found = _overlaps(item_suffixes(part.toArrow()))(F.col("text"))
        if not block:
            docs = docs.withColumn("overlap", found)
            continue
        # Each pass is stored, so that a task holds one block of items at a time.
        docs = stored(docs, "overlaps").withColumn("_more", found)
        passages = F.pandas_udf(_joined, "array<struct<at: int, n: int>>")(F.concat("overlap.passages", "_more.passages"))
        docs = docs.withColumn("overlap", F.struct(
            "overlap.n_words", passages.alias("passages"),
            F.array_sort(F.array_union("overlap.items", "_more.items")).alias("items"))).drop("_more")
    return docs


def without_benchmark_texts(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that share no passage with any item."""
    return with_overlaps(docs, items).filter(F.size("overlap.passages") == 0).select(*docs.columns)


def documents_with_benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how much of it stands in benchmark items, and in which."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = with_overlaps(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    n_hit = F.aggregate("overlap.passages", F.lit(0).cast("long"), lambda total, run: total + run["n"])
    return found.select("doc_id", "overlap.n_words", n_hit.alias("n_hit"), F.size("overlap.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("overlap.items", ",").cast("binary"), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))
