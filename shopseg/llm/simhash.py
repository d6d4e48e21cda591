"""Near-duplicate documents by fingerprints that differ in few bits.

A 64-bit SimHash fingerprint is cut into parts. If two fingerprints differ in at most
d bits and the parts have thresholds t_1 ... t_m that sum to d - m + 1, at least one
part differs in at most its own threshold (-1: never looked at), so looking up each
part with up to so many bits changed finds every pair. The parts and thresholds follow the data: bits
that tend to agree go into one part, so that the others stay selective, and a small
dynamic programme gives the thresholds that cost the fewest lookups and candidates.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopseg.llm.components import connected_components, without_needless_links
from shopseg.llm.storage import stored

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
WORD = r"[^\x20\x09-\x0D]+"


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The 64-bit fingerprint of a text as bigint.

    A-Z are lowered; words are separated by ASCII white space. Each run of
    ``shingle_words`` words (repeats count again; a shorter text is one run) is hashed
    with XXH64, seed 42, and a bit is 1 where over half the hashes have it. Null and
    wordless texts give 0.
    """

    def fingerprints(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: _fingerprint(t, shingle_words)).astype("int64")

    return F.pandas_udf(fingerprints, "long")(text)


def _fingerprint(text: str | None, n: int) -> int:
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = (np.cumsum([len(w) + 1 for w in words]) - 1).tolist()
    starts = [0, *[e + 1 for e in ends[:-1]]]
    hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, ends[n - 1:])]
                      or [xxh64_intdigest(joined, 42)], dtype=">u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[at:at + 65_536].view("u1").reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def bit_agreement(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how often each two bits are both 1 (64 x 64), over all rows of ``fingerprint``."""

    def count(batches):
        total, rows = np.zeros((BITS, BITS)), 0
        for batch in batches:
            bits = _bits(batch["fingerprint"].to_numpy()).astype(np.float32)
            total += bits.T @ bits
            rows += len(bits)
        yield pd.DataFrame({"at": np.arange(BITS * BITS + 1), "n": np.append(total.ravel(), rows).astype("int64")})

    sums = {r[0]: r[1] for r in prints.mapInPandas(count, "at int, n long").groupBy("at").agg(F.sum("n")).collect()}
    both = np.array([sums.get(i, 0) for i in range(BITS * BITS)], dtype=float).reshape(BITS, BITS)
    return sums.get(BITS * BITS, 0), both


def _bits(prints: np.ndarray) -> np.ndarray:
    return np.unpackbits(prints.astype(">i8").view("u1").reshape(-1, 8), axis=1)


def group_bits(rows: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Cut the 64 bits into parts of nearly equal size, each grown around a bit by adding the most correlated ones."""
    share = np.diag(both) / max(rows, 1)
    spread = np.sqrt(share * (1 - share))
    related = np.abs(both / max(rows, 1) - np.outer(share, share)) / np.maximum(np.outer(spread, spread), 1e-9)
    left, groups = list(range(BITS)), []
    for size in [len(x) for x in np.array_split(np.arange(BITS), parts)]:
        group = [min(left, key=lambda b: (spread[b], b))]
        left.remove(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda b: (related[b, group].mean(), -b)))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def allot_thresholds(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Thresholds from -1 up, one a part, that sum to ``total`` at the lowest cost; costs[part][t + 1] is that of t."""
    best = {0: (0.0, [])}
    for part in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t, more in enumerate(part, start=-1):
                if spent + t not in step or cost + more < step[spent + t][0]:
                    step[spent + t] = (cost + more, [*chosen, t])
        best = step
    return best[total]


def _within(odds: np.ndarray, distance: int) -> float:
    """Probability that at most ``distance`` of some independent bits differ."""
    ways = np.zeros(distance + 1)
    ways[0] = 1.0
    for p in odds:
        ways[1:] = ways[1:] * (1 - p) + ways[:-1] * p
        ways[0] *= 1 - p
    return float(ways.sum())


def plan_lookups(prints: DataFrame, distance: int) -> list[tuple[int, int, list[int]]]:
    """Parts and thresholds for finding all pairs within ``distance`` bits, as (part, mask, changes to look up).

    Candidates are estimated from the sizes of all groups that share a part's bits, scaled to
    larger thresholds by how often each bit differs.
    """
    rows, both = bit_agreement(prints)
    share = np.diag(both) / max(rows, 1)
    layouts = [group_bits(rows, both, m) for m in range(2, distance + 2)] if distance else [[list(range(BITS))]]
    parts = [part for layout in layouts for part in layout]
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(_mask(p))).alias("key"))
                               for i, p in enumerate(parts)])).alias("k")
    groups = prints.select(keys).groupBy("k.part", "k.key").count()
    pairs = {r[0]: r[1] for r in groups.groupBy("part").agg(F.sum(F.col("count").cast("double") * (F.col("count") - 1) / 2)).collect()}
    choices, at = [], 0
    for layout in layouts:
        costs = []
        for part in layout:
            odds = 2 * share[part] * (1 - share[part])
            equal = max(_within(odds, 0), 1e-300)
            costs.append([0.0, *[rows * sum(comb(len(part), k) for k in range(t + 1)) + pairs.get(at, 0) * _within(odds, t) / equal
                                 for t in range(distance + 1)]])
            at += 1
        choices.append((*allot_thresholds(costs, distance - len(layout) + 1), layout))
    _, thresholds, layout = min(choices, key=lambda c: c[0])
    return [(i, _mask(part), [_mask(c) for k in range(t + 1) for c in combinations(part, k)])
            for i, (part, t) in enumerate(zip(layout, thresholds)) if t >= 0]


def _mask(bits) -> int:
    value = sum(1 << (BITS - 1 - b) for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def close_pairs(prints: DataFrame, distance: int) -> DataFrame:
    """All pairs of distinct fingerprints within ``distance`` bits, as columns a < b, each at least once.

    ``prints`` has one row for each distinct bigint ``fingerprint``. Candidates are compared inside the join,
    so only true pairs leave it; a part that many fingerprints share is split by the adaptive skew join.
    """
    plan = plan_lookups(prints, distance)

    def keys(part: int, mask: int, changes: list[int]) -> Column:
        bits = F.col("fingerprint").bitwiseAND(F.lit(mask))
        return F.transform(F.array(*[F.lit(c) for c in changes]),
                           lambda change: F.struct(F.lit(part).alias("part"), bits.bitwiseXOR(change).alias("key")))

    asked = F.explode(F.concat(*[keys(*p) for p in plan])).alias("k")
    stored_side = F.explode(F.concat(*[keys(part, mask, [0]) for part, mask, _ in plan])).alias("k")
    left = prints.select(F.col("fingerprint").alias("a"), asked).select("a", "k.part", "k.key")
    right = prints.select(F.col("fingerprint").alias("b"), stored_side).select("b", "k.part", "k.key")
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    return left.join(right, (left["part"] == right["part"]) & (left["key"] == right["key"]) & near).select("a", "b")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` bits.

    ``docs`` has bigint ``doc_id`` and string ``text``; other columns are left out.
    Returns one row for each input row: doc_id, fingerprint (bigint) and component_id,
    the smallest doc_id of its group. Documents without words share fingerprint 0. Rows
    that repeat a doc_id are grouped by their own texts; a null doc_id names a group
    only if the group has no other. Equal fingerprints are merged before pairs are
    sought, so a mass of copies counts once.
    """
    prints = stored(docs.select("doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint")), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = connected_components(without_needless_links(close_pairs(distinct, distance)), "simhash")
    named = (distinct.join(groups, distinct["fingerprint"] == groups["node"], "left")
             .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("group")))
    smallest = named.groupBy("group").agg(F.min("first").alias("component_id"))
    of = named.join(smallest, "group").select("fingerprint", "component_id")
    return prints.join(of, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: doc_id, fingerprint in hexadecimal, component_id."""
    groups = near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
