"""Connected components of a table of links, as repeated joins."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopseg.llm.storage import stored

#: At most so many nodes with a large share of the links are broadcast; others have under 1/1000 of them each.
HOT_NODES = 1000
#: Nodes that one task remembers while it thins out links.
REMEMBERED = 1_000_000


def connected_components(links: DataFrame, label: str) -> DataFrame:
    """Smallest reachable id of every linked node.

    ``links`` has the bigint columns ``a`` and ``b``; direction and repeats do not
    matter, links with a null end or of a node to itself are ignored. Returns
    ``node`` and ``component``; nodes without links, and component ids themselves,
    have no row.

    Each round hangs a node's larger neighbours below its smallest neighbour, then
    its smaller ones, until every component is a star around its smallest id. The
    number of rounds grows with the logarithm of the component sizes. Links stay
    in Spark; the loop only reads a row count and a checksum.
    """
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    edges, state = _settled(edges, label)
    while True:
        both = edges.unionAll(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        share = 2 * state[0] / HOT_NODES
        large = stored(_rooted(both, share).filter("low > high").select(F.col("low").alias("high"), F.col("root").alias("low")),
                       f"{label}-large")
        small = (_rooted(large, share)
                 .select(F.explode(F.array(F.struct(F.col("high"), F.col("root").alias("low")),
                                           F.struct(F.col("low").alias("high"), F.col("root").alias("low")))).alias("e"))
                 .select("e.high", "e.low").filter("high <> low"))
        edges, now = _settled(small, label)
        if now == state:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        state = now


def _rooted(edges: DataFrame, share: float) -> DataFrame:
    """Each edge with ``root``, the smallest of ``high`` and all its ``low``.

    The centre of a large component holds most links. Nodes with more than ``share`` links get
    their root by broadcast, so that no task has to read all links of one node.
    """
    roots = edges.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("root"), F.count("*").alias("n"))
    hot = F.broadcast(roots.filter(F.col("n") > share).drop("n"))
    others = roots.filter(F.col("n") <= share).drop("n")
    return edges.join(hot, "high").unionByName(edges.join(hot, "high", "left_anti").join(others, "high"))


def thinned_links(pairs: np.ndarray, above: dict[int, int]) -> list[tuple[int, int]]:
    """Of some links, those that are needed to hold their groups together; ``above`` remembers the groups of earlier links."""
    def top(x):
        while (y := above.get(x, x)) != x:
            above[x] = x = above.get(y, y)
        return x

    kept = []
    for a, b in pairs.tolist():
        x, y = top(a), top(b)
        if x != y:
            above[max(x, y)] = min(x, y)
            kept.append((a, b))
    return kept


def without_needless_links(links: DataFrame) -> DataFrame:
    """``links`` (bigint a, b) without most of those whose ends are joined by other links of the same task.

    The components stay the same. A dense group leaves each task with fewer links than it has nodes.
    """

    def thin(batches):
        above: dict[int, int] = {}
        for batch in batches:
            if len(above) > REMEMBERED:
                above = {}
            yield pd.DataFrame(thinned_links(batch[["a", "b"]].to_numpy(), above), columns=["a", "b"], dtype="int64")

    return links.select("a", "b").filter("a <> b").mapInPandas(thin, "a long, b long")


def _settled(edges: DataFrame, label: str):
    edges = stored(edges.distinct(), f"{label}-links")
    mix = F.xxhash64("high", "low")
    state = edges.agg(F.count("*"), F.sum(mix.bitwiseAND(F.lit(0xFFFFFFFF))), F.sum(F.shiftrightunsigned(mix, 32))).first()
    return edges, tuple(state)
