"""A Merkle manifest of a dataset: one root digest for all rows, and a proof for each row.

Rows are leaves of one tree for each source, 16 nodes to a parent; the sources' roots are
the leaves of one more tree. Trees are cut into blocks of ``BLOCK_LEVELS`` levels. A task
builds a block and stores its nodes in van Emde Boas order: the block's tree is split at
half its height, the upper part comes first, then the lower ones one after another, each
split again in the same way. Arithmetic alone tells where a node lies, so a walk from a
leaf to the root stays within few short stretches of memory whatever the cache's size. The
blocks' roots are the leaves of the next blocks, up to the root; siblings are then handed
down block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopseg.llm.storage import stored

FAN = 16
BLOCK_LEVELS = 3
BLOCK = FAN ** BLOCK_LEVELS

PATH = "left array<string>, right array<string>"
BLOCKS = "tree string, block long, count int, levels int, nodes binary, root binary, keys array<long>, found binary"


def record_digest(*values: Column) -> Column:
    """SHA-256 of a row's values as binary: ``-`` for null, else the value's length in UTF-8 bytes, a colon and the value."""
    texts = [v.cast("string") for v in values]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*fields).cast("binary"), 256))


def tree_size(height: int) -> int:
    return (FAN ** height - 1) // (FAN - 1)


def address(height: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Where the nodes of one depth lie in a stored tree of ``height`` levels; depth and index count from 0."""
    if height == 1:
        return np.zeros_like(index)
    top = height // 2
    if depth < top:
        return address(top, depth, index)
    below, own = np.divmod(index, FAN ** (depth - top))
    return tree_size(top) + below * tree_size(height - top) + address(height - top, depth - top, own)


def _parent(children: str) -> bytes:
    return sha256(children.encode()).digest()


def _levels(total: int) -> int:
    """Levels from so many nodes to a single one, those of one block at most."""
    return next((n for n in range(BLOCK_LEVELS) if FAN ** n >= total), BLOCK_LEVELS)


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("at", ignore_index=True)
    levels, count = _levels(rows["total"][0]), len(rows)
    nodes = np.zeros((tree_size(levels + 1), 32), dtype=np.uint8)
    digests = rows["digest"].tolist()
    for depth in range(levels, -1, -1):
        nodes[address(levels + 1, depth, np.arange(len(digests)))] = np.frombuffer(b"".join(digests), np.uint8).reshape(-1, 32)
        if depth:
            digests = [_parent(b"".join(digests[i:i + FAN]).hex()) for i in range(0, len(digests), FAN)]
    found = None if rows["found"].isna().all() else b"".join(rows["found"])
    return pd.DataFrame({"tree": [rows["tree"][0]], "block": [rows["at"][0] // BLOCK], "count": [count], "levels": [levels], "nodes": [nodes.tobytes()],
                         "root": [digests[0]], "keys": [rows["key"].astype("Int64").tolist()], "found": [found]})


def _numbered(rows: DataFrame, order: list[str], label: str) -> DataFrame:
    """``rows`` with ``at``, their place in their ``tree`` by ``order`` (nulls first), and ``total``, the tree's number of rows.

    Rows are dealt by ranges, so that a tree may span many tasks; only one count for each task and tree is summed up.
    """
    row, task = F.monotonically_increasing_id(), F.shiftright("_row", 33).alias("_task")
    ranged = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("_row", row), label)
    runs = ranged.groupBy("tree", task).agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy("tree")
    before = F.coalesce(F.sum("_n").over(whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("tree", "_task", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(whole).alias("total"))
    return (ranged.withColumn("_task", task).join(runs, ["tree", "_task"])
            .withColumn("at", F.col("_row") + F.col("_shift")).drop("_row", "_task", "_shift"))


def _blocks(nodes: DataFrame, label: str) -> list[DataFrame]:
    """Block tables from the leaves up; the last one has one block for each tree, with its root."""
    tables = []
    while True:
        groups = nodes.select("tree", "at", "total", "digest", "key", "found", F.floor(F.col("at") / BLOCK).alias("block")).groupBy("tree", "block")
        tables.append(stored(groups.applyInPandas(_build, BLOCKS), label))
        if tables[-1].filter("block > 0").isEmpty():
            return tables
        count = F.count("*").over(Window.partitionBy("tree"))
        nodes = tables[-1].select("tree", F.col("block").alias("at"), count.alias("total"), F.col("root").alias("digest"),
                                  F.lit(None).cast("long").alias("key"), F.lit(None).cast("binary").alias("found"))


def _siblings(block) -> list[tuple[list[str], list[str]]]:
    """For each leaf of a block the digests beside it and beside its ancestors, from below: those on the left, those on the right."""
    stored_nodes = np.frombuffer(block.nodes, np.uint8).reshape(-1, 32)
    above, counts = [(list(block.left), list(block.right))], [block.count_]
    for _ in range(block.levels):
        counts.append(-(-counts[-1] // FAN))
    for depth in range(1, block.levels + 1):
        count = counts[block.levels - depth]
        row = stored_nodes[address(block.levels + 1, depth, np.arange(count))].tobytes().hex()
        ends = [64 * min(count, (i // FAN + 1) * FAN) for i in range(count)]
        above = [([row[64 * (i - i % FAN):64 * i], *above[i // FAN][0]], [row[64 * (i + 1):ends[i]], *above[i // FAN][1]]) for i in range(count)]
    return above


def _rows(parts: Iterator[pd.DataFrame]) -> Iterator:
    for part in parts:
        yield from part.rename(columns={"count": "count_"}).itertuples(index=False)


def _hand_down(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for block in _rows(parts):
        left, right = zip(*_siblings(block))
        yield pd.DataFrame({"tree": block.tree, "block": block.block * BLOCK + np.arange(len(left)), "left": left, "right": right})


def _prove(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for block in _rows(parts):
        leaves = np.frombuffer(block.nodes, np.uint8).reshape(-1, 32)[address(block.levels + 1, block.levels, np.arange(block.count_))]
        proofs, folded = [], []
        for i, (left, right) in enumerate(_siblings(block)):
            proofs.append(sha256("".join([a + b for a, b in zip(left, right)]).encode()).hexdigest())
            digest = block.found[32 * i:32 * i + 32].hex()
            for a, b in zip(left, right):
                digest = sha256((a + digest + b).encode()).hexdigest()
            folded.append(digest)
        yield pd.DataFrame({"doc_id": pd.array([None if k is None or k != k else int(k) for k in block.keys], dtype="Int64"),
                            "leaf": [leaf.tobytes().hex() for leaf in leaves], "tree": block.tree, "proof_sha256": proofs, "folded_root": folded})


def _with_paths(tables: list[DataFrame], paths: DataFrame) -> DataFrame:
    """The lowest blocks with the siblings of their roots' ancestors, given those of the trees' roots."""
    for table in tables[:0:-1]:
        paths = table.join(paths, ["tree", "block"]).mapInPandas(_hand_down, f"tree string, block long, {PATH}")
    return tables[0].join(paths, ["tree", "block"])


def proven_rows(rows: DataFrame) -> DataFrame:
    """Build the manifest of ``rows`` and prove each of them.

    Needs ``source`` (string), ``doc_id`` (bigint), ``leaf`` (the recorded digest, binary, see
    ``record_digest``) and ``found`` (the digest of the row as it is found now). Leaves stand in
    order of doc_id, null first; equal ones in order of their digests. Sources stand in the byte order of their
    names, null first. Returns for each row, digests in lowercase hex: doc_id, leaf, subroot (of its source),
    root, proof_sha256 (of all siblings from the leaf to the root, joined), folded_root (what ``found`` and the
    siblings lead to) and verified (whether that is the root). An empty table gives no rows.
    """
    # A letter before each name tells a null source from an empty one and keeps the order.
    tree = F.coalesce(F.concat(F.lit("s"), "source"), F.lit(""))
    leaves = _numbered(rows.select(tree.alias("tree"), F.col("doc_id").alias("key"), F.col("leaf").alias("digest"), "found"),
                       ["key", "digest", "found"], "manifest-leaves")
    sources = _blocks(leaves, "manifest-blocks")
    subroots = sources[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("root").alias("digest"))
    places = stored(_numbered(subroots, ["source"], "manifest-sources"), "manifest-places")
    top = _blocks(places.select("*", F.lit(None).cast("long").alias("key"), F.lit(None).cast("binary").alias("found")), "manifest-top")
    none = F.array().cast("array<string>")
    start = top[-1].select("tree", "block", none.alias("left"), none.alias("right"))
    beside = _with_paths(top, start).mapInPandas(_hand_down, f"tree string, block long, {PATH}")
    paths = beside.join(places, beside["block"] == places["at"]).select(
        F.col("source").alias("tree"), F.lit(0).cast("long").alias("block"), "left", "right")
    proven = _with_paths(sources, paths).mapInPandas(
        _prove, "doc_id long, leaf string, tree string, proof_sha256 string, folded_root string")
    hexed = lambda c: F.lower(F.hex(c))
    roots = places.join(top[-1].select("tree", hexed("root").alias("root")), "tree").select(
        F.col("source").alias("tree"), hexed("digest").alias("subroot"), "root")
    return proven.join(roots, "tree").select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root",
                                             (F.col("folded_root") == F.col("root")).alias("verified"))
