"""Near-duplicate vectors: graphs over shards, searched for every vector, checked exactly and joined to groups."""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopseg.llm.components import connected_components, thinned_links
from shopseg.llm.storage import stored
from shopseg.llm.vector_graph import BATCH, VectorGraph

MIN_COSINE = 0.95
#: A shard's graph is one row, which a task holds several times over; more vectors mean more shards.
SHARD_VECTORS = 50_000
LEAST_SHARDS = 4
QUERY_VECTORS = 50_000
#: Queries searched at a time, so that a task never holds the links of all its queries.
SEARCHED = 8192
FIRST_BEAM = 12
#: A query with more near vectors than this lies in a dense group: it is compared with its whole shard instead.
WIDEST_BEAM = 512
#: Queries compared with a whole shard by brute force, and the mean share of their links that a beam must find.
AUDIT_QUERIES, AUDIT_RECALL = 128, 0.99
#: Single precision errs by less than this.
SLACK = 1e-4
#: Queries compared with a whole shard at a time.
COMPARED = 128


def search_graph(graph: VectorGraph, queries: np.ndarray, asked: np.ndarray, beam: int, least: float):
    """Candidates from the graph for the ``asked`` queries: query positions, node positions, and the queries that need more than a beam.

    A beam whose last vector still qualifies is too narrow for its query and is widened.
    """
    n, found, todo = len(graph.vectors), [(np.zeros(0, np.int64), np.zeros(0, np.int64))], asked
    while len(todo) and beam <= min(WIDEST_BEAM, n):
        again = []
        rows = max(16, BATCH * FIRST_BEAM // beam)
        for at in range(0, len(todo), rows):
            part = todo[at:at + rows]
            nodes, sims = graph.search(queries[part], beam)
            full = sims[:, -1] >= least - SLACK
            again.append(part[full])
            row, column = np.nonzero((sims >= least - SLACK) & ~full[:, None])
            found.append((part[row], nodes[row, column]))
        todo, beam = np.concatenate(again), 4 * beam
    linked, near = (np.concatenate(x) for x in zip(*found))
    return linked, near, todo


def find_near(graph: VectorGraph, queries: np.ndarray, least: float):
    """Candidates within cosine ``least`` (less the slack) of each query, see ``search_graph``.

    Some queries, those with links first, are compared with all vectors. While too many of their
    links are missing, all queries are searched again with a wider beam; if the widest fails as
    well, every query needs the comparison with the whole shard.
    """
    beam, every = FIRST_BEAM, np.arange(len(queries))
    while beam <= WIDEST_BEAM:
        linked, near, dense = search_graph(graph, queries, every, beam, least)
        counts = np.bincount(linked, minlength=len(queries))
        sparse = np.setdiff1d(every, dense)
        audit = sparse[np.argsort(counts[sparse] == 0, kind="stable")]
        audit = np.unique(np.concatenate([audit[:AUDIT_QUERIES // 2], audit[-AUDIT_QUERIES // 2:]]))
        true = ((queries[audit] @ graph.vectors.T) >= least + SLACK).sum(axis=1)
        recall = np.minimum(counts[audit], true)[true > 0] / true[true > 0]
        if not len(recall) or recall.mean() >= AUDIT_RECALL:
            return linked, near, dense
        beam *= 4
    return linked[:0], near[:0], every


def _unit(embeddings) -> np.ndarray:
    rows = np.stack(list(embeddings)).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("id", ignore_index=True)
    exact = _unit(rows["embedding"])
    graph = VectorGraph(exact.astype(np.float32))
    # The graph's own vectors are the exact ones rounded, so they aren't stored with them.
    graph.vectors = None
    content = pickle.dumps((graph, exact[graph.order], rows["id"].to_numpy()[graph.order], rows["copies"].to_numpy()[graph.order]))
    return pd.DataFrame({"size": [rows["size"][0]], "shard": [rows["shard"][0]], "graph": [content]})


class _Groups:
    """Union-find over a shard's vectors and the queries that ask it; keeps the links that join two groups."""

    def __init__(self, nodes: int, queries: int):
        self.group = np.arange(nodes + queries)
        self.nodes, self.links = nodes, []

    def join(self, query: int, near: np.ndarray) -> None:
        """Join a query with the nodes near to it."""
        own = self.group[self.nodes + query]
        apart = near[self.group[near] != own]
        if len(apart):
            groups, first = np.unique(self.group[apart], return_index=True)
            self.links += [(query, node) for node in apart[first].tolist()]
            merged = np.zeros(len(self.group), dtype=bool)
            merged[groups] = True
            self.group[merged[self.group]] = own


def _search(least: float):
    def search(graphs: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(graphs) or not len(asked):
            return pd.DataFrame({"a": [], "b": [], "n": []})
        graph, exact, ids, copies = pickle.loads(graphs["graph"][0])
        graph.vectors = exact.astype(np.float32)
        queries, names = _unit(asked["embedding"]), asked["id"].to_numpy()
        rough = queries.astype(np.float32)
        counts, groups = np.zeros(len(asked), dtype=np.int64), _Groups(len(ids), len(asked))
        out, above, wide, repeated = [], {}, [], np.flatnonzero(copies > 1)
        for first in range(0, len(rough), SEARCHED):
            rows, nodes, dense = find_near(graph, rough[first:first + SEARCHED], least)
            wide.append(first + dense)
            for at in range(0, len(rows), 1 << 16):
                row, node = first + rows[at:at + (1 << 16)], nodes[at:at + (1 << 16)]
                true = (np.einsum("ij,ij->i", queries[row], exact[node]) >= least) & (names[row] != ids[node])
                np.add.at(counts, row[true], copies[node[true]])
                out += thinned_links(np.stack([names[row[true]], ids[node[true]]], axis=1), above)
        dense = np.concatenate([np.zeros(0, np.int64), *wide])
        for at in range(0, len(dense), COMPARED):
            part = dense[at:at + COMPARED]
            cosines = rough[part] @ graph.vectors.T
            near = cosines >= least
            # Where single precision can't tell, double precision decides.
            row, node = np.nonzero(np.abs(cosines - least) < SLACK)
            near[row, node] = np.einsum("ij,ij->i", queries[part[row]], exact[node]) >= least
            near &= names[part][:, None] != ids
            counts[part] += np.count_nonzero(near, axis=1) + near[:, repeated] @ (copies[repeated] - 1)
            for query, mask in zip(part.tolist(), near):
                groups.join(query, np.flatnonzero(mask))
        query, node = np.array(groups.links, dtype=np.int64).reshape(-1, 2).T
        out += thinned_links(np.stack([names[query], ids[node]], axis=1), above)
        out = [(a, b, 0) for a, b in out] + [(a, a, n) for a, n in zip(asked["id"], counts) if n]
        return pd.DataFrame(out, columns=["a", "b", "n"])

    return search


def linked_vectors(vectors: DataFrame, least: float = MIN_COSINE) -> DataFrame:
    """Groups of vectors linked by a cosine of at least ``least``.

    ``vectors`` has bigint ``vec_id`` (unique) and ``embedding`` (an array of numbers); other
    columns are left out. Returns for each row vec_id, n_links (other vectors linked directly),
    component_id (smallest vec_id reachable) and kept (vec_id = component_id). Null, empty and
    zero vectors, those with null or non-finite components and rows without vec_id link with
    nothing; vectors of different lengths don't link. Equal vectors are merged before the search.
    """
    number = F.transform("embedding", lambda x: x.cast("double"))
    usable = (F.col("vec_id").isNotNull() & F.forall(number, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
              & F.exists(number, lambda x: x != 0))
    rows = vectors.select("vec_id", F.when(usable, number).alias("embedding"))
    distinct = stored(rows.filter("embedding is not null").groupBy("embedding").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    n = distinct.count()
    shards, blocks = max(LEAST_SHARDS, -(-n // SHARD_VECTORS)), max(1, -(-n // QUERY_VECTORS))
    size = F.size("embedding").alias("size")
    graphs = stored(distinct.select("id", "embedding", "copies", size, F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"))
                    .groupBy("size", "shard").applyInPandas(_build, "size int, shard long, graph binary"), "vector-graphs")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)).cast("array<long>"))
    asked = distinct.select("id", "embedding", size, F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).alias("block"), every(shards).alias("shard"))
    keys = ["size", "shard", "block"]
    found = stored(graphs.withColumn("block", every(blocks)).groupBy(*keys).cogroup(asked.groupBy(*keys))
                   .applyInPandas(_search(least), "a long, b long, n long"), "vector-links")
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("others"))
    groups = connected_components(found.select("a", "b"), "vectors").withColumnRenamed("node", "id")
    named = distinct.join(counts, "id", "left").join(groups, "id", "left").select(
        "embedding", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return rows.join(named, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(True)).alias("kept"))


def grouped_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all stored embeddings."""
    return linked_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
