"""Packing token sequences of bounded length into as few fixed-size sequences as possible.

Best-fit packing looks at one piece after another. Pieces of equal length are
interchangeable, though, so the plan is made over a histogram: how many pieces of
each length go into which sequences. The plan has a few rows for each length,
however many pieces there are; each piece then takes the place that belongs to its
rank among the pieces of its length.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopseg.llm.storage import stored
from shopseg.llm.tokens import token_pieces

SEQUENCE_TOKENS = 4096
#: Pieces of one length are ranked in so many groups, so that no length is ranked in one task.
RANK_GROUPS = 1024


def plan_places(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over a histogram {length: pieces}.

    Returns runs ``(length, first_rank, last_rank, first_sequence, each, offset)``:
    pieces ranked first_rank to last_rank (inclusive, from 0) fill the sequences from
    first_sequence on, ``each`` of them a sequence, the first at ``offset``. Lengths
    must lie between 1 and ``capacity``.
    """
    runs, opened = [], 0
    #: Groups of equally full sequences: (free tokens, first sequence, sequences), the fullest first.
    groups: list[tuple[int, int, int]] = []
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(groups, (length, -1, -1))
            if at < len(groups):
                free, first, n = groups.pop(at)
            else:
                free, first, n = capacity, opened, -(-left // (capacity // length))
                opened += n
            each = min(free // length, left)
            full = min(n, left // each)
            runs.append((length, rank, rank + full * each - 1, first, each, capacity - free))
            rank, left = rank + full * each, left - full * each
            if free - each * length:
                insort(groups, (free - each * length, first, full))
            if full < n:
                insort(groups, (free, first + full, n - full))
    return runs


def pack_sequences(pieces: DataFrame, keys: list[str], length: str = "length",
                   capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece a sequence and an offset there, using as few sequences as best-fit decreasing needs.

    ``pieces`` has key columns that identify a piece and an integer length between 1
    and ``capacity``; null lengths and others raise an error. Returns all its columns
    with ``sequence_id`` and ``offset`` (which replace columns of these names); each
    sequence is filled from offset 0 without gaps. Rows with equal keys get places of
    their own, null keys are keys like others, an empty table gives an empty result.

    Only the histogram (at most ``capacity`` rows, whatever the input) and the plan
    made from it pass through the driver. Ranks are given within groups of equal
    length and key hash, and the sizes of the groups before shift them, so a length
    that most pieces share is spread over many tasks.
    """
    rows = stored(pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"), F.col(length).cast("int").alias("length"),
        F.pmod(F.xxhash64(*keys), F.lit(RANK_GROUPS)).alias("group")), "pieces")
    sizes = stored(rows.groupBy("length", "group").count(), "piece-counts")
    counts = {r[0]: r[1] for r in sizes.groupBy("length").agg(F.sum("count")).collect()}
    if any(k is None or not 0 < k <= capacity for k in counts):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    plan = pieces.sparkSession.createDataFrame(
        plan_places(counts, capacity),
        "length int, first long, last long, first_sequence long, each long, start long")
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select("length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift"))
    local = F.row_number().over(Window.partitionBy("length", "group").orderBy(*[F.col(f"row.{k}") for k in keys])) - 1
    ranked = (rows.withColumn("local", local).join(shifts, ["length", "group"])
              .select("row", "length", (F.col("local") + F.col("shift")).alias("rank")))
    nth = F.col("rank") - F.col("first")
    return (ranked.join(F.broadcast(plan), (ranked["length"] == plan["length"]) & F.col("rank").between(F.col("first"), F.col("last")))
            .select("row.*", (F.col("first_sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
                    (F.col("start") + nth % F.col("each") * ranked["length"]).alias("offset")))


def document_pieces(docs: DataFrame, tokenizer_path: str, end_id: int = 1, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The token ids of every document, cut where they exceed ``capacity``.

    Returns doc_id, piece (from 0), start (ids before the piece), length and ids (four
    little-endian bytes each).
    """
    pieces = docs.select("doc_id", F.posexplode(token_pieces(F.col("text"), tokenizer_path, end_id, capacity)).alias("piece", "ids"))
    return pieces.select("doc_id", "piece", (F.col("piece").cast("long") * capacity).alias("start"),
                         (F.octet_length("ids") / 4).cast("long").alias("length"), "ids")


def pack_table(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Places of all documents' pieces in sequences of 4096 tokens, with a checksum of each piece's ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = document_pieces(docs, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_sequences(pieces, ["doc_id", "piece"])


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the documents of a folder; see :func:`pack_table`."""
    return pack_table(spark.read.parquet(f"{folder}/documents.parquet"))
