"""Writing tokenised documents in training order as binary shards.

Documents are joined to sequences of a fixed number of ids. A keyed permutation of
0 ... n-1 gives every sequence its place in the training order without sorting by random
numbers or keeping a list: a Feistel network permutes the next power of four, and values
beyond n are sent through again until they fall below it. Slot s lies in shard
s // rows at byte (s % rows) * stride, so training reads shards from front to back and can
resume anywhere by arithmetic alone.
"""

from __future__ import annotations

import os
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopseg.llm.storage import shared_path, stored
from shopseg.llm.tokens import load_tokens

SEQUENCE_TOKENS = 2048
SHARD_SEQUENCES = 4096
ORDER_KEY = 20_240_229
ROUNDS = 6


def training_slots(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """A keyed permutation of 0 ... n-1, applied to an array of indexes."""
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    value, todo = index.astype(np.uint64), np.ones(len(index), dtype=bool)
    while todo.any():
        left, right = value[todo] >> half, value[todo] & low
        for k in range(ROUNDS):
            mixed = right + np.uint64((key * 0x9E3779B97F4A7C15 + k * 0xD1B54A32D192ED03) % (1 << 64))
            for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
                mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(31))) & low)
        value[todo] = (left << half) | right
        todo = value >= np.uint64(n)
    return value.astype(np.int64)


def joined_sequences(docs: DataFrame, tokenizer_path: str, end_id: int, length: int) -> DataFrame:
    """Documents of each input partition joined and cut into sequences of ``length`` ids.

    An end id follows every document (null and empty texts are just that); the last
    sequence of a partition is filled up with end ids. Returns part, at (from 0 in each
    part), first_doc_id, n_ids (without the filling) and ids (compressed, two bytes each).
    """

    def join(batches):
        from pyspark import TaskContext
        from zstandard import ZstdCompressor

        pack = ZstdCompressor(level=3).compress
        tokens, part, stride = load_tokens(tokenizer_path), TaskContext.get().partitionId(), 2 * length
        if tokens.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("ids of two bytes need a vocabulary of at most 65,536")
        buffer, at, first = bytearray(), 0, None
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                first = first if buffer else doc_id
                ids = np.frombuffer(tokens.encode(text), dtype="<u4").astype("<u2")
                buffer += ids.tobytes() + end_id.to_bytes(2, "little")
                done = len(buffer) // stride
                for k in range(done):
                    rows.append((part, at, first, length, pack(bytes(buffer[k * stride:(k + 1) * stride]))))
                    at, first = at + 1, doc_id
                del buffer[:done * stride]
            yield pd.DataFrame(rows, columns=["part", "at", "first_doc_id", "n_ids", "ids"])
        if buffer:
            rest = bytes(buffer) + end_id.to_bytes(2, "little") * (length - len(buffer) // 2)
            yield pd.DataFrame([(part, at, first, len(buffer) // 2, pack(rest))],
                               columns=["part", "at", "first_doc_id", "n_ids", "ids"])

    return docs.select(F.coalesce("doc_id", F.lit(-1)).alias("doc_id"), "text").mapInPandas(
        join, "part int, at long, first_doc_id long, n_ids int, ids binary")


def write_shards(sequences: DataFrame, folder: str, length: int, key: int = ORDER_KEY,
                 shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """Write sequences to ``folder`` as shard files in the order of a keyed permutation.

    ``sequences`` is a stored table as :func:`joined_sequences` returns it. Returns slot,
    shard (file name), byte_offset, first_doc_id, n_ids and crc32 of each sequence's bytes.
    Each file is written under a name of its task's attempt and renamed when it is whole, so
    a repeated task replaces it by the same bytes. One number for each input partition is
    broadcast (16 bytes each), so the sequences are shuffled once, into their shards.
    """
    parts = sequences.groupBy("part").count()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = parts.select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift"))
    n = sequences.count()
    slot = F.pandas_udf(lambda index: pd.Series(training_slots(index.to_numpy(), n, key)), "long")
    placed = sequences.join(F.broadcast(shifts), "part").withColumn("slot", slot(F.col("at") + F.col("shift")))
    placed = placed.withColumn("shard", F.floor(F.col("slot") / shard_sequences)).select("slot", "shard", "first_doc_id", "n_ids", "ids")
    shards = max(1, -(-n // shard_sequences))

    def write(batches):
        from pyarrow import fs
        from pyspark import TaskContext
        from zstandard import ZstdDecompressor

        unpack = ZstdDecompressor().decompress
        store, root = fs.FileSystem.from_uri(folder if "://" in folder else f"file://{os.path.abspath(folder)}")
        store.create_dir(root, recursive=True)
        attempt, current, out = TaskContext.get().taskAttemptId(), None, None

        def finish():
            out.close()
            store.move(f"{root}/.{current}-{attempt}", f"{root}/{current}")

        for batch in batches:
            rows = []
            for slot, shard, doc, n_ids, packed in batch.itertuples(index=False):
                name = f"shard-{shard:08d}.bin"
                if name != current:
                    if out:
                        finish()
                    current = name
                    out = store.open_output_stream(f"{root}/.{current}-{attempt}")
                ids = unpack(packed)
                out.write(ids)
                rows.append((slot, name, slot % shard_sequences * length * 2, doc, n_ids, crc32(ids)))
            yield pd.DataFrame(rows, columns=["slot", "shard", "byte_offset", "first_doc_id", "n_ids", "crc32"])
        if out:
            finish()

    ordered = placed.repartitionByRange(shards, "shard").sortWithinPartitions("slot")
    return stored(ordered.mapInPandas(
        write, "slot long, shard string, byte_offset long, first_doc_id long, n_ids int, crc32 long"), "shard-index")


def write_training_shards(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as training shards below the shared folder; returns the index of their sequences."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sequences = stored(joined_sequences(docs, path, end_id=1, length=SEQUENCE_TOKENS), "sequences")
    return write_shards(sequences, shared_path(spark, "shards"), SEQUENCE_TOKENS)
