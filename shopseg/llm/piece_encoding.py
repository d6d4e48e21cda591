"""Encoding texts with a SentencePiece BPE model, and decoding ids back to text.

A BPE encoding has a useful property: the encoding of a text, cut after any of its
tokens, is the encoding of that shorter text. So every prefix of a text has exactly
one possible last token, and a table of these last tokens, filled from left to
right, holds the whole encoding. An automaton lists the pieces that end at a
position; the right one is the piece that can stand after the last token of the
prefix before it. Reading the table from the end gives the ids. The time is linear
in the length of the text, also for very long words.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
#: Encoded words and tested pairs of pieces kept for reuse in each Python worker (about 200 bytes each).
WORD_CACHE = 250_000
PAIR_CACHE = 1 << 18


class PieceModel:
    """The pieces, merges and decoding table of one SentencePiece BPE model file.

    Supports models that keep the text as it is (identity normalisation), put a
    space before it and fall back to bytes; others are refused.
    """

    def __init__(self, path: str):
        import ahocorasick
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as f:
            model.ParseFromString(f.read())
        norm, kinds = model.normalizer_spec, {p.type for p in model.pieces}
        if (model.trainer_spec.model_type != 2 or not model.trainer_spec.byte_fallback or norm.precompiled_charsmap
                or not norm.add_dummy_prefix or norm.remove_extra_whitespaces or kinds - {NORMAL, UNKNOWN, CONTROL, BYTE}):
            raise ValueError(f"{path}: only byte-fallback BPE models with identity normalisation are supported")
        self.score = {p.piece: p.score for p in model.pieces if p.type == NORMAL}
        self.packed = {p.piece: _packed(i) for i, p in enumerate(model.pieces) if p.type == NORMAL}
        self.byte_ids = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == BYTE}
        self.end_id = next(i for i, p in enumerate(model.pieces) if p.piece == "</s>")
        self.unknown_id = next(i for i, p in enumerate(model.pieces) if p.type == UNKNOWN)
        self.surface = [{NORMAL: p.piece.replace(SPACE, " "), UNKNOWN: model.trainer_spec.unk_surface}.get(p.type, "")
                        .encode() for p in model.pieces]
        self.bytes_of = {i: b for b, i in self.byte_ids.items()}
        #: Words are encoded one by one if no piece goes on behind a word's end, lines if no piece holds a line break.
        joined = any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.score)
        lines = not any("\n" in p for p in self.score)
        self.segments = re.compile("(?s:.+)" if joined else "\n| *[^ \n]+| +" if lines else " +[^ ]*").findall
        self.automaton = ahocorasick.Automaton()
        for piece in self.score:
            if self._steps(piece)[1][-1] == piece:
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.fits = lru_cache(maxsize=PAIR_CACHE)(self._fits)
        self.steps = lru_cache(maxsize=None)(self._steps)
        self.words: dict[str, bytes] = {}

    def _steps(self, piece: str):
        """How a piece grows by merges: each merge's score, and the first and last symbol before and after it."""
        parts = list(piece)
        scores, firsts, lasts = [], [parts[0]], [parts[-1]]
        while len(parts) > 1:
            best, at = None, 0
            for i in range(len(parts) - 1):
                score = self.score.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            scores.append(best)
            firsts.append(parts[0])
            lasts.append(parts[-1])
        return scores, firsts, lasts

    def _fits(self, left: str, right: str) -> bool:
        """Whether the merges inside two neighbours end before any merge across their border."""
        a, _, ends = self.steps(left)
        b, starts, _ = self.steps(right)
        i = j = 0
        while True:
            across = self.score.get(ends[i] + starts[j])
            x = a[i] if i < len(a) else None
            y = b[j] if j < len(b) else None
            if across is not None and (x is None or across > x) and (y is None or across >= y):
                return False
            if x is None and y is None:
                return True
            if y is None or x is not None and x >= y:
                i += 1
            else:
                j += 1

    def _encode_segment(self, segment: str) -> bytes:
        text = segment.replace(" ", SPACE)
        last: list[str | None] = [None] * (len(text) + 1)
        fits = self.fits
        for at, piece in self.automaton.iter(text):
            if last[at + 1] is None:
                start = at + 1 - len(piece)
                if not start or fits(last[start] or text[start - 1], piece):
                    last[at + 1] = piece
        ids, end = [], len(text)
        while end:
            piece = last[end] or text[end - 1]  # without a piece: a character outside the vocabulary
            ids.append(self.packed.get(piece) or self._byte_ids(piece))
            end -= len(piece)
        return b"".join(ids[::-1])

    def _byte_ids(self, character: str) -> bytes:
        return b"".join(_packed(self.byte_ids[b]) for b in character.encode())

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian 32-bit integers, without an end id."""
        if not text:
            return b""
        text = " " + text.replace(SPACE, " ")
        segments = self.segments(text)
        words = self.words
        try:
            return b"".join([words[s] for s in segments])
        except KeyError:
            if len(words) > WORD_CACHE:
                words.clear()
            return b"".join([words.get(s) or self._remember(s) for s in segments])

    def _remember(self, segment: str) -> bytes:
        ids = self._encode_segment(segment)
        if len(segment) < 64:
            self.words[segment] = ids
        return ids

    def decode(self, ids) -> str:
        """The text of a list of ids; control ids give nothing, broken bytes the replacement character."""
        ids = ids.tolist() if isinstance(ids, np.ndarray) else list(ids)
        if self.bytes_of.keys().isdisjoint(ids):
            text = b"".join([self.surface[i] for i in ids]).decode()
        else:
            parts, run = [], bytearray()
            for i in ids:
                if i in self.bytes_of:
                    run.append(self.bytes_of[i])
                    continue
                parts.append(_characters(run))
                run.clear()
                parts.append(self.surface[i].decode())
            text = "".join([*parts, _characters(run)])
        first = next((i for i in ids if self.surface[i] or i in self.bytes_of), None)
        return text[1:] if first is not None and first != self.unknown_id and self.surface[first].startswith(b" ") else text


def _packed(number: int) -> bytes:
    return number.to_bytes(4, "little")


def _characters(run: bytearray) -> str:
    """UTF-8 bytes as text, with one replacement character for each byte that is not part of a character."""
    try:
        return run.decode()
    except UnicodeDecodeError:
        out, at = [], 0
        while at < len(run):
            for size in (1, 2, 3, 4):
                try:
                    out.append(run[at:at + size].decode())
                    at += size
                    break
                except UnicodeDecodeError:
                    continue
            else:
                out.append("�")
                at += 1
        return "".join(out)


@lru_cache(maxsize=4)
def load_model(path: str) -> PieceModel:
    return PieceModel(path)


def encode_pieces(text: Column, model_path: str, end: bool = True) -> Column:
    """Token ids (array<int>) of a text column, with the end id after them if ``end``.

    Null and empty texts give only the end id. Texts of any length are encoded
    whole. ``model_path`` must be readable on every executor.
    """
    return F.arrow_udf(lambda texts: _encoded(texts, model_path, end), "array<int>")(text)


def _encoded(texts: pa.Array, model_path: str, end: bool) -> pa.ListArray:
    model = load_model(model_path)
    last = np.array([model.end_id], dtype="<i4").tobytes() if end else b""
    rows = [model.encode(t.as_py()) + last for t in texts]
    offsets = np.zeros(len(rows) + 1, dtype=np.int32)
    np.cumsum([len(r) // 4 for r in rows], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(rows), dtype="<i4")))


def decode_pieces(ids: Column, model_path: str) -> Column:
    """The text of an array of token ids; null stays null."""

    def decode(rows: pd.Series) -> pd.Series:
        model = load_model(model_path)
        return rows.map(lambda r: None if r is None else model.decode(r))

    return F.pandas_udf(decode, "string")(ids)


def round_trip(text: Column, model_path: str) -> Column:
    """A struct of ``ids``, see ``encode_pieces``, and ``decoded``, their text, from one model in each Python worker."""

    def both(texts: pa.Array) -> pa.Array:
        ids, decode = _encoded(texts, model_path, True), load_model(model_path).decode
        numbers, ends = ids.values.to_numpy(), ids.offsets.to_numpy()
        decoded = pa.array([decode(numbers[a:b]) for a, b in zip(ends, ends[1:])], type=pa.string())
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    return F.arrow_udf(both, "struct<ids: array<int>, decoded: string>")(text)


def document_piece_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode it again; digests make two runs comparable without the ids.

    Returns doc_id, n_tokens (end id included), ids_sha256 of the ids in decimal joined
    by spaces, and decoded_sha256 of the decoded text. A null text counts as empty.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    done = docs.select("doc_id", round_trip(F.col("text"), path).alias("trip"))
    return done.select("doc_id", F.size("trip.ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join("trip.ids", " ").cast("binary"), 256).alias("ids_sha256"),
                       F.sha2(F.col("trip.decoded").cast("binary"), 256).alias("decoded_sha256"))
