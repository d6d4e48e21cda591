"""A small convolutional network over bytes that scores the quality of a text.

A text's bytes are cut into overlapping chunks that cover all of it. Learned filters run over
each chunk; their highest and mean responses give the chunk a few hidden features, the highest
of each over all chunks describe the text, and a logistic unit turns them into one probability.
So a bad passage shows wherever it stands. The network is small enough for numpy, in training
and in scoring.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK, OVERLAP = 512, 64
STEP, DIMS, FILTERS, HIDDEN = 4, 8, 32, 16
#: Labelled texts to learn from, of each class at most.
TRAIN_ROWS = 1200
#: Chunks that go through the network together.
TOGETHER = 64
STEPS, BATCH, RATE, SEED = 700, 32, 3e-3, 17
KEEP_SCORE = 0.7

Weights = dict[str, np.ndarray]


def chunks_of(text: str | None) -> np.ndarray:
    """A text's bytes as rows of ``CHUNK``; the last row ends with the text, a short text is filled up with zeros."""
    data = np.frombuffer((text or "").encode(), dtype=np.uint8)
    if len(data) <= CHUNK:
        return np.pad(data, (0, CHUNK - len(data)))[None]
    starts = np.append(np.arange(0, len(data) - CHUNK, CHUNK - OVERLAP), len(data) - CHUNK)
    return np.lib.stride_tricks.sliding_window_view(data, CHUNK)[starts]


def new_weights(rng: np.random.Generator) -> Weights:
    shapes = {"bytes": (256, DIMS), "near": (STEP * DIMS, FILTERS), "far": (STEP * DIMS, FILTERS), "bias": (FILTERS,),
              "mix": (2 * FILTERS, HIDDEN), "mix_bias": (HIDDEN,), "out": (HIDDEN,), "out_bias": (1,)}
    return {k: (np.zeros(s) if "bias" in k else rng.normal(0, 0.5 if k == "bytes" else s[0] ** -0.5, s)).astype(np.float32)
            for k, s in shapes.items()}


def _forward(w: Weights, chunks: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    """Responses of every layer; ``starts`` are the first chunks of the texts."""
    n = len(chunks)
    blocks = w["bytes"][chunks].reshape(n, CHUNK // STEP, STEP * DIMS)
    # A filter sees two neighbouring blocks, so filters overlap by half.
    conv = np.maximum((blocks @ w["near"])[:, :-1] + (blocks @ w["far"])[:, 1:] + w["bias"], 0)
    pooled = np.concatenate([conv.max(axis=1), conv.mean(axis=1)], axis=1)
    hidden = np.maximum(pooled @ w["mix"] + w["mix_bias"], 0)
    text = np.maximum.reduceat(hidden, starts, axis=0)
    score = 1 / (1 + np.exp(-np.clip(text @ w["out"] + w["out_bias"], -30, 30)))
    return {"blocks": blocks, "conv": conv, "pooled": pooled, "hidden": hidden, "text": text, "score": score}


def _hidden(w: Weights, chunks: np.ndarray) -> np.ndarray:
    """Hidden features of any number of chunks, in bounded memory."""
    return np.concatenate([_forward(w, chunks[at:at + TOGETHER], np.array([0]))["hidden"] for at in range(0, len(chunks), TOGETHER)])


def deciding_chunks(w: Weights, texts: list[np.ndarray]) -> list[np.ndarray]:
    """Of each text's chunks those with the highest value of a hidden feature.

    A text's score, and so its gradient, depends on these alone: at most ``HIDDEN`` chunks, however long the text.
    """
    ends = np.cumsum([len(c) for c in texts])[:-1]
    return [c[np.unique(h.argmax(axis=0))] for c, h in zip(texts, np.split(_hidden(w, np.concatenate(texts)), ends))]


def _gradients(w: Weights, chunks: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> Weights:
    """Derivatives of the mean log loss."""
    x, n = _forward(w, chunks, starts), len(chunks)
    error = ((x["score"] - labels) / len(labels)).astype(np.float32)
    text = error[:, None] * w["out"]
    owner = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, n)))
    top = (x["hidden"] == x["text"][owner]) & (x["hidden"] > 0)
    hidden = np.where(top, text[owner], 0)
    pooled = hidden @ w["mix"].T
    conv = np.broadcast_to(pooled[:, None, FILTERS:] / x["conv"].shape[1], x["conv"].shape).copy()
    rows, columns = np.ogrid[:n, :FILTERS]
    conv[rows, x["conv"].argmax(axis=1), columns] += pooled[:, :FILTERS]
    conv *= x["conv"] > 0
    flat, left, right = conv.reshape(-1, FILTERS), x["blocks"][:, :-1], x["blocks"][:, 1:]
    blocks = np.zeros_like(x["blocks"])
    blocks[:, :-1] += conv @ w["near"].T
    blocks[:, 1:] += conv @ w["far"].T
    per_byte, code = blocks.reshape(-1, DIMS), chunks.ravel()
    return {"bytes": np.stack([np.bincount(code, per_byte[:, k], 256) for k in range(DIMS)], axis=1),
            "near": left.reshape(-1, STEP * DIMS).T @ flat, "far": right.reshape(-1, STEP * DIMS).T @ flat,
            "bias": flat.sum(axis=0), "mix": x["pooled"].T @ hidden, "mix_bias": hidden.sum(axis=0),
            "out": x["text"].T @ error, "out_bias": error.sum(keepdims=True)}


def train(texts: list[str | None], labels: list[int]) -> Weights:
    """Fit the network to texts and labels 0 or 1 with Adam; the same input gives the same weights.

    Each step takes as many texts of either class and reads all of them.
    """
    rng = np.random.default_rng(SEED)
    w = new_weights(rng)
    mean, square = {k: np.zeros_like(v) for k, v in w.items()}, {k: np.zeros_like(v) for k, v in w.items()}
    cut, marks = [chunks_of(t) for t in texts], np.array(labels, dtype=np.float32)
    classes = [c for c in (np.flatnonzero(marks == 0), np.flatnonzero(marks == 1)) if len(c)]
    for step in range(1, 1 + STEPS * bool(classes)):
        chosen = np.concatenate([rng.choice(c, BATCH // len(classes)) for c in classes])
        parts = deciding_chunks(w, [cut[i] for i in chosen])
        starts = np.cumsum([0, *map(len, parts)])[:-1]
        for k, g in _gradients(w, np.concatenate(parts), starts, marks[chosen]).items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.001 * (g * g - square[k])
            rate = RATE * (1 - (step - 1) / STEPS) * (1 - 0.999 ** step) ** 0.5 / (1 - 0.9 ** step)
            w[k] -= (rate * mean[k] / (np.sqrt(square[k]) + 1e-8)).astype(np.float32)
    return w


def score_texts(w: Weights, texts: list[str | None]) -> list[float]:
    """Probabilities of whole texts; chunks of several texts, or parts of a long one, go through the network together."""
    best = np.zeros((len(texts), HIDDEN), dtype=np.float32)
    waiting, owners, held = [], [], 0

    def flush():
        chunks, owner = np.concatenate(waiting), np.repeat(owners, [len(c) for c in waiting])
        np.maximum.at(best, owner, _hidden(w, chunks))

    for i, text in enumerate(texts):
        waiting.append(chunks_of(text))
        owners.append(i)
        held += len(waiting[-1])
        if held >= TOGETHER or i == len(texts) - 1:
            flush()
            waiting, owners, held = [], [], 0
    return (1 / (1 + np.exp(-np.clip(best @ w["out"] + w["out_bias"], -30, 30)))).astype(float).tolist()


def quality_score(text: Column, weights: Weights) -> Column:
    """Probability that a text is good; null and empty texts are scored like any other."""
    return F.pandas_udf(lambda texts: pd.Series(score_texts(weights, texts.tolist()), dtype=float), "double")(text)


def held_out(doc_id: Column) -> Column:
    """A quarter of all ids, kept from training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def fit_quality(docs: DataFrame, labels: DataFrame) -> Weights:
    """Train on labelled documents outside the held-out quarter, up to ``TRAIN_ROWS`` of each class by hash of their id.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (0 or 1; others are ignored). Only the texts
    of the chosen rows reach the driver. Without labels the weights are untrained and every score is near 0.5.
    """
    usable = labels.filter("doc_id is not null").filter(~held_out(F.col("doc_id"))).select("doc_id", "quality").distinct()
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = usable.filter("quality = 0").orderBy(*order).limit(TRAIN_ROWS).unionAll(
        usable.filter("quality = 1").orderBy(*order).limit(TRAIN_ROWS))
    rows = sorted(map(tuple, docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text").collect()),
                  key=lambda r: (r[0], r[1], r[2] or ""))
    return train([r[2] for r in rows], [r[1] for r in rows])


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether it was held out from training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    weights = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scores = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), weights).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))
