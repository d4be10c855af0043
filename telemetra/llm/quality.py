"""Quality classifier: a byte-level convolutional network in numpy.

A text is read as UTF-8 bytes, padded to whole blocks of 4. Every chunk of two
neighbouring blocks (8 bytes, overlapping the next chunk by half) is compared
with learned filters; the strongest response of each filter anywhere in the
document is kept, and these maxima give one probability. All chunks of the
whole document take part, whatever its length.

Weights are learned from a bounded sample of labelled rows and sent to the
tasks, a few kilobytes. Null and empty texts are one chunk of padding, so they
get a score too. With no labelled rows of both classes every score is the
share of good labels, or 0.5 without labels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.llm.labelled import in_fold, training_sample
from telemetra.llm.words import grouped

BLOCK = 4
WIDTH = 8
FILTERS = 32


@dataclass
class Network:
    """Byte vectors (256, WIDTH), filters (2 * BLOCK * WIDTH, FILTERS), biases and output weights."""
    vectors: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: float


def _padded(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in whole blocks, each text followed by a block of zeros, and its first block."""
    parts, first, at = [], [], 0
    for text in texts:
        data = text.encode("utf-8", "replace")
        blocks = max(1, -(-len(data) // BLOCK)) + 1
        parts.append(data.ljust(blocks * BLOCK, b"\0"))
        first.append(at)
        at += blocks
    return np.frombuffer(b"".join(parts), dtype=np.uint8), np.array([*first, at])


def _responses(net: Network, data: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Response of every filter to the chunk starting at each block; none across two texts."""
    half = BLOCK * WIDTH
    blocks = net.vectors[data].reshape(-1, half)
    out = blocks @ net.filters[:half]
    out[:-1] += (blocks @ net.filters[half:])[1:]
    out[first[1:] - 1] = -np.inf
    return out


def scores(net: Network, texts: list[str]) -> np.ndarray:
    """Probability of good quality of each text."""
    found = []
    for _, group in grouped(texts, 1 << 20):
        data, first = _padded(group)
        best = np.maximum.reduceat(_responses(net, data, first), first[:-1], axis=0)
        found.append(np.maximum(best + net.bias, 0) @ net.out + net.out_bias)
    return 1 / (1 + np.exp(-np.concatenate(found).astype(float))) if found else np.zeros(0)


def train(texts: list[str], labels: np.ndarray, passes: int = 12, batch: int = 32, rate: float = 0.01,
          seed: int = 3) -> Network:
    """Fit the network with Adam on batches of whole texts."""
    rng = np.random.default_rng(seed)
    share = float(np.clip(labels.mean(), 1e-3, 1 - 1e-3)) if len(labels) else 0.5
    net = Network(rng.normal(0, 0.5, (256, WIDTH)).astype(np.float32),
                  rng.normal(0, 0.2, (2 * BLOCK * WIDTH, FILTERS)).astype(np.float32),
                  np.zeros(FILTERS, np.float32), np.zeros(FILTERS, np.float32), np.log(share / (1 - share)))
    if len(set(labels.tolist())) < 2:
        return net
    net.out = rng.normal(0, 0.1, FILTERS).astype(np.float32)
    params = [net.vectors, net.filters, net.bias, net.out, np.array([net.out_bias])]
    first_moment, second_moment = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    step, steps = 0, passes * -(-len(texts) // batch)
    for _ in range(passes):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            step += 1
            now = rate * (1 - step / (steps + 1))
            for p, m, v, g in zip(params, first_moment, second_moment,
                                  _gradients(net, [texts[i] for i in rows], labels[rows]), strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= now * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
            net.out_bias = float(params[4][0])
    return net


def _gradients(net: Network, texts: list[str], labels: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean log loss; only each filter's strongest chunk of a text receives any."""
    data, first = _padded(texts)
    responses = _responses(net, data, first)
    at = np.array([a + responses[a:b].argmax(0) for a, b in zip(first[:-1], first[1:], strict=True)])
    best = np.take_along_axis(responses, at, 0) + net.bias
    pooled = np.maximum(best, 0)
    error = 1 / (1 + np.exp(-(pooled @ net.out + net.out_bias))) - labels
    error = (error / len(texts)).astype(np.float32)
    back = error[:, None] * net.out * (best > 0)
    chunks = data[at[..., None] * BLOCK + np.arange(2 * BLOCK)]
    filters = np.einsum("tf,tfx->xf", back, net.vectors[chunks].reshape(*at.shape, -1))
    vectors = np.zeros_like(net.vectors)
    np.add.at(vectors, chunks, (back[..., None] * net.filters.T).reshape(*chunks.shape, WIDTH))
    return [vectors, filters + 1e-5 * net.filters, back.sum(0), pooled.T @ error + 1e-4 * net.out,
            np.array([error.sum()])]


def scorer(net: Network) -> Callable[[Column], Column]:
    """A column function giving a text's score."""
    @F.pandas_udf("double")
    def quality_score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(scores(net, texts.fillna("").tolist()), dtype=float)
    return quality_score


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.7,
                   held_out: tuple[int, int] = (4, 2), most_rows: int = 4000, longest: int = 20_000) -> DataFrame:
    """Per row of `docs`: doc_id, held_out, score and predicted.

    `labels` (doc_id, quality) is learned from outside the held-out fold,
    given as (folds, fold), with at most `most_rows` texts of at most
    `longest` characters.
    """
    sample = training_sample(docs, labels, "quality", held_out, most_rows, longest)
    score = scorer(train(sample["text"].tolist(), sample["label"].to_numpy()))
    return (docs.select("doc_id", in_fold(F.col("doc_id"), *held_out).alias("held_out"),
                        score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
