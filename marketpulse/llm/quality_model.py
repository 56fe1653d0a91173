"""A document quality classifier over word vectors made by random indexing.

Every word form owns a sparse random index vector; a word's own vector is the
sum of the index vectors seen next to it anywhere in the corpus.  Words and
their endings are hashed into a table of fixed size, so unseen words share the
vectors of words that end alike.  A document is the mean of its words' vectors,
and a two-layer network with a fitted temperature turns that into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.arrays import SLICE_SCHEMA, in_slices, summed
from marketpulse.llm.blocks import read_table
from marketpulse.llm.words import Words, hash_strings, mix, split_words

BUCKETS = 1 << 14
WIDTH = 48
_NONZERO = 3
_REACH = 2


def _endings(words: Words) -> np.ndarray:
    """Table row of each distinct word: its last three bytes, with case."""
    ends = pc.binary_slice(words.distinct.cast(pa.large_binary()), -3)
    return (hash_strings(ends) % np.uint64(BUCKETS)).astype(np.int64)


def _index_vectors() -> np.ndarray:
    """The sparse random vector of every table row: a few entries of +1 or -1."""
    rng = np.random.default_rng(7)
    vectors = np.zeros((BUCKETS, WIDTH), np.float32)
    for _ in range(_NONZERO):
        vectors[np.arange(BUCKETS), rng.integers(WIDTH, size=BUCKETS)] = rng.choice([-1, 1], BUCKETS)
    return vectors


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """The table of word vectors (BUCKETS x WIDTH) from neighbours in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = _index_vectors()
        total = np.zeros((BUCKETS, WIDTH), np.float64)
        for batch in batches:
            words = split_words(batch.column(0), lower=False)
            rows = _endings(words)[words.codes]
            owner = np.repeat(np.arange(len(words.counts)), words.counts)
            pairs = np.zeros(0, np.int64)
            for gap in range(1, _REACH + 1):
                near = owner[gap:] == owner[:-gap]
                a, b = rows[gap:][near], rows[:-gap][near]
                pairs = np.concatenate([pairs, a * BUCKETS + b, b * BUCKETS + a])
            pairs, times = np.unique(pairs, return_counts=True)
            if len(pairs):
                word, near = pairs // BUCKETS, pairs % BUCKETS
                first = np.flatnonzero(np.diff(word, prepend=-1))
                for at in range(0, WIDTH, 8):
                    part = vectors[near, at:at + 8] * times[:, None]
                    total[word[first], at:at + 8] += np.add.reduceat(part, first)
        yield from in_slices(total, 8)

    table = summed(docs.select(text_col).mapInArrow(count, SLICE_SCHEMA), np.float64, (BUCKETS, WIDTH))
    size = np.linalg.norm(table, axis=1, keepdims=True)
    context = table / np.maximum(size, 1e-9)
    return np.hstack([context, _index_vectors() / np.sqrt(_NONZERO)]).astype(np.float32)


def pool(text: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector of each text; zeros for texts without words."""
    words = split_words(text, lower=False)
    rows = _endings(words)[words.codes]
    owner = np.repeat(np.arange(len(words.counts)), words.counts)
    pairs, times = np.unique(owner * BUCKETS + rows, return_counts=True)
    pooled = np.zeros((len(words.counts), vectors.shape[1]), np.float32)
    if len(pairs):
        doc = pairs // BUCKETS
        first = np.flatnonzero(np.diff(doc, prepend=-1))
        for at in range(0, len(first), 512):
            ends = first[at + 512] if at + 512 < len(first) else len(pairs)
            part = slice(first[at], ends)
            values = vectors[pairs[part] % BUCKETS] * times[part, None]
            pooled[doc[first[at:at + 512]]] = np.add.reduceat(values, first[at:at + 512] - first[at])
    return pooled / np.maximum(words.counts, 1).astype(np.float32)[:, None]


@dataclass
class Network:
    """Standardised inputs, one hidden layer, and a temperature for the output."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        inner = np.tanh((x - self.mean) / self.scale @ self.hidden + self.hidden_bias)
        return inner @ self.out + self.out_bias

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -40, 40)))


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 32, steps: int = 1500, decay: float = 1e-4) -> Network:
    """Adam on four fifths of the rows; the rest set the temperature.  One label only gives a constant."""
    rng = np.random.default_rng(11)
    order = rng.permutation(len(y))
    held, used = order[:len(y) // 5], order[len(y) // 5:]
    width = x.shape[1]
    net = Network(x.mean(0) if len(y) else np.zeros(width), np.maximum(x.std(0), 1e-3) if len(y) else np.ones(width),
                  rng.normal(0, width ** -0.5, (width, hidden)), np.zeros(hidden), np.zeros(hidden), 0.0)
    if len(np.unique(y)) < 2 or len(held) < 10:
        share = (y.sum() + 1) / (len(y) + 2)
        net.out_bias = float(np.log(share / (1 - share)))
        return net
    params = [net.hidden, net.hidden_bias, net.out, np.zeros(1)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    z = (x - net.mean) / net.scale
    for step in range(1, steps + 1):
        pick = used[rng.integers(len(used), size=256)]
        inner = np.tanh(z[pick] @ params[0] + params[1])
        error = (1 / (1 + np.exp(-(inner @ params[2] + params[3]))) - y[pick]) / len(pick)
        back = np.outer(error, params[2]) * (1 - inner ** 2)
        for p, g, (m, v) in zip(params, (z[pick].T @ back, back.sum(0), inner.T @ error, error.sum(keepdims=True)), moments):
            g = g + decay * p
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    net.out_bias = float(params[3][0])
    logits, truth = net.logits(x[held]), y[held]
    grid = np.geomspace(0.25, 8, 60)
    losses = [np.mean(np.logaddexp(0, np.where(truth == 1, -logits, logits) / t)) for t in grid]
    net.temperature = float(grid[int(np.argmin(losses))])
    return net


def train_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        label_col: str = "quality", max_rows: int = 20_000) -> tuple[np.ndarray, Network]:
    """Word vectors from all ``docs`` and a network from at most ``max_rows`` labelled rows.

    The labelled rows are those with the smallest id hashes.  Rows with a null id or
    label are not used.
    """
    vectors = word_vectors(docs, text_col)
    known = (labels.select(F.col(id_col).alias("d"), F.col(label_col).cast("double").alias("y")).dropna().distinct()
             .orderBy(F.xxhash64("d"), "d", "y").limit(max_rows))
    rows = docs.select(F.col(id_col).alias("d"), F.col(text_col).alias("text")).join(known, "d").select("text", "y")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pooled = pool(batch.column(0), vectors)
            yield pa.RecordBatch.from_arrays([pa.array([v.tobytes() for v in pooled], pa.binary()), batch.column(1)], ["x", "y"])

    got = rows.mapInArrow(features, "x binary, y double").collect()
    got.sort(key=lambda r: (r["x"], r["y"]))
    x = np.array([np.frombuffer(r["x"], np.float32) for r in got], np.float64).reshape(len(got), vectors.shape[1])
    return vectors, fit_network(x, np.array([r["y"] for r in got], np.float64))


def score_quality(docs: DataFrame, vectors: np.ndarray, network: Network, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; null and empty texts get the score of a zero vector."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(network.probability(pool(batch.column(1), vectors)), pa.float64())],
                ["doc_id", "score"])

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        score, f"doc_id {id_type}, score double")


def quality_scores(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Quality of every document; a fourth of the labels, fixed by a checksum of the id, is never learnt from."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    vectors, network = train_quality_model(docs, labels.where(~held_out))
    return score_quality(docs, vectors, network).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
