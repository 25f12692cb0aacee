"""Text quality by a byte-level convolutional network in numpy.

A text's UTF-8 bytes are cut into overlapping chunks that cover all of it. Learned filters slide over
each chunk and keep their strongest response there. The mean, the spread and the greatest of these over
all chunks feed one logistic unit, whose output is the probability that the text is good. The spread tells
repetitive text, where all chunks look alike.

The network is trained on a bounded sample of labelled texts: at most `MAX_TEXTS` of up to `MAX_BYTES`
each, drawn by a hash of their ids. Every text is scored whole, whatever its length. Null texts count
as empty. An empty text is one chunk of padding and gets a score like any other. Without labels of both
kinds nothing can be learned, and every score is the share of good labels, or 0.5 without any.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK, WIDTH, STEP = 128, 8, 2  # bytes in a chunk, under a filter, and between two places of a filter
FILTERS = 24
OVERLAP = WIDTH - STEP  # bytes shared by neighbouring chunks, so that every place lies in one of them
MAX_TEXTS, MAX_BYTES = 4000, 16_384
EPOCHS, BATCH, RATE = 12, 64, 0.01
SCORE_CHUNKS = 256

# A byte as a filter sees it: its eight bits as -1 or 1, and padding as zeros.
BITS = np.zeros((257, 8), np.float32)
BITS[:256] = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1
PADDING = 256


def chunked(text: bytes) -> np.ndarray:
    """The chunks of a text, one a row, the last one padded."""
    stride = CHUNK - OVERLAP
    rows = max(1, math.ceil((len(text) - OVERLAP) / stride))
    padded = np.full(rows * stride + OVERLAP, PADDING, np.uint16)
    padded[: len(text)] = np.frombuffer(text, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::stride]


def _places(chunks: np.ndarray) -> np.ndarray:
    """What a filter sees at each of its places in each chunk."""
    seen = np.lib.stride_tricks.sliding_window_view(BITS[chunks].reshape(len(chunks), -1), WIDTH * 8, axis=1)
    return np.ascontiguousarray(seen[:, :: STEP * 8])


class Network:
    """Filters and the weights of the unit that joins their pooled responses."""

    def __init__(self, share: float = 0.5):
        draw = np.random.default_rng(7)
        self.filters = draw.normal(0, 0.15, (WIDTH * 8, FILTERS)).astype(np.float32)
        self.offsets = np.zeros(FILTERS, np.float32)
        self.weights = np.zeros(3 * FILTERS, np.float32)
        self.bias = np.array([math.log(share / (1 - share))], np.float32)

    def responses(self, chunks: np.ndarray) -> np.ndarray:
        """Each filter's strongest response in each chunk, between 0 and 1 after squashing."""
        best = [
            (_places(chunks[at : at + SCORE_CHUNKS]) @ self.filters).max(1)
            for at in range(0, len(chunks), SCORE_CHUNKS)
        ]
        return np.tanh(np.maximum(np.concatenate(best) + self.offsets, 0))

    def pooled(self, responses: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Mean, spread and greatest of the responses over the chunks of each text; `starts` are the texts' first chunks."""
        counts = np.diff(starts, append=len(responses))[:, None]
        mean = np.add.reduceat(responses, starts) / counts
        spread = np.sqrt(np.maximum(np.add.reduceat(responses**2, starts) / counts - mean**2, 0) + 1e-4)
        return np.hstack([mean, spread, np.maximum.reduceat(responses, starts)])

    def probability(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(pooled @ self.weights + self.bias)))

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The probability that each text is good."""
        chunks = [chunked(t) for t in texts]
        starts = np.cumsum([0] + [len(c) for c in chunks[:-1]])
        return self.probability(self.pooled(self.responses(np.concatenate(chunks)), starts))


def _gradients(net: Network, chunks: np.ndarray, starts: np.ndarray, labels: np.ndarray, worth: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean log loss by filters, offsets, weights and bias; `worth` is each text's weight in it.

    A filter learns only from the place of its strongest response in each chunk.
    """
    seen = _places(chunks)
    raw = seen @ net.filters
    where = raw.argmax(1)
    best = np.take_along_axis(raw, where[:, None], 1)[:, 0] + net.offsets
    responses = np.tanh(np.maximum(best, 0))
    pooled = net.pooled(responses, starts)
    error = worth * (net.probability(pooled) - labels) / len(labels)
    by_mean, by_spread, by_most = np.split(error[:, None] * net.weights, 3, axis=1)
    counts = np.diff(starts, append=len(chunks))
    of_text = np.repeat(np.arange(len(starts)), counts)
    mean, spread, most = np.split(pooled, 3, axis=1)
    apart = (responses - mean[of_text]) / spread[of_text]
    greatest = (responses == most[of_text]).astype(np.float32)
    greatest /= np.add.reduceat(greatest, starts)[of_text]  # equal chunks share it
    back = (by_mean[of_text] + by_spread[of_text] * apart) / counts[of_text, None] + by_most[of_text] * greatest
    back *= (best > 0) * (1 - responses**2)
    strongest = seen[np.arange(len(chunks))[:, None], where]
    return [np.einsum("cfw,cf->wf", strongest, back), back.sum(0), error @ pooled, error.sum(keepdims=True)]


def fit(texts: list[bytes], labels: list[int]) -> Network:
    """A network trained on texts and their labels (1 for good) by Adam. Both labels weigh the same in all."""
    truth = np.array(labels, np.float32)
    if not len(truth) or truth.min() == truth.max():
        return Network(float(np.clip(truth.mean(), 1e-6, 1 - 1e-6)) if len(truth) else 0.5)
    net = Network()
    worth = np.where(truth == 1, 0.5 / truth.mean(), 0.5 / (1 - truth.mean())).astype(np.float32)
    chunks = [chunked(t) for t in texts]
    parameters = [net.filters, net.offsets, net.weights, net.bias]
    first, second = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    draw, step = np.random.default_rng(3), 0
    for epoch in range(EPOCHS):
        order = draw.permutation(len(texts))
        rate = RATE * (1 - epoch / EPOCHS)
        for at in range(0, len(order), BATCH):
            some = order[at : at + BATCH]
            rows = [chunks[i] for i in some]
            starts = np.cumsum([0] + [len(r) for r in rows[:-1]])
            step += 1
            found = _gradients(net, np.concatenate(rows), starts, truth[some], worth[some])
            for p, m, v, g in zip(parameters, first, second, found):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def train(docs: DataFrame, labels: DataFrame, known: Column, max_texts: int = MAX_TEXTS) -> Network:
    """A network learned from `docs` (`doc_id`, `text`) and `labels` (`doc_id`, `quality`) where `known` holds.

    The sample is drawn by the `max_texts` smallest hashes of labelled ids. Null labels and null ids are
    left out, and so are texts over `MAX_BYTES`. It is collected to the driver, at most `max_texts * MAX_BYTES`
    bytes. An id with several labels counts as good if one of them says so.
    """
    marked = labels.where(known & F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    drawn = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts)
    sample = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("data"))
        .where(F.length("data") <= MAX_BYTES)
        .join(F.broadcast(drawn), "doc_id")
        .groupBy("doc_id")
        .agg(F.min("data").alias("data"), F.first("quality").alias("quality"))
        .orderBy("doc_id")
        .toArrow()
    )
    return fit(sample["data"].to_pylist(), sample["quality"].to_pylist())


def _groups(texts: pa.Array, most: int = 1 << 20) -> Iterator[list[bytes]]:
    """Texts in groups of some `most` bytes, a longer one on its own."""
    group, size = [], 0
    for text in texts:
        data = (text.as_py() or "").encode()
        if group and size + len(data) > most:
            yield group
            group, size = [], 0
        group.append(data)
        size += len(data) + CHUNK
    if group:
        yield group


def score(text: Column, net: Network) -> Column:
    """The probability, from 0 to 1, that each text is good."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array((float(p) for group in _groups(texts) for p in net.score(group)), pa.float64())

    return scored(text)
