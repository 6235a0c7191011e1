"""Text quality from a small convolutional network over the bytes of the whole document.

Learned filters slide over the bytes. Their strongest responses are pooled within
overlapping chunks of 512 bytes that cover the document, each chunk is judged by a
small dense layer, and the worst chunk sets the document's probability.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.storage import cut_batches
from runlens.llm.words import pieces, utf8_buffer

STRIDE = 4        # a filter sees 8 bytes, every 4 bytes
BLOCK = 256       # two neighbouring blocks are one chunk
EMBEDDED, FILTERS, HIDDEN = 8, 32, 16
BATCH_ROWS = 64
# Bytes of text scored at a time: the filters' responses take some two hundred times that.
SCORED_BYTES = 1 << 17


def _blocks(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes padded with zeros to whole blocks per text, and the first block of each text."""
    sizes = np.diff(offsets)
    count = (sizes + STRIDE) // BLOCK + 1
    first = np.cumsum(count) - count
    padded = np.zeros(int(count.sum()) * BLOCK + 2 * STRIDE, np.uint8)
    padded[np.arange(len(data)) + np.repeat(first * BLOCK - offsets[:-1], sizes)] = data
    return padded, np.append(first, count.sum())


class ByteConvNet:
    """The network's weights, its scores and its training."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        shapes = {"embed": (256, EMBEDDED), "conv": (2 * STRIDE * EMBEDDED, FILTERS), "conv_bias": (FILTERS,),
                  "dense": (FILTERS + 1, HIDDEN), "dense_bias": (HIDDEN,), "out": (HIDDEN,), "out_bias": (1,)}
        self.w = {name: (rng.standard_normal(shape) * (0.5 if name == "embed" else shape[0] ** -0.5)).astype(np.float32)
                  * (not name.endswith("bias")) for name, shape in shapes.items()}

    def _responses(self, padded: np.ndarray) -> np.ndarray:
        """(blocks, positions, filters) before bias and rectifier."""
        steps = self.w["embed"][padded].reshape(-1, STRIDE * EMBEDDED)
        half = STRIDE * EMBEDDED
        out = steps[:-1] @ self.w["conv"][:half]
        out += steps[1:] @ self.w["conv"][half:]
        return out[:len(out) // (BLOCK // STRIDE) * (BLOCK // STRIDE)].reshape(-1, BLOCK // STRIDE, FILTERS)

    def _chunks(self, peaks: np.ndarray, filled: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Features and hidden values of each chunk: a block and the next one of the same text."""
        ahead = np.minimum(np.arange(len(peaks)) + 1, last)
        both = np.maximum(peaks, peaks[ahead])
        share = np.where(ahead > np.arange(len(peaks)), filled + filled[ahead], filled) / 2
        features = np.hstack([np.maximum(both, 0), share[:, None]]).astype(np.float32)
        return features, np.tanh(features @ self.w["dense"] + self.w["dense_bias"])

    def _judge(self, padded: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        """Logit of the worst chunk of each text, that chunk's number, features and hidden values."""
        peaks = self._responses(padded).max(axis=1) + self.w["conv_bias"]
        filled = (padded[:len(peaks) * BLOCK].reshape(-1, BLOCK) > 0).mean(axis=1)
        features, hidden = self._chunks(peaks, filled, np.repeat(first[1:] - 1, np.diff(first)))
        flaws = hidden @ self.w["out"] + self.w["out_bias"]
        worst = np.maximum.reduceat(flaws, first[:-1])
        at = np.flatnonzero(flaws == np.repeat(worst, np.diff(first)))
        _, one = np.unique(np.searchsorted(first, at, "right") - 1, return_index=True)
        return worst, at[one], features[at[one]], hidden[at[one]]

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of good quality for each text; a null text counts as empty."""
        offsets, data = utf8_buffer(texts)
        out = np.empty(len(texts))
        for i, j in pieces(offsets, SCORED_BYTES):
            padded, first = _blocks(offsets[i:j + 1] - offsets[i], data[offsets[i]:offsets[j]])
            out[i:j] = 1 / (1 + np.exp(np.clip(self._judge(padded, first)[0].astype(float), -30, 30)))
        return out

    def fit(self, texts: pa.Array, good: np.ndarray, steps: int = 600, rate: float = 0.01, seed: int = 7) -> ByteConvNet:
        """Train by Adam on the log loss; gradients flow through each text's worst chunk."""
        rng = np.random.default_rng(seed)
        moments = {name: [np.zeros_like(v), np.zeros_like(v)] for name, v in self.w.items()}
        step = 0
        while step < steps and len(texts):
            order = rng.permutation(len(texts))
            for low in range(0, len(order), BATCH_ROWS):
                rows = order[low:low + BATCH_ROWS]
                step += 1
                pace = rate * max(0.0, 1 - step / steps) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
                for name, slope in self._gradients(texts.take(pa.array(rows)), good[rows]).items():
                    m, v = moments[name]
                    m += 0.1 * (slope - m)
                    v += 0.001 * (slope * slope - v)
                    self.w[name] -= (pace * m / (np.sqrt(v) + 1e-8)).astype(np.float32)
        return self

    def _gradients(self, texts: pa.Array, good: np.ndarray) -> dict[str, np.ndarray]:
        w, n = self.w, len(texts)
        padded, first = _blocks(*utf8_buffer(texts))
        flaw, at, features, hidden = self._judge(padded, first)
        error = (1 / (1 + np.exp(-np.clip(flaw, -30, 30))) - (1 - good)) / n
        inner = (error[:, None] * w["out"]) * (1 - hidden ** 2)
        outer = (inner @ w["dense"].T)[:, :FILTERS] * (features[:, :FILTERS] > 0)
        # the bytes under each filter's strongest response within the chosen chunk
        wide = np.minimum(at[:, None] * BLOCK + np.arange(2 * BLOCK + 2 * STRIDE), len(padded) - 1)
        alone = at + 1 >= first[1:]
        steps = w["embed"][padded[wide]].reshape(n, -1, STRIDE * EMBEDDED)
        half = STRIDE * EMBEDDED
        response = steps[:, :-1] @ w["conv"][:half] + steps[:, 1:] @ w["conv"][half:]
        response[alone, BLOCK // STRIDE:] = -np.inf
        peak = response[:, :2 * BLOCK // STRIDE].argmax(axis=1)
        seen = padded[np.minimum(at[:, None, None] * BLOCK + peak[:, :, None] * STRIDE + np.arange(2 * STRIDE), len(padded) - 1)]
        window = w["embed"][seen].reshape(n, FILTERS, -1)
        back = (outer[:, :, None] * w["conv"].T[None]).reshape(-1, EMBEDDED)
        embed = np.zeros_like(w["embed"])
        np.add.at(embed, seen.ravel(), back)
        return {"embed": embed, "conv": np.einsum("nf,nfk->kf", outer, window), "conv_bias": outer.sum(axis=0),
                "dense": features.T @ inner, "dense_bias": inner.sum(axis=0),
                "out": hidden.T @ error, "out_bias": np.array([error.sum()])}


def fit_quality(labelled: DataFrame) -> ByteConvNet:
    """Fit the network on the rows of (doc_id, text, quality), all of which the driver reads: bound them first.

    Rows with a null label are left out. With no labelled rows at all the network is untrained.
    """
    rows = (labelled.where("quality is not null")
            .select("doc_id", F.col("text").cast("string"), F.col("quality").cast("double"))
            .toPandas().sort_values("doc_id"))
    texts = pa.array(rows["text"].where(rows["text"].notna(), None).tolist(), pa.string())
    return ByteConvNet().fit(texts, rows["quality"].to_numpy())


def score_quality(docs: DataFrame, model: ByteConvNet, score: str = "score") -> DataFrame:
    """``docs`` with the probability of good quality; null and empty texts are scored like any other.

    A column already named ``score`` is replaced.
    """
    docs = docs.drop(score)
    at = docs.columns.index("text")

    def run(batches):
        for batch in cut_batches(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.scores(batch.column(at)))],
                                             [*batch.schema.names, score])

    return docs.mapInArrow(run, docs.select("*", F.lit(0.0).alias(score)).schema)
