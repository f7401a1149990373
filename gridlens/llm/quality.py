"""Quality scores from a small convolutional network over raw bytes.

Each byte is embedded, learned filters slide over overlapping chunks that together cover the whole
document, each filter keeps its strongest response anywhere in the text, and a logistic layer combines the
responses into one probability. The network is trained here, in numpy, and applied to Arrow batches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from gridlens.llm.arrow import row_slices, with_text_column

WIDTH, STEP, EMBEDDED, FILTERS = 8, 2, 4, 24
SLICE = 1 << 18


def chunk_spans(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """First chunk of each row and the one after its last, in a layout where no row's chunk reaches another row.

    A chunk starts at every `STEP` bytes of the row, the last ones reach into zeros that follow it.
    """
    sizes = np.maximum(-(-np.diff(offsets) // STEP), 1)
    ends = np.cumsum(sizes + WIDTH // STEP - 1)
    starts = ends - sizes - WIDTH // STEP + 1
    return starts, starts + sizes, int(ends[-1])


def padded(flat: np.ndarray, offsets: np.ndarray, starts: np.ndarray, chunks: int) -> np.ndarray:
    """The rows' bytes in the layout of `chunk_spans`, with zero bytes between rows."""
    out = np.zeros(chunks * STEP + WIDTH, np.uint8)
    shift = np.repeat(starts * STEP - offsets[:-1], np.diff(offsets))
    out[np.arange(len(flat)) + shift] = flat
    return out


def strongest(responses: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Greatest response of each filter over each span of chunks. All spans end before the last chunk."""
    return np.maximum.reduceat(responses, np.stack([starts, ends], 1).ravel(), axis=0)[::2]


def chunk_view(embedded: np.ndarray, chunks: int) -> np.ndarray:
    """Overlapping chunks of embedded bytes, one per row, without copying."""
    row, column = embedded.strides
    return np.lib.stride_tricks.as_strided(embedded, (chunks, WIDTH * EMBEDDED), (row * STEP, column), writeable=False)


@dataclass
class QualityModel:
    """Byte embedding, filters, and the logistic layer over the pooled filter responses."""

    embedding: np.ndarray
    filters: np.ndarray
    shift: np.ndarray
    weights: np.ndarray
    bias: float

    def probabilities(self, flat: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of each row, from its own bytes alone; an empty row is scored from the padding."""
        out = np.zeros(len(offsets) - 1)
        for first, last in row_slices(offsets, SLICE):
            # A row longer than the slice is convolved piece by piece, so memory stays bounded.
            best = np.full((last - first, FILTERS), -np.inf, np.float32)
            for at in range(offsets[first], max(offsets[last], offsets[first] + 1), SLICE):
                bounds = np.clip(offsets[first : last + 1], at, at + SLICE + WIDTH - STEP) - at
                starts, ends, chunks = chunk_spans(bounds)
                bytes_ = padded(flat[at : at + bounds[-1]], bounds, starts, chunks)
                ends = np.minimum(ends, starts + SLICE // STEP)
                best = np.maximum(best, strongest(chunk_view(self.embedding[bytes_], chunks + 1) @ self.filters, starts, ends))
            pooled = np.maximum(best + self.shift, 0)
            out[first:last] = 1 / (1 + np.exp(-np.clip(pooled @ self.weights + self.bias, -60, 60)))
        # Products of large arrays are rounded by their shape; the last digits would depend on the other rows.
        return np.round(out, 5)


def fit(texts: list[str], labels: np.ndarray, *, steps: int = 800, rate: float = 0.01, batch: int = 32, seed: int = 5) -> QualityModel:
    """Train all layers together with Adam over mini-batches of documents.

    Without rows of both classes the model returns the share of label 1 for every text.
    """
    rng = np.random.default_rng(seed)
    p = {
        "embedding": rng.normal(0, 0.5, (256, EMBEDDED)),
        "filters": rng.normal(0, 1 / np.sqrt(WIDTH * EMBEDDED), (WIDTH * EMBEDDED, FILTERS)),
        "shift": np.zeros(FILTERS),
        "weights": rng.normal(0, 0.3, FILTERS),
        "bias": np.zeros(1),
    }
    p = {k: v.astype(np.float32) for k, v in p.items()}
    if len(set(labels.tolist())) < 2:
        share = float(np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99))
        return QualityModel(p["embedding"], p["filters"], p["shift"], np.zeros(FILTERS, np.float32), float(np.log(share / (1 - share))))
    coded = [np.frombuffer(t.encode(), np.uint8) for t in texts]
    first, second = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    step = 0
    for _ in range(max(10, steps * batch // len(coded))):
        order = rng.permutation(len(coded))
        for at in range(0, len(order), batch):
            rows = order[at : at + batch]
            offsets = np.cumsum([0, *(len(coded[r]) for r in rows)])
            starts, ends, chunks = chunk_spans(offsets)
            bytes_ = padded(np.concatenate([coded[r] for r in rows]), offsets, starts, chunks)
            responses = chunk_view(p["embedding"][bytes_], chunks + 1) @ p["filters"]
            best = strongest(responses, starts, ends)
            pooled = np.maximum(best + p["shift"], 0)
            error = (1 / (1 + np.exp(-np.clip(pooled @ p["weights"] + p["bias"], -30, 30))) - labels[rows]) / len(rows)
            back = error[:, None] * p["weights"] * (pooled > 0)
            # Only the chunk that won the pooling passes its error on.
            won = np.array([s + responses[s:e].argmax(0) for s, e in zip(starts, ends, strict=True)])
            seen = bytes_[won[..., None] * STEP + np.arange(WIDTH)]
            inputs = p["embedding"][seen].reshape(len(rows), FILTERS, -1)
            embedding = np.zeros_like(p["embedding"])
            np.add.at(embedding, seen, (back[..., None] * p["filters"].T).reshape(*seen.shape, EMBEDDED))
            slopes = {
                "embedding": embedding,
                "filters": np.einsum("rf,rfi->if", back, inputs),
                "shift": back.sum(0),
                "weights": pooled.T @ error,
                "bias": error.sum(keepdims=True),
            }
            step += 1
            for k, slope in slopes.items():
                first[k] += 0.1 * (slope - first[k])
                second[k] += 0.001 * (slope**2 - second[k])
                p[k] -= (rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return QualityModel(p["embedding"], p["filters"], p["shift"], p["weights"], float(p["bias"][0]))


def score(docs: DataFrame, model: QualityModel, *, text: str = "text", name: str = "score", keep_text: bool = True) -> DataFrame:
    """`docs` with the probability, from 0 to 1, that each whole text is of good quality.

    A score depends on the row's text alone. Null and empty texts get the score of a text without content, long texts
    are read to their end. A column already called `name` is replaced, all others pass, and repeated rows stay.
    """
    return with_text_column(docs, text, name, T.DoubleType(), model.probabilities, drop=[] if keep_text else [text])
