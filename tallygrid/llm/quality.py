"""Text quality scores from a small convolutional network over bytes.

A text is cut into overlapping chunks that cover all of it. Bytes are embedded, learned
filters run over each chunk, and the largest response of each filter describes the chunk.
A dense layer turns this into the chunk's evidence; the mean over all chunks, through a
logistic function, is the probability that the text is good.

The network is written in numpy and fitted on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrid.llm import text
from tallygrid.llm.labelled import labelled_sample

THRESHOLD = 0.3

# Labelled documents that the network is fitted on, at most.
SAMPLE_TEXTS = 6000

CHUNK_BYTES, CHUNK_STEP = 512, 384
EMBEDDING, WIDTH, STRIDE, FILTERS, HIDDEN = 6, 8, 4, 32, 16

# In each step of the fit a text is represented by this many of its chunks.
_DRAWN_CHUNKS = 6
_BATCH_TEXTS = 48
_BLOCK_CHUNKS = 256

Network = dict[str, np.ndarray]


def chunks(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, first byte and size of every chunk; an empty text has one empty chunk."""
    sizes = np.diff(bounds)
    count = 1 + np.maximum(0, -(-(sizes - CHUNK_BYTES) // CHUNK_STEP))
    owner = np.repeat(np.arange(len(sizes)), count)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    start = bounds[owner] + nth * CHUNK_STEP
    return owner, start, np.minimum(CHUNK_BYTES, bounds[owner + 1] - start)


def _bytes(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Chunks as rows, filled up with zero bytes."""
    at = np.arange(CHUNK_BYTES)
    padded = np.append(data, np.uint8(0))
    return np.where(at < size[:, None], padded[np.minimum(start[:, None] + at, len(data))], np.uint8(0))


def _windows(net: Network, rows: np.ndarray) -> np.ndarray:
    embedded = net["bytes"][rows].reshape(len(rows), -1)
    view = np.lib.stride_tricks.sliding_window_view(embedded, WIDTH * EMBEDDING, axis=1)
    return view[:, :: STRIDE * EMBEDDING]


def _responses(net: Network, windows: np.ndarray) -> np.ndarray:
    n, places, width = windows.shape
    return (windows.reshape(n * places, width) @ net["filters"]).reshape(n, places, FILTERS)


def _evidence(net: Network, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    active = np.maximum(pooled + net["bias"], 0)
    hidden = np.maximum(active @ net["dense"] + net["dense_bias"], 0)
    return active, hidden, hidden @ net["out"] + net["out_bias"]


def _new_network(random: np.random.Generator, prior: float) -> Network:
    def normal(*shape: int, scale: float) -> np.ndarray:
        return (random.standard_normal(shape) * scale).astype(np.float32)

    return {
        "bytes": normal(256, EMBEDDING, scale=0.5),
        "filters": normal(WIDTH * EMBEDDING, FILTERS, scale=(WIDTH * EMBEDDING) ** -0.5),
        "bias": np.zeros(FILTERS, np.float32),
        "dense": normal(FILTERS, HIDDEN, scale=(2 / FILTERS) ** 0.5),
        "dense_bias": np.zeros(HIDDEN, np.float32),
        "out": normal(HIDDEN, scale=0.1),
        "out_bias": np.array([prior], np.float32),
    }


def _slopes(net: Network, rows: np.ndarray, label: np.ndarray) -> Network:
    """Gradient of the log loss for texts given as ``_DRAWN_CHUNKS`` consecutive rows each."""
    windows = _windows(net, rows)
    responses = _responses(net, windows)
    best = responses.argmax(1)
    active, hidden, value = _evidence(net, np.take_along_axis(responses, best[:, None], 1)[:, 0])
    mean = value.reshape(len(label), -1).mean(1)
    error = (1 / (1 + np.exp(-mean)) - label) / len(label)
    by_chunk = np.repeat(error / _DRAWN_CHUNKS, _DRAWN_CHUNKS).astype(np.float32)
    slope: Network = {"out": hidden.T @ by_chunk, "out_bias": by_chunk.sum(keepdims=True)}
    to_hidden = by_chunk[:, None] * net["out"] * (hidden > 0)
    slope["dense"], slope["dense_bias"] = active.T @ to_hidden, to_hidden.sum(0)
    to_filter = (to_hidden @ net["dense"].T) * (active > 0)
    slope["bias"] = to_filter.sum(0)
    # Only the window with the largest response of a filter takes part in its slope.
    chosen = windows[np.arange(len(rows))[:, None], best]
    slope["filters"] = np.einsum("cfw,cf->wf", chosen, to_filter)
    to_window = (to_filter[:, :, None] * net["filters"].T).reshape(-1, EMBEDDING)
    at = best[:, :, None] * STRIDE + np.arange(WIDTH)
    seen = rows[np.arange(len(rows))[:, None, None], at].ravel()
    slope["bytes"] = np.stack([np.bincount(seen, to_window[:, e], 256) for e in range(EMBEDDING)], 1).astype(np.float32)
    return slope


def fit(column: pa.ChunkedArray, label: np.ndarray, steps: int = 1200, seed: int = 11) -> Network:
    """Fit the network to labelled texts by Adam; without both classes it stays at their share."""
    random = np.random.default_rng(seed)
    share = (label.sum() + 0.5) / (len(label) + 1)
    net = _new_network(random, float(np.log(share / (1 - share))))
    if len(np.unique(label)) < 2:
        net["out"][:] = 0
        return net
    data, bounds = text.byte_view(column)
    owner, start, size = chunks(data, bounds)
    count = np.bincount(owner, minlength=len(label))
    first = np.cumsum(count) - count
    speed = {k: np.zeros_like(v) for k, v in net.items()}
    spread = {k: np.zeros_like(v) for k, v in net.items()}
    for step in range(steps):
        docs = random.integers(0, len(label), _BATCH_TEXTS)
        drawn = (first[docs, None] + random.integers(0, 1 << 30, (_BATCH_TEXTS, _DRAWN_CHUNKS)) % count[docs, None]).ravel()
        slope = _slopes(net, _bytes(data, start[drawn], size[drawn]), label[docs])
        rate = 4e-3 * (1 - step / steps)
        for k, g in slope.items():
            speed[k] = 0.9 * speed[k] + 0.1 * g
            spread[k] = 0.99 * spread[k] + 0.01 * g * g
            fair = (1 - 0.9 ** (step + 1)), (1 - 0.99 ** (step + 1))
            net[k] = net[k] - rate * (speed[k] / fair[0]) / (np.sqrt(spread[k] / fair[1]) + 1e-8)
    return {k: v.astype(np.float32) for k, v in net.items()}


def score(column: pa.Array | pa.ChunkedArray, net: Network) -> np.ndarray:
    """Probability that each text is good, from all of its chunks."""
    data, bounds = text.byte_view(column)
    owner, start, size = chunks(data, bounds)
    value = np.empty(len(owner))
    for a in range(0, len(owner), _BLOCK_CHUNKS):
        own = slice(a, a + _BLOCK_CHUNKS)
        responses = _responses(net, _windows(net, _bytes(data, start[own], size[own])))
        value[own] = _evidence(net, responses.max(1))[2]
    mean = np.bincount(owner, value) / np.bincount(owner)
    return 1 / (1 + np.exp(-np.clip(mean, -50, 50)))


def _scores(net: Network) -> Callable:
    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text.text_slices(batch):
                yield rows.drop_columns(["text"]).append_column("score", pa.array(score(rows["text"], net)))

    return scores


def quality_scores(docs: DataFrame, net: Network) -> DataFrame:
    """``doc_id, score`` for every row of ``docs(doc_id, text)``.

    A null or empty text is scored as one chunk without content. Repeated rows and rows
    without an id are each scored. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(_scores(net), "doc_id long, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every text of the ``documents`` table.

    The network learns from the ``labels`` table without every fifth document by checksum
    of its id.
    """
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    sample = labelled_sample(docs, labels.where(~held_out).select("doc_id", F.col("quality").alias("label")), SAMPLE_TEXTS)
    scores = quality_scores(docs, fit(sample["text"], np.asarray(sample["label"])))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
