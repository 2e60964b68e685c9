"""Toxicity scores from a classifier that is regularised by counterfactuals.

A text is described by how often it has certain words and word beginnings; those that set
the labelled classes apart most clearly are the features of a logistic regression. Labelled
texts that mention a group of people are copied with another group's name in its place. A
change of score between the two is penalised in the fit, so the classifier can't learn to
take a neutral mention of a group for an insult.

The fit runs on a bounded sample of labelled texts; every whole text is scored.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrid.llm import text
from tallygrid.llm.labelled import labelled_sample

THRESHOLD = 0.3

# Labelled documents that the classifier is fitted on, at most.
SAMPLE_TEXTS = 6000

FEATURES = 512
PREFIX_BYTES = (5, 6)
_BINS_BITS = 20

# Weight of the penalty on score changes under swapped identity terms.
COUNTERFACTUAL = 5.0

# Terms within a group can stand for each other.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("transgender", "cisgender"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino"),
    ("immigrants", "natives"),
    ("disabled", "healthy"),
    ("old", "young"),
)


class Model(NamedTuple):
    """Hash bins of the features, their weights and the intercept."""

    bins: np.ndarray
    weights: np.ndarray
    intercept: float


def _features(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash bin of each word and word beginning."""
    data, offsets = text.byte_view(column)
    found = text.words(data, offsets, text.after_letters(data))
    keys = np.concatenate([found.key, *text.word_beginnings(data, found, PREFIX_BYTES)])
    bins = (keys >> np.uint64(64 - _BINS_BITS)).astype(np.int64)
    return np.tile(found.text, 1 + len(PREFIX_BYTES)), bins


def _matrix(column: pa.Array | pa.ChunkedArray, n: int, chosen: np.ndarray) -> np.ndarray:
    """Damped counts of the chosen features, a row per text."""
    owner, bins = _features(column)
    place = np.full(1 << _BINS_BITS, -1)
    place[chosen] = np.arange(len(chosen))
    at = place[bins]
    own = at >= 0
    cells = np.bincount(owner[own] * len(chosen) + at[own], minlength=n * len(chosen))
    return np.log1p(cells.reshape(n, len(chosen))).astype(np.float32)


def _choose(texts: pa.Table) -> np.ndarray:
    """The bins whose damped counts differ most between the classes, in standard errors."""
    size = 1 << _BINS_BITS
    sums, squares, number = np.zeros((2, size)), np.zeros(size), np.zeros(2)
    for rows in text.text_slices(texts):
        label = np.asarray(rows["label"])
        owner, bins = _features(rows["text"])
        cells, count = np.unique(owner << _BINS_BITS | bins, return_counts=True)
        owner, bins, value = cells >> _BINS_BITS, cells & (size - 1), np.log1p(count)
        for kind in (0, 1):
            own = label[owner] == kind
            sums[kind] += np.bincount(bins[own], value[own], size)
            number[kind] += np.count_nonzero(label == kind)
        squares += np.bincount(bins, value**2, size)
    clean, toxic = sums / number[:, None]
    variance = squares / number.sum() - (sums.sum(0) / number.sum()) ** 2
    distance = np.abs(toxic - clean) / np.sqrt(np.maximum(variance, 0) + 1e-4)
    return np.sort(np.argsort(-distance, kind="stable")[:FEATURES])


def swap_identities(value: str) -> str:
    """The text with each identity term replaced by the next one of its group."""
    following = {t: group[(i + 1) % len(group)] for group in IDENTITY_TERMS for i, t in enumerate(group)}
    return re.sub(r"[A-Za-z]+", lambda m: following.get(m[0].lower(), m[0]), value)


def fit(texts: pa.Table, counterfactual: float = COUNTERFACTUAL, rounds: int = 300) -> Model:
    """Fit the classifier to ``texts(text, label)``; with one class only it returns that class's share."""
    label = np.asarray(texts["label"])
    share = (label.sum() + 0.5) / (len(label) + 1)
    prior = float(np.log(share / (1 - share)))
    if len(np.unique(label)) < 2:
        return Model(np.empty(0, np.int64), np.empty(0), prior)
    chosen = _choose(texts)
    rows = np.concatenate([_matrix(part["text"], len(part), chosen) for part in text.text_slices(texts)])
    scale = rows.std(0) + 1e-3
    rows /= scale
    swapped = [(i, other) for i, t in enumerate(texts["text"].to_pylist()) if (other := swap_identities(t)) != t]
    change = np.zeros((1, len(chosen)), np.float32)
    if swapped:
        change = rows[[i for i, _ in swapped]] - _matrix(pa.array([t for _, t in swapped]), len(swapped), chosen) / scale
    weights, intercept = np.zeros(len(chosen), np.float32), prior
    speed, size = np.zeros(len(chosen), np.float32), np.full(len(chosen), 1e-9, np.float32)
    for step in range(rounds):
        error = 1 / (1 + np.exp(-(rows @ weights + intercept))) - label
        slope = rows.T @ error.astype(np.float32) / len(label) + 1e-3 * weights
        slope += counterfactual * change.T @ (change @ weights) / len(change)
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        rate = 0.03 * (1 - step / rounds)
        weights -= rate * speed / np.sqrt(size)
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * 5e-3, 0)
        intercept -= 10 * rate * float(error.mean())
    return Model(chosen, weights / scale, intercept)


def score(column: pa.Array | pa.ChunkedArray, n: int, model: Model) -> np.ndarray:
    """Probability that each text is toxic."""
    value = np.full(n, model.intercept)
    if len(model.bins):
        value += _matrix(column, n, model.bins) @ model.weights
    return 1 / (1 + np.exp(-np.clip(value, -50, 50)))


def _scores(model: Model) -> Callable:
    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text.text_slices(batch):
                found = pa.array(score(rows["text"], len(rows), model))
                yield rows.drop_columns(["text"]).append_column("score", found)

    return scores


def toxicity_scores(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score`` for every row of ``docs(doc_id, text)``.

    A null or empty text has no features and gets the model's base rate. Repeated rows
    and rows without an id are each scored. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(_scores(model), "doc_id long, score double")


def _keep_clean(model: Model, threshold: float) -> Callable:
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text.text_slices(batch):
                yield rows.filter(pa.array(score(rows["text"], len(rows), model) < threshold))

    return keep


def without_toxic(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose ``text`` scores below ``threshold``, with all their columns."""
    return docs.mapInArrow(_keep_clean(model, threshold), docs.schema)


def held_out() -> Column:
    """Documents that no classifier learns from: every fourth one by checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def fit_on_tables(spark: SparkSession, folder: str) -> Model:
    """Fit the classifier to the labelled documents below ``folder`` that are not held out."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    return fit(labelled_sample(docs, labels.where(~held_out()).select("doc_id", F.col("toxic").alias("label")), SAMPLE_TEXTS))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every text of the ``documents`` table."""
    scores = toxicity_scores(spark.read.parquet(f"{folder}/documents.parquet"), fit_on_tables(spark, folder))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
