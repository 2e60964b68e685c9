"""Language of texts and of the spans within them.

Each word gets a score per language from its byte sequences. The script that a word is
written in first narrows the languages that come into question. The Viterbi algorithm
then finds the most likely sequence of languages over all words of a text, where each
change of language costs a fixed penalty. So single odd words don't break a span, while a
passage in another language becomes a span of its own.

The scores are learned from a bounded sample of texts of known language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrid.llm import text
from tallygrid.llm.labelled import labelled_sample

SAMPLE_TEXTS = 6000

UNKNOWN = "und"

# Cost of a change of language, as a difference of log probabilities.
SWITCH_PENALTY = 15.0

GRAM_BYTES = 4
_BITS = 18

# A language uses a script if at least this share of its words is written in it.
MIN_SCRIPT_SHARE = 0.01

# First bytes of UTF-8 characters at which another script begins: Latin, Greek, Cyrillic,
# Armenian and Hebrew, Arabic, scripts of South and East Asia, kana, Han, Hangul, others.
SCRIPT_STARTS = (0x00, 0xCD, 0xD0, 0xD5, 0xD8, 0xE0, 0xE3, 0xE4, 0xEA, 0xEE)

# Words of a text that the Viterbi algorithm takes at a time, for all texts at once.
_SEGMENT = 128


class Model(NamedTuple):
    """Languages, log probability of each byte sequence in each, and the scripts each uses."""

    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray


def _grams(data: np.ndarray) -> np.ndarray:
    """Bin of the four bytes around each byte; ASCII capitals count as small letters."""
    lower = np.where((data >= 65) & (data <= 90), data + 32, data)
    return (text.window_hashes(np.concatenate([[32], lower, [32] * (GRAM_BYTES - 2)]).astype(np.uint8), GRAM_BYTES) >> np.uint64(64 - _BITS)).astype(np.int64)


def _word_scripts(data: np.ndarray, found: text.Words) -> np.ndarray:
    """Script of each word's first character outside ASCII, or of its first character."""
    wide = np.flatnonzero(data >= 0xC3)
    first = np.append(wide, len(data))[np.searchsorted(wide, found.start)]
    lead = data[np.where(first < found.end, first, found.start)]
    return np.searchsorted(SCRIPT_STARTS, lead, "right") - 1


def fit(texts: pa.Table) -> Model:
    """Learn the byte sequences and scripts of each language from ``texts(text, label)``."""
    languages = sorted(set(texts["label"].to_pylist()))
    counts = np.full((1 << _BITS, len(languages)), 0.05)
    scripts = np.zeros((len(SCRIPT_STARTS), len(languages)))
    for rows in text.text_slices(texts):
        number = np.searchsorted(languages, rows["label"].to_pylist())
        data, bounds = text.byte_view(rows["text"])
        if len(data):
            np.add.at(counts, (_grams(data), np.repeat(number, np.diff(bounds))), 1)
            found = text.words(data, bounds)
            np.add.at(scripts, (_word_scripts(data, found), number[found.text]), 1)
    scores = np.log(counts / counts.sum(0)) if languages else counts
    return Model(languages, scores.astype(np.float32), scripts >= MIN_SCRIPT_SHARE * np.maximum(scripts.sum(0), 1))


def _word_scores(model: Model, data: np.ndarray, found: text.Words) -> np.ndarray:
    total = np.zeros((len(data) + 1, len(model.languages)))
    np.cumsum(model.scores[_grams(data)], axis=0, out=total[1:])
    value = total[found.end] - total[found.start]
    fits = model.scripts[_word_scripts(data, found)]
    # A script that no known language uses says nothing about the language.
    return np.where(fits | ~fits.any(1, keepdims=True), value, value.min(1, keepdims=True) - 2 * SWITCH_PENALTY)


def best_path(scores: np.ndarray, owner: np.ndarray, texts: int, penalty: float) -> np.ndarray:
    """Most likely state of every row of ``scores``, by the Viterbi algorithm within each text.

    Texts are cut into segments. For all segments at once the best path from each first to
    each last state is found; then the segments of each text are joined in order.
    """
    states = scores.shape[1]
    count = np.bincount(owner, minlength=texts)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    segments = -(-count // _SEGMENT)
    base = np.cumsum(segments) - segments
    row, step = base[owner] + nth // _SEGMENT, nth % _SEGMENT
    padded = np.zeros((_SEGMENT, int(segments.sum()), states))
    padded[step, row] = scores
    every = np.arange(states)
    best = np.where(every[:, None] == every, padded[0][:, None, :], -np.inf)
    back = np.empty((_SEGMENT, *best.shape), np.min_scalar_type(states))
    for t in range(1, _SEGMENT):
        top = best.max(2, keepdims=True) - penalty
        back[t] = np.where(best >= top, every, best.argmax(2)[:, :, None])
        best = np.maximum(best, top) + padded[t][:, None, :]
    value = np.zeros((texts, states))
    entered, begun = {}, {}
    for k in range(int(segments.max(initial=0))):
        live = np.flatnonzero(segments > k)
        own = value[live]
        top = own.max(1, keepdims=True) - (penalty if k else 0)
        entered[k] = np.where(own >= top, every, own.argmax(1)[:, None])
        joined = np.maximum(own, top)[:, :, None] + best[base[live] + k]
        begun[k] = joined.argmax(1)
        value[live] = joined.max(1)
    last = value.argmax(1)
    opens, closes = np.zeros(padded.shape[1], np.int64), np.zeros(padded.shape[1], np.int64)
    for k in reversed(range(int(segments.max(initial=0)))):
        live = np.flatnonzero(segments > k)
        at, each = base[live] + k, np.arange(len(live))
        closes[at] = last[live]
        opens[at] = begun[k][each, last[live]]
        last[live] = entered[k][each, opens[at]]
    path = np.empty(padded.shape[:2], np.int64)
    path[-1], each = closes, np.arange(padded.shape[1])
    for t in range(_SEGMENT - 1, 0, -1):
        path[t - 1] = back[t][each, opens, path[t]]
    return path[step, row]


def _label(model: Model, rows: pa.RecordBatch) -> pa.RecordBatch:
    data, bounds = text.byte_view(rows["text"])
    found, n = text.words(data, bounds), len(rows)
    letters = np.r_[0, np.cumsum(text.is_ascii_letter(data))]
    lettered = letters[bounds[1:]] > letters[bounds[:-1]]
    for i in np.flatnonzero(~lettered & (np.diff(bounds) > 0)):
        lettered[i] = any(map(str.isalpha, data[bounds[i] : bounds[i + 1]].tobytes().decode()))
    state = np.zeros(len(found.text), np.int64)
    if model.languages and len(state):
        state = best_path(_word_scores(model, data, found), found.text, n, SWITCH_PENALTY)
    size = max(1, len(model.languages))
    covered = np.bincount(found.text * size + state, found.end - found.start, n * size).reshape(n, size)
    known = lettered & bool(model.languages)
    names = np.array([*model.languages, UNKNOWN], object)
    language = names[np.where(known, covered.argmax(1) if model.languages else 0, len(names) - 1)]
    share = np.where(known, covered.max(1) / np.maximum(covered.sum(1), 1), 0.0)
    opens = np.flatnonzero(np.r_[True, (state[1:] != state[:-1]) | (found.text[1:] != found.text[:-1])][: len(state)] & known[found.text])
    closes = np.append(opens[1:], len(state)) - 1
    # A span ends with the last word before the next span, or before a text without letters.
    closes = np.minimum(closes, np.searchsorted(found.text, found.text[opens], "right") - 1)
    of = found.text[opens]
    spans = pa.StructArray.from_arrays(
        [pa.array(found.start[opens] - bounds[of]), pa.array(found.end[closes] - bounds[of]), pa.array(names[state[opens]], pa.string())],
        ["start", "end", "language"],
    )
    offsets = np.r_[0, np.cumsum(np.bincount(of, minlength=n))].astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [rows["doc_id"], pa.array(language, pa.string()), pa.array(share), pa.ListArray.from_arrays(pa.array(offsets), spans)],
        ["doc_id", "language", "share", "spans"],
    )


def _labels(model: Model) -> Callable:
    def labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text.text_slices(batch):
                yield _label(model, rows)

    return labels


def languages(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, language, share, spans`` for every row of ``docs(doc_id, text)``.

    ``spans`` lists stretches of one language as byte offsets; ``language`` is the one that
    covers most of the text's words and ``share`` the part of them that it covers.

    A text that is null or has no letter is ``und`` with a share of 0 and no spans. So is every
    text if no language was learned. Repeated rows and rows without an id are each labelled.
    Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, language string, share double, spans array<struct<start: long, end: long, language: string>>"
    return texts.mapInArrow(_labels(model), schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every text of the ``documents`` table.

    Learned from documents of known language, without every fifth by checksum of its id.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    sample = labelled_sample(docs, docs.where(~held_out).select("doc_id", F.col("lang").alias("label")), SAMPLE_TEXTS)
    found = languages(docs, fit(sample))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), F.col("share").alias("score"))
