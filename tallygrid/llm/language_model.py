"""Text scoring by an n-gram language model with deleted interpolation.

The probability of a word after another mixes three estimates: how often it followed
that word, how often it occurs at all, and an equal share for every known word. How
far each is trusted depends on how often the context was seen. A tenth of the training
texts is held back from the counts, and expectation-maximisation finds the mixture
weights of each bucket of context frequencies that explain those texts best. The
final estimates then count all training texts.

Documents are dealt by id into shards of bounded size. Each shard sends its distinct
words and word pairs, with their counts, to tasks that own a range of the keys; these
add up the counts of all shards and answer. Shards send nothing to ranges in which they have
no key, so there are never more messages than distinct keys. The model is never held in one place,
and a word that makes up a third of all text is one key per shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrid.llm import text

SHARD_BYTES = 8 << 20

# One training text in this many is held back to learn the mixture weights.
TUNING_SHARE = 10

# Contexts fall into buckets by the binary logarithm of their frequency.
BUCKETS = 24
EM_ROUNDS = 100
MIN_WEIGHT = 1e-6

# Ratios of estimates are gathered in steps of a quarter of an octave around this middle.
_STEPS, _MIDDLE = 4, 96

_END, _START = np.uint64(0x1D8E4E27C47D124F), np.uint64(0x6C62272E07BB0142)
_LEFT, _RIGHT = np.uint64(0x9FB21C651E98DF25), np.uint64(0xD6E8FEB86659FD93)

_MESSAGE = "part int, shard int, words binary, pairs binary, word_counts binary, pair_counts binary, totals binary"
_MESSAGE_SCHEMA = pa.schema(
    [("part", pa.int32()), ("shard", pa.int32())]
    + [(name, pa.binary()) for name in ("words", "pairs", "word_counts", "pair_counts", "totals")]
)
_SCORES = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
_SCORE_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "n_tokens", "n_known", "train_tokens")]
    + [(name, pa.float64()) for name in ("base_score", "score")]
)

# The counts that a key may have: in all training texts, and without those held back.
FINAL, KEPT = 0, 1


class Tokens(NamedTuple):
    """The tokens of a slice of a shard in text order; every text is closed by an end token."""

    text: np.ndarray
    word: np.ndarray
    context: np.ndarray
    pair: np.ndarray


def _tokens(texts: pa.Table) -> list[Tokens]:
    slices, done = [], 0
    for rows in text.text_slices(texts):
        found = text.words(*text.byte_view(rows["text"]))
        every = np.arange(len(rows))
        ends = np.searchsorted(found.text, every, "right")
        owner, word = np.insert(found.text, ends, every) + done, np.insert(found.key, ends, _END)
        # The end of one text stands before the next one's first word: both are as frequent as texts.
        context = np.r_[_START, word[:-1]]
        context[context == _END] = _START
        slices.append(Tokens(owner, word, context, text.mix(context * _LEFT + word * _RIGHT)))
        done += len(rows)
    return slices


def _distinct(keys: list[np.ndarray]) -> np.ndarray:
    return np.unique(np.concatenate([np.empty(0, np.uint64), *map(np.unique, keys)]))


def _tally(keys: list[np.ndarray], weights: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of all slices, and for each the sums of the two columns of weights."""
    found, sums = [], []
    for own, weight in zip(keys, weights, strict=True):
        distinct, inverse = np.unique(own, return_inverse=True)
        found.append(distinct)
        sums.append(np.stack([np.bincount(inverse, w, len(distinct)) for w in weight], 1).astype(np.int32))
    every, counts = np.concatenate(found), np.concatenate(sums)
    order = np.argsort(every)
    every = every[order]
    first = np.flatnonzero(np.r_[True, every[1:] != every[:-1]])
    return every[first], np.add.reduceat(counts[order], first, dtype=np.int64)


def _edges(parts: int) -> np.ndarray:
    return (np.arange(parts + 1, dtype=object) * (1 << 64) // parts)[:-1].astype(np.uint64)


def _count_keys(parts: int) -> Callable:
    # Pairs are told apart by 48 bits within their key range, so the chance that two of
    # a range are taken for one stays the same however large the corpus is.
    shift = np.uint64(16 - min(16, parts.bit_length() - 1))
    edges = _edges(parts)

    def count(key: tuple, texts: pa.Table) -> pa.Table:
        tokens = _tokens(texts)
        if not tokens:
            return _MESSAGE_SCHEMA.empty_table()
        training, tuning = np.asarray(texts["training"], bool), np.asarray(texts["tuning"], bool)
        weights = [(training[own.text], (training & ~tuning)[own.text]) for own in tokens]
        columns = {}
        for name, keys in (("word", [own.word for own in tokens]), ("pair", [own.pair for own in tokens])):
            distinct, counts = _tally(keys, weights)
            columns[name] = distinct, np.r_[np.searchsorted(distinct, edges), len(distinct)], counts
        del tokens, weights
        rows = []
        for part in range(parts):
            row = {"part": part, "shard": key[0].as_py(), "totals": None}
            for name, (distinct, bounds, counts) in columns.items():
                a, b = bounds[part], bounds[part + 1]
                own = distinct[a:b]
                # Steps between the sorted pairs are short numbers, which compress.
                row[f"{name}s"] = own.tobytes() if name == "word" else text.byte_planes(np.diff((own - edges[part]) >> shift, prepend=np.uint64(0)))
                row[f"{name}_counts"] = text.byte_planes(counts[a:b].T.ravel())
            if row["words"] or row["pairs"]:
                rows.append(row)
        return pa.Table.from_pylist(rows, schema=_MESSAGE_SCHEMA)

    return count


def _offered(messages: pa.Table, name: str) -> list[np.ndarray]:
    blobs = messages[f"{name}s"].to_pylist()
    return [np.frombuffer(b, np.uint64) if name == "word" else np.cumsum(text.from_planes(b)) for b in blobs]


def _add_counts(messages: pa.Table, which: tuple[int, ...] = (FINAL, KEPT)) -> pa.Table:
    """Add up the counts that all shards have of a key range; answer each shard in its own order, one count after the other."""
    answers = {}
    for name in ("word", "pair"):
        offered = _offered(messages, name)
        counts = np.concatenate([text.from_planes(b).reshape(2, -1) for b in messages[f"{name}_counts"].to_pylist()], 1)
        distinct, inverse = np.unique(np.concatenate(offered), return_inverse=True)
        summed = np.array([np.bincount(inverse, counts[w], len(distinct)) for w in which], np.int64)
        ends = np.cumsum([len(o) for o in offered])
        answers[name] = [text.byte_planes(summed[:, inverse[e - len(o) : e]].ravel()) for o, e in zip(offered, ends, strict=True)]
    none = pa.nulls(len(messages), pa.binary())
    return pa.table(
        [messages["part"], messages["shard"], none, none, pa.array(answers["word"], pa.binary()), pa.array(answers["pair"], pa.binary()), none],
        schema=_MESSAGE_SCHEMA,
    )


def _add_one_count(which: int) -> Callable:
    def add(messages: pa.Table) -> pa.Table:
        return _add_counts(messages, (which,))

    return add


def _range_totals(messages: pa.Table) -> pa.Table:
    """Number of tokens and of distinct words of a key range, by either count."""
    counts = np.concatenate([text.from_planes(b).reshape(2, -1) for b in messages["word_counts"].to_pylist()], 1)
    distinct, inverse = np.unique(np.concatenate(_offered(messages, "word")), return_inverse=True)
    summed = [np.bincount(inverse, c, len(distinct)) for c in counts]
    totals = np.array([x for c in summed for x in (c.sum(), np.count_nonzero(c))], np.int64)
    return pa.table({"totals": pa.array([totals.tobytes()], pa.binary())})


class Counts(NamedTuple):
    """The model's counts of a shard's distinct words and pairs, and of all words together."""

    words: np.ndarray
    word_counts: np.ndarray
    pairs: np.ndarray
    pair_counts: np.ndarray
    size: int
    known: int


def _answered(tokens: list[Tokens], messages: pa.Table, which: int) -> Counts:
    """The answers in the order of the shard's keys."""
    totals = np.frombuffer(next(b for b in messages["totals"].to_pylist() if b), np.int64)
    messages = messages.filter(pc.is_valid(messages["word_counts"])).sort_by("part")
    found = []
    for name, keys in (("word", [own.word for own in tokens]), ("pair", [own.pair for own in tokens])):
        found += [_distinct(keys), np.concatenate([np.empty(0, np.int64), *(text.from_planes(b.as_py()) for b in messages[f"{name}_counts"])])]
    return Counts(*found, *totals[2 * which : 2 * which + 2].tolist())


class Estimates(NamedTuple):
    """For each token the three estimates to mix, its context's bucket and its count."""

    parts: np.ndarray
    bucket: np.ndarray
    count: np.ndarray


def _estimates(tokens: Tokens, counts: Counts, at: np.ndarray | slice = slice(None)) -> Estimates:
    count = counts.word_counts[np.searchsorted(counts.words, tokens.word[at])]
    before = tokens.context[at]
    context = counts.word_counts[np.searchsorted(counts.words, np.where(before == _START, _END, before))]
    pair = counts.pair_counts[np.searchsorted(counts.pairs, tokens.pair[at])]
    equal = np.full(len(count), 1 / (counts.known + 1))
    parts = np.stack([pair / np.maximum(context, 1), count / max(counts.size, 1), equal], 1)
    return Estimates(parts, np.minimum(np.log2(context + 1).astype(np.int64), BUCKETS - 1), count)


def _tuning_cells(key: tuple, texts: pa.Table, messages: pa.Table) -> pa.Table:
    """How often each combination of bucket and estimate ratios occurs in the texts held back."""
    held_back = np.asarray(texts["tuning"], bool) & np.asarray(texts["training"], bool)
    tokens = _tokens(texts) if held_back.any() else []
    counts = _answered(tokens, messages, KEPT) if tokens else None
    found = [np.empty(0, np.int64)]
    for own in tokens:
        estimates = _estimates(own, counts, np.flatnonzero(held_back[own.text]))
        ratio = estimates.parts[:, :2] / estimates.parts[:, 2:]
        with np.errstate(divide="ignore"):
            steps = np.where(ratio > 0, np.clip(np.rint(_STEPS * np.log2(ratio)) + _MIDDLE, 1, 255), 0).astype(np.int64)
        found.append((estimates.bucket << 16) | (steps[:, 0] << 8) | steps[:, 1])
    cells, n = np.unique(np.concatenate(found), return_counts=True)
    return pa.table({"cell": cells, "n": n})


def mixture_weights(cells: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Weights of the three estimates for each bucket, by expectation-maximisation."""
    weights = np.full((BUCKETS, 3), 1 / 3)
    weights[0] = 0, 0.5, 0.5
    steps = np.stack([(cells >> 8) & 255, cells & 255], 1)
    ratio = np.where(steps > 0, 2.0 ** ((steps - _MIDDLE) / _STEPS), 0.0)
    parts = np.column_stack([ratio, np.ones(len(cells))])
    for bucket in np.unique(cells >> 16):
        own = cells >> 16 == bucket
        seen, times, mixed = parts[own], n[own].astype(float), np.full(3, 1 / 3)
        for _ in range(EM_ROUNDS):
            share = seen * mixed
            mixed = times @ (share / share.sum(1, keepdims=True)) / times.sum()
        mixed = np.maximum(mixed, MIN_WEIGHT)
        weights[bucket] = mixed / mixed.sum()
    return weights


def _learn_weights(cells: pa.Table) -> pa.Table:
    weights = mixture_weights(np.asarray(cells["cell"]), np.asarray(cells["n"]))
    return pa.table({"weights": pa.array([weights.tobytes()], pa.binary())})


def _score(key: tuple, texts: pa.Table, messages: pa.Table) -> pa.Table:
    n = len(texts)
    if not n:
        return _SCORE_SCHEMA.empty_table()
    tokens = _tokens(texts)
    counts = _answered(tokens, messages, FINAL)
    learned = next((b for b in messages["words"].to_pylist() if b), None)
    weights = mixture_weights(*np.empty((2, 0), np.int64)) if learned is None else np.frombuffer(learned).reshape(-1, 3)
    sums = np.zeros((4, n))
    for own in tokens:
        found = _estimates(own, counts)
        mixed = (found.parts * weights[found.bucket]).sum(1)
        base = (found.count + 1) / (counts.size + counts.known + 1)
        for row, value in zip(sums, (found.count > 0, np.log10(base), np.log10(mixed), None), strict=True):
            row += np.bincount(own.text, value, n)
    sizes = sums[3].astype(np.int64)
    return pa.Table.from_arrays(
        [texts["doc_id"], *map(pa.array, (sizes, sums[0].astype(np.int64), np.full(n, counts.size), sums[1], sums[2]))], schema=_SCORE_SCHEMA
    )


def score_texts(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Log10 probability of every text of ``docs(doc_id, text, training)``.

    The model learns from the rows whose ``training`` is true. Returns ``doc_id, n_tokens,
    n_known, train_tokens, base_score, score``. Words are separated by white space, the case
    of A-Z is ignored, and the end of a text counts as a token. ``base_score`` is the score
    of the words alone with one added to each count.

    A null or empty text is an end token only. Repeated rows count as often as they occur.
    Without training texts all scores are those of an unknown word. Other columns are ignored.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, math.ceil(size / shard_bytes))
    training = F.coalesce("training", F.lit(False))
    texts = docs.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("shard"),
        F.col("doc_id").cast("long").alias("doc_id"),
        "text",
        training.alias("training"),
        (F.pmod(F.xxhash64("doc_id", F.lit("tuning")), F.lit(TUNING_SHARE)) == 0).alias("tuning"),
    )
    offers = texts.groupBy("shard").applyInArrow(_count_keys(shards), _MESSAGE).groupBy("part")
    nothing = F.lit(None).cast("binary")

    def to_all(row: DataFrame, words, totals) -> DataFrame:
        shard = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
        return row.select(F.lit(-1).alias("part"), shard.alias("shard"), words.alias("words"), nothing.alias("pairs"), nothing.alias("word_counts"), nothing.alias("pair_counts"), totals.alias("totals"))

    summed = offers.applyInArrow(_range_totals, "totals binary").groupBy(F.lit(0).alias("one")).applyInArrow(_sum_totals, "totals binary")
    totals = to_all(summed, nothing, F.col("totals"))

    def on_shards(messages: DataFrame, work: Callable, schema: str) -> DataFrame:
        return texts.groupBy("shard").cogroup(messages.groupBy("shard")).applyInArrow(work, schema)

    kept = offers.applyInArrow(_add_one_count(KEPT), _MESSAGE).union(totals)
    cells = on_shards(kept, _tuning_cells, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    weights = cells.groupBy(F.lit(0).alias("one")).applyInArrow(_learn_weights, "weights binary")
    final = offers.applyInArrow(_add_one_count(FINAL), _MESSAGE).union(totals)
    return on_shards(final.union(to_all(weights, F.col("weights"), nothing)), _score, _SCORES)


def _sum_totals(messages: pa.Table) -> pa.Table:
    summed = np.sum([np.frombuffer(b, np.int64) for b in messages["totals"].to_pylist()], axis=0)
    return pa.table({"totals": pa.array([summed.tobytes()], pa.binary())})


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the whole ``documents`` table; every seventh document by checksum of its id is held out of the training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    scores = score_texts(docs.select("doc_id", "text", (remainder != 2).alias("training")))
    return scores.select("doc_id", (remainder == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
