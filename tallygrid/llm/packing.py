"""Packing of tokenized documents into sequences of a fixed length.

Documents become pieces of at most one sequence. Only the number of pieces of each
length matters for how well they fit, and there are no more lengths than tokens in a
sequence. So the plan is made on those few counts, however many documents there are:

1. The longest piece left opens a sequence. Its gap is looked up among the lengths on
   hand, their pair sums and their triple sums; a combination that fills it exactly,
   and is available, closes the sequence.
2. If none exists, the longest piece that fits goes in (best fit) and the smaller gap
   is looked up again.

Each such pattern is repeated as often as its lengths allow. Pieces of one length are
then numbered and take the places planned for that length.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallygrid.llm import text
from tallygrid.llm.storage import stored

SEQUENCE_TOKENS = 4096

# Token that ends every document.
END_TOKEN = 1

# Pieces of one length are numbered in this many slices, each by a task of its own.
SLICES = 64

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


# Words, and ids of them, that a worker remembers between texts before it starts afresh.
REMEMBERED_WORDS, REMEMBERED_IDS = 1 << 20, 1 << 22

# New words that are tokenized at a time. The tokenizer's answer takes hundreds of bytes a
# token, of which only the ids are kept.
ENCODED_WORDS = 1 << 12


class _Vocabulary:
    """Token ids of the words seen so far, found by the words' hashes."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.added = {token.content: number for number, token in self.tokenizer.get_added_tokens_decoder().items()}
        # Where several begin at one place, the longest counts.
        self.added_pattern = "|".join(map(re.escape, sorted(self.added, key=len, reverse=True)))
        self.forget()

    def forget(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.places, self.lengths = np.empty(0, np.uint32), np.empty(0, np.uint32)
        self.ids = np.empty(0, np.uint32)

    def learn(self, keys: np.ndarray, raw: bytes, start: np.ndarray, end: np.ndarray) -> None:
        """Tokenize those of the distinct ``keys`` that are new; ``raw[start:end]`` spells them."""
        if len(self.keys) > REMEMBERED_WORDS or len(self.ids) > REMEMBERED_IDS:
            self.forget()
        new = np.flatnonzero(~text.member(keys, self.keys))
        if not len(new):
            return
        ids, sizes = [self.ids], []
        for first in range(0, len(new), ENCODED_WORDS):
            some = new[first : first + ENCODED_WORDS]
            spelled = [raw[a:b].decode() for a, b in zip(start[some].tolist(), end[some].tolist(), strict=True)]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(spelled, add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(itertools.chain.from_iterable(found), np.uint32, int(sizes[-1].sum())))
        lengths = np.concatenate(sizes)
        places = len(self.ids) + np.cumsum(lengths) - lengths
        self.ids = np.concatenate(ids)
        at = np.searchsorted(self.keys, keys[new])
        self.keys = np.insert(self.keys, at, keys[new])
        self.places = np.insert(self.places, at, places)
        self.lengths = np.insert(self.lengths, at, lengths)

    def added_tokens(self, texts: pa.Array, raw: bytes, offsets: np.ndarray) -> np.ndarray:
        """Columns of first byte, end byte and id of each added token, such as ``<|endoftext|>``, spelled in ``texts``."""
        having = pc.fill_null(pc.match_substring_regex(texts, self.added_pattern), False) if self.added else []
        find = re.compile(self.added_pattern.encode()).finditer
        found = [
            (*match.span(), self.added[match[0].decode()])
            for i in np.flatnonzero(having).tolist()
            for match in find(raw, int(offsets[i]), int(offsets[i + 1]))
        ]
        return np.array(found, np.int64).reshape(-1, 3).T


@functools.lru_cache(maxsize=1)
def _vocabulary(definition: str) -> _Vocabulary:
    return _Vocabulary(definition)


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start .. start + length - 1`` of every pair, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def _document_ids(vocabulary: _Vocabulary, rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts end to end, each closed by ``END_TOKEN``, and their bounds.

    Added tokens have one id each, in their exact spelling only, and part the text around
    them. In the rest the tokenizer ignores case and never joins characters over white
    space, nor a letter and a sign that follows it. So each distinct word is tokenized once
    and its ids are put wherever it occurs.
    """
    data, offsets = text.byte_view(rows["text"])
    raw, cuts = data.tobytes(), text.after_letters(data)
    start, end, added = vocabulary.added_tokens(rows["text"], raw, offsets)
    cuts[start] = True
    cuts[end[end < len(data)]] = True
    found = text.words(data, offsets, cuts)
    if len(start):
        outside = found.start >= np.r_[0, end][np.searchsorted(start, found.start, "right")]
        found = text.Words(*(column[outside] for column in found))
    keys, first, word = np.unique(found.key, return_index=True, return_inverse=True)
    vocabulary.learn(keys, raw, found.start[first], found.end[first])
    at = np.searchsorted(vocabulary.keys, keys)
    # After the words come the end of a document and the added tokens, with one id each.
    single = np.r_[END_TOKEN, added].astype(np.uint32)
    lengths = np.r_[vocabulary.lengths[at], np.ones(len(single), np.int64)]
    places = np.r_[vocabulary.places[at], len(vocabulary.ids) + np.arange(len(single))]
    before = np.searchsorted(found.start, start)
    word = np.insert(word, before, len(keys) + 1 + np.arange(len(start)))
    owner = np.insert(found.text, before, np.searchsorted(offsets, start, "right") - 1)
    ends = np.searchsorted(owner, np.arange(len(rows)), "right")
    every = np.insert(word, ends, len(keys))
    sizes = lengths[every]
    total = np.r_[0, np.cumsum(sizes)]
    ids = np.concatenate([vocabulary.ids, single])[_ranges(places[every], sizes)]
    return ids, np.r_[0, total[ends + np.arange(1, len(rows) + 1)]]


def _pieces_of(definition, capacity: int) -> Callable:
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        vocabulary = _vocabulary(definition.value)
        for batch in batches:
            for rows in text.text_slices(batch):
                ids, bounds = _document_ids(vocabulary, rows)
                sizes = np.diff(bounds)
                count = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(rows)), count)
                piece = _ranges(np.zeros(len(rows), np.int64), count)
                start = piece * capacity
                length = np.minimum(sizes[doc] - start, capacity)
                cuts = np.r_[0, np.cumsum(length)]
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"].take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), text.binaries(ids, cuts)],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    return pieces


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``doc_id, piece, start, length, ids`` for the texts of ``docs(doc_id, text)``.

    ``tokenizer`` is the path of a tokenizers file that splits at white space and signs
    and ignores case, except in its added tokens, which count as they are spelled. ``ids``
    holds little-endian 32-bit token ids. A document longer than ``capacity`` is cut into
    full pieces and a rest. A null or empty text is one piece with the end token alone.
    Repeated ids, null ids and other columns need no care.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(_pieces_of(definition, capacity), PIECE_SCHEMA)


def _exact(left: np.ndarray, gap: int, members: int) -> tuple[int, ...] | None:
    """At most ``members`` available lengths that add up to ``gap``, the longest first."""
    if left[gap]:
        return (gap,)
    if members == 1:
        return None
    if members == 2:
        one = np.arange((gap + 1) // 2, gap)
        both = (left[one] > 0) & (left[gap - one] > (one == gap - one))
        at = np.flatnonzero(both)
        return (int(one[at[-1]]), int(gap - one[at[-1]])) if len(at) else None
    if pair := _exact(left, gap, 2):
        return pair
    for longest in np.flatnonzero(left[:gap])[::-1].tolist():
        if 3 * longest < gap:
            break
        left[longest] -= 1
        pair = _exact(left, gap - longest, 2)
        left[longest] += 1
        if pair:
            return (longest, *pair)
    return None


def plan_sequences(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths and how often to use each, for ``counts[length]`` pieces.

    The last index is the capacity. Every piece gets a place and no pattern exceeds it.
    """
    left, capacity = counts.astype(np.int64).copy(), len(counts) - 1
    left[0] = 0
    plan = []
    while len(lengths := np.flatnonzero(left)):
        pattern, gap = [int(lengths[-1])], capacity - int(lengths[-1])
        left[pattern[0]] -= 1
        while gap and len(fitting := np.flatnonzero(left[: gap + 1])):
            more = _exact(left, gap, 3) or (int(fitting[-1]),)
            pattern.extend(more)
            gap -= sum(more)
            np.subtract.at(left, list(more), 1)
        used, times = np.unique(pattern, return_counts=True)
        repeats = 1 + int((left[used] // times).min())
        left[used] -= times * (repeats - 1)
        plan.append((tuple(pattern), repeats))
    return plan


def _places(plan: list[tuple[tuple[int, ...], int]], capacity: int) -> np.ndarray:
    """Rows of length, first rank, first sequence and offset, by length and rank."""
    taken, sequence, rows = np.zeros(capacity + 1, np.int64), 0, []
    for pattern, repeats in plan:
        offset = 0
        for length in pattern:
            rows.append((length, taken[length], sequence, offset))
            taken[length] += repeats
            offset += length
        sequence += repeats
    places = np.array(rows, np.int64).reshape(-1, 4)
    return places[np.lexsort((places[:, 1], places[:, 0]))]


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; lengths must lie between 1 and ``capacity``.

    Pieces are numbered by ``doc_id`` and ``piece``. Rows that agree in both are told
    apart at random, which changes nothing but which of them comes first.
    """
    pieces = stored(pieces, "pieces").withColumn("slice", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SLICES)).cast("int"))
    counts = stored(pieces.groupBy("length", "slice").agg(F.count("*").alias("n")), "piece_counts")
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():
        histogram[length] = n
    places = _places(plan_sequences(histogram), capacity)
    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    rank = F.row_number().over(Window.partitionBy("length", "slice").orderBy("doc_id", "piece"))
    numbered = pieces.withColumn("rank", rank).join(F.broadcast(firsts), ["length", "slice"])
    wide = np.int64(1 << 48)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = np.asarray(batch["length"]), np.asarray(batch["rank"])
            at = np.searchsorted(places[:, 0] * wide + places[:, 1], length * wide + rank, "right") - 1
            sequence = places[at, 2] + rank - places[at, 1]
            kept = batch.drop_columns(["rank"])
            yield kept.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(places[at, 3]))

    columns = [c for c in pieces.columns if c != "slice"]
    ready = numbered.select(*columns, (F.col("first") + F.col("rank") - 1).cast("long").alias("rank"))
    schema = pieces.select(columns).withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return ready.mapInArrow(settle, schema)


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Place of every piece of ``docs(doc_id, text)``, with a checksum of its token ids.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = tokenized_pieces(docs, tokenizer)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences of 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
