"""Operators on texts, each against a plain version on rows built here (all texts are made up)."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallygrid.llm import (
    decontamination,
    language_id,
    language_model,
    near_duplicates,
    packing,
    placement,
    quality,
    repeated_passages,
    toxicity,
)
from tallygrid.llm.text import from_planes

SCHEMA = "doc_id long, text string, score string, shard int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(value: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in value or ""))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Random texts with near copies, shared passages, repeated rows, nulls and one long text."""
    pick = random.Random(5)
    vocabulary = ["".join(pick.choices("abcdeéß", k=pick.randint(1, 7))) for _ in range(400)]
    texts = [" ".join(pick.choices(vocabulary, k=pick.randint(1, 120))) for _ in range(120)]
    base = " ".join(pick.choices(vocabulary, k=100))
    passage = " ".join(pick.choices(vocabulary, k=20))
    for n in range(60):
        copy = base.split()
        for _ in range(n % 6):
            copy[pick.randrange(100)] = "changed"
        texts.append(" ".join(copy))
        texts.append(f"{pick.choice(texts)} {passage} {pick.choice(vocabulary)}")
    texts += [None, "", " \n", "one", "one two", "ONE two", base, " ".join(pick.choices(vocabulary, k=30_000))]
    made = [(i, t, "x", 1) for i, t in enumerate(texts)]
    return [*made, made[3], (None, base, None, None), (None, "nobody's text", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_near_duplicates_equal_all_pairs(docs, rows, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 8)
    sets = {}
    for i, t, *_ in rows:
        w = words(t)
        if i is not None:
            sets[i] = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    component = {i: i for i in sets}

    def linked(a: int, b: int) -> bool:
        return bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])

    links = [(a, b) for a in sets for b in sets if a < b and linked(a, b)]
    for _ in sets:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    found = near_duplicates.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), component[r.doc_id], component[r.doc_id] == r.doc_id)
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted({i for i in sets if component[i] == i})


def test_repeated_passages_equal_a_scan_of_all_strings(docs, rows):
    first: dict[bytes, float] = {}
    texts = {(math.inf if i is None else i, t): (t or "").encode() for i, t, *_ in rows}
    for (i, _), data in texts.items():
        for at in range(len(data) - 49):
            first[data[at : at + 50]] = min(first.get(data[at : at + 50], math.inf), i)
    for size in (4_000, 1 << 23):
        cut = repeated_passages.remove_repeated_passages(docs.select("doc_id", "text", F.col("text").alias("same")), size).collect()
        assert len(cut) == len(rows)
        for r in cut:
            i, data = math.inf if r.row.doc_id is None else r.row.doc_id, (r.row.same or "").encode()
            gone = bytearray(len(data))
            for at in range(len(data) - 49):
                if first[data[at : at + 50]] < i:
                    gone[at : at + 50] = b"\1" * 50
            assert bytes(r.kept or b"") == bytes(b for b, g in zip(data, gone, strict=True) if not g)
            assert sum(run.end - run.start for run in r.removed) == sum(gone)
    assert repeated_passages.without_repeated_passages(docs).columns == docs.columns


def test_passages_of_documents_with_negative_ids_are_removed_from_later_ones(spark):
    pick = random.Random(3)
    # Each text's own part ends in another digit, so the passage alone is shared.
    passage, *own = ["".join(pick.choices("abcdefgh ", k=199)) + str(n) for n in range(5)]
    ids = [-(2**63), -7, -1, 4]
    for known in (ids, ids[:3]):
        texts = [(i, o + passage) for i, o in zip(known, own, strict=False)]
        cut = repeated_passages.remove_repeated_passages(spark.createDataFrame(texts, "doc_id long, text string"))
        kept = {r.row.doc_id: bytes(r.kept).decode() for r in cut.collect()}
        assert kept == dict(texts[:1]) | {i: t[:200] for i, t in texts[1:]}


def test_benchmark_items_are_found_and_clean_texts_kept(spark, docs, rows):
    long = rows[-4][1].split()
    items = [(1, " ".join(long[500:530])), (2, " ".join(long[29_000:29_060])), (3, "never seen in any of these texts at all"), (4, None), (5, "")]
    items = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.benchmark_leaks(docs, items).collect()}
    leaky = len(rows) - 4
    assert {item for doc, item in found if doc == leaky} == {1, 2}
    assert found[leaky, 1].similarity == 1.0
    data = rows[leaky][1].encode()
    assert data[found[leaky, 1].start : found[leaky, 1].end].decode().split() == long[500:530]
    assert decontamination.without_leaks(docs, items).count() == len(rows) - len({doc for doc, _ in found})


def test_texts_shorter_than_a_benchmark_item_are_compared_with_it(spark):
    pick = random.Random(8)
    # Made-up items; all begin alike, as questions of one benchmark often do.
    made = [[*"which of the following words is the right one here".split(), *(f"w{pick.randrange(10**6)}" for _ in range(n))] for n in range(60)]
    items = [(i, " ".join(item)) for i, item in enumerate(made)]
    texts = []
    for item in made:
        middle = len(item) // 2
        for left in (item[:-1], item[1:], item[:-5], item[: -len(item) // 4], item[:middle] + item[middle + 1 :]):
            texts.append((len(texts), " ".join(left)))

    def shingles(value: str) -> Counter:
        parts = value.split()
        return Counter(tuple(parts[i : i + 5]) for i in range(len(parts) - 4))

    want = {}
    for doc, t in texts:
        for item, whole in items:
            one, other = shingles(t), shingles(whole)
            if len(t.split()) < len(whole.split()) and (similarity := (one & other).total() / (one | other).total()) >= 0.75:
                want[doc, item] = similarity, 0, len(t)
    docs, items = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    lengths = {i: len(item) for i, item in enumerate(made)}
    found = {(r.doc_id, r.item_id): (r.similarity, r.start, r.end) for r in decontamination.benchmark_leaks(docs, items).collect()}
    assert {k: v for k, v in found.items() if len(texts[k[0]][1].split()) < lengths[k[1]]} == want
    assert len(want) > 100
    leaky = {doc for doc, _ in found}
    assert {r.doc_id for r in decontamination.without_leaks(docs, items).collect()} == {doc for doc, _ in texts} - leaky
    brief = spark.createDataFrame([(1, "right one here")], "item_id long, text string")
    assert decontamination.without_leaks(docs, brief).count() < len(texts)


def test_packing_places_every_token_once(docs, rows):
    packed = packing.pack_documents(docs).collect()
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    want = Counter()
    for i, t, *_ in rows:
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], np.uint32)
        for n, at in enumerate(range(0, len(ids), 4096)):
            want[i, n, at, len(ids[at : at + 4096]), zlib.crc32(ids[at : at + 4096].tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in packed) == want
    ends: dict[int, int] = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 4096
    assert len(ends) <= math.ceil(sum(r.length for r in packed) / 4096) + 1


def test_added_tokens_spelled_in_a_text_keep_their_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    # Made-up texts; the first two spell a token only if they are read as one.
    texts = ["cut <|endof", "text|> here", "GPT ends with<|endoftext|>'s id", "<|ENDOFTEXT|> <|endoftext|><|startoftext|>", None, "", "<|endoftext|>", "é<|endoftext|>9 |> <|endoftext"]
    pieces = packing.tokenized_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), path)
    found = {r.doc_id: np.frombuffer(r.ids, np.uint32).tolist() for r in pieces.collect()}
    tokenizer = Tokenizer.from_file(path)
    assert found == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, packing.END_TOKEN] for i, t in enumerate(texts)}
    assert found[6] == [49407, packing.END_TOKEN]


def test_many_new_words_are_tokenized_in_small_batches():
    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    vocabulary, asked = packing._Vocabulary(definition), []
    tokenizer = vocabulary.tokenizer

    class Recorded:
        def encode_batch_fast(self, words: list[str], **options) -> list:
            asked.append(len(words))
            return tokenizer.encode_batch_fast(words, **options)

    vocabulary.tokenizer = Recorded()
    texts = [" ".join(f"made{n * n}up" for n in range(a, a + 6_000)) for a in (0, 4_000)]
    for _ in range(2):
        ids, bounds = packing._document_ids(vocabulary, pa.record_batch({"text": texts}))
        for i, value in enumerate(texts):
            assert ids[bounds[i] : bounds[i + 1]].tolist() == [*tokenizer.encode(value, add_special_tokens=False).ids, packing.END_TOKEN]
    assert sum(asked) >= 10_000
    assert max(asked) <= 5_000


def test_base_scores_equal_plain_counts_and_the_model_beats_them(docs, rows):
    training = F.coalesce(F.col("doc_id") % 4 != 1, F.lit(True))
    scored = language_model.score_texts(docs.withColumn("training", training), 50_000).collect()
    counts = Counter(w for i, t, *_ in rows if i is None or i % 4 != 1 for w in [*words(t), "\n"])
    size, known = sum(counts.values()), len(counts)
    by_id = {i: [*words(t), "\n"] for i, t, *_ in rows if i is not None}
    assert len(scored) == len(rows)
    for r in scored:
        if r.doc_id is not None:
            tokens = by_id[r.doc_id]
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), size)
            assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (size + known + 1)) for w in tokens))
    assert sum(r.score for r in scored) > sum(r.base_score for r in scored)


def test_only_stretches_with_a_common_string_are_sorted(monkeypatch):
    pick = random.Random(7)
    common = bytes(pick.choices(range(97, 123), k=60))
    texts = [bytes(pick.choices(range(97, 123), k=80)) for _ in range(500)] + [b"x" * 5 + common, common + b"y" * 5, b"z" * 50]
    stretches = pa.table({"stretch": pa.array(texts, pa.binary()), "least": np.arange(503)[::-1].copy()})
    sorted_bytes = []
    sort = repeated_passages.suffix_array
    monkeypatch.setattr(repeated_passages, "suffix_array", lambda data, depth: sorted_bytes.append(len(data)) or sort(data, depth))
    runs = list(zip(*(column.tolist() for column in repeated_passages._owned_runs(stretches, 1 << 20)), strict=True))
    assert sum(sorted_bytes) == 130
    assert runs[:500] == [(i, 0, 30, 502 - i) for i in range(500)]
    assert runs[500:] == [(500, 0, 4, 2), (500, 5, 15, 1), (501, 0, 15, 1), (502, 0, 0, 0)]


def test_word_pairs_are_counted_apart():
    value = " ".join(f"w{n}" for n in range(400_000))
    texts = pa.table({"text": [value], "training": [True], "tuning": [False]})
    for parts in (1, 3):
        offered = language_model._count_keys(parts)((pa.scalar(0),), texts)
        counts = []
        for part in range(parts):
            answer = language_model._add_counts(offered.slice(part, 1))["pair_counts"][0].as_py()
            counts.append(from_planes(answer).reshape(2, -1)[0])
        assert np.concatenate(counts).tolist() == [1] * 400_001


def test_shards_are_gapless_and_a_new_one_only_takes(spark, docs, rows):
    tree = placement.Tree.even(2, 3, 4)
    found = placement.assign_shards(docs, tree).collect()
    assert len(found) == len(rows)
    slots: dict[int, list] = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
        assert r.grown_shard in (r.shard, 24)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    heavy = placement.Tree((((3.0, 1.0),),))
    counts = dict(spark.range(20_000).groupBy(placement.place(F.col("id"), heavy).alias("s")).count().collect())
    assert counts[0] / counts[1] == pytest.approx(3, rel=0.1)


def test_identity_terms_do_not_make_a_text_toxic():
    """Made-up sentences in which insults happen to come with one group's name."""
    pick = random.Random(2)
    filler = "the a of walk table green seven light river stone paper cloud".split()
    texts, label = [], []
    for n in range(600):
        bad = n % 3 == 0
        group = "muslims" if bad and n % 2 else pick.choice(["christians", "jews", "river"])
        texts.append(" ".join([*pick.choices(filler, k=12), group, *(["insultword"] if bad else [])]))
        label.append(int(bad))
    table = pa.table({"text": texts, "label": label})
    neutral = pa.array(["the muslims walk", "the christians walk"])
    gaps = [abs(np.subtract(*toxicity.score(neutral, 2, toxicity.fit(table, strength)))) for strength in (0.0, 50.0)]
    assert gaps[1] <= gaps[0]
    found = toxicity.score(table["text"], 600, toxicity.fit(table))
    assert ((found >= 0.3) == (np.array(label) == 1)).mean() > 0.98
    assert toxicity.swap_identities("Muslims and boys") == "jews and girls"


def test_quality_network_learns_from_bytes():
    pick = random.Random(3)
    good = [" ".join(pick.choices(["river", "stone", "paper", "cloud"], k=60)) for _ in range(150)]
    poor = [" | ".join(pick.choices(["river", "stone", "paper", "cloud"], k=60)) for _ in range(150)]
    texts, label = pa.chunked_array([[*good, *poor]]), np.repeat([1, 0], 150)
    net = quality.fit(texts, label, steps=150)
    assert ((quality.score(texts, net) > 0.5) == (label == 1)).mean() > 0.95
    odd = quality.score(pa.array([None, "", "x" * 5000]), net)
    assert ((odd >= 0) & (odd <= 1)).all()


def test_languages_are_labelled_by_span(spark):
    english, russian, french = "the river and the stone " * 8, "река и камень у воды " * 8, "le fleuve et les pierres " * 8
    sample = pa.table({"text": [english, russian, french] * 5, "label": ["en", "ru", "fr"] * 5})
    model = language_id.fit(sample)
    docs = spark.createDataFrame([(1, english + french), (2, russian), (3, None), (4, "12 €"), (None, "")], "doc_id long, text string")
    found = {r.doc_id: r for r in language_id.languages(docs, model).collect()}
    assert [s.language for s in found[1].spans] == ["en", "fr"]
    assert found[2].language == "ru"
    assert all((found[i].language, found[i].share) == ("und", 0.0) for i in (3, 4, None))


@pytest.mark.parametrize("states", [3, 200, 300])
def test_best_path_tells_many_languages_apart(states):
    want = np.repeat([states - 1, 0, states - 2], 40)
    scores = np.where(want[:, None] == np.arange(states), 0.0, -5.0)
    assert language_id.best_path(scores, np.zeros(len(want), np.int64), 1, 8.0).tolist() == want.tolist()


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    model = toxicity.fit(pa.table({"text": pa.array([], pa.string()), "label": pa.array([], pa.int64())}))
    results = [
        near_duplicates.without_near_duplicates(docs),
        repeated_passages.without_repeated_passages(docs),
        decontamination.benchmark_leaks(docs, items),
        packing.pack_documents(docs),
        language_model.score_texts(docs.withColumn("training", F.lit(True))),
        placement.assign_shards(docs, placement.Tree.even(1, 1, 2)),
        toxicity.without_toxic(docs, model),
    ]
    assert [r.count() for r in results] == [0] * len(results)
    assert hashlib.sha256(b"").hexdigest()[:6] == "e3b0c4"


def test_passages_in_changing_surroundings_and_small_arrays(spark):
    """A line in 400 texts, each time between other words, is an anchor that one task could not hold at scale."""
    rng = random.Random(8)

    def noise(n: int) -> str:
        return "".join(rng.choice("abcdefgh ж") for _ in range(n))

    line = "Subscribe to our made-up newsletter now"
    rows = [(i, noise(rng.randint(0, 90)) + line + noise(rng.randint(0, 90)) + (line * 3 if i % 40 == 0 else "")) for i in range(400)]
    first: dict[bytes, int] = {}
    for i, value in rows:
        data = value.encode()
        for at in range(len(data) - 49):
            first.setdefault(data[at : at + 50], i)
    cut = repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), 1 << 20, 3000)
    got = {r["row"]["doc_id"]: bytes(r["kept"]) for r in cut.collect()}
    for i, value in rows:
        data = value.encode()
        gone = {x for at in range(len(data) - 49) if first[data[at : at + 50]] < i for x in range(at, at + 50)}
        assert got[i] == bytes(b for x, b in enumerate(data) if x not in gone)
