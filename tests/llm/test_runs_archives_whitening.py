"""Periodic runs, WARC archives and whitening against plain versions, on rows made up here."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallygrid.llm.periodic_runs import lyndon_lengths, periodic_runs, runs_of
from tallygrid.llm.warc import normalise, read_archives, write_archives
from tallygrid.llm.whitening import leading_components, whitened_vectors


def plain_runs(words: list, shortest: int) -> list[tuple[int, int, int]]:
    found: dict = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            start = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            if i - start >= p:
                found.setdefault((start, i + p - start), p)
            i += 1
    return sorted((s, n, p) for (s, n), p in found.items() if n >= shortest)


def plain_lyndon(letters: list[int]) -> list[int]:
    n = len(letters)
    return [
        max(j - i for j in range(i + 1, n + 1) if all(letters[i:j] < letters[k:j] for k in range(i + 1, j)))
        for i in range(n)
    ]


def made_up_letters(rng: random.Random) -> list[int]:
    letters = [rng.randrange(rng.choice([1, 2, 4])) for _ in range(rng.randint(1, 25))]
    return (letters + letters[: rng.randint(1, 7)] * rng.randint(1, 5))[:40]


def test_lyndon_arrays_and_runs_equal_plain_searches():
    rng = random.Random(3)
    for _ in range(400):
        letters = made_up_letters(rng)
        assert lyndon_lengths(letters) == plain_lyndon(letters)
        assert runs_of(letters, 2) == plain_runs(letters, 2)


def test_periodic_texts_collapse_to_their_first_period(spark):
    rng = random.Random(4)
    texts = [None, "", " \n", "one two", "a " * 11, "a " * 12, "A a " * 9, "x " + "la la lo " * 2000 + "y", "ж ж " * 20]
    for _ in range(60):
        head, loop = ([rng.choice("abcdefgh") for _ in range(rng.randint(1, 30))] for _ in range(2))
        texts.append(rng.choice([" ", "\t", "\r\n"]).join(head + loop * rng.randint(1, 6) + head))
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, "b " * 20, 1), (5, texts[5], 2)]
    got = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int")).collect()
    assert len(got) == len(rows)
    by_id = {r["doc_id"]: r for r in got}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = [r for r in plain_runs(words, 12) if r[1] >= 2 * r[2]]
        gone = {at for s, n, p in runs for at in range(s + p, s + n)}
        assert [tuple(r) for r in by_id[i]["runs"]] == runs
        assert bytes(by_id[i]["collapsed"]) == b" ".join(w for at, w in enumerate(words) if at not in gone)
        assert by_id[i]["n_words"] == len(words)
    assert len(by_id[None]["runs"]) == 1


# Made-up pages: equal payloads, none at all, one that looks like a record, and a very long one.
PAGES = [
    (7, "http://a.example/", "same"),
    (3, "http://b.example/", "same"),
    (4, None, None),
    (9, "http://c.example/two\r\nlines", ""),
    (5, "http://d.example/", "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 9\r\n\r\nboo\r\n\r\n"),
    (6, "http://e.example/", "ж" * 9_000_000 + "\n"),
    (8, "http://f.example/", "\0\n\r\0"),
    (None, None, "same"),
]


def test_pages_survive_archiving(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    write_archives(pages.coalesce(2), f"{scratch}/written")
    normalise(spark, f"{scratch}/written", f"{scratch}/out", archive_bytes=400)
    got = {r["page_id"]: r for r in read_archives(spark, f"{scratch}/out").collect()}
    holders = {"same": 3, "": 4}
    assert set(got) == {p[0] for p in PAGES}
    for page_id, url, html in PAGES:
        row, payload = got[page_id], (html or "").encode()
        holder = holders.get(html or "", page_id)
        assert row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row["record_type"], row["refers_to"]) == (("response", None) if holder == page_id else ("revisit", holder))
        assert bytes(row["payload"]) == (payload if holder == page_id else b"")
        assert row["url"] == (url and url.replace("\r\n", "  "))
    few = read_archives(spark, f"{scratch}/out", [3, 6, 12345]).collect()
    assert {r["page_id"]: bytes(r["payload"]) for r in few} == {3: b"same", 6: PAGES[5][2].encode()}
    # Any gzip reader finds the same records in the new archives as in the old ones.
    old = b"".join(gzip.decompress(f.read_bytes()) for f in Path(scratch, "written").glob("part-*"))
    new = b"".join(gzip.decompress(f.read_bytes()) for f in Path(scratch, "out", "records").rglob("part-*"))
    assert sorted(old.split(b"WARC/1.1")) == sorted(new.split(b"WARC/1.1"))


def test_archives_of_nothing_and_broken_ones(spark, scratch):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    normalise(spark, f"{scratch}/none", f"{scratch}/out")
    assert read_archives(spark, f"{scratch}/out").count() == 0
    os.makedirs(f"{scratch}/cut")
    # Made-up damage: the record says that it is longer than the file.
    Path(scratch, "cut", "a.gz").write_bytes(gzip.compress(b"WARC/1.1\r\nContent-Length: 99\r\n\r\nshort\r\n\r\n"))
    with pytest.raises(Exception, match="ends within a record"):
        normalise(spark, f"{scratch}/cut", f"{scratch}/cut_out")


def test_filtered_iteration_finds_the_leading_components():
    rng = np.random.default_rng(5)
    for width, wanted, scale in [(90, 8, 0.99), (60, 32, 0.999), (40, 32, 1.0), (3, 3, 0.5)]:
        data = rng.standard_normal((4000, width)) * scale ** np.arange(width)
        matrix = data.T @ data / 4000
        values, vectors = leading_components(lambda block: matrix @ block, width, wanted)
        expected, basis = np.linalg.eigh(matrix)
        assert np.allclose(values, expected[::-1][:wanted], rtol=1e-12)
        assert np.allclose(np.abs((vectors * basis[:, ::-1][:, :wanted]).sum(0)), 1, atol=1e-9)


def test_whitened_vectors_are_exact_and_uncorrelated(spark):
    rng = np.random.default_rng(6)
    vectors = (rng.standard_normal((300, 60)) * 0.97 ** np.arange(60)).tolist()
    odd = [None, [], [None] * 60, [float("nan")] * 60, [float("inf")] * 60, [1.0] * 59]
    rows = [(i, v, 0) for i, v in enumerate(vectors + odd + vectors[:5])]
    got = whitened_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, x int")).toPandas()
    x = np.floor(64 * np.array(vectors + vectors[:5])).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(0)
    assert len(got) == n * 32
    got = got.sort_values(["vec_id", "component"])
    assert got["deviation"].to_numpy()[::32].tolist() == ((n * x - sums) ** 2).sum(1).tolist()
    whitened = got["whitened"].to_numpy().reshape(n, 32)
    assert np.abs(whitened.T @ whitened / n - np.eye(32)).max() < 1e-9
    centred = x - sums / n
    values, basis = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ basis[:, ::-1][:, :32] / np.sqrt(values[::-1][:32])
    assert np.allclose(np.abs(whitened), np.abs(expected), atol=1e-7)
    assert np.allclose(got["explained"].to_numpy()[:32], values[::-1][:32] / values.sum())
    for few in ([], [(1, [0.5, 0.25])], [(1, [0.5, 0.25]), (2, [0.5, 0.25])]):
        assert whitened_vectors(spark.createDataFrame(few, "vec_id long, embedding array<double>")).count() == 0
