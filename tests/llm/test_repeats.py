"""Repeated passages against a comparison of all strings."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from cinelake.llm import jobs, repeats


def plain(rows, length, keep_first):
    """Removed bytes of each row, from a table of all strings; rows are (doc_id, bytes) in order."""
    places = defaultdict(list)
    for k, (_, data) in enumerate(rows):
        for i in range(len(data) - length + 1):
            places[data[i : i + length]].append((k, i))
    out = [set() for _ in rows]
    for found in places.values():
        for k, i in found[1:] if keep_first else found if len(found) > 1 else []:
            out[k].update(range(i, i + length))
    return out


def made_up(seed):
    rng = random.Random(seed)
    words = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    shared = [words(n) for n in (30, 45, 80, 200)]
    texts = [words(rng.randrange(200)) + rng.choice(shared)[rng.randrange(20) :] + words(rng.randrange(150)) for _ in range(60)]
    return [*texts, texts[3], texts[3], None, "", "a" * 300, "ab" * 90, words(40) * 3, *[shared[2] + words(60) for _ in range(30)]]


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("most_cells", [50_000, 5])
def test_made_up_texts(spark, monkeypatch, keep_first, most_cells):
    monkeypatch.setattr(repeats, "ANCHOR_CELLS", most_cells)
    monkeypatch.setattr(repeats, "BUCKET_CELLS", 100)
    rows = list(enumerate(made_up(8)))
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, digest string").repartition(5)
    found = {r.doc_id: r for r in repeats.remove_repeats(df, 40, keep_first).collect()}
    data = [(i, (t or "").encode()) for i, t in rows]
    for (i, b), gone in zip(data, plain(data, 40, keep_first), strict=True):
        assert found[i].kept == bytes(c for k, c in enumerate(b) if k not in gone), i
        assert sum(s.end - s.start for s in found[i].removed) == len(gone)


def test_long_texts_are_cut_into_pieces(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CHUNK", 1 << 8)
    rows = list(enumerate(made_up(9)[:40]))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    data = [(i, (t or "").encode()) for i, t in rows]
    found = {r.doc_id: r.kept for r in repeats.remove_repeats(df, 40, False).collect()}
    assert found == {i: bytes(c for k, c in enumerate(b) if k not in gone) for (i, b), gone in zip(data, plain(data, 40, False), strict=True)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables(spark, data_root, folder):
    rows = [(r.doc_id, (r.text or "").encode()) for r in spark.read.parquet(f"{data_root}/{folder}/documents.parquet").orderBy("doc_id").collect()]
    found = {r.doc_id: r for r in jobs.passages_removed(spark, f"{data_root}/{folder}").collect()}
    assert len(found) == len(rows)
    for (i, b), gone in zip(rows, plain(rows, 400, False), strict=True):
        spans = sum(k - 1 not in gone for k in gone)
        assert (found[i].n_bytes, found[i].n_removed, found[i].n_spans) == (len(b), len(gone), spans)
        assert found[i].kept_sha256 == sha256(bytes(c for k, c in enumerate(b) if k not in gone)).hexdigest()
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
