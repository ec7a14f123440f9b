"""Contamination against a plain search of all items in all documents."""

import random
import re

from cinelake.llm import contamination, jobs
from cinelake.llm.shingles import shingle_hashes


def shingles(text, size=5):
    words = re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").lower())
    return [tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []


def plain(documents, items):
    out = set()
    sets = {n: [(d, set(shingles(t, n))) for d, t in documents] for n in range(1, 6)}
    for i, text in items:
        own = set(shingles(text))  # an item of fewer than five words is one run of all its words
        same = sets[len(min(own, default="x"))]
        out |= {(d, i, round(len(own & s) / len(own), 9)) for d, s in same if own and i is not None and len(own & s) / len(own) >= 0.8}
    return out


def test_hashes_stand_for_shingles():
    texts = ["a b c d e f", None, "", "x", "A, b; c\nd e -- f g", "é ü ß à ñ ó", "a b", "x"]
    hashes, begin = shingle_hashes(texts)
    plain_lists = [shingles(t) for t in texts]
    assert begin.tolist() == [0, *[sum(map(len, plain_lists[: i + 1])) for i in range(len(texts))]]
    names = {}
    for h, s in zip(hashes.tolist(), [s for p in plain_lists for s in p], strict=True):
        assert names.setdefault(h, s) == s
    assert len(names) == len({s for p in plain_lists for s in p})


def test_made_up_items(spark):
    rng = random.Random(5)
    words = lambda n: " ".join("w%d" % rng.randrange(5_000) for _ in range(n))
    items = [(i, words(rng.choice([3, 8, 30, 60, 400]))) for i in range(60)] + [(100, None), (101, ""), (None, "a b c d e f"), (3, "again " + words(9))]
    documents = [(d, words(rng.choice([0, 5, 400, 9_000]))) for d in range(80)] + [(None, None), (-1, items[7][1])]
    for d in range(60):  # an item, with capitals and marks, in the middle of a long document; sometimes cut short
        part = (items[d][1] or "").upper().replace(" ", ", ").split(" ")
        documents.append((1000 + d, " ".join([words(rng.randrange(3_000)), *part[: max(1, round(len(part) * rng.choice([1, 0.9, 0.5])))], words(900)])))
    found = contamination.contaminated(
        spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, text string, item_id int"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    assert len(found) > 20
    assert {(r.doc_id, r.item_id, round(r.containment, 9)) for r in found} == plain(documents, items)


def test_tables(spark, data_root):
    for folder in ("sf0.01", "odd"):
        read = lambda t: [(r[0], r.text) for r in spark.read.parquet(f"{data_root}/{folder}/{t}.parquet").collect()]
        found = jobs.benchmark_leaks(spark, f"{data_root}/{folder}").collect()
        assert {(r.doc_id, r.item_id, round(r.containment, 9)) for r in found} == plain(read("documents"), read("benchmark"))
        assert found


def test_items_shorter_than_a_shingle(spark):
    """Made-up items of one to four words, alone, inside longer texts and with words between."""
    items = [(1, "Tea"), (2, "green tea"), (3, "a green tea"), (4, "a, green tea pot!"), (5, "a green tea pot here"), (6, "!"), (7, "tea")]
    texts = ["tea", "green tea", "see a green tea pot here now and then", "a green and a tea pot", "A GREEN TEA", "steam", "", None, "pot tea green"]
    words = lambda t: "".join(c.lower() if c.isalnum() else " " for c in t or "").split()
    inside = lambda i, t: any(words(t)[k : k + len(words(i))] == words(i) for k in range(len(words(t)))) and bool(words(i))
    expected = {(d, i) for d, t in enumerate(texts) for i, item in items if inside(item, t)}
    found = contamination.contaminated(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected)
