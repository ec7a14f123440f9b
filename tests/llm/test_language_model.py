"""The word-pair model against plain counting, and its probabilities against 1."""

import math
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest

from cinelake.llm import language_model as lm

# Made-up texts with repeats, odd white space, unseen words and no words.
TRAINING = ["the cat sat", "The CAT ran", "the dog sat on the mat", "a cat", None, "", "the cat sat", "É é the\x0bcat\x1fsat", "x " * 40]
OTHERS = ["the cat ran off", "unseen words only", None, "dog the", "\n \t", "É mat on"]


def plain_model(texts):
    """A function that gives the smoothed probability of a word after another, from dictionaries."""
    pairs, before, after = Counter(), defaultdict(set), defaultdict(Counter)
    for text in texts:
        words = ["<s>", *(text or "").encode().lower().split(), "</s>"]
        for a, b in zip(words, words[1:], strict=False):
            pairs[a, b] += 1
            before[b].add(a)
            after[a][b] += 1

    def off(values):
        n = Counter(values)
        y = n[1] / max(1, n[1] + 2 * n[2])
        step = lambda k: k - (k + 1) * y * n[k + 1] / n[k] if n[k] and n[k + 1] else 0
        return [0, *(step(k) if 0 < step(k) < k else k - 0.5 for k in (1, 2, 3))]

    high, low = off(pairs.values()), off(map(len, before.values()))
    spared = sum(low[min(3, len(x))] for x in before.values())

    def alone(word):
        n = len(before.get(word, ()))
        return (n - low[min(3, n)] + spared / (len(before) + 1)) / len(pairs)

    def probability(word, previous):
        seen = after.get(previous)
        if not seen:
            return alone(word)
        left = sum(high[min(3, c)] for c in seen.values())
        return (seen[word] - high[min(3, seen[word])] + left * alone(word)) / sum(seen.values())

    return probability, Counter(w for (_, w), c in pairs.items() for _ in range(c))


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1.0) for i, t in enumerate(texts)], "doc_id long, text string, key string, count double").repartition(3)


@pytest.mark.parametrize("piece_bytes", [32 << 20, 5])
def test_scores_equal_plain_counting(spark, monkeypatch, piece_bytes):
    monkeypatch.setattr(lm, "PIECE_BYTES", piece_bytes)
    monkeypatch.setattr(lm, "MEMO_WORDS", 3)
    model = lm.fit(frame(spark, TRAINING))
    probability, counts = plain_model(TRAINING)
    total = sum(counts.values())
    assert (model.tokens, model.vocabulary) == (total, len(counts))
    found = {r.doc_id: r for r in lm.score(frame(spark, TRAINING + OTHERS), model).collect()}
    for i, text in enumerate(TRAINING + OTHERS):
        words = ["<s>", *(text or "").encode().lower().split(), "</s>"]
        expected = sum(math.log10(probability(b, a)) for a, b in zip(words, words[1:], strict=False))
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words[1:])
        assert found[i].score == pytest.approx(expected), text
        assert found[i].base_score == pytest.approx(base)
        assert (found[i].n_tokens, found[i].n_known) == (len(words) - 1, sum(counts[w] > 0 for w in words[1:]))
    for previous in ("<s>", b"the", b"cat", b"unseen"):
        assert sum(probability(w, previous) for w in [*counts, "never seen"]) == pytest.approx(1)


def test_held_out_texts_of_the_tables_are_likelier_than_by_counts_alone(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = lm.fit(documents.where("doc_id % 7 <> 2"))
    rows = lm.score(documents.where("doc_id % 7 = 2"), model).toPandas()
    assert np.isfinite(rows["score"]).all() and rows["score"].sum() > rows["base_score"].sum()


def test_empty_tables(spark):
    none = frame(spark, ["a"]).limit(0)
    model = lm.fit(none)
    assert lm.score(none, model).count() == 0
    only = lm.score(frame(spark, ["a b"]), model).first()
    assert (only.score, only.base_score, only.n_tokens, only.n_known) == (0, 0, 3, 0)


def test_memory_of_a_piece_of_text():
    """Looking up a piece of text takes little more than the arrays of its pairs, so that several tasks fit an executor."""
    tokens, words = 400_000, 20_000
    texts = [np.append(t, lm.END) for t in np.random.default_rng(1).integers(2, words, (100, tokens // 100), np.int32)]
    none = [lm.HashArrays("/none", {}, 4, kind) for kind in (lm.PAIR, lm.WORD)]
    model = lm.Model(*none, np.zeros(4), np.zeros(4), tokens=1, vocabulary=1, different_pairs=1, spared=1.0)
    hashes = np.random.default_rng(2).integers(0, 1 << 63, words, np.uint64).tolist()
    tracemalloc.start()
    try:
        pairs = lm.Pairs(texts, hashes)
        sums = [pairs.sum_by_text(values) for values in model.logs(pairs)]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(sums) == 3 and peak < 100 * tokens
