"""A quality classifier: boosted trees on histograms of document statistics.

Training takes statistics of a bounded sample of labelled documents and runs in
memory; each tree is grown level by level from histograms of binned statistics.
The trees are complete binary trees laid out in flat arrays, so a batch of
documents walks down all trees at once with a few numpy steps per level.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.frames import bounded_sample

#: Labelled documents that training uses at most, chosen by a hash of their id.
TRAINING_ROWS = 20_000
TREES, DEPTH, BINS, RATE, PENALTY, LEAST_ROWS = 120, 4, 64, 0.15, 1.0, 10

LETTERS = {
    "upper": range(65, 91), "lower": range(97, 123), "digits": range(48, 58), "space": (32,), "lines": (10,), "stops": b".", "commas": b",",
    "shouts": b"!?", "symbols": b"#$%&*@^~=+<>", "bars": b"|_-/\\", "quotes": b"\"'`()[]{}:;", "beyond_ascii": range(128, 256), "control": (*range(0, 10), *range(11, 32), 127),
}
STATISTICS = (
    *LETTERS, "chars", "words", "word_length", "longest_word", "distinct_words", "commonest_word", "repeated_words", "capital_words",
    "shouted_words", "odd_word_ends", "line_length", "distinct_lines", "byte_entropy",
)
GROUPS = np.zeros((256, len(LETTERS)))
for _column, _bytes in enumerate(LETTERS.values()):
    GROUPS[list(_bytes), _column] = 1


def statistics(text: str | None) -> list[float]:
    """The statistics of one whole text; null counts as empty."""
    data = (text or "").encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    share = counts / max(1, len(data))
    words = (text or "").split()
    n, lines = max(1, len(words)), (text or "").split("\n")
    common = Counter(words)
    present = share[share > 0]
    return [
        *(share @ GROUPS), np.log1p(len(data)), np.log1p(len(words)), len(data) / n, np.log1p(max(map(len, words), default=0)),
        len(common) / n, max(common.values(), default=0) / n, sum(map(str.__eq__, words, words[1:])) / n,
        sum(map(str.istitle, common)) / max(1, len(common)), sum(map(str.isupper, common)) / max(1, len(common)),
        sum(not w[-1].isalnum() for w in common) / max(1, len(common)), np.log1p(len(data) / len(lines)), len(set(lines)) / len(lines),
        -float(present @ np.log2(present)) if len(present) else 0.0,
    ]


@dataclass(frozen=True)
class Trees:
    """Flat complete trees: node k of a tree has children 2k+1 and 2k+2; rows above the threshold go right."""

    base: float
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray
    value: np.ndarray  # trees x leaves

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        trees, inner = self.feature.shape
        node, every, rows = np.zeros((len(x), trees), np.int64), np.arange(trees), np.arange(len(x))[:, None]
        for _ in range((inner + 1).bit_length() - 1):
            node = 2 * node + 1 + (x[rows, self.feature[every, node]] > self.threshold[every, node])
        return 1 / (1 + np.exp(-self.base - self.value[every, node - inner].sum(axis=1)))


def train(x: np.ndarray, y: np.ndarray, trees: int = TREES, depth: int = DEPTH) -> Trees:
    """Boosted trees for labels 0 and 1 with logistic loss.  Without rows every score is 0.5."""
    inner, leaves = 2**depth - 1, 2**depth
    feature, threshold, value = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, leaves))
    if not len(y):
        return Trees(0.0, feature, threshold, value)
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(cut, c, side="left") for cut, c in zip(cuts, x.T, strict=True)])
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    margin = np.full(len(y), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, bend, node = y - p, p * (1 - p), np.zeros(len(y), np.int64)
        for level in range(depth):
            width = 2**level
            best = np.full(width, 1e-6)
            first = width - 1
            for f, column in enumerate(binned):
                key, size = node * BINS + column, width * BINS
                g, h, n = (np.bincount(key, w, size).reshape(width, BINS).cumsum(axis=1) for w in (slope, bend, None))
                left, right = g**2 / (h + PENALTY), (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + PENALTY)
                gain = left + right - g[:, -1:] ** 2 / (h[:, -1:] + PENALTY)
                gain[(n < LEAST_ROWS) | (n[:, -1:] - n < LEAST_ROWS)] = 0
                at = gain[:, : len(cuts[f])].argmax(axis=1) if len(cuts[f]) else np.zeros(width, np.int64)
                better = gain[np.arange(width), at] > best if len(cuts[f]) else np.zeros(width, bool)
                best[better] = gain[np.arange(width), at][better]
                feature[t, first : first + width][better] = f
                threshold[t, first : first + width][better] = np.asarray(cuts[f])[at[better]] if better.any() else 0
            here = first + node
            node = 2 * node + (x[np.arange(len(y)), feature[t, here]] > threshold[t, here])
        value[t] = RATE * np.bincount(node, slope, leaves) / (np.bincount(node, bend, leaves) + PENALTY)
        margin += value[t][node]
    return Trees(base, feature, threshold, value)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure accuracy on: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Trees:
    """Train on documents (doc_id, text) that have a ``quality`` of 0 or 1 in ``labels`` and are not held out.

    At most ``rows`` labels are used, so their ids are small enough to broadcast.
    Documents without label, and labels without document or quality, are ignored.
    """
    known = labels.select("doc_id", "quality").where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = bounded_sample(known, rows, known.count(), "doc_id", "quality")

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return texts.map(statistics)

    measured = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", measure("text").alias("x"))
    data = sorted((r.doc_id, r.quality, r.x) for r in measured.collect())
    return train(np.array([r[2] for r in data]).reshape(len(data), len(STATISTICS)), np.array([r[1] for r in data], float))


def score(text: Column, trees: Trees) -> Column:
    """Quality of a text from 0 to 1, higher where label 1 is likelier."""

    @F.pandas_udf("double")
    def apply(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype=float)
        return pd.Series(trees.score(np.array([statistics(t) for t in texts])))

    return apply(text)
