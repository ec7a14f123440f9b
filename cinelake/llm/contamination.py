"""Finding short test items inside long documents.

MinHash compares whole sets, and a short item is a tiny part of a long document.
So items are put into classes of similar size, and for each class a document is cut
into overlapping windows little longer than the class's items.  An item that a
document contains lies whole in one window, where it is a large enough share for
MinHash to find it.  Candidates are then verified by exact containment: the share
of the item's distinct shingles that the document has.  Items shorter than a shingle are looked
up among the document's runs of as many words.

Items are the query set.  They are sent to the documents in blocks of bounded
size, however many there are.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.shingles import powers, shingle_hashes

SHINGLE_WORDS, LEAST_CONTAINMENT = 5, 0.8
HASHES = 64
#: An item class spans sizes up to this ratio.
CLASS_RATIO = 1.5
BLOCK_ITEMS = 20_000
#: Characters of text that are hashed at once.
BATCH_CHARS = 2_000_000
FOUND = "array<struct<item_id: long, containment: double>>"


class ItemIndex:
    """MinHash values of a block of items, by size class."""

    def __init__(self, items: list[tuple[int, str | None]]) -> None:
        hashes, begin = shingle_hashes([t for _, t in items], SHINGLE_WORDS)
        n_words = np.diff(shingle_hashes([t for _, t in items], 1)[1])
        self.items = [(i, np.unique(hashes[a:b])) for (i, _), a, b, n in zip(items, begin, begin[1:], n_words, strict=False) if n >= SHINGLE_WORDS]
        self.short = {}  # by number of words: the hash of each item in order, and its id
        for n in set(n_words.tolist()) & set(range(1, SHINGLE_WORDS)):
            own = sorted((int(hashes[begin[k]]), items[k][0]) for k in np.flatnonzero(n_words == n))
            self.short[n] = np.array([h for h, _ in own], np.uint64), [i for _, i in own]
        self.factors = powers(np.uint64(0xD6E8FEB86659FD93), HASHES + 1)[1:]
        classes = defaultdict(list)
        for k, (_, h) in enumerate(self.items):
            classes[int(np.log(len(h)) / np.log(CLASS_RATIO) + 1e-9)].append(k)
        self.classes = []
        for members in classes.values():
            least = np.array([[(self.items[k][1] * f).min() for f in self.factors] for k in members], np.uint64)
            order = least.argsort(axis=0)
            self.classes.append((max(len(self.items[k][1]) for k in members), np.array(members), np.sort(least, axis=0), order))

    def find(self, texts: list[str | None]) -> list[list[dict]]:
        """For each text the items that it contains, by id."""
        found = self.find_long(texts)
        for n, (known, ids) in self.short.items():
            hashes, begin = shingle_hashes(texts, n)
            # A text of fewer words than the item has is one shorter run, which no item of this length equals.
            for k in range(len(texts)):
                own = np.unique(hashes[begin[k] : begin[k + 1]])
                hits = np.flatnonzero(np.isin(known, own))
                found[k] = sorted([*found[k], *({"item_id": ids[h], "containment": 1.0} for h in hits)], key=lambda f: f["item_id"]) if len(hits) else found[k]
        return found

    def find_long(self, texts: list[str | None]) -> list[list[dict]]:
        """As :meth:`find`, for items that have at least one whole shingle."""
        hashes, begin = shingle_hashes(texts, SHINGLE_WORDS)
        found: list[set[int]] = [set() for _ in texts]
        filled = np.flatnonzero(np.diff(begin))
        if not len(filled) or not self.items:
            return [[] for _ in texts]
        cuts = []
        for length, *_ in self.classes:
            n = -(-np.diff(begin)[filled] // length)  # half windows of each text
            text = np.repeat(filled, n)
            at = begin[text] + (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)) * length
            cuts.append((text, at, np.append(text[1:] == text[:-1], False)))
        for j, factor in enumerate(self.factors):
            values = hashes * factor
            for (_, members, least, order), (text, at, more) in zip(self.classes, cuts, strict=True):
                half = np.minimum.reduceat(values, at)
                window = np.where(more, np.minimum(half, np.append(half[1:], half[-1])), half)
                low = np.searchsorted(least[:, j], window, "left")
                for w in np.flatnonzero(least[np.minimum(low, len(least) - 1), j] == window):
                    high = np.searchsorted(least[:, j], window[w], "right")
                    found[text[w]].update(members[order[low[w] : high, j]].tolist())
        out = []
        for k, candidates in enumerate(found):
            own = hashes[begin[k] : begin[k + 1]]
            shares = [(self.items[c][0], float(np.isin(self.items[c][1], own).mean())) for c in candidates]
            out.append([{"item_id": i, "containment": s} for i, s in sorted(shares) if s >= LEAST_CONTAINMENT])
        return out


def items_in(text: Column, items: DataFrame) -> Column:
    """Items (item_id, text) that a text contains, as an array of item_id and containment.

    Null and wordless texts contain nothing, and such items are in no text.  An item of fewer than
    five words is in every text that has these words in a row.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text IS NOT NULL AND item_id IS NOT NULL")
    blocks = -(-items.count() // BLOCK_ITEMS) or 1
    parts = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        index = items.sparkSession.sparkContext.broadcast(ItemIndex([tuple(r) for r in rows.orderBy("item_id", "text").collect()]))
        parts.append(finder(index)(text))
    return F.concat(*parts)


def finder(index):
    @F.pandas_udf(FOUND)
    def find(texts: pd.Series) -> pd.Series:
        out, part, size = [], [], 0
        for text in [*texts, None]:
            part.append(text)
            size += len(text or "")
            if size > BATCH_CHARS:
                out += index.value.find(part)
                part, size = [], 0
        out += index.value.find(part)
        return pd.Series(out[: len(texts)])

    return find


def contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of a document and an item that it contains: doc_id, item_id, containment (0.8 to 1)."""
    found = documents.select("doc_id", F.explode(items_in(F.col("text"), items)).alias("found"))
    return found.select("doc_id", "found.item_id", "found.containment")
