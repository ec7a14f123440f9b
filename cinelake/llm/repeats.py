"""Finding long passages that occur more than once in a corpus, exactly, with suffix arrays.

A suffix array of a whole corpus fits no machine, and most suffixes have no partner
anyway.  So every string of the match length names an anchor: the run of
``GRAM`` bytes in it whose hash is smallest.  Equal strings have equal anchors, so only
strings of one anchor need to be compared.  Neighbouring strings share their anchor
and form a cell.  The work is then:

1. Hash all cells.  Cells that are equal as a whole are settled by counting them.
2. Cells that share an anchor but differ, at the edges of copied passages, are cut
   out once per distinct cell and dealt out by anchor.  There a suffix array, ordered
   to the depth of the match length, brings equal strings together; the previous and next
   smaller positions in that order tell which of them have an earlier match.
3. Anchors with very many distinct cells are not sorted in one task; the hashes of
   their single strings are counted instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.frames import materialise, slices
from cinelake.llm.shingles import BASE, byte_values, mix, powers

#: Bytes of an anchor (less for short matches) and of text that is hashed at once.
GRAM, CHUNK = 32, 1 << 19
#: Distinct cells per suffix array, on average, and of one anchor at most.
BUCKET_CELLS, ANCHOR_CELLS = 3_000, 50_000
CELLS = "doc_id long, digest long, at long, n int, anchor long, cell long"
RANGES = "array<struct<start: int, end: int>>"


class Hasher:
    """Hashes of all substrings of one byte array, from prefix sums."""

    def __init__(self, data: np.ndarray) -> None:
        power = powers(BASE, len(data) + 1)
        self.inverse = powers(np.uint64(pow(int(BASE), -1, 1 << 64)), len(data) + 1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(byte_values()[data] * power[:-1])])

    def __call__(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[begin]) * self.inverse[begin])


def smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` values, from running minima of blocks of that width."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def cells_of(pieces: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Cells of short pieces of text: piece number, first string's place in it, number of strings, anchor hash, cell hash."""
    gram = min(GRAM, length)
    data = np.frombuffer(b"".join(pieces), np.uint8)
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashed = Hasher(data)
    at = np.arange(len(data) - gram + 1)
    grams = hashed(at, at + gram)
    # The low bits hold the place, so that equal hashes are told apart and the leftmost wins.
    places = np.uint64(2 * CHUNK - 1)
    least = smallest_in_windows((grams & ~places) | at.astype(np.uint64), length - gram + 1)
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    begin = np.cumsum(sizes) - sizes
    piece = np.repeat(np.arange(len(pieces)), sizes)[: len(least)]
    fits = np.arange(len(least)) + length <= (begin + sizes)[piece]
    new = np.append(True, (least[1:] != least[:-1]) | (piece[1:] != piece[:-1]))
    first = np.flatnonzero(fits & new)
    last = np.append(np.flatnonzero(new)[1:], len(least))[np.searchsorted(np.flatnonzero(new), first)]
    last = np.minimum(last, (begin + sizes)[piece[first]] - length + 1)
    return piece[first], first - begin[piece[first]], last - first, grams[(least[first] & places).astype(np.int64)], hashed(first, last - 1 + length)


def pieces_of(data: bytes, length: int) -> Iterator[tuple[int, bytes]]:
    """Pieces of at most ``CHUNK`` bytes in which every string of the match length lies whole."""
    for at in range(0, max(1, len(data) - length + 1), CHUNK - length + 1):
        yield at, data[at : at + CHUNK]


def hash_cells(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            waiting, size = [], 0
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for at, piece in pieces_of(row[3], length):
                    if size + len(piece) > CHUNK and waiting:
                        yield pack(waiting, length)
                        waiting, size = [], 0
                    waiting.append((*row[:3], at, piece))
                    size += len(piece)
            if waiting:
                yield pack(waiting, length)

    return run


def pack(waiting: list[tuple], length: int) -> pa.RecordBatch:
    piece, first, n, anchor, cell = cells_of([w[4] for w in waiting], length)
    ids, missing = np.array([w[0] or 0 for w in waiting], np.int64), np.array([w[0] is None for w in waiting], bool)
    digests, scopes, offsets = (np.array([w[k] for w in waiting], np.int64) for k in (1, 2, 3))
    anchor = mix(anchor.astype(np.uint64) ^ scopes[piece].view(np.uint64))
    columns = [
        pa.array(ids[piece], mask=missing[piece]), digests[piece], offsets[piece] + first, n.astype(np.int32),
        anchor.view(np.int64), cell.astype(np.uint64).view(np.int64),
    ]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "digest", "at", "n", "anchor", "cell"])


def suffix_ranks(data: np.ndarray, depth: int) -> np.ndarray:
    """Rank of every suffix by its first ``depth`` (at least 8) bytes; equal starts have equal ranks.

    Each round joins the ranks of two or three neighbouring stretches, three where
    their number of bits allows, and ranks the pairs or triples anew.
    """
    padded = np.concatenate([data, np.zeros(7, np.uint8)]).astype(np.uint64)
    key = np.zeros(len(data), np.uint64)
    for k in range(8):
        key = key << np.uint64(8) | padded[k : k + len(data)]
    known, bits = 8, max(1, len(data).bit_length())
    while True:
        rank = np.unique(key, return_inverse=True)[1].astype(np.uint64)
        if known == depth:
            return rank.astype(np.int64)
        key, reach = rank, known
        for _ in range(2 if 3 * bits <= 64 else 1):
            if reach < depth:
                reach = min(reach + known, depth)
                after = np.zeros(len(rank), np.uint64)
                after[: max(0, len(rank) - reach + known)] = rank[reach - known :]
                key = key << np.uint64(bits) | after
        known = reach


def ranges(flags: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return [{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2], strict=True)]


def matches(length: int, own_repeats: bool):
    """Per distinct cell, its strings that occur in another place (``anywhere``) and in an earlier one (``earlier``)."""

    def run(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.drop_duplicates(["anchor", "cell"]).sort_values(["doc_id", "digest", "at"], na_position="first")
        data = np.frombuffer(b"".join(batch["data"]), np.uint8)
        sizes, counts = batch["data"].map(len).to_numpy(), batch["n"].to_numpy()
        owner = np.repeat(np.arange(len(batch)), counts)
        start = np.repeat(np.cumsum(sizes) - sizes - (np.cumsum(counts) - counts), counts) + np.arange(len(owner))
        rank = suffix_ranks(data, length)[start]
        # In suffix order, with equal strings by position, the previous smaller position of a string comes just before it.
        order = np.lexsort((start, rank))
        same = np.append(False, rank[order][1:] == rank[order][:-1])
        earlier, later = np.zeros(len(order), bool), np.zeros(len(order), bool)
        earlier[order], later[order] = same, np.append(same[1:], False)
        if not own_repeats:
            document = batch.groupby(["doc_id", "digest"], dropna=False).ngroup().to_numpy()[owner]
            least, most = np.full(rank.max() + 1, len(batch)), np.full(rank.max() + 1, -1)
            np.minimum.at(least, rank, document)
            np.maximum.at(most, rank, document)
            earlier &= document > least[rank]
            later &= document < most[rank]
        cut = np.cumsum(counts)[:-1]
        return pd.DataFrame({
            "anchor": batch["anchor"].to_numpy(), "cell": batch["cell"].to_numpy(),
            "anywhere": [ranges(f) for f in np.split(earlier | later, cut)], "earlier": [ranges(f) for f in np.split(earlier, cut)],
        })

    return run


def cut_cells(length: int):
    """The bytes of the wanted cells of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for row in batch.to_pylist():
                found = [
                    {**w, "doc_id": row["doc_id"], "digest": row["digest"], "data": row["data"][w["at"] : w["at"] + w["n"] - 1 + length]}
                    for w in row["wanted"]
                ]
                yield pa.RecordBatch.from_pylist(found, pa.schema(PIECES))

    return run


PIECES = [
    ("doc_id", pa.int64()), ("digest", pa.int64()), ("at", pa.int64()), ("n", pa.int32()), ("anchor", pa.int64()), ("cell", pa.int64()),
    ("kinds", pa.int64()), ("data", pa.binary()),
]
PIECE_COLUMNS = "doc_id long, digest long, at long, n int, anchor long, cell long, kinds long, data binary"


def hash_strings(length: int):
    """Every single string of a cell by its hash."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                at = np.arange(row.n)
                hashes = Hasher(np.frombuffer(row.data, np.uint8))(at, at + length)
                yield pd.DataFrame({
                    "doc_id": row.doc_id, "digest": row.digest, "at": row.at + at, "anchor": row.anchor, "cell": row.cell, "i": at, "string": hashes.view(np.int64),
                }).astype({"doc_id": "Int64"})

    return run


def counted_matches(pieces: DataFrame, length: int, own_repeats: bool) -> DataFrame:
    """What :func:`matches` returns, from counts of hashed strings, for anchors with any number of cells."""
    strings = pieces.dropDuplicates(["anchor", "cell"]).mapInPandas(
        hash_strings(length), "doc_id long, digest long, at long, anchor long, cell long, i int, string long"
    )
    document = F.struct("doc_id", "digest")
    strings = materialise(strings.withColumn("place", F.struct("doc_id", "digest", "at") if own_repeats else document), "repeat-strings")
    totals = strings.groupBy(F.col("string").alias("_string")).agg(F.min("place").alias("least"), F.max("place").alias("most")).where("least <> most")
    found = strings.join(totals, F.col("string") == F.col("_string"))
    one = F.struct(F.col("i").alias("start"), (F.col("i") + 1).alias("end"))
    return found.groupBy("anchor", "cell").agg(
        F.collect_list(one).alias("anywhere"), F.collect_list(F.when(F.col("place") > F.col("least"), one)).alias("earlier")
    )


def repeated_spans(
    documents: DataFrame, length: int, keep_first: bool = True, own_repeats: bool = True, scope: str | None = None,
) -> DataFrame:
    """Byte spans of documents (doc_id, text) that strings of ``length`` bytes cover which also start elsewhere.

    With ``keep_first`` only strings with an earlier occurrence count, so the first copy
    stays; the order is that of doc_id, text hash and place.  Without ``own_repeats``
    the other occurrence must be in another document.  ``scope`` names a column within
    whose values matches are looked for.  Rows that agree in id and text are one
    document for these two rules.

    Returns doc_id, ``digest`` (hash of the text) and ``spans`` (start, end exclusive;
    sorted, may overlap), one row per document that has any.  Null texts are empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("digest"),
        (F.xxhash64(scope) if scope else F.lit(0)).cast("long").alias("scope"), text.cast("binary").alias("data"),
    )
    cells = materialise(rows.where(F.length("data") >= length).mapInArrow(hash_cells(length), CELLS), "repeat-cells")
    shared = cells.groupBy("anchor").agg(F.count("*").alias("_count")).where("_count > 1").select("anchor")
    # Spark splits an anchor with very many cells only in a join of stored tables.
    cells = materialise(cells.join(materialise(shared, "repeat-anchors"), "anchor"), "repeat-shared")
    place = F.struct("doc_id", "digest", "at")
    document = F.struct("doc_id", "digest")
    whole = F.count("*") > 1 if own_repeats else F.min(document) != F.max(document)
    kinds = materialise(
        cells.groupBy("anchor", "cell").agg(F.min(place).alias("first"), F.max("n").alias("n"), whole.alias("whole")), "repeat-kinds"
    )
    # Where every cell of an anchor recurs as a whole, only the choice of a first copy asks for more.
    several = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.bool_and("whole").alias("settled"))
    several = several.where(F.col("kinds") > 1 if keep_first else (F.col("kinds") > 1) & ~F.col("settled")).drop("settled")
    wanted = materialise(kinds.join(several, "anchor").select("first.*", "n", "anchor", "cell", "kinds"), "repeat-wanted")
    by_document = wanted.groupBy("doc_id", "digest").agg(F.collect_list(F.struct("at", "n", "anchor", "cell", "kinds")).alias("wanted"))
    by_document = by_document.toDF("_doc", "_digest", "wanted")
    here = F.expr("doc_id <=> _doc AND digest = _digest")
    pieces = materialise(rows.join(by_document, here).select("doc_id", "digest", "data", "wanted").mapInArrow(cut_cells(length), PIECE_COLUMNS), "repeat-pieces")
    buckets = -(-wanted.count() // BUCKET_CELLS) or 1
    few = pieces.where(F.col("kinds") <= ANCHOR_CELLS).withColumn("bucket", F.pmod("anchor", F.lit(buckets)))
    found = few.groupBy("bucket").applyInPandas(matches(length, own_repeats), f"anchor long, cell long, anywhere {RANGES}, earlier {RANGES}")
    if wanted.where(F.col("kinds") > ANCHOR_CELLS).limit(1).count():
        found = found.unionByName(counted_matches(pieces.where(F.col("kinds") > ANCHOR_CELLS), length, own_repeats))
    full, none = F.expr("array(named_struct('start', 0, 'end', n))"), F.array().cast(RANGES)
    found = kinds.join(found, ["anchor", "cell"], "left").select(
        F.col("anchor").alias("_anchor"), F.col("cell").alias("_cell"), "first",
        F.when(F.col("whole"), full).otherwise(F.coalesce("anywhere", none)).alias("anywhere"), F.coalesce("earlier", none).alias("earlier"), full.alias("full"),
    )
    found = materialise(found.where(F.col("first").isNotNull() & ((F.size("anywhere") > 0) | (F.size("earlier") > 0))), "repeat-found")
    hit = F.col("anywhere")
    if keep_first:
        own_place = place if own_repeats else document
        first = F.col("first") if own_repeats else F.struct(F.col("first.doc_id"), F.col("first.digest"))
        hit = F.when(own_place.eqNullSafe(first), F.col("earlier")).otherwise(F.col("full"))
    hits = cells.join(found, F.expr("anchor = _anchor AND cell = _cell")).select("doc_id", "digest", "at", F.explode(hit).alias("r"))
    span = F.struct((F.col("at") + F.col("r.start")).alias("start"), (F.col("at") + F.col("r.end") - 1 + length).alias("end"))
    return hits.groupBy("doc_id", "digest").agg(F.array_sort(F.collect_set(span)).alias("spans"))


def merged_spans(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Sorted spans with overlapping and touching ones joined."""
    out: list[tuple[int, int]] = []
    for s in spans or []:
        if out and s["start"] <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], s["end"]))
        else:
            out.append((s["start"], s["end"]))
    return out


def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        out = []
        for row in batch.to_pylist():
            spans, data = merged_spans(row["spans"]), row["data"]
            kept = b"".join(data[a:b] for a, b in zip([0, *(e for _, e in spans)], [*(s for s, _ in spans), len(data)], strict=True))
            out.append({"doc_id": row["doc_id"], "n_bytes": len(data), "kept": kept, "removed": [{"start": a, "end": b} for a, b in spans]})
        yield pa.RecordBatch.from_pylist(out, pa.schema(REMAINS))


SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
REMAINS = [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("kept", pa.binary()), ("removed", SPANS_TYPE)]


def remove_repeats(documents: DataFrame, length: int = 400, keep_first: bool = True) -> DataFrame:
    """Documents (doc_id, text) without their repeated passages, see :func:`repeated_spans`.

    Returns doc_id, n_bytes, ``kept`` (the remaining UTF-8 bytes; a cut can fall inside
    a character) and ``removed`` (maximal byte spans), one row per input row.
    """
    spans = repeated_spans(documents, length, keep_first).toDF("_doc", "_digest", "spans")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("digest"), text.cast("binary").alias("data"))
    rows = rows.join(spans, F.expr("doc_id <=> _doc AND digest = _digest"), "left").select("doc_id", "data", "spans")
    return rows.mapInArrow(remove_spans, "doc_id long, n_bytes long, kept binary, removed array<struct<start: long, end: long>>")
