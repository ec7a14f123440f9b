"""Word-pair language model with interpolated modified Kneser-Ney smoothing, learned from a whole corpus.

Spark counts all word pairs of the training texts and writes them as sorted arrays of
64-bit hashes and counts, in shards by the hash's leading bits.  Workers map these files
into memory, so they hold only the pages that they look at.  The same pass that scores
texts also yields what smoothing needs to know about each word: a pair seen ``c``
times adds ``1/c`` at each sighting, so the sums are numbers of *different* neighbours,
and only one row per word, not one per pair, has to be shuffled for them.

Words are runs of characters other than ASCII white space, with A-Z in small letters.  Every
text ends with an end token, which counts as a word.  All words never seen in training share the
probability of one more word, so the probabilities of what can follow a word add up to 1.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.frames import slices
from cinelake.llm.shingles import BASE, WORD_BASE, mix
from cinelake.llm.token_files import open_folder
from cinelake.session import scratch_folder

#: Texts are counted in pieces of about this many bytes, and a task remembers so many words at once.
PIECE_BYTES, MEMO_WORDS = 16 << 20, 500_000
START, END = 0, 1
FILES = "shard int, file string, total long, n long, n1 long, n2 long, n3 long, n4 long"
SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"
#: Values kept per pair and per word: how often the pair occurs; how many different words stand before the word,
#: how often it occurs, and what the discounts take off the pairs that it begins.
PAIR, WORD = [("count", "<f4")], [("after", "<i8"), ("uses", "<i8"), ("spared", "<f8")]


class WordIds(dict):
    """Numbers the words of a task; ``hashes`` has the hash of each. No word is a space or empty, so these stand for start and end."""

    def __init__(self) -> None:
        self.hashes = [xxhash.xxh64_intdigest(b" "), xxhash.xxh64_intdigest(b"")]

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.hashes)
        self.hashes.append(xxhash.xxh64_intdigest(word))
        return number

    def of(self, text: bytes) -> np.ndarray:
        return np.array([START, *map(self.__getitem__, text.lower().split()), END], np.int32)


class Pairs:
    """Each different word pair of some texts in the order of ``keys`` (their hashes), and how to sum values of pairs by text.

    ``first`` and ``second`` are numbers of words, and ``words`` has the hash of each word.
    """

    def __init__(self, texts: list[np.ndarray], hashes: list[int]) -> None:
        self.tokens = np.array([len(t) - 1 for t in texts])
        self.words = np.array(hashes, np.uint64)
        first, second = np.concatenate([t[:-1] for t in texts]), np.concatenate([t[1:] for t in texts])
        keys = mix(self.words * WORD_BASE)[first]
        keys += (self.words * BASE)[second]
        keys = mix(keys).view(np.int64)
        self.order = np.argsort(keys).astype(np.int32)
        keys = keys[self.order]
        new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        self.keys, self.count = keys[new], np.diff(np.append(new, len(keys)))
        self.first, self.second = first[self.order[new]], second[self.order[new]]

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        spread = np.empty(len(self.order))
        spread[self.order] = np.repeat(values, self.count)
        return np.add.reduceat(spread, np.cumsum(self.tokens) - self.tokens)

    def sum_by_word(self, words: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(words, values, len(self.words))


def by_piece(work: Callable[[list, Pairs], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that gives ``work`` the ids and word pairs of some texts at a time.

    The columns are id and text as bytes.  Nothing of a piece stays in memory while the next one is read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, ids, texts, size = WordIds(), [], [], 0
        for batch in slices(batches):
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                data = text.as_py() or b""
                ids.append(doc_id)
                texts.append(words.of(data))
                size += len(data)
                if size > PIECE_BYTES:
                    yield work(ids, Pairs(texts, words.hashes))
                    ids, texts, size = [], [], 0
                    if len(words) > MEMO_WORDS:
                        words = WordIds()
        if ids:
            yield work(ids, Pairs(texts, words.hashes))

    return run


class HashArrays:
    """A read-only table sorted by 64-bit key, in one file per shard of leading bits, mapped into memory.

    A file has all keys first, then one row of ``kind`` per key.  Where storage cannot be
    mapped a shard is read as a whole, and the last few stay in memory.
    """

    def __init__(self, folder: str, files: dict[int, tuple[str, int]], bits: int, kind: list[tuple[str, str]]) -> None:
        self.folder, self.files, self.bits, self.kind = folder, files, bits, np.dtype(kind)
        self.local = folder.startswith(("/", "file:"))

    @functools.cached_property
    def shard(self):
        return functools.lru_cache(None if self.local else 4)(self.open)

    def open(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        name, n = self.files[shard]
        store, root = open_folder(self.folder)
        if self.local:
            data = np.memmap(f"{root}/{name}", np.uint8, "r")
        else:
            with store.open_input_stream(f"{root}/{name}") as file:
                data = np.frombuffer(file.read(), np.uint8)
        return data[: 8 * n].view(np.int64), data[8 * n :].view(self.kind)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The row of each of the sorted ``keys``, zeros where there is none."""
        out = np.zeros(len(keys), self.kind)
        shards = np.arange(-(1 << self.bits - 1), (1 << self.bits - 1) + 1)
        edges = np.append(np.searchsorted(keys, shards[:-1] << (64 - self.bits)), len(keys))
        for shard, a, b in zip(shards.tolist(), edges, edges[1:], strict=False):
            if a < b and shard in self.files:
                known, rows = self.shard(shard)
                place = np.minimum(np.searchsorted(known, keys[a:b]), len(known) - 1)
                out[a:b] = np.where(known[place] == keys[a:b], rows[place], out[a:b])
        return out


def write_arrays(rows: DataFrame, kind: list[tuple[str, str]], purpose: str) -> tuple[HashArrays, DataFrame]:
    """Add up ``rows`` by column ``key`` and write the sums as :class:`HashArrays`; also returns the list of files.

    The list has the total of the first value, the number of keys and how many of them have
    the values 1, 2, 3 and 4.  Repeated tasks write files of their own; only listed files count.
    """
    spark, names = rows.sparkSession, [name for name, _ in kind]
    folder = scratch_folder(spark, purpose)
    # Hashes spread evenly, and several shards per task make tasks of like size.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bits = (4 * tasks).bit_length()
    schema = pa.schema([(f.split()[0], {"int": pa.int32(), "long": pa.int64(), "string": pa.string()}[f.split()[1]]) for f in FILES.split(", ")])
    store, root = open_folder(folder)
    store.create_dir(root, recursive=True)

    def finish(shard: int, parts: list[list[np.ndarray]]) -> pa.RecordBatch:
        name, (keys, *columns) = f"{shard}-{uuid.uuid4().hex}", (np.concatenate(c) for c in zip(*parts, strict=True))
        values = np.zeros(len(keys), kind)
        columns[0] = np.rint(columns[0])  # sums of shares are whole numbers but for rounding
        for field, column in zip(names, columns, strict=True):
            values[field] = column
        store, root = open_folder(folder)
        with store.open_output_stream(f"{root}/{name}") as out:
            out.write(keys.tobytes())
            out.write(values.tobytes())
        first = columns[0].astype(np.int64)
        row = [shard, name, int(first.sum()), len(keys), *np.bincount(np.minimum(first, 5), minlength=6)[1:5].tolist()]
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True))], schema)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts = None, []
        for batch in (b for b in batches if b.num_rows):
            shards, *columns = (c.to_numpy() for c in batch.columns)
            edges = [0, *(np.flatnonzero(shards[1:] != shards[:-1]) + 1), len(shards)]
            for a, b in zip(edges, edges[1:], strict=False):
                if parts and shards[a] != current:
                    yield finish(current, parts)
                    parts = []
                current = int(shards[a])
                parts.append([c[a:b] for c in columns])
        if parts:
            yield finish(current, parts)

    dealt = rows.withColumn("shard", F.shiftright("key", 64 - bits).cast("int")).repartition(tasks, "shard")
    sums = dealt.groupBy("shard", "key").agg(*(F.sum(n).alias(n) for n in names)).sortWithinPartitions("shard", "key")
    sums.mapInArrow(write, FILES).write.parquet(f"{folder}-files")
    files = spark.read.schema(FILES).parquet(f"{folder}-files")
    return HashArrays(folder, {r.shard: (r.file, r.n) for r in files.collect()}, bits, kind), files


def totals(files: DataFrame) -> list[int]:
    """Number of keys, of those with values 1 to 4, and the sum of all values."""
    return [v or 0 for v in files.agg(*(F.sum(c) for c in ("n", "n1", "n2", "n3", "n4", "total"))).first()]


def discounts(n: list[int]) -> np.ndarray:
    """What to take off values of 0, 1, 2 and more, from how many keys have the values 1 to 4.

    Where a corpus is too small to tell, it is half of the value's last step.
    """
    y = n[1] / max(1, n[1] + 2 * n[2])
    found = [k - (k + 1) * y * n[k + 1] / max(1, n[k]) for k in (1, 2, 3)]
    return np.array([0, *(d if n[k] and n[k + 1] and 0 < d < k else k - 0.5 for k, d in enumerate(found, start=1))])


def count_pairs(_: list, pairs: Pairs) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(pairs.keys), pa.array(pairs.count)], ["key", "count"])


def sum_words(counted: HashArrays, off: np.ndarray):
    """The values of WORD for the words of each piece of text, to be added up."""

    def work(_: list, pairs: Pairs) -> pa.RecordBatch:
        seen = counted(pairs.keys)["count"].astype(float)
        share = pairs.count / seen  # adds up to 1 for each pair over the whole corpus
        after, uses = pairs.sum_by_word(pairs.second, share), pairs.sum_by_word(pairs.first, pairs.count).astype(np.int64)
        spared = pairs.sum_by_word(pairs.first, share * off[np.minimum(seen, 3).astype(np.int8)])
        uses[END] = uses[START]  # nothing follows an end, and there are as many as starts
        used = np.flatnonzero(uses)
        columns = [pairs.words.view(np.int64), after, uses, spared]
        return pa.RecordBatch.from_arrays([pa.array(c[used]) for c in columns], ["key", *(n for n, _ in WORD)])

    return work


@dataclass
class Model:
    """Counts of pairs and words, and the totals that turn them into probabilities."""

    pairs: HashArrays
    words: HashArrays
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    tokens: int
    vocabulary: int
    different_pairs: int
    spared: float  # what the discounts take off all words, shared by every word and one unseen word

    def logs(self, pairs: Pairs) -> Iterator[np.ndarray]:
        """Of each pair's second word: whether training saw it, and its log10 probability by its count alone and after the first word."""
        hashes = pairs.words.view(np.int64)
        by_hash, words = np.argsort(hashes), np.zeros(len(hashes), self.words.kind)
        words[by_hash] = self.words(hashes[by_hash])
        yield (words["uses"] > 0)[pairs.second]
        yield np.log10((words["uses"] + 1) / (self.tokens + self.vocabulary + 1))[pairs.second]
        off = self.word_discounts[np.minimum(words["after"], 3)]
        alone = ((words["after"] - off + self.spared / (self.vocabulary + 1)) / max(1, self.different_pairs))[pairs.second]
        seen = self.pairs(pairs.keys)["count"]
        follows = words["spared"][pairs.first]
        follows *= alone
        follows += seen - self.pair_discounts[np.minimum(seen, 3).astype(np.int8)]
        follows /= np.maximum(words["uses"], 1)[pairs.first]
        yield np.log10(np.where((words["uses"] > 0)[pairs.first], follows, alone))


def fit(documents: DataFrame) -> Model:
    """Learn from the whole texts of ``documents`` (column text; null is empty).

    A model of no documents gives every text the probability 1.
    """
    texts = documents.select(F.lit(0).alias("id"), F.col("text").cast("string").cast("binary").alias("text"))
    pairs, files = write_arrays(texts.mapInArrow(by_piece(count_pairs), "key long, count long"), PAIR, "word-pairs")
    counted = totals(files)
    off = discounts(counted)
    sums = texts.mapInArrow(by_piece(sum_words(pairs, off)), "key long, after double, uses long, spared double")
    words, files = write_arrays(sums, WORD, "words")
    n, once, twice, *_ = found = totals(files)
    vocabulary = max(0, n - 1)  # the start of a text is no word
    word_off = discounts(found)
    spared = once * word_off[1] + twice * word_off[2] + (vocabulary - once - twice) * word_off[3] if vocabulary else 1.0
    return Model(pairs, words, off, word_off, counted[-1], vocabulary, counted[0], float(spared))


def score(documents: DataFrame, model: Model) -> DataFrame:
    """log10 probability of every whole text of ``documents`` (doc_id, text; null is empty), end token included.

    Returns doc_id, n_tokens, n_known (tokens that training saw), ``base_score`` (by word
    counts alone, each plus one) and ``score``, one row per input row.  Other columns are ignored.
    """

    def work(ids: list, pairs: Pairs) -> pa.RecordBatch:
        known, base, after = map(pairs.sum_by_text, model.logs(pairs))
        columns = [pa.array(ids, pa.int64()), pairs.tokens, known.astype(np.int64), base, after]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [f.split()[0] for f in SCORES.split(", ")])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    return texts.mapInArrow(by_piece(work), SCORES)
