"""Token ids in compressed binary files with random access to single documents.

A data set is a folder of shard files in ascending document order, one shared
zstandard dictionary and a manifest table.  Layout of a shard::

    frame of document 0 | frame of document 1 | ... | index | footer

A frame is the document's ids as little-endian unsigned integers (2 bytes each
where the vocabulary allows, else 4), compressed by itself with the shared
dictionary.  The index has one entry per document (id, whether the id is null,
end offset of its frame, number of tokens), and the footer says where the index
begins, how wide an id is and which dictionary the frames need, by its hash.
Reading one document takes the footer, the index and that document's frame.

Shards are written by tasks that may be repeated or run twice.  Each attempt
writes a file of its own name, and only files listed in the manifest count.
"""

from __future__ import annotations

import hashlib
import struct
import unicodedata
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm.frames import bounded_sample

#: Text bytes per shard; a shard is one task's work.
SHARD_BYTES = 80_000_000
#: The dictionary learns from this many documents of at most this many bytes,
#: the documents that gain from it.  It affects only the size of the files.
SAMPLE_DOCUMENTS, SAMPLE_BYTES, DICTIONARY_BYTES = 1_000, 2_000, 64 * 1024
#: Words whose ids a task remembers at once.
MEMO_WORDS = 1_000_000

FOOTER = "<QQBxxx16s8s"
MAGIC = b"TOKSHRD1"
INDEX = np.dtype([("doc_id", "<i8"), ("is_null", "u1"), ("end", "<u8"), ("n_tokens", "<u8")])
MANIFEST = "shard int, file string, n_docs long, n_tokens long"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids array<int>"
DIGESTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def byte_characters() -> dict[int, int]:
    """The character that byte-level vocabularies write for each byte: itself if it is visible, else one from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(visible))
    return {b: b for b in visible} | {b: 256 + i for i, b in enumerate(others)}


class WordIds(dict):
    """Packed ids of single words, found when a word is first looked up.

    Letters go straight to the vocabulary's model, all else through the whole tokenizer.
    Punctuation behind a letter or digit is a piece of its own; a run of other symbols is one piece with it.
    """

    PUNCTUATION = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())

    def __init__(self, encoder: TextEncoder) -> None:
        self.encoder, self.tokenize, self.characters = encoder, encoder.tokenizer.model.tokenize, byte_characters()
        self.packed = encoder.packed

    def __missing__(self, word: str) -> bytes:
        if word.isalpha():
            small = word.lower()
            if small.isascii():
                ids = self.packed([t.id for t in self.tokenize(small)])
            elif small.isalpha() and "Σ" not in word and unicodedata.is_normalized("NFC", word):
                ids = self.packed([t.id for t in self.tokenize(small.encode().decode("latin-1").translate(self.characters))])
            else:
                ids = self.encoder.whole([word])[0]
        else:
            letters = word.rstrip(self.PUNCTUATION)
            last = letters[-1:]
            if len(letters) < len(word) and (last if last.isascii() else unicodedata.normalize("NFC", last).lower()[-1:]).isalnum():
                ids = self[letters] + self[word[len(letters) :]]
            else:
                ids = self.encoder.whole([word])[0]
        self[word] = ids
        return ids


class TextEncoder:
    """Encodes texts to id arrays in packed bytes.

    With ``words_apart`` each distinct word is encoded once and remembered.  That
    is right for vocabularies that ignore case and white space and never join
    letters or digits with other characters, and several times faster there.
    Texts that hold a control string of the vocabulary are encoded as a whole.
    """

    def __init__(self, vocabulary: str, end_id: int | None, words_apart: bool) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.width = 2 if self.tokenizer.get_vocab_size(with_added_tokens=True) <= 1 << 16 else 4
        self.end = b"" if end_id is None else end_id.to_bytes(self.width, "little")
        self.words_apart = words_apart
        self.control = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words = WordIds(self)

    def packed(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{'H' if self.width == 2 else 'I'}", *ids)

    def whole(self, texts: list[str]) -> list[bytes]:
        return [self.packed(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def by_word(self, text: str) -> bytes:
        small = text.lower()
        if any(c in small for c in self.control):
            return self.whole([text])[0]
        if len(self.words) > MEMO_WORDS:
            self.words.clear()
        # Beyond ASCII small letters can depend on their neighbours, so those texts keep their case until each word is looked at.
        words = (small if text.isascii() else text).replace("\n", " ").split(" ")
        return b"".join(map(self.words.__getitem__, words))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Packed ids of each text, null as the empty text, with the end id."""
        texts = [t or "" for t in texts]
        return [ids + self.end for ids in (map(self.by_word, texts) if self.words_apart else self.whole(texts))]


def train_dictionary(samples: list[bytes]) -> bytes:
    """A zstandard dictionary for short id arrays; raw sample content where there is too little to train on."""
    samples = [s for s in samples if s]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def load_dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def write_token_files(
    documents: DataFrame, folder: str, vocabulary: str, end_id: int | None = None, words_apart: bool = False,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Encode ``documents`` (doc_id, text) into ``folder``, which must be new, and return the manifest.

    Documents stand in ascending ``doc_id`` order, a null id first and rows of one
    id by text.  Null and empty texts hold just the end id.  Other columns are
    ignored.  ``vocabulary`` is the JSON text of a tokenizer.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    short = F.octet_length("text").between(1, SAMPLE_BYTES)
    size, count = rows.agg(F.sum(F.octet_length("text")), F.count_if(short)).first()
    shards = max(1, -(-(size or 0) // shard_bytes))
    sample = bounded_sample(rows.where(short), SAMPLE_DOCUMENTS, count, "doc_id", "text").collect()
    encoder = TextEncoder(vocabulary, end_id, words_apart)
    dictionary = train_dictionary(encoder.encode([r.text for r in sample]))
    store, root = open_folder(folder)
    store.create_dir(root, recursive=True)
    with store.open_output_stream(f"{root}/dictionary") as out:
        out.write(dictionary)
    shared = spark.sparkContext.broadcast((vocabulary, dictionary))

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, dictionary = shared.value
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        encoder = TextEncoder(vocabulary, end_id, words_apart)
        press = zstandard.ZstdCompressor(level=1, dict_data=load_dictionary(dictionary))
        store, root = open_folder(folder)
        shard = TaskContext.get().partitionId()
        name = f"shard-{shard:06d}-{uuid.uuid4().hex}.tok"
        index, end, tokens = [], 0, 0
        with store.open_output_stream(f"{root}/{name}") as out:
            for batch in (b for part in ([first], batches) for b in part):
                for at in range(0, batch.num_rows, 500):
                    piece = batch.slice(at, 500)
                    for doc_id, ids in zip(piece.column(0).to_pylist(), encoder.encode(piece.column(1).to_pylist()), strict=True):
                        frame = press.compress(ids)
                        out.write(frame)
                        end += len(frame)
                        tokens += len(ids) // encoder.width
                        index.append((doc_id or 0, doc_id is None, end, len(ids) // encoder.width))
            out.write(np.array(index, INDEX).tobytes())
            out.write(struct.pack(FOOTER, end, len(index), encoder.width, hashlib.sha256(dictionary).digest()[:16], MAGIC))
        yield pa.RecordBatch.from_pydict(
            {"shard": pa.array([shard], pa.int32()), "file": [name], "n_docs": [len(index)], "n_tokens": [tokens]}
        )

    ordered = rows.repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write_shard, MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a URI or a local path."""
    return fs.FileSystem.from_uri(folder if ":/" in folder else f"file://{folder}")


class ShardReader:
    """Random access to one shard: ``ids(k)`` reads the frame of its k-th document."""

    def __init__(self, store: fs.FileSystem, path: str, dictionary: bytes) -> None:
        self.file = store.open_input_file(path)
        size = self.file.size()
        self.file.seek(size - struct.calcsize(FOOTER))
        start, count, self.width, needs, magic = struct.unpack(FOOTER, self.file.read(struct.calcsize(FOOTER)))
        if magic != MAGIC or needs != hashlib.sha256(dictionary).digest()[:16]:
            raise ValueError(f"{path} is no token shard or needs another dictionary")
        self.file.seek(start)
        self.index = np.frombuffer(self.file.read(count * INDEX.itemsize), INDEX)
        self.press = zstandard.ZstdDecompressor(dict_data=load_dictionary(dictionary))

    def ids(self, k: int) -> np.ndarray:
        begin = int(self.index["end"][k - 1]) if k else 0
        self.file.seek(begin)
        frame = self.file.read(int(self.index["end"][k]) - begin)
        return np.frombuffer(self.press.decompress(frame), f"<u{self.width}")


def _read(spark: SparkSession, folder: str, digests: bool) -> DataFrame:
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    count = max(1, manifest.count())
    # One row per shard, so the running total over all of them is small.
    before = F.sum("n_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = manifest.select("file", F.coalesce(before, F.lit(0)).alias("start")).repartition(count)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        dictionary = b""
        for batch in batches:
            for row in batch.to_pylist():
                if not dictionary:
                    with store.open_input_stream(f"{root}/dictionary") as data:
                        dictionary = data.read()
                reader = ShardReader(store, f"{root}/{row['file']}", dictionary)
                starts = row["start"] + np.concatenate([[0], np.cumsum(reader.index["n_tokens"][:-1].astype(np.int64))])
                for at in range(0, len(reader.index), 500):
                    part = range(at, min(at + 500, len(reader.index)))
                    ids = [reader.ids(k) for k in part]
                    entry = reader.index[part.start : part.stop]
                    out = {
                        "doc_id": pa.array(entry["doc_id"], pa.int64(), mask=entry["is_null"].astype(bool)),
                        "start": pa.array(starts[part.start : part.stop], pa.int64()),
                        "n_tokens": pa.array(entry["n_tokens"].astype(np.int64)),
                    }
                    if digests:
                        out["ids_crc32"] = pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in ids], pa.int64())
                    else:
                        out["ids"] = pa.array([x.astype(np.int32) for x in ids], pa.list_(pa.int32()))
                    yield pa.RecordBatch.from_pydict(out)

    return shards.mapInArrow(read_shards, DIGESTS if digests else DOCUMENTS)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a data set: doc_id, start (ids of all documents before it), n_tokens, ids."""
    return _read(spark, folder, digests=False)


def read_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`read_token_files`, with the CRC-32 of the ids (as unsigned 32-bit little-endian) in their place."""
    return _read(spark, folder, digests=True)
