"""Token files against whole-text encoding and exact round trips."""

import zlib

import numpy as np
from tokenizers import Tokenizer

from cinelake.llm.token_files import ShardReader, TextEncoder, open_folder, read_token_digests, read_token_files, write_token_files
from cinelake.session import scratch_folder

# Made-up texts with odd characters, case, spacing and control strings.
ODD = [
    None, "", " ", "a", "Don't stop, it's 12.50!", "ΣΑΣ ΟΔΥΣΣΕΥΣ σς", "été É été", "İstanbul İ",
    "tab\there nbsp em", "<|endoftext|> x<|startoftext|>y", "漢字かな交じり文 テスト", "🙂👍🏽 ok", "x" * 30_000, "a b " * 5_000,
    "\n\nline\r\nline\x0b\x0c", "́start combining ́", "we'll 'tis rock'n'roll", "naïve café—dash…", "\x1c\x85sep",
]


def test_words_apart_equal_whole_texts(vocabulary):
    whole, apart = TextEncoder(vocabulary, 2, False), TextEncoder(vocabulary, 2, True)
    assert apart.encode(ODD) == whole.encode(ODD)


def test_words_apart_do_not_depend_on_earlier_texts(vocabulary):
    # Made-up words that end in symbols or marks, control strings and their near misses.
    bare = ["hello”", "—", "🙂", "हिन्दी", "x²", "½", "12", "<|endoftext", "É", "ΑΣ", "İ", "e\u0301", "don't"]
    whole, apart = TextEncoder(vocabulary, 2, False), TextEncoder(vocabulary, 2, True)
    for texts in (bare, [f"{w}{end}" for w in bare for end in (",", '"', "!?", "|>")], ["<|ENDOFTEXT|>", "a<|endoftext|>,"]):
        assert apart.encode(texts) == whole.encode(texts)


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)


def test_round_trip(spark, vocabulary):
    rows = [(i * 7 - 20, t, "x") for i, t in enumerate(ODD)] + [(None, "no id", None), (1, "same", None), (1, "same", None)]
    folder = scratch_folder(spark, "tokens")
    manifest = write_token_files(frame(spark, rows), folder, vocabulary, end_id=2, words_apart=True, shard_bytes=20_000)
    assert manifest.count() > 1
    t = Tokenizer.from_str(vocabulary)
    expected, start = [], 0
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = [*t.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), ids))
        start += len(ids)
    found = sorted((tuple(r) for r in read_token_files(spark, folder).collect()), key=lambda r: r[1])
    assert found == expected
    sums = {r.start: r.ids_crc32 for r in read_token_digests(spark, folder).collect()}
    assert sums == {s: zlib.crc32(np.array(ids, "<u4").tobytes()) for _, s, _, ids in expected}
    # one document by its place in the shard's index
    first = manifest.orderBy("shard").first()
    store, root = open_folder(folder)
    with store.open_input_stream(f"{root}/dictionary") as data:
        reader = ShardReader(store, f"{root}/{first.file}", data.read())
    assert reader.ids(1).tolist() == expected[1][3]


def test_empty_table(spark, vocabulary):
    folder = scratch_folder(spark, "tokens")
    write_token_files(frame(spark, []), folder, vocabulary, end_id=2)
    assert read_token_files(spark, folder).count() == 0
