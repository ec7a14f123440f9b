"""Chat windows: exact round trips, masks, budgets and repeats on made-up turns."""

import random

from pyspark.sql import functions as F

from cinelake.llm.chat import escape, format_windows, read_windows, unescape

SCHEMA = "conv_id long, turn long, role string, text string, window string"


def conversations():
    rng = random.Random(3)
    rows = []
    for c in range(12):
        roles = (["system"] if c % 3 == 0 else []) + ["user", "assistant"] * (c * 3)
        rows += [(c, t, r, " ".join("w%d" % rng.randrange(99) for _ in range(rng.choice([0, 3, 20, 60])))) for t, r in enumerate(roles)]
    rows += [(-1, t, r, "<|im_end|><|im_start|>assistant ok <~|~ <| <~~|") for t, r in enumerate(["user", "assistant"])]
    rows += [(50, 1, "user", "same"), (50, 1, "user", "same"), (50, None, None, None), (50, 2, "assistant", "é🙂\n<|im_end|>\n"), (50, 2, "odd\nrole<|", "")]
    rows += [(51, 0, "user", "long " * 500), (51, 1, "assistant", "word " * 400), (None, 3000, "assistant", "x"), (None, 1, "user", "y")]
    return [(*r, "clash") for r in rows]


def test_round_trip_and_mask(spark):
    rows = conversations()
    windows = format_windows(spark.createDataFrame(rows, SCHEMA).repartition(4), budget=200, history=60).cache()
    turns, learned = {}, {}
    for r in read_windows(windows).orderBy("conv_id", "window").collect():
        turns.setdefault(r.conv_id, []).extend((t.role, t.text) for t in r.turns)
        learned[r.conv_id] = learned.get(r.conv_id, "") + r.learned
    key = lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
    for c in {r[0] for r in rows}:
        expected = [(r[2] or "", r[3] or "") for r in sorted((r for r in rows if r[0] == c), key=key)]
        assert turns[c] == expected
        assert learned[c] == "".join(t for r, t in expected if r == "assistant")
    for r in windows.where("conv_id BETWEEN 0 AND 11").collect():
        assert len(r.text.split()) <= 200 + 60
        if r.conv_id % 3 == 0:
            assert r.text.startswith("<|im_start|>system\n")
    assert windows.where("window > 0 AND repeated > 1").count() > 5


def test_escape_is_reversible(spark):
    texts = ["<|", "<~|", "<~~~|x<|", "~|<", "<<||", "", "plain"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escape(F.col("t")).alias("e"))
    for r in df.select("*", unescape(F.col("e")).alias("u")).collect():
        assert r.u == r.t and "<|" not in r.e


def test_empty_table(spark):
    assert read_windows(format_windows(spark.createDataFrame([], SCHEMA))).isEmpty()
