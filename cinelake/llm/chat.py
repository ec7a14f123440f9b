"""Formatting conversations as training windows of bounded length.

A conversation becomes one or more windows.  Prefix sums of the turns' tokens cut
it between turns.  Each later window repeats the opening system turn and a limited
history, and the loss mask covers only what no earlier window has covered: the
text of each assistant turn, once.

A turn is written ``<|im_start|>role<newline>text<|im_end|><newline>``.  Texts that
hold such control strings are escaped: ``<``, any number of ``~`` and ``|`` in a row
get one more ``~``, so no text can open or close a turn, and removing one ``~`` restores it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm.frames import WHITE_SPACE

START, END = "<|im_start|>", "<|im_end|>\n"
#: Turns whose tokens are summed in one task, by turn number.
BLOCK_TURNS = 1024
#: Tokens that a turn's marks count for.
MARK_TOKENS = 4


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(~*)\|", r"<~$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<~(~*)\|", r"<$1|")


def word_tokens(text: Column) -> Column:
    """Tokens of a text, counted as words and marks; pass another count to :func:`format_windows` for a given tokenizer."""
    return F.regexp_count(text, F.lit(WHITE_SPACE.replace("[", "[^") + "+"))


def with_prefix_sums(turns: DataFrame) -> DataFrame:
    """Add ``before``, the tokens of all earlier turns of the conversation.

    Sums are taken in blocks of turn numbers and then over the blocks, so that no
    task holds all turns of a very long conversation.
    """
    blocks = turns.withColumn("_block", F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-(1 << 62))))
    earlier = Window.partitionBy("conv_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.groupBy("conv_id", "_block").agg(F.sum("tokens").alias("_sum")).select(
        F.col("conv_id").alias("_conv"), F.col("_block").alias("_of"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset")
    )
    here = Window.partitionBy("conv_id", "_block").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    return (
        blocks.withColumn("_here", F.coalesce(F.sum("tokens").over(here), F.lit(0)))
        .join(offsets, F.expr("conv_id <=> _conv AND _block = _of"))
        .withColumn("before", F.col("_offset") + F.col("_here")).drop("_conv", "_of", "_block", "_offset", "_here")
    )


def format_windows(turns: DataFrame, budget: int = 2048, history: int = 512, tokens=word_tokens) -> DataFrame:
    """Windows of each conversation: conv_id, window (ascending), text, loss and repeated.

    ``loss`` holds the spans of the text, in code points with exclusive ends, that
    training learns from; ``repeated`` counts the turns at the start that an earlier window already had.  New
    turns of a window start within half a budget; history fills what they and the
    system turn leave, up to ``history`` tokens.  A window exceeds ``budget`` only
    where a single turn is longer than half of it.

    Rows are ordered by turn, then role and text; repeated rows are repeated turns.
    Null roles and texts are empty, a null conv_id is a conversation.  Other
    columns are ignored.
    """
    stride = budget // 2
    history = min(history, stride)
    rows = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    rows = with_prefix_sums(rows.withColumn("tokens", (tokens(F.col("text")) + MARK_TOKENS).cast("long")))
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit("<|n|>"))
    rows = rows.select(
        "conv_id", "before", "tokens", F.floor(F.col("before") / stride).alias("window"),
        ((F.col("before") == 0) & (F.col("role") == "system")).alias("opening"),
        F.concat(F.lit(START), role, F.lit("\n")).alias("head"), escape(F.col("text")).alias("body"),
        (F.col("role") == "assistant").alias("learn"),
    )
    turn = F.struct("before", "tokens", "head", "body", "learn")
    own = F.struct(F.col("window").alias("window"), F.lit(False).alias("old"))
    later = F.struct((F.col("window") + 1).alias("window"), F.lit(True).alias("old"))
    # The next window starts at least here, so earlier turns can't be in its history.
    near = ~F.col("opening") & (F.col("before") >= (F.col("window") + 1) * stride - history)
    windows = (
        rows.withColumn("_to", F.explode(F.when(near, F.array(own, later)).otherwise(F.array(own))))
        .groupBy("conv_id", F.col("_to.window").alias("window"))
        .agg(
            F.sort_array(F.collect_list(F.when(~F.col("_to.old"), turn))).alias("new"),
            F.sort_array(F.collect_list(F.when(F.col("_to.old"), turn))).alias("past"),
        )
        .where(F.size("new") > 0)
    )
    opening = rows.where("opening").select(F.col("conv_id").alias("_conv"), turn.alias("opening"))
    windows = windows.join(opening, F.expr("conv_id <=> _conv AND new[0].before > 0"), "left")
    room = F.expr(f"{budget} - coalesce(opening.tokens, 0) - aggregate(new, 0L, (a, t) -> a + t.tokens)")
    windows = windows.withColumn("_from", F.expr("new[0].before") - F.least(F.lit(history), room)).withColumn(
        "past", F.expr("concat(filter(array(opening), t -> t IS NOT NULL), filter(past, t -> t.before >= _from))")
    )
    spans = F.expr(f"""
        aggregate(
            concat(transform(past, t -> struct(t.head, t.body, false AS learn)), transform(new, t -> struct(t.head, t.body, t.learn AS learn))),
            named_struct('at', 0, 'spans', cast(array() AS array<struct<start: int, end: int>>)),
            (a, t) -> named_struct(
                'at', a.at + length(t.head) + length(t.body) + {len(END)},
                'spans', if(t.learn, concat(a.spans, array(named_struct('start', a.at + length(t.head), 'end', a.at + length(t.head) + length(t.body)))), a.spans)),
            a -> a.spans)""")
    text = F.array_join(F.transform(F.concat("past", "new"), lambda t: F.concat(t.head, t.body, F.lit(END))), "")
    return windows.select("conv_id", "window", text.alias("text"), spans.alias("loss"), F.size("past").alias("repeated"))


def read_windows(windows: DataFrame) -> DataFrame:
    """Turns and learned text back from formatted windows.

    Returns conv_id, window, ``turns`` (role and text of the turns that no earlier
    window had), ``learned`` (all text under the loss mask), both unescaped, and
    ``chars``, the length of the formatted text.
    """
    every = F.split("text", r"<\|im_end\|>\n")  # the last piece is what follows the last turn: nothing
    pieces = F.slice(every, F.col("repeated") + 1, F.size(every) - 1 - F.col("repeated"))
    turn = lambda p: F.struct(
        unescape(F.replace(F.substring_index(F.substr(p, F.lit(len(START) + 1)), "\n", 1), F.lit("<|n|>"), F.lit("\n"))).alias("role"),
        unescape(F.substr(p, F.instr(p, "\n") + 1)).alias("text"),
    )
    learned = F.transform("loss", lambda s: unescape(F.substr(F.col("text"), s.start + 1, s.end - s.start)))
    return windows.select("conv_id", "window", F.transform(pieces, turn).alias("turns"), F.array_join(learned, "").alias("learned"), F.length("text").alias("chars"))
