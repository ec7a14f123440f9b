"""Mixing sources to target weights by entropy balancing.

Each document gets a rate, the expected number of copies in the mix.  Among all
rates that meet every source's target of words, the rates chosen stay closest to
one copy each in relative entropy.  They have the form ``min(2, exp(l * size))``
with one multiplier ``l`` per source, the maximiser of a convex dual, which is
found by Newton steps.  Each step is one aggregation over the distinct
combinations of source and size, never over the documents.

The rates are then rounded to whole copies per combination, and the few words
that rounding leaves over are settled by adding or dropping single copies.
Documents of one combination are told apart by a hash of their id, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm.frames import WHITE_SPACE, free_name, materialise
from cinelake.operators.ranking import dense_index

#: Most copies of one document.
MOST = 2
#: Documents of one source and size that are ranked together; larger groups are split by hash.
CELL_ROWS = 100_000
NEWTON_STEPS, SETTLING_STEPS = 40, 12
#: Newton stops when every source's words are this close to its target, relative to the source's size.
TOLERANCE = 1e-6


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WHITE_SPACE.replace("[", "[^") + "+")), F.lit(0)).cast("long")


def source_targets(cells: DataFrame, share: float, weights: tuple[float, ...]) -> DataFrame:
    """Each source's size, mean document size and target words, from cells (source, size, n).

    Sources in code-point order, null last, take the repeating ``weights`` in turn
    and share ``share`` times all words by them.  No target exceeds ``MOST`` times its
    source's size; what is above is shared again by weight among the others.
    """
    words = F.sum(F.col("n") * F.col("size"))
    sources = materialise(
        cells.groupBy("source").agg(words.alias("source_size"), (words / F.sum(F.when(F.col("size") > 0, F.col("n")))).alias("mean")),
        "mix-sources",
    )
    named = sources.where("source IS NOT NULL").select("source")
    place = F.coalesce("place", F.lit(named.count() + 1)) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    table = materialise(
        sources.join(dense_index(named, "source", "place"), "source", "left").select("source", "source_size", "mean", weight.alias("weight")),
        "mix-weights",
    )
    total = (table.agg(F.sum("source_size")).first()[0] or 0) * share
    limit, level, full = MOST * F.col("source_size"), 0.0, -1
    while True:
        capped = limit <= F.col("weight") * level
        row = table.agg(F.sum(F.when(capped, limit)), F.sum(F.when(~capped, F.col("weight"))), F.count_if(capped)).first()
        if row[2] == full or not row[1]:
            break
        full, level = row[2], (total - (row[0] or 0)) / row[1]
    return materialise(table.withColumn("target", F.least(limit.cast("double"), F.col("weight") * level)).drop("weight"), "mix-targets")


def with_source(cells: DataFrame, sources: DataFrame) -> DataFrame:
    """Join on ``source``, where null equals null."""
    return cells.join(sources.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of"))).drop("_of")


def rate(tilt: str = "tilt") -> Column:
    """Expected copies of a document, from its size, its source's mean size and multiplier."""
    return F.least(F.lit(float(MOST)), F.exp(F.col(tilt) * F.col("size") / F.col("mean")))


def balance(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """The table of targets with each source's multiplier ``tilt``.

    Newton steps on the logarithm of the source's words are kept inside a bracket
    that every step narrows, so they converge from any start.
    """
    goal, highest = F.col("target") / F.col("source_size"), F.col("mean") * F.log(F.lit(float(MOST)))
    state = targets.where("target > 0").withColumns({
        "low": F.col("mean") * F.log(F.least(goal, F.lit(1.0))), "high": highest,
        "tilt": F.when(goal >= MOST, highest).otherwise(F.log(goal)),
    })
    for _ in range(NEWTON_STEPS):
        words = F.col("n") * F.col("size") * rate()
        sums = with_source(cells, state).groupBy(*state.columns).agg(
            F.sum(words).alias("words"), F.sum(F.when(rate() < MOST, words * F.col("size") / F.col("mean"))).alias("slope")
        )
        above, miss = F.col("words") > F.col("target"), F.abs(F.col("words") - F.col("target")) / F.col("source_size")
        low, high = F.when(above, F.col("low")).otherwise(F.col("tilt")), F.when(above, F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") - F.log(F.col("words") / F.col("target")) * F.col("words") / F.col("slope")
        tilt = F.when(miss <= TOLERANCE, F.col("tilt")).when((step > low) & (step < high), step).otherwise((low + high) / 2)
        state = materialise(
            sums.withColumns({"low": low, "high": high, "tilt": tilt, "miss": miss}).drop("words", "slope"), "mix-tilt"
        )
        if (state.agg(F.max("miss")).first()[0] or 0) <= TOLERANCE:
            break
        state = state.drop("miss")
    return state.select("source", "mean", "tilt")


def settle(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """Add or drop copies until a source misses its target by less than its shortest documents.

    Each step changes one cell of each source: that of the longest documents that
    still fit into what is missing or too much.
    """
    for _ in range(SETTLING_STEPS):
        taken = cells.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"))
        left = with_source(taken, targets.select("source", "target")).select("source", (F.col("target") - F.col("taken")).alias("left"))
        spare = F.when(F.col("left") > 0, MOST * F.col("n") - F.col("copies")).otherwise(F.col("copies"))
        change = F.least(spare, F.floor(F.abs("left") / F.col("size"))) * F.signum("left").cast("long")
        best = with_source(cells, left).where(change != 0).groupBy("source").agg(F.max(F.struct("size", "part", change)).alias("best"))
        best = materialise(best.select("source", "best.*").toDF("_source", "_size", "_part", "_change"), "mix-settle")
        if best.isEmpty():
            break
        here = F.expr("source <=> _source AND size = _size AND part = _part")
        copies = F.col("copies") + F.coalesce("_change", F.lit(0))
        cells = materialise(cells.join(best, here, "left").select("source", "size", "part", "n", copies.alias("copies")), "mix-cells")
    return cells


def mix(documents: DataFrame, share: float = 1.5, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """Copies of each document (doc_id, text, source) that bring every source to its target of words.

    Returns doc_id, ``digest`` (hash of the text, which tells rows of one id apart),
    source, size in words, source_size, target and copies (0 to 2).  Documents
    without words, null texts included, have size 0 and keep one copy.  A null
    source is a source of its own.  Other columns are ignored.
    """
    sizes = materialise(
        documents.select(F.col("doc_id"), "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("digest")),
        "mix-sizes",
    )
    parts = -(-sizes.count() // CELL_ROWS) or 1
    sizes = sizes.withColumn("part", F.pmod(F.xxhash64("doc_id", "digest"), F.lit(parts)))
    cells = materialise(sizes.groupBy("source", "size", "part").agg(F.count("*").alias("n")), "mix-cells")
    targets, cells = source_targets(cells, share, weights), cells.where("size > 0")
    luck = F.pmod(F.xxhash64("source", "size", "part"), F.lit(1 << 20)) / (1 << 20)
    copies = F.least(MOST * F.col("n"), F.floor(rate() * F.col("n") + luck))
    rounded = materialise(
        with_source(cells, balance(cells, targets)).select("source", "size", "part", "n", copies.alias("copies")), "mix-rounded"
    )
    final = settle(rounded, targets).toDF("_source", "_size", "_part", "_n", "_copies")
    order = Window.partitionBy("source", "size", "part").orderBy(F.xxhash64("doc_id", "digest"), "doc_id", "digest")
    extra = (F.row_number().over(order) <= F.col("_copies") % F.col("_n")).cast("int")
    return with_source(
        sizes.join(final, F.expr("source <=> _source AND size = _size AND part = _part"), "left"), targets.drop("mean")
    ).select(
        "doc_id", "digest", "source", "size", "source_size", "target",
        F.when(F.col("size") == 0, 1).otherwise(F.floor(F.col("_copies") / F.col("_n")) + extra).cast("int").alias("copies"),
    )


def repeat(documents: DataFrame, copies: DataFrame) -> DataFrame:
    """The mixed documents, all columns, each as often as :func:`mix` says.

    Rows that agree in id, source and text count as copies of the first of them.
    """
    digest, number, times = (free_name(documents, n) for n in ("digest", "number", "times"))
    wanted = copies.groupBy("doc_id", "source", "digest").agg(F.sum("copies").cast("int").alias("n")).where("n > 0").toDF("_doc", "_source", "_digest", "_n")
    first = F.row_number().over(Window.partitionBy("doc_id", digest, "source").orderBy(F.lit(0)))
    here = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col(digest) == F.col("_digest")) & F.col("source").eqNullSafe(F.col("_source"))
    rows = documents.withColumn(digest, F.xxhash64("text")).withColumn(number, first).where(F.col(number) == 1).join(wanted, here)
    return rows.withColumn(times, F.explode(F.sequence(F.lit(1), "_n"))).select(*documents.columns)
