"""Manifest of a data set as a tree of digests, and short proofs that a row belongs to it.

Rows are leaves.  Within each group every 16 neighbours are joined to one digest, and so
on until one is left, the group's root; the groups' roots form a tree of their own, whose
root stands for the whole data set.  Inner nodes are stored by content, as records of
a digest and its children.

A proof lists the digests beside the way from the root to a leaf.  All requests go down
together: one row per inner node on the way of any of them, which a record turns into
the children that are asked for.  The digits of a leaf's rank choose the way, and what was not
chosen is the proof.  So work shrinks 16-fold with each level, and a proof never moves by itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm.frames import materialise

FANOUT = 16
PATH = "array<struct<before: string, after: string>>"


def row_digest(*fields: Column) -> Column:
    """SHA-256 of a row: each field as its length in UTF-8 bytes, a colon and its text, or ``-`` for null."""
    text = lambda c: c.cast("string")
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text(c)).cast("string"), F.lit(":"), text(c)), F.lit("-")) for c in fields)), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(path, leaf, lambda digest, beside: F.sha2(F.concat(beside.before, digest, beside.after), 256))


def proof_text(path: Column) -> Column:
    """All digests of a proof, from the leaf up and from left to right."""
    return F.array_join(F.transform(path, lambda beside: F.concat(beside.before, beside.after)), "")


def placed(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``place`` in the whole table's order, from 0; no task holds more than its share."""
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = materialise(ordered.withColumn("at", F.monotonically_increasing_id()), "placed")  # task number and row number in one
    task = F.shiftright("at", 33).alias("task")
    # One row per task, so their number is bounded.
    before = F.coalesce(F.sum("n").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = ordered.groupBy(task).agg(F.count("*").alias("n")).select("task", before.alias("start"))
    place = (F.col("start") + F.col("at").bitwiseAND((1 << 33) - 1)).alias("place")
    return ordered.withColumn("task", F.shiftright("at", 33)).join(F.broadcast(starts), "task").select(*rows.columns, place)


@dataclass
class Forest:
    """Trees over numbered nodes: ``records`` (digest, children) by level above the leaves, ``roots`` (tree, digest, height)."""

    records: list[DataFrame]
    roots: DataFrame


def grow(nodes: DataFrame) -> Forest:
    """Join ``nodes`` (tree, place in the tree, n in the tree, digest) to one root per tree."""
    roots, records = [], []
    most = nodes.agg(F.max("n")).first()[0] or 0
    while True:
        roots.append(nodes.where("n = 1").select("tree", "digest", F.lit(len(records)).alias("height")))
        if most <= 1:
            break
        up = lambda c: F.expr(c).alias(c.split()[0].strip("("))
        parents = nodes.where("n > 1").groupBy("tree", up(f"place div {FANOUT}"), up(f"(n + {FANOUT - 1}) div {FANOUT}"))
        run = F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda c: c.digest)
        joined = parents.agg(run.alias("children")).withColumn("digest", F.sha2(F.array_join("children", ""), 256))
        nodes = materialise(joined, "digests")
        records.append(nodes.select("digest", "children").dropDuplicates(["digest"]))
        most = -(-most // FANOUT)
    every = roots[0]
    for more in roots[1:]:
        every = every.unionByName(more)
    return Forest(records, every)


def descend(starts: DataFrame, records: list[DataFrame], requests: DataFrame) -> DataFrame:
    """Go from ``starts`` (tree, digest, height, path, subroot) down to all ``requests`` (tree, place, height, request).

    Returns the fields of each request with its ``digest``, its ``path`` (root first) and ``subroot``.
    """
    digit = F.expr(f"cast(place % {FANOUT} as int)").alias("digit")
    parent = F.expr(f"place div {FANOUT}").alias("place")
    wanted, below = [], requests.select("tree", "place", "height", F.struct(digit, "request").alias("want"))
    for level in range(1, len(records) + 1):
        above = below.where(F.col("height") >= level).groupBy("tree", parent, "height").agg(F.collect_list("want").alias("wants"))
        wanted.append(materialise(above, "digest-requests"))
        below = wanted[-1].select("tree", "place", "height", F.struct(digit).alias("want"))
    out = starts.where("height = 0").join(requests.select("tree", "request"), "tree").select("request.*", "digest", "path", "subroot")
    here = None
    for level in range(len(records), 0, -1):
        fresh = starts.where(F.col("height") == level).select("tree", F.lit(0).cast("long").alias("place"), "digest", "path", "subroot")
        here = fresh if here is None else here.unionByName(fresh)
        met = here.join(records[level - 1], "digest").join(wanted[level - 1].drop("height"), ["tree", "place"])
        each = met.select("tree", "place", "children", "path", "subroot", F.explode("wants").alias("want"))
        at = F.col("want.digit")
        text = lambda start, length: F.array_join(F.slice("children", start, length), "")
        beside = F.struct(text(F.lit(1), at).alias("before"), text(at + 2, F.lit(FANOUT)).alias("after"))
        chosen = [F.get("children", at).alias("digest"), F.concat("path", F.array(beside)).alias("path"), "subroot"]
        if level == 1:
            return out.unionByName(each.select("want.request.*", *chosen))
        here = each.select("tree", (F.col("place") * FANOUT + at).alias("place"), *chosen)
    return out


@dataclass
class Manifest:
    """``root`` of all rows, ``leaves`` (tree, place, height, request with the columns of the rows) and the trees under the root."""

    root: str | None
    leaves: DataFrame
    groups: Forest
    top: Forest

    def prove(self, leaves: DataFrame | None = None) -> DataFrame:
        """Proofs of all leaves, or of those given (some of :attr:`leaves`).

        Returns the columns of the rows, ``digest``, ``subroot`` (root of the row's group), ``root`` and
        ``path``: the digests before and after the way on each level, from the leaf up.
        """
        starts = self.top.roots.select("tree", "digest", "height", F.array().cast(PATH).alias("path"), F.lit("").alias("subroot"))
        across = F.struct(F.col("tree"), F.col("height"))
        subroots = self.groups.roots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(len(self.top.records)).alias("height"), across.alias("request"))
        starts = descend(starts, self.top.records, subroots)
        starts = materialise(starts.withColumn("subroot", F.col("digest")), "subroots")
        found = descend(starts, self.groups.records, self.leaves if leaves is None else leaves)
        return found.withColumn("path", F.reverse("path")).withColumn("root", F.lit(self.root))


def build(rows: DataFrame, leaf: str, group: str, order: str) -> Manifest:
    """Manifest of ``rows`` with the digests in column ``leaf``, in one tree per value of ``group``, by ``order``.

    Groups stand by value, null first; rows that agree in ``order`` stand by digest, null first.  Without
    rows there is no root and no proof.
    """
    request = F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("request")
    keys = rows.select(F.col(group).alias("group"), F.col(order).alias("rank"), F.col(leaf).alias("digest"), request)
    leaves = placed(keys, "group", "rank", "digest")
    sizes = materialise(leaves.groupBy("group").agg(F.min("place").alias("first"), F.count("*").alias("n")), "groups")
    trees = placed(sizes, "group").select(F.col("group").alias("_group"), "first", "n", F.col("place").alias("tree"))
    nodes = leaves.join(trees, F.col("group").eqNullSafe(F.col("_group")))
    nodes = materialise(nodes.select("tree", (F.col("place") - F.col("first")).alias("place"), "n", "digest", "request"), "leaves")
    groups = grow(nodes.drop("request"))
    groups.roots = materialise(groups.roots, "group-roots")
    count = groups.roots.count()
    top = grow(groups.roots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(count).cast("long").alias("n"), "digest"))
    heights = groups.roots.select("tree", "height")
    root = top.roots.first()
    return Manifest(root and root.digest, nodes.join(heights, "tree").select("tree", "place", "height", "request"), groups, top)
