"""A Merkle manifest of a dataset: one digest that vouches for every row, and short proofs for each.

Rows are the leaves of one tree per group, in a fixed order; the groups' roots
are the leaves of one more tree.  Each level is one aggregate: conditional
maxima spread the children of a parent into one column per slot.  Hashing all
slot columns gives the parent, and leaving out a child's own column gives the
siblings that prove it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bagspark.llm.ranking import numbered
from bagspark.llm.storage import stored


def digest(*values: Column) -> Column:
    """SHA-256 of the values, each preceded by its length in bytes so that no two rows read alike; ``-`` stands for null."""
    fields = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in (v.cast("string") for v in values)]
    return F.sha2(F.concat(*fields), 256)


def _parents(nodes: DataFrame, fanout: int) -> DataFrame:
    """The level above ``nodes`` (``tree``, ``position``, ``size``, ``node``): children in slot columns, and their ``hash``.

    ``node`` is a struct whose field ``hash`` counts; a tree of one node is its own root.
    """
    slots = [F.max(F.when(F.col("position") % fanout == k, F.col("node"))).alias(f"slot_{k}") for k in range(fanout)]
    above = nodes.groupBy("tree", "size", F.expr(f"position div {fanout}").alias("position")).agg(*slots)
    joined = F.sha2(F.concat_ws("", *[f"slot_{k}.hash" for k in range(fanout)]), 256)
    return above.withColumn("hash", F.when(F.col("size") == 1, F.col("slot_0.hash")).otherwise(joined))


def _levels(nodes: DataFrame, fanout: int) -> list[DataFrame]:
    """All levels above the leaves, the lowest first. A tree's last node is where ``size`` is at most ``fanout``."""
    found = []
    while True:
        found.append(stored(_parents(nodes, fanout), "merkle"))
        rest = found[-1].where(F.col("size") > fanout)
        if rest.isEmpty():
            return found
        nodes = rest.select("tree", "position", F.ceil(F.col("size") / fanout).alias("size"), F.struct("hash").alias("node"))


def _children(level: DataFrame, fanout: int, keep: list[str]) -> DataFrame:
    """The nodes below ``level`` with the ``steps`` from each to the top: the siblings ``before`` and ``after`` it, level by level."""
    slots = [F.col(f"slot_{k}") for k in range(fanout)]
    hashes = [s["hash"] for s in slots]
    children = F.array(*[F.when(s.isNotNull(), F.struct(F.lit(k).alias("slot"), s.alias("node"), F.struct(
        F.concat_ws("", *hashes[:k]).alias("before"), F.concat_ws("", *hashes[k + 1:]).alias("after")).alias("step"))) for k, s in enumerate(slots)])
    steps = F.when(F.col("size") == 1, F.col("steps")).otherwise(F.concat(F.array("child.step"), "steps"))
    return (level.select("tree", "position", "size", "steps", *keep, F.explode(F.array_compact(children)).alias("child"))
            .select("tree", (F.col("position") * fanout + F.col("child.slot")).alias("position"), "child.node", steps.alias("steps"), *keep))


def _descend(levels: list[DataFrame], tops: DataFrame, fanout: int, keep: list[str]) -> DataFrame:
    """The leaves with their steps. ``tops`` gives each tree's own ``steps`` and columns to ``keep``, and the ``level`` its root is on."""
    below = None
    for n in range(len(levels) - 1, -1, -1):
        known = tops.where(F.col("level") == n).select("tree", F.lit(0).cast("long").alias("position"), "steps", *keep)
        known = known if below is None else known.unionByName(below.drop("node"))
        below = _children(levels[n].join(known, ["tree", "position"]), fanout, keep)
    return below


def manifest(rows: DataFrame, group: str, order: str, leaf: Column, received: Column | None = None, fanout: int = 16) -> DataFrame:
    """A Merkle tree per value of ``group``, with rows in ``order``, and one over their roots in the order of ``group`` (null first).

    ``leaf`` is a row's digest (see :func:`digest`).  ``received`` is the digest
    of a copy to check against the manifest, null where there is none.  Up to
    ``fanout`` consecutive nodes have one parent.  Returns per row ``order``,
    ``leaf``, ``subroot`` (of its group), ``root``, ``proof`` (the siblings up
    to the root, a list of pairs), ``folded_root`` (the root that the received
    or else the own digest leads to) and ``verified`` (whether that is the
    root).

    Null groups form a group, null orders come first, and rows that tie are
    ordered by digest.  An empty table gives no rows.
    """
    # A prefix keeps null apart from an empty name and first in bytewise order.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    received = F.lit(None).cast("string") if received is None else received
    leaves = stored(rows.select(tree.alias("tree"), F.col(order).alias("key"), leaf.alias("hash"), received.alias("received")), "merkle")
    nodes = numbered(leaves, "tree", ["key", "hash", "received"])
    levels = _levels(nodes.select("tree", "position", "size", F.struct("hash", "key", "received").alias("node")), fanout)

    roots = [level.where(F.col("size") <= fanout).select("hash", F.col("tree").alias("name"), F.lit(n).alias("level")) for n, level in enumerate(levels)]
    groups = numbered(reduce(DataFrame.union, roots).withColumn("tree", F.lit("")), "tree", ["name"])
    upper = _levels(groups.select("tree", "position", "size", F.struct("hash", "name", "level").alias("node")), fanout)
    top = upper[-1].first()
    root = F.lit(top and top["hash"]).cast("string")

    none = F.array().cast("array<struct<before: string, after: string>>")
    crown = upper[-1].select("tree", F.lit(len(upper) - 1).alias("level"), none.alias("steps"))
    tops = _descend(upper, crown, fanout, []).select(F.col("node.name").alias("tree"), "node.level", "steps", F.col("node.hash").alias("subroot"))
    found = _descend(levels, tops, fanout, ["subroot"])
    folded = F.aggregate("steps", F.coalesce("node.received", "node.hash"), lambda h, s: F.sha2(F.concat(s["before"], h, s["after"]), 256))
    return (found.select(F.col("node.key").alias(order), F.col("node.hash").alias("leaf"), "subroot", root.alias("root"), F.col("steps").alias("proof"), folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
