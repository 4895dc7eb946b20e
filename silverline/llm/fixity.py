"""Merkle trees over web-archive records, to find where replicas differ."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.llm.shared import stored

#: Bytes of an archive that one leaf range spans, and ranges under one node above it.
RANGE_BYTES = 1 << 20
FANOUT = 16
LEVELS = 4


def hash_tree(records: DataFrame) -> DataFrame:
    """Merkle tree of each archive: ``level``, ``archive``, ``node``, ``parent`` and ``hash``.

    ``records`` has ``archive``, ``offset`` and ``record`` (bytes).  Level 0 holds the records by
    offset; level 1 hashes ordered ranges of ``RANGE_BYTES``; each level above hashes ``FANOUT``
    nodes, and the last level is one root an archive.  Ranges are cut by offset, not by
    count, so no task needs a whole archive.  A null record hashes as empty and differs
    from a missing one; repeated rows are part of the hash; null offsets count as -1
    and null archives as "".  An empty table gives an empty tree.
    """
    length = F.coalesce(F.length("record"), F.lit(0)).cast("long")
    leaf = F.struct(F.sha2(F.coalesce("record", F.lit(b"")), 256).alias("hash"), length.alias("length"))
    offset = F.coalesce(F.col("offset").cast("long"), F.lit(-1))
    own = records.select(F.coalesce("archive", F.lit("")).alias("archive"), offset.alias("node"), leaf.alias("leaf")).groupBy("archive", "node")
    own = own.agg(F.to_json(F.sort_array(F.collect_list("leaf"))).alias("hash"))
    level = own.select(F.lit(0).alias("level"), "archive", "node", F.floor(F.col("node") / RANGE_BYTES).alias("parent"), "hash")
    tree = level = stored(level, "hash-tree")
    for number in range(1, LEVELS + 1):
        children = F.sort_array(F.collect_list(F.struct("node", "hash")))
        above = F.floor(F.col("node") / FANOUT) if number < LEVELS - 1 else F.lit(0).cast("long")
        level = level.groupBy("archive", F.col("parent").alias("node")).agg(F.sha2(F.to_json(children), 256).alias("hash"))
        level = stored(level.select(F.lit(number).alias("level"), "archive", "node", above.alias("parent"), "hash"), "hash-tree")
        tree = tree.union(level)
    return tree


def differing_records(tree: DataFrame, replica: DataFrame) -> DataFrame:
    """Offsets at which two replicas' trees differ: ``archive``, ``offset``, ``state``.

    Roots are compared first, and only children of differing nodes are read below them.
    ``state`` is ``changed``, ``missing`` (not in the replica) or ``added`` (only there).
    """
    differing = None
    for number in range(LEVELS, -1, -1):
        sides = []
        for side, name in ((tree, "mine"), (replica, "other")):
            level = side.where(F.col("level") == number).select("archive", "node", "parent", F.col("hash").alias(name))
            if differing is not None:
                level = level.join(differing, ["archive", "parent"], "left_semi")
            sides.append(level.drop("parent"))
        pairs = sides[0].join(sides[1], ["archive", "node"], "full").where("not mine <=> other")
        if number:
            differing = stored(pairs.select("archive", F.col("node").alias("parent")), "differing-ranges")
    state = F.when(F.col("other").isNull(), "missing").when(F.col("mine").isNull(), "added").otherwise("changed")
    return pairs.select("archive", F.col("node").alias("offset"), state.alias("state"))
