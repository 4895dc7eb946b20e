"""Reply trees turned into formatted training conversations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from silverline.llm.shared import stored

TURN_START, TURN_END = "<s>", "</s>"

#: Control strings of chat templates, split before their last character.  A backslash put
#: there makes them ordinary text; a text that already has some there gets one more.
_CONTROL = r"(</?s|\[/?INST)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL + r"(\\*)([>\]])", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL + r"\\(\\*)([>\]])", r"$1$2$3")


def reply_chains(turns: DataFrame) -> DataFrame:
    """Conversations without branches as reply trees: every turn answers the one before it.

    Rows are ordered by ``turn``, null first, and equal turns by role and text; none is dropped.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    place = F.row_number().over(order).cast("long")
    return turns.select(F.col("conv_id").alias("tree_id"), place.alias("node_id"), "role", "text").withColumns(
        {"parent_id": F.when(F.col("node_id") > 1, F.col("node_id") - 1), "score": F.lit(0.0)}
    )


def branches(nodes: DataFrame, best: int = 1) -> DataFrame:
    """The ``best`` root-to-leaf paths of each reply tree, by mean score.

    ``nodes`` has ``tree_id``, ``node_id``, ``parent_id``, ``role``, ``text`` and ``score``.  Returns these
    with ``leaf_id``, ``branch_rank`` and ``place`` (from the root).  Self-joins double the distance that
    pointers to ancestors span, so a tree of depth d needs about log2(d) of them.  A null
    score counts as 0 and ties go to the smaller leaf; a node whose parent is missing is a
    root.  Nodes with a null ``tree_id`` form one tree.  ``ValueError`` if replies run in a circle.
    """
    # Joins never match a null, but they do match structs that hold one.
    nodes = stored(nodes.select(F.struct("tree_id").alias("tree_id"), "node_id", "parent_id", "role", "text", "score"), "replies")
    known = nodes.select("tree_id", F.col("node_id").alias("up")).distinct()
    pointers = nodes.where("parent_id is not null").select("tree_id", "node_id", F.col("parent_id").alias("up")).join(known, ["tree_id", "up"], "left_semi")
    levels = [stored(pointers.select("tree_id", "node_id", "up"), "replies")]
    while levels[-1].take(1):
        if len(levels) > 40:
            raise ValueError("replies run in a circle")
        near, far = levels[-1], levels[-1].select("tree_id", F.col("node_id").alias("up"), F.col("up").alias("further"))
        levels.append(stored(near.join(far, ["tree_id", "up"]).select("tree_id", "node_id", F.col("further").alias("up")), "replies"))

    parents = levels[0].select("tree_id", F.col("up").alias("node_id"))
    leaves = nodes.join(parents, ["tree_id", "node_id"], "left_anti").select("tree_id", "node_id")
    paths = leaves.select("tree_id", F.col("node_id").alias("leaf_id"), "node_id", F.lit(0).alias("height"))
    for power in range(len(levels) - 2, -1, -1):
        step = F.array(
            F.struct("node_id", "height"),
            F.struct(F.col("up").alias("node_id"), (F.col("height") + (1 << power)).alias("height")),
        )
        paths = paths.join(levels[power], ["tree_id", "node_id"], "left").select("tree_id", "leaf_id", F.explode(step).alias("s"))
        paths = paths.select("tree_id", "leaf_id", "s.*").where("node_id is not null")
    paths = stored(paths, "replies")

    scored = paths.join(nodes.select("tree_id", "node_id", "score"), ["tree_id", "node_id"])
    scored = scored.groupBy("tree_id", "leaf_id").agg(F.avg(F.coalesce("score", F.lit(0.0))).alias("mean"), F.max("height").alias("top"))
    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("mean"), "leaf_id"))
    chosen = scored.withColumn("branch_rank", rank).where(F.col("branch_rank") <= best)
    rows = paths.join(chosen, ["tree_id", "leaf_id"]).withColumn("place", F.col("top") - F.col("height"))
    rows = rows.drop("top", "height", "mean").join(nodes, ["tree_id", "node_id"])
    return rows.withColumn("tree_id", F.col("tree_id.tree_id"))


def format_conversations(nodes: DataFrame, best: int = 1, learned_role: str = "assistant") -> DataFrame:
    """Each chosen branch of each reply tree as one formatted conversation.

    Returns ``tree_id``, ``leaf_id``, ``branch_rank``, ``n_turns``, ``formatted`` and ``loss_spans``: start and
    length, in code points, of every text that a model should learn to write.  A turn is
    ``<s>role``, a line break, the text and ``</s>``; control strings inside texts are escaped
    reversibly.  Null roles and texts are empty; line breaks in roles become spaces.
    """
    head = F.concat(F.lit(TURN_START), escape(F.regexp_replace(F.coalesce("role", F.lit("")), r"\n", " ")), F.lit("\n"))
    body = escape(F.coalesce("text", F.lit("")))
    turns = branches(nodes, best).withColumns({"head": head, "body": body})
    turns = turns.withColumn("size", F.length("head") + F.length("body") + len(TURN_END))
    before = Window.partitionBy("tree_id", "leaf_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    turns = turns.withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)) + F.length("head"))
    turn = F.struct("place", F.concat("head", "body", F.lit(TURN_END)).alias("turn"), "start", F.length("body").alias("length"), (F.col("role") == learned_role).alias("learned"))
    whole = turns.groupBy("tree_id", "leaf_id", "branch_rank").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    spans = F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length")))
    return whole.select(
        "tree_id",
        "leaf_id",
        "branch_rank",
        F.size("turns").alias("n_turns"),
        F.array_join(F.col("turns.turn"), "").alias("formatted"),
        spans.alias("loss_spans"),
    )


def read_turns(formatted: str = "formatted") -> Column:
    """Array of (role, text) read back from formatted conversations."""
    parts = F.filter(F.split(formatted, TURN_END), lambda p: p != "")
    return F.transform(
        parts,
        lambda p: F.struct(
            unescape(F.substring_index(F.substr(p, F.lit(len(TURN_START) + 1)), "\n", 1)).alias("role"),
            unescape(F.substr(p, F.locate("\n", p) + 1)).alias("text"),
        ),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What was formatted, read back: turns, learned text and lengths of each conversation."""
    spoken = F.array_join(F.transform(read_turns(), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.transform("loss_spans", lambda s: unescape(F.substr("formatted", (s["start"] + 1).cast("int"), s["length"])))
    read = conversations.withColumns({"spoken": spoken, "learned": F.array_join(learned, "")})
    return read.select(
        F.col("tree_id").alias("conv_id"),
        F.size(read_turns()).cast("long").alias("n_turns"),
        F.sha2(F.col("spoken").cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
