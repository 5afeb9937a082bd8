r"""Conversations for training from trees of replies.

Every reply names the message it answers. Self-joins that double their reach enumerate root-to-leaf
paths, so a thread of n messages takes about log2(n) passes and no path is ever held per message. Each
leaf ends a branch; branches are ranked by their messages' mean score and the best of each tree are
formatted as one conversation each.

A turn reads ``<|turn|>role<|text|>text<|end|>``. Control strings inside roles and texts, also those of
other common templates, get a backslash after their first character, and backslashes are doubled, so
nothing a user writes can open or end a turn and every text reads back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from engagekit.llm.components import settled

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: What follows the first character of a control string: these and other templates' markers.
CONTROL_TAILS = r"\||/?s>|/?INST\]|</?SYS>>|/SYS>>"
LOSS_ROLE = "assistant"


def escaped(text: Column) -> Column:
    doubled = F.regexp_replace(text, r"\\", r"\\\\")
    return F.regexp_replace(doubled, rf"(?<=[<\[])(?={CONTROL_TAILS})", r"\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def _jumps(messages: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Tables of each message's 1st, 2nd, 4th, ... ancestor, and each message's branch so far.

    Messages that never reach a root, because replies form a circle, are left out.
    """
    known = messages.select("tree", F.col("node").alias("parent"))
    own = messages.select("tree", "node", "parent", "score")
    held = own.join(known, ["tree", "parent"], "left_semi").select("tree", "node", "parent", "score")
    roots = own.join(known, ["tree", "parent"], "left_anti").select(
        "tree", "node", F.lit(None).cast(own.schema["parent"].dataType).alias("parent"), "score")
    state = settled(held.union(roots).withColumn("depth", F.lit(1).cast("long")))
    jumps, waiting = [], state.where("parent is not null").count()
    while waiting:
        jumps.append(state.where("parent is not null").select("tree", "node", F.col("parent").alias("above")))
        above = state.select("tree", F.col("node").alias("parent"), F.col("parent").alias("next"),
                             F.col("score").alias("more"), F.col("depth").alias("higher"))
        further = state.where("parent is not null").join(above, ["tree", "parent"]).select(
            "tree", "node", F.col("next").alias("parent"), (F.col("score") + F.col("more")).alias("score"),
            (F.col("depth") + F.col("higher")).alias("depth"))
        state = settled(state.where("parent is null").select(*further.columns).union(further))
        left = state.where("parent is not null").count()
        if left == waiting:
            break
        waiting = left
    return jumps, state.where("parent is null")


def chosen_paths(messages: DataFrame, branches: int) -> DataFrame:
    """``(tree, leaf, rank, node, place)`` of every message on the best branches of each tree.

    ``messages`` has ``tree, node, parent, score``; a message whose parent is null or unknown is a root.
    """
    jumps, reached = _jumps(messages)
    parents = messages.select("tree", F.col("parent").alias("node")).where("node is not null")
    leaves = reached.join(parents, ["tree", "node"], "left_anti")
    best = Window.partitionBy("tree").orderBy((F.col("score") / F.col("depth")).desc(), "node")
    path = (leaves.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches)
            .select("tree", F.col("node").alias("leaf"), "rank", "node"))
    for jump in reversed(jumps):  # each pass doubles the messages known of every path
        path = settled(path.union(path.join(jump, ["tree", "node"]).select("tree", "leaf", "rank", "above")))
    return path.join(reached.select("tree", "node", F.col("depth").alias("place")), ["tree", "node"])


def format_threads(messages: DataFrame, *, branches: int = 1) -> DataFrame:
    """One row per chosen branch: ``tree, leaf, rank, turns, formatted, loss``.

    ``messages`` has ``tree, node, parent, role, text, score``, with unique ``(tree, node)``. ``loss`` lists
    the parts of ``formatted`` to learn from, the assistant's texts, as ``(start, length)`` in code points.
    Null roles and texts count as empty, null scores as zero, and a null tree is a tree of its own.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("tree").cast("string")), F.lit(""))
    rows = messages.select(key.alias("tree"), F.col("tree").alias("tree_id"), "node", "parent",
                           F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                           F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    path = chosen_paths(rows.select("tree", "node", "parent", "score"), branches)
    head = F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(TEXT))
    body = escaped(F.col("text"))
    turn = F.struct("place", head.alias("head"), body.alias("body"), (F.col("role") == LOSS_ROLE).alias("learn"))
    threads = (path.join(rows, ["tree", "node"]).groupBy("tree", "leaf", "rank")
               .agg(F.first("tree_id").alias("tree_id"), F.sort_array(F.collect_list(turn)).alias("t")))
    size = lambda t: F.char_length(t["head"]) + F.char_length(t["body"]) + len(END)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("loss"))

    def step(so_far: Column, t: Column) -> Column:
        part = F.struct((so_far["at"] + F.char_length(t["head"])).alias("start"), F.char_length(t["body"]).alias("length"))
        return F.struct((so_far["at"] + size(t)).alias("at"),
                        F.when(t["learn"], F.concat(so_far["loss"], F.array(part))).otherwise(so_far["loss"]).alias("loss"))

    text = F.array_join(F.transform("t", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    return threads.select(F.col("tree_id").alias("tree"), "leaf", "rank", F.size("t").alias("turns"),
                          text.alias("formatted"), F.aggregate("t", start, step)["loss"].alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``(role, text)``."""
    parts = F.split(formatted, r"<\|turn\|>")
    turns = F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0)))
    role = lambda t: F.split_part(t, F.lit(TEXT), F.lit(1))
    text = lambda t: F.split_part(F.split_part(t, F.lit(TEXT), F.lit(2)), F.lit(END), F.lit(1))
    return F.transform(turns, lambda t: F.struct(unescaped(role(t)).alias("role"), unescaped(text(t)).alias("text")))


def read_loss(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, as they were written."""
    return F.transform(loss, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["length"])))
