"""Turn reply trees into training conversations in a marked-up chat format.

Messages name the message they reply to. Every path from a first message to a leaf is one
possible conversation; paths of a tree are ranked by score and the best are formatted.
Control strings inside texts are escaped, so a text can't forge a turn, and the output can
be read back without loss.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.scratch import Scratch

#: Text before and after the text of a turn, by role. Other roles are named in the mark.
MARKS = {"system": ("<<SYS>> ", " <</SYS>>"), "user": ("[INST] ", " [/INST]"), "assistant": (" ", " </s>")}
_OTHER = ("[ROLE ", "] ", " [/ROLE]")
_START = "<s>"
_TURN = re.compile(
    r"(?s)\[INST\] (?P<user>.*?) \[/INST\]|<<SYS>> (?P<system>.*?) <</SYS>>"
    r"|\[ROLE (?P<role>.*?)\] (?P<other>.*?) \[/ROLE\]| (?P<assistant>.*?) </s>"
)
#: A control string, or an escaped one: backslashes after its first character.
_CONTROL = re.compile(r"([<\[])(\\*)(/?s>|<SYS>>|</SYS>>|/?INST\]|/?ROLE\b)")


def escape(text: str) -> str:
    """Add a backslash after the first character of every control string."""
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """Undo ``escape``: take one backslash out of every escaped control string."""
    return _CONTROL.sub(lambda m: m.group(1) + m.group(2)[1:] + m.group(3), text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the spans of its assistant texts, to be learned."""
    out, loss, at = [_START], [], len(_START)
    for role, text in turns:
        text = escape(text)
        if role in MARKS:
            before, after = MARKS[role]
        else:
            before, after = _OTHER[0] + quote(role, safe="") + _OTHER[1], _OTHER[2]
        if role == "assistant":
            loss.append((at + len(before), at + len(before) + len(text)))
        out += [before, text, after]
        at += len(before) + len(text) + len(after)
    return "".join(out), loss


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation as they were before formatting."""
    turns, at = [], len(_START)
    while at < len(formatted):
        m = _TURN.match(formatted, at)
        role = m.lastgroup
        text = unescape(m.group(role))
        if role == "other":
            role = unquote(m.group("role"))
        turns.append((role, text))
        at = m.end()
    return turns


def reply_paths(messages: DataFrame, scratch: Scratch) -> DataFrame:
    """(tree, leaf, node, steps): for every leaf, all messages up to the root of its tree.

    ``messages`` has tree, node and parent. Self-joins double the reach each time, so a
    conversation of n turns takes about log2(n) of them. A parent that is missing or not
    smaller than its reply counts as none, so there are no cycles.
    """
    nodes = messages.select("tree", "node").distinct()
    known = nodes.withColumnRenamed("node", "to")
    jump = scratch.table(
        messages.where("parent < node").select("tree", "node", F.col("parent").alias("to")).join(known, ["tree", "to"])
        .groupBy("tree", "node").agg(F.min("to").alias("to"))
    )
    inner = jump.select("tree", F.col("to").alias("node")).distinct()
    path = scratch.table(
        nodes.join(inner, ["tree", "node"], "left_anti").select("tree", F.col("node").alias("leaf"), "node", F.lit(0).alias("steps"))
    )
    reach = 1
    while not jump.isEmpty():
        further = path.join(jump, ["tree", "node"]).select("tree", "leaf", F.col("to").alias("node"), F.col("steps") + reach)
        path = scratch.table(path.union(further))
        next_jump = jump.withColumnRenamed("to", "mid").join(
            jump.select("tree", F.col("node").alias("mid"), "to"), ["tree", "mid"]
        )
        jump = scratch.table(next_jump.select("tree", "node", "to"))
        reach *= 2
    return path


def format_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Format the best ``branches`` paths of every reply tree.

    ``messages`` has tree, node, parent, role, text and score. Paths are ranked by their
    mean score, ties by the smaller leaf; a null score counts as 0. The result has tree,
    leaf, formatted and loss, the (start, end) spans of assistant texts in code points of
    ``formatted``. Null roles and texts count as empty. Within a tree, node must be unique;
    of rows that repeat one, all are kept, in the order of role and text. A null tree is a
    tree of its own. Other columns are ignored.
    """
    scratch = Scratch(messages.sparkSession, "chat")
    messages = messages.select(
        F.coalesce(F.col("tree").cast("string"), F.lit("")).alias("tree"),
        "node",
        "parent",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"),
    )
    paths = reply_paths(messages, scratch)
    scores = messages.groupBy("tree", "node").agg(F.avg("score").alias("score"))
    best = Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")
    chosen = (
        paths.join(scores, ["tree", "node"])
        .groupBy("tree", "leaf")
        .agg(F.avg("score").alias("score"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= branches)
        .select("tree", "leaf")
    )
    turns = (
        paths.join(chosen, ["tree", "leaf"])
        .join(messages.select("tree", "node", "role", "text"), ["tree", "node"])
        .groupBy("tree", "leaf")
        .agg(F.array_sort(F.collect_list(F.struct((-F.col("steps")).alias("at"), "role", "text"))).alias("turns"))
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = [format_turns([(t["role"], t["text"]) for t in turns]) for turns in batch["turns"]]
            spans = [[{"start": s, "end": e} for s, e in loss] for _, loss in done]
            yield pd.DataFrame(
                {"tree": batch["tree"], "leaf": batch["leaf"], "formatted": [t for t, _ in done], "loss": spans}
            )

    return turns.mapInPandas(
        write, "tree string, leaf long, formatted string, loss array<struct<start: long, end: long>>"
    )


def as_chains(conversations: DataFrame) -> DataFrame:
    """Plain conversations ``(conv_id, turn, role, text)`` as trees with a single branch.

    Rows are taken by turn, then role and text, a null turn first; each replies to the one before.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    node = F.row_number().over(order).cast("long")
    return conversations.select(
        F.col("conv_id").alias("tree"),
        node.alias("node"),
        (node - 1).alias("parent"),
        "role",
        "text",
        F.length("text").alias("score"),
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what formatted conversations hold, taken from the formatted text alone.

    ``turns_sha256`` covers role and text of each turn, one line each; ``loss_sha256`` the
    unescaped text under the loss mask.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for tree, text, loss in zip(batch["tree"], batch["formatted"], batch["loss"]):
                turns = read_turns(text)
                learned = "".join(unescape(text[x["start"] : x["end"]]) for x in loss)
                said = "".join(f"{role}\n{text}\n" for role, text in turns)
                digests = [hashlib.sha256(x.encode()).hexdigest() for x in (said, learned)]
                rows.append((tree, len(turns), digests[0], len(learned), digests[1], len(text)))
            yield pd.DataFrame(rows, columns=names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    schema = "conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.mapInPandas(read, schema).withColumn(
        "conv_id", F.when(F.col("conv_id") != "", F.col("conv_id")).cast("long")
    )
