"""Chat formatting: from reply trees to training conversations.

Messages form trees: each answers another one or starts a tree. Self-joins
with doubling reach list every message on the way from a leaf up to its root,
so a thread of n replies takes log2(n) joins. Threads of a tree are ranked by
their total score, and each chosen one becomes one formatted conversation.

The format marks turns as ``<turn ROLE>`` ... ``</turn>``. Where a text itself
holds such a mark, backslashes are put before it; reading removes them again,
so every text comes back exactly.
"""

from __future__ import annotations

import hashlib
import re
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.shared import land, map_batches

_SLASHES_BEFORE_MARK = re.compile(r"(\\*)(</?turn|\Z)")
_ESCAPED = re.compile(r"(\\+)(</?turn|\Z)")


def escape(text: str) -> str:
    """Protect turn marks in a text. Backslashes that stand before a mark or
    at the end are doubled, and a mark gets one more."""
    return _SLASHES_BEFORE_MARK.sub(
        lambda m: m[1] * 2 + ("\\" + m[2] if m[2] else ""), text)


def unescape(text: str) -> str:
    """Inverse of ``escape``."""
    return _ESCAPED.sub(lambda m: m[1][:len(m[1]) // 2] + m[2], text)


def format_turns(turns: list[tuple[str, str]], learn: str = "assistant"
                 ) -> tuple[str, list[tuple[int, int]]]:
    """Format (role, text) turns; also return the spans to train on: the
    texts whose role is ``learn``, without any mark."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"<turn {quote(role, safe=' ')}>", escape(text)
        if role == learn:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, "</turn>"]
        at += len(head) + len(body) + len("</turn>")
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    turns, at = [], 0
    while at < len(formatted):
        head = formatted.index(">", at)
        end = head + 1
        while True:
            end = formatted.index("</turn>", end)
            before = end
            while formatted[before - 1] == "\\":
                before -= 1
            if (end - before) % 2 == 0:
                break
            end += 1
        turns.append((unquote(formatted[at + len("<turn "):head]),
                      unescape(formatted[head + 1:end])))
        at = end + len("</turn>")
    return turns


def threads(messages: DataFrame) -> DataFrame:
    """All root-to-leaf paths, as rows (tree_id, leaf, node, height).

    ``messages`` has tree_id, node and parent (null for a root), with node
    unique in its tree. Messages with a null tree_id form one tree.
    ``height`` counts from 0 at the leaf upwards.
    """
    return _paths(messages.withColumn("tree_id", F.struct("tree_id"))).withColumn(
        "tree_id", F.col("tree_id.tree_id"))


def _paths(messages: DataFrame) -> DataFrame:
    """``threads`` of messages whose tree_id is wrapped in a struct: joins
    find equal structs also where the value inside is null."""
    jumps = land(messages.select("tree_id", "node", F.col("parent").alias("up")))
    inner = jumps.select("tree_id", F.col("up").alias("node")).distinct()
    paths = land(jumps.join(inner, ["tree_id", "node"], "left_anti")
                 .select("tree_id", F.col("node").alias("leaf"), "node", F.lit(0).alias("height")))
    reach = 1
    while not (jumps := jumps.filter("up is not null")).isEmpty():
        further = paths.join(jumps, ["tree_id", "node"]).select(
            "tree_id", "leaf", F.col("up").alias("node"), (F.col("height") + reach).alias("height"))
        paths = land(paths.union(further))
        onward = jumps.select("tree_id", F.col("node").alias("up"), F.col("up").alias("beyond"))
        jumps = land(jumps.join(onward, ["tree_id", "up"]).select(
            "tree_id", "node", F.col("beyond").alias("up")))
        reach *= 2
    return paths


def format_chats(messages: DataFrame, best: int = 1) -> DataFrame:
    """Format the ``best`` highest-scoring threads of every reply tree.

    ``messages`` has tree_id, node, parent, role, text and score. A thread's
    score is the sum over its messages; ties go to the smaller leaf. Null
    roles, texts and scores count as empty and 0, and messages with a null
    tree_id form one tree. Returns tree_id, leaf, the formatted text and
    ``learn``, the spans of it to train on.
    """
    messages = messages.withColumn("tree_id", F.struct("tree_id"))
    scored = messages.select("tree_id", "node", F.coalesce("role", F.lit("")).alias("role"),
                             F.coalesce("text", F.lit("")).alias("text"),
                             F.coalesce("score", F.lit(0.0)).alias("score"))
    paths = _paths(messages)
    ranks = Window.partitionBy("tree_id").orderBy(F.desc("total"), "leaf")
    chosen = (paths.join(scored.select("tree_id", "node", "score"), ["tree_id", "node"])
              .groupBy("tree_id", "leaf").agg(F.sum("score").alias("total"))
              .withColumn("rank", F.row_number().over(ranks)).filter(F.col("rank") <= best))
    turns = (paths.join(chosen.select("tree_id", "leaf"), ["tree_id", "leaf"])
             .join(scored, ["tree_id", "node"])
             .groupBy("tree_id", "leaf").agg(F.array_sort(F.collect_list(
                 F.struct((-F.col("height")).alias("at"), "role", "text"))).alias("turns"))
             .withColumn("tree_id", F.col("tree_id.tree_id")))

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        done = [format_turns([(t["role"], t["text"]) for t in row.as_py()])
                for row in batch.column(2)]
        return pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array([d[0] for d in done], pa.string()),
             pa.array([[list(s) for s in d[1]] for d in done], pa.list_(pa.list_(pa.int64())))],
            ["tree_id", "leaf", "formatted", "learn"])

    return map_batches(turns, step, "tree_id long, leaf long, formatted string, "
                                    "learn array<array<long>>")


def reply_chains(turns: DataFrame) -> DataFrame:
    """Plain conversations (conv_id, turn, role, text) as reply trees in which
    each row answers the one before it. Rows with the same turn follow each
    other in order of role and text. Rows with a null conv_id are one
    conversation."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    node = F.row_number().over(order).cast("long")
    return turns.select(F.col("conv_id").alias("tree_id"), node.alias("node"), "role", "text",
                        F.lit(0.0).alias("score")).withColumn(
        "parent", F.when(F.col("node") > 1, F.col("node") - 1))


def chat_digests(chats: DataFrame) -> DataFrame:
    """Read every formatted conversation back and digest what it holds: its
    turns, and the text that the spans select for training."""
    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for formatted, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            turns = read_turns(formatted)
            learned = "".join(unescape(formatted[a:b]) for a, b in spans)
            said = "".join(f"{role}\n{text}\n" for role, text in turns)
            rows.append((len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned),
                         hashlib.sha256(learned.encode()).hexdigest(), len(formatted)))
        names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        return pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(list(c)) for c in zip(*rows))], ["conv_id", *names])

    return map_batches(chats.select("tree_id", "formatted", "learn"), step,
                       "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                       "loss_sha256 string, formatted_chars long")
