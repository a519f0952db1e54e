"""Chat formatting of reply trees: each chosen path from the first message to a last reply is one conversation.

Messages name their parent. Iterative self-joins walk from every last reply towards the root, doubling the
distance in each round, so even very long threads take few joins. Paths are ranked by the mean score of
their messages. A chosen path becomes one text in which marks delimit the turns, with a loss mask over the
assistant's words. Marks that occur inside a message are escaped, and can be restored exactly.
"""

from __future__ import annotations

import re
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.shared import cut_lineage

_START, _END = "<|start|>", "<|end|>"
LEARNT_ROLE = "assistant"
#: Places where an escape sign keeps a control string of common chat templates from being read as one.
_BREAK = re.compile(r"(?=\\)|(?<=<)(?=\||/?s>)|(?<=\[)(?=/?(?:INST|SYS)\])|(?<=<<)(?=/?SYS>>)")


def escape(text: str) -> str:
    """The text with an escape sign inside every control string and before every escape sign."""
    return _BREAK.sub(r"\\", text)


def unescape(text: str) -> str:
    """Exact inverse of ``escape``."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[int]]:
    """The conversation as one text, and its loss mask: lengths of alternating stretches without and with loss."""
    parts = []
    for role, text in turns:
        parts += [f"{_START}{escape(role)}{_END}", escape(text), "\n"]
    mask = [0]
    for (role, _), i in zip(turns, range(0, len(parts), 3)):
        head, text, tail = map(len, parts[i:i + 3])
        if role == LEARNT_ROLE:
            mask[-1] += head
            mask += [text, tail]
        else:
            mask[-1] += head + text + tail
    return "".join(parts), mask


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation."""
    pieces = (p.split(_END, 1) for p in formatted.split(_START)[1:])
    return [(unescape(role), unescape(text[:-1])) for role, text in pieces]


def read_loss_text(formatted: str, mask: list[int]) -> str:
    """All text under the loss mask, as it was before formatting."""
    ends = list(accumulate(mask))
    return "".join(unescape(formatted[a:b]) for a, b in zip(ends[0::2], ends[1::2]))


def reply_paths(messages: DataFrame) -> DataFrame:
    """Every path from a root to a last reply: ``thread, leaf, message, steps`` (steps up from the leaf).

    ``messages`` has ``thread, message, parent``. A message whose parent is NULL or missing is a root. Replies whose
    parents lead into a loop have no root, and so no path.
    """
    known = messages.select("thread", "message").distinct()
    sizes = known.groupBy("thread").agg(F.count(F.lit(1)).alias("size"))
    links = messages.select("thread", "message", F.col("parent").alias("up")).join(
        known.withColumnRenamed("message", "up"), ["thread", "up"]).select("thread", "message", "up").distinct()
    links = cut_lineage(links.join(sizes, "thread"))
    leaves = known.join(links.select("thread", F.col("up").alias("message")).distinct(), ["thread", "message"], "left_anti")
    paths = cut_lineage(leaves.select("thread", F.col("message").alias("leaf"), "message", F.lit(0).alias("steps")))
    reach = 1
    while not links.isEmpty():
        further = paths.join(links, ["thread", "message"]).select("thread", "leaf", F.col("up").alias("message"), F.col("steps") + reach)
        paths = cut_lineage(paths.union(further))
        onward = links.select("thread", F.col("message").alias("up"), F.col("up").alias("top"))
        reach *= 2
        # Only links of a loop reach further than their thread has messages.
        links = cut_lineage(links.join(onward, ["thread", "up"]).select("thread", "message", F.col("top").alias("up"), "size").where(F.col("size") >= reach))
    endless = paths.join(sizes, "thread").where("steps >= size").select("thread", "leaf").distinct()
    return paths.join(endless, ["thread", "leaf"], "left_anti")


def format_reply_trees(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """One row per chosen path: ``thread, leaf, rank, score, formatted, mask``.

    ``messages`` has ``thread, message, parent, role, text, score``. Of rows that repeat a message of a thread, the one
    that comes first by parent, role, text and score counts. Each thread's paths are ranked by mean score (NULL counts as 0), ties by leaf, and the first ``branches`` are chosen, or
    all of them. NULL roles and texts count as empty. ``mask`` holds the lengths, in characters of ``formatted``,
    of alternating stretches without and with loss.
    """
    messages = (messages.groupBy("thread", "message").agg(F.min(F.struct("parent", "role", "text", "score")).alias("row"))
                .select("thread", "message", "row.*"))
    scored = reply_paths(messages).join(messages.select("thread", "message", F.coalesce("score", F.lit(0.0)).alias("score")), ["thread", "message"])
    means = scored.groupBy("thread", "leaf").agg(F.avg("score").alias("score"))
    ranked = means.withColumn("rank", F.row_number().over(Window.partitionBy("thread").orderBy(F.col("score").desc(), "leaf")))
    if branches is not None:
        ranked = ranked.where(F.col("rank") <= branches)
    texts = messages.select("thread", "message", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = (scored.drop("score").join(ranked, ["thread", "leaf"]).join(texts, ["thread", "message"])
             .groupBy("thread", "leaf", "rank", "score")
             .agg(F.array_sort(F.collect_list(F.struct((-F.col("steps")).alias("at"), "role", "text"))).alias("turns")))

    @F.pandas_udf("formatted string, mask array<int>")
    def formatted(paths: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([format_turns([(t["role"], t["text"]) for t in p]) for p in paths], columns=["formatted", "mask"])

    return turns.withColumn("f", formatted("turns")).select("thread", "leaf", "rank", "score", "f.formatted", "f.mask")


def read_back(formatted: Column, mask: Column) -> Column:
    """Struct ``turns, loss_text`` restored from a formatted conversation and its mask."""
    @F.pandas_udf("turns array<struct<role:string,text:string>>, loss_text string")
    def read(texts: pd.Series, masks: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"turns": [[{"role": r, "text": t} for r, t in read_turns(x)] for x in texts],
                             "loss_text": [read_loss_text(x, m) for x, m in zip(texts, masks)]})
    return read(formatted, mask)
