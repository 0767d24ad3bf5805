"""Conversations from messages that quote one another.

Replies in mailing lists and forums repeat what they answer behind ``>`` marks,
often with older quotes nested inside.  The quoted passages are normalised and
hashed, and each is matched to the latest earlier message that said the same.
Following these links back gives each message its conversation and its place in it; what remains
of the text is what its author wrote.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.tables import stored, whole_text

_MARKS = re.compile(r"[ \t]*((?:>[ \t]?)+)")
#: A line that introduces a quotation, such as "On Monday, A wrote:".
_INTRODUCTION = re.compile(r".{0,200}:\s*")
#: A quoted message together with what it quotes itself says more than any paragraph of it.
CONTEXT_WEIGHT = 10


def quote_levels(text: str) -> list[tuple[int, str]]:
    """Level and text of each line: the number of ``>`` marks in front, and what follows them."""
    lines = []
    for line in text.split("\n"):
        marks = _MARKS.match(line)
        lines.append((marks[1].count(">"), line[marks.end():]) if marks else (0, line))
    return lines


def normalised(lines: list[str]) -> str:
    """Lines as one lower-case text with single spaces, however they were wrapped."""
    return " ".join(" ".join(lines).lower().split())


def _digest(*parts: str) -> str:
    return blake2b("\n".join(parts).encode("utf-8", "surrogatepass"), digest_size=16).hexdigest()


def parse_message(text: str) -> tuple[str, list[tuple[str, float]], list[str]]:
    """What a message says itself, what it quotes, and the keys under which others may quote it.

    Quotes come as ``(key, weight)``: the whole first level together with the
    second, then each paragraph of the first level.
    """
    lines = quote_levels(text)
    own = [
        "" if level == 0 and _INTRODUCTION.fullmatch(line) and i + 1 < len(lines) and lines[i + 1][0] else line
        for i, (level, line) in enumerate(lines) if level == 0
    ]
    said = "\n".join(own).strip()
    level = [normalised([x for n, x in lines if n == depth and not _INTRODUCTION.fullmatch(x)]) for depth in (1, 2)]
    paragraphs = [normalised([x]) for n, x in lines if n == 1]
    quotes = [(_digest(*level), float(CONTEXT_WEIGHT * len(level[0])))] if level[0] else []
    quotes += [(_digest(p), float(len(p))) for p in dict.fromkeys(paragraphs) if p]
    own_text = normalised([x for x in own if not _INTRODUCTION.fullmatch(x)])
    keys = [_digest(own_text, level[0]), *(_digest(normalised([x])) for x in own if x.strip())] if said else []
    return said, quotes, list(dict.fromkeys(keys))


def latest_sayings(said: DataFrame, quoted: DataFrame, partitions: int | None = None) -> DataFrame:
    """``quoted`` with ``parent_id``, the latest earlier message of ``said`` with its key, and ``said_by``, how many there are.

    ``said`` holds ``(message_id, key)``, ``quoted`` also ``weight``; quotations
    that nobody said before are left out.  All rows are laid out in one order of
    key and message, so a phrase that everybody uses fills as many partitions as
    it needs; what was said under a partition's last key is carried to the next.
    """
    rows = said.select("key", "message_id", F.lit(0.0).alias("weight"), F.lit(True).alias("says")).union(
        quoted.select("key", "message_id", "weight", F.lit(False))
    )
    order = ["key", "message_id", "says"]  # a message's quotations come before what it says itself
    ranged = rows.repartitionByRange(partitions, *order) if partitions else rows.repartitionByRange(*order)
    ranged = stored(ranged.withColumn("_pid", F.spark_partition_id()), "quotations")
    saying = F.when(F.col("says"), F.col("message_id"))
    totals = ranged.groupBy("_pid", "key").agg(F.max(saying).alias("last"), F.count(saying).alias("n"))
    ends = totals.groupBy("_pid").agg(F.max(F.struct("key", "last", "n")).alias("end")).select("_pid", "end.*")
    so_far = Window.partitionBy("key").orderBy("_pid")
    ends = ends.select("_pid", F.struct("key", F.max("last").over(so_far).alias("last"), F.sum("n").over(so_far).alias("n")).alias("end"))
    carried = ends.select("_pid", F.lag("end").over(Window.orderBy("_pid")).alias("_end"))  # one row for each partition
    inside = Window.partitionBy("_pid", "key").orderBy("message_id", "says").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    goes_on = F.col("_end.key") == F.col("key")
    return (
        ranged.withColumns({"_last": F.max(saying).over(inside), "_n": F.count(saying).over(inside)})
        .filter("not says")
        .join(F.broadcast(carried), "_pid")
        .select(
            "message_id", "key", "weight",
            F.coalesce("_last", F.when(goes_on, F.col("_end.last"))).alias("parent_id"),
            (F.col("_n") + F.when(goes_on, F.col("_end.n")).otherwise(0)).alias("said_by"),
        )
        .filter("parent_id is not null")
    )


def _follow(parents: DataFrame) -> DataFrame:
    """``(message_id, root, depth)`` by doubling the step with which each message looks back.

    A message whose first ancestor is known takes no part in later steps.
    """
    answers = F.col("parent_id").isNotNull()
    ways = stored(parents.select(
        "message_id", F.coalesce("parent_id", "message_id").alias("root"), answers.cast("long").alias("depth"), answers.alias("open")
    ), "quotations")
    while not ways.filter("open").isEmpty():
        further = ways.select(F.col("message_id").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"))
        moved = ways.filter("open").join(further, "root").select(
            "message_id", F.col("next").alias("root"), (F.col("depth") + F.col("more")).alias("depth"), (F.col("more") > 0).alias("open")
        )
        ways = stored(moved.union(ways.filter("not open")), "quotations")
    return ways.drop("open")


def build_conversations(messages: DataFrame) -> DataFrame:
    """``(conversation_id, depth, message_id, parent_id, role, text, chat)`` of every message.

    ``messages`` holds ``message_id`` (growing with time), ``role`` and ``text``.
    ``depth`` counts the replies since the conversation's first message, whose id
    names it, so ordering by ``depth`` and ``message_id`` puts each reply after
    what it answers.  ``text`` has no quotations, ``chat`` adds the role.

    The parent is the earlier message that matches most of what is quoted; where
    several messages said the same, the latest before the quotation counts.  A passage
    nobody is known to have said links nothing.  Null texts count as empty; of
    rows that share a ``message_id`` one is kept.
    """

    @F.pandas_udf("said string, quotes array<struct<key:string,weight:double>>, keys array<string>")
    def parse(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [parse_message(t) for t in texts]
            yield pd.DataFrame({
                "said": [r[0] for r in rows],
                "quotes": [[{"key": k, "weight": w} for k, w in r[1]] for r in rows],
                "keys": [r[2] for r in rows],
            })

    once = messages.select("message_id", "role", whole_text().alias("text")).dropDuplicates(["message_id"])
    parsed = stored(once.select("message_id", "role", parse("text").alias("p")).select("message_id", "role", "p.*"), "quotations")
    said = parsed.select("message_id", F.explode("keys").alias("key"))
    quoted = parsed.select("message_id", F.explode("quotes").alias("q")).select("message_id", "q.key", "q.weight")
    votes = latest_sayings(said, quoted).groupBy("message_id", "parent_id").agg(F.sum(F.col("weight") / F.col("said_by")).alias("weight"))
    chosen = votes.groupBy("message_id").agg(F.max_by("parent_id", F.struct("weight", "parent_id")).alias("parent_id"))
    linked = stored(parsed.join(chosen, "message_id", "left").select("message_id", "role", "said", "parent_id"), "quotations")
    return linked.join(_follow(linked), "message_id").select(
        F.col("root").alias("conversation_id"), "depth", "message_id", "parent_id", "role", F.col("said").alias("text"),
        F.concat(F.lit("<|"), F.coalesce("role", F.lit("user")), F.lit("|>\n"), "said").alias("chat"),
    )
