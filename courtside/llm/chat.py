"""Format reply trees as training conversations.

Every turn replies to an earlier one, so a conversation is a tree and each path from its root to a leaf is
one way it went. Self-joins that double their reach find the score of every branch, and then the
turns of the best ones. These move ids only; the texts are shuffled once, by conversation.

A turn becomes ``<|turn|>role<|says|>text<|end|>``. Control strings inside a role or text get a
backslash after their first character (one more, if they have some), and ``plain`` takes it away.

The columns ``parent`` (the ``turn`` replied to) and ``score`` are optional. Without ``parent``, each turn
replies to the one before it. A turn whose parent is missing, or does not come before it, starts a
tree of its own. Null roles and texts are empty, null scores 0. Rows without a ``conv_id`` are one
conversation. Repeated rows are turns of their own; replies go to the first. An empty table gives an
empty result, and further columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.tables import written

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"

# What can follow the first character of a control string, in the marks above and in other common templates.
_CONTROL = r"(\||/?s>|/?INST\])"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def plain(text: Column) -> Column:
    """Undo ``escaped``."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, r"$1$2$3")


def _turns(messages: DataFrame) -> DataFrame:
    """The turns' ids: ``n`` counts them within their conversation, and ``up`` is the one replied to."""
    order = Window.partitionBy("tree").orderBy("turn", "parent", "print")
    threaded = "parent" not in messages.columns
    ids = messages.select(
        F.struct("conv_id").alias("tree"),
        "turn",
        _print().alias("print"),
        (F.lit(None).cast("long") if threaded else F.col("parent")).alias("parent"),
        (F.coalesce(F.col("score"), F.lit(0)) if "score" in messages.columns else F.lit(0)).cast("double").alias("score"),
    ).withColumn("n", F.row_number().over(order))
    if threaded:
        return ids.withColumn("up", F.when(F.col("n") > 1, F.col("n") - 1))
    ids = written(ids, "chat-turns")
    firsts = ids.groupBy("tree", F.col("turn").alias("parent")).agg(F.min("n").alias("up"))
    return ids.join(firsts, ["tree", "parent"], "left").withColumn("up", F.when(F.col("up") < F.col("n"), F.col("up")))


def _print() -> Column:
    return F.xxhash64(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))


def best_branches(turns: DataFrame, best: int) -> DataFrame:
    """The turns on the ``best`` branches of each conversation by mean score: ``leaf``, ``n`` and ``place``."""
    state = written(turns.select("tree", "n", "up", F.col("score").alias("total"), F.lit(1).alias("length")), "chat-reach")
    leaves = state.join(state.select("tree", F.col("up").alias("n")), ["tree", "n"], "left_anti").select("tree", "n")
    jumps = []
    while not (left := state.filter("up is not null")).isEmpty():
        jumps.append(left.select("tree", "n", "up"))
        above = state.select("tree", F.col("n").alias("up"), F.col("up").alias("top"), F.col("total").alias("more"), F.col("length").alias("further"))
        joined = left.join(above, ["tree", "up"])
        further = joined.select("tree", "n", F.col("top").alias("up"), (F.col("total") + F.col("more")).alias("total"), (F.col("length") + F.col("further")).alias("length"))
        state = written(further.unionByName(state.filter("up is null")), "chat-reach")
    by_score = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("length")), "n")
    ranked = state.join(leaves, ["tree", "n"]).withColumn("branch", F.row_number().over(by_score)).filter(F.col("branch") <= best)
    paths = ranked.select("tree", "branch", "n", F.col("length").alias("place"))
    for k, jump in enumerate(jumps):
        paths = written(paths, "chat-paths")
        further = paths.join(jump, ["tree", "n"]).select("tree", "branch", F.col("up").alias("n"), (F.col("place") - (1 << k)).alias("place"))
        paths = paths.unionByName(further)
    return paths


def format_conversations(messages: DataFrame, best: int = 1) -> DataFrame:
    """One row for each of the ``best`` branches of a conversation: ``conv_id``, ``branch``, ``n_turns``, ``text``, ``loss``.

    ``loss`` lists the parts of ``text`` to learn from, the assistant's texts, as first character (from 0) and length.
    """
    turns = written(_turns(messages), "chat-turns")
    places = best_branches(turns, best).join(turns.select("tree", "n", "turn", "print"), ["tree", "n"])
    places = places.select("tree", "turn", "print", F.struct("branch", "place").alias("at"))
    said = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    texts = messages.select(F.struct("conv_id").alias("tree"), "turn", _print().alias("print"), said.alias("said"))
    met = texts.unionByName(places, allowMissingColumns=True).repartition("tree").groupBy("tree", "turn", "print")
    met = met.agg(F.first("said", ignorenulls=True).alias("said"), F.collect_list("at").alias("at"))
    rows = met.select("tree", "said.role", escaped(F.col("said.text")).alias("body"), F.explode("at").alias("at"))
    head = F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(SAYS))
    rows = rows.select("tree", "at.branch", "at.place", "role", "body", head.alias("head"))
    before = Window.partitionBy("tree", "branch").orderBy("place")
    size = F.length("head") + F.length("body") + len(END)
    rows = rows.withColumn("start", F.sum(size).over(before) - F.length("body") - len(END))
    loss = F.when(F.col("role") == "assistant", F.struct("start", F.length("body").cast("long").alias("length")))
    parts = F.struct("place", F.concat("head", "body", F.lit(END)).alias("part"), loss.alias("loss"))
    whole = rows.groupBy("tree", "branch").agg(F.sort_array(F.collect_list(parts)).alias("parts"))
    return whole.select(
        "tree.conv_id",
        "branch",
        F.size("parts").cast("long").alias("n_turns"),
        F.array_join("parts.part", "").alias("text"),
        F.array_compact("parts.loss").alias("loss"),
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: what was said by whom, and what is under the loss mask."""
    marks = F.regexp_replace(F.regexp_replace("text", r"<\|turn\|>", ""), r"<\|(says|end)\|>", "\n")
    learned = F.array_join(F.transform("loss", lambda x: plain(F.substring(F.col("text"), x["start"] + 1, x["length"]))), "")
    rows = formatted.select("conv_id", F.regexp_count("text", F.lit(r"<\|turn\|>")).cast("long").alias("n_turns"), plain(marks).alias("turns"), learned.alias("learned"), "text")
    return rows.select(
        "conv_id",
        "n_turns",
        F.sha2("turns", 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
