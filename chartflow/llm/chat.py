"""Formatting reply trees as training conversations, with DataFrame functions only.

Messages form trees: each answers its parent. Every path from a first message
to one without an answer is a branch. Branches are ranked by the mean score of
their messages, and each chosen one becomes a text of marked turns.

The format of a turn is ``### role: text</turn>`` and a line end. Marks inside
roles and texts are escaped, so the turns can be read back exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "### ", "</turn>"
# Each escape is a backslash and a letter; a backslash itself is doubled, and escaped first.
ESCAPES = {OPEN: r"\h", CLOSE: r"\t"}
ROLE_ESCAPES = {**ESCAPES, ":": r"\c"}


def escape(text: Column, escapes: dict[str, str] = ESCAPES) -> Column:
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return reduce(lambda t, e: F.replace(t, F.lit(e[0]), F.lit(e[1])), escapes.items(), doubled)


def unescape(text: Column, escapes: dict[str, str] = ESCAPES) -> Column:
    """Between doubled backslashes, read from the left, every backslash begins another escape."""
    back = [(v, k) for k, v in escapes.items()]
    parts = F.split(text, r"\\\\", -1)
    return F.array_join(F.transform(parts, lambda p: reduce(lambda t, e: F.replace(t, F.lit(e[0]), F.lit(e[1])), back, p)), "\\")


def branches(messages: DataFrame, best: int = 1) -> DataFrame:
    """The ``best`` branches of each conversation, one row per message.

    ``messages`` has conv_id, node, parent, role, text and score; a node is
    unique in its conversation. A message whose parent is NULL or missing
    begins a tree. Columns: conv_id, branch (1 is the best), leaf, distance
    (from the leaf), role and text. Ties go to the smaller leaf.

    Paths are found by self-joins that double in reach: links to the 2^k-th
    ancestor give those to the 2^(k+1)-th, so a tree of depth d takes log2(d)
    joins. Messages in a circle have no first message and belong to no branch.
    """
    messages = messages.withColumn("score", F.coalesce("score", F.lit(0.0)))
    known = messages.select(F.col("conv_id").alias("c"), F.col("node").alias("p"))
    same = F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("parent") == F.col("p"))
    links = messages.join(known, same, "left").select("conv_id", "node", F.col("p").alias("up"), F.lit(1).cast("long").alias("steps"), "score")
    links = links.checkpoint()
    limit, reach, hops = links.count(), 1, [links]
    while reach <= limit and links.where("up IS NOT NULL").limit(1).count():
        above = links.select(F.col("conv_id").alias("c"), F.col("node").alias("n"), F.col("up").alias("up2"), F.col("steps").alias("more"), F.col("score").alias("sum"))
        same = F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("up") == F.col("n"))
        # Paths that have reached their first message are left as they are.
        further = links.join(above, same).select(
            "conv_id", "node", F.col("up2").alias("up"), (F.col("steps") + F.col("more")).alias("steps"), (F.col("score") + F.col("sum")).alias("score")
        )
        links = links.where("up IS NULL").union(further).checkpoint()
        reach *= 2
        hops.append(links)

    # Now each link holds the length and the score of its node's whole path.
    parents = messages.select(F.col("conv_id").alias("c"), F.col("parent").alias("p")).where("p IS NOT NULL").distinct()
    leaves = links.where("up IS NULL").join(parents, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("node") == F.col("p")), "left_anti")
    rank = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc(F.col("score") / F.col("steps")), "node"))
    chosen = leaves.withColumn("branch", rank).where(F.col("branch") <= best)

    # Members of each path: from every member, the next hop reaches one that far above.
    members = chosen.select("conv_id", "branch", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("distance"))
    for k, hop in enumerate(hops[:-1] if len(hops) > 1 else []):
        up = hop.where("up IS NOT NULL").select(F.col("conv_id").alias("c"), F.col("node").alias("n"), "up")
        further = members.join(up, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("node") == F.col("n")))
        members = members.union(further.select("conv_id", "branch", "leaf", F.col("up").alias("node"), F.col("distance") + (1 << k))).checkpoint()
    texts = messages.select(F.col("conv_id").alias("c"), F.col("node").alias("n"), "role", "text")
    found = members.join(texts, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("node") == F.col("n")))
    return found.select("conv_id", "branch", "leaf", "distance", "role", "text")


def format_branches(members: DataFrame, learned: str = "assistant") -> DataFrame:
    """One text per branch, with the spans of it that a model is to learn.

    NULL roles and texts are written as empty. ``spans`` has the start and
    length, in characters, of the (escaped) text of each ``learned`` turn.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit(OPEN), escape(role, ROLE_ESCAPES), F.lit(": "))
    body = escape(text)
    turn = F.struct((-F.col("distance")).alias("at"), head.alias("head"), body.alias("body"), (role == learned).alias("learned"))
    turns = members.groupBy("conv_id", "branch").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    size = lambda t: F.length(t["head"]) + F.length(t["body"]) + len(CLOSE) + 1
    step = lambda done, t: F.struct(
        (done["end"] + size(t)).alias("end"),
        F.when(t["learned"], F.array_append(done["spans"], F.struct((done["end"] + F.length(t["head"])).alias("start"), F.length(t["body"]).alias("length"))))
        .otherwise(done["spans"])
        .alias("spans"),
    )
    none = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    formatted = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(CLOSE + "\n"))), "")
    return turns.select("conv_id", "branch", formatted.alias("formatted"), F.aggregate("turns", none, step)["spans"].alias("spans"))


def read_turns(formatted: Column) -> Column:
    """The turns (role and text) written in a formatted text."""
    pieces = F.split(formatted, CLOSE + "\n", -1)

    def turn(piece: Column) -> Column:
        at = F.instr(piece, ":")
        return F.struct(
            unescape(F.substring(piece, F.lit(len(OPEN) + 1), at - len(OPEN) - 1), ROLE_ESCAPES).alias("role"),
            unescape(F.substring(piece, at + 2, F.length(piece))).alias("text"),
        )

    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def read_learned(formatted: Column, spans: Column) -> Column:
    """The texts under the spans, as they were before formatting."""
    return F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"])))


def threads(conversations: DataFrame) -> DataFrame:
    """Plain conversations as reply trees: each row answers the one before it, in order of turn, role and text."""
    row = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("long")
    rows = conversations.select("conv_id", "role", "text", row.alias("node"))
    return rows.withColumn("parent", F.when(F.col("node") > 1, F.col("node") - 1)).withColumn("score", F.lit(0.0))


def summary(formatted: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation: counts and digests of its turns and learned texts."""
    turns, learned = read_turns(F.col("formatted")), F.array_join(read_learned(F.col("formatted"), F.col("spans")), "")
    rows = formatted.withColumns({"turns": turns, "learned": learned})
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return rows.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(written, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Every conversation (conv_id, turn, role, text) as one text with its learned spans.

    Rows without a turn come first; repeated rows are turns of their own.
    """
    return format_branches(branches(threads(conversations)))
