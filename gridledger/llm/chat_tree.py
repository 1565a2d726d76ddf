r"""Format conversations as prefix trees that hold every shared turn once.

Conversations that begin with the same turns share these turns in one tree.  A
node is a run of turns in which no conversation ends or branches off before the
last one, so a long conversation of its own is one node.  A tree is laid out
depth-first: a node follows its parent, and its subtree follows it.  Each node
is one row with

* ``tree`` and ``start``/``end``: its place in its tree's character sequence,
* ``position``: the position id of its first character, counted along its own
  conversation, so siblings begin at the same position,
* ``attends``: the intervals of the sequence that its characters may see: all
  ancestors in full, and itself up to the current character,
* ``turns``: its turns, each with ``text`` (between role marks) and ``loss``
  (whether it is trained on).

Attention stays inside a branch, so a model sees every conversation as if it
stood alone.  Nodes are sorted and laid out over the cluster, so a first turn
may open a third of all conversations.

The template is ``<|role|>text<|end|>``.  Inside roles and texts ``<``, ``|``
and ``\`` are written with a ``\`` before them, so no text can pose as a mark,
and reading back is exact.  Null texts and roles are empty.  Turns are ordered by
``turn``, then role and text; repeated rows are repeated turns.  Further
columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.llm.common import ranked, stored

END = "<|end|>"
TRAINED_ROLE = "assistant"


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\\<|])", r"\\$1")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\<|])", "$1")


def format_trees(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The trees' nodes, and the leaf (``conv_id``, ``node``, ``n_turns``) where each conversation ends."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    pieces = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit("<|"), _escape(t["role"]), F.lit("|>"), _escape(t["text"]), F.lit(END)).alias("text"),
        (t["role"] == TRAINED_ROLE).alias("loss")))
    # A node's name chains its parent's name with its own text, so equal names mean equal prefixes.
    start = F.struct(F.lit("").alias("name"), F.lit(0).cast("long").alias("position"),
                     F.array().cast("array<struct<name:string,position:bigint,text:string,loss:boolean>>").alias("path"))

    def grow(s: Column, p: Column) -> Column:
        name = F.md5(F.concat(s["name"], p["text"]).cast("binary"))
        node = F.struct(name.alias("name"), s["position"].alias("position"), p["text"].alias("text"), p["loss"].alias("loss"))
        return F.struct(name.alias("name"), (s["position"] + F.length(p["text"])).alias("position"),
                        F.concat(s["path"], F.array(node)).alias("path"))

    chats = stored(chats.select("conv_id", F.aggregate(pieces, start, grow, lambda s: s["path"]).alias("path"))
                   .withColumn("leaf", F.element_at("path", -1)["name"]), "chats")
    leaves = chats.select("conv_id", F.col("leaf").alias("node"), F.size("path").alias("n_turns"))
    # Equal conversations have equal leaves; one of each is enough from here on.
    paths = stored(chats.select("leaf", "path").dropDuplicates(["leaf"]), "paths")
    steps = paths.select(F.explode(F.transform("path", lambda p, i: F.struct(
        p["name"].alias("name"), F.get("path", i + 1)["name"].alias("next")))).alias("s")).select("s.*")
    last = (steps.groupBy("name").agg(F.min("next").alias("a"), F.max("next").alias("b"),
                                      F.bool_or(F.col("next").isNull()).alias("ends"))
            .where("ends or a <> b").select("name"))
    cuts = (paths.select("leaf", F.posexplode(F.transform("path", lambda p: p["name"])).alias("at", "name"))
            .join(last, "name").groupBy("leaf").agg(F.sort_array(F.collect_list("at")).alias("cuts")))

    def segment(end: Column, k: Column) -> Column:
        before = F.coalesce(F.get("cuts", k - 1), F.lit(-1))
        return F.struct(F.get("path", end)["name"].alias("name"), F.slice("path", before + 2, end - before).alias("turns"))

    nodes = (paths.join(cuts, "leaf").select(F.transform("cuts", segment).alias("segments"))
             .select(F.transform("segments", lambda x: x["name"]).alias("names"),
                     F.posexplode("segments").alias("depth", "node"))
             .select("node.*", F.slice("names", F.lit(1), F.col("depth") + 1).alias("line"))
             .groupBy("name").agg(F.first("turns").alias("turns"), F.first("line").alias("line"))
             .withColumns({"tree": F.get("line", F.lit(0)), "position": F.get("turns", F.lit(0))["position"],
                           "length": F.aggregate("turns", F.lit(0).cast("long"), lambda n, t: n + F.length(t["text"]))}))
    # Sorted by the names on the way from the root, a tree is in depth-first order.
    placed = stored(ranked(nodes, ["tree"], ["line"], "start", "tree_length", "length"), "nodes")
    spans = placed.select(F.col("name").alias("above"), F.struct("start", (F.col("start") + F.col("length")).alias("end"))
                          .alias("span"))
    attends = (placed.select("name", F.explode("line").alias("above")).join(spans, "above")
               .groupBy("name").agg(F.sort_array(F.collect_list("span")).alias("attends")))
    return placed.join(attends, "name").select(
        F.col("name").alias("node"), "tree", "start", (F.col("start") + F.col("length")).alias("end"), "position",
        "attends", F.transform("turns", lambda t: F.struct(t["text"].alias("text"), t["loss"].alias("loss"))).alias("turns")), leaves


def read_back(nodes: DataFrame, leaves: DataFrame) -> DataFrame:
    """Each conversation's turns, read from the intervals that its last node attends to."""
    seen = (leaves.join(nodes.select("node", "tree", "attends"), "node")
            .select("conv_id", "tree", F.explode("attends").alias("span")).select("conv_id", "tree", "span.start"))
    parts = F.regexp_extract("text", r"^<\|((?:[^\\|]|\\[\\<|])*+)\|>", 1)
    body = F.expr("substring(text, length(mark) + 5, length(text) - length(mark) - 11)")
    turns = (seen.join(nodes.select("tree", "start", "turns"), ["tree", "start"])
             .select("conv_id", "start", F.posexplode("turns").alias("at", "turn")).select("conv_id", "start", "at", "turn.*")
             .withColumn("mark", parts).withColumn("body", _unescape(body)))
    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "start", "at", _unescape(F.col("mark")).alias("role"), F.col("body").alias("text"), "loss",
        F.length("text").alias("chars")))).alias("turns"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations and check what can be read back from the trees."""
    nodes, leaves = format_trees(conversations)
    turns = read_back(stored(nodes, "chat-trees"), leaves)
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("turns", lambda t: t["loss"]), lambda t: t["text"]), "")
    return turns.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        F.aggregate("turns", F.lit(0).cast("long"), lambda s, t: s + t["chars"]).alias("formatted_chars"))
