"""Conversations as training text: turn-aligned windows within a token budget.

A turn is written ``<|im_start|>role\\ntext<|im_end|>\\n``. Inside roles and texts
``<|`` gets a backslash (``<\\|`` a second one, and so on), so that only the
template can start a control string, and reading back takes the backslash away.

Prefix sums over the tokens of a conversation's turns choose the windows: turns
that begin in the same stretch of the running total share one, and a turn longer
than a stretch has its own. Every window begins with the conversation's system turn
and the last turns before it, up to ``HISTORY_TOKENS`` and as far as the budget allows. Loss falls on the assistant's texts, each in one window only:
in repeated turns they are masked.

Everything is DataFrame functions. Running totals are taken in blocks of turn
numbers and windows hold a bounded number of tokens, so one very long
conversation is spread over tasks too.

Defined results: null roles and texts are empty; turns with equal or null
numbers are ordered by role and text (nulls first), and repeated rows are turns
of their own; rows without a conversation id form one conversation; a turn that
doesn't fit the budget beside the system turn stays whole, alone with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

START, END = "<|im_start|>", "<|im_end|>\n"
BUDGET_TOKENS = 2048
HISTORY_TOKENS = 512
#: Turn numbers whose running total one task takes.
BLOCK_TURNS = 1024

ORDER = ("turn", "role", "text", "copy")


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def token_count(text: Column) -> Column:
    """Tokens of a text, as words and marks; a stand-in for any tokenizer's count."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]")) + 4


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Cleaned turns with their tokens and the conversation's total before each."""
    text = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    clean = turns.select(
        "conv_id", "turn", *text, F.floor(F.coalesce("turn", F.lit(0)) / BLOCK_TURNS).alias("block")
    ).withColumn("tokens", token_count(F.col("text")))
    key = ["conv_id", "block"]
    in_block = Window.partitionBy(*key).orderBy("turn", "role", "text")
    clean = clean.withColumn("copy", F.row_number().over(in_block))
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = clean.groupBy(*key).agg(F.sum("tokens").alias("n")).select(
        F.col("conv_id").alias("c"),
        F.col("block").alias("b"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"),
        (F.row_number().over(before.rowsBetween(Window.unboundedPreceding, 0)) == 1).alias("first"),
    )
    here = F.coalesce(
        F.sum("tokens").over(
            Window.partitionBy(*key).orderBy("copy").rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0),
    )
    joined = clean.join(blocks, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("block") == F.col("b")))
    opening = F.col("first") & (F.col("copy") == 1) & (F.col("role") == "system")
    return joined.select(
        "conv_id", "turn", "role", "text", "copy", "tokens",
        (F.col("earlier") + here).alias("begin"), opening.alias("opening"),
    )


def chat_windows(
    turns: DataFrame, budget: int = BUDGET_TOKENS, history: int = HISTORY_TOKENS
) -> DataFrame:
    """One row for each window: ``conv_id``, ``window``, ``text``, ``loss``, ``n_repeated``.

    ``loss`` lists (start, length) of the texts to learn, in characters of
    ``text``; ``n_repeated`` counts the leading turns that an earlier window has.
    """
    numbered = numbered_turns(turns)
    system = numbered.where("opening").select(
        F.col("conv_id").alias("c"),
        F.col("tokens").alias("system_tokens"),
        F.struct(*ORDER).alias("system_turn"),
    )
    per_conversation = F.col("conv_id").eqNullSafe(F.col("c"))
    # Half of what is left for new turns: the last turn of a window may fill the other half.
    # A turn longer than that is the last to begin in its stretch, and gets the next number.
    stretch = F.greatest(
        F.floor((F.lit(budget - history) - F.coalesce("system_tokens", F.lit(0))) / 2), F.lit(1)
    )
    placed = numbered.join(system, per_conversation, "left").drop("c").withColumn(
        "window", 2 * F.floor(F.col("begin") / stretch) + (F.col("tokens") > stretch).cast("int")
    )
    ends = placed.groupBy("conv_id", "window").agg(
        F.max(F.col("begin") + F.col("tokens")).alias("end"), F.sum("tokens").alias("new_tokens")
    )
    in_turn = Window.partitionBy("conv_id").orderBy("window")
    ends = ends.select(
        F.col("conv_id").alias("c"), F.col("window").alias("w"), "end", F.lead("window").over(in_turn).alias("next"),
        (F.lit(budget) - F.lead("new_tokens").over(in_turn)).alias("next_room"),
    )
    placed = placed.join(ends, per_conversation & (F.col("window") == F.col("w")))
    room = F.least(F.lit(history), F.col("next_room") - F.coalesce("system_tokens", F.lit(0)))
    repeats = ~F.col("opening") & (F.col("end") - F.col("begin") <= room)
    uses = F.array(F.struct(F.col("window").alias("at"), F.lit(1).alias("new")))
    again = F.array(F.struct(F.col("next").alias("at"), F.lit(0).alias("new")))
    uses = F.when(repeats & F.col("next").isNotNull(), F.concat(uses, again)).otherwise(uses)
    shown = placed.select("conv_id", F.struct(*ORDER).alias("this"), F.inline(uses))
    openings = (
        placed.where("NOT opening AND system_turn IS NOT NULL")
        .select("conv_id", F.col("window").alias("at"), F.col("system_turn").alias("this"))
        .where("at > 0")
        .distinct()
        .select("conv_id", "this", "at", F.lit(-1).alias("new"))
    )
    head = F.concat(F.lit(START), escaped(F.col("this.role")), F.lit("\n"))
    body = escaped(F.col("this.text"))
    written = shown.unionByName(openings).select(
        "conv_id", "at", "new", "this", head.alias("head"), body.alias("body")
    )
    # The system turn comes first, then history, then new turns.
    in_order = Window.partitionBy("conv_id", "at").orderBy("new", "this")
    size = F.length("head") + F.length("body") + len(END)
    start = F.sum(size).over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - size
    learnt = (F.col("new") == 1) & (F.col("this.role") == "assistant")
    parts = written.select(
        "conv_id",
        F.col("at").alias("window"),
        (F.col("new") < 1).cast("int").alias("repeated"),
        F.struct(
            F.row_number().over(in_order).alias("place"),
            F.concat("head", "body", F.lit(END)).alias("text"),
            F.when(
                learnt,
                F.struct((start + F.length("head")).alias("start"), F.length("body").alias("length")),
            ).alias("loss"),
        ).alias("part"),
    )
    return parts.groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list("part")).alias("parts"), F.sum("repeated").alias("n_repeated")
    ).select(
        "conv_id",
        "window",
        F.array_join("parts.text", "").alias("text"),
        F.filter("parts.loss", lambda span: span.isNotNull()).alias("loss"),
        "n_repeated",
    )


def read_back(windows: DataFrame) -> DataFrame:
    """The turns (``role\\ntext\\n`` each, joined) and learnt texts of each conversation.

    Uses nothing but the windows; repeated turns count once.
    """
    turns = F.split("text", START.replace("|", r"\|"))
    new = F.slice(turns, F.col("n_repeated") + 2, F.size(turns))
    turn = F.transform(
        new, lambda t: F.concat(unescaped(F.substring(t, F.lit(1), F.length(t) - len(END))), F.lit("\n"))
    )
    learnt = F.transform(
        "loss", lambda s: unescaped(F.substring(F.col("text"), s["start"] + 1, s["length"]))
    )
    parts = F.struct("window", F.array_join(turn, "").alias("turns"), F.array_join(learnt, "").alias("learnt"))
    return windows.select(
        "conv_id", parts.alias("part"), F.size(new).alias("n"), F.length("text").alias("chars")
    ).groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"),
        F.array_sort(F.collect_list("part")).alias("parts"),
        F.sum("chars").alias("formatted_chars"),
    ).select(
        "conv_id",
        "n_turns",
        F.array_join("parts.turns", "").alias("turns"),
        F.array_join("parts.learnt", "").alias("learnt"),
        "formatted_chars",
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats every conversation and digests what reading the windows back gives."""
    back = read_back(chat_windows(turns))
    return back.select(
        "conv_id",
        F.col("n_turns").cast("long").alias("n_turns"),
        F.sha2("turns", 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )
