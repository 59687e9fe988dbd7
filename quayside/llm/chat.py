"""Training examples from conversations: one per assistant turn.

Every assistant turn becomes an example of its own. All turns before it are its context, and only
the reply's text is trainable. Turns after the last reply form a final example without a reply, so
that no text is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
"""Control strings before a turn's role, before its text and after it."""


def escape(text: Column) -> Column:
    """Make control strings impossible in ``text``: one more backslash between ``<`` and ``|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def conversation_turns(rows: DataFrame) -> DataFrame:
    """One row per conversation with its ``turns`` in order, as structs of ``role`` and ``text``.

    Null roles and texts count as empty. Rows with the same turn number are ordered by role and
    text; repeated rows stay. A conversation must fit in a task's memory, as its last example does.
    """
    turn = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))


def format_examples(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``example`` (from 1), ``formatted``, ``loss_start``, ``loss_end`` and ``is_last``.

    ``formatted`` is the marked text of the context and the reply. Training counts the characters
    from ``loss_start`` up to ``loss_end`` only; both are equal if the example has no reply.
    """
    marked = F.transform(
        "turns", lambda t: F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT), escape(t["text"]), F.lit(END))
    )
    replies = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda at: F.element_at("turns", at)["role"] == "assistant")
    open_end = F.element_at("turns", -1)["role"] != "assistant"
    targets = F.concat(replies, F.when(open_end, F.array(F.size("turns") + 1)).otherwise(F.array().cast("array<int>")))
    examples = conversations.select("conv_id", "turns", marked.alias("marked"), targets.alias("targets")).select(
        "conv_id", "turns", "marked", F.size("targets").alias("examples"), F.posexplode("targets").alias("at", "target")
    )
    reply = F.get("turns", F.col("target") - 1)
    loss_end = F.length("formatted") - F.when(reply.isNull(), 0).otherwise(len(END))
    return (
        examples.withColumn("formatted", F.array_join(F.slice("marked", 1, F.col("target")), ""))
        .withColumn("loss_end", loss_end)
        .select(
            "conv_id",
            (F.col("at") + 1).alias("example"),
            "formatted",
            (F.col("loss_end") - F.coalesce(F.length(escape(reply["text"])), F.lit(0))).alias("loss_start"),
            "loss_end",
            (F.col("at") + 1 == F.col("examples")).alias("is_last"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, unescaped, as structs of ``role`` and ``text``."""
    parts = F.split(formatted, r"<\|end\|>")
    return F.transform(
        F.slice(parts, 1, F.size(parts) - 1),
        lambda part: F.struct(
            unescape(F.substring_index(F.substr(part, F.lit(len(TURN) + 1)), TEXT, 1)).alias("role"),
            unescape(F.substring_index(part, TEXT, -1)).alias("text"),
        ),
    )


def example_report(rows: DataFrame) -> DataFrame:
    """Format all conversations, read the examples back and digest what they hold.

    Per conversation: its turns as the last example has them, and the trainable texts of all
    examples in order.
    """
    examples = format_examples(conversation_turns(rows))
    trained = unescape(F.substr("formatted", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    turns = F.col("turns")
    said = F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.array_join(F.transform(F.sort_array("losses"), lambda one: one["text"]), "")
    return (
        examples.select(
            "conv_id",
            F.length("formatted").alias("chars"),
            F.struct("example", trained.alias("text")).alias("loss"),
            F.when(F.col("is_last"), read_turns(F.col("formatted"))).alias("turns"),
        )
        .groupBy("conv_id")
        .agg(F.max("turns").alias("turns"), F.collect_list("loss").alias("losses"), F.sum("chars").alias("formatted_chars"))
        .select("conv_id", "turns", loss.alias("loss"), "formatted_chars")
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
