"""Chat training examples: one for every assistant turn, with all earlier turns as context.

A turn is written as ``<|im_start|>role``, a new line, its text and ``<|im_end|>``.
Control strings inside texts are escaped by a backslash after the ``<`` (one more if
some are there), so only the template writes control strings and texts can be read
back unchanged. Only the last turn's text of an example is trainable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _one_line(role: Column) -> Column:
    """A role as one line: backslashes are doubled and a new line becomes ``\\n``."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _role_of(line: Column) -> Column:
    parts = F.split(unescape(line), r"\\\\", -1)
    return F.array_join(F.transform(parts, lambda part: F.replace(part, F.lit("\\n"), F.lit("\n"))), "\\")


def chat_examples(conversations: DataFrame) -> DataFrame:
    """``conv_id, example, text, loss_start, loss_length`` from rows ``conv_id, turn, role, text``.

    ``loss_start`` counts characters from 0; ``loss_length`` covers the escaped
    text of the reply, not its end mark. Turns are ordered by ``turn`` (NULL last),
    then role and text, and repeated rows stay. NULL roles and texts are empty.
    Turns that no reply follows form a last example without a trainable part, so
    no turn is lost. A NULL ``conv_id`` is a conversation of its own. Other columns
    are not used. One task renders a whole conversation, as its examples contain
    each other.
    """
    turn = F.struct(
        F.col("turn").isNull().alias("late"),
        F.col("turn").cast("bigint").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    rendered = F.transform(
        "turns",
        lambda t: F.struct(
            (t["role"] == "assistant").alias("reply"),
            F.length(escape(t["text"])).alias("length"),
            F.concat(F.lit(START), _one_line(t["role"]), F.lit("\n"), escape(t["text"]), F.lit(f"{END}\n")).alias("text"),
        ),
    )
    last = F.size("rendered") - 1
    return (
        conversations.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select("conv_id", rendered.alias("rendered"))
        .select("conv_id", "rendered", last.alias("last"), F.posexplode("rendered").alias("example", "turn"))
        .where(F.col("turn.reply") | (F.col("example") == F.col("last")))
        .withColumn("text", F.array_join(F.expr("transform(slice(rendered, 1, example + 1), t -> t.text)"), ""))
        .withColumn("loss_length", F.when(F.col("turn.reply"), F.col("turn.length")).otherwise(0))
        .select(
            "conv_id",
            "example",
            "text",
            (F.length("text") - len(END) - 1 - F.col("turn.length")).alias("loss_start"),
            "loss_length",
        )
    )


def read_turns(text: Column) -> Column:
    """The turns of an example's text as an array of ``role, text``."""
    parts = F.filter(F.split(text, r"<\|im_start\|>", -1), lambda part: part != "")
    return F.transform(
        parts,
        lambda part: F.struct(
            _role_of(F.substring_index(part, "\n", 1)).alias("role"),
            unescape(
                part.substr(F.instr(part, "\n") + 1, F.length(part) - F.instr(part, "\n") - len(END) - 1)
            ).alias("text"),
        ),
    )


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What can be read back from the examples of each conversation: its turns and all trainable text.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``.
    The turns come from the last example, which contains all others.
    """
    loss = F.when(F.col("loss_length") > 0, unescape(F.expr("substring(text, loss_start + 1, loss_length)"))).otherwise("")
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learnt = F.array_join(F.transform(F.sort_array("losses"), lambda x: x["loss"]), "")
    return (
        examples.withColumn("loss", loss)
        .groupBy("conv_id")
        .agg(
            F.max(F.struct("example", "text"))["text"].alias("longest"),
            F.collect_list(F.struct("example", "loss")).alias("losses"),
            F.sum(F.length("text")).alias("formatted_chars"),
        )
        .select("conv_id", read_turns(F.col("longest")).alias("turns"), learnt.alias("learnt"), "formatted_chars")
        .select(
            "conv_id",
            F.size("turns").cast("bigint").alias("n_turns"),
            F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
            F.length("learnt").cast("bigint").alias("loss_chars"),
            F.sha2("learnt", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
