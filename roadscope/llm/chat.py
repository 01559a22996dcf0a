"""Conversations as training text whose turns can always be read back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "### ", "</turn>"
TRAINED_ROLE = "assistant"

# A turn is "### role\n" + text + "\n</turn>\n".  The marks of the template stand at the start of a line;
# inside texts they follow a backslash.
_MARKS = f"({OPEN}|{CLOSE})"


def escaped(text: Column) -> Column:
    """One more backslash before each mark in the text."""
    return F.regexp_replace(text, rf"(\\*){_MARKS}", r"\\$1$2")


def unescaped(text: Column) -> Column:
    """One backslash less before each mark in the text."""
    return F.regexp_replace(text, rf"\\(\\*){_MARKS}", "$1$2")


def rendered(role: Column, text: Column) -> Column:
    """One turn of the template; the role is percent-encoded and so has no line break."""
    return F.concat(F.lit(OPEN), F.url_encode(role), F.lit("\n"), text, F.lit(f"\n{CLOSE}\n"))


def parsed(formatted: Column) -> Column:
    """The turns (role, text) of formatted text, by its grammar alone."""

    def turn(part: Column) -> Column:
        head = F.substring_index(part, "\n", 1)
        role = F.url_decode(F.substring(head, len(OPEN) + 1, 2**31 - 1))
        text = F.substr(part, F.char_length(head) + 2)
        return F.struct(role.alias("role"), unescaped(text).alias("text"))

    parts = F.split(formatted, f"\n{CLOSE}\n")
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def format_turns(turns: DataFrame) -> DataFrame:
    """Render each row (role, text) and escape it only if it would not be read back as it is.

    Adds ``piece``, the rendered turn.  The plain rendering is parsed again;
    where the result differs from the row, or the text could be taken for a
    mark of the template, the escaped rendering takes its place.  That one is
    parsed as well, and a row that still differed would stop the job.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    source = F.array(F.struct(role.alias("role"), text.alias("text")))
    plain, safe = rendered(role, text), rendered(role, escaped(text))
    conflict = text.contains(OPEN) | text.contains(CLOSE) | (parsed(plain) != source)
    checked = F.when(parsed(safe) == source, safe).otherwise(F.raise_error(F.lit("a turn can't be read back")))
    return turns.withColumn("piece", F.when(conflict, checked).otherwise(plain))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One training text per conversation, with the stretches a model is trained on.

    Takes rows (conv_id, turn, role, text); null roles and texts count as
    empty, rows without a conversation id form one conversation.  Turns follow
    each other by number, then role and text, repeated rows included.  Returns
    conv_id, formatted, and loss_spans: the first character (from 1) and the
    length of each assistant text in ``formatted``.
    """
    pieces = format_turns(conversations.select("conv_id", "turn", "role", "text"))
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    head = F.instr("piece", "\n")
    placed = pieces.withColumn("start", F.coalesce(F.sum(F.char_length("piece")).over(before), F.lit(0))).withColumn(
        "loss",
        F.when(
            F.col("role") == TRAINED_ROLE,
            F.struct(
                (F.col("start") + head + 1).cast("int").alias("start"),
                (F.char_length("piece") - head - len(f"\n{CLOSE}\n")).cast("int").alias("length"),
            ),
        ),
    )
    turns = F.sort_array(F.collect_list(F.struct("start", "piece", "loss")))
    return (
        placed.groupBy("conv_id")
        .agg(turns.alias("turns"))
        .select(
            "conv_id",
            F.array_join("turns.piece", "").alias("formatted"),
            F.filter("turns.loss", lambda span: span.isNotNull()).alias("loss_spans"),
        )
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What the formatted conversations say when they are read back: turns, trained text and length."""
    turns = parsed(F.col("formatted"))
    line = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = F.transform("loss_spans", lambda s: unescaped(F.substr(F.col("formatted"), s["start"], s["length"])))
    read = format_conversations(conversations).withColumn("turns", turns).withColumn("trained", F.array_join(trained, ""))
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(line, ""), 256).alias("turns_sha256"),
        F.char_length("trained").cast("bigint").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"),
    )
