"""Chat formatting with typed content parts.

A turn is a list of parts: text, or an image, audio clip or document attached to it. Each
type has its own visitor, which gives the part's place in the text (escaped text, or a
placeholder) and the tokens that a model spends on it. A conversation becomes one string;
attachments are listed in the order of their placeholders, and the loss mask marks the text
of assistant turns.

Control strings inside texts are escaped with a backslash, so no text can end its own turn
or open another, and ``unescape`` gives the original back. Spark SQL functions only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = "array<struct<type: string, text: string, ref: string, size: double>>"
START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"
# Control strings of this template and of other common ones begin like this: the character
# in front gets a backslash behind it. So does one at the end of a text, where the next part
# could complete the string.
CONTROL = r"<(?=\||/?s>|/?s?\z)|\[(?=/?INST\]|/?(?:I|IN|INS|INST)?\z)"
LOSS_ROLE = "assistant"


def escape(text: Column) -> Column:
    """``text`` without any control string; null is empty."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, CONTROL, r"$0\\")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.?)", "$1")


def _attached(name: str, tokens_per_unit: float) -> Callable[[Column], tuple[Column, Column]]:
    """Visitor of an attachment whose ``size`` counts units of so many tokens each."""

    def visit(part: Column) -> tuple[Column, Column]:
        size = F.coalesce(part["size"], F.lit(1.0))
        return F.lit(f"<|{name}|>"), F.ceil(size * tokens_per_unit).cast("long")

    return visit


# What each type of part adds to the text, and its expanded tokens. Sizes are image tiles,
# seconds of audio and document pages.
VISITORS: dict[str, Callable[[Column], tuple[Column, Column]]] = {
    "image": _attached("image", 256),
    "audio": _attached("audio", 25),
    "document": _attached("document", 512),
}


def _visit(part: Column) -> Column:
    """Text, placeholder and token count of one part; a part of any other type is text."""
    shown, tokens = escape(part["text"]), F.lit(0).cast("long")
    for name, visitor in VISITORS.items():
        own_text, own_tokens = visitor(part)
        shown = F.when(part["type"] == name, own_text).otherwise(shown)
        tokens = F.when(part["type"] == name, own_tokens).otherwise(tokens)
    return F.struct(shown.alias("shown"), part["type"].alias("type"), part["ref"].alias("ref"), tokens.alias("tokens"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (``conv_id``, ``turn``, ``role``, ``parts``).

    Returns ``(conv_id, n_turns, formatted, mask, attachments)``. ``mask`` has for each turn
    where it begins in ``formatted`` and which code points count for the loss (an empty range
    if none). ``attachments`` lists ``(turn, type, ref, tokens)``. Turns go by ``turn``, nulls
    first; turns with the same number, repeated rows included, by role and text. Null parts
    are an empty text and a null role is an empty one. Other columns are ignored.
    """
    visited = F.transform(F.coalesce("parts", F.array().cast(PARTS)), _visit)
    role = F.coalesce("role", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), visited.alias("visited"))
    rows = rows.withColumn("shown", F.array_join(F.transform("visited", lambda v: v["shown"]), ""))
    rows = rows.withColumn("head", F.concat(F.lit(START), escape(F.col("role")), F.lit(TEXT)))
    rows = rows.withColumn("piece", F.concat("head", "shown", F.lit(END)))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "shown")
    rows = rows.select(
        "*",
        F.row_number().over(order).alias("place"),
        (F.sum(F.length("piece")).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.length("piece")).alias("begin"),
    )
    first = F.col("begin") + F.length("head")
    last = first + F.when(F.col("role") == LOSS_ROLE, F.length("shown")).otherwise(0)
    attached = F.filter("visited", lambda v: v["type"].isin(list(VISITORS)))
    listed = F.transform(attached, lambda v: F.struct(F.col("turn"), v["type"].alias("type"), v["ref"].alias("ref"), v["tokens"].alias("tokens")))
    mask = F.struct("begin", first.alias("start"), last.alias("stop"))
    whole = rows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "piece", mask.alias("mask"), listed.alias("attached")))).alias("t")
    )
    return whole.select(
        "conv_id",
        F.size("t").cast("long").alias("n_turns"),
        F.array_join(F.transform("t", lambda t: t["piece"]), "").alias("formatted"),
        F.transform("t", lambda t: t["mask"]).alias("mask"),
        F.flatten(F.transform("t", lambda t: t["attached"])).alias("attachments"),
    )


def read_turns(formatted: DataFrame) -> DataFrame:
    """Take formatted conversations apart again: ``(conv_id, place, role, text, loss_text)``.

    ``text`` holds placeholders for attachments; ``loss_text`` is what the mask marks.
    """
    pieces = F.slice(F.split("formatted", r"<\|start\|>"), 2, F.col("n_turns").cast("int"))
    rows = formatted.select("conv_id", F.posexplode(F.arrays_zip(pieces.alias("piece"), F.col("mask").alias("mask"))))
    piece, mask = F.col("col.piece"), F.col("col.mask")
    marked = F.substring(piece, (mask["start"] - mask["begin"] - len(START) + 1).cast("int"), (mask["stop"] - mask["start"]).cast("int"))
    return rows.select(
        "conv_id",
        F.col("pos").alias("place"),
        unescape(F.substring_index(piece, TEXT, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(piece, TEXT, -1), END, 1)).alias("text"),
        unescape(marked).alias("loss_text"),
    )
