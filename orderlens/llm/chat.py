"""Conversations as single training texts with control marks, attachments and a loss mask.

A turn's content is a list of typed parts. A visitor over the parts flattens them: text is escaped and
kept, an image, audio or document part becomes a placeholder mark, and its reference and the number of
tokens it expands to are recorded in the order of the placeholders.

    <|turn|>ROLE
    CONTENT<|end|>

Whatever a text says, it cannot pose as a control mark: the first character of every control string
in it, of this template or of common others, is written as ``%`` and its hexadecimal code, and so is
``%`` itself, so every text can be read back unchanged.

Only Spark's own functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>"
MEDIA = ("image", "audio", "document")
PART = "struct<kind:string,text:string,ref:string,tokens:bigint>"


def escaped(text: Column) -> Column:
    plain = F.replace(F.coalesce(text, F.lit("")), F.lit("%"), F.lit("%25"))
    plain = F.regexp_replace(plain, r"<(?=\||/?s>)", "%3C")
    return F.regexp_replace(plain, r"\[(?=/?INST\])", "%5B")


def unescaped(text: Column) -> Column:
    for code, sign in (("%3C", "<"), ("%5B", "["), ("%0A", "\n"), ("%25", "%")):
        text = F.replace(text, F.lit(code), F.lit(sign))
    return text


def text_part(text: Column) -> Column:
    """One text as a turn's list of parts."""
    empty = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), empty.alias("ref"), empty.alias("tokens"))).cast(f"array<{PART}>")


def _is_media(part: Column) -> Column:
    return F.coalesce(part["kind"].isin(*MEDIA), F.lit(False))


def _joined_texts(parts: Column) -> Column:
    """``parts`` with neighbouring texts as one, so that no control string hides in the seam between two."""

    def add(done: Column, part: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        whole = F.concat(F.coalesce(last["text"], F.lit("")), F.coalesce(part["text"], F.lit("")))
        joined = F.concat(F.slice(done, F.lit(1), F.size(done) - 1), text_part(whole))
        return F.when((F.size(done) == 0) | _is_media(last) | _is_media(part), F.concat(done, F.array(part))).otherwise(joined)

    return F.when(F.size(parts) > 1, F.aggregate(parts, F.array().cast(f"array<{PART}>"), add)).otherwise(parts)


def _visit(part: Column) -> Column:
    return F.when(_is_media(part), F.concat(F.lit("<|"), part["kind"], F.lit("|>"))).otherwise(escaped(part["text"]))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: ``formatted``, ``turns`` and ``attachments``.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of ``PART``); more columns
    are ignored. Turns are ordered by number; of those with equal numbers the
    assistant's come last, others by role, then content. Null
    roles, parts and texts count as empty, a part of an unknown kind as text, and rows with a null
    ``conv_id`` form one conversation.

    ``turns`` holds per turn where it lies in ``formatted`` (``start``, ``length``, in characters) and its
    part under the loss mask (``loss_start``, ``loss_length``): an assistant's content, else nothing.
    ``attachments`` lists ``kind``, ``ref`` and ``tokens`` in the order of the placeholders.
    """
    role = F.replace(escaped(F.col("role")), F.lit("\n"), F.lit("%0A"))
    parts = F.coalesce("parts", F.array().cast(f"array<{PART}>"))
    pieces = turns.select(
        "conv_id",
        "turn",
        (F.coalesce("role", F.lit("")) == "assistant").alias("learnt"),
        F.concat(F.lit(TURN), role, F.lit("\n")).alias("head"),
        F.array_join(F.transform(_joined_texts(parts), _visit), "").alias("body"),
        F.transform(F.filter(parts, _is_media), lambda p: F.struct(p["kind"], p["ref"], p["tokens"])).alias("media"),
    ).withColumn("length", F.length("head") + F.length("body") + len(END) + 1)
    order = Window.partitionBy("conv_id").orderBy("turn", "learnt", "head", "body", "media")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    placed = pieces.select(
        "*",
        F.row_number().over(order).alias("at"),
        F.coalesce(F.sum("length").over(before), F.lit(0)).alias("start"),
    )
    turn = F.struct(
        "at",
        F.concat("head", "body", F.lit(f"{END}\n")).alias("piece"),
        F.struct(
            "start",
            "length",
            (F.col("start") + F.length("head")).alias("loss_start"),
            F.when(F.col("learnt"), F.length("body")).otherwise(0).alias("loss_length"),
        ).alias("place"),
        "media",
    )
    gathered = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("all"))
    return gathered.select(
        "conv_id",
        F.array_join(F.col("all.piece"), "").alias("formatted"),
        F.col("all.place").alias("turns"),
        F.flatten(F.col("all.media")).alias("attachments"),
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """``conv_id``, ``formatted`` and ``said``: per turn its ``role``, ``text`` and ``learnt`` text.

    Everything in ``said`` is taken from ``formatted`` and unescaped; ``learnt`` is what the loss mask
    covers. Placeholders stay as they are.
    """
    pieces = F.split("formatted", r"(?<=<\|end\|>\n)", -1)

    def turn(place: Column, at: Column) -> Column:
        piece = F.get(F.col("pieces"), at)
        line = F.substring_index(piece, "\n", 1)
        text = F.substring(piece, F.length(line) + 2, F.length(piece) - F.length(line) - 1 - len(END) - 1)
        learnt = F.substring(piece, (place["loss_start"] - place["start"] + 1).cast("int"), place["loss_length"].cast("int"))
        return F.struct(
            unescaped(F.substring(line, len(TURN) + 1, F.length(line))).alias("role"), unescaped(text).alias("text"), unescaped(learnt).alias("learnt")
        )

    return formatted.select("conv_id", "formatted", "turns", pieces.alias("pieces")).select("conv_id", "formatted", F.transform("turns", turn).alias("said"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations of plain texts (``conv_id``, ``turn``, ``role``, ``text``) and digests what
    is read back: all turns, and the text that a model learns from."""
    said = read_back(formatted_conversations(turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts"))))
    whole = F.array_join(F.transform("said", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join(F.col("said.learnt"), "")
    return said.select(
        "conv_id",
        F.size("said").cast("long").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"),
        F.sha2(learnt, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
