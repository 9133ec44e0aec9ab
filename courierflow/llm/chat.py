"""Format conversations as training text with a loss mask.

A message is a list of typed content parts.  Text parts are escaped, so that a
message can't forge the template's own marks; image, audio and document parts
become numbered placeholders, and each attachment is listed with the tokens that
it will expand to.  Everything is plain column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: One message: ``<turn role>`` text ``</turn>``.  Inside texts ``<`` is written ``\l`` and ``\`` is written ``\s``.
OPEN, CLOSE = "<turn ", "</turn>\n"
#: Content part; sizes are pixels (image), seconds (audio) or pages (document).
PART = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
IMAGE_PATCH_PIXELS = 28
AUDIO_TOKENS_PER_SECOND = 25
DOCUMENT_TOKENS_PER_PAGE = 800


def escape(text: Column) -> Column:
    """The text without ``<``, reversibly."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\s")), F.lit("<"), F.lit("\\l"))


def unescape(text: Column) -> Column:
    """Undo ``escape``: a backslash is always followed by ``l`` or ``s`` there."""
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\s"), F.lit("\\"))


def text_part(text: Column) -> Column:
    """A message's parts when it is nothing but text."""
    unset = (F.lit(None).alias(name) for name in ("ref", "width", "height", "seconds", "pages"))
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), *unset)).cast(f"array<{PART}>")


def expanded_tokens(part: Column) -> Column:
    """Tokens that an attachment takes in a model's input; an unknown size counts as one unit."""
    def side(name: str) -> Column:
        return F.ceil(F.coalesce(part[name], F.lit(1)) / IMAGE_PATCH_PIXELS)
    return (F.when(part["type"] == "image", side("width") * side("height"))
            .when(part["type"] == "audio", F.ceil(F.coalesce(part["seconds"], F.lit(1)) * AUDIO_TOKENS_PER_SECOND))
            .otherwise(F.coalesce(part["pages"], F.lit(1)) * DOCUMENT_TOKENS_PER_PAGE).cast("bigint"))


def flatten_parts(parts: Column) -> tuple[Column, Column]:
    """A message's ``(content, attachments)`` from its list of ``PART`` values.

    Attachments are numbered from 1 in the order of the parts and stand in the
    content as ``<image 1>``, ``<audio 2>`` or ``<document 3>``.  A null text is
    empty, null parts are passed over, and a part of unknown type is a document.
    """
    parts = F.filter(F.coalesce(parts, F.array().cast(f"array<{PART}>")), lambda p: p.isNotNull())
    attached = F.filter(parts, lambda p: ~p["type"].eqNullSafe("text"))

    def kind(part: Column) -> Column:
        return F.when(part["type"].isin("image", "audio"), part["type"]).otherwise("document")

    def visit(done: Column, part: Column) -> Column:
        is_text = part["type"].eqNullSafe("text")
        number = done["seen"] + F.when(is_text, 0).otherwise(1)
        written = F.when(is_text, escape(F.coalesce(part["text"], F.lit("")))).otherwise(
            F.concat(F.lit("<"), kind(part), F.lit(" "), number.cast("string"), F.lit(">")))
        return F.struct(F.concat(done["content"], written).alias("content"), number.alias("seen"))

    start = F.struct(F.lit("").alias("content"), F.lit(0).alias("seen"))
    content = F.aggregate(parts, start, visit, lambda done: done["content"])
    attachments = F.transform(attached, lambda p, i: F.struct(
        (i + 1).alias("number"), kind(p).alias("type"), p["ref"].alias("ref"), expanded_tokens(p).alias("tokens")))
    return content, attachments


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row per conversation from ``messages(conv_id, turn, role, parts)`` or ``(..., text)``.

    Returns ``conv_id``, ``formatted``, ``loss`` (start and length, in code points
    from 0, of each assistant message's content in ``formatted``) and
    ``attachments`` with their message's place.  Messages are ordered by turn,
    null turns first; equal turns by role and content, so repeated rows stay.  A
    null text is empty and a null role is an empty name.  All messages without a
    ``conv_id`` are one conversation.
    """
    content, attachments = flatten_parts(F.col("parts") if "parts" in messages.columns else text_part(F.col("text")))
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit(">"), F.lit("\\g"))
    head = F.concat(F.lit(OPEN), role, F.lit(">"))
    message = messages.select("conv_id", "turn", role.alias("role"), head.alias("head"), content.alias("content"),
                              attachments.alias("attachments"))
    # Where each message ends in the output; as no message is empty, this also orders them.
    so_far = Window.partitionBy("conv_id").orderBy("turn", "role", "content").rowsBetween(Window.unboundedPreceding, 0)
    size = F.length("head") + F.length("content") + len(CLOSE)
    message = message.withColumn("until", F.sum(size).over(so_far))
    turns = (message.groupBy("conv_id")
             .agg(F.array_sort(F.collect_list(F.struct("until", "role", "head", "content", "attachments"))).alias("messages")))

    def span(m: Column) -> Column:
        length = F.length(m["content"]).cast("bigint")
        return F.struct((m["until"] - len(CLOSE) - length).alias("start"), length.alias("length"))

    return turns.select(
        "conv_id",
        F.array_join(F.transform("messages", lambda m: F.concat(m["head"], m["content"], F.lit(CLOSE))), "").alias("formatted"),
        F.transform(F.filter("messages", lambda m: m["role"] == "assistant"), span).alias("loss"),
        F.flatten(F.transform("messages", lambda m, i: F.transform(m["attachments"], lambda a: F.struct(
            i.alias("message"), a["number"].alias("number"), a["type"].alias("type"), a["ref"].alias("ref"),
            a["tokens"].alias("tokens"))))).alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """The messages of a formatted text, as an array of ``(role, text)``; placeholders stay in the text."""
    def read(turn: Column) -> Column:
        role = F.substring_index(turn, ">", 1)
        size = F.length(turn) - F.length(role) - 1 - len(CLOSE)
        return F.struct(unescape(F.replace(role, F.lit("\\g"), F.lit(">"))).alias("role"),
                        unescape(F.substring(turn, F.length(role) + 2, size)).alias("text"))

    turns = F.split(formatted, OPEN, -1)
    return F.transform(F.slice(turns, F.lit(2), F.size(turns)), read)


def read_loss_text(formatted: Column, loss: Column) -> Column:
    """The text under the loss mask, unescaped, without anything between its parts."""
    return F.array_join(F.transform(loss, lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
