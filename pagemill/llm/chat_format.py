"""Format conversations of typed content parts into marked training text, and read it back.

A turn becomes ``<|im_start|>role``, a line break, its content, ``<|im_end|>`` and another
line break.  A visitor flattens the parts of a turn in order: text is escaped, an image, an
audio clip or a document leaves a placeholder, and its reference, place and token count
are recorded.  All steps are built-in DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END, LINE_BREAK = "<|im_start|>", "<|im_end|>", "<|newline|>"
MEDIA = ("image", "audio", "document")

PART_TYPE = "struct<type: string, text: string, ref: string, n_tokens: int>"
_VISITED = "struct<content: string, attachments: array<struct<type: string, ref: string, place: int, n_tokens: int>>>"


def escape(text: Column) -> Column:
    r"""Keep control strings out of a text: ``<|`` becomes ``<\|``, and ``<\|`` one more ``\``."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def text_part(text: Column) -> Column:
    """A plain text as the parts of a turn."""
    return F.array(
        F.struct(
            F.lit("text").alias("type"),
            text.alias("text"),
            F.lit(None).cast("string").alias("ref"),
            F.lit(None).cast("int").alias("n_tokens"),
        )
    )


def _visit(parts: Column) -> Column:
    def visit(seen: Column, part: Column) -> Column:
        placeholder = F.concat(F.lit("<|"), part["type"], F.lit("|>"))
        is_media = F.coalesce(part["type"].isin(*MEDIA), F.lit(False))
        attachment = F.struct(
            part["type"].alias("type"),
            part["ref"].alias("ref"),
            F.length(seen["content"]).alias("place"),
            F.coalesce(part["n_tokens"], F.lit(1)).alias("n_tokens"),
        )
        # A control string may also come about where two texts meet.
        meets = seen["content"].rlike(r"<\\*\z") & F.coalesce(part["text"].startswith("|"), F.lit(False))
        text = F.concat(F.when(meets, "\\").otherwise(""), escape(part["text"]))
        return F.struct(
            F.concat(seen["content"], F.when(is_media, placeholder).otherwise(text)).alias("content"),
            F.when(is_media, F.concat(seen["attachments"], F.array(attachment)))
            .otherwise(seen["attachments"])
            .alias("attachments"),
        ).cast(_VISITED)

    nothing = F.struct(F.lit("").alias("content"), F.array().alias("attachments")).cast(_VISITED)
    return F.aggregate(F.coalesce(parts, F.array().cast(f"array<{PART_TYPE}>")), nothing, visit)


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation from rows of (conv_id, turn, role, parts).

    Columns: conv_id; formatted; loss_spans (start and length, in code points, of the
    content of each ``learned_role`` turn); attachments in order, each with its place in
    ``formatted``; and n_attached_tokens, what the placeholders expand to.

    Turns are ordered by ``turn`` (null first), equal ones by role and content.  Null
    roles and texts count as empty, and a part of another type than image, audio or
    document as text.  Rows with a null conv_id form one conversation.
    """
    role = F.regexp_replace(escape(F.col("role")), "\n", LINE_BREAK)
    visited = turns.select("conv_id", "turn", "role", _visit(F.col("parts")).alias("visited"))
    head = F.concat(F.lit(START), role, F.lit("\n"))
    pieces = visited.select(
        "conv_id",
        "turn",
        F.coalesce(F.col("role") == learned_role, F.lit(False)).alias("learned"),
        F.length(head).alias("head"),
        F.length("visited.content").alias("length"),
        F.concat(head, "visited.content", F.lit(END + "\n")).alias("piece"),
        "visited.attachments",
    )
    in_order = Window.partitionBy("conv_id").orderBy("turn", "piece").rowsBetween(Window.unboundedPreceding, 0)
    begin = F.sum(F.length("piece")).over(in_order) - F.length("piece")
    placed = pieces.select("conv_id", F.struct(begin.alias("begin"), "*").alias("t"))
    # Places are unique within a conversation, so they alone decide the order.
    joined = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("ts"))

    def content(t: Column) -> Column:
        return (t["begin"] + t["head"]).cast("int")

    spans = F.transform(
        F.filter("ts", lambda t: t["learned"]),
        lambda t: F.struct(content(t).alias("start"), t["length"].alias("length")),
    )
    moved = F.transform(
        "ts",
        lambda t: F.transform(t["attachments"], lambda a: a.withField("place", a["place"] + content(t))),
    )
    result = joined.select(
        "conv_id",
        F.array_join(F.transform("ts", lambda t: t["piece"]), "").alias("formatted"),
        spans.alias("loss_spans"),
        F.flatten(moved).alias("attachments"),
    )
    n_tokens = F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["n_tokens"])
    return result.withColumn("n_attached_tokens", n_tokens)


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text)."""
    pieces = F.split(formatted, r"<\|im_end\|>\n")

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        text = F.substring(piece, F.length(role) + 2, F.length(piece))
        plain = F.regexp_replace(F.substring(role, len(START) + 1, F.length(role)), r"<\|newline\|>", "\n")
        return F.struct(unescape(plain).alias("role"), unescape(text).alias("text"))

    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def read_learned(formatted: Column, loss_spans: Column) -> Column:
    """The text under the loss mask, one piece per span."""
    return F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"])))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests of what reads back from formatted conversations."""
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = formatted.select(
        "conv_id",
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(read_learned(F.col("formatted"), F.col("loss_spans")), "").alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
