"""Conversations with typed content parts as training text with a loss mask.

A turn's content is a list of parts: text, image, audio or document.  Each
part becomes a string in order.  Texts stay texts; every other part becomes a
placeholder, and its reference and the number of tokens that it expands to
are recorded.  A turn reads::

    <|turn|>role<|says|>content<|end|>

Every control string begins with ``<|``.  Inside roles and texts, ``<&``
becomes ``<&&`` and then ``<|`` becomes ``<&|``, which leaves no control
string and can be undone.  The result is a list of segments, each with
whether it counts for the loss; their texts joined are the training text.

All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tokens that a part without a stated count expands to, by kind.
PART_TOKENS = {"image": 256, "audio": 128, "document": 512}
LEARNED_ROLE = "assistant"

PARTS_TYPE = "array<struct<kind:string,text:string,reference:string,tokens:int>>"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<&"), F.lit("<&&")), F.lit("<|"), F.lit("<&|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<&|"), F.lit("<|")), F.lit("<&&"), F.lit("<&"))


def text_part(text: Column) -> Column:
    """The parts of a turn that holds one text; null counts as empty."""
    return F.array(F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"),
                            F.lit(None).cast("string").alias("reference"),
                            F.lit(None).cast("int").alias("tokens"))).cast(PARTS_TYPE)


def _visit_part(part: Column, place: Column) -> Column:
    """One part as a string; a text after another part is marked, so the two don't run together."""
    text = escape(F.coalesce(part["text"], F.lit("")))
    return (F.when((F.coalesce(part["kind"], F.lit("text")) == "text") & (place == 0), text)
            .when(F.coalesce(part["kind"], F.lit("text")) == "text", F.concat(F.lit("<|text|>"), text))
            .otherwise(F.concat(F.lit("<|"), escape(part["kind"]), F.lit("|>"))))


def _expanded(part: Column) -> Column:
    default = F.lit(0)
    for kind, tokens in PART_TOKENS.items():
        default = F.when(part["kind"] == kind, tokens).otherwise(default)
    return F.coalesce(part["tokens"], default)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation from ``conv_id, turn, role, parts`` rows.

    Returns ``conv_id``, ``segments`` (``text, learned``) and ``attachments``
    (``turn, kind, reference, tokens``) in order.  Turns are in the order of
    ``turn``, null first; turns with the same number are ordered by role and
    content, and repeated rows stay.  A null role or text counts as empty.
    Rows without a ``conv_id`` form one conversation.  Other columns are ignored.
    """
    parts = F.coalesce(F.col("parts"), F.array().cast(PARTS_TYPE))
    role = F.coalesce("role", F.lit(""))
    content = F.array_join(F.transform(parts, _visit_part), "")
    attached = F.transform(F.filter(parts, lambda p: p["kind"] != "text"), lambda p: F.struct(
        F.col("turn").alias("turn"), p["kind"].alias("kind"), p["reference"].alias("reference"),
        _expanded(p).alias("tokens")))
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "content", "attached")))
    gathered = (turns.select("conv_id", "turn", role.alias("role"), content.alias("content"), attached.alias("attached"))
                .groupBy("conv_id").agg(ordered.alias("turns")))

    def segment(text: Column, learned: Column) -> Column:
        return F.struct(text.alias("text"), learned.alias("learned"))

    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit("<|turn|>"), escape(t["role"]), F.lit("<|says|>")), F.lit(False)),
        segment(t["content"], t["role"] == LEARNED_ROLE),
        segment(F.lit("<|end|>"), F.lit(False)))))
    return gathered.select("conv_id", segments.alias("segments"),
                           F.flatten(F.transform("turns", lambda t: t["attached"])).alias("attachments"))


def training_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column) -> Column:
    """Role and text of every turn, read back from a training text without attachments."""
    turns = F.split(formatted, r"<\|end\|>")
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda t: F.struct(
        unescape(F.replace(F.split_part(t, F.lit("<|says|>"), F.lit(1)), F.lit("<|turn|>"), F.lit(""))).alias("role"),
        unescape(F.split_part(t, F.lit("<|says|>"), F.lit(2))).alias("text")))


def learned_text(segments: Column) -> Column:
    """All text that counts for the loss, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learned"]), lambda s: unescape(s["text"])), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format plain ``conv_id, turn, role, text`` rows and describe what can be read back from the result.

    Returns ``conv_id, n_turns, turns_sha256`` (role, line break, text, line
    break for each turn), ``loss_chars, loss_sha256`` (text that counts for the
    loss) and ``formatted_chars``.
    """
    formatted = format_conversations(conversations.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    read = formatted.select("conv_id", training_text(F.col("segments")).alias("formatted"),
                            learned_text(F.col("segments")).alias("learned"))
    turns = read_turns(F.col("formatted"))
    said = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
