"""Turn conversations of typed content parts into training text with a loss mask.

Each part of a message is visited by its kind: text is escaped, and an image, a
recording or a document leaves a placeholder, its reference and the number of
tokens it will expand to. Turns are framed by control strings. A control string
inside a text gets a backslash after its first sign (one more if it has some
already), so that it can't be taken for a mark and can be restored.

Only DataFrame functions run here. Cases: null texts and roles are empty; an
unknown kind of part is treated as text; turns with equal number are ordered by
role and text, and repeated rows are turns of their own. Rows with null
``conv_id`` form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, BODY, END = "<s>[INST]", "[/INST]", "</s>"
PLACEHOLDERS = {"image": "<image>", "audio": "<audio>", "document": "<document>"}
NAMES = r"/?(?:s>|INST\]|image>|audio>|document>)"
LEARNED_ROLE = "assistant"
PART_FIELDS = {"kind": "string", "text": "string", "uri": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int"}
PATCH, AUDIO_TOKENS_A_SECOND, TOKENS_A_PAGE = 28, 25, 700


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*{NAMES})", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*{NAMES})", "$1$2")


def text_part(text: Column) -> Column:
    """A message's parts when it is nothing but text."""
    given = {"kind": F.lit("text"), "text": text}
    return F.array(F.struct(*[given.get(n, F.lit(None)).cast(t).alias(n) for n, t in PART_FIELDS.items()]))


def visit(part: Column) -> Column:
    """What stands in the text for a part, its reference, and the tokens it expands to."""
    patches = lambda side: F.ceil(F.coalesce(side, F.lit(0)) / PATCH)
    tokens = (
        F.when(part["kind"] == "image", patches(part["width"]) * patches(part["height"]))
        .when(part["kind"] == "audio", F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * AUDIO_TOKENS_A_SECOND))
        .when(part["kind"] == "document", F.coalesce(part["pages"], F.lit(0)) * TOKENS_A_PAGE)
    )
    shown = escape(F.coalesce(part["text"], F.lit("")))
    for kind, mark in PLACEHOLDERS.items():
        shown = F.when(part["kind"] == kind, mark).otherwise(shown)
    return F.struct(shown.alias("shown"), part["kind"].alias("kind"), part["uri"].alias("uri"), tokens.cast("bigint").alias("tokens"))


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``formatted``, ``loss_spans`` and ``attachments``.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and either ``text`` or
    ``parts`` (an array of structs as in PART_FIELDS). A loss span is the start
    and length, in code points of ``formatted``, of one assistant text.
    """
    parts = F.col("parts") if "parts" in messages.columns else text_part(F.col("text"))
    seen = messages.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.transform(parts, visit).alias("seen"))
    body = F.coalesce(F.array_join("seen.shown", ""), F.lit(""))
    turns = seen.withColumn("head", F.concat(F.lit(TURN), escape(F.col("role")), F.lit(BODY))).withColumn("body", body)

    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    until = F.sum(F.length("head") + F.length("body") + len(END)).over(order.rowsBetween(Window.unboundedPreceding, 0))
    placed = turns.withColumn("at", F.row_number().over(order)).withColumn("until", until)

    piece = F.struct("at", F.concat("head", "body", F.lit(END)).alias("text"))
    start = F.col("until") - len(END) - F.length("body")
    span = F.when(F.col("role") == LEARNED_ROLE, F.struct(start.alias("start"), F.length("body").alias("length")))
    attached = F.struct("at", F.filter("seen", lambda p: p["kind"].isin(*PLACEHOLDERS)).alias("parts"))
    whole = placed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(piece)).alias("pieces"),
        F.sort_array(F.collect_list(span)).alias("loss_spans"),
        F.sort_array(F.collect_list(attached)).alias("attached"),
    )
    reference = lambda p: F.struct(p["kind"].alias("kind"), p["uri"].alias("uri"), p["tokens"].alias("tokens"))
    return whole.select(
        "conv_id",
        F.array_join("pieces.text", "").alias("formatted"),
        "loss_spans",
        F.transform(F.flatten("attached.parts"), reference).alias("attachments"),
    )


def turns_of(formatted: Column) -> Column:
    """(role, text) of every turn, read back from formatted text."""
    framed = F.split(formatted, END)

    def read(turn: Column) -> Column:
        halves = F.split(turn, r"\[/INST\]")
        role = F.substring(halves[0], len(TURN) + 1, 1 << 30)
        return F.struct(unescape(role).alias("role"), unescape(halves[1]).alias("text"))

    return F.transform(F.slice(framed, 1, F.size(framed) - 1), read)


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, control strings restored."""
    part = lambda s: unescape(F.substring(formatted, s["start"].cast("int") + 1, s["length"].cast("int")))
    return F.array_join(F.transform(loss_spans, part), "")


def round_trip_digests(messages: DataFrame) -> DataFrame:
    """Digests of the turns and of the learned text of each conversation, both read back from the output."""
    read = format_conversations(messages).select(
        "conv_id", "formatted", turns_of(F.col("formatted")).alias("turns"), learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        digest(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        digest(F.col("learned")).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
