"""Formatting multimodal conversations as training text, using only column expressions.

Each turn is wrapped in its role markers, with its parts joined by newlines. Text is written inline, and each image,
audio clip or document becomes a placeholder, which the model's encoders later expand into many tokens.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART_SCHEMA = "struct<type string, text string, uri string, width int, height int, seconds double, pages int>"

ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
PLACEHOLDERS = {"image": "<image>", "audio": "<audio>", "document": "<document>"}

# Any other role uses generic markers that include the role name: [ROLE]tool[MSG]...[/MSG]
_ROLE = "[ROLE]"
_MESSAGE = "[MSG]"
_MESSAGE_END = "[/MSG]"

_OPENERS, _CLOSERS = zip(*ROLE_MARKERS.values(), (_MESSAGE, _MESSAGE_END))
CONTROL_STRINGS = (*_OPENERS, *_CLOSERS, _ROLE, *PLACEHOLDERS.values())

# Matches the first character of a control string, allowing any number of backslashes before the remainder.
_CONTROL_START = "(?=[<\\[])({})".format(
    "|".join(
        rf"{re.escape(control[0])}(?=\\*+{re.escape(control[1:])})"
        for control in CONTROL_STRINGS
    )
)


def escape(text: Column) -> Column:
    r"""Escape each control string with a backslash: ``</s>`` becomes ``<\/s>``, which in turn becomes ``<\\/s>``."""
    return F.regexp_replace(text, _CONTROL_START, r"$1\\")


def unescape(text: Column) -> Column:
    """Unescape control strings. This is the exact inverse of ``escape``."""
    return F.regexp_replace(text, _CONTROL_START + r"\\", "$1")


def text_parts(text: Column) -> Column:
    """Build the ``parts`` array for a plain-text turn."""
    return F.array(F.struct(F.lit("text"), text, *[F.lit(None)] * 5).cast(PART_SCHEMA))


@dataclass(frozen=True)
class PartVisitor:
    """Flattens a part into its ``text`` and, for an attachment, its ``kind``, ``uri`` and expanded ``tokens``.

    A missing or invalid size defaults to the minimum: one patch, one audio token or one page.
    Override a method for a model that expands that part type differently.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type. An unknown type is treated as a document if it has a ``uri``, else as text."""
        return (
            F.when(part["type"] == "text", self.visit_text(part))
            .when(part["type"] == "image", self.visit_image(part))
            .when(part["type"] == "audio", self.visit_audio(part))
            .when(
                (part["type"] == "document") | part["uri"].isNotNull(),
                self.visit_document(part),
            )
            .otherwise(self.visit_text(part))
        )

    def visit_text(self, part: Column) -> Column:
        """Flatten a text part, escaping its control strings."""
        return _make_flat_part(
            escape(F.coalesce(part["text"], F.lit(""))), None, F.lit(None), F.lit(0)
        )

    def visit_image(self, part: Column) -> Column:
        """Flatten an image part, counting one token per patch."""
        patches_x, patches_y = (
            F.greatest(F.ceil(part[dim] / self.patch_pixels), F.lit(1))
            for dim in ("width", "height")
        )
        return make_attachment("image", part, patches_x * patches_y)

    def visit_audio(self, part: Column) -> Column:
        """Flatten an audio part, counting a fixed number of tokens per second."""
        seconds = F.when(part["seconds"] < float("inf"), part["seconds"])
        return make_attachment(
            "audio",
            part,
            F.greatest(F.ceil(seconds * self.tokens_per_second), F.lit(1)),
        )

    def visit_document(self, part: Column) -> Column:
        """Flatten a document part, counting a fixed number of tokens per page."""
        return make_attachment(
            "document",
            part,
            F.greatest(part["pages"].cast("long"), F.lit(1)) * self.tokens_per_page,
        )


def make_attachment(kind: str, part: Column, num_tokens: Column) -> Column:
    """Build the flattened part that a visitor returns for an attachment, with a placeholder as its text."""
    return _make_flat_part(F.lit(PLACEHOLDERS[kind]), kind, part["uri"], num_tokens)


def _make_flat_part(
    text: Column, kind: str | None, uri: Column, num_tokens: Column
) -> Column:
    return F.struct(text, F.lit(kind), uri, num_tokens).cast(
        "struct<text string, kind string, uri string, tokens long>"
    )


def format_conversations(
    turns: DataFrame, visitor: PartVisitor = PartVisitor(), segment_turns: int = 256
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn`` (zero-based), ``role`` and ``parts`` (an array of ``PART_SCHEMA``).

    Returns one row per conversation, or several if it exceeds ``segment_turns``, to limit memory use per task.
    The columns are ``conv_id``, ``segment``, ``text``, the ``loss_spans`` ``(start, length)`` of the assistant
    turns, the ``attachments`` ``(kind, uri, tokens, start)`` in placeholder order, and their total
    ``attachment_tokens``. Offsets are zero-based and measured in code points.

    Null roles, texts and parts are treated as empty, and rows with a null ``conv_id`` form one conversation. Null
    turns sort first. Rows with a duplicate ``turn`` are all kept, ordered by role and text. Other columns are ignored.
    """
    flat_turns = turns.select(
        "conv_id",
        F.expr(f"coalesce(turn div {segment_turns}, 0)").alias("segment"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.transform(
            F.coalesce("parts", F.array()), lambda part: visitor.visit(part)
        ).alias("parts"),
    )
    prefix, suffix = _get_role_markers(F.col("role"))
    body = F.array_join("parts.text", "\n")
    segment_window = Window.partitionBy("conv_id", "segment").orderBy(
        "turn", "role", "parts"
    )
    turn_length = F.aggregate(
        "parts.text", F.lit(-1).cast("long"), lambda acc, text: acc + F.length(text) + 1
    )
    turn_length = (
        F.length(prefix) + F.greatest(turn_length, F.lit(0)) + F.length(suffix)
    )
    turn_offset = F.zeroifnull(
        F.sum(turn_length).over(
            segment_window.rowsBetween(Window.unboundedPreceding, -1)
        )
    )
    span = F.struct("start", F.length(body).cast("long").alias("length"))
    formatted_turn = F.struct(
        "start",
        F.concat(prefix, body, suffix).alias("text"),
        F.when(F.col("role") == "assistant", span).alias("loss"),
        _collect_attachments(F.col("parts"), F.col("start")).alias("attachments"),
    )
    return (
        flat_turns.withColumn("start", turn_offset + F.length(prefix))
        .groupBy("conv_id", "segment")
        .agg(F.sort_array(F.collect_list(formatted_turn)).alias("turns"))
        .select(
            "conv_id",
            "segment",
            F.array_join("turns.text", "").alias("text"),
            F.array_compact("turns.loss").alias("loss_spans"),
            F.flatten("turns.attachments").alias("attachments"),
        )
        .withColumn(
            "attachment_tokens",
            F.expr("aggregate(attachments.tokens, 0L, (total, more) -> total + more)"),
        )
    )


def _get_role_markers(role: Column) -> tuple[Column, Column]:
    prefix = F.concat(F.lit(_ROLE), escape(role), F.lit(_MESSAGE))
    suffix = F.lit(_MESSAGE_END)
    for name, (start_marker, end_marker) in ROLE_MARKERS.items():
        prefix = F.when(role == name, start_marker).otherwise(prefix)
        suffix = F.when(role == name, end_marker).otherwise(suffix)
    return prefix, suffix


def _collect_attachments(parts: Column, start: Column) -> Column:
    def merge_part(acc: Column, part: Column) -> Column:
        entry = F.struct(
            *(part[name].alias(name) for name in ("kind", "uri", "tokens")),
            acc["at"].alias("start"),
        )
        attachments = F.when(part["kind"].isNull(), acc["listed"]).otherwise(
            F.concat(acc["listed"], F.array(entry))
        )
        return F.struct(
            (acc["at"] + F.length(part["text"]) + 1).alias("at"),
            attachments.alias("listed"),
        )

    acc_schema = "struct<at long, listed array<struct<kind string, uri string, tokens long, start long>>>"
    return F.aggregate(parts, F.struct(start, F.array()).cast(acc_schema), merge_part)[
        "listed"
    ]


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into an array of ``(role, text)`` turns. Attachments remain placeholders."""

    def parse_turn(turn: Column) -> Column:
        role = unescape(
            F.substring_index(turn, _MESSAGE, 1).substr(
                F.lit(len(_ROLE) + 1), F.length(turn)
            )
        )
        for name, (start_marker, _) in ROLE_MARKERS.items():
            role = F.when(turn.startswith(start_marker), name).otherwise(role)
        return F.struct(
            role.alias("role"),
            unescape(F.split(turn, _regex_alternation(_OPENERS), 2)[1]).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(formatted, _regex_alternation(_CLOSERS)), ""), parse_turn
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""
    span_texts = F.transform(
        loss_spans,
        lambda span: unescape(formatted.substr(span["start"] + 1, span["length"])),
    )
    return F.array_join(span_texts, "")


def _regex_alternation(markers: tuple[str, ...]) -> str:
    return "|".join(map(re.escape, markers))
