"""Formatting conversations of typed content parts for training, in DataFrame functions only.

A turn becomes ``<turn>ROLE<body>PARTS</turn>`` and a line feed, with a line feed between parts. A
visitor flattens each part by its type: text stays, and an image, audio clip or document becomes a
numbered placeholder such as ``<image 1>``, whose reference and expanded token count are recorded.

Where a text or role contains the start of a control string, a backslash goes after its ``<``, and
one more if some are already there. No other character changes, and the step is reversible.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START = "<turn>"
BODY_START = "<body>"
TURN_END = "</turn>\n"
PART_SEPARATOR = "\n"
PART_TYPES = ("text", "image", "audio", "document")
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
TURNS_PER_SEGMENT = 1_024

_CONTROL_TAG_LOOKAHEAD = "(?=/turn|turn|body|image|audio|document|attachment)"


class FlattenedPart(NamedTuple):
    """What a part becomes: its kind of placeholder, or else its text, and its number of tokens."""

    placeholder: Column
    text: Column
    n_tokens: Column


@dataclass(frozen=True)
class PartVisitor:
    """Flattens a part by its ``type``; override a method to follow another model's accounting.

    A size that is missing, negative or not finite counts as one patch, audio frame or page.
    """

    patch_pixels: int = 28
    audio_tokens_per_second: float = 25.0
    tokens_per_page: int = 1_500

    def visit(self, part: Column) -> Column:
        """Return the struct of :class:`Flattened`. A null type is text."""

        def as_struct(flat: FlattenedPart) -> Column:
            return F.struct(*flat).cast(
                "struct<placeholder: string, text: string, n_tokens: bigint>"
            )

        kind = F.coalesce(part["type"], F.lit("text"))
        known = (
            F.when(kind == name, as_struct(getattr(self, f"visit_{name}")(part)))
            for name in PART_TYPES
        )
        return F.coalesce(*known, as_struct(self.visit_unknown(part)))

    def visit_text(self, part: Column) -> FlattenedPart:
        """Keep the text, escaped; it is estimated at a token per word and per other sign."""
        text = F.coalesce(part["text"], F.lit(""))
        return FlattenedPart(
            F.lit(None),
            escape(text),
            F.regexp_count(text, F.lit(r"[\p{L}\p{M}\p{N}]+|\S")),
        )

    def visit_image(self, part: Column) -> FlattenedPart:
        """Expand to a token per square patch."""
        columns, rows = (
            _ceil_size_or_one(part[side] / self.patch_pixels)
            for side in ("width", "height")
        )
        return FlattenedPart(F.lit("image"), F.lit(None), columns * rows)

    def visit_audio(self, part: Column) -> FlattenedPart:
        """Expand to a token per frame."""
        return FlattenedPart(
            F.lit("audio"),
            F.lit(None),
            _ceil_size_or_one(part["seconds"] * self.audio_tokens_per_second),
        )

    def visit_document(self, part: Column) -> FlattenedPart:
        """Expand to a fixed number of tokens per page."""
        return FlattenedPart(
            F.lit("document"),
            F.lit(None),
            _ceil_size_or_one(part["pages"]) * self.tokens_per_page,
        )

    def visit_unknown(self, part: Column) -> FlattenedPart:
        """Keep the reference of a part of any other type, as one token."""
        return FlattenedPart(F.lit("attachment"), F.lit(None), F.lit(1))


def escape(text: Column) -> Column:
    """Make a text free of control strings."""
    return F.regexp_replace(text, rf"<(\\*+){_CONTROL_TAG_LOOKAHEAD}", r"<\\$1")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, rf"<\\(\\*+){_CONTROL_TAG_LOOKAHEAD}", "<$1")


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Give plain turns, which have a ``text``, the ``parts`` that hold just that text."""
    given = {"type": F.lit("text"), "text": F.col("text")}
    part = F.struct(
        *(
            given.get(name, F.lit(None)).cast(kind).alias(name)
            for name, kind in PART_FIELDS.items()
        )
    )
    return turns.select("conv_id", "turn", "role", F.array(part).alias("parts"))


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    segment_turns: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` (see ``PART_FIELDS``).

    The result has a row per ``conv_id`` and ``segment`` of ``segment_turns`` turn numbers, so that
    an endless conversation is spread over tasks. It holds ``formatted``, ``n_turns``, ``n_tokens``
    (of all parts, expanded), ``loss_spans`` (the texts of ``trained_role``) and ``attachments``.
    Offsets count code points from 0 and ends are exclusive.

    Every row is a turn, repeated or not. Equal turn numbers share a segment and are ordered by role
    and parts, and null ones come last. Null roles, texts and parts are empty, and null ids are one
    conversation.
    """
    segment = Window.partitionBy("conv_id", "segment")
    turn_order = segment.orderBy(F.asc_nulls_last("turn"), "role", "parts")
    numbered = turns.select(
        "conv_id",
        F.floor(F.col("turn") / segment_turns).alias("segment"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        "parts",
    ).withColumn("turn", F.row_number().over(turn_order))
    each_part = F.posexplode_outer("parts").alias("place", "part")
    parts = numbered.select(
        "conv_id",
        "segment",
        "turn",
        "role",
        F.size("parts").alias("n_parts"),
        each_part,
    ).withColumn("flat", visitor.visit(F.col("part")))

    so_far = segment.orderBy("turn", "place").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    number = F.count("flat.placeholder").over(so_far)
    header = F.concat(F.lit(TURN_START), escape(F.col("role")), F.lit(BODY_START))
    pieces = parts.withColumns(
        {
            "number": number,
            "opening": F.when(F.col("place") > 0, PART_SEPARATOR).otherwise(header),
            "body": F.coalesce(
                "flat.text", F.format_string("<%s %d>", "flat.placeholder", number)
            ),
            "closing": F.when(F.col("place") < F.col("n_parts") - 1, "").otherwise(
                TURN_END
            ),
        }
    ).withColumn("piece", F.concat("opening", "body", "closing"))
    end = F.sum(F.length("piece")).over(so_far) - F.length("closing")
    pieces = pieces.withColumns({"start": end - F.length("body"), "end": end})

    def in_order(value: Column, wanted: Column) -> Column:
        entry = F.when(wanted, F.struct("turn", "place", value.alias("value")))
        return F.sort_array(F.collect_list(entry))["value"]

    is_text = F.isnull("flat.placeholder")
    attachment = F.struct(
        "number", "part.type", "part.uri", "start", "end", "flat.n_tokens"
    )
    return pieces.groupBy("conv_id", "segment").agg(
        F.array_join(in_order(F.col("piece"), F.lit(True)), "").alias("formatted"),
        F.max("turn").cast("long").alias("n_turns"),
        F.sum("flat.n_tokens").alias("n_tokens"),
        in_order(
            F.struct("start", "end"), is_text & (F.col("role") == trained_role)
        ).alias("loss_spans"),
        in_order(attachment, ~is_text).alias("attachments"),
    )


def parse_turns(formatted: Column) -> Column:
    """Read the ``role`` and ``text`` of every turn back from formatted text."""

    def parse(turn: Column) -> Column:
        halves = F.split(F.substr(turn, F.lit(len(TURN_START) + 1)), BODY_START, 2)
        return F.struct(
            unescape(halves[0]).alias("role"), unescape(halves[1]).alias("text")
        )

    return F.transform(F.array_remove(F.split(formatted, TURN_END), ""), parse)


def audit_conversations(segments: DataFrame) -> DataFrame:
    """Digest what formatted conversations really say, to compare them with their source.

    Per ``conv_id``: ``n_turns``, ``turns_sha256`` (of role and text, each ending in a line feed),
    ``loss_chars`` and ``loss_sha256`` (of the unescaped text under the loss mask), and the totals
    ``formatted_chars``, ``n_tokens`` and ``n_attachments``. A conversation of one segment is
    digested where it lies. SHA-256 is sequential, so the text of a longer one meets in one task.
    """
    sizes = segments.groupBy("conv_id").agg(
        F.max("segment").alias("segment"), F.count("*").alias("n_segments")
    )
    formatted = F.col("formatted")
    is_whole = F.col("n_segments").eqNullSafe(1)

    def under_mask(span: Column) -> Column:
        return unescape(
            F.substr(formatted, span["start"] + 1, span["end"] - span["start"])
        )

    def spelled_out(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    parsed = segments.join(sizes, ["conv_id", "segment"], "left").withColumn(
        "turns", parse_turns(formatted)
    )
    read_back = parsed.withColumns(
        {
            "transcript": F.array_join(F.transform("turns", spelled_out), ""),
            "loss": F.array_join(F.transform("loss_spans", under_mask), ""),
        }
    )
    piece = F.struct(F.isnull("segment"), "segment", "transcript", "loss")
    totals = read_back.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.max(
            F.when(is_whole, _digest_struct(F.col("transcript"), F.col("loss")))
        ).alias("digests"),
        F.sort_array(F.collect_list(F.when(~is_whole, piece))).alias("pieces"),
        F.sum(F.length(formatted)).alias("formatted_chars"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.size("attachments")).alias("n_attachments"),
    )
    pieced = _digest_struct(
        F.array_join("pieces.transcript", ""), F.array_join("pieces.loss", "")
    )
    return totals.withColumn("digests", F.coalesce("digests", pieced)).select(
        "conv_id",
        "n_turns",
        "digests.*",
        "formatted_chars",
        "n_tokens",
        "n_attachments",
    )


def _digest_struct(transcript: Column, loss: Column) -> Column:
    return F.struct(
        F.sha2(transcript, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
    )


def _ceil_size_or_one(size: Column) -> Column:
    return F.when(size.between(1, 2**31), F.ceil(size)).otherwise(1)
