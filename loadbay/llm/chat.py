"""Apply a chat template to multimodal training conversations using only built-in Spark functions.

Each turn is rendered as ``<|im_start|>role``, a newline, its newline-separated content parts,
``<|im_end|>`` and a newline. Image, audio and document parts become numbered placeholders such as
``<|image_2|>``, and are listed as attachments with their URI and expanded token count.

Every special token starts with ``<|``. Text is escaped by inserting a backslash between those two
characters, in addition to any already there. This prevents text from injecting a turn or a
placeholder, is reversible, and leaves all other text unchanged.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions import ColumnOrName, as_column
from loadbay.llm.expressions import between, let, offsets, prefix_scan, span_fields
from loadbay.llm.words import WORD

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TURNS_PER_ROW = 1024
# Schema of a content part. Fields that do not apply to the part's type are null.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}


def escape(text: Column) -> Column:
    """Escape special tokens in the text."""
    return F.regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Reverse ``escape`` to restore the original text."""
    return F.regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def content_part(kind: str, **fields: ColumnOrName) -> Column:
    """Build a ``text``, ``image``, ``audio`` or ``document`` part from any ``PART_FIELDS``."""
    if unknown := fields.keys() - PART_FIELDS.keys():
        raise KeyError(f"not fields of a content part: {sorted(unknown)}")
    values = {**dict.fromkeys(PART_FIELDS, F.lit(None)), **fields, "type": F.lit(kind)}
    return F.struct(
        *(as_column(values[f]).cast(t).alias(f) for f, t in PART_FIELDS.items())
    )


def _make_segment(
    kind: str, text: Column | None, tokens: Column | int, uri: Column | None = None
) -> Column:
    """Build an output segment. An attachment's text is null until its placeholder is numbered."""
    return F.struct(
        F.lit(kind).alias("kind"),
        F.lit(text).cast("string").alias("text"),
        F.lit(tokens).cast("long").alias("tokens"),
        F.lit(uri).cast("string").alias("uri"),
    )


def _ceil_at_least_one(value: Column) -> Column:
    return F.greatest(F.ceil(value), F.lit(1))


@dataclass(frozen=True)
class PartVisitor:
    """Converts content parts to output segments. Subclass it for another model's token counts.

    An attachment with no size counts as one patch, one second or one page.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Convert a part to a segment. Null parts and unknown types are treated as text."""
        return (
            F.when(part["type"] == "image", self.visit_image(part))
            .when(part["type"] == "audio", self.visit_audio(part))
            .when(part["type"] == "document", self.visit_document(part))
            .otherwise(self.visit_text(part))
        )

    def visit_text(self, part: Column) -> Column:
        """Build an escaped text segment, counting one token per word."""
        text = F.coalesce(part["text"], F.lit(""))
        return _make_segment("text", escape(text), F.regexp_count(text, F.lit(WORD)))

    def visit_image(self, part: Column) -> Column:
        """Build an image segment, counting one token per full or partial square patch."""
        patch_cols = _ceil_at_least_one(part["width"] / self.patch_pixels)
        patch_rows = _ceil_at_least_one(part["height"] / self.patch_pixels)
        return _make_segment("image", None, patch_cols * patch_rows, part["uri"])

    def visit_audio(self, part: Column) -> Column:
        """Build an audio segment with a fixed token count per second, rounding the duration up."""
        tokens = _ceil_at_least_one(part["seconds"]) * self.tokens_per_second
        return _make_segment("audio", None, tokens, part["uri"])

    def visit_document(self, part: Column) -> Column:
        """Build a document segment with a fixed token count per page."""
        tokens = _ceil_at_least_one(part["pages"]) * self.tokens_per_page
        return _make_segment("document", None, tokens, part["uri"])


def get_turn_section(turns_per_row: int | None) -> Column:
    """Return the section index for ``turn``. Null turn numbers map to the null section."""
    return (
        F.floor(F.col("turn") / turns_per_row)
        if turns_per_row
        else F.lit(0).cast("long")
    )


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    turns_per_row: int | None = TURNS_PER_ROW,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts``, an array of ``content_part``.

    Rows are ordered by turn, nulls last. Rows with the same turn are all kept, ordered by role and
    content. A null role becomes ``''``, a null ``parts`` array is treated as empty, and rows with a
    null ``conv_id`` form one conversation. Roles are percent-encoded. Other columns are ignored.

    Args:
        turns_per_row: Split each conversation into sections of this many turn numbers, so a very
            long one is distributed across rows and tasks. ``None`` keeps each in a single row.

    Returns:
        One row per ``conv_id`` and ``section`` (no rows for empty input), with the formatted
        ``text``, ``n_turns``, ``n_tokens`` (including expanded attachments), ``loss_spans`` (the
        assistant's text parts) and ``attachments`` (``kind``, ``uri``, ``tokens`` and the span of
        the placeholder). Spans are zero-based and end-exclusive.
    """
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    parts = F.transform("parts", lambda part: visitor.visit(part))
    turn = F.struct(F.isnull("turn"), "turn", role.alias("role"), parts.alias("parts"))
    grouped = turns.groupBy("conv_id", get_turn_section(turns_per_row).alias("section"))
    sorted_turns = grouped.agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    segments = let(
        F.flatten(F.transform("turns", _build_turn_segments)), _with_placeholders
    )
    return sorted_turns.select(
        "conv_id",
        "section",
        F.size("turns").cast("long").alias("n_turns"),
        F.inline(F.array(let(segments, _assemble_segments))),
    )


def _build_turn_segments(turn: Column) -> Column:
    def build_part_segments(part: Column, index: Column) -> Column:
        separator = F.when(index > 0, _make_segment("markup", F.lit("\n"), 0))
        is_answer = (turn["role"] == "assistant") & (part["kind"] == "text")
        kind = F.when(is_answer, "answer").otherwise(part["kind"])
        return F.array(separator, part.withField("kind", kind))

    header = F.concat(F.lit(TURN_START), F.url_encode(turn["role"]), F.lit("\n"))
    segment_groups = F.array(
        F.array(_make_segment("markup", header, 2)),
        F.flatten(F.transform(turn["parts"], build_part_segments)),
        F.array(_make_segment("markup", F.lit(f"{TURN_END}\n"), 1)),
    )
    return F.array_compact(F.flatten(F.array_compact(segment_groups)))


def _with_placeholders(pieces: Column) -> Column:
    """Fill in attachment placeholders, numbered from 1 in order of appearance."""

    def fill_placeholder(segment: Column, number: Column) -> Column:
        placeholder = F.format_string("<|%s_%d|>", segment["kind"], number)
        return segment.withField("text", F.coalesce(segment["text"], placeholder))

    is_attachment = F.transform(
        pieces, lambda segment: F.isnull(segment["text"]).cast("int")
    )
    numbers = F.slice(
        prefix_scan(is_attachment, lambda acc, x: acc + x), 2, F.size(pieces)
    )
    return F.zip_with(pieces, numbers, fill_placeholder)


def _assemble_segments(pieces: Column) -> Column:
    def build_output(boundaries: Column) -> Column:
        def get_loss_span(segment: Column, index: Column) -> Column:
            return F.when(
                segment["kind"] == "answer", F.struct(*span_fields(boundaries, index))
            )

        def get_attachment(segment: Column, index: Column) -> Column:
            metadata = [segment[name].alias(name) for name in ("kind", "uri", "tokens")]
            is_attachment = ~segment["kind"].isin("markup", "text", "answer")
            return F.when(
                is_attachment, F.struct(*metadata, *span_fields(boundaries, index))
            )

        n_tokens = F.aggregate(
            pieces["tokens"], F.lit(0).cast("long"), lambda acc, x: acc + x
        )
        return F.struct(
            F.array_join(pieces["text"], "").alias("text"),
            n_tokens.alias("n_tokens"),
            F.array_compact(F.transform(pieces, get_loss_span)).alias("loss_spans"),
            F.array_compact(F.transform(pieces, get_attachment)).alias("attachments"),
        )

    return let(offsets(pieces["text"]), build_output)


def parse_turns(text: ColumnOrName = "text") -> Column:
    """Parse formatted text into the ``role`` and unescaped ``content`` of each turn."""

    def parse_turn(fields: Column) -> Column:
        role = F.url_decode(F.substr(fields[0], F.lit(len(TURN_START) + 1)))
        return F.struct(role.alias("role"), unescape(fields[1]).alias("content"))

    turns = F.array_remove(F.split(text, rf"\Q{TURN_END}\E\n"), "")
    return F.transform(
        F.transform(turns, lambda raw_turn: F.split(raw_turn, "\n", 2)), parse_turn
    )


def extract_loss_texts(
    text: ColumnOrName = "text", spans: ColumnOrName = "loss_spans"
) -> Column:
    """Extract and unescape the substrings of formatted text covered by the loss mask."""

    def extract_spans(utf8: Column) -> Column:
        return F.transform(
            spans, lambda s: unescape(between(utf8, s["byte_start"], s["byte_end"]))
        )

    return let(as_column(text).cast("binary"), extract_spans)
