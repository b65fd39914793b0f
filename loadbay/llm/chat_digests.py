"""Conversation digests for verifying that a chat template neither drops nor injects content.

Digests are computed by parsing the formatted text and its loss mask, so they match the digests of
the input only if formatting round-trips.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.llm.chat import (
    TURNS_PER_ROW,
    content_part,
    format_conversations,
    extract_loss_texts,
    parse_turns,
    get_turn_section,
)
from loadbay.llm.corpus import settle
from loadbay.operators.joins import referenced_rows, unreferenced_rows


def compute_conversation_digests(
    turns: DataFrame, turns_per_row: int = TURNS_PER_ROW
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``, and hash each conversation.

    Nulls, ties, duplicate rows and extra columns are handled as in ``format_conversations``. Long
    conversations are formatted and parsed in sections across tasks. SHA-256 digests cannot be
    merged, so their plain text is then concatenated into one row. All other conversations are
    shuffled only once.

    Returns:
        One row per ``conv_id`` (no rows for empty input): ``n_turns``, ``turns_sha256`` (over each
        role and text, both newline-terminated), ``loss_chars`` and ``loss_sha256`` (over the
        concatenated text covered by the loss mask) and ``formatted_chars``.
    """
    parts = F.array(content_part("text", text="text"))
    turns = turns.select("conv_id", "turn", "role", parts.alias("parts"))
    overflow_turns = turns.filter(~get_turn_section(turns_per_row).eqNullSafe(0))
    long_conv_ids = settle(overflow_turns.select("conv_id").distinct())
    single_section, multi_section = (
        _round_trip_sections(
            join(turns, long_conv_ids, "conv_id", null_safe=True), turns_per_row
        )
        for join in (unreferenced_rows, referenced_rows)
    )
    conversations = single_section.drop("section").unionByName(
        _merge_sections(multi_section)
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2("transcript", 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _round_trip_sections(turns: DataFrame, turns_per_row: int) -> DataFrame:
    formatted = format_conversations(turns, turns_per_row=turns_per_row)
    lines = F.transform(
        "turns", lambda t: F.concat_ws("\n", t["role"], t["content"], F.lit(""))
    )
    return formatted.withColumn("turns", parse_turns()).select(
        "conv_id",
        "section",
        F.size("turns").cast("long").alias("n_turns"),
        F.length("text").cast("long").alias("formatted_chars"),
        F.array_join(lines, "").alias("transcript"),
        F.array_join(extract_loss_texts(), "").alias("loss"),
    )


def _merge_sections(sections: DataFrame) -> DataFrame:
    section = F.struct(F.isnull("section"), "section", "transcript", "loss")
    sorted_sections = F.sort_array(F.collect_list(section))
    return sections.groupBy("conv_id").agg(
        *(F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")),
        *(
            F.array_join(sorted_sections[name], "").alias(name)
            for name in ("transcript", "loss")
        ),
    )
