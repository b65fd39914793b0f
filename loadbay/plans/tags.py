"""Tags: labels that identify units on building plans, stored per line in both order systems.

Functions in this module expect order lines with the schema returned by ``order_lines``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.config import RunConfig
from loadbay.functions.text import to_text, zero_pad
from loadbay.operators.aggregates import max_per_key, distinct_rows
from loadbay.operators.filters import filter_current_rows
from loadbay.operators.joins import join_on, lookup, referenced_rows, unreferenced_rows
from loadbay.operators.tables import union_tables, project
from loadbay.plans.headers import live_headers
from loadbay.plans.shipments import get_dimension
from loadbay.sources.catalog import Sources

# Unit of measure "each". Only lines with this unit have tags.
UOM_EACH = "EA"
# Legacy line numbers have this many digits, followed by a release suffix.
LINE_DIGITS = 4
# Wildcard matching every line of an order. It is longer than any padded line number.
_ANY_LINE = "(any)"
_LINE_COLUMNS = ("order_info_key", "so_number", "so_line_number")


def order_lines(sources: Sources, shipments: DataFrame | None = None) -> DataFrame:
    """Return the warehouse's order lines, optionally only those referenced by ``shipments``."""
    return project(
        get_dimension(sources, "fs_order_info_key", shipments),
        order_info_key="fs_order_info_key",
        so_number="doi_sales_order_number",
        so_line_number="doi_sales_order_line_number",
        go_line_number="doi_go_line_number",
    )


def history_tags(lines: DataFrame, sources: Sources, config: RunConfig) -> DataFrame:
    """Return one row per line and distinct legacy ``tag``, with a null tag for unmatched lines.

    A release without a line number applies to every line of its order. Joining on the order alone
    and then filtering by line would produce a Cartesian product within each order, so each line is
    exploded into two join keys instead: its padded line number and the wildcard.
    """
    compare = config.comparison
    keyed_lines = lines.withColumn(
        "line", F.explode(F.array(_padded_line(), F.lit(_ANY_LINE)))
    )
    releases = distinct_rows(_history_releases(sources, config), compare)
    joined = join_on(
        keyed_lines, releases, ["so_number", "line"], compare=compare
    ).drop("line")
    tagged = distinct_rows(joined, compare)
    matched_lines = referenced_rows(
        keyed_lines, releases, ["so_number", "line"], compare=compare
    )
    return union_tables(
        [tagged, unreferenced_rows(lines, matched_lines, "order_info_key")]
    )


def live_tags(lines: DataFrame, sources: Sources, config: RunConfig) -> DataFrame:
    """Return one row per line and distinct ``tag`` in the live system.

    A line's tags include null if the order has no active header, or if the line is missing or
    untagged under any of the order's active headers.
    """
    compare = config.comparison
    headers = live_headers(sources).select("so_number", "header_id").distinct()
    tags = live_lines(sources, config).dropna(subset="tag").distinct()
    tags = distinct_rows(join_on(tags, headers, "header_id").drop("header_id"), compare)
    tagged = join_on(lines, tags, ["so_number", "so_line_number"], compare=compare)
    summary = _with_live_summary(lines, headers, sources, config)
    return union_tables([tagged, summary.filter("has_live_gap").select(lines.columns)])


def preferred_tags(lines: DataFrame, sources: Sources, config: RunConfig) -> DataFrame:
    """Return one row per line with its maximum ``tag``.

    If a line's ``live_tags`` include null, its ``history_tags`` are also considered. Both systems
    are first aggregated to one row per line to avoid join fan-out.
    """
    compare = config.comparison
    headers = live_headers(sources).select("so_number", "header_id").distinct()
    max_tags = max_per_key(
        _history_releases(sources, config), ["so_number", "line"], ["tag"], compare
    )

    tagged = _with_live_summary(lines, headers, sources, config)
    for tag_col, line_key in (
        ("line_tag", _padded_line()),
        ("order_tag", F.lit(_ANY_LINE)),
    ):
        candidates = max_tags.withColumnRenamed("tag", tag_col)
        keyed_lines = tagged.withColumn("line", line_key)
        tagged = lookup(keyed_lines, candidates, ["so_number", "line"], compare=compare)
    legacy_tag = F.when(
        F.col("has_live_gap"), compare.greatest("line_tag", "order_tag")
    )
    return project(tagged, *lines.columns, tag=compare.greatest("live_tag", legacy_tag))


def tag_report(tagged_lines: DataFrame) -> DataFrame:
    """Select each line's identifying columns and its tag."""
    return tagged_lines.select(*_LINE_COLUMNS, "tag")


def _padded_line() -> Column:
    return zero_pad("so_line_number", LINE_DIGITS)


def _history_releases(sources: Sources, config: RunConfig) -> DataFrame:
    """Return legacy line releases with unit of measure ``UOM_EACH`` and no subtype."""
    is_uom_each = config.comparison.is_in("sol_unit_of_measure", [UOM_EACH])
    line_number = F.substring("sol_sales_order_line_number", 1, LINE_DIGITS)
    return project(
        sources["history_lines"].filter(is_uom_each & F.isnull("sol_subtype")),
        so_number="sol_sales_order_number",
        line=F.coalesce(line_number, F.lit(_ANY_LINE)),
        tag="sol_tagging",
    )


def live_lines(sources: Sources, config: RunConfig) -> DataFrame:
    """Return the live system's active lines with unit of measure ``UOM_EACH``.

    Line numbers are compared as strings, so '01' does not match 1.
    """
    is_uom_each = config.comparison.is_in("sol_order_quantity_uom", [UOM_EACH])
    return project(
        filter_current_rows(sources["live_lines"], "sol_active_record").filter(
            is_uom_each
        ),
        header_id="sol_source_header_id",
        so_line_number=to_text("sol_line_number"),
        tag="sol_line_tag",
    )


def _with_live_summary(
    lines: DataFrame, headers: DataFrame, sources: Sources, config: RunConfig
) -> DataFrame:
    """Add each line's maximum ``live_tag``, and ``has_live_gap``: whether its tags include null.

    A gap exists unless the line is fully tagged under every header of its order. Comparing header
    counts detects this without joining every line to every header.
    """
    compare = config.comparison
    per_header = (
        live_lines(sources, config)
        .groupBy("header_id", "so_line_number")
        .agg(
            compare.max("tag").alias("tag"),
            F.bool_and(F.isnotnull("tag")).alias("complete"),
        )
    )
    per_line = (
        join_on(per_header, headers, "header_id")
        .groupBy("so_number", "so_line_number")
        .agg(
            compare.max("tag").alias("live_tag"),
            F.count_if("complete").alias("complete_headers"),
        )
    )
    per_order = headers.groupBy("so_number").agg(F.count("*").alias("headers"))
    lines = lookup(lines, per_line, ["so_number", "so_line_number"], compare=compare)
    lines = lookup(lines, per_order, "so_number", compare=compare)
    return lines.withColumn(
        "has_live_gap", F.expr("coalesce(complete_headers < headers, true)")
    )
