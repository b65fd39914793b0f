"""Array expressions for operators that use only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda uses it per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the n + 1 cumulative aggregates of n integers, starting with zero.

    Appending to an array copies it, so values are processed in chunks of about sqrt(n).
    ``combine`` must be associative.
    """

    def scan(items: Column, initial: Column) -> Column:
        return F.aggregate(
            items,
            F.array(initial).cast("array<int>"),
            lambda acc, x: F.array_append(acc, combine(F.element_at(acc, -1), x)),
        )

    def split_into_chunks(items: Column) -> Column:
        chunk_size = F.sqrt(F.size(items)).cast("int") + 16
        starts = F.sequence(F.lit(1), F.size(items) + 1, chunk_size)
        return F.transform(starts, lambda start: F.slice(items, start, chunk_size))

    def scan_chunks(chunks: Column) -> Column:
        totals = F.transform(
            chunks, lambda chunk: F.aggregate(chunk, F.lit(0), combine)
        )
        seeds = F.slice(scan(totals, F.lit(0)), 1, F.size(chunks))
        scans = F.zip_with(
            chunks, seeds, lambda xs, seed: F.slice(scan(xs, seed), 2, F.size(xs))
        )
        return F.concat(F.array(F.lit(0)), F.flatten(scans))

    return let(let(values, split_into_chunks), scan_chunks)


def offsets(strings: Column) -> Column:
    """Return each string's start offset after concatenation, followed by the final end offset.

    Each offset is a struct of zero-based ``char`` (code point) and ``byte`` (UTF-8) positions.
    """
    char_pos, byte_pos = (
        prefix_scan(F.transform(strings, length_fn), lambda acc, x: acc + x)
        for length_fn in (
            lambda text: F.length(text),
            lambda text: F.octet_length(text),
        )
    )
    return F.zip_with(
        char_pos, byte_pos, lambda a, b: F.struct(a.alias("char"), b.alias("byte"))
    )


def span_fields(boundaries: Column, index: Column) -> list[Column]:
    """Return one string's ``start``, ``end``, ``byte_start`` and ``byte_end`` from ``offsets``."""
    return [
        boundaries[index]["char"].alias("start"),
        boundaries[index + 1]["char"].alias("end"),
        boundaries[index]["byte"].alias("byte_start"),
        boundaries[index + 1]["byte"].alias("byte_end"),
    ]


def between(utf8: Column, byte_start: Column, byte_end: Column) -> Column:
    """Slice text by byte offsets. Slicing by code points would rescan from the start each time."""
    return F.substring(utf8, byte_start + 1, byte_end - byte_start).cast("string")
