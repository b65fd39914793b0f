"""DataFrame helpers for projections, unions, updates, escaping and column validation."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions import ColumnOrName, as_column, quoted
from loadbay.functions.text import QUOTE, text_length


def project(rows: DataFrame, /, *columns: str, **derived: ColumnOrName) -> DataFrame:
    """Select ``columns`` plus derived columns given as ``new_name=expression or old name``."""
    return rows.select(*columns, *derived.values()).toDF(*columns, *derived)


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(
        lambda acc, table: acc.unionByName(table, allowMissingColumns=True), tables
    )


def add_null_columns(rows: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Add null columns with the given names and types."""
    return rows.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in types.items()}
    )


def update_where(
    rows: DataFrame, condition: Column, /, **assignments: Column
) -> DataFrame:
    """Update columns where the condition is true. All expressions use the pre-update values."""
    updated = {
        name: F.when(condition, value).otherwise(F.col(name))
        for name, value in assignments.items()
    }
    return rows.withColumns(updated)


def expand_rows(
    rows: DataFrame,
    variants: Iterable[Mapping[str, ColumnOrName]],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Emit each row once per variant, with that variant's columns, in a single scan."""
    structs = [
        F.struct(*(as_column(value).alias(name) for name, value in variant.items()))
        for variant in variants
    ]
    return rows.select(*keep, F.inline(F.array(*structs)))


def text_columns(rows: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [name for name, dtype in rows.dtypes if dtype == "string"]


def escape_text(rows: DataFrame, except_for: Collection[str] = ()) -> DataFrame:
    """Escape double quotes by doubling them in every string column not in ``except_for``."""
    return _replace_in_text(rows, QUOTE, QUOTE * 2, except_for)


def unescape_text(rows: DataFrame, except_for: Collection[str] = ()) -> DataFrame:
    """Reverse the quote escaping applied by ``escape_text``."""
    return _replace_in_text(rows, QUOTE * 2, QUOTE, except_for)


def cast_columns(
    rows: DataFrame,
    types: Mapping[str, str],
    max_lengths: Mapping[str, int] | None = None,
) -> DataFrame:
    """Cast columns, failing the job instead of truncating strings over their maximum length."""
    typed = rows.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in types.items()}
    )
    for name, max_length in (max_lengths or {}).items():
        error = F.raise_error(
            F.lit(f"a value of {name} is longer than {max_length} characters")
        )
        typed = update_where(typed, text_length(name) > max_length, **{name: error})
    return typed


def too_wide_values(rows: DataFrame, max_lengths: Mapping[str, int]) -> DataFrame:
    """Return the distinct values that exceed their column's maximum length, with row counts."""
    values = expand_rows(
        rows,
        (
            {
                "column_name": F.lit(name),
                "value": name,
                "value_length": text_length(name),
                "max_length": F.lit(max_length),
            }
            for name, max_length in max_lengths.items()
        ),
    )
    violations = values.filter("value_length > max_length")
    return violations.groupBy(values.columns).agg(F.count("*").alias("row_count"))


def _replace_in_text(
    rows: DataFrame, old: str, new: str, except_for: Collection[str]
) -> DataFrame:
    targets = {quoted(name) for name in text_columns(rows) if name not in except_for}
    return rows.selectExpr(
        *(
            (
                f"replace({column}, '{old}', '{new}') AS {column}"
                if column in targets
                else column
            )
            for column in map(quoted, rows.columns)
        )
    )
