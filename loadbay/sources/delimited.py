"""Lossless CSV reading and writing.

Files follow RFC 4180, in UTF-8 with a header: quotes inside a quoted field are doubled and
backslashes are literal. Null is an unquoted empty field and '' is a quoted empty field. Records
may end with CRLF or LF, and line breaks inside quotes are preserved.
"""

from collections import defaultdict
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from loadbay.session import run_concurrently
from loadbay.sources.files import escape_glob_path, read_first_bytes

# Spark's defaults escape with a backslash, trim values and truncate timestamps to milliseconds.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Multiline CSV files are not splittable (one task reads each file), so keep them small.
_ROWS_PER_FILE = 250_000
_CORRUPT_RECORD_COLUMN = "unsplit_record"
_HEADER_BYTES = 1 << 16


def write_csv(df: DataFrame, folder: str, rows_per_file: int = _ROWS_PER_FILE) -> None:
    """Write ``df`` as CSV files to a new directory."""
    df.write.options(**_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=rows_per_file).csv(
        folder
    )


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read CSV files in FAILFAST mode: a header mismatch or malformed record fails the job."""
    return _read(spark, folder, schema, mode="FAILFAST")


def read_csv_leniently(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read CSV files permissively, keeping and flagging malformed records.

    Returns the declared columns (null where a cast fails) plus ``is_malformed`` and ``original``,
    a struct of the raw string fields. If a record has too few or too many fields, its full text
    is also stored in ``original.unsplit_record``.
    """
    string_schema = StructType(
        [
            StructField(name, StringType())
            for name in (*schema.names, _CORRUPT_RECORD_COLUMN)
        ]
    )
    raw_df = _read(
        spark, folder, string_schema, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN
    )
    typed_cols = {
        field.name: F.col(field.name).try_cast(field.dataType) for field in schema
    }
    cast_failures = [
        F.isnotnull(name) & col.isNull() for name, col in typed_cols.items()
    ]
    return raw_df.select(
        *(col.alias(name) for name, col in typed_cols.items()),
        F.greatest(F.isnotnull(_CORRUPT_RECORD_COLUMN), *cast_failures).alias(
            "is_malformed"
        ),
        F.struct(*string_schema.names).alias("original"),
    )


def _read(
    spark: SparkSession, folder: str, schema: StructType, **options: object
) -> DataFrame:
    """Read each file using the line separator detected from its header.

    Spark's own line separator detection would normalize line breaks inside quoted fields.
    """
    # The reader maps an unquoted empty field to nullValue, then nullValue to null. Use a unique
    # sentinel because the default, '', would also turn quoted empty fields into null.
    options |= {
        **_CSV_OPTIONS,
        "nullValue": uuid4().hex,
        "enforceSchema": False,
        "multiLine": True,
    }

    def read_paths(paths: list[str], line_sep: str) -> DataFrame:
        return spark.read.schema(schema).options(**options, lineSep=line_sep).csv(paths)

    def detect_line_sep(uri: str) -> str:
        header, _, _ = read_first_bytes(spark, uri, _HEADER_BYTES).partition(b"\n")
        return "\r\n" if header.endswith(b"\r") else "\n"

    files = read_paths([folder], "\n").inputFiles()
    paths_by_line_sep = defaultdict(list)
    for uri, line_sep in zip(files, run_concurrently(spark, detect_line_sep, files)):
        paths_by_line_sep[line_sep].append(escape_glob_path(uri))
    if len(paths_by_line_sep) < 2:
        return read_paths([folder], next(iter(paths_by_line_sep), "\n"))
    first_df, second_df = (
        read_paths(paths, line_sep) for line_sep, paths in paths_by_line_sep.items()
    )
    return first_df.union(second_df)
