"""I/O for CSV mark sheets: files with a header, and archives with one row per raw line.

A *landing directory* holds many deliveries, partitioned by their metadata::

    landing/loaded_at=2024-06-17 23%3A00%3A00/semester=2024-1/source_file=marks.csv/part-0.csv
"""

from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_csv,
    inline,
    lit,
    regexp_extract,
)

from marklake.functions.clock import utc_timestamp_literal
from marklake.functions.text import parse_number
from marklake.schemas import SHEET_COLUMNS, SHEET_TYPES, to_ddl
from marklake.sources.filesystem import FileSystem
from marklake.sources.inputs import stream_reader

HEADER = ",".join(SHEET_COLUMNS)

_DELIVERY_TYPES = {
    "loaded_at": "timestamp_ntz",
    "semester": "string",
    "source_file": "string",
}

# Fields are read as strings and cast afterwards, so that all numbers are parsed by the same rule.
_RAW_CSV_SCHEMA = to_ddl(dict.fromkeys(SHEET_COLUMNS, "string"))
_CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE"}

# Files are read as whole lines, since the CSV parser fails on a line with too many fields.
_LINE_SCHEMA = "line string"
_LANDING_SCHEMA = f"{_LINE_SCHEMA}, {to_ddl(_DELIVERY_TYPES)}"

# Match the mark sheet fields at the start of a line. A field ends at the next unquoted comma.
_CSV_FIELD_PATTERN = r"""(?:"(?:[^"]++|"[\x00-\x20]*+")*+)?[^,]*+"""
_SHEET_FIELDS_PATTERN = (
    rf"^{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{0,{len(SHEET_COLUMNS) - 1}}}"
)

# Read and write a single CSV column verbatim; a line never contains a carriage return.
_VERBATIM_CSV_OPTIONS = {
    "sep": "\r",
    "comment": "\r",
    "quote": "",
    "escape": "",
    "escapeQuotes": False,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# The partition directory value that Spark writes for an empty string.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A line with no match is blank, consistent with the CSV reader.
_NON_BLANK_PATTERN = r"[^\x00-\x20]"


def read_sheets(
    spark: SparkSession, path: str, semester: str, loaded_at: datetime
) -> DataFrame:
    """Read one delivery (a UTF-8 CSV file or directory) as typed rows with load metadata.

    Fields map to columns by position, and any extra fields are ignored. Empty, missing or
    unparsable fields become null and the row is kept.
    """
    reader = spark.read.schema(_LINE_SCHEMA).options(
        header=True, recursiveFileLookup=True, **_VERBATIM_CSV_OPTIONS
    )
    metadata_cols = {
        "loaded_at": utc_timestamp_literal(loaded_at),
        "semester": lit(semester),
        "source_file": lit(path),
    }
    return _parse_typed_rows(reader.csv(path).withColumns(metadata_cols))


def read_landing_folder(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read all deliveries in ``landing_dir`` in one scan, parsed as in ``read_sheets``."""
    return _parse_typed_rows(
        spark.read.schema(_LANDING_SCHEMA)
        .options(header=True, **_VERBATIM_CSV_OPTIONS)
        .csv(landing_dir)
    )


def read_landing_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream deliveries as they arrive in ``landing_dir``, parsed as in ``read_sheets``."""
    reader = stream_reader(spark, _LANDING_SCHEMA, files_per_batch)
    return _parse_typed_rows(
        reader.options(header=True, **_VERBATIM_CSV_OPTIONS).csv(landing_dir)
    )


def restore_deliveries(lines_df: DataFrame, landing_dir: str) -> None:
    """Write archived lines, unchanged, to a new landing directory.

    There is no shuffle, so a large delivery becomes many files, each with its own header.
    """
    writer = lines_df.select(*_DELIVERY_TYPES, col("line").alias(HEADER)).write
    writer.partitionBy(*_DELIVERY_TYPES).options(
        header=True, **_VERBATIM_CSV_OPTIONS
    ).csv(landing_dir)


def get_latest_delivery_paths(spark: SparkSession, landing_dir: str) -> dict[str, str]:
    """Map each source file in ``landing_dir`` to the path of its latest delivery."""
    paths = FileSystem(spark, landing_dir).glob(
        landing_dir, "loaded_at=*/semester=*/source_file=*"
    )
    names = [unquote(path.rpartition("/source_file=")[2]) for path in paths]
    return {
        "" if name == _HIVE_DEFAULT_PARTITION else name: path
        for name, path in zip(names, paths)
    }


def split_lines(lines_df: DataFrame) -> DataFrame:
    """Split each non-blank archived line into twelve string columns, keeping ``line_id``.

    Empty and missing fields are null; ``has_separator`` distinguishes a single field from one
    followed by empty fields.
    """
    line = col("line")
    has_separator = line.contains(",").alias("has_separator")
    return lines_df.filter(line.rlike(_NON_BLANK_PATTERN)).select(
        "line_id", _parse_csv_fields(), has_separator
    )


def _parse_csv_fields() -> Column:
    """Parse ``line`` into twelve columns, dropping extra fields before parsing."""
    fields = from_csv(
        regexp_extract("line", _SHEET_FIELDS_PATTERN, 0), _RAW_CSV_SCHEMA, _CSV_OPTIONS
    )
    # `inline` blocks predicate pushdown, which would reparse the line for each filtered field.
    return inline(array(fields))


def _parse_typed_rows(lines_df: DataFrame) -> DataFrame:
    numeric_cols = {
        name: parse_number(col(name), column_type)
        for name, column_type in SHEET_TYPES.items()
        if column_type != "string"
    }
    # Partition paths do not distinguish empty strings from nulls.
    partition_cols = {
        name: coalesce(name, lit("")) for name in ("semester", "source_file")
    }
    return lines_df.select(_parse_csv_fields(), *_DELIVERY_TYPES).withColumns(
        numeric_cols | partition_cols
    )
