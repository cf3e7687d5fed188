"""Scalable reader for CSV files that have one record per line and may contain malformed records.

Files are read as plain text, so Spark can split them across tasks, and each line is validated independently.
Even an unclosed quote cannot affect the next line.
"""

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from openbell.functions.numbers import DECIMAL_PATTERN, finite
from openbell.functions.strings import empty_to_null
from openbell.sources.schemas import Schema

OK, WRONG_WIDTH, BAD_VALUE = STATUSES = ("ok", "wrong_width", "bad_value")
# Columns that ``read_csv_lines`` appends to the requested schema.
PARSE_STATUS_SCHEMA = {"status": "string", "corrupt_record": "string"}

# Alternative column headers used in manually maintained CSV files.
CSV_HEADER_ALIASES = {
    "exchange_name": "exchange",
    "prestige_rank": "rank",
    "trade_date": "date",
    "close_price": "close",
}

# Match a field and its leading comma. A field is either quoted (inner quotes doubled) or runs to the next comma.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf",({_QUOTED_FIELD_PATTERN}(?=,|\z)|[^,]*+)"
# Required format for each type. A cast alone would also accept 2021 as a date, and NaN or 1d as a number.
_TYPE_PATTERNS = {
    "date": r"\A\d{4}-\d\d-\d\d\z",
    "double": DECIMAL_PATTERN,
    "bigint": r"\A[+-]?\d+\z",
    "int": r"\A[+-]?\d+(\.0+)?\z",
}


def _normalize_header(header: str) -> str:
    return header.strip().lower().replace("_", "")


def resolve_column_indices(headers: Sequence[str], schema: Schema) -> dict[str, int]:
    """Map schema columns to header indices, ignoring order, case and underscores. Missing columns are omitted."""
    header_indices = {
        _normalize_header(header): index for index, header in enumerate(headers)
    }
    column_indices = {
        name: header_indices.get(
            _normalize_header(name), header_indices.get(CSV_HEADER_ALIASES.get(name))
        )
        for name in schema
    }
    return {name: index for name, index in column_indices.items() if index is not None}


def cast_field(raw_value: Column, sql_type: str) -> Column:
    """Cast a string field to ``sql_type``, returning null if the cast fails."""
    # Spreadsheets export integers as 9.0 when the column has missing values.
    return (raw_value.try_cast("double") if sql_type == "int" else raw_value).try_cast(
        sql_type
    )


def default_for_missing_column(name: str, sql_type: str) -> Column:
    """Return the default for a column missing from a file: an ID increasing in line order for listing_id, else null."""
    return (
        F.monotonically_increasing_id() + 1
        if name == "listing_id"
        else F.lit(None).cast(sql_type)
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _cast_strict(raw_value: Column, sql_type: str) -> Column:
    value = cast_field(
        (
            F.when(raw_value.rlike(_TYPE_PATTERNS[sql_type]), raw_value)
            if sql_type in _TYPE_PATTERNS
            else raw_value
        ),
        sql_type,
    )
    return finite(value) if sql_type == "double" else value


def _read_header(lines: DataFrame) -> str:
    """Return the header line, which must match across files. First splits are fully scanned only for multi-file input."""
    first_splits = lines.where("_metadata.file_block_start = 0")
    if len(lines.inputFiles()) > 1:
        numbered_lines = first_splits.select(
            "_metadata.file_path", "value", F.monotonically_increasing_id().alias("no")
        )
        header_rows = (
            numbered_lines.groupBy("file_path")
            .agg(F.min_by("value", "no"))
            .drop("file_path")
            .distinct()
            .take(2)
        )
    else:
        header_rows = first_splits.take(1)
    if len(header_rows) > 1:
        raise ValueError(
            f"The files must have one header, but have {header_rows[0][0]!r} and {header_rows[1][0]!r}."
        )
    return header_rows[0][0] if header_rows else ""


def read_csv_lines(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Parse each data line of a UTF-8 CSV file into the schema's columns, plus status and corrupt_record.

    The status is wrong_width if the field count differs from the header's; bad_value if the line has invalid
    UTF-8, malformed quoting or a value that does not match its type; and ok otherwise. Empty fields become null,
    missing columns use ``default_for_missing_column``, and strings are preserved exactly. A malformed line is
    stored unchanged in corrupt_record, and only the schema's first column is kept, if parseable, to identify the row.

    A directory is read as a single file; a ValueError is raised if its files have different headers.
    """
    lines = spark.read.text(path)
    header = _read_header(lines)
    headers = next(csv.reader([header]))
    column_indices = resolve_column_indices(headers, schema)

    def parse_column(name: str, sql_type: str) -> Column:
        return (
            _cast_strict(F.col("texts")[name], sql_type)
            if name in column_indices
            else default_for_missing_column(name, sql_type)
        )

    fields = F.col("fields")
    raw_values = {
        name: empty_to_null(_unquote(F.get(fields, column_indices.get(name, -1))))
        for name in schema
    }
    typed_values = [
        parse_column(name, sql_type).alias(name) for name, sql_type in schema.items()
    ]
    error_conditions = [
        ~F.is_valid_utf8("value"),
        F.exists(
            fields,
            lambda field: field.startswith('"')
            & ~field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"),
        ),
        *[
            F.isnotnull(F.col("texts")[name]) & F.isnull(F.col("values")[name])
            for name in schema
        ],
    ]
    status = (
        F.when(F.size(fields) != len(headers), WRONG_WIDTH)
        .when(F.greatest(*error_conditions), BAD_VALUE)
        .otherwise(OK)
    )
    (key_column, *other_columns), is_ok = schema, F.col("status") == OK
    return (
        lines.where(F.col("value") != header)
        .withColumn(
            "fields",
            F.regexp_extract_all(F.concat(F.lit(","), "value"), F.lit(_FIELD_PATTERN)),
        )
        .withColumn(
            "texts",
            F.struct(
                *[raw_value.alias(name) for name, raw_value in raw_values.items()]
            ),
        )
        .withColumn("values", F.struct(*typed_values))
        .withColumn("status", status)
        .select(
            F.col("values")[key_column].alias(key_column),
            *[
                F.when(is_ok, F.col("values")[name]).alias(name)
                for name in other_columns
            ],
            "status",
            F.when(~is_ok, F.col("value")).alias("corrupt_record"),
        )
    )
