"""The hotel feed as headerless CSV with a fixed seven-column schema.

Fields bind by position. Empty fields and fields that do not parse as their
type become null (``PERMISSIVE`` mode), ``NaN`` parses as NaN, missing
trailing fields are null and surplus ones are ignored. Text is kept as it
is: no trimming, no case change. A header line is therefore just a row with
null id and coordinates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave.schema import HOTEL_COLUMNS, HOTEL_DDL, HOTEL_SCHEMA

_CSV_OPTIONS = {"mode": "PERMISSIVE"}


def read_hotels_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: T.StructType = HOTEL_SCHEMA,
    header: bool = False,
    recursive: bool = False,
) -> DataFrame:
    """Read CSV files of the hotel feed with a fixed schema."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS).option("header", header)
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    return reader.csv(path if isinstance(path, str) else list(path))


def parse_csv_lines(
    lines: DataFrame,
    line_col: str = "line",
    ddl: str = HOTEL_DDL,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse raw CSV lines held in a table column, one row per line.

    Uses the same parser and rules as the CSV file reader, so a table of
    landed lines gives exactly the rows the files would.
    """
    parsed = F.from_csv(F.col(line_col), ddl, _CSV_OPTIONS).alias("_fields")
    return lines.select(*keep, parsed).select(*keep, "_fields.*")


def csv_field_count(line: Column) -> Column:
    """Number of comma-separated fields; commas inside double quotes do not split."""
    unquoted = F.regexp_replace(line, '"[^"]*"', "")
    return (F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit("")))).cast("int") + 1


def audit_csv_lines(
    lines: DataFrame,
    line_col: str = "line",
    keep: Sequence[str] = ("line_id", "src_file", "line_no"),
) -> DataFrame:
    """Classify every line of the hotel feed.

    ``status`` is the first rule that holds: ``header`` (seven fields equal
    to the column names, ignoring case), ``short`` (under seven fields),
    ``long`` (over seven), ``bad_value`` (a non-empty id, latitude or
    longitude that does not parse as its type), else ``ok``.
    """
    text_ddl = ", ".join(f"{c} STRING" for c in HOTEL_COLUMNS)
    raw = F.from_csv(F.col(line_col), text_ddl, _CSV_OPTIONS)
    typed = F.from_csv(F.col(line_col), HOTEL_DDL, _CSV_OPTIONS)
    n_fields = csv_field_count(F.col(line_col))
    is_header = n_fields == 7
    for c in HOTEL_COLUMNS:
        is_header = is_header & (F.lower(raw[c]) == F.lit(c))
    is_header = F.coalesce(is_header, F.lit(False))

    def bad(c: str) -> Column:
        return raw[c].isNotNull() & (raw[c] != F.lit("")) & typed[c].isNull()

    bad_value = bad("id") | bad("latitude") | bad("longitude")
    status = (
        F.when(is_header, "header")
        .when(n_fields < 7, "short")
        .when(n_fields > 7, "long")
        .when(bad_value, "bad_value")
        .otherwise("ok")
    )
    return lines.select(*keep, n_fields.alias("n_fields"), status.alias("status"))
