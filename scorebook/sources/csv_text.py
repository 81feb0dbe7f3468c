"""Strict parsing of delivered CSV files, stored as one whole file per row.

Column order varies by sender and errors must be traced to a line number, which Spark's CSV reader
does not support. Fields are never quoted and whitespace is not trimmed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.expressions import column_named, evaluate_once, all_not_null
from scorebook.functions.text import parse_field
from scorebook.quality.declarations import TableContract

# Rejection reasons, in the order they are checked.
BAD_HEADER = "bad_header"
FIELD_COUNT = "field_count"
EMPTY_FIELD = "empty_field"
BAD_VALUE = "bad_value"

_LINE_END = r"\r?\n"


def is_valid_header(text_col: str, contract: TableContract) -> Column:
    """Check that the header in `text_col` has exactly the contract's columns, in any order."""
    expected_columns = F.sort_array(F.lit(list(contract.columns)))
    return F.sort_array(_parse_header(text_col)).eqNullSafe(expected_columns)


def _parse_header(text_col: str) -> Column:
    return F.split(F.split(text_col, _LINE_END, 2)[0], ",")


def parse_lines(
    files_df: DataFrame, text_col: str, contract: TableContract
) -> DataFrame:
    """Parse each CSV file in `text_col` into one row per non-empty line after the header.

    Each row has the file's other columns, `line_no` (the header is line 1), the raw `line`, one
    typed column per contract field with its name lowercased, and the rejection `reason`, which is
    null for accepted lines.
    """
    names = [name.lower() for name in contract.columns]
    header = _parse_header(text_col)
    header_cols = {
        "_header_fits": is_valid_header(text_col, contract),
        "_places": F.array(
            *(F.array_position(header, name) - 1 for name in contract.columns)
        ),
    }
    parsed_cols = [
        parse_field(
            F.get("_fields", F.col("_places")[i].cast("int")), field_type
        ).alias(names[i])
        for i, field_type in enumerate(contract.columns.values())
    ]
    check_cols = F.size("_fields").alias("_width"), F.array_contains(
        "_fields", ""
    ).alias("_has_gap")
    rejection_reason = (
        F.when(~F.col("_header_fits"), BAD_HEADER)
        .when(F.col("_width") != len(names), FIELD_COUNT)
        .when(F.col("_has_gap"), EMPTY_FIELD)
        .when(~all_not_null(*names), BAD_VALUE)
    )
    return (
        files_df.withColumns(header_cols)
        .select("*", F.posexplode(F.split(text_col, _LINE_END)).alias("_index", "line"))
        .filter((F.col("_index") > 0) & (F.col("line") != ""))
        .withColumn("_fields", F.split("line", ","))
        .select("*", evaluate_once(*check_cols, *parsed_cols))
        .select(
            *(name for name in files_df.columns if name != text_col),
            (F.col("_index") + 1).alias("line_no"),
            "line",
            *map(column_named, names),
            rejection_reason.alias("reason"),
        )
    )
