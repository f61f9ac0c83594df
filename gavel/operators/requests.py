"""Parse uploaded CSV files of price requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    from_csv,
    inline_outer,
    isnotnull,
    posexplode,
    split,
    when,
)

from gavel import schemas

# A field is an integer, optionally double-quoted and padded with spaces.
_FIELD_PATTERN = r' *(?:[+-]?[0-9]+|"[+-]?[0-9]+") *'
VALID_LINE_PATTERN = rf"^{_FIELD_PATTERN},{_FIELD_PATTERN}\z"

_CSV_OPTIONS = {"ignoreLeadingWhiteSpace": "true", "ignoreTrailingWhiteSpace": "true"}


def parse_request_files(files: DataFrame) -> DataFrame:
    """Parse ``(file_name, body)`` files into one row per line, skipping headers and blank lines.

    ``is_valid`` is true if the line has exactly an item id and a quantity that fit their data
    types. Otherwise both are null, and ``line_number`` and ``raw_text`` identify the invalid input.
    """
    lines = files.select(
        "file_name", posexplode(split("body", r"\r?\n")).alias("position", "raw_text")
    ).where("position > 0 AND trim(raw_text) != ''")
    well_formed_line = when(col("raw_text").rlike(VALID_LINE_PATTERN), col("raw_text"))
    parsed_request = from_csv(
        well_formed_line, schemas.REQUEST_LINE.simpleString(), _CSV_OPTIONS
    )
    return (
        lines.select("*", inline_outer(array(parsed_request)))
        .withColumn("is_valid", isnotnull("item_id") & isnotnull("quantity"))
        .selectExpr(
            "file_name",
            "position + 1 AS line_number",
            "raw_text",
            "IF(is_valid, item_id, NULL) AS item_id",
            "IF(is_valid, quantity, NULL) AS quantity",
            "is_valid",
        )
    )


def get_valid_requests(lines: DataFrame) -> DataFrame:
    """Return the requests from valid lines, including duplicates."""
    return lines.where("is_valid").select("file_name", "item_id", "quantity")


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the file name, line number and raw text of each invalid line."""
    return lines.where("NOT is_valid").select("file_name", "line_number", "raw_text")
