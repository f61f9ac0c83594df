"""Parse landed snapshot files. Each JSON file holds a subset of the auctions from one poll."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    regexp_replace,
    to_json,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType

from gavel.functions import strict_json, times
from gavel.functions.strict_json import JSON_VARIANT
from gavel.operators import polls
from gavel.operators.selection import get_first_per_key
from gavel.schemas import INT, LONG, STRING, make_schema

# snapshot_yyyyMMddTHHmmss_N.json: the poll timestamp followed by the part number.
FILE_NAME_PATTERN = (
    r"^snapshot_(?!0000)(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)_\d+\.json\z"
)

# Extract entries as strings and parse each separately, so a malformed entry cannot affect others.
DOCUMENT_SCHEMA = make_schema(auctions=ArrayType(STRING))
ENTRY_SCHEMA = make_schema(
    id=LONG,
    item=make_schema(id=LONG, rand=LONG, seed=LONG),
    bid=LONG,
    buyout=LONG,
    quantity=INT,
    time_left=JSON_VARIANT,
)

# Sort order used to select the first entry for each auction.
ENTRY_ORDER = ("seen_at", "file_name", "position")
# Sentinel position recorded when an entire file is rejected.
WHOLE_FILE_POSITION = -1


def parse_poll_time(file_name_col: str = "file_name") -> Column:
    """Parse the poll timestamp from a file name; null if the name or timestamp is invalid."""
    timestamp_str = regexp_replace(
        file_name_col, FILE_NAME_PATTERN, "$1-$2-$3 $4:$5:$6"
    )
    return when(
        col(file_name_col).rlike(FILE_NAME_PATTERN),
        timestamp_str.try_cast("timestamp_ntz"),
    )


def validate_files(files_df: DataFrame, seen_at: datetime | None = None) -> DataFrame:
    """Validate ``(file_name, body)`` rows, returning ``status`` and ``entries`` or ``rejected_body``.

    The status is the first match among ``bad_name``, ``unreadable``, ``no_auctions`` and ``ok``.
    The poll time is parsed from the file name. If ``seen_at`` is given, it is used for all files
    instead and file names are not validated.
    """
    poll_time = times.lit_ntz(seen_at) if seen_at else parse_poll_time()
    status = (
        when(isnull("seen_at"), "bad_name")
        .when(~strict_json.is_valid_json_object("body"), "unreadable")
        .when(isnull("entries"), "no_auctions")
        .otherwise("ok")
    )
    return (
        files_df.withColumns(
            {"seen_at": poll_time, "entries": _extract_entry_json("body")}
        )
        .withColumn("status", status)
        .selectExpr(
            "file_name",
            "seen_at",
            "status",
            "IF(status = 'ok', entries, NULL) AS entries",
            "IF(status = 'ok', NULL, body) AS rejected_body",
        )
    )


def parse_snapshots(files_df: DataFrame, seen_at: datetime | None = None) -> DataFrame:
    """Explode ``(file_name, body)`` rows into one row per entry, or one row if a file has none.

    ``status`` is the file-level status. Rows for rejected files and entries have ``reason`` and
    ``raw_text`` populated.
    """
    entries_df = (
        validate_files(files_df, seen_at)
        .select("*", posexplode_outer("entries").alias("position", "entry"))
        .select("*", strict_json.parse_to_columns("entry", ENTRY_SCHEMA))
        .withColumns(
            {
                "auction_id": col("id"),
                "item_id": col("item.id"),
                "item_rand": col("item.rand"),
                "item_seed": col("item.seed"),
                "time_left": strict_json.string_value("time_left"),
            }
        )
    )
    reason = when(col("status") != "ok", col("status")).when(
        isnotnull("position"), polls.rejection_reason()
    )
    entry_text = when(isnotnull("position"), coalesce("entry", lit("null")))
    return entries_df.select(
        *ENTRY_ORDER,
        "status",
        *polls.REQUIRED_FIELDS,
        *polls.OPTIONAL_FIELDS,
        reason.alias("reason"),
        when(~polls.is_valid_row(), coalesce("rejected_body", entry_text)).alias(
            "raw_text"
        ),
    )


def valid_entries(parsed_df: DataFrame) -> DataFrame:
    """Return the valid entries from parsed snapshots as poll rows."""
    return polls.filter_valid_rows(parsed_df).drop("status", "reason", "raw_text")


def get_rejected_entries(parsed_df: DataFrame) -> DataFrame:
    """Return rejected files and entries with their rejection reason and raw text."""
    position = coalesce("position", lit(WHOLE_FILE_POSITION)).alias("position")
    return parsed_df.where("reason IS NOT NULL").select(
        "file_name", position, "reason", "raw_text"
    )


def summarise_files(parsed_df: DataFrame) -> DataFrame:
    """Return each file's status and its counts of valid and rejected entries."""
    return parsed_df.groupBy("file_name", "seen_at", "status").agg(
        expr("count_if(position IS NOT NULL AND reason IS NULL) AS valid_entries"),
        expr(
            "count_if(position IS NOT NULL AND reason IS NOT NULL) AS rejected_entries"
        ),
    )


def get_latest_poll_files(files_df: DataFrame) -> DataFrame:
    """Return the files of the latest poll that has a valid file, without reading older polls."""
    while latest_poll_time := files_df.select(F.max(parse_poll_time())).first()[0]:
        poll_files_df = files_df.where(
            parse_poll_time() == times.lit_ntz(latest_poll_time)
        )
        if not validate_files(poll_files_df).where("status = 'ok'").isEmpty():
            return poll_files_df
        files_df = files_df.where(parse_poll_time() < times.lit_ntz(latest_poll_time))
    return files_df.where(lit(False))


def live_market(files_df: DataFrame) -> DataFrame:
    """Return the latest landed poll's buyable listings, deduplicated to each auction's first entry."""
    entries_df = valid_entries(parse_snapshots(get_latest_poll_files(files_df)))
    return polls.get_buyable_listings(
        get_first_per_key(entries_df, ["auction_id"], ENTRY_ORDER)
    )


def _extract_entry_json(body_col: str) -> Column:
    """Extract each element of the auctions array as JSON text.

    The parser strips the quotes from string elements, so a string containing an encoded object
    could be mistaken for a real object. Such strings only occur in documents with escape
    sequences, so the second parse that restores the quotes is limited to those documents.
    """
    entry_texts = strict_json.parse(body_col, DOCUMENT_SCHEMA)["auctions"]
    entry_variants = strict_json.parse(
        body_col, make_schema(auctions=ArrayType(JSON_VARIANT))
    )["auctions"]
    requoted_texts = zip_with(
        entry_texts,
        entry_variants,
        lambda text, variant: when(
            strict_json.is_string(variant), to_json(variant)
        ).otherwise(text),
    )
    return coalesce(when(col(body_col).contains("\\"), requoted_texts), entry_texts)
