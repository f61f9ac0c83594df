"""Tests for CSV reports, landing files, SQL files and JDBC."""

import random
import uuid
from datetime import datetime
from pathlib import Path

import pytest
from gavel.schemas import BOOLEAN, DOUBLE, LONG, STRING, TIME, make_schema
from gavel.sources import landing
from gavel.sources.csv_reports import read_report, write_report
from gavel.sources.statements import run_statement_file
from tests.builders import (
    collect_column,
    feed,
    files,
    make_df,
    at_hour,
    item,
    write_landing_files,
    make_listing,
    market,
    make_feed_row,
    collect_tuples,
)

REPORT_SCHEMA = make_schema(
    id=LONG, text=STRING, price=DOUBLE, at=TIME, flag=BOOLEAN, last=STRING
)


def test_report_round_trip_is_lossless(spark, tmp_path):
    rng = random.Random(5)
    # Edge cases for CSV quoting, escaping, encoding and null handling.
    tokens = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "NULL",
        "\\N",
        "é",
        "﻿",
        "\0",
    ]
    texts = [None, "", '""', *tokens]
    texts += ["".join(rng.choices(tokens, k=rng.randrange(2, 6))) for _ in range(600)]
    common_values = {
        "price": 0.1 + 0.2,
        "at": datetime(2024, 3, 10, 2, 30, 0, 1),
        "flag": False,
    }
    rows = [
        {"id": 2**63 - 1 - i, "text": text, "last": text} | common_values
        for i, text in enumerate(texts)
    ]
    report_df = make_df(spark, REPORT_SCHEMA, [*rows, {}])
    write_report(report_df, str(tmp_path))
    assert collect_tuples(
        read_report(spark, str(tmp_path), REPORT_SCHEMA)
    ) == collect_tuples(report_df)


def test_empty_report_overwrites_previous_report_with_header_only(spark, tmp_path):
    write_report(make_df(spark, REPORT_SCHEMA, [{"id": 1}]), str(tmp_path))
    report_path = write_report(make_df(spark, REPORT_SCHEMA, []), str(tmp_path))
    assert read_report(spark, str(tmp_path), REPORT_SCHEMA).isEmpty()
    (part_file,) = Path(report_path).glob("*.csv")
    assert part_file.read_text() == ",".join(REPORT_SCHEMA.names) + "\n"


def test_reading_missing_report_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_report(spark, str(tmp_path), REPORT_SCHEMA)


def test_read_files_preserves_file_names_and_contents(spark, tmp_path):
    rows = [
        {"file_name": "a b+c%20.csv", "body": "é\r\n2\n"},
        {"file_name": "d e", "body": ""},
    ]
    files_df = landing.read_files(spark, write_landing_files(tmp_path / "in", *rows))
    assert collect_tuples(files_df) == [tuple(row.values()) for row in rows]


def test_read_latest_poll_combines_rows_across_files(spark, tmp_path):
    for batch_rows in (
        [make_feed_row(1, 1)],
        [make_feed_row(2, 1), make_feed_row(3, 2)],
        [make_feed_row(4, 2, late=9)],
    ):
        feed(spark, *batch_rows).coalesce(1).write.mode("append").parquet(str(tmp_path))
    assert collect_column(
        landing.read_latest_poll(spark, str(tmp_path)), "auction_id"
    ) == [3, 4]


def test_unpack_files_writes_all_files_inside_target_directory(spark, tmp_path):
    file_names = ["../escape.json", "_hidden.json", "plain.json"]
    archive_df = files(
        spark, *({"file_name": name, "body": name} for name in file_names)
    )
    landing.unpack_files(archive_df, str(tmp_path / "the inbox"))
    assert [path.name for path in tmp_path.iterdir()] == ["the inbox"]
    assert (
        collect_column(landing.read_files(spark, str(tmp_path / "the inbox")), "body")
        == file_names
    )


def test_sql_file_can_query_market_tables_by_name(spark, tmp_path):
    sql_path = tmp_path / "question.sql"
    sql_path.write_text(
        "-- Braces and a final semicolon are fine: {}\n"
        "SELECT name AS item, count(*) AS seen\n"
        "FROM listings JOIN item_catalog USING (item_id) JOIN sightings USING (auction_id)\n"
        "GROUP BY name;\n"
    )
    result_df = run_statement_file(
        market(spark, [make_listing(1, times_seen=3)], [item(10)]), sql_path
    )
    assert (result_df.columns, collect_tuples(result_df)) == (
        ["item", "seen"],
        [("Item 10", 3)],
    )


@pytest.fixture(scope="module")
def exported(spark):
    listings = [
        make_listing(2**40 + i, first_seen=at_hour(i + 0.0001), times_seen=2)
        for i in range(20)
    ]
    edge_case_listing = make_listing(-1, item_id=None, time_left=None, item_seed=2**35)
    return market(
        spark,
        [*listings, edge_case_listing],
        [item(10, name="é'\n", is_stackable=True)],
    )
