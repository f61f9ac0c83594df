"""Tests for parsing snapshots, item documents and request files. Malformed inputs are synthetic."""

import json
from datetime import datetime

from gavel.operators import items, requests, snapshots
from tests.builders import (
    documents,
    make_auction_entry,
    files,
    at_hour,
    make_item_document,
    make_snapshot_file,
    collect_tuples,
)


def test_file_status_reports_first_failed_check(spark):
    valid_body = make_snapshot_file(1, make_auction_entry(1))["body"]
    cases = [
        (valid_body, "ok"),
        ('{"auctions": []}', "ok"),
        (None, "unreadable"),
        ("", "unreadable"),
        (valid_body[:-1], "unreadable"),
        (valid_body + valid_body, "unreadable"),
        ('{"auctions": null}', "no_auctions"),
        ('{"auctions": {"id": 1}}', "no_auctions"),
        ('{"auctions": "[]"}', "no_auctions"),
        ('{"Auctions": []}', "no_auctions"),
    ]
    rows = [
        make_snapshot_file(1, part=part) | {"body": body}
        for part, (body, _) in enumerate(cases)
    ]
    summary_df = snapshots.summarise_files(
        snapshots.parse_snapshots(files(spark, *rows))
    )
    assert collect_tuples(summary_df) == [
        (row["file_name"], at_hour(1), status, int(body == valid_body), 0)
        for row, (body, status) in zip(rows, cases)
    ]


def test_parse_poll_time_requires_valid_file_name_and_timestamp(spark):
    invalid_names = [
        "snapshot_latest_1.json",
        "snapshot_20230229T000000_1.json",
        "snapshot_20240101T240000_1.json",
        "snapshot_20240101T000060_1.json",
        "snapshot_00000101T000000_1.json",
        "snapshot_20240101T000000_.json",
        "snapshot_20240101T000000_1.json\n",
        "2024-01-01 00:00:00",
    ]
    valid_name = "snapshot_20240229T235959_0042.json"
    files_df = files(
        spark, *({"file_name": name} for name in [*invalid_names, valid_name])
    )
    actual = dict(collect_tuples(files_df, "file_name", snapshots.parse_poll_time()))
    assert actual == dict.fromkeys(invalid_names) | {
        valid_name: datetime(2024, 2, 29, 23, 59, 59)
    }


def test_invalid_entries_are_rejected_without_dropping_valid_entries(spark):
    invalid_entries = [
        make_auction_entry("1"),
        make_auction_entry(1, buyout=100.0),
        make_auction_entry(1, bid=2**63),
        make_auction_entry(1, quantity=2**31),
        make_auction_entry(1, time_left=12),
        make_auction_entry(1, item=[10]),
        json.dumps(make_auction_entry(1)),
        [make_auction_entry(1)],
        None,
    ]
    entries = [
        entry
        for index, invalid in enumerate(invalid_entries)
        for entry in (invalid, make_auction_entry(100 + index))
    ]
    parsed_df = snapshots.parse_snapshots(
        files(spark, make_snapshot_file(1, *entries, part=2))
    )

    valid_rows = collect_tuples(
        snapshots.valid_entries(parsed_df), "position", "auction_id"
    )
    assert valid_rows == [
        (2 * index + 1, 100 + index) for index in range(len(invalid_entries))
    ]
    rejected_rows = collect_tuples(
        snapshots.get_rejected_entries(parsed_df), "position", "reason", "raw_text"
    )
    assert [json.loads(text) for *_, text in rejected_rows] == invalid_entries
    assert rejected_rows[1][:2] == (2, "no valid buyout")


def test_item_rand_and_seed_are_optional_integers(spark):
    item_fields = [
        {},
        {"rand": -7, "seed": 3_000_000_000},
        {"rand": "7", "seed": 1.5, "extra": [1]},
    ]
    entries = (
        make_auction_entry(index, item={"id": 10} | fields)
        for index, fields in enumerate(item_fields)
    )
    valid_df = snapshots.valid_entries(
        snapshots.parse_snapshots(files(spark, make_snapshot_file(1, *entries)))
    )
    actual = collect_tuples(valid_df, "auction_id", "item_rand", "item_seed")
    assert actual == [(0, None, None), (1, -7, 3_000_000_000), (2, None, None)]


def test_latest_poll_files_come_from_last_readable_poll(spark):
    expected = [
        make_snapshot_file(2, make_auction_entry(1)),
        make_snapshot_file(2, make_auction_entry(2), part=1),
    ]
    files_df = files(
        spark,
        make_snapshot_file(1, make_auction_entry(1)),
        *expected,
        make_snapshot_file(3) | {"body": "{"},
    )
    assert collect_tuples(snapshots.get_latest_poll_files(files_df)) == [
        tuple(row.values()) for row in expected
    ]


def test_item_documents_are_flattened_and_invalid_values_become_null(spark):
    complete_doc = make_item_document(
        1,
        10,
        id=99,
        name=" É\U0001f600 ",
        required_level=2,
        item_class={"name": "Arms"},
        item_subclass={"name": "Axe"},
        purchase_price=2**40,
        sell_price=2_900,
        max_count=0,
        is_equippable=True,
        is_stackable=False,
    )
    invalid_values_doc = make_item_document(
        2,
        11,
        name="",
        required_level=2**31,
        item_class={"name": 3},
        sell_price="1",
        is_stackable=1,
    )
    parsed_df = items.parse_item_documents(
        documents(spark, complete_doc, invalid_values_doc)
    )
    assert collect_tuples(items.build_catalog_rows(parsed_df)) == [
        (
            10,
            " É\U0001f600 ",
            "Plain",
            1,
            2,
            "Arms",
            "Axe",
            109951162,
            77,
            0,
            29,
            0,
            True,
            False,
        ),
        (11, "", "Plain", 1, *[None] * 10),
    ]


def test_invalid_item_documents_have_rejection_reason_and_null_attributes(spark):
    invalid_docs = [
        make_item_document(1, 10, name=None),
        make_item_document(2, 10, quality="Plain"),
        make_item_document(3, 10, level=1.0),
        make_item_document(4, 10) | {"body": '{"code": 404}'},
        make_item_document(5, 10) | {"body": '{"name": "Axe"'},
        make_item_document(6, 10) | {"body": None},
    ]
    parsed_df = items.parse_item_documents(documents(spark, *invalid_docs))
    assert set(collect_tuples(parsed_df, *items.ATTRIBUTE_COLUMNS)) == {
        (None,) * len(items.ATTRIBUTE_COLUMNS)
    }
    reasons = ["incomplete"] * 4 + ["unreadable"] * 2
    expected = [
        (row["fetch_id"], 10, reason, row["body"])
        for row, reason in zip(invalid_docs, reasons)
    ]
    assert collect_tuples(items.get_rejected_documents(parsed_df)) == expected


def test_request_lines_are_parsed_as_two_integers_or_rejected(spark):
    valid_lines = {
        "1,2": (1, 2),
        ' "+3" , "-4" ': (3, -4),
        f"{2**63 - 1},000": (2**63 - 1, 0),
    }
    invalid_lines = [
        "item_id,quantity",
        "1",
        "1,",
        "1,2,3",
        "1,2.0",
        '"1,2"',
        '" 1",2',
        "\t1,2",
        "١,2",
    ]
    invalid_lines += [f"{2**63},1", f"1,{2**31}"]
    body = "\r\n".join(["5,5", *valid_lines, *invalid_lines, "", "   ", "1,2"])
    lines_df = requests.parse_request_files(
        files(spark, {"file_name": "a.csv", "body": body})
    )

    actual = collect_tuples(
        requests.get_valid_requests(lines_df), "item_id", "quantity"
    )
    assert actual == sorted([*valid_lines.values(), (1, 2)])
    assert collect_tuples(
        requests.get_rejected_lines(lines_df), "line_number", "raw_text"
    ) == list(enumerate(invalid_lines, 5))
    assert set(
        collect_tuples(lines_df.where("NOT is_valid"), "item_id", "quantity")
    ) == {(None, None)}


def test_large_snapshot_is_parsed_without_truncation(spark):
    large_file = make_snapshot_file(
        1,
        *(make_auction_entry(key) for key in range(100_000)),
        make_auction_entry("the last is invalid"),
    )
    summary_df = snapshots.summarise_files(
        snapshots.parse_snapshots(files(spark, large_file))
    )
    assert collect_tuples(summary_df, "valid_entries", "rejected_entries") == [
        (100_000, 1)
    ]
