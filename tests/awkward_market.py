"""A small edge-case dataset. All data, including the corrupted text, is synthetic.

It covers cases missing from the sample datasets: negative ids, amounts and quantities, boundary
values for each type, tied prices and counts, auctions that run for weeks or change their item, and
more failing items than the limit of a single backfill.
"""

import random
from datetime import timedelta

from tests.builders import (
    make_auction_entry,
    at_hour,
    item,
    make_item_document,
    make_listing,
    make_feed_row,
    make_snapshot_file,
)

ITEM_IDS = [-3, 0, 1, 1, 1, 1, 2, 3, 4, 5, 6, 2**40, 77, 78, None]
QUANTITIES = [1, 1, 1, 1, 2, 3, 3, 20, 0, -2, 2**31 - 1, None]
DURATIONS = ["VERY_LONG"] * 9 + ["LONG", "very_long", "VERY_LONG ", "", None]
COPPER_AMOUNTS = [
    0,
    99,
    100,
    2_900,
    2_950,
    9_000,
    11_300,
    30_000,
    30_000,
    90_000,
    2**42,
    -150,
    None,
]
ITEM_NAMES = [
    "",
    "NULL",
    " Axe ",
    "axe",
    'a,"b"\\',
    "two\r\nlines",
    "é",
    "é",
    "￮",
    "\U0001f600",
]
HOURS_TO_EXPORT = 9 * 24 + 12


def tables(seed=11):
    rng = random.Random(seed)
    listings, sightings = _generate_stored_market(rng)
    return {
        "listings": listings,
        "sightings": sightings,
        "item_catalog": _generate_catalog(rng),
        "auction_feed": _generate_feed(rng),
        "snapshot_files": _generate_snapshots(rng),
        "item_documents": _generate_documents(rng),
        "quote_requests": [
            {
                "request_id": request_id,
                "item_id": rng.choice(ITEM_IDS),
                "quantity": rng.choice(QUANTITIES),
                "requested_at": at_hour(rng.randrange(400, 450)),
            }
            for request_id in range(-5, 60)
        ],
        "request_files": [
            {
                "file_name": "a.csv",
                "body": 'item_id,quantity\n1,2\n1,2\r\n "+2" ,-3\n  \n1,2.5\n7',
            },
            {
                "file_name": "b.csv",
                "body": "1,1\n3,2147483648\n\t3,1\nitem_id,quantity\n3,0\n",
            },
            {"file_name": "c.csv", "body": ""},
            {"file_name": "d.csv", "body": None},
        ],
    }


def _generate_stored_market(rng):
    hours = [hour for hour in range(HOURS_TO_EXPORT + 1) if hour % 50 > 5]
    polls = sorted(
        [at_hour(hour) for hour in hours] + [at_hour(181) - timedelta(microseconds=1)]
    )
    start_indices = [
        0,
        1,
        30,
        31,
        40,
        100,
        *(polls.index(at_hour(181)) - offset for offset in (0, 1, 2)),
    ]
    listings = [
        make_listing(1000 + index, item_id=100 + index, silver=0)
        for index in range(260)
    ]
    sightings = [{"auction_id": 2**62, "seen_at": poll} for poll in polls]
    for auction_id in range(-20, 600):
        start_index = rng.choice(start_indices)
        row = make_listing(
            auction_id,
            rng.choice(ITEM_IDS),
            rng.choice(
                [0, -5, 30, 90, 300, 900, 100 * (2**31 - 1), *rng.sample(range(999), 9)]
            ),
            quantity=rng.choice(QUANTITIES),
            time_left=rng.choice(DURATIONS),
            bid_gold=rng.choice([0, 1, 7, None]),
            item_seed=rng.choice([None, -(2**63), 2**63 - 1]),
            first_seen=polls[start_index],
        )
        listings.append(row | ({"buyout_silver": None} if auction_id % 40 == 0 else {}))
        first_index = start_index + rng.choice([0, 0, 0, 1])
        seen_times = polls[
            first_index : first_index + rng.choice([0, 1, 3, 11, 12, 13, 60])
        ]
        sightings += [
            {"auction_id": auction_id, "seen_at": poll} for poll in seen_times
        ]
    return listings, sightings


def _generate_catalog(rng):
    return [
        item(
            item_id,
            name=name,
            quality=rng.choice(["Plain", "", "￮", "\U0001f600"]),
            item_class=rng.choice(["Arms", "Arms", "arms", "a=b", None]),
            item_subclass=rng.choice(["Axe", "Rod", None]),
            sell_gold=rng.choice([0, 0, 3, 2**31 - 1, None]),
            sell_silver=rng.choice([0, 30, 90]),
            is_equippable=rng.choice([True, False, None]),
        )
        for item_id, name in zip([-3, 0, 1, 2, 3, 4, 5, 6, 2**40, 9], ITEM_NAMES)
    ]


def _generate_feed(rng):
    rows = []
    for auction_id in range(550, 800):
        start_hour = rng.choice([2, 170, 230, 231, 300, 348, 349, 390, 396])
        fields = {
            "item_id": rng.choice([*ITEM_IDS, 500]),
            "quantity": rng.choice(QUANTITIES),
        }
        hours = range(start_hour, 397, rng.choice([1, 1, 1, 97]))
        for hour in hours[: rng.choice([1, 2, 8, 12, 13, 16])]:
            row = make_feed_row(
                auction_id,
                hour,
                late=rng.choice([0, 0, 0, 0, 1, 50, 50.001, 170]),
                bid=rng.choice(COPPER_AMOUNTS),
                buyout=rng.choice(COPPER_AMOUNTS),
                time_left=rng.choice(DURATIONS),
                **(fields if rng.random() < 0.9 else fields | {"item_id": 2}),
            )
            rows += [row] * rng.choice([1, 1, 1, 3])
    rng.shuffle(rows)
    return rows


def _generate_snapshots(rng):
    def make_random_entry():
        overrides = {
            "buyout": rng.choice([*COPPER_AMOUNTS, "none", 1.5, 2**63]),
            "quantity": rng.choice([*QUANTITIES, 2**31]),
            "time_left": rng.choice([*DURATIONS, 4]),
            "item": {
                "id": rng.choice([*ITEM_IDS, 50, 51]),
                "rand": rng.choice([-1, "x", None]),
            },
        }
        return rng.choice(
            [make_auction_entry(rng.randrange(590, 640), **overrides)] * 9
            + [None, 7, [], {}]
        )

    valid_files = [
        make_snapshot_file(hour, *(make_random_entry() for _ in range(25)), part=part)
        for hour in (228, 229, 231)
        for part in (0, 2, 10)
    ]
    body = valid_files[0]["body"]
    return [
        *valid_files,
        make_snapshot_file(230),
        make_snapshot_file(232) | {"body": body[:-3]},
        make_snapshot_file(229, part=3) | {"body": body + " trailing"},
        make_snapshot_file(229, part=4) | {"body": f"[{body}]"},
        make_snapshot_file(229, part=5) | {"body": '{"auctions": {}}'},
        make_snapshot_file(229, part=6) | {"body": ""},
        make_snapshot_file(229, part=7) | {"body": None},
        {"file_name": "snapshot_20240230T000000_1.json", "body": body},
        {"file_name": "../snapshot_20240110T120000_1.json", "body": body},
        {"file_name": "_a [b]: 100%+.json", "body": body},
    ]


def _generate_documents(rng):
    rows = []
    for item_id in [1, 50, 77, 77, 77, 78, 500, 500, 999, *range(100, 360, 7)]:
        rows.append(
            make_item_document(
                len(rows),
                item_id,
                at=rng.randrange(2),
                id=-1,
                name=rng.choice([*ITEM_NAMES, 5, None]),
                level=rng.choice([0, 1, 2, 3, 4, 5, 6, 7, 2**31, "3"]),
                item_class=rng.choice([{"name": "Arms"}, {"name": 3}, "Arms", None]),
                sell_price=rng.choice([*COPPER_AMOUNTS, 2.0, 2**64]),
                is_stackable=rng.choice([True, False, "true", 1]),
            )
        )
    return [*rows, rows[0] | {"fetch_id": -1, "item_id": 51, "body": "<html>"}]
