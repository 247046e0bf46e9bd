"""A small synthetic retail dataset that covers every data quality issue and boundary case."""

from __future__ import annotations

import math
import random
from datetime import date, datetime

from tests.support import day, line, timestamp_at
from tillmark.operators.exports import HEADER

LAST_DAY = 500
CATEGORIES = [
    "Books",
    " books\t",
    "BOOKS\xa0",
    "kid'S e-bike",
    'Vinyl 12", used',
    "чай",
    "陶器",
    "",
    "  ",
    None,
]
REGIONS = ["North", "north ", "Unknown", "", "Åsen", None]
PRICES = [4.99, 9.5, 10.0, 12.25, 19.99, 24.0, 31.4, 0.0, -3.0, 2500.0, None, math.nan]
REGULAR_CUSTOMER_IDS = [f"C{number:02}" for number in range(24)]


def generate_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    history = _generate_history(rng)
    return {
        "transactions_raw": history,
        "customers_raw": _customers(rng),
        "products": [
            ("P1", "Books", 10.0),
            ("P2", None, None),
            ("P3", "Books", 2500.0),
            ("UNSOLD", "Toys", 1.0),
        ],
        "export_lines": _make_export_lines(),
        "transaction_feed": _generate_feed(rng, history),
        "customer_updates": _make_customer_updates(),
        "score_log": _generate_score_log(rng),
    }


def _generate_line_items(
    rng: random.Random, order_ids: range, days: range, customer_ids: list[str]
) -> list[tuple]:
    lines = []
    for order_id in order_ids:
        customer_id = rng.choice(customer_ids)
        order_day = rng.choice(days)
        max_price = 20 + order_day / 9
        for _ in range(rng.randint(1, 3)):
            lines.append(
                line(
                    order_id,
                    customer_id,
                    min(order_day + rng.choice([0, 0, 0, 0, 3, 100]), days[-1]),
                    rng.choice(["P1", "P2", "P3", "DELISTED"]),
                    rng.choice(CATEGORIES),
                    rng.choice([1, 1, 2, 5, 0, -1]),
                    (
                        rng.choice(PRICES)
                        if rng.random() < 0.5
                        else round(rng.uniform(5, max_price), 2)
                    ),
                    rng.choice(REGIONS),
                )
            )
    return lines


def _generate_history(rng: random.Random) -> list[tuple]:
    lines = _generate_line_items(
        rng,
        range(100, 400),
        range(LAST_DAY - 1),
        [*REGULAR_CUSTOMER_IDS, "UNLISTED"] + ["GUEST"] * 12,
    )
    lines += rng.choices(lines, k=25) + [line(9, "C00", 40)] * 200
    return lines + [
        line(1, "C01", 0),
        line(2, "C01", LAST_DAY, quantity=-1),
        line(3, "RETURNS_ONLY", 170, quantity=-2),
        line(4, "UNPRICED", 175, price=None),
        line(5, "FREE", 175, price=0.0),
        line(6, "ALSO_UNPRICED", 20, price=None),
        # Boundary cases for the first snapshot (day 180): just inside and outside the spend, activity and label windows.
        *[
            line(10 + n, "INSIDE", order_day)
            for n, order_day in enumerate([151, 180, 270])
        ],
        *[line(20 + n, "OUTSIDE", order_day) for n, order_day in enumerate([150, 271])],
        line(30, "JUST_ACTIVE", 90),
        line(31, "JUST_LAPSED", 89),
        # Customers that tie on revenue and share an order ID.
        *[
            line(40, customer_id, 480, quantity=3)
            for customer_id in ("twin", "Twin", "twín")
        ],
    ]


def _customers(rng: random.Random) -> list[tuple]:
    edge_case_ids = "RETURNS_ONLY UNPRICED FREE INSIDE OUTSIDE JUST_ACTIVE JUST_LAPSED twin Twin twín".split()
    tiers = ["premier", "regular", "Regular", None]
    return [
        *[
            (
                customer_id,
                rng.choice(tiers),
                day(rng.randint(-60, 330)),
                rng.choice(REGIONS),
            )
            for customer_id in REGULAR_CUSTOMER_IDS
        ],
        *[(customer_id, "regular", day(10), "North") for customer_id in edge_case_ids],
        ("GUEST", None, None, None),
        ("NEVER_BOUGHT", "starter", day(-200), "South"),
        ("JUST_JOINED", "starter", day(LAST_DAY), "South"),
        ("JOINS_LATER", "starter", day(LAST_DAY + 40), "South"),
    ]


def _generate_feed(rng: random.Random, history: list[tuple]) -> list[tuple]:
    customer_ids = [
        *REGULAR_CUSTOMER_IDS[:16],
        "GUEST",
        "GUEST",
        "NEWCOMER",
        "JOINS_LATER",
    ]
    lines = _generate_line_items(
        rng, range(400, 460), range(LAST_DAY, LAST_DAY + 100), customer_ids
    )
    lines += rng.choices(history, k=15) + [
        # Late-arriving rows: a label change, an earlier date for an existing order,
        # and the first purchase of a returns-only customer.
        line(500, "OUTSIDE", 300),
        line(12, "INSIDE", 224, category="toys"),
        line(501, "RETURNS_ONLY", 400),
        line(502, "C20", LAST_DAY + 110, quantity=-1),
        *[
            line(503, customer_id, LAST_DAY + 50)
            for customer_id in ("INSIDE", "OUTSIDE", "GUEST")
        ],
    ]

    def sample_arrival_time(order_date: date) -> datetime:
        expected_day = max((order_date - day(0)).days, LAST_DAY)
        return timestamp_at(
            expected_day + rng.choice([0, 0, -1, 7, 8, 60]), rng.randrange(24)
        )

    return [
        (*row, sample_arrival_time(row[2])) for row in lines + rng.choices(lines, k=40)
    ]


def _make_customer_updates() -> list[tuple]:
    return [
        (1, "C01", "premier", day(3), "East", timestamp_at(520)),
        (1, "C01", "premier", day(3), "East", timestamp_at(520)),
        (2, "NEWCOMER", "starter", day(505), "West", timestamp_at(505)),
        (3, "C02", "regular", day(1), "East", timestamp_at(510)),
        (4, "C03", None, None, None, timestamp_at(511)),
        (5, "C02", "starter", day(1), "West", timestamp_at(510)),
        (6, "C01", "starter", day(3), "Stale", timestamp_at(502)),
        (7, "NEWCOMER", "regular", day(505), None, timestamp_at(530)),
        (8, "GUEST", None, day(0), None, timestamp_at(531)),
    ]


def _generate_score_log(rng: random.Random) -> list[tuple]:
    customer_ids = [
        *REGULAR_CUSTOMER_IDS,
        "INSIDE",
        "OUTSIDE",
        "GUEST",
        "STRANGER",
        "NEVER_BOUGHT",
        "RETURNS_ONLY",
    ]
    scorers = {
        "fine": lambda: rng.choice([rng.random()] * 8 + [None, math.nan, -1.0, 99.0]),
        "coarse": lambda: rng.choice([0.0, 0.25, 0.5, 0.75, 1.0]),
        "constant": lambda: 0.3,
    }
    score_days = [5, 180, 181, 269, 300, LAST_DAY - 90, LAST_DAY - 89]
    entries = [
        (model, rng.choice(customer_ids), day(rng.choice(score_days)), scorer())
        for model, scorer in scorers.items()
        for _ in range(200)
    ]
    entries += [
        ("one_class", "GUEST", day(100), 0.9),
        ("all_churn", "STRANGER", day(100), 0.1),
    ]
    return [(entry_id, *entry) for entry_id, entry in enumerate(entries)]


def _make_export_lines() -> list[tuple]:
    # Most of these lines are intentionally malformed.
    first_file_lines = [
        f"\ufeff{HEADER}\r",
        "1,A,2024-01-01,P1,books,1,10.00,North\r",
        '"1","A","2024-01-01","P1","books","1","10","North"',
        '2,B,2024-02-29,P2,"Bath, ""deep""",-2,12.5, North ',
        '3,B,2024-01-03,P2,  ,0,,""',
        "4,C,2024-01-04,P3,,1,9999.99,mid\rline",
        "-05,#C,2024-01-04,P\\,陶器,007,-0.5,\\N",
        "",
        "\r",
        HEADER,
        '6,A,2024-01-01,P1,7" single,1,1.0,North',
        '7,A,2024-01-01,P1,"open,1,1.0,North',
        "8,A,2024-01-01,P1,books,1,14,95,North",
        "# end of export",
    ]
    second_file_lines = [
        "1,A,2024-01-01,P1,books,1,10.0,North",
        "9223372036854775808,A,2024-01-01,P1,books,1,1.0,North",
        "+9,,2024-01-01,P1,books,1,1.0,North",
        "9,,2023-02-29,P1,books,1,1.0,North",
        "9,A,2023-02-29,,books,1,1.0,North",
        "9,A,2024-1-1,P1,books,1,1.0,North",
        '9,A,2024-01-01,"",books,two,1.0,North',
        "9,A,2024-01-01,P1,books,2147483648,1.0,North",
        "9,A,2024-01-01,P1,books,٣,1.0,North",
        *[
            f"9,A,2024-01-01,P1,books,1,{price},North"
            for price in ("1.", ".5", "1e3", "NaN", " 1.0", '"1,5"')
        ],
    ]
    files = {
        "a b.csv": first_file_lines,
        "b.csv": second_file_lines,
        "only_header.csv": [HEADER],
    }
    return [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
