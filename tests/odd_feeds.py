"""Small marketplace feeds with frequent data quality issues of every kind.

All ids, locations and comments are synthetic, and the invalid values are intentional.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

from quayside.plans.silver import ORDER_STATUSES
from quayside.sources.feeds import FEEDS

ZIPS = [
    "01409",
    "1409",
    " 01409 ",
    "00000",
    "99999",
    "20000",
    "30000",
    "40000",
    "100000",
    "-1",
    "abc",
    "01409-000",
    "",
]
CITIES = [
    "são paulo",
    "SAO PAULO",
    "sa\u0303o  paulo ",
    "rio",
    "Rio",
    "\uff5a",
    "\U0001f600",
    "",
]
STATES = ["SP", "SP", "RJ", "BA", "sp", " BA ", "XX"]
CATEGORIES = ["toys", "toys", "books", "garden", "TOYS", "unlisted"]
EDGE_CASE_NUMBERS = [
    "",
    " ",
    "0",
    "-1",
    "0.004",
    "0.005",
    " 7.5 ",
    "1e2",
    "12,50",
    "R$ 3.10",
    "NaN",
    "99999999999",
    "3x",
    ".5",
]
EDGE_CASE_TIMESTAMPS = [
    "",
    "pending",
    "2018-02-30 10:00:00",
    "03/04/2018 17:07",
    "2015-06-01",
    "2099-01-01T00:00:00",
    "2020-01-01",
]
COMMENTS = [
    "fine",
    " ",
    "",
    'he said "hi",\nand left',
    "line\r\nbreak",
    "back\\slash\\",
    "\t",
    "#1 \U0001f620",
    '"',
]
RUN_BOUNDARIES = [
    datetime(2018, 1, 1),
    datetime(2019, 1, 1),
    datetime(2017, 12, 31, 23, 59, 59),
    datetime(2021, 3, 1),
]


def make_edge_case_feeds(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all nine feeds.

    Unique customer id, product, seller and zip prefix each have one hot key covering about a third of the rows.
    """
    rng = Random(seed)
    choice = rng.choice

    def make_id(prefix: str, cardinality: int, skewed: bool = False) -> str:
        return f"{prefix}{0 if skewed and rng.random() < 1 / 3 else rng.randrange(cardinality)}"

    def make_number(low: float, high: float, decimals: int = 2) -> str:
        return (
            choice(EDGE_CASE_NUMBERS)
            if rng.random() < 0.1
            else f"{rng.uniform(low, high):.{decimals}f}"
        )

    def make_coordinate(low: float, high: float) -> str:
        # Avoid huge angles: at billions of degrees, the sine of the mean depends on floating-point summation order.
        return make_number(low, high, 5).replace("99999999999", "-999")

    def make_datetime() -> datetime:
        return datetime(2017, 10, 1) + timedelta(
            days=15 * rng.randrange(36), hours=choice([0, 1, 23])
        )

    def make_timestamp(base_time: datetime, offset_days: int = 0) -> str:
        return (
            choice(EDGE_CASE_TIMESTAMPS)
            if rng.random() < 0.1
            else str(base_time + timedelta(days=offset_days))
        )

    def make_address() -> list[str]:
        return [
            choice(ZIPS[:8] if rng.random() < 0.8 else ZIPS),
            choice(CITIES),
            choice(STATES),
        ]

    def make_order() -> list[str]:
        placed_at = make_datetime()
        timestamps = [
            make_timestamp(placed_at, days)
            for days in (0, 1, choice([3, -1]), rng.randrange(-2, 30), 20)
        ]
        return [
            make_id("o", 120),
            make_id("c", 150),
            choice([*ORDER_STATUSES, *["delivered"] * 8, "SHIPPED", " created"]),
            *timestamps,
        ]

    row_factories = {
        "customers": (
            220,
            lambda: [make_id("c", 140), make_id("u", 60, skewed=True), *make_address()],
        ),
        "orders": (170, make_order),
        "order_items": (
            500,
            lambda: [
                make_id("o", 125),
                make_number(1, 4, 0),
                make_id("p", 32, True),
                make_id("s", 13, True),
                make_number(1, 90),
                make_number(0, 9),
            ],
        ),
        "order_payments": (
            160,
            lambda: [
                make_id("o", 130),
                make_number(1, 3, 0),
                choice(["boleto", "voucher", "PIX"]),
                make_number(0, 9, 0),
                make_number(-5, 300),
            ],
        ),
        "order_reviews": (
            140,
            lambda: [
                make_id("r", 110),
                make_id("o", 130),
                make_number(0, 6, 0),
                choice(COMMENTS),
                make_timestamp(make_datetime()),
            ],
        ),
        "products": (
            45,
            lambda: [
                make_id("p", 30),
                choice(CATEGORIES),
                *(make_number(1, 500, 1) for _ in range(7)),
            ],
        ),
        "sellers": (20, lambda: [make_id("s", 12), *make_address()]),
        "geolocation": (
            150,
            lambda: [
                choice([ZIPS[0], *[choice(ZIPS[1:7])] * 2]),
                make_coordinate(-30, 0),
                make_coordinate(-70, -35),
                *make_address()[1:],
            ],
        ),
        "category_translation": (
            7,
            lambda: [choice(CATEGORIES[:4]), choice(["games", "reading", "outdoor"])],
        ),
    }
    feeds = {}
    for feed, (count, make_row) in row_factories.items():
        rows = [
            {
                column: None if rng.random() < 0.04 else value
                for column, value in zip(FEEDS[feed], make_row())
            }
            for _ in range(count)
        ]
        rows += rng.sample(rows, count // 7)
        feeds[feed] = [
            {
                **row,
                "landed_at": (
                    choice(RUN_BOUNDARIES) if rng.random() < 0.1 else make_datetime()
                ),
            }
            for row in rows
        ]
        feeds[feed] += rng.sample(feeds[feed], count // 20)
    return feeds
