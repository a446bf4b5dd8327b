"""Small synthetic input tables with a high proportion of dirty data and edge cases.

Values are sampled from small pools to produce duplicate keys, tied timestamps and rounding ties.
Every nullable field contains some nulls, and the data is skewed toward one product, one user and
one edited order.
"""

import csv
import io
from collections.abc import Iterable
from datetime import datetime, timedelta
from random import Random

from cartstrata import schemas
from cartstrata.schemas import TableSpec
from cartstrata.sources.delimited import FEEDS, Feed

_START = datetime(2023, 1, 1)
_EDITED_AT = datetime(2025, 1, 1)
_CATEGORIES = (
    ["Toys"] * 6 + ["Lamps, floor"] * 3 + [" Toys ", "TOYS", "\tToys", "  ", 'A "B"']
)
_BAD_DATES = [
    "31-02-2024",
    "1-1-2024",
    "2024-01-05",
    "05-01-2024 ",
    "00-01-2024",
    "05-13-2024",
]
_NAMES = [
    "Smoked ham",
    "SMOKED; eel",
    "crème fraîche",
    "100% juice",
    '12" pizza',
    "Oat milk",
    "",
]
# Sparse IDs that include negative values and values outside the 32-bit range.
_ORDER_IDS = [(index - 20) * 2**28 + index % 3 for index in range(40)] + list(
    range(100, 260)
)


def generate_dirty_tables(seed: int = 7) -> dict[TableSpec, list[tuple]]:
    """Generate rows for all input tables, deterministically for a given ``seed``."""
    rng = Random(seed)
    arrival_times = {
        order_id: _START + timedelta(days=rng.randrange(720)) for order_id in _ORDER_IDS
    }
    tables = {
        schemas.SHOP_SALES: _generate_sales(rng),
        schemas.DEPARTMENTS: list(
            enumerate(["deli", "Deli", None, "éclairs", "deli", "idle"])
        ),
        schemas.AISLES: list(
            enumerate(["fish", "milk", None, "milk", "", "juice", "idle"])
        ),
        schemas.PRODUCTS: _generate_products(rng),
        schemas.ORDERS: _generate_orders(rng, arrival_times),
        schemas.PRIOR_LINES: _generate_lines(rng, arrival_times, 1800),
        schemas.TRAIN_LINES: _generate_lines(rng, arrival_times, 400),
    }
    return tables | {
        schemas.LANDING_LINES: [
            line
            for feed in FEEDS.values()
            for line in _generate_landing_lines(rng, feed, tables[feed.table])
        ],
        schemas.ORDER_EDITS: _generate_change_log(
            rng, (_generate_order_edit(rng) for _ in range(150))
        ),
        schemas.SALE_EDITS: _generate_change_log(
            rng, _generate_sale_edits(rng, tables[schemas.SHOP_SALES])
        ),
        schemas.CATALOG_EDITS: _generate_change_log(
            rng, (_generate_catalog_edit(rng) for _ in range(12))
        ),
        schemas.STOCKOUTS: _generate_change_log(
            rng, (_generate_stockout_row(rng) for _ in range(80))
        ),
    }


def _generate_sales(rng: Random) -> list[tuple]:
    rows = []
    for _ in range(900):
        sale_date = _START + timedelta(days=rng.randrange(730))
        fields = _inject_nulls(
            rng,
            rng.choice(_BAD_DATES) if rng.random() < 0.05 else f"{sale_date:%d-%m-%Y}",
            rng.choice(_CATEGORIES),
            rng.choice([10.05, 1.005, 19.99, 7.5, 12.25] * 6 + [0.0, -2.01, 123456.78]),
            rng.choice([0.0, 0.0, 9.99, 10.0, 50.0, 12.125, 100.0, -5.0, 130.0]),
            rng.choice(["Member", " Member", "Guest"]),
            rng.choice([0.0, 0.1, 0.2, 45.5, -3.0]),
            rng.choice([1, 1, 2, 3, 7, 0, -1]),
        )
        for _ in range(rng.choice([1] * 8 + [2, 3])):
            rows.append(
                (*fields, sale_date + timedelta(days=rng.choice([0, 0, 1, 100, 400])))
            )
    return rows


def _generate_products(rng: Random) -> list[tuple]:
    rows = [
        _inject_nulls(
            rng, product_id, rng.choice(_NAMES), product_id % 6, rng.randrange(5)
        )
        for product_id in [*range(24), 2, 3, 3]
    ]
    return [*rows, *rows[:2], (24, "Unfiled milk", 99, 99)]


def _generate_order_fields(rng: Random, order_id: int) -> tuple:
    return _inject_nulls(
        rng,
        order_id,
        _choose_with_skew(rng, 1, rng.randrange(2, 14)),
        rng.choice(["prior"] * 6 + ["train", "train", "test", "PRIOR", "", "a/b=c%"]),
        rng.randrange(16),
        rng.choice([0, 0, 1, 6]),
        rng.choice([0, 9, 24]),
        rng.choice([0.0, 3.5, 7.0, 30.0]),
    )


def _generate_orders(rng: Random, arrival_times: dict[int, datetime]) -> list[tuple]:
    rows = [
        (
            *_generate_order_fields(rng, order_id),
            arrival_times[order_id] + _random_delay(rng),
        )
        for order_id in _ORDER_IDS
        for _ in range(rng.choice([1] * 8 + [0, 2]))
    ]
    return rows + rows[:8]


def _generate_lines(
    rng: Random, arrival_times: dict[int, datetime], count: int
) -> list[tuple]:
    rows = []
    for order_id in rng.choices(_ORDER_IDS, k=count):
        product_id = _choose_with_skew(rng, 0, rng.randrange(28))
        fields = _inject_nulls(
            rng, order_id, product_id, rng.randrange(-1, 5), rng.randrange(2)
        )
        rows.append((*fields, arrival_times[order_id] + _random_delay(rng)))
    return rows + rows[:30]


def _generate_landing_lines(rng: Random, feed: Feed, rows: list[tuple]) -> list[tuple]:
    """Serialize rows as landing lines for two CSV files, mixing in deliberately corrupted lines."""
    separator = feed.separator
    column_count = len(feed.table.fields)
    buffer = io.StringIO()
    writer = csv.writer(buffer, delimiter=separator, lineterminator="\n")
    writer.writerows(
        [*row[:column_count], *[None] * feed.ends_in_separator] for row in rows
    )
    header = separator.join(feed.table.fields)
    corrupted_lines = [
        "",
        "  ",
        "\t",
        header,
        "77",
        separator * (feed.field_count - 1),
        separator * 9,
    ]
    for numeric_text in ("1.5", '"88"', "30d", "9" * 10, "9" * 20):
        corrupted_lines.append(separator.join([numeric_text] * feed.field_count))
    lines = buffer.getvalue().splitlines() + corrupted_lines
    rng.shuffle(lines)
    files = {
        f"{feed.table.name} 1+1=100%.csv": [header, *lines[::2]],
        f"in/{feed.table.name}.csv": [
            f"{line}\r" for line in ["\ufeff" + header, *lines[1::2]]
        ],
    }
    return [
        (file_name, line_number, feed.table.name, line)
        for file_name, file_lines in files.items()
        for line_number, line in enumerate(file_lines, 1)
    ]


def _generate_order_edit(rng: Random) -> tuple:
    order_id = _choose_with_skew(rng, 100, rng.choice([*_ORDER_IDS[::3], 900, 901]))
    return (_random_change_type(rng), *_generate_order_fields(rng, order_id))


def _generate_sale_edits(rng: Random, sales: list[tuple]) -> list[tuple]:
    fields = schemas.SHOP_SALES.fields
    pool = [dict(zip(fields, row, strict=False)) for row in sales[:40]] + [
        dict.fromkeys(fields)
    ]
    pool += [row | {"product_category": "Renamed"} for row in pool[:8]]
    return [
        (rng.choice(pool), _choose_with_skew(rng, None, rng.choice(pool)))
        for _ in range(90)
    ]


def _generate_catalog_edit(rng: Random) -> tuple:
    ids = [_choose_with_skew(rng, None, rng.choice([0, 1, 2, 99])) for _ in range(2)]
    return (_random_change_type(rng), *ids, rng.choice(["milk", "new", None]))


def _generate_stockout_row(rng: Random) -> tuple:
    return _inject_nulls(rng, rng.choice(_ORDER_IDS), *rng.choices(range(28), k=2))


def _generate_change_log(rng: Random, edits: Iterable[tuple]) -> list[tuple]:
    rows = [
        (edit_id, _EDITED_AT + timedelta(hours=rng.randrange(6)), *edit)
        for edit_id, edit in enumerate(edits)
    ]
    return rows + rows[::7]


def _random_change_type(rng: Random) -> str:
    return rng.choice(["upsert"] * 5 + ["delete", "delete", "UPSERT"])


def _random_delay(rng: Random) -> timedelta:
    return timedelta(hours=rng.choice([0] * 8 + [48, -48, 49, -49, 6000]))


def _choose_with_skew(rng: Random, hot_value: object, other_value: object) -> object:
    return hot_value if rng.random() < 1 / 3 else other_value


def _inject_nulls(rng: Random, *values: object) -> tuple:
    null_probability = 1 if rng.random() < 0.01 else 0.05
    return tuple(None if rng.random() < null_probability else value for value in values)
