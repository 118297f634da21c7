"""Input tables that consist mostly of edge cases.

All data, including the corrupted text, is synthetic.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product
from pathlib import Path

from salesprep.sources.tables import TABLE_SCHEMAS, table_path
from tests.support import raw_sale, write_parquet

MISSING_VALUES = [None, "", "  ", "ERROR", "UNKNOWN", "error", " Unknown "]
IDS = [f"T{number}" for number in range(400)]
EDGE_CASE_IDS = [
    None,
    "",
    " ",
    " T1 ",
    "t1",
    "ERROR",
    "T" * 21,
    "🍰" * 20,
    "\uffee",
    "T1\t",
]
ITEMS = [
    *("Coffee", "Cookie", "Salad", "Tea", "Cake", "Juice", "Sandwich", "Smoothie"),
    *(
        " cake ",
        "COFFEE",
        "Tee",
        "Sake",
        "Cofee",
        "Cfofee",
        "Tea\t",
        "\xa0Juice",
        "\t",
        "x",
        "🍰",
    ),
    *(
        "Crème  Puff",
        "CRÈME PUFF",
        "Cre\u0300me Puff",
        "抹 Roll",
        'Flatbread 9"',
        "Soup, Large",
    ),
    *("mug", "Yacht", "Unspecified", "back\\slash", "#1", "a\rb"),
    *("note, " * 30, "note, " * 30 + "!"),
]
NUMBERS = [
    *(
        "1",
        "2",
        "3",
        "4",
        "5",
        "1.5",
        "3.0",
        " 4.00 ",
        "7",
        "12.600000000000001",
        "-2",
        "0",
        "-0",
    ),
    *(
        "2.5",
        "-2.5",
        "2.495",
        "0.005",
        "-0.004",
        "0.01",
        "0000000000003",
        "1.499999",
        "4.49",
    ),
    *(
        "99999999.99",
        "99999999.995",
        "100000000",
        "-99999999",
        "9" * 50,
        "0." + "3" * 50,
    ),
    *("1e2", "+3", ".5", "5.", "４", "3\t", "1,5", "$4", "NaN", "two", "-"),
]
PAYMENTS = [
    "Cash",
    "Credit Card",
    "Digital Wallet",
    "cash",
    "Credit  Card",
    "Csh",
    "P" * 21,
]
LOCATIONS = [
    "In-store",
    "Takeaway",
    "in-store ",
    "Instore",
    "Unspecified",
    "N/A",
    "L" * 20,
]
DATES = [
    *(
        "9/8/2023",
        "09/08/2023",
        "12/31/2023",
        " 1/1/2023",
        "2/29/2024",
        "1/1/1900",
        "12/30/2011",
    ),
    *(
        "10/10/1582",
        "1/1/0001",
        "12/31/9999",
        "1/1/0000",
        "2/29/2023",
        "13/1/2023",
        "1/1/20233",
    ),
    *(
        "2023-09-08",
        "2023-9-8",
        "8.9.2023",
        "31.4.2023",
        "9/8/23",
        "2/29/00",
        "9/8/99",
        "today",
    ),
]
MENU = [
    *(("Cake", "3", "Desserts"), ("Coffee", "2", "Drinks"), ("Juice", "3", "Drinks")),
    *(
        ("Tea", "1.5", "Drinks"),
        ("Shake", "7", "Unspecified"),
        ("Crème Puff", "2.5", None),
    ),
    *(
        ("抹茶 Roll", "0", "Desserts"),
        ("Soup, Large", None, "Food"),
        ("Salad", "5", "Food"),
    ),
    *(("Mug", "4", None), ("MUG", "12.6", None), ("Yacht", "999999999.9", "Food")),
    *(("Unknown", "1", "Food"), ("y", "-2", "Drinks")),
]
ITEMS_AT_RARE_PRICES = {
    "8": ["Pie"] * 4,
    "9": ["Pie", "pie"] * 3,
    "10": ["Pie"] * 9 + ["Pi"],
}
RARE_SALES = [
    raw_sale("RARE", item=item, price_per_unit=price)
    for price, items in ITEMS_AT_RARE_PRICES.items()
    for item in items
]
HEADER = "Transaction ID,Item,Quantity,Price Per Unit,Total Spent,Payment Method,Location,Date"
HEADERS = {
    "plain.csv": HEADER,
    "a b+c%20.csv": "\ufeff" + HEADER.upper(),
    "é[1]*{x}?.csv": "ï»¿" + HEADER + ",Extra,",
    "_hidden:1.csv": '"Transaction, ID"," Item ",,"un,closed',
    "blank header.csv": " ",
    "": "",
}
MALFORMED_LINES = [
    "",
    " ",
    "\t",
    ",,,,,,",
    ",,,,,,,",
    ",,,,,,,,",
    'T1,a,1,1,1,b,c,"d',
    '"',
    HEADER,
]


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> None:
    """Write each table as a directory of three Parquet files."""
    rng = random.Random(seed)
    ledger = [_generate_typed_sale(rng, key) for key in IDS[100:] + EDGE_CASE_IDS[1:]]
    tables = {
        "till_export": _generate_raw_sales(rng, 900) + RARE_SALES,
        "till_staging": _generate_raw_sales(rng, 300),
        "till_feed": _generate_deliveries(rng),
        "till_ledger": ledger,
        "ledger_backup": [_generate_typed_sale(rng, key) for key in IDS[98:102]]
        + ledger[4:],
        "export_lines": _generate_export_lines(rng),
        "flagged_ids": [
            (
                rng.choice(IDS + EDGE_CASE_IDS + [" T200 "]),
                rng.choice(["void", "check", "VOID", None]),
            )
            for _ in range(200)
        ],
        "menu": [
            (item, price and Decimal(price), category) for item, price, category in MENU
        ],
        "later_exports": _generate_later_exports(rng),
    }
    for name, rows in tables.items():
        for part in range(3):
            path = Path(table_path(str(data_dir), name)) / f"{part}.parquet"
            write_parquet(path, rows[part::3], TABLE_SCHEMAS[name])


def write_empty_tables(data_dir: Path) -> None:
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(Path(table_path(str(data_dir), name)), [], schema)


def _generate_raw_sales(rng: random.Random, count: int) -> list[tuple]:
    """Generate random rows with duplicates, skewed so that one sale is about a third of them."""
    pools = (ITEMS, NUMBERS, NUMBERS, NUMBERS, PAYMENTS, LOCATIONS, DATES)
    random_sales = [
        (
            rng.choice(rng.choice([IDS, IDS, IDS, EDGE_CASE_IDS, ["STUCK"]])),
            *(
                rng.choice(rng.choice([MISSING_VALUES, pool, pool[:8]]))
                for pool in pools
            ),
        )
        for _ in range(count)
    ]
    skewed_sales = [
        raw_sale(rng.choice(["STUCK", "STUCK", "ALIKE", None]))
        for _ in range(count // 2)
    ]
    sales = random_sales + rng.sample(random_sales, count // 10) + skewed_sales
    rng.shuffle(sales)
    return sales


def _generate_typed_sale(rng: random.Random, transaction_id: str) -> tuple:
    missing_values = [None, "Unknown", "Unspecified"]
    amounts = [
        None,
        *map(Decimal, ("0", "1", "1.5", "3", "4", "-2", "0.01", "99999999.99")),
    ]
    dates = [date(2022, 12, 1) + timedelta(days=17 * step) for step in range(24)]
    item = rng.choice(
        missing_values + ITEMS[:10] + ["Yacht", "Shake", "unknown", "", "Unpriced"]
    )
    numeric_fields = (
        rng.choice([None, -1, 0, 1, 2, 4, 5, 6, 2**31 - 1]),
        *rng.choices(amounts, k=2),
    )
    return (
        transaction_id,
        item,
        *((None, None, None) if item == "Unpriced" else numeric_fields),
        rng.choice(missing_values + PAYMENTS[:4]),
        rng.choice(missing_values + LOCATIONS[:3]),
        rng.choice([None, date(1900, 1, 1), date(1899, 12, 31), *dates]),
    )


def _generate_deliveries(rng: random.Random) -> list[tuple]:
    # The timestamps cover the North American DST gap and a value from an uninitialized clock.
    timestamps = [
        datetime(2023, 3, 11, 23) + timedelta(minutes=30 * step) for step in range(10)
    ]
    timestamps.append(datetime(1, 1, 2))
    delays = [
        timedelta(seconds=seconds) for seconds in (-5, 1, 3600, 3600.000001, 10**6)
    ]
    messages = [
        (rng.choice(timestamps), fields) for fields in _generate_raw_sales(rng, 400)
    ]
    messages += rng.sample(messages, 40)
    return [
        (3 * index, sent_at, sent_at + rng.choice(delays), *fields)
        for index, (sent_at, fields) in enumerate(messages)
    ]


def _generate_export_lines(rng: random.Random) -> list[tuple]:
    lines = [
        ("header only.csv", 1, HEADER),
        ("headless.csv", 2, _format_csv_line(rng, raw_sale("H"))),
    ]
    for file_name, header in HEADERS.items():
        body = [
            _format_csv_line(rng, fields) for fields in _generate_raw_sales(rng, 40)
        ] + MALFORMED_LINES
        rng.shuffle(body)
        lines += [
            (file_name, line_no, text)
            for line_no, text in enumerate([header, *body], 1)
        ]
    for file_name, duplicate_body in {
        "again.csv": body,
        "once more.csv": body,
        "turned.csv": body[::-1],
    }.items():
        lines += [
            (file_name, line_no, text)
            for line_no, text in enumerate([HEADER, *duplicate_body], 1)
        ]
    return lines


def _generate_later_exports(rng: random.Random) -> list[tuple]:
    """Generate three loads of same-named files with reordered, extra, missing or duplicate columns."""
    column_names = [
        *HEADER.replace("Quantity", "Qty.").split(",")[:7],
        "Transaction Date",
        "Till, No.",
    ]
    layouts = {
        "a.csv": range(8),
        "more.csv": range(9),
        "less.csv": range(7),
        "2.csv": [*range(8), 1],
    }
    lines = [("headless.csv", 5, 2, _format_csv_line(rng, raw_sale("H")))]
    for load_no, (file_name, layout) in product((-1, 5, 10), layouts.items()):
        column_order = rng.sample(layout, len(layout))
        sales = _generate_raw_sales(rng, 40) + [
            raw_sale("SAME"),
            raw_sale("CHANGED", quantity=str(load_no)),
        ]
        rows = [column_names, *((*fields, "7") for fields in sales)]
        csv_lines = [
            _format_csv_line(rng, [row[i] for i in column_order]) for row in rows
        ] + MALFORMED_LINES
        lines += [
            (file_name, load_no, line_no, text)
            for line_no, text in enumerate(csv_lines, 1)
        ]
    return lines


def _format_csv_line(rng: random.Random, fields: tuple) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])).writerow(
        fields
    )
    return buffer.getvalue().removesuffix("\r\n")
