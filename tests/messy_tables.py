"""Generate small input tables with frequent nulls, ties, duplicates and boundary values.

All values are synthetic, including the malformed CSV text. Value domains are deliberately
low-cardinality so that key collisions are common.
"""

from __future__ import annotations

import csv
import io
from datetime import date, datetime, timedelta
from random import Random

STORES = [*range(1, 9)] * 2 + [-1, None]
PRODUCTS = [*range(101, 113), 101, 101, 102, None]
WAREHOUSES = ["MH1", "MH2", "MH3", "MH4", "MH5"] * 3 + [
    "mh1",
    " MH2",
    "MH/9=é",
    "007",
    "",
    "  ",
    None,
]
CATEGORIES = ["Dairy", "DAIRY", "dairy ", "CAFÉ", "café", "Snacks", "", None]
NAMES = [
    "Milk",
    "milk",
    'The "Gold" Bar, large',
    "two\nlines",
    "back\\slash",
    "ताज़ा",
    "Zebra",
    "",
    None,
]
PRICES = ["10.00", "10.00", "12.50", "0.01", "99.99", "0.00", "-3.00", None]
QUANTITIES = [1, 1, 2, 3, 7, 0, -1, -4, None]
TIMES = ["00:00:00", "06:00:00", "18:29:59", "18:29:59.999999", "18:30:00", "23:59:59"]
DAYS = [
    date(2026, 4, 1) + timedelta(days=n)
    for n in (-24, -1, 0, 1, 2, 5, 6, 7, 8, 10, 11, 12, 12, 13, 13, 13, 14)
]

INTEGER_FIELDS = ["1", "2", "3", "101", " 2 ", "+3", "-1", "2.0"]
INTEGER_FIELDS += ["2.00", "1.5", "two", "9" * 19, "3000000000", "NA", " ", ""]
MONEY_FIELDS = [
    "10",
    "12.50",
    " 1.005 ",
    "-0.995",
    "9999999999.995",
    "1e3",
    "₹45",
    "1,250.00",
    "nan",
    "#N/A N/A",
    "",
]
DATE_FIELDS = [
    "2026-04-13",
    "2026-04-14",
    " 2026-04-16",
    "2026-02-30",
    "2026-4-1",
    "2026-04-14 00:00:00",
    "None",
    "",
]
TIMESTAMP_FIELDS = ["2026-04-13 18:30:00", "2026-04-02T06:00:00", "2026-03-08 02:30:00"]
TIMESTAMP_FIELDS += ["2026-04-13 24:00:00", "2026-04-13", ""]
TEXT_FIELDS = [*filter(None, NAMES), " padded ", "NULL", " NA", '"', ",", ""]
FEED_HEADERS = {
    "orders_week1": [
        {
            " Order ID ": INTEGER_FIELDS,
            "Order TS": TIMESTAMP_FIELDS,
            "SKU-Id": INTEGER_FIELDS,
            "Channel": TEXT_FIELDS,
        },
        {
            "Store ID": INTEGER_FIELDS,
            "store_id": INTEGER_FIELDS,
            "order_id": INTEGER_FIELDS,
        },
    ],
    "orders_week2": [
        {
            "Promo!": TEXT_FIELDS,
            "Price, (₹)": MONEY_FIELDS,
            "order.ts": TIMESTAMP_FIELDS,
            **dict.fromkeys(
                ["ORDER_ID", "store id", "sku__id", "_Quantity_"], INTEGER_FIELDS
            ),
        }
    ],
    "store_master": [
        {
            "Launched On": DATE_FIELDS,
            "Store ID": INTEGER_FIELDS,
            'the "name"': TEXT_FIELDS,
            "City": TEXT_FIELDS,
        }
    ],
    "sku_master": [
        {
            "SKU ID": INTEGER_FIELDS,
            "Name": TEXT_FIELDS,
            "MRP": MONEY_FIELDS,
            "Pack Size": INTEGER_FIELDS,
            "₹": TEXT_FIELDS,
        },
        {"Name": TEXT_FIELDS},
    ],
    "inventory_snapshots": [
        {
            "Snapshot Date": DATE_FIELDS,
            **dict.fromkeys(["Store ID", "SKU ID", "Closing Qty."], INTEGER_FIELDS),
        }
    ],
    "loyalty_cards": [{"Card": TEXT_FIELDS, "Store ID": INTEGER_FIELDS}],
}

# A store that is reassigned to another warehouse once that warehouse's lot is within 30 days of expiry.
WAREHOUSE_CHANGE_ROWS = {
    "to_base_table": [(30, 950)],
    "ds_requirement": [(30, 950, 4)],
    "final_sec_mh_selection": [(30, 950, "MH1", "MH2")],
    "expiry_raw_data_summary": [
        ("MH1", 950, "2026-08-01", 9, "good", "warehouse"),
        ("MH2", 950, "2026-05-19", 5, "good", "warehouse"),
    ],
}


def generate_messy_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate random rows for every input table, keyed by table name."""
    rng = Random(seed)

    def generate_rows(n_rows: int, *domains) -> list[tuple]:
        rows = [tuple(rng.choice(domain) for domain in domains) for _ in range(n_rows)]
        return rows + rng.sample(rows, n_rows // 10)

    timestamps = [
        datetime.fromisoformat(f"{day} {time}") for day in DAYS for time in TIMES
    ]
    delays = [timedelta(seconds=s) for s in (-0.5, 0, 3600, 3600.9, 3601, 200_000)]
    promos = ["A", " a ", "B", "", None]
    order_lines = generate_rows(
        700,
        [*range(1, 60), None],
        timestamps + [None] * 4,
        STORES,
        PRODUCTS,
        QUANTITIES,
        PRICES,
        promos,
    )
    cities = ["Pune", "pune", "Agra", None]
    statuses = ["closed", "Closed"] * 3 + ["OPEN", "open ", "draft", None]
    product_domains = (PRODUCTS[2:] + [900], NAMES, CATEGORIES, PRICES, [1, 6, None])
    updates = generate_rows(
        50, PRODUCTS + [901], *product_domains[1:], rng.sample(timestamps, 8)
    )
    updates = [(update_id, *update) for update_id, update in enumerate(updates)]
    picking_dates = [
        date(2026, 4, 14) + timedelta(days=n) for n in (-3, 0, 10, 30, 31, 35, 90)
    ] + [None]
    competing_stores = [*STORES, *range(9, 25)]
    store_product_pairs = sorted(
        set(generate_rows(900, competing_stores, PRODUCTS)), key=str
    )
    tables = {
        "csv_records": _generate_csv_records(rng),
        "stg_orders": [
            (*line, (line[1] or timestamps[-1]) + rng.choice(delays))
            for line in order_lines
        ],
        "stg_inventory_snapshots": generate_rows(
            1200, DAYS + [None], STORES, PRODUCTS + [113], [0, 0, -2, 1, 3, 8, 40, None]
        ),
        "stg_store_master": generate_rows(
            14, STORES[2:8] + [None], NAMES, cities, ["N", "S", None], DAYS
        ),
        "stg_sku_master": generate_rows(24, *product_domains),
        "sku_master_updates": updates + updates[:5],
        "to_base_table": generate_rows(600, competing_stores, PRODUCTS),
        "ds_requirement": [
            (*pair, rng.choice([5, 5, 5, 12, 12, 30, 70, 0, -2, None]))
            for pair in store_product_pairs
        ],
        "po_base_table": generate_rows(
            120, STORES, PRODUCTS, WAREHOUSES, statuses, ["live", "LIVE", None]
        ),
        "expiry_raw_data_summary": generate_rows(
            420,
            WAREHOUSES[:-6] + WAREHOUSES[-5:],
            PRODUCTS,
            picking_dates,
            [5, 5, 5, 2, 11, 0, -5, None],
            ["good", "GOOD", "Deep", "deep", "good ", "damaged", None],
            ["warehouse"] * 5 + ["WAREHOUSE", "darkstore", None],
        ),
        "final_sec_mh_selection": generate_rows(
            260, competing_stores, PRODUCTS, *[WAREHOUSES + [None] * 25] * 4
        ),
        "store_master_live": generate_rows(
            24, competing_stores, *[WAREHOUSES + [None] * 15] * 4
        ),
        "warehouse_case_sizes": generate_rows(
            150, WAREHOUSES, PRODUCTS, [2, 3, 4, 6, 10, 2**31 - 1, 0, -2, None]
        ),
    }
    return {
        name: rows + WAREHOUSE_CHANGE_ROWS.get(name, [])
        for name, rows in tables.items()
    }


def format_csv_line(fields: list[str]) -> str:
    """Serialize fields as a correctly quoted CSV record, without the line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def _generate_csv_records(rng: Random) -> list[tuple]:
    records = []
    for feed, headers in FEED_HEADERS.items():
        for header_index, header in enumerate(headers):
            for _ in range(90):
                fields = [rng.choice(domain) for domain in header.values()]
                fields = rng.choice([fields] * 8 + [fields[:1], [*fields, ""]])
                file_name = f"{feed}_{header_index}{rng.randrange(2)}.csv"
                records.append(
                    (
                        len(records),
                        feed,
                        file_name,
                        format_csv_line(list(header)),
                        format_csv_line(fields),
                    )
                )
    return records
