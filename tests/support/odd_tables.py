"""Small synthetic tables with deliberately corrupted data.

Values are sampled from short lists so that duplicates, ties, nulls and cross-feed conflicts are common.
"""

import random
from datetime import date, datetime, timedelta

from tests.support.tables import make_product, sale, write_data_dir
from tillbook.schema import SALE_COLUMNS

NAN = float("nan")

_PRODUCT_NAMES = [
    "Laptop",
    "laptp",
    " LAP-TOP ",
    "t-shirt",
    "T Shirt!",
    "café chair",
    "cafe chaír",
    "",
    "???",
    None,
    "x" * 3000,
]
_VALUES_BY_COLUMN = {
    "transaction_id": [*range(40), None, 2**63 - 1, -(2**63)],
    "customer_id": [*range(30), 0, 0, 0, 0, None, -5],
    "customer_name": [
        "Ann",
        " Ann",
        'Bo "B", Jr\\',
        "two\nlines",
        "cr\r\nlf",
        "",
        "NULL",
        None,
    ],
    "product_id": [*range(9), 0, 0, 0, 99, None],
    "price": [10.0, 10.0, 10.0, 12.5, 20.0, 1.0, 100.0, 0.0, -0.0, -10.0, NAN, None],
    "product_name": [*_PRODUCT_NAMES, "x" * 2998, "x" * 1500 + "yyy" + "x" * 1500],
    "category": [
        "elec",
        " CLOTH ",
        "furniture",
        "Home ",
        "home  appliances",
        "toys",
        "Unknown",
        "",
        None,
    ],
    "purchase_location": ["online", " ONLINE\t", "IN STORE", " ", None],
    "city": [
        "pune",
        "PUNE ",
        "pun",
        "punee",
        "dune",
        "o'dru",
        "são paulo",
        "sao paulo",
        "москва",
        "",
        "\x1f",
        None,
    ],
    "transaction_date": [
        *(
            "2024-01-15",
            "01/15/2024",
            "45306.9",
            "2024-01-18 00:00:00",
            "2024-01-18T00:00:00.000001Z",
        ),
        *(
            "2024-03-10 02:30:00",
            "2024-03-08 03:00",
            "2024-03-11 3:00",
            "13/04/2024",
            "31 December 2023 23:59",
        ),
        *(
            "Feb 29, 2024",
            "20250101",
            "2025-05-05",
            "2025-07-01",
            "0",
            "2024-02-30",
            "junk",
            None,
        ),
    ],
    "quantity": [1.0, 1.0, 1.0, 1.0, 2.0, 2.0, 0.5, 0.0, -0.0, -1.0, NAN, None],
    "payment_method": ["upi", " NETBANKING", "net banking", "card", "", None],
    "discount": ["0", "0", "0.25", " .5 ", "15", "-1", "10%", "NaN", "inf", "", None],
    "email": [
        *(f"c{n}@example.com" for n in range(400)),
        *["shop@example.com", "a@b@c", "@", "nope", None] * 900,
    ],
    "phone": [
        *(f"+91 90000-{n:05d}" for n in range(900)),
        *["0000000000", "123", " 4321 ", "", None] * 2000,
    ],
    "payment_status": [
        *["Successful"] * 9,
        "successful",
        "SUCCESSFUL",
        "failed",
        "Failed",
        "Successful ",
        "",
        None,
    ],
}
_LOAD_TIMESTAMPS = [
    datetime(2023, 11, 30, 23, 59, 59, 999999),
    datetime(2023, 12, 1),
    datetime(2024, 1, 1),
    datetime(2024, 3, 3, 2, 30),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 2, 30, 0, 500000),
    datetime(2024, 6, 1),
    datetime(2024, 12, 31, 12),
    datetime(2025, 1, 1),
]
_SLICERS = [
    {},
    {"cities": [], "categories": [], "payment_methods": []},
    {"cities": [None]},
    {"categories": [None]},
    {"cities": ["Pune", "Pune", None, "", "pune"]},
    {
        "cities": ["Pune", "Москва"],
        "categories": ["Electronics", None],
        "payment_methods": ["UPI", "UPI", ""],
    },
    {"date_from": date(2024, 1, 15), "date_to": date(2024, 1, 18)},
    {"date_from": date(2024, 3, 10)},
    {"date_from": date(2025, 1, 1), "date_to": date(2024, 1, 1)},
]


def write_edge_case_tables(data_dir):
    rng = random.Random(7)
    rows = [
        {column: rng.choice(_VALUES_BY_COLUMN[column]) for column in SALE_COLUMNS}
        for _ in range(900)
    ]
    for original in rows[:400]:
        column = rng.choice(
            [
                "payment_status",
                "payment_status",
                "transaction_date",
                "transaction_id",
                "price",
                "city",
            ]
        )
        rows.append({**original, column: rng.choice(_VALUES_BY_COLUMN[column])})
    rows += (
        rows[:60] + [dict.fromkeys(SALE_COLUMNS)] * 3 + [sale(product_id=None)] * 600
    )
    rng.shuffle(rows)
    rows = [
        {
            **row,
            "row_no": 5 * (n % 997) - 900 + n // 997,
            "loaded_at": rng.choice(_LOAD_TIMESTAMPS),
        }
        for n, row in enumerate(rows)
    ]
    product_master = [
        make_product(
            rng.choice([*range(8), 0, 0, 0, 50, None]),
            rng.choice(["Laptop", "Laptop", "T-Shirt", "Café Chair", "x" * 3000, None]),
            rng.choice(["Electronics", "Electronics", "furniture", None]),
            rng.choice([11.0, 11.0, 0.0, NAN, None]),
            loaded_at=rng.choice(
                [
                    *_LOAD_TIMESTAMPS,
                    datetime(2024, 1, 15),
                    datetime(2024, 1, 15) + timedelta(microseconds=1),
                ]
            ),
        )
        for _ in range(90)
    ]
    product_master.append(make_product(51, "X" * 3000))
    return write_data_dir(
        data_dir,
        retail_data1=rows[::2],
        retail_data2=rows[1::2],
        product_details=product_master,
        report_slicers=_SLICERS,
    )
