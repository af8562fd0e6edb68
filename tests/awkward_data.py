"""Generate a synthetic data directory in which nearly every row is an edge case.

Values are sampled from small pools of deliberately malformed strings to produce key collisions, duplicate rows,
orphaned foreign keys and boundary amounts.
"""

import datetime
import random
from decimal import Decimal
from pathlib import Path

from ledgerloom import model
from tests.builders import day, key_of, write_data_folder

BLANKS = [None, "", "  "]
CLIENTS = [
    *(f"C{number}" for number in range(14)),
    "C1",
    "C1",
    "C1",
    " C1",
    "C2 ",
    "c1",
    "C1\t",
    "É1",
    "😀",
]
ACCOUNTS = [
    *(f"A{number}" for number in range(30)),
    "A1",
    "A1",
    "A1",
    " A1",
    "A2 ",
    "a1",
    "UNKNOWN",
    "Ａ",
]
NAMES = [
    "Ann",
    "ann",
    " Ann ",
    "Anne",
    "Zoë",
    "ZOË",
    'O"Neil',
    "Lee, Jr",
    "Ann|Lee",
    "\tAnn",
    "Ann\u00a0",
    "😀",
]
DATES = [
    "2024-02-29",
    "2024-03-01",
    "2024-03-01",
    " 2024-03-01 ",
    "2022-01-01",
    "2026-12-31",
    "2025-08-20",
]
INVALID_DATES = [
    "2021-12-31",
    "2023-02-29",
    "2024-3-1",
    "2024-03",
    "2024-03-01 x",
    "0000-01-01",
    "0001-01-01",
]
AMOUNTS = [
    "5",
    "5.00",
    " 5.004",
    "-5.005",
    "0",
    "-0.001",
    "+.5",
    "7.",
    "900",
    "9999999999999999.994",
]
INVALID_AMOUNTS = [
    "n/a",
    "1,250.00",
    "1e3",
    "NaN",
    "9999999999999999.995",
    "5\n",
    "\t5",
    "-",
    ".",
    "５",
]
TYPES = ["Fee", "Fee", "Fee", " Fee", "fee", "Deposit"]
CHANNELS = ["POS", "POS", "POS", "pos ", "ATM"]
PRODUCTS = [
    "Savings",
    "Savings",
    "Credit Card",
    "Credit Card",
    "savings",
    "Personal Loan",
]
INTERACTION_TYPES = ["Query", "Fraud Report", "Complaint"]
NONSTANDARD_EVENT_TYPES = [" transaction ", "CRM INTERACTION", "Txn", "Transaction\t"]
QUOTING_EDGE_CASES = ['"', '""', '","', "\\", 'a\\"', "😀" * 100, "x" * 101, '"' * 100]

VALUE_POOLS = {
    "client_number": CLIENTS,
    "first_name": NAMES,
    "last_name": NAMES,
    "email": ["a@x.test", " A@X.Test ", "é@x.test", "É@x.test"],
    "mobile_number": ["099 1", "0991", " 099-2 ", "(099)\u00a03"],
    "date_of_birth": ["1970-02-30", "1500-01-01", "2000-02-29", " 1980-05-05"],
    "gender": ["F", "m", " f ", "U", "Female"],
    "province": ["North", "north ", "South"],
    "city": NAMES,
    "signup_date": [*DATES, *DATES, "1900-01-01", "2023-02-29"],
    "event_type": [*model.EVENT_TYPES, *["Transaction"] * 4, *NONSTANDARD_EVENT_TYPES],
    "event_date": [
        *DATES,
        *DATES,
        *DATES,
        *INVALID_DATES,
        "2027-01-01",
        "2024-03-01\n",
    ],
    "account_number": ACCOUNTS,
    "product_type": PRODUCTS,
    "account_status": ["Active", "Active ", "Closed"],
    "credit_limit": ["100", "100.001", "x"],
    "loan_amount": [None, None, "1e3"],
    "account_balance": AMOUNTS,
    "channel": CHANNELS,
    "interaction_type": INTERACTION_TYPES,
    "resolved_flag": ["Y", "y", " N", "Yes"],
    "transaction_type": TYPES,
    "amount": [*AMOUNTS, *AMOUNTS, *INVALID_AMOUNTS],
}


def write_edge_case_data(data_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    batch_dates = [
        day("2025-09-03"),
        day("2025-09-10"),
        day("2025-09-17"),
        day("2025-12-31"),
    ]
    return write_data_folder(
        data_dir,
        {
            model.EXTRACT: _generate_extract_rows(rng, 900),
            model.BATCHES: [
                {"batch_date": rng.choice(batch_dates)} | row
                for row in _generate_extract_rows(rng, 900)
            ],
            model.FILE_LINES: _generate_file_lines(rng),
            model.DIM_DATE: calendar_rows(day("2022-01-01"), day("2025-12-31")),
            **_generate_stored_rows(rng),
        },
    )


def calendar_rows(start_date: datetime.date, end_date: datetime.date) -> list[tuple]:
    dates = (
        start_date + datetime.timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    )
    return [
        (
            key_of(d),
            d,
            d.day,
            d.month,
            f"{d:%B}",
            (d.month + 2) // 3,
            d.year,
            d.isoweekday() % 7 + 1,
            f"{d:%A}",
        )
        for d in dates
    ]


def _generate_extract_rows(rng: random.Random, count: int) -> list[dict]:
    rows = []
    for _ in range(count):
        row = {
            name: rng.choice(BLANKS if rng.random() < 0.1 else pool)
            for name, pool in VALUE_POOLS.items()
        }
        if rng.random() < 0.15:
            row["client_number"] = f"N{rng.randrange(40)}"
            row["account_number"] = f"B{rng.randrange(25)}"
            row["signup_date"] = rng.choice(
                ["2024-01-01", "2062-05-14", "1900-01-01", "junk", None]
            )
        rows.append(row)
    return rows + rng.choices(rows, k=count // 3)


def _generate_file_lines(rng: random.Random) -> list[tuple]:
    def format_csv_record(row: dict) -> str:
        values = [row[name] or "" for name in model.EXTRACT_COLUMNS]
        values[1] = rng.choice([values[1]] * 8 + QUOTING_EDGE_CASES)
        quote_probability = rng.choice([0, 0.5, 1, 1])
        return ",".join(
            '"' + v.replace('"', '""') + '"' if rng.random() < quote_probability else v
            for v in values
        )

    header = ",".join(model.EXTRACT_COLUMNS)
    leading_lines_by_file = {
        "plain.csv": [header],
        "with mark + é 100%.csv": ["\ufeff" + header],
        "_late/header=1.csv": [None, "", header + "\r"],
        "007": [header],
        "padded.csv": [header + " "],
        "second.csv": ["# a remark", header],
        "none.csv": [],
    }
    lines = []
    for file_name, leading_lines in leading_lines_by_file.items():
        records = [format_csv_record(row) for row in _generate_extract_rows(rng, 45)]
        malformed_lines = [
            None,
            "",
            " ",
            header,
            "," * 22,
            "," * 23,
            records[0][:30],
            f"{records[1]}\r\n{records[2]}",
        ]
        body = rng.sample(
            records + malformed_lines, len(records) + len(malformed_lines)
        )
        lines += [
            (file_name, line_number, text)
            for line_number, text in enumerate(leading_lines + body, 1)
        ]
    return rng.sample(lines, len(lines))


def _generate_stored_rows(rng: random.Random) -> dict:
    def sample_or_null(pool):
        return None if rng.random() < 0.15 else rng.choice(pool)

    amounts = [
        Decimal(text)
        for text in ("0", "5", "5", "-5.01", "0.5", "7", "90", "100", "-900")
    ]
    dates = [
        day("2025-08-20") - datetime.timedelta(offset)
        for offset in (0, 1, 2, 5, 30, 90, 91, 180, 181, 365, 366)
    ]
    date_keys = [
        *map(key_of, dates),
        20240229,
        20240301,
        20240301,
        20220101,
        20261231,
        19000101,
    ]
    client_keys = rng.sample(range(-3, 90), 40)
    product_keys = rng.sample(range(-3, 90), 20)
    client_numbers = [f"C{number}" for number in range(9)] + [
        "",
        *(f"S{number}" for number in range(30)),
    ]
    account_numbers = ["UNKNOWN", *(f"A{number}" for number in range(18)), ""]
    return {
        model.DIM_CLIENT: [
            (
                key,
                number,
                sample_or_null(NAMES),
                sample_or_null(["Lee", "lee", "Le", ""]),
                sample_or_null([f"{n}@x.test" for n in range(60)]),
                sample_or_null([f"099{n}" for n in range(60)]),
                sample_or_null(
                    [
                        day("2000-02-29"),
                        day("2000-08-20"),
                        day("2000-08-21"),
                        day("1500-01-01"),
                        day("2030-01-01"),
                    ]
                ),
                sample_or_null(["F", "U", "u"]),
                sample_or_null(["North", "north", ""]),
                sample_or_null(["Town"]),
                sample_or_null(date_keys),
            )
            for key, number in zip(client_keys, client_numbers)
        ],
        model.DIM_PRODUCT: [
            (
                key,
                number,
                sample_or_null(PRODUCTS),
                sample_or_null(["Active"]),
                sample_or_null(amounts),
                sample_or_null(amounts),
                sample_or_null(amounts),
            )
            for key, number in zip(product_keys, account_numbers)
        ],
        model.FACT_TRANSACTION: [
            (
                key,
                rng.choice([*client_keys[:30], *client_keys[1:2] * 40, 1000]),
                rng.choice([*product_keys, *product_keys[:3] * 6, 1000]),
                rng.choice(date_keys),
                sample_or_null(["Fee", "Fee", "Deposit", ""]),
                sample_or_null(["POS", "POS", "ATM", ""]),
                sample_or_null(amounts * 20 + [Decimal("9999999999999999.99")]),
            )
            for key in range(1, 1000, 2)
        ],
        model.FACT_INTERACTION: [
            (
                key,
                rng.choice([*client_keys[:25], *client_keys[1:2] * 20, 1000]),
                rng.choice(date_keys),
                sample_or_null(["POS", ""]),
                sample_or_null(INTERACTION_TYPES),
                sample_or_null(["Y", "N", "y", ""]),
            )
            for key in range(150)
        ],
        model.UNMATCHED_ACCOUNTS: [
            (
                key,
                sample_or_null(
                    ["A1", " A2 ", "a1", "A19", "A20", "\tA1", " ", "UNKNOWN", "none"]
                ),
            )
            for key in range(0, 900, 3)
        ],
        model.FRAUD_REVIEWS: [
            (key, sample_or_null(dates), sample_or_null([True, False]))
            for key in range(0, 1100, 3)
        ],
    }
