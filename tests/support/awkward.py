"""Small edge-case tables with nulls, duplicates, ties, gaps and unusual strings. All values are synthetic."""

import random
from datetime import date, datetime, timedelta

from leasetally.functions.periods import month_range
from tests.support.workbooks import LEASE_HEADER, build_client_export, make_workbook_row

KEYS = [
    "ant",
    "Ant",
    "ant ",
    "",
    "bee",
    "bee_a",
    "bee_b",
    "cat",
    "cät",
    "dog",
    "eel",
    "😀",
]
CUSTOMERS = [
    "Acme",
    "Acme ",
    "Acme  Two",
    "Acme_Active",
    'A "B", C',
    "line\r\nbreak",
    "",
    " pad",
    "😀商店 ü\\x",
    "ｚ",
]
STATUSES = ["Active"] * 6 + [
    "Closed",
    "Closed",
    "active",
    "Active ",
    "ÉTAT",
    "état",
    "",
    None,
]
REGIONS = ["North America", "United States", "Europe", "Europe", "europe", "", None]
CONTRACT_IDS = [
    "05001",
    "5001",
    " 5001",
    "9",
    "10",
    "11",
    "12",
    "a.b",
    "axb",
    "(1",
    "",
    None,
]
NAMES = ["Home One", "home", "Mall", "Éto", "", None]
PREFIXES = ["Hom", "05", "5", "9", "1", "É", "a.", "(", "zz", "yy", None]
DESCRIPTIONS = ["Abstract", "Abstract", "abstract", "Active", "Active_Closed", "", None]
INVALID_QUANTITIES = ["1,200", "1e3", "2.", ".5", "1\n", "٣", "", None]
QUANTITIES = ["1"] * 6 + [
    "2.9",
    "-2.9",
    "-0.5",
    " 3 ",
    "+4",
    "007",
    "0",
    *INVALID_QUANTITIES,
]
SERVICE_DESCRIPTIONS = [
    "Active",
    "Closed",
    "Abstract",
    "Active - Domestic",
    "Active - International - Europe",
    "Clsed",
    "",
]
PRICES = [
    "10",
    "10",
    "30.25",
    "30",
    "1.015",
    "0.005",
    "0.025",
    "12.3456",
    "0",
    "-2.5",
    None,
]
COUNTS = [1, 1, 2, 3, 3, 40, 0, -1, None]

# Deliberate gaps: May has no exports, and October has no billing sheet.
OPEN_MONTHS = [
    month
    for month in month_range(date(2024, 2, 1), date(2024, 7, 1))
    if month.month != 5
]
BILLED_MONTHS = [
    month
    for month in month_range(date(2022, 11, 1), date(2024, 1, 1))
    if month.month != 10
]
# Combined with DELAYS, these fall around a daylight saving time transition and on both sides of a month boundary.
EDGE_CASE_TIMESTAMPS = [
    datetime(2024, 3, 9, 2, 30),
    datetime(2024, 3, 26, 23, 59),
    datetime(2024, 3, 31, 23, 59, 59),
]
DELAYS = [
    timedelta(),
    timedelta(seconds=1.7),
    timedelta(days=1),
    timedelta(days=1, microseconds=1),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for the input tables that satisfy only the constraints documented in the README."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp() -> datetime:
        return choice(EDGE_CASE_TIMESTAMPS) + choice(DELAYS)

    def random_contract() -> tuple:
        return choice(CONTRACT_IDS), choice(NAMES), choice(STATUSES), choice(REGIONS)

    def random_prefixes() -> list | None:
        return choice([None, [], *(rng.sample(PREFIXES, size) for size in (1, 2, 6))])

    def random_line_item(months: list[date]) -> dict:
        customer = choice(CUSTOMERS)
        return {
            "period_end": choice(months),
            "type_code": choice(
                [f"{customer}_{choice(SERVICE_DESCRIPTIONS)}"] * 9 + [None]
            ),
            "customer": choice([customer] * 5 + [choice(CUSTOMERS), None]),
            "line_type": choice(STATUSES),
            "invoice_description": choice(
                ["Leases", "Leases", "Other, misc", "Not Billed", "", None]
            ),
            "total": choice(PRICES),
            "remove": choice([True, False, False, None]),
            **{name: choice(COUNTS) for name in ("quantity", "lm_quantity")},
            **{name: choice(PRICES) for name in ("price", "lm_price")},
            **{name: random_timestamp() for name in ("entered_at", "changed_at")},
        }

    leases = [
        {
            **dict(
                zip(
                    ("contract_id", "contract_name", "lease_status", "region"),
                    random_contract(),
                )
            ),
            "source_key": key,
            "period_end": month,
            "received_at": random_timestamp(),
            "expiry_date": choice([*OPEN_MONTHS, None]),
            "remarks": choice(["", None]),
        }
        for key in KEYS
        for month in OPEN_MONTHS
        for _ in range(choice([0, 1, 8, 20, 20]))
    ]
    base_export = [row for row in leases if row["period_end"] == OPEN_MONTHS[0]][:25]
    for key, rows in {
        "fox": base_export,
        "gnu": base_export,
        "hen": base_export[2:],
    }.items():
        leases += [
            {**row, "source_key": key, "period_end": month}
            for row in rows
            for month in OPEN_MONTHS
        ]

    price_changes = [
        {**random_line_item(OPEN_MONTHS), "change_id": change_id}
        for change_id in range(60)
    ]
    rule_keys = dict.fromkeys((choice(KEYS[3:7]), choice(KEYS)) for _ in range(9))
    return {
        "leases": leases + rng.sample(leases[:300], 30),
        "workbooks": [
            make_workbook_row(
                f"{choice(KEYS)}x.{i}.xlsx",
                build_client_export(
                    choice(KEYS),
                    *(random_contract() for _ in range(choice([0, 5]))),
                    header=[choice([name] * 4 + ["Notes"]) for name in LEASE_HEADER],
                    kind=choice(["Lease", "Lease", "Equipment"]),
                )[: choice([None] * 8 + [0, 300])],
                choice(OPEN_MONTHS),
            )
            for i in range(60)
        ],
        "customer_map": [
            {
                "source_key": choice([*KEYS, None]),
                "customer": choice([*CUSTOMERS, None]),
            }
            for _ in range(24)
        ],
        "split_rules": [
            {
                "source_key": source,
                "target_key": target,
                "name_prefixes": random_prefixes(),
                "id_prefixes": random_prefixes(),
                "negate": choice([True, False]),
            }
            for source, target in rule_keys
        ],
        "regional_clients": [{"source_key": key} for key in rng.sample(KEYS, 4)],
        "extra_items": [
            {
                "period_end": choice(OPEN_MONTHS[:3]),
                "source_key": choice([*KEYS[:5], "walk-in", None]),
                "description": choice(DESCRIPTIONS),
                "quantity": choice(QUANTITIES),
                "entered_at": random_timestamp(),
            }
            for _ in range(300)
        ],
        "prices": [random_line_item(OPEN_MONTHS) for _ in range(90)],
        "price_changes": price_changes + rng.sample(price_changes, 6),
        "prior_detail": [random_line_item(BILLED_MONTHS) for _ in range(1200)],
        "corrections": [random_line_item(OPEN_MONTHS) for _ in range(90)],
    }
