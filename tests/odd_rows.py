"""Edge-case rows appended to the sample feeds. All names, cards and devices are synthetic."""

from datetime import date, timedelta

_ROW_NO_OFFSET = 1 << 45


def _add_source_positions(rows, source_file=None):
    source_prefix = [source_file] if source_file else []
    return [
        (*source_prefix, _ROW_NO_OFFSET + position, *row)
        for position, row in enumerate(rows)
    ]


def _make_user_rows(
    position,
    user_id,
    creation_date,
    name="Ana Test",
    job_name=None,
    card=None,
    **extra_fields,
):
    common_fields = {
        "row_no": _ROW_NO_OFFSET + position,
        "user_id": user_id,
        "name": name,
    }
    return [
        {
            **common_fields,
            "source_file": "user_data.csv",
            "creation_date": creation_date,
            **extra_fields,
        },
        {
            **common_fields,
            "source_file": "user_job.csv",
            "name": job_name,
            "job_title": "STUDENT",
        },
        {
            **common_fields,
            "source_file": "user_credit_card.csv",
            "credit_card_number": card,
        },
    ]


# One merchant has a new version every 9 days and an order every 7. Its earliest orders predate its first version.
_HOT_KEY_VERSION_DATES = [date(2021, 3, 1) + timedelta(9 * step) for step in range(80)]
_HOT_KEY_ORDER_DATES = {
    f"busy-{step}": date(2021, 1, 1) + timedelta(7 * step) for step in range(130)
}

EDGE_CASE_ROWS = {
    "raw_orders": _add_source_positions(
        [
            ("　padded\xa0", "\tU-twice", "3-5 days", " 2022-03-01T23:59:59 "),
            ("repeated", "U-twice", "4days", "2022-02-28"),
            ("repeated", "U-twice", "4days", "2022-02-28"),
            ("too-large", "UNKNOWN", "2147483647", "2022-05-05"),
            ("sorted", "U-unlisted", "-4days", "1925-01-01"),
            ("half-cent", "U-chain", "007", "2261-12-31"),
            ("free", "U-free", "1", "2020-01-15"),
            ("rejected", "U-twice", "2147483648", "2022-02-30"),
            ("None", "nan", "", "2022-01-01 25:00:00"),
            (None, None, None, None),
            *(
                (order_id, "U-chain", "5days", str(day))
                for order_id, day in _HOT_KEY_ORDER_DATES.items()
            ),
        ],
        "order_data_2022-13_000.csv",
    )
    + _add_source_positions(
        [("repeated", "U-late", "9days", "2022-03-01")], "order_data_2023-11_é.csv"
    ),
    "raw_line_products": _add_source_positions(
        [
            ("padded", "P-renamed", "old name"),
            ("padded", "P-renamed", "Old Name"),
            ("repeated", "P-unlisted", "one name"),
            ("repeated", "P-unlisted", "another name"),
            *[("too-large", "P-paint", "Bottle of PAINT")] * 3,
            # UTF-16 would sort these two in the opposite order.
            ("sorted", "P-\U0001f600", "face"),
            ("sorted", "P-Ａ", "letter"),
            ("sorted", "P-\U0001f601", "left over"),
            ("half-cent", " P-padded", "padded in the list"),
            ("free", "P-paint", "Bottle of PAINT"),
            ("rejected", "P-never-sold", "no clean order"),
            ("padded", None, "no id"),
            *(
                (order_id, "P-paint", "Bottle of PAINT")
                for order_id in _HOT_KEY_ORDER_DATES
            ),
        ],
        "line_item_data_products_odd.csv",
    ),
    "raw_line_prices": _add_source_positions(
        [
            ("padded", "$5", "1"),
            ("padded", "1.005e1", "2.5pcs"),
            ("padded", "-.125", "-2pcs"),
            ("padded", "7.", "1"),
            *[("repeated", "+3", "1px")] * 2,
            *[("too-large", "9999999999.99", "99")] * 2,
            ("too-large", "9999999999.99", "2147483647"),
            ("sorted", "1", "1"),
            ("sorted", "2", "1"),
            ("half-cent", "0.10", "1"),
            ("free", "0", "0pcs"),
            ("rejected", "5", "5"),
            ("prices-only", "9999999999.995", "1"),
            ("prices-only", "4", "1"),
            *((order_id, "2.50", "2pcs") for order_id in _HOT_KEY_ORDER_DATES),
        ],
        "line_item_data_prices_odd.csv",
    ),
    "raw_order_merchants": _add_source_positions(
        [
            ("padded", "M-busy", "STAFF7"),
            ("repeated", "M-busy", "STAFF00007"),
            ("too-large", "UNKNOWN", "STAFF1234567"),
            ("sorted", "M-busy", "STAFF00007"),
            (None, "M-busy", "STAFF7"),
            *((order_id, "M-busy", "STAFF00007") for order_id in _HOT_KEY_ORDER_DATES),
        ],
        "order_with_merchant_data_B.csv",
    )
    + _add_source_positions(
        [(" sorted ", "NaN", "STAFF00007")], "order_with_merchant_data_a.csv"
    ),
    "raw_order_delays": [
        *[("repeated", "2.5")] * 2,
        ("repeated", "-0.5"),
        ("too-large", "2147483647"),
        ("sorted", "2days"),
        (None, "1"),
    ],
    "raw_order_campaigns": [
        *[("2022-02-28", "CAMPAIGN-five", "repeated", "4days", "1.0")] * 2,
        ("2022-02-27", "CAMPAIGN-unlisted", "repeated", None, "1"),
        ("2022-02-28", "nan", "repeated", "5days", "0"),
        ("2261-12-31", "CAMPAIGN-five", "half-cent", "7", "1e0"),
        ("2022-05-05", "CAMPAIGN-five", "too-large", "0", "1"),
        ("2022-03-01", "UNKNOWN", "padded", "3", "1"),
        ("2022-03-01", "N/A", "padded", "3", "2"),
        ("1925-01-01", "CAMPAIGN-five", "sorted", "4", "0.5"),
    ],
    "raw_campaign_lines": _add_source_positions(
        [
            ("1\tCAMPAIGN-five\tFirst\treplaced\t50%",),
            ('"2\t CAMPAIGN-five \tFive\t""It\'s""   five\t5.9pct\textra"',),
            ("3\tUNKNOWN\tReserved id\t\t10%%",),
            ("4\tN/A\tReserved id\tnone\task in store",),
            ("5\tCAMPAIGN-short\tShort",),
        ]
    ),
    "raw_products": _add_source_positions(
        [
            ("P-renamed", "old name", "toolss", "1"),
            ("P-renamed", "new name", "cosmetic", "2"),
            ("P-renamed", "new name", "cosmetics", "3"),
            ("P-paint", "Bottle of PAINT", " ", "2.5"),
            (" P-padded", "padded in the list", "toolss ", "0"),
            ("P-dear", "too dear", "tools", "99999999.995"),
        ]
    ),
    "raw_user_files": [
        *_make_user_rows(
            0, "U-twice", "2022-03-01 08:00:00", state="Ohio", birthdate="1997-03-01"
        ),
        *_make_user_rows(
            1, "U-twice", "2022-03-01 08:00:00", state="Utah", birthdate="1997-03-02"
        ),
        *_make_user_rows(2, "U-twice", "2021-01-31", user_type="basic", card="0001"),
        *_make_user_rows(
            3, "U-chain", "2020-12-31", card="0001", device_address="d-1", gender="ALL"
        ),
        *_make_user_rows(
            4, "U-device", "2023-12-31", device_address="d-1", birthdate="2030-01-01"
        ),
        *_make_user_rows(5, "U-not-linked", "2021-05-05", device_address="0001"),
        *_make_user_rows(6, "U-unlisted", "2021-05-05", job_name="Someone Else"),
        *_make_user_rows(
            7, " U-free", "2021-05-05", name=" Ana Test ", job_name="Ana Test"
        ),
        *_make_user_rows(8, "U-no-card", "2021-05-05")[:2],
        *_make_user_rows(9, "U-no-user", "2021-05-05")[1:],
    ],
    "raw_merchants": _add_source_positions(
        [
            ("UNKNOWN", "2020-01-01", "\"'Really  Unknown'\""),
            ("M-nameless", "2020-01-01", '""'),
            ("M-busy", "2021-03-01 00:00:00", "Replaced on its first day"),
            *(
                ("M-busy", f"{day}T12:00:00", f"Busy since {day}")
                for day in _HOT_KEY_VERSION_DATES[::-1]
            ),
        ]
    ),
    "raw_staff": _add_source_positions(
        [
            (
                " STAFF7",
                "Bo Test",
                " ÉLITE ",
                None,
                None,
                None,
                "?",
                "1-5550100000",
                "2022-01-01",
            ),
            (
                "STAFF00007",
                "Bo Test",
                "junior",
                "nan",
                None,
                None,
                None,
                "ext",
                "2021-01-01",
            ),
            (
                "STAFF1234567",
                "Cy Test",
                "senior",
                None,
                None,
                None,
                None,
                "555",
                "2022-05-06",
            ),
            ("staff7", "Di Test", None, None, None, None, None, None, "2022-01-01"),
        ]
    ),
}
