"""Generate small source tables with a high rate of edge cases.

All values are synthetic. Each column is sampled from a small pool to produce key collisions,
conflicting versions, cyclic parent references and load timestamps exactly on the cutoffs.
"""

import random
from datetime import date, datetime, timedelta

from loadbay.sources.schemas import SOURCE_SCHEMAS

_TEXTS = [
    *(None, "", " ", "a", "A", "a ", " a", "b", "B", "9", "10", "Unknown", "unknown "),
    *('x"y', 'x""y', '"', "é", "\tq\xa0", "one\r\ntwo", "c,d\\", "w" * 300),
    # These two sort in opposite orders by code point and by UTF-16 code unit.
    *("\U0001f3ed", "\uff5a"),
]
_ORDER_NUMBERS = [
    None,
    "",
    "007",
    "7 ",
    'A"1',
    'a"1',
    "Unknown",
    *map(str, range(1, 16)),
]
_CHANNELS = [None, "", "c1 ", "C2", "i" * 35, *(f"c{number}" for number in range(40))]
_PHONES = [
    None,
    "",
    "000-000-0000",
    "12345",
    *(f"(555) 010-{n:04d}" for n in range(60)),
]
_EMAILS = [
    None,
    "none",
    " A@X.EXAMPLE ",
    "a@x.example",
    *(f"m{n}@x.example" for n in range(40)),
]
_STREETS = [
    None,
    'x"y',
    'x""y',
    "xy",
    "XY",
    "AB",
    "A",
    " AB ",
    "ß Unknown",
    "TBD" + "w" * 300,
]
_CODES = [None, "", "p1", "P1", "p2", "p3", "p3 ", "zz"]
_DATE_STRINGS = [
    None,
    "Unknown",
    "2/30/2024",
    "6/9/24",
    "06/09/2024",
    "6/9/2024",
    "5/1/2024",
    "12/31/2023",
]
_SOURCE_SYSTEMS = [None, "Oracle107", "OracleR12", "OracleR12", "oracler12 ", "Manual"]
_UNITS = ["EA"] * 5 + [None, "ea", "LOT"]
_LOW_CARDINALITY_TEXTS = [None, None, "", "a", "A", "b", 'x"y', "10", "9"]
_MOSTLY_BLANK = [""] * 30 + [None, "z"]
_TIMESTAMPS = [None, datetime(1924, 7, 25), datetime(2024, 3, 10, 2, 30)] + [
    datetime(2024, 6, 1) + timedelta(days=day) + offset
    for day in (
        -20,
        -10,
        -1,
        0,
        1,
        5,
        9,
        10,
        12,
        13,
        16,
        *range(18, 22),
        23,
        24,
        *range(28, 32),
    )
    for offset in (
        timedelta(0),
        timedelta(microseconds=1),
        timedelta(hours=13, seconds=59),
    )
]
_VALUES_BY_TYPE = {
    "string": _TEXTS,
    "int": [1] * 6 + [0, None, 2],
    "bigint": [None, -1, *range(1, 45)],
    "date": [None, date(2020, 2, 29), date(2024, 6, 9)],
    "timestamp_ntz": _TIMESTAMPS,
}
_VALUES_BY_COLUMN = {
    "fs_returned": [0] * 7 + [1, 1, None, 2],
    "fs_quantity": [None, -1, 0, 1, 1, 5, 2**31 - 1],
    "fs_fact_source": [None, "", "1", "2", '"'],
    "fs_order_info_key": [None, -1, *range(1, 125)],
    "fs_product_key": [None, -1, -12, *range(1, 14)],
    "fs_shipdate_key": [None, -1, *range(1, 14)],
    "fs_sales_channel_office_key": [None, -1, 1, 2, 3, 99],
    "fs_sales_channel_personnel_key": [None, -1, *range(1, 14)],
    "fs_job_key": [None, -1, *[1] * 30, *range(1, 45)],
    "fs_serial_number": [*_TEXTS, "straße", "STRASSE", *(f"s{n}" for n in range(120))],
    "doi_go_number": [None, "G1", "G1", "G1", "g1 ", 'G"'],
    "doi_sales_order_number": _ORDER_NUMBERS,
    "doi_sales_order_line_number": [
        None,
        "",
        "1",
        "1",
        "2",
        "3",
        "01",
        "1 ",
        "1.1",
        "10001",
    ],
    "dcb_customer_number": [
        None,
        "",
        " ",
        "Unknown",
        'n"',
        "n" * 250,
        *map(str, range(25)),
    ],
    "dcb_address_key": [None, -1, *range(1, 15)],
    "dcb_phone": _PHONES + ["555.010.9999"] * 40,
    "dcb_phone2": _PHONES,
    "dcb_email": _EMAILS,
    "dcb_source_orig": _SOURCE_SYSTEMS,
    "dj_source": _SOURCE_SYSTEMS,
    "dj_job_address_line1": _STREETS,
    "dj_job_address_line2": ["", "", "", "", " ", "C", "BC"],
    "dj_job_city": _MOSTLY_BLANK,
    "dj_job_county": _MOSTLY_BLANK,
    "dj_job_state_province_code": _MOSTLY_BLANK,
    "dj_job_country_code": _MOSTLY_BLANK,
    "dj_job_postal_code": _MOSTLY_BLANK,
    "lk_code": _CODES,
    "lk_person_id": [None, 0, 9, 10, 7],
    "soh_source_header_id": [None, *range(1, 14)],
    "soh_order_number": [None, *range(1, 13)],
    "soh_sales_order_number": [None, None, *_ORDER_NUMBERS],
    "soh_cust_po_number": _LOW_CARDINALITY_TEXTS,
    "soh_customer_po_number": _LOW_CARDINALITY_TEXTS,
    "soh_rep_po": [None, "r"],
    "soh_sales_office_po_number": [None, "r", "R"],
    "soh_job_number": _LOW_CARDINALITY_TEXTS,
    "soh_entered_date": [None, datetime(2024, 3, 10, 2, 30), datetime(2024, 4, 1)],
    "soh_order_entry_date": [None, datetime(2024, 3, 10, 23, 59), datetime(2024, 4, 2)],
    "sol_source_header_id": [None, *range(1, 16)],
    "sol_line_number": [None, 1, 1, 2, 3, 10001],
    "sol_order_quantity_uom": _UNITS,
    "sol_line_tag": _LOW_CARDINALITY_TEXTS,
    "sol_sales_order_number": _ORDER_NUMBERS,
    "sol_sales_order_line_number": [
        None,
        "",
        "1",
        "0000",
        "01.1",
        "1000.1",
        "0001.0001",
        "0002.7",
    ],
    "sol_tagging": [*_LOW_CARDINALITY_TEXTS, "z"],
    "sol_unit_of_measure": _UNITS,
    "sol_subtype": [None] * 4 + ["", "KIT"],
    "dc_id_no": _CHANNELS,
    "dc_parent_id_no": _CHANNELS,
    "dc_con_key": [None, -1, 1, 2, 99],
    "dc_agent_type": [
        None,
        "REP",
        "REP",
        "DIS",
        "PRT",
        "SVC",
        "OEM",
        "UPL",
        "rep",
        "OEM ",
    ],
    "per_id_no": [None, 0, 7, 9, 10, 11],
    "per_email": _EMAILS[:10],
}


def generate_messy_tables(seed):
    """Generate rows for all twelve source tables.

    The only guarantees are that dimension keys are unique and duplicate fact rows are identical.
    """
    rng = random.Random(seed)

    def make_row(table, **overrides):
        random_fields = (
            field for field in SOURCE_SCHEMAS[table] if field.name not in overrides
        )
        choices = {
            field.name: _VALUES_BY_COLUMN.get(field.name)
            or _VALUES_BY_TYPE[field.dataType.simpleString()]
            for field in random_fields
        }
        return {
            name: rng.choice(values) for name, values in choices.items()
        } | overrides

    def make_keyed_rows(table, keys):
        return [
            make_row(table, **{SOURCE_SCHEMAS[table].names[0]: key}) for key in keys
        ]

    def add_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 5)
        return [dict(row) for row in rng.sample(rows, len(rows))]

    def make_channel(key):
        codes = rng.choice([None, rng.choices(_CODES, k=rng.randrange(6))])
        row = make_row("channels", dc_key=key, dc_region_products=codes)
        return row | {"dc_parent_id_no": row["dc_id_no"]} if key % 9 == 0 else row

    lookup_values = {
        "date": _DATE_STRINGS,
        "office": ["Unknown", None, "c1", "c2", 'o"'],
        "rep": ["Unknown", None, "c1", "c2", "c3"],
        "code_string": _TEXTS,
        "continent": _TEXTS,
        "catalog": _TEXTS,
    }
    sizes = {
        "live_headers": 24,
        "live_lines": 140,
        "history_lines": 160,
        "channel_people": 120,
    }
    return {
        "shipments": add_duplicates(make_keyed_rows("shipments", range(-3, 800))),
        "order_info": make_keyed_rows("order_info", [-1, *range(1, 120)]),
        "customer_sites": make_keyed_rows("customer_sites", [-1, *range(3, 60)]),
        "job_sites": make_keyed_rows("job_sites", [-1, *range(1, 42)]),
        "equipment": make_keyed_rows("equipment", [-1, -12, *range(1, 12)]),
        "history_headers": make_keyed_rows("history_headers", range(40)),
        "channels": [make_channel(key) for key in range(90)],
        "lookups": [
            make_row("lookups", lk_kind=kind, lk_key=key, lk_value=rng.choice(values))
            for kind, values in lookup_values.items()
            for key in (-1, *range(1, 12))
        ],
        **{
            name: add_duplicates([make_row(name) for _ in range(size)])
            for name, size in sizes.items()
        },
    }
