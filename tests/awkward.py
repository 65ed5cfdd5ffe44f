"""Generate a small extract in which nearly every row is an edge case.

All values, including the phone numbers and the corrupted records, are synthetic. They are sampled
from short lists so that ties, duplicates, nulls and orphaned foreign keys are common. The data is
skewed: the first value of each list is used in over a third of the rows.
"""

import random
from datetime import date, datetime, time, timedelta

from larder.functions.values import JSON
from larder.sources.extract import DELIVERY_ONLY_SOURCES
from larder.sources.schemas import SOURCES
from tests.support import write_extract

# The calendar spans a month boundary and the start of daylight saving time, and has gaps.
CALENDAR = [
    date(2024, 2, 26) + timedelta(n) for n in (0, 1, 3, 4, 5, 7, 8, 10, 12, 13, 14)
]
DAYS = [
    *CALENDAR,
    date(2024, 2, 28),
    date(2023, 12, 31),
    date(2024, 3, 12),
    date(2099, 1, 1),
]
TIMESTAMPS = [
    datetime.combine(day, time_of_day)
    for day in (date(2024, 3, 10), *CALENDAR[:5], date(2024, 2, 28))
    for time_of_day in (time(2, 30), time.min, time.max)
]
TEXTS = [
    "b",
    "a",
    "B",
    'say "hi", twice',
    "two\nlines",
    "back\\slash\\",
    " NULL",
    "é",
    "😀",
    "～",
]
VALUES_BY_TYPE = {
    "string": TEXTS,
    "double": [2.5, 0.0, -1.25, 8.0, 0.125, 40.0],
    "bigint": [3, 0, -1, 10, 25],
    "int": [1, 4],
    "boolean": [True, True, False],
    "date": DAYS,
    "timestamp_ntz": TIMESTAMPS,
}
VALUES_BY_COLUMN = {
    "store_id": ["STR_1", "STR_2", "KSK_1", "STR_1 ", "st", "STR_3", "STR_4"],
    "supplier_id": [f"SUP_{n}" for n in range(6)],
    "ingredient_id": [f"ING_{n}" for n in range(12)],
    "product_id": ["P1", "P2", "P3", "p1", "P10", "😀", "～"],
    "recipe_id": [f"R{n}" for n in range(8)],
    "batch_id": [f"B{n}" for n in range(150)],
    "ledger_id": [f"L{n}" for n in range(40)],
    "reference_id": [f"X{n}" for n in range(60)],
    "transaction_id": [f"T{n}" for n in range(50)],
    "purchase_order_id": [f"PO{n}" for n in range(40)],
    "transaction_type": [
        "waste",
        "usage",
        "purchase",
        "WASTE",
        "transfer_in",
        "transfer_out",
    ],
    "status": ["ACTIVE", "EXPIRED", "expired", "CANCELLED"],
    "expiry_countdown_days": [3, 0, -2, 1, 365, 2**63 - 1],
    "phone": [
        "(02) 5550-1234",
        "+61",
        "6125550123",
        "０２ ５５５０ 1234",
        "02+5550+1234",
        "n/a",
    ],
}
JSON_DOCUMENTS = [
    '{"profile":"mall","method":"card","spice_level":"mild","no_rice":true,"weather_code":3}',
    '{"seating_capacity": 40.5, "waste_rate": "0.05", "weather_code": 60.5, "spice_level": 2}',
    '{"seating_capacity": "-2.5", "waste_rate": "high", "weather_code": "95", "no_rice": "true"}',
    '{"nutritional_info":{"calories":"310.5","carbs":1e1,"protein":null},"spice_level":"B"}',
    '{"nutritional_info": [1, {"calories": 5}], "popularity_score": 0.5, "temp_max_c": -3}',
    '{"nutritional_info": "none", "spice_level": 4, "extra_sauce": "maybe", "card_type": "d\\"x"}',
    '{"Profile": "mall", "METHOD": "cash", "method": null, "extra_sauce": true, "tr\\u00e8s": {}}',
    ' {"profile": "", "": "true", "nested": {"a": 1, "a": 2}} ',
    "{}",
    "[]",
    '[{"profile": "listed"}]',
    '"text"',
    "12",
    "{bad",
    "{'profile': 'single quotes'}",
]
EDGE_CASE_FIELDS = [
    *(
        "NULL",
        "null",
        " 1",
        "1 ",
        "2.5",
        "-2.5",
        "1e2",
        "+.5",
        "1,000",
        "$5",
        "1d",
        "0x10",
    ),
    *(
        "9223372036854775807",
        "9223372036854775808",
        "YES",
        "on",
        "t",
        "2024",
        "2024-02-30",
    ),
    *(
        "2024-3-5",
        "2024-03-05",
        "2024-03-05T14:05:09.25",
        "2024-03-05 24:00:00",
        '{"a": 1} x',
    ),
    *("1,2", "Sept", "#", "a\r\nb", '"', '""'),
]
ROW_COUNTS = {
    "inventory_ledger": 400,
    "inventory_batches": 300,
    "transaction_lines": 300,
}


def write_edge_case_extract(output_dir, seed):
    rng = random.Random(seed)
    tables = {
        name: generate_rows(rng, name)
        for name in SOURCES
        if name not in DELIVERY_ONLY_SOURCES
    }
    files = {
        ("master", "notes.txt"): ["not a source"],
        ("bare", "stores.csv"): ["only a header"],
    }
    for name, source in SOURCES.items():
        for location in (
            ["master"] if name == "dates" else ["upload 1", "../_x/{a,b}+%41=é"]
        ):
            for file_name in source.file_names:
                records = [
                    _to_csv_record(rng, row) for row in generate_rows(rng, name, 40)
                ]
                files[location, file_name] = [
                    rng.choice(["a,b", "", '"two\nlines"']),
                    *records,
                ]
    return write_extract(output_dir, files, **tables)


def generate_rows(rng, source_name, n_rows=None):
    fields = SOURCES[source_name].fields
    n_rows = n_rows or ROW_COUNTS.get(source_name, 60)
    rows = [
        {
            name: _random_value(rng, name, field_type)
            for name, field_type in fields.items()
        }
        for _ in range(n_rows)
    ]
    if source_name == "dates":
        abbreviations = dict.fromkeys(
            ["month_abbr", "day_of_week_abbr", "season"], "Mar"
        )
        return [
            {**row, **abbreviations, "date": day} for row, day in zip(rows, CALENDAR)
        ]
    if source_name in ("stores", "suppliers", "ingredients", "products"):
        key_column = SOURCES[source_name].columns[0]
        rows = [
            row for row in rows if row[key_column] != VALUES_BY_COLUMN[key_column][-1]
        ]
    return rows + rng.sample(rows, 5)


def _random_value(rng, column, field_type):
    values = (
        JSON_DOCUMENTS if field_type == JSON else VALUES_BY_TYPE[field_type.spark_type]
    )
    values = VALUES_BY_COLUMN.get(column, values)
    return rng.choices([None, values[0], rng.choice(values)], [8, 34, 58])[0]


def _to_csv_record(rng, row):
    fields = [
        rng.choice(["", "null"]) if value is None else str(value)
        for value in row.values()
    ]
    corruption_roll = rng.random()
    if corruption_roll < 0.3:
        fields[rng.randrange(1, len(fields))] = rng.choice(EDGE_CASE_FIELDS)
    elif corruption_roll < 0.36:
        fields = rng.choice([fields[:-1], [*fields, ""], [""], list(row)])
    quote_all = rng.random() < 0.2
    return ",".join(
        (
            '"' + field.replace('"', '""') + '"'
            if quote_all or set(field) & set(',"\n')
            else field
        )
        for field in fields
    )
