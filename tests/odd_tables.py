"""Small edge-case input tables with nulls, duplicates, ties, hot keys and malformed text.

All ids, names and corrupted lines are synthetic.
"""

import random
from datetime import date
from math import inf, nan
from pathlib import Path

from tests.support import write_tables
from traitforge.sources.schemas import TABLE_SCHEMAS

HOT_USER = 7
TEXTS = [
    "a",
    "A",
    "a ",
    " a",
    "",
    "07",
    "7",
    "1:a",
    "é",
    "Ａ",
    "\U0001f600",
    "x,y",
    'q"r',
    None,
]
VALUES_BY_COLUMN = {
    "day_no": [1, 2, 2, 30, -1, None],
    "time_of_day": [
        "00:00",
        "7:15:00",
        "12:00:00",
        "23:59",
        "24:00:00",
        "--:--",
        "123:0",
        None,
    ],
    "success": [0, 1, 1, 2, None],
    "trans_amt": [0, 9, 10, 100, -5, 3_000_000_000, None],
    "bal": [100, 100, 9, 20, 1000, None],
    "app_version": ["12.1.10", "12.10", "13", ".5", "", None],
    "device2": ["ACME X1", "ACME X2", "acme X1", " X1", "NOSPACE", "", None],
    "device_code3": ["0000000000000000", "a", "b", "c", None, None],
    "mac1": ["ffffffffffffffff", "ffffffffffffffff", "a", "m1", "m2", None],
    "mac2": ["ffffffffffffffff", "a", None],
    "geo_code": [
        "ezs42",
        "w",
        "wx4g",
        "zzzzzzzzzzzz",
        "0" * 13,
        "WX4G",
        "wa",
        "wx\n",
        "",
        None,
    ],
    "split": ["train", "train", "test", "other"],
}
APPS = [
    "a01",
    "a01",
    "a02",
    "a03",
    "a04",
    "a05",
    "A01",
    " a02",
    "",
    "x",
    "my.app-1",
    "微信",
    "né_2",
]
USAGE_LINES = [
    *(
        "1,a01,5,1,2024-02-29",
        "1,a01,5,1,2024-02-29",
        "2,,,,",
        "-3, A ,-1,007,2024-03-01",
        "",
    ),
    *(
        ",a01,5,1,2024-03-01",
        "1,a,n/a,1,bad",
        "1,a,+5,1,",
        "1,a, 5,1,",
        "1,a,1.0,1,",
        "1,a,٣,1,",
    ),
    *(
        "9223372036854775808,a,1,1,",
        "1,a,1,1,2023-02-29",
        "1,a,1,1,2024-3-1",
        "1,a,1,1,0000-01-01",
    ),
    *("1,a,1,1", "1,a,1,1,2024-03-01,", '1,"a,b",1,1,2024-03-01'),
]
PACKAGE_LINES = [
    "d1\ta,b",
    "d2\t",
    "d1\t,A, a,,",
    "d1\ta\tb",
    "\ta",
    "d3",
    "",
    " d1\tz",
    "d2\tq",
    "d2\t",
]

# Intentionally malformed files with mismatched, conflicting or invalid headers.
SCHEMALESS_FILES = {
    ("operation_log", "a.csv"): [
        'uid,UID,geo_code,"a.b, `c`",huge,mixed,endless,spaced,blank',
        '1,07,07,"x,""y""",9223372036854775808,9223372036854775808,1e999, 1,',
        '"-2",7,7,n/a,1,-0.0,1,2,"NaN"',
        "3,,n/a,N/A,2,0,2.5,3,n/a",
        "",
        'uid,UID,geo_code,"a.b, `c`",huge,mixed,endless,spaced,blank',
        "oops,1",
        'oops,"1,2,3,4,5,6,7,8',
    ],
    ("operation_log", "b.csv"): ["mixed,uid,extra", "1E2,4,é😀", "1E2,4,é😀"],
    ("operation_log", "twice.csv"): ["uid,uid", "oops,1"],
    ("operation_log", "unnamed.csv"): ["uid,", "oops,1"],
    ("transaction_log", "bare.csv"): ["uid,channel"],
    ("risk_users", "open.csv"): ['"UID,Tag', "1,0"],
    ("notes", "readme.csv"): ["not", "a table"],
}


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)

    def generate_log(table: str, user_ids: range, n_rows: int) -> list[dict]:
        rows = []
        for _ in range(n_rows):
            row = {
                name: rng.choice(VALUES_BY_COLUMN.get(name, TEXTS))
                for name in TABLE_SCHEMAS[table].names
            }
            rows.append(
                {
                    **row,
                    "uid": HOT_USER if rng.random() < 1 / 3 else rng.choice(user_ids),
                }
            )
        return [*rows, *rows[:10], {"uid": 99, "split": "train"}]

    def sample_app_list(separator: str) -> str | None:
        length = rng.choice([0, 1, 3, 5, 8, 130])
        return (
            None if rng.random() < 0.1 else separator.join(rng.choices(APPS, k=length))
        )

    def sample_numbers(*columns: str) -> dict:
        return {
            name: rng.choice([0.0, 0.5, 2.0, -1.0, nan, inf, None]) for name in columns
        }

    def sample_texts(*columns: str) -> dict:
        return {name: rng.choice(TEXTS) for name in columns}

    files = {
        ("usage", "usage_3_00000.csv"): USAGE_LINES,
        ("usage", "usage_123_0.csv"): USAGE_LINES[:3],
        ("packages", "packages_0.tsv"): PACKAGE_LINES[:5],
        ("packages", "packages_1.tsv"): PACKAGE_LINES[5:],
    }
    return write_tables(
        folder,
        operation_log=generate_log("operation_log", range(-2, 20), 150),
        transaction_log=generate_log("transaction_log", range(5, 28), 120),
        risk_users=[
            {
                "uid": uid,
                "split": rng.choice(VALUES_BY_COLUMN["split"]),
                "tag": rng.choice([0, 0, 1, 2, None]),
            }
            for uid in [*range(32), 99]
        ],
        age_users=[
            {"uid": uid, "age": rng.choice([1, 2, 2, 3, 4, 6, 0, 9, None])}
            for uid in range(60)
        ],
        user_handsets=[
            {"uid": uid, "gender": rng.choice([0, 1, None])}
            | sample_texts("city", "phone_type", "color", "ct", "os")
            | sample_numbers("ram", "ram_left", "rom", "rom_left", "font_size")
            for uid in range(5, 65)
        ],
        user_behaviour=[
            {"uid": uid, "times": rng.choice([0, 5, None]), "func_f": 3.0}
            | sample_numbers("func_a", "func_b", "func_c", "func_d", "func_e")
            for uid in range(3, 63)
        ],
        user_apps=[{"uid": uid, "apps": sample_app_list("#")} for uid in range(4, 66)]
        + [{"uid": 70, "apps": "only_here#a01"}],
        app_categories=[
            {
                "appid": rng.choice(APPS[1:9]),
                "category": rng.choice([f"c{number}", *TEXTS[-2:]]),
            }
            for number in range(250)
        ],
        app_usage=[
            {
                "uid": rng.choice([1, 1, 2, 3]),
                "appid": rng.choice([*APPS, None]),
                "duration": rng.choice([0, -1, 60, 4294967295, None]),
                "times": rng.choice([1, 2, None]),
                "use_date": rng.choice(
                    [date(2024, 2, 25), date(2024, 2, 26), date(2024, 3, 4), None]
                ),
                "shard": rng.choice([0, 1, 2, 13]),
            }
            for _ in range(80)
        ]
        + [{"uid": 4, "use_date": date(2024, 3, 1), "shard": 1}],
        device_apps=[
            {"device_id": f"d{number}", "apps": sample_app_list(",")}
            for number in range(3, 45)
        ],
        device_labels=[
            {
                "device_id": f"d{n}",
                "sex": rng.choice([1, 2, None]),
                "age": rng.choice([0, 2, 10, 11, None]),
            }
            for n in range(40)
        ],
        inbox_lines=build_inbox_rows(files),
        export_lines=build_inbox_rows(SCHEMALESS_FILES),
    )


def build_inbox_rows(files: dict[tuple[str, str], list[str]]) -> list[dict]:
    """Build one inbox row per line from files keyed by (feed, file name)."""
    lines = [
        {"feed": feed, "file_name": file_name, "line_no": line_no, "line_text": text}
        for (feed, file_name), texts in files.items()
        for line_no, text in enumerate(texts, start=1)
    ]
    return [{"line_id": line_id, **line} for line_id, line in enumerate(lines, start=1)]
