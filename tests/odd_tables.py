"""Small edge-case input tables. All rows, including malformed ones, are synthetic."""

import datetime as dt
import math

import pyarrow as pa
import pyarrow.parquet as pq

from ebbtide.sources import schemas
from tests.support import make_daily_rows, day, utc

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

_LINES = [
    "aa - 10 0",
    "aa - 10 0",
    "aa.m.d - 0 0",
    "bb page +5 0 extra fields",
    "bb - 007 ",
    "bb - -0 0",
    "cc - 5000000000 0",
    '"" - 9 0',
    '""aa - 9 0',
    "",
    "   ",
    "aa - 7",
    "aa\t-\t7\t0",
    " aa - 3 0",
    "aa  - 3 0",
    "a-b - 3 0",
    "AA - -4 0",
    "aa. - 1 0",
    "aa\N{LINE SEPARATOR} - 1 0",
    "\N{BYTE ORDER MARK}aa - 1 0",
    "é - 1 0",
    "bb - -4 0",
    "bb - x 0",
    "bb - 1.5 0",
    "bb - 4\t 0",
    "bb - \N{ARABIC-INDIC DIGIT THREE} 0",
    "bb - 9223372036854775808 0",
]
_FILES = {
    "feed/projectviews-20250220-000000": _LINES,
    "resend/projectviews-20250220-000000": _LINES[::-1],
    "again/projectviews-20250220-000000": _LINES,
    "short/projectviews-20250220-000000": _LINES[1:],
    "feed/projectviews-20250221-230000/chunk 1+%41.txt": _LINES,
    "projectviews-20250223-010000/projectviews-20250224-010000": ["aa - 100 0"],
    "_late/.é/projectviews-20250225-120000.gz": ["\N{BYTE ORDER MARK}aa - 1 0"],
    "feed/projectviews-20250309-023000": ["aa - 2 0", "bb - 8 0"],
    "feed/projectviews-20250230-000000": ["aa - 2 0", "aa - -2 0", "aa - x 0"],
    "feed/projectviews-20250220-250000": ["aa - 2 0"],
    "notes.txt": ["aa - 2 0"],
    "more-notes.txt": ["aa - 2 0"],
}
_LANDED_LINES = [
    (line, path, utc("2025-02-25 12:00") + dt.timedelta(file_index // 2 % 4))
    for file_index, (path, lines) in enumerate(_FILES.items())
    for line in lines
]

_NOON = utc("2025-01-20 12:00")
_A_DAY = dt.timedelta(1)
_A_MOMENT = dt.timedelta(microseconds=1)
_HOURLY_COUNTS = [
    *[("aa", 5, "f1", _NOON, _NOON, "run-b")] * 12,
    ("aa", 9_000_000_000, "f2", _NOON + _A_DAY, _NOON, "run-a"),
    ("aa", 6, "f2", _NOON + _A_DAY + _A_MOMENT, _NOON, "run-a"),
    ("aa", 7, "f3", _NOON - _A_MOMENT, _NOON, "run-c"),
    *[("tie", views, "f1", _NOON, _NOON, "run-d") for views in (*[0] * 9, 1, 10)],
    ("gg", 50, "f4", _NOON + 40 * _A_DAY, utc("2025-01-04 00:00"), "run-e"),
    ("gg", 50, "f4", _NOON + 40 * _A_DAY, utc("2025-01-05 23:59:59.999999"), "run-e"),
    ("dd", 7, "f4", _NOON + 20 * _A_DAY, utc("2024-12-28 03:00"), "run-e"),
    ("new", 0, "f5", _NOON + 20 * _A_DAY, utc("2025-02-03 00:00"), "run-e"),
    (None, 1, "f6", _NOON, _NOON, "run-f"),
    (None, None, "f6", _NOON, None, "run-f"),
    (None, None, "f6", _NOON, None, "run-f"),
    ("None", 1, "f6", _NOON, _NOON, "run-f"),
    ("", -1, "f6", _NOON, None, "run-f"),
    ("aa\n", 1, "f6", _NOON, _NOON, "run-f"),
    ("\N{GRINNING FACE}", 1, "f6", _NOON, _NOON, "run-f"),
    ("\N{FULLWIDTH LATIN SMALL LETTER A}", 1, "", _NOON, _NOON, "run-f"),
    ("aa", None, "f6", _NOON, _NOON, "run-f"),
    ("aa", -1, "f6", _NOON, None, "run-f"),
    ("aa", 1, "f6", _NOON, None, "run-f"),
]

_DAILY_COUNTS = make_daily_rows(
    {
        "aa": [100] * 9 + [10],
        "bb": [10, 10, 3],
        "cc": [10, 10, 4],
        "dd": [7, 7],
        "ee": [0, 0, 0],
        "gg": [5, 0, 5, None, None, 5, 5],
        "lone": [None, 3],
        "huge": [2**40, 2**41, 2**40, 2**33],
        "ylthane.m.d": [
            *[50] * 20,
            400,
            9000,
            None,
            None,
            0,
            *[50] * 20,
            *[None] * 60,
            50,
            50,
        ],
    }
)

_SCORES = [
    0.0,
    -0.0,
    1.0,
    0.5,
    0.5,
    0.58,
    0.7,
    0.82,
    0.94,
    5e-324,
    None,
    math.nan,
    -0.1,
    1.1,
]
_SCORED_DAYS = [
    *[(2**33 + n, day(1), n, n % 2, score, _NOON) for n, score in enumerate(_SCORES)],
    *[(n, day(1), n, n % 3 // 2, 0.5, _NOON) for n in range(12)],
    *[(1, day(6), 3, 0, 0.9, _NOON)] * 2,
    (1, day(6), 3, 0, 0.2, _NOON + _A_DAY),
    (1, day(6), 3, 0, 0.3, _NOON + _A_DAY),
    (1, day(6), 3, 0, math.nan, _NOON + 2 * _A_DAY),
    (2, day(13), 3, 1, 0.4, _NOON),
]

EDGE_CASE_ROWS = {
    "landed_lines": _LANDED_LINES,
    "hourly_counts": _HOURLY_COUNTS,
    "daily_counts": _DAILY_COUNTS,
    "scored_days": _SCORED_DAYS,
    "domain_registry": [(1, "aa"), (2**33, "bb"), (99, "never.scored")],
}


def write_data_dir(data_dir, rows_by_table):
    """Write each input table as Parquet. Tables missing from ``rows_by_table`` are empty."""
    for name, ddl in schemas.INPUTS.items():
        fields = (column.split() for column in ddl.split(","))
        schema = pa.schema(
            (field, _ARROW_TYPES[data_type]) for field, data_type in fields
        )
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
