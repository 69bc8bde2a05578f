"""Tests for detecting late, duplicate and missing files."""

import datetime as dt
import math
import random
from bisect import bisect_left, bisect_right

from ebbtide.operators import deliveries
from ebbtide.operators.parsing import with_event_date
from ebbtide.sources import schemas
from tests.support import rows, table, utc

TIMESTAMPS_SCHEMA = "event_timestamp timestamp, ingested_at timestamp"
NOON = utc("2025-01-20 12:00")


def test_duplicate_files_require_same_lines_and_frequencies(spark):
    contents = {
        "b": "xxy",
        "a": "yxx",
        "late": "xyx",
        "other": "xyy",
        "short": "xy",
        "pair": "zzy",
    }
    lines = [
        (
            line,
            f"{name}/projectviews-20250120-000000",
            NOON + dt.timedelta(name == "late"),
        )
        for name, text in contents.items()
        for line in text
    ]
    lines += [(line, "a/projectviews-20250120-010000", NOON) for line in "xxy"]
    duplicates_df = deliveries.find_duplicate_files(
        table(spark, lines, schemas.INPUTS["landed_lines"])
    )
    assert rows(duplicates_df) == [
        (f"{name}/projectviews-20250120-000000", "a/projectviews-20250120-000000", 3)
        for name in ("b", "late")
    ]


def test_late_record_detection_has_microsecond_precision(spark):
    max_delay = dt.timedelta(hours=2)
    arrivals = [
        NOON + max_delay,
        NOON + max_delay + dt.timedelta(microseconds=1),
        NOON - 2 * max_delay,
    ]
    late_df = deliveries.find_late_records(
        table(spark, [(NOON, ts) for ts in arrivals], TIMESTAMPS_SCHEMA), max_delay
    )
    assert rows(late_df) == [(NOON, arrivals[1], 7200)]


def test_delay_quantiles_are_within_rank_error_bound(spark):
    rng = random.Random(3)
    delays_us = {
        NOON: [int(rng.paretovariate(1) * 1e9) - 2 * 10**9 for _ in range(30_000)],
        NOON + dt.timedelta(1): [-1],
    }
    data = [
        (ts, ts + dt.timedelta(microseconds=delay))
        for ts in delays_us
        for delay in delays_us[ts]
    ]
    clean_df = with_event_date(table(spark, data, TIMESTAMPS_SCHEMA).repartition(7))
    actual = rows(deliveries.delay_quantiles(clean_df))
    for (_, count, *quantiles, max_delay), delays in zip(
        actual, delays_us.values(), strict=True
    ):
        seconds = sorted(delay // 10**6 for delay in delays)
        assert (count, max_delay) == (len(seconds), seconds[-1])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(seconds, value) + 1
            max_rank = bisect_right(seconds, value)
            tolerance = count / deliveries.QUANTILE_ACCURACY
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= math.ceil(probability * count)
                <= max_rank + tolerance
            )


def test_complete_days_have_no_missing_hours(spark):
    start = utc("1969-12-30 00:59:59")
    hours = [start + dt.timedelta(hours=n) for n in range(48) if n not in (24, 47)]
    missing_df = deliveries.find_missing_hours(
        table(spark, [(ts, ts) for ts in [*hours, None]], TIMESTAMPS_SCHEMA)
    )
    assert rows(missing_df) == [(dt.date(1969, 12, 31), 22, [0, 23])]
