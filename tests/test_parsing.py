"""Tests for parsing log lines and source paths. The malformed lines are synthetic."""

import datetime as dt
import json
import uuid
from itertools import product

import pytest

from ebbtide.operators import parsing, quality
from ebbtide.plans.inputs import read_clean_lines
from ebbtide.plans.loads import silver_quality_report
from ebbtide.plans.loads_sql import SILVER_CLEAN_LOAD
from ebbtide.sources import schemas
from tests.support import (
    NON_DEFAULT_SETTINGS,
    get_physical_plan,
    rows,
    run_sql,
    session_settings,
    table,
    utc,
)

STAMPED = "projectviews-20250106-000000"
UNSTAMPED = "notes.txt"
ROUTING_CASES = [
    ("aa - 10 0", STAMPED, "clean"),
    ("aa.m.d - 0 0", STAMPED, "clean"),
    ("bb - 5 0 extra", STAMPED, "clean"),
    ("bb - +005 ", STAMPED, "clean"),
    ("bb - 9223372036854775807 0", STAMPED, "clean"),
    ("a" + ".a" * 20_000 + " - 1 0", STAMPED, "clean"),
    ('"" - 9 0', STAMPED, "dropped_prefix"),
    ("aa - 7", STAMPED, "malformed_line"),
    ("", STAMPED, "malformed_line"),
    ("a-b - 3 0", STAMPED, "invalid_domain"),
    (" - 3 0", STAMPED, "invalid_domain"),
    ("AA - -4 0", STAMPED, "invalid_domain"),
    ("aa\N{NEXT LINE} - 3 0", STAMPED, "invalid_domain"),
    ("bb - -4 0", STAMPED, "negative_views"),
    ("aa - -2 0", UNSTAMPED, "negative_views"),
    ("aa - 2 0", UNSTAMPED, "null_timestamp"),
    ("aa - x 0", UNSTAMPED, "null_timestamp"),
    ("aa - 2 0", f"projectviews-20250230-000000/{STAMPED}", "null_timestamp"),
    ("bb - x 0", STAMPED, "null_views"),
    ("bb  - 1 0", STAMPED, "null_views"),
    ("bb - 1.5 0", STAMPED, "null_views"),
    ("bb - \t1 0", STAMPED, "null_views"),
    ("bb - 9223372036854775808 0", STAMPED, "null_views"),
]
QUARANTINE_REASONS = ("invalid_domain", "negative_views", "null_timestamp")

parametrize_session_settings = pytest.mark.parametrize(
    "settings", [{}, NON_DEFAULT_SETTINGS], ids=["own", "foreign"]
)


@pytest.fixture
def bronze(spark):
    lines = [(line, path, utc("2025-01-07")) for line, path, _ in ROUTING_CASES]
    return table(spark, lines, schemas.BRONZE)


@parametrize_session_settings
def test_each_line_is_assigned_expected_route(spark, bronze, settings):
    with session_settings(spark, settings):
        assert rows(
            quality.route_lines(bronze), "value", "source_path", "route"
        ) == sorted(ROUTING_CASES)


def test_standard_load_drops_only_short_lines_and_unparseable_counts(bronze):
    parsed_df = parsing.parse_bronze(parsing.drop_prefixed_lines(bronze))
    assert rows(quality.filter_valid_rows(parsed_df), "count_views") == [
        (views,) for views in (0, 1, 5, 5, 10, 2**63 - 1)
    ]
    expected_reasons = sorted(
        (route,) for _, _, route in ROUTING_CASES if route in QUARANTINE_REASONS
    )
    assert rows(quality.quarantine(parsed_df), "dq_reason") == expected_reasons


@parametrize_session_settings
def test_path_timestamps_match_python_datetime(spark, settings):
    def to_datetime_or_none(date, time_of_day):
        try:
            return dt.datetime(*date, *time_of_day, tzinfo=dt.UTC)
        except ValueError:
            return None

    dates = product(
        (0, 1900, 1969, 2000, 2024, 2025), range(14), (0, 1, 9, 28, 29, 30, 31, 32)
    )
    times = [(0, 0, 0), (2, 30, 0), (23, 59, 59), (24, 0, 0), (0, 60, 0), (0, 0, 60)]
    path_template = "projectviews-{:04}{:02}{:02}-{:02}{:02}{:02}"
    cases = [
        (
            path_template.format(*date, *time_of_day),
            to_datetime_or_none(date, time_of_day),
        )
        for date, time_of_day in product(dates, times)
    ]
    with session_settings(spark, settings):
        paths_df = table(spark, [(path,) for path, _ in cases], "source_path string")
        actual = rows(parsing.with_event_time_from_path(paths_df))
    assert actual == sorted(
        (path, timestamp, timestamp and timestamp.date()) for path, timestamp in cases
    )


def test_filters_do_not_duplicate_parsing_expressions(spark, odd_dir):
    plan = get_physical_plan(read_clean_lines(spark, odd_dir))
    assert (plan.count("split("), plan.count("regexp_extract(")) == (1, 1)


def test_parses_custom_log_format(spark):
    lines_df = table(
        spark,
        [
            ("aa;x;3", "log_2025-03-09T02"),
            ("bb;3", "log_2025-03-09T02"),
            ("cc;x;4", "log_old"),
        ],
        "value string, source_path string",
    )
    with session_settings(spark, NON_DEFAULT_SETTINGS):
        parsed_df = parsing.parse_lines(lines_df, sep=";", fields=3)
        timestamped_df = parsing.with_event_time_from_path(
            parsed_df, r"log_(\d.*)", "yyyy-MM-dd'T'HH"
        )
        assert rows(
            timestamped_df, "domain_code", "count_views", "event_timestamp"
        ) == [
            ("aa", 3, utc("2025-03-09 02:00")),
            ("cc", 4, None),
        ]


def test_rules_can_be_extended(bronze):
    rules = (
        *quality.RULES,
        quality.Rule("plausible", "too_many_views", "count_views < 10"),
    )
    parsed_df = parsing.parse_bronze(bronze)
    assert quality.filter_valid_rows(parsed_df, rules).count() == 4
    assert (
        rows(quality.quarantine(parsed_df, rules), "dq_reason").count(
            ("too_many_views",)
        )
        == 2
    )


def test_each_run_has_one_unique_run_id(bronze):
    [(run_id,)] = rows(parsing.with_run_id(bronze).select("run_id").distinct())
    assert uuid.UUID(run_id).version == 4
    assert parsing.with_run_id(bronze).first().run_id != run_id


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_quality_report_json_matches_columns(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    with session_settings(spark, NON_DEFAULT_SETTINGS):
        [(report_json, run_id, executed_at, valid_count, meets_min_rows)] = rows(
            silver_quality_report(spark, data_dir)
        )
    assert valid_count == len(run_sql(SILVER_CLEAN_LOAD, data_dir)[1])
    assert meets_min_rows == (valid_count > 0)
    assert json.loads(report_json) == {
        "run_id": run_id,
        "total_valid_rows": valid_count,
        "execution_timestamp": f"{executed_at.astimezone(dt.UTC):%Y-%m-%dT%H:%M:%S.%f}Z",
        "table_name": "clean",
    }
