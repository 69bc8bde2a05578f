"""Tests for replaying quarantined rows. Both the valid and the invalid rows are synthetic."""

import pytest
from pyspark.sql import functions as F

from ebbtide.jobs.replay import RoutedTables
from ebbtide.sources import schemas, tables
from ebbtide.streaming.daily_table import DailyTable
from tests.support import list_data_files, day, rows, table, utc

VIEW_COUNTS = [
    ("aa", 1, 5),
    ("aa", 3, 1),
    ("AA", 1, 5),
    ("AA", 1, 5),
    ("\tbb ", 2, 7),
    ("CC", 2, -1),
]
EXPECTED_RECOVERED_ROWS = [
    ("aa", day(1), 15, 2, 10),
    ("aa", day(3), 1, 0, 0),
    ("bb", day(2), 7, 1, 7),
]


def fail(*_):
    raise OSError("made-up outage")


@pytest.fixture
def routed(spark, tmp_path):
    parsed_rows = [
        (code, views, "file", utc("2025-02-01"), utc(f"2025-01-0{date}"), "run")
        for code, date, views in VIEW_COUNTS
    ]
    routed_tables = RoutedTables(spark, str(tmp_path))
    routed_tables.load(table(spark, parsed_rows, schemas.INPUTS["hourly_counts"]))
    return routed_tables


def test_replay_is_idempotent_and_rewrites_only_affected_partitions(routed):
    files_before = list_data_files(routed.daily.path)
    for _ in range(2):
        routed.replay()
        assert rows(routed.recovery_report()) == EXPECTED_RECOVERED_ROWS
        assert rows(routed.quarantine(), "domain_code", "dq_reason") == [
            ("CC", "invalid_domain")
        ]
    unchanged_files = files_before & list_data_files(routed.daily.path)
    assert {name[:21] for name in unchanged_files} == {"event_date=2025-01-03"}


@pytest.mark.parametrize(
    ("owner", "step"), [(DailyTable, "recompute"), (tables, "replace_table")]
)
def test_interrupted_replay_completes_on_next_run(routed, monkeypatch, owner, step):
    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(owner, step, fail)
        routed.replay()
    routed.replay(F.lower)
    assert rows(routed.recovery_report()) == EXPECTED_RECOVERED_ROWS[:2]
    routed.replay()
    assert rows(routed.recovery_report()) == EXPECTED_RECOVERED_ROWS
    assert routed.clean().count() + routed.quarantine().count() == len(VIEW_COUNTS)
