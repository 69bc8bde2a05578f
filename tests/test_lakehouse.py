"""Tests for loading synthetic log files through the bronze, silver and gold layers."""

import os
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from ebbtide.jobs import gold
from ebbtide.jobs.lakehouse import Lakehouse
from ebbtide.operators.quality import RULES, Rule
from ebbtide.plans.loads import (
    gold_daily_rollup,
    silver_clean_load,
    silver_quality_report,
    silver_quarantine_load,
)
from ebbtide.sources import tables
from ebbtide.streaming.daily_table import DailyTable
from tests.support import list_data_files, day, write_landing_file, rows, utc


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    write_landing_file(
        landing_dir,
        "2025/01/projectviews-20250106-230000",
        "aa - 5 0",
        "A - 1 0",
        '"" - 1 0',
        "short",
    )
    write_landing_file(
        landing_dir, "2025/01/projectviews-20250108-000000", "aa - 50 0", "bb - x 0"
    )
    return str(landing_dir)


@pytest.fixture
def house(spark, tmp_path):
    return Lakehouse(spark, str(tmp_path / "house"))


def test_incremental_load_reads_only_new_files_and_rewrites_affected_partitions(
    house, landing
):
    first_run_id = house.incremental_load(landing)
    assert rows(house.daily.read()) == [("aa", day(6), 5), ("aa", day(8), 50)]
    files_before = list_data_files(house.daily.path)

    house.incremental_load(landing)
    assert list_data_files(house.daily.path) == files_before
    assert house.bronze.read().count() == 5

    write_landing_file(
        landing, "late/projectviews-20250106-000000", "aa - 10 0", "bb - -4 0"
    )
    late_run_id = house.incremental_load(landing)
    assert rows(house.daily.read()) == [("aa", day(6), 15), ("aa", day(8), 50)]
    assert {name[:21] for name in files_before & list_data_files(house.daily.path)} == {
        "event_date=2025-01-08"
    }
    assert rows(house.silver.quarantine(), "dq_reason", "run_id") == [
        ("invalid_domain", first_run_id),
        ("negative_views", late_run_id),
    ]


def test_loads_late_file_with_old_modification_time(house, landing):
    house.bronze.load(landing)
    write_landing_file(landing, "projectviews-20240106-000000", "aa - 7 0")
    old_mtime = utc("2024-01-06").timestamp()
    os.utime(f"{landing}/projectviews-20240106-000000", (old_mtime, old_mtime))
    house.bronze.load(landing)
    assert rows(house.bronze.read(), "value").count(("aa - 7 0",)) == 1


def test_interrupted_clean_load_preserves_rule_counts_and_resumes(house, landing):
    house.bronze.load(landing)
    write_landing_file(landing, "projectviews-20250109-000000", "aa - 666 0")
    house.bronze.load(landing)
    bronze_stream = house.bronze.stream(files_per_batch=1)
    raising_rule = Rule(
        "trap", "trapped", "if(count_views = 666, raise_error('made-up outage'), true)"
    )
    with pytest.raises(StreamingQueryException, match="outage"):
        replace(house.silver, rules=(*RULES, raising_rule)).load_clean(
            bronze_stream, "first"
        )
    house.silver.load_clean(bronze_stream, "second")
    loaded_rows = rows(house.silver.clean(), "count_views", "run_id")
    assert loaded_rows == [(5, "first"), (50, "first"), (666, "second")]
    counts_df = house.silver.rule_counts().filter("rule = 'not_null_domain'")
    assert rows(counts_df.groupBy("run_id").sum("passed")) == [
        ("first", 4),
        ("second", 1),
    ]


@pytest.mark.parametrize("is_written", [False, True])
def test_failure_after_data_commit_preserves_rule_counts(
    house, landing, monkeypatch, is_written
):
    original_replace = tables.replace_partitions

    def failing_replace(*args):
        if is_written:
            original_replace(*args)
        raise OSError("made-up outage")

    house.bronze.load(landing)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="outage"
    ):
        patch.setattr(tables, "replace_partitions", failing_replace)
        house.silver.load_clean(house.bronze.stream(), "first")
    house.silver.load_clean(house.bronze.stream(), "second")
    assert rows(house.silver.clean(), "run_id") == [("first",)] * 2
    assert rows(house.silver.rule_counts().selectExpr("passed + failed")) == [
        (4,)
    ] * len(RULES)


def test_quality_report_matches_clean_table_row_count(spark, house, odd_dir):
    report_df = silver_quality_report(spark, odd_dir, house.root)
    assert report_df.first().total_valid_rows == house.silver.clean().count() > 0


def test_update_in_micro_batches_writes_all_tables(spark, house, landing):
    retention_df = house.update(landing, files_per_batch=1)
    assert rows(retention_df) == [("aa", day(7), 0, 0, day(7))]
    assert house.read_gold(gold.PATCHED).count() == 3
    house.create_views()
    assert rows(spark.sql("SELECT threshold FROM gold_churn_features")) == [(1.5,)]
    report_df = tables.scan_table(spark, house.silver.path("quality_report"))
    assert rows(report_df, "total_valid_rows") == [(2,)]
    counts_df = house.silver.rule_counts()
    assert rows(counts_df.select("batch_id").distinct()) == [(0,), (1,)]
    assert rows(counts_df.groupBy("rule").sum("passed", "failed")) == [
        ("not_null_domain", 4, 0),
        ("not_null_timestamp", 4, 0),
        ("positive_views", 3, 1),
        ("valid_domain", 3, 1),
    ]


def test_update_handles_empty_landing_directory(house, tmp_path):
    (tmp_path / "nothing").mkdir()
    assert house.update(str(tmp_path / "nothing")).isEmpty()


def test_next_run_recovers_from_failed_daily_rollup(house, landing, monkeypatch):
    def fail(*_):
        raise OSError("made-up outage")

    def fail_then_retry_load(target, name):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(target, name, fail)
            house.incremental_load(landing)
        house.incremental_load(landing)

    fail_then_retry_load(DailyTable, "replace")
    assert rows(house.daily.read()) == [("aa", day(6), 5), ("aa", day(8), 50)]
    write_landing_file(landing, "projectviews-20250108-010000", "aa - 1 0")
    fail_then_retry_load(tables, "replace_partitions")
    assert rows(house.daily.read()) == [("aa", day(6), 5), ("aa", day(8), 51)]


def test_full_refresh_applies_new_rules_without_modifying_bronze(house, landing):
    house.incremental_load(landing)
    bronze_files = list_data_files(house.bronze.path)
    strict_lakehouse = replace(
        house, quality_rules=(*RULES, Rule("small", "large", "count_views < 50"))
    )
    run_id = strict_lakehouse.full_refresh()
    assert rows(house.silver.clean(), "count_views", "run_id") == [(5, run_id)]
    assert rows(house.silver.quarantine(), "dq_reason") == [
        ("invalid_domain",),
        ("large",),
    ]
    assert rows(house.daily.read()) == [("aa", day(6), 5)]
    assert list_data_files(house.bronze.path) == bronze_files

    write_landing_file(landing, "projectviews-20250106-010000", "aa - 1 0")
    strict_lakehouse.incremental_load(landing)
    assert rows(house.daily.read()) == [("aa", day(6), 6)]


def test_interrupted_full_refresh_is_not_visible_to_readers_and_resumes(house, landing):
    house.incremental_load(landing)
    write_landing_file(landing, "projectviews-20250109-000000", "aa - 6 0")
    house.incremental_load(landing)
    rows_before = rows(house.silver.clean()), rows(house.daily.read())
    failing_stream = house.bronze.stream(1).filter(
        "if(value = 'aa - 6 0', raise_error('outage'), true)"
    )
    for limit in (1, 50):
        rule = Rule("small", "large", f"count_views < {limit}")
        strict_lakehouse = replace(house, quality_rules=(*RULES, rule))
        with pytest.raises(StreamingQueryException, match="outage"):
            strict_lakehouse.full_refresh(failing_stream)
        assert (rows(house.silver.clean()), rows(house.daily.read())) == rows_before

    run_id = strict_lakehouse.full_refresh(files_per_batch=1)
    loaded_df = house.silver.clean().selectExpr("count_views", f"run_id = '{run_id}'")
    assert rows(loaded_df) == [(5, False), (6, True)]
    assert rows(house.daily.read()) == [("aa", day(6), 5), ("aa", day(9), 6)]


@pytest.mark.parametrize(
    "query", [silver_clean_load, silver_quarantine_load, gold_daily_rollup]
)
def test_loads_are_idempotent(spark, odd_dir, tmp_path, query):
    first_result = rows(query(spark, odd_dir, str(tmp_path)))
    assert first_result and rows(query(spark, odd_dir, str(tmp_path))) == first_result
