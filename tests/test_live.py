"""Tests for daily table merges and the tables updated incrementally from a stream."""

import datetime as dt
import random
import shutil

import pytest
from pyspark.errors import StreamingQueryException

from ebbtide.jobs.modelling import TrainingSet
from ebbtide.model.boosting import BoostingParams
from ebbtide.operators.engagement import daily_kpis
from ebbtide.operators.features import get_latest_day_features
from ebbtide.operators.labels import build_feature_table
from ebbtide.sources import files, schemas, tables
from ebbtide.sources.scratch import scratch_scope
from ebbtide.streaming import live
from ebbtide.streaming.daily_table import DailyBatch, DailyTable
from ebbtide.streaming.label_table import LabelTable
from ebbtide.streaming.risk_table import RiskTable
from ebbtide.streaming.sinks import await_all_or_stop
from tests.support import (
    assert_same_rows,
    make_daily_df,
    list_data_files,
    day,
    get_physical_plan,
    random_arrivals,
    random_histories,
    rows,
    table,
)

HOURLY = schemas.INPUTS["hourly_counts"]


def fail(*_):
    raise OSError("made-up outage")


def make_daily_batch(spark, *records):
    data = [(domain, day(day_number), views) for domain, day_number, views in records]
    return DailyBatch.of(table(spark, data, schemas.DAILY))


@pytest.fixture
def daily(spark, tmp_path):
    daily_table = DailyTable(spark, str(tmp_path / "daily"))
    daily_table.replace(make_daily_df(spark, {"aa": [1, 2, 3], "bb": [None, 20]}))
    return daily_table


class HourlyFileSource:
    """A streaming source directory of hourly rows, with one Parquet file per delivery."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.path = str(base_dir / "in")
        self.progress = str(base_dir / "progress")

    def deliver(self, *records):
        def make_hourly_row(domain, day_number, views):
            noon = dt.datetime.combine(day(day_number), dt.time(12), dt.UTC)
            return domain, views, "file", noon, noon, "run"

        hourly_df = table(
            self.spark, [make_hourly_row(*record) for record in records], HOURLY
        )
        hourly_df.coalesce(1).write.mode("append").parquet(self.path)

    def stream(self):
        return tables.scan_stream(self.spark, self.path, HOURLY, files_per_batch=1)


@pytest.fixture
def inbox(spark, tmp_path):
    return HourlyFileSource(spark, tmp_path)


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, daily):
    files_before = list_data_files(daily.path)
    for _ in range(2):
        daily.merge(
            make_daily_batch(spark, ("aa", 2, 5), ("aa", 2, 5), ("cc", 4, 0)), "feed/7"
        )
        assert rows(daily.read()) == [
            ("aa", day(1), 1),
            ("aa", day(2), 12),
            ("aa", day(3), 3),
            ("bb", day(2), 20),
            ("cc", day(4), 0),
        ]
    assert {name[:21] for name in files_before - list_data_files(daily.path)} == {
        "event_date=2025-01-02"
    }


@pytest.mark.parametrize(
    "moment", ["before the note", "before the swap", "after the swap"]
)
def test_interrupted_merge_is_applied_exactly_once(spark, daily, monkeypatch, moment):
    original_replace = tables.replace_partitions
    module, name, failing_stub = {
        "before the note": (files, "create_text", fail),
        "before the swap": (tables, "replace_partitions", fail),
        "after the swap": (
            tables,
            "replace_partitions",
            lambda *args: fail(original_replace(*args)),
        ),
    }[moment]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(module, name, failing_stub)
        daily.merge(make_daily_batch(spark, ("aa", 2, 10)), "first")
    daily.merge(make_daily_batch(spark, ("aa", 2, 100)), "second")
    daily.merge(make_daily_batch(spark, ("aa", 2, 10)), "first")
    assert rows(daily.read_dates([day(2)])) == [("aa", day(2), 112), ("bb", day(2), 20)]


def test_interrupted_merge_recovers_from_table_directory_alone(
    spark, daily, monkeypatch, tmp_path
):
    with scratch_scope(spark), monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(tables, "replace_partitions", fail)
        daily.merge(make_daily_batch(spark, ("aa", 2, 10)), "first")
    assert any(name.startswith("_merges/") for name in list_data_files(daily.path))
    table_copy = DailyTable(spark, shutil.copytree(daily.path, str(tmp_path / "copy")))
    table_copy.merge(make_daily_batch(spark, ("aa", 2, 100)), "second")
    assert rows(table_copy.read_dates([day(2)])) == [
        ("aa", day(2), 112),
        ("bb", day(2), 20),
    ]


def test_backfill_overwrites_exactly_its_date_range(spark, daily):
    clean_df = make_daily_df(spark, {"aa": [100, 200, None, None, 500]})
    for _ in range(2):
        daily.backfill(clean_df, day(2), day(4))
        assert rows(daily.read()) == [("aa", day(1), 1), ("aa", day(2), 200)]


def test_stream_resumes_from_post_merge_failure_without_double_counting(
    daily, inbox, tmp_path, monkeypatch
):
    kpis = live.KpiTable(daily, str(tmp_path / "kpis"))
    inbox.deliver(("aa", 1, 4), ("bb", 1, 5), ("Bad", 1, 9), ("aa", 1, None))
    inbox.deliver(("Bad", 1, 9))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(live.KpiTable, "refresh", fail)
        await_all_or_stop(
            live.upsert_daily(inbox.stream(), daily, inbox.progress, [kpis])
        )
    inbox.deliver(("aa", 2, 0), ("cc", 3, 1))
    await_all_or_stop(live.upsert_daily(inbox.stream(), daily, inbox.progress, [kpis]))
    assert rows(kpis.read())[0] == (day(1), 10, 2, 0.5, 0.5)
    assert_same_rows(rows(kpis.read()), rows(daily_kpis(daily.read())))


def test_incremental_label_refresh_matches_full_recompute(spark, daily, tmp_path):
    rng = random.Random(6)
    labels = LabelTable(daily, str(tmp_path / "labels"), max_revisions=2)
    daily.replace(make_daily_df(spark, random_histories(rng, domains=200)))
    for batch_id, expected_revisions in enumerate([1, 2, 3, 1]):
        batch = DailyBatch.of(
            table(spark, random_arrivals(rng, domains=220), schemas.DAILY)
        )
        daily.merge(batch, str(batch_id))
        labels.refresh(batch)
        actual_df = labels.read()
        assert rows(actual_df) == rows(
            build_feature_table(daily.read()), *actual_df.columns
        )
        assert (
            len(files.list_matching_names(spark, labels.path, "revision=*"))
            == expected_revisions
        )


def test_reads_latest_label_revisions_with_single_sort(spark, daily, tmp_path):
    labels = LabelTable(daily, str(tmp_path / "labels"))
    latest_revisions = {
        ("aa", None): 1,
        ("aa", day(1)): 0,
        ("aa", day(2)): 11,
        (None, day(2)): 2,
    }
    revisions = [
        (*key, n, 0, 0.0, 1, n)
        for key, latest in latest_revisions.items()
        for n in range(latest + 1)
    ]
    duplicated_df = table(spark, 2 * revisions, schemas.LABEL_REVISIONS)
    tables.replace_table(duplicated_df, labels.path, ["revision"])
    assert get_physical_plan(labels.read()).count("Sort [") == 1
    assert_same_rows(
        rows(labels.read()),
        [(*key, n, 0, 0.0, 1) for key, n in latest_revisions.items()],
    )


def test_late_row_revises_only_nearby_dates(spark, daily, tmp_path):
    labels = LabelTable(daily, str(tmp_path / "labels"))
    daily.replace(make_daily_df(spark, {"aa": [10] * 60, "bb": [10] * 60}))
    labels.rebuild()
    batch = make_daily_batch(spark, ("aa", 30, 1000))
    daily.merge(batch, "late")
    for _ in range(2):
        labels.refresh(batch)
        churn_days = rows(
            labels.read().filter("churn = 1"), "domain_code", "event_date"
        )
        assert churn_days == [("aa", day(day_number)) for day_number in (31, 32, 33)]
    revised_df = tables.scan_table(spark, labels.path).filter("revision = 1")
    assert rows(revised_df, "domain_code", "event_date") == [
        ("aa", day(n)) for n in range(23, 34)
    ]


@pytest.mark.parametrize(
    ("arrival", "needed"),
    [
        pytest.param(("aa", 40, 0), range(30, 51), id="within the span"),
        pytest.param(("early", 85, 9), [*range(10, 21), 85], id="after a long pause"),
        pytest.param(
            ("late", 2, 9), [2, *range(71, 82)], id="long before the first day"
        ),
    ],
)
def test_label_refresh_scans_only_nearby_dates(
    spark, daily, tmp_path, monkeypatch, arrival, needed
):
    labels = LabelTable(daily, str(tmp_path / "labels"))
    scanned_dates = []
    original_scan = tables.scan_dates
    views = {"aa": [10] * 90, "early": [10] * 20, "late": [None] * 70 + [10] * 20}
    daily.replace(make_daily_df(spark, views))
    labels.rebuild()
    batch = make_daily_batch(spark, arrival)
    daily.merge(batch, "one day")
    with monkeypatch.context() as patch:
        patch.setattr(DailyTable, "read", fail)
        patch.setattr(
            tables,
            "scan_dates",
            lambda *args: scanned_dates.extend(args[-1]) or original_scan(*args),
        )
        labels.refresh(batch)
    assert sorted(scanned_dates) == [day(day_number) for day_number in needed]
    actual_df = labels.read()
    assert rows(actual_df) == rows(
        build_feature_table(daily.read()), *actual_df.columns
    )


def test_incremental_risk_refresh_matches_batch_scoring(spark, daily, tmp_path):
    rng = random.Random(8)
    daily.replace(make_daily_df(spark, random_histories(rng, domains=100)))
    model = TrainingSet.from_daily(daily.read()).fit(BoostingParams(rounds=2))
    risks = RiskTable(daily, str(tmp_path / "risks"), model)
    for batch_id, num_refreshes in enumerate([1, 2]):
        batch = DailyBatch.of(
            table(spark, random_arrivals(rng, domains=130), schemas.DAILY)
        )
        daily.merge(batch, str(batch_id))
        for _ in range(num_refreshes):
            risks.refresh(batch)
    actual_df = risks.read().drop("predicted_churn")
    assert rows(actual_df) == rows(
        model.score_any(get_latest_day_features(daily.read())), *actual_df.columns
    )
    known_domain_scores = rows(
        model.score_latest(daily.read()), "domain_code", "risk_score"
    )
    assert (
        rows(actual_df.filter("NOT is_unseen"), "domain_code", "risk_score")
        == known_domain_scores
    )
    assert actual_df.count() > len(known_domain_scores)


def test_quality_monitor_resumes_counts_from_checkpoint(spark, inbox, tmp_path):
    path = str(tmp_path / "counts")
    for records in ([("aa", 1, 1), (None, 1, 1)], [("aa", 1, None), ("aa", 2, -1)]):
        inbox.deliver(*records)
        await_all_or_stop(live.monitor_quality(inbox.stream(), path, inbox.progress))
    assert rows(tables.scan_table(spark, path).filter("failed > 0")) == [
        (day(1), "not_null_domain", 2, 1),
        (day(1), "positive_views", 2, 1),
        (day(1), "valid_domain", 2, 1),
        (day(2), "positive_views", 0, 1),
    ]
    state_partitions = files.list_matching_names(
        spark, f"{inbox.progress}/state/0", "[0-9]*"
    )
    assert len(state_partitions) == live.MONITOR_STATE_PARTITIONS
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_stream_with_trigger_interval_keeps_running(daily, inbox):
    inbox.deliver(("cc", 9, 1))
    query = live.upsert_daily(
        inbox.stream(), daily, inbox.progress, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        inbox.deliver(("cc", 9, 2))
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(daily.read_dates([day(9)])) == [("cc", day(9), 3)]
