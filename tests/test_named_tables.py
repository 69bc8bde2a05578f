"""Tests for named tables in the session catalog, using synthetic log lines."""

import pytest

from ebbtide.cli import main
from ebbtide.jobs import named
from ebbtide.sources import schemas, tables
from ebbtide.sources.database import Database
from tests.support import day, get_physical_plan, rows, table, utc


def test_incremental_load_updates_named_tables_after_catalog_loss(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    for date, views in ((1, 5), (2, 7)):
        bronze_row = (
            f"aa - {views} 0",
            f"projectviews-2025010{date}-000000",
            utc("2025-02-01"),
        )
        table(spark, [bronze_row], schemas.BRONZE).write.mode("append").parquet(
            input_dir
        )
        database = Database.open(spark, f"site_{date}", str(tmp_path / "it's here"))
        named.load(database, tables.scan_stream(spark, input_dir, schemas.BRONZE))
    assert rows(spark.sql("FROM site_2.daily")) == [
        ("aa", 5, day(1)),
        ("aa", 7, day(2)),
    ]
    assert not any(
        entry.isTemporary for entry in spark.catalog.listTables("site_2", "clean|daily")
    )
    for name in ("clean", "daily"):
        partition_df = spark.table(f"site_2.{name}").filter("event_date = '2025-01-02'")
        assert "PartitionFilters: [isnotnull(event_date" in get_physical_plan(
            partition_df
        )
        assert rows(partition_df, "count_views") == [(7,)]


def test_cli_options_set_database_domain_and_threshold(spark, odd_dir, tmp_path):
    options = ["--database", "chosen", "--domain", "bb", "--threshold", "0.9"]
    main(["query", "named_tables_run", odd_dir, "--root", str(tmp_path), *options])
    table_names = {
        entry.name
        for entry in spark.catalog.listTables("chosen")
        if not entry.isTemporary
    }
    assert table_names == set(named.TABLES)
    predictions_df = spark.table("chosen.predictions")
    assert rows(predictions_df.select("scored_at").distinct()) == [(None,)]
    assert rows(
        predictions_df.filter("predicted_churn = 1").selectExpr("min(risk_score)")
    ) == [(0.9,)]
    trend = spark.table("chosen_reports.domain_trend").collect()
    domain_daily_df = spark.table("chosen.daily").filter("domain_code = 'bb'")
    assert len(trend) == 3 and trend == rows(
        domain_daily_df, "event_date", "count_views"
    )


def test_replace_rejects_existing_table_at_different_location(spark, tmp_path):
    database = Database.open(spark, "shared", str(tmp_path / "shared"))
    spark.range(1).write.saveAsTable("shared.daily", path=str(tmp_path / "theirs"))
    with pytest.raises(FileExistsError, match="daily"):
        database.replace("daily", spark.range(5))
    assert spark.table("shared.daily").count() == 1
