"""End-to-end CLI tests, from synthetic log files to risk scores."""

import pytest

from ebbtide.cli import main
from ebbtide.jobs.following import StreamingTables
from ebbtide.plans.engagement_sql import DOMAIN_SPANS
from ebbtide.plans.inputs_sql import CLEAN_HOURLY, daily_rollup_sql
from ebbtide.sources.tables import read_input
from tests.support import assert_matches_sql, write_landing_file, rows


def test_pipeline_scores_current_risk_from_landing_files(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    root = str(tmp_path / "house")
    for day in range(1, 29):
        lines = [f"{domain} - 100 0" for domain in ("busy", "busy.m")]
        lines += [f"{domain} - {day % 3} 0" for domain in ("quiet", "quiet.m")]
        write_landing_file(landing_dir, f"projectviews-202502{day:02}-120000", *lines)

    main(["update", root, landing_dir])
    main(["refresh", root])
    main(["explore", root])
    main(["dashboard", root])
    main(["train", root, "--rounds", "2"])
    main(["score", root])

    assert spark.read.parquet(f"{root}/exploration/overview").count() == 28
    assert rows(spark.read.parquet(f"{root}/dashboard/churn_funnel"))[1] == (
        7,
        4,
        2,
        0.5,
    )
    assert spark.read.parquet(f"{root}/model/predictions").count() == 4 * 26
    risk_df = spark.read.parquet(f"{root}/model/current_risk")
    assert rows(risk_df.filter("predicted_churn = 1"), "domain_code") == [
        ("quiet",),
        ("quiet.m",),
    ]
    main(["score", root, "--threshold", "0"])
    assert (
        rows(spark.read.parquet(f"{root}/model/current_risk"), "predicted_churn")
        == [(1,)] * 4
    )


def test_follow_streams_parsed_rows_into_live_tables(spark, odd_dir, tmp_path):
    source_dir = str(tmp_path / "inbox")
    root = str(tmp_path / "house")
    read_input(spark, odd_dir, "hourly_counts").write.parquet(source_dir)
    for _ in range(2):
        main(["follow", root, source_dir])

    live = StreamingTables(spark, f"{root}/live")
    assert_matches_sql(live.daily.read(), daily_rollup_sql(CLEAN_HOURLY), odd_dir)
    assert live.kpis.read().count() == 5
    assert live.labels.read().isEmpty(), "no domain spans three days"
    assert (
        live.rule_counts()
        .filter("rule = 'not_null_domain' AND failed > 0")
        .first()
        .failed
        == 3
    )


def test_query_prints_or_writes_results(spark, odd_dir, tmp_path, capsys):
    main(["query", "domain_spans", odd_dir])
    assert "observed_days" in capsys.readouterr().out
    output_path = str(tmp_path / "spans")
    main(["query", "domain_spans", odd_dir, "--output", output_path])
    assert_matches_sql(spark.read.parquet(output_path), DOMAIN_SPANS, odd_dir)


def test_query_accepts_only_supported_options(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "trend")
    main(["query", "domain_trend", odd_dir, "--domain", "bb", "--output", output_path])
    assert rows(spark.read.parquet(output_path), "count_views") == [(3,), (10,), (10,)]
    with pytest.raises(SystemExit, match="domain_trend does not take --max-delay"):
        main(["query", "domain_trend", odd_dir, "--max-delay", "2"])


def test_help_lists_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "cohort_matrix: Give the share" in capsys.readouterr().out
