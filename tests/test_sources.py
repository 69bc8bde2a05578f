"""Tests for table I/O, the landing directory and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from ebbtide.operators.encoding import encode_labels
from ebbtide.plans.engagement import (
    domain_diversity,
    domain_trend,
    engagement_kpis,
    streak_stats,
)
from ebbtide.plans.evaluation import risk_watchlist
from ebbtide.sources import files, landing, scratch, tables
from tests.support import (
    write_landing_file,
    get_physical_plan,
    rows,
    session_settings,
    count_shuffles,
    table,
)


def test_publish_merges_schema_by_default(spark, tmp_path):
    path = str(tmp_path / "table")
    tables.publish_table(table(spark, [(1, "old")], "id int, note string"), path)
    new_df = table(spark, [(0.5, 2)], "score double, id int")
    for _ in range(2):
        published_df = tables.publish_table(new_df, path)
        assert (published_df.columns, rows(published_df)) == (
            ["id", "note", "score"],
            [(2, None, 0.5)],
        )
    assert tables.publish_table(new_df, path, merge_schema=False).columns == [
        "score",
        "id",
    ]


def test_task_failure_leaves_published_table_intact(spark, tmp_path):
    path = str(tmp_path / "table")
    tables.publish_table(
        table(spark, [(7, "noon")], "id bigint, scored_at string"), path
    )
    new_df = spark.range(4, numPartitions=4)
    with pytest.raises(PySparkException, match="outage"):
        tables.publish_table(
            new_df.filter("if(id = 3, raise_error('made-up outage'), true)"), path
        )
    assert rows(spark.read.parquet(path)) == [(7, "noon")]
    assert rows(tables.publish_table(new_df, path)) == [
        (row_id, None) for row_id in range(4)
    ]


@pytest.mark.parametrize(
    ("renames", "visible"), [(0, (1, "old")), (1, (1, "old")), (2, (2, None))]
)
def test_failure_between_renames_causes_no_data_loss(
    spark, tmp_path, monkeypatch, renames, visible
):
    path = str(tmp_path / "table")
    schema = "id int, note string"
    tables.publish_table(table(spark, [(1, "old")], schema), path)
    remaining_renames = [files.rename] * renames
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(files, "rename", lambda *args: remaining_renames.pop()(*args))
        tables.publish_table(table(spark, [(2,)], "id int"), path)
    assert rows(tables.scan_if_present(spark, path, schema)) == [visible]
    assert rows(tables.publish_table(table(spark, [(3,)], "id int"), path)) == [
        (3, None)
    ]
    assert sorted(entry.name for entry in tmp_path.iterdir()) == [
        ".table.standby",
        "table",
    ]


def test_partition_overwrite_and_full_table_overwrite(spark, tmp_path):
    path = str(tmp_path / "table")
    schema = "part string, n int"
    tables.materialize(table(spark, [("a", 1), ("b", 1)], schema), path, ["part"])
    tables.replace_partitions(table(spark, [("b", 2)], schema), path, "part")
    assert rows(tables.scan_table(spark, path, schema)) == [("a", 1), ("b", 2)]
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        overwritten_df = tables.materialize(
            table(spark, [("c", 3)], schema), path, ["part"]
        )
    assert rows(overwritten_df) == [("c", 3)]


def test_non_table_path_is_never_overwritten(spark, tmp_path):
    write_landing_file(tmp_path, "notes.txt", "keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match=r"notes\.txt"):
            tables.replace_table(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me\n"


def test_lineage_path_is_relative_to_landing_dir(spark, tmp_path):
    root, relative_path = tmp_path / "landing zone", "a+b/100%20 sure/key=1/file #1"
    write_landing_file(root, relative_path, "line")
    lines_df = landing.read_text(spark, str(root))
    assert rows(landing.add_lineage_columns(lines_df, f"{root}/"), "source_path") == [
        (relative_path,)
    ]
    assert rows(landing.add_lineage_columns(lines_df), "source_path") == [
        (f"file:{root}/{relative_path}",)
    ]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_scope_df = scratch.stored(spark.range(3))
    with scratch.scratch_scope(spark):
        [file_uri] = scratch.stored(spark.range(3).coalesce(1)).inputFiles()
        path = Path(file_uri.removeprefix("file://"))
        assert (
            path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and path.exists()
        )
    assert not path.exists()
    assert outer_scope_df.count() == 3


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        scratch.ensure_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_small_lookup_is_broadcast_and_large_lookup_uses_skew_join(spark):
    facts_df = spark.range(300_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, -1, id) AS key"
    )
    lookup_df = facts_df.groupBy("key").count()
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with session_settings(spark, skew_join_settings):
        assert "BroadcastHashJoin" in get_physical_plan(
            facts_df.join(scratch.broadcast_if_small(lookup_df), "key")
        )
        joined_df = facts_df.join(
            scratch.broadcast_if_small(lookup_df, max_bytes=1_000), "key"
        )
        assert joined_df.toArrow().num_rows == 300_000
        assert "SortMergeJoin(skew=true)" in get_physical_plan(joined_df)


def test_encoding_with_small_lookup_avoids_shuffle(spark, sample_dir):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        encoded_df, _ = encode_labels(
            tables.read_input(spark, sample_dir, "hourly_counts")
        )
        assert count_shuffles(encoded_df) == 0


@pytest.mark.parametrize("report", [engagement_kpis, domain_diversity, streak_stats])
def test_reports_are_sorted_by_date(spark, sample_dir, report):
    actual = report(spark, sample_dir).collect()
    assert len(actual) > 100 and actual == sorted(actual)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    assert "EqualTo(domain_code,aa)" in get_physical_plan(
        domain_trend(spark, sample_dir, "aa")
    )
    assert "domain_code" not in get_physical_plan(engagement_kpis(spark, sample_dir))


def test_watchlist_applies_daily_limit_before_shuffle(spark, sample_dir):
    assert "row_number(), 10, Partial" in get_physical_plan(
        risk_watchlist(spark, sample_dir)
    )
