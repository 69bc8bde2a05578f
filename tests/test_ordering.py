"""Tests for global ranks and running sums across slices, and the operators that use them."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from ebbtide.model.permutation import with_permuted_values
from ebbtide.operators import encoding, splits
from ebbtide.operators.ordering import GlobalOrder
from ebbtide.plans.inputs import read_labelled_days
from ebbtide.plans.preparation import stratified_folds
from tests.support import day, rows, session_settings, table


@pytest.mark.parametrize("descending", [False, True])
def test_running_sums_and_lead_values_match_sorted_list(spark, descending):
    rng = random.Random(4)
    groups = {
        group: [
            (value / 7, rng.randrange(9))
            for value in rng.sample(range(-5000, 5000), size)
        ]
        for group, size in (("hot", 3000), (None, 40), ("lone", 1))
    }
    data = [(group, *entry) for group, entries in groups.items() for entry in entries]
    order = GlobalOrder.by_value(
        table(spark, data, "g string, x double, n bigint"),
        "x",
        by=["g"],
        descending=descending,
    )
    expected = set()
    for group, entries in groups.items():
        values, amounts = zip(*sorted(entries, reverse=descending), strict=True)
        window_rows = zip(values, accumulate(amounts), [*values[1:], None], strict=True)
        expected.update((group, sum(amounts), *row) for row in window_rows)
    actual_df = order.accumulate(["n"], peek=["x"])
    assert set(rows(actual_df, "g", "total_n", "x", "running_n", "next_x")) == expected


def test_slices_stay_balanced_with_skewed_values(spark):
    skewed_df = spark.range(60_000).select(
        F.expr("if(id < 50000, 1 - id * 1e-15, 1 / id) AS x")
    )
    slice_counts_df = (
        GlobalOrder.by_value(skewed_df, "x").rows.groupBy("_slice").count()
    )
    assert max(size for _, size in rows(slice_counts_df)) < 60_000 / 15


def test_row_numbering_handles_thousands_of_slices(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1000"}):
        numbered_df = GlobalOrder.by_value(spark.range(100_000), "id").numbered(
            "position"
        )
        assert numbered_df.filter("id = position").count() == 100_000


def test_encoding_round_trip(spark):
    codes = [
        "b",
        "",
        "B",
        "b",
        "é",
        "\N{GRINNING FACE}",
        "\N{FULLWIDTH TILDE}",
        "b ",
        '"\\',
    ]
    df = table(spark, list(enumerate(codes)), "row int, domain_code string")
    encoded_df, _ = encoding.encode_labels(df)
    assert rows(encoded_df) == [
        (n, sorted(set(codes)).index(code)) for n, code in enumerate(codes)
    ]
    dictionary_df = encoding.domain_dictionary(df)
    decoded_df = encoding.decode_labels(
        encoded_df.toDF("row", "domain_id"), dictionary_df
    )
    assert rows(decoded_df, "row", "domain_code") == rows(df)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_folds_cover_all_rows_and_are_balanced_per_class(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    folds = rows(stratified_folds(spark, data_dir))
    labelled_rows = rows(
        read_labelled_days(spark, data_dir), "domain_code", "event_date", "churn"
    )
    assert [row[:3] for row in folds] == labelled_rows
    fold_sizes = Counter(row[2:] for row in folds)
    for churn in (0, 1):
        class_fold_sizes = [fold_sizes[churn, fold] for fold in range(5)]
        assert max(class_fold_sizes) - min(class_fold_sizes) <= 1


@pytest.fixture
def days(spark):
    data = [(f"d{n % 20}", day(n // 20), n, int(n % 7 == 0)) for n in range(2000)]
    return table(spark, data, "domain_code string, event_date date, n int, churn int")


def test_fold_assignment_depends_only_on_seed(spark, days):
    folds = rows(splits.assign_stratified_folds(days))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "37"}):
        assert rows(splits.assign_stratified_folds(days.repartition(11))) == folds
    assert rows(splits.assign_stratified_folds(days, seed=7)) != folds
    delta_counts = Counter(
        (a[-1] - b[-1]) % 5 for a, b in zip(folds, folds[1:], strict=False)
    )
    assert min(delta_counts[delta] for delta in range(5)) > 300


def test_permutation_uses_each_row_exactly_once(days):
    pairs = rows(with_permuted_values(days, ["n"]), "n", "donor.n")
    assert (
        sorted(permuted for _, permuted in pairs)
        == [original for original, _ in pairs]
        == list(range(2000))
    )
    assert sum(original == permuted for original, permuted in pairs) < 10
