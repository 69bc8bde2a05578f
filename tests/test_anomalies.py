"""Test three-sigma outlier detection against exact rational arithmetic."""

import math
import random
from fractions import Fraction

import pytest

from ebbtide.operators import anomalies
from tests.support import assert_same_rows, make_daily_df, day, rows, table

# The last count is exactly the mean, 1, plus three times the standard deviation, 3.
COUNTS_AT_CUTOFF = [*[0] * 9, 1, 10]


def brute_force_spike_removal(counts, sigmas):
    """Yield (day, count, round, cutoff) for each count removed by iterative sigma clipping."""
    remaining = dict(enumerate(counts, start=1))
    for round_no in range(1, len(counts)):
        mean = Fraction(sum(remaining.values()), len(remaining))
        variance = sum((count - mean) ** 2 for count in remaining.values()) / (
            len(remaining) - 1
        )
        max_sq_deviation = Fraction(sigmas) ** 2 * variance
        spike_days = [
            n
            for n, count in remaining.items()
            if max(count - mean, 0) ** 2 > max_sq_deviation
        ]
        if not spike_days:
            return
        for day_no in spike_days:
            yield day(day_no), remaining.pop(
                day_no
            ), round_no, mean + sigmas * math.sqrt(variance)


@pytest.fixture(scope="module")
def histories():
    rng = random.Random(2)
    heavy_tailed = {
        f"d{n}": [int(rng.paretovariate(0.7)) for _ in range(rng.randrange(1, 90))]
        for n in range(60)
    }
    near_cutoff = {
        f"edge-{scale}-{shift}-{delta}": [
            *(count * scale + shift for count in COUNTS_AT_CUTOFF[:-1]),
            COUNTS_AT_CUTOFF[-1] * scale + shift + delta,
        ]
        for scale in (1, 3, 7, 10**9 + 7, 10**14 + 1)
        for shift in (0, 5, 10**17 + 1)
        for delta in (-1, 0, 1)
    }
    return {
        **heavy_tailed,
        **near_cutoff,
        "equal": [10**17 + 1] * 30,
        "ladder": [*[0] * 12, *(10**power for power in range(19))],
    }


@pytest.mark.parametrize("sigmas", [3, 2.5])
def test_sigma_clipping_matches_brute_force(spark, histories, sigmas):
    expected = [
        (domain, *spike)
        for domain, counts in histories.items()
        for spike in brute_force_spike_removal(counts, sigmas)
    ]
    assert max(round_no for *_, round_no, _ in expected) == 19
    assert_same_rows(
        rows(
            anomalies.find_spikes_by_sigma_clipping(
                make_daily_df(spark, histories), sigmas
            )
        ),
        expected,
    )


def test_outliers_match_first_sigma_clipping_round(spark, histories):
    expected = [
        (domain, date, count, cutoff)
        for domain, counts in histories.items()
        for date, count, round_no, cutoff in brute_force_spike_removal(counts, 3)
        if round_no == 1
    ]
    assert_same_rows(
        rows(anomalies.find_outliers(make_daily_df(spark, histories))), expected
    )


@pytest.mark.parametrize(
    ("totals", "spike_count"),
    [([10] * 10 + [100], 1), ([10] * 9 + [100], 0), ([100], 0), (COUNTS_AT_CUTOFF, 0)],
)
def test_detects_spikes_in_daily_totals(spark, totals, spike_count):
    records = [(day(day_no), total) for day_no, total in enumerate(totals)]
    daily_totals = table(spark, records, "event_date date, dau_views bigint")
    assert anomalies.spikes(daily_totals).count() == spike_count
