"""Tests that sketch estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from playmart import sql_specs
from playmart.plans.sketches import queries
from tests.support import sql_rows

pytestmark = [
    pytest.mark.usefixtures("side_by_side"),
    pytest.mark.parametrize("dataset", ["large", "awkward", "empty"]),
]


def test_approx_reach_is_within_five_percent(spark, datasets, dataset):
    exact_rows = sorted(
        sql_rows(sql_specs.load_statement("monthly_reach"), datasets[dataset])
    )
    approx_rows = sorted(
        queries.approx_monthly_reach(spark, datasets[dataset]).collect()
    )
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05)


def test_approx_quantiles_are_observed_durations_within_rank_error(
    spark, datasets, dataset
):
    durations_by_month = dict(
        sql_rows(sql_specs.load_statement("session_durations"), datasets[dataset])
    )
    approx_rows = queries.approx_session_quantiles(spark, datasets[dataset]).collect()
    assert sorted(row.month_start for row in approx_rows) == sorted(durations_by_month)
    for month, session_count, *estimates in approx_rows:
        durations = durations_by_month[month]
        assert session_count == len(durations)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(durations, estimate) + 1
            max_rank = bisect_right(durations, estimate)
            tolerance = 0.002 * session_count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * session_count
                <= max_rank + tolerance
            )


def test_heavy_hitters_include_all_frequent_tracks_and_exclude_rare_tracks(
    spark, datasets, dataset
):
    exact_rows = sql_rows(sql_specs.load_statement("track_plays"), datasets[dataset])
    exact_counts = {(artist, song): plays for artist, song, plays in exact_rows}
    total = sum(exact_counts.values())
    approx_rows = queries.approx_heavy_tracks(spark, datasets[dataset]).collect()
    assert {t for t, plays in exact_counts.items() if plays * 1000 >= total} <= {
        row[:2] for row in approx_rows
    }
    for artist, song, plays, total_plays in approx_rows:
        assert total_plays == total
        assert (
            exact_counts[artist, song]
            >= 0.0005 * total
            >= abs(plays - exact_counts[artist, song])
        )
