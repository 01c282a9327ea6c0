"""Evaluate the models against simple baselines on held-out weeks."""

from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from playmart.functions.clock import DAY_MS, epoch_ms
from playmart.plans.learning import queries
from playmart.plans.learning.forecast import forecast_plays
from playmart.sql_specs import expand_ctes
from tests.support import make_events_df, make_play, song, sql_rows, write_dataset

pytestmark = pytest.mark.usefixtures("side_by_side")

CUTOFF_MS = epoch_ms(queries.DEFAULT_CUT)
CUTOFF = datetime.combine(queries.DEFAULT_CUT, datetime.min.time())


@pytest.fixture(scope="module")
def folders(datasets, tmp_path_factory):
    """Extend the shared datasets with a pre-cutoff copy of "medium" and a single-play dataset."""
    medium_dir = datasets["medium"]
    past_events = pq.read_table(f"{medium_dir}/staged_events.parquet").filter(
        pc.field("ts") < CUTOFF_MS
    )
    catalog = pq.read_table(f"{medium_dir}/staged_songs.parquet").to_pylist()
    return datasets | {
        "past": write_dataset(
            tmp_path_factory.mktemp("past"),
            staged_events=past_events.to_pylist(),
            staged_songs=catalog,
        ),
        "single": write_dataset(
            tmp_path_factory.mktemp("single"),
            staged_events=[make_play()],
            staged_songs=[song()],
        ),
    }


def split_songs_at_cutoff(dataset_dir):
    before, after = defaultdict(set), defaultdict(set)
    for fact in sql_rows(
        expand_ctes("SELECT user_id, song_id, start_time FROM star_songplays"),
        dataset_dir,
    ):
        if None not in fact:
            (before if fact[2] < CUTOFF else after)[fact[0]].add(fact[1])
    return before, after


@pytest.mark.parametrize("dataset", ["medium", "awkward"])
def test_recommendations_are_unplayed_complete_and_beat_popularity_baseline(
    spark, folders, dataset
):
    before, after = split_songs_at_cutoff(folders[dataset])
    listener_counts = Counter(song_id for songs in before.values() for song_id in songs)
    recs_by_user = defaultdict(list)
    for row in sorted(queries.recommend_songs(spark, folders[dataset]).collect()):
        recs_by_user[row.user_id].append(row)
    for user, played in before.items():
        unplayed = listener_counts.keys() - played
        assert [row.place for row in recs_by_user[user]] == list(
            range(1, min(10, len(unplayed)) + 1)
        )
        assert len({row.song_id for row in recs_by_user[user]} & unplayed) == len(
            recs_by_user[user]
        )
        assert all(
            a.score >= b.score
            for a, b in zip(recs_by_user[user], recs_by_user[user][1:])
        )
    if dataset == "medium":
        popular = sorted(
            listener_counts, key=lambda song_id: (-listener_counts[song_id], song_id)
        )
        baseline_hits = sum(
            len(after[user].intersection([s for s in popular if s not in played][:10]))
            for user, played in before.items()
        )
        hits = sum(
            row.song_id in after[user]
            for user in recs_by_user
            for row in recs_by_user[user]
        )
        assert hits > 2 * baseline_hits


def test_churn_predictions_meet_auc_and_calibration_thresholds(spark, folders):
    users = queries.predict_churn(spark, folders["large"]).collect()
    labels_sql = f"""
        SELECT userid, count(*) FILTER (ts < {CUTOFF_MS}) AS recent, max(ts) < {CUTOFF_MS}
        FROM staged_events
        WHERE userid IS NOT NULL AND ts >= {CUTOFF_MS - 56 * DAY_MS} AND ts < {CUTOFF_MS + 28 * DAY_MS}
        GROUP BY userid HAVING recent > 0"""
    assert sorted(user[:3] for user in users) == sorted(
        sql_rows(labels_sql, folders["large"])
    )
    churned = np.array([u.churned for u in users])
    churn_prob = np.array([u[3] for u in users])
    assert (
        np.sign(churn_prob[churned, None] - churn_prob[~churned]).mean() + 1
    ) / 2 > 0.7
    assert abs(churn_prob.mean() - churned.mean()) < 0.06


def test_forecast_beats_weekday_mean_baseline(spark, folders):
    means_sql = f"""
        SELECT location, isodow(moment), count(*) FILTER (ts >= {CUTOFF_MS - 182 * DAY_MS}) / 26
        FROM play_events WHERE ts < {CUTOFF_MS} AND location IS NOT NULL GROUP BY ALL"""
    weekday_means = {
        row[:2]: row[2] for row in sql_rows(expand_ctes(means_sql), folders["large"])
    }
    counts_sql = "SELECT location, utc_day, count(*) FROM play_events GROUP BY ALL"
    play_counts = {
        row[:2]: row[2] for row in sql_rows(expand_ctes(counts_sql), folders["large"])
    }
    forecasts = queries.forecast_location_plays(spark, folders["large"]).collect()
    assert (
        len({row[:2] for row in forecasts})
        == len(forecasts)
        == 28 * len({key[0] for key in weekday_means})
    )
    assert all(row.actual_plays == play_counts.get(row[:2], 0) for row in forecasts)
    actual, predicted = np.array([row[2:] for row in forecasts]).T
    baseline = np.array(
        [
            weekday_means.get((r.location, r.play_date.isoweekday()), 0)
            for r in forecasts
        ]
    )
    assert ((predicted - actual) ** 2).sum() < ((baseline - actual) ** 2).sum()
    assert predicted.min() >= 0 and predicted.sum() == pytest.approx(
        actual.sum(), rel=0.1
    )


def test_forecast_is_robust_to_single_spike(spark):
    steady_plays = [
        make_play(ts=CUTOFF_MS - day * DAY_MS) for day in range(1, 183)
    ] * 50
    events_df = make_events_df(
        spark, steady_plays + [make_play(ts=CUTOFF_MS - 100 * DAY_MS)] * 20_000
    )
    forecasts = forecast_plays(events_df, queries.DEFAULT_CUT).collect()
    assert np.mean([row.predicted_plays for row in forecasts]) == pytest.approx(
        50, rel=0.05
    )


def test_forecast_scales_linearly_with_play_count(spark):
    day_offsets = [*range(1, 120), *[30] * 60, *[3] * 25]
    plays = [make_play(ts=CUTOFF_MS - day * DAY_MS) for day in day_offsets]
    base_forecast, scaled_forecast = (
        [
            row[-1]
            for row in sorted(forecast_plays(events_df, queries.DEFAULT_CUT).collect())
        ]
        for events_df in (
            make_events_df(spark, plays * 3),
            make_events_df(spark, plays * 30),
        )
    )
    assert scaled_forecast == pytest.approx(
        [10 * predicted for predicted in base_forecast], rel=0.02
    )


def test_listener_clusters_are_compact_and_converged(spark, folders):
    users = np.array(queries.segment_listeners(spark, folders["large"]).collect())
    features = np.column_stack([np.log(users[:, 1:3]), users[:, 3:5]])
    labels = users[:, 5].astype(int)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() > 0.98
    assert ((features - centroids[labels]) ** 2).sum() < 0.33 * (features**2).sum()


def test_listener_features_match_sql(spark, folders):
    features_sql = """
        SELECT userid, count(*) AS plays, count(DISTINCT floor(ts / 86400000)),
               count(DISTINCT artist) / plays, count(*) FILTER (level = 'paid') / plays
        FROM play_events WHERE userid IS NOT NULL AND ts IS NOT NULL GROUP BY userid"""
    users = queries.segment_listeners(spark, folders["awkward"]).collect()
    expected = sql_rows(expand_ctes(features_sql), folders["awkward"])
    assert sorted(user[:5] for user in users) == sorted(expected)


@pytest.mark.parametrize(
    "query",
    [queries.recommend_songs, queries.predict_churn, queries.forecast_location_plays],
)
def test_holdout_data_does_not_leak_into_predictions(spark, folders, query):
    full_rows, past_rows = (
        sorted(query(spark, folders[name]).drop("churned", "actual_plays").collect())
        for name in ("medium", "past")
    )
    assert [row[:-1] for row in full_rows] == [row[:-1] for row in past_rows]
    assert [row[-1] for row in full_rows] == pytest.approx(
        [row[-1] for row in past_rows], rel=1e-6
    )
