from playmart.operators import repeats
from playmart.sources.storage import ScratchSpace
from playmart.streaming import loads
from tests.support import make_events_df, make_play, collect_sorted_rows


def test_only_candidate_duplicates_reach_exact_comparison(
    spark, warehouse, monkeypatch
):
    compared_counts = []
    original_unseen = loads.unseen

    def spy_unseen(df, history_df):
        compared_counts.append(df.count() + history_df.count())
        return original_unseen(df, history_df)

    monkeypatch.setattr(loads, "unseen", spy_unseen)
    job = loads.DistinctEvents(warehouse)
    for batch_id, timestamps in enumerate([[*range(500), 7], [*range(498, 1000), 900]]):
        job.write(
            make_events_df(spark, [make_play(ts=ts) for ts in timestamps]), batch_id
        )
    assert collect_sorted_rows(job.result(), "ts") == [(ts,) for ts in range(1000)]
    assert max(compared_counts) < 50


def test_saturated_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_MAX_WORDS", 1)
    with ScratchSpace(spark) as scratch:
        screened_dfs = repeats.screen_duplicates(
            spark.range(100), spark.range(70, 200), scratch
        )
        unique_ids, candidate_ids, history_ids = (
            [row.id for row in df.collect()] for df in screened_dfs
        )
    assert sorted(unique_ids + candidate_ids) == list(range(100))
    assert set(candidate_ids) & set(history_ids) == set(range(70, 100))
