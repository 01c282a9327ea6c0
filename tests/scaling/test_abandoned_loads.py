from datetime import datetime

from playmart.plans.etl import queries
from playmart.sql_specs import load_statement
from tests.support import assert_matches_sql, log_line, make_play, song, write_dataset


def test_both_load_attempts_share_one_catalog_join(spark, tmp_path, writes):
    # Synthetic log lines: duplicates, nulls, a deliberately malformed line and a blank line.
    plays = [
        make_play(),
        make_play(),
        make_play(artist=None),
        make_play(userid=None, sessionid=None, ts=None),
    ]
    lines = enumerate([*map(log_line, plays), "{", ""], start=1)
    dataset_dir = write_dataset(
        tmp_path,
        staged_events=[make_play()],
        staged_songs=[song(), song(song_id="SO2"), song(title=None)],
        log_lines=[
            ("log/a.json", line_no, datetime(2019, 1, 7), text)
            for line_no, text in lines
        ],
    )
    snapshots_df = queries.hide_uncommitted_loads(spark, dataset_dir)
    assert_matches_sql(
        snapshots_df, load_statement("hide_uncommitted_loads"), dataset_dir
    )
    assert [write.rows for write in writes if "songplay_id" in write.columns] == [
        2,
        7,
        7,
    ]
    assert [write.rows for write in writes if "Join" in write.plan] == [2, 7]
