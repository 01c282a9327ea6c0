from playmart.plans.steps import queries
from tests.support import make_play, song, write_dataset


def test_two_inserts_share_one_catalog_join(spark, tmp_path, writes):
    dataset_dir = write_dataset(
        tmp_path, staged_events=[make_play()] * 3, staged_songs=[song()]
    )
    assert queries.ids_after_two_inserts(spark, dataset_dir).collect() == [(6, 6, 0)]
    assert sum("Join" in write.plan for write in writes) == 1
