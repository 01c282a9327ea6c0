import re

from playmart.operators.similar_sets import find_similar_sets
from tests.support import make_df


def test_avoids_partial_minhash_shuffle_and_writes_only_shared_bands(
    cluster_spark, writes
):
    pairs = [(set_id, 100 * set_id + n) for set_id in range(50) for n in range(12)]
    members_df = make_df(
        cluster_spark, pairs + [(99, n) for n in range(11)], "owner int, element int"
    )
    assert find_similar_sets(members_df, 0.5, 10).collect() == [(0, 99, 11, 11 / 12)]
    (bands_write,) = (write for write in writes if "band" in write.columns)
    assert not re.search(r"hashpartitioning\(set#\d+, size", bands_write.plan)
    assert bands_write.rows < 250
