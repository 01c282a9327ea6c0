import re

import numpy as np

from playmart.operators.top_products import top_k_dot_products
from tests.support import make_df, collect_sorted_rows


def test_prunes_scores_before_shuffle_and_writes_only_top_vectors(
    cluster_spark, writes
):
    song_vectors = np.random.default_rng(5).random((1000, 3)).astype(np.float32)
    ranked_ids = np.argsort(-song_vectors.astype(float).sum(axis=1)).tolist()
    result_df = top_k_dot_products(
        cluster_spark.createDataFrame([(0, [1.0] * 3)], "row int, vector array<float>"),
        cluster_spark.createDataFrame(
            enumerate(song_vectors.tolist()), "column int, vector array<float>"
        ),
        make_df(cluster_spark, [(0, ranked_ids[0])], "row int, column int"),
        dimensions=3,
        places=2,
    )
    assert collect_sorted_rows(result_df, "place", "column") == [
        (1, ranked_ids[1]),
        (2, ranked_ids[2]),
    ]
    assert all(
        write.rows < len(song_vectors) for write in writes if "vector" in write.columns
    )
    assert not any(
        re.search(r"hashpartitioning\(row#\d+, column", w.plan) for w in writes
    )
