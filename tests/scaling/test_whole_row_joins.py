import re

from playmart.operators.joins import unseen
from tests.support import make_df, collect_sorted_rows


def test_full_row_anti_join_sorts_by_row_hash_first(cluster_spark):
    schema = "id bigint, name string"
    df = make_df(
        cluster_spark, [(1, "a"), (1, "a"), (2, None), (None, "b"), (3, "c")], schema
    )
    new_df = unseen(
        df, make_df(cluster_spark, [(2, None), (None, "b"), (3, "d")], schema)
    )
    plan = new_df._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"Sort \[(\w+)#", plan)) == {"_key"}
    assert collect_sorted_rows(new_df) == [(1, "a"), (1, "a"), (3, "c")]
