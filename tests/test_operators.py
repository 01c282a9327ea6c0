"""Test skew-safe joins and window operators against their standard equivalents."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from playmart.functions.clock import WEEK_MS
from playmart.functions.values import is_in_values
from playmart.operators import spans
from playmart.operators.edit_distance import fuzzy_join
from playmart.operators.frames import distinct_preserving_values
from playmart.operators.joins import lookup, salted_lookup, unseen
from playmart.operators.ordered import (
    exact_median,
    with_next,
    with_previous,
    with_running_total,
)
from tests.support import make_df, sort_rows, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("side_by_side")


@pytest.fixture(scope="module")
def skewed(cluster_spark):
    """Return a skewed DataFrame and a lookup table with duplicate and missing keys.

    A third of the skewed rows are duplicates with key 1.
    """
    skewed_df = cluster_spark.range(0, 6000, 1, 48).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 50 > 1 THEN id END AS key",
        "id % 3 AS value",
    )
    keys = [None, 1, 1, *range(0, 9000, 2)]
    return skewed_df, make_df(
        cluster_spark, list(enumerate(keys)), "label int, key int"
    )


def assert_key_spread_across_tasks(joined_df, key):
    rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    rows_per_task = Counter(row.task for row in rows if row.key == key)
    assert (
        len(rows_per_task) >= 4
        and max(rows_per_task.values()) < rows_per_task.total() / 2
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("join", [lookup, salted_lookup])
def test_lookup_matches_standard_join(skewed, join, how):
    df, lookup_df = skewed
    assert collect_sorted_rows(
        join(df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


def test_salted_lookup_distributes_duplicate_rows_of_hot_key(skewed):
    assert_key_spread_across_tasks(salted_lookup(*skewed, ["key"], "left"), key=1)


def test_salted_lookup_distributes_rare_key_with_high_fanout(cluster_spark):
    df = cluster_spark.range(0, 6000, 1, 48).selectExpr(
        "if(id % 125 = 0, 1, id) AS key"
    )
    lookup_df = cluster_spark.range(3000).selectExpr("if(id % 3 = 0, 1, id) AS key")
    assert_key_spread_across_tasks(salted_lookup(df, lookup_df, ["key"]), key=1)


def test_lookup_against_aggregate_supports_aqe_skew_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    df = session.range(0, 90_000, 1, 16).selectExpr(
        "if(id % 2 = 0, 1, id) AS key", "hash(id)"
    )
    lookup_df = session.range(50_000).groupBy(F.expr("id div 2").alias("key")).count()
    assert_key_spread_across_tasks(lookup(df, lookup_df, ["key"], "left"), key=1)


def test_unseen_preserves_duplicates_and_is_null_safe(cluster_spark):
    schema = "a string, b string"
    df = make_df(
        cluster_spark, [("x", None), (None, "x"), (None, "x"), (None, None)], schema
    )
    history_df = make_df(cluster_spark, [("x", None), (None, None), ("y", "x")], schema)
    assert collect_sorted_rows(unseen(df, history_df)) == [(None, "x"), (None, "x")]


def test_distinct_preserves_negative_zero(spark):
    df = make_df(spark, [("a", -0.0), ("a", -0.0)], "name string, length double")
    assert [str(row.length) for row in distinct_preserving_values(df).collect()] == [
        "-0.0"
    ]


@pytest.mark.parametrize(
    "wanted", [[], [None], [-2, -1, 0, 5, None], list(range(0, 200, 2))]
)
def test_is_in_values_selects_exactly_the_given_values(spark, wanted):
    numbers_df = make_df(spark, [(n,) for n in [None, *range(-5, 200)]], "n int")
    assert collect_sorted_rows(
        numbers_df.filter(is_in_values("n", wanted))
    ) == sort_rows((n,) for n in wanted)


def test_sparse_values_are_covered_by_few_narrow_spans(spark):
    values = {-(2**63), 2**63 - 1, *range(2000 * WEEK_MS, 2600 * WEEK_MS, 3 * WEEK_MS)}
    value_spans = spans.compute_spans(
        make_df(spark, [(n,) for n in {None, *values}], "n bigint"), F.col("n")
    )
    weeks = range(0, 5000 * WEEK_MS, WEEK_MS)
    numbers_df = make_df(spark, [(n,) for n in {*values, *weeks}], "n bigint")
    matched = {
        row.n
        for row in numbers_df.filter(
            spans.is_within_spans(F.col("n"), value_spans)
        ).collect()
    }
    assert values <= matched and len(matched) < 600
    assert (
        len(value_spans) <= 6
        and spans.parse(spans.encode_spans(value_spans)) == value_spans
    )


def test_sliced_windows_match_standard_windows(spark):
    rng = random.Random(3)
    values = [
        (key, position, tiebreaker, rng.choice([None, None, 1, 2, 5]))
        for key in ("hot", "cold", None)
        for position in rng.sample(range(-500, 500), 400 if key == "hot" else 20)
        for tiebreaker in rng.sample([None, 1, 2], rng.randint(1, 3))
    ]
    df = make_df(spark, values, "key string, at int, tie int, value bigint")
    df = df.withColumn("slice", F.floor(F.col("at") / 4))
    window = Window.partitionBy("key").orderBy("at", "tie")
    frame_start = Window.unboundedPreceding
    frame_end = Window.unboundedFollowing
    for sliced_op, expected_col in (
        (
            with_previous,
            F.last("value", True).over(window.rowsBetween(frame_start, -1)),
        ),
        (with_next, F.first("value", True).over(window.rowsBetween(1, frame_end))),
        (with_running_total, F.sum("value").over(window.rowsBetween(frame_start, 0))),
    ):
        actual_df = sliced_op(
            df, "found", F.col("value"), ["key"], ["at", "tie"], "slice"
        )
        assert collect_sorted_rows(actual_df) == collect_sorted_rows(
            df.withColumn("found", expected_col)
        )


def test_median_is_exact(spark):
    rng = random.Random(4)
    values = [(key, rng.randrange(-20, 20)) for key in range(1, 30) for _ in range(key)]
    groups = defaultdict(list)
    for key, value in values:
        groups[key].append(value)
    df = make_df(spark, [*values, (0, None), (1, None)], "key int, value bigint")
    medians = dict(exact_median(df, ["key"], "value", slice_width=5).collect())
    assert medians == {key: statistics.median(group) for key, group in groups.items()}


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_fuzzy_join_finds_all_pairs_within_max_edits(spark, max_edits):
    rng = random.Random(max_edits)
    probes, entries = (
        {
            (n % 2, "".join(rng.choices("abéè😀", k=rng.randrange(9))))
            for n in range(250)
        }
        for _ in range(2)
    )
    expected = {
        (key, probe, entry, edits)
        for (key, probe), (other_key, entry) in product(probes, entries)
        if key == other_key and (edits := edit_distance(probe, entry)) <= max_edits
    }
    actual_df = fuzzy_join(
        make_df(spark, probes, "key int, probe string"),
        "probe",
        make_df(spark, entries, "key int, entry string"),
        "entry",
        ["key"],
        max_edits,
    )
    assert (
        set(collect_sorted_rows(actual_df, "key", "probe", "entry", "edits"))
        == expected
    )
