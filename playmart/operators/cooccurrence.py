"""Exact item co-occurrence counts that avoid enumerating the pairs in large groups.

The input is a materialized table of distinct (``group``, ``item``) memberships. Pairs come from a
prefix-filtered join (Chaudhuri, Ganti and Kaushik, ICDE 2006): a pair that shares n groups is still
found if n - 1 of them are skipped, so items probe for partners only in their smaller groups. The
skipped groups are counted separately:

* Each item skips its largest group. In a pair, the item whose largest group is bigger is the probe
  side, so that group contains the partner only if it is also the partner's largest.
* All items skip a few very large groups, and track their membership in these with a bitmask.

The remaining skewed groups are salted across tasks in proportion to their pair counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.frames import get_parallelism, union_all
from playmart.operators.joins import lookup, salted_lookup
from playmart.operators.ordered import top_n_per_group
from playmart.sources.storage import materialize

# Groups with more items than this are eligible for the large-group bitmask.
LARGE_GROUP_SIZE = 1000

_MAX_LARGE_GROUPS = 62
_MAX_RANKED_LARGE_GROUPS = 8
_PAIRS_PER_SALT_BUCKET = 250_000


def find_frequent_pairs(
    memberships: DataFrame, min_shared: int, giant_size: int = LARGE_GROUP_SIZE
) -> DataFrame:
    """Return one row per pair of items that share at least ``min_shared`` (2 or more) groups.

    The output has ``item``, ``partner``, ``shared``, and each side's group count: ``item_groups``
    and ``partner_groups``.
    """
    max_large_groups = min(min_shared - 1, _MAX_LARGE_GROUPS)
    return _find_pairs_via_small_groups(
        memberships,
        *_compute_item_and_group_stats(
            memberships, min_shared, max_large_groups, giant_size
        ),
        min_shared,
    )


def find_top_similar_items(
    memberships: DataFrame,
    places: int,
    min_shared: int,
    giant_size: int = LARGE_GROUP_SIZE,
) -> DataFrame:
    """Return each item's top ``places`` partners by Jaccard ``similarity``.

    Partners must share at least ``min_shared`` groups, so two large groups can make every pair of
    their common items qualify. Among items in the same large groups, however, the one with the
    fewest groups always scores highest on those groups alone. Keeping only the top few candidates
    per bitmask therefore still gives an exact result.
    """
    item_stats, large_groups, group_sizes = _compute_item_and_group_stats(
        memberships, min_shared, _MAX_RANKED_LARGE_GROUPS, giant_size
    )
    pairs = _find_pairs_via_small_groups(
        memberships, item_stats, large_groups, group_sizes, min_shared
    ).selectExpr(
        "stack(2, item, partner, partner, item) AS (item, partner)",
        "item_groups + partner_groups AS both_groups",
        "shared",
    )
    if large_groups.count() >= min_shared:
        pairs = (
            pairs.union(
                _find_candidates_via_large_groups(item_stats, places, min_shared)
            )
            .groupBy("item", "partner", "both_groups")
            .agg(F.max("shared").alias("shared"))
        )
    scored = pairs.selectExpr(
        "item", "partner", "shared", "shared / (both_groups - shared) AS similarity"
    )
    return top_n_per_group(scored, ["item"], [F.desc("similarity"), "partner"], places)


def find_frequent_itemsets(
    memberships: DataFrame, min_shared: int, max_size: int
) -> DataFrame:
    """Return itemsets of 2 to ``max_size`` items that occur in at least ``min_shared`` groups.

    Each row has the ``items`` in ascending order and their support count, ``shared``.

    Itemsets grow one item at a time, and only by items that already formed a frequent itemset with
    the same prefix. Unlike FP-growth, this stops at ``max_size``, so a frequent basket of n items
    does not generate all 2^n subsets. Baskets hold only frequent items, of which there are at most
    memberships / ``min_shared``. They are sorted by ascending frequency to limit branching.
    """
    pairs = materialize(
        find_frequent_pairs(memberships, min_shared).selectExpr(
            """array_sort(array(struct(item_groups AS frequency, item),
                                struct(partner_groups AS frequency, partner AS item))) AS pair""",
            "shared",
        )
    )
    itemsets = pairs.selectExpr("pair.item AS items", "shared")
    levels = [itemsets]
    baskets = materialize(
        salted_lookup(memberships, pairs.select(F.inline("pair")).distinct(), ["item"])
        .groupBy("group")
        .agg(
            F.sort_array(F.collect_list(F.struct("frequency", "item")))["item"].alias(
                "rest"
            )
        )
        .filter("size(rest) > 2")
        .groupBy("rest")
        .agg(F.count("*").alias("groups"))
    )
    candidates = _extend_prefixes(baskets.withColumn("prefix", F.slice("rest", 1, 0)))
    for size in range(3, max_size + 1):
        extensions = itemsets.groupBy(
            F.slice("items", 1, size - 2).alias("prefix")
        ).agg(F.collect_list(F.element_at("items", -1)).alias("endings"))
        extendable = lookup(candidates, extensions, ["prefix"])
        candidates = _extend_prefixes(
            extendable.withColumn("rest", F.array_intersect("rest", "endings"))
        )
        itemsets = materialize(
            candidates.select("prefix", "groups", F.explode("rest").alias("item"))
            .groupBy(F.array_append("prefix", F.col("item")).alias("items"))
            .agg(F.sum("groups").alias("shared"))
            .filter(F.col("shared") >= min_shared)
        )
        levels.append(itemsets)
    return union_all(levels).withColumn("items", F.sort_array("items"))


def salted_group_join(
    probe_df: DataFrame, build_df: DataFrame, group_sizes: DataFrame
) -> DataFrame:
    """Join on ``group``, salting the probe side of skewed groups by ``item`` to balance the work.

    The partition count is set explicitly because adaptive execution sees only the small input size.
    """
    skewed_groups = group_sizes.selectExpr(
        "group", f"ceil(size * size / {_PAIRS_PER_SALT_BUCKET}) AS pieces"
    )
    skewed_groups = materialize(skewed_groups.filter("pieces > 1"))

    def salt_and_repartition(df: DataFrame, salt_sql: str) -> DataFrame:
        return (
            lookup(df, skewed_groups, ["group"], "left")
            .fillna({"pieces": 1})
            .select(*df.columns, F.expr(salt_sql).alias("piece"))
            .repartition(get_parallelism(df.sparkSession), "group", "piece")
        )

    replicated_df = salt_and_repartition(
        build_df, "explode(sequence(0, pieces - 1))"
    ).hint("shuffle_hash")
    return salt_and_repartition(probe_df, "pmod(xxhash64(item), pieces)").join(
        replicated_df, ["group", "piece"]
    )


def _compute_item_and_group_stats(
    memberships: DataFrame, min_shared: int, max_large_groups: int, giant_size: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return stats for frequent items, up to ``max_large_groups`` large groups, and group sizes.

    Each item has a count of ``groups``, its ``largest`` group, and a large-group bitmask, ``bits``.
    """
    if min_shared < 2:
        raise ValueError(
            "pairs that share one group are all the pairs within every group"
        )
    group_sizes = materialize(
        memberships.groupBy("group").agg(F.count("*").alias("size"))
    )
    large_groups = (
        group_sizes.filter(F.col("size") > giant_size)
        .orderBy(F.desc("size"), F.desc("group"))
        .limit(max_large_groups)
        .agg(F.sort_array(F.collect_list("group")).alias("groups"))
        .select(F.posexplode("groups").alias("bit", "group"))
    )
    item_stats = materialize(
        salted_lookup(memberships, group_sizes, ["group"])
        .join(F.broadcast(large_groups), "group", "left")
        .groupBy("item")
        .agg(
            F.count("*").alias("groups"),
            F.max(F.struct("size", "group")).alias("largest"),
            F.expr("coalesce(bit_or(shiftleft(1L, bit)), 0) AS bits"),
        )
        .filter(F.col("groups") >= min_shared)
    )
    return item_stats, large_groups, group_sizes


def _find_pairs_via_small_groups(
    memberships: DataFrame,
    item_stats: DataFrame,
    large_groups: DataFrame,
    group_sizes: DataFrame,
    min_shared: int,
) -> DataFrame:
    """Return the frequent pairs that share at least one group outside ``large_groups``."""
    small_group_memberships = memberships.join(
        F.broadcast(large_groups), "group", "anti"
    )
    with_stats = salted_lookup(
        small_group_memberships, item_stats, ["item"], like=memberships
    )
    probe_df = with_stats.filter("group <> largest.group").withColumnRenamed(
        "groups", "item_groups"
    )
    build_df = with_stats.selectExpr(
        "group",
        "item AS partner",
        *(f"{c} AS partner_{c}" for c in ("groups", "largest", "bits")),
    )
    skipped_count_sql = (
        "if(bits = 0, int(largest = partner_largest), bit_count(bits & partner_bits))"
    )
    return (
        salted_group_join(probe_df, build_df, group_sizes)
        .filter(
            "largest > partner_largest OR (largest = partner_largest AND item < partner)"
        )
        .groupBy("item", "partner", "item_groups", "partner_groups")
        .agg(F.expr(f"count(*) + max({skipped_count_sql}) AS shared"))
        .filter(F.col("shared") >= min_shared)
    )


def _find_candidates_via_large_groups(
    item_stats: DataFrame, places: int, min_shared: int
) -> DataFrame:
    """Return each item's candidate top partners based only on shared large groups."""
    item_stats = item_stats.filter(F.bit_count("bits") >= min_shared).select(
        "item", "groups", "bits"
    )
    # Keep one extra candidate, because an item can appear in its own candidate list.
    top_items = top_n_per_group(item_stats, ["bits"], ["groups", "item"], places + 1)
    candidates = (
        top_items.toDF("partner", "partner_groups", "partner_bits", "rank")
        .withColumn(
            "bits", F.expr(f"explode(sequence(0L, {2**_MAX_RANKED_LARGE_GROUPS - 1}))")
        )
        .withColumn("shared", F.expr("bit_count(bits & partner_bits)"))
        .filter(F.col("shared") >= min_shared)
    )
    candidates = top_n_per_group(
        candidates, ["bits", "shared"], ["partner_groups", "partner"], places + 1
    )
    return (
        lookup(item_stats, candidates, ["bits"])
        .filter("item <> partner")
        .selectExpr(
            "item", "partner", "groups + partner_groups AS both_groups", "shared"
        )
    )


def _extend_prefixes(baskets: DataFrame) -> DataFrame:
    """Extend ``prefix`` with each item of ``rest`` in turn, keeping later items as ``rest``."""
    return (
        baskets.selectExpr(
            "prefix", "rest", "groups", "posexplode(rest) AS (position, item)"
        )
        .filter("position + 1 < size(rest)")
        .selectExpr(
            "array_append(prefix, item) AS prefix",
            "slice(rest, position + 2, size(rest)) AS rest",
            "groups",
        )
    )
