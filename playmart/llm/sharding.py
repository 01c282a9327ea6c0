"""Size-balanced sharding with longest-processing-time scheduling (Graham, 1969).

Groups of co-located rows are assigned, largest first, to the least-loaded shard. The algorithm is
sequential, but the loads at any point depend only on how many groups of each size came before. The
sorted groups are therefore range-partitioned (the ``lane`` column), each partition's initial loads
are computed from a size histogram, and all partitions run their heaps in parallel. The result
matches a single heap over all groups: no two shards differ in size by more than the largest group.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.corpus import document_key, text_or_empty
from playmart.llm.positions import with_offsets
from playmart.operators.joins import lookup, salted_lookup
from playmart.sources.storage import ScratchSpace, materialize


def assign_shards(
    docs: DataFrame, shards: int, together: Column | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` in that shard.

    Rows with the same ``together`` key (the text by default) go to the same shard; null is treated
    as a regular key. A row's size is its UTF-8 byte length plus one for a separator, so null or
    empty text has size 1 and checksum 0. Duplicate rows and rows with a null id each get their own
    slot. Slots are contiguous and ordered by document hash, so each shard is in pseudorandom order.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        df = scratch.keep(
            _with_group_and_size(
                docs, together, F.crc32(text_or_empty()).alias("text_crc32")
            )
        )
        assigned = materialize(
            salted_lookup(df, _assign_groups_to_shards(df, shards, scratch), ["group"])
        )
    with_slots = with_offsets(assigned, "shard", F.lit(1), "slot")
    return with_slots.select("doc.doc_id", "size", "text_crc32", "shard", "slot")


def write_shards(
    docs: DataFrame, path: str, shards: int, together: Column | None = None
) -> None:
    """Write ``doc_id`` and ``text`` to new ``shard=N`` partition directories, in slot order."""
    df = _with_group_and_size(docs, together, F.col("text"))
    with ScratchSpace(docs.sparkSession) as scratch:
        (
            lookup(df, _assign_groups_to_shards(df, shards, scratch), ["group"])
            .repartitionByRange("shard", "rank")
            .sortWithinPartitions("shard", "rank", "doc")
            .select("doc.doc_id", "text", "shard")
            .write.partitionBy("shard")
            .parquet(path)
        )


def compute_shard_loads(loads: np.ndarray, size: int, count: int) -> np.ndarray:
    """Return the loads after adding ``count`` equal-size groups, each to the least-loaded shard."""
    load_units = loads // size
    target_units = np.min(
        (count + np.cumsum(np.sort(load_units))) // np.arange(1, len(loads) + 1)
    )
    n_assigned = np.maximum(target_units - load_units, 0)
    loads = loads + n_assigned * size
    loads[np.argsort(loads, kind="stable")[: count - n_assigned.sum()]] += size
    return loads


def _with_group_and_size(
    docs: DataFrame, together: Column | None, extra_col: Column
) -> DataFrame:
    return docs.select(
        document_key(),
        F.xxhash64(text_or_empty() if together is None else together).alias("group"),
        (F.octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
        extra_col,
    ).withColumn("rank", F.xxhash64("doc"))


def _assign_groups_to_shards(
    df: DataFrame, shards: int, scratch: ScratchSpace
) -> DataFrame:
    """Assign each ``group`` a ``shard``, breaking ties by lowest group hash and lowest shard id."""
    if shards < 1:
        raise ValueError("there must be at least one shard")
    sort_keys = [F.desc("size"), "group"]
    groups = (
        df.groupBy("group")
        .agg(F.sum("size").alias("size"))
        .repartitionByRange(*sort_keys)
    )
    groups = scratch.keep(
        groups.select(F.spark_partition_id().alias("lane"), "size", "group")
    )
    initial_loads = _initial_shard_loads(groups, shards)

    def assign_batches(batches):
        current_partition_id, heap = None, []
        for batch in batches:
            shard_ids = []
            for partition_id, size in zip(
                batch["lane"].to_pylist(), batch["size"].to_pylist()
            ):
                if partition_id != current_partition_id:
                    current_partition_id = partition_id
                    heap = sorted(
                        zip(initial_loads[partition_id].tolist(), range(shards))
                    )
                load, shard = heap[0]
                heapq.heapreplace(heap, (load + size, shard))
                shard_ids.append(shard)
            yield pa.record_batch(
                {"group": batch["group"], "shard": pa.array(shard_ids, pa.int32())}
            )

    partitioned = groups.repartitionById(max(initial_loads, default=0) + 1, "lane")
    sorted_groups = partitioned.sortWithinPartitions("lane", *sort_keys)
    return scratch.keep(
        sorted_groups.mapInArrow(assign_batches, "group bigint, shard int")
    )


def _initial_shard_loads(groups: DataFrame, shards: int) -> dict[int, np.ndarray]:
    """Compute the shard loads at the start of each range partition.

    The collected histogram stays small: N bytes have at most sqrt(2N) distinct group sizes.
    """
    histogram = groups.groupBy("lane", "size").count().toArrow()
    histogram = histogram.sort_by([("lane", "ascending"), ("size", "descending")])
    loads = np.zeros(shards, np.int64)
    initial_loads = {}
    for partition_id, size, count in zip(
        *(column.to_numpy() for column in histogram.columns)
    ):
        initial_loads.setdefault(int(partition_id), loads)
        loads = compute_shard_loads(loads, size, count)
    return initial_loads
