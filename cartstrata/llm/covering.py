"""Connect all 64-bit fingerprints within a Hamming radius using covering LSH (Pagh, 2016).

Each bit position gets a non-zero label of ``radius + 1`` binary digits, and mask ``v`` contains the
positions where ``label & v`` has odd parity. The labels of ``radius`` positions cannot span the
label space, so some mask excludes them all: two fingerprints that differ only in those positions
are equal under that mask.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, explode, lit, size, udf

from cartstrata.llm.batches import slice_by_size, concat_ranges
from cartstrata.llm.workers import prepare_workers
from cartstrata.operators.joins import join_on, union_all
from cartstrata.operators.skew import get_shuffle_partitions
from cartstrata.sources.scratch import materialize

MAX_RADIUS = 8

_ALL_BITS = -1
_BUCKET_KEY = ["mask", "key"]
_COMPARISON_BATCH_SIZE = 2**14


def build_covering_masks(available_bits: int, radius: int) -> list[int]:
    """Return signed submasks of ``available_bits`` such that one excludes any given ``radius`` bits."""
    num_tables = 2 ** (radius + 1) - 1
    # Single-bit labels come first, so no mask is empty if more than ``radius`` bits are available.
    labels = sorted(range(1, num_tables + 1), key=int.bit_count)
    bits = [1 << bit for bit in range(64) if available_bits >> bit & 1]
    masks = [
        sum(
            bit
            for index, bit in enumerate(bits)
            if (labels[index % num_tables] & v).bit_count() % 2
        )
        for v in labels
    ]
    return np.unique(np.array(masks, np.uint64)).view(np.int64).tolist()


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, max_bucket_size: int = 4096
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as all pairs within ``radius``.

    ``fingerprints`` must hold distinct ``fingerprint`` values. Each bucket emits a spanning forest
    rather than all its pairs. Buckets larger than ``max_bucket_size`` are split with new covering
    masks over their unused bits, so no task collects a larger bucket and no connection is lost.
    """
    if not 0 <= radius <= MAX_RADIUS or max_bucket_size < 2**radius:
        raise ValueError(
            f"radius must be 0 to {MAX_RADIUS}, and max_bucket 2 ** radius at least"
        )
    prepare_workers(fingerprints.sparkSession)

    @udf("array<long>", useArrow=True)
    def refine_mask(mask: int) -> list[int]:
        return [mask | extra_bits for extra_bits in build_covering_masks(~mask, radius)]

    # Fingerprint files are tiny relative to their compute cost, so file size must not set parallelism.
    repartitioned = fingerprints.repartition(
        get_shuffle_partitions(fingerprints), "fingerprint"
    )
    bucketed = _with_bucket_key(
        repartitioned.withColumn("masks", lit(build_covering_masks(_ALL_BITS, radius)))
    )
    completed_levels = []
    while not (
        oversized := _find_oversized_buckets(bucketed, max_bucket_size)
    ).isEmpty():
        completed_levels.append(join_on(bucketed, oversized, _BUCKET_KEY, "anti"))
        members = join_on(
            bucketed, oversized.withColumn("masks", refine_mask("mask")), _BUCKET_KEY
        )
        bucketed = materialize(_with_bucket_key(members).distinct())
    buckets = union_all(
        level.groupBy(_BUCKET_KEY).agg(collect_list("fingerprint").alias("members"))
        for level in (*completed_levels, bucketed)
    )
    candidate_buckets = buckets.filter(size("members") > 1).select("members")
    return candidate_buckets.mapInArrow(
        partial(_iter_spanning_edges, radius=radius), "a long, b long"
    ).distinct()


def _with_bucket_key(df: DataFrame) -> DataFrame:
    df = df.select("fingerprint", explode("masks").alias("mask"))
    return df.withColumn("key", col("fingerprint").bitwiseAND(col("mask")))


def _find_oversized_buckets(df: DataFrame, max_bucket_size: int) -> DataFrame:
    sizes = df.groupBy(_BUCKET_KEY).count()
    return materialize(sizes.filter(col("count") > max_bucket_size).select(_BUCKET_KEY))


def _iter_spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        for bucket_slice in slice_by_size(sizes, _COMPARISON_BATCH_SIZE):
            members = batch["members"][bucket_slice].flatten().to_numpy()
            nodes, roots = _find_bucket_components(members, sizes[bucket_slice], radius)
            yield pa.record_batch(
                {"a": nodes[nodes != roots], "b": roots[nodes != roots]}
            )


def _find_bucket_components(
    members: np.ndarray, sizes: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct members of consecutive buckets and the minimum of each one's component."""
    nodes, node_indices = np.unique(members, return_inverse=True)
    bits = members.view(np.uint64)
    roots = np.arange(len(nodes))
    remaining_in_bucket = -concat_ranges(1 - sizes, sizes)
    positions = np.arange(len(members))
    for offset in range(1, sizes.max()):
        positions = positions[remaining_in_bucket[positions] >= offset]
        matches = positions[
            np.bitwise_count(bits[positions] ^ bits[positions + offset]) <= radius
        ]
        left = node_indices[matches]
        right = node_indices[matches + offset]
        while ((left_roots := roots[left]) != (right_roots := roots[right])).any():
            np.minimum.at(
                roots,
                np.maximum(left_roots, right_roots),
                np.minimum(left_roots, right_roots),
            )
            while ((grandparents := roots[roots]) != roots).any():
                roots = grandparents
    return nodes, nodes[roots]
