"""Near-duplicate detection using the Hamming distance between SimHash fingerprints."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, xxhash64

from cartstrata.llm.batches import (
    make_batched_udf,
    sizes_to_offsets,
    concat_ranges,
    split_words,
    sanitize_text,
)
from cartstrata.llm.covering import find_near_duplicate_edges
from cartstrata.operators.graph import connected_components
from cartstrata.operators.joins import join_on, get_unique_column_name
from cartstrata.sources.scratch import materialize

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**17
_BYTE_TO_BITS = np.arange(256)[:, None] >> np.arange(8) & 1


def with_fingerprints(
    docs: DataFrame, shingle_words: int = 4, text_column: str = "text"
) -> DataFrame:
    """Add ``fingerprint``, a long column holding the bitwise majority of the shingle hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. Every occurrence of a shingle counts,
    and ties leave the bit unset. A text with fewer than ``shingle_words`` words forms one shingle.
    Null texts and texts with no words have a fingerprint of zero.
    """
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    fingerprint_udf = make_batched_udf(docs.sparkSession, fingerprint_fn, "long")
    return docs.withColumn("fingerprint", fingerprint_udf(sanitize_text(text_column)))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the minimum id in its group).

    Groups are connected components of fingerprints within Hamming distance ``max_distance``.
    Fingerprints are deduplicated first, so exact duplicates add no search cost. Null texts and
    texts with no words share a group. Duplicate input rows are preserved, and ``component_id`` is
    null only if every id in the group is null.
    """
    fingerprints = with_fingerprints(
        docs.select(id_column, text_column), shingle_words, text_column
    )
    grouped = _with_groups(
        fingerprints.select(col(id_column).alias("id"), "fingerprint"), max_distance
    )
    component_ids = grouped.groupBy("group").agg(F.min("id").alias("component_id"))
    joined = join_on(grouped, component_ids, ["group"])
    return joined.select(col("id").alias(id_column), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicate_groups`` group, preserving the input columns.

    The row with the minimum id is kept, with nulls ordered last. Ties are broken by a hash of the
    text. Among rows with the same id and text, an arbitrary one is kept.
    """
    checksum_column = get_unique_column_name(docs, "checksum")
    join_keys = [id_column, checksum_column]
    docs = docs.withColumn(checksum_column, xxhash64(text_column))
    fingerprints = with_fingerprints(
        docs.select(*join_keys, text_column), shingle_words, text_column
    )
    sort_key = struct(col(id_column).isNull(), *join_keys).alias("row")
    grouped = _with_groups(fingerprints.select(sort_key, "fingerprint"), max_distance)
    canonical_keys = (
        grouped.groupBy("group")
        .agg(F.min("row").alias("row"))
        .select("row.*")
        .select(join_keys)
    )
    deduplicated = join_on(
        docs, materialize(canonical_keys), join_keys, "semi", match_nulls=True
    )
    # dropDuplicates shuffles the texts again, so run it only if duplicate rows exist.
    if not grouped.groupBy("row").count().filter("count > 1").isEmpty():
        deduplicated = deduplicated.dropDuplicates(join_keys)
    return deduplicated.drop(checksum_column)


def _with_groups(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add ``group``, the minimum fingerprint in each row's connected component."""
    fingerprints = materialize(fingerprints)
    edges = find_near_duplicate_edges(
        materialize(fingerprints.select("fingerprint").distinct()), max_distance
    )
    components = connected_components(edges).toDF("fingerprint", "group")
    grouped = join_on(fingerprints, components, ["fingerprint"], "left")
    return materialize(grouped.withColumn("group", coalesce("group", "fingerprint")))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, doc_indices = split_words(pc.ascii_lower(texts))
    word_counts = np.bincount(doc_indices, minlength=len(texts))
    shingle_sizes = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - shingle_sizes + 1, 0)
    shingle_starts = concat_ranges(sizes_to_offsets(word_counts)[:-1], shingle_counts)

    bit_counts = np.zeros((len(texts), 8, 8), np.int64)
    for offset in range(0, len(shingle_starts), _SHINGLE_BATCH_SIZE):
        starts = shingle_starts[offset : offset + _SHINGLE_BATCH_SIZE]
        hash_bytes = (
            _hashes(words, starts, shingle_sizes[doc_indices[starts]])
            .view(np.uint8)
            .reshape(-1, 8)
        )
        bin_offsets = doc_indices[starts] * 256
        for byte_index in range(8):
            byte_counts = np.bincount(
                bin_offsets + hash_bytes[:, byte_index], minlength=len(texts) * 256
            )
            bit_counts[:, byte_index] += byte_counts.reshape(-1, 256) @ _BYTE_TO_BITS
    majority_bits = 2 * bit_counts > shingle_counts[:, None, None]
    return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))


def _hashes(words: pa.Array, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    shingles = pa.LargeListArray.from_arrays(
        sizes_to_offsets(sizes), words.take(concat_ranges(starts, sizes))
    )
    shingle_bytes = pc.binary_join(shingles, pa.scalar(" ", words.type)).cast(
        pa.large_binary()
    )
    hashes = map(
        xxhash.xxh64_intdigest,
        shingle_bytes.to_numpy(zero_copy_only=False),
        repeat(_SEED),
    )
    return np.fromiter(hashes, "<u8", len(starts))
