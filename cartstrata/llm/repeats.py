"""Exact deduplication of long substrings across a corpus.

The corpus is too large to index on one machine, so ``passages.py`` splits texts such that all
occurrences of a substring share an anchor. Spark finds duplicate anchors, aggregates identical
passages into counts, and groups the passages by anchor. Each small batch of groups is loaded into
a run-length index, whose matching statistics identify the duplicates. Word-level deduplication
follows the same steps with words instead of bytes (``units.py``).
"""

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    get,
    inline,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    zip_with,
)

from cartstrata.llm.batches import (
    BATCH_BYTES,
    slice_by_size,
    make_batched_udf,
    flatten_bytes,
    sizes_to_offsets,
    to_struct_array,
    sanitize_text,
)
from cartstrata.llm.passages import split_into_passages
from cartstrata.llm.units import ByteUnits, Unit, WordUnits
from cartstrata.llm.workers import prepare_workers
from cartstrata.operators.joins import join_on, get_unique_column_name
from cartstrata.sources.scratch import materialize, materialize_and_release

# Small indexes fit in the CPU cache. Building one needs about 100 times its size in memory.
_INDEX_BYTES = 2**18
_DIGEST_BYTES = 16


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    text: str = "text",
    max_group_bytes: int = 2**20,
    min_words: int | None = None,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once in the corpus.

    All occurrences are removed, including the first, whether in one text or several. Occurrences
    may overlap but never cross text boundaries. Adds three columns to ``docs``: ``removed_spans``,
    the maximal removed ranges as ``start`` and ``end`` byte offsets; ``kept_bytes``, the remaining
    bytes; and ``kept_text``, those bytes decoded without any partial characters at span boundaries.

    If ``min_words`` is set, duplicate sequences of that many whole words are also removed,
    regardless of byte length or the ASCII whitespace between them. These spans run from the start
    of the first word to the end of the last. Both rules are evaluated on the original input.

    Null text is treated as empty. No id column is required, and duplicate rows count as repeated
    occurrences. Texts may be of any length. If an anchor's distinct passages exceed
    ``max_group_bytes``, they are split again with longer n-grams, which affects the execution plan
    but not the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    if min_words is not None and min_words < 2:
        raise ValueError("min_words must be at least 2")
    spark = docs.sparkSession
    prepare_workers(spark)
    text_bytes = sanitize_text(text).cast("binary")
    texts = docs.select(
        _compute_digest(text_bytes).alias("key"),
        text_bytes.alias("data"),
        lit(1).alias("copies"),
    )
    duplicate_spans = _materialize_spans(texts, ByteUnits, min_bytes, max_group_bytes)
    if min_words is not None:
        duplicate_spans = materialize(
            _union_spans(
                duplicate_spans,
                _materialize_spans(texts, WordUnits, min_words, max_group_bytes),
            )
        )

    join_key = get_unique_column_name(docs, "key")
    spans_column = get_unique_column_name(docs, "spans")
    joined = join_on(
        docs.withColumn(join_key, _compute_digest(text_bytes)),
        duplicate_spans.toDF(join_key, spans_column),
        [join_key],
        "left",
    )
    has_no_spans = col(spans_column).isNull()
    remove_spans_udf = make_batched_udf(
        spark, _remove_spans, "bytes binary, text string"
    )
    deduplicated = remove_spans_udf(
        when(has_no_spans, b"").otherwise(text_bytes), spans_column
    )
    return joined.withColumns(
        {
            "removed_spans": coalesce(spans_column, array()),
            "kept_bytes": when(has_no_spans, text_bytes).otherwise(
                deduplicated["bytes"]
            ),
            "kept_text": when(has_no_spans, sanitize_text(text)).otherwise(
                deduplicated["text"]
            ),
        }
    ).drop(join_key, spans_column)


def _materialize_spans(
    texts: DataFrame, unit: Unit, window: int, max_group_bytes: int
) -> DataFrame:
    gram_sizes = sorted({max(1, window // 5), max(1, window * 7 // 8), window})
    return materialize_and_release(
        _find_duplicate_spans(texts, unit, window, gram_sizes, max_group_bytes)
    )


def _union_spans(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge the ``spans`` of both DataFrames into maximal spans per ``key``.

    Sorting starts and ends independently covers the same bytes and eliminates nested spans.
    """
    all_spans = left.union(right).select("key", inline("spans"))
    endpoints = [
        sort_array(collect_list(column)).alias(column) for column in ("start", "end")
    ]
    sorted_spans = all_spans.groupBy("key").agg(arrays_zip(*endpoints).alias("spans"))
    return sorted_spans.withColumn("spans", _merged(col("spans")))


def _find_duplicate_spans(
    texts: DataFrame,
    unit: Unit,
    window: int,
    gram_sizes: Sequence[int],
    max_group_bytes: int,
) -> DataFrame:
    """Return the sorted, maximal ``spans`` of duplicate windows for each ``key`` that has any.

    ``texts`` has the columns ``data``, ``key`` (its digest) and ``copies`` (its occurrence count).
    ``window`` and ``gram_sizes`` are measured in ``unit``; spans are always byte offsets.
    """
    candidates = _find_candidate_passages(texts, unit, window, gram_sizes[0])
    passages = materialize_and_release(_load_distinct_passages(texts, candidates))
    group_sizes = (
        passages.select("anchor", "key", "length")
        .distinct()
        .groupBy("anchor")
        .sum("length")
    )
    # Once the n-gram covers the full window, an anchor identifies one window and needs no splitting.
    is_oversized = (col("sum(length)") > max_group_bytes) & lit(len(gram_sizes) > 1)
    skewed_anchors = materialize(group_sizes.filter(is_oversized).select("anchor"))
    if skewed_anchors.isEmpty():
        matches = _index_and_match(passages, unit, window)
    else:
        skewed_passages = (
            join_on(passages, skewed_anchors, ["anchor"], "semi")
            .select(texts.columns)
            .distinct()
        )
        skewed_spans = materialize(
            _find_duplicate_spans(
                skewed_passages, unit, window, gram_sizes[1:], max_group_bytes
            )
        )
        matches = _index_and_match(
            join_on(passages, skewed_anchors, ["anchor"], "anti"), unit, window
        )
        matches = matches.union(skewed_spans.select("key", inline("spans")))
    matches = matches.toDF("passage", "from", "to")
    start, end = (col("start") + col(offset) for offset in ("from", "to"))
    spans = sort_array(collect_set(struct(start.alias("start"), end.alias("end"))))
    spans_by_key = (
        join_on(candidates, matches, ["passage"])
        .groupBy("key")
        .agg(spans.alias("spans"))
    )
    return spans_by_key.withColumn("spans", _merged(col("spans")))


def _merged(spans: Column) -> Column:
    """Merge overlapping or adjacent sorted spans. None are nested, so only neighbours are compared."""
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | (span.start > get(spans, i - 1).end)
    )
    last_spans = F.filter(
        spans,
        lambda span, i: (i == size(spans) - 1) | (get(spans, i + 1).start > span.end),
    )
    return zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last.end)
    )


def _find_candidate_passages(
    texts: DataFrame, unit: Unit, window: int, gram: int
) -> DataFrame:
    """Materialize the locations of passages whose anchor occurs more than once.

    Other passages cannot contain duplicates. The full passage list is only needed here and can be
    recomputed after executor loss, so it is persisted to executor disk. This keeps Parquet writers,
    which buffer rows and spawn child processes on local file systems, out of the hashing tasks.
    """
    locations = texts.mapInArrow(
        partial(_locate_passages, unit=unit, window=window, gram=gram),
        "key binary, copies long, passage binary, start int, length int, anchor long, recurs int",
    )
    anchor_counts = locations.groupBy("anchor").agg(
        F.sum(col("copies") + col("recurs")).alias("count")
    )
    candidates = join_on(
        locations,
        anchor_counts.filter("count > 1").select("anchor"),
        ["anchor"],
        "semi",
    )
    try:
        # Populate the cache first so the two sides of the join do not both split the same texts.
        locations.persist(StorageLevel.DISK_ONLY).count()
        return materialize_and_release(candidates)
    finally:
        locations.unpersist(blocking=True)


def _load_distinct_passages(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Load each candidate passage's bytes from one occurrence, along with its total copy count.

    Duplicate texts produce identical rows, which are deduplicated downstream.
    """
    distinct_passages = candidates.groupBy("passage", "anchor", "length").agg(
        F.min(struct("key", "start")).alias("place"), F.sum("copies").alias("copies")
    )
    metadata = struct("place.start", "length", "passage", "anchor", "copies")
    passages_by_key = distinct_passages.groupBy("place.key").agg(
        collect_list(metadata).alias("cut")
    )
    return (
        join_on(texts.select("key", "data"), passages_by_key, ["key"])
        .select("data", "cut")
        .mapInArrow(
            _read_passages,
            "key binary, data binary, length int, anchor long, copies long",
        )
    )


def _index_and_match(passages: DataFrame, unit: Unit, window: int) -> DataFrame:
    groups = passages.groupBy("anchor").agg(
        collect_set(struct("key", "data", "copies"))
    )
    return groups.drop("anchor").mapInArrow(
        partial(_find_long_matches, unit=unit, window=window),
        "key binary, start int, end int",
    )


def _locate_passages(
    batches: Iterator[pa.RecordBatch], unit: Unit, window: int, gram: int
) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        data, offsets = flatten_bytes(batch["data"])
        units = unit(data, offsets)
        rows = np.flatnonzero(np.diff(units.offsets) >= window)
        if not len(rows):
            continue
        symbols, bounds = units.symbols(), units.offsets
        splits = [
            split_into_passages(symbols[bounds[row] : bounds[row + 1]], window, gram)
            for row in rows
        ]
        rows = np.repeat(rows, [len(split.start) for split in splits])
        start, length, anchor, recurs = map(np.concatenate, zip(*splits))
        start, end = units.byte_spans(
            bounds[rows] + start, bounds[rows] + start + length
        )
        passages = _iter_byte_slices(data, start, end - start)
        yield pa.record_batch(
            {
                "key": batch["key"].take(rows),
                "copies": batch["copies"].take(rows).cast(pa.int64()),
                "passage": [
                    hashlib.sha256(passage).digest()[:_DIGEST_BYTES]
                    for passage in passages
                ],
                "start": (start - offsets[rows]).astype(np.int32),
                "length": (end - start).astype(np.int32),
                "anchor": anchor,
                "recurs": recurs.astype(np.int32),
            }
        )


def _read_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        data, offsets = flatten_bytes(batch["data"])
        start, length, key, anchor, copies = batch["cut"].flatten().flatten()
        start = (
            offsets[pc.list_parent_indices(batch["cut"]).to_numpy()] + start.to_numpy()
        )
        passages = pa.array(
            map(bytes, _iter_byte_slices(data, start, length.to_numpy())), pa.binary()
        )
        yield pa.record_batch(
            {
                "key": key,
                "data": passages,
                "length": length,
                "anchor": anchor,
                "copies": copies,
            }
        )


def _find_long_matches(
    batches: Iterator[pa.RecordBatch], unit: Unit, window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = batch.column(0)
        _, offsets = flatten_bytes(groups.flatten().field("data"))
        group_sizes = np.diff(
            offsets[sizes_to_offsets(groups.value_lengths().to_numpy())]
        )
        for shard in slice_by_size(group_sizes, _INDEX_BYTES):
            keys, passages, copies = groups[shard].flatten().flatten()
            data, offsets = flatten_bytes(passages)
            units = unit(data, offsets)
            is_duplicate = units.match_lengths(copies.to_numpy()) >= window
            run_bounds = np.flatnonzero(
                np.diff(is_duplicate, prepend=False, append=False)
            )
            # With one-byte windows, a run of duplicates can cross a passage boundary.
            passage_bounds = units.offsets[1:-1]
            split_points = passage_bounds[
                is_duplicate[passage_bounds] & is_duplicate[passage_bounds - 1]
            ]
            run_starts, run_ends = (
                np.sort(np.concatenate((run_bounds, split_points, split_points)))
                .reshape(-1, 2)
                .T
            )
            passage_indices = units.offsets.searchsorted(run_starts, "right") - 1
            start, end = units.byte_spans(run_starts, run_ends - 1 + window)
            yield pa.record_batch(
                {
                    "key": keys.take(passage_indices),
                    "start": (start - offsets[passage_indices]).astype(np.int32),
                    "end": (end - offsets[passage_indices]).astype(np.int32),
                }
            )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    kept_bytes, kept_texts = [], []
    for data, doc_spans in zip(texts.to_pylist(), spans.to_pylist()):
        bounds = [
            0,
            *(offset for span in doc_spans or () for offset in span.values()),
            len(data),
        ]
        segments = [data[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
        kept_bytes.append(b"".join(segments))
        kept_texts.append(
            "".join(segment.decode(errors="ignore") for segment in segments)
        )
    return to_struct_array(bytes=kept_bytes, text=kept_texts)


def _compute_digest(data: Column) -> Column:
    return substring(unhex(sha2(data, 256)), 1, _DIGEST_BYTES)


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["data"]).to_numpy(), BATCH_BYTES
        ):
            yield batch[row_slice]


def _iter_byte_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[memoryview]:
    view = memoryview(data)
    return (
        view[start:end]
        for start, end in zip(starts.tolist(), (starts + lengths).tolist())
    )
