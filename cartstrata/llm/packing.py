"""Packing tokenized documents into training sequences, splitting only oversized documents."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    explode_outer,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from cartstrata.llm.batches import (
    make_batched_udf,
    unflatten_bytes,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
    to_struct_array,
    sanitize_text,
    with_struct_fields,
)
from cartstrata.llm.bins import assign_bins
from cartstrata.llm.bpe import ENCODE_BATCH_BYTES, encoder_for
from cartstrata.llm.tokenizer_files import broadcast_definition
from cartstrata.llm.vocabulary import TOKEN_ID_DTYPE, validate_tokenizer
from cartstrata.llm.workers import prepare_workers
from cartstrata.operators.joins import get_unique_column_name
from cartstrata.sources.scratch import materialize

_PIECE_SCHEMA = {
    "piece": "int",
    "start": "long",
    "length": "long",
    "token_ids": "binary",
}


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int,
    eos_id: int,
    text: str = "text",
) -> DataFrame:
    """Tokenize texts into rows of ``piece``, ``start``, ``length`` and packed ``token_ids``.

    ``eos_id`` is appended to every document, so a null or empty text yields one piece with only
    that id. Only documents longer than ``max_tokens`` are split, into full pieces and a remainder.
    All other columns of ``docs``, except the text, are copied to each piece.
    """
    definition = broadcast_definition(docs.sparkSession, tokenizer_file)
    validate_tokenizer(definition.value)

    def tokenize_and_split(texts: pa.Array) -> pa.Array:
        return _split_documents(
            encoder_for(definition.value).encode(texts), max_tokens, eos_id
        )

    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in _PIECE_SCHEMA.items()
    )
    tokenize_udf = make_batched_udf(
        docs.sparkSession,
        tokenize_and_split,
        f"array<struct<{fields}>>",
        ENCODE_BATCH_BYTES,
    )
    record_column = get_unique_column_name(docs, "record")
    exploded_df = docs.withColumn(
        record_column, explode_outer(tokenize_udf(sanitize_text(text)))
    ).drop(text)
    return with_struct_fields(exploded_df, col(record_column), _PIECE_SCHEMA).drop(
        record_column
    )


def pack_pieces(
    pieces: DataFrame,
    max_tokens: int,
    id_column: str = "doc_id",
    group_size: int = 20_000,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, leaving no gaps.

    Pieces are hash-partitioned into groups of about ``group_size``, which ``bins.py`` packs
    independently at a cost of about one extra sequence per group. The partition key is a
    materialized row id, so null or duplicate document ids cannot cause skew. Duplicate rows each
    get their own position, and pieces of equal length are placed in order of id and ``piece``. A
    null ``length`` is treated as 0; a negative length or one above ``max_tokens`` raises an error.
    """
    prepare_workers(pieces.sparkSession)
    group_column = get_unique_column_name(pieces, "group")
    row_id_column = get_unique_column_name(pieces, "number")
    pieces = pieces.drop("sequence_id", "offset")
    output_template_df = pieces.withColumns(
        dict.fromkeys(("sequence_id", "offset"), lit(0).cast("long"))
    )
    materialized_df = materialize(
        pieces.withColumn(row_id_column, monotonically_increasing_id())
    )
    num_groups = max(1, math.ceil(materialized_df.count() / group_size))

    def pack_group(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [(name, "ascending") for name in (id_column, "piece", row_id_column)]
        )
        sizes = table["length"].fill_null(0).to_numpy()
        if not 0 <= sizes.min() <= sizes.max() <= max_tokens:
            raise ValueError(f"a piece must have between 0 and {max_tokens} tokens")
        bins, offsets = assign_bins(sizes, max_tokens)
        table = table.append_column(
            "sequence_id", [bins * num_groups + table[group_column][0].as_py()]
        )
        return table.append_column("offset", [offsets]).drop_columns(
            [group_column, row_id_column]
        )

    bucketed_df = materialized_df.withColumn(
        group_column, pmod(xxhash64(row_id_column), lit(num_groups))
    )
    return bucketed_df.groupBy(group_column).applyInArrow(
        pack_group, output_template_df.schema.toNullable()
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``token_ids`` and piece ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "token_ids"))).alias(
        "pieces"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("pieces.token_ids", lit(b""), lambda acc, x: concat(acc, x)),
            "pieces.offset",
        )
        .toDF("sequence_id", "token_ids", "offsets")
    )


def _split_documents(documents: pa.Array, max_tokens: int, eos_id: int) -> pa.Array:
    eos_and_separator = [
        pa.scalar(value, documents.type)
        for value in (np.array(eos_id, TOKEN_ID_DTYPE).tobytes(), b"")
    ]
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(documents, *eos_and_separator)
    )
    token_counts = np.diff(offsets) // TOKEN_ID_DTYPE.itemsize
    piece_counts = -(-token_counts // max_tokens)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    piece_lengths = np.minimum(
        np.repeat(token_counts, piece_counts) - piece_indices * max_tokens, max_tokens
    )
    pieces = to_struct_array(
        piece=piece_indices.astype(np.int32),
        start=piece_indices * max_tokens,
        length=piece_lengths,
        token_ids=unflatten_bytes(
            data.view(TOKEN_ID_DTYPE), sizes_to_offsets(piece_lengths)
        ),
    )
    return pa.ListArray.from_arrays(sizes_to_offsets(piece_counts), pieces)
