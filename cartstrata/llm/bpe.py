"""Byte-pair encoding and decoding of a text column.

Token ids are stored as one binary value per row, packed as little-endian unsigned 32-bit integers.
Training code reads this layout, and Spark can measure, slice and hash it without unpacking it.
"""

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length

from cartstrata.llm.batches import (
    make_batched_udf,
    to_struct_array,
    sanitize_text,
    with_struct_fields,
)
from cartstrata.llm.tokenizer_files import broadcast_definition
from cartstrata.llm.vocabulary import (
    TOKEN_ID_DTYPE,
    Decoder,
    Encoder,
    validate_tokenizer,
)

# Larger batches have a lower proportion of distinct words.
ENCODE_BATCH_BYTES = 4 * 2**20


def encode(
    docs: DataFrame, tokenizer_file: str, text_column: str = "text"
) -> DataFrame:
    """Encode each full text with a BPE tokenizer file and add the packed ids as ``token_ids``.

    The ids match those of the ``tokenizers`` library without added special tokens, truncation or
    padding; merging is implemented in ``merges.py``. Among equally ranked pairs, the leftmost
    merges first. Null or empty text produces no ids, and a word of any length ``n`` takes
    ``O(n log n)`` time. Rows are encoded independently, without deduplication.
    """
    definition = broadcast_definition(docs.sparkSession, tokenizer_file)
    validate_tokenizer(definition.value)

    def encode_batch(texts: pa.Array) -> pa.Array:
        return encoder_for(definition.value).encode(texts)

    encode_udf = make_batched_udf(
        docs.sparkSession, encode_batch, "binary", ENCODE_BATCH_BYTES
    )
    return docs.withColumn("token_ids", encode_udf(sanitize_text(text_column)))


def decode(
    df: DataFrame, tokenizer_file: str, token_ids_column: str = "token_ids"
) -> DataFrame:
    """Decode packed token ids, including special tokens, and add the text as ``decoded``.

    If the tokenizer has no decoder, tokens are joined by spaces, as in the ``tokenizers`` library.
    Null ids decode to an empty string, and out-of-vocabulary ids are skipped.
    """
    definition = broadcast_definition(df.sparkSession, tokenizer_file)

    def decode_batch(packed_ids: pa.Array) -> pa.Array:
        return _get_decoder(definition.value).decode(packed_ids)

    decode_udf = make_batched_udf(df.sparkSession, decode_batch, "string")
    return df.withColumn("decoded", decode_udf(coalesce(token_ids_column, lit(b""))))


def round_trip(
    docs: DataFrame, tokenizer_file: str, text_column: str = "text"
) -> DataFrame:
    """Compute ``decode(encode(docs))`` with one Python worker per task instead of two."""
    definition = broadcast_definition(docs.sparkSession, tokenizer_file)
    validate_tokenizer(definition.value)

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        packed_ids = encoder_for(definition.value).encode(texts)
        return to_struct_array(
            token_ids=packed_ids,
            decoded=_get_decoder(definition.value).decode(packed_ids),
        )

    return_schema = "token_ids binary, decoded string"
    round_trip_udf = make_batched_udf(
        docs.sparkSession, round_trip_batch, return_schema, ENCODE_BATCH_BYTES
    )
    return with_struct_fields(
        docs, round_trip_udf(sanitize_text(text_column)), ["token_ids", "decoded"]
    )


def count_token_ids(token_ids_column: str = "token_ids") -> Column:
    """Return the token count for each row of a column of packed ids."""
    return (octet_length(token_ids_column) / TOKEN_ID_DTYPE.itemsize).cast("long")


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the per-process encoder, whose word cache is reused across tasks."""
    return Encoder(definition)


@lru_cache(maxsize=1)
def _get_decoder(definition: str) -> Decoder:
    return Decoder(definition)
