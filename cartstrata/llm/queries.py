"""Queries that run each corpus operator with production settings on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    zeroifnull,
)

from cartstrata.llm import bpe
from cartstrata.llm.compression_quality import fit_compression_classifier
from cartstrata.llm.extraction import extract_main_text
from cartstrata.llm.language import fit_language_model
from cartstrata.llm.packing import pack_pieces, tokenize_into_pieces
from cartstrata.llm.quality_rules import apply_quality_rules
from cartstrata.llm.quality_signals import with_signals
from cartstrata.llm.repeats import remove_duplicate_substrings
from cartstrata.llm.sampling import held_out
from cartstrata.llm.simhash import find_near_duplicate_groups
from cartstrata.llm.token_counts import count_tokens
from cartstrata.llm.tokenizer_files import resolve_tokenizer_path
from cartstrata.llm.top_k import quantize, find_top_k
from cartstrata.sources.files import Folder
from cartstrata.sources.scratch import materialize

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 1024
MIN_QUALITY_SCORE = 0.3
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
MIN_REPEAT_BYTES = 400
VECTOR_SCALE = 256
QUERY_SPACING = 50
NEIGHBOURS = 5
SEQUENCE_TOKENS, END_ID = 2048, 0

# Typical size of a Parquet row group, which cannot be split across tasks.
_ROW_GROUP_BYTES = 128 * 2**20

# Brute-force DuckDB reference query for ``nearest_embeddings``.
NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND c.vec_id <> q.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    docs = count_tokens(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return docs.select(
        "doc_id", _byte_length("text").alias("n_bytes"), "n_tokens", over_limit
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good, fitting on the training split only."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = fit_compression_classifier(docs, labels.filter(~held_out())).score(docs)
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality filter result and the signals behind the base check."""
    signals = with_signals(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    signal_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored = apply_quality_rules(materialize(signals.drop("text")))
    return scored.select(
        "doc_id", *signal_columns, "base_failed", "kept", "quality_probability"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document substring deduplication statistics and a digest of the remaining bytes."""
    docs = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), MIN_REPEAT_BYTES
    )
    return docs.select(
        "doc_id",
        _byte_length("text").alias("n_bytes"),
        (_byte_length("text") - _byte_length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th vector by inner product, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings")
    vectors = vectors.withColumn("embedding", quantize("embedding", VECTOR_SCALE))
    return find_top_k(
        vectors.filter(col("vec_id") % QUERY_SPACING == 0), vectors, NEIGHBOURS
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text."""
    docs = bpe.round_trip(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(WORD_TOKENIZER)
    )
    return docs.select(
        "doc_id",
        bpe.count_token_ids().alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, fitting on the training split only."""
    docs = read_table(spark, data_dir, "documents")
    predictions = fit_language_model(docs.filter(~held_out())).predict(docs)
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign each piece of ``docs`` to a sequence, replacing its token ids with a checksum."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    pieces = tokenize_into_pieces(
        docs.select("doc_id", "text"), tokenizer_path, SEQUENCE_TOKENS, END_ID
    )
    pieces = pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    return pack_pieces(pieces, SEQUENCE_TOKENS)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table, repartitioning to use all cores if it has only a few small files."""
    table_dir = Folder(spark, f"{data_dir}/{table_name}.parquet")
    df = spark.read.parquet(table_dir.path)
    parallelism = spark.sparkContext.defaultParallelism
    is_small = (
        table_dir.file_count() < parallelism
        and table_dir.size() < parallelism * _ROW_GROUP_BYTES
    )
    return df.repartition(parallelism) if is_small else df


def _byte_length(column: str) -> Column:
    return zeroifnull(octet_length(column)).cast("long")
