import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from cartstrata.llm import queries
from cartstrata.llm.bins import pack_best_fit, minimize_bins, improve_packing
from cartstrata.llm.packing import pack_pieces, assemble_sequences, tokenize_into_pieces
from cartstrata.llm.tokenizer_files import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered,
    prose,
    create_docs_df,
)


def expected_pieces(texts: list[str | None], max_length: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER))
    pieces = []
    for doc_id, text in enumerate(texts):
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), max_length)):
            chunk = token_ids[start : start + max_length]
            pieces.append((doc_id, piece_index, start, len(chunk), chunk.tobytes()))
    return pieces


def check_sequence_lengths(rows: list, max_length: int) -> list[int]:
    """Assert that sequences are contiguous and within ``max_length``; return their token counts."""
    lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert max(lengths.values()) <= max_length
    return list(lengths.values())


@pytest.mark.parametrize(
    "bins",
    [
        pytest.param([[6], [4]], id="move"),
        pytest.param([[5, 4], [5, 3], [3]], id="one for one"),
        pytest.param([[5, 4], [4, 3, 2], [2]], id="one for two"),
    ],
)
def test_move_or_swap_eliminates_one_bin(bins):
    initial_count = len(bins)
    assert list(map(sum, improve_packing(bins, 10))) == [10] * (initial_count - 1)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 30), max_size=60))
def test_local_search_preserves_items_and_never_lowers_sum_of_squared_loads(sizes):
    initial_bins = pack_best_fit(sizes, 30)
    initial_count = len(initial_bins)
    initial_score = sum(sum(items) ** 2 for items in initial_bins)
    bins = improve_packing(initial_bins, 30)
    assert sorted(sum(bins, [])) == sorted(sizes)
    assert all(sum(items) <= 30 for items in bins)
    assert (
        len(bins) <= initial_count
        and sum(sum(items) ** 2 for items in bins) >= initial_score
    )


def test_local_search_eliminates_most_excess_bins_from_best_fit():
    rng = random.Random(1)
    sizes = [rng.randint(400, 1000) for _ in range(3000)]
    lower_bound = math.ceil(sum(sizes) / 2048)
    excess_bins = len(pack_best_fit(sorted(sizes, reverse=True), 2048)) - lower_bound
    assert len(minimize_bins(sizes, 2048)) - lower_bound < excess_bins / 2


def test_edge_case_and_long_texts_round_trip_through_packing(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        prose(1, 60_000),
        *map(prose, range(90), range(90)),
    ]
    pieces_df = tokenize_into_pieces(
        documents(spark, texts), resolve_tokenizer_path(queries.WORD_TOKENIZER), 64, 0
    )
    packed_df = pack_pieces(pieces_df, 64, group_size=500)
    rows = packed_df.collect()
    check_sequence_lengths(rows, 64)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert all(row.offset in sequences[row.sequence_id].offsets for row in rows)
    unpacked_pieces = [
        (
            *row[:4],
            sequences[row.sequence_id].token_ids[4 * row.offset :][: 4 * row.length],
        )
        for row in rows
    ]
    assert sorted(unpacked_pieces) == expected_pieces(texts, 64)


def test_handles_null_ids_duplicates_column_conflicts_and_empty_input(spark):
    docs_df = create_docs_df(
        spark, [(None, "a b c"), (1, "a b c"), (1, "a b c"), (1, "a b c")]
    )
    docs_df = docs_df.withColumns(
        dict.fromkeys(["offset", "length", "_group", "_record"], lit("x"))
    )
    tokenizer_path = resolve_tokenizer_path(queries.WORD_TOKENIZER)
    rows = pack_pieces(tokenize_into_pieces(docs_df, tokenizer_path, 8, 0), 8).collect()
    assert check_sequence_lengths(rows, 8) == [8, 8]
    assert {(row["_group"], row["_record"]) for row in rows} == {("x", "x")}
    assert queries.build_packing_plan(docs_df.limit(0)).collect() == []


def test_rejects_piece_exceeding_sequence_length(spark):
    pieces_df = spark.createDataFrame(
        [(1, 0, 9)], "doc_id long, piece int, length long"
    )
    with pytest.raises(PythonException, match="between 0 and 8"):
        pack_pieces(pieces_df, 8).collect()


def test_packed_pieces_query_is_near_optimal_on_sample_data(spark, medium_data):
    texts = collect_ordered(queries.read_table(spark, medium_data, "documents"), "text")
    rows = queries.packed_pieces(spark, medium_data).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces(texts, 2048)
    ]
    assert sorted(row[:5] for row in rows) == expected
    lengths = check_sequence_lengths(rows, 2048)
    assert len(lengths) <= math.ceil(sum(lengths) / 2048) + 1
