import hashlib
import json
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cartstrata.llm import bpe, queries, vocabulary
from cartstrata.llm.batches import slice_by_size
from cartstrata.llm.merges import MergeTable
from cartstrata.llm.token_counts import count_tokens
from cartstrata.llm.tokenizer_files import splits_at_word_ends, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered,
    prose,
    create_docs_df,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    prose(1, 300),
    prose(1, 300),
    prose(2, 120_000),
    "ab" * 30_000,
    " " * 9000,
]


@pytest.fixture(params=[queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER])
def tokenizer_file(request) -> str:
    return resolve_tokenizer_path(request.param)


def encode_with_reference(path: str, texts: list[str | None]) -> list[list[int]]:
    texts = [text or "" for text in texts]
    encodings = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    return [encoding.ids for encoding in encodings]


def jumbles(seed: int) -> list[str]:
    rng = random.Random(seed)
    alphabet = [
        *"".join(filter(None, EDGE_CASE_TEXTS)),
        *map(chr, range(0x80, 0x3100, 41)),
    ]
    alphabet += ".,;:!?+/=，、。'\u0338" * 5
    return ["".join(rng.choices(alphabet, k=rng.randint(0, 40))) for _ in range(400)]


def unpack_ids(values: list[bytes]) -> list[list[int]]:
    return [np.frombuffer(value, "<u4").tolist() for value in values]


def test_batches_respect_byte_limit_and_isolate_oversized_items():
    slices = slice_by_size(np.array([4, 4, 3, 20, 0, 10, 1]), 10)
    assert [(batch.start, batch.stop) for batch in slices] == [
        (0, 2),
        (2, 3),
        (3, 4),
        (4, 6),
        (6, 7),
    ]


@pytest.mark.parametrize("part_chars", [0, 8192])
def test_token_counts_match_reference_for_any_chunk_size(
    spark, tokenizer_file, part_chars
):
    texts = TEXTS + jumbles(0)
    counts_df = count_tokens(
        documents(spark, texts), tokenizer_file, part_chars=part_chars
    )
    assert collect_ordered(counts_df, "n_tokens") == list(
        map(len, encode_with_reference(tokenizer_file, texts))
    )


@pytest.mark.parametrize("part_chars", [0, 8192])
def test_token_counts_match_sentencepiece_for_any_chunk_size(spark, part_chars):
    path = resolve_tokenizer_path("piece_bpe_32k.model")
    texts = [*TEXTS, *jumbles(0), "<s> a </s> b ", "a▁ b ▁c  d"]
    expected = SentencePieceProcessor(model_file=path).encode(
        [text or "" for text in texts]
    )
    counts_df = count_tokens(documents(spark, texts), path, part_chars=part_chars)
    assert collect_ordered(counts_df, "n_tokens") == list(map(len, expected))


def test_rejects_unknown_tokenizer_format(spark):
    with pytest.raises(ValueError, match="must end in"):
        count_tokens(documents(spark, ["a"]), "ranks.txt")


def test_texts_are_not_chunked_when_tokens_span_words(spark, tmp_path):
    config = json.loads(
        Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_TOKENIZER)).to_str()
    )
    config["added_tokens"].append(
        config["added_tokens"][0] | {"id": 50257, "content": "ka lo"}
    )
    path = tmp_path / "spanning.json"
    path.write_text(json.dumps(config))
    assert not splits_at_word_ends(path.read_text())
    docs_df = documents(spark, ["ka lo"])
    assert collect_ordered(
        count_tokens(docs_df, str(path), part_chars=0), "n_tokens"
    ) == [1]
    with pytest.raises(ValueError, match="span words"):
        bpe.encode(docs_df, str(path))


def test_encode_and_decode_match_reference(spark, tokenizer_file):
    result_df = bpe.decode(
        bpe.encode(documents(spark, TEXTS), tokenizer_file), tokenizer_file
    ).cache()
    expected_ids = encode_with_reference(tokenizer_file, TEXTS)
    assert unpack_ids(collect_ordered(result_df, "token_ids")) == expected_ids
    decoded = Tokenizer.from_file(tokenizer_file).decode_batch(
        expected_ids, skip_special_tokens=False
    )
    assert collect_ordered(result_df, "decoded") == decoded
    assert (
        bpe.round_trip(documents(spark, TEXTS), tokenizer_file).collect()
        == result_df.collect()
    )
    if tokenizer_file.endswith(queries.BYTE_TOKENIZER):
        assert decoded == [text or "" for text in TEXTS]


def test_encoder_matches_reference_on_random_text_when_cache_overflows(
    tokenizer_file, monkeypatch
):
    monkeypatch.setattr(vocabulary, "_MEMO_BYTES", 3000)
    encoder = vocabulary.Encoder(Tokenizer.from_file(tokenizer_file).to_str())
    for texts in map(jumbles, range(5)):
        encoded = encoder.encode(pa.array(texts)).to_pylist()
        assert unpack_ids(encoded) == encode_with_reference(tokenizer_file, texts)
    assert encoder.encode(pa.array(["", ""])).to_pylist() == [b"", b""]


@pytest.mark.parametrize("count", [5, 600])
def test_merge_table_merges_leftmost_lowest_rank_pair_first(count):
    merges = [(0, 0, 2), (2, 1, 4), (0, 1, 3), (2, 2, 5), (1, 0, 6), (3, 2, 7)]
    rng = random.Random(count)
    words = [rng.choices((0, 1), k=rng.randint(0, 20)) for _ in range(count)]

    def merge_naively(word: list[int]) -> list[int]:
        for left, right, merged in merges:
            for index in range(len(word) - 1):
                if word[index : index + 2] == [left, right]:
                    return merge_naively([*word[:index], merged, *word[index + 2 :]])
        return word

    sizes = np.array(list(map(len, words)))
    tokens, offsets = MergeTable(merges).apply(np.array(sum(words, [])), sizes)
    assert [
        word_tokens.tolist() for word_tokens in np.split(tokens, offsets[1:-1])
    ] == list(map(merge_naively, words))


def test_decode_ignores_null_and_unknown_ids(spark, tokenizer_file):
    packed_ids = np.array([2**32 - 1, 0, 60_000], "<u4").tobytes()
    df = spark.createDataFrame(
        [(0, None), (1, packed_ids)], "doc_id long, token_ids binary"
    )
    assert collect_ordered(bpe.decode(df, tokenizer_file), "decoded") == ["", "!"]


def test_handles_null_ids_duplicates_column_collisions_and_empty_input(spark):
    path = resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    docs_df = create_docs_df(spark, [(None, "a b"), (1, "a b"), (1, "a b")])
    column_names = ["n_tokens", "token_ids", "decoded", "other"]
    docs_df = docs_df.withColumns(dict.fromkeys(column_names, lit("x")))
    for df, expected_count in ((docs_df, 3), (docs_df.limit(0), 0)):
        result_df = bpe.decode(bpe.encode(count_tokens(df, path), path), path)
        actual = result_df.select(
            "n_tokens", bpe.count_token_ids(), "decoded", "other"
        ).collect()
        assert actual == [(2, 2, "a b", "x")] * expected_count


def test_token_queries_match_reference_on_sample_data(spark, small_data):
    texts = collect_ordered(queries.read_table(spark, small_data, "documents"), "text")
    ids = encode_with_reference(resolve_tokenizer_path(queries.BYTE_TOKENIZER), texts)
    assert [
        row[1:] for row in sorted(queries.token_counts(spark, small_data).collect())
    ] == [
        (len(text.encode()), len(tokens), len(tokens) > 1024)
        for text, tokens in zip(texts, ids)
    ]

    path = resolve_tokenizer_path(queries.WORD_TOKENIZER)
    ids = encode_with_reference(path, texts)
    decoded = Tokenizer.from_file(path).decode_batch(ids, skip_special_tokens=False)
    assert [
        row[1:]
        for row in sorted(queries.token_round_trips(spark, small_data).collect())
    ] == [
        (
            len(tokens),
            hashlib.sha256(np.array(tokens, "<u4")).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for tokens, text in zip(ids, decoded)
    ]
