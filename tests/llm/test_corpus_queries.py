"""Test every corpus query against empty and all-null input tables."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from cartstrata.llm import queries

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
CONFLICTING_COLUMNS = [
    "score",
    "Kept",
    "n_bytes",
    "fingerprint",
    "held_out",
    "offset",
    "rank",
    "id",
]

# Maps each query to whether an all-null input row produces an output row.
QUERIES = {
    queries.page_texts: True,
    queries.token_counts: True,
    queries.quality_scores: True,
    queries.near_duplicates: True,
    queries.quality_verdicts: True,
    queries.repeated_passages: True,
    queries.nearest_embeddings: False,
    queries.token_round_trips: True,
    queries.packed_pieces: True,
    queries.document_languages: True,
    corpus_pipeline.run: False,
}


@pytest.fixture(scope="module", params=[0, 2], ids=["empty", "null"])
def blank_tables(request, spark, tmp_path_factory) -> tuple[str, int]:
    folder = tmp_path_factory.mktemp("blank")
    for name, schema in SCHEMAS.items():
        df = spark.createDataFrame(
            [[None] * len(schema.split(","))] * request.param, schema
        )
        df = df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder), request.param


@pytest.mark.parametrize("query", QUERIES)
def test_computed_columns_are_non_null_and_ignore_conflicting_inputs(
    spark, blank_tables, query
):
    folder, row_count = blank_tables
    result = (
        query(spark, folder).drop("doc_id", "component_id", "page_id", "url").collect()
    )
    assert len(result) == row_count * QUERIES[query]
    assert not {None, "extra"} & {value for row in result for value in row}
