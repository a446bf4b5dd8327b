from pyspark.sql.functions import lit

import corpus_pipeline
from cartstrata.llm import queries
from cartstrata.sources.scratch import materialize
from tests.llm.corpus import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = [
    "score",
    "kept",
    "n_words",
    "fingerprint",
    "kept_text",
    "others",
    "length",
    "a.b",
]


def run_stages(spark, docs_df) -> list:
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, "unused"))
        results.append(docs_df)
    return results


def test_each_stage_drops_expected_rows_and_preserves_clean_documents(spark):
    passage = prose(100, 100)
    other_passage = prose(101, 100)
    texts = {seed: prose(seed, 200) for seed in range(20)} | {
        20: prose(20, 60_000),
        30: None,
        31: "12 34 56",
        # Synthetic low-quality text.
        40: "### ".join(prose(40, 200).split()),
        41: "Too short.",
        50: prose(0, 200),
        51: prose(1, 200).lower(),
        60: f"{prose(60, 150)}\n{passage}",
        61: f"{other_passage}\t{prose(61, 150)}",
        62: passage + other_passage,
        None: prose(70, 200),
    }
    rows = [
        (doc_id, text, None if doc_id == 3 else "xa", None, None)
        for doc_id, text in texts.items()
    ]
    docs_df = spark.createDataFrame([*rows, rows[2]], SCHEMA)
    docs_df = docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("x")))
    *filtered_dfs, packed_df = run_stages(spark, docs_df)

    expected_ids = set(texts)
    for result_df, dropped_ids in zip(
        filtered_dfs, ({30, 31}, {40, 41}, {50, 51}, {62})
    ):
        expected_ids -= dropped_ids
        assert result_df.dtypes == docs_df.dtypes
        assert {(row.doc_id, *row[5:]) for row in result_df.collect()} == {
            (doc_id, *"x" * len(CONFLICTING_COLUMNS)) for doc_id in expected_ids
        }
    texts |= {60: f"{prose(60, 150)}\n", 61: f"\t{prose(61, 150)}"}
    final_rows = filtered_dfs[-1].collect()
    assert len(final_rows) == len(expected_ids)
    assert all(
        (row.text, row.n_chars) == (texts[row.doc_id], len(row.text))
        for row in final_rows
    )
    assert {row.doc_id for row in packed_df.collect()} == expected_ids


def test_removes_duplicate_passages_over_fifty_words_regardless_of_byte_length(spark):
    over_limit, at_limit = (
        " ".join(f"{prefix}{n}" for n in range(50)) for prefix in "ab"
    )
    over_limit += " too"
    few_long_words = " ".join(f"{n:030}" for n in range(20))
    assert len(over_limit) < queries.MIN_REPEAT_BYTES < len(few_long_words)
    expected_by_input = {
        f"one {over_limit} two": "one  two",
        "three\n" + over_limit.replace(" ", "\n"): "three\n",
        over_limit: None,
        f"four {at_limit} five": f"four {at_limit} five",
        f"six {at_limit} seven": f"six {at_limit} seven",
        f"({few_long_words})": "()",
        f"[{few_long_words}]": "[]",
    }
    rows = [
        (doc_id, text, "xa", None, len(text))
        for doc_id, text in enumerate(expected_by_input)
    ]
    docs_df = spark.createDataFrame(rows, SCHEMA)
    deduplicated_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, "unused")
    assert sorted(deduplicated_df.select("doc_id", "text", "n_chars").collect()) == [
        (doc_id, expected, len(expected))
        for doc_id, expected in enumerate(expected_by_input.values())
        if expected
    ]


def test_all_stages_handle_empty_input(spark):
    results = run_stages(spark, spark.createDataFrame([], SCHEMA))
    assert [result_df.count() for result_df in results] == [0] * 5


def test_pipeline_packs_most_sample_documents(spark, small_data):
    packed_df = corpus_pipeline.run(spark, small_data)
    doc_count = queries.read_table(spark, small_data, "documents").count()
    assert 0.6 * doc_count < packed_df.filter("piece = 0").count() < 0.95 * doc_count
