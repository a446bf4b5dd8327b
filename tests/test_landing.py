"""Tests for restoring files from the landing archive and quarantining malformed lines."""

from cartstrata.audits.quarantine import QUARANTINE, rebuild_quarantine
from cartstrata.schemas import AISLES, LANDING_LINES
from cartstrata.sources.landing import restore_files
from cartstrata.streaming.ingest import LANDED_ORDERS, start_order_ingest
from tests.support import assert_rows_equal, create_dataframe


def create_landing_df(spark, feed, lines):
    rows = [
        ("delivery.csv", line_number, feed, line)
        for line_number, line in enumerate(lines, 1)
    ]
    return create_dataframe(spark, LANDING_LINES, rows)


def test_large_file_is_restored_in_chunks_without_data_loss(spark, tmp_path):
    lines = ["id;name", *(f"{aisle_id};aisle {aisle_id}" for aisle_id in range(20))]
    raw_files = restore_files(
        create_landing_df(spark, "aisles", lines),
        str(tmp_path / "raw"),
        lines_per_piece=6,
    )
    assert len(raw_files.read(AISLES).inputFiles()) == 4
    assert_rows_equal(
        raw_files.read(AISLES),
        [(aisle_id, f"aisle {aisle_id}") for aisle_id in range(20)],
    )


def test_ingest_handles_edge_case_lines_and_file_names_without_data_loss(
    spark, lake, tmp_path
):
    # File names and lines chosen to exercise edge cases in path handling and parsing.
    file_names = [
        "",
        "deep/" * 60 + "orders.csv",
        "orders.csv._COPYING_",
        "_hidden",
        ".",
        "a b%2F",
    ]
    eval_set_by_line = {
        "1;7;prior" + ";" * 25_000: "prior",
        '2;7;"a;""b"' + ';"x"' * 25_000: 'a;"b',
    }
    eval_set_by_line |= {
        "3;7;" + "long" * 75: "long" * 75,
        '4;7;""': None,
        "#5\0;7; x ": " x ",
    }
    rows = [
        (name, line_number, "basket_orders", line)
        for name in file_names
        for line_number, line in enumerate(eval_set_by_line, 2)
    ]
    raw_files = restore_files(
        create_dataframe(spark, LANDING_LINES, rows), str(tmp_path / "raw")
    )
    start_order_ingest(lake, raw_files).awaitTermination()
    assert_rows_equal(
        lake.read(LANDED_ORDERS).select("file_name", "user_id", "eval_set"),
        [
            (name, 7, eval_set)
            for name in file_names
            for eval_set in eval_set_by_line.values()
        ],
    )


def test_malformed_lines_are_quarantined_with_first_failure_reason(spark, lake):
    # Deliberately malformed lines, mapped to the expected failure reason and offending column.
    expected_errors = {
        "1;Tea;2;3": ("too_few_fields", None),
        'x;"Tea;2;3;"': ("too_few_fields", None),
        "x;Tea;green;2;3;": ("too_many_fields", None),
        '1;"Tea"' + ";" * 25_000: ("too_many_fields", None),
        "1;Tea;2.0;x;": ("bad_number", "aisle_id"),
        "9223372036854775808;Tea;2;3;": ("bad_number", "product_id"),
    }
    valid_lines = [
        "1;Tea;2;3;\r",
        ";;;;",
        '"1";"Tea; ""green""";2;3;',
        "9223372036854775807;;;;",
    ]
    lines = ["header", "", " \r", *valid_lines, *expected_errors]
    lake.table(LANDING_LINES).replace(create_landing_df(spark, "products", lines))

    counts_by_feed = rebuild_quarantine(lake)
    assert (counts_by_feed["products"], counts_by_feed["aisles"]) == (
        (len(valid_lines), len(expected_errors)),
        (0, 0),
    )
    assert_rows_equal(
        lake.read(QUARANTINE).select("line_text", "reason", "bad_column"),
        [(line, *error) for line, error in expected_errors.items()],
    )
