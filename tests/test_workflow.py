"""End-to-end workflow tests from raw CSV files to gold tables, with hand-computed expectations."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cartstrata import RawFolder, cli
from cartstrata.jobs.publish import publish
from tests.support import assert_rows_equal

# Synthetic test data with deliberately malformed rows.
FILES = {
    "shop_sales": """\
date,category,price,discount,segment,spend,units
15-01-2023, Electronics ,100.00,10,Regular,50.5,3
15-01-2023,Electronics,100.00,10,Regular,50.5,3
16-01-2023,Toys,19.99,0,Occasional,5,2
17-01-2023,Toys,,5,Occasional,5,2
18-01-2023,Fashion,50,,Premium,1,4
19-01-2023,Fashion,10.05,50,Premium,1,1
2023-01-20,Sports,1,0,Regular,1,1
,,,,,,
21-01-2023,Sports,abc,0,Regular,1,1
""",
    "aisles": "﻿id;name\r\n24;fresh fruits\r\n84;milk\r\n",
    "departments": "id;name\n4;produce\n\n  \n16;dairy eggs",
    "products": """\
id;name;aisle;department;
1;Banana;24;4;
2;"Milk; ""whole"" 1l";"84";16;;surplus
3;  Mystery ;x;99;
;Ghost;24;4;
5;Short
""",
    "basket_orders": "header\n1;100;prior;1;0;8;\n2;100;prior;2;3;9;7.0\n3;200;train;1;6;23;\n",
    "order_products_prior": (
        "header\n1;1;5;1\n1;1;1;0\n1;2;2;0\n2;1;1;1\n2;3;2;0\n3;1;1;0\n3;4;2;0\n99;1;1;1\n3;;3;0\n"
    ),
    "order_products_train": "header\n",
}


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("raw")
    for name, text in FILES.items():
        (root / f"{name}.csv").write_text(text, encoding="utf-8", newline="")
    return RawFolder(spark, str(root), {name: f"{name}.csv" for name in FILES})


def corrupt_data_files(*folders):
    """Corrupt every Parquet file under ``folders`` so that reading any of them fails."""
    for folder in folders:
        for file in Path(folder).rglob("*.parquet"):
            file.write_bytes(b"not parquet")


def test_rejects_unknown_feed_name(spark):
    with pytest.raises(ValueError, match="isles"):
        RawFolder(spark, "raw", {"isles": "aisles.csv"})


def test_cli_builds_and_queries_lake(spark, raw, lake, tmp_path, capsys):
    feed_args = [arg for feed in raw.locations.items() for arg in ("--feed", *feed)]
    cli.main(["refresh", "--lake", lake.root, "--raw", raw.root, *feed_args])
    assert json.loads(capsys.readouterr().out)["enrich_orders"] == 7

    output_path = str(tmp_path / "answer")
    query = "SELECT sum(total_units) AS units FROM kpi_sales_by_category"
    cli.main(["sql", "--lake", lake.root, "--output", output_path, query])
    assert_rows_equal(spark.read.parquet(output_path), [(11,)])
