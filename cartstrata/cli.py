"""Command-line interface. Run with ``python -m cartstrata <command>`` or via ``spark-submit``."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cartstrata import schemas
from cartstrata.audits.reconcile import reconcile
from cartstrata.jobs import editing, incremental
from cartstrata.jobs.publish import publish
from cartstrata.jobs.refresh import LAYER_ORDER, refresh, roll_back, unused_folders
from cartstrata.registry import get_all_queries, supports_snapshot
from cartstrata.reports.dashboards import build_dashboard_rows
from cartstrata.sources.delimited import RawFolder
from cartstrata.sources.lake import Extract, Lake, Layers
from cartstrata.sources.share import Share
from cartstrata.streaming.edits import start_order_edits
from cartstrata.streaming.layers import start_arrivals
from cartstrata.streaming.windows import start_department_windows


def _make_stream_entry(
    bronze_table: schemas.TableSpec, *targets: schemas.TableSpec
) -> tuple:
    return bronze_table, lambda lake, df, every: start_arrivals(
        lake, bronze_table, df, targets, every
    )


# Maps each stream name to its source table and the function that starts its streaming query.
_STREAMS = {
    "sales": _make_stream_entry(schemas.SHOP_SALES, schemas.SALES_KPI),
    "orders": _make_stream_entry(schemas.ORDERS),
    "lines": _make_stream_entry(
        schemas.PRIOR_LINES, schemas.AISLE_KPI, schemas.REORDER_KPI
    ),
    "department-windows": (schemas.PRIOR_LINES, start_department_windows),
    "order-edits": (schemas.ORDER_EDITS, start_order_edits),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its result, if any, as JSON."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cartstrata").setLevel(logging.INFO)
    result = arguments.run(arguments)
    if result is not None:
        print(json.dumps(result, indent=2, default=str))


def _run_refresh(arguments: argparse.Namespace) -> dict:
    """Rebuild all tables from the raw files."""
    lake = _open_lake(arguments)
    raw_folder = RawFolder(lake.spark, arguments.raw, dict(arguments.feed))
    return refresh(raw_folder, lake, arguments.run_id, arguments.through)


def _run_rollback(arguments: argparse.Namespace) -> dict:
    """Roll back all tables to their state before a refresh."""
    return roll_back(_open_lake(arguments), arguments.run_id)


def _run_edit(arguments: argparse.Namespace) -> dict:
    """Apply the manual edit logs and update the silver and golden layers."""
    return editing.apply_all_edits(_open_lake(arguments, arguments.data))


def _run_load(arguments: argparse.Namespace) -> dict:
    """Incrementally load newly ingested sales, order headers and order lines into all layers."""
    lake = _open_lake(arguments, arguments.data)
    return incremental.load(lake, lake.seed)


def _run_stream(arguments: argparse.Namespace) -> None:
    """Stream incoming Parquet files from a folder to keep the lake tables up to date."""
    lake = _open_lake(arguments, arguments.data)
    table, start_query = _STREAMS[arguments.name]
    stream_df = lake.spark.readStream.schema(
        schemas.build_struct_type(table.columns)
    ).parquet(arguments.inbox)
    start_query(lake, stream_df, every=arguments.every).awaitTermination()


def _run_reconcile(arguments: argparse.Namespace) -> dict:
    """Reconcile the stored basket tables and fail on a mismatch."""
    return reconcile(_open_lake(arguments)).first().asDict()


def _run_publish(arguments: argparse.Namespace) -> dict:
    """Publish the golden tables to a share."""
    lake = _open_lake(arguments)
    return publish(lake, Share(lake.spark, arguments.share))


def _run_query(arguments: argparse.Namespace) -> None:
    """Run a predefined query and show its first rows or write the full result."""
    query = get_all_queries()[arguments.name]
    if arguments.lake and not supports_snapshot(query):
        raise SystemExit(
            f"{arguments.name} needs input tables; give it --data in place of --lake"
        )
    source = _open_lake(arguments).last_finished() if arguments.lake else arguments.data
    _write_or_show(query(_get_spark_session(), source), arguments.output)


def _run_dashboards(arguments: argparse.Namespace) -> None:
    """Build the dashboard data from the stored silver and golden tables."""
    _write_or_show(build_dashboard_rows(_open_lake(arguments)), arguments.output)


def _run_list_unused(arguments: argparse.Namespace) -> list[str]:
    """List data folders referenced only by old table versions, so they can be deleted."""
    return unused_folders(_open_lake(arguments), arguments.keep_runs)


def _run_sql(arguments: argparse.Namespace) -> None:
    """Run a Spark SQL query with the lake tables registered as views by name."""
    lake = _open_lake(arguments)
    lake.last_finished().create_views()
    _write_or_show(lake.spark.sql(arguments.statement), arguments.output)


def _list(_arguments: argparse.Namespace) -> dict:
    """List the predefined queries and their descriptions."""
    return {name: query.__doc__ for name, query in get_all_queries().items()}


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("cartstrata").getOrCreate()


def _open_lake(arguments: argparse.Namespace, data_dir: str | None = None) -> Lake:
    spark = _get_spark_session()
    layers = Layers(*(getattr(arguments, layer) for layer in LAYER_ORDER))
    return Lake(
        spark, arguments.lake, layers, Extract(spark, data_dir) if data_dir else None
    )


def _build_parser() -> argparse.ArgumentParser:
    layer_options = argparse.ArgumentParser(add_help=False)
    for layer in LAYER_ORDER:
        layer_options.add_argument(
            f"--{layer}", default=layer, help=f"folder name of the {layer} layer"
        )
    lake_options = argparse.ArgumentParser(add_help=False, parents=[layer_options])
    lake_options.add_argument(
        "--lake", required=True, help="root folder of the stored tables"
    )
    data_options = argparse.ArgumentParser(add_help=False)
    data_options.add_argument(
        "--data", required=True, help="folder of input tables, as <name>.parquet"
    )
    output_options = argparse.ArgumentParser(add_help=False)
    output_options.add_argument(
        "--output", help="a new folder for the result, as Parquet"
    )

    parser = argparse.ArgumentParser(prog="cartstrata")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(run=handler)
        return subparser

    refresh_parser = add_command("refresh", _run_refresh, lake_options)
    refresh_parser.add_argument(
        "--raw", required=True, help="folder with a feed=<table> per feed"
    )
    refresh_parser.add_argument(
        "--feed",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "PATH"),
        help="read a table from this file, folder or glob in the raw folder instead",
    )
    refresh_parser.add_argument(
        "--run-id", help="give the id of a stopped run to resume it"
    )
    refresh_parser.add_argument("--through", choices=LAYER_ORDER, default="golden")
    add_command("rollback", _run_rollback, lake_options).add_argument(
        "--run-id", required=True
    )
    add_command("edit", _run_edit, lake_options, data_options)
    add_command("load", _run_load, lake_options, data_options)
    stream_parser = add_command("stream", _run_stream, lake_options)
    stream_parser.add_argument("name", choices=_STREAMS)
    stream_parser.add_argument("--inbox", required=True, help="the folder to watch")
    stream_parser.add_argument(
        "--data", help="folder of input tables, for those the lake lacks"
    )
    stream_parser.add_argument(
        "--every", help="such as '1 minute'; without it, catch up and end"
    )
    add_command("reconcile", _run_reconcile, lake_options)
    add_command("publish", _run_publish, lake_options).add_argument(
        "--share", required=True
    )
    add_command("sql", _run_sql, lake_options, output_options).add_argument("statement")
    add_command("dashboards", _run_dashboards, lake_options, output_options)
    add_command("unused", _run_list_unused, lake_options).add_argument(
        "--keep-runs",
        type=int,
        default=2,
        help="how many of the latest refreshes stay readable",
    )
    query_parser = add_command("query", _run_query, layer_options, output_options)
    source_group = query_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--data", help="folder of input tables, as <name>.parquet"
    )
    source_group.add_argument(
        "--lake", help="stored layers, for a report, analysis or mining query"
    )
    query_parser.add_argument("name", choices=get_all_queries(), metavar="name")
    add_command("list", _list)
    return parser
