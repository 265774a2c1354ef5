"""Command-line interface. Each command prints one JSON report and exits with 0 on success or 1 on failure."""

import argparse
import json
from collections.abc import Callable, Sequence
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from tallyhouse.functions.fields import DATE_FORMATS
from tallyhouse.jobs import catalog, compaction, dashboard, deliveries, load, retention
from tallyhouse.jobs.curated_store import CuratedTable
from tallyhouse.jobs.ledger_store import LedgerTable
from tallyhouse.plans.cleaning import clean_transactions
from tallyhouse.queries.registry import discover_queries
from tallyhouse.session import build_session
from tallyhouse.sources import snapshots
from tallyhouse.sources.keyed_table import ADDED
from tallyhouse.sources.raw_files import FILE_NAMES, read_raw_folder
from tallyhouse.streaming.alerts import RejectionAlerts
from tallyhouse.streaming.curated import (
    CuratedStream,
    CustomerVolumes,
    InventoryPosition,
    MonthlyApprovals,
)

Options = argparse.Namespace

SNAPSHOT_STREAM_CLASSES = {
    "curated": CuratedStream,
    "approvals": MonthlyApprovals,
    "volumes": CustomerVolumes,
    "inventory": InventoryPosition,
    "alerts": RejectionAlerts,
}


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    try:
        report = {"status": "success", **options.run(build_session(), options)}
    except (
        ValueError,
        RuntimeError,
        OSError,
        PySparkException,
        Py4JJavaError,
    ) as error:
        report = {"status": "error", "message": str(error)}
    print(json.dumps(report, ensure_ascii=False))
    return 0 if report["status"] == "success" else 1


def _run_load(spark: SparkSession, options: Options) -> dict:
    """Clean the delivery in the raw folder and add it to the processed folder as a snapshot."""
    return load.run_load(
        spark, options.raw, options.processed, options.files, options.date_formats
    )._asdict()


def _run_publish(spark: SparkSession, options: Options) -> dict:
    """Create or replace the SQL views and the cost function over the processed folder."""
    catalog.publish_views(spark, options.processed, options.namespace)
    return {
        "catalog": catalog.get_catalog_info(spark),
        "namespace": options.namespace,
        "views": catalog.VIEWS,
    }


def _run(spark: SparkSession, options: Options) -> dict:
    """Load a delivery, publish the views and query the four business metrics."""
    folders = options.raw, options.processed
    report = catalog.load_and_publish(
        spark, *folders, options.namespace, options.files, options.date_formats
    )
    metrics = [
        row.asDict()
        for row in sorted(
            catalog.query_business_metrics(spark, options.namespace).collect()
        )
    ]
    return {
        **report._asdict(),
        "catalog": catalog.get_catalog_info(spark),
        "answers": metrics,
    }


def _run_withdraw(spark: SparkSession, options: Options) -> dict:
    """Hide a snapshot from all readers. Defaults to the latest snapshot."""
    return {
        "withdrawn": snapshots.withdraw_snapshot(
            spark, options.processed, options.snapshot
        )
    }


def _run_restore(spark: SparkSession, options: Options) -> dict:
    """Restore a withdrawn snapshot."""
    snapshots.restore_snapshot(spark, options.processed, options.snapshot)
    return {"restored": options.snapshot}


def _compact(spark: SparkSession, options: Options) -> dict:
    """Compact the snapshots into one table of current and previously curated rows."""
    return {"kept_rows": compaction.compact_snapshots(spark, options.processed).count()}


def _run_erase(spark: SparkSession, options: Options) -> dict:
    """Erase inactive customers' contact details from every snapshot and move the originals to the discard folder."""
    return {
        "rewritten": retention.erase_inactive_contacts(
            spark, options.processed, options.discard, options.months
        )
    }


def _merge(spark: SparkSession, options: Options) -> dict:
    """Clean the delivery in the raw folder and merge it into a stored curated table."""
    table = CuratedTable(spark, options.output)
    delivery = read_raw_folder(spark, options.raw, options.files)
    version = table.merge_delivery(
        clean_transactions(delivery, date_formats=options.date_formats)
    )
    return {
        "version": version,
        "written_rows": table.change_feed(version, [ADDED]).count(),
    }


def _run_ledger(spark: SparkSession, options: Options) -> dict:
    """Update a stored cost ledger from the processed folder."""
    snapshot_df = snapshots.read_snapshots(spark, options.processed)
    restated_from = LedgerTable(spark, options.output).update(
        snapshot_df, options.since
    )
    return {"restated_from": restated_from and restated_from.isoformat()}


def _run_dashboard(spark: SparkSession, options: Options) -> dict:
    """Refresh all dashboard datasets."""
    snapshot_df = snapshots.read_snapshots(spark, options.processed)
    return {
        "datasets": list(
            dashboard.refresh_dashboard(
                snapshot_df, options.output, options.start, options.end
            )
        )
    }


def _run_backfill(spark: SparkSession, options: Options) -> dict:
    """Rebuild the curated table from a Parquet archive of landed deliveries."""
    archive_df = spark.read.parquet(options.archive)
    return {
        name: df.count()
        for name, df in deliveries.backfill(archive_df, options.output).items()
    }


def _run_stream(spark: SparkSession, options: Options) -> dict:
    """Incrementally update a table by streaming new snapshots from the processed folder."""
    job = SNAPSHOT_STREAM_CLASSES[options.table](spark, options.output)
    job.start(
        snapshots.stream_snapshots(spark, options.processed), every=options.every
    ).awaitTermination()
    return {"output_path": options.output}


def _run_query(spark: SparkSession, options: Options) -> dict:
    """Run a registered query on a folder of input tables and write its result as Parquet."""
    discover_queries()[options.name](spark, options.tables).write.parquet(
        options.output
    )
    return {"output_path": options.output}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *required_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in required_options:
            subparser.add_argument(f"--{option}", required=True)
        return subparser

    run_parser = add_command("run", _run, "raw", "processed")
    for load_parser in (
        run_parser,
        add_command("load", _run_load, "raw", "processed"),
        add_command("merge", _merge, "raw", "output"),
    ):
        load_parser.add_argument(
            "--files",
            nargs=3,
            default=FILE_NAMES,
            metavar=("HEADERS", "DETAILS", "CUSTOMERS"),
        )
        load_parser.add_argument(
            "--date-formats",
            nargs="+",
            default=DATE_FORMATS,
            help="such as yyyy-M-d or d/M/yyyy",
        )
    for publish_parser in (
        run_parser,
        add_command("publish", _run_publish, "processed"),
    ):
        publish_parser.add_argument("--namespace", default=catalog.DEFAULT_NAMESPACE)
    add_command("withdraw", _run_withdraw, "processed").add_argument("--snapshot")
    add_command("restore", _run_restore, "processed", "snapshot")
    add_command("compact", _compact, "processed")
    erase_parser = add_command("erase", _run_erase, "processed", "discard")
    erase_parser.add_argument("--months", type=int, default=retention.RETENTION_MONTHS)
    add_command("backfill", _run_backfill, "archive", "output")

    ledger_parser = add_command("ledger", _run_ledger, "processed", "output")
    ledger_parser.add_argument(
        "--since",
        type=date.fromisoformat,
        help="the earliest transaction date in the new snapshots",
    )
    dashboard_parser = add_command("dashboard", _run_dashboard, "processed", "output")
    for flag in ("--start", "--end"):
        dashboard_parser.add_argument(
            flag, type=date.fromisoformat, metavar="YYYY-MM-DD"
        )
    stream_parser = add_command("stream", _run_stream, "processed", "output")
    stream_parser.add_argument("table", choices=SNAPSHOT_STREAM_CLASSES)
    stream_parser.add_argument(
        "--every",
        help="keep running with a batch at this interval, such as '5 minutes'",
    )
    query_parser = add_command("query", _run_query, "tables", "output")
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of: %(choices)s"
    )
    return parser
