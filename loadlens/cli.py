"""Command line for the download, refresh, merge and streaming jobs and for the ready-made queries."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from loadlens.jobs import download, merge, refresh, upload, widen, withdraw
from loadlens.operators import cleaning, load_audit, widening
from loadlens.plans import catalog
from loadlens.session import build_session
from loadlens.settings import DEMAND, LOOKBACK_YEARS, Settings
from loadlens.sources import landing, manifests, tables
from loadlens.sources.live import Connection, LiveSource
from loadlens.sources.paging import ScanOptions
from loadlens.sources.warehouse import Warehouse
from loadlens.storage import materialize
from loadlens.streaming import monitors, readings, runner

ACCESS_KEY_VARIABLE = "LOADLENS_ACCESS_KEY"

# Each streaming job with the reader of its input. Judging streams also need medians fixed beforehand.
STREAMING_JOBS = {
    "ingest": (runner.stream_landing, readings.ingest_raw),
    "audit": (runner.stream_raw, monitors.audit_loads),
    "latest": (runner.stream_raw, readings.latest_readings),
    "coverage": (runner.stream_raw, monitors.coverage),
    "forecasts": (runner.stream_raw, readings.forecast_match),
}
QUALITY_STREAMING_JOBS = {
    "alerts": (runner.stream_landing, monitors.quality_alerts),
    "daily": (runner.stream_raw, readings.daily_rollup),
}


def _build_settings(args: argparse.Namespace) -> Settings:
    return Settings(
        **{setting.name: getattr(args, setting.name) for setting in fields(Settings)}
    )


def _build_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), args.namespace, args.location)


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _connection(args: argparse.Namespace) -> Connection:
    # An argument would show the key in process listings and shell history.
    if not (access_key := os.environ.get(ACCESS_KEY_VARIABLE)):
        raise SystemExit(f"set {ACCESS_KEY_VARIABLE} to the source's access key")
    return Connection(
        args.endpoint, access_key, requests_per_second=args.requests_per_second
    )


def _download(args: argparse.Namespace) -> None:
    """Download hourly records from the paged source into a landing folder."""
    connection = _connection(args)
    options = ScanOptions(
        args.regions, args.kind, cleaning.lookback_start(args.run_date, args.years)
    )
    if args.trial:
        options = options.trial(args.total_code)
    source = LiveSource(build_session(), connection, options, args.download_id)
    progress = (download.resume if args.resume else download.download)(
        source, args.landing
    )
    progress = progress.filter("in_latest_run")
    _write_or_show(progress.drop("run", "in_latest_run", "last_request_id"), args)
    if not progress.filter("status = 'failed'").isEmpty():
        raise SystemExit("some series failed; run again with --resume")


def _check(args: argparse.Namespace) -> None:
    """List a landing folder, empty files included, and check it against its manifests."""
    _write_or_show(
        upload.check_upload(build_session(), args.landing).orderBy(
            "status", "file_path"
        ),
        args,
    )


def _refresh(args: argparse.Namespace) -> None:
    """Replace all seven tables from a landing folder and show the growth leaderboard."""
    warehouse = _build_warehouse(args)
    history = warehouse.spark.read.parquet(args.history) if args.history else None
    options = {"pattern": args.pattern, "adopt_new_fields": args.adopt_new_fields}
    report = refresh.full_refresh(
        warehouse, args.landing, _build_settings(args), history, **options
    )
    _write_or_show(report.leaderboard, args)


def _rebuild(args: argparse.Namespace) -> None:
    """Finish or update the six derived tables from the stored raw table."""
    warehouse = _build_warehouse(args)
    refresh.rebuild_from_stored(warehouse, _build_settings(args))
    _write_or_show(refresh.control_totals(warehouse), args)


def _merge(args: argparse.Namespace) -> None:
    """Merge a folder of new landing files into the derived tables and list the restated months."""
    warehouse = _build_warehouse(args)
    landed = landing.read_with_rescue(
        warehouse.spark, args.landing, pattern=args.pattern
    )
    _write_or_show(
        merge.incremental_refresh(
            warehouse, landed, args.load_id, _build_settings(args)
        ),
        args,
    )


def _widen(args: argparse.Namespace) -> None:
    """Add a landing folder to the raw table, with the source's new fields as columns, and name those."""
    print(
        *widening.get_promoted_columns(
            widen.load_with_schema_evolution(
                _build_warehouse(args), args.landing, datetime.now(UTC)
            )
        ),
        sep="\n",
    )


def _withdraw(args: argparse.Namespace) -> None:
    """Take faulty files back out of all tables and list the restated months."""
    warehouse = _build_warehouse(args)
    settings = _build_settings(args)
    files = warehouse.spark.createDataFrame(
        [(name,) for name in args.files], "source_file string"
    )
    withdraw.withdraw_files(warehouse, files, settings)
    _write_or_show(merge.update_reports(warehouse, settings), args)


def _compact(args: argparse.Namespace) -> None:
    """Fold merged and streamed changes into their tables, and list the folders that are no longer used."""
    warehouse = _build_warehouse(args)
    for table in vars(tables).values():
        if isinstance(table, tables.Table) and warehouse.exists(table):
            warehouse.compact(table)
            for folder in warehouse.unused_folders(table):
                print(folder)


def _reconcile(args: argparse.Namespace) -> None:
    """Check the stored raw table against the manifests in a landing folder, mismatches first."""
    warehouse = _build_warehouse(args)
    entries = manifests.manifest_entries(
        manifests.read_manifests(warehouse.spark, args.landing)
    )
    checked = load_audit.reconcile_manifest(warehouse.read(tables.RAW), entries)
    _write_or_show(checked.orderBy("counts_match", "folder", "region_code"), args)


def _stream(args: argparse.Namespace) -> None:
    """Run a streaming job until it has caught up, or for good."""
    warehouse = _build_warehouse(args)
    read, job = {**STREAMING_JOBS, **QUALITY_STREAMING_JOBS}[args.job]
    rows = read(warehouse.spark, args.input)
    if args.job in STREAMING_JOBS:
        writer = job(rows, warehouse)
    elif args.history:
        medians = cleaning.compute_positive_medians(
            cleaning.get_latest_readings(warehouse.spark.read.parquet(args.history))
        )
        writer = job(rows, materialize(medians), warehouse, _build_settings(args))
    else:
        raise SystemExit(
            f"{args.job} needs --history to take each region's median from"
        )
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        runner.catch_up(writer)


def _query(args: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of input tables."""
    query = catalog.queries()[args.name]
    offered = {"settings": _build_settings(args), "run_date": args.run_date}
    options = {
        name: value
        for name, value in offered.items()
        if name in inspect.signature(query).parameters
    }
    _write_or_show(query(build_session(), args.data_dir, **options), args)


def _list(_args: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in catalog.queries().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _build_parent_parsers() -> tuple[argparse.ArgumentParser, argparse.ArgumentParser]:
    """The options of every job, and those that name a warehouse."""
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )
    common.add_argument(
        "--rows", type=int, default=20, help="rows to show without --output"
    )
    for name, default in vars(Settings()).items():
        flag = f"--{name.replace('_', '-')}"
        if isinstance(default, bool):
            common.add_argument(flag, action="store_true")
        else:
            parse = date.fromisoformat if isinstance(default, date) else type(default)
            common.add_argument(
                flag, type=parse, default=default, help="default: %(default)s"
            )

    stored = argparse.ArgumentParser(add_help=False)
    stored.add_argument(
        "--namespace", required=True, help="the catalog namespace of the tables"
    )
    stored.add_argument(
        "--location", help="the folder of the tables, if not the catalog's own"
    )
    return common, stored


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loadlens", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    common, stored = _build_parent_parsers()

    def command(
        run: Callable[[argparse.Namespace], None], *parents: argparse.ArgumentParser
    ) -> Callable:
        subparser = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, parents=parents
        )
        subparser.set_defaults(run=run)
        return subparser.add_argument

    option = command(_download, common)
    option("--endpoint", required=True, help="the source's URL without a query")
    option("--regions", required=True, nargs="+")
    option("--landing", required=True)
    option("--download-id", required=True, type=int, help="names the download's folder")
    option("--kind", default=DEMAND)
    option("--years", type=int, default=LOOKBACK_YEARS)
    option("--requests-per-second", type=float, default=Connection.requests_per_second)
    option(
        "--trial", action="store_true", help="read one page of the total series only"
    )
    option(
        "--resume",
        action="store_true",
        help="continue the series that are not complete",
    )

    option = command(_check, common)
    option("--landing", required=True)

    option = command(_refresh, common, stored)
    option("--landing", required=True)
    option("--pattern", default=landing.DATA_FILES, help="the names of the data files")
    option(
        "--history",
        help="Parquet files of raw rows loaded earlier, kept outside the warehouse",
    )
    option(
        "--adopt-new-fields",
        action="store_true",
        help="make rescued fields columns of the raw table",
    )

    command(_rebuild, common, stored)

    option = command(_merge, common, stored)
    option("--landing", required=True)
    option("--pattern", default=landing.DATA_FILES, help="the names of the data files")
    option("--load-id", required=True, help="names this load in the quarantine table")

    option = command(_widen, stored)
    option("--landing", required=True)

    option = command(_withdraw, common, stored)
    option("files", nargs="+", help="paths as in the raw table's source_file")

    command(_compact, stored)

    option = command(_reconcile, common, stored)
    option("--landing", required=True)

    option = command(_stream, common, stored)
    option("job", choices=[*STREAMING_JOBS, *QUALITY_STREAMING_JOBS])
    option(
        "--input", required=True, help="the landing folder or the raw table's folder"
    )
    option(
        "--history", help="Parquet files of raw rows to take each region's median from"
    )
    option("--every", help="keep running with this interval, such as '5 minutes'")

    option = command(_query, common)
    option("name", choices=catalog.queries(), metavar="name")
    option("--data-dir", required=True)

    command(_list)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("loadlens").setLevel(logging.INFO)
    args.run(args)
