"""Load, profile, verify and report on a retail-bank warehouse."""

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from ledgerloom import catalog, model
from ledgerloom.analytics.report import get_headline_metrics, write_business_report
from ledgerloom.plans.batch_load import load_batches
from ledgerloom.plans.dimension_merge import upsert_clients
from ledgerloom.plans.late_clients import release_quarantined_facts
from ledgerloom.plans.maintenance import maintain
from ledgerloom.plans.master_load import land_files, load_files
from ledgerloom.plans.rebooking import rebook, rebooking_log
from ledgerloom.profiling.report import write_profile
from ledgerloom.quality.constraints import audit_warehouse
from ledgerloom.runtime.files import Folder
from ledgerloom.runtime.scratch import materialize
from ledgerloom.runtime.session import start_session
from ledgerloom.warehouse.calendar import DEFAULT_CALENDAR, Calendar
from ledgerloom.warehouse.store import Warehouse

MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgerloom").setLevel(logging.INFO)
    return options.command(options) or 0


def _land(options: argparse.Namespace) -> None:
    """Land a folder of CSV files in Bronze, so that they can be profiled before a load."""
    warehouse = _open_warehouse(options)
    land_files(warehouse, options.delivery, options.load_id)
    _show(warehouse.row_counts([model.LANDING]))


def _profile(options: argparse.Namespace) -> None:
    """Profile the landed extract and write the report."""
    extract = (
        _open_existing_warehouse(options)
        .read(model.LANDING)
        .select(*model.EXTRACT_COLUMNS)
    )
    _show(write_profile(extract, options.report)["scorecard"])


def _load(options: argparse.Namespace) -> None:
    """Land, stage and load a folder of CSV files."""
    _show(load_files(_open_warehouse(options), options.delivery, options.load_id))


def _load_batches(options: argparse.Namespace) -> None:
    """Load pending dated batches."""
    warehouse = _open_warehouse(options)
    _show(
        load_batches(warehouse, _read_batches(warehouse, options)).orderBy(
            desc("batch_date")
        )
    )


def _load_incremental(options: argparse.Namespace) -> None:
    """Validate new dated batches, upsert clients and accounts, and append facts."""
    warehouse = _open_warehouse(options)
    _show(
        maintain(warehouse, _read_batches(warehouse, options)).orderBy(
            desc("batch_date")
        )
    )


def _merge_clients(options: argparse.Namespace) -> None:
    """Upsert clients from the landed extract into the client dimension."""
    warehouse = _open_existing_warehouse(options)
    _show(
        upsert_clients(warehouse, warehouse.read(model.LANDING))
        .groupBy("merge_action")
        .count()
    )


def _release_quarantined(options: argparse.Namespace) -> None:
    """Load quarantined facts whose client now exists in the client dimension."""
    warehouse = _open_existing_warehouse(options)
    release_quarantined_facts(warehouse)
    _show(warehouse.row_counts(model.FACTS))


def _reassign_unknown_accounts(options: argparse.Namespace) -> None:
    """Reassign transactions from the Unknown member to late-arriving accounts."""
    warehouse = _open_existing_warehouse(options)
    rebook(warehouse)
    _show(rebooking_log(warehouse).read().groupBy("action").count())


def _verify(options: argparse.Namespace) -> int:
    """Audit the star schema's keys, references and required columns; the exit status is 1 if any fail."""
    audit = materialize(
        audit_warehouse(_open_existing_warehouse(options).read), "audit"
    )
    _show(audit)
    return 0 if audit.filter(~col("passed")).isEmpty() else 1


def _report(options: argparse.Namespace) -> None:
    """Run the analytics queries and write the business report."""
    _show(
        get_headline_metrics(
            write_business_report(
                _open_existing_warehouse(options).star(options.as_of), options.report
            )
        )
    )


def _list_jobs(_: argparse.Namespace) -> None:
    """List the jobs available to `run`."""
    for package in catalog.PACKAGES:
        print(package)
        for name, job in catalog.get_package_jobs(package).items():
            print(f"  {name:32}{inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    """Run one job on a data folder, and show or write its result."""
    result = catalog.get_all_jobs()[options.job](
        start_session(options.master), options.data
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        _show(result)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerloom", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, such as local[*]; by default spark-submit's"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    parse_date = datetime.date.fromisoformat

    def add_command(
        name: str, handler: Callable, uses_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        if uses_warehouse:
            subparser.add_argument(
                "--warehouse", required=True, help="the warehouse's root folder"
            )
            subparser.add_argument(
                "--base", help="a data folder whose star schema the warehouse builds on"
            )
            subparser.add_argument(
                "--calendar",
                nargs=2,
                type=parse_date,
                metavar=("FIRST", "LAST"),
                help="the days accepted",
            )
            subparser.add_argument(
                "--check-widths",
                action="store_true",
                help="fail on text beyond its declared width",
            )
        return subparser

    for command_parser in (add_command("land", _land), add_command("load", _load)):
        command_parser.add_argument(
            "--delivery", required=True, help="the folder of CSV files"
        )
        command_parser.add_argument(
            "--load-id",
            help="a name for the delivery; repeat it to resume a stopped run",
        )
    for command_parser in (
        add_command("load-batches", _load_batches),
        add_command("maintain", _load_incremental),
    ):
        command_parser.add_argument(
            "--batches", required=True, help="Parquet rows with a batch_date"
        )
    add_command("merge-clients", _merge_clients)
    add_command("release", _release_quarantined)
    add_command("rebook", _reassign_unknown_accounts)
    add_command("profile", _profile).add_argument(
        "--report", required=True, help="the report's folder"
    )
    add_command("verify", _verify)
    report_parser = add_command("report", _report)
    report_parser.add_argument("--report", required=True, help="the report's folder")
    report_parser.add_argument(
        "--as-of",
        type=parse_date,
        help="the reference date; by default the latest transaction's",
    )
    add_command("jobs", _list_jobs, uses_warehouse=False)
    run_parser = add_command("run", _run, uses_warehouse=False)
    run_parser.add_argument("job", choices=list(catalog.get_all_jobs()), metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, help="a folder with one NAME.parquet per table"
    )
    run_parser.add_argument("--output", help="a new folder for the result as Parquet")
    return parser


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    calendar = Calendar(*options.calendar) if options.calendar else DEFAULT_CALENDAR
    return Warehouse(
        start_session(options.master),
        options.warehouse,
        options.base,
        calendar,
        options.check_widths,
    )


def _read_batches(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    return warehouse.spark.read.schema(model.BATCHES.schema).parquet(options.batches)


def _open_existing_warehouse(options: argparse.Namespace) -> Warehouse:
    """Open the warehouse, exiting if its root does not exist and no base is configured.

    Missing tables read as empty, so a mistyped path would otherwise silently return an empty result.
    """
    warehouse = _open_warehouse(options)
    if not (warehouse.base or Folder(warehouse.spark, warehouse.root).exists()):
        raise SystemExit(f"there is no warehouse at {warehouse.root}")
    return warehouse


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)
