"""Run the jobs from a shell or a scheduler. The exit status is 0 only on success."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql.functions import bool_and

from quayside.filesystem import exists
from quayside.jobs.file_store import FileStore
from quayside.jobs.update import update_warehouse
from quayside.jobs.validation import validate
from quayside.jobs.warehouse import Warehouse
from quayside.model import DEFAULT_YEARS, FILE_GROUPS, FLOWS, MUNICIPAL, PRODUCT
from quayside.operators.filters import CODE_FILTER_COLUMNS, TradeFilter
from quayside.page import OFFICE_MONTHS, RECORD_LIMIT, display_sort_order, write_page
from quayside.plans import all_plans
from quayside.plans.quality import PUBLISHED_YEARS
from quayside.runtime import build_session
from quayside.sources.folder import FolderFiles
from quayside.sources.published import PublishedTables

_CHECK_RESULT_COLUMNS = ("ok", "all_ok")
_STAR_SCHEMA_TYPES = {
    "store": FileStore,
    "warehouse": Warehouse,
    "published": PublishedTables,
}


def _list(_: argparse.Namespace) -> bool:
    for name, plan in sorted(all_plans().items()):
        print(f"{name:30}{inspect.getdoc(plan)}")
    return True


def _run_query(args: argparse.Namespace) -> bool:
    """Run a named query. If it has check columns, succeed only if there are check results and all pass."""
    result = all_plans()[args.name](build_session(), args.data_dir)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.orderBy(*display_sort_order(result)).show(args.rows, truncate=40)
    return all(
        result.agg(bool_and(name)).first()[0]
        for name in _CHECK_RESULT_COLUMNS
        if name in result.columns
    )


def _run_update(args: argparse.Namespace) -> bool:
    spark = build_session()
    report = update_warehouse(
        FileStore(spark, args.store),
        FolderFiles(spark, args.csv_dir),
        groups=args.groups,
        years=args.years,
        force=args.force,
        skip_validation=args.skip_validation,
    )
    report.stages.drop("folder_id").show()
    report.folders.drop("folder_id").show()
    return report.ok


def _run_superseded(args: argparse.Namespace) -> bool:
    for folder in FileStore(build_session(), args.store).superseded_folders():
        print(folder)
    return True


def _run_refresh(args: argparse.Namespace) -> bool:
    rebuilt = Warehouse(build_session(), args.warehouse).refresh_enriched()
    print("rebuilt" if rebuilt else "up to date")
    return True


def _run_validate(args: argparse.Namespace) -> bool:
    tables = PublishedTables(build_session(), args.data_dir)
    validation = validate(
        {PRODUCT: tables.lines, MUNICIPAL: tables.municipal},
        tables.control_lines,
        args.years,
    )
    validation.checks.groupBy("dataset", "status").count().orderBy(
        "dataset", "status"
    ).show(50)
    return validation.ok


def _run_page(args: argparse.Namespace) -> bool:
    trade_filter = TradeFilter(
        **{field.name: getattr(args, field.name) for field in fields(TradeFilter)}
    )
    spark = build_session()
    if not exists(spark, args.tables):
        raise SystemExit(f"there is no folder {args.tables}")
    star_schema = _STAR_SCHEMA_TYPES[args.kind](spark, args.tables)
    write_page(
        star_schema,
        trade_filter,
        args.out,
        office_months=args.office_months,
        record_limit=args.record_limit,
    )
    return True


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quayside", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=handler)
        return subparser

    add_command("list", _list, "List the ready-made queries.")

    query_parser = add_command(
        "query", _run_query, "Run a ready-made query on a folder of published tables."
    )
    query_parser.add_argument("name", choices=sorted(all_plans()), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to a new folder as Parquet",
    )
    query_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show otherwise"
    )

    update_parser = add_command(
        "update",
        _run_update,
        "Load, validate and enrich the changed CSV files of a folder.",
    )
    update_parser.add_argument("csv_dir")
    update_parser.add_argument("store")
    update_parser.add_argument(
        "--groups", nargs="+", choices=FILE_GROUPS, default=FILE_GROUPS
    )
    update_parser.add_argument("--years", nargs="+", type=int, default=DEFAULT_YEARS)
    update_parser.add_argument("--skip-validation", action="store_true")
    update_parser.add_argument(
        "--force", action="store_true", help="load unchanged files too"
    )

    superseded_parser = add_command(
        "superseded",
        _run_superseded,
        "List the folders of a store that are no longer read.",
    )
    superseded_parser.add_argument("store")

    refresh_parser = add_command(
        "refresh",
        _run_refresh,
        "Rebuild a warehouse's enriched tables if they are stale.",
    )
    refresh_parser.add_argument("warehouse")

    validate_parser = add_command(
        "validate",
        _run_validate,
        "Check a folder of published tables against its control totals.",
    )
    validate_parser.add_argument("data_dir")
    validate_parser.add_argument(
        "--years", nargs="+", type=int, default=PUBLISHED_YEARS
    )

    page_parser = add_command(
        "page", _run_page, "Write every dashboard panel for one filter."
    )
    page_parser.add_argument("tables")
    page_parser.add_argument("out")
    page_parser.add_argument(
        "--kind",
        choices=_STAR_SCHEMA_TYPES,
        default="store",
        help="what the tables are",
    )
    page_parser.add_argument(
        "--office-months",
        type=int,
        default=OFFICE_MONTHS,
        help="the window of the office panels",
    )
    page_parser.add_argument(
        "--record-limit",
        type=int,
        default=RECORD_LIMIT,
        help="how many single records to list",
    )
    page_parser.add_argument("--flows", nargs="+", choices=FLOWS)
    for name in ("years", "months"):
        page_parser.add_argument(f"--{name}", nargs="+", type=int)
    for name in ("period-start", "period-end"):
        page_parser.add_argument(f"--{name}", type=int, metavar="YYYYMM")
    for name in CODE_FILTER_COLUMNS:
        page_parser.add_argument(f"--{name}", nargs="+", metavar="CODE")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)
    return 0 if args.action(args) else 1
