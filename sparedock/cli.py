"""Command-line interface: ``python -m sparedock --help``. Jobs print their record as JSON and exit 1 on failure."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from sparedock.catalog import (
    SPARES,
    Catalog,
    LayoutSheet,
    NumberWidths,
    catalog_from_definitions,
    catalog_from_toml,
)
from sparedock.catalog.precedence import select_sheet_layouts, with_short_descriptions
from sparedock.functions.encoding import DEFAULT_ENCODING
from sparedock.operators.job_reports import get_latest_jobs
from sparedock.plans.archives import load_archive, preview_sync, sync_archives
from sparedock.plans.backfills import make_searchable, trim_column
from sparedock.plans.batch import load_batch, resume_batch
from sparedock.plans.compaction import compact_tables
from sparedock.plans.fetching import fetch_archives
from sparedock.plans.folders import load_folders, load_supplier
from sparedock.plans.loading import LoadOptions, Mode
from sparedock.plans.purging import purge_supplier
from sparedock.plans.replay import replay_quarantine
from sparedock.plans.restoring import restore_dump
from sparedock.runtime.files import Folder
from sparedock.runtime.session import get_session
from sparedock.sinks.bulk_text import write_bulk_text
from sparedock.sinks.database import Database, publish_tables
from sparedock.sinks.dumps import write_dump
from sparedock.sinks.job_log import Job
from sparedock.sinks.target import Target
from sparedock.sources.archives import DEFAULT_PATTERN


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = SparkSession.getActiveSession() or get_session()
    if args.command == "query":
        args.name(spark, args.dataset).write.parquet(args.output)
        return 0
    result = _run(args, Target(spark, args.target, _build_catalog(spark, args)))
    if isinstance(result, DataFrame):
        for row in result.toLocalIterator():
            print(json.dumps(row.asDict(), default=str))
    elif isinstance(result, Job):
        print(
            json.dumps(
                {
                    name: getattr(result, name)
                    for name in ("id", "status", "message", "progress", "errors")
                }
            )
        )
        return int(result.status != "completed")
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sparedock",
        description="Load supplier deliveries into a spares catalogue.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, help_text: str, *positional: str, loads_files: bool = False
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(name, help=help_text, description=help_text)
        for argument in positional:
            sub.add_argument(argument)
        _add_target_options(sub)
        if loads_files:
            _add_load_options(sub)
        return sub

    _add_selection_options(
        add_command(
            "fetch",
            "Copy archives from a share to the download folder.",
            "share",
            "downloads",
        )
    )

    _add_selection_options(
        sub := add_command(
            "sync",
            "Load the archives of a download folder.",
            "downloads",
            loads_files=True,
        )
    )
    _add_write_mode(sub).add_argument(
        "--dry-run", action="store_true", help="only list the archives"
    )

    _add_write_mode(
        add_command(
            "load-archive",
            "Load one archive by name.",
            "downloads",
            "name",
            loads_files=True,
        )
    )

    sub = add_command(
        "load-supplier",
        "Reload the supplier that a folder is named after.",
        "folder",
        loads_files=True,
    )
    sub.add_argument(
        "--no-purge",
        action="store_true",
        help="keep its rows and add only the missing ones",
    )

    sub = add_command(
        "load-folders", "Load several folders together.", loads_files=True
    )
    sub.add_argument("folders", nargs="+")
    sub.add_argument(
        "--mode", required=True, choices=[mode.name.lower() for mode in Mode]
    )

    sub = add_command(
        "batch", "Load every supplier of a landing folder.", "landing", loads_files=True
    )
    sub.add_argument(
        "--empty-first",
        action="store_true",
        help="empty all tables once instead of purging suppliers",
    )
    sub.add_argument(
        "--suppliers-per-step",
        type=int,
        help="publish so many at a time instead of all at once",
    )

    sub = add_command("resume", "Finish a stopped batch.")
    sub.add_argument("job_id", type=int)
    sub.add_argument(
        "--suppliers-per-step",
        type=int,
        help="publish so many at a time instead of all at once",
    )

    sub = add_command(
        "replay", "Insert the good rows of refused files from the quarantine."
    )
    sub.add_argument(
        "--job", type=int, dest="job_id", help="only the files that this job refused"
    )
    sub.add_argument(
        "--searchable",
        action="store_true",
        help="fill the search columns of the inserted rows",
    )

    add_command("purge", "Remove a supplier from all tables.", "supplier")
    add_command(
        "make-searchable",
        "Fill a supplier's normalised numbers and search tokens.",
        "supplier",
    )
    add_command(
        "trim", "Strip the spaces around a stored column's values.", "table", "column"
    )
    add_command(
        "compact",
        "Move adopted files into supplier partitions, and merge small and mostly purged writes.",
    )
    add_command("partitions", "Show the rows of each table's supplier partitions.")
    add_command(
        "export", "Write all tables as bulk-load text to a new folder.", "folder"
    )

    add_command(
        "dump", "Write all tables as a compressed SQL dump to a new folder.", "folder"
    )
    sub = add_command(
        "restore", "Fill empty tables from SQL dump files, plain or gzip-compressed."
    )
    sub.add_argument("paths", nargs="+")
    sub.add_argument(
        "--empty-first", action="store_true", help="replace the rows that are there"
    )

    sub = add_command("publish", "Publish all tables to a relational database.")
    sub.add_argument(
        "connection",
        help='JSON file such as {"url": ..., "properties": {"user": ..., "password": ...}}',
    )
    _add_write_mode(sub)

    sub = add_command("jobs", "Show the newest jobs, or one job.")
    sub.add_argument("--limit", type=int, default=50)
    sub.add_argument("--id", type=int, dest="job_id")

    sub = subparsers.add_parser("query", help="Run a ready-made query over a data set.")
    sub.add_argument(
        "name",
        type=_resolve_query,
        help="module and function in sparedock.queries, such as quality.release_diff",
    )
    sub.add_argument("dataset")
    sub.add_argument("output", help="a new folder for the result, as Parquet")
    return parser


def _resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(import_module(f"sparedock.queries.{module_name}"), function_name)
    except (ModuleNotFoundError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"there is no query {name}") from error


def _add_target_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("target and tables")
    group.add_argument("--target", required=True, help="the catalogue's root folder")
    group.add_argument(
        "--catalog", help="TOML file of tables and layouts, instead of the built-in one"
    )
    group.add_argument(
        "--columns",
        help="Parquet table of column definitions; lines may then follow their widths",
    )
    group.add_argument(
        "--layout-sheet", help="CSV sheet of offsets, which go before all other layouts"
    )
    group.add_argument(
        "--sheet-off", action="store_true", help="use the sheet for descriptions only"
    )
    group.add_argument(
        "--description-sheet-off",
        action="store_true",
        help="with --sheet-off, not for them either",
    )
    group.add_argument(
        "--short-descriptions",
        action="store_true",
        help="never read descriptions in the long form",
    )
    for type_name, width in vars(NumberWidths()).items():
        group.add_argument(
            f"--{type_name}-width",
            type=int,
            default=width,
            help=f"default: {width} characters",
        )


def _add_load_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("reading files")
    group.add_argument("--encoding", default=DEFAULT_ENCODING)
    group.add_argument(
        "--delimiter", help="read delimited instead of fixed-width files"
    )
    group.add_argument(
        "--keep-empty", action="store_true", help="store empty text instead of null"
    )
    group.add_argument(
        "--strict", action="store_true", help="fail on unknown tables and refused files"
    )
    group.add_argument(
        "--searchable",
        action="store_true",
        help="fill the search columns of the loaded rows",
    )
    group.add_argument(
        "--foreign-keys",
        action="store_true",
        help="refuse files with rows that have no parent row",
    )


def _add_selection_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--pattern", default=DEFAULT_PATTERN, help="glob for the archives' names"
    )
    parser.add_argument(
        "--limit", type=int, help="take only the first so many archives by name"
    )


def _add_write_mode(parser: argparse.ArgumentParser):
    """Add the write mode flags. One is required, so the catalog is never truncated by default."""
    mode_group = parser.add_mutually_exclusive_group(required=True)
    mode_group.add_argument(
        "--empty-first", action="store_true", help="replace the rows of all suppliers"
    )
    mode_group.add_argument(
        "--append", action="store_true", help="keep the rows that are there"
    )
    return mode_group


def _build_catalog(spark: SparkSession, args: argparse.Namespace) -> Catalog:
    """Build the catalog, giving precedence to layouts from the sheet. A missing sheet is treated as empty."""
    widths = NumberWidths(
        **{
            type_name: getattr(args, f"{type_name}_width")
            for type_name in vars(NumberWidths())
        }
    )
    catalog = (
        catalog_from_toml(Path(args.catalog).read_text(encoding="utf-8"))
        if args.catalog
        else SPARES
    )
    sheet = None
    if args.layout_sheet and Folder(spark, args.layout_sheet).exists():
        sheet = LayoutSheet.from_csv(spark, args.layout_sheet)
    elif args.layout_sheet:
        logging.warning("There is no layout sheet at %s.", args.layout_sheet)
    sheet_flags = {
        "use_sheet": not args.sheet_off,
        "descriptions_keep_sheet": not args.description_sheet_off,
    }
    catalog = with_short_descriptions(catalog) if args.short_descriptions else catalog
    if args.columns:
        columns_df = spark.read.parquet(args.columns)
        return catalog_from_definitions(
            columns_df, sheet, widths=widths, rules=catalog, **sheet_flags
        )
    return catalog.with_forms(select_sheet_layouts(sheet, widths, **sheet_flags))


def _build_load_options(args: argparse.Namespace) -> LoadOptions:
    flags = {
        name: getattr(args, name) for name in ("strict", "searchable", "foreign_keys")
    }
    return LoadOptions(args.encoding, args.delimiter, not args.keep_empty, **flags)


def _run(args: argparse.Namespace, target: Target) -> Job | DataFrame | None:
    match args.command:
        case "fetch":
            return fetch_archives(
                target,
                args.share,
                args.downloads,
                pattern=args.pattern,
                limit=args.limit,
            )
        case "sync" if args.dry_run:
            return preview_sync(
                target, args.downloads, pattern=args.pattern, limit=args.limit
            ).orderBy("fetch_order")
        case "sync":
            selection = {"pattern": args.pattern, "limit": args.limit}
            return sync_archives(
                target,
                args.downloads,
                empty_first=args.empty_first,
                options=_build_load_options(args),
                **selection,
            )
        case "load-archive":
            return load_archive(
                target,
                args.downloads,
                args.name,
                empty_first=args.empty_first,
                options=_build_load_options(args),
            )
        case "load-supplier":
            return load_supplier(
                target,
                args.folder,
                purge=not args.no_purge,
                options=_build_load_options(args),
            )
        case "load-folders":
            return load_folders(
                target,
                args.folders,
                Mode[args.mode.upper()],
                options=_build_load_options(args),
            )
        case "batch":
            batch_kwargs = {
                "empty_first": args.empty_first,
                "suppliers_per_step": args.suppliers_per_step,
            }
            return load_batch(
                target, args.landing, options=_build_load_options(args), **batch_kwargs
            )
        case "resume":
            return resume_batch(
                target, args.job_id, suppliers_per_step=args.suppliers_per_step
            )
        case "replay":
            return replay_quarantine(
                target, args.job_id, options=LoadOptions(searchable=args.searchable)
            )[0]
        case "purge":
            return purge_supplier(target, args.supplier)
        case "make-searchable":
            return make_searchable(target, args.supplier)
        case "trim":
            return trim_column(target, args.table, args.column)
        case "compact":
            return compact_tables(target)
        case "partitions":
            return target.partition_sizes().orderBy("table_name", "supplier")
        case "export":
            return write_bulk_text(target.read_all(), target.catalog, args.folder)
        case "dump":
            return write_dump(target.read_all(), target.catalog, args.folder)
        case "restore":
            return restore_dump(target, args.paths, empty_first=args.empty_first)
        case "publish":
            database = Database(
                **json.loads(Path(args.connection).read_text(encoding="utf-8"))
            )
            return publish_tables(
                target.read_all(),
                target.catalog,
                database,
                empty_first=args.empty_first,
            )
        case _:
            return get_latest_jobs(target.jobs.updates(), args.limit, args.job_id)
