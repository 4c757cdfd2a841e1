"""Command-line interface with one subcommand per scheduled or manually run job."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from sheafwork.plans.consolidation import Consolidation, parsed_once
from sheafwork.plans.editions import publish_edition, purge_withdrawn
from sheafwork.plans.handover import ingest_folder
from sheafwork.plans.incremental import refresh_changes
from sheafwork.plans.merges import add_release, update_file_facts
from sheafwork.plans.publishing import PublishError, PublishResult
from sheafwork.plans.refresh import refresh, with_stored_manifests
from sheafwork.plans.revising import RefreshNeeded
from sheafwork.plans.single_tables import refresh_tables
from sheafwork.queries import QUERIES, writes_tables
from sheafwork.session import build_session
from sheafwork.settings import DEFAULTS, Settings
from sheafwork.sources.inputs import Inputs, MissingInput
from sheafwork.sources.warehouse import Warehouse
from sheafwork.streaming.activity import (
    FilesAwaitingManifest,
    NightlyActivity,
    UploadSessions,
)
from sheafwork.streaming.catalog import FolderManifests, StorageTotals
from sheafwork.streaming.uploads import ManifestIngest, UploadValidation

log = logging.getLogger(__name__)

STREAM_JOBS = {
    "manifest_ingest": ManifestIngest,
    "upload_validation": UploadValidation,
    "folder_manifests": FolderManifests,
    "storage_totals": StorageTotals,
    "nightly_activity": NightlyActivity,
    "upload_sessions": UploadSessions,
    "files_awaiting_manifest": FilesAwaitingManifest,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return exit code 1 if an input is unusable or a table fails to publish."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return 0
    if (
        args.command == "query"
        and args.target
        and (len(args.names) > 1 or not writes_tables(args.names[0]))
    ):
        parser.error(
            "--target is for a single query that keeps tables; use --output to store results"
        )
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (MissingInput, FileNotFoundError, RefreshNeeded) as error:
        log.error("%s", error)
        return 1
    except PublishError as error:
        log.exception("%s", error)
        _print_result(error.result)
        return 1
    return 0


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = _get_warehouse(spark, args)
    source = (
        with_stored_manifests(spark, args.source, args.settings)
        if args.from_storage
        else args.source
    )
    if args.only:
        result = refresh_tables(source, warehouse, args.only, args.settings)
    elif args.incremental:
        result = refresh_changes(source, warehouse, args.settings).tables
    else:
        result = refresh(source, warehouse, args.settings)
    _print_result(result)


def _run_update_facts(spark: SparkSession, args: argparse.Namespace) -> None:
    inputs = Inputs(spark, args.source)
    update_file_facts(
        _get_warehouse(spark, args),
        inputs["file_catalog"],
        args.settings,
        inputs["catalog_changes"],
    )


def _run_add_release(spark: SparkSession, args: argparse.Namespace) -> None:
    releases = Consolidation(spark, args.source, args.settings).releases
    add_release(_get_warehouse(spark, args), releases, args.label, args.settings)


def _run_purge(spark: SparkSession, args: argparse.Namespace) -> None:
    purge_withdrawn(args.source, _get_warehouse(spark, args), args.settings)


def _run_edition(spark: SparkSession, args: argparse.Namespace) -> None:
    _print_result(
        publish_edition(args.source, _get_warehouse(spark, args), args.settings)
    )


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    listing = spark.read.parquet(args.listing) if args.listing else None
    ingest_folder(spark, args.source, args.target, args.settings, listing).groupBy(
        "malformed"
    ).count().show()


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job = STREAM_JOBS[args.job](spark, args.source, args.settings, args.target)
    job.watch(args.landing, args.interval).awaitTermination()
    job.result().show()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    source = (
        parsed_once(spark, args.source, args.settings)
        if args.parse_once
        else args.source
    )
    options = {"target": args.target} if args.target else {}
    for name in args.names:
        result = QUERIES[name](spark, source, args.settings, **options)
        if args.output:
            result.write.parquet(f"{args.output}/{name}")
        else:
            print(name)
            result.show(truncate=40)


def _get_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.target, args.database)


def _print_result(result: PublishResult) -> None:
    print(
        json.dumps(vars(result), indent=2, default=lambda error: type(error).__name__)
    )


def _load_settings(path: str) -> Settings:
    try:
        return Settings.from_json(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sheafwork", description="Consolidate CSV metadata manifests on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries")

    def add_command(
        name: str, handler: Callable, help_text: str, needs_target: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--source", required=True, help="folder of the input, or catalog:DATABASE"
        )
        subparser.add_argument(
            "--target",
            required=needs_target,
            help="folder of the tables that the job keeps",
        )
        subparser.add_argument(
            "--settings",
            type=_load_settings,
            default=DEFAULTS,
            help="JSON file of settings",
        )
        return subparser

    refresh_cmd = add_command("refresh", _run_refresh, "rebuild the published tables")
    refresh_cmd.add_argument(
        "--from-storage",
        action="store_true",
        help="read manifests at their catalog addresses",
    )
    scope_group = refresh_cmd.add_mutually_exclusive_group()
    scope_group.add_argument(
        "--incremental",
        action="store_true",
        help="parse only the manifests that changed",
    )
    scope_group.add_argument(
        "--only", nargs="+", metavar="COMPONENT", help="rebuild only these tables"
    )
    facts_cmd = add_command(
        "update-facts",
        _run_update_facts,
        "update sizes, checksums and addresses from the change feed",
    )
    release_cmd = add_command(
        "add-release", _run_add_release, "merge a new release into the published tables"
    )
    release_cmd.add_argument("label", help="the release's data_release")
    purge_cmd = add_command(
        "purge", _run_purge, "delete the records of participants who withdrew consent"
    )
    edition_cmd = add_command(
        "edition",
        _run_edition,
        "publish only the released records and those they descend from",
    )
    for publish_cmd in (refresh_cmd, facts_cmd, release_cmd, purge_cmd, edition_cmd):
        publish_cmd.add_argument(
            "--database", help="give the tables lasting names in this Spark database"
        )

    ingest_cmd = add_command(
        "ingest", _run_ingest, "parse a folder tree of manifest files"
    )
    ingest_cmd.add_argument(
        "--listing",
        help="Parquet table with the path of each file, which saves listing the tree",
    )

    stream_cmd = add_command("stream", _run_stream, "follow a feed of Parquet files")
    stream_cmd.add_argument("job", choices=STREAM_JOBS)
    stream_cmd.add_argument(
        "--landing", required=True, help="folder in which the feed's files arrive"
    )
    stream_cmd.add_argument(
        "--interval", help='keep running, with a batch every "5 minutes" or so'
    )

    query_cmd = add_command(
        "query",
        _run_query,
        "run queries, and show or store their results",
        needs_target=False,
    )
    query_cmd.add_argument("names", nargs="+", choices=QUERIES, metavar="NAME")
    query_cmd.add_argument(
        "--output", help="folder in which each result is written as new Parquet files"
    )
    query_cmd.add_argument(
        "--parse-once",
        action="store_true",
        help="parse the chosen manifests once for all queries",
    )
    return parser
