"""Command-line interface. See ``python -m postsieve --help``."""

import argparse
import inspect
import logging
import sys
import time
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, datetime
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

from postsieve import plans
from postsieve.live.clients import DnsClient, FeedClient
from postsieve.live.polling import Pacing
from postsieve.operators.catalogue import SERVICE_TYPES, VERIFICATIONS
from postsieve.plans.build import BuildOptions, FeedWithoutResult, build_lists
from postsieve.plans.catalogue import (
    Verification,
    catalogue_upsert,
    edit_and_verify,
    edit_document,
    verify_files,
    verify_local_files,
)
from postsieve.plans.live import dns_resolve_live, feed_fetch_live
from postsieve.session import session_builder
from postsieve.sources.json_objects import NoJsonObject
from postsieve.sources.tables import SCHEMAS
from postsieve.storage.folders import Folder
from postsieve.storage.tables import save_table

log = logging.getLogger("postsieve")


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: the public ``plans`` functions that require only a session and a data directory."""
    jobs_by_name = {}
    for module in (
        import_module(info.name)
        for info in iter_modules(plans.__path__, f"{plans.__name__}.")
    ):
        for name, function in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(function)
            required = [
                p.name for p in signature.parameters.values() if p.default is p.empty
            ]
            if (
                required == ["spark", "data_dir"]
                and signature.return_annotation is DataFrame
                and name[0] != "_"
            ):
                jobs_by_name[name] = function
    return jobs_by_name


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    log.setLevel(logging.WARNING if getattr(args, "quiet", False) else logging.INFO)
    if args.command == "jobs":
        for name, job in sorted(jobs().items()):
            print(f"{name:28}{job.__doc__.splitlines()[0].replace('``', '')}")
        return 0
    try:
        return args.action(
            SparkSession.getActiveSession() or session_builder().getOrCreate(), args
        )
    except NoJsonObject as error:
        log.error("%s Nothing was changed.", error)
        return 2


def _build(spark: SparkSession, args: argparse.Namespace) -> int:
    option_names = {option.name for option in fields(BuildOptions)}
    options = BuildOptions(
        **{name: value for name, value in vars(args).items() if name in option_names}
    )
    try:
        return 0 if build_lists(spark, args.data, args.out, options).published else 1
    except FeedWithoutResult as error:
        log.error("%s", error)
        return 2


def _verify(spark: SparkSession, args: argparse.Namespace) -> int:
    return _report_verification(
        verify_files(
            spark,
            args.data,
            args.out,
            args.only != "host-files",
            args.only != "catalogues",
        )
    )


def _verify_file(spark: SparkSession, args: argparse.Namespace) -> int:
    file_param = "catalogue_file" if args.file.endswith(".json") else "host_file"
    return _report_verification(verify_local_files(spark, **{file_param: args.file}))


def _report_verification(result: Verification) -> int:
    if not result.all_valid:
        result.errors.show(truncate=60)
    return 0 if result.all_valid else 1


def _edit(spark: SparkSession, args: argparse.Namespace) -> int:
    stdin_text = sys.stdin.read() if args.stdin else None
    edit = (
        time.time_ns(),
        datetime.now(UTC),
        args.service,
        args.host,
        stdin_text,
        args.server,
        args.type,
        args.asks_for,
    )
    edits = spark.createDataFrame([edit], SCHEMAS["service_edits"])
    if args.out is None:
        return _edit_in_place(spark, args.data, edits)
    if args.data.endswith(".json"):
        services = edit_document(spark, args.data, edits, args.out)
    else:
        services = catalogue_upsert(spark, args.data, args.out, edits)
    services.where(services.service == args.service).show(truncate=False, vertical=True)
    return 0


def _edit_in_place(spark: SparkSession, document_path: str, edits: DataFrame) -> int:
    if not document_path.endswith(".json"):
        log.error(
            "Only a *.json document can be edited in place; name a folder with --out."
        )
        return 2
    _, edit_result = edit_and_verify(spark, document_path, [edits])
    new_errors = edit_result.errors.where("introduced")
    if new_errors.isEmpty():
        return 0
    new_errors.show(truncate=60)
    return 1


def _run(spark: SparkSession, args: argparse.Namespace) -> int:
    job = jobs()[args.job]
    result = job(
        spark,
        args.data,
        **(
            {"out_dir": args.out}
            if "out_dir" in inspect.signature(job).parameters
            else {}
        ),
    )
    if args.out is not None:
        result = save_table(result, Folder(spark, args.out) / "result")
    result.show(args.show, truncate=60)
    return 0


def _fetch(spark: SparkSession, args: argparse.Namespace) -> int:
    client = FeedClient(args.timeout, args.attempts)
    polling_config = Pacing(args.pause, args.max_fetches)
    log.info(
        "Landed %d payloads",
        feed_fetch_live(spark, args.data, args.out, client, polling_config).count(),
    )
    return 0


def _resolve(spark: SparkSession, args: argparse.Namespace) -> int:
    client = DnsClient(tuple(args.nameserver), args.port, args.timeout)
    log.info(
        "Landed %d answers",
        dns_resolve_live(spark, args.data, args.out, client, args.threads).count(),
    )
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="postsieve", description="Lists of throwaway e-mail domains, on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs that 'run' takes")

    def add_command(
        name: str, action: Callable, summary: str, out_required: bool = True
    ) -> Callable:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--data",
            required=True,
            metavar="DIR",
            help="the folder with the input tables",
        )
        subparser.add_argument(
            "--out", required=out_required, metavar="DIR", help="the folder to write to"
        )
        return subparser.add_argument

    add_arg = add_command(
        "build",
        _build,
        "build and publish the lists; the exit status is 1 if nothing changed",
    )
    add_arg(
        "--only-src",
        metavar="SRC",
        help="read just this source, and publish even if nothing changed",
    )
    add_arg(
        "--skip-src",
        metavar="SRC",
        action="append",
        default=[],
        help="leave a source out; may be repeated",
    )
    add_arg(
        "--no-scrape",
        dest="scrape",
        action="store_false",
        help="use only the first payload of each poll",
    )
    add_arg("--host-file", metavar="FILE", help="more throwaway hosts")
    add_arg(
        "--allow-file", metavar="FILE", help="an allow list in place of the remote one"
    )
    add_arg(
        "--grey-file", metavar="FILE", help="a grey list in place of the remote one"
    )
    add_arg(
        "--file-folder",
        metavar="DIR",
        help="the raw files of all file feeds, named <payload_id>.txt",
    )
    add_arg(
        "--keep-grey",
        action="store_true",
        help="strict mode: keep the grey hosts that feeds name",
    )
    add_arg(
        "--add-grey",
        action="store_true",
        help="also publish a strict file set with all grey hosts",
    )
    add_arg(
        "--verify-mx",
        action="store_true",
        help="also publish the hosts that can receive mail",
    )
    add_arg(
        "--list-no-mx",
        action="store_true",
        help="with --verify-mx, also write the hosts that cannot",
    )
    add_arg(
        "--source-map",
        action="store_true",
        help="also publish which source named which host",
    )
    add_arg(
        "--stem",
        default=BuildOptions.stem,
        metavar="NAME",
        help="what the names of the files start with",
    )
    add_arg(
        "--previous",
        metavar="DIR",
        help="compare with the plain list and hash files in this folder",
    )
    add_arg(
        "--export-to",
        metavar="DIR",
        help="also keep each published file there, as one plain file",
    )
    add_arg(
        "--quiet",
        action="store_true",
        help="skip the comparison with the last release and always publish",
    )
    add_arg(
        "--debug",
        action="store_true",
        help="fail without publishing if a feed gives no result",
    )

    add_arg = add_command(
        "verify",
        _verify,
        "check hand-kept files; the exit status is 1 if any is invalid",
        False,
    )
    add_arg("--only", choices=["catalogues", "host-files"])

    verify_file_parser = subparsers.add_parser(
        "verify-file", help="check one catalogue (*.json) or host list in the same way"
    )
    verify_file_parser.add_argument("file", metavar="FILE")
    verify_file_parser.set_defaults(action=_verify_file)

    add_arg = add_command(
        "edit",
        _edit,
        "add to one service of the catalogue in --out; --data may be a *.json document, which without --out is edited "
        "in place and verified, with the exit status 1 if that brought in an error",
        False,
    )
    add_arg("service", metavar="SERVICE")
    add_arg("--host", action="append", help="an address domain; may be repeated")
    add_arg("--server", action="append", help="a mail server; may be repeated")
    add_arg(
        "--stdin", action="store_true", help="read more address domains, one per line"
    )
    add_arg("--type", choices=SERVICE_TYPES)
    add_arg(
        "--asks-for", choices=VERIFICATIONS, help="how the service verifies a sign-up"
    )

    add_arg = add_command(
        "run", _run, "run any job; with --out its result is saved under 'result'", False
    )
    add_arg("job", choices=sorted(jobs()), metavar="JOB")
    add_arg(
        "--show", type=int, default=20, metavar="ROWS", help="how many rows to print"
    )

    add_arg = add_command(
        "fetch",
        _fetch,
        "poll the feeds and append their payloads to the tables in --out",
    )
    add_arg("--timeout", type=float, default=FeedClient.timeout_s, metavar="SECONDS")
    add_arg(
        "--attempts",
        type=int,
        default=FeedClient.attempts,
        help="tries for a request that times out",
    )
    add_arg(
        "--pause",
        type=float,
        default=Pacing.pause_s,
        metavar="SECONDS",
        help="between fetches from one site",
    )
    add_arg(
        "--max-fetches", type=int, help="per rotating site; 1 switches scraping off"
    )

    add_arg = add_command(
        "resolve",
        _resolve,
        "look up the listed hosts and append the answers to the log in --out",
    )
    add_arg(
        "--nameserver",
        action="append",
        default=[],
        metavar="ADDRESS",
        help="may be repeated",
    )
    add_arg("--port", type=int, default=DnsClient.port)
    add_arg("--timeout", type=float, default=DnsClient.timeout_s, metavar="SECONDS")
    add_arg("--threads", type=int, default=10, help="questions in flight per task")
    return parser
