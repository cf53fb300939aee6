"""The command line: import raw files as input tables, or run a job and save its result."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from hearthlink.jobs import discover_jobs
from hearthlink.operators.downloads import DownloadRegistry
from hearthlink.session import get_session
from hearthlink.settings import DEFAULTS, Settings
from hearthlink.sources.raw_files import RAW_READERS, import_table
from hearthlink.storage.csv_files import publish_csv
from hearthlink.storage.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    jobs = discover_jobs()
    args = _build_parser(jobs).parse_args(argv)
    spark = get_session()
    with scratch_scope(spark):
        if args.command == "import":
            import_table(spark, args.table, args.source, args.data, dict(args.name))
        elif args.command == "register":
            DownloadRegistry(spark, args.data).enter_new(args.folder)
        else:
            _run_job(spark, jobs[args.command], args)


def _run_job(
    spark: SparkSession, job: Callable[..., DataFrame], args: argparse.Namespace
) -> None:
    job_kwargs = {}
    if _accepts_parameter(job, "out_dir"):
        job_kwargs["out_dir"] = args.out
    if _accepts_parameter(job, "settings"):
        aliases = dict(args.alias) or DEFAULTS.aliases
        pair_overlaps = args.pair_overlaps
        job_kwargs["settings"] = Settings(
            args.marker, aliases, pair_overlaps=pair_overlaps
        )
    path = f"{args.out}/results/{args.command}"
    publish_csv(job(spark, args.data, **job_kwargs), path).show()
    print(f"The whole result is in {path}")


def _accepts_parameter(job: Callable, parameter: str) -> bool:
    return parameter in inspect.signature(job).parameters


def _parse_pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} has no '='")
    return key, value


def _build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hearthlink", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--data", required=True, help="the folder of input tables")
    pair_opts = {"type": _parse_pair, "action": "append", "default": []}

    summary = "Enter the new files of a download folder, to be read where they lie."
    command = subparsers.add_parser("register", parents=[common], help=summary)
    command.add_argument("folder", help="the download folder")

    summary = inspect.getdoc(import_table).splitlines()[0]
    command = subparsers.add_parser("import", parents=[common], help=summary)
    command.add_argument("table", choices=RAW_READERS)
    command.add_argument("source", help="a raw file, or a folder of them")
    command.add_argument(
        "--name", **pair_opts, metavar="OURS=THEIRS", help="a column or JSON field"
    )

    for name, job in jobs.items():
        job_doc = inspect.getdoc(job)
        summary = job_doc.splitlines()[0]
        command = subparsers.add_parser(
            name, parents=[common], help=summary, description=job_doc
        )
        command.add_argument("--out", required=True, help="the folder to write to")
        if _accepts_parameter(job, "settings"):
            command.add_argument(
                "--marker", default=DEFAULTS.marker, help="the citation marker"
            )
            command.add_argument(
                "--alias", **pair_opts, metavar="CITED=OFFICIAL", help="a country"
            )
            command.add_argument(
                "--pair-overlaps", action="store_true", help="pair by years"
            )
    return parser
