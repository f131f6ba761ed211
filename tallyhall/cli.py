"""Command-line interface for listing jobs and running a job with a settings file."""

import argparse
import inspect
from collections.abc import Sequence

from tallyhall.jobs import all_jobs
from tallyhall.session import build_session
from tallyhall.settings import SettingsError, load_settings
from tallyhall.sources.export import SchemaError


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhall", description="Spark jobs for chat community statistics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show all jobs")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument(
        "job", choices=all_jobs(), metavar="JOB", help="a name from 'list'"
    )
    run_parser.add_argument(
        "settings",
        metavar="SETTINGS",
        help="a TOML file with data_dir, warehouse and as_of",
    )
    run_parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the result to this new folder instead of showing it",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in all_jobs().items():
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        return

    try:
        data_dir, settings = load_settings(args.settings)
        result_df = all_jobs()[args.job](build_session(), data_dir, settings)
    except (SettingsError, SchemaError) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(50, truncate=60)
