"""Command-line interface for running a feature selection job from a TOML file, or a built-in query."""

import argparse
import inspect
import logging
import pkgutil
import signal
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from lockstep import queries
from lockstep.plans.job_file import JobFile
from lockstep.session import start_session


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public ``(SparkSession, str) -> DataFrame`` functions in :mod:`lockstep.queries`, keyed by name."""
    queries_by_name = {}
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            is_public = function.__module__ == module.name and not name.startswith("_")
            if is_public and list(function.__annotations__.values()) == [
                SparkSession,
                str,
                DataFrame,
            ]:
                queries_by_name[name] = function
    return queries_by_name


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lockstep").setLevel(logging.INFO)
    # Schedulers stop jobs with SIGTERM. Handle it like Ctrl-C so that staged data is still cleaned up.
    previous_handler = signal.signal(signal.SIGTERM, signal.default_int_handler)
    try:
        args.command(args)
    finally:
        signal.signal(signal.SIGTERM, previous_handler)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lockstep", description="Choose the columns that best predict a label."
    )
    subparsers = parser.add_subparsers(required=True)

    select_parser = subparsers.add_parser(
        "select", help="run a selection job and write the path that it took"
    )
    select_parser.add_argument(
        "job_file",
        type=_job_file,
        help="TOML file with the source, segment, periods and metric",
    )
    select_parser.set_defaults(command=_select)

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query on the rate-lock book"
    )
    query_parser.add_argument(
        "query", type=_query, help="its name; 'lockstep list' shows them all"
    )
    query_parser.add_argument(
        "data_dir", help="the folder of the book's Parquet tables"
    )
    query_parser.add_argument(
        "--output",
        help="a new folder for the whole result as Parquet; without it, rows are shown",
    )
    query_parser.set_defaults(command=_run_query)

    subparsers.add_parser(
        "list", help="say what each ready-made query answers"
    ).set_defaults(command=_list_queries)
    return parser


def _job_file(path: str) -> JobFile:
    try:
        return JobFile.load(path)
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(error) from error


def _query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    if query := get_builtin_queries().get(name):
        return query
    raise argparse.ArgumentTypeError(
        f"there is no query {name!r}; 'lockstep list' shows them all"
    )


def _select(args: argparse.Namespace) -> None:
    name = args.job_file.job.result_name
    steps = (
        args.job_file.run(start_session(name, args.job_file.session))
        .orderBy("step")
        .collect()
    )
    for segment, last_step in {
        step.asDict().get("segment_name", name): step for step in steps
    }.items():
        print(
            f"{segment}: score {last_step.score:.6f} after {last_step.step} steps with {', '.join(last_step.variables)}"
        )


def _run_query(args: argparse.Namespace) -> None:
    result = args.query(start_session(args.query.__name__), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(50, truncate=100)


def _list_queries(_: argparse.Namespace) -> None:
    print(
        "\n".join(
            f"{name:29}{query.__doc__}"
            for name, query in sorted(get_builtin_queries().items())
        )
    )
