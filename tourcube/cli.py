"""Command-line interface for running the refresh pipeline, a single step, or any other job."""

import argparse
import datetime
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tourcube.datasets import DATASETS, Dataset
from tourcube.jobs import all_jobs
from tourcube.plans.refresh import STEPS, Refresh
from tourcube.plans.workspace import NAMESPACES, Workspace
from tourcube.session import session_builder

# Parsers for job parameter types whose constructors cannot parse a command-line string.
_TYPE_PARSERS: dict[type, Callable[[str], object]] = {
    bool: lambda text: {"true": True, "false": False}[text.lower()],
    datetime.date: datetime.date.fromisoformat,
    datetime.datetime: datetime.datetime.fromisoformat,
    Dataset: lambda text: {dataset.name: dataset for dataset in DATASETS}[text],
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    if args.command == "jobs":
        for name, job_func in all_jobs().items():
            print(f"{name:32}{_get_docstring_summary(job_func)}")
    elif args.command == "run":
        _run_job(parser, args)
    elif args.command == "refresh":
        _build_refresh(args).run(resume=args.resume)
    else:
        _build_refresh(args).run_step(args.command)


def _build_parser() -> argparse.ArgumentParser:
    input_parser = argparse.ArgumentParser(add_help=False)
    input_parser.add_argument(
        "--source", required=True, help="folder with NAME.csv or NAME.parquet"
    )
    input_parser.add_argument(
        "--backup", help="folder with backup copies (default: SOURCE/backup)"
    )
    workspace_parser = argparse.ArgumentParser(add_help=False)
    workspace_parser.add_argument(
        "--root", required=True, help="folder for everything that is written"
    )
    workspace_parser.add_argument(
        "--raw-lake", help="where the raw zone is (default: ROOT/lake)"
    )
    workspace_parser.add_argument(
        "--processed-lake", help="where the processed zone is (default: ROOT/lake)"
    )
    for layer, namespace in NAMESPACES.items():
        workspace_parser.add_argument(
            f"--{layer}-namespace", default=namespace, help="default: %(default)s"
        )

    parser = argparse.ArgumentParser(prog="tourcube", description=__doc__)
    parser.set_defaults(source=None, backup=None)
    subparsers = parser.add_subparsers(dest="command", required=True)
    refresh_parser = subparsers.add_parser(
        "refresh",
        parents=[input_parser, workspace_parser],
        help=_get_docstring_summary(Refresh.run),
    )
    refresh_parser.add_argument(
        "--resume", action="store_true", help="go on after a failed refresh"
    )
    for step in STEPS:
        parents = (
            [input_parser, workspace_parser] if step == "ingest" else [workspace_parser]
        )
        subparsers.add_parser(
            step, parents=parents, help=_get_docstring_summary(getattr(Refresh, step))
        )
    subparsers.add_parser("jobs", help="List the jobs that 'run' can start.")
    run_parser = subparsers.add_parser("run", help="Run one job.")
    run_parser.add_argument("job")
    run_parser.add_argument(
        "--source", required=True, help="folder with input tables or stored marts"
    )
    run_parser.add_argument(
        "--root", help="folder for what the job stores (default: a new shared one)"
    )
    run_parser.add_argument(
        "--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter"
    )
    run_parser.add_argument(
        "--output", help="new Parquet folder for the result (default: show the top)"
    )
    return parser


def _get_docstring_summary(func: Callable[..., object]) -> str:
    return (inspect.getdoc(func) or "").partition("\n")[0]


def _run_job(parser: argparse.ArgumentParser, args: argparse.Namespace) -> None:
    job_func = all_jobs().get(args.job)
    if job_func is None:
        parser.error(f"unknown job '{args.job}'; 'tourcube jobs' lists them")
    overrides = [*args.set, f"root={args.root}"] if args.root else args.set
    try:
        job_kwargs = _parse_job_kwargs(job_func, overrides)
    except ValueError as error:
        parser.error(str(error))
    result_df = job_func(_get_or_create_session(), args.source, **job_kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _parse_job_kwargs(
    job_func: Callable[..., DataFrame], overrides: Sequence[str]
) -> dict[str, object]:
    """Parse `NAME=VALUE` strings into keyword arguments using the job's type annotations."""
    param_types = {
        name: (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
        for name, parameter in list(inspect.signature(job_func).parameters.items())[2:]
    }
    job_kwargs = {}
    for override in overrides:
        name, _, text = override.partition("=")
        if name not in param_types:
            raise ValueError(
                f"no parameter '{name}'; the job has: {', '.join(param_types) or 'none'}"
            )
        try:
            job_kwargs[name] = _TYPE_PARSERS.get(param_types[name], param_types[name])(
                text
            )
        except (KeyError, ValueError):
            raise ValueError(
                f"'{text}' is not a valid {param_types[name].__name__} for {name}"
            ) from None
    return job_kwargs


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or session_builder().getOrCreate()


def _build_refresh(args: argparse.Namespace) -> Refresh:
    namespaces = {layer: getattr(args, f"{layer}_namespace") for layer in NAMESPACES}
    workspace = Workspace(
        _get_or_create_session(),
        args.root,
        namespaces,
        args.raw_lake,
        args.processed_lake,
    )
    return Refresh(workspace, args.source, args.backup)
