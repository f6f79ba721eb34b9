"""Command-line interface: `foldsmith list` and `foldsmith run JOB --data DIR --output DIR`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from typing import Any

from foldsmith.catalog import discover_jobs
from foldsmith.session import build_session
from foldsmith.sources.outputs import JobOutput


def _parse_setting(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not NAME=JSON, like rounds=500 or trees=null"
        ) from None


def _build_parser(job_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="foldsmith")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every job and what it does")
    run_parser = subparsers.add_parser("run", help="run one job and write its result")
    run_parser.add_argument("job", choices=job_names, metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, help="the folder that holds the job's input"
    )
    run_parser.add_argument(
        "--output", required=True, help="the job writes into <output>/<job>"
    )
    run_parser.add_argument(
        "--master", help="for example local[8]; leave it out under spark-submit"
    )
    run_parser.add_argument(
        "--set",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=JSON",
        help="a job parameter",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    jobs = discover_jobs()
    parser = _build_parser(list(jobs))
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:34} {inspect.getdoc(job).splitlines()[0]}")
        return

    job, job_kwargs = jobs[args.job], dict(args.set)
    parameters = list(inspect.signature(job).parameters)[2:]
    if unknown := sorted(set(job_kwargs) - set(parameters)):
        parser.error(f"{args.job} has no parameters {unknown}; it takes {parameters}")
    if "output_dir" in parameters:
        job_kwargs["output_dir"] = args.output

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("foldsmith").setLevel(logging.INFO)
    spark = build_session(args.master)
    JobOutput(spark, args.job, args.output).write_table(
        "result", job(spark, args.data, **job_kwargs)
    ).show()
