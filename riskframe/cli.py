"""Run a job from the command line: `python -m riskframe <job> --data <folder> [--output <folder>]`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from typing import Any

from riskframe.catalog import discover_jobs
from riskframe.session import build_session
from riskframe.settings import DEFAULTS, load_settings
from riskframe.sources.outputs import Outputs

_RESERVED_PARAMS = ("spark", "data_dir", "output_dir", "settings", "arrivals")


def _parse_option_value(text: str) -> Any:
    """Parse the value as JSON, falling back to the raw string."""
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    return [
        p
        for p in inspect.signature(job).parameters.values()
        if p.name not in _RESERVED_PARAMS
    ]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskframe", description="Credit-risk jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output",
            help="folder for results; by default a new one in spark.checkpoint.dir",
        )
        subparser.add_argument(
            "--models",
            help="output folder of the training run whose models are to be used",
        )
        subparser.add_argument(
            "--settings", help="TOML file that overrides the default settings"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="result rows to print"
        )
        for option in _get_job_options(job):
            flag = "--" + option.name.replace("_", "-")
            help_text = f"default: {json.dumps(option.default)}"
            subparser.add_argument(
                flag, type=_parse_option_value, default=option.default, help=help_text
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and write its result to the `<job>_result` table in the output directory."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("riskframe").setLevel(logging.INFO)
    job = discover_jobs()[args.job]
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    try:
        settings = load_settings(args.settings) if args.settings else DEFAULTS
        options["settings"] = settings.updated(
            models_dir=args.models or settings.models_dir
        )
        spark = build_session(args.master)
        outputs = Outputs(spark, args.output)
        if "output_dir" in inspect.signature(job).parameters:
            options["output_dir"] = outputs.folder
        result_df = outputs.write_table(
            f"{args.job}_result", job(spark, args.data, **options)
        )
    except (FileNotFoundError, ValueError) as error:
        print(f"riskframe {args.job}: {error}", file=sys.stderr)
        return 1
    result_df.show(args.show)
    print(f"Results are in {outputs.folder}")
    return 0
