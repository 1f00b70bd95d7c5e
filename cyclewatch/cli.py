"""Run a job from the command line. Options are generated from the job function's signature."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark.errors import PySparkException

from cyclewatch.jobs import JOBS
from cyclewatch.session import build_session, scratch

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job named in ``argv`` and return the exit code."""
    options = vars(_build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    rows_to_show = options.pop("show")
    result_dir = options.pop("save_result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cyclewatch").setLevel(logging.INFO)
    try:
        spark = build_session()
        with scratch(spark):
            result = job(spark, **options)
            if result_dir:
                result.write.parquet(result_dir)
            else:
                result.show(rows_to_show, truncate=60)
    except (
        ArithmeticError,
        LookupError,
        OSError,
        PySparkException,
        RuntimeError,
        ValueError,
    ) as error:
        logger.error("%s failed: %s", job.__name__, error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cyclewatch", description="Audit recurring billing cycles."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="folder of the warehouse to read")
        _add_job_options(subparser, job)
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows of the result to print",
        )
        subparser.add_argument(
            "--save-result",
            metavar="FOLDER",
            help="write the whole result to a new Parquet folder",
        )
    for name in ("audit_latest_cycle", "workbooks_to_reports"):
        subparsers.choices[name].set_defaults(strict=True)
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        param_type = parameter.annotation
        if get_origin(param_type) is UnionType:
            (param_type,) = set(get_args(param_type)) - {NoneType}
        if param_type is bool:
            kwargs = {"action": argparse.BooleanOptionalAction}
        elif get_origin(param_type) is Sequence:
            kwargs = {"type": get_args(param_type)[0], "nargs": "+"}
        elif get_origin(param_type) is Mapping:
            kwargs = {"type": json.loads, "metavar": "JSON"}
        else:
            kwargs = {"type": param_type}
        flag = "--" + parameter.name.replace("_", "-")
        parser.add_argument(
            flag, default=parameter.default, help="default: %(default)s", **kwargs
        )
