"""Command-line interface: one subcommand per job or query, with its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from spotcast.plans import (
    audits,
    backtests,
    baselines,
    exploration,
    forecasts,
    history,
    hourly_series,
    live_frames,
    prices,
    reports,
    searches,
    selection,
    training,
)
from spotcast.session import build_session
from spotcast.sources.tables import read_live_feeds, read_table
from spotcast.streaming import features, feeds
from spotcast.streaming import forecasts as forecast_streams
from spotcast.streaming.upsert import Landing

_JOB_MODULES = (
    *(history, prices, audits, hourly_series, exploration),
    *(baselines, searches, training, selection),
    *(live_frames, forecasts, backtests, reports),
    *(feeds, forecast_streams, features),
)

_ARGPARSE_KWARGS_BY_TYPE = {
    int: {"type": int},
    bool: {"action": "store_true"},
    Sequence[str]: {"nargs": "+"},
}

# Table parameters are passed on the command line as directory paths.
_INPUT_LOADERS = {
    "landing": lambda spark, path: Landing(path),
    "runs": lambda spark, path: read_table(spark, path, "fetch_runs"),
    "feeds": read_live_feeds,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line, then show or save its result."""
    jobs = list_jobs()
    options = vars(_build_parser(jobs).parse_args(argv))
    job_name, num_rows, output_path = (
        options.pop(key) for key in ("job", "show", "save")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spotcast").setLevel(logging.INFO)

    spark = build_session(f"spotcast {job_name}")
    for key in options.keys() & _INPUT_LOADERS.keys():
        options[key] = _INPUT_LOADERS[key](spark, options[key])
    result_df = jobs[job_name](spark, **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=False)


def list_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose first parameter is a ``SparkSession``."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(function.__annotations__.values())) is SparkSession
    }


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="spotcast", description="Electricity price forecasting."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            required = parameter.default is inspect.Parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation, {}),
                required=required,
                default=parameter.default,
                help=None if required else "default: %(default)s",
            )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder instead"
        )
    return parser
