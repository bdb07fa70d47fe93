"""Run single jobs, or run the offline stages on a folder of CSV files and serve from them."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelwise.plans import (
    ingest,
    neighbours,
    offline,
    prediction,
    publishing,
    requests,
    scoring,
    statistics,
    streams,
    training,
)
from reelwise.session import start_session
from reelwise.sources.store import MissingTableError, TableStore
from reelwise.sources.tables import read_table

_JOB_MODULES = (
    ingest,
    statistics,
    training,
    prediction,
    neighbours,
    scoring,
    publishing,
    requests,
    offline,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in _JOB_MODULES for name in module.__all__
}

_JOB_OPTIONS = ("store", "now", "seed", "namespace")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, starting a Spark session if one is needed and none is given."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    if args.command == "describe":
        print(inspect.getdoc(JOBS[args.job]))
        return
    options = {
        name: value
        for name in _JOB_OPTIONS
        if (value := vars(args).get(name)) is not None
    }
    if args.command == "run":
        job_params = set(inspect.signature(JOBS[args.job]).parameters)
        if unsupported := set(options) - job_params:
            parser.error(f"{args.job} takes no --{min(unsupported)}")
        if "store" in options and "now" in job_params - set(options):
            parser.error(f"{args.job} dates what it stores, so --store needs --now")
    spark = spark or start_session()
    if "store" in options:
        options["store"] = TableStore(
            spark, args.store, args.store_format, buckets=args.buckets
        )
    try:
        result = _run_job(spark, args, options)
    except (FileNotFoundError, MissingTableError) as exc:
        parser.exit(1, f"{exc}\n")
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _run_job(spark: SparkSession, args: argparse.Namespace, options: dict) -> DataFrame:
    if args.command == "offline":
        return offline.run_stages(args.csv, stages=args.stages, **options)
    if args.command == "serve":
        return offline.serve(
            options["store"], read_table(spark, args.data, "user_requests")
        )
    if args.command == "score":
        return offline.score(
            options["store"], read_table(spark, args.data, "rating_events")
        )
    return JOBS[args.job](spark, args.data, **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelwise", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="say what each job does")

    describe = subparsers.add_parser("describe", help="say what one job returns")
    describe.add_argument(
        "job", choices=JOBS, metavar="job", help="a name from 'reelwise list'"
    )

    run = subparsers.add_parser("run", help="run one job on a folder of input tables")
    run.add_argument(
        "job", choices=JOBS, metavar="job", help="a name from 'reelwise list'"
    )
    run.add_argument("--data", required=True, help="the folder of input tables")
    run.add_argument(
        "--store", help="where the job keeps its tables (default: a temporary store)"
    )
    run.add_argument("--now", type=int, help="the present time in epoch seconds")
    run.add_argument("--seed", type=int, help="the seed for training")
    run.add_argument(
        "--namespace", help="where in the session's catalog the job keeps its tables"
    )

    stages = subparsers.add_parser(
        "offline", help="run or resume the stages from CSV to lists"
    )
    stages.add_argument(
        "--csv", required=True, help="the folder of delivered CSV files"
    )
    stages.add_argument(
        "--store", required=True, help="where the stages keep their tables"
    )
    stages.add_argument(
        "--now", required=True, type=int, help="the run's time in epoch seconds"
    )
    stages.add_argument(
        "--stages", nargs="+", choices=offline.STAGES, default=offline.STAGES
    )

    serve = subparsers.add_parser(
        "serve", help="answer user_requests from an offline run's lists"
    )
    score = subparsers.add_parser(
        "score", help="score rating_events with an offline run's tables"
    )
    for subparser in (serve, score):
        subparser.add_argument(
            "--data", required=True, help="the folder of input tables"
        )
        subparser.add_argument(
            "--store", required=True, help="the store of the offline run"
        )

    for subparser in (run, stages, serve, score):
        subparser.add_argument(
            "--store-format", default="parquet", help="the store's file format"
        )
        subparser.add_argument(
            "--buckets", type=int, help="buckets of a new table with keys"
        )
        subparser.add_argument(
            "--output", help="a new folder for the result (default: show it)"
        )
    return parser
