"""Run one corpus job on a folder of input tables."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reelwise.llm import jobs
from reelwise.session import start_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, starting a Spark session if none is given."""
    parser = argparse.ArgumentParser(prog="python -m reelwise.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name in jobs.__all__:
        description = inspect.getdoc(getattr(jobs, name))
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--data", required=True, help="the folder of input tables"
        )
        subparser.add_argument(
            "--output", help="a new folder for the result (default: show it)"
        )
    subparsers.choices["write_token_records"].add_argument(
        "--folder", required=True, help="a new folder for the record files"
    )
    options = vars(parser.parse_args(argv))
    job, data_dir, output = (options.pop(name) for name in ("job", "data", "output"))
    result = getattr(jobs, job)(spark or start_session(), data_dir, **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
