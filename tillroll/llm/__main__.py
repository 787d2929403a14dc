"""Run one corpus job over a data folder and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from tillroll.llm import queries
from tillroll.session import build_session

JOBS = {
    name: job
    for name, job in inspect.getmembers(queries, inspect.isfunction)
    if job.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="python -m tillroll.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "data", help="the folder with documents.parquet and the other tables"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
