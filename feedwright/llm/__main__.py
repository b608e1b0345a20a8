"""Run a corpus operator on the tables in a data directory."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from feedwright.llm.queries import RUNS
from feedwright.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the selected query, creating a Spark session if none is provided."""
    queries = {query.__name__: query for query in RUNS}
    parser = argparse.ArgumentParser(prog="feedwright.llm", description=__doc__)
    parser.add_argument("name", choices=queries)
    parser.add_argument(
        "--data-dir", required=True, help="folder that holds the corpus tables"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the result as Parquet"
    )
    arguments = parser.parse_args(argv)
    queries[arguments.name](spark or build_session(), arguments.data_dir).write.parquet(
        arguments.output
    )


if __name__ == "__main__":
    main()
