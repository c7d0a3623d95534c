"""Run a predefined corpus plan on a dataset directory and write its result."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shoptrail.llm import plans
from shoptrail.sources.workspace import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named plan in the active Spark session, creating one if needed."""
    parser = argparse.ArgumentParser(prog="shoptrail.llm", description=__doc__)
    parser.add_argument(
        "plan", help="a function in shoptrail.llm.plans, such as license_scan"
    )
    parser.add_argument("--data", required=True, help="a folder with documents.parquet")
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    plan = getattr(plans, args.plan)
    spark = SparkSession.getActiveSession() or (
        SparkSession.builder.appName(args.plan)
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    with scratch_scope():
        plan(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
