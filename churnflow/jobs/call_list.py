"""Learn which subscribers leave next month, or list whom to call now.

    spark-submit churnflow/jobs/call_list.py learn --input /data/months.parquet \\
        --roles /data/column_roles.parquet --bundle /models/leavers
    spark-submit churnflow/jobs/call_list.py list --input /data/months.parquet \\
        --roles /data/column_roles.parquet --bundle /models/leavers --output /results/2024-07

The list goes to ``<output>/listed``, subscribers that the model cannot score to
``<output>/unscored``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from churnflow.plans.calls import CALLS_PER_MARKET, learn_leavers, write_call_list
from churnflow.roles import Roles


def arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="churnflow.jobs.call_list", description=__doc__.splitlines()[0])
    steps = parser.add_subparsers(dest="step", required=True)
    for name in ("learn", "list"):
        step = steps.add_parser(name)
        step.add_argument("--input", required=True, help="Parquet table of subscriber months")
        step.add_argument("--roles", required=True, help="Parquet table of the columns and their roles")
        step.add_argument("--bundle", required=True, help="folder of the saved model")
    listing = steps.choices["list"]
    listing.add_argument("--output", required=True)
    listing.add_argument("--size", type=int, default=CALLS_PER_MARKET, help="subscribers to list per market")
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    args = arguments(argv)
    spark = SparkSession.builder.appName("retention calls").getOrCreate()
    months, roles = spark.read.parquet(args.input), Roles.from_table(spark.read.parquet(args.roles))
    if args.step == "learn":
        print(f"saved {learn_leavers(months, roles, args.bundle)}")
    else:
        write_call_list(months, roles, args.bundle, args.output, args.size)
        print(f"wrote {args.output}/listed")
    spark.stop()


if __name__ == "__main__":
    main()
