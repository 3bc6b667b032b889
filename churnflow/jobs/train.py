"""Train the churn model on labelled subscribers and save it.

    spark-submit churnflow/jobs/train.py --input /data/months.parquet \\
        --roles /data/column_roles.parquet --bundle /models/churn

The bundle of preprocessing and model is saved under ``--bundle`` for the
scoring job.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from churnflow.plans.file_jobs import train_on_csv
from churnflow.plans.modelling import JOB_FOLDS, JOB_GRID, JOB_MAX_ITER, train_model_to
from churnflow.roles import Roles


def arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="churnflow.jobs.train", description=__doc__.splitlines()[0])
    parser.add_argument("--input", required=True, help="labelled subscribers: Parquet or CSV files")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--roles", required=True, help="Parquet table of the columns and their roles")
    parser.add_argument("--bundle", required=True, help="folder to save the trained bundle under")
    parser.add_argument("--key", help="column that decides a row's fold (default: the whole row)")
    parser.add_argument("--folds", type=int, default=JOB_FOLDS)
    parser.add_argument("--reg-params", type=float, nargs="+", default=list(JOB_GRID), help="L2 strengths to try")
    parser.add_argument("--max-iter", type=int, default=JOB_MAX_ITER)
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    args = arguments(argv)
    spark = SparkSession.builder.appName("churn training").getOrCreate()
    roles = Roles.from_table(spark.read.parquet(args.roles))
    options = {"k": args.folds, "reg_params": args.reg_params, "max_iter": args.max_iter}
    if args.format == "csv":
        result = train_on_csv(spark, args.input, roles, args.bundle, **options)
    else:
        result = train_model_to(spark.read.parquet(args.input), roles, args.key, args.bundle, **options)
    result.candidates.show()
    result.excluded.show()
    print(f"saved {result.version}")
    spark.stop()


if __name__ == "__main__":
    main()
