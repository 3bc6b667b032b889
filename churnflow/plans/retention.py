"""Keeping subscribers: how long they stay, and whom to call before they leave."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnflow.jobs import call_list
from churnflow.jobs.launch import run_job
from churnflow.operators.cleaning import labelled_rows
from churnflow.operators.history import month_number
from churnflow.plans.calls import learn_leavers
from churnflow.plans.cleaning import latest_subscriber_month
from churnflow.plans.inputs import months, roles
from churnflow.runtime import new_run_dir
from churnflow.sources.tables import COLUMN_ROLES, SUBSCRIBER_MONTHS, table_path


def _first_of_month(number: Column) -> Column:
    return F.add_months(F.lit("0001-01-01").cast("date"), (number - 13).cast("int"))


def retention_by_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each starting month's subscribers still there after every further
    month, with those lost from sight counted as long as they were seen.

    Subscribers shrink to one row each and then to one row per cohort and length
    of stay, so the running sums see calendar months, never subscribers."""
    r = roles(spark, base_dir)
    number = month_number("bill_month")
    left = F.min(F.when(F.col(r.label) == r.positive, number))
    stays = labelled_rows(latest_subscriber_month(spark, base_dir), r).groupBy("subscriber_id").agg(
        F.min(number).alias("start"), left.alias("left"), F.max(number).alias("last"))
    lengths = stays.groupBy("start", (F.coalesce("left", "last") - F.col("start")).alias("month_no")).agg(
        F.count(F.lit(1)).alias("followed"), F.count("left").alias("departed"))
    every = lengths.groupBy("start").agg(F.max("month_no").alias("longest")).select(
        "start", F.explode(F.sequence(F.lit(0), "longest")).alias("month_no"))
    cohort = Window.partitionBy("start").orderBy("month_no")
    at_risk = F.sum("followed").over(cohort.rowsBetween(0, Window.unboundedFollowing))
    counted = every.join(lengths, ["start", "month_no"], "left").na.fill(0).withColumn("at_risk", at_risk)
    return counted.select(
        _first_of_month(F.col("start")).alias("cohort"), "month_no", "at_risk", "departed",
        F.product(1 - F.col("departed") / F.col("at_risk")).over(cohort).alias("retained"))


def retention_call_list_in(spark: SparkSession, base_dir: str, work_dir: str) -> DataFrame:
    """Learn who leaves in the month after, then list whom to call in another
    application, which has only the saved bundle to go by."""
    bundle = f"{work_dir}/bundle"
    learn_leavers(months(spark, base_dir), roles(spark, base_dir), bundle)
    run_job(spark, call_list, "list", "--input", table_path(base_dir, SUBSCRIBER_MONTHS), "--roles",
            table_path(base_dir, COLUMN_ROLES), "--bundle", bundle, "--output", f"{work_dir}/calls")
    return spark.read.parquet(f"{work_dir}/calls/listed")


def retention_call_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """The costliest expected losses of the newest month, per market."""
    return retention_call_list_in(spark, base_dir, new_run_dir(spark, "call-list"))
