"""Exploration of the labelled extract: the analyst's profiles and counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnflow.functions.gaps import missing, present_double
from churnflow.operators import profiling as prof
from churnflow.operators.cleaning import drop_repeated_rows, labelled_rows
from churnflow.plans.inputs import fitting_rows, months, roles

SUMMARY_COLUMNS = ("accountlength", "totaldaycharge", "totalnightcharge", "totalevecharge")
LABEL_VALUES = ("No", "Yes")


def schema_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns of the extract as read: position, name, type, nullability."""
    return prof.schema_report(spark, months(spark, base_dir))


def missing_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null (and NaN for doubles) cells of every column, one pass."""
    return prof.missing_profile(months(spark, base_dir))


def missing_profile_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap cells per bill month and schema column; empty text counts as a gap."""
    r = roles(spark, base_dir)
    return prof.missing_profile_by(months(spark, base_dir), "bill_month", r.schema_order)


def class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per exact churn value, null and empty included."""
    r = roles(spark, base_dir)
    return prof.class_balance(months(spark, base_dir), r.label)


def numeric_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min, max of account length and three charges."""
    return prof.numeric_summary(months(spark, base_dir), SUMMARY_COLUMNS)


def numeric_summary_by_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean and sample stddev of every numeric column, churners vs stayers."""
    r = roles(spark, base_dir)
    df = labelled_rows(months(spark, base_dir), r)
    return prof.numeric_summary_by(df, r.label, r.numerics)


def churn_by_service_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows by service calls and churn value, in the analyst's sort order."""
    return prof.churn_by_service_calls(months(spark, base_dir), "numbercustomerservicecalls",
                                       "churn")


def churn_by_voicemail_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows by voicemail plan value and churn value."""
    return prof.grouped_counts(months(spark, base_dir), ["voicemailplan", "churn"], "plan_count")


def crosstab_account_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account length against the label: a count per declared label, and other."""
    return prof.crosstab(months(spark, base_dir), "accountlength", "churn", LABEL_VALUES)


def crosstab_international_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """International plan against the label."""
    return prof.crosstab(months(spark, base_dir), "internationalplan", "churn", LABEL_VALUES)


def top_values_by_count(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The k most frequent raw values of each plan column, gaps included."""
    r = roles(spark, base_dir)
    return prof.top_values(months(spark, base_dir), r.categoricals, k)


def preview_rows(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The first n rows by row_id."""
    return prof.preview(months(spark, base_dir), ["row_id"], n)


def churn_rate_by_market(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, churners and churn rate per market over the labelled rows."""
    df = fitting_rows(spark, base_dir)
    return df.groupBy("market").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == 1.0).alias("churners"),
    ).withColumn("churn_rate", F.col("churners") / F.col("rows"))


def rows_per_source_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landing file: rows, distinct rows, unlabelled rows, extract time range.

    Rows equal in ``row_id`` are copies of one delivered row, so distinct
    rows are distinct row ids: (file, row_id) pairs are combined map-side
    and then counted per file, shuffling two columns instead of whole rows."""
    df = months(spark, base_dir)
    per_row = df.groupBy("source_file", "row_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_if(missing(df, "churn", empty_text=True)).alias("unlabelled"),
        F.min("extracted_at").alias("first_extracted"),
        F.max("extracted_at").alias("last_extracted"),
    )
    return per_row.groupBy("source_file").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum("unlabelled").alias("unlabelled"),
        F.min("first_extracted").alias("first_extracted"),
        F.max("last_extracted").alias("last_extracted"),
    )


def approx_distinct_subscribers_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct subscribers per bill month."""
    return prof.approx_distinct_by(months(spark, base_dir), "bill_month", "subscriber_id",
                                   rsd=0.01, name="subscribers")


def approx_numeric_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch quartiles and median of every numeric column, one pass."""
    r = roles(spark, base_dir)
    return prof.approx_quartiles(months(spark, base_dir), r.numerics)


def column_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mean imputer's fill values: present count and mean per numeric."""
    r = roles(spark, base_dir)
    return prof.column_means(months(spark, base_dir), r.numerics)


def column_modes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mode imputer's fill values: mode and its rows per categorical."""
    r = roles(spark, base_dir)
    return prof.column_modes(months(spark, base_dir), r.categoricals)


def explore_subscribers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exploratory analysis as one long report: (section, column_name,
    key, churn, value).  Sections: schema, missing, summary, class_balance,
    service_calls, voicemail_plan, crosstab_international_plan, crosstab_account_length; grouped
    sections give the grouping column's value in ``key`` and the label value
    in ``churn``.

    Two passes over the extract: one aggregate for gap counts and numeric
    summaries, and one grouping-sets aggregate for every grouped count
    (label alone, and label with service calls, voicemail plan,
    international plan and account length), each combined map-side."""
    df = months(spark, base_dir)
    label, calls, voicemail, intl, length = "churn", "numbercustomerservicecalls", \
        "voicemailplan", "internationalplan", "accountlength"

    def text(c) -> Column:
        return F.col(c).cast("string")

    schema = prof.schema_report(spark, df).select(
        F.lit("schema").alias("section"), "column_name", F.col("data_type").alias("key"),
        F.lit(None).cast("string").alias("churn"), F.col("position").cast("double").alias("value"))

    missing_structs = [F.struct(F.lit("missing").alias("section"), F.lit(c).alias("column_name"),
                                F.lit(None).cast("string").alias("key"),
                                F.lit(None).cast("string").alias("churn"),
                                F.count_if(missing(df, c)).cast("double").alias("value"))
                       for c in df.columns]
    summary_structs = []
    for c in SUMMARY_COLUMNS:
        v = present_double(df, c)
        for stat, expr in (("count", F.count(v).cast("double")), ("mean", F.avg(v)),
                           ("stddev", F.stddev_samp(v)), ("min", F.min(v)), ("max", F.max(v))):
            summary_structs.append(F.struct(F.lit("summary").alias("section"),
                                            F.lit(c).alias("column_name"), F.lit(stat).alias("key"),
                                            F.lit(None).cast("string").alias("churn"),
                                            expr.alias("value")))
    one_row = df.agg(F.array(*missing_structs, *summary_structs).alias("r")).select(F.inline("r"))

    sets = [[label], [calls, label], [voicemail, label], [intl, label],
            [length, label]]
    grouped = df.groupingSets(sets, label, calls, voicemail, intl, length).agg(
        F.count(F.lit(1)).cast("double").alias("value"), F.grouping_id().alias("gid"))
    # grouping_id bits follow the grouping columns (label, calls, voicemail,
    # intl, length); a set's id has a 1 for every column it leaves out.
    gid = {(label,): 0b01111, (calls, label): 0b00111, (voicemail, label): 0b01011,
           (intl, label): 0b01101, (length, label): 0b01110}
    sections = [
        ("class_balance", (label,), F.lit(label), F.lit(None).cast("string")),
        ("service_calls", (calls, label), F.lit(calls), text(calls)),
        ("voicemail_plan", (voicemail, label), F.lit(voicemail), text(voicemail)),
        ("crosstab_international_plan", (intl, label), F.lit(intl), text(intl)),
        ("crosstab_account_length", (length, label), F.lit(length), text(length)),
    ]
    section = F.lit(None).cast("string")
    column_name = F.lit(None).cast("string")
    key = F.lit(None).cast("string")
    for name, cols, col_expr, key_expr in sections:
        hit = F.col("gid") == F.lit(gid[cols])
        section = F.when(hit, F.lit(name)).otherwise(section)
        column_name = F.when(hit, col_expr).otherwise(column_name)
        key = F.when(hit, key_expr).otherwise(key)
    counts = grouped.select(section.alias("section"), column_name.alias("column_name"),
                            key.alias("key"), text(label).alias("churn"), "value")
    return schema.unionByName(one_row).unionByName(counts)


# An analyst's question over the cleaned extract: churn rate by plan pair.
ANALYST_SQL = """
SELECT internationalplan, voicemailplan,
       COUNT(*) AS rows,
       SUM(CASE WHEN churn = 'Yes' THEN 1 ELSE 0 END) AS churners,
       AVG(CASE WHEN churn = 'Yes' THEN 1.0 ELSE 0.0 END) AS churn_rate,
       AVG(numbercustomerservicecalls) AS mean_service_calls
FROM subscribers_clean
WHERE churn IN ('Yes', 'No')
GROUP BY internationalplan, voicemailplan
"""


def sql_over_view(spark: SparkSession, df: DataFrame, view: str, sql: str) -> DataFrame:
    """Name a table for the session and run SQL over it; Catalyst plans the
    SQL exactly as it would the same DataFrame calls."""
    df.createOrReplaceTempView(view)
    return spark.sql(sql)


def adhoc_sql_over_extract(spark: SparkSession, base_dir: str,
                           sql: str = ANALYST_SQL) -> DataFrame:
    """Register the cleaned extract as ``subscribers_clean`` and run SQL on it."""
    from churnflow.plans.cleaning import load_clean_subscribers

    return sql_over_view(spark, load_clean_subscribers(spark, base_dir), "subscribers_clean", sql)


def stray_plan_spellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plan values that differ from their trimmed lower-case form, such as
    ' yes' or 'YES': (column_name, value, normalized, rows).  The encoder
    gives each such spelling a code of its own, so this is the list to fix
    at the source.  Counted per value map-side, then filtered."""
    r = roles(spark, base_dir)
    long = prof.unpivot_text(months(spark, base_dir), r.categoricals)
    counts = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("rows"))
    normalized = F.lower(F.trim(F.col("value")))
    return counts.where(F.col("value") != normalized).select(
        "column_name", "value", normalized.alias("normalized"), "rows")


def monthly_churn_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn rate per bill month over the latest extract of each subscriber
    month (re-extracts replace originals, repeats count once):
    (bill_month, subscribers, churners, churn_rate), labelled rows only."""
    from churnflow.operators.cleaning import latest_per_key

    r = roles(spark, base_dir)
    cols = ["row_id", "subscriber_id", "bill_month", "extracted_at", r.label]
    latest = latest_per_key(months(spark, base_dir).select(*cols),
                            ["subscriber_id", "bill_month"], ["extracted_at", "row_id"])
    labelled = labelled_rows(latest, r)
    return labelled.groupBy("bill_month").agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.count_if(F.col(r.label) == F.lit(r.positive)).alias("churners"),
    ).withColumn("churn_rate", F.col("churners") / F.col("subscribers"))
