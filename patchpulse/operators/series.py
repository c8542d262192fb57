"""Regular time series per report group, their rates and the chart tables derived from them.

Facts are first reduced per (system, project, bucket) and only then fanned out
to groups, so the All group, which holds every project, never becomes one hot
shuffle key: what reaches it is one row per project and bucket.  Means are
carried as sum and row count so that they roll up exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patchpulse.functions.times import ReportWindow
from patchpulse.operators.measures import MEASURES, MEASURE_TYPES

GROUP = ["group_kind", "group_name"]
MAX_MEASURES = ("ci_longest_time_sec", "lifespan_sec")
MEAN_MEASURES = ("revisions",)
SUM_MEASURES = tuple(m for m in MEASURES if m not in MAX_MEASURES + MEAN_MEASURES)

SERIES_TYPES = {**MEASURE_TYPES, "revisions": "double"}
RATE_COLUMNS = ("pct_success", "pct_failure", "ci_total_time_min", "ci_longest_time_min")


def _partial(df: DataFrame, keys) -> DataFrame:
    return df.groupBy(*keys).agg(
        *[F.sum(m).alias(m) for m in SUM_MEASURES],
        *[F.max(m).alias(m) for m in MAX_MEASURES],
        F.sum("revisions").alias("revisions_sum"),
        F.count("*").alias("rows"),
    )


def _pooled(df: DataFrame, keys) -> DataFrame:
    return df.groupBy(*keys).agg(
        *[F.sum(m).alias(m) for m in SUM_MEASURES],
        *[F.max(m).alias(m) for m in MAX_MEASURES],
        F.sum("revisions_sum").alias("revisions_sum"),
        F.sum("rows").alias("rows"),
    )


def resample_series(facts: DataFrame, reportable: DataFrame, w: ReportWindow) -> DataFrame:
    """Each group's fact rows after ``start`` in clock hours (ranges up to a day) or UTC days.

    Maxima for the longest job and the lifespan, the mean over fact rows for
    revisions, sums for the other ten.  Empty buckets are absent.
    """
    recent = facts.where(F.col("ts") > w.start_col()).withColumn("bucket", w.bucket(F.col("ts")))
    per_project = _partial(recent, ["system", "project", "bucket"])
    members = reportable.select(*GROUP, "system", "project")
    per_group = _pooled(per_project.join(members, ["system", "project"]), [*GROUP, "bucket"])
    return per_group.select(
        *GROUP,
        "bucket",
        *[
            (F.col("revisions_sum") / F.col("rows")).alias(m)
            if m == "revisions"
            else F.col(m).cast(SERIES_TYPES[m]).alias(m)
            for m in MEASURES
        ],
    )


def fill_series_gaps(series: DataFrame, w: ReportWindow) -> DataFrame:
    """Adds all-zero buckets strictly between each group's first and last populated bucket."""
    size = w.bucket_micros
    bounds = series.groupBy(*GROUP).agg(
        F.unix_micros(F.min("bucket")).alias("lo"), F.unix_micros(F.max("bucket")).alias("hi")
    )
    grid = bounds.select(*GROUP, F.explode(F.sequence("lo", "hi", F.lit(size))).alias("micros")).select(
        *GROUP, F.timestamp_micros("micros").alias("bucket")
    )
    filled = grid.join(series, [*GROUP, "bucket"], "left")
    return filled.select(
        *GROUP,
        "bucket",
        *[F.coalesce(F.col(m), F.lit(0)).cast(SERIES_TYPES[m]).alias(m) for m in MEASURES],
    )


def series_rates(series: DataFrame) -> DataFrame:
    """CI success and failure percentages (0 without counted runs) and job times in minutes."""
    runs = F.col("ci_success") + F.col("ci_failure")
    return series.select(
        "*",
        F.coalesce(F.try_divide(F.col("ci_success") * 100.0, runs), F.lit(0.0)).alias("pct_success"),
        F.coalesce(F.try_divide(F.col("ci_failure") * 100.0, runs), F.lit(0.0)).alias("pct_failure"),
        (F.col("ci_total_time_sec") / 60.0).alias("ci_total_time_min"),
        (F.col("ci_longest_time_sec") / 60.0).alias("ci_longest_time_min"),
    )


def throughput_trend(rates: DataFrame) -> DataFrame:
    """Created, merged and updated counts per group and bucket, one row per metric."""
    return rates.unpivot(
        [*GROUP, "bucket"], ["created", "merged", "updated"], "metric", "value"
    ).select(*GROUP, "bucket", "metric", F.col("value").cast("bigint").alias("value"))


def ci_status_trend(rates: DataFrame) -> DataFrame:
    """Stacked CI bands: success up to pct_success, failure stacked on top of it."""
    bands = F.array(
        F.struct(F.lit("success").alias("band"), F.col("pct_success").alias("value"), F.col("pct_success").alias("top")),
        F.struct(
            F.lit("failure").alias("band"),
            F.col("pct_failure").alias("value"),
            (F.col("pct_success") + F.col("pct_failure")).alias("top"),
        ),
    )
    return rates.select(*GROUP, "bucket", F.inline(bands))


def _span(rates: DataFrame) -> DataFrame:
    # A group's series has one row per bucket of the window, so this window is small.
    per_group = Window.partitionBy(*GROUP)
    return rates.select(
        "*",
        F.min("bucket").over(per_group).alias("span_start"),
        F.max("bucket").over(per_group).alias("span_end"),
    )


def ci_capacity_trend(rates: DataFrame, w: ReportWindow, daily_ci_hours: float = 504) -> DataFrame:
    """CI minutes per bucket beside the drawn threshold line and a true 75%-of-capacity line.

    ``threshold_min`` is daily hours times 24, whatever the bucket size, as the
    capacity chart draws it; ``capacity_75pct_min`` is 75% of the CI minutes
    available in one bucket.
    """
    per_day = daily_ci_hours * 60 * 0.75
    capacity = per_day / 24 if w.hourly else per_day
    return _span(rates).select(
        *GROUP,
        "bucket",
        "ci_total_time_min",
        F.lit(float(daily_ci_hours * 24)).alias("threshold_min"),
        F.lit(float(capacity)).alias("capacity_75pct_min"),
        "span_start",
        "span_end",
    )


def ci_job_time_trend(rates: DataFrame, max_minutes: float = 15) -> DataFrame:
    """Longest job minutes per bucket beside the recommended maximum job time."""
    return _span(rates).select(
        *GROUP,
        "bucket",
        "ci_longest_time_min",
        F.lit(float(max_minutes)).alias("max_minutes"),
        "span_start",
        "span_end",
    )


def team_ci_success(rates: DataFrame) -> DataFrame:
    """Per team and bucket: counted CI runs and the success percentage."""
    return rates.where(F.col("group_kind") == "team").select(
        "group_name", "bucket", "ci_success", "ci_failure", "pct_success"
    )
