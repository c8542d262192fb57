"""The thirteen measures, the two frames and the fact table.

Inputs:

* ``selected``: one row per selected change (``system, change_key, project,
  created_ts, updated_ts, merge_ts, revision_count``), where ``merge_ts`` is
  the merge time of a merged change and null otherwise;
* ``events``: one row per interesting comment of a current snapshot
  (``system, change_key, message_ts, outcome, job_total_sec, job_max_sec,
  job_count, promotion, retrigger``), text already reduced away.

Every measure is keyed by ``(system, project, ts)``.  Each frame is built in
one pass: every change emits its up-to-three events with ``explode`` and one
``groupBy`` adds them up, with partial aggregation before the shuffle.  The key
includes the instant, so a project holding a large share of all changes does
not make one hot group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchpulse.functions.times import ReportWindow, seconds_between

KEY = ["system", "project", "ts"]

ACTIVITY_MEASURES = ("created", "updated", "merged", "revisions", "lifespan_sec", "recheck", "reverify")
CI_MEASURES = (
    "ci_success",
    "ci_failure",
    "ci_total_time_sec",
    "ci_longest_time_sec",
    "promotion_success",
    "promotion_failure",
)
MEASURES = ACTIVITY_MEASURES + CI_MEASURES
MEASURE_TYPES = {m: ("double" if m == "lifespan_sec" else "bigint") for m in MEASURES}


def merged_in_window(selected: DataFrame, w: ReportWindow) -> DataFrame:
    return selected.where(F.col("merge_ts") >= w.start_col())


def retriggers_per_change(events: DataFrame) -> DataFrame:
    """Recheck and reverify comments of any date, per change."""
    return (
        events.where(F.col("retrigger").isNotNull())
        .groupBy("system", "change_key")
        .agg(
            F.count_if(F.col("retrigger") == "recheck").alias("recheck"),
            F.count_if(F.col("retrigger") == "reverify").alias("reverify"),
        )
    )


def ci_per_change(events: DataFrame, w: ReportWindow) -> DataFrame:
    """Counted CI runs of each change: commented at or after ``start``, outcome success or failure."""
    counted = events.where(
        F.col("outcome").isin("success", "failure") & (F.col("message_ts") >= w.start_col())
    )
    return counted.groupBy("system", "change_key").agg(
        F.count_if(F.col("outcome") == "success").alias("ci_success"),
        F.count_if(F.col("outcome") == "failure").alias("ci_failure"),
        F.sum("job_total_sec").alias("job_total_sec"),
        F.max("job_max_sec").alias("job_max_sec"),
        F.sum("job_count").alias("job_count"),
    )


def changes_created(selected: DataFrame, w: ReportWindow) -> DataFrame:
    """Selected changes created at or after ``start``, counted at their creation instant."""
    return (
        selected.where(F.col("created_ts") >= w.start_col())
        .groupBy("system", "project", F.col("created_ts").alias("ts"))
        .agg(F.count("*").alias("created"))
    )


def changes_updated(selected: DataFrame) -> DataFrame:
    """Selected changes counted once each at their last update."""
    return selected.groupBy("system", "project", F.col("updated_ts").alias("ts")).agg(F.count("*").alias("updated"))


def changes_merged(selected: DataFrame, w: ReportWindow) -> DataFrame:
    """Selected changes merged at or after ``start``, counted at the merge instant."""
    return (
        merged_in_window(selected, w)
        .groupBy("system", "project", F.col("merge_ts").alias("ts"))
        .agg(F.count("*").alias("merged"))
    )


def _lifespan() -> F.Column:
    return seconds_between(F.col("merge_ts"), F.col("created_ts"))


def merge_revisions(selected: DataFrame, w: ReportWindow) -> DataFrame:
    """Revision count of a change merged in window; of several at one instant, the greatest key's."""
    return (
        merged_in_window(selected, w)
        .groupBy("system", "project", F.col("merge_ts").alias("ts"))
        .agg(F.max_by("revision_count", "change_key").alias("revisions"))
    )


def merge_lifespans(selected: DataFrame, w: ReportWindow) -> DataFrame:
    """Creation-to-merge seconds of a change merged in window; ties at one instant as for revisions."""
    return (
        merged_in_window(selected, w)
        .groupBy("system", "project", F.col("merge_ts").alias("ts"))
        .agg(F.max_by(_lifespan(), F.col("change_key")).alias("lifespan_sec"))
    )


def retrigger_counts(selected: DataFrame, retriggers: DataFrame, w: ReportWindow) -> DataFrame:
    """Retrigger comments of any date on changes merged in window, summed at the merge instant."""
    merged = merged_in_window(selected, w).join(retriggers, ["system", "change_key"], "left")
    return merged.groupBy("system", "project", F.col("merge_ts").alias("ts")).agg(
        F.coalesce(F.sum("recheck"), F.lit(0)).cast("bigint").alias("recheck"),
        F.coalesce(F.sum("reverify"), F.lit(0)).cast("bigint").alias("reverify"),
    )


def ci_run_counts(selected: DataFrame, ci: DataFrame) -> DataFrame:
    """Counted runs booked at their change's last update."""
    runs = selected.join(ci, ["system", "change_key"], "inner").where(
        (F.col("ci_success") + F.col("ci_failure")) > 0
    )
    return runs.groupBy("system", "project", F.col("updated_ts").alias("ts")).agg(
        F.sum("ci_success").cast("bigint").alias("ci_success"),
        F.sum("ci_failure").cast("bigint").alias("ci_failure"),
    )


def _job_time(selected: DataFrame, ci: DataFrame) -> DataFrame:
    return (
        selected.where(F.col("merge_ts").isNotNull())
        .join(ci, ["system", "change_key"], "inner")
        .where(F.col("job_count") > 0)
        .groupBy("system", "project", F.col("merge_ts").alias("ts"))
    )


def ci_total_time(selected: DataFrame, ci: DataFrame) -> DataFrame:
    """Job seconds of counted runs on merged changes, booked at the merge even before ``start``."""
    return _job_time(selected, ci).agg(F.sum("job_total_sec").cast("bigint").alias("ci_total_time_sec"))


def ci_longest_job(selected: DataFrame, ci: DataFrame) -> DataFrame:
    """Longest job of counted runs on merged changes, booked at the merge."""
    return _job_time(selected, ci).agg(F.max("job_max_sec").cast("bigint").alias("ci_longest_time_sec"))


def promotion_counts(selected: DataFrame, events: DataFrame, w: ReportWindow) -> DataFrame:
    """Promotion announcements strictly after ``start`` on selected changes, at the comment's time."""
    promos = events.where(F.col("promotion").isNotNull() & (F.col("message_ts") > w.start_col()))
    on_selected = promos.join(selected.select("system", "change_key", "project"), ["system", "change_key"])
    return on_selected.groupBy("system", "project", F.col("message_ts").alias("ts")).agg(
        F.count_if(F.col("promotion") == "success").alias("promotion_success"),
        F.count_if(F.col("promotion") == "failure").alias("promotion_failure"),
    )


def _zero_filled(df: DataFrame, measures) -> DataFrame:
    return df.select(
        *KEY, *[F.coalesce(F.col(m), F.lit(0)).cast(MEASURE_TYPES[m]).alias(m) for m in measures]
    )


def activity_frame(selected: DataFrame, retriggers: DataFrame, w: ReportWindow) -> DataFrame:
    """The six activity measures side by side, one row per project and instant any of them books."""
    start = w.start_col()
    changes = selected.join(retriggers, ["system", "change_key"], "left")
    in_window_merge = F.col("merge_ts") >= start
    event = "struct<ts:timestamp,created:int,updated:int,merged:int,mkey:string,revisions:bigint,lifespan_sec:double,recheck:bigint,reverify:bigint>"
    created = F.when(
        F.col("created_ts") >= start,
        F.struct(
            F.col("created_ts").alias("ts"), F.lit(1).alias("created"), F.lit(0).alias("updated"),
            F.lit(0).alias("merged"), F.lit(None).cast("string").alias("mkey"),
            F.lit(None).cast("bigint").alias("revisions"), F.lit(None).cast("double").alias("lifespan_sec"),
            F.lit(0).cast("bigint").alias("recheck"), F.lit(0).cast("bigint").alias("reverify"),
        ),
    ).cast(event)
    updated = F.struct(
        F.col("updated_ts").alias("ts"), F.lit(0).alias("created"), F.lit(1).alias("updated"),
        F.lit(0).alias("merged"), F.lit(None).cast("string").alias("mkey"),
        F.lit(None).cast("bigint").alias("revisions"), F.lit(None).cast("double").alias("lifespan_sec"),
        F.lit(0).cast("bigint").alias("recheck"), F.lit(0).cast("bigint").alias("reverify"),
    ).cast(event)
    merged = F.when(
        in_window_merge,
        F.struct(
            F.col("merge_ts").alias("ts"), F.lit(0).alias("created"), F.lit(0).alias("updated"),
            F.lit(1).alias("merged"), F.col("change_key").alias("mkey"),
            F.col("revision_count").cast("bigint").alias("revisions"), _lifespan().alias("lifespan_sec"),
            F.coalesce(F.col("recheck"), F.lit(0)).cast("bigint").alias("recheck"),
            F.coalesce(F.col("reverify"), F.lit(0)).cast("bigint").alias("reverify"),
        ),
    ).cast(event)
    rows = changes.select("system", "project", F.explode(F.array(created, updated, merged)).alias("e")).where(
        F.col("e").isNotNull()
    )
    frame = rows.groupBy("system", "project", F.col("e.ts").alias("ts")).agg(
        F.sum("e.created").alias("created"),
        F.sum("e.updated").alias("updated"),
        F.sum("e.merged").alias("merged"),
        F.max_by("e.revisions", "e.mkey").alias("revisions"),
        F.max_by("e.lifespan_sec", "e.mkey").alias("lifespan_sec"),
        F.sum("e.recheck").alias("recheck"),
        F.sum("e.reverify").alias("reverify"),
    )
    return _zero_filled(frame, ACTIVITY_MEASURES)


def ci_frame(selected: DataFrame, ci: DataFrame, events: DataFrame, w: ReportWindow) -> DataFrame:
    """The CI and promotion measures side by side, one row per project and instant any of them books."""
    event = "struct<ts:timestamp,ci_success:bigint,ci_failure:bigint,ci_total_time_sec:bigint,ci_longest_time_sec:bigint,has_jobs:int,promotion_success:bigint,promotion_failure:bigint>"
    changes = selected.join(ci, ["system", "change_key"], "inner")
    runs = F.when(
        (F.col("ci_success") + F.col("ci_failure")) > 0,
        F.struct(
            F.col("updated_ts").alias("ts"), F.col("ci_success"), F.col("ci_failure"),
            F.lit(None).cast("bigint").alias("ci_total_time_sec"), F.lit(None).cast("bigint").alias("ci_longest_time_sec"),
            F.lit(0).alias("has_jobs"), F.lit(0).cast("bigint").alias("promotion_success"),
            F.lit(0).cast("bigint").alias("promotion_failure"),
        ),
    ).cast(event)
    jobs = F.when(
        F.col("merge_ts").isNotNull() & (F.col("job_count") > 0),
        F.struct(
            F.col("merge_ts").alias("ts"), F.lit(0).cast("bigint").alias("ci_success"),
            F.lit(0).cast("bigint").alias("ci_failure"), F.col("job_total_sec").alias("ci_total_time_sec"),
            F.col("job_max_sec").alias("ci_longest_time_sec"), F.lit(1).alias("has_jobs"),
            F.lit(0).cast("bigint").alias("promotion_success"), F.lit(0).cast("bigint").alias("promotion_failure"),
        ),
    ).cast(event)
    run_rows = changes.select("system", "project", F.explode(F.array(runs, jobs)).alias("e")).where(
        F.col("e").isNotNull()
    )
    promos = promotion_counts(selected, events, w).select(
        "system",
        "project",
        F.struct(
            F.col("ts"), F.lit(0).cast("bigint").alias("ci_success"), F.lit(0).cast("bigint").alias("ci_failure"),
            F.lit(None).cast("bigint").alias("ci_total_time_sec"), F.lit(None).cast("bigint").alias("ci_longest_time_sec"),
            F.lit(0).alias("has_jobs"), F.col("promotion_success"), F.col("promotion_failure"),
        ).cast(event).alias("e"),
    )
    frame = run_rows.unionByName(promos).groupBy("system", "project", F.col("e.ts").alias("ts")).agg(
        F.sum("e.ci_success").alias("ci_success"),
        F.sum("e.ci_failure").alias("ci_failure"),
        F.sum("e.ci_total_time_sec").alias("ci_total_time_sec"),
        F.max("e.ci_longest_time_sec").alias("ci_longest_time_sec"),
        F.sum("e.promotion_success").alias("promotion_success"),
        F.sum("e.promotion_failure").alias("promotion_failure"),
    )
    return _zero_filled(frame, CI_MEASURES)


def project_facts(activity: DataFrame, ci: DataFrame) -> DataFrame:
    """Both frames stacked into one zero-filled fact table; an instant in both stays two rows."""
    rows = activity.withColumn("frame", F.lit("activity")).unionByName(
        ci.withColumn("frame", F.lit("ci")), allowMissingColumns=True
    )
    return rows.select(
        "system",
        "project",
        "frame",
        "ts",
        *[F.coalesce(F.col(m), F.lit(0)).cast(MEASURE_TYPES[m]).alias(m) for m in MEASURES],
    )
