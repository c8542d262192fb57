"""How changes flow: promotions and recovery from failed ones, load of the CI system, the backlog of open changes, and waits for a response."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patchpulse.functions.times import HOUR_MICROS, ReportWindow, seconds_between
from patchpulse.operators.extract import ci_jobs
from patchpulse.operators.medians import exact_medians

GROUP = ["group_kind", "group_name"]
MEMBER = ["system", "project"]


def delivery_metrics(selected: DataFrame, events: DataFrame, reportable: DataFrame, w: ReportWindow) -> DataFrame:
    """Per report group: how often, how fast and how reliably changes are promoted, and how soon a failure is made good.

    A failure is recovered by the next later success in its project.  A change
    is promoted in the window if its first success ever lies there.
    """
    promotions = events.where(F.col("promotion").isNotNull()).select("system", "change_key", "message_ts", "promotion")
    promotions = promotions.join(selected.select(*MEMBER, "change_key", "created_ts"), ["system", "change_key"])
    success, later = F.col("promotion") == "success", F.col("message_ts") > w.start_col()
    # Announcements are few, so those of a project fit a sorted window.  The next one starts a microsecond later.
    following = Window.partitionBy(*MEMBER).orderBy(F.unix_micros("message_ts")).rangeBetween(1, Window.unboundedFollowing)
    recovered = F.when(~success, F.min(F.when(success, F.col("message_ts"))).over(following))
    announced = promotions.withColumn("hours", seconds_between(recovered, F.col("message_ts")) / 3600.0).where(later)
    first = promotions.where(success).groupBy(*MEMBER, "change_key", "created_ts").agg(F.min("message_ts").alias("message_ts")).where(later)
    led = first.select(*MEMBER, (seconds_between(F.col("message_ts"), F.col("created_ts")) / 3600.0).alias("hours"))

    members = reportable.select(*GROUP, *MEMBER).distinct()
    announced, led = announced.join(members, MEMBER), led.join(members, MEMBER)
    counts = announced.groupBy(*GROUP).agg(F.count_if(success).alias("promotions"), F.count_if(~success).alias("failures"), F.count("hours").alias("recovered"))
    found = counts.join(led.groupBy(*GROUP).agg(F.count("*").alias("promoted_changes")), GROUP, "left")
    found = found.join(exact_medians(led, GROUP, "hours", "median_lead_hours"), GROUP, "left")
    found = found.join(exact_medians(announced, GROUP, "hours", "median_recovery_hours"), GROUP, "left")
    return found.select(
        *GROUP,
        "promotions",
        "failures",
        (F.col("promotions") * 24.0 / w.range_hours).alias("per_day"),
        (F.col("failures") * 100.0 / (F.col("promotions") + F.col("failures"))).alias("pct_failure"),
        F.coalesce("promoted_changes", F.lit(0)).cast("bigint").alias("promoted_changes"),
        "median_lead_hours",
        "recovered",
        "median_recovery_hours",
    )


def ci_utilisation(selected: DataFrame, events: DataFrame, reportable: DataFrame, w: ReportWindow, daily_ci_hours: float = 504) -> DataFrame:
    """Per hour of the window: job time, the most jobs at once, and the share of capacity in use.

    A job is taken to have run for its duration up to the comment that reports
    it.  It is cut at full hours, so each hour is worked out on its own, from
    the instants at which the number of running jobs changes.
    """
    covered = selected.join(reportable.select(*MEMBER).distinct(), MEMBER, "left_semi").select("system", "change_key")
    runs = events.join(covered, ["system", "change_key"], "left_semi").where(F.col("jobs").isNotNull())
    ends = ci_jobs(runs).join(runs.select("system", "change_key", "message_id", F.unix_micros("message_ts").alias("end")), ["system", "change_key", "message_id"])
    jobs = ends.where("total_sec > 0").select("end", (F.col("end") - F.col("total_sec") * 1_000_000).alias("start"))
    first, last = w.start_micros, w.start_micros + w.range_hours * HOUR_MICROS
    begin = -(-first // HOUR_MICROS)
    jobs = jobs.where((F.col("end") > begin * HOUR_MICROS) & (F.col("start") < last))
    hours = F.sequence(F.greatest(F.floor(F.col("start") / HOUR_MICROS), F.lit(begin)), F.floor((F.col("end") - 1) / HOUR_MICROS))
    parts = jobs.select("*", F.explode(hours).alias("hour")).select(
        "hour", F.greatest("start", F.col("hour") * HOUR_MICROS).alias("start"), F.least("end", (F.col("hour") + 1) * HOUR_MICROS).alias("end")
    )
    changes = parts.select("hour", F.expr("stack(2, start, 1L, end, -1L) as (at, change)")).groupBy("hour", "at").agg(F.sum("change").alias("change"))
    running = F.sum("change").over(Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
    peaks = changes.withColumn("running", running).groupBy("hour").agg(F.max("running").alias("peak_jobs"))
    busy = parts.groupBy("hour").agg((F.sum(F.col("end") - F.col("start")) / 60_000_000.0).alias("busy_min"))
    every = selected.sparkSession.range(begin, -(-last // HOUR_MICROS)).withColumnRenamed("id", "hour")
    found = every.join(busy, "hour", "left").join(peaks, "hour", "left").na.fill(0)
    return found.select(
        F.timestamp_micros(F.col("hour") * HOUR_MICROS).alias("hour"), "busy_min", "peak_jobs", (F.col("busy_min") * 100.0 / (daily_ci_hours * 60 / 24)).alias("pct_capacity")
    )


def open_change_backlog(copies: DataFrame, runs: DataFrame) -> DataFrame:
    """Per fetch run and project: how many changes were open as far as was known then, how old and how long idle.

    ``copies`` has the newest copy of each change in each run that lists it:
    system, change_key, run_ts, project, is_open, created_ts, updated_ts.  A
    copy holds from its run until the next one with the change.  ``runs`` has
    (system, run_ts).
    """
    by_time = Window.partitionBy("system").orderBy("run_ts")  # one row per run
    numbered = runs.distinct().select("system", "run_ts", F.row_number().over(by_time).alias("run"))
    last = numbered.groupBy("system").agg(F.max("run").alias("last"))
    known = copies.join(numbered, ["system", "run_ts"]).join(last, "system")
    until = F.coalesce(F.lead("run").over(Window.partitionBy("system", "change_key").orderBy("run")) - 1, F.col("last"))
    held = known.withColumn("until", until).where("is_open").select("system", "project", "created_ts", "updated_ts", F.explode(F.sequence("run", "until")).alias("run"))
    days = lambda since: seconds_between(F.col("run_ts"), F.col(since)) / 86400.0
    rows = held.join(numbered, ["system", "run"]).select("system", "run_ts", "project", days("created_ts").alias("age"), days("updated_ts").alias("idle"))
    keys = ["system", "run_ts", "project"]
    found = rows.groupBy(*keys).agg(F.count("*").alias("open_changes"), F.max("age").alias("oldest_age_days"))
    found = found.join(exact_medians(rows, keys, "age", "median_age_days"), keys, "left").join(exact_medians(rows, keys, "idle", "median_idle_days"), keys, "left")
    return found.select(*keys, "open_changes", "median_age_days", "oldest_age_days", "median_idle_days")


def review_response_times(selected: DataFrame, responses: DataFrame, reportable: DataFrame, w: ReportWindow) -> DataFrame:
    """Per project: how long changes created in the window waited for the first comment by another person.

    ``responses`` has (system, change_key, response_ts).  Means, medians and
    the longest wait are taken over the changes that got one.
    """
    created = selected.where(F.col("created_ts") >= w.start_col()).join(reportable.select(*MEMBER).distinct(), MEMBER, "left_semi")
    wait = seconds_between(F.col("response_ts"), F.col("created_ts")) / 3600.0
    waits = created.join(responses, ["system", "change_key"], "left").select(*MEMBER, wait.alias("wait"))
    figures = waits.groupBy(*MEMBER).agg(
        F.count("*").alias("changes"), F.count("wait").alias("answered"), F.avg("wait").alias("mean_wait_hours"), F.max("wait").alias("longest_wait_hours")
    )
    medians = exact_medians(waits, MEMBER, "wait", "median_wait_hours")
    return figures.join(medians, MEMBER, "left").select(*MEMBER, "changes", "answered", "mean_wait_hours", "median_wait_hours", "longest_wait_hours")
