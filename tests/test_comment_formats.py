"""Shapes of comment lines that no job layout reads. The comments are made up for the tests."""

from datetime import datetime

from pyspark.sql import functions as F

from patchpulse.operators.comment_formats import comment_formats, unread_formats
from patchpulse.plans import jobs

JOB = "- https://ci.test/job/unit/1/ : SUCCESS in 15m 00s"
COMMENTS = [
    ("a", "2026-09-25T11:00:00Z", f"Build failed {JOB}\n{JOB} trailing\n* lint\thttps://ci.test/2  -> broken \r\n* Docs http://x.test/3 -> OK"),
    ("b", "2026-09-26T11:00:00Z", f"See {JOB}\n{JOB}\nno link here"),  # no run, so its lines hold no jobs
    ("c", "2026-09-27T11:00:00Z", "Build ok no link"),
    ("d", "2026-09-28T11:00:00Z", None),
]


def test_lines_are_grouped_by_shape(spark):
    rows = spark.createDataFrame([([c],) for c in COMMENTS] + [(None,)], "comments array<struct<id:string,date:string,message:string>>")
    found = rows.select(F.lit("github").alias("system"), F.inline(unread_formats(F.col("comments"), "github")))
    day = lambda n: datetime(2026, 9, n, 11)
    assert {tuple(r)[1:] for r in comment_formats(found).collect()} == {
        ("* <word> <link> -> <word>", 2, 2, 1, day(25), day(25)),
        ("<word> - <link> : <word> <word> <word> <word>", 1, 0, 1, day(26), day(26)),
        ("- <link> : <word> <word> <word> <word>", 1, 0, 1, day(26), day(26)),
    }


def test_every_line_with_a_link_is_a_job_or_has_a_format(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    lines = jobs.gerrit_messages(spark, folder).select(F.explode(F.split("text", "\n")).alias("line")).where("line like '%://%'").count()
    job_lines = jobs.ci_jobs(spark, folder).where("system = 'gerrit'").count() + jobs.malformed_ci_jobs(spark, folder).where("system = 'gerrit'").count()
    unread = jobs.ci_comment_formats(spark, folder).where("system = 'gerrit'").agg(F.sum("lines")).first()[0] or 0
    assert unread + job_lines == lines > 0
