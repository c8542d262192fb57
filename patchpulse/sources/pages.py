"""Readable landed pages, their elements, and a quarantine of unusable page rows.

A page row is *readable* when its HTTP status is 200 and its body parses as a
JSON array; Gerrit bodies must also start with the five-character guard
``)]}'`` plus newline, which is removed before parsing.  Parsing is a per-row
``from_json`` with a declared schema, so it runs in the scan stage on every
executor and nothing is shuffled before the body is reduced to typed fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from patchpulse.sources import schemas

GERRIT_GUARD = ")]}'\n"
# JSON text starting with an array, after optional JSON whitespace.
_ARRAY_START = r"\A[ \t\n\r]*\["


def gerrit_json(body: Column) -> Column:
    """The JSON part of a Gerrit body, or null when the guard prefix is missing."""
    return F.when(body.startswith(GERRIT_GUARD), F.substring(body, F.lit(len(GERRIT_GUARD) + 1), F.length(body)))


def parse_array(json_text: Column, schema: DataType) -> Column:
    """Parse JSON text as an array of the schema; null unless it is one complete array.

    ``from_json`` would wrap a lone object into a one-element array, so the text
    must also begin with '['.  It would also stop at the end of the array, so
    the text is parsed as the field of an object: anything after the array then
    makes the whole text unreadable.
    """
    whole = F.from_json(F.concat(F.lit('{"a":'), json_text, F.lit("}")), StructType([StructField("a", schema)]))
    return F.when(json_text.rlike(_ARRAY_START), whole["a"])


def exploded(pages: DataFrame, schema: DataType, guarded: bool, item: str = "item") -> DataFrame:
    """One row per element of every readable page, with its 0-based ``position``.

    Only cheap predicates (status, guard prefix) filter the rows; the parse
    sits inside ``posexplode``, where an unreadable body (null) yields no rows.
    A filter on the parsed value would parse every body twice.
    """
    ok = (F.col("http_status") == 200) & F.col("body").isNotNull()
    if guarded:
        ok = ok & F.col("body").startswith(GERRIT_GUARD)
    rows = pages.where(ok)
    text = gerrit_json(F.col("body")) if guarded else F.col("body")
    keep = [c for c in rows.columns if c != "body"]
    return rows.select(*keep, F.posexplode(parse_array(text, schema)).alias("position", item))


def gerrit_pages(change_pages: DataFrame) -> DataFrame:
    """One row per change copy of each readable Gerrit page, with its place and more-pages flag.

    Rows landed twice are identical, so only one copy of each
    (fetch_id, page, attempt, position) is kept; that aggregation runs on the
    small projected rows, after the bodies are gone.
    """
    copies = exploded(change_pages, schemas.GERRIT_HEADER_PAGE, guarded=True, item="c").select(
        "fetch_id",
        "run_ts",
        "page",
        "attempt",
        F.col("position").cast("int").alias("position"),
        F.col("c.id").alias("change_key"),
        F.col("c._number").alias("number"),
        F.coalesce(F.col("c._more_changes"), F.lit(False)).alias("more_changes"),
    )
    return copies.dropDuplicates(["fetch_id", "page", "attempt", "position"])


_PAGE_SOURCES = (
    ("gerrit_change_pages", True, False),
    ("github_pull_pages", False, False),
    ("github_comment_pages", False, True),
    ("github_commit_pages", False, True),
)


def _usable(body: Column, guarded: bool) -> Column:
    """Whether the body is one complete array, whatever its elements are."""
    text = gerrit_json(body) if guarded else body
    return parse_array(text, ArrayType(StringType())).isNotNull()


def page_validation(tables: dict[str, DataFrame]) -> DataFrame:
    """Every unusable landed page row, with its reason and whether another attempt recovered it.

    ``tables`` maps page table names to DataFrames.  Reasons: 'http_error' for a
    status other than 200, else 'unparsable' for a null body, a missing guard
    prefix (Gerrit) or a body that is not one complete JSON array.
    """
    parts = []
    for name, guarded, per_pr in _PAGE_SOURCES:
        if name not in tables:
            continue
        df = tables[name]
        pr_id = F.col("pr_id") if per_pr else F.lit(None).cast("bigint")
        parts.append(
            df.select(
                F.lit(name).alias("source"),
                "fetch_id",
                pr_id.alias("pr_id"),
                "page",
                "attempt",
                "http_status",
                F.when(F.col("http_status") != 200, F.lit("http_error"))
                .when(F.col("body").isNull(), F.lit("unparsable"))
                .when(~_usable(F.col("body"), guarded), F.lit("unparsable"))
                .alias("reason"),
            )
        )
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    key = ["source", "fetch_id", "pr_id", "page"]
    # One row per attempt; copies of an attempt carry the same status and body.
    attempts = rows.groupBy(*key, "attempt").agg(
        F.first("http_status").alias("http_status"),
        F.first("reason", ignorenulls=True).alias("reason"),
        F.count_if(F.col("reason").isNull()).alias("ok_copies"),
    )
    # The attempts of one page are few, so a window over them is small; it also
    # groups the null pr_id of change and pull pages together.
    per_page = Window.partitionBy(*key)
    readable_attempts = F.sum((F.col("ok_copies") > 0).cast("int")).over(per_page)
    return (
        attempts.withColumn("recovered", readable_attempts > 0)
        .where(F.col("ok_copies") == 0)
        .select(
            "source",
            "fetch_id",
            "pr_id",
            "page",
            F.col("attempt").cast("int").alias("attempt"),
            F.col("http_status").cast("int").alias("http_status"),
            "reason",
            "recovered",
        )
    )


def _unusable_sql(table: str, guarded: bool, per_pr: bool) -> str:
    text = "substr(body, 6)" if guarded else "body"
    guard = "WHEN NOT starts_with(body, ')]}''' || chr(10)) THEN 'unparsable'" if guarded else ""
    pr = "pr_id" if per_pr else "CAST(NULL AS BIGINT)"
    return f"""
  SELECT '{table}' AS source, fetch_id, {pr} AS pr_id, page, attempt, http_status,
         CASE WHEN http_status <> 200 THEN 'http_error'
              WHEN body IS NULL THEN 'unparsable'
              {guard}
              WHEN NOT coalesce(json_valid({text}), false) THEN 'unparsable'
              WHEN json_type({text}) <> 'ARRAY' THEN 'unparsable' END AS reason
  FROM {table}"""


# DuckDB SQL stating what page_validation returns: unusable page rows with reason and recovery.
UNUSABLE_PAGES_SQL = (
    "WITH page_rows AS ("
    + " UNION ALL ".join(_unusable_sql(t, g, p) for t, g, p in _PAGE_SOURCES)
    + """
), attempts AS (
  SELECT source, fetch_id, pr_id, page, attempt, any_value(http_status) AS http_status,
         max(reason) AS reason, count(*) FILTER (WHERE reason IS NULL) AS ok
  FROM page_rows GROUP BY source, fetch_id, pr_id, page, attempt
)
SELECT a.source, a.fetch_id, a.pr_id, a.page, a.attempt, a.http_status, a.reason,
       EXISTS (SELECT 1 FROM attempts b
               WHERE b.source = a.source AND b.fetch_id = a.fetch_id AND b.pr_id IS NOT DISTINCT FROM a.pr_id
                 AND b.page = a.page AND b.ok > 0) AS recovered
FROM attempts a WHERE a.ok = 0"""
)
