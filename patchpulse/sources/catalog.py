"""The project catalog and the fetch log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchpulse.sources import schemas

CATALOG_FILE = "projects.json"


def project_catalog(catalog_files: DataFrame, file_name: str = CATALOG_FILE) -> DataFrame:
    """One row per catalog entry, tagged by review system, text kept byte for byte.

    The document is parsed in FAILFAST mode, so a body that is not valid JSON
    fails the job instead of silently yielding an empty catalog.
    """
    doc = catalog_files.where(F.col("file_name") == file_name).select(
        F.from_json("body", schemas.CATALOG, {"mode": "FAILFAST"}).alias("doc")
    )
    parts = []
    for system in ("gerrit", "github"):
        parts.append(
            doc.select(F.posexplode(F.col("doc")[system]).alias("entry_index", "e")).select(
                F.lit(system).alias("system"),
                F.col("entry_index").cast("int").alias("entry_index"),
                F.col("e.name").alias("project"),
                F.col("e.team").alias("team"),
                F.col("e.description").alias("description"),
            )
        )
    return parts[0].unionByName(parts[1])


def catalogued(catalog: DataFrame) -> DataFrame:
    """Distinct (system, project) pairs of the catalog."""
    return catalog.select("system", "project").where(F.col("project").isNotNull()).distinct()


def inaccessible_projects(catalog: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Catalogued GitHub projects whose latest pull listing request was refused with 404."""
    latest = (
        fetch_log.where((F.col("system") == "github") & F.col("project").isNotNull())
        .groupBy("project")
        .agg(F.max_by(F.struct("run_ts", "http_status"), F.struct("run_ts", "fetch_id")).alias("last"))
        .where(F.col("last.http_status") == 404)
    )
    github = catalogued(catalog).where(F.col("system") == "github").select("project")
    return latest.join(github, "project", "left_semi").select(
        "project", F.col("last.run_ts").alias("last_run_ts")
    )


# DuckDB SQL stating what inaccessible_projects returns: catalogued GitHub projects whose latest listing got 404.
INACCESSIBLE_PROJECTS_SQL = """
WITH doc AS (SELECT CAST(body AS JSON) AS j FROM catalog_files WHERE file_name = 'projects.json'),
github AS (SELECT DISTINCT unnest(json_extract_string(j, '$.github[*].name')) AS project FROM doc),
ranked AS (
  SELECT project, run_ts, http_status,
         row_number() OVER (PARTITION BY project ORDER BY run_ts DESC, fetch_id DESC) AS rn
  FROM fetch_log WHERE system = 'github' AND project IS NOT NULL
)
SELECT r.project, r.run_ts AS last_run_ts
FROM ranked r JOIN github g ON g.project = r.project
WHERE r.rn = 1 AND r.http_status = 404
"""
