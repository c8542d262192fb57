"""Names derived from groups and projects: file slugs and the page order of groups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ALL_GROUP = "All"
SYSTEMS = ("gerrit", "github")


def slug(group_kind: Column, group_name: Column) -> Column:
    """File slug of a report group.

    'index' for the All group; otherwise the lower-cased name, form-encoded over
    its UTF-8 bytes: letters, digits and '_.-' stay, a space becomes '+', every
    other byte becomes '%XX'.  ``url_encode`` keeps '*', so it is escaped after.
    """
    encoded = F.replace(F.url_encode(F.lower(group_name)), F.lit("*"), F.lit("%2A"))
    return F.when(group_kind == "all", F.lit("index")).otherwise(encoded)


def group_order(group_kind: Column) -> Column:
    """Rank of a group kind on the report page: All, then the systems, then teams."""
    return F.when(group_kind == "all", 0).when(group_kind == "system", 1).otherwise(2)
