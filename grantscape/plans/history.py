"""Every state of a project with the time it was current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantscape.operators.normalize import normalize_projects
from grantscape.operators.schemas import PROJECT_COLUMNS
from grantscape.sources.tables import read_table

PLACE = ("run_id", "page", "pos")


def project_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each project's successive states, with ``valid_from`` and ``valid_to`` (null for the current one).

    The rows valid at a moment are the project table as it could be built then.  A record
    that lands after one of a later place in the crawls never shows.  Only digests of the
    states are sorted; their texts are joined to the few that start a period.
    """
    records = normalize_projects(read_table(spark, base_dir, "project_records"), keep=(*PLACE, "fetched_at"))
    records = records.dropDuplicates(["project_id", *PLACE])
    digest = F.sha2(F.to_json(F.struct(*PROJECT_COLUMNS)), 256).alias("digest")
    landed = records.select("project_id", "fetched_at", F.struct(*PLACE).alias("place"), digest)
    landed = landed.groupBy("project_id", "fetched_at").agg(F.max("place").alias("place"), F.max_by("digest", "place").alias("digest"))
    order = Window.partitionBy("project_id").orderBy("fetched_at")
    seen = F.max("place").over(order.rowsBetween(Window.unboundedPreceding, -1))
    shown = landed.withColumn("seen", seen).where("seen is null or place > seen")
    starts = shown.withColumn("before", F.lag("digest").over(order)).where("before is null or before != digest")
    periods = starts.select("project_id", "place.*", F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(order).alias("valid_to"))
    return records.join(periods, ["project_id", *PLACE]).select(*PROJECT_COLUMNS, "valid_from", "valid_to")
