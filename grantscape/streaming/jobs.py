"""Streaming jobs.  Each takes a streaming DataFrame of landed records plus an
output folder and a checkpoint folder, and runs until the available input is
processed; calling it again with the same folders resumes from the checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscape.operators.entities import reply_labels
from grantscape.operators.normalize import normalize_projects
from grantscape.operators.schemas import record_key_name
from grantscape.sources.pages import ALL_ENDPOINTS, unusable_reason
from grantscape.streaming.sinks import attempt_path, batch_writer, run_available, state_latest

LANDING = ("run_id", "page", "pos")


def latest_projects(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Keep the latest normalised version of every project (state per project id)."""
    latest = state_latest(stream, ["id"], LANDING)
    run_available(latest.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                  .foreachBatch(batch_writer(out, lambda b: normalize_projects(b, keep=LANDING))))


def latest_funds(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Keep the latest version of every fund (state per fund id); revisions replace, never add."""
    latest = state_latest(stream.select("id", "valuePounds", "links", *LANDING), ["id"], LANDING)
    run_available(latest.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                  .foreachBatch(batch_writer(out)))


def latest_entity_labels(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Keep each project's labels from its latest reply; an older reply never replaces a newer one."""
    latest = stream.groupBy("project_id").agg(F.max_by("body", "requested_at").alias("body"),
                                             F.max("requested_at").alias("requested_at"))
    run_available(latest.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                  .foreachBatch(batch_writer(out, lambda b: reply_labels(b).join(
                      b.select("project_id", "requested_at"), "project_id"))))


def rake_on_update(stream: DataFrame, stops: DataFrame, out: str, checkpoint: str) -> None:
    """Re-extract RAKE phrases of a project whenever a newer version of it arrives."""
    from grantscape.operators import rake
    from grantscape.operators.tokens import empty_for_missing, project_documents, tokenize

    def annotate(batch: DataFrame) -> DataFrame:
        projects = normalize_projects(batch, keep=LANDING)
        docs = project_documents(projects)
        kw = rake.rake_keywords(tokenize(docs.filter(F.col("text").isNotNull())), stops)
        table = empty_for_missing(docs.select("id"), kw, "rake_keywords")
        return table.withColumnRenamed("id", "project_id").join(
            projects.select("project_id", *LANDING), "project_id")

    latest = state_latest(stream, ["id"], LANDING)
    run_available(latest.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                  .foreachBatch(batch_writer(out, annotate)))


def publication_counts(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Rows per (run, landing day, publication id), kept in state so late rows still count."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("fetched_at")) / 86400).cast("int"))
    keyed = stream.select("run_id", day.alias("day"), "id")
    counts = keyed.groupBy("run_id", "day", "id").agg(F.count(F.lit(1)).alias("n"))
    run_available(counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                  .foreachBatch(batch_writer(out)))


def page_records(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Split every landed fetch into reject rows and candidate record rows (compact JSON text)."""
    from pyspark.sql import types as T

    keys = sorted({record_key_name(e) for e in ALL_ENDPOINTS})
    body_schema = T.StructType([T.StructField(k, T.ArrayType(T.StringType(), True), True) for k in keys])

    def split(batch: DataFrame, batch_id: int) -> None:
        parsed = F.from_json(F.col("body"), body_schema)
        records = F.lit(None).cast("array<string>")
        for e in ALL_ENDPOINTS:
            records = F.when(F.col("endpoint") == F.lit(e), parsed[record_key_name(e)]).otherwise(records)
        tagged = batch.select("endpoint", "run_id", "page", "fetched_at",
                              unusable_reason(F.col("body"), records).alias("reason"), records.alias("records")).persist()
        tagged.filter(F.col("reason").isNotNull()).drop("records").write.parquet(
            attempt_path(f"{out}/rejects", batch_id))
        ok = tagged.filter(F.col("reason").isNull())
        ok.select("endpoint", "run_id", "page", "fetched_at", F.posexplode("records").alias("pos", "record")).select(
            "endpoint", "run_id", "page", "fetched_at", F.col("pos").cast("int"), "record").write.parquet(
            attempt_path(f"{out}/records", batch_id))
        tagged.unpersist()

    run_available(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(split))
