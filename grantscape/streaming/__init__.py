"""Structured Streaming versions of the incremental jobs.

Each job reads records as they land (a file stream of Parquet parts), keeps
per-key state in Spark's state store (checkpointed, so a restart resumes
without loss or duplicates) and upserts every micro-batch into a versioned
output table, one partition per batch id.  Re-running a batch overwrites its
own partition, so delivery into the table is idempotent; readers take the
latest version of each key.
"""
