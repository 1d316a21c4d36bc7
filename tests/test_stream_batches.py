"""Micro-batches of streams, on rows made up for the test."""

from pyspark.sql import functions as F

from grantscape.streaming.sinks import batch_writer, read_versions, run_available


def test_a_batch_is_computed_once_however_often_it_is_read(spark, tmp_path):
    spark.range(40).write.parquet(f"{tmp_path}/in")
    computed = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    stream = spark.readStream.schema("id long").parquet(f"{tmp_path}/in").mapInArrow(seen, "id long")
    double = lambda b: b.join(b.select("id", (F.col("id") * 2).alias("twice")), "id").union(b.select("id", F.lit(0).cast("long")))
    run_available(stream.writeStream.option("checkpointLocation", f"{tmp_path}/ckpt").foreachBatch(batch_writer(f"{tmp_path}/out", double)))
    assert read_versions(spark, f"{tmp_path}/out").count() == 80
    assert computed.value == 40
