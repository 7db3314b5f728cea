"""Streaming job that routes incoming report calls to queues."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, when

from claimloom.operators.calls import decode_calls
from claimloom.sources.published import output_folder
from claimloom.streaming.runner import run_available_now, read_stream


def stream_request_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route valid calls to a queue per report type, quarantine invalid ones with a reason, and return daily counts."""
    output_root = output_folder(spark, output_dir)
    queues_path = f"{output_root.root}/request_queues"
    calls = read_stream(spark, data_dir, "requests")
    destination = when(isnull("bad_argument"), col("report")).otherwise("quarantine")
    routed = decode_calls(calls).select(
        *calls.columns, "bad_argument", destination.alias("destination")
    )
    # A single file sink commits all four destinations atomically, so each call is written exactly once, to one of them.
    sink = (
        routed.writeStream.format("parquet")
        .partitionBy("destination")
        .option("path", queues_path)
    )
    run_available_now(output_root, request_intake=sink)

    queued_calls = spark.read.schema(routed.schema).parquet(queues_path)
    request_date = col("requested_at").cast("date").alias("request_date")
    return queued_calls.groupBy(request_date, "destination", "bad_argument").agg(
        count("*").alias("request_count")
    )
