"""Replay stored tables through a streaming job, to backfill it from history or to test it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import parallel_map
from tallyhouse.sources import folders
from tallyhouse.streaming.base import StreamJob


def replay_in_batches(
    job: StreamJob, *tables: DataFrame, arrival: Column, waves: int = 3
) -> DataFrame:
    """Replay the tables as files in `waves` batches of roughly equal size, and return the job's final result.

    Rows are assigned to batches in order of the numeric `arrival` column. The job starts and stops for each
    batch, as a scheduled job would, so every batch after the first resumes from the checkpoint.
    """
    spark = job.spark
    input_paths = [f"{job.folder}/inbox/{index}" for index in range(len(tables))]

    def stage_batches(df: DataFrame, input_path: str) -> str:
        staging_path = folders.staging_path(input_path)
        batched_df = df.select(
            *job.columns, _assign_batch_index(df, arrival, waves).alias("wave")
        )
        # Each batch of a sorted table ends up in few files. Small row groups let many tasks read them in parallel.
        batched_df.write.option("parquet.block.size", 2**22).partitionBy(
            "wave"
        ).parquet(staging_path)
        return staging_path

    staging_paths = parallel_map(spark, stage_batches, tables, input_paths)
    streams = [
        spark.readStream.schema(df.schema).parquet(input_path, recursiveFileLookup=True)
        for df, input_path in zip(tables, input_paths)
    ]
    for batch_index in range(waves):
        for staging_path, input_path in zip(staging_paths, input_paths):
            if folders.exists(spark, f"{staging_path}/wave={batch_index}"):
                folders.move(
                    spark,
                    f"{staging_path}/wave={batch_index}",
                    f"{input_path}/wave-{batch_index}",
                )
        job.start(*streams).awaitTermination()
    return job.read()


def _assign_batch_index(df: DataFrame, arrival: Column, waves: int) -> Column:
    probabilities = [batch_index / waves for batch_index in range(1, waves)]
    bounds = df.select(arrival.alias("arrival")).approxQuantile(
        "arrival", probabilities, 0.01
    )
    return sum(((arrival > bound).cast("int") for bound in bounds), F.lit(0))
