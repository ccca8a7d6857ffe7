"""The observation feed as a stream, settled to one row per station and hour.

Late corrections are new rows of the feed. Each batch is reduced to the newest
and the oldest row of its hours and written on its own; readers merge batches.
The merge takes the largest and smallest load ids, so it doesn't matter in which
order rows arrive, how they are cut into batches, or whether some come again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecheck.settings import MEASUREMENT_COLUMNS
from forecheck.sources.feeds import check_observations, read_table, typed_observations_with_id
from forecheck.sources.sinks import run_path, write_table

HOUR = ["stationcode", "ept"]


def settle(raw: DataFrame) -> DataFrame:
    """The newest and the oldest accepted row of every hour in ``raw``."""
    rows = typed_observations_with_id(raw).filter("stationcode is not null")
    return rows.groupBy(*HOUR).agg(
        F.max(F.struct("rec_id", *MEASUREMENT_COLUMNS)).alias("newest"), F.min(F.struct("rec_id", "temp")).alias("oldest")
    )


def settled(spark: SparkSession, folder: str) -> DataFrame:
    """What holds after all batches in ``folder``: the newest row of each hour, with ``first_temp`` of the oldest."""
    rows = spark.read.parquet(f"{folder}/hours").groupBy(*HOUR).agg(F.max("newest").alias("newest"), F.min("oldest").alias("oldest"))
    return rows.select(*HOUR, "newest.*", F.col("oldest.temp").alias("first_temp"))


def settle_stream(feed: DataFrame, folder: str) -> None:
    """Settle what the streaming table ``feed`` holds now into ``folder``, rows without a station or a proper
    time into its quarantine. Called again, it goes on where it stopped."""

    def batch(raw: DataFrame, number: int) -> None:
        # a batch that is tried again replaces what its first try wrote
        settle(raw).write.mode("overwrite").parquet(f"{folder}/hours/batch={number}")
        check_observations(raw)[1].write.mode("overwrite").parquet(f"{folder}/quarantine/batch={number}")

    writer = feed.writeStream.foreachBatch(batch).option("checkpointLocation", f"{folder}/progress")
    writer.trigger(availableNow=True).start().awaitTermination()


def settled_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the observation feed, write the settled table and return it."""
    folder = run_path(spark, "observation_stream")
    schema = read_table(spark, data_dir, "obs_hourly").schema
    # a stream reads folders and patterns; the table may be a folder or a single file
    feed = spark.readStream.schema(schema).parquet(f"{data_dir.rstrip('/')}/obs_hourly.parque[t]")
    settle_stream(feed, folder)
    return write_table(settled(spark, folder), run_path(spark, "settled_observations"))
