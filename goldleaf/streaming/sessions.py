"""Visits of users, kept up to date as their events stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.sources.store import read_if_present
from goldleaf.streaming.sales_feed import FILES_PER_BATCH, OLDEST_FILE, noted_files

EVENTS_SCHEMA = "event_id bigint, ts timestamp_ntz, user_id bigint"
SESSIONS_SCHEMA = "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, event_count bigint"


def sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per visit: events of a user that follow each other by at most ``gap_minutes``.

    Works on a table and on a stream.  Events without a time or user are left
    out, and an event id counts once per visit.
    """
    visit = F.session_window("ts", f"{gap_minutes} minutes")  # an event exactly at its end still belongs to it
    known = events.where("ts is not null and user_id is not null")
    return known.groupBy("user_id", visit).agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
        F.size(F.collect_set("event_id")).cast("long").alias("event_count")).drop("session_window")


def run_sessions_stream(spark: SparkSession, feed_path: str, output_dir: str, checkpoint_dir: str, gap_minutes: int = 30,
                        files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Add newly arrived events to their visits; returns all visits.

    Spark's streaming state keeps every visit, without a watermark: an event
    joins its visit however late it comes, and can make one of two.  Each
    micro-batch writes all visits to a folder named by its number, so one
    that is repeated after a stop replaces its own output.
    """
    def write_sessions(visits: DataFrame, batch_id: int) -> None:
        visits.write.mode("overwrite").parquet(f"{output_dir}/batch_id={batch_id}")

    with noted_files(spark, feed_path, f"{checkpoint_dir}-files"):
        events = (spark.readStream.schema(EVENTS_SCHEMA).option("maxFileAge", OLDEST_FILE)
                  .option("maxFilesPerTrigger", files_per_batch).parquet(feed_path))
        query = (sessions(events, gap_minutes).writeStream.foreachBatch(write_sessions)
                 .option("checkpointLocation", checkpoint_dir).outputMode("complete").trigger(availableNow=True).start())
        query.awaitTermination()
    visits = read_if_present(spark, output_dir, SESSIONS_SCHEMA + ", batch_id bigint")
    newest = visits.agg(F.max("batch_id")).first()[0]
    return visits.where(F.col("batch_id") == newest).drop("batch_id")
