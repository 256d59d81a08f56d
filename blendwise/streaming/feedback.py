"""Structured Streaming jobs over the feedback log.

Both jobs read feedback files as they land (a file source with a declared
schema), keep their progress in a checkpoint folder, and can be stopped and
restarted at any point without losing or double-counting events.

``clean_feedback_stream`` appends each event once to a Parquet sink: repeats of
an event arrive within 72 hours of the first copy, so deduplication state is
kept for 72 hours of arrival time and then dropped.  The file sink's own commit
log makes the append exactly-once across restarts.

``hourly_counts`` keeps, per user, source tag and hour of event time, the views and
clicks of events that arrived within an hour, and how many came later.  No state row
grows with the number of users, and each is dropped once its hour of arrival has
passed.  Every micro-batch writes the rows it changed into its own folder
(overwritten if the batch is replayed); the latest batch's row is the current one.
Readers add the users up to hourly figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blendwise.functions.events import normalized_event_type
from blendwise.functions.time import hour_of
from blendwise.operators.feedback import CLICK, FEEDBACK_COLUMNS, LATE_SECONDS, VIEW, delay_micros
from blendwise.sources.tables import FEEDBACK_LOG

# Repeats of an event arrive at most this long after its first copy.
REPEAT_HORIZON = "72 hours"
WINDOW = "1 hour"


def feedback_stream(spark: SparkSession, path: str, glob: str | None = None,
                    files_per_batch: int | None = 1) -> DataFrame:
    """Feedback files under ``path`` as a stream (optionally only files
    matching ``glob``), a bounded number of files per micro-batch."""
    reader = spark.readStream.schema(FEEDBACK_LOG)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)


def clean_feedback_stream(events: DataFrame) -> DataFrame:
    """Each event once, with a normalized event type (late events kept)."""
    return (events.withWatermark("received_ts", REPEAT_HORIZON)
            .dropDuplicatesWithinWatermark(["event_id"])
            .withColumn("event_type", normalized_event_type(F.col("event_type")))
            .select(*FEEDBACK_COLUMNS))


def run_clean_feedback(spark: SparkSession, source: str, sink: str, checkpoint: str,
                       glob: str | None = None,
          files_per_batch: int | None = 1) -> None:
    """Process every available feedback file into the clean sink, then stop."""
    query = (clean_feedback_stream(feedback_stream(spark, source, glob, files_per_batch))
             .writeStream.format("parquet").option("path", sink)
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def hourly_counts(events: DataFrame) -> DataFrame:
    """Streaming counts per source, event hour and user, each event once.

    The hour of arrival is part of the key, since the watermark follows arrivals.
    """
    late = delay_micros() > F.lit(LATE_SECONDS * 1_000_000)
    once = (events.withWatermark("received_ts", REPEAT_HORIZON)
            .dropDuplicatesWithinWatermark(["event_id"])
            .withColumn("event_type", normalized_event_type(F.col("event_type"))))
    return (once.groupBy(F.window("received_ts", WINDOW).alias("arrival"), "source",
                         hour_of(F.col("event_ts")).alias("window_start"), "user_id")
            .agg(F.count_if(~late & (F.col("event_type") == VIEW)).alias("views"),
                 F.count_if(~late & (F.col("event_type") == CLICK)).alias("clicks"),
                 F.count_if(~late).alias("kept"), F.count_if(late).alias("late"))
            .select(F.col("arrival.start").alias("arrival"), "source", "window_start", "user_id",
                    "views", "clicks", "kept", "late"))


def _upsert_batch(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
    return write


def run_hourly_rates(spark: SparkSession, source: str, sink: str, checkpoint: str,
                     glob: str | None = None,
                     files_per_batch: int | None = 1) -> None:
    """Process every available feedback file into the hourly sink, then stop."""
    query = (hourly_counts(feedback_stream(spark, source, glob, files_per_batch)).writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(_upsert_batch(sink)).trigger(availableNow=True).start())
    query.awaitTermination()


def current_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Each key's row from the latest micro-batch that changed it."""
    key = ["arrival", "source", "window_start", "user_id"]
    newest = F.max_by(F.struct("views", "clicks", "kept", "late"), "batch_id")
    return spark.read.parquet(sink).groupBy(*key).agg(newest.alias("now")).select(*key, "now.*")


def read_hourly_rates(spark: SparkSession, sink: str) -> DataFrame:
    """Views, clicks and users per source and hour, of events that came in time."""
    per_user = (current_counts(spark, sink).where("kept > 0").groupBy("source", "window_start", "user_id")
                .agg(F.sum("views").alias("views"), F.sum("clicks").alias("clicks")))
    return per_user.groupBy("source", "window_start").agg(
        F.sum("views").alias("views"), F.sum("clicks").alias("clicks"), F.count("user_id").alias("users"))


def read_late_events(spark: SparkSession, sink: str) -> DataFrame:
    """How many events per source were left out because they came too late."""
    return current_counts(spark, sink).groupBy("source").agg(F.sum("late").alias("late")).where("late > 0")
